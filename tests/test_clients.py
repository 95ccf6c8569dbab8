"""Tests for sessionization, peak rates and resend deduplication against brute-force results."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from edgetally.jobs.validation import run_resend_deduplication
from edgetally.operators.clients import peak_rates, sessionize
from tests.support import make_log_table, make_request, collect_rows, utc

START = utc("2025-01-06 22:58:00")
INVALID_REQUESTS = [
    make_request(client_ip=None),
    make_request(client_ip="0.0.0.0"),
    make_request(client_ip="192.0.2.256"),
    make_request(timestamp="2025-02-30 10:00:00"),
    make_request(timestamp=None),
]


@pytest.fixture(scope="module")
def visits():
    """Return ordered (time, agent) pairs per client, with gaps near the session and rate window limits."""
    rng, events_by_client = random.Random(4), {}
    for client_id, count in enumerate([1, 40, 600], 1):
        time, events = START, []
        for _ in range(count):
            time += timedelta(
                seconds=rng.choice([0, 0, 1, 7, 30, 59, 60, 1799, 1800, 1801, 4000])
            )
            events.append((time, rng.choice([None, "", "a", "b", "c"])))
        events_by_client[f"192.0.2.{client_id}"] = events
    return events_by_client


@pytest.fixture
def logs(spark, visits):
    requests = [
        make_request(
            client_ip=client, timestamp=f"{time:%Y-%m-%d %H:%M:%S}", user_agent=agent
        )
        for client, events in visits.items()
        for time, agent in events
    ]
    return make_log_table(
        spark, random.Random(5).sample(requests, len(requests)) + INVALID_REQUESTS
    )


def test_sessions_match_reference(logs, visits):
    expected = []
    for client, events in visits.items():
        sessions = []
        for time, agent in events:
            if not sessions or (time - sessions[-1][-1][0]).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append((time, agent))
        for session in sessions:
            times, agents = zip(*session)
            expected.append(
                (client, times[0], times[-1], len(times), len({*agents} - {None}))
            )
    assert collect_rows(sessionize(logs)) == expected


def test_peak_rates_match_reference(logs, visits):
    expected = []
    for client, events in visits.items():
        times = [time for time, _ in events]
        window_counts = [
            sum(0 <= (window_end - time).total_seconds() < 60 for time in times)
            for window_end in times
        ]
        expected.append(
            (
                client,
                len(times),
                max(window_counts),
                times[window_counts.index(max(window_counts))],
            )
        )
    assert collect_rows(peak_rates(logs)) == expected


def test_peak_window_can_span_hour_boundary(spark):
    times = ["10:59:00", "10:59:01", "10:59:59", "11:00:00", "11:00:00", "11:01:00"]
    logs = make_log_table(
        spark, [make_request(timestamp=f"2025-01-06 {time}") for time in times]
    )
    assert collect_rows(peak_rates(logs), "peak_requests", "peak_at") == [
        (4, utc("2025-01-06 11:00:00"))
    ]


def test_deduplicates_resent_rows(spark, tmp_path, either_join):
    # Spark's hash skips nulls, so the first two records have the same hash despite differing.
    records = [{"gem": "x"}, {"version": "x"}, {"gem": ""}, {}, {"cache_hits": 1}]
    copy_counts = {
        ("b", 0): 1,
        ("c", 1): 1,
        ("a", 2): 1,
        ("b", 3): 25_001,
        ("c", 3): 2,
        ("d", 3): 1,
    }
    copy_counts |= {("a", 4): 2, ("b", 4): 3}
    logs = [
        records[index] | {"object_key": key}
        for key, index in Counter(copy_counts).elements()
    ]

    output_path = str(tmp_path / "kept")
    assert collect_rows(
        run_resend_deduplication(make_log_table(spark, logs), output_path)
    ) == [
        ("a", 3, 0, 3, 2),
        ("b", 25_005, 3, 25_002, 2),
        ("c", 3, 2, 1, 1),
        ("d", 1, 1, 0, 0),
    ]
    rerun_summary_df = run_resend_deduplication(
        spark.read.parquet(output_path), str(tmp_path / "again")
    )
    assert rerun_summary_df.filter("resent > 0").isEmpty()
