"""Test that sketch and sample estimates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from math import sqrt

import pytest

from edgetally.jobs import sampling
from edgetally.operators import rollups, sketches
from edgetally.operators.client_stats import period_stats
from edgetally.operators.inventory import sample_by_date
from edgetally.sinks.tables import save_table
from tests.support import (
    to_multiset,
    bundler_agent,
    make_df,
    make_log_table,
    make_request,
    collect_rows,
)

HOST = "index.example"
EDGE_CASE_REQUESTS = [
    {"object_key": "all null"},
    make_request(timestamp="", client_ip=None, request_path=None),
    make_request(timestamp="2025-1", client_ip="nonsense"),
    make_request(timestamp="%/*=-.. ..", user_agent=""),
    make_request(time_elapsed=-1, user_agent=None),
]


@pytest.fixture(scope="module")
def requests():
    """Generate skewed requests, with about a third coming from a single gateway IP.

    Each client uses one or two of four Ruby minor versions.
    """
    rng, records = random.Random(6), []
    for _ in range(30_000):
        client_id = 0 if rng.random() < 1 / 3 else rng.randrange(9000)
        path = f"/info/{int(rng.paretovariate(0.4))}"
        records.append(
            make_request(
                timestamp=f"2025-{rng.choice(['01-26', '01-27', '01-31', '02-01'])} 10:00:00",
                client_ip=f"10.0.{client_id // 250}.{client_id % 250}",
                request_path=rng.choice(["/versions", path]),
                user_agent=bundler_agent(
                    ruby=f"3.{client_id % 3 + rng.randrange(2) + 8}.0"
                ),
                time_elapsed=int(rng.lognormvariate(5, 2)),
                server_datacenter=rng.choice(["AAA", "AAA", "", None]),
                tls=None,
            )
        )
    return records


@pytest.fixture(scope="module")
def logs(spark, requests, tmp_path_factory):
    logs_df = make_log_table(
        spark, requests + [row | {"tls": None} for row in EDGE_CASE_REQUESTS]
    )
    return save_table(
        logs_df.repartition(4), str(tmp_path_factory.mktemp("estimates") / "logs")
    )


def collect_by_key(df, width):
    return {row[:width]: row[width:] for row in collect_rows(df)}


def test_period_estimates(logs):
    duplicated_df = logs.union(logs)
    exact = collect_by_key(period_stats(duplicated_df), 4)
    estimated = collect_by_key(
        sketches.period_estimates(sketches.daily_sketches(duplicated_df)), 4
    )
    assert estimated == {
        key: (total, pytest.approx(clients, rel=0.05, abs=2))
        for key, (total, clients) in exact.items()
    }


def test_audience_overlap(logs, requests):
    audiences = defaultdict(set)
    for row in requests:
        if row["request_path"] == "/versions":
            audiences[row["user_agent"].split()[2][5:-2]].add(row["client_ip"])
    actual = collect_by_key(
        sketches.audience_overlap(sketches.audience_sketches(logs)), 2
    )
    assert list(actual) == list(combinations(["3.10", "3.11", "3.8", "3.9"], 2))
    for (a, b), estimates in actual.items():
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert estimates == pytest.approx(
            (union_size, intersection_size), abs=0.08 * union_size
        )
        assert 0 <= estimates[1] <= estimates[0]


def test_latency_estimates(logs, requests):
    groups = defaultdict(list)
    for row in sorted(requests, key=lambda row: row["time_elapsed"]):
        day = date.fromisoformat(row["timestamp"][:10])
        groups["all", day, ""].append(row["time_elapsed"])
        groups["datacenter", day, row["server_datacenter"] or ""].append(
            row["time_elapsed"]
        )
    actual = collect_by_key(sketches.latency_estimates(logs), 3)
    assert actual.keys() == groups.keys()
    for key, (count, *values) in actual.items():
        assert count == len(groups[key])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(groups[key], value) + 1
            max_rank = bisect_right(groups[key], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("field", ["client_ip", "request_path"])
def test_heavy_hitters(logs, requests, field):
    exact = Counter(
        row[field]
        for row in requests + EDGE_CASE_REQUESTS
        if row.get(field) is not None
    )
    actual = dict(
        collect_rows(sketches.heavy_hitters(logs, [field]), "value", "approx_requests")
    )
    assert actual.keys() >= {
        value for value, n in exact.items() if n >= 0.005 * exact.total()
    }
    for value, estimate in actual.items():
        assert exact[value] >= 0.004 * exact.total()
        assert estimate == pytest.approx(exact[value], abs=0.001 * exact.total())


def test_sampled_rollups(logs, tmp_path):
    rate, exact = 20, rollups.daily_rollups(logs, HOST)
    estimated = sampling.run_sampled_rollups(
        logs, str(tmp_path / "rollups"), HOST, rate
    )
    columns = ("year", "month", "day", "key", "value", "count")
    exact, estimated = (
        collect_by_key(df.select(*columns), 5) for df in (exact, estimated)
    )
    assert estimated and estimated.keys() <= exact.keys()
    for key, (count,) in exact.items():
        (estimate,) = estimated.get(key, (0,))
        assert (
            estimate % rate == 0
            and abs(estimate - count) <= 6 * sqrt(rate * count) + 6 * rate
        )
    assert len(list((tmp_path / "rollups").glob("*.parquet"))) == 1


@pytest.mark.parametrize("rate", [1, 50])
def test_sampled_requests_are_subset_of_input(spark, logs, tmp_path, rate):
    path = str(tmp_path / "sample")
    all_rows = to_multiset(rollups.flatten_requests(logs).toArrow())
    sample = to_multiset(sampling.run_sampled_requests(logs, path, rate).toArrow())
    expected = all_rows.total() / rate
    assert sample <= all_rows
    assert sample.total() == pytest.approx(
        expected, abs=6 * sqrt(expected * (1 - 1 / rate))
    )
    assert "tls" not in spark.read.parquet(path).columns


def test_writes_column_that_is_all_null_only_in_sample(spark, tmp_path):
    logs = make_log_table(
        spark, [make_request(tls=None), make_request(timestamp=None, tls=True)]
    )
    sampling.run_sampled_requests(logs, str(tmp_path / "sample"), rate=1)
    assert "tls" in spark.read.parquet(str(tmp_path / "sample")).columns


def test_panel_keeps_all_requests_for_sampled_clients(logs, requests, tmp_path):
    exact = Counter(row["client_ip"] for row in requests)
    logs = logs.filter("client_ip LIKE '10.%'")
    panel_counts = dict(
        collect_rows(
            sampling.run_client_panel(logs, f"{tmp_path}/all"), "client", "requests"
        )
    )
    assert panel_counts.items() <= exact.items()
    assert len(panel_counts) == pytest.approx(
        len(exact) / 10, abs=6 * sqrt(len(exact) / 10)
    )
    single_day_df = sampling.run_client_panel(
        logs.filter("timestamp > '2025-02'"), f"{tmp_path}/day"
    )
    assert {client for client, *_ in collect_rows(single_day_df)} < panel_counts.keys()


def test_samples_one_file_per_date_at_fixed_intervals(spark):
    first_day_keys = [
        f"fastly_json/2020/01/01/2020-01-01T0{hour}.log.gz" for hour in range(8)
    ]
    keys = [
        *first_day_keys,
        "fastly_json/2020-01-04",
        "fastly_json/2020-01-05",
        "other/2020-01-07",
    ]

    def picked(object_keys, seed):
        listing_df = make_df(
            spark, "object_key string", [(key,) for key in object_keys]
        )
        return collect_rows(
            sample_by_date(listing_df, date(2020, 1, 1), date(2020, 1, 9), 3, seed)
        )

    first_row, *remaining_rows = picked(keys, seed=0)
    assert first_row[:2] == (date(2020, 1, 1), 8) and first_row[2] in first_day_keys
    assert remaining_rows == [
        (date(2020, 1, 4), 1, "fastly_json/2020-01-04", "2020-01-04"),
        (date(2020, 1, 7), 0, None, None),
    ]
    assert picked(reversed(keys), seed=0)[0] == first_row
    assert any(picked(keys, seed)[0] != first_row for seed in range(1, 6))
