"""Test how the streaming jobs handle late data, failures and restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from edgetally.jobs.incremental import stored_daily_stats
from edgetally.sources.log_files import stream_log_lines
from edgetally.streaming import client_stats, commands, downloads
from tests.support import (
    OBJECT_KEY,
    ManualStream,
    bundler_agent,
    run_available_now,
    download,
    make_name_table,
    make_request,
    collect_rows,
    stops_after_commit,
    stops_before_commit,
    utc,
    write_truncated_log,
    write_log,
)

parametrize_stop_points = pytest.mark.parametrize(
    "stop", [stops_before_commit, stops_after_commit]
)


@pytest.fixture
def inbox(spark, tmp_path):
    return ManualStream(spark, tmp_path, "access_logs")


def make_logged_request(object_start, request_time, row=None, **overrides):
    """Build a request at ``request_time`` on 6 January, in a log starting at ``object_start``."""
    metadata = {
        "object_key": f"logs/2025-01-06T{object_start}.log",
        "timestamp": f"2025-01-06 {request_time}",
    }
    return (row or make_request()) | metadata | overrides


@parametrize_stop_points
def test_daily_stats_process_new_files_exactly_once(spark, tmp_path, folder, stop):
    old_request = make_request(timestamp="2018-04-16 05:00:00")
    undated_request = make_request(timestamp="no/date\0 at all")
    write_log(
        tmp_path / "inbox" / OBJECT_KEY,
        [old_request, make_request(), "junk", undated_request],
    )
    write_truncated_log(tmp_path / "inbox" / "cut.log.gz")
    job = client_stats.daily_stats(stream_log_lines(spark, f"{tmp_path}/inbox"), folder)
    run_available_now(job)
    write_log(
        tmp_path / "inbox" / "restored.log",
        [old_request, old_request | {"client_ip": "192.0.2.9"}],
    )
    with stop(), pytest.raises(StreamingQueryException):
        run_available_now(job)
    run_available_now(job)
    stats_df = stored_daily_stats(folder).filter("field = 'ruby'")
    assert collect_rows(stats_df, "day", "total", "unique_clients") == [
        ("2018-04-16", 3, 2),
        ("2025-01-06", 1, 1),
        ("no/date\0 a", 1, 1),
    ]
    rejected_df = folder.read(client_stats.REJECTED_LINES)
    assert collect_rows(rejected_df, "line_no", "fault") == [
        (0, "corrupt"),
        (3, "not_json"),
    ]


def test_hourly_windows_are_finalized_two_hours_after_window_end(inbox, folder):
    def collect_hourly_totals(df):
        rows = collect_rows(df.filter("field = 'ruby'"), "hour", "total")
        return {hour.hour: total for hour, total in rows}

    job = client_stats.hourly_counts(inbox.stream, folder)
    inbox.deliver(
        job,
        [
            make_logged_request("01:00:00", "01:30:00"),
            make_logged_request("01:00:00", "23:00:00"),
        ],
    )
    inbox.deliver(
        job,
        [
            make_logged_request("04:00:00", "01:00:00"),
            make_logged_request("never", "04:00:00"),
        ],
    )
    assert collect_hourly_totals(folder.read(client_stats.OPEN_HOURS)) == {1: 2, 23: 1}

    with stops_before_commit(), pytest.raises(StreamingQueryException):
        inbox.deliver(
            job,
            [
                make_logged_request("04:00:01", "01:59:59"),
                make_logged_request("04:00:01", "02:00:00"),
            ],
        )
    inbox.deliver(job)
    assert collect_hourly_totals(folder.read(client_stats.OPEN_HOURS)) == {2: 1, 23: 1}
    assert collect_hourly_totals(folder.read(client_stats.FINAL_HOURS)) == {1: 2}
    late_rows = collect_rows(folder.read(client_stats.LATE_REQUESTS), "request_time")
    assert late_rows == [(utc("2025-01-06 01:59:59"),), (utc("2025-01-06 04:00:00"),)]

    inbox.deliver(job, [make_logged_request("02:00:00", "01:10:00")])
    assert collect_hourly_totals(client_stats.stored_hourly_counts(folder)) == {
        1: 3,
        2: 1,
        23: 1,
    }


def test_late_data_updates_first_seen_without_duplicate_announcements(inbox, folder):
    job = client_stats.first_seen(inbox.stream, folder)
    inbox.deliver(job, [make_logged_request("05:00:00", "05:00:00")])
    new_version_request = make_logged_request(
        "07:00:00", "07:00:00", user_agent=bundler_agent(ruby="3.4.0")
    )
    with stops_after_commit(), pytest.raises(StreamingQueryException):
        inbox.deliver(
            job,
            [
                make_logged_request("07:00:00", "01:00:00"),
                make_logged_request("06:00:00", "01:00:00"),
                new_version_request,
            ],
        )
    inbox.deliver(job)
    announcements_df = folder.read(client_stats.ANNOUNCEMENTS).filter("field = 'ruby'")
    assert collect_rows(announcements_df, "value") == [("3.3.0",), ("3.4.0",)]
    first_seen_df = folder.read(client_stats.FIRST_SEEN).filter("value = '3.3.0'")
    assert collect_rows(first_seen_df, "first_seen", "first_object") == [
        (utc("2025-01-06 01:00:00"), "logs/2025-01-06T06:00:00.log")
    ]


@parametrize_stop_points
def test_client_estimates_recover_after_failure(inbox, folder, stop):
    def make_client_requests(*clients):
        return [
            make_logged_request("01:00:00", "01:00:00", client_ip=f"192.0.2.{n}")
            for n in clients
        ]

    job = client_stats.client_estimates(inbox.stream, folder)
    inbox.deliver(job, make_client_requests(1, 2))
    with stop(), pytest.raises(StreamingQueryException):
        inbox.deliver(job, make_client_requests(2, 3))
    inbox.deliver(job, make_client_requests(3, 4))
    estimates_df = client_stats.stored_client_estimates(folder).filter("field = 'ruby'")
    assert collect_rows(estimates_df) == [(date(2025, 1, 6), "ruby", "3.3.0", 6, 4)]


def test_client_estimates_stay_within_error_bound_across_overlapping_batches(
    inbox, folder
):
    def make_client_request(n):
        agent = bundler_agent(ruby=f"3.{n % 2}")
        row = make_request(client_ip=f"10.0.{n // 256}.{n % 256}", user_agent=agent)
        return make_logged_request("01:00:00", "01:00:00", row)

    job = client_stats.client_estimates(inbox.stream, folder)
    for start in (0, 8000, 16_000):
        inbox.deliver(
            job, [make_client_request(n) for n in range(start, start + 14_000)]
        )
    estimates = collect_rows(
        client_stats.stored_client_estimates(folder), "total", "approx_clients"
    )
    assert [total for total, _ in estimates] == [21_000, 21_000, 42_000, 42_000]
    assert [approx_clients for _, approx_clients in estimates] == pytest.approx(
        [15_000] * 2 + [30_000] * 2, rel=0.05
    )


def test_late_request_updates_command_run(inbox, folder):
    job = commands.command_runs(inbox.stream, folder)
    inbox.deliver(job, [make_logged_request("05:00:00", "05:00:10")] * 2)
    with stops_before_commit(), pytest.raises(StreamingQueryException):
        inbox.deliver(
            job, [make_logged_request("05:00:00", "05:00:20", download("a-1"))]
        )
    inbox.deliver(
        job,
        [
            make_logged_request("23:00:00", "04:59:59"),
            make_logged_request("23:00:00", "25:00:00"),
        ],
    )
    assert collect_rows(commands.stored_command_runs(folder)) == [
        (f"{1:016x}", utc("2025-01-06 04:59:59"), utc("2025-01-06 05:00:20"), 4, 1, 2)
    ]
    assert not Path(folder.path, "_checkpoint", "state").exists()


def test_downloads_are_appended_exactly_once(spark, inbox, folder, no_broadcasts):
    job = downloads.download_table(
        inbox.stream, make_name_table(spark, [("a-b-1", 3, 1)]), folder.path
    )
    inbox.deliver(
        job, [make_logged_request("01:00:00", "01:00:00", download("a-b-1"))] * 2
    )
    inbox.deliver(job)
    inbox.deliver(
        job,
        [
            make_logged_request("02:00:00", "never", download(name))
            for name in ("c-2", "unknown")
        ],
    )
    assert collect_rows(
        downloads.read_accepted_downloads(spark, folder.path), "gem", "day", "os"
    ) == [
        *[("a-b", date(2025, 1, 6), "linux")] * 2,
        ("c", None, "linux"),
    ]
    assert collect_rows(
        downloads.read_quarantined_downloads(spark, folder.path), "fault"
    ) == [("unknown",)]
    assert "client_ip" not in spark.read.parquet(f"{folder.path}/downloads").columns
