"""Tests for incremental loads under repeated, interrupted and concurrent runs."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from edgetally import folders
from edgetally.jobs import incremental
from edgetally.jobs.archive import IGNORED_KEYS, RESTORE_LIST, plan_restore
from edgetally.sinks import run_folder
from edgetally.sinks.run_folder import RunFolder, Table
from tests.support import (
    download,
    make_df,
    make_log_table,
    make_name_table,
    make_request,
    collect_rows,
    settings,
    stops_before_commit,
    utc,
)

FIRST_OBJECT_ROWS = [
    make_request(object_key="first", timestamp="2025-01-05 09:00:00"),
    make_request(object_key="first"),
    download("a-1", object_key="first"),
]
SECOND_OBJECT_ROWS = [
    make_request(object_key="second"),
    make_request(object_key="second", timestamp="2025-01-07 09:00:00"),
    download("a-1", object_key="second", timestamp="é/\0"),
    download("b-1", object_key="second", timestamp=""),
]


def load_with_retries(spark, folder, load):
    """Load one object, then load both three times: an interrupted run, a retry and a rerun."""
    first_run = load(folder, make_log_table(spark, FIRST_OBJECT_ROWS))
    all_logs_df = make_log_table(spark, FIRST_OBJECT_ROWS + SECOND_OBJECT_ROWS)
    with stops_before_commit(), pytest.raises(InterruptedError):
        load(folder, all_logs_df)
    load(folder, all_logs_df)
    load(folder, all_logs_df)
    return first_run


def list_partition_runs(folder, partition):
    return [path.name for path in Path(folder.path, partition).glob("*/run=*")]


def test_request_table(spark, folder):
    first_run = load_with_retries(spark, folder, incremental.load_requests)
    assert collect_rows(incremental.summarise_request_table(folder, first_run)) == [
        ("", "", "", 1, 1, 1, 1),
        ("2025", "01", "05", 1, 0, 1, 1),
        ("2025", "01", "06", 3, 1, 2, 3),
        ("2025", "01", "07", 1, 1, 1, 1),
        ("é/\0", "", "", 1, 1, 1, 1),
    ]
    assert list_partition_runs(folder, "requests/year=2025/month=01/day=05") == [
        f"run={first_run}"
    ]


def test_request_load_avoids_task_skew(spark, folder, tmp_path):
    rng = random.Random(0)
    key = "logs/2025-01-06T10.log.gz"
    path = str(tmp_path / "logs")
    logs = [
        make_request(object_key=key, request_query=rng.randbytes(20_000).hex())
        for _ in range(1200)
    ]
    make_log_table(spark, logs).write.option("maxRecordsPerFile", 100).parquet(path)
    single_task_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, single_task_conf):
        incremental.load_requests(folder, spark.read.parquet(path))
        assert {
            name: spark.conf.get(name) for name in single_task_conf
        } == single_task_conf
    rows_per_file = collect_rows(
        incremental.request_table(folder).groupBy(input_file_name()).count(), "count"
    )
    assert sum(count for (count,) in rows_per_file) == 1200 and max(rows_per_file) <= (
        400,
    )


def test_daily_stats(spark, folder):
    first_run = load_with_retries(spark, folder, incremental.load_daily_stats)
    changes_df = incremental.get_daily_stats_changes(folder, first_run).filter(
        "field = 'ruby'"
    )
    assert collect_rows(changes_df, "day", "total", "unique_clients", "change") == [
        ("2025-01-05", 1, 1, "kept"),
        ("2025-01-06", 2, 1, "updated"),
        ("2025-01-07", 1, 1, "inserted"),
    ]
    assert list_partition_runs(folder, "daily_stats/date=2025-01-05") == [
        f"run={first_run}"
    ]


def test_download_counters(spark, folder, no_broadcasts):
    load = partial(
        incremental.load_download_counters, name_lines=make_name_table(spark)
    )
    timestamp = utc("2025-01-06 10:00:00")
    assert collect_rows(
        incremental.read_download_counters(
            folder, load_with_retries(spark, folder, load)
        )
    ) == [
        ("a", "1", "ruby", 2, 1, timestamp, timestamp),
        ("b", "1", "ruby", 1, 1, None, None),
    ]


def test_restore_list_has_no_duplicate_keys(spark, folder):
    def make_listing(*keys):
        return make_df(spark, "log_objects", [(key, 2**33) for key in keys])

    empty_summary = [("ignored", "", "", 0, 0), ("total", "", "", 0, 0)]
    assert collect_rows(plan_restore(make_listing(), folder)) == empty_summary
    keys = ["fastly_json/", "fastly_json/2017-13-x", "fastly_json/2017/13/y"]
    plan_restore(make_listing(keys[1]), folder)
    with stops_before_commit(), pytest.raises(InterruptedError):
        plan_restore(make_listing(*keys), folder)
    assert collect_rows(plan_restore(make_listing(*keys, "other/2017/01"), folder)) == [
        ("ignored", "", "", 1, 2**33),
        ("month", "2017", "13", 2, 2**34),
        ("total", "", "", 2, 2**34),
    ]
    assert collect_rows(folder.read(RESTORE_LIST), "object_key") == [
        (key,) for key in keys
    ]
    assert collect_rows(folder.read(IGNORED_KEYS), "object_key") == [(keys[0],)]


def test_table_can_be_overwritten_with_empty_dataframe(spark, folder):
    table = Table("numbers", "id bigint", replacing=True)
    for count in (3, 0):
        with folder.run() as run:
            run.write(table, spark.range(count))
        assert folder.read(table).count() == count


def test_read_cost_stays_bounded_as_runs_accumulate(spark, folder, monkeypatch):
    monkeypatch.setattr(run_folder, "RUNS_PER_EPOCH", 3)
    table = Table(
        "last", "name long, number int, part string", ("part",), key=("name", "part")
    )
    original_matching = folders.matching
    listing_sizes = []
    input_file_counts = []

    def spy_matching(spark, pattern):
        matches = original_matching(spark, pattern)
        listing_sizes.append(0 if pattern.endswith("epoch=*") else len(matches))
        return matches

    def upsert(number):
        partition = "often" if number else "once"
        with folder.run() as run:
            run.write(
                table,
                make_df(spark, table.schema, [(number % 4, number, partition)]),
                [partition],
            )

    monkeypatch.setattr(folders, "matching", spy_matching)
    for number in range(13):
        if number == 6:
            with stops_before_commit(), pytest.raises(InterruptedError):
                upsert(99)
        input_file_counts.append(len(folder.read(table).inputFiles()))
        upsert(number)
    assert (
        max(listing_sizes) <= 6 and input_file_counts[4:7] == input_file_counts[10:13]
    )
    reopened = RunFolder(spark, folder.path)
    assert collect_rows(reopened.read(table), "number") == [
        (0,),
        (9,),
        (10,),
        (11,),
        (12,),
    ]


def test_second_concurrent_commit_is_rejected(spark, folder):
    table = Table("numbers", "id bigint")
    with pytest.raises(RuntimeError, match="another job"), folder.run() as slow_run:
        slow_run.write(table, spark.range(5))
        with folder.run() as fast_run:
            fast_run.write(table, spark.range(2))
    assert folder.read(table).count() == 2
