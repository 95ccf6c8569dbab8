"""Tests for per-object jobs with corrupt objects, missing objects and output key collisions.

The corrupt files, buckets and IP addresses are synthetic.
"""

import gzip
import json
from functools import partial

import pytest
from pyspark.errors import PySparkException

from edgetally.jobs import download_store
from edgetally.jobs.object_exports import (
    export_objects,
    get_export_outcomes,
    retry_exports,
)
from edgetally.jobs.object_stats import (
    get_object_outcomes,
    retry_object_stats,
    get_unreadable_objects,
)
from edgetally.sinks.run_folder import RunFolder
from edgetally.sources.log_files import read_object_lines
from edgetally.streaming import notified
from tests.support import (
    ManualStream,
    download,
    event,
    make_df,
    make_name_table,
    make_payload,
    make_request,
    collect_rows,
    stops_before_commit,
    utc,
    write_truncated_log,
    write_log,
)

FIRST = "fastly_json/2025/a.log.gz"
TWIN = "fastly_json/2025/a.log.gz.log.gz"
SHARED_OUTPUT = "incremental/2025/a.json.gz"


@pytest.fixture
def read_lines(tmp_path):
    return partial(read_object_lines, root=str(tmp_path / "logs"))


@pytest.fixture
def export(spark, tmp_path, folder, read_lines):
    """Return a helper that uploads logs ({object key: release names}) and exports them in one run."""

    def upload_and_export(logs, action="incremental"):
        for key, names in logs.items():
            if names is not None:
                write_log(tmp_path / "logs" / key, map(download, names))
        pending_df = make_df(
            spark, "object_key string, action string", [(key, action) for key in logs]
        )
        with folder.run() as run:
            export_objects(
                run,
                pending_df,
                read_lines,
                make_name_table(spark),
                str(tmp_path / "out"),
            )
        return collect_rows(
            get_export_outcomes(folder), "object_key", "status", "reason", "downloads"
        )

    return upload_and_export


def read_exported_gems(path):
    return [
        json.loads(line)["gem"]
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]


def test_previous_export_is_cleared_by_invalid_upload_but_not_by_expired_log(
    export, tmp_path
):
    output_path = tmp_path / "out" / SHARED_OUTPUT
    assert export({FIRST: ["a-1"]}) == [(FIRST, "written", None, 1)]
    (tmp_path / "logs" / FIRST).unlink()
    assert export({FIRST: None}) == [(FIRST, "failed", "missing", 0)]
    assert read_exported_gems(output_path) == ["a"]
    assert export({FIRST: ["a-1", "nameless"]}) == [(FIRST, "failed", "unknown", 0)]
    assert read_exported_gems(output_path) == []


@pytest.mark.parametrize(
    "runs", [[[FIRST], [TWIN]], [[TWIN], [FIRST]], [[FIRST, TWIN]]]
)
def test_key_collision_outcome_is_order_independent(export, tmp_path, runs):
    logs = {FIRST: ["a-1"] * 2, TWIN: ["b-1"] * 3}
    *_, outcomes = (export({key: logs[key] for key in keys}) for keys in runs)
    assert outcomes == [(FIRST, "written", None, 2), (TWIN, "failed", "displaced", 0)]
    assert read_exported_gems(tmp_path / "out" / SHARED_OUTPUT) == ["a", "a"]


def test_missing_object_is_exported_on_retry(
    spark, export, tmp_path, folder, read_lines
):
    oversized_key = f"fastly_json/2025/{'x' * 250}"
    rejected_outcome = (oversized_key, "failed", "unstorable_key", 0)
    assert export({FIRST: None, oversized_key: ["a-1"]}) == [
        (FIRST, "failed", "missing", 0),
        rejected_outcome,
    ]
    write_log(tmp_path / "logs" / FIRST, [download("a-1")])
    retry_exports(folder, read_lines, make_name_table(spark), str(tmp_path / "out"))
    assert collect_rows(get_export_outcomes(folder), "status") == [
        ("failed",),
        ("written",),
    ]
    assert read_exported_gems(tmp_path / "out" / SHARED_OUTPUT) == ["a"]


def test_load_deduplicates_incremental_and_backfill_exports(spark, export, tmp_path):
    table_folder = RunFolder(spark, str(tmp_path / "table"))
    export_root = str(tmp_path / "out")
    export({FIRST: ["a-1"] * 2})
    first_run = download_store.load_downloads(table_folder, export_root)
    export({FIRST: ["a-1"] * 2, "fastly_json/2025/old.log": ["a-1", "b-1"]}, "backfill")
    with stops_before_commit(), pytest.raises(InterruptedError):
        download_store.load_downloads(table_folder, export_root)
    for _ in range(2):
        download_store.load_downloads(table_folder, export_root)
    assert collect_rows(
        download_store.summarise_downloads(table_folder, first_run)
    ) == [
        ("2025-01-06", "a", "1", "ruby", 3, 1, 3, 3000, 2),
        ("2025-01-06", "b", "1", "ruby", 1, 1, 1, 1000, 1),
    ]


def test_stats_are_written_and_retried_per_source_bucket(
    spark, tmp_path, folder, read_lines
):
    store, requested_keys = tmp_path / "logs", []
    write_log(
        store / "east" / FIRST,
        [make_request(), make_request(), download("a-1"), "junk"],
    )
    write_log(store / "east" / "empty.log", [])
    write_truncated_log(store / "west" / FIRST)

    def spy_read_lines(objects_df):
        requested_keys[:] = collect_rows(objects_df, "object_key")
        return read_lines(objects_df)

    job_kwargs = dict(
        folder=folder, read_lines=spy_read_lines, destination=str(store), by_bucket=True
    )
    events = [
        event(FIRST, bucket=name) for name in ("east", "east", "north", "west", "..")
    ]
    source = ManualStream(spark, tmp_path, "notifications")
    job = notified.object_stats(source.stream, **job_kwargs)
    source.deliver(job, [(1, utc("2025-01-06 11:00:00"), make_payload(events))])
    reasons = {"..": "missing", "north": "missing", "west": "corrupt"}
    expected_failures = [
        (f"{bucket}/{FIRST}", reason) for bucket, reason in reasons.items()
    ]
    assert collect_rows(get_unreadable_objects(folder)) == expected_failures
    assert [path.parts[-4] for path in store.rglob("*.json")] == ["east"]
    with pytest.raises(PySparkException, match="strict mode rejects.*a.log.gz"):
        retry_object_stats(**job_kwargs, strict=True)

    write_log(store / "west" / FIRST, [make_request()])
    retry_object_stats(**job_kwargs)
    assert requested_keys == [(key,) for key, _ in expected_failures]
    next_payload = make_payload([event("empty.log", bucket="east")])
    source.deliver(job, [(2, utc("2025-01-06 12:00:00"), next_payload)])
    assert collect_rows(get_object_outcomes(folder))[1:] == [
        ("east/empty.log", "read", "read", 0, 0),
        (f"east/{FIRST}", "read", "read", 4, 2),
        (f"north/{FIRST}", "missing", "missing", None, None),
        (f"west/{FIRST}", "corrupt", "read", 1, 1),
    ]
    document = json.loads((store / "west/fastly_stats/2025/a.log.gz.json").read_text())
    assert document["2025-01-06"]["ruby"] == {"3.3.0": {"total": 1, "unique": 1}}
