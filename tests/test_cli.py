"""End-to-end tests for every CLI command, using log files on disk. Corrupt files are synthetic."""

import gzip
import json
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from edgetally.cli import main
from edgetally.jobs import incremental
from edgetally.jobs.download_store import read_downloads
from edgetally.session import RUNTIME_CONFIG
from edgetally.sinks.run_folder import RunFolder
from edgetally.sources.name_table import read_name_csv
from edgetally.streaming import client_stats, commands, downloads, notified
from tests.support import (
    OBJECT_KEY,
    bundler_agent,
    download,
    event,
    make_payload,
    make_request,
    collect_rows,
    settings,
    write_truncated_log,
    write_log,
)

LEGACY_KEY = "fastly_json/2017-06-05T05:00:00.000-b.log"
EXPORT_KEY = "incremental/2025/01/06/2025-01-06T10:00:00.000-a.json.gz"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, tmp_path, folder, out):
    """Yield a CLI runner that replaces uppercase placeholders with test paths and a table name."""
    logs_dir = tmp_path / "logs"
    names_path = tmp_path / "names.csv.gz"
    queue_dir = tmp_path / "queue"
    linux_agent = bundler_agent(platform="x86_64-pc-linux-gnu")
    write_log(
        logs_dir / OBJECT_KEY,
        [make_request(user_agent=linux_agent), download("a-b-1.0")],
    )
    explicit_download = download(
        "c-d-2", gem="c-d", version="2", platform="ruby", user_agent="/odd"
    )
    write_log(logs_dir / LEGACY_KEY, [explicit_download])
    write_log(names_path, ["full_name,name_length,version_length", "a-b-1.0,3,3"])
    payload = make_payload(
        [event(OBJECT_KEY), event(LEGACY_KEY, "ObjectRestore:Completed")]
    )
    delivery = {
        "delivery_id": 1,
        "received_at": "2025-01-06T11:00:00Z",
        "payload": payload,
    }
    write_log(queue_dir / "1.json", [delivery])
    placeholders = {
        "LOGS": logs_dir,
        "NAMES": names_path,
        "QUEUE": queue_dir,
        "STATE": folder.path,
        "OUT": out,
    }
    placeholders["TABLE"] = f"logs_{uuid4().hex}"

    def run_command(command, *extra_args):
        main(
            [*(str(placeholders.get(arg, arg)) for arg in command.split()), *extra_args]
        )

    with settings(spark, RUNTIME_CONFIG):
        yield run_command


def test_stats_requires_salvage_for_corrupt_files(spark, run, tmp_path, out):
    (tmp_path / "logs" / "damaged.log.gz").write_bytes(b"no gzip data at all")
    with pytest.raises(Py4JJavaError, match="damaged.log.gz"):
        run("stats LOGS --output", str(tmp_path / "failed"))
    write_truncated_log(tmp_path / "logs" / "cut.log.gz")
    run("stats LOGS --output OUT --salvage")
    report = json.loads((out / "report.json").read_text())
    assert report["stats"]["2025-01-06"]["bundler"] == {
        "2.5.0": {"total": 1, "unique": 1}
    }
    assert (
        collect_rows(spark.read.parquet(f"{out}/quarantine"), "fault")
        == [("corrupt",)] * 2
    )


def test_stats_reports_unknown_agents(spark, run, out):
    run("stats LOGS --output OUT --unknown")
    assert collect_rows(spark.read.text(f"{out}/report")) == [("/odd",)]


def test_export(spark, run, out):
    run("export LOGS --names NAMES --output OUT --gzip --strict")
    assert collect_rows(spark.read.json(str(out)), "gem", "version") == [
        ("a-b", "1.0"),
        ("c-d", "2"),
    ]


def test_histograms(run, out):
    run("histograms LOGS --output OUT")
    assert json.loads((out / "histograms.json").read_text())["platforms"] == {
        "linux": 1
    }


def test_notified_stats_defers_corrupt_object_until_retry(spark, run, tmp_path, out):
    write_truncated_log(tmp_path / "logs" / OBJECT_KEY)
    common_args = "--logs LOGS --destination OUT --state STATE"
    run(f"notified-stats QUEUE {common_args} --allow-backfill")
    assert {path.name: path.read_text() for path in out.rglob("*.json")} == {
        "2017-06-05T05:00:00.000-b.log.json": "{}"
    }
    write_log(tmp_path / "logs" / OBJECT_KEY, [make_request()])
    run(f"retry-stats {common_args} --output", str(tmp_path / "left"))
    assert len(list(out.rglob("*.json"))) == 2
    assert spark.read.csv(str(tmp_path / "left"), header=True).isEmpty()


def test_every_failed_object_is_listed(spark, run, tmp_path):
    missing_object_events = [
        event(f"fastly_json/lost/{n}.log", "ObjectRestore:Completed")
        for n in range(300)
    ]
    write_log(
        tmp_path / "queue" / "2.json",
        [{"delivery_id": 2, "payload": make_payload(missing_object_events)}],
    )
    for command in ("backfill QUEUE", "retry-export"):
        failures_path = str(tmp_path / command)
        options = "--logs LOGS --names NAMES --destination OUT --state STATE --output"
        run(f"{command} {options}", failures_path)
        assert (
            collect_rows(spark.read.csv(failures_path, header=True), "reason")
            == [("missing",)] * 300
        )


def test_new_and_restored_objects_are_exported_separately(spark, run, tmp_path, out):
    common_args = "QUEUE --logs LOGS --names NAMES --destination OUT --state"
    run(f"notified-export {common_args} STATE")
    assert [path.name for path in out.iterdir()] == ["incremental"]
    run(
        f"backfill {common_args}",
        f"{tmp_path}/backfill-state",
        "--output",
        f"{tmp_path}/failed",
    )
    assert json.loads(gzip.decompress((out / EXPORT_KEY).read_bytes()))["gem"] == "a-b"
    assert len(list((out / "backfill/2017/06/05").iterdir())) == 1
    run("load-downloads OUT --state", str(tmp_path / "table"))
    assert read_downloads(RunFolder(spark, str(tmp_path / "table"))).count() == 2


@pytest.mark.parametrize(
    ("line", "stored", "count"),
    [
        ("ledger QUEUE", notified.stored_ledger, 2),
        ("watch-stats LOGS", incremental.stored_daily_stats, 5),
        ("watch-hours LOGS", client_stats.stored_hourly_counts, 3),
        (
            "watch-first-seen LOGS",
            lambda folder: folder.read(client_stats.ANNOUNCEMENTS),
            5,
        ),
        ("watch-estimates LOGS", client_stats.stored_client_estimates, 3),
        ("watch-commands LOGS", commands.stored_command_runs, 1),
        (
            "watch-downloads LOGS --names NAMES",
            lambda folder: downloads.read_accepted_downloads(folder.spark, folder.path),
            2,
        ),
        ("load-requests LOGS", incremental.request_table, 3),
        ("load-stats LOGS", incremental.stored_daily_stats, 5),
        (
            "load-counters LOGS --names NAMES",
            lambda folder: folder.read(incremental.COUNTERS),
            2,
        ),
    ],
)
def test_stateful_commands_persist_tables(run, folder, line, stored, count):
    run(f"{line} --state STATE")
    assert stored(folder).count() == count


@pytest.mark.parametrize(
    ("line", "table", "count"),
    [
        ("validate LOGS", "quarantine", 0),
        ("list LOGS --prefix fastly_json/2025/ --state STATE", "", 1),
        ("decode LOGS", "kind=accepted", 3),
        ("manifest QUEUE --strict", "events", 2),
        ("check-names LOGS --names NAMES --strict", "", 0),
        ("rollups LOGS --table TABLE --rate 1 --download-host index.example", "", 8),
        ("sample-requests LOGS --table TABLE --rate 1", "year=2025/month=01/day=06", 3),
    ],
)
def test_commands_write_parquet(spark, run, out, line, table, count):
    run(f"{line} --output OUT")
    assert spark.read.parquet(str(out / table)).count() == count


def test_refreshed_names_are_published(spark, run, out):
    run("refresh-names LOGS --names NAMES --state STATE --output OUT")
    published_df = read_name_csv(spark, str(out)).drop("line_no")
    assert collect_rows(published_df) == [("a-b-1.0", 3, 3), ("c-d-2", 3, 1)]


def test_sql(spark, run, out):
    nested_columns = "split('a b', ' ') AS `a.b`, map('k', 1) AS m, named_struct('x', 2) AS s, NULL AS nil"
    statement = f"SELECT count(*) AS n, {nested_columns} FROM IDENTIFIER(:logs)"
    run("sql --table TABLE --output OUT LOGS", statement)
    output_df = spark.read.csv(str(out), header=True, escape='"')
    assert collect_rows(output_df) == [("3", '["a","b"]', '{"k":1}', '{"x":2}', None)]


@pytest.mark.parametrize(
    ("line", "keys"),
    [
        ("missing-stats LOGS", [LEGACY_KEY, OBJECT_KEY]),
        ("sample-files LOGS --start 2017-06-05 --run-date 2017-06-05", [LEGACY_KEY]),
    ],
)
def test_listing_commands_write_object_keys(spark, run, out, line, keys):
    run(f"{line} --output OUT")
    assert collect_rows(spark.read.csv(str(out), header=True), "object_key") == [
        (key,) for key in keys
    ]


def test_inventory_counts_empty_objects(spark, run, tmp_path, out):
    write_log(tmp_path / "logs" / "fastly_json/2017-06-06.log", [])
    run("inventory LOGS --state STATE --output OUT")
    assert collect_rows(
        spark.read.csv(str(out), header=True), "kind", "year", "objects"
    ) == [
        ("ignored", None, "0"),
        ("month", "2017", "2"),
        ("month", "2025", "1"),
        ("total", None, "3"),
    ]


def test_plans_are_listed_and_run_by_name(spark, run, out, data_dir, capsys):
    run("plans")
    assert "\noutput_keys: " in capsys.readouterr().out
    run("plan --output OUT output_keys", data_dir)
    assert spark.read.parquet(str(out)).columns == [
        "object_key",
        "stats_key",
        "export_key",
    ]
