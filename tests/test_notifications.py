"""Tests for notifications and the jobs they trigger. The malformed payloads are synthetic."""

import gzip
import json
from functools import partial

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from edgetally.jobs.object_exports import (
    read_backfilled_releases,
    get_export_outcomes,
    run_backfill,
)
from edgetally.jobs.object_stats import (
    read_quarantined_lines,
    read_object_stats,
    get_unreadable_objects,
)
from edgetally.operators.notifications import (
    build_manifest,
    dead_letter_events,
    parse_deliveries,
)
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
    write_log,
)

RESTORE_EVENT = "ObjectRestore:Completed"


def make_deliveries(*payloads, first=1):
    return [
        (n, utc(f"2025-01-06 10:00:{n:02}"), payload)
        for n, payload in enumerate(payloads, first)
    ]


def key(name):
    return f"fastly_json/2025/{name}.log.gz"


def read_output_files(root):
    return {
        str(path.relative_to(root)): path.read_bytes() for path in root.rglob("*.json*")
    }


@pytest.fixture
def read_lines(tmp_path):
    return partial(read_object_lines, root=str(tmp_path / "logs"))


def test_maps_events_to_actions(spark):
    cases = [
        (event("a%20b+c%2525%"), "a b+c%25%", "incremental"),
        (event("k", RESTORE_EVENT), "k", "backfill"),
        (event("k", None), "k", "skipped"),
        (event("k", 7), "k", "skipped"),
        (event(None, "ObjectRemoved:Delete"), None, "unexpected"),
        (event("k", "ObjectCreated:put"), "k", "unexpected"),
        (event("%FF", bucket=None), None, "skipped"),
        (event(5), None, "skipped"),
        (event("%FF"), None, "bad_key"),
        (None, None, "skipped"),
        ("text", None, "skipped"),
    ]
    deliveries_df = make_df(
        spark,
        "notifications",
        make_deliveries(make_payload([], [record for record, *_ in cases])),
    )
    actual = collect_rows(
        build_manifest(parse_deliveries(deliveries_df)),
        "outer_pos",
        "inner_pos",
        "object_key",
        "action",
    )
    assert actual == [
        (2, position, *expected) for position, (_, *expected) in enumerate(cases, 1)
    ]


def test_parses_full_s3_event_record(spark):
    identity = {"principalId": "SOMEONE"}
    record = {
        "eventVersion": "2.0",
        "eventSource": "aws:s3",
        "awsRegion": "xx-north-1",
        "eventTime": "2025-01-06T10:00:00.000Z",
        "eventName": "ObjectCreated:Put",
        "userIdentity": identity,
        "requestParameters": {"sourceIPAddress": "192.0.2.7"},
        "responseElements": {"x-amz-request-id": "R1", "x-amz-id-2": "R2/+="},
        "s3": {
            "s3SchemaVersion": "1.0",
            "configurationId": "on-upload",
            "bucket": {
                "name": "logs.example",
                "ownerIdentity": identity,
                "arn": "arn:logs.example",
            },
            "object": {"key": "a.log", "size": 512, "eTag": "e1", "sequencer": "0A"},
        },
    }
    events_df = parse_deliveries(
        make_df(spark, "notifications", make_deliveries(make_payload([record])))
    )
    assert collect_rows(
        events_df, "bucket", "object_key", "action", "etag", "sequencer", "fault"
    ) == [("logs.example", "a.log", "incremental", "e1", "0A", None)]


def test_dead_letters_malformed_input_but_not_empty_input(spark):
    valid_payload = make_payload([event("k")])
    payloads = [
        make_payload(),
        make_payload([]),
        valid_payload[:-1],
        '{"Records":"[]"}',
        make_payload("test", [event("k")]),
    ]
    events_df = parse_deliveries(
        make_df(spark, "notifications", make_deliveries(*payloads)), strict=True
    )
    assert collect_rows(build_manifest(events_df), "delivery_id", "outer_pos") == [
        (5, 2)
    ]
    assert collect_rows(
        dead_letter_events(events_df), "delivery_id", "fault", "text"
    ) == [
        (3, "unreadable_payload", payloads[2]),
        (4, "unreadable_payload", payloads[3]),
        (5, "unreadable_message", "test"),
    ]


def test_dead_letters_contain_only_the_invalid_record(spark):
    payloads = [make_payload([event("k"), event("%FF")]), '{"Records":[{"Sns":7}]}']
    dead_letters = collect_rows(
        dead_letter_events(
            parse_deliveries(
                make_df(spark, "notifications", make_deliveries(*payloads))
            )
        )
    )
    assert [json.loads(text) for *_, text in dead_letters] == [event("%FF"), {"Sns": 7}]


@pytest.mark.parametrize("faulty", [event("k", "ObjectRemoved:Delete"), event("%FF")])
def test_strict_mode_rejects_invalid_events(spark, faulty):
    deliveries_df = make_df(
        spark, "notifications", make_deliveries(make_payload([faulty]))
    )
    with pytest.raises(PySparkException, match="strict mode rejects"):
        build_manifest(parse_deliveries(deliveries_df, strict=True)).count()


def test_stats_documents_update_when_objects_change(
    spark, tmp_path, folder, read_lines
):
    write_log(tmp_path / "logs" / key("a"), [make_request(), make_request(), "junk"])
    write_log(tmp_path / "logs" / key("b"), [make_request()])
    write_log(tmp_path / "logs" / key("old"), [make_request()])
    source = ManualStream(spark, tmp_path, "notifications")
    output_dir = tmp_path / "out"
    job = notified.object_stats(source.stream, read_lines, folder, str(output_dir))
    events = [
        event(key("a")),
        event(key("b")),
        event(key("gone")),
        event(key("old"), RESTORE_EVENT),
    ]

    source.deliver(
        job, make_deliveries(make_payload(events, [event("%FF")]), make_payload(events))
    )
    document = json.loads(
        read_output_files(output_dir)["fastly_stats/2025/a.log.gz.json"]
    )
    assert document["2025-01-06"]["ruby"] == {"3.3.0": {"total": 2, "unique": 1}}

    write_log(tmp_path / "logs" / key("b"), [make_request(request_path="/other")])
    with stops_before_commit(), pytest.raises(StreamingQueryException):
        source.deliver(job, make_deliveries(make_payload(events), first=3))
    source.deliver(job)
    assert (
        len(read_output_files(output_dir)) == 2
        and read_output_files(output_dir)["fastly_stats/2025/b.log.gz.json"] == b"{}"
    )
    stats_df = read_object_stats(folder).filter("field = 'ruby'")
    assert collect_rows(stats_df, "object_key", "total") == [(key("a"), 2)]
    assert collect_rows(dead_letter_events(folder.read(notified.EVENTS)), "fault") == [
        ("bad_key",)
    ]
    quarantined_df = read_quarantined_lines(folder).filter("line_no > 0").drop("run")
    assert collect_rows(quarantined_df) == [(key("a"), 3, "not_json", "junk")] * 2
    assert collect_rows(get_unreadable_objects(folder)) == [(key("gone"), "missing")]


def test_exports_are_atomic_per_object(spark, tmp_path, folder, read_lines):
    logs = {
        key("large"): [download(f"a-{number}") for number in range(10_000)],
        key("fatal"): [download("a-1"), download("unknown"), "junk"],
        key("quiet"): [make_request()],
        key("cut"): [download("a-1")],
        "fastly_json/short.log.gz": [download("a-1")],
    }
    for name, lines in logs.items():
        write_log(tmp_path / "logs" / name, lines)
    truncated_path = tmp_path / "logs" / key("cut")
    truncated_path.write_bytes(truncated_path.read_bytes()[:-4])
    source = ManualStream(spark, tmp_path, "notifications")
    output_dir = tmp_path / "out"
    job = notified.object_exports(
        source.stream,
        read_lines,
        make_name_table(spark),
        folder,
        str(output_dir),
        allow_backfill=True,
    )
    source.deliver(
        job,
        make_deliveries(
            make_payload([*map(event, logs), event(key("quiet"), RESTORE_EVENT)])
        ),
    )

    columns = (
        "object_key",
        "action",
        "status",
        "first_fatal_line",
        "downloads",
        "response_bytes",
    )
    assert collect_rows(get_export_outcomes(folder), *columns) == [
        (key("cut"), "incremental", "failed", 0, 0, 0),
        (key("fatal"), "incremental", "failed", 2, 0, 0),
        (key("large"), "incremental", "written", None, 10_000, 10_000_000),
        (key("quiet"), "backfill", "written", None, 0, 0),
        (key("quiet"), "incremental", "written", None, 0, 0),
        ("fastly_json/short.log.gz", "incremental", "failed", None, 0, 0),
    ]
    exports = {
        name: gzip.decompress(content)
        for name, content in read_output_files(output_dir).items()
    }
    large_export_lines = exports.pop("incremental/2025/large.json.gz").splitlines()
    assert [json.loads(line)["version"] for line in large_export_lines] == list(
        map(str, range(10_000))
    )
    assert exports == {
        "backfill/2025/quiet.json.gz": b"",
        "incremental/2025/quiet.json.gz": b"",
    }


def test_backfill_resumes_and_retries_only_failed_objects(
    spark, tmp_path, folder, read_lines
):
    for name in ("a-1", "b-1", "new-1", "c-d-1"):
        write_log(tmp_path / "logs" / key(name), [download(name)])
    restore_events = [
        event(key(name), RESTORE_EVENT) for name in ("a-1", "a-1", "b-1", "c-d-1")
    ]
    deliveries_df = make_df(
        spark,
        "notifications",
        make_deliveries(make_payload([*restore_events, event(key("new-1"))])),
    )
    output_dir, requested_keys = tmp_path / "out", []

    def spy_read_lines(keys_df):
        requested_keys.extend(name for name, in collect_rows(keys_df))
        return read_lines(keys_df)

    def backfill(names):
        requested_keys.clear()
        outcomes_df = run_backfill(
            deliveries_df,
            spy_read_lines,
            make_name_table(spark, names),
            folder,
            str(output_dir),
            2,
        )
        return [
            status for _, status in collect_rows(outcomes_df, "object_key", "status")
        ]

    with stops_before_commit(), pytest.raises(InterruptedError):
        backfill([])
    assert backfill([]) == ["written", "written", "failed"]
    assert sorted(requested_keys) == [key("a-1"), key("b-1"), key("c-d-1")]
    files_before_retry = read_output_files(output_dir)
    assert sorted(files_before_retry) == [
        "backfill/2025/a-1.json.gz",
        "backfill/2025/b-1.json.gz",
    ]
    assert backfill([("c-d-1", 3, 1)]) == ["written"] * 3
    assert requested_keys == [key("c-d-1")]
    assert files_before_retry.items() < read_output_files(output_dir).items()
    assert collect_rows(
        read_backfilled_releases(folder), "export_key", "gem", "downloads"
    ) == [
        (name, json.loads(gzip.decompress(content))["gem"], 1)
        for name, content in sorted(read_output_files(output_dir).items())
    ]


def test_ledger_keeps_latest_etag_when_stale_event_is_redelivered(
    spark, tmp_path, folder
):
    old_event = event("k", eTag="old", sequencer="FF")
    new_event = event("k", eTag="new", sequencer="0A0")
    source = ManualStream(spark, tmp_path, "notifications")
    job = notified.object_ledger(source.stream, folder)
    source.deliver(job, make_deliveries(make_payload([old_event, new_event]), first=5))
    with stops_before_commit(), pytest.raises(StreamingQueryException):
        source.deliver(
            job,
            make_deliveries(
                make_payload([event("k", eTag="none")]),
                make_payload([old_event]),
                first=9,
            ),
        )
    source.deliver(
        job, make_deliveries(make_payload([event("k", RESTORE_EVENT)], [old_event]))
    )
    assert collect_rows(notified.stored_ledger(folder)) == [
        ("k", "backfill", 1, 0, utc("2025-01-06 10:00:01"), None),
        ("k", "incremental", 5, 2, utc("2025-01-06 10:00:01"), "new"),
    ]
