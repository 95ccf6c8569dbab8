"""Tests for raw log line validation. The malformed lines are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from edgetally.functions.line_layout import line_signature
from edgetally.jobs.validation import run_decoding, run_validation
from edgetally.operators.decode import (
    decode_for_export,
    decode_for_stats,
    find_invalid_lines,
)
from edgetally.operators.quality import schema_drift
from edgetally.schemas import LOG_COLUMNS
from tests.support import (
    OBJECT_KEY,
    compact,
    make_line_table,
    make_request,
    collect_rows,
)

VALID_LINE = compact(make_request())


def make_line_with_raw_value(field, raw_value):
    return compact(make_request(**{field: "@"})).replace('"@"', raw_value)


NOT_JSON = [
    "",
    " ",
    "null",
    "[]",
    '"text"',
    f"[{VALID_LINE}]",
    VALID_LINE[:-1],
    VALID_LINE[9:],
    VALID_LINE + VALID_LINE,
    f"{VALID_LINE},{VALID_LINE}",
    f"{VALID_LINE},1]",
    f"{VALID_LINE}]",
    f"{VALID_LINE} x",
    f"<134>{VALID_LINE}",
    f"\ufeff{VALID_LINE}",
    VALID_LINE.replace('"', "'"),
    VALID_LINE[:-1] + ",}",
    VALID_LINE[:-1] + ',"tls":true}',
    VALID_LINE[:-1] + ',"x":1,"\\u0078":2}',
    VALID_LINE[:-1] + ',"x":1,"y":{},"x":"again"}',
    VALID_LINE[:-1] + ',"x":{"a":[1,]}}',
    VALID_LINE[:-1] + ',"x":{"a" 1}}',
    VALID_LINE[:-1] + ',"x":[{"a":1}}}',
    VALID_LINE[:-1] + ',"x":01}',
    make_line_with_raw_value("cache_lastuse", "NaN"),
    make_line_with_raw_value("cache_lastuse", ".5"),
    make_line_with_raw_value("cache_hits", "007"),
    make_line_with_raw_value("client_city", '"a\tb"'),
    make_line_with_raw_value("client_city", '"a\\qb"'),
]
BAD_STATUSES = ["65536", '"65536"', "200.0", '" 200"', '"-200"', '""', "-0", "true"]
EXPECTED_FAULTS = {
    **dict.fromkeys(NOT_JSON, ("not_json", "not_json")),
    "{}": ("missing_field", "missing_field"),
    compact(make_request(user_agent=None)): ("missing_field", "missing_field"),
    compact(make_request(user_agent=..., tls_cipher=5)): (
        "missing_field",
        "missing_field",
    ),
    compact(make_request(cache_hits=..., tls_cipher=5)): ("bad_type", "missing_field"),
    compact(make_request(http2=None)): (None, "missing_field"),
    compact(make_request(request_query=[])): ("bad_type", "bad_type"),
    compact(make_request(user_agent={"a": "b"})): ("bad_type", "bad_type"),
    compact(make_request(timestamp=True)): ("bad_type", "bad_type"),
    compact(make_request(client_ip=None)): ("bad_type", None),
    compact(make_request(client_ip=7, request_path="/other")): ("bad_type", None),
    compact(make_request(timestamp="2025-01-0", client_ip="x")): (
        "short_timestamp",
        None,
    ),
    compact(make_request(timestamp="")): ("short_timestamp", None),
    compact(make_request(timestamp="ééééééééé")): ("short_timestamp", None),
    compact(make_request(client_ip="")): ("bad_address", None),
    compact(make_request(client_ip="192.0.2")): ("bad_address", None),
    **{
        make_line_with_raw_value(field, raw_value): (None, "bad_type")
        for field, raw_values in {
            "cache_hits": [
                '"7"',
                "7.0",
                "7e0",
                "-1",
                "-0",
                " -0 ",
                "4294967296",
                "9" * 50,
                "true",
            ],
            "response_status": BAD_STATUSES,
            "cache_lastuse": ['"0.5"', "false", "[1]"],
            "http2": ["0", '"false"'],
            "tls": ["1", '"true"'],
            "client_latitude": ["1.5"],
            "gem": ["1", "{}", '{"a":1,"a":2}'],
        }.items()
        for raw_value in raw_values
    },
}
ACCEPTED_LINES = [
    VALID_LINE,
    f" \t{VALID_LINE}\r",
    compact(
        make_request(
            client_ip=..., tls=..., client_latitude=None, client_longitude="", gem=None
        )
    ),
    compact(make_request(request_path="/other", timestamp="", client_ip="nonsense")),
    compact(make_request(trace={"request_path": 1, "cache_hits": -1})),
    compact(
        make_request(tls_servername="index.example", hops=-1.5e30, via=None, warm=True)
    ),
    *(
        make_line_with_raw_value("trace", raw_value)
        for raw_value in ('{"a":1,"a":[{"b":"}","b":2}]}', "9" * 1200)
    ),
    make_line_with_raw_value("trace", '[{"a":' * 550 + "1" + "}]" * 550),
    compact(make_request(client_city='"cache_hits":-0,')),
    make_line_with_raw_value("cache_hits", "4294967295"),
    *(
        make_line_with_raw_value("response_status", raw_value)
        for raw_value in ("200", "0", '"+0200"', '"65535"')
    ),
    *(
        make_line_with_raw_value("cache_lastuse", raw_value)
        for raw_value in ("3", "-0", "1e-0", "1.5E3", "0." + "1" * 60)
    ),
]


def test_validation_reports_first_fault_per_line(spark):
    lines_df = make_line_table(spark, [*EXPECTED_FAULTS, *ACCEPTED_LINES])
    actual = collect_rows(
        find_invalid_lines(lines_df), "line", "stats_fault", "export_fault"
    )
    assert {
        line: (stats_fault, export_fault) for line, stats_fault, export_fault in actual
    } == EXPECTED_FAULTS


def test_decoders_report_same_faults_as_validation(spark):
    expected = dict.fromkeys(ACCEPTED_LINES, (None, None)) | EXPECTED_FAULTS
    lines_df = make_line_table(spark, expected)
    stats_faults = dict(collect_rows(decode_for_stats(lines_df), "line", "stats_fault"))
    export_faults = dict(
        collect_rows(decode_for_export(lines_df), "line", "export_fault")
    )
    assert {
        line: (stats_faults[line], export_faults[line]) for line in expected
    } == expected


@pytest.mark.parametrize(
    "spell",
    [compact, json.dumps, lambda record: compact(dict(sorted(record.items())))],
    ids=["usual layout", "spaces and escapes", "other order"],
)
def test_decoded_values_are_independent_of_json_formatting(spark, spell):
    requests = [
        make_request(),
        make_request(request_query='a:[1]&b={"c":2}' + "1" * 400),
        make_request(
            client_city="größe 😀 $1 \x7f\u2028", request_query="", response_status=304
        ),
        make_request(
            gem="a", version="1", platform="", tls=False, http2=True, cache_lastuse=0
        ),
        make_request(
            tls=None, client_latitude=None, client_longitude=..., client_ip=...
        ),
        make_request(client_latitude="", client_ip="", cache_lastuse=1736157600.123),
        make_request(
            response_bytes=999_999_999, cache_hits=4_000_000_000, user_agent='a\n"b"'
        ),
    ]
    expected = [
        dict.fromkeys(LOG_COLUMNS)
        | record
        | {"response_status": int(record["response_status"]), "platform": None}
        for record in requests
    ]
    decoded_df = decode_for_export(
        make_line_table(spark, map(spell, requests))
    ).orderBy("line_no")
    assert decoded_df.select(*LOG_COLUMNS).toArrow().to_pylist() == expected


def test_validation_writes_quarantine_and_reasons(spark, tmp_path):
    run_validation(
        make_line_table(spark, [VALID_LINE, "junk", "", make_request(http2=...)]),
        str(tmp_path),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_rows(quarantine_df, "object_key", "line_no", "line")[0] == (
        OBJECT_KEY,
        2,
        "junk",
    )
    assert collect_rows(
        spark.read.json(str(tmp_path / "reasons")), "check", "reason", "count"
    ) == [
        ("export_fault", "missing_field", 1),
        ("export_fault", "not_json", 2),
        ("stats_fault", "not_json", 2),
    ]


def test_decoding_quarantines_rejected_lines(spark, tmp_path):
    path = str(tmp_path / "typed")
    accepted_df = run_decoding(
        make_line_table(spark, [VALID_LINE, "junk", VALID_LINE]), path
    )
    assert collect_rows(accepted_df, "line_no") == [(1,), (3,)]
    quarantine_df = spark.read.parquet(f"{path}/kind=quarantine")
    assert collect_rows(quarantine_df, "line_no", "export_fault", "line") == [
        (2, "not_json", "junk")
    ]


@pytest.mark.parametrize("job", [run_validation, run_decoding])
def test_strict_mode_error_identifies_invalid_line(spark, tmp_path, job):
    job(make_line_table(spark, [VALID_LINE]), str(tmp_path / "sound"), strict=True)
    with pytest.raises(PySparkException, match='"line_no":2.*not_json'):
        job(
            make_line_table(spark, [VALID_LINE, "junk"]),
            str(tmp_path / "faulty"),
            strict=True,
        )


def test_line_signature_preserves_fields_types_and_month(spark):
    def get_month_and_schema(line):
        record = json.loads(line, parse_int=float)
        return record["timestamp"][:7], {
            field: type(value) for field, value in record.items()
        }

    requests = [
        make_request(response_status=304, gem="a", version="", platform=None, tls=None),
        make_request(
            client_ip=..., client_latitude=None, client_longitude=..., tls=...
        ),
        make_request(timestamp="😀$1"),
        make_request(cache_hits="7"),
        make_request(),
        make_request(
            timestamp="2025-01-31 00:00:00", client_city="elsewhere", cache_lastuse=9
        ),
    ]
    lines_df = make_line_table(spark, requests)
    signatures = [
        signature
        for _, signature in collect_rows(
            lines_df.select("line_no", line_signature(lines_df.line))
        )
    ]
    assert list(map(get_month_and_schema, signatures)) == [
        get_month_and_schema(compact(record)) for record in requests
    ]
    assert signatures[-1] == signatures[-2]


def test_schema_drift_counts_top_level_fields_of_valid_json_lines(spark):
    line_prefix = '{"timestamp":"2020-05-01","a":'
    lines = [
        line_prefix + "1.5}",
        line_prefix + '"1"}',
        "{}",
        '{"timestamp":7,"b":{"c":[]},"d":null}',
        "junk",
    ]
    assert collect_rows(schema_drift(make_line_table(spark, lines))) == [
        ("", "b", "object", 1, 0.5),
        ("", "d", "null", 1, 0.5),
        ("", "timestamp", "number", 1, 0.5),
        ("2020-05", "a", "number", 1, 0.5),
        ("2020-05", "a", "string", 1, 0.5),
        ("2020-05", "timestamp", "string", 2, 1.0),
    ]
