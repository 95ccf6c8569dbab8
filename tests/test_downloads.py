"""Tests for gem name resolution and the download export."""

import gzip
import json

import pytest
from pyspark.errors import PySparkException

from edgetally.jobs.export import quarantine_path, run_export, run_export_with_lineage
from edgetally.jobs.names import check_names, run_name_refresh
from edgetally.operators.downloads import extract_downloads
from edgetally.operators.export import DOCUMENT_SCHEMA, flatten_documents
from edgetally.plans.duckdb_sql import statement
from edgetally.plans.raw_logs import download_json_lines
from edgetally.sources.name_table import read_name_csv
from tests.support import (
    assert_rows_equal,
    bundler_agent,
    compact,
    download,
    make_line_table,
    make_log_table,
    make_name_table,
    make_request,
    collect_rows,
    run_duckdb,
)

NAMES = [
    ("diff-lcs-1.3", 1, 1),
    ("diff-lcs-1.3", 8, 3),
    ("native-1.0-x86_64-linux", 6, 3),
    ("é-x-1.0", 4, 3),
    ("a-1-", 1, 1),
    ("one-hyphen", 0, 0),
    ("left-out-1", 0, 0),
    ("too-long-1", 8, 2),
    ("é-cut-1", 1, 3),
    ("a-é-1", 2, 3),
    ("a-1é-x", 1, 1),
]
NULL_RELEASE = (None, None, None)
RESOLUTION_CASES = [
    (
        download("x-y-z", gem="g", version="v", platform="p"),
        ("explicit", "g", "v", "p"),
    ),
    (download("a-1", gem="a", version="", platform=None), ("partial", *NULL_RELEASE)),
    (download("a-1", gem="", response_status="+0304"), ("hyphen", "a", "1", "ruby")),
    (download("-"), ("hyphen", "", "", "ruby")),
    (download("one-hyphen"), ("hyphen", "one", "hyphen", "ruby")),
    (download("diff-lcs-1.3"), ("lookup", "diff-lcs", "1.3", "ruby")),
    (download("native-1.0-x86_64-linux"), ("lookup", "native", "1.0", "x86_64-linux")),
    (download("é-x-1.0"), ("lookup", "é-x", "1.0", "ruby")),
    (download("a-1-"), ("lookup", "a", "1", "")),
    (download("left-out-1"), ("dropped", *NULL_RELEASE)),
    (download("Diff-lcs-1.3", response_status="304"), ("dropped", *NULL_RELEASE)),
    (download("nohyphen"), ("unknown", *NULL_RELEASE)),
    (download("too-long-1"), ("bad_lengths", *NULL_RELEASE)),
    (download("é-cut-1"), ("bad_lengths", *NULL_RELEASE)),
    (download("a-é-1"), ("bad_lengths", *NULL_RELEASE)),
    (download("a-1é-x"), ("bad_lengths", *NULL_RELEASE)),
]
NOT_DOWNLOADS = [
    download(""),
    download("a\n-1"),
    download("a-1", response_status="206"),
    download("a-1", response_status=" 200"),
    download("a-1", response_status=None),
    make_request(request_path="/gems/a-1.gem\n"),
    make_request(request_path="/GEMS/a-1.gem"),
    make_request(request_path=None),
]


def check_outcomes(spark):
    requests = [
        row | {"cache_hits": index} for index, (row, _) in enumerate(RESOLUTION_CASES)
    ]
    result_df = extract_downloads(
        make_log_table(spark, requests + NOT_DOWNLOADS), make_name_table(spark, NAMES)
    )
    actual = collect_rows(
        result_df, "cache_hits", "outcome", "gem", "version", "platform"
    )
    assert [row[1:] for row in actual] == [outcome for _, outcome in RESOLUTION_CASES]


def test_name_resolution_outcomes(spark):
    check_outcomes(spark)


def test_name_resolution_outcomes_without_broadcast_join(spark, no_broadcasts):
    check_outcomes(spark)


def test_exported_document_matches_exact_json(spark, tmp_path):
    agent = "Ruby, RubyGems/2.7.6 x86_64-linux Ruby/2.4.4 (2018-03-28 patchlevel 296)"
    line = download(
        "diff-lcs-1.3", user_agent=agent, tls=..., client_city='"user_agent":true\x1b'
    )
    run_export_with_lineage(
        make_line_table(spark, [line]), make_name_table(spark, NAMES), str(tmp_path)
    )
    assert collect_rows(spark.read.text(f"{tmp_path}/documents")) == [
        (
            '{"timestamp":"2025-01-06 10:00:00","request_path":"/gems/diff-lcs-1.3.gem",'
            '"request_query":"","user_agent":{"agent_name":"rubygems","agent_version":"2.7.6",'
            '"rubygems":"2.7.6","ruby":"2.4.4",'
            '"platform":{"cpu":"x86_64","os":"linux","version":null}},"tls_cipher":"AES",'
            '"time_elapsed":3,"client_continent":"EU","client_country":"Examplia",'
            r'"client_region":"EX","client_city":"\"user_agent\":true\u001b",'
            '"client_latitude":"1.5","client_longitude":"-2.5","client_timezone":"100",'
            '"client_connection":"cable","request":"GET","request_host":"index.example",'
            '"request_bytes":300,"http2":false,"tls":null,"tls_version":"TLSv1.3",'
            '"response_status":200,"response_text":"OK","response_bytes":1000,'
            '"response_cache":"HIT","cache_state":"HIT","cache_lastuse":0.5,"cache_hits":7,'
            '"server_region":"North","server_datacenter":"AAA","gem":"diff-lcs","version":"1.3",'
            '"platform":"ruby"}',
        )
    ]


def test_user_agent_json_null_handling_per_nesting_level(spark, tmp_path):
    bundler_fields = {
        "agent_name": "bundler",
        "agent_version": "2.5.0",
        "bundler": "2.5.0",
    }
    bundler_fields |= {"rubygems": "3.5.0", "ruby": "3.3.0"}
    java_platform = {"cpu": None, "os": "java", "version": None}
    expected = {
        " unrecognised": None,
        '"platform":true': {"agent_name": '"platform":true'},
        bundler_agent(platform="", rest=""): bundler_fields
        | {"platform": None, "command": ""},
        bundler_agent(platform="java", rest="a ci/"): (
            bundler_fields | {"platform": java_platform, "command": "a", "ci": ""}
        ),
    }
    lines_df = make_line_table(
        spark, [download("a-1", user_agent=agent) for agent in expected]
    )
    actual = collect_rows(
        run_export_with_lineage(lines_df, make_name_table(spark), str(tmp_path))
    )
    assert [row[2] for row in actual] == list(map(compact, expected.values()))
    assert [json.loads(row[3])["user_agent"] for row in actual] == list(
        expected.values()
    )


def test_json_documents_match_duckdb_export(spark, data_dir):
    documents_df = download_json_lines(spark, data_dir)
    assert documents_df.filter("NOT contains(json_line, user_agent_json)").isEmpty()
    parsed_df = documents_df.selectExpr(
        f"from_json(json_line, '{DOCUMENT_SCHEMA}') AS row"
    )
    expected = run_duckdb(data_dir, statement("download_export"))
    assert_rows_equal(flatten_documents(parsed_df.select("row.*")).toArrow(), expected)


def test_export_is_gzipped_and_omits_client_ips(spark, tmp_path):
    lines = [download("a-1")] * 2 + [
        make_request(),
        download("left-out-1"),
        download("x"),
        "junk",
    ]
    names_df = make_name_table(spark, NAMES)
    result_df = run_export(
        make_line_table(spark, lines), names_df, f"{tmp_path}/out", gzip=True
    )
    assert (
        collect_rows(result_df, "gem", "ua_cpu", "ua_os")
        == [("a", "x86_64", "linux")] * 2
    )
    files = (path for path in (tmp_path / "out").rglob("*") if path.suffix != ".crc")
    text = b"".join(gzip.decompress(path.read_bytes()) for path in files).decode()
    assert spark.read.json(f"{tmp_path}/out").count() == 2
    assert text.count("\n") == 2 and "192.0.2.1" not in text and "command/" not in text
    quarantine_df = spark.read.json(quarantine_path(f"{tmp_path}/out"))
    assert collect_rows(quarantine_df, "line_no", "fault") == [
        (5, "unknown"),
        (6, "not_json"),
    ]


def test_strict_modes_fail_on_fatal_names_only(spark, tmp_path):
    names_df = make_name_table(spark, NAMES)
    dropped = download("left-out-1")
    fatal = download("too-long-1")
    run_export(
        make_line_table(spark, [dropped]), names_df, f"{tmp_path}/sound", strict=True
    )
    assert collect_rows(
        check_names(make_log_table(spark, [dropped]), names_df, strict=True), "fatal"
    ) == [(False,)]
    with pytest.raises(PySparkException, match="bad_lengths"):
        run_export(
            make_line_table(spark, [fatal]), names_df, f"{tmp_path}/faulty", strict=True
        )
    with pytest.raises(PySparkException, match="too-long-1"):
        check_names(make_log_table(spark, [fatal]), names_df, strict=True).count()


def test_name_refresh_upserts_most_frequent_lengths_idempotently(
    spark, folder, tmp_path
):
    def make_explicit_download(full_name, gem, version, platform="ruby"):
        return download(full_name, gem=gem, version=version, platform=platform)

    downloads = [
        make_explicit_download("a-b-1", "a", "b-1"),
        *[make_explicit_download("a-b-1", "a-b", "1")] * 2,
        make_explicit_download("é-2-java", "é", "2", "java"),
        make_explicit_download("é-2-java", "é-2", "java"),
        make_explicit_download("left-out-1", "left-out", "1"),
        make_explicit_download("other-name-1", "wrong", "1"),
        make_explicit_download("x" * 256 + "-1", "x" * 256, "1"),
    ]
    logs_df = make_log_table(spark, downloads)
    existing_names_df = make_name_table(spark, [("a-b-1", 1, 3), ("left-out-1", 0, 0)])
    expected_lengths = [("a-b-1", 3, 1), ("left-out-1", 0, 0), ("é-2-java", 2, 1)]
    for csv_dir, changes in (
        ("first", ["updated", "kept", "inserted"]),
        ("second", ["kept"] * 3),
    ):
        refreshed_df = run_name_refresh(
            logs_df, existing_names_df, folder, f"{tmp_path}/{csv_dir}"
        )
        assert collect_rows(refreshed_df) == [
            (*entry, change) for entry, change in zip(expected_lengths, changes)
        ]
        assert (
            collect_rows(read_name_csv(spark, f"{tmp_path}/{csv_dir}").drop("line_no"))
            == expected_lengths
        )
