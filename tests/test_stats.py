"""Test daily client statistics and their JSON documents."""

import json
import re
from datetime import date

import pytest
from pyspark.errors import PySparkException

from edgetally.jobs import stats
from edgetally.jobs.validation import run_request_validation
from edgetally.operators.client_stats import (
    extra_field_stats,
    merge_partials,
    rolling_clients,
)
from edgetally.operators.documents import DOCUMENT_FIELDS, render_daily_documents
from tests.support import (
    bundler_agent,
    compact,
    make_df,
    make_line_table,
    make_log_table,
    make_line_records,
    make_request,
    collect_rows,
)

CIPHER = "ECDHE-RSA-AES128-GCM-SHA256"
SAMPLE_REQUESTS = [
    make_request(timestamp="2018-04-16 04:59:59", tls_cipher=CIPHER) | overrides
    for overrides in (
        {
            "user_agent": "bundler/1.16.1 rubygems/2.6.11 ruby/2.4.1 (x86_64-pc-linux-gnu)"
            " command/install options/path 0123456789abcdef"
        },
        {"request_path": "/info/example"},
        {"request_path": "/quick/Marshal.4.8/example-1.0.gemspec.rz"},
        {"request_path": "/api/v1/dependencies", "request_query": "gems=example"},
        {
            "request_path": "/api/v1/dependencies",
            "client_ip": "192.0.2.2",
            "user_agent": (
                "Ruby, RubyGems/2.2.5 x86_64-linux Ruby/2.1.8 (2015-12-16 patchlevel 440)"
            ),
        },
    )
]


@pytest.mark.parametrize("copies", [1, 2])
def test_duplicate_requests_increase_totals_but_not_unique_clients(
    spark, tmp_path, copies
):
    stats.run_daily_stats(
        make_line_table(spark, SAMPLE_REQUESTS * copies + ["junk"]),
        str(tmp_path),
        ["a.log"],
    )
    report = json.loads((tmp_path / "report.json").read_text())
    single_client_counts = {"total": copies, "unique": 1}
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", report.pop("ran_at"))
    assert report == {
        "files": ["a.log"],
        "stats": {
            "2018-04-16": {
                "tls_cipher": {CIPHER: {"total": 2 * copies, "unique": 2}},
                "server_region": {},
                "rubygems": {
                    "2.2.5": single_client_counts,
                    "2.6.11": single_client_counts,
                },
                "bundler": {"1.16.1": single_client_counts},
                "ruby": {"2.1.8": single_client_counts, "2.4.1": single_client_counts},
                "platform": {
                    "x86_64-linux": single_client_counts,
                    "x86_64-pc-linux-gnu": single_client_counts,
                },
                "ci": {},
                "gemstash": {},
            }
        },
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_rows(quarantine_df, "fault", "line") == [("not_json", "junk")]


@pytest.mark.parametrize("days", [[], ['odd "day"!', "2025-01-02", "2025-01-01"]])
def test_report_lists_all_days_in_sorted_order(spark, tmp_path, days):
    lines_df = make_line_table(spark, [make_request(timestamp=day) for day in days])
    stats.run_daily_stats(lines_df, str(tmp_path), [])
    assert list(json.loads((tmp_path / "report.json").read_text())["stats"]) == sorted(
        days
    )


def test_strict_mode_fails_without_writing_report(spark, tmp_path):
    lines_df = make_line_table(
        spark, [make_request(), make_request(request_path="/other", tls_cipher=None)]
    )
    with pytest.raises(PySparkException, match="missing_field"):
        stats.run_daily_stats(lines_df, str(tmp_path), [], strict=True)
    assert not (tmp_path / "report.json").exists()


def test_counts_escaped_paths_and_ignores_nested_paths(spark):
    lines = [
        compact(make_request()).replace("/versions", r"\/versi\u006fns"),
        make_request(request_path="/other", trace={"request_path": "/versions"}),
    ]
    stats_df = stats.compute_daily_stats(make_line_table(spark, lines))
    assert collect_rows(stats_df.filter("field = 'tls_cipher'"), "total") == [(1,)]


def test_merge_partials_deduplicates_clients_across_objects_and_ip_formats(
    spark, tmp_path
):
    lines = [
        *make_line_records(
            [make_request(client_ip="2001:db8::1"), make_request(client_ip=...)] * 2,
            "first",
        ),
        *make_line_records(
            [
                make_request(client_ip="2001:DB8:0::01"),
                make_request(client_ip="0.0.0.0"),
            ],
            "second",
        ),
    ]
    merged_df = merge_partials(
        stats.write_partial_aggregates(
            make_df(spark, "log_lines", lines), f"{tmp_path}/p"
        )
    )
    assert collect_rows(merged_df.filter("field = 'ruby'")) == [
        ("2025-01-06", "ruby", "3.3.0", 6, 2, 2, 4)
    ]


def test_documents_sort_values_in_byte_order(spark):
    values = ["", "\x1f", '"', "%s", "10", "9", "Z", "a", "\uffee", "😀"]
    schema = (
        "day string, field string, value string, total bigint, unique_clients bigint"
    )
    stats_df = make_df(
        spark, schema, [("d", "ci", value, 12345, 1) for value in reversed(values)]
    )
    expected = dict.fromkeys(DOCUMENT_FIELDS, {})
    expected["ci"] = dict.fromkeys(values, {"total": 12345, "unique": 1})
    assert collect_rows(render_daily_documents(stats_df)) == [("d", compact(expected))]


def test_unknown_agents_are_reported_one_per_line(spark, tmp_path):
    agents = ["", " a", " a", "/b\nc", "\tknown", "known"]
    lines = [make_request(user_agent=agent, timestamp="") for agent in agents]
    lines.append(make_request(user_agent="", tls_cipher=None))
    result_df = stats.run_unknown_agents(make_line_table(spark, lines), str(tmp_path))
    assert collect_rows(result_df, "line_no", "user_agent") == list(
        enumerate(agents[:4], 1)
    )
    assert collect_rows(spark.read.text(f"{tmp_path}/report")) == [
        ("",),
        (" a",),
        (" a",),
        (r"/b\nc",),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/lines/kind=quarantine"), "line_no"
    ) == [(7,)]


def test_histogram_document_is_indented_json(spark, tmp_path):
    agents = [
        bundler_agent(
            platform="x86_64-pc-linux-gnu", rest='install options/jobs,"q",,'
        ),
        bundler_agent(platform="sparc-sun-solaris2.11", rest="exec options/jobs"),
    ]
    lines_df = make_line_table(spark, [{"user_agent": agent} for agent in agents])
    totals_df = stats.run_histograms(lines_df, str(tmp_path))
    expected = {}
    for field, value, total in collect_rows(totals_df):
        expected.setdefault(field, {})[value] = total
    assert expected["options"] == {'"q"': 1, "jobs": 2}
    assert expected["platforms"] == {"linux": 1}
    assert (tmp_path / "histograms.json").read_text() == json.dumps(
        expected, indent=2
    ) + "\n"


def test_invalid_index_requests_are_quarantined(spark, tmp_path):
    requests = [
        make_request(client_ip=None),
        make_request(user_agent=None),
        make_request(client_ip="unknown"),
        make_request(timestamp="2025-01-06T10:00:00Z"),
        make_request(request_path="/other", client_ip="unknown"),
    ]
    valid_df = run_request_validation(
        make_log_table(spark, requests), f"{tmp_path}/rejected"
    )
    assert collect_rows(valid_df, "client") == [("0.0.0.0",)]
    faults = collect_rows(spark.read.parquet(f"{tmp_path}/rejected"), "fault")
    assert faults == [("bad_address",), ("bad_timestamp",), ("missing_field",)]


def test_extra_field_stats_aggregates_arbitrary_fields(spark):
    logs_df = make_log_table(
        spark, [make_request(user_agent=bundler_agent() + " Gemstash/2.1")]
    )
    stats_df = extra_field_stats(logs_df, ["gemstash", "client_country"])
    assert collect_rows(stats_df, "field", "value") == [
        ("client_country", "Examplia"),
        ("gemstash", "2.1"),
    ]


def test_rolling_client_counts_respect_window_boundaries(spark):
    day_client_pairs = [
        (1, 1),
        (1, 2),
        (2, 2),
        (7, 3),
        (8, 3),
        (28, 4),
        (29, 4),
        (30, 2),
    ]
    logs_df = make_log_table(
        spark,
        [
            make_request(
                timestamp=f"2025-01-{day:02} 00:00:00", client_ip=f"192.0.2.{client}"
            )
            for day, client in day_client_pairs
        ],
    )
    result_df = rolling_clients(logs_df).filter("field = 'ruby'").drop("field", "value")
    expected = {
        1: (2, 2, 2),
        2: (1, 2, 2),
        7: (1, 3, 3),
        8: (1, 2, 3),
        28: (1, 1, 4),
        29: (1, 1, 3),
    }
    expected[30] = (1, 2, 3)
    assert collect_rows(result_df) == [
        (date(2025, 1, day), *counts) for day, counts in expected.items()
    ]
