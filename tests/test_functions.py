"""Tests for column functions on IP addresses, timestamps, statuses, versions, object keys and JSON."""

import ipaddress
import json
import random
from datetime import date
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql.functions import col, lit

from edgetally.functions.addresses import canonical_address
from edgetally.functions.json_text import json_quote
from edgetally.functions.keys import decode_key, export_key, object_start, stats_key
from edgetally.functions.requests import status_code
from edgetally.functions.times import utc_day, utc_hour, utc_time, utc_week
from edgetally.functions.versions import series_sort_key, version_series
from tests.support import make_df, collect_rows, settings, utc


def evaluate(spark, column_fn, inputs):
    df = make_df(spark, "text string", [(text,) for text in inputs])
    return dict(collect_rows(df, "text", column_fn(col("text")).alias("result")))


def generate_random_strings(tokens, size_limit, samples_per_size):
    rng = random.Random(3)
    return {
        "".join(rng.choices(tokens, k=size))
        for size in range(size_limit)
        for _ in range(samples_per_size)
    }


def test_canonical_address_matches_standard_library(spark):
    def canonicalize_with_stdlib(text):
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        return text if address.version == 4 else address.packed.hex(":", 2)

    rng = random.Random(5)
    hextets = ["0", "1", "00", "0000", "0a0", "Ab", "ffff", "1000"] * 4 + [
        "",
        "",
        "00000",
        "g",
    ]
    suffixes = [[]] * 3 + [[""], ["1.2.3.4"], ["255.0.10.0"], ["1.2.3.04"], ["1.2.3"]]
    inputs = {
        ":".join(rng.choice([[], [], ["", ""]]) + rng.choices(hextets, k=size) + suffix)
        for size in range(10)
        for suffix in suffixes
        for _ in range(300)
    }
    octets = ["0", "9", "10", "199", "255", "256", "01", "", "１"]
    inputs |= {
        ".".join(rng.choices(octets, k=size)) for size in (3, 4, 5) for _ in range(1000)
    }
    expected = {
        text: canonicalize_with_stdlib(text)
        for text in inputs | {"::", " 1.2.3.4", "1.2.3.4\n", "[::1]"}
    }
    assert sum(value is not None for value in expected.values()) > 2000
    assert evaluate(spark, canonical_address, expected) == expected


def test_canonical_address_edge_cases(spark):
    expected = {
        None: "0.0.0.0",
        "fe80::1%eth0": None,
        "192.0.2.1:80": None,
        "::FFFF:192.0.2.1": "0000:0000:0000:0000:0000:ffff:c000:0201",
    }
    assert evaluate(spark, canonical_address, expected) == expected


def test_utc_time_parses_only_valid_timestamps_in_log_format(spark):
    invalid_timestamps = [
        None,
        "",
        "2025-01",
        "2025-02-29 00:00:00",
        "2025-13-01 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2025-1-1 00:00:00",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01 00:00:00\n",
        "2025-01-01 00:00:0 ",
        "2025-01-01 00:00:0Z",
        "+025-01-01 00:00:00",
        " 2025-01-01 00:00:00",
        "２025-01-01 00:00:00",
    ]
    expected = dict.fromkeys(invalid_timestamps) | {
        "2024-02-29 23:59:59": utc("2024-02-29 23:59:59")
    }
    assert evaluate(spark, utc_time, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_time_buckets_ignore_session_time_zone(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = make_df(
            spark, "text string", [("2025-03-09 02:30:00",), ("2025-03-09 23:59:59",)]
        )
        timestamp_col = utc_time(col("text"))
        buckets = (
            bucket_fn(timestamp_col).alias(bucket_fn.__name__)
            for bucket_fn in (utc_hour, utc_day, utc_week)
        )
        assert collect_rows(df, *buckets) == [
            (utc("2025-03-09 02:00:00"), date(2025, 3, 9), date(2025, 3, 3)),
            (utc("2025-03-09 23:00:00"), date(2025, 3, 9), date(2025, 3, 3)),
        ]


def test_status_code_accepts_digits_with_optional_plus_sign(spark):
    expected = {"200": 200, "+304": 304, "0" * 30 + "200": 200} | dict.fromkeys(
        [None, "", "+", " 200", "200\n", "200.0", "-200", "2e2", "9" * 30, "２00"]
    )
    assert evaluate(spark, status_code, expected) == expected


def test_version_series_sort_numerically(spark):
    expected_order = [
        "2.7.8",
        "3.0",
        "3.9.1",
        "3.010.rc",
        "3.11",
        "3." + "9" * 40,
        "10.0.0",
    ]
    df = make_df(spark, "text string", [(text,) for text in sorted(expected_order)])
    sorted_df = df.orderBy(series_sort_key(version_series("text")))
    assert [row.text for row in sorted_df.collect()] == expected_order
    unparseable_versions = ["head", "3", "v3.1"]
    assert evaluate(spark, version_series, unparseable_versions) == dict.fromkeys(
        unparseable_versions
    )


def test_export_key_handles_all_key_layouts(spark):
    stem = "2025-04-01T04:00:00.000-token"
    expected = {
        f"fastly_json/2025/04/01/{stem}.log.gz": f"incremental/2025/04/01/{stem}.json.gz",
        f"fastly_json/{stem}.log.gz": f"incremental/2025/04/01/{stem}.json.gz",
        f"fastly_json/2025/{stem}.log.gz": f"incremental/2025/{stem}.json.gz",
        "fastly_json/fastly_json/a/b.log.gz.log.gz": "incremental/a/b.json.gz",
        "old/fastly_json/a.log": "incremental/old/fastly_json/a.log.json.gz",
        "fastly_json/short.log.gz": None,
        "fastly_json/": None,
    }
    assert (
        evaluate(spark, lambda key: export_key(key, lit("incremental")), expected)
        == expected
    )


def test_stats_key_replaces_every_occurrence(spark):
    expected = {
        "fastly_json/fastly_json.log.gz": "fastly_stats/fastly_stats.log.gz.json"
    }
    assert evaluate(spark, stats_key, expected) == expected


def test_object_start_is_parsed_from_file_name(spark):
    expected = {
        "a/2020/2025-01-06T10:00:00.000-x.log": utc("2025-01-06 10:00:00"),
        "2025-01-06T10:00:00/x.log": None,
        "a/2025-13-06T10:00:00.000-x.log": None,
    }
    assert evaluate(spark, object_start, expected) == expected


def test_decode_key_matches_standard_library(spark):
    def decode_with_stdlib(text):
        try:
            return unquote_to_bytes(text).decode()
        except UnicodeDecodeError:
            return None

    tokens = "a + % %2 %25 %2B %3a %zz %C3 %A9 %FF %ED%A0%80 %ef%BF%bd %EF %BF \ufffd é 😀".split()
    expected = {
        text: decode_with_stdlib(text)
        for text in generate_random_strings(tokens, 6, 1500)
    }
    assert evaluate(spark, decode_key, expected) == expected


def test_json_strings_use_the_shortest_escapes(spark):
    tokens = [*map(chr, range(0x21)), *'"\\/[]\x7fé\u2028😀', "\\u001F", "u000B"]
    expected = {
        text: json.dumps(text, ensure_ascii=False)
        for text in generate_random_strings(tokens, 5, 1000)
    }
    assert evaluate(spark, json_quote, expected) == expected
