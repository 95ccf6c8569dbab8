"""Tests for reading and writing individual files. The corrupt files are synthetic."""

import gzip
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from edgetally.jobs.archive import restore_files
from edgetally.object_store import Bucket, UnstorableKeyError, split_lines
from edgetally.operators.downloads import build_name_table
from edgetally.plans.duckdb_sql import statement
from edgetally.plans.raw_logs import (
    stored_file_export,
    stored_file_lines,
    stored_file_stats,
)
from edgetally.sinks.objects import write_files, write_objects
from edgetally.sources.catalog import register_log_table
from edgetally.sources.listing import list_objects
from edgetally.sources.log_files import (
    read_log_lines,
    read_numbered_lines,
    read_object_lines,
)
from edgetally.sources.name_table import read_name_csv, write_name_csv
from tests.support import (
    OBJECT_KEY,
    make_arrow_table,
    assert_rows_equal,
    make_df,
    make_name_table,
    make_request,
    collect_rows,
    run_duckdb,
    write_log,
)

GZIPPED_CONTENT = gzip.compress(b"one\ntwo\n")
CORRUPT_ROWS = [(0, "corrupt", None)]
FILE_CASES = {
    "plain.log": (b"one\n\ntwo", [(1, "ok", "one"), (2, "ok", ""), (3, "ok", "two")]),
    "returns.log": (
        b"a\r\nb\rc\r\r\nd\r",
        [(1, "ok", "a"), (2, "ok", "b\rc\r"), (3, "ok", "d\r")],
    ),
    "latin.log": (b"\xe9\n\xc3\xa9\n", [(1, "bad_encoding", None), (2, "ok", "é")]),
    "empty.log": (b"", []),
    "blank.gz": (gzip.compress(b""), []),
    "a b+é:00.loggz": (GZIPPED_CONTENT, [(1, "ok", "one"), (2, "ok", "two")]),
    "members.gz": (
        gzip.compress(b"wh") + gzip.compress(b"ole\n"),
        [(1, "ok", "whole")],
    ),
    "nothing.gz": (b"", CORRUPT_ROWS),
    "text.gz": (b"one\n", CORRUPT_ROWS),
    "cut.gz": (gzip.compress(b"line\n" * 1_000_000)[:-3], CORRUPT_ROWS),
    "checksum.gz": (
        GZIPPED_CONTENT[:-8] + bytes(4) + GZIPPED_CONTENT[-4:],
        CORRUPT_ROWS,
    ),
    "trailer.gz": (GZIPPED_CONTENT + b"junk", CORRUPT_ROWS),
}


def reference_lines(data_dir):
    for file in pq.read_table(f"{data_dir}/log_files.parquet").to_pylist():
        key, content = file["object_key"], file["content"]
        try:
            data = (
                gzip.decompress(content or b"empty") if key.endswith("gz") else content
            )
        except (OSError, EOFError, zlib.error):
            yield key, 0, "corrupt", None
            continue
        *terminated_lines, remainder = data.split(b"\n")
        lines = [line.removesuffix(b"\r") for line in terminated_lines] + (
            [remainder] if remainder else []
        )
        for line_no, line in enumerate(lines, 1):
            try:
                yield key, line_no, "ok", line.decode()
            except UnicodeDecodeError:
                yield key, line_no, "bad_encoding", None


def test_corrupt_and_missing_files_do_not_fail_the_read(spark, tmp_path):
    files_df = make_df(
        spark, "log_files", [(key, content) for key, (content, _) in FILE_CASES.items()]
    )
    write_files(files_df, str(tmp_path))
    keys_df = make_df(
        spark, "object_key string", [(key,) for key in (*FILE_CASES, "missing.log")]
    )
    expected = [
        (key, *line) for key, (_, lines) in FILE_CASES.items() for line in lines
    ]
    expected.append(("missing.log", 0, "missing", None))
    assert collect_rows(
        read_object_lines(keys_df.union(keys_df), str(tmp_path))
    ) == sorted(expected)


def test_restore_supports_arbitrary_object_keys(spark, tmp_path):
    keys = ["", "_hidden", "a", "a/b", "long/" * 1000]
    files_df = make_df(spark, "log_files", [(key, b"line") for key in keys])
    assert collect_rows(restore_files(files_df, str(tmp_path))) == [
        (key, 1, "ok", "line") for key in keys
    ]


def test_stored_file_lines_match_reference_reader(spark, large_data_dir):
    assert collect_rows(stored_file_lines(spark, large_data_dir)) == sorted(
        reference_lines(large_data_dir)
    )


@pytest.mark.parametrize(
    ("plan", "same_as"),
    [
        (stored_file_stats, "daily_client_stats"),
        (stored_file_export, "download_export"),
    ],
)
def test_stored_file_jobs_match_duckdb(spark, data_dir, plan, same_as):
    lines = [
        (key, line_no, line)
        for key, line_no, _, line in reference_lines(data_dir)
        if line
    ]
    expected = run_duckdb(
        data_dir, statement(same_as), log_lines=make_arrow_table("log_lines", lines)
    )
    assert_rows_equal(plan(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
def test_split_lines_is_independent_of_block_size(size):
    data = "é😀\r\n\r\n\nlong line\r\r\nend".encode()
    blocks = (data[start : start + size] for start in range(0, len(data), size))
    lines = [line for batch in split_lines(blocks) for line in batch.to_pylist()]
    assert lines == ["é😀", "", "", "long line\r", "end"]


def test_readers_accept_file_and_directory_paths(spark, tmp_path):
    gzip_path = write_log(tmp_path / "bucket" / OBJECT_KEY, ["a", "b"])
    plain_path = write_log(tmp_path / "2025-01-06T11:00:00.000 %41.log", ["c"])
    paths = [str(tmp_path / "bucket"), str(plain_path)]
    assert collect_rows(read_log_lines(spark, paths), "line") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_rows(
        read_numbered_lines(spark, paths), "line", "line_no", "object_key"
    ) == [
        ("a", 1, f"file:{gzip_path}"),
        ("b", 2, f"file:{gzip_path}"),
        ("c", 1, f"file:{plain_path}"),
    ]
    listing_df = list_objects(spark, str(tmp_path / "bucket"))
    assert collect_rows(listing_df, "object_key", "size_bytes") == [
        (OBJECT_KEY, gzip_path.stat().st_size)
    ]


def test_text_source_splits_only_on_line_feeds_and_nulls_invalid_utf8(spark, tmp_path):
    (tmp_path / "a.log.gz").write_bytes(
        gzip.compress(b"a\rb\n\xff") + gzip.compress(b"\nc")
    )
    assert collect_rows(read_log_lines(spark, [str(tmp_path)]), "line") == [
        (None,),
        ("a\rb",),
        ("c",),
    ]


def test_large_file_is_distributed_across_partitions(spark, tmp_path):
    text = "".join(f"{line_no:01000d}\n" for line_no in range(1, 20_001))
    (tmp_path / "huge.log.gz").write_bytes(
        gzip.compress(text.encode(), compresslevel=0)
    )
    write_log(tmp_path / "small.log", ["1"])
    numbered_lines_df = read_numbered_lines(spark, [str(tmp_path)])
    assert numbered_lines_df.filter("line_no = cast(line AS bigint)").count() == 20_001
    object_lines_df = read_object_lines(
        list_objects(spark, str(tmp_path)), str(tmp_path)
    )
    for lines_df in (
        numbered_lines_df,
        object_lines_df,
        read_log_lines(spark, [str(tmp_path)]),
    ):
        partition_ids = collect_rows(lines_df.selectExpr("spark_partition_id()"))
        assert len(partition_ids) == 20_001
        assert len(set(partition_ids)) > 3 or spark.sparkContext.defaultParallelism <= 3


def test_bucket_rejects_keys_it_cannot_store_verbatim(tmp_path):
    bucket = Bucket(f"file:{tmp_path}/bucket")
    bucket.put("a/b", [b"kept"])
    for key in [
        "../out",
        "/absolute",
        "a//b",
        "a/./b",
        "a/",
        "nul\0",
        "x" * 300,
        "a",
        "a/b/c",
    ]:
        with pytest.raises(UnstorableKeyError):
            bucket.put(key, [b"refused"])
        assert bucket.size(key) is None
    assert [path.name for path in tmp_path.iterdir()] == ["bucket"]
    assert (tmp_path / "bucket/a/b").read_bytes() == b"kept"


def test_interrupted_write_preserves_existing_object(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("lost executor")

    bucket = Bucket(f"file:{tmp_path}")
    bucket.put("document", [b"whole"])
    with pytest.raises(OSError):
        bucket.put("document", yield_chunk_then_fail())
    assert (tmp_path / "document").read_bytes() == b"whole"


def test_parts_are_concatenated_in_order_without_mixing_sources(spark, tmp_path):
    parts = [
        ("k", "new", 2, "b"),
        ("k", "early", 3, "x"),
        ("k", "new", 1, "a"),
        ("l", "s", 1, "c"),
    ]
    schema = "key string, source string, position int, part string"
    write_objects(make_df(spark, schema, parts), str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "k": "ab",
        "l": "c",
    }


def test_name_csv_round_trip_preserves_special_characters_and_line_order(
    spark, tmp_path
):
    edge_case_names = [
        "a,b",
        'say "x"',
        " padded ",
        "",
        "two\nlines",
        "cr\r",
        "back\\",
        "#hash",
        "é",
    ]
    edge_case_names.append("full_name")
    lines_df = make_name_table(
        spark, [(name, n, 255 - n) for n in (9, 200, 0, 3) for name in edge_case_names]
    )
    write_name_csv(lines_df, str(tmp_path / "csv"), order="line_no")
    names_df = build_name_table(read_name_csv(spark, str(tmp_path / "csv")))
    assert collect_rows(names_df) == sorted(
        (name, 3, 252, 4, True) for name in edge_case_names
    )


@pytest.mark.parametrize(
    "line", ["a,1", "a,1,2,3", "a,1,2,", "a,1,256", "a,-1,2", "a,x,2", "a,,2"]
)
def test_name_csv_rejects_malformed_line(spark, tmp_path, line):
    path = write_log(tmp_path / "names.csv.gz", ["name,first,second", "b-1,1,1", line])
    with pytest.raises(PySparkException, match="bad name line"):
        build_name_table(read_name_csv(spark, str(path))).collect()


def test_table_registration_is_idempotent(spark, tmp_path):
    write_log(tmp_path / "logs" / OBJECT_KEY, [make_request(response_status=200)])
    assert register_log_table(spark, "registered", str(tmp_path / "logs")).count() == 1
    write_log(tmp_path / "logs" / "more.log", [make_request(response_status="304")])
    logs_df = register_log_table(spark, "registered", str(tmp_path / "logs"))
    assert collect_rows(logs_df, "response_status") == [("200",), ("304",)]
    with pytest.raises(ValueError):
        register_log_table(spark, "registered", str(tmp_path / "elsewhere"))
