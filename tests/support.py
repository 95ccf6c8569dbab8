"""Test data builders and result comparison helpers. All log content is synthetic."""

import gzip
import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgetally import folders
from edgetally.schemas import TABLES

OBJECT_KEY = "fastly_json/2025/01/06/2025-01-06T10:00:00.000-a.log.gz"


def bundler_agent(
    ruby="3.3.0", run=1, rest="install", platform="x86_64-linux", bundler="2.5.0"
):
    return f"bundler/{bundler} rubygems/3.5.0 ruby/{ruby} ({platform}) command/{rest} {run:016x}"


def make_request(**changes):
    """Build a valid index request in the CDN's field order. Pass ``...`` to omit a field."""
    defaults = {
        "timestamp": "2025-01-06 10:00:00",
        "time_elapsed": 3,
        "client_ip": "192.0.2.1",
        "client_continent": "EU",
        "client_country": "Examplia",
        "client_region": "EX",
        "client_city": "sampleton",
        "client_latitude": "1.5",
        "client_longitude": "-2.5",
        "client_timezone": "100",
        "client_connection": "cable",
        "request": "GET",
        "request_host": "index.example",
        "request_path": "/versions",
        "request_query": "",
        "request_bytes": 300,
        "user_agent": bundler_agent(),
        "http2": False,
        "tls": True,
        "tls_version": "TLSv1.3",
        "tls_cipher": "AES",
        "response_status": "200",
        "response_text": "OK",
        "response_bytes": 1000,
        "response_cache": "HIT",
        "cache_state": "HIT",
        "cache_lastuse": 0.5,
        "cache_hits": 7,
        "server_region": "North",
        "server_datacenter": "AAA",
    }
    return {
        name: value for name, value in (defaults | changes).items() if value is not ...
    }


def download(name, **changes):
    return make_request(request_path=f"/gems/{name}.gem", **changes)


def compact(document):
    return json.dumps(document, separators=(",", ":"), ensure_ascii=False)


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts or tuples. ``schema`` is a DDL string or a ``TABLES`` key."""
    struct = StructType.fromDDL(TABLES.get(schema, schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def make_df(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records))


def make_log_table(spark, requests):
    return make_df(
        spark, "access_logs", [{"object_key": OBJECT_KEY} | row for row in requests]
    )


def make_line_records(lines, key=OBJECT_KEY):
    texts = (compact(line) if isinstance(line, dict) else line for line in lines)
    return [(key, line_no, text) for line_no, text in enumerate(texts, 1)]


def make_line_table(spark, lines, key=OBJECT_KEY):
    return make_df(spark, "log_lines", make_line_records(lines, key))


def write_log(path, lines):
    content = "".join(f"{line}\n" for _, _, line in make_line_records(lines)).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.name.endswith("gz") else content)
    return path


def write_truncated_log(path):
    """Write several MB of valid lines to a gzip file, then truncate its trailer."""
    path.write_bytes(write_log(path, [make_request()] * 5000).read_bytes()[:-4])


def make_name_table(spark, entries=()):
    return make_df(
        spark, "name_lengths", [(n, *entry) for n, entry in enumerate(entries, 1)]
    )


def event(key, name="ObjectCreated:Put", bucket="logs.example", **details):
    s3_entity = {"bucket": {"name": bucket}, "object": {"key": key, **details}}
    return {"eventName": name, "s3": s3_entity}


def make_payload(*messages):
    """Build a queue payload of SNS messages, each given as a list of events or a raw string."""
    bodies = (
        compact({"Records": msg}) if isinstance(msg, list) else msg for msg in messages
    )
    return compact({"Records": [{"Sns": {"Message": body}} for body in bodies]})


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def collect_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        (tuple(row.values()) for row in table.to_pylist()), key=_null_safe_sort_key
    )


def to_multiset(table):
    """Return an Arrow table's rows as a multiset, rounding floats to ten significant digits."""
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def assert_rows_equal(actual, expected):
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def run_duckdb(data_dir, statement, **table_overrides):
    with duckdb.connect() as connection:
        for name in TABLES:
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            else:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(statement).to_arrow_table()


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


class ManualStream:
    """A Parquet streaming source for a table in ``TABLES``, fed by calling ``deliver``."""

    def __init__(self, spark, parent_dir, table):
        self.table = table
        self.path = parent_dir / "inbox"
        self.path.mkdir()
        self.stream = spark.readStream.schema(TABLES[table]).parquet(str(self.path))

    def deliver(self, writer, records=()):
        if records:
            pq.write_table(
                make_arrow_table(self.table, records), self.path / f"{uuid4()}.parquet"
            )
        run_available_now(writer)


def stops_before_commit():
    """Simulate a job crash after writing a run's data but before writing its commit marker."""
    return patch.object(folders, "create_marker", side_effect=InterruptedError)


def stops_after_commit():
    """Simulate a stream crash after a run commits but before Spark checkpoints the batch."""
    create_marker = folders.create_marker

    def commit_and_fail(spark, path):
        create_marker(spark, path)
        raise InterruptedError

    return patch.object(folders, "create_marker", commit_and_fail)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _null_safe_sort_key(row):
    return [(value is not None, value) for value in row]


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
