"""Decode and validate raw log lines.

The input has ``object_key``, ``line_no`` and ``line``. Decoding keeps every line and adds a fault
column, which is null for valid lines; see ``functions.line_faults`` for the fault codes. If the
reader reports a ``status`` other than ``ok``, that status is used as the fault.

Most lines are irrelevant to any given job. If the fast-path check shows that a line is both valid
and irrelevant, ``relevant`` is false and JSON parsing is skipped, leaving its fields null.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, length, lit, nullif, when

from edgetally.functions.addresses import canonical_address
from edgetally.functions.json_text import without_nesting
from edgetally.functions.line_faults import (
    STATS_REQUIRED,
    export_fault,
    stats_fault,
    text_member,
)
from edgetally.functions.line_layout import extract_standard_member
from edgetally.functions.requests import is_index_path, is_index_request
from edgetally.functions.text import empty_if_null, null_if_empty
from edgetally.operators.enrich import built_once, with_columns_computed_once
from edgetally.schemas import LOG_COLUMNS, RELEASE_COLUMNS, to_ddl

ORIGIN_COLUMNS = ("object_key", "line_no")

PathFilter = Callable[[Column], Column]

_DATE_LENGTH = len("yyyy-MM-dd")


def decode_for_stats(lines: DataFrame) -> DataFrame:
    """Parse the fields needed for the statistics, and add ``stats_fault`` and ``client``.

    ``client`` is the canonical address of an index request. Index requests are also flagged as
    ``short_timestamp`` or ``bad_address`` if their day or client cannot be determined.
    """
    return _with_stats_fault(_with_relevance_flag(lines, is_index_path)).drop(
        "_unusual"
    )


def decode_for_export(
    lines: DataFrame, path_filter: PathFilter | None = None
) -> DataFrame:
    """Parse all typed log columns and add ``export_fault``. By default all paths are relevant.

    ``response_status`` is cast to int, and an empty ``gem``, ``version`` or ``platform`` becomes null.
    """
    fallback_json = col("_unusual")
    decoded = _with_members(
        _with_relevance_flag(lines, path_filter or (lambda path: lit(True))),
        LOG_COLUMNS,
        export_fault=_detect_fault(lines, export_fault),
    )
    address = when(fallback_json.isNull(), col("client_ip"))
    typed_columns = {
        "client_ip": address.otherwise(text_member(fallback_json, "client_ip")),
        "response_status": col("response_status").try_cast("int"),
        **{name: null_if_empty(col(name)) for name in RELEASE_COLUMNS},
    }
    return decoded.withColumns(typed_columns).drop("_unusual")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that fail statistics or export validation, with their text and both faults."""
    validated_lines = with_columns_computed_once(
        _with_stats_fault(
            _with_relevance_flag(lines, is_index_path).filter("relevant")
        ),
        export_fault=_detect_fault(lines, export_fault),
    )
    invalid_lines = validated_lines.filter(
        coalesce("stats_fault", "export_fault").isNotNull()
    )
    return invalid_lines.select(*ORIGIN_COLUMNS, "line", "stats_fault", "export_fault")


def decode_agents(lines: DataFrame) -> DataFrame:
    """Add ``user_agent`` and ``stats_fault``. The agent is read even if other fields are invalid."""
    agent = col("_member")
    fallback_json = col("_unusual")
    return with_columns_computed_once(
        _with_fast_path_member(lines, "user_agent"),
        user_agent=when(fallback_json.isNull(), agent).otherwise(
            text_member(fallback_json, "user_agent")
        ),
        stats_fault=_detect_fault(lines, stats_fault),
    ).drop("_member", "_unusual")


def _with_fast_path_member(lines: DataFrame, field_name: str) -> DataFrame:
    """Extract ``field_name`` into ``_member`` for lines in the standard layout.

    For all other lines, ``_unusual`` holds the text that needs full validation.
    """
    matched = with_columns_computed_once(
        lines, _member=empty_if_null(extract_standard_member(col("line"), field_name))
    )
    flat_json = empty_if_null(built_once(without_nesting, "line"))
    return with_columns_computed_once(
        matched, _unusual=when(col("_member") == "", flat_json)
    )


def _with_relevance_flag(lines: DataFrame, path_filter: PathFilter) -> DataFrame:
    path = col("_member")
    df = _with_fast_path_member(lines, "request_path")
    return df.withColumn("relevant", (path == "") | path_filter(path)).drop("_member")


def _detect_fault(lines: DataFrame, validator: Callable[[Column], Column]) -> Column:
    read_faults = [nullif("status", lit("ok"))] if "status" in lines.columns else []
    return when(
        col("_unusual").isNotNull(),
        coalesce(*read_faults, built_once(validator, "_unusual")),
    )


def _with_members(
    df: DataFrame, field_names: Iterable[str], **fault_columns: Column
) -> DataFrame:
    schema = to_ddl({name: LOG_COLUMNS[name] for name in field_names})
    parsed = when(col("relevant"), from_json(coalesce("_unusual", "line"), schema))
    df = with_columns_computed_once(df, _members=parsed, **fault_columns)
    return df.select("*", "_members.*").drop("_members")


def _with_stats_fault(df: DataFrame) -> DataFrame:
    is_counted = is_index_request()
    decode_fault = _detect_fault(df, stats_fault)
    df = _with_members(df, (*STATS_REQUIRED, "client_ip"), _fault=decode_fault)
    df = with_columns_computed_once(
        df, client=when(is_counted, built_once(canonical_address, "client_ip"))
    )
    fault = coalesce(
        "_fault",
        when(is_counted & (length("timestamp") < _DATE_LENGTH), "short_timestamp"),
        when(is_counted & col("client").isNull(), "bad_address"),
    )
    return df.withColumn("stats_fault", fault).drop("_fault")
