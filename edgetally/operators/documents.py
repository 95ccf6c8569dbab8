"""Render nested JSON documents from long-format tables.

A document is produced as rows of ``position`` and ``part``, so Spark can sort the fragments and a
writer can stream them out regardless of document size.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from edgetally.functions.json_text import json_object, json_quote

# Fields of the daily statistics, in output order. server_region is declared but never populated.
DOCUMENT_FIELDS = (
    "tls_cipher",
    "server_region",
    "rubygems",
    "bundler",
    "ruby",
    "platform",
    "ci",
    "gemstash",
)


def render_daily_documents(stats: DataFrame, *group_cols: str) -> DataFrame:
    """Render one ``document`` per group and ``day``, with total and unique counts per field value.

    Document size depends on the number of distinct versions, not on request volume.
    """

    def render_members(field: str) -> Column:
        members = collect_list(when(col("field") == field, col("member")))
        return array_join(sort_array(members)["text"], ",")

    template = "{" + ",".join(f'"{name}":{{%s}}' for name in DOCUMENT_FIELDS) + "}"
    return (
        stats.withColumn("member", struct("value", _value_member().alias("text")))
        .groupBy(*group_cols, "day")
        .agg(
            format_string(template, *map(render_members, DOCUMENT_FIELDS)).alias(
                "document"
            )
        )
    )


def render_stats_report_lines(
    stats: DataFrame, ran_at: str, files: Sequence[str]
) -> DataFrame:
    """Render ``{"ran_at": ..., "stats": {day: ...}, "files": [...]}`` with one line per value."""
    prefix = f'{{"ran_at":{json.dumps(ran_at)},"stats":{{'
    suffix = f'}},"files":{json.dumps(list(files), separators=(",", ":"))}}}'
    report_keys = {"key": lit(""), "source": lit("")}
    single_document = _single_row_df(stats).withColumns(report_keys)
    return render_stats_fragments(
        stats.withColumns(report_keys), single_document, prefix, suffix
    )


def render_stats_fragments(
    stats: DataFrame, documents: DataFrame, prefix: str = "{", suffix: str = "}"
) -> DataFrame:
    """Render fragments of one ``{day: ...}`` document per ``key`` and ``source`` in ``documents``.

    Each value is a separate fragment, preceded by the JSON delimiters and keys needed after the
    previous value. No row ever holds a whole day, regardless of the cardinality of client-supplied
    values. ``documents`` may contain duplicates.
    """
    day = col("day")
    field_index = array_position(lit(list(DOCUMENT_FIELDS)), col("field"))
    position = struct(
        day.isNull().alias("last"), day, field_index.alias("field"), "value"
    )
    df = stats.unionByName(documents.select("key", "source"), allowMissingColumns=True)
    key_window = Window.partitionBy("key").orderBy("source", "position")
    same_source = lag("source").over(key_window) == col("source")
    df = (
        df.withColumn("position", position)
        .withColumn("before", when(same_source, lag("position").over(key_window)))
        .filter("before.last IS NOT TRUE")
    )

    def render_field_transition(
        from_index: Column | int, to_index: Column | int
    ) -> Column:
        """Close the field at ``from_index`` and open each following field through ``to_index``."""
        transitions = lit([f'}},"{name}":{{' for name in DOCUMENT_FIELDS])
        return array_join(
            F.slice(transitions, from_index + 1, to_index - from_index), ""
        )

    previous_day = col("before.day")
    previous_field_index = col("before.field")
    day_suffix = concat(
        render_field_transition(previous_field_index, len(DOCUMENT_FIELDS)), lit("}}")
    )
    day_prefix = concat(
        json_quote(day),
        lit(f':{{"{DOCUMENT_FIELDS[0]}":{{'),
        render_field_transition(1, field_index),
    )
    separator = (
        when((day == previous_day) & (field_index == previous_field_index), ",")
        .when(
            day == previous_day,
            render_field_transition(previous_field_index, field_index),
        )
        .otherwise(concat_ws(",", day_suffix, day_prefix))
    )
    body = when(day.isNull(), suffix).otherwise(_value_member())
    fragment = concat_ws("", when(previous_day.isNull(), prefix), separator, body)
    return df.select("key", "source", "position", fragment.alias("part"))


def render_histogram_lines(histograms: DataFrame) -> DataFrame:
    """Render the lines of an indented ``{field: {value: total}}`` document.

    The lag/lead window is unpartitioned because the output is written as a single sorted file.
    """
    field, value = col("field"), col("value")
    global_window = Window.orderBy(field, value)
    next_field = lead(field).over(global_window)
    field_header = format_string("  %s: {\n", json_quote(field))
    text = concat_ws(
        "",
        when(~field.eqNullSafe(lag(field).over(global_window)), field_header),
        format_string("    %s: %d", json_quote(value), "total"),
        when(~field.eqNullSafe(next_field), "\n  }"),
        when(next_field.isNotNull(), ","),
    )
    entries = histograms.select(_position(1, field, value), text.alias("part"))
    outer_braces = (
        _single_row_df(histograms).select(
            _position(section, lit(""), lit("")), lit(brace)
        )
        for section, brace in ((0, "{"), (2, "}"))
    )
    return reduce(DataFrame.union, outer_braces, entries)


def _value_member() -> Column:
    counts = json_object("total", col("unique_clients").alias("unique"))
    return concat(json_quote(col("value")), lit(":"), counts)


def _single_row_df(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1)


def _position(section: int, *sort_keys: Column) -> Column:
    return struct(lit(section), array(*sort_keys)).alias("position")
