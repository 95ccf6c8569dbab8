"""Resolve each download to a gem release.

Package names, versions and platforms may all contain hyphens, so ``NAME-VERSION[-PLATFORM]`` cannot
be split unambiguously. The ``outcome`` of a download is the first of these that applies:

* ``explicit``: the log row has gem, version and platform
* ``partial``: the log row has only some of them
* ``hyphen``: the full name has exactly one hyphen
* ``dropped``: the name table excludes the name, or has no entry and the response is Not Modified
* ``unknown``: the name table has no entry for the name
* ``lookup``: the name table provides valid split offsets
* ``bad_lengths``: the offsets are out of bounds or fall inside a multibyte character
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    greatest,
    is_valid_utf8,
    lit,
    max_by,
    min_by,
    octet_length,
    replace,
    struct,
    substring,
    substring_index,
    when,
)

from edgetally.functions.requests import (
    NOT_MODIFIED,
    SOURCE_PLATFORM,
    download_name,
    is_download,
)
from edgetally.functions.text import null_if_empty
from edgetally.operators.enrich import with_columns_computed_once
from edgetally.operators.joins import left_lookup, size_in_bytes
from edgetally.schemas import MAX_NAME_LENGTH, RELEASE_COLUMNS

RESOLVED_OUTCOMES = ("explicit", "hyphen", "lookup")
FATAL_OUTCOMES = ("partial", "unknown", "bad_lengths")

_LENGTH_COLUMNS = ("name_length", "version_length")


def build_name_table(name_lines: DataFrame) -> DataFrame:
    """Deduplicate by ``full_name``, keeping the last line and flagging conflicting lengths."""
    length_conflicts = [F.min(column) != F.max(column) for column in _LENGTH_COLUMNS]
    return name_lines.groupBy("full_name").agg(
        *(max_by(column, "line_no").alias(column) for column in _LENGTH_COLUMNS),
        count("*").alias("entries"),
        (length_conflicts[0] | length_conflicts[1]).alias("conflicting"),
    )


def with_release(df: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Add ``full_name`` and ``outcome`` to downloads, and set ``gem``, ``version``, ``platform``.

    The three release columns are null unless the outcome is in ``RESOLVED_OUTCOMES``.
    """
    df = _with_pre_lookup_outcome(df).withColumn(
        "_name", when(col("_outcome").isNull(), col("full_name"))
    )
    ambiguous_names = name_lines.filter(~_has_one_hyphen())
    lengths = build_name_table(ambiguous_names).select(
        col("full_name").alias("_name"), *_LENGTH_COLUMNS
    )
    df = left_lookup(df, lengths, "_name", size_in_bytes(ambiguous_names))

    name_end = col("name_length")
    version_end = name_end + 1 + col("version_length")
    has_valid_offsets = (
        (version_end <= octet_length("full_name"))
        & is_valid_utf8(_slice_name_bytes(name_end + 1, 1))
        & is_valid_utf8(_slice_name_bytes(version_end + 1, 1))
    )
    lookup_outcome = (
        when(name_end.isNull() & (col("response_status") != NOT_MODIFIED), "unknown")
        .when(name_end.isNull() | (version_end == 1), "dropped")
        .when(has_valid_offsets, "lookup")
        .otherwise("bad_lengths")
    )
    df = with_columns_computed_once(df, outcome=coalesce("_outcome", lookup_outcome))

    def resolve_column(name: str, hyphen_value: Column, lookup_value: Column) -> Column:
        outcome = col("outcome")
        return (
            when(outcome == "explicit", col(name))
            .when(outcome == "hyphen", hyphen_value)
            .when(outcome == "lookup", lookup_value)
        )

    byte_length = octet_length("full_name")
    platform_suffix = when(
        version_end < byte_length, _slice_name_bytes(version_end + 2, byte_length)
    )
    release = {
        "gem": resolve_column(
            "gem", substring_index("full_name", "-", 1), _slice_name_bytes(1, name_end)
        ),
        "version": resolve_column(
            "version",
            substring_index("full_name", "-", -1),
            _slice_name_bytes(name_end + 2, col("version_length")),
        ),
        "platform": resolve_column(
            "platform", lit(SOURCE_PLATFORM), platform_suffix.otherwise(SOURCE_PLATFORM)
        ),
    }
    return df.withColumns(release).drop("_name", "_outcome", *_LENGTH_COLUMNS)


def extract_downloads(logs: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Return every download in the log table, with its release and outcome."""
    return with_release(logs.filter(is_download()), name_lines)


def resolved_downloads(logs: DataFrame, name_lines: DataFrame) -> DataFrame:
    """Return the downloads that resolve to a release."""
    return extract_downloads(logs, name_lines).filter(
        col("outcome").isin(*RESOLVED_OUTCOMES)
    )


def unresolved_names(all_downloads: DataFrame) -> DataFrame:
    """Summarise the names that the export rejects or drops, with the first log object for each."""
    return (
        all_downloads.filter(~col("outcome").isin(*RESOLVED_OUTCOMES))
        .groupBy(
            "full_name", "outcome", col("outcome").isin(*FATAL_OUTCOMES).alias("fatal")
        )
        .agg(
            count("*").alias("requests"),
            count_distinct("object_key").alias("objects"),
            F.min("object_key").alias("first_object"),
        )
    )


def fatal_outcome() -> Column:
    """Return the outcome if it indicates a fault in the log or the name table, otherwise null."""
    return when(col("outcome").isin(*FATAL_OUTCOMES), col("outcome"))


def upsert_names(name_table: DataFrame, logs: DataFrame) -> DataFrame:
    """Upsert lengths derived from explicit downloads into a name table, marking each ``change``.

    Exclusion entries (both lengths zero) are intentional and are never overwritten.
    """
    platform = col("platform")
    expected_name = concat_ws(
        "-", "gem", "version", when(platform != SOURCE_PLATFORM, platform)
    )
    observed_lengths = (
        _with_pre_lookup_outcome(logs.filter(is_download()))
        .filter((col("_outcome") == "explicit") & (col("full_name") == expected_name))
        .groupBy(
            "full_name",
            octet_length("gem").alias("name_length"),
            octet_length("version").alias("version_length"),
        )
        .count()
        .filter(greatest(*_LENGTH_COLUMNS) <= MAX_NAME_LENGTH)
    )
    length_pair = struct(*_LENGTH_COLUMNS)
    updates = observed_lengths.groupBy("full_name").agg(
        min_by(length_pair, struct(-col("count"), *_LENGTH_COLUMNS)).alias("new")
    )
    old, new = col("old"), col("new")
    is_excluded = (old.name_length == 0) & (old.version_length == 0)
    change = (
        when(old.isNull(), "inserted")
        .when((old != new) & ~is_excluded, "updated")
        .otherwise("kept")
    )
    return (
        name_table.select("full_name", length_pair.alias("old"))
        .join(updates, "full_name", "full")
        .withColumns(
            {"change": change, "pair": when(change == "kept", old).otherwise(new)}
        )
        .select("full_name", "pair.*", "change")
    )


def _with_pre_lookup_outcome(df: DataFrame) -> DataFrame:
    """Add ``full_name`` and ``_outcome``, which is null for rows that need a name table lookup."""
    df = df.withColumns(
        {
            "full_name": download_name(),
            "response_status": col("response_status").try_cast("int"),
            **{name: null_if_empty(col(name)) for name in RELEASE_COLUMNS},
        }
    )
    outcome = (
        when(concat(*RELEASE_COLUMNS).isNotNull(), "explicit")
        .when(coalesce(*RELEASE_COLUMNS).isNotNull(), "partial")
        .when(_has_one_hyphen(), "hyphen")
    )
    return with_columns_computed_once(df, _outcome=outcome)


def _has_one_hyphen() -> Column:
    without_hyphens = replace("full_name", lit("-"), lit(""))
    return octet_length("full_name") - octet_length(without_hyphens) == 1


def _slice_name_bytes(start: Column | int, length: Column | int) -> Column:
    return substring(col("full_name").cast("binary"), start, length).cast("string")
