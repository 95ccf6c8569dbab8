"""Add parsed columns to log rows. All transformations are shuffle-free and support streaming."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from edgetally.functions.addresses import ANONYMOUS_ADDRESS, canonical_address
from edgetally.functions.agents import TOOL_AGENT, agent_field, command_id
from edgetally.functions.legacy_agents import legacy_field, match_legacy_agent
from edgetally.functions.platforms import match_system, platform_fields, platform_parts
from edgetally.functions.times import utc_time


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumn``, Catalyst inlines the expression into every filter that references it.
    Generator output is not inlined, and filters on other columns are still pushed down to the scan.
    """
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*aliased_columns))))


@cache
def built_once(function: Callable[[Column], Column], column: str) -> Column:
    """Apply ``function`` to the named column, caching the expression for reuse across micro-batches.

    Each node of an expression is a call into the JVM, so a large one takes longer to build than to
    evaluate on a small batch.
    """
    return function(col(column))


def with_agent(df: DataFrame, *fields: str, **aliases: str) -> DataFrame:
    """Add fields parsed from ``user_agent``, under their own names or aliased as ``column="field"``."""
    columns = dict(zip(fields, fields)) | aliases
    return (
        with_columns_computed_once(
            df, _agent=built_once(TOOL_AGENT.match, "user_agent")
        )
        .withColumns({name: _agent_field(field) for name, field in columns.items()})
        .drop("_agent")
    )


@cache
def _agent_field(name: str) -> Column:
    return agent_field(name, col("user_agent"), col("_agent"))


def with_legacy_agent(df: DataFrame, *fields: str, **aliases: str) -> DataFrame:
    """Add user agent fields like :func:`with_agent`, using the legacy parsing rules."""
    columns = dict(zip(fields, fields)) | aliases
    return (
        with_columns_computed_once(df, _agent=match_legacy_agent(col("user_agent")))
        .withColumns(
            {
                name: legacy_field(field, col("_agent"))
                for name, field in columns.items()
            }
        )
        .drop("_agent")
    )


def with_platform(df: DataFrame, source_col: str, prefix: str = "") -> DataFrame:
    """Normalise the platform string in ``source_col`` into ``cpu``, ``os`` and ``os_version``."""
    parts_df = with_columns_computed_once(
        df, _parts=built_once(platform_parts, source_col)
    )
    fields = platform_fields(col("_parts"), col("_system"))
    return (
        with_columns_computed_once(parts_df, _system=built_once(match_system, "_parts"))
        .withColumns({prefix + name: column for name, column in fields.items()})
        .drop("_parts", "_system")
    )


def with_client(df: DataFrame) -> DataFrame:
    """Add ``client``, the canonical ``client_ip``; null if the address is invalid."""
    return with_columns_computed_once(
        df, client=built_once(canonical_address, "client_ip")
    )


def with_request_time(df: DataFrame) -> DataFrame:
    """Add ``request_time``; null if ``timestamp`` is not a valid time."""
    return with_columns_computed_once(
        df, request_time=built_once(utc_time, "timestamp")
    )


def filter_valid_time(df: DataFrame) -> DataFrame:
    """Add ``request_time`` and keep only rows with a valid timestamp."""
    return with_request_time(df).filter(col("request_time").isNotNull())


def filter_valid_client(df: DataFrame) -> DataFrame:
    """Add ``client`` and keep only rows with a valid, non-anonymous address."""
    return with_client(df).filter(col("client") != ANONYMOUS_ADDRESS)


def filter_bundler_commands(df: DataFrame) -> DataFrame:
    """Add ``command_id`` and keep only requests sent by a Bundler command."""
    user_agent = col("user_agent")
    bundler_requests = df.filter(user_agent.startswith("bundler/"))
    return with_columns_computed_once(
        bundler_requests, command_id=command_id(user_agent)
    ).filter("command_id != ''")
