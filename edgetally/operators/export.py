"""Build the download export: one enriched row per download, without IP address or raw user agent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, ltrim, replace, rtrim, struct, when

from edgetally.functions.agents import AGENT_FIELDS
from edgetally.functions.json_text import json_object, lowercase_escapes
from edgetally.functions.requests import is_download, is_package_path
from edgetally.operators.decode import ORIGIN_COLUMNS, decode_for_export
from edgetally.operators.downloads import RESOLVED_OUTCOMES, fatal_outcome, with_release
from edgetally.operators.enrich import (
    with_agent,
    with_columns_computed_once,
    with_platform,
)
from edgetally.operators.faults import fail_on_fault
from edgetally.schemas import LOG_COLUMNS, RELEASE_COLUMNS, to_ddl

_LEADING_COLUMNS = ("timestamp", "request_path", "request_query")
_TRAILING_COLUMNS = (
    "tls_cipher",
    *(
        name
        for name in LOG_COLUMNS
        if name not in (*_LEADING_COLUMNS, "tls_cipher", "user_agent", "client_ip")
    ),
)
_COLUMN_TYPES = LOG_COLUMNS | {"response_status": "int", "cache_lastuse": "float"}
_AGENT_TYPES = dict.fromkeys(AGENT_FIELDS, "string") | {
    "platform": "struct<cpu string, os string, version string>"
}

DOCUMENT_SCHEMA = to_ddl(
    {
        **{name: _COLUMN_TYPES[name] for name in _LEADING_COLUMNS},
        "user_agent": f"struct<{to_ddl(_AGENT_TYPES)}>",
        **{name: _COLUMN_TYPES[name] for name in _TRAILING_COLUMNS},
    }
)


def export_lines(
    lines: DataFrame,
    name_lines: DataFrame,
    *,
    strict: bool = False,
    keep_all: bool = False,
) -> DataFrame:
    """Serialise the downloads in raw log lines to JSON, in one pass and without a shuffle.

    Each row has either a ``json_line`` to export, or a ``fault`` and its original ``line``. Other
    requests and dropped downloads are filtered out, or kept with those columns null if ``keep_all``
    is set.
    """
    is_valid_download = col("download")
    is_exported = col("exported")
    fault = col("fault")
    has_decode_fault = col("export_fault").isNotNull()
    df = decode_for_export(lines, is_package_path).filter(
        col("relevant") | lit(keep_all)
    )
    df = with_columns_computed_once(df, download=~has_decode_fault & is_download())
    df = with_columns_computed_once(
        with_release(
            df.filter(has_decode_fault | is_valid_download | lit(keep_all)), name_lines
        ),
        fault=when(is_valid_download, fatal_outcome()).otherwise(col("export_fault")),
        exported=is_valid_download & col("outcome").isin(*RESOLVED_OUTCOMES),
    ).filter(fault.isNotNull() | is_exported | lit(keep_all))
    if strict:
        df = fail_on_fault(df, "fault", *ORIGIN_COLUMNS)

    df = df.withColumn("user_agent", when(is_exported, col("user_agent")))
    df = with_agent(df, **{f"ua_{name}": name for name in AGENT_FIELDS})
    df = with_platform(df, "ua_platform", prefix="ua_")
    df = with_columns_computed_once(df, agent=when(is_exported, _agent_json()))
    df = with_columns_computed_once(
        df, document=when(is_exported, _document_json(col("agent")))
    )
    return df.select(
        *ORIGIN_COLUMNS,
        fault,
        when(fault.isNotNull(), col("line")).alias("line"),
        when(is_exported, col("response_bytes")).alias("response_bytes"),
        when(is_exported, struct(*RELEASE_COLUMNS)).alias("release"),
        lowercase_escapes(col("agent")).alias("user_agent_json"),
        lowercase_escapes(col("document")).alias("json_line"),
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten the ``user_agent`` struct of ``DOCUMENT_SCHEMA`` rows into ``ua_``-prefixed columns."""
    platform_paths = {
        "cpu": "platform.cpu",
        "os": "platform.os",
        "os_version": "platform.version",
    }
    agent_columns = [
        col(f"user_agent.{path}").alias(f"ua_{name}")
        for field in AGENT_FIELDS
        for name, path in (
            platform_paths if field == "platform" else {field: field}
        ).items()
    ]
    return documents.select(*_LEADING_COLUMNS, *agent_columns, *_TRAILING_COLUMNS)


def _agent_json() -> Column:
    """Serialise the user agent to JSON, omitting null fields except in the nested platform.

    ``to_json`` handles nulls the same way at every level, so the platform is serialised separately
    and substituted for a ``true`` placeholder. The placeholder cannot match inside a string value,
    where quotes are escaped.
    """
    fields = {name: col(f"ua_{name}") for name in AGENT_FIELDS}
    fields["platform"] = when(fields["platform"].isNotNull(), True)
    agent_json = json_object(
        *(value.alias(name) for name, value in fields.items()), keep_nulls=False
    )
    platform_json = json_object(
        col("ua_cpu").alias("cpu"),
        col("ua_os").alias("os"),
        col("ua_os_version").alias("version"),
    )
    platform_json = when(col("ua_os").isNull(), "null").otherwise(platform_json)
    merged_json = replace(
        agent_json, lit('"platform":true'), concat(lit('"platform":'), platform_json)
    )
    return when(col("ua_agent_name").isNull(), "null").otherwise(merged_json)


def _document_json(agent_json: Column) -> Column:
    trailing_columns = (
        col(name).cast(_COLUMN_TYPES[name]).alias(name) for name in _TRAILING_COLUMNS
    )
    prefix = rtrim(json_object(*_LEADING_COLUMNS), lit("}"))
    suffix = ltrim(json_object(*trailing_columns), lit("{"))
    return concat(prefix, lit(',"user_agent":'), agent_json, lit(","), suffix)
