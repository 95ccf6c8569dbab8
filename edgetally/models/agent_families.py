"""Group user agents that match no specific pattern into families and suggest patterns for them.

Each user agent is normalised to a template with wildcards for versions, ids and comments. Agents
with the same template share a pattern, and templates that start with the same product name form a
family. Both are ordinary grouping keys, so no pairwise comparison is needed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from edgetally.functions.agents import is_package_tool, is_unrecognised
from edgetally.functions.requests import is_download
from edgetally.operators.enrich import with_client, with_columns_computed_once

# Matches a comment, whitespace, a value after a slash, a word, or an unclosed parenthesis.
_TOKEN_PATTERN = r"\([^()]*\)|\s+|/\S*|[^\s/(]+|\("
_PRODUCT_PATTERN = r"\A\s*(?:Ruby, )?\s*(\p{L}[\p{L}_-]*)"
_VARIABLE_WORD_PATTERN = r"[0-9]|\A[a-f]{16}\z"


def proposed_pattern(user_agent: Column) -> Column:
    """Build a regex that matches all user agents with the same template and captures versions."""

    def token_to_regex(token: Column) -> Column:
        return (
            when(token.rlike(r"\A\s"), r"\s+")
            .when(token.startswith("/"), r"/(\S*)")
            .when(token.startswith("(") & token.endswith(")"), r"\([^()]*\)")
            .when(token.rlike(_VARIABLE_WORD_PATTERN), r"[^\s/(]+")
            .otherwise(regexp_replace(token, r"[\\.+*?()|\[\]{}^$]", r"\\$0"))
        )

    parts = transform(
        regexp_extract_all(user_agent, lit(_TOKEN_PATTERN), 0), token_to_regex
    )
    return concat(lit(r"\A"), array_join(parts, ""), lit(r"\z"))


def discover_families(logs: DataFrame) -> DataFrame:
    """Return one row per ``family`` and proposed ``pattern``, with metrics for its traffic.

    ``family`` is the empty string for user agents without a product name.
    """
    user_agent = col("user_agent")
    requests = col("requests")
    non_tool_traffic = (
        logs.filter(~is_package_tool(user_agent))
        .groupBy("user_agent", "client_ip")
        .agg(count("*").alias("requests"), count_if(is_download()).alias("downloads"))
    )
    enriched = with_columns_computed_once(
        with_client(non_tool_traffic),
        family=lower(regexp_extract(user_agent, _PRODUCT_PATTERN, 1)),
        pattern=proposed_pattern(user_agent),
    )
    return (
        enriched.groupBy("family", "pattern")
        .agg(
            F.min(user_agent).alias("example"),
            count_distinct(user_agent).alias("agents"),
            count_distinct("client").alias("unique_clients"),
            F.sum(requests).alias("requests"),
            F.sum("downloads").alias("downloads"),
            bool_or(is_unrecognised(user_agent)).alias("unrecognised"),
        )
        .withColumn(
            "family_share",
            requests / F.sum(requests).over(Window.partitionBy("family")),
        )
    )
