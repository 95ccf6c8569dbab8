"""Select the requests counted in the client statistics: one index request per tool invocation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, substring, when

from edgetally.functions.agents import AGENT_FIELDS
from edgetally.functions.requests import is_index_request
from edgetally.operators.decode import ORIGIN_COLUMNS, decode_for_stats
from edgetally.operators.enrich import with_agent, with_client, with_request_time
from edgetally.operators.faults import fail_on_fault

VERSION_FIELDS = ("bundler", "rubygems", "ruby")
STATS_FIELDS = (
    "tls_cipher",
    "rubygems",
    "bundler",
    "ruby",
    "platform",
    "ci",
    "gemstash",
)


def validate_index_requests(logs: DataFrame) -> DataFrame:
    """Filter logs to index requests and add ``request_time``, ``client`` and a nullable ``fault``."""
    requests = with_client(with_request_time(logs.filter(is_index_request())))
    has_missing_field = expr(
        "request_query IS NULL OR user_agent IS NULL OR tls_cipher IS NULL"
    )
    return requests.withColumn(
        "fault",
        when(has_missing_field, "missing_field")
        .when(col("client").isNull(), "bad_address")
        .when(col("request_time").isNull(), "bad_timestamp"),
    )


def counted_requests(
    logs: DataFrame, fields: Sequence[str] = STATS_FIELDS, *, any_gemstash: bool = False
) -> DataFrame:
    """Return valid index requests with the given ``fields``.

    The output also has ``object_key``, ``request_time``, ``client`` and ``request_path``. Each
    field is resolved as a user agent field first, then as a log column. If ``any_gemstash`` is
    set, ``gemstash`` is also extracted from Bundler user agents.
    """
    agent_fields = {name: name for name in fields if name in AGENT_FIELDS}
    if any_gemstash:
        agent_fields["gemstash"] = "any_gemstash"
    valid_requests = validate_index_requests(logs).filter(col("fault").isNull())
    return with_agent(valid_requests, **agent_fields).select(
        "object_key", "request_time", "client", "request_path", *fields
    )


def validate_and_project_lines(
    lines: DataFrame, *, strict: bool = False, keep_all: bool = False
) -> DataFrame:
    """Validate raw lines and project only what the statistics need, so the result can be cached.

    Invalid lines have a ``fault`` and their raw text; valid index requests have the ``counted``
    struct. Other lines have only the origin columns, and most are dropped unless ``keep_all`` is set.
    """
    decoded = decode_for_stats(lines).filter(col("relevant") | lit(keep_all))
    if strict:
        decoded = fail_on_fault(decoded, "stats_fault", *ORIGIN_COLUMNS)
    is_valid = col("stats_fault").isNull()
    request = struct(
        substring("timestamp", 1, 10).alias("day"), "client", "user_agent", "tls_cipher"
    )
    is_counted = col("client").isNotNull()
    return decoded.select(
        *ORIGIN_COLUMNS,
        col("stats_fault").alias("fault"),
        when(~is_valid, col("line")).alias("line"),
        when(is_valid & is_counted, request).alias("counted"),
    )


def counted_lines(validated_lines: DataFrame) -> DataFrame:
    """Extract the counted requests from the output of :func:`validate_and_project_lines`.

    The result has ``object_key``, ``day``, ``client`` and ``STATS_FIELDS``.
    """
    requests = validated_lines.filter(col("counted").isNotNull())
    return with_counted_fields(requests.select("object_key", "counted"))


def with_counted_fields(validated_lines: DataFrame) -> DataFrame:
    """Expand ``counted`` into ``day``, ``client`` and ``STATS_FIELDS``, propagating nulls."""
    requests = validated_lines.select("*", "counted.*").drop("counted")
    agent_fields = (name for name in STATS_FIELDS if name in AGENT_FIELDS)
    return with_agent(requests, *agent_fields).drop("user_agent")


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return origin, ``fault`` and text of lines rejected by :func:`validate_and_project_lines`."""
    return validated_lines.filter(col("fault").isNotNull()).select(
        *ORIGIN_COLUMNS, "fault", "line"
    )
