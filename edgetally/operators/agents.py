"""Reports on user agents and platforms. Each distinct agent is parsed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    explode,
    inline,
    lit,
    rtrim,
    split,
    struct,
    when,
)

from edgetally.functions.agents import AGENT_FIELDS, is_unrecognised
from edgetally.functions.legacy_agents import (
    HISTOGRAM_AGENT,
    HISTOGRAM_FIELDS,
    LEGACY_FIELDS,
    histogram_field,
)
from edgetally.functions.platforms import platform_family, render_platform
from edgetally.functions.text import null_if_empty
from edgetally.operators.decode import ORIGIN_COLUMNS, decode_agents
from edgetally.operators.enrich import (
    with_agent,
    with_columns_computed_once,
    with_legacy_agent,
    with_platform,
)
from edgetally.operators.faults import fail_on_fault

# Maps each field that both rule sets extract to its legacy name.
_SHARED_FIELD_MAP = {
    **{name: name for name in LEGACY_FIELDS if name in AGENT_FIELDS},
    "command": "bundler_command",
    "options": "bundler_options",
}
_PLATFORM_COLUMNS = ("cpu", "os", "os_version")


def count_requests_by_agent(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per non-null ``user_agent``."""
    requests_with_agent = requests.filter(col("user_agent").isNotNull())
    return requests_with_agent.groupBy("user_agent").agg(count("*").alias("requests"))


def agent_catalog(logs: DataFrame) -> DataFrame:
    """Return each user agent with its request count and the fields parsed by the current rules."""
    return with_agent(count_requests_by_agent(logs), *AGENT_FIELDS, "command_id")


def legacy_agent_catalog(logs: DataFrame) -> DataFrame:
    """Return each user agent with its request count and the fields parsed by the legacy rules."""
    return with_legacy_agent(count_requests_by_agent(logs), *LEGACY_FIELDS)


def compare_rules(logs: DataFrame) -> DataFrame:
    """Count how often the current and legacy parsing rules agree on each field."""
    parsed = with_legacy_agent(
        with_agent(count_requests_by_agent(logs), *_SHARED_FIELD_MAP),
        **{
            f"legacy_{name}": legacy_name
            for name, legacy_name in _SHARED_FIELD_MAP.items()
        },
    )
    field_values = (
        struct(
            lit(name).alias("field"),
            col(name).alias("current"),
            col(f"legacy_{name}").alias("legacy"),
        )
        for name in _SHARED_FIELD_MAP
    )
    current = col("current")
    legacy = col("legacy")
    match_status = (
        when(current.isNull() & legacy.isNull(), "both_null")
        .when(legacy.isNull(), "only_current")
        .when(current.isNull(), "only_legacy")
        .when(current == legacy, "same")
        .otherwise("different")
    )
    return (
        parsed.select("requests", inline(array(*field_values)))
        .groupBy("field", match_status.alias("verdict"))
        .agg(F.sum("requests").alias("requests"), count("*").alias("agents"))
    )


def platform_catalog(logs: DataFrame) -> DataFrame:
    """Return each user agent platform string with its normalised fields and request count."""
    platform_counts = (
        with_agent(count_requests_by_agent(logs), "platform")
        .filter(col("platform").isNotNull())
        .groupBy("platform")
        .agg(F.sum("requests").alias("requests"))
    )
    return with_platform(platform_counts, "platform")


def rendered_platforms(logs: DataFrame) -> DataFrame:
    """Count requests and spellings per canonical platform name, and check that it round-trips."""
    rendered = (
        platform_catalog(logs)
        .filter(col("os").isNotNull())
        .withColumn("rendered", render_platform(*map(col, _PLATFORM_COLUMNS)))
    )
    reparsed = array(*(f"reread_{name}" for name in _PLATFORM_COLUMNS))
    return (
        with_platform(rendered, "rendered", prefix="reread_")
        .groupBy("rendered")
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("spellings"),
            every(array(*_PLATFORM_COLUMNS) == reparsed).alias("round_trips"),
        )
    )


def find_invalid_agent_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """The lines with an unrecognised ``user_agent``, and the undecodable ones with a ``fault``."""
    error = col("fault")
    decoded = decode_agents(lines).withColumnRenamed("stats_fault", "fault")
    if strict:
        decoded = fail_on_fault(decoded, "fault", *ORIGIN_COLUMNS)
    return decoded.filter(
        error.isNotNull() | is_unrecognised(col("user_agent"))
    ).select(
        *ORIGIN_COLUMNS,
        "user_agent",
        "fault",
        when(error.isNotNull(), col("line")).alias("line"),
    )


def bundler_field_histograms(requests: DataFrame) -> DataFrame:
    """Count bundler requests per agent ``field`` and ``value``, counting each option separately."""
    user_agent = col("user_agent")
    field = col("field")
    value = col("value")
    agents = count_requests_by_agent(requests.filter(user_agent.contains("bundler/")))
    field_values = (
        with_columns_computed_once(agents, match=HISTOGRAM_AGENT.match(user_agent))
        .withColumns(
            {name: histogram_field(name, col("match")) for name in HISTOGRAM_FIELDS}
        )
        .withColumn("platforms", platform_family(col("os")))
        .unpivot("requests", [*HISTOGRAM_FIELDS, "platforms"], "field", "value")
        .filter(value.isNotNull())
    )
    options = split(null_if_empty(rtrim(value, lit(","))), ",")
    values = when(field == "options", options).otherwise(array(value))
    return (
        field_values.select("field", explode(values).alias("value"), "requests")
        .groupBy("field", "value")
        .agg(F.sum("requests").alias("total"))
    )
