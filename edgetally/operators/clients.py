"""Per-client activity analysis over time.

Traffic is skewed: a single gateway address can account for a large share of all requests. Rows are
pre-aggregated into time buckets before any per-client window, so window partition size depends on
the time range rather than the client's request volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from edgetally.functions.addresses import ANONYMOUS_ADDRESS, address_family
from edgetally.functions.times import HOUR, utc_week
from edgetally.functions.versions import series_sort_key, version_series
from edgetally.operators.client_stats import daily_requests
from edgetally.operators.counted import validate_index_requests
from edgetally.operators.enrich import (
    filter_bundler_commands,
    filter_valid_client,
    filter_valid_time,
    with_client,
)
from edgetally.operators.graphs import connected_components
from edgetally.operators.joins import inner_lookup, left_lookup
from edgetally.workspace import materialize


def address_catalog(logs: DataFrame) -> DataFrame:
    """Return each logged IP address with its family, canonical form and request count."""
    client_ip = coalesce("client_ip", lit(ANONYMOUS_ADDRESS)).alias("client_ip")
    addresses = with_client(logs.groupBy(client_ip).agg(count("*").alias("requests")))
    family = address_family(col("client")).alias("family")
    return addresses.select("client_ip", family, "client", "requests")


def version_history(logs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each client's most-used Ruby version per active day."""
    daily_versions = (
        daily_requests(logs, ("ruby",))
        .filter(col("ruby").isNotNull() & (col("client") != ANONYMOUS_ADDRESS))
        .groupBy("client", "day", "ruby")
        .count()
        .repartition("client")
        .groupBy("client", "day")
        .agg(max_by("ruby", struct("count", "ruby")).alias("ruby"))
    )
    client_window = Window.partitionBy("client").orderBy("day")
    days_left = (
        count("*").over(Window.partitionBy("client"))
        - row_number().over(client_window)
        + 1
    )
    changed = ~col("ruby").eqNullSafe(lag("ruby").over(client_window))
    return (
        daily_versions.withColumns({"days_left": days_left, "changed": changed})
        .filter("changed")
        .select(
            "client",
            "ruby",
            col("day").alias("valid_from"),
            lead("day").over(client_window).alias("valid_to"),
            (col("days_left") - lead("days_left", 1, 0).over(client_window)).alias(
                "active_days"
            ),
        )
    )


def upgrade_paths(history: DataFrame) -> DataFrame:
    """Count transitions between Ruby release series in the output of :func:`version_history`."""
    previous_version = lag("ruby").over(
        Window.partitionBy("client").orderBy("valid_from")
    )
    transitions = history.withColumn("previous", previous_version).select(
        "client",
        version_series("previous").alias("from_series"),
        version_series("ruby").alias("to_series"),
    )
    from_key = series_sort_key(col("from_series"))
    to_key = series_sort_key(col("to_series"))
    direction = (
        when(to_key > from_key, "up").when(to_key < from_key, "down").otherwise("same")
    )
    return (
        transitions.dropna()
        .groupBy("from_series", "to_series", direction.alias("direction"))
        .agg(
            count("*").alias("moves"), count_distinct("client").alias("unique_clients")
        )
    )


def retention_cohorts(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of clients first seen in the same week."""
    active_weeks = (
        validate_index_requests(logs)
        .filter(col("fault").isNull() & (col("client") != ANONYMOUS_ADDRESS))
        .select("client", utc_week("request_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client")))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_clients"))
        .withColumn(
            "cohort_size",
            F.max("active_clients").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_clients") / col("cohort_size"))
    )


def sessionize(logs: DataFrame, gap: int = 1800) -> DataFrame:
    """Group each client's requests into sessions, split by more than ``gap`` seconds of inactivity.

    Requests are pre-aggregated into ``gap``-second slots, which cannot span two sessions. Distinct
    user agents are counted in the same pass: an agent is new to a session unless its previous slot
    falls within that session.
    """
    epoch_seconds = unix_seconds("request_time")
    agent_window = Window.partitionBy("client", "user_agent").orderBy("slot")
    slots = (
        filter_valid_time(filter_valid_client(logs))
        .groupBy("client", "user_agent", floor(epoch_seconds / gap).alias("slot"))
        .agg(
            F.min(epoch_seconds).alias("first"),
            F.max(epoch_seconds).alias("last"),
            count("*").alias("rows"),
        )
        .withColumn("previous_slot", lag("slot").over(agent_window))
        .groupBy("client", "slot", "previous_slot")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
            count("user_agent").alias("agents"),
        )
    )
    client_window = Window.partitionBy("client").orderBy("first", "previous_slot")
    last_seen = F.max("last").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("first") - last_seen > gap, lit(True))
    seen_in_session = col("previous_slot") >= floor(col("start") / gap)
    return (
        slots.withColumn("opening", when(is_session_start, col("first")))
        .withColumn("start", F.max("opening").over(client_window))
        .groupBy("client", timestamp_seconds("start").alias("started"))
        .agg(
            timestamp_seconds(F.max("last")).alias("ended"),
            F.sum("rows").alias("requests"),
            F.sum(when(seen_in_session, 0).otherwise(col("agents"))).alias("agents"),
        )
    )


def peak_rates(logs: DataFrame, span: int = 60) -> DataFrame:
    """Return each client's peak request count in any ``span``-second window, and when it occurred.

    The sliding window is partitioned by client and time block. The last seconds of each block are
    replicated into the next, where they contribute to the rolling sum and are then filtered out.
    """
    block_length = max(HOUR, span)
    second, block = col("second"), col("block")
    primary_block = floor(second / block_length)
    blocks = sequence(primary_block, floor((second + span - 1) / block_length))
    sliding_window = (
        Window.partitionBy("client", "block").orderBy(second).rangeBetween(1 - span, 0)
    )
    return (
        filter_valid_time(filter_valid_client(logs))
        .groupBy("client", unix_seconds("request_time").alias("second"))
        .count()
        .withColumn("block", explode(blocks))
        .withColumn("load", F.sum("count").over(sliding_window))
        .filter(block == primary_block)
        .groupBy("client")
        .agg(
            F.sum("count").alias("requests"),
            F.max("load").alias("peak_requests"),
            timestamp_seconds(max_by(second, struct("load", -second))).alias("peak_at"),
        )
    )


def sample_client_panel(logs: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample 1 in ``one_in`` clients by a seeded hash of the address, keeping all their requests."""
    return filter_valid_client(logs).filter(
        pmod(xxhash64(lit(seed), "client"), lit(one_in)) == 0
    )


def address_groups(logs: DataFrame) -> DataFrame:
    """Group clients into connected components, linked by shared Bundler command IDs.

    Each client gets a single edge per command, to that command's minimum client. This yields the
    same components as connecting all pairs, with only a linear number of edges.
    """
    command_clients = materialize(
        filter_valid_client(filter_bundler_commands(logs))
        .select("command_id", "client")
        .distinct()
    )
    shared_commands = materialize(
        command_clients.groupBy("command_id")
        .agg(F.min("client").alias("smallest"), count("*").alias("clients"))
        .filter("clients > 1")
    )
    edges = inner_lookup(command_clients, shared_commands, "command_id").select(
        "client", "smallest"
    )
    components = connected_components(edges).toDF("client", "group_id")
    members = materialize(
        command_clients.select("client", col("client").alias("group_id"))
        .unionByName(components)
        .groupBy("client")
        .agg(F.min("group_id").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return left_lookup(members, group_sizes, "group_id").select(
        "client", "group_id", "group_size"
    )
