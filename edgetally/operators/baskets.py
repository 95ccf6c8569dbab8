"""Find packages that are installed together, without enumerating every pair in each basket.

A basket is the set of gems that one bundler command downloads. The result is exact for baskets of
any size, and three optimisations keep the cost close to the output size:

* Prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). If two gems
  share two baskets, at least one is not the largest basket of either gem. Each gem is therefore
  excluded from its largest basket during candidate generation, and that basket is checked
  afterwards. A mirror that fetches the whole registry in one command generates no candidates.
* Large baskets are split into tiles of bounded size, which are distributed across all tasks.
* Identical tiles, e.g. from a CI system that repeatedly installs the same bundle, are deduplicated
  before being exploded into pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from edgetally.operators.enrich import filter_bundler_commands
from edgetally.operators.joins import left_lookup, size_in_bytes
from edgetally.workspace import checkpoint, materialize


def co_downloads(downloads: DataFrame, tile_width: int = 128) -> DataFrame:
    """Return gem pairs that co-occur in at least two baskets, with their counts and lift."""
    items = materialize(
        filter_bundler_commands(downloads)
        .select(col("command_id").alias("basket"), "gem")
        .distinct()
    )
    basket_sizes = materialize(items.groupBy("basket").agg(count("*").alias("size")))
    items_with_size = left_lookup(items, basket_sizes, "basket")
    gem_stats = checkpoint(
        items_with_size.groupBy("gem")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        .selectExpr(
            "gem",
            "baskets",
            "largest.size AS largest_size",
            "largest.basket AS largest",
        )
    )
    lookup_bytes = size_in_bytes(gem_stats)
    prefixes = left_lookup(items_with_size, gem_stats, "gem", lookup_bytes).filter(
        "size > 1 AND basket != largest"
    )

    pairs = _count_shared_baskets(prefixes, tile_width)
    for side in ("a", "b"):
        side_stats = gem_stats.toDF(*(f"{name}_{side}" for name in gem_stats.columns))
        pairs = left_lookup(pairs, side_stats, f"gem_{side}", lookup_bytes)

    # Only the smaller of the two largest baskets can be shared without having been counted.
    a_is_smaller = expr("(largest_size_a, largest_a) <= (largest_size_b, largest_b)")
    join_keys = {
        "basket": when(a_is_smaller, col("largest_a")).otherwise(col("largest_b")),
        "gem": when(a_is_smaller, col("gem_b")).otherwise(col("gem_a")),
    }
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return (
        pairs.withColumns(join_keys)
        .join(items.withColumn("also_shared", lit(1)), list(join_keys), "left")
        .withColumn("together", col("shared") + zeroifnull("also_shared"))
        .filter("together >= 2")
        .withColumn(
            "lift", col("together") * float(basket_sizes.count()) / support_product
        )
        .select("gem_a", "gem_b", "together", "baskets_a", "baskets_b", "lift")
    )


def _count_shared_baskets(items: DataFrame, tile_width: int) -> DataFrame:
    """Count the ``shared`` baskets in ``items`` for each pair of ``gem_a`` and ``gem_b``."""
    num_shards = ceil(col("size") / tile_width)
    shard = col("strip")
    other_shard = col("other")
    tiles = (
        items.select(
            "basket",
            "gem",
            pmod(xxhash64("gem"), num_shards).alias("strip"),
            explode(sequence(lit(0), num_shards - 1)).alias("other"),
        )
        .groupBy("basket", least(shard, other_shard), greatest(shard, other_shard))
        .agg(
            sort_array(collect_list(when(shard <= other_shard, col("gem")))).alias(
                "rows"
            ),
            sort_array(collect_list(when(shard >= other_shard, col("gem")))).alias(
                "columns"
            ),
            every(shard == other_shard).alias("diagonal"),
        )
        .groupBy("rows", "columns", "diagonal")
        .count()
    )
    row_gem, col_gem = col("row"), col("column")
    return (
        tiles.withColumn("row", explode("rows"))
        .withColumn("column", explode("columns"))
        .filter(~col("diagonal") | (row_gem < col_gem))
        .groupBy(
            least(row_gem, col_gem).alias("gem_a"),
            greatest(row_gem, col_gem).alias("gem_b"),
        )
        .agg(F.sum("count").alias("shared"))
    )
