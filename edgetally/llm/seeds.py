"""Generate candidate pairs of lines for edit-distance matching using seed-and-extend.

Each line is treated as a circular string (ring) joined by a newline, and a seed is a character
n-gram of that ring. Two lines are a candidate pair if they share a seed at positions that can be
aligned within the edit budget, and the following characters are similar (Altschul et al., 1990).

A line of n characters has n + 1 seeds, and one edit changes at most w seeds of width w. So at a
similarity of 0.8, at least one five-character seed is unchanged. Short lines index all such seeds
and have no false negatives. Nearly all long lines share one by chance, so they use wider seeds and
keep those with the lowest hashes, regardless of position. This finds a pair with high probability.
"""

import math
from fractions import Fraction
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    concat,
    count,
    encode,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from edgetally.functions.json_text import let
from edgetally.functions.text import empty_if_null
from edgetally.llm.scratch import Scratch
from edgetally.operators.enrich import with_columns_computed_once
from edgetally.operators.joins import inner_lookup, left_lookup, size_in_bytes
from edgetally.session import configured

# Seed width at a similarity of 0.8, keyed by the minimum length of the shorter line in a pair.
_SEED_WIDTHS = {0: 7, 64: 9, 128: 11, 256: 12}
_EXACT_WIDTH = 5
_SEEDS_PER_LINE = 64
_LEADING_SEEDS = 3
_CONTEXT_CHARS = 24
# Edits tend to cluster, so a context's edit rate may exceed the whole line's by this margin.
_CONTEXT_SLACK = Fraction(1, 4)

# Each seed is bit-packed into a "mark": the hash bits that select its pass, its length band, and
# its 1-based byte offset in the UTF-32 ring. Marks are split into columns by pass, so column
# pruning lets each pass read only its own.
_PASS_BITS = 4
_BAND_SHIFT = 32
_PASS_SHIFT = 35
_MARK_MASK = (1 << _PASS_SHIFT + _PASS_BITS) - 1
_PASS_COLUMNS = [f"marks{pass_id}" for pass_id in range(1 << _PASS_BITS)]
_LINES_PER_PASS = 50_000

_TILE_LINES = 1024
_SIZING_STEP = 64


def allowed_edits(max_length: Column, min_similarity: float) -> Column:
    return floor(max_length * (1 - lit(min_similarity).cast("decimal(9, 8)"))).cast(
        "int"
    )


def ordered_pair(left: Column, right: Column) -> tuple[Column, Column]:
    return least(left, right).alias("a"), greatest(left, right).alias("b")


class SeedIndex:
    """Seed index over ``lines``, which has a ``key`` and ``size`` for each distinct ``line``.

    There are no false negatives when the shorter line has fewer than ``exact_below`` characters.
    """

    def __init__(
        self, lines: DataFrame, min_similarity: float, exact_below: int, stash: Scratch
    ):
        self._min_similarity = min_similarity
        self._stash = stash
        edit_rate = 1 - Fraction(f"{min_similarity:.8f}")
        self._context_edits = math.ceil(_CONTEXT_CHARS * (edit_rate + _CONTEXT_SLACK))
        divisor = max(1, edit_rate * _EXACT_WIDTH)
        self._widths = [
            width // divisor for width in (_EXACT_WIDTH, *_SEED_WIDTHS.values())
        ]

        # Index each line in its own length band and in the bands of shorter lines it could match.
        bounds = [
            0,
            *(max(min_length, exact_below) for min_length in _SEED_WIDTHS),
            math.inf,
        ]
        size = col("size")
        min_match_length = size - col("edits")
        bands = {}
        for band, (width, low, high) in enumerate(
            zip(self._widths, bounds, bounds[1:])
        ):
            in_band = lit(low < high) & (size >= low) & (min_match_length < high)
            band_seeds = _select_seeds(self._ring(), width, every=band == 0)
            bands[f"band{band}"] = when(in_band, band_seeds).otherwise(array())
        leading_marks = _marks([F.slice(name, 1, _LEADING_SEEDS) for name in bands])
        indexed_lines = (
            lines.withColumn("edits", allowed_edits(size, min_similarity))
            .withColumns(bands)
            .withColumns(
                {"leading": leading_marks, "marks": _marks(list(map(col, bands)))}
            )
            .transform(_with_pass_columns)
            .select("key", "size", "edits", "line", "leading", *_PASS_COLUMNS)
        )
        with configured(
            lines.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            self.lines = stash(indexed_lines)

    def leader_pairs(self) -> DataFrame:
        """Return a few candidate pairs ``a``, ``b`` per line, linking most near-duplicates."""
        seeds = self._seeds(self.lines.withColumn("family", col("key")), ["leading"])
        buckets = seeds.groupBy("bucket").agg(
            count("*").alias("members"),
            min_by("key", xxhash64("key", "bucket")).alias("leader"),
        )
        members = inner_lookup(
            seeds, self._stash(buckets.filter("members > 8")), "bucket"
        )
        members = self._stash(members)
        return self._tiled_pairs(members.filter("key = leader"), members)

    def pairs(self, components: DataFrame) -> DataFrame:
        """Return candidate pairs ``a``, ``b`` from different components, possibly with duplicates.

        ``components`` maps each ``node`` to its ``parent``. The seeds are several times larger than
        the text, so they are shuffled in multiple passes, each of which releases its shuffle files.
        """
        parents = components.select(col("node").alias("key"), "parent")
        lines = left_lookup(self.lines, self._stash(parents), "key")
        lines = lines.withColumn("family", coalesce("parent", "key"))
        skewed_buckets = self._stash(self._large_buckets(lines))
        size = size_in_bytes(skewed_buckets)

        pair_dfs = []
        num_passes = 1 << min(
            _PASS_BITS, (self.lines.count() // _LINES_PER_PASS).bit_length()
        )
        for pass_id in range(num_passes):
            seeds = self._seeds(lines, _PASS_COLUMNS[pass_id::num_passes])
            unskewed = left_lookup(seeds, skewed_buckets, "bucket", size).filter(
                "members IS NULL"
            )
            joined = unskewed.alias("x").join(
                unskewed.alias("y").hint("merge"), "bucket"
            )
            pair_dfs.append(
                self._stash(self._extended(joined.filter("x.family < y.family")))
            )

        seeds = left_lookup(self._seeds(lines), skewed_buckets, "bucket", size)
        skewed = self._stash(seeds.filter("members IS NOT NULL"))
        condition = expr("x.family < y.family OR y.family = y.main_family")
        pair_dfs.append(
            self._tiled_pairs(skewed.filter("family != main_family"), skewed, condition)
        )
        return reduce(DataFrame.union, pair_dfs)

    def _ring(self) -> Column:
        wraparound = F.left("line", lit(max(self._widths) + _CONTEXT_CHARS))
        return concat("line", lit("\n"), wraparound)

    def _seeds(self, lines: DataFrame, columns: list[str] = _PASS_COLUMNS) -> DataFrame:
        """Explode ``columns`` to one row per seed. Exact-band seeds use the line as context."""
        width = lit(self._widths)[col("band")]
        segment = col("stretch")
        is_exact = col("band") == 0
        following = segment.substr(width + 1, lit(_CONTEXT_CHARS))
        # Make the context non-nullable, or the join's inferred null check would recompute it.
        context = empty_if_null(when(is_exact, col("line")).otherwise(following))
        return (
            with_columns_computed_once(lines, ring=self._ring())
            .withColumn("mark", explode(concat(*columns)))
            .withColumn("band", _extract_bits(col("mark"), _BAND_SHIFT, _PASS_SHIFT))
            .withColumn("start", _extract_bits(col("mark"), 2, _BAND_SHIFT))
            .withColumn(
                "stretch", substring("ring", col("start") + 1, width + _CONTEXT_CHARS)
            )
            .select(
                xxhash64("band", F.left(segment, width)).alias("bucket"),
                "key",
                "family",
                "size",
                "start",
                "edits",
                is_exact.alias("exact"),
                context.alias("context"),
            )
        )

    def _large_buckets(self, lines: DataFrame) -> DataFrame:
        """Estimate ``members`` and ``main_family`` for skewed buckets from a sample of lines.

        The estimates only affect how work is distributed.
        """
        return (
            self._seeds(lines.filter(pmod(xxhash64("key"), lit(_SIZING_STEP)) == 0))
            .groupBy("bucket", "family")
            .count()
            .groupBy("bucket")
            .agg(
                (F.sum("count") * _SIZING_STEP).alias("members"),
                max_by("family", "count").alias("main_family"),
            )
            .filter(col("members") > _TILE_LINES)
        )

    def _tiled_pairs(
        self,
        probes: DataFrame,
        members: DataFrame,
        condition: Column | str = "x.key != y.key",
    ) -> DataFrame:
        """Find pairs with a salted join: split buckets into tiles and replicate probes to each."""
        num_tiles = ceil(col("members") / _TILE_LINES)
        x = probes.withColumn("tile", explode(sequence(lit(0), num_tiles - 1))).alias(
            "x"
        )
        y = members.withColumn("tile", pmod("key", num_tiles)).alias("y")
        return self._extended(
            x.join(y.hint("merge"), ["bucket", "tile"]).filter(condition)
        )

    def _extended(self, seed_matches: DataFrame) -> DataFrame:
        """Return distinct pairs whose seeds ``x`` and ``y`` can align and have similar contexts."""
        max_edits = greatest("x.edits", "y.edits")
        min_edits = expr(
            "abs(x.start - y.start) + abs(x.size - x.start - y.size + y.start)"
        )
        limit = f"IF(x.exact AND y.exact, greatest(x.edits, y.edits), {self._context_edits})"
        is_similar = expr(f"levenshtein(x.context, y.context, {limit}) >= 0")
        return (
            seed_matches.filter((min_edits <= max_edits) & is_similar)
            .select(*ordered_pair(col("x.key"), col("y.key")))
            .distinct()
        )


def _select_seeds(ring: Column, width: int, every: bool) -> Column:
    """Return packed seed hashes and offsets, sorted by hash: all if ``every``, else the lowest.

    The sort is kept outside any lambda so that Spark sorts primitives instead of boxed objects.
    """

    def hash_seeds(encoded: Column) -> Column:
        def pack_seed(offset: Column) -> Column:
            seed_hash = xxhash64(substring(encoded, offset, 4 * width))
            return seed_hash.bitwiseAND(-1 << _PASS_SHIFT).bitwiseOR(offset)

        return transform(sequence(lit(1), 4 * col("size") + 1, lit(4)), pack_seed)

    # UTF-32 is fixed-width, so a seed can be sliced without scanning from the start of the line.
    sorted_seeds = sort_array(let(encode(ring, "UTF-32"), hash_seeds))
    return sorted_seeds if every else F.slice(sorted_seeds, 1, _SEEDS_PER_LINE)


def _marks(bands: list[Column]) -> Column:
    """Encode the selected seeds of every band as a single array of marks."""

    def encode_band(band: int, seeds: Column) -> Column:
        band_bits = band << _BAND_SHIFT
        return transform(
            seeds, lambda seed: seed.bitwiseAND(_MARK_MASK).bitwiseOR(band_bits)
        )

    return concat(*(encode_band(band, seeds) for band, seeds in enumerate(bands)))


def _with_pass_columns(lines: DataFrame) -> DataFrame:
    """Split ``marks`` into per-pass columns by sorting with a sentinel at each pass boundary."""
    sentinels = [pass_id << _PASS_SHIFT for pass_id in range(len(_PASS_COLUMNS) + 1)]
    positions = (
        array_position("fenced", sentinel).cast("int") for sentinel in sentinels
    )
    slices = (
        F.slice("fenced", low + 1, high - low - 1) for low, high in pairwise(positions)
    )
    with_sentinels = lines.withColumn(
        "fenced", sort_array(concat("marks", lit(sentinels)))
    )
    return with_sentinels.withColumns(dict(zip(_PASS_COLUMNS, slices)))


def _extract_bits(value: Column, low: int, high: int) -> Column:
    return shiftright(value.bitwiseAND((1 << high) - 1), low).cast("int")
