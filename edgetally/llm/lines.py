"""Remove exact and near-duplicate lines from a corpus using only DataFrame functions.

1. Normalise each line and compute a 128-bit SimHash of its distinct words (Charikar, 2002).
2. Deduplicate identical lines.
3. Split the hash into blocks for LSH bucketing. Hashes whose Hamming distance is below the number
   of blocks must share a block (Manku et al., 2007), and many more distant hashes do too.
4. Changing just a few words can alter every block, so also generate candidate pairs from shared
   substrings, independently of the hashes (see ``seeds``).
5. Add an edge for each candidate pair whose edit similarity meets the threshold.
6. Keep the first occurrence in each connected component.

Lines are keyed by a 64-bit hash of their normalised text.
"""

import math
from functools import partial, reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    pmod,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from edgetally.functions.json_text import let
from edgetally.llm.corpus import select_texts, with_text_edits
from edgetally.llm.scratch import Scratch, materialize
from edgetally.llm.seeds import SeedIndex, allowed_edits, ordered_pair
from edgetally.operators.enrich import with_columns_computed_once
from edgetally.operators.graphs import connected_components
from edgetally.operators.joins import inner_lookup, is_hot_key, salted_lookup

_HASH_COLUMNS = ("hash0", "hash1")
_SIMHASH_BITS = 64 * len(_HASH_COLUMNS)
# Each sum counts four bit positions at once in 16-bit lanes. The three lower lanes count set bits.
# The top lane adds 0.5 for an unset bit and subtracts 0.5 for a set bit, so the sum cannot overflow.
_LANE_BITS = 16
_LANE_HIGH_BITS_MASK = 0x8000_8000_8000_8000 - (1 << 64)
_LOWER_LANES_MASK = 0x0001_0001_0001
_HALF_IN_TOP_LANE = 1 << 47

_TILE_LINES = 256
_CHUNK_WORDS = 24
# Prefix/suffix length per allowed edit. Unrelated texts differ in two of every three characters,
# so this is enough to reject them.
_END_CHARS_PER_EDIT = 1.7
# Above this edit budget, the prefix/suffix check costs more than comparing all chunks.
_MANY_EDITS = 256

# Characters compared per verification pass, as a fraction of the total across distinct lines.
_PASS_SHARE = 0.5
_LEAST_PASS_CHARS = 64 << 20


def find_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    blocks: int = 5,
    max_distance: int = 24,
    exact_below: int = 32,
) -> DataFrame:
    """Return ``doc_id`` and the zero-based ``dropped`` line numbers for documents with duplicates.

    Lines are split on line feeds and normalised to lowercase alphanumeric words. A line with no
    words is never dropped. Two lines match if the similarity of their normalised texts
    (1 - edit distance / longer length) is at least ``min_similarity``. Each connected component
    keeps its first occurrence by ``doc_id`` and line number, even within a single document.

    Lines are compared if they share a seed, or if their hashes agree in one of ``blocks`` blocks
    and differ in at most ``max_distance`` bits. This finds every match for lines shorter than
    ``exact_below`` characters. Longer matches can be missed when dense edits leave almost no seed
    intact; raising ``exact_below`` prevents this at the cost of comparing most pairs.

    Null texts have no lines. Rows with a null id are dropped, and rows that share an id are treated
    as one document.
    """
    with Scratch(docs.sparkSession) as stash:
        texts = select_texts(docs)
        occurrences = stash(compute_line_hashes(texts))
        lines = stash(_deduplicate_lines(occurrences))
        members = _bucket_members(lines, blocks, max_distance, stash)
        seed_index = SeedIndex(
            _distinct_normalized_lines(texts), min_similarity, exact_below, stash
        )
        verify = partial(
            _verify_pairs,
            forms=seed_index.lines,
            min_similarity=min_similarity,
            stash=stash,
        )

        # Lines that match their bucket's leader are transitively connected and need no pairwise
        # comparison. Only unmatched lines are compared with the whole bucket.
        leaders, non_leaders = members.filter("leads"), members.filter("NOT leads")
        leader_pairs = _find_candidate_pairs(
            leaders, non_leaders, min_similarity, max_distance
        )
        edges = verify(leader_pairs.union(seed_index.leader_pairs()))
        components = connected_components(edges)
        non_leaders = non_leaders.filter("members > 2")
        leader_pair_cols = ordered_pair(col("key"), col("leader"))
        unmatched = non_leaders.select("*", *leader_pair_cols).join(
            edges, ["a", "b"], "left_anti"
        )
        remaining_pairs = _find_candidate_pairs(
            unmatched, non_leaders, min_similarity, max_distance
        )
        remaining_pairs = remaining_pairs.join(edges, ["a", "b"], "left_anti")
        edges = components.union(
            verify(remaining_pairs.union(seed_index.pairs(components)))
        )
        return materialize(
            _find_duplicate_occurrences(occurrences, lines, connected_components(edges))
        )


def drop_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the lines listed in ``duplicates`` from ``text``, preserving all other columns.

    The text becomes empty if every line is removed. Null texts stay null.
    """

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    edits = duplicates.select("doc_id", "dropped")
    return with_text_edits(
        docs, edits, lambda text: let(split(text, "\n"), join_remaining_lines)
    )


def compute_line_hashes(texts: DataFrame) -> DataFrame:
    """Compute each normalised line's ``key``, ``size`` and SimHash, by ``doc_id`` and ``number``.

    Words are aggregated in the task that explodes them, so only the sums are shuffled. A lane
    overflows above roughly 65,000 distinct words, which only makes that line's hash less accurate.
    """
    word_hashes = (
        _tokenize_lines(texts)
        .select("doc_id", "number", "key", "size", explode(array_distinct("words")))
        .withColumn("hash0", xxhash64("col"))
        .withColumn("hash1", xxhash64("hash0"))
    )
    lane_sums = (
        F.sum(_lane_increments(half, shift)).alias(f"{half}_{shift}")
        for half in _HASH_COLUMNS
        for shift in range(_LANE_BITS)
    )
    passthrough = F.max("key").alias("key"), F.max("size").alias("size")
    summed = word_hashes.groupBy("doc_id", "number").agg(
        *passthrough, count("*").alias("n"), *lane_sums
    )
    # Adding the bias sets a lane's top bit if and only if over half of the n word hashes set that bit.
    bias = f"greatest(32767 - (n >> 1), 0) * {_LOWER_LANES_MASK}L - (n & 1) * {_HALF_IN_TOP_LANE}L"
    summed = with_columns_computed_once(summed, bias=expr(bias))
    return summed.select(
        "doc_id", "number", "key", "size", *map(_majority_bits, _HASH_COLUMNS)
    )


def _tokenize_lines(texts: DataFrame) -> DataFrame:
    """Return each normalised line's ``words``, ``key`` and ``size``, by ``doc_id`` and ``number``."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = with_columns_computed_once(lines, words=_words(col("line")))
    return with_columns_computed_once(
        lines, key=xxhash64("words"), size=length(array_join("words", " "))
    )


def _words(line: Column) -> Column:
    return regexp_extract_all(lower(line), lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0)


def _lane_increments(half: str, shift: int) -> Column:
    """Return one word's lane increments for bits ``shift``, ``shift + 16`` and so on."""
    return expr(
        f"({half} << {15 - shift} & {_LANE_HIGH_BITS_MASK}L) >> 15 | {_HALF_IN_TOP_LANE}L"
    )


def _majority_bits(half: str) -> Column:
    shifts = range(_LANE_BITS)
    bits = (
        f"(({half}_{shift} + bias) & {_LANE_HIGH_BITS_MASK}L) >>> {15 - shift}"
        for shift in shifts
    )
    return expr(" | ".join(bits)).alias(half)


def _deduplicate_lines(occurrences: DataFrame) -> DataFrame:
    """Return one row per distinct line, with its count (``copies``) and ``first`` occurrence."""
    return occurrences.groupBy("key", "size", *_HASH_COLUMNS).agg(
        count("*").alias("copies"), F.min(struct("doc_id", "number")).alias("first")
    )


def _lsh_bucket_keys(blocks: int) -> Column:
    """Return one bucket key per SimHash block, shared only by lines that agree in that block."""
    bucket_keys = []
    for block_id, (low, high) in enumerate(
        pairwise(_SIMHASH_BITS * i // blocks for i in range(blocks + 1))
    ):
        block_mask = ((1 << high) - (1 << low)).to_bytes(_SIMHASH_BITS // 8, "little")
        masks = (
            int.from_bytes(block_mask[i : i + 8], "little", signed=True) for i in (0, 8)
        )
        masked_hashes = (
            col(half).bitwiseAND(lit(mask))
            for half, mask in zip(_HASH_COLUMNS, masks)
            if mask
        )
        bucket_keys.append(xxhash64(lit(block_id), *masked_hashes))
    return array(*bucket_keys)


def _bucket_members(
    lines: DataFrame, blocks: int, max_distance: int, stash: Scratch
) -> DataFrame:
    """Return the lines in each bucket that may contain a match, with the most frequent as leader.

    Most multi-line buckets contain two unrelated lines and can be pruned by XORing their hashes.
    """
    bucketed = lines.drop("first").withColumn(
        "bucket", explode(_lsh_bucket_keys(blocks))
    )
    leader_priority = expr("shiftleft(least(copies, 127), 56) | key >>> 8")
    buckets = bucketed.groupBy("bucket").agg(
        count("*").alias("members"),
        max_by("key", leader_priority).alias("leader"),
        bit_count(bit_xor(expr(" ^ ".join(_HASH_COLUMNS)))).alias("least_distance"),
    )
    candidate_buckets = buckets.filter(
        f"members > 2 OR members = 2 AND least_distance <= {max_distance}"
    )
    members = inner_lookup(
        bucketed, stash(candidate_buckets.drop("least_distance")), "bucket"
    )
    return stash(members.withColumn("leads", col("key") == col("leader")))


def _find_candidate_pairs(
    probes: DataFrame, members: DataFrame, min_similarity: float, max_distance: int
) -> DataFrame:
    """Return distinct probe/member pairs that share a bucket and pass the Hamming and length filters.

    Large buckets are salted into tiles to spread them across tasks, with probes replicated per tile.
    """
    num_tiles = ceil(col("members") / _TILE_LINES)
    x = probes.withColumn("tile", explode(sequence(lit(0), num_tiles - 1))).alias("x")
    y = members.withColumn("tile", pmod("key", num_tiles)).alias("y")
    hamming_distance = reduce(
        add, (expr(f"bit_count(x.{half} ^ y.{half})") for half in _HASH_COLUMNS)
    )
    max_edits = allowed_edits(greatest("x.size", "y.size"), min_similarity)
    return (
        x.join(y, ["bucket", "tile"])
        .filter(
            (hamming_distance <= max_distance)
            & (expr("abs(x.size - y.size)") <= max_edits)
        )
        .filter("x.key != y.key")
        .select(*ordered_pair(col("x.key"), col("y.key")))
        .distinct()
    )


def _distinct_normalized_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalised ``line`` with its ``key`` and ``size``, evenly partitioned."""
    non_empty = _tokenize_lines(texts).filter("size > 0")
    return non_empty.select(
        "key", "size", array_join("words", " ").alias("line")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, forms: DataFrame, min_similarity: float, stash: Scratch
) -> DataFrame:
    """Return the distinct ``pairs`` whose normalised lines in ``forms`` meet ``min_similarity``.

    A line is shuffled once per pair, which can total many times the corpus size. Pairs are
    therefore verified in passes, each of which deletes its temporary files.
    """
    spark = pairs.sparkSession
    with Scratch(spark) as shared_stash:
        pairs = shared_stash(pairs.distinct())
        hot = {side: is_hot_key(pairs, side) for side in "ab"}
        # Keep a line's pairs in the same pass, unless it is a hot key that would overload the pass.
        pass_hash = xxhash64("a", when(hot["a"], col("b")))
        matches = []
        num_passes = _pass_count(pairs, forms)
        for pass_id in range(num_passes):
            with Scratch(spark) as pass_stash:
                pass_pairs = pairs.filter(pmod(pass_hash, lit(num_passes)) == pass_id)
                with_lines = _with_lines(pass_pairs, forms, hot, pass_stash)
                matches.append(stash(_similar(with_lines, min_similarity)))
    return reduce(DataFrame.union, matches)


def _count_key_occurrences(pairs: DataFrame) -> DataFrame:
    """Count how often each ``key`` appears on each side of the pairs (``as_a`` and ``as_b``)."""
    endpoints = pairs.unpivot([], ["a", "b"], "side", "key")
    counts = (count_if(col("side") == side).alias(f"as_{side}") for side in "ab")
    return endpoints.groupBy("key").agg(*counts)


def _pass_count(pairs: DataFrame, forms: DataFrame) -> int:
    sizes = forms.select("key", "size").join(_count_key_occurrences(pairs), "key")
    pair_chars, distinct_chars = sizes.agg(
        expr("sum(size * (as_a + as_b))"), F.sum("size")
    ).first()
    return (
        math.ceil(pair_chars / max(distinct_chars * _PASS_SHARE, _LEAST_PASS_CHARS))
        if pair_chars
        else 1
    )


def _with_lines(
    pairs: DataFrame, forms: DataFrame, hot: dict[str, Column], stash: Scratch
) -> DataFrame:
    """Add the normalised texts ``line_a`` and ``line_b``. Each join shuffles only the lines it needs."""
    texts = stash(
        inner_lookup(
            forms.select("key", "line"), stash(_count_key_occurrences(pairs)), "key"
        )
    )
    for side in "ab":
        lookup = texts.filter(f"as_{side} > 0").selectExpr(
            f"key AS {side}", f"line AS line_{side}"
        )
        pairs = salted_lookup(pairs, lookup, side, hot[side])
    return pairs


def _similar(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return exactly the pairs within the allowed edit distance, using cheap bounds where possible.

    Common leading and trailing words do not affect the distance and are trimmed. Summing the
    distances between corresponding chunks of the remainder gives an upper bound that accepts most
    matches, while a prefix/suffix check rejects most non-matches. Only undecided pairs need the
    full quadratic Levenshtein computation.
    """
    max_length = greatest(length("line_a"), length("line_b"))
    prefix_length_sql = (
        "array_position(zip_with({0}, {1}, (x, y) -> x <=> y), false) - 1"
    )
    suffix_length_sql = prefix_length_sql.format("reverse(words_a)", "reverse(words_b)")
    trim_sql = "slice({0}, head + 1, size({0}) - head - tail)"
    join_words_sql = "array_join(array_append({0}, ''), ' ')"
    chunk_sql = join_words_sql.format(f"slice({{0}}, i, {_CHUNK_WORDS})")
    chunk_starts_sql = (
        f"sequence(1, greatest(size(words_a), size(words_b)), {_CHUNK_WORDS})"
    )
    chunk_distance_sql = (
        f"levenshtein({chunk_sql.format('words_a')}, {chunk_sql.format('words_b')})"
    )
    upper_bound_sql = (
        f"aggregate({chunk_starts_sql}, 0, (total, i) -> total + {chunk_distance_sql})"
    )
    bound_within_budget = expr(f"{upper_bound_sql} <= allowed")
    is_similar = (
        when((col("allowed") > _MANY_EDITS) & bound_within_budget, True)
        .when(
            _prefix_or_suffix_exceeds_edits(
                col("rest_a"), col("rest_b"), col("allowed")
            ),
            False,
        )
        .otherwise(
            bound_within_budget | expr("levenshtein(rest_a, rest_b, allowed) >= 0")
        )
    )
    return (
        pairs.withColumn("allowed", allowed_edits(max_length, min_similarity))
        .withColumns({f"words_{side}": split(f"line_{side}", " ") for side in "ab"})
        .withColumn("head", expr(prefix_length_sql.format("words_a", "words_b")))
        .withColumn("room", expr("least(size(words_a), size(words_b)) - head"))
        .withColumn("tail", least(expr(suffix_length_sql), "room"))
        .withColumns(
            {name: expr(trim_sql.format(name)) for name in ("words_a", "words_b")}
        )
        .withColumns(
            {
                f"rest_{side}": expr(join_words_sql.format(f"words_{side}"))
                for side in "ab"
            }
        )
        # Use explode instead of a filter, where Spark would recompute the columns above per reference.
        .select("a", "b", explode(when(is_similar, array(lit(True)))))
        .select("a", "b")
    )


def _prefix_or_suffix_exceeds_edits(
    text_a: Column, text_b: Column, max_edits: Column
) -> Column:
    """Check whether the prefixes or suffixes of two texts already differ by more than ``max_edits``.

    Trimming the same number of characters from the same end of both texts never increases their
    distance (Ukkonen, 1985), so this is false for every pair within the limit. A length difference
    consumes part of the edit budget, so a larger difference allows shorter prefixes and suffixes.
    """
    slack = greatest(max_edits - F.abs(length(text_a) - length(text_b)), lit(1))
    compare_length = (sqrt(max_edits) * sqrt(slack) * _END_CHARS_PER_EDIT).cast("int")
    trim_length = least(length(text_a), length(text_b)) - compare_length
    prefix_exceeds, suffix_exceeds = (
        levenshtein(
            *(slice_fn(text, length(text) - trim_length) for text in (text_a, text_b))
        )
        > max_edits
        for slice_fn in (left, right)
    )
    return (trim_length > 0) & (prefix_exceeds | suffix_exceeds)


def _find_duplicate_occurrences(
    occurrences: DataFrame, lines: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all but each component's first occurrence, without collecting all copies of a line."""
    first_occurrences = (
        lines.select("key", "first")
        .join(components.withColumnRenamed("node", "key"), "key", "left")
        .groupBy(coalesce("parent", "key"))
        .agg(F.min("first").alias("first"))
        .select("first.doc_id", col("first.number").alias("kept"))
    )
    dropped = array_sort(array_except(collect_list("number"), collect_list("kept")))
    return (
        occurrences.select("doc_id", "number")
        .unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(dropped.alias("dropped"))
        .filter(size("dropped") > 0)
    )
