"""Small synthetic corpora for the tests."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row count key score label region digest lines dropped spans trusted keep shard rank "
    "item_id length start offset family host a.b"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "é😀 漢字\0", "one", "long words " * 40_000]


def make_documents(spark, texts, lang="en"):
    """Build a documents DataFrame from a list of texts (ids start at 0) or a dict keyed by id."""
    numbered = texts.items() if isinstance(texts, dict) else enumerate(texts)
    records = [
        (doc_id, text, lang, "web", len(text or "")) for doc_id, text in numbered
    ]
    return make_df(spark, DOCUMENT_SCHEMA, records)


def add_noise(df, id_column="doc_id", content_column="text"):
    """Add rows and columns that must not affect an operator's result.

    Adds exact duplicates, copies with null content or a null id, and ``CONFLICTING_COLUMNS``.
    """
    null = lit(None)
    for copy_df in (
        df,
        df.withColumn(content_column, null),
        df.withColumn(id_column, null),
    ):
        df = df.union(copy_df)
    return df.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def vocabulary(alphabet, size=300, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(size)]


def generate_text(rng, words, length):
    """Generate a text of ``length`` words sampled from a Zipf distribution."""
    return " ".join(
        rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)], k=length)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.randrange(10**6)}"][
            : rng.randint(0, 3)
        ]
    return " ".join(words)


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, by brute force."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}
