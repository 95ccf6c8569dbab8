"""Read a corpus and split its texts into size-bounded chunks for tasks to process."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from edgetally.functions.text import empty_if_null
from edgetally.llm.shipping import ship_library
from edgetally.operators.joins import left_lookup
from edgetally.sources.tables import table_path

# A task's intermediate arrays use about twenty times the chunk size in memory.
CHUNK_BYTES = 4 << 20

_RANDOM_RANGE = 1 << 40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Ship the library to the executors and read a table from ``data_dir``."""
    ship_library(spark)
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_column`` per id.

    The id column is checked for duplicates first, so full rows are not shuffled if ids are unique.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    other_columns = [
        name for name in df.columns if name not in (id_column, content_column)
    ]
    fields = [col(quoted(name)) for name in (content_column, id_column, *other_columns)]
    # Hashing the row's JSON gives a deterministic tie-breaker that works for any column type.
    sort_key = struct(content_column, xxhash64(to_json(struct(*fields))))
    deduplicated = df.groupBy(col(id_column).alias("id")).agg(
        max_by(struct(*fields), sort_key).alias("row")
    )
    return deduplicated.select("row.*").select(*map(quoted, df.columns))


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_columns``, deduplicated by id."""
    selected = docs.select(col("doc_id").cast("long"), "text", *extra_columns)
    return deduplicate_by_id(selected).withColumn("text", empty_if_null("text"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    annotated = _join_annotations(
        docs, excluded.select("doc_id", lit(True).alias("unwanted"))
    )
    return annotated.filter("unwanted IS NULL").select("row.*")


def with_text_edits(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``edit_fn`` to the text of documents in ``edits``, keeping all documents and columns.

    ``edit_fn`` may reference the columns of ``edits``, which must have one row per ``doc_id``.
    """
    text = col("row.text")
    new_text = when(col("edited"), edit_fn(text)).otherwise(text)
    annotated = _join_annotations(docs, edits.withColumn("edited", lit(True)))
    return annotated.withColumn("row", col("row").withField("text", new_text)).select(
        "row.*"
    )


def _join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join annotations, nesting each document in a ``row`` struct to avoid name collisions."""
    nested = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return left_lookup(nested, annotations, "doc_id")


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and other characters literally."""
    return "`" + name.replace("`", "``") + "`"


def in_fold(fold: int, folds: int) -> Column:
    """Check whether a document is in ``fold``, using CRC32 so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold


def deterministic_random(salt: str) -> Column:
    """Return a pseudorandom number in [0, 1) per document that is stable across task retries."""
    return pmod(xxhash64(lit(salt), "doc_id"), lit(_RANDOM_RANGE)) / _RANDOM_RANGE


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def chunk_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into row chunks whose ``columns`` total at most ``max_bytes`` plus one row."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
