"""Hash-partition numeric columns into shards that NumPy processes one at a time.

Each batch is packed into a single row of array columns per ``shard``, because per-row overhead
dominates Spark's cost of shuffling narrow numeric rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from edgetally.llm.arrays import hash_pairs, factorize, to_list_array
from edgetally.llm.shards import shard_of

Columns = dict[str, np.ndarray]


def array_schema(dtypes: dict[str, str]) -> str:
    """Return the output schema of :func:`pack_shards` for columns of the given SQL types."""
    return ", ".join(
        ["shard int", *(f"{name} array<{dtype}>" for name, dtype in dtypes.items())]
    )


def pack_shards(columns: Columns, keys: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Hash-partition ``columns`` by ``keys`` into one row of arrays per non-empty shard."""
    shard_ids = shard_of(hash_pairs(keys.view(np.uint64), np.uint64(0)), num_shards)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    sizes = np.bincount(shard_ids)
    nonempty = np.flatnonzero(sizes).astype(np.int32)
    arrays = {
        name: to_list_array(sizes[nonempty], values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": nonempty, **arrays})


def flattened(rows: pa.Table | pa.RecordBatch) -> Columns:
    """Flatten each array column into a NumPy array, treating null arrays as empty."""
    names = (name for name in rows.column_names if name != "shard")
    return {name: pc.list_flatten(rows[name]).to_numpy() for name in names}


def sum_by_key(columns: Columns, keys: np.ndarray, *names: str) -> Columns:
    """Group by ``keys``, summing the ``names`` columns and keeping any one value of the others."""
    codes, unique_indices = factorize(keys)
    sums = {
        name: np.bincount(codes, columns[name]).astype(columns[name].dtype)
        for name in names
    }
    return {name: values[unique_indices] for name, values in columns.items()} | sums


def shard_table(
    rows: DataFrame, key_column: str, num_shards: int, splits_per_shard: int = 1
) -> DataFrame:
    """Apply :func:`pack_shards` to non-null numeric columns, optionally splitting each shard.

    Starting a Python task costs more than reading a small file, so the input is coalesced to at
    most one partition per shard.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.column_names}
            yield pack_shards(
                columns, columns[key_column], num_shards * splits_per_shard
            )

    return rows.coalesce(num_shards).mapInArrow(
        pack_batches, array_schema(dict(rows.dtypes))
    )


def per_shard(
    rows: DataFrame, work: Callable[[Columns], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``work`` to the :func:`flattened` rows of each shard."""
    return rows.groupBy("shard").applyInArrow(
        lambda table: pa.Table.from_batches([work(flattened(table))]), schema
    )
