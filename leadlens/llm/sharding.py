"""Deterministic shuffling into shards using a keyed permutation of the row numbers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.arrays import splitmix64
from leadlens.llm.frames import nest_columns, with_row_number, unnest_columns
from leadlens.llm.workers import prepare_workers

FEISTEL_ROUNDS = 8


def permute_indices(indices: np.ndarray, total: int, seed: int) -> np.ndarray:
    """Map each index independently to its position in a seeded permutation of `range(total)`.

    A Feistel network permutes a domain sized to the smallest power of four that fits `total`. Out-of-range
    results are permuted again until they are in range (cycle walking), which takes under four steps on average.
    """
    half_bits = max(((total - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = splitmix64(
        splitmix64(np.full(1, seed % 2**64, np.uint64))
        + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64)
    )
    positions = indices.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right + key) & mask)
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= total]
    return positions.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and its contiguous, zero-based `slot` within it. Shard sizes differ by at most one row.

    Rows are numbered by the `order_by` columns, nulls last, and the row with permuted number `p` is assigned
    to shard `p % n_shards`, slot `p // n_shards`. The result depends only on those columns and the seed,
    not on the input partitioning. Tied rows, including duplicates, get distinct positions in an
    unspecified order. Other columns are passed through unchanged, except that existing `shard` and
    `slot` columns are replaced. Empty input yields an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, total = with_row_number(
        nest_columns(df), [F.col("row")[name].asc_nulls_last() for name in order_by]
    )

    def permute_batch(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permute_indices(row_numbers.to_numpy(), total, seed))

    prepare_workers(df.sparkSession)
    permuted_df = numbered_df.withColumn(
        "place", F.arrow_udf(permute_batch, "bigint")("number")
    )
    shard_columns = {
        "shard": (F.col("place") % n_shards).cast("int"),
        "slot": F.expr(f"place div {n_shards:d}"),
    }
    return unnest_columns(permuted_df.withColumns(shard_columns), *shard_columns)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one `shard=N` partition directory per shard. Reading its files in name order gives rows in slot order.

    A large shard is written by multiple tasks. The path must not already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
