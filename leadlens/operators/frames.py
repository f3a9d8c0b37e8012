"""DataFrame filter, union, join and ranking helpers shared by all reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName, column

NUM_SALTS = 1024
# A Bloom filter consists of blocks of 64-bit words. At `MAX_BLOCKS` it holds 64 MB, or about 150 MB when broadcast.
BLOCK_WORDS = 4
MAX_BLOCKS = 1 << 21
BITS_PER_KEY = 12
# A key with more rows than this is hot. Hot keys are tracked by hash bucket to bound the size of the list.
MAX_REPEATS = 8
HOT_KEY_BUCKETS = 1 << 16
# Maximum build-side rows per partition for a shuffle hash join, whose hash table cannot spill to disk as a sort can.
MAX_HASHED_ROWS = 250_000


def null_safe_not_in(value: ColumnOrName, ids: Iterable[int]) -> Column:
    """Return a condition that is true unless `value` is in `ids`. Unlike `NOT IN`, it keeps nulls."""
    return column(value).isNull() | ~column(value).isin(list(ids))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join in a single shuffle. Each input must have one row per key."""
    unioned_df = union_by_name(dfs)
    return unioned_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned_df.columns if name not in keys]
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Inner join to a large `dim_df` with one row per key, salting the keys to spread hot keys across tasks.

    Each `dim_df` row is replicated only for the salts that occur with its key, which avoids inflating
    non-skewed keys. Pass `keyed` if it is a cheaper source of the keys and row ids of `fact_df`.
    Neither side is ever broadcast: Spark estimates size from compressed files, which can be a hundred times smaller.
    """
    salt = F.pmod(F.xxhash64(row_id_col), F.lit(NUM_SALTS))
    salted_keys = (
        (fact_df if keyed is None else keyed)
        .select(*keys, salt.alias("_salt"))
        .distinct()
    )
    salted_dim_df = salted_keys.join(dim_df.hint("merge"), list(keys))
    return (
        fact_df.withColumn("_salt", salt)
        .join(salted_dim_df.hint("merge"), [*keys, "_salt"])
        .drop("_salt")
    )


class KeyStats(NamedTuple):
    """A DataFrame's row count and a predicate that matches all its hot keys, with few false positives."""

    rows: int
    is_hot: Column


def compute_key_stats(rows: DataFrame, key: str) -> KeyStats:
    """Count rows and detect hot keys in one pass. A null key is never hot, since it never matches in a join."""
    key_counts = rows.groupBy(
        F.when(F.isnotnull(key), F.xxhash64(key)).alias("digest")
    ).count()
    hot_bucket = F.when(
        F.col("count") > MAX_REPEATS, F.pmod("digest", F.lit(HOT_KEY_BUCKETS))
    )
    n_rows, hot_buckets = key_counts.agg(
        F.sum("count"), F.collect_set(hot_bucket)
    ).first()
    is_hot_sql = f"pmod(xxhash64(`{key}`), {HOT_KEY_BUCKETS}) IN ({', '.join(map(str, hot_buckets))})"
    return KeyStats(n_rows or 0, F.expr(is_hot_sql) if hot_buckets else F.lit(False))


def join_without_hot_keys(
    build_df: DataFrame, probe_df: DataFrame, key: str, census: KeyStats
) -> DataFrame:
    """Inner join two large DataFrames, shuffling each once and excluding the hot keys of `build_df` given by `census`.

    `probe_df` is streamed against a hash table of `build_df`, so a key that is hot only in `probe_df` uses no memory,
    and Spark can split its partition. Falls back to a sort-merge join if there are too few partitions for the tables to fit.
    """
    num_partitions = int(build_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_hint = (
        "shuffle_hash" if census.rows <= MAX_HASHED_ROWS * num_partitions else "merge"
    )
    return probe_df.where(~census.is_hot).join(
        build_df.where(~census.is_hot).hint(join_hint), key
    )


def bloom_filter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    key: str,
    n_keys: int | None = None,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Keep every row whose `key` is in `keys`, with a false positive rate under 1%, without shuffling `rows`.

    Uses a split-block Bloom filter, in which a key sets one bit in each word of one block. The keys are
    counted unless `n_keys` is given, and the filter is sized at `BITS_PER_KEY`, up to `max_blocks`. The default
    cap is reached at 45 million keys, and the false positive rate is 5% at 80 million. Beyond 180 million the
    filter is not worth its broadcast cost, so `rows` is returned unfiltered for the exact match downstream.
    """
    required_blocks = (keys.count() if n_keys is None else n_keys) * BITS_PER_KEY // (
        64 * BLOCK_WORDS
    ) + 1
    if required_blocks > 4 * max_blocks:
        return rows
    block_index = F.shiftrightunsigned(F.xxhash64(key), 6 * BLOCK_WORDS) % min(
        required_blocks, max_blocks
    )
    bit_masks = {
        f"_word_{word}": F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {6 * word}) & 63))"
        )
        for word in range(BLOCK_WORDS)
    }
    bloom_filter = keys.groupBy(block_index.alias("_block")).agg(
        *[F.bit_or(bit_masks[name]).alias(name) for name in bit_masks]
    )
    bit_checks = [bit_masks[name].bitwiseAND(F.col(name)) != 0 for name in bit_masks]
    return rows.join(
        F.broadcast(bloom_filter), [block_index == F.col("_block"), *bit_checks], "semi"
    )


def bloom_filter_by_ids(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Apply `bloom_filter_by_keys` to integer keys, pushing their range down to the scan to skip files outside it.

    Dense keys that fill at least half of their range, such as sequential ids, get only the range filter. A Bloom
    filter could drop barely more ids than it takes to build.
    """
    min_id, max_id, n_keys = keys.agg(F.min(key), F.max(key), F.count(key)).first()
    in_range_df = rows.where(F.col(key).between(min_id, max_id))
    return (
        bloom_filter_by_keys(in_range_df, keys, key, n_keys)
        if n_keys and max_id - min_id >= 2 * n_keys
        else in_range_df
    )


def explode_rows(*rows: dict) -> Column:
    """Return a generator expression that expands each input row into one row per dict of columns and literals."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def asc_nulls_last_columns(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for use as ranking tie-breakers."""
    return [F.asc_nulls_last(name) for name in names]


def top_k(
    df: DataFrame, k: int, score: ColumnOrName, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` highest-scoring rows in order, with their 1-based rank in `place`.

    Ties are broken by the `ties` columns, ascending with nulls last. Each task emits only its local top `k`.
    """
    sort_key = F.struct(
        -column(score),
        *[part for name in ties for part in (F.isnull(name), F.col(name))],
    )
    top_df = (
        df.select(sort_key.alias("order"), F.struct("*").alias("row"))
        .orderBy("order")
        .limit(k)
    )
    ranked_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct("order", "row"))).alias("ranked")
    )
    return ranked_df.select(F.posexplode("ranked.row")).select(
        (F.col("pos") + 1).alias("place"), "col.*"
    )


def top_k_per_group(
    df: DataFrame, per: Sequence[str], order_by: Sequence[ColumnOrName], k: int = 1
) -> DataFrame:
    """Return the first `k` rows of each group, ranked in `place`. Tasks drop the other rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def get_latest_per_group(
    df: DataFrame,
    per: Sequence[str],
    order_by: Sequence[str],
    k: int = 1,
    since: Column | None = None,
) -> DataFrame:
    """Return the latest `k` rows of each group by `order_by`, whose first column must be at least `since`, if given.

    Groups with only older rows are omitted, so a stale value is never mistaken for a current one.
    """
    recent_df = df if since is None else df.where(F.col(order_by[0]) >= since)
    return top_k_per_group(recent_df, per, [F.desc(name) for name in order_by], k).drop(
        "place"
    )


def top_k_with_other(
    df: DataFrame, key: str, k: int, score: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Return the `k` highest-scoring rows, aggregating the rest into an "other" row at place `k + 1` to preserve totals.

    `key` must be unique and breaks ties. `members` counts the input rows in each output row. In the "other" row,
    input columns that are not in `sum_cols` are null.
    """
    top_df = top_k(df, k, score, [key]).withColumn("members", F.lit(1))
    top_keys = top_df.select(F.col(key).alias("taken"))
    other_df = (
        df.join(
            F.broadcast(top_keys), F.col(key).eqNullSafe(F.col("taken")), "left_anti"
        )
        .agg(
            F.count("*").cast("int").alias("members"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .where(F.col("members") > 0)
    )
    return union_by_name([top_df, other_df.withColumn("place", F.lit(k + 1))])
