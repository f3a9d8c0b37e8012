"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName
from leadlens.session import create_local_df, spooled


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so their names cannot collide with the added `temp_cols`."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_cols.items()],
    )


def unnest_columns(df: DataFrame, *new_cols: str) -> DataFrame:
    """Restore the columns nested in `row` and append `new_cols`, which replace any of the same name."""
    original_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in original_cols], *new_cols
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Return the rows with a consecutive zero-based `number` in `order_by` order, and the total row count.

    Rows are range-partitioned and numbered within each partition; only per-partition statistics are collected.
    Ties are salted with the input partition id, so a hot key spans many partitions. Range boundaries come
    from sampling, so the partitions are materialized to keep them stable across retries.
    """
    partitioned = (
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "origin")
        .drop("origin")
    )
    id_cols = {
        "range": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    numbered = spooled(partitioned.sortWithinPartitions(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        numbered.groupBy("range").agg(F.min("number"), F.count("*")).collect()
    )
    start_indices = list(
        accumulate((row_count for _, _, row_count in partition_stats), initial=0)
    )
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, start_indices)
    ]
    joined = numbered.join(
        F.broadcast(
            create_local_df(df.sparkSession, offsets, "range int, shift bigint")
        ),
        "range",
    )
    return (
        joined.select(*df.columns, (F.col("number") + F.col("shift")).alias("number")),
        start_indices[-1],
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` examples by a hash of the id, returning `doc_id`, `label` and `text`.

    Null ids and null labels are dropped. An id with several labels takes the highest, and one with several
    texts takes the first in code point order. Examples are deduplicated on label and text.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(text_or_empty()).alias("text"))
        .groupBy("label", "text")
        .agg(F.min("doc_id").cast("bigint").alias("doc_id"))
    )
