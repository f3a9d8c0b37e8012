"""Pair each document with its successor without an unpartitioned window over the whole corpus."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.frames import text_or_empty
from leadlens.operators.frames import explode_rows
from leadlens.session import spooled

RANGES_PER_PARTITION = 16


def _sort_key() -> Column:
    """Build the document sort key. The checksum lets a range boundary fall between rows with equal or null ids."""
    parts = (
        F.isnull("doc_id"),
        F.coalesce("doc_id", F.lit(0)),
        F.crc32(text_or_empty().cast("binary")),
    )
    return F.array(*[part.cast("bigint") for part in parts]).alias("place")


def _sample_range_boundaries(docs: DataFrame) -> list[list[int]]:
    """Return the range start keys: the minimum sort key plus a fixed number per partition, sampled by hash."""
    sort_keys = spooled(docs.select(_sort_key()).distinct())
    sample_size = RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sampled_rows = sort_keys.orderBy("place").take(1) + sort_keys.orderBy(
        F.xxhash64("place")
    ).take(sample_size)
    return [list(key) for key in sorted({tuple(row.place) for row in sampled_rows})]


def _find_range_index(boundaries: Column, n_ranges: int) -> Column:
    """Binary search for the index of the last boundary at or before the sort key in `place`."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step) <= F.col("place"), index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))]),
        F.lit(0),
        advance,
    )


def with_successor(docs: DataFrame, **derived_columns: Column) -> DataFrame:
    """Return each `doc_id` with its `text` and `derived_columns`, plus the next document's values as `next_<name>`.

    Documents are sorted by ascending id, nulls last, and the last wraps around to the first. They are range
    partitioned, and the first row of each range is replicated to the previous range. Texts are therefore shuffled
    once, and each derived column is computed from `doc_id` and `text` after that shuffle, once for both
    documents that use it.

    Ties on id are broken by the CRC-32 of the text and then by the text, and such rows are distributed across ranges
    like any others; exact duplicate rows are adjacent within one range. Null text is treated as empty, and texts
    are never truncated. Other columns are ignored, and empty input yields an empty result.
    """
    boundaries = _sample_range_boundaries(docs)
    boundaries_col = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    n_ranges = max(len(boundaries), 1)
    range_index = F.col("own")
    sort_columns = ["lent", "place", "text"]
    range_assignments = explode_rows(
        {"range": range_index, "lent": False},
        {"range": F.pmod(range_index - 1, F.lit(n_ranges)), "lent": True},
    )
    window = Window.partitionBy("range").orderBy(*sort_columns)
    value_columns = ["text", *derived_columns]
    return (
        docs.select("doc_id", text_or_empty().alias("text"), _sort_key())
        .withColumn("own", _find_range_index(boundaries_col, n_ranges))
        .select("*", range_assignments)
        .where(~F.col("lent") | (F.col("place") == F.get(boundaries_col, range_index)))
        .repartition("range")
        .sortWithinPartitions("range", *sort_columns)
        .select("*", *[value.alias(name) for name, value in derived_columns.items()])
        .select(
            "lent",
            "doc_id",
            *value_columns,
            *[
                F.lead(name).over(window).alias(f"next_{name}")
                for name in value_columns
            ],
        )
        .where(~F.col("lent"))
        .drop("lent")
    )
