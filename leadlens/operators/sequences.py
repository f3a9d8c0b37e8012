"""Skew-tolerant row numbers, lag values and running sums per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import coalesce_zero
from leadlens.operators.frames import explode_rows
from leadlens.session import spooled


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str] = (),
    earlier: Sequence[str] = (),
    discard: Sequence[str] = (),
) -> DataFrame:
    """Add window columns per key in ascending `order_by` order, which must be unique within the key.

    Adds a 1-based `position`, the lag `previous_<name>` for each column in `previous` (null on a key's
    first row), and `earlier_<name>`, the sum over preceding rows, for each column in `earlier`. Ordering
    columns in `discard` are dropped from both the result and intermediate storage.

    A plain window sends all of a key's rows to one task, and a probe lead or a reload loop can account
    for a large share of a table. To avoid this skew, rows are range-partitioned by `keys` and `order_by`
    and windowed within each partition. Only a partition's last key can continue into the next, so the
    carryover is one row per partition. Range boundaries are sampled, so the intermediate result is
    materialized to ensure that both downstream reads see the same partitions.
    """
    range_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windowed = spooled(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(max_partitions, "_range")
        .withColumns(
            {"position": F.row_number().over(range_window).cast("bigint")}
            | {f"previous_{name}": F.lag(name).over(range_window) for name in previous}
            | {
                f"earlier_{name}": coalesce_zero(F.sum(name).over(preceding_window))
                for name in earlier
            }
        )
        .drop(*discard)
    )

    carryover = _compute_range_carryover(windowed, keys, previous, earlier)
    join_conditions = [
        F.col("_range") == F.col("_into"),
        *[F.col(key).eqNullSafe(F.col(f"_carry.{key}")) for key in keys],
    ]
    is_first_in_range = F.col("position") == 1
    return (
        windowed.join(F.broadcast(carryover), join_conditions, "left")
        .withColumns(
            {"position": F.col("position") + coalesce_zero("_carry.position")}
            | {
                f"previous_{name}": F.when(
                    is_first_in_range, F.col(f"_carry.{name}")
                ).otherwise(F.col(f"previous_{name}"))
                for name in previous
            }
            | {
                f"earlier_{name}": F.col(f"earlier_{name}")
                + coalesce_zero(f"_carry.earlier_{name}")
                for name in earlier
            }
        )
        .drop("_range", "_into", "_carry")
    )


def _compute_range_carryover(
    windowed: DataFrame,
    keys: Sequence[str],
    previous: Sequence[str],
    earlier: Sequence[str],
) -> DataFrame:
    """Compute the row offset, lag values and running sums that each range inherits from the previous range's last key."""
    inclusive_sums = [
        (F.col(f"earlier_{name}") + coalesce_zero(name)).alias(f"earlier_{name}")
        for name in earlier
    ]
    range_bounds = windowed.groupBy("_range").agg(
        F.min(F.struct(*keys)).alias("first"),
        F.max(F.struct(*keys, "position", *previous, *inclusive_sums)).alias("last"),
    )
    # Emit two rows per range: its first key receives a carryover, and its last key passes one on.
    boundary_rows = explode_rows(
        *[
            {"closes": bound == "last"} | {key: F.col(f"{bound}.{key}") for key in keys}
            for bound in ("first", "last")
        ]
    )
    key_window = Window.partitionBy(*keys).orderBy("_range", "closes")
    cumulative_columns = ["position", *(f"earlier_{name}" for name in earlier)]
    running_sums = [
        F.sum(F.when(F.col("closes"), F.col(f"last.{name}")))
        .over(key_window)
        .alias(name)
        for name in cumulative_columns
    ]
    carryover = F.struct(
        *keys, *[F.col(f"last.{name}").alias(name) for name in previous], *running_sums
    )
    return (
        range_bounds.select("_range", "last", boundary_rows)
        .withColumns({"_into": F.lead("_range").over(key_window), "_carry": carryover})
        .where("closes")
        .select("_into", "_carry")
    )
