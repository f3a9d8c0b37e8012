"""Approximate distinct lead and application counts over any date range, using daily HyperLogLog sketches.

Exact daily distinct counts are not additive, and the store must not contain identifiers.
A sketch holds only hashed registers, merges losslessly, and is at most a few kilobytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import totals
from leadlens.operators.frames import union_by_name
from leadlens.operators.pings import with_defaults
from leadlens.settings import DateRange

# 2^14 registers give a standard error of 0.8%.
LOG2_REGISTERS = 14
SKETCH_COLUMNS = {"leads": "lead_id", "applications": "application_id"}


def build_daily_sketches(pings_df: DataFrame) -> DataFrame:
    """Return the exact ping count and HLL sketches of leads and applications per day and affiliate."""
    return (
        with_defaults(pings_df)
        .groupBy("business_date", "affiliate_id", *SKETCH_COLUMNS.values())
        .agg(F.count("*").alias("pings"))
        .groupBy("business_date", "affiliate_id")
        .agg(
            *totals(["pings"]),
            *[
                F.hll_sketch_agg(id_column, LOG2_REGISTERS).alias(name)
                for name, id_column in SKETCH_COLUMNS.items()
            ],
        )
    )


def _merged() -> list[Column]:
    return [
        *totals(["pings"]),
        *[F.hll_union_agg(name).alias(name) for name in SKETCH_COLUMNS],
    ]


def _with_overall_scope(sketches_df: DataFrame) -> DataFrame:
    overall_df = sketches_df.groupBy("business_date").agg(*_merged())
    return union_by_name(
        [
            sketches_df.withColumn("scope", F.lit("affiliate")),
            overall_df.withColumn("scope", F.lit("all")),
        ]
    )


def _with_estimates(merged_df: DataFrame) -> DataFrame:
    return merged_df.withColumns(
        {name: F.hll_sketch_estimate(name) for name in SKETCH_COLUMNS}
    )


def estimate_distinct_in_range(sketches_df: DataFrame, period: DateRange) -> DataFrame:
    """Estimate distinct counts over a date range, per affiliate and overall."""
    return _with_estimates(
        _with_overall_scope(sketches_df.where(period.contains()))
        .groupBy("scope", "affiliate_id")
        .agg(*_merged())
    )


def estimate_trailing_distinct(sketches_df: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct counts over the `days`-day window ending on each day with pings, per affiliate and overall."""
    return _with_estimates(
        _with_overall_scope(sketches_df)
        .withColumn("days_back", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(
            "scope",
            "affiliate_id",
            F.date_add("business_date", "days_back").alias("business_date"),
        )
        .agg(F.min("days_back").alias("nearest"), *_merged())
        .where(F.col("nearest") == 0)
        .drop("nearest")
    )
