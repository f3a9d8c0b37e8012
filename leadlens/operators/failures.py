"""Lender filter failure reports, covering the log's migration from messages to codes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.text import trim_to_null
from leadlens.functions.times import local_date
from leadlens.operators.model import created_since
from leadlens.settings import DateRange

WEEK_OFFSETS = {"last_week": 0, "week_before": 1, "four_weeks_back": 4}


def decode_failures(
    failures: DataFrame, lender_tiers: DataFrame, timezone: str
) -> DataFrame:
    """Add `local_date` and a `filter_name` resolved from the code or message, dropping rows with no timestamp."""
    filter_lookup = (
        lender_tiers.select("tier_id", F.inline("filters"))
        .groupBy("tier_id", "filter_code")
        .agg(trim_to_null(F.min("message")).alias("listed_name"))
    )
    return (
        failures.where(F.col("created_utc").isNotNull())
        .join(filter_lookup, ["tier_id", "filter_code"], "left")
        .withColumns(
            {
                "local_date": local_date("created_utc", timezone),
                "filter_name": F.coalesce(
                    "listed_name", trim_to_null("message"), F.lit("unknown")
                ),
            }
        )
    )


def count_daily_failures(decoded_failures: DataFrame) -> DataFrame:
    """Count failures per day, lender and filter, ranked by frequency. One application can fail several filters."""
    rank_window = Window.partitionBy("local_date", "lender_id").orderBy(
        F.desc("failures"), "filter_name"
    )
    return (
        decoded_failures.groupBy("local_date", "lender_id", "filter_name")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("application_id").alias("applications"),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )


def count_weekly_failures(decoded_failures: DataFrame, end_date: date) -> DataFrame:
    """Count failures per tier and filter for the week ending on `end_date` and the weeks one and four weeks earlier."""
    weeks = {
        name: DateRange.ending(end_date - timedelta(weeks=offset), 7)
        for name, offset in WEEK_OFFSETS.items()
    }
    scan_start_date = min(week.start for week in weeks.values()) - timedelta(days=1)
    rank_window = Window.partitionBy("tier_id").orderBy(
        F.desc("last_week"), "filter_name"
    )
    return (
        decoded_failures.where(
            created_since(datetime.combine(scan_start_date, time.min))
        )
        .groupBy("tier_id", "filter_name")
        .agg(
            *[
                F.count_if(week.contains("local_date")).alias(name)
                for name, week in weeks.items()
            ]
        )
        .where(F.greatest(*weeks) > 0)
        .withColumn("place", F.row_number().over(rank_window))
    )


def count_daily_rows_by_generation(
    failures: DataFrame, generations: Sequence[str], timezone: str
) -> DataFrame:
    """Count daily rows per log `generation` to reveal any gap or overlap at the cutover."""
    return failures.groupBy(
        local_date("created_utc", timezone).alias("local_date")
    ).agg(
        *[
            F.count_if(F.col("generation") == name).alias(f"{name}_rows")
            for name in generations
        ],
        F.count_distinct("application_id").alias("applications"),
        F.count_distinct("tier_id").alias("tiers"),
    )
