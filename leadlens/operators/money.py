"""Daily revenue, cost and profit per traffic source, from finalised reports and live snapshots."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import (
    exact_mean,
    sum_money,
    coalesce_zero,
    total,
    totals,
)
from leadlens.functions.text import extract_id_from_name
from leadlens.operators.affiliates import fill_source_calendar
from leadlens.operators.frames import top_k_per_group, null_safe_not_in, union_by_name
from leadlens.settings import DateRange
from leadlens.sources import reports

COUNT_COLUMNS = ("received", "sold")
AMOUNTS = ("revenue", "bs_cost", "adword_spent", "profit")
SOURCE_DAY_KEY = ("business_date", "source")
REPORT_LAYOUT = reports.AFFILIATE_REPORT.only(*COUNT_COLUMNS, *AMOUNTS)


def live_money(
    latest_reports: DataFrame, test_affiliates: Iterable[int] = ()
) -> DataFrame:
    """Aggregate each shard's latest live report into day-to-date totals per source, excluding test traffic.

    Items are parsed with `REPORT_LAYOUT`. A report with no non-test items still counts as a snapshot, with zero totals.
    """
    is_non_test = null_safe_not_in(
        extract_id_from_name("affiliate_name"), test_affiliates
    )
    return (
        reports.explode_report_items(latest_reports, REPORT_LAYOUT, keep_empty=True)
        .withColumns({"source": F.col("feed"), "real": is_non_test})
        .groupBy(*SOURCE_DAY_KEY)
        .agg(
            *[total(name, F.col("real")).alias(name) for name in COUNT_COLUMNS],
            *[sum_money(name, F.col("real")).alias(name) for name in AMOUNTS],
            F.max("fetched_utc").alias("collected_utc"),
            F.count_distinct("shard_id").alias("shards"),
        )
    )


def compute_daily_financials(
    affiliate_rows: DataFrame,
    live_df: DataFrame | None,
    test_affiliates: Iterable[int] = (),
) -> DataFrame:
    """Return finalised totals per day and source, falling back to live totals flagged with `is_live`."""
    finalised_df = (
        affiliate_rows.where(null_safe_not_in("affiliate_id", test_affiliates))
        .groupBy(*SOURCE_DAY_KEY)
        .agg(*totals(COUNT_COLUMNS, AMOUNTS))
    )
    combined_df = union_by_name(
        df.withColumn("is_live", F.lit(df is live_df))
        for df in (finalised_df, live_df)
        if df is not None
    )
    return top_k_per_group(combined_df, SOURCE_DAY_KEY, ["is_live"]).select(
        *SOURCE_DAY_KEY, "is_live", *COUNT_COLUMNS, *AMOUNTS
    )


def compare_financials_to_baseline(
    financials: DataFrame, baseline_days: DataFrame, period: DateRange
) -> DataFrame:
    """Join the output of `compute_daily_financials` to its mean over each date's baseline days.

    Live and missing days are excluded from the mean rather than counted as zero.
    """
    baseline_df = (
        financials.where(~F.col("is_live"))
        .withColumnRenamed("business_date", "norm_date")
        .join(baseline_days, "norm_date")
        .groupBy("source", F.col("target_date").alias("business_date"))
        .agg(
            F.count("*").alias("days_in_norm"),
            *[exact_mean(name).alias(f"norm_{name}") for name in AMOUNTS],
        )
    )
    return (
        fill_source_calendar(financials.drop(*COUNT_COLUMNS), period)
        .join(baseline_df, ["source", "business_date"], "left")
        .withColumn("days_in_norm", coalesce_zero("days_in_norm").cast("int"))
    )
