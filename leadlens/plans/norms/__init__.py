"""Comparisons of today, yesterday or a date range against a baseline of typical days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.labels import EXTERNAL
from leadlens.operators import comparisons, money, norms
from leadlens.operators.frames import union_by_name
from leadlens.operators.lookups import ALL_TRAFFIC
from leadlens.plans.feeds import open_feeds
from leadlens.session import checkpointed
from leadlens.settings import CONFIGURED_SETTINGS, DateRange, Settings


def norm_days(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Return the baseline days selected for each day by both fallback chains."""
    collected_days = open_feeds(spark, data_dir).ping_days()
    return union_by_name(
        norms.norm_days(collected_days, settings.today, fallback_chain)
        for fallback_chain in norms.LADDERS
    )


def _load_day_comparison(
    spark: SparkSession, data_dir: str, settings: Settings, day: date, traffic: str
) -> comparisons.DayComparison:
    feeds = open_feeds(spark, data_dir)
    return comparisons.DayComparison(
        feeds.hours(), day, settings, feeds.affiliate_lookup(), traffic
    )


def day_vs_norm(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    day: date | None = None,
    traffic: str = EXTERNAL,
) -> DataFrame:
    """Compare a day (default: today) to its baseline by hour, in total and per lender, tier and affiliate."""
    return _load_day_comparison(
        spark, data_dir, settings, day or settings.today, traffic
    ).by_hour()


def intraday_pace(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    day: date | None = None,
    traffic: str = ALL_TRAFFIC,
) -> DataFrame:
    """Compare the running totals of a day (default: today) to the baseline, with an end-of-day projection."""
    return _load_day_comparison(
        spark, data_dir, settings, day or settings.today, traffic
    ).pace()


def lender_movers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    day: date | None = None,
    traffic: str = ALL_TRAFFIC,
) -> DataFrame:
    """Return lenders whose lead purchases on a day (default: yesterday) were well above or below their baseline."""
    return _load_day_comparison(
        spark, data_dir, settings, day or settings.yesterday, traffic
    ).lender_movers()


def mix_price_breakdown(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    day: date | None = None,
    traffic: str = ALL_TRAFFIC,
) -> DataFrame:
    """Decompose the change in earnings per sale on a day (default: yesterday) into lender mix and price effects."""
    return _load_day_comparison(
        spark, data_dir, settings, day or settings.yesterday, traffic
    ).mix_and_price()


def period_vs_norm(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
    traffic: str = ALL_TRAFFIC,
) -> DataFrame:
    """Compare each day in a period of up to 90 days to its own baseline, in total and per lender and affiliate."""
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    return comparisons.PeriodComparison(
        feeds.hours(), period, settings, feeds.affiliate_lookup(), traffic
    ).by_day()


def daily_money(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Return daily financials per traffic source from the final report, falling back to the latest live snapshot."""
    feeds = open_feeds(spark, data_dir)
    live_financials = feeds.live_money(settings)
    return money.compute_daily_financials(
        feeds.affiliate_rows(*money.COUNT_COLUMNS, *money.AMOUNTS),
        live_financials,
        settings.test_affiliates,
    )


def money_vs_norm(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Compare revenue, costs and profit per traffic source to the baseline, for today and the preceding days."""
    period = (
        settings.last_days(days, last_day)
        if last_day
        else DateRange.ending(settings.today, days + 1)
    )
    in_baseline_range = norms.get_baseline_date_range(period).contains()
    baseline_days = norms.norm_days(
        open_feeds(spark, data_dir).ping_days().where(in_baseline_range),
        settings.today,
        norms.HOURLY,
    )
    return money.compare_financials_to_baseline(
        checkpointed(daily_money(spark, data_dir, settings).where(in_baseline_range)),
        baseline_days,
        period,
    )
