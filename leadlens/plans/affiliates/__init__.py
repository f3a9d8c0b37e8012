"""Plans for affiliate and paid acquisition reporting: rankings, funnels, scorecards and alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import affiliates, quality
from leadlens.operators.affiliates import EARNINGS_COLUMNS, FUNNEL_STEPS, STEP_STAGES
from leadlens.plans.feeds import open_feeds
from leadlens.session import checkpointed, new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources.exports import export_all


def affiliate_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Rank affiliates by profit per lead, with lender acceptance and a quality index adjusted for applicant mix."""
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    affiliate_df = checkpointed(
        feeds.affiliate_rows("received", "sold", *EARNINGS_COLUMNS)
    )
    expected_rates_df = quality.compute_expected_sold_rates(
        feeds.income_bands(period, affiliate_df, settings)
    )
    return affiliates.scorecard(
        affiliate_df,
        feeds.pings_by_pair(),
        expected_rates_df,
        feeds.affiliate_lookup(),
        period,
        settings,
    )


def affiliate_league(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return the top 60 affiliates by profit for each traffic source."""
    affiliate_df = open_feeds(spark, data_dir).affiliate_rows(
        *STEP_STAGES, *EARNINGS_COLUMNS
    )
    return affiliates.league(
        affiliate_df, settings.last_days(days, last_day), settings.test_affiliates
    )


def affiliate_funnel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Build the funnel for each traffic source from the totals in the affiliate reports."""
    return affiliates.source_funnel(
        open_feeds(spark, data_dir).affiliate_totals(*FUNNEL_STEPS),
        settings.last_days(days, last_day),
    )


def report_funnel_steps(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Unpivot the affiliate report columns into daily stage rows for the dashboard funnel."""
    feeds = open_feeds(spark, data_dir)
    affiliate_df = feeds.affiliate_rows(*STEP_STAGES)
    period = settings.last_days(days, last_day)
    return affiliates.funnel_steps(
        affiliate_df, feeds.affiliate_lookup(), period, settings.test_affiliates
    )


def source_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 28,
    last_day: date | None = None,
) -> DataFrame:
    """Return daily leads, sales and revenue per traffic source, leaving gaps for uncollected days."""
    return affiliates.source_days(
        open_feeds(spark, data_dir).affiliate_totals("received", "sold", "revenue"),
        settings.last_days(days, last_day),
    )


def _load_affiliate_trends(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    days: int,
    last_day: date | None,
) -> affiliates.AffiliateTrends:
    affiliate_df = open_feeds(spark, data_dir).affiliate_rows(
        "received", "bs_extracted", "submitted", "sold", "revenue"
    )
    return affiliates.AffiliateTrends(
        affiliate_df, settings.last_days(days, last_day), settings
    )


def affiliate_trends(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return alerts for drops in affiliate statement rate, sold rate or earnings per lead, and export trend `lines`."""
    trends = _load_affiliate_trends(spark, data_dir, settings, days, last_day)
    export_all(
        {"lines": trends.lines()}, out_dir or new_temp_path(spark, "affiliate-trends")
    )
    return trends.alerts()


def affiliate_trend_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return the rolling seven-day statement rate, sold rate and earnings per lead for each affiliate."""
    return _load_affiliate_trends(spark, data_dir, settings, days, last_day).lines()


def _load_paid_acquisition(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    days: int,
    last_day: date | None,
) -> affiliates.PaidAcquisition:
    affiliate_df = open_feeds(spark, data_dir).affiliate_rows(
        "adword_spent", "revenue", "profit"
    )
    return affiliates.PaidAcquisition(affiliate_df, settings.last_days(days, last_day))


def paid_acquisition(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Compare the latest week's ad spend and return on spend with earlier weeks, and export trend `lines`."""
    acquisition = _load_paid_acquisition(spark, data_dir, settings, days, last_day)
    export_all(
        {"lines": acquisition.lines()},
        out_dir or new_temp_path(spark, "paid-acquisition"),
    )
    return acquisition.summary()


def paid_acquisition_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return rolling seven-day spend, revenue, profit and return on spend for paid acquisition."""
    return _load_paid_acquisition(spark, data_dir, settings, days, last_day).lines()
