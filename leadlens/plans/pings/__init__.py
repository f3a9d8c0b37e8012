"""Ping reports: lender responses to offered applications, and the reasons for filter rejections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import failures, pairs, pings, sketches
from leadlens.plans.feeds import open_feeds
from leadlens.session import new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources.published import PublishedTable


def pings_by_affiliate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of lender responses to each affiliate's applications."""
    return open_feeds(spark, data_dir).pings_by_affiliate()


def pings_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ping counts and list price per affiliate, lender and status."""
    return open_feeds(spark, data_dir).pings_by_pair()


def ping_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of pings, distinct leads and distinct applications."""
    return open_feeds(spark, data_dir).ping_days()


def hourly_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lead once per day, attributed to the hour and affiliate of its first ping, with its sold status."""
    return open_feeds(spark, data_dir).hours().leads


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly reach, sales and filter failures by affiliate, lender and tier, with each day's as-of time."""
    hourly_data = open_feeds(spark, data_dir).hours()
    return pings.with_as_of(hourly_data.sales, hourly_data.marks)


def hourly_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pings rejected by each lender's filters, per hour and affiliate."""
    return pings.hourly_filtered(open_feeds(spark, data_dir).hours().sales)


def ping_status_mix(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return the distribution of pings by response status."""
    counts = open_feeds(spark, data_dir).pings_by_tier()
    return pings.status_mix(
        counts, settings.last_days(days, last_day), settings.excluded_lenders
    )


def ping_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return summary metrics: reach, acceptance, revenue and lenders reached per application."""
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    return pings.reach(
        feeds.pings_by_tier(), feeds.ping_days(), period, settings.excluded_lenders
    )


def ping_league(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return the top 40 tiers by reach, with their purchases and spend."""
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    return pings.league(
        feeds.pings_by_tier(), feeds.tier_lookup(), period, settings.excluded_lenders
    )


def pair_drilldown(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return purchases per affiliate-lender pair, with its share of each side's total and an acceptance drop flag."""
    trends = pairs.PairTrends(
        pings_by_pair(spark, data_dir), settings.last_days(days, last_day), settings
    )
    return trends.drilldown().drop("acceptance_drawable", "purchases_drawable")


def pair_rolling_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return a daily series per affiliate-lender pair, with rolling seven-day purchases and acceptance."""
    return pairs.PairTrends(
        pings_by_pair(spark, data_dir), settings.last_days(days, last_day), settings
    ).lines()


def approx_distinct_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Store a sketch per day and affiliate, and estimate trailing distinct leads and applications from them."""
    sketch_table = PublishedTable(
        spark, out_dir or new_temp_path(spark, "sketches"), ["business_date"]
    )
    sketch_table.replace_days(
        sketches.build_daily_sketches(open_feeds(spark, data_dir)["pings"])
    )
    return sketches.estimate_trailing_distinct(sketch_table.read(), days)


def distinct_leads_in_range(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 90,
    last_day: date | None = None,
) -> DataFrame:
    """Estimate distinct leads and applications in a date range from sketches written by `approx_distinct_leads`."""
    period = settings.last_days(days, last_day)
    daily_sketches = PublishedTable(spark, data_dir, ["business_date"]).read(
        business_date=period.dates()
    )
    return sketches.estimate_distinct_in_range(daily_sketches, period)


def _load_decoded_failures(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    feeds = open_feeds(spark, data_dir)
    return failures.decode_failures(
        feeds["failed_filters"], feeds["lender_tiers"], settings.zone
    )


def failed_filters_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and return daily failure counts by lender and filter, decoded and ranked."""
    failures_table = PublishedTable(
        spark, out_dir or new_temp_path(spark, "failed-filters"), ["local_date"]
    )
    failures_table.replace_days(
        failures.count_daily_failures(_load_decoded_failures(spark, data_dir, settings))
    )
    return failures_table.read()


def failed_filter_weeks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    last_day: date | None = None,
) -> DataFrame:
    """Count each tier's filter failures for last week, the week before and four weeks back."""
    return failures.count_weekly_failures(
        _load_decoded_failures(spark, data_dir, settings),
        settings.last_days(1, last_day).end,
    )
