"""Plans for static dashboard metrics and the reporting site's page data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.labels import is_stage
from leadlens.functions.numbers import totals
from leadlens.functions.times import local_date
from leadlens.jobs.collection import collect_missing_days
from leadlens.jobs.dashboard import export_dashboard
from leadlens.jobs.pages import ReportPages
from leadlens.jobs.store import ReportStore
from leadlens.operators import funnel, norms
from leadlens.operators.frames import union_by_name
from leadlens.operators.model import created_since
from leadlens.plans.feeds import SourceFeeds, open_feeds
from leadlens.session import new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, DateRange, Settings


def _created_time_filter(
    days: int, last_day: date | None, settings: Settings
) -> Column:
    """Build a UTC timestamp filter for the last `days` * 24 hours, or for `days` business dates ending on `last_day`."""
    if last_day is None:
        return created_since(settings.days_ago(days))
    start = settings.last_days(days, last_day).start
    end = last_day + timedelta(days=1)
    return created_since(settings.start_of(start)) & ~created_since(
        settings.start_of(end)
    )


def _resolve_display_period(
    feeds: SourceFeeds, days: int, last_day: date | None, settings: Settings
) -> tuple[DateRange, Column]:
    """Return the date range to display and its UTC timestamp filter.

    By default the range ends on the latest application date, so a stale source still shows data.
    """
    if last_day:
        return settings.last_days(days, last_day), _created_time_filter(
            days, last_day, settings
        )
    latest_date = (
        feeds["applications"]
        .agg(local_date(F.max("created_utc"), settings.zone))
        .first()[0]
    )
    period = (
        DateRange.ending(latest_date, days)
        if latest_date
        else DateRange.ending(settings.today, 0)
    )
    return period, created_since(settings.start_of(period.start))


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 90,
) -> DataFrame:
    """Export the dashboard data as JSON and CSV, and return a summary of it per day and affiliate."""
    exported_dfs = export_dashboard(
        open_feeds(spark, data_dir),
        days,
        out_dir or new_temp_path(spark, "dashboard"),
        settings,
    )
    return (
        union_by_name(
            [
                exported_dfs["applications"],
                exported_dfs["accepts"],
                exported_dfs["stage_counts"].drop("applications"),
            ]
        )
        .groupBy("local_date", "affiliate_id")
        .agg(
            *totals(["applications"]),
            F.max("avg_loan").alias("avg_loan"),
            *totals(["applications_sold", "accept_events", "stage_events"]),
        )
    )


def daily_stage_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Compute the core funnel metrics: distinct applications and events per day, affiliate and stage."""
    events_df = open_feeds(spark, data_dir).events(
        _created_time_filter(days, last_day, settings)
    )
    return funnel.daily_stage_counts(events_df, settings.zone)


def daily_applications(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 90,
    last_day: date | None = None,
) -> DataFrame:
    """Return the application count and average loan amount per day and affiliate."""
    applications_df = open_feeds(spark, data_dir)["applications"].where(
        _created_time_filter(days, last_day, settings)
    )
    return funnel.daily_applications(applications_df, settings.zone)


def daily_accepts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 90,
    last_day: date | None = None,
) -> DataFrame:
    """Count sold applications and accept events per sale date and affiliate."""
    accepts_df = open_feeds(spark, data_dir)["accepts"].where(
        _created_time_filter(days, last_day, settings)
    )
    return funnel.daily_accepts(accepts_df, settings.zone)


def daily_volume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
    affiliate_id: int | None = None,
) -> DataFrame:
    """Return daily applications, sales and sold rate for the dashboard trend, overall or for one affiliate."""
    feeds = open_feeds(spark, data_dir)
    period, time_filter = _resolve_display_period(feeds, days, last_day, settings)
    daily_applications_df = funnel.daily_applications(
        feeds["applications"].where(time_filter), settings.zone
    )
    daily_accepts_df = funnel.daily_accepts(
        feeds["accepts"].where(time_filter), settings.zone
    )
    return funnel.daily_volume(
        daily_applications_df, daily_accepts_df, period, affiliate_id
    )


def funnel_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return the dashboard funnel totals, overall and per affiliate."""
    feeds = open_feeds(spark, data_dir)
    period, time_filter = _resolve_display_period(feeds, days, last_day, settings)
    return funnel.funnel_totals(
        funnel.daily_stage_counts(feeds.events(time_filter), settings.zone), period
    )


def affiliate_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Build the dashboard's affiliate table: applications, sales, offers, declines and average loan amount."""
    feeds = open_feeds(spark, data_dir)
    period, time_filter = _resolve_display_period(feeds, days, last_day, settings)
    return funnel.affiliate_summary(
        funnel.daily_applications(
            feeds["applications"].where(time_filter), settings.zone
        ),
        funnel.daily_accepts(feeds["accepts"].where(time_filter), settings.zone),
        funnel.daily_stage_counts(
            feeds.events(time_filter & (is_stage("offer") | is_stage("decline"))),
            settings.zone,
        ),
        feeds.affiliate_lookup(),
        period,
    )


def export_report_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill the report store, export the site's pages as JSON, and return the exported sections."""
    base_dir = out_dir or new_temp_path(spark, "site")
    period = settings.last_days(days, last_day)
    store = ReportStore(spark, f"{base_dir}/store")
    if failed_datasets := collect_missing_days(
        store,
        open_feeds(spark, data_dir),
        norms.get_baseline_date_range(period),
        settings,
    ):
        raise RuntimeError(
            f"the pages would be incomplete, because collecting {', '.join(failed_datasets)} failed"
        )
    return ReportPages(store, period, settings).export(
        f"{base_dir}/pages/{period.start}_{period.end}"
    )
