"""Freshness checks on data collection and consistency checks on the stored data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.labels import EXTERNAL
from leadlens.operators import reconciliation
from leadlens.operators.frames import union_by_name
from leadlens.plans.feeds import SourceFeeds, open_feeds
from leadlens.session import checkpointed, new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources import reports
from leadlens.sources.exports import export_document

TIER_FIGURES = reconciliation.FEED_MEASURES["tiers"]
AFFILIATE_FIGURES = reconciliation.FEED_MEASURES[EXTERNAL]


def _load_daily_totals(feeds: SourceFeeds) -> DataFrame:
    return union_by_name(
        [feeds.tier_totals(*TIER_FIGURES), feeds.affiliate_totals(*AFFILIATE_FIGURES)]
    )


def _load_restated_totals(feeds: SourceFeeds) -> DataFrame:
    layouts = [
        reports.TIER_REPORT.only(*TIER_FIGURES),
        reports.AFFILIATE_REPORT.only(*AFFILIATE_FIGURES),
    ]
    return union_by_name(feeds.stated_totals(layout, "recheck") for layout in layouts)


def verify_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the daily tier reports sum to the totals of each report fetched for a date range."""
    fetches = SourceFeeds(spark, data_dir).fetches()
    layout = reports.TIER_REPORT.only(*TIER_FIGURES)
    range_reports = reports.parse_fetches(
        fetches.where(F.col("purpose") == "range"), layout, items=False
    ).where(F.col("report").isNotNull())
    daily_reports = reports.get_current_reports(fetches, layout, items=False)
    return reconciliation.verify_additivity(
        reports.extract_report_totals(range_reports, layout),
        reports.extract_report_totals(daily_reports, layout),
    )


def day_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, sales and financials per feed, both as reported and as summed from the detail rows."""
    feeds = open_feeds(spark, data_dir)
    detail_dfs = feeds.tier_rows(*TIER_FIGURES), feeds.affiliate_rows(
        *AFFILIATE_FIGURES
    )
    return reconciliation.day_figures(
        _load_daily_totals(feeds), *detail_dfs, feeds.ping_outcomes()
    )


def reconcile_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 7,
    last_day: date | None = None,
    sources_dir: str | None = None,
) -> DataFrame:
    """Reconcile stored totals against restatements, each other and the ping log, and export a findings report.

    A report store holds no restatements, so pass the source tables as `sources_dir` when reconciling one.
    """
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    stored_totals = _load_daily_totals(feeds)
    restated_totals = _load_restated_totals(
        SourceFeeds(spark, sources_dir) if sources_dir else feeds
    )
    check_results = checkpointed(
        reconciliation.reconcile_days(
            stored_totals, restated_totals, feeds.ping_outcomes(), period, settings
        )
    )
    summary = check_results.agg(
        reconciliation.worst_grade(F.collect_set("grade")).alias("grade"),
        F.count("*").alias("checks"),
    )
    report = {
        "overall": summary,
        "findings": check_results.where(F.col("grade") != "ok"),
    }
    export_document(
        spark, report, f"{out_dir or new_temp_path(spark, 'reconciliation')}/report"
    )
    return check_results


def collection_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return the last successful day, missing days and recent failures per shard and report kind.

    For a report store, results are per kind only.
    """
    return open_feeds(spark, data_dir).collection_health(
        settings.last_days(days, last_day)
    )


def ping_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the pings whose tier is missing from the lookup or whose lender or cost does not match it."""
    feeds = SourceFeeds(spark, data_dir)
    return reconciliation.count_lookup_mismatches(feeds["pings"], feeds.tier_lookup())


def match_sales_to_accepts(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Return matched and unmatched sales per tier between the ping log and the accepts table."""
    feeds = SourceFeeds(spark, data_dir)
    return reconciliation.reconcile_sales(
        feeds["pings"], feeds["accepts"], settings.zone
    )
