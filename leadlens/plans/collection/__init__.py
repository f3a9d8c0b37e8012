"""Plans that populate the report store. Each returns its main table, read back from the store."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.labels import SOURCES
from leadlens.functions.numbers import coalesce_zero
from leadlens.jobs import collection
from leadlens.jobs.backfill import ReportArchive
from leadlens.jobs.store import ReportStore
from leadlens.operators.frames import union_by_name
from leadlens.plans.feeds import SourceFeeds
from leadlens.session import run_concurrently, collect_distinct_dates, new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources import reports


def _store(spark: SparkSession, out_dir: str | None, settings: Settings) -> ReportStore:
    return ReportStore(
        spark, out_dir or new_temp_path(spark, "store"), settings.now_utc
    )


def rebuild_store(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 90,
) -> DataFrame:
    """Load all nine datasets into a store and return the successful days, failed days and row count for each."""
    feeds = SourceFeeds(spark, data_dir)
    store = _store(spark, out_dir, settings)
    period = settings.last_days(days)
    collection.collect_missing_days(store, feeds, period, settings)
    return collection.collection_summary(store, period)


def collect_ping_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate the ping log into daily and hourly counts, overwriting each date present in the log."""
    feeds = SourceFeeds(spark, data_dir)
    store = _store(spark, out_dir, settings)
    collection.collect_ping_log(
        store, feeds["pings"], settings.today, collect_distinct_dates(feeds["pings"])
    )
    return store["pings_by_tier"]


def collect_tier_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = CONFIGURED_SETTINGS,
) -> DataFrame:
    """Parse tier report fetches into daily tier rows, totals and rejected records."""
    feeds = SourceFeeds(spark, data_dir)
    store = _store(spark, out_dir, settings)
    collection.collect_tier_report(
        store, feeds.fetches(), collect_distinct_dates(feeds["report_fetches"])
    )
    return store["tier_rows"].drop("conversion_pct", "earning_per_lead")


def collect_affiliate_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = CONFIGURED_SETTINGS,
) -> DataFrame:
    """Parse the external and internal affiliate reports into daily rows concurrently."""
    feeds = SourceFeeds(spark, data_dir)
    store = _store(spark, out_dir, settings)
    dates = collect_distinct_dates(feeds["report_fetches"])
    run_concurrently(
        spark,
        [
            partial(
                collection.collect_affiliate_report,
                store,
                feeds.fetches(),
                source,
                dates,
            )
            for source in SOURCES
        ],
    )
    store.fill_affiliate_ids()
    return store["affiliate_rows"].drop("volume_comparison_pct")


def missing_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 30,
    redo_kind: str | None = None,
) -> DataFrame:
    """Backfill the archive, reprocessing all reports of `redo_kind` if given, and return the reports still missing."""
    feeds = SourceFeeds(spark, data_dir)
    archive = ReportArchive(spark, out_dir or new_temp_path(spark, "archive"))
    if redo_kind:
        archive.invalidate(redo_kind)
    archive.backfill(feeds.fetches(), feeds["report_fetches"], settings.last_days(days))
    return archive.missing(feeds["report_fetches"], settings.last_days(days))


def rejected_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report fetches that failed or could not be parsed, with the rejection reason."""
    return reports.rejected_fetches(
        reports.parse_fetches(
            SourceFeeds(spark, data_dir).fetches(), reports.ANY_REPORT, items=False
        )
    )


def latest_fresh_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    max_age_hours: int = 36,
) -> DataFrame:
    """Return the latest valid report per shard, kind and purpose, or nulls if it is older than `max_age_hours`."""
    return reports.get_fresh_reports(
        SourceFeeds(spark, data_dir).fetches(),
        settings.now_utc - timedelta(hours=max_age_hours),
    )


def collect_lead_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = CONFIGURED_SETTINGS,
) -> DataFrame:
    """Aggregate applicant metrics into daily counts by metric, band and result."""
    feeds = SourceFeeds(spark, data_dir)
    store = _store(spark, out_dir, settings)
    collection.collect_lead_quality(
        store, feeds.lead_metrics(), collect_distinct_dates(feeds["lead_metrics"])
    )
    return store["quality"]


def collect_quality_by_affiliate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = CONFIGURED_SETTINGS,
) -> DataFrame:
    """Store daily band counts for each affiliate that is active in that day's reports."""
    feeds = SourceFeeds(spark, data_dir)
    store = _store(spark, out_dir, settings)
    dates = collect_distinct_dates(feeds["lead_metrics"])
    collection.collect_quality_by_affiliate(
        store, feeds.lead_metrics(), feeds.affiliate_rows("received"), dates
    )
    return store["quality_by_affiliate"]


def collect_quality_by_tier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = CONFIGURED_SETTINGS,
) -> DataFrame:
    """Store daily band counts of the applicants offered to each tier, grouped by outcome."""
    feeds = SourceFeeds(spark, data_dir)
    store = _store(spark, out_dir, settings)
    dates = collect_distinct_dates(feeds["lead_metrics"])
    collection.collect_quality_by_tier(
        store, feeds.lead_metrics(), feeds["pings"], feeds.tier_rows("processed"), dates
    )
    return store["quality_by_tier"]


def refresh_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = CONFIGURED_SETTINGS,
) -> DataFrame:
    """Overwrite the affiliate and tier lookup tables and return their union."""
    feeds = SourceFeeds(spark, data_dir)
    store = _store(spark, out_dir, settings)
    collection.refresh_affiliate_lookup(store, feeds["affiliates"])
    collection.refresh_tier_lookup(store, feeds["lender_tiers"])

    def normalize_lookup(lookup_name: str, parent_column: str) -> DataFrame:
        column_mapping = {
            f"{lookup_name}_id": "entity_id",
            "name": "entity_name",
            parent_column: "parent_name",
        }
        return (
            store[f"{lookup_name}_lookup"]
            .withColumnsRenamed(column_mapping)
            .withColumn("lookup", F.lit(lookup_name))
        )

    lookup_dfs = [
        normalize_lookup("affiliate", "group_name"),
        normalize_lookup("tier", "lender_name").withColumn(
            "lender_id", coalesce_zero("lender_id")
        ),
    ]
    return union_by_name(lookup_dfs).select(
        [
            "lookup",
            "entity_id",
            "entity_name",
            "parent_name",
            "lender_id",
            "price",
            "is_internal",
            "is_active",
        ]
    )
