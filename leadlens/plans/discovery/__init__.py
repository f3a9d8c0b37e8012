"""Plans that profile source tables to identify reportable data and sensitive data that must not be copied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.jobs import discovery
from leadlens.operators import journeys, profiling, shapes
from leadlens.operators.frames import union_by_name
from leadlens.plans.feeds import open_feeds
from leadlens.session import new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources.catalog import SourceTables
from leadlens.sources.exports import export
from leadlens.sources.schemas import SCHEMAS

CORE_TABLES = ("leads", "applications", "accepts")
KEYED_TABLES = (*CORE_TABLES, "stage_events", "pings", "affiliates", "lender_tiers")
PROFILED_TABLES = (*KEYED_TABLES, "failed_filters")
SCANNED_TABLES = (*CORE_TABLES, "affiliates", "lender_tiers", "portal_log")
DATED_TABLES = (
    *CORE_TABLES,
    "stage_events",
    "pings",
    "lead_metrics",
    "custom_values",
    "failed_filters",
    "affiliates",
)
PARENT_TABLES = {
    "lead_id": "leads",
    "application_id": "applications",
    "affiliate_id": "affiliates",
    "tier_id": "lender_tiers",
}


def table_inventory(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Return row and column counts per table, largest first, flagging those small enough to be lookup tables."""
    return discovery.profile_tables(
        SourceTables(spark, data_dir), tables, profiling.table_size
    ).orderBy(F.desc("table_rows"), "table_name")


def profile_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = PROFILED_TABLES,
) -> DataFrame:
    """Profile each column's type, nulls, maximum length and code values. Also exports a CSV with notes on failed tables."""
    profile_df = discovery.profile_columns(SourceTables(spark, data_dir), tables)
    export(profile_df, f"{out_dir or new_temp_path(spark, 'discovery')}/columns", "csv")
    return profile_df.drop("note")


def sensitive_column_scan(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SCANNED_TABLES
) -> DataFrame:
    """Find columns whose names suggest banking, identity, credential or contact data, and report how populated they are."""
    sources = SourceTables(spark, data_dir)
    return union_by_name(
        profiling.find_sensitive_columns(sources.as_stored(table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in tables
    )


def key_candidates(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = KEYED_TABLES
) -> DataFrame:
    """Check ID columns for uniqueness and for referential integrity against their expected parent tables."""
    sources = SourceTables(spark, data_dir)
    parent_tables = {
        column: table for column, table in PARENT_TABLES.items() if table in tables
    }
    return profiling.key_candidates(
        {table_name: sources.as_stored(table_name) for table_name in tables},
        parent_tables,
    )


def date_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = DATED_TABLES,
) -> DataFrame:
    """Profile the range of each date column by year. Also exports a CSV with notes on failed tables."""
    coverage_df = discovery.profile_tables(
        SourceTables(spark, data_dir), tables, profiling.date_coverage
    )
    export(
        coverage_df,
        f"{out_dir or new_temp_path(spark, 'discovery')}/date_coverage",
        "csv",
    )
    return coverage_df.drop("note")


def custom_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the volume, usage and active date range of each field in the key/value table."""
    return profiling.profile_fields(SourceTables(spark, data_dir)["custom_values"])


def json_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and value types in the raw report and metric payloads."""
    feeds = open_feeds(spark, data_dir)
    reports_df = feeds.fetches().select(
        F.col("kind").alias("origin"), F.col("fetch_id").alias("payload_id"), "payload"
    )
    metrics_df = feeds.lead_metrics().select(
        F.lit("lead_metrics").alias("origin"),
        F.col("metric_id").alias("payload_id"),
        "payload",
    )
    return shapes.json_shape(union_by_name([reports_df, metrics_df]))


def stage_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
) -> DataFrame:
    """Profile each stage's volume, active date range, event producers and typical position in a journey."""
    return journeys.stage_profile(
        open_feeds(spark, data_dir)["stage_events"], settings.days_ago(days)
    )


def journey_paths(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 2,
) -> DataFrame:
    """Return the 20 most recent journeys as ordered stage paths."""
    return journeys.journey_paths(
        open_feeds(spark, data_dir)["stage_events"], settings.days_ago(days)
    )


def stage_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the time between consecutive application stages for each affiliate."""
    return journeys.compute_stage_wait_percentiles(open_feeds(spark, data_dir).events())
