"""Plans for the star schema, its funnel aggregates and post-load validation."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.labels import is_stage
from leadlens.jobs import warehouse
from leadlens.jobs.staging import LOAD_TIMESTAMP_COLUMN, WAREHOUSE_PLAN
from leadlens.operators import funnel, integrity, model
from leadlens.plans.feeds import open_feeds
from leadlens.session import new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources.catalog import SourceTables

DAY_BOUNDARY_OFFSETS = {"utc": timedelta(0), "utc_plus_10": timedelta(hours=10)}


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write and register the star schema tables, and return each table's row count and date range."""
    dwh = warehouse.Warehouse(spark, out_dir or new_temp_path(spark, "warehouse"))
    dwh.build(SourceTables(spark, data_dir), settings.zone)
    return warehouse.summarise_tables(dwh.register())


def build_outcome_facts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the lender result, affordability and application outcome tables.

    Return the outcomes: one row per application with its bands, campaign and sales.
    """
    dwh = warehouse.Warehouse(spark, out_dir or new_temp_path(spark, "warehouse"))
    dwh.build_outcomes(SourceTables(spark, data_dir), settings.zone)
    return dwh["application_outcomes"]


def dim_affiliate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the affiliate dimension with group and commission terms, excluding credentials."""
    return model.dim_affiliate(open_feeds(spark, data_dir)["affiliates"])


def dim_lender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lender dimension from the lender tiers table."""
    return model.dim_lender(open_feeds(spark, data_dir)["lender_tiers"])


def dim_lead(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Build the lead dimension with state, city and local creation time, excluding names and contact details."""
    return model.dim_lead(open_feeds(spark, data_dir)["leads"], settings.zone)


def fact_application(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Build the application fact table with local time, date key and loan-to-income ratio, excluding PII columns."""
    return model.fact_application(
        open_feeds(spark, data_dir)["applications"], settings.zone
    )


def fact_accept(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Build the accept fact table: one row per recorded sale, with local time and date key."""
    return model.fact_accept(open_feeds(spark, data_dir)["accepts"], settings.zone)


def fact_stage(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Build the stage fact table: deduplicated stage events with labels and local dates."""
    return model.fact_stage(open_feeds(spark, data_dir)["stage_events"], settings.zone)


def application_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Return the furthest stage, duration and outcome of each application's journey."""
    return funnel.application_funnel(
        open_feeds(spark, data_dir).events(), settings.zone
    )


def stage_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Return the percentage of received applications that reached each stage, per day and affiliate."""
    return funnel.stage_funnel(open_feeds(spark, data_dir).events(), settings.zone)


def daily_performance(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Count applications, distinct leads and sales per application date and affiliate."""
    feeds = open_feeds(spark, data_dir)
    return funnel.daily_performance(
        feeds["applications"],
        feeds["accepts"],
        model.dim_affiliate(feeds["affiliates"]),
        settings.zone,
    )


def validate_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the fourteen post-load checks on a model built from the staged columns, and write a summary report."""
    sources = SourceTables(spark, data_dir)
    staged = {
        spec.target: sources[spec.source].select(
            *spec.columns, *([LOAD_TIMESTAMP_COLUMN] if spec.mark_column else [])
        )
        for spec in WAREHOUSE_PLAN
    }
    tables = warehouse.build_base_tables(spark, staged, settings.zone)
    tables["application_funnel"] = funnel.application_funnel(
        tables["fact_stage"], settings.zone
    )
    results_df = integrity.validate_model(spark, tables, staged, settings.now_utc)
    warehouse.write_validation_report(
        results_df, f"{out_dir or new_temp_path(spark, 'validation')}/report"
    )
    return results_df.select("check_no", "found", "base", "verdict")


def orphan_keys(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Find values that violate the unenforced foreign keys, and undefined stage codes."""
    return integrity.orphan_keys(SourceTables(spark, data_dir), settings.zone)


def compare_sale_definitions(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Compare offers, accepts and applications for the week before yesterday, using UTC and UTC+10 day boundaries."""
    feeds = open_feeds(spark, data_dir)
    end = datetime.combine(settings.yesterday, time.min)
    start = end - timedelta(weeks=1)
    candidates = {
        "offer_stage": feeds.events(
            is_stage("offer")
            & model.created_since(start - max(DAY_BOUNDARY_OFFSETS.values()))
        ),
        "accepts": feeds["accepts"],
        "applications": feeds["applications"],
    }
    return funnel.compare_definitions(candidates, start, end, DAY_BOUNDARY_OFFSETS)
