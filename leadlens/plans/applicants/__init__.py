"""Plans for applicant geography, campaign attribution and repeat applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import attribution, people
from leadlens.session import new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources.catalog import SourceTables
from leadlens.sources.exports import export
from leadlens.sources.published import PublishedTable


def applicant_geography(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Aggregate applications and sales by postcode and age band, suppressing small groups."""
    sources = SourceTables(spark, data_dir)
    return people.aggregate_by_geography(
        sources["applications"], sources["accepts"], settings.zone
    )


def pivot_attribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot campaign fields to one row per application and publish the result, excluding device identifiers."""
    attribution_table = PublishedTable(
        spark, out_dir or new_temp_path(spark, "attribution")
    )
    attribution_table.replace(
        attribution.pivot_custom_fields(SourceTables(spark, data_dir)["custom_values"])
    )
    return attribution_table.read()


def campaign_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize applications sent to lenders, sales and revenue by marketing source and campaign."""
    sources = SourceTables(spark, data_dir)
    campaigns_df = attribution.pivot_custom_fields(
        sources["custom_values"],
        {"UtmSource": "utm_source", "UtmCampaign": "utm_campaign"},
    )
    return attribution.campaign_outcomes(
        sources["applications"], campaigns_df, sources["accepts"], sources["pings"]
    )


def repeat_applicant_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each applicant's application history, pseudonymized with the export key."""
    sources = SourceTables(spark, data_dir)
    path = f"{out_dir or new_temp_path(spark, 'export')}/repeat_applicants"
    history_df = people.build_application_history(
        sources["applications"], sources["accepts"], settings.zone, settings.export_key
    )
    export(history_df, path, "parquet")
    return spark.read.schema(history_df.schema).parquet(path)


def repeat_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants by number of applications, with the sold rate for each group."""
    sources = SourceTables(spark, data_dir)
    return people.repeat_frequency(sources["applications"], sources["accepts"])
