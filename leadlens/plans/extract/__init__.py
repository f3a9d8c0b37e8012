"""Plans that extract source tables, using `ColumnGuard` to exclude sensitive columns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.labels import lookup
from leadlens.jobs.staging import WAREHOUSE_PLAN, StagingArea
from leadlens.operators.frames import union_by_name
from leadlens.operators.profiling import diff_schemas
from leadlens.session import run_concurrently, new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources.catalog import SourceTables
from leadlens.sources.guard import ColumnGuard
from leadlens.sources.published import PublishedTable

TABLES_WITH_PERSONAL_DATA = (
    "leads",
    "applications",
    "affiliates",
    "lender_tiers",
    "portal_log",
)


def extract_to_staging(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the warehouse's source tables into staging and return the load result for each table."""
    staging = StagingArea(spark, out_dir or new_temp_path(spark, "staging"))
    results_df = staging.run(
        WAREHOUSE_PLAN, SourceTables(spark, data_dir).as_stored, settings.now_utc
    )
    return results_df.drop("error", "run_utc")


def load_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = CONFIGURED_SETTINGS
) -> DataFrame:
    """Return the watermark, row count and age of each incremental table in the staging directory `data_dir` (read-only)."""
    return StagingArea(spark, data_dir).freshness(settings.now_utc)


def guarded_copy_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the columns allowed by `ColumnGuard` and return the schema diff against the source, with populated row counts."""
    sources = SourceTables(spark, data_dir)
    base_dir = out_dir or new_temp_path(spark, "guarded-copies")
    guard = ColumnGuard(approved=["user_agent"])

    def copy_and_compare(table_name: str) -> DataFrame:
        source_df = sources.as_stored(table_name)
        target_table = PublishedTable(spark, f"{base_dir}/{table_name}")
        target_table.replace(guard.select(source_df))
        return diff_schemas(source_df, target_table.read()).select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            lookup(
                {column: guard.classify(column) for column in source_df.columns},
                "column_name",
            ).alias("guard_class"),
            F.col("in_right").alias("copied"),
            "filled_rows",
        )

    return union_by_name(
        run_concurrently(
            spark,
            [
                partial(copy_and_compare, table_name)
                for table_name in TABLES_WITH_PERSONAL_DATA
            ],
        )
    )
