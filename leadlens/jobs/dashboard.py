"""Export the static dashboard's three daily tables and affiliate names directly from the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from leadlens.operators import funnel
from leadlens.operators.model import created_since, deduplicate_events
from leadlens.session import run_concurrently
from leadlens.settings import Settings
from leadlens.sources.exports import export

AFFILIATE_COLUMNS = (
    "affiliate_id",
    "name",
    "display_name",
    "is_internal",
    "is_active",
    "is_deleted",
)


def export_dashboard(
    sources: Mapping[str, DataFrame], days: int, folder: str, settings: Settings
) -> dict[str, DataFrame]:
    """Write the last `days` days as `json/<name>` and `csv/<name>`, and return DataFrames over the written JSON."""
    is_recent = created_since(settings.days_ago(days))
    datasets = {
        "stage_counts": funnel.daily_stage_counts(
            deduplicate_events(sources["stage_events"], is_recent), settings.zone
        ),
        "applications": funnel.daily_applications(
            sources["applications"].where(is_recent), settings.zone
        ),
        "accepts": funnel.daily_accepts(
            sources["accepts"].where(is_recent), settings.zone
        ),
        "affiliates": sources["affiliates"].select(*AFFILIATE_COLUMNS),
    }
    spark = datasets["affiliates"].sparkSession

    def write_dataset(name: str, df: DataFrame) -> DataFrame:
        export(df, f"{folder}/json/{name}")
        # Build the CSV from the JSON so the aggregation runs once and both outputs match.
        json_df = spark.read.schema(df.schema).json(f"{folder}/json/{name}")
        export(json_df, f"{folder}/csv/{name}", "csv")
        return json_df

    exported_dfs = run_concurrently(
        spark, [partial(write_dataset, name, df) for name, df in datasets.items()]
    )
    return dict(zip(datasets, exported_dfs, strict=True))
