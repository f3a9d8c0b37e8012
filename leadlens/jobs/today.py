"""Export the report page for a possibly incomplete day from a report store's batch and live tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.labels import INTERNAL
from leadlens.jobs.pages import load_money_vs_norm
from leadlens.jobs.store import ReportStore
from leadlens.operators import norms
from leadlens.operators.comparisons import (
    ENTITY_KEY,
    MEASURE_COLUMNS,
    SIDES,
    DayComparison,
)
from leadlens.operators.frames import explode_rows, union_by_name
from leadlens.operators.lookups import ALL_TRAFFIC, TRAFFIC_TYPES, get_entity_names
from leadlens.session import checkpointed, run_concurrently
from leadlens.settings import DateRange, Settings
from leadlens.sources.exports import export_all

# Financial measures reported only for internal traffic, in addition to profit.
INTERNAL_AMOUNT_COLUMNS = ("revenue", "bs_cost", "adword_spent")


def _hourly_measures(hourly_df: DataFrame) -> DataFrame:
    side_aggs = [
        F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"{side}_value")
        for side in SIDES
    ]
    return (
        hourly_df.where(F.col("scope") == "total")
        .unpivot(
            ["traffic", "side", "local_hour"], list(MEASURE_COLUMNS), "measure", "value"
        )
        .groupBy("traffic", "measure", "local_hour")
        .agg(*side_aggs)
    )


def _money_measures(financials_df: DataFrame) -> DataFrame:
    column_by_measure = {"profit": "profit"} | {
        f"own_{column}": column for column in INTERNAL_AMOUNT_COLUMNS
    }
    measures = [
        {"measure": measure, "day": F.col(column), "norm": F.col(f"norm_{column}")}
        for measure, column in column_by_measure.items()
    ]
    return (
        financials_df.select("source", explode_rows(*measures))
        .where((F.col("measure") == "profit") | (F.col("source") == INTERNAL))
        .withColumn("traffic", F.explode(F.array("source", F.lit(ALL_TRAFFIC))))
        .groupBy("traffic", "measure")
        .agg(*[F.sum(side).cast("double").alias(f"{side}_value") for side in SIDES])
    )


def export_day_page(
    store: ReportStore, day: date, settings: Settings, folder: str
) -> DataFrame:
    """Export a day's page as JSON for each traffic type, and return its `figures` alongside the baseline values.

    The figures are market-wide hourly measures plus financial measures, which have a null hour. The latest
    live data is used until the day has been ingested as complete. `as_of` is the minute of the latest ping.
    """
    spark = store.spark
    hourly_data = store.hours()
    affiliates_df = store["affiliate_lookup"]
    period = DateRange(day, day)
    comparisons = run_concurrently(
        spark,
        [
            partial(DayComparison, hourly_data, day, settings, affiliates_df, traffic)
            for traffic in TRAFFIC_TYPES
        ],
    )

    def union_traffic_reports(report_name: str) -> DataFrame:
        dfs = run_concurrently(
            spark, [getattr(comparison, report_name) for comparison in comparisons]
        )
        return checkpointed(
            union_by_name(
                df.withColumn("traffic", F.lit(traffic))
                for traffic, df in zip(TRAFFIC_TYPES, dfs)
            )
        )

    hourly_df, movers_df, effects_df = run_concurrently(
        spark,
        [
            partial(union_traffic_reports, report_name)
            for report_name in ("by_hour", "lender_movers", "mix_and_price")
        ],
    )
    baseline_days_df = norms.norm_days(
        hourly_data.marks, settings.today, norms.HOURLY
    ).where(period.contains("target_date"))
    financials_df = load_money_vs_norm(store, baseline_days_df, period, settings)
    as_of = hourly_data.marks.where(period.contains()).agg(F.max("as_of")).scalar()
    figures_df = checkpointed(
        union_by_name(
            [_hourly_measures(hourly_df), _money_measures(financials_df)]
        ).withColumn("as_of", as_of)
    )

    entity_names_df = get_entity_names(affiliates_df, store["tier_lookup"])
    lenders_df = entity_names_df.where(F.col("scope") == "lender").select(
        F.col("entity_id").alias("lender_id"), "name"
    )
    sections = {
        "figures": figures_df,
        "norm_days": baseline_days_df,
        "hours": hourly_df.join(entity_names_df, list(ENTITY_KEY), "left"),
        "movers": movers_df.join(lenders_df, "lender_id", "left"),
        "mix_and_price": effects_df.join(lenders_df, "lender_id", "left"),
    }
    export_all(sections, folder, "json")
    return figures_df
