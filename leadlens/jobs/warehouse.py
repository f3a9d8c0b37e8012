"""Build the star schema (five dimensions, three facts and three aggregates) from staged or source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.times import date_key, local_date
from leadlens.operators import funnel, model, outcomes
from leadlens.operators.frames import union_by_name
from leadlens.session import checkpointed, run_concurrently
from leadlens.sources.exports import export_document
from leadlens.sources.guard import ColumnGuard
from leadlens.sources.published import PublishedTable

DIMENSIONS = ("dim_affiliate", "dim_lender", "dim_lead", "dim_stage", "dim_date")
FACTS = ("fact_stage", "fact_application", "fact_accept")
AGGREGATES = ("application_funnel", "stage_funnel", "daily_performance")
FUNNELS = ("application_funnel", "stage_funnel")
MODEL_TABLES = (*DIMENSIONS, *FACTS, *AGGREGATES)


def build_base_tables(
    spark: SparkSession, staged_tables: Mapping[str, DataFrame], timezone: str
) -> dict[str, DataFrame]:
    """Return the fact and dimension tables as lazy DataFrames."""
    return {
        "fact_stage": model.fact_stage(staged_tables["stage_events"], timezone),
        "fact_application": model.fact_application(
            staged_tables["applications"], timezone
        ),
        "fact_accept": model.fact_accept(staged_tables["accepts"], timezone),
        "dim_affiliate": model.dim_affiliate(staged_tables["affiliates"]),
        "dim_lender": model.dim_lender(staged_tables["lender_tiers"]),
        "dim_lead": model.dim_lead(staged_tables["leads"], timezone),
        "dim_stage": model.dim_stage(spark),
        "dim_date": model.dim_date(spark),
    }


def build_aggregate_tables(
    base_tables: Mapping[str, DataFrame], timezone: str
) -> dict[str, DataFrame]:
    """Return the aggregates over the facts and dimensions as lazy DataFrames."""
    events_df = base_tables["fact_stage"]
    return {
        "application_funnel": funnel.application_funnel(events_df, timezone),
        "stage_funnel": funnel.stage_funnel(events_df, timezone),
        "daily_performance": funnel.daily_performance(
            base_tables["fact_application"],
            base_tables["fact_accept"],
            base_tables["dim_affiliate"],
            timezone,
        ),
    }


def _with_month_key(df: DataFrame) -> DataFrame:
    return df.withColumn("month_key", (F.col("date_key") / 100).cast("int"))


def _collect_month_keys(*dfs: DataFrame) -> list[int | None]:
    """Collect the distinct `month_key` values. There is one per calendar month, so the result stays small."""
    return [
        row.month_key
        for row in union_by_name(df.select("month_key") for df in dfs)
        .distinct()
        .collect()
    ]


def _filter_by_keys(
    df: DataFrame, changed_df: DataFrame, join_key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key is in `changed_df`, or drop them with `left_anti`. The join is null-safe."""
    keys_df = changed_df.select(F.col(join_key).alias("touched")).distinct()
    return df.join(keys_df, F.col(join_key).eqNullSafe(F.col("touched")), how)


class Warehouse:
    """A directory of star schema tables. Facts and funnels are partitioned by `month_key`, a yyyymm integer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        # Watermark: the maximum event id covered by the funnels. Written last, so an interrupted run is reprocessed.
        self._summarised = PublishedTable(spark, f"{folder}/summarised")

    def table(self, name: str) -> PublishedTable:
        return PublishedTable(
            self.spark,
            f"{self.folder}/{name}",
            ["month_key"] if name in FACTS + FUNNELS else [],
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.table(name).read()
        return df.drop("month_key") if name in FUNNELS else df

    def exists(self) -> bool:
        return self._summarised.version() > 0

    def build(self, staged_tables: Mapping[str, DataFrame], timezone: str) -> None:
        """Write all eleven tables. Aggregates read the persisted facts, so events are deduplicated only once."""
        self._summarised.clear()
        self._write_all(build_base_tables(self.spark, staged_tables, timezone))
        self._write_all(build_aggregate_tables(self, timezone))
        self._summarised.replace(self._highest_event())

    def refresh(self, staged_tables: Mapping[str, DataFrame], timezone: str) -> None:
        """Refresh incrementally, producing the same model as `build` without reprocessing all stage events.

        Relies on the staging guarantee that new events have higher ids than all previously staged ones.
        New events are appended, and only the affected days and applications are re-aggregated.
        """
        watermark_row = self._summarised.read("highest bigint").dropna().first()
        if watermark_row is None:
            return self.build(staged_tables, timezone)

        new_events_df = staged_tables["stage_events"].where(
            F.col("event_id") > self._highest_event().first().highest
        )
        base_tables = build_base_tables(
            self.spark, {**staged_tables, "stage_events": new_events_df}, timezone
        )
        self.table("fact_stage").append(_with_month_key(base_tables.pop("fact_stage")))
        self._write_all(base_tables)
        pending_events_df = self["fact_stage"].where(
            F.col("event_id") > watermark_row.highest
        )
        jobs = [
            partial(
                self._write,
                "daily_performance",
                build_aggregate_tables(self, timezone)["daily_performance"],
            ),
            partial(self._redo_journeys, pending_events_df, timezone),
            partial(self._redo_days, pending_events_df, timezone),
        ]
        run_concurrently(self.spark, jobs)
        self._summarised.replace(self._highest_event())

    def build_outcomes(self, sources: Mapping[str, DataFrame], timezone: str) -> None:
        """Write `fact_lender_result` and `fact_affordability`, then derive `application_outcomes` from them."""
        facts = {
            "fact_lender_result": outcomes.fact_lender_result(sources["pings"]),
            "fact_affordability": outcomes.fact_affordability(sources["lead_metrics"]),
        }
        self._write_all(facts)
        outcomes_df = outcomes.application_outcomes(
            sources["applications"],
            *[self[name] for name in facts],
            sources["custom_values"],
            sources["accepts"],
            timezone,
        )
        self._write_all({"application_outcomes": outcomes_df})

    def merge_calendar(self, dates_df: DataFrame) -> None:
        """Insert missing dates into `dim_date`. Existing rows are unchanged, so the merge is idempotent."""
        self.table("dim_date").insert_missing(dates_df, ["date_key"])

    def merge_stages(self, stages_df: DataFrame) -> None:
        """Upsert stages into `dim_stage` by stage code. Manually added codes are preserved."""
        self.table("dim_stage").upsert(stages_df.coalesce(1), ["stage_code"])

    def register(self) -> dict[str, DataFrame]:
        """Register each model table as a temporary view and return the tables by name."""
        tables = {name: self[name] for name in MODEL_TABLES}
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return tables

    def _highest_event(self) -> DataFrame:
        return self["fact_stage"].agg(F.max("event_id").alias("highest"))

    def _redo_journeys(self, pending_events_df: DataFrame, timezone: str) -> None:
        """Recompute the funnel for applications with pending events, reading only the months their events span."""
        table = self.table("application_funnel")
        existing_df = checkpointed(
            _filter_by_keys(table.read(), pending_events_df, "application_id")
        )
        first_month, last_month = (
            F.trunc(local_date(column, timezone), "month")
            for column in ("first_utc", "last_utc")
        )
        months_df = existing_df.select(
            F.explode(
                F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
            ).alias("month")
        )
        month_keys = _collect_month_keys(
            pending_events_df,
            _with_month_key(months_df.withColumn("date_key", date_key("month"))),
        )
        events_df = _filter_by_keys(
            self.table("fact_stage").read(month_key=[*month_keys, None]),
            pending_events_df,
            "application_id",
        )
        recomputed_df = checkpointed(
            _with_month_key(funnel.application_funnel(events_df, timezone))
        )
        table.upsert(
            recomputed_df,
            ["application_id"],
            month_key=_collect_month_keys(existing_df, recomputed_df),
        )

    def _redo_days(self, pending_events_df: DataFrame, timezone: str) -> None:
        """Recompute the stage funnel for days with pending events, overwriting only their month partitions."""
        table = self.table("stage_funnel")
        month_keys = _collect_month_keys(pending_events_df)
        events_df = _filter_by_keys(
            self.table("fact_stage").read(month_key=month_keys),
            pending_events_df,
            "date_key",
        )
        unchanged_df = _filter_by_keys(
            table.read(month_key=month_keys), pending_events_df, "date_key", "left_anti"
        )
        table.replace(
            unchanged_df.unionByName(
                _with_month_key(funnel.stage_funnel(events_df, timezone))
            ),
            month_key=month_keys,
        )

    def _write_all(self, tables: Mapping[str, DataFrame]) -> None:
        for df in tables.values():
            ColumnGuard().check(df.columns)
        run_concurrently(
            self.spark, [partial(self._write, name, df) for name, df in tables.items()]
        )

    def _write(self, name: str, df: DataFrame) -> None:
        if name == "dim_stage":
            self.merge_stages(df)
        elif name == "dim_date":
            self.merge_calendar(df)
        else:
            self.table(name).replace(
                _with_month_key(df) if name in FACTS + FUNNELS else df
            )


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and date key range."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        date_key_col = (
            F.col("date_key") if "date_key" in df.columns else F.lit(None).cast("int")
        )
        return df.agg(
            F.lit(name).alias("model_table"),
            F.count("*").alias("row_count"),
            F.min(date_key_col).alias("first_date_key"),
            F.max(date_key_col).alias("last_date_key"),
        )

    return union_by_name(summarise_table(name, df) for name, df in tables.items())


def write_validation_report(results_df: DataFrame, path: str) -> None:
    """Write the `validate_model` check results and their pass/fail counts as a single JSON document."""
    passed = F.col("verdict") == "PASS"
    counts_df = results_df.agg(
        F.count_if(passed).alias("passed"), F.count_if(~passed).alias("failed")
    )
    export_document(
        results_df.sparkSession, {"checks": results_df, "tally": counts_df}, path
    )
