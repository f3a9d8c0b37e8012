"""Load source tables into staging as snapshots or watermarked increments, subject to privacy checks on columns."""

from __future__ import annotations

import tomllib
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.times import timestamp_ntz_literal, minutes_between
from leadlens.session import run_concurrently, create_local_df, log_failure
from leadlens.sources.guard import ColumnGuard
from leadlens.sources.published import PublishedTable

LOAD_TIMESTAMP_COLUMN = "loaded_utc"
INITIAL_WATERMARK = -1
WATERMARK_SCHEMA = (
    "target string, mark bigint, rows_loaded bigint, loaded_utc timestamp_ntz"
)
HISTORY_SCHEMA = """
    run_no int, target string, load_mode string, status string, rows_copied bigint, rows_staged bigint,
    columns_staged int, mark bigint, error string, run_utc timestamp_ntz"""


@dataclass(frozen=True)
class TableLoadSpec:
    """Load configuration for one table. Columns are explicit, so new upstream columns are never staged silently.

    If `mark_column` (a monotonically increasing integer id) is set, new rows are appended incrementally.
    Otherwise the table is fully overwritten, which suits tables with random keys or mutable rows.
    Database reads are range-partitioned on `split_column`, falling back to `mark_column`.
    """

    source: str
    columns: Sequence[str]
    mark_column: str | None = None
    approved: Sequence[str] = ()
    also_blocked: Sequence[str] = ()
    staged_as: str | None = None
    split_column: str | None = None

    def __post_init__(self) -> None:
        ColumnGuard(self.approved, self.also_blocked).check(self.columns)
        if self.mark_column and self.mark_column not in self.columns:
            raise ValueError(
                f"{self.source}: the mark column {self.mark_column} is not among the columns"
            )
        if LOAD_TIMESTAMP_COLUMN in self.columns:
            raise ValueError(
                f"{self.source}: {LOAD_TIMESTAMP_COLUMN} is the name of the load stamp"
            )

    @property
    def target(self) -> str:
        return self.staged_as or self.source

    @property
    def load_mode(self) -> str:
        return "incremental" if self.mark_column else "snapshot"


WAREHOUSE_PLAN = (
    TableLoadSpec(
        "leads", "lead_id city state_code created_utc".split(), split_column="lead_id"
    ),
    TableLoadSpec(
        "applications",
        """application_id lead_id affiliate_id reference_id state_code post_code residential_status
        employment_status employment_duration payment_frequency monthly_income loan_amount loan_purpose
        secured_loans marketing_consent terms_agreed is_australian_resident anti_hawking created_utc""".split(),
        split_column="application_id",
    ),
    TableLoadSpec(
        "accepts",
        "accept_id application_id lead_id affiliate_id tier_id created_utc".split(),
        split_column="accept_id",
    ),
    TableLoadSpec(
        "affiliates",
        """affiliate_id name display_name group_id group_name commission_type commission_value
        is_internal is_active is_deleted created_utc modified_utc""".split(),
    ),
    TableLoadSpec(
        "lender_tiers",
        "tier_id lender_id name display_name lender_name code price is_active".split(),
    ),
    TableLoadSpec(
        "stage_events",
        "event_id application_id affiliate_id stage_code created_utc".split(),
        "event_id",
    ),
)


def parse_plan(toml_text: str) -> list[TableLoadSpec]:
    """Parse a TOML staging plan with one `[[table]]` per load. Raises on unknown keys or blocked columns."""
    try:
        return [TableLoadSpec(**entry) for entry in tomllib.loads(toml_text)["table"]]
    except (KeyError, TypeError) as error:
        raise ValueError(f"not a staging plan: {error}") from error


class StagingArea:
    """A directory of staged tables, with their watermarks and run history."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._marks = PublishedTable(spark, f"{folder}/control/marks")
        self._history = PublishedTable(spark, f"{folder}/control/history")

    def table(self, target: str) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.folder}/{target}")

    def __getitem__(self, target: str) -> DataFrame:
        return self.table(target).read()

    def history(self) -> DataFrame:
        return self._history.read(HISTORY_SCHEMA)

    def freshness(self, now_utc: datetime) -> DataFrame:
        """Return each incremental target's watermark, total rows loaded and minutes since its last load."""
        return (
            self._marks.read(WATERMARK_SCHEMA)
            .groupBy("target")
            .agg(
                F.max("mark").alias("mark"),
                F.sum("rows_loaded").alias("rows_loaded"),
                F.max(LOAD_TIMESTAMP_COLUMN).alias(LOAD_TIMESTAMP_COLUMN),
            )
            .withColumn(
                "minutes_since_load",
                minutes_between(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(now_utc)),
            )
        )

    def mark(self, target: str) -> int:
        latest = (
            self._marks.read(WATERMARK_SCHEMA)
            .where(F.col("target") == target)
            .orderBy(F.desc("mark"))
            .first()
        )
        return latest.mark if latest else INITIAL_WATERMARK

    def store_mark(
        self, target: str, watermark: int, rows_loaded: int, now_utc: datetime
    ) -> None:
        """Record a target's watermark. It may stay the same but must not decrease, as that would reload rows."""
        if watermark < (current := self.mark(target)):
            raise ValueError(
                f"{target}: the mark may not move back from {current} to {watermark}"
            )
        self._marks.append(
            create_local_df(
                self.spark,
                [(target, watermark, rows_loaded, now_utc)],
                WATERMARK_SCHEMA,
            )
        )

    def load_snapshot(self, target: str, df: DataFrame, now_utc: datetime) -> None:
        """Overwrite a target. A failed load preserves the existing rows; an empty source truncates the table."""
        self.table(target).replace(
            df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(now_utc))
        )

    def _beyond_mark(self, target: str, watermark_column: str) -> tuple[int, int]:
        """Return the number of staged rows above the watermark and the maximum staged id."""
        watermark = self.mark(target)
        pending_df = (
            self.table(target)
            .read(f"{watermark_column} bigint")
            .where(F.col(watermark_column) > watermark)
        )
        return tuple(
            pending_df.agg(
                F.count("*"), F.coalesce(F.max(watermark_column), F.lit(watermark))
            ).first()
        )

    def append_new(
        self, target: str, df: DataFrame, watermark_column: str, now_utc: datetime
    ) -> None:
        """Append rows above the watermark, skipping any already staged by an interrupted run."""
        _, max_staged_id = self._beyond_mark(target, watermark_column)
        table = self.table(target)
        new_df = df.where(F.col(watermark_column) > max_staged_id)
        if not table.version() or not new_df.isEmpty():
            table.append(
                new_df.withColumn(LOAD_TIMESTAMP_COLUMN, timestamp_ntz_literal(now_utc))
            )

    def advance_mark(
        self, target: str, watermark_column: str, now_utc: datetime
    ) -> tuple[int, int]:
        """Advance the watermark to the maximum stored id. Return the newly covered row count and the new watermark."""
        rows_loaded, watermark = self._beyond_mark(target, watermark_column)
        self.store_mark(target, watermark, rows_loaded, now_utc)
        return rows_loaded, watermark

    def load_incremental(
        self, target: str, df: DataFrame, watermark_column: str, now_utc: datetime
    ) -> tuple[int, int]:
        """Append new rows before advancing the watermark, so a failure between the two steps cannot lose data."""
        self.append_new(target, df, watermark_column, now_utc)
        return self.advance_mark(target, watermark_column, now_utc)

    def run(
        self,
        plan: Sequence[TableLoadSpec],
        read_source: Callable[[str], DataFrame],
        now_utc: datetime,
        only: Sequence[str] | None = None,
    ) -> DataFrame:
        """Stage every target in the plan, or just those in `only`, and return this run's history rows.

        `read_source` returns a source table by name. A failed table is recorded and does not stop the others.
        """
        target_counts = Counter(spec.target for spec in plan)
        if duplicates := [
            target for target, count in target_counts.items() if count > 1
        ]:
            raise ValueError(f"staged more than once: {', '.join(duplicates)}")
        if unknown := set(only or ()) - set(target_counts):
            raise ValueError(f"not in the plan: {', '.join(sorted(unknown))}")

        def try_load(spec: TableLoadSpec) -> tuple:
            try:
                return (
                    "ok",
                    *self._copy(
                        spec, read_source(spec.source).select(*spec.columns), now_utc
                    ),
                    None,
                )
            except Exception as error:
                return (
                    "failed",
                    None,
                    None,
                    None,
                    None,
                    log_failure(f"staging {spec.target}", error),
                )

        selected_specs = [spec for spec in plan if only is None or spec.target in only]
        run_no = self._history.version() + 1
        results = run_concurrently(
            self.spark, [partial(try_load, spec) for spec in selected_specs]
        )
        history_rows = [
            (run_no, spec.target, spec.load_mode, *result, now_utc)
            for spec, result in zip(selected_specs, results, strict=True)
        ]
        self._history.append(
            create_local_df(self.spark, history_rows, HISTORY_SCHEMA).coalesce(1)
        )
        return self.history().where(F.col("run_no") == run_no)

    def _copy(
        self, spec: TableLoadSpec, df: DataFrame, now_utc: datetime
    ) -> tuple[int, int, int, int | None]:
        """Load one table and return (rows copied, rows staged, columns staged, watermark)."""
        rows_copied = watermark = None
        if spec.mark_column:
            rows_copied, watermark = self.load_incremental(
                spec.target, df, spec.mark_column, now_utc
            )
        else:
            self.load_snapshot(spec.target, df, now_utc)
        staged_df = self[spec.target].drop(LOAD_TIMESTAMP_COLUMN)
        rows_staged = staged_df.count()
        return (
            rows_staged if rows_copied is None else rows_copied,
            rows_staged,
            len(staged_df.columns),
            watermark,
        )
