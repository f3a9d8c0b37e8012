"""An archive of current reports, backfilled incrementally by shard and date and tracked in its own ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.numbers import coalesce_zero
from leadlens.jobs.ledger import FAILED, OK
from leadlens.session import checkpointed, collect_distinct_dates
from leadlens.settings import DateRange
from leadlens.sources import reports
from leadlens.sources.published import PublishedTable

REPORT_KEY_COLUMNS = list(reports.REPORT_KEY)
LEDGER_SCHEMA = "shard_id bigint, kind string, business_date date, status string, run_no int, fetch_id bigint, items bigint"


class ReportArchive:
    """Stores the accepted raw response for each shard, kind and date so that it can be reparsed later."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.reports = PublishedTable(spark, f"{base_dir}/reports", ["business_date"])
        self._ledger = PublishedTable(spark, f"{base_dir}/ledger", ["kind"])

    def ledger(self) -> DataFrame:
        return self._ledger.read(LEDGER_SCHEMA)

    def _pending(self, shards_df: DataFrame, period: DateRange) -> DataFrame:
        expected_df = (
            shards_df.select("shard_id")
            .distinct()
            .withColumn("kind", F.explode(F.lit(list(reports.REPORT_KINDS))))
            .withColumn("business_date", F.explode(period.calendar()))
        )
        return expected_df.join(
            self.ledger().where(F.col("status") == OK), REPORT_KEY_COLUMNS, "left_anti"
        )

    def missing(self, shards_df: DataFrame, period: DateRange) -> DataFrame:
        """Return the keys of reports in `period` that are not marked `OK` in the ledger, newest first."""
        return self._pending(shards_df, period).orderBy(
            F.desc("business_date"), "kind", "shard_id"
        )

    def backfill(
        self, fetches_df: DataFrame, shards_df: DataFrame, period: DateRange
    ) -> None:
        """Upsert the missing reports available in `fetches_df`, then mark them `OK` and the rest `FAILED`.

        Reports already marked `OK` are neither parsed nor replaced, even if a newer fetch exists.
        """
        run_no = self.ledger().agg(coalesce_zero(F.max("run_no")) + 1).scalar()
        pending_df = checkpointed(self._pending(shards_df, period))
        candidates_df = fetches_df.where(period.contains()).join(
            pending_df, REPORT_KEY_COLUMNS, "left_semi"
        )
        item_count = coalesce_zero(F.array_size("report.Items")).cast("bigint")
        accepted_df = checkpointed(
            reports.get_current_reports(candidates_df, reports.ANY_REPORT).select(
                *REPORT_KEY_COLUMNS, "fetch_id", item_count.alias("items")
            )
        )
        self.reports.upsert(
            fetches_df.join(accepted_df, "fetch_id", "left_semi"),
            REPORT_KEY_COLUMNS,
            business_date=collect_distinct_dates(accepted_df),
        )

        status = F.when(F.col("fetch_id").isNull(), FAILED).otherwise(OK)
        ledger_updates_df = pending_df.join(
            accepted_df, REPORT_KEY_COLUMNS, "left"
        ).select(
            *REPORT_KEY_COLUMNS,
            status.alias("status"),
            run_no.alias("run_no"),
            "fetch_id",
            "items",
        )
        self._ledger.upsert(ledger_updates_df, REPORT_KEY_COLUMNS)

    def invalidate(self, kind: str) -> None:
        """Clear the ledger entries for `kind` so that the next run reprocesses it, leaving other kinds unaffected."""
        if kind not in reports.REPORT_KINDS:
            raise ValueError(
                f"unknown report kind {kind!r}; expected one of {reports.REPORT_KINDS}"
            )
        self._ledger.clear(kind=[kind])
