"""Hourly lead counts, updated incrementally from changed leads without a full recount."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import totals
from leadlens.operators.frames import bloom_filter_by_keys, union_by_name
from leadlens.session import checkpointed, collect_distinct_dates
from leadlens.sources.published import PublishedTable
from leadlens.streaming.runner import DailyView

CELL_KEY = ("business_date", "local_hour", "affiliate_id")
COUNT_COLUMNS = ("leads", "sold_leads")
# Compaction threshold: each batch with late pings reads every folder for their day and adds another.
MAX_LATE_FOLDERS = 16


def _lead_bucket(first_ping: Column, is_sold: Column) -> Column:
    """Return the (first, sold) struct that determines how a lead is counted, or null if it is not counted."""
    return F.when(
        first_ping.isNotNull(),
        F.struct(first_ping.alias("first"), is_sold.alias("sold")),
    )


class LeadCounts(DailyView):
    """A `DailyView` with one group per lead, which is too many groups to rewrite in every batch.

    A batch appends only the leads whose `first` ping or `sold` flag changed, retracts each from its previous cell
    (`before`) and adds it to its current one. Streaming state identifies new, unchanged and newly sold leads. A
    stored-group lookup is needed only when an earlier ping moves a lead or its day has been evicted from state.
    """

    def _open_groups(self, df: DataFrame, window: Column) -> DataFrame:
        # In a streaming query this is the micro-batch timestamp, which stays the same on replay.
        batch_time = F.current_timestamp()
        lead_state = (
            df.withColumn("seen", batch_time)
            .groupBy(window, *self.key)
            .agg(
                F.min(F.struct("first", "seen")).alias("earliest"),
                F.min(F.when(F.col("sold"), F.col("seen"))).alias("sold_since"),
                F.min("seen").alias("since"),
                F.max("seen").alias("until"),
            )
        )
        first_ping = F.col("earliest.first")
        is_new = F.col("since") == batch_time
        previous_bucket = _lead_bucket(
            F.when(~is_new, first_ping),
            F.coalesce(F.col("sold_since") < batch_time, F.lit(False)),
        )
        # The timestamps are unreliable if the clock moved backwards.
        is_known = (F.col("until") == batch_time) & (
            is_new | (F.col("earliest.seen") < batch_time)
        )
        is_sold = F.col("sold_since").isNotNull().alias("sold")
        return lead_state.select(
            *self.key,
            first_ping,
            is_sold,
            previous_bucket.alias("before"),
            is_known.alias("is_known"),
        )

    def _looked_up(
        self, leads: DataFrame, groups: PublishedTable, batch_id: int
    ) -> DataFrame:
        """Merge leads with their stored rows from earlier batches. Bloom filter false positives come out unchanged."""
        if not (groups.version() and (days := collect_distinct_dates(leads))):
            return leads
        stored = groups.read(business_date=days).where(F.col("batch_id") < batch_id)
        previous = {
            name: F.when(F.col("batch_id").isNotNull(), F.col(name))
            for name in ("first", "sold")
        }
        return (
            union_by_name([leads, bloom_filter_by_keys(stored, leads, "lead_digest")])
            .groupBy(*self.key)
            .agg(
                *self.combine(),
                _lead_bucket(
                    F.min(previous["first"]), F.bool_or(previous["sold"])
                ).alias("before"),
            )
        )

    def _fold_closed_days(
        self, groups: PublishedTable, latest_day: date, batch_id: int
    ) -> None:
        """Compact each day evicted from state into a single folder with one row per lead.

        This runs when a new day starts, and in between for any day that keeps receiving late pings. A day counts as
        new if it has no stored groups yet, so an outlier ping dated years ahead does not disable compaction.
        """
        folder_counts = Counter(
            date.fromisoformat(day)
            for day, _ in groups.published_files("business_date")
        )
        last_closed_day = max([latest_day, *folder_counts]) - timedelta(
            days=self.open_days
        )
        max_folders = MAX_LATE_FOLDERS if latest_day in folder_counts else 1
        if days := [
            day
            for day in folder_counts
            if day <= last_closed_day and folder_counts[day] > max_folders
        ]:
            grouped = (
                groups.read(business_date=days)
                .where(F.col("batch_id") < batch_id)
                .groupBy(*self.key)
            )
            previous_batch_id = F.lit(batch_id - 1).cast("bigint").alias("batch_id")
            groups.replace(
                grouped.agg(*self.combine(), previous_batch_id), business_date=days
            )

    def _merge(
        self,
        updated_groups: DataFrame,
        late_groups: DataFrame,
        days: Sequence[date],
        batch_id: int,
    ) -> None:
        spark = late_groups.sparkSession
        batch_columns = {"batch_id": F.lit(batch_id).cast("bigint")}
        groups = self.groups(spark)
        figures = self.figures(spark)
        if days:
            self._fold_closed_days(groups, days[-1], batch_id)
        unresolved = late_groups.unionByName(
            updated_groups.where("NOT is_known").select(late_groups.columns)
        )
        leads = union_by_name(
            [
                updated_groups.where("is_known").drop("is_known"),
                self._looked_up(unresolved, groups, batch_id),
            ]
        )
        changed_leads = checkpointed(
            leads.where(
                ~_lead_bucket(F.col("first"), F.col("sold")).eqNullSafe(F.col("before"))
            )
        )
        groups.replace(
            changed_leads.drop("before").withColumns(batch_columns), batch_id=[batch_id]
        )

        if str(batch_id) not in figures.partition_values(
            "batch_id", business_date=days
        ):
            additions = self.present(changed_leads)
            previous_counts = self.present(
                changed_leads.dropna(subset="before").select(
                    "business_date", "before.*"
                )
            )
            retractions = previous_counts.withColumns(
                {name: -F.col(name) for name in COUNT_COLUMNS}
            )
            cells = union_by_name(
                [
                    additions,
                    retractions,
                    figures.read(additions.schema, business_date=days),
                ]
            ).groupBy(*CELL_KEY)
            figures.replace(
                cells.agg(*totals(COUNT_COLUMNS))
                .where("leads > 0")
                .withColumns(batch_columns),
                business_date=days,
            )
