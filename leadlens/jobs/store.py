"""Report storage: de-identified daily counts, the affiliate and tier lookups, and an ingestion ledger."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadlens.jobs.ledger import Ledger
from leadlens.jobs.mapping import TierMapping
from leadlens.operators.comparisons import HourlyPingData
from leadlens.operators.frames import union_by_name
from leadlens.operators.histograms import merge_renamed_metric
from leadlens.operators.lookups import fill_affiliate_ids
from leadlens.session import run_concurrently, collect_distinct_dates
from leadlens.sources.published import PublishedTable
from leadlens.sources.reports import FEED_BY_KIND

DATE_PARTITION_COLUMNS = ("business_date",)
PARTITION_COLUMNS = {
    "tier_rows": DATE_PARTITION_COLUMNS,
    "tier_totals": DATE_PARTITION_COLUMNS,
    "affiliate_rows": ("source", *DATE_PARTITION_COLUMNS),
    "affiliate_totals": ("feed", *DATE_PARTITION_COLUMNS),
    "rejected_fetches": ("kind", *DATE_PARTITION_COLUMNS),
    "pings_by_tier": DATE_PARTITION_COLUMNS,
    "pings_by_affiliate": DATE_PARTITION_COLUMNS,
    "pings_by_pair": DATE_PARTITION_COLUMNS,
    "ping_days": DATE_PARTITION_COLUMNS,
    "hourly_leads": DATE_PARTITION_COLUMNS,
    "hourly_sales": DATE_PARTITION_COLUMNS,
    "quality": DATE_PARTITION_COLUMNS,
    "quality_days": DATE_PARTITION_COLUMNS,
    "quality_by_affiliate": DATE_PARTITION_COLUMNS,
    "quality_by_tier": DATE_PARTITION_COLUMNS,
    "affiliate_lookup": (),
    "tier_lookup": (),
    "tier_filters": (),
}

# Output tables for each report kind. The first is the primary table, used to measure the kind's size.
KIND_TABLES = {
    "tiers": ("tier_rows", "tier_totals", "rejected_fetches"),
    "quality": ("quality", "quality_days"),
    "affiliates": ("affiliate_rows", "affiliate_totals", "rejected_fetches"),
    "internal_affiliates": ("affiliate_rows", "affiliate_totals", "rejected_fetches"),
    "lender_results": (
        "pings_by_tier",
        "pings_by_affiliate",
        "pings_by_pair",
        "ping_days",
        "hourly_leads",
        "hourly_sales",
    ),
    "lender_lookup": ("tier_lookup", "tier_filters"),
    "affiliate_lookup": ("affiliate_lookup",),
    "quality_by_affiliate": ("quality_by_affiliate",),
    "quality_by_tier": ("quality_by_tier",),
}
DAILY_KINDS = tuple(
    kind
    for kind, (primary_table, *_) in KIND_TABLES.items()
    if PARTITION_COLUMNS[primary_table]
)


def get_partition_scope(
    kind: str, table_name: str, days: Sequence[date] | None = None
) -> dict[str, Sequence]:
    """Return the filters that select a report kind's partitions of a table, optionally limited to `days`."""
    filters = {
        "kind": [kind],
        "source": [FEED_BY_KIND.get(kind)],
        "feed": [FEED_BY_KIND.get(kind)],
        "business_date": days,
    }
    return {
        column: filters[column]
        for column in PARTITION_COLUMNS[table_name]
        if filters[column] is not None
    }


class ReportStore:
    """A directory of the tables in `PARTITION_COLUMNS`. Reports read these tables, never the raw feeds.

    It also holds the tier `mapping` and the live tables that streaming jobs maintain for incomplete days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, now_utc: datetime | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.ledger = Ledger(spark, f"{folder}/ledger", now_utc)
        self.mapping = TierMapping(spark, f"{folder}/mapping")

    def at(self, now_utc: datetime) -> ReportStore:
        """Return a handle to the same store that timestamps its ledger entries with `now_utc`."""
        return ReportStore(self.spark, self.folder, now_utc)

    def table(self, name: str) -> PublishedTable:
        return PublishedTable(
            self.spark, f"{self.folder}/{name}", PARTITION_COLUMNS[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def live_folder(self, view: str) -> str:
        """Return the directory that the named view in `streaming.views` must write to for reports to find it."""
        return f"{self.folder}/live/{view}"

    def live(self, view: str) -> DataFrame | None:
        table = PublishedTable(
            self.spark, f"{self.live_folder(view)}/figures", DATE_PARTITION_COLUMNS
        )
        return table.read().drop("batch_id") if table.version() else None

    def hours(self) -> HourlyPingData:
        """Return the hourly batch data, substituting any live data for days not stored as complete."""
        batch_dfs = [
            self[name] for name in ("hourly_leads", "hourly_sales", "ping_days")
        ]
        live_dfs = [
            self.live(view) for view in ("hourly_leads", "hourly_sales", "day_marks")
        ]
        if any(df is None for df in live_dfs):
            return HourlyPingData(*batch_dfs)
        incomplete_days = set(collect_distinct_dates(live_dfs[-1])) - set(
            collect_distinct_dates(batch_dfs[-1].where("is_complete"))
        )
        is_live = F.col("business_date").isin(sorted(incomplete_days))
        return HourlyPingData(
            *[
                union_by_name([batch.where(~is_live), live.where(is_live)])
                for batch, live in zip(batch_dfs, live_dfs)
            ]
        )

    def replace(
        self, kind: str, tables: Mapping[str, DataFrame], days: Sequence[date] = ()
    ) -> dict[date, int]:
        """Overwrite a report kind's partitions for `days`, or its lookup tables, and return the rows written per day.

        Row counts are observed during the write, so no data is read back.
        """
        count_exprs = ", ".join(
            f"count_if(business_date = DATE'{day}')" for day in days
        )
        daily_counts = (
            F.expr(f"array({count_exprs})").cast("array<bigint>").alias("rows")
        )

        def replace_table(name: str, df: DataFrame) -> Counter:
            observation = Observation()
            self.table(name).replace(
                df,
                lambda output_df: output_df.observe(observation, daily_counts),
                **get_partition_scope(kind, name, days),
            )
            return Counter(dict(zip(days, observation.get["rows"], strict=True)))

        rows_written = sum(
            run_concurrently(
                self.spark, [partial(replace_table, *item) for item in tables.items()]
            ),
            Counter(),
        )
        return {day: rows_written[day] for day in days}

    def stored_days(self, name: str, **scope: Sequence) -> set[date]:
        return set(
            map(
                date.fromisoformat,
                self.table(name).partition_values("business_date", **scope),
            )
        )

    def rename_metric(self, old_name: str, new_name: str) -> None:
        """Migrate band counts after an upstream field rename, rewriting only partitions that contain the old name."""
        for table in map(
            self.table, ("quality", "quality_by_affiliate", "quality_by_tier")
        ):
            if table.version() and (
                days := collect_distinct_dates(
                    table.read().where(F.col("metric") == old_name)
                )
            ):
                table.replace(
                    merge_renamed_metric(
                        table.read(business_date=days), old_name, new_name
                    ),
                    business_date=days,
                )

    def fill_affiliate_ids(self) -> None:
        """Backfill null affiliate ids that can be resolved from the name, rewriting only the affected days."""
        table = self.table("affiliate_rows")
        resolved_df = fill_affiliate_ids(
            table.read().where(F.col("affiliate_id").isNull())
        ).dropna(subset="affiliate_id")
        if days := collect_distinct_dates(resolved_df):
            table.replace(
                fill_affiliate_ids(table.read(business_date=days)), business_date=days
            )
