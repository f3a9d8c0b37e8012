"""Streaming view definitions. Each shares its aggregation logic with the batch operator it must match."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import totals
from leadlens.operators import money, pings
from leadlens.sources import reports
from leadlens.streaming.leads import LeadCounts
from leadlens.streaming.runner import OPEN_DAYS, DailyView

# A reading is a point-in-time snapshot of one day's pings. Every row carries the snapshot's name,
# its sequence number, whether the day was complete, and its total row count.
READING_KEY = ("business_date", "reading", "reading_no", "is_complete", "reading_rows")
READINGS_SCHEMA = """
    business_date date, created_local string, status_code int, cost decimal(18,4),
    reading string, reading_no bigint, is_complete boolean, reading_rows bigint"""


def _max_aggregates(*names: str) -> list[Column]:
    return [F.max(name).alias(name) for name in names]


def hourly_sales(folder: str, open_days: int = OPEN_DAYS) -> DailyView:
    """Build a streaming view of `pings.hourly_sales`. Pings count toward their event hour however late they arrive."""
    key = pings.HOURLY_SALES_KEY
    combine = partial(totals, ["reached", "sold", "filtered"], ["sold_value"])
    return DailyView(
        folder,
        pings.answered_pings,
        key,
        pings.sales_counts,
        combine,
        open_days=open_days,
    )


def hourly_leads(folder: str, open_days: int = OPEN_DAYS) -> DailyView:
    """Build a streaming view of `pings.hourly_leads`. An earlier ping reassigns its lead however late it arrives.

    Streaming state and stored groups must distinguish leads, so they are keyed by a lead id hash salted with the date.
    """
    if open_days < 1:
        raise ValueError("lead counts need at least one open day")

    def prepare(stream: DataFrame) -> DataFrame:
        digest = F.unhex(
            F.sha2(F.concat(F.col("business_date").cast("string"), "lead_id"), 256)
        )
        return pings.select_lead_pings(stream).withColumn("lead_digest", digest)

    key = ["business_date", "lead_digest"]
    aggregates = pings.first_and_sold
    return LeadCounts(
        folder,
        prepare,
        key,
        aggregates,
        aggregates,
        pings.count_first_pings,
        open_days=open_days,
    )


def day_marks(folder: str, open_days: int = OPEN_DAYS) -> DailyView:
    """Build a streaming view of `pings.day_marks`. With the two views above, it forms a live `comparisons.HourlyPingData`."""

    def prepare(stream: DataFrame) -> DataFrame:
        return stream.withColumn("minute", pings.truncate_to_minute())

    combine = partial(_max_aggregates, "as_of", "last_hour")
    return DailyView(
        folder,
        prepare,
        ["business_date"],
        pings.latest_minutes,
        combine,
        open_days=open_days,
    )


def live_hours(folder: str) -> DailyView:
    """Build a view of hourly metrics, with `is_complete` and `as_of`, from a stream of snapshots (`READINGS_SCHEMA`).

    Each day uses its complete-day snapshot if it has one, and otherwise its latest, so a partial-day snapshot
    never replaces a complete one. A snapshot takes effect only once all its rows have arrived.

    Snapshots are independent of each other, so this view is stateless. It stores the current snapshot and
    any that may still replace it, and prunes each one as soon as it is superseded.
    """

    def prepare(stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "local_hour", F.when(pings.has_time_of_day(), pings.extract_hour())
        )

    def measures() -> list[Column]:
        return [
            F.count("*").alias("pings"),
            *pings.outcome_aggregates(),
            F.max(pings.truncate_to_minute()).alias("as_of"),
        ]

    def combine() -> list[Column]:
        return [
            *totals(["pings", "reached", "sold"], ["sold_value"]),
            *_max_aggregates("as_of"),
        ]

    def drop_superseded_snapshots(hourly_df: DataFrame) -> DataFrame:
        priority = F.struct("is_complete", "reading_no")
        return (
            hourly_df.withColumn(
                "arrived",
                F.sum("pings").over(Window.partitionBy(*READING_KEY))
                >= F.col("reading_rows"),
            )
            .withColumn(
                "standing",
                F.max(F.when(F.col("arrived"), priority)).over(
                    Window.partitionBy("business_date")
                ),
            )
            .where(F.isnull("standing") | (priority >= F.col("standing")))
            .drop("standing")
        )

    def build_output(hourly_df: DataFrame) -> DataFrame:
        return hourly_df.where(
            F.col("arrived") & F.col("local_hour").isNotNull()
        ).select(
            "business_date",
            "local_hour",
            "reading",
            "is_complete",
            "pings",
            "reached",
            "sold",
            "sold_value",
            F.max("as_of").over(Window.partitionBy("business_date")).alias("as_of"),
        )

    return DailyView(
        folder,
        prepare,
        [*READING_KEY, "local_hour"],
        measures,
        combine,
        build_output,
        drop_superseded_snapshots,
        open_days=0,
    )


def live_money(
    folder: str, test_affiliates: Iterable[int] = (), open_days: int = OPEN_DAYS
) -> DailyView:
    """Build a streaming view of `money.live_money` from report fetches. A stale fetch that arrives late has no effect.

    Both streaming state and stored groups keep only the latest valid fetch per shard, kind and day.
    """
    key = ["feed", *reports.REPORT_KEY]
    excluded_affiliates = tuple(test_affiliates)

    def prepare(stream: DataFrame) -> DataFrame:
        parsed = reports.parse_fetches(
            stream.where(F.col("purpose") == "live"), money.REPORT_LAYOUT
        ).dropna(subset="report")
        return parsed.withColumn(
            "reading", F.struct("fetched_utc", "fetch_id", "report")
        )

    def build_output(latest_reports: DataFrame) -> DataFrame:
        return money.live_money(
            latest_reports.select(*key, "reading.*"), excluded_affiliates
        )

    aggregates = partial(_max_aggregates, "reading")
    return DailyView(
        folder, prepare, key, aggregates, aggregates, build_output, open_days=open_days
    )
