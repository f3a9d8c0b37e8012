"""The kinds of collected data, and the ledger that tracks their collection status per day."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.frames import get_latest_per_group, union_by_name
from leadlens.operators.reconciliation import collection_health
from leadlens.session import create_local_df
from leadlens.settings import DateRange
from leadlens.sources.published import PublishedTable, Transform

# Maps each kind of collected data to its upstream dependencies.
PARENT_KINDS = {
    "tiers": (),
    "quality": (),
    "affiliates": (),
    "internal_affiliates": (),
    "lender_results": (),
    "lender_lookup": (),
    "affiliate_lookup": (),
    "quality_by_affiliate": ("affiliates", "internal_affiliates", "quality"),
    "quality_by_tier": ("tiers", "quality", "lender_results"),
}
KINDS = tuple(PARENT_KINDS)

OK = "ok"
FAILED = "failed"
INVALIDATED = "invalidated"
LEDGER_SCHEMA = """
    kind string, business_date date, status string, detail string,
    ran_utc timestamp_ntz, rows_written bigint, outdated boolean"""

# Kinds are collected concurrently, and each ledger update is a read-modify-write.
_LEDGER_LOCK = threading.Lock()


def _entry_filter(kinds: Sequence[str], days: Iterable[date] | None) -> Column:
    return F.col("kind").isin(list(kinds)) & (
        F.lit(True) if days is None else F.col("business_date").isin(list(days))
    )


class Ledger:
    """Stores one current entry per kind and day, with `status`, failure `detail`, `ran_utc` and `rows_written`.

    A dependent kind is `outdated` when one of its inputs was collected after it, so it may be missing affiliates,
    tiers, applicants or pings. The ledger's size is bounded by the number of days, so every update rewrites its
    single file and read cost does not grow with the number of runs. `now_utc` is the timestamp of the writing run.
    """

    def __init__(
        self, spark: SparkSession, path: str, now_utc: datetime | None = None
    ) -> None:
        self.spark = spark
        self._entries = PublishedTable(spark, path)
        self._now_utc = now_utc

    def exists(self) -> bool:
        return self._entries.version() > 0

    def read(self) -> DataFrame:
        entries = self._entries.read(LEDGER_SCHEMA)
        if "entry_no" not in entries.columns:
            return entries
        # Legacy ledgers were append-only and had no timestamp.
        latest = get_latest_per_group(
            entries, ["kind", "business_date"], ["entry_no"]
        ).drop("entry_no")
        return union_by_name(
            [create_local_df(self.spark, [], LEDGER_SCHEMA), latest]
        ).fillna(False)

    def _change(self, transform: Transform) -> None:
        with _LEDGER_LOCK:
            self._entries.replace(transform(self.read()).coalesce(1))

    def record(
        self,
        kind: str,
        days: Sequence[date],
        collected_days: Iterable[date] | None = None,
        reason: str | Mapping[date, str] | None = None,
        rows_written: Mapping[date, int] | None = None,
    ) -> None:
        """Mark `days` ok. If `collected_days` is given, mark the others failed with a shared or per-day `reason`."""
        ok_days = (
            set(days) if collected_days is None else set(days) & set(collected_days)
        )
        reasons = reason if isinstance(reason, Mapping) else dict.fromkeys(days, reason)
        outcomes = {
            day: (OK, None) if day in ok_days else (FAILED, reasons[day])
            for day in days
        }
        new_entries = [
            (
                kind,
                day,
                *outcomes[day],
                self._now_utc,
                (rows_written or {}).get(day),
                False,
            )
            for day in outcomes
        ]
        dependents = [
            dependent for dependent, parents in PARENT_KINDS.items() if kind in parents
        ]
        self._change(
            lambda entries: entries.where(~_entry_filter([kind], days))
            .withColumn(
                "outdated", F.col("outdated") | _entry_filter(dependents, ok_days)
            )
            .unionByName(create_local_df(self.spark, new_entries, LEDGER_SCHEMA))
        )

    def outdate(self, kind: str, days: Sequence[date]) -> None:
        """Mark these days of a dependent kind as outdated because new input has arrived."""
        self._change(
            lambda entries: entries.withColumn(
                "outdated", F.col("outdated") | _entry_filter([kind], days)
            )
        )

    def invalidate(self, kind: str, days: Sequence[date] | None = None) -> None:
        """Mark a kind for reprocessing, on given days (e.g. for late rows) or all days (e.g. after a band change)."""
        new_values = {"status": INVALIDATED, "detail": "to be collected again"}
        updates = {
            name: F.when(_entry_filter([kind], days), value).otherwise(F.col(name))
            for name, value in new_values.items()
        }
        self._change(lambda entries: entries.withColumns(updates))

    def calendar(self, period: DateRange, kinds: Sequence[str] = KINDS) -> DataFrame:
        """Return every kind and day of a period with its ledger entry, which is null if it was never processed."""
        keys = [(kind, day) for kind in kinds for day in period.dates()]
        grid = create_local_df(self.spark, keys, "kind string, business_date date")
        return grid.join(self.read(), ["kind", "business_date"], "left")

    def missing(
        self,
        period: DateRange,
        kinds: Sequence[str] = KINDS,
        include_outdated: bool = False,
    ) -> DataFrame:
        """Return the kinds and days of a period not marked ok, optionally including outdated ones, newest first."""
        needs_collection = ~F.col("status").eqNullSafe(OK) | (
            F.col("outdated") & F.lit(include_outdated)
        )
        missing_df = (
            self.calendar(period, kinds)
            .where(needs_collection)
            .select("kind", "business_date")
        )
        return missing_df.orderBy(F.desc("business_date"), "kind")

    def health(self, period: DateRange) -> DataFrame:
        """Return `collection_health` for all nine kinds. The ledger is not tracked per shard, so `shard_id` is 0."""
        statuses = self.read().withColumns(
            {"shard_id": F.lit(0), "good": F.col("status") == OK}
        )
        return collection_health(
            statuses,
            create_local_df(self.spark, [(0,)], "shard_id bigint"),
            KINDS,
            period,
        )
