"""Aggregate the raw feeds into the report store.

Each collector processes all requested days in one Spark job per table, overwrites exactly those
days, and then records in the ledger which days had input and how many rows were written for each.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.bands import ALL_METRICS, SPLIT_METRICS, Metric
from leadlens.jobs.ledger import FAILED, KINDS, OK, PARENT_KINDS
from leadlens.jobs.ping_index import PingIndex
from leadlens.jobs.store import KIND_TABLES, ReportStore, get_partition_scope
from leadlens.operators import histograms, lookups
from leadlens.operators.frames import (
    compute_key_stats,
    bloom_filter_by_keys,
    full_outer_join,
    union_by_name,
)
from leadlens.operators.ping_rollup import count_tables
from leadlens.session import (
    checkpointed,
    run_concurrently,
    collect_distinct_dates,
    log_failure,
    spooled,
)
from leadlens.settings import DateRange, Settings
from leadlens.sources import reports
from leadlens.sources.applicants import read_applicants
from leadlens.sources.catalog import SourceTables

NOT_FETCHED = "not fetched"
NO_INPUT = "no input"
NO_PARENT = "no parent report"


def _filter_days(rows: DataFrame, days: Sequence[date]) -> DataFrame:
    return rows.where(F.col("business_date").isin(list(days)))


class ParsedApplicantCache:
    """Per-run applicant cache shared by the three quality kinds. Each day's payloads are parsed on first use."""

    def __init__(self) -> None:
        self._parts: list[DataFrame] = []
        self._days: set[date] = set()
        self._parsing = threading.Lock()

    def on(self, lead_metrics: DataFrame, days: Sequence[date]) -> DataFrame:
        with self._parsing:
            uncached_days = sorted(set(days) - self._days)
            if uncached_days or not self._parts:
                self._parts.append(
                    spooled(
                        read_applicants(_filter_days(lead_metrics, uncached_days)).drop(
                            "metric_id"
                        )
                    )
                )
                self._days.update(uncached_days)
            return _filter_days(union_by_name(self._parts), days)


def _applicants(
    lead_metrics: DataFrame,
    days: Sequence[date],
    metrics: Sequence[Metric],
    parsed: ParsedApplicantCache | None,
) -> DataFrame:
    return (
        parsed.on(lead_metrics, days)
        if parsed
        else read_applicants(_filter_days(lead_metrics, days), metrics)
    )


def _parse_daily_fetches(
    fetches: DataFrame, kind: str, layout: reports.ReportLayout, days: Sequence[date]
) -> DataFrame:
    """Parse and checkpoint the daily fetches, so the rows, totals and rejects share a single parse."""
    daily_fetches = _filter_days(fetches, days).where(
        (F.col("kind") == kind) & (F.col("purpose") == "daily")
    )
    return checkpointed(reports.parse_fetches(daily_fetches, layout))


def _store_report(
    store: ReportStore,
    kind: str,
    parsed: DataFrame,
    rows: DataFrame,
    totals: DataFrame,
    days: Sequence[date],
) -> None:
    """Write a report's tables. A day with no valid report from any shard is marked failed with its last fetch error."""
    tables = dict(
        zip(
            KIND_TABLES[kind],
            (rows, totals, reports.rejected_fetches(parsed)),
            strict=True,
        )
    )
    rows_written = store.replace(kind, tables, days)
    totals_table = KIND_TABLES[kind][1]
    stored_days = store.stored_days(
        totals_table, **get_partition_scope(kind, totals_table)
    )
    failures = reports.get_latest_failures(
        _filter_days(parsed, [day for day in days if day not in stored_days])
    )
    store.ledger.record(
        kind,
        days,
        stored_days,
        dict.fromkeys(days, NOT_FETCHED) | dict(failures.collect()),
        rows_written,
    )


def collect_tier_report(
    store: ReportStore, fetches: DataFrame, days: Sequence[date]
) -> None:
    """Store tier rows, the totals as reported, and the rejected fetches."""
    parsed = _parse_daily_fetches(fetches, "tiers", reports.TIER_REPORT, days)
    valid_fetches = reports.get_latest_valid_fetches(parsed)
    rows = reports.tier_rows(valid_fetches)
    totals = reports.aggregate_daily_totals(valid_fetches, reports.TIER_REPORT)
    _store_report(
        store,
        "tiers",
        parsed,
        reports.with_tier_rates(rows),
        reports.with_tier_rates(totals),
        days,
    )


def collect_affiliate_report(
    store: ReportStore, fetches: DataFrame, source: str, days: Sequence[date]
) -> None:
    """Store one traffic source's rows, totals and rejected fetches, leaving the other source unchanged."""
    kind = reports.get_report_kind(source)
    parsed = _parse_daily_fetches(fetches, kind, reports.AFFILIATE_REPORT, days)
    valid_fetches = reports.get_latest_valid_fetches(parsed)
    rows = reports.affiliate_rows(valid_fetches)
    totals = reports.aggregate_daily_totals(valid_fetches, reports.AFFILIATE_REPORT)
    _store_report(store, kind, parsed, rows, totals, days)


def collect_ping_log(
    store: ReportStore, pings: DataFrame, today: date, days: Sequence[date]
) -> None:
    """Store the daily and hourly ping counts. Days before `today` are marked complete."""
    tables = count_tables(_filter_days(pings, days))
    tables["ping_days"] = tables["ping_days"].withColumn(
        "is_complete", F.col("business_date") < today
    )
    rows_written = store.replace("lender_results", tables, days)
    complete_days = [day for day in days if day < today]
    store.ledger.record(
        "lender_results",
        complete_days,
        store.stored_days("ping_days"),
        NO_INPUT,
        rows_written,
    )


def collect_lead_quality(
    store: ReportStore,
    lead_metrics: DataFrame,
    days: Sequence[date],
    parsed: ParsedApplicantCache | None = None,
) -> None:
    """Store band counts over all applicants, and the counts of readable and unreadable payloads."""
    cells = histograms.aggregate_pool_cells(
        _applicants(lead_metrics, days, ALL_METRICS, parsed)
    )
    rows_read = histograms.rows_read(cells)
    rows_written = store.replace(
        "quality",
        {"quality": histograms.pool_counts(cells), "quality_days": rows_read},
        days,
    )
    store.ledger.record(
        "quality",
        days,
        collect_distinct_dates(rows_read.where(F.col("rows_read") > 0)),
        NO_INPUT,
        rows_written,
    )


def collect_quality_by_affiliate(
    store: ReportStore,
    lead_metrics: DataFrame,
    affiliate_rows: DataFrame,
    days: Sequence[date],
    parsed: ParsedApplicantCache | None = None,
) -> None:
    """Store band counts per active affiliate. Days without affiliate reports are marked failed."""
    kind = "quality_by_affiliate"
    active_affiliates = checkpointed(
        histograms.get_active_affiliates(_filter_days(affiliate_rows, days))
    )
    ready_days = collect_distinct_dates(active_affiliates)
    counts = histograms.count_bands_by_affiliate(
        _applicants(lead_metrics, ready_days, SPLIT_METRICS, parsed), active_affiliates
    )
    store.ledger.record(
        kind, days, ready_days, NO_PARENT, store.replace(kind, {kind: counts}, days)
    )


def collect_quality_by_tier(
    store: ReportStore,
    lead_metrics: DataFrame,
    pings: DataFrame,
    tier_rows: DataFrame,
    days: Sequence[date],
    ping_index: PingIndex | None = None,
    parsed: ParsedApplicantCache | None = None,
) -> None:
    """Store band counts per active tier. Days without a tier report are marked failed.

    An applicant's pings can fall on any date, so the full log is scanned unless `ping_index` is given to prune it.
    """
    reported_tiers = checkpointed(
        _filter_days(tier_rows, days).select("business_date", "tier_id", "processed")
    )
    kind = "quality_by_tier"
    ready_days = collect_distinct_dates(reported_tiers)
    ready_metrics = _filter_days(lead_metrics, ready_days)
    candidate_pings = (
        ping_index.pings.pruned(pings, ready_metrics) if ping_index else pings
    )
    key_stats = compute_key_stats(ready_metrics, "application_id")
    applicant_pings = bloom_filter_by_keys(
        candidate_pings, ready_metrics, "application_id", key_stats.rows
    )
    applicants = _applicants(lead_metrics, ready_days, SPLIT_METRICS, parsed)
    counts = histograms.count_bands_by_tier(
        applicants, applicant_pings, reported_tiers, census=key_stats
    )
    store.ledger.record(
        kind, days, ready_days, NO_PARENT, store.replace(kind, {kind: counts}, days)
    )


def invalidate_tier_splits(
    store: ReportStore,
    sources: SourceTables,
    days: Sequence[date],
    ping_index: PingIndex | None = None,
) -> None:
    """Mark `quality_by_tier` as outdated for every day with an applicant who was pinged on `days`.

    Pings can occur, or be delivered, days after an application's metrics. The applicants of every day
    already collected for `quality_by_tier` are therefore scanned, unless `ping_index` is given to prune the days.
    """
    split_entries = store.ledger.read().where(
        (F.col("kind") == "quality_by_tier") & (F.col("status") == OK)
    )
    if split_days := collect_distinct_dates(split_entries):
        pings = _filter_days(sources["pings"], days)
        metrics = sources["lead_metrics"]
        pinged_ids = checkpointed(pings.select("application_id").distinct())
        candidate_metrics = (
            ping_index.applicants.pruned(metrics, pings) if ping_index else metrics
        )
        history = _filter_days(candidate_metrics, split_days).select(
            "business_date", "application_id"
        )
        applicants = bloom_filter_by_keys(
            history, pinged_ids, "application_id"
        ).distinct()
        store.ledger.outdate(
            "quality_by_tier",
            collect_distinct_dates(applicants.join(pinged_ids, "application_id")),
        )


def refresh_affiliate_lookup(store: ReportStore, affiliates: DataFrame) -> None:
    store.replace(
        "affiliate_lookup", {"affiliate_lookup": lookups.affiliate_lookup(affiliates)}
    )


def refresh_tier_lookup(store: ReportStore, lender_tiers: DataFrame) -> None:
    filters = lender_tiers.select("tier_id", "filters")
    store.replace(
        "lender_lookup",
        {"tier_lookup": lookups.tier_lookup(lender_tiers), "tier_filters": filters},
    )


def collect(
    store: ReportStore,
    sources: SourceTables,
    kind: str,
    today: date,
    days: Sequence[date],
    ping_index: PingIndex | None = None,
    parsed: ParsedApplicantCache | None = None,
) -> None:
    """Collect one kind for the given days from a folder of source tables."""
    match kind:
        case "tiers":
            collect_tier_report(store, sources["report_fetches"], days)
        case "affiliates" | "internal_affiliates":
            collect_affiliate_report(
                store, sources["report_fetches"], reports.FEED_BY_KIND[kind], days
            )
        case "lender_results":
            invalidate_tier_splits(store, sources, days, ping_index)
            collect_ping_log(store, sources["pings"], today, days)
        case "quality":
            collect_lead_quality(store, sources["lead_metrics"], days, parsed)
        case "quality_by_affiliate":
            affiliate_rows = store.table("affiliate_rows").read(business_date=days)
            collect_quality_by_affiliate(
                store, sources["lead_metrics"], affiliate_rows, days, parsed
            )
        case "quality_by_tier":
            tier_rows = store.table("tier_rows").read(business_date=days)
            metrics = sources["lead_metrics"]
            pings = sources["pings"]
            collect_quality_by_tier(
                store, metrics, pings, tier_rows, days, ping_index, parsed
            )
        case "lender_lookup":
            refresh_tier_lookup(store, sources["lender_tiers"])
            store.ledger.record(kind, days)
        case "affiliate_lookup":
            refresh_affiliate_lookup(store, sources["affiliates"])
            store.ledger.record(kind, days)
        case _:
            raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")


def attempt(
    store: ReportStore,
    sources: SourceTables,
    kind: str,
    today: date,
    days: Sequence[date],
    ping_index: PingIndex | None = None,
    parsed: ParsedApplicantCache | None = None,
) -> bool:
    """Run `collect` and return whether it completed. If it raises, record the error in the ledger for those days."""
    try:
        collect(store, sources, kind, today, days, ping_index, parsed)
    except Exception as error:
        store.ledger.record(kind, days, (), log_failure(f"collecting {kind}", error))
        return False
    return True


def plan_collection_phases(kinds: Sequence[str] = KINDS) -> tuple[list[str], list[str]]:
    """Return two phases of kinds that can run concurrently: independent kinds, then those that depend on them."""
    return [kind for kind in kinds if not PARENT_KINDS[kind]], [
        kind for kind in kinds if PARENT_KINDS[kind]
    ]


def collect_missing_days(
    store: ReportStore,
    sources: SourceTables,
    period: DateRange,
    settings: Settings,
    kinds: Sequence[str] = KINDS,
    redo_days: int = 0,
    redo_outdated: bool = True,
    ping_index: PingIndex | None = None,
) -> list[str]:
    """Backfill the days of a period not marked ok in the ledger, reports first and then their dependent kinds.

    Today is incomplete and is excluded. `redo_days` reprocesses that many of the most recent days, to pick
    up late-arriving rows. Dependent kinds whose input has grown since they were built are also reprocessed,
    unless `redo_outdated` is false. A kind that raises is recorded as failed without stopping the others;
    those kinds are returned. A day with no input is marked failed, but does not count as an error.
    """
    store, complete_period = store.at(settings.now_utc), DateRange(
        period.start, min(period.end, settings.yesterday)
    )
    if redo_days:
        for kind in kinds:
            store.ledger.invalidate(kind, complete_period.dates()[-redo_days:])
    failed_kinds, parsed = [], ParsedApplicantCache()
    for phase in plan_collection_phases(kinds):
        missing_by_kind = store.ledger.missing(
            complete_period, phase, redo_outdated
        ).groupBy("kind")
        # Safe to collect: one row per kind, each bounded by the number of days in the period.
        pending = dict(
            missing_by_kind.agg(F.sort_array(F.collect_list("business_date"))).collect()
        )
        jobs = [
            partial(
                attempt, store, sources, kind, settings.today, days, ping_index, parsed
            )
            for kind, days in pending.items()
        ]
        failed_kinds += [
            kind
            for kind, succeeded in zip(pending, run_concurrently(store.spark, jobs))
            if not succeeded
        ]
    return sorted(failed_kinds)


def collection_summary(store: ReportStore, period: DateRange) -> DataFrame:
    """Return each kind's ok and failed day counts for a period, and the total row count of its main table."""
    status_counts = (
        store.ledger.read()
        .where(period.contains())
        .groupBy("kind")
        .agg(
            *[
                F.count_if(F.col("status") == status)
                .cast("int")
                .alias(f"days_{status}")
                for status in (OK, FAILED)
            ]
        )
    )
    row_counts = [
        store.table(main_table)
        .read("business_date date", **get_partition_scope(kind, main_table))
        .agg(F.lit(kind).alias("kind"), F.count("*").alias("rows_stored"))
        for kind, (main_table, *_) in KIND_TABLES.items()
    ]
    return full_outer_join([status_counts, *row_counts], ["kind"]).fillna(0)
