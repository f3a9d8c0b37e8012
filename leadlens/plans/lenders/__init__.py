"""Lender and tier reports: totals, rankings, alerts, the buyer briefing and the manually maintained mapping."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadlens.jobs.store import ReportStore
from leadlens.operators import digest, failures, lenders, mapping
from leadlens.operators.lenders import COUNT_COLUMNS, EARNINGS_COLUMNS
from leadlens.operators.pairs import PairTrends
from leadlens.operators.reconciliation import summarize_health_by_kind
from leadlens.plans.affiliates import source_days
from leadlens.plans.feeds import SourceFeeds, open_feeds
from leadlens.plans.reconciliation import collection_health
from leadlens.session import (
    checkpointed,
    run_concurrently,
    create_local_df,
    new_temp_path,
)
from leadlens.settings import CONFIGURED_SETTINGS, DateRange, Settings
from leadlens.sources.exports import export_all, export_document
from leadlens.sources.schemas import SCHEMAS

BUYER_SOURCE_COLUMNS = (*lenders.BUYER_COLUMN_MAP, "revenue")


def latest_daily_totals(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Return the totals stated in the tier report for the most recent days."""
    return lenders.get_latest_totals(
        open_feeds(spark, data_dir).tier_totals(
            "ignored", *COUNT_COLUMNS, *EARNINGS_COLUMNS
        ),
        days,
    )


def lender_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Roll up the tier report to daily totals per lender and for the whole market."""
    feeds = open_feeds(spark, data_dir)
    tier_rows = feeds.tier_rows(*COUNT_COLUMNS, *EARNINGS_COLUMNS)
    period = settings.last_days(days, last_day)
    return lenders.lender_daily(
        tier_rows, feeds.tier_lookup(), period, settings.excluded_lenders
    )


def _load_lender_trends(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    days: int,
    last_day: date | None,
) -> lenders.LenderTrends:
    feeds = open_feeds(spark, data_dir)
    tier_rows = feeds.tier_rows(*COUNT_COLUMNS, "revenue")
    period = settings.last_days(days, last_day)
    return lenders.LenderTrends(
        tier_rows, feeds.tier_lookup(), period, settings.excluded_lenders
    )


def lender_trends(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return lenders with a statistically significant drop in filter pass, acceptance or redirect rate.

    Also exports the rolling rates as `lines`.
    """
    trends = _load_lender_trends(spark, data_dir, settings, days, last_day)
    export_all(
        {"lines": trends.lines()}, out_dir or new_temp_path(spark, "lender-trends")
    )
    return trends.alerts()


def lender_trend_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return each lender's rolling seven-day filter pass, acceptance and redirect rates."""
    return _load_lender_trends(spark, data_dir, settings, days, last_day).lines()


def tier_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return each active tier's totals, with its lender and list price."""
    feeds = open_feeds(spark, data_dir)
    tier_rows = feeds.tier_rows(*COUNT_COLUMNS, *EARNINGS_COLUMNS)
    return lenders.tier_totals(
        tier_rows,
        feeds.tier_lookup(),
        settings.last_days(days, last_day),
        settings.excluded_lenders,
    )


def tier_league(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return the top 40 tiers by profit, with their conversion rates."""
    return lenders.tier_league(
        open_feeds(spark, data_dir).tier_rows("sent", "accepted", *EARNINGS_COLUMNS),
        settings.last_days(days, last_day),
    )


def tier_days(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 28,
    lender_id: int | None = None,
    tier_ids: Sequence[int] | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return a gap-filled daily series per tier showing starts and stops, optionally filtered by lender or tier."""
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    return lenders.tier_days(
        feeds.tier_rows(*BUYER_SOURCE_COLUMNS),
        feeds.tier_lookup(),
        period,
        settings.excluded_lenders,
        lender_id,
        tier_ids,
    )


def lender_weeks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate four fixed weeks per lender and compare last week's revenue to the mean of the previous three."""
    feeds = open_feeds(spark, data_dir)
    return lenders.lender_weeks(
        feeds.tier_rows(*BUYER_SOURCE_COLUMNS),
        feeds.tier_lookup(),
        settings.last_days(1, last_day).end,
        settings.excluded_lenders,
    )


def tier_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    last_day: date | None = None,
) -> DataFrame:
    """Tiers that started, went quiet or stopped buying in the last five weeks."""
    feeds = open_feeds(spark, data_dir)
    return lenders.tier_events(
        feeds.tier_rows(*BUYER_SOURCE_COLUMNS),
        feeds.tier_lookup(),
        settings.last_days(1, last_day).end,
        settings.excluded_lenders,
    )


def _build_digest_entries(
    feeds: SourceFeeds, tier_rows: DataFrame, period: DateRange, settings: Settings
) -> DataFrame:
    tiers = feeds.tier_lookup()
    excluded_lenders = settings.excluded_lenders
    mix_shifts, alerts, pair_drilldown = run_concurrently(
        feeds.spark,
        [
            lambda: feeds.buyer_mix(period, tier_rows, settings).shifts(),
            lambda: checkpointed(
                lenders.LenderTrends(
                    tier_rows, tiers, period, excluded_lenders
                ).alerts()
            ),
            lambda: PairTrends(feeds.pings_by_pair(), period, settings).drilldown(),
        ],
    )
    totals = lenders.tier_totals(tier_rows, tiers, period, excluded_lenders)
    weekly_totals = lenders.lender_weeks(tier_rows, tiers, period.end, excluded_lenders)
    return checkpointed(
        digest.buyer_digest(alerts, totals, weekly_totals, pair_drilldown, mix_shifts)
    )


def _build_briefing(
    spark: SparkSession, data_dir: str, settings: Settings, period: DateRange
) -> dict[str, DataFrame]:
    """Return the briefing sections by name, plus the tier report rows they were built from under `tier_rows`."""
    feeds = open_feeds(spark, data_dir)
    lookback_period = DateRange.ending(period.end, max(period.days, lenders.EVENT_DAYS))
    tier_rows = checkpointed(
        feeds.tier_rows(*COUNT_COLUMNS, *EARNINGS_COLUMNS).where(
            lookback_period.contains()
        )
    )
    tiers = feeds.tier_lookup()
    excluded_lenders = settings.excluded_lenders
    section_builders = {
        "entries": lambda: _build_digest_entries(feeds, tier_rows, period, settings),
        "lenders": lambda: checkpointed(lender_identity(spark, data_dir)),
        "tier_events": lambda: checkpointed(
            lenders.tier_events(tier_rows, tiers, period.end, excluded_lenders)
        ),
        "source_days": lambda: checkpointed(
            source_days(spark, data_dir, settings, period.days, period.end)
        ),
        "collection": lambda: checkpointed(
            summarize_health_by_kind(collection_health(spark, data_dir, settings))
        ),
    }
    return dict(
        zip(
            section_builders,
            run_concurrently(spark, section_builders.values()),
            strict=True,
        )
    ) | {"tier_rows": tier_rows}


def buyer_digest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 28,
    last_day: date | None = None,
) -> DataFrame:
    """Return the buyer briefing and export it as one JSON document with brands, tier events and collection status."""
    document = _build_briefing(
        spark, data_dir, settings, settings.last_days(days, last_day)
    )
    del document["tier_rows"]
    export_document(
        spark, document, f"{out_dir or new_temp_path(spark, 'briefing')}/buyer_digest"
    )
    return document["entries"]


def explain_lender_moves(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 28,
    last_day: date | None = None,
    failures_dir: str | None = None,
) -> DataFrame:
    """Enrich the briefing's flagged lenders and movers with their identity and the events at their top tiers.

    If `failures_dir` is given, its `failed_filters` table is used to identify the filters that reject applicants.
    The full briefing is exported as one JSON document, with five weeks of daily data for the affected tiers.
    """
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    document = _build_briefing(spark, data_dir, settings, period)
    tier_rows = document.pop("tier_rows")
    tiers = feeds.tier_lookup()
    excluded_lenders = settings.excluded_lenders
    if failures_dir:
        failure_log = SourceFeeds(spark, failures_dir)["failed_filters"]
    else:
        failure_log = create_local_df(spark, [], SCHEMAS["failed_filters"])

    top_tiers = checkpointed(
        digest.select_top_tiers(
            document["entries"],
            lenders.tier_totals(tier_rows, tiers, period, excluded_lenders),
        )
    )
    decoded_failures = failures.decode_failures(
        digest.filter_to_top_tiers(failure_log, top_tiers),
        feeds.tier_filters(),
        settings.zone,
    )
    weekly_failures = checkpointed(
        failures.count_weekly_failures(decoded_failures, period.end)
    )
    moves = checkpointed(
        digest.explained_moves(
            top_tiers, document["lenders"], document["tier_events"], weekly_failures
        )
    )
    affected_tiers = (
        top_tiers.where("section = 'flagged'")
        .select("tier_id")
        .union(document["tier_events"].select("tier_id"))
    )
    event_period = DateRange.ending(period.end, lenders.EVENT_DAYS)
    daily_series = lenders.tier_days(
        tier_rows.join(affected_tiers, "tier_id", "left_semi"),
        tiers,
        event_period,
        excluded_lenders,
    )
    document |= {
        "moves": moves,
        "tier_days": daily_series,
        "failed_filters": weekly_failures,
    }
    export_document(
        spark, document, f"{out_dir or new_temp_path(spark, 'briefing')}/lender_moves"
    )
    return moves


def apply_mapping_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply portal edits to a report store's tier mapping and return the audit log of changed fields."""
    feeds = open_feeds(spark, data_dir)
    stored_mapping = ReportStore(
        spark, out_dir or new_temp_path(spark, "store")
    ).mapping
    stored_mapping.apply(feeds["portal_log"], feeds.tier_lookup())
    return stored_mapping.audit.read()


def tier_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each tier's brand, company, type and notes using the manually maintained mapping."""
    feeds = open_feeds(spark, data_dir)
    return mapping.resolve_tiers(
        feeds.tier_lookup(), mapping.get_current_mapping(feeds.mapping_changes())
    )


def lender_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lender's brand, company and type from the most common values among its tiers."""
    return mapping.lender_identity(tier_identity(spark, data_dir))
