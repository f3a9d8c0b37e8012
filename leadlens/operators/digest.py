"""The buyer digest: the key findings from each lender report, selected for human review."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import coalesce_zero
from leadlens.operators.failures import WEEK_OFFSETS
from leadlens.operators.frames import (
    asc_nulls_last_columns,
    top_k_per_group,
    union_by_name,
)
from leadlens.operators.lenders import ACCEPTANCE


@dataclass(frozen=True)
class DigestLimits:
    """Maximum entries per section, and the minimum relative change for including an unflagged pair."""

    tiers_per_flagged: int = 4
    tiers_with_filters: int = 2
    movers: int = 8
    falls: int = 10
    rises: int = 5
    pairs: int = 20
    shifts: int = 60
    min_pair_change: float = 0.25


def _build_section(
    name: str, df: DataFrame, amount_col: str, subject: Column | None = None
) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        "lender_id",
        F.lit(subject).cast("string").alias("subject"),
        F.col(amount_col).cast("double").alias("amount"),
    )


def buyer_digest(
    alerts: DataFrame,
    tier_totals: DataFrame,
    weeks: DataFrame,
    pairs: DataFrame,
    shifts: DataFrame,
    sizes: DigestLimits = DigestLimits(),
) -> DataFrame:
    """List flagged lenders and their top tiers, other movers, weekly falls and rises, changed pairs and mix shifts."""
    revenue_impact = F.when(
        F.col("measure") == ACCEPTANCE.name,
        F.abs(F.col("rel_change") * F.col("revenue").cast("double")),
    )
    lenders = alerts.groupBy("lender_id", "revenue").agg(
        F.bool_or("flag").alias("flag"),
        coalesce_zero(F.max(revenue_impact)).alias("stake"),
    )
    flagged_lenders = lenders.where("flag")
    flagged_lender_tiers = tier_totals.join(flagged_lenders, "lender_id", "left_semi")
    top_tiers = top_k_per_group(
        flagged_lender_tiers,
        ["lender_id"],
        [F.desc("revenue"), "tier_id"],
        sizes.tiers_per_flagged,
    )
    movers = lenders.where(~F.col("flag")).orderBy(F.desc("stake"), "lender_id")

    revenue_gaps = weeks.select("lender_id", "revenue_gap").distinct()
    gap = F.col("revenue_gap")
    falls = revenue_gaps.where(gap < 0).orderBy(
        gap.asc(), *asc_nulls_last_columns("lender_id")
    )
    rises = revenue_gaps.where(gap > 0).orderBy(
        gap.desc(), *asc_nulls_last_columns("lender_id")
    )

    is_changed_pair = F.col("flag") | (
        F.col("enough") & (F.abs("rel_change") >= sizes.min_pair_change)
    )
    changed_pairs = pairs.where(is_changed_pair).orderBy(
        F.desc("sold_value"), "lender_id", "affiliate_id"
    )
    lender_shifts = (
        shifts.where((F.col("scope") == "lender") & (F.col("shift") != 0))
        .withColumnRenamed("buyer_id", "lender_id")
        .orderBy("lender_id", "metric", "band")
    )
    return union_by_name(
        [
            _build_section("flagged", flagged_lenders, "revenue"),
            _build_section("flagged_tier", top_tiers, "revenue", F.col("tier_id")),
            _build_section("mover", movers.limit(sizes.movers), "stake"),
            _build_section("fall", falls.limit(sizes.falls), "revenue_gap"),
            _build_section("rise", rises.limit(sizes.rises), "revenue_gap"),
            _build_section(
                "pair",
                changed_pairs.limit(sizes.pairs),
                "sold_value",
                F.col("affiliate_id"),
            ),
            _build_section(
                "shift",
                lender_shifts.limit(sizes.shifts),
                "rel_change",
                F.concat_ws(":", "metric", "band"),
            ),
        ]
    )


def select_top_tiers(
    entries: DataFrame, tier_totals: DataFrame, sizes: DigestLimits = DigestLimits()
) -> DataFrame:
    """Return the top tiers by revenue, ranked in `place`, for each lender the digest flags or lists as a mover."""
    listed_lenders = entries.where(F.col("section").isin("flagged", "mover")).select(
        "section", "lender_id"
    )
    lender_tiers = listed_lenders.join(
        tier_totals.select("lender_id", "tier_id", "revenue"), "lender_id"
    )
    return top_k_per_group(
        lender_tiers,
        ["lender_id"],
        [F.desc("revenue"), "tier_id"],
        sizes.tiers_per_flagged,
    )


def filter_to_top_tiers(
    df: DataFrame, top_tiers: DataFrame, sizes: DigestLimits = DigestLimits()
) -> DataFrame:
    """Keep rows for each flagged lender's first `sizes.tiers_with_filters` tiers from `select_top_tiers`."""
    selected_tiers = top_tiers.where(
        (F.col("section") == "flagged") & (F.col("place") <= sizes.tiers_with_filters)
    )
    return df.join(selected_tiers, "tier_id", "left_semi")


def explained_moves(
    top_tiers: DataFrame,
    identities: DataFrame,
    events: DataFrame,
    weekly_failures: DataFrame,
) -> DataFrame:
    """Enrich the output of `select_top_tiers` with lender identity, tier event and top weekly filter failure."""
    identity_cols = ["brand", "company", "lender_type"]
    failure_cols = ["filter_name", *WEEK_OFFSETS]
    return (
        top_tiers.join(
            identities.select("lender_id", *identity_cols), "lender_id", "left"
        )
        .join(events.select("tier_id", "event", "since_date"), "tier_id", "left")
        .join(
            weekly_failures.where(F.col("place") == 1).select("tier_id", *failure_cols),
            "tier_id",
            "left",
        )
        .select(
            "section",
            "lender_id",
            *identity_cols,
            "place",
            "tier_id",
            "revenue",
            "event",
            "since_date",
            *failure_cols,
        )
    )
