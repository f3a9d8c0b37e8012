"""Marketplace reference data: ping statuses, journey stages and journey types."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName
from leadlens.functions.text import placeholder_name

# Status codes a tier can return for a ping. Only SOLD, DECLINED and ERROR mean the ping reached the lender.
FILTER_FAILED, SOLD, DECLINED, ERROR, IGNORED = range(5)
STATUS_LABELS = {
    FILTER_FAILED: "FilterFailed",
    SOLD: "Sold",
    DECLINED: "Decline",
    ERROR: "Error",
    IGNORED: "Ignored",
}
REACHED_LENDER_STATUSES = (SOLD, DECLINED, ERROR)


class Stage(NamedTuple):
    code: int
    label: str
    funnel_order: int | None
    in_funnel: bool


# Journey stages. Alternative stages share a funnel order; an offer (code 10) is not a sale.
STAGES = (
    Stage(1, "received", 10, True),
    Stage(2, "landed", 20, True),
    Stage(3, "terms_accepted", 30, True),
    Stage(4, "statement_required", 40, True),
    Stage(5, "provider_a", 50, True),
    Stage(6, "provider_b", 50, True),
    Stage(7, "statement_extracted", 60, True),
    Stage(8, "sell_begun", 70, True),
    Stage(9, "sell_completed", 80, True),
    Stage(10, "offer", 90, True),
    Stage(11, "offer_accepted", 100, False),
    Stage(12, "interstitial", 85, True),
    Stage(13, "decline", 90, True),
    Stage(14, "duplicate_statement", None, False),
    Stage(15, "statement_refresh", None, False),
    Stage(16, "statement_retry", None, False),
    Stage(17, "no_primary_income", None, False),
)
STAGE_CODES = {stage.label: stage.code for stage in STAGES}
FUNNEL_CODES = tuple(stage.code for stage in STAGES if stage.in_funnel)

# Traffic sources: affiliates (external) or the marketplace's own advertising (internal).
EXTERNAL, INTERNAL = SOURCES = ("external", "internal")

# Journey types describe how an affiliate's applicants reach the bank statement step.
SUPPLIES_STATEMENTS = "supplies_statements"
JOURNEY_TYPES = (
    SUPPLIES_STATEMENTS,
    "needs_statements",
    "offline_referral",
    INTERNAL,
    "unknown",
)


def lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up `key` in a small literal mapping, returning null if it is absent."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair]), key
    )


def is_sold() -> Column:
    return F.col("status_code") == SOLD


def is_reached() -> Column:
    return F.col("status_code").isin(*REACHED_LENDER_STATUSES)


def status_label() -> Column:
    return F.coalesce(
        lookup(STATUS_LABELS, "status_code"), placeholder_name("status", "status_code")
    )


def is_stage(label: str) -> Column:
    return F.col("stage_code") == STAGE_CODES[label]


def stage_attribute(field_name: str) -> Column:
    """Return the given `Stage` field for the row's `stage_code`, or null for an unknown code."""
    return lookup(
        {stage.code: getattr(stage, field_name) for stage in STAGES}, "stage_code"
    )


def journey_type(affiliate_journeys: Mapping[int, str]) -> Column:
    """Derive the journey type from the row's `source` and `affiliate_id`."""
    if unknown_types := set(affiliate_journeys.values()) - set(JOURNEY_TYPES):
        raise ValueError(
            f"unknown journey types {sorted(unknown_types)}; expected {JOURNEY_TYPES}"
        )
    return F.coalesce(
        F.when(F.col("source") == INTERNAL, INTERNAL),
        lookup(affiliate_journeys, "affiliate_id"),
        F.lit("unknown"),
    )
