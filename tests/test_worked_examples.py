"""Test plans against hand-computed results on small tables that cover nulls, ties and boundary values.

Sydney is UTC+11 for the last ten days of the test data, so 13:00 UTC is local midnight.
"""

from datetime import date

import pytest

from leadlens.plans import get_all_plans
from tests.support import (
    TODAY,
    YESTERDAY,
    days_ago,
    assert_same_rows,
    at,
    make_fetch,
    make_ping,
    write_sources,
)

PLANS = get_all_plans()
LAST_SECOND = at("2026-10-13 12:59:59")
MIDNIGHT = at("2026-10-13 13:00")


def table(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_tiers_fetch(day, *items, **totals):
    columns = (
        "LenderTierId LenderTierName TotalSent TotalAccepted TotalRevenue TotalProfit"
    )
    return make_fetch("tiers", day, {"Items": table(columns, *items), **totals})


def make_affiliates_fetch(day, *items, **totals):
    columns = "AffiliateName TotalReceived TotalSold TotalProfit"
    return make_fetch("affiliates", day, {"Items": table(columns, *items), **totals})


def offer(day, application, tier, status, cost, time="10:00:00", lender=7):
    columns = {
        "application_id": application,
        "tier_id": tier,
        "status_code": status,
        "cost": cost,
        "lender_id": lender,
    }
    return make_ping(day, time, **columns)


TABLES = {
    "affiliates": table("name display_name", ("One", "")),
    "lender_tiers": table(
        "lender_id name lender_name price filters",
        (7, "Gold", "Lender", 10, [{"filter_code": 5, "message": "Too young"}]),
        (22, "Offline", "Excluded", 1, None),
    ),
    "leads": [{"lead_id": "p"}],
    "applications": table(
        "application_id lead_id affiliate_id loan_amount monthly_income created_utc",
        ("a", "p", 1, 100, 30, LAST_SECOND),
        ("b", "p", 1, None, None, LAST_SECOND),
        ("c", "q", 1, 400, 50, MIDNIGHT),
        ("d", None, 9, None, None, at("2026-10-12 14:00")),
        ("e", None, None, 7, None, None),
    ),
    "accepts": table(
        "application_id affiliate_id tier_id created_utc",
        ("a", 1, 1, LAST_SECOND),
        ("a", 1, 1, LAST_SECOND),
        (None, 1, 1, MIDNIGHT),
        ("x", None, None, at("2026-10-05 14:00")),
        ("e", 1, 1, at("2026-07-16 03:59:59")),
    ),
    "stage_events": table(
        "event_id application_id affiliate_id stage_code created_utc loaded_utc",
        (1, "a", 1, 1, LAST_SECOND, LAST_SECOND),
        (1, "a", 1, 13, LAST_SECOND, MIDNIGHT),
        (2, "b", 1, 1, LAST_SECOND, MIDNIGHT),
        (3, "a", 1, 10, MIDNIGHT, MIDNIGHT),
        (4, "a", 1, 10, MIDNIGHT, MIDNIGHT),
        (5, None, None, None, at("2026-09-14 04:00"), MIDNIGHT),
        (6, "a", 1, 99, at("2026-09-14 03:59:59"), MIDNIGHT),
    ),
    "pings": [
        offer(YESTERDAY, "a", 1, 1, 12),
        offer(YESTERDAY, "b", 1, None, 10),
        offer(YESTERDAY, "b", 1, 0, 10, time="", lender=8),
        offer(days_ago(30), "c", 3, 2, 4),
        offer(days_ago(30), "c", 2, 1, 1, lender=22),
        offer(days_ago(31), None, 1, 7, 10),
    ],
    "custom_values": table(
        "application_id affiliate_id field_name field_value created_utc",
        ("a", 1, "UtmSource", "old", at("2026-10-01")),
        ("a", 1, "utmsource ", " Search ", MIDNIGHT),
        ("b", None, "UTMSOURCE", "search", None),
        ("c", 2, None, "x", MIDNIGHT),
    ),
    "failed_filters": table(
        "tier_id filter_code message created_utc",
        (1, 5, None, LAST_SECOND),
        (1, 5, None, MIDNIGHT),
        (1, 6, None, at("2026-10-06 13:00")),
        (1, 5, None, at("2026-10-06 12:59:59")),
        (1, None, " Too young ", at("2026-09-10")),
    ),
    "report_fetches": [
        make_tiers_fetch(
            YESTERDAY,
            (1, "Gold", 4, 1, 10, 5),
            (2, "Offline", 0, 0, 1, 9),
            TotalSent=5,
            TotalAccepted=1,
        ),
        make_tiers_fetch(days_ago(30), (3, "Unlisted", 2, 2, 6, 5)),
        make_tiers_fetch(days_ago(31), (1, "Gold", 9, 9, 9, 9)),
        make_affiliates_fetch(
            YESTERDAY,
            ("B(1)", 4, 0, 2),
            ("A", 3, 1, 2),
            ("Test(13)", 1, 1, 9),
            ("Idle(2)", 0, 1, 9),
            TotalSold=2,
        ),
    ],
}

# Maps each plan name to the columns to compare ("*" for all) and the expected rows.
EXPECTED = {
    "daily_stage_counts": (
        "*",
        [
            (YESTERDAY, 1, 1, 2, 2),
            (TODAY, 1, 10, 1, 2),
            (days_ago(30), None, None, 0, 1),
        ],
    ),
    "daily_applications": (
        "*",
        [(YESTERDAY, 1, 2, 100), (TODAY, 1, 1, 400), (YESTERDAY, 9, 1, None)],
    ),
    "daily_accepts": (
        "*",
        [(YESTERDAY, 1, 1, 2), (TODAY, 1, 0, 1), (days_ago(8), None, 1, 1)],
    ),
    "daily_volume": (
        "*",
        [(YESTERDAY, 3, 1, 100 / 3), (TODAY, 1, 0, 0), (days_ago(8), 0, 1, None)],
    ),
    "funnel_totals": (
        "scope stage_code applications pct_of_received",
        [
            ("affiliate", 1, 2, 100),
            ("affiliate", 10, 1, 50),
            ("all", 1, 2, None),
            ("all", 10, 1, None),
        ],
    ),
    "affiliate_summary": (
        "*",
        [(1, "One", 3, 1, 1, 0, 100 / 3, 200), (9, "Affiliate 9", 1, 0, 0, 0, 0, None)],
    ),
    "compare_sale_definitions": (
        "*",
        [
            *[("offer_stage", boundary, 0, 0) for boundary in ("utc", "utc_plus_10")],
            *[("accepts", "utc", 0, 0), ("accepts", "utc_plus_10", 1, 1)],
            *[("applications", "utc", 1, 1), ("applications", "utc_plus_10", 0, 0)],
        ],
    ),
    "orphan_keys": (
        "*",
        [
            *[
                ("application_affiliate", "9", 1),
                ("application_lead", "q", 1),
                ("application_date", None, 1),
            ],
            *[
                ("accept_application", None, 1),
                ("accept_application", "x", 1),
                ("stage_application", None, 1),
            ],
            *[("unknown_stage", None, 1), ("unknown_stage", "99", 1)],
        ],
    ),
    "custom_field_profile": (
        "*",
        [
            ("utmsource", 3, 1, date(2026, 10, 1), YESTERDAY, 75),
            (None, 1, 1, YESTERDAY, YESTERDAY, 25),
        ],
    ),
    "stage_profile": (
        "stage_code events applications recent_affiliates placed_events avg_position",
        [
            (1, 2, 2, 1, 2, 1),
            (10, 2, 1, 1, 2, 2.5),
            (None, 1, 0, 0, 0, None),
            (99, 1, 1, 0, 0, None),
        ],
    ),
    "tier_league": (
        "place tier_id conversion_pct profit",
        [(1, 1, 25, 5), (2, 3, 100, 5)],
    ),
    "affiliate_league": (
        "place affiliate_name received",
        [(1, "A", 3), (2, "B(1)", 4)],
    ),
    "ping_league": (
        "place tier_name lender_name pings reached sold_value acceptance",
        [(1, "Gold", "Lender", 2, 1, 12, 1), (2, "tier 3", "lender 7", 1, 1, 0, 0)],
    ),
    "ping_status_mix": (
        "status_label pings lenders cost share",
        [
            ("FilterFailed", 2, 2, 20, 0.5),
            ("Sold", 1, 1, 12, 0.25),
            ("Decline", 1, 1, 4, 0.25),
        ],
    ),
    "hourly_filtered": ("*", [(YESTERDAY, 10, 0, 7, 1)]),
    "affiliate_funnel": ("leads pct_of_received", [(2, None), *[(0, None)] * 8]),
    "report_funnel_steps": ("*", [("external", YESTERDAY, 1, 1, 4, "One")]),
    "latest_daily_totals": (
        "business_date place sent conversion_pct",
        [(YESTERDAY, 1, 5, 20), (days_ago(30), 2, 0, None), (days_ago(31), 3, 0, None)],
    ),
    "lender_daily": (
        "business_date lender_id lender_name revenue",
        [
            *[(YESTERDAY, 7, "Lender", 10), (YESTERDAY, None, None, 10)],
            *[(days_ago(30), -3, "Unlisted", 6), (days_ago(30), None, None, 6)],
        ],
    ),
    "day_figures": (
        "business_date feed total_volume detail_volume detail_money",
        [
            *[
                (YESTERDAY, "tiers", 5, 4, 11),
                (days_ago(30), "tiers", 0, 2, 6),
                (days_ago(31), "tiers", 0, 9, 9),
            ],
            *[
                (YESTERDAY, "pings", 1, 1, 12),
                (days_ago(30), "pings", 2, 2, 1),
                (days_ago(31), "pings", 0, 0, 0),
            ],
            (YESTERDAY, "external", 0, 8, 0),
        ],
    ),
    "campaign_outcomes": (
        "*",
        [
            ("search", "(none)", 2, 2, 1, 1, 12, 6, 30),
            ("(none)", "(none)", 3, 1, 1, 1, 1, 1, 50),
        ],
    ),
    "repeat_frequency": (
        "band_order leads leads_sold applications sold_rate",
        [(0, 1, 0, 1, 0), (1, 1, 1, 2, 0.5)],
    ),
    "failed_filter_weeks": (
        "*",
        [(1, "Too young", 1, 1, 1, 1), (1, "unknown", 1, 0, 0, 2)],
    ),
    "ping_lookup_check": (
        "*",
        [
            (YESTERDAY, 3, 0, 1, 1, 2),
            (days_ago(30), 2, 1, 0, 0, 0),
            (days_ago(31), 1, 0, 0, 0, 0),
        ],
    ),
    "match_sales_to_accepts": (
        "*",
        [(1, 1, 0, 0, 1, 1), (2, 0, 1, 0, 0, 0), (0, 0, 0, 1, 0, 0)],
    ),
    "build_outcome_facts": (
        "application_id date_key utm_source pings lenders_reached sold_value best_tier_id accepts",
        [
            ("a", 20261013, " Search ", 1, 1, 12, 1, 2),
            ("b", 20261013, "search", 2, 0, 0, None, 0),
            ("c", 20261014, None, 2, 2, 1, 2, 0),
            ("d", 20261013, None, 0, 0, 0, None, 0),
            ("e", None, None, 0, 0, 0, None, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_returns_expected_rows(spark, folder, name):
    columns, expected = EXPECTED[name]
    assert_same_rows(
        PLANS[name](spark, folder).select(columns.split()).toArrow(), expected
    )


def test_key_candidates_reports_uniqueness_and_foreign_key_coverage(spark, folder):
    assert_same_rows(
        PLANS["key_candidates"](
            spark, folder, tables=["leads", "applications"]
        ).toArrow(),
        [
            ("leads", "lead_id", 1, 1, 1, True, None, None, None),
            ("applications", "application_id", 5, 5, 5, True, None, None, None),
            ("applications", "lead_id", 5, 3, 2, False, "leads", 1, 2),
            ("applications", "affiliate_id", 5, 4, 2, False, None, None, None),
            ("applications", "reference_id", 5, 0, 0, False, None, None, None),
        ],
    )
