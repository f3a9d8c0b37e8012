from decimal import Decimal

import pytest

from leadlens.operators import affiliates, digest, lenders, lookups, money, pings
from tests.support import (
    EXAMPLE_SETTINGS,
    LAST_30_DAYS,
    TODAY,
    YESTERDAY,
    days_ago,
    column,
    make_df,
    only,
    rows,
    source,
)

AFFILIATE_COUNT_COLUMNS = (
    "received accepted_tc bs_extracted submitted sold decline".split()
)
AFFILIATE_MONEY_COLUMNS = "revenue commission bs_cost profit adword_spent".split()


def figures(key_schema, count_columns, amount_columns, defaults, records):
    schema = ", ".join(
        [
            key_schema,
            *(f"{name} bigint" for name in count_columns),
            *(f"{name} decimal(20,6)" for name in amount_columns),
        ]
    )
    return make_df(
        schema,
        [
            dict.fromkeys([*count_columns, *amount_columns], 0)
            | {"business_date": YESTERDAY}
            | defaults
            | row
            for row in records
        ],
    )


def affiliate_rows(*records):
    key_schema = (
        "business_date date, source string, affiliate_name string, affiliate_id bigint"
    )
    return figures(
        key_schema,
        AFFILIATE_COUNT_COLUMNS,
        AFFILIATE_MONEY_COLUMNS,
        {"source": "external"},
        records,
    )


def tier_rows(*records):
    return figures(
        "business_date date, tier_id bigint, tier_name string",
        lenders.COUNT_COLUMNS,
        lenders.EARNINGS_COLUMNS,
        {},
        records,
    )


def tiers(*lender_ids):
    return lookups.tier_lookup(
        source("lender_tiers", [{"lender_id": lender_id} for lender_id in lender_ids])
    )


def make_daily_tier_rows(tier_id, day_offsets, accepted=4):
    return [
        {
            "tier_id": tier_id,
            "business_date": days_ago(offset),
            "processed": 100,
            "sent": 20,
            "accepted": accepted,
            "revenue": 10 * accepted,
        }
        for offset in day_offsets
    ]


@pytest.fixture(scope="module")
def five_weeks():
    """Tiers that are steady, began five days ago, fell silent ten days ago, and stopped buying a week ago."""
    stopped_buying_rows = make_daily_tier_rows(4, range(8, 36)) + make_daily_tier_rows(
        4, range(1, 8), accepted=0
    )
    return tier_rows(
        *make_daily_tier_rows(1, range(1, 36)),
        *make_daily_tier_rows(2, range(1, 6)),
        *make_daily_tier_rows(3, range(11, 36)),
        *stopped_buying_rows,
    )


def test_scorecard_ranks_by_profit_per_lead_and_omits_quality_index_for_low_volume():
    report_df = affiliate_rows(
        {
            "affiliate_name": "Large(1)",
            "affiliate_id": 1,
            "received": 1000,
            "sold": 300,
            "profit": 200,
        },
        {
            "affiliate_name": "Small(2)",
            "affiliate_id": 2,
            "received": 99,
            "sold": 30,
            "profit": 495,
        },
        {
            "affiliate_name": "Test(13)",
            "affiliate_id": 13,
            "received": 1,
            "profit": 999,
        },
        {"affiliate_name": "Idle(3)", "affiliate_id": 3},
    )
    expected_rates_df = make_df(
        "source string, affiliate_id bigint, expected_rate double",
        [("external", 1, 0.25), ("external", 2, 0.25)],
    )
    lookup_df = lookups.affiliate_lookup(
        source("affiliates", [{"name": "Listed"}, {"name": ""}])
    )
    scorecard_df = affiliates.scorecard(
        report_df,
        pings.pings_by_pair(source("pings")),
        expected_rates_df,
        lookup_df,
        LAST_30_DAYS,
        EXAMPLE_SETTINGS,
    )
    assert rows(
        scorecard_df,
        "place",
        "affiliate_name",
        "profit_per_lead",
        "quality_index",
        "acceptance",
    ) == [
        (1, "Small(2)", 5.0, None, None),
        (2, "Listed", 0.2, 1.2, None),
    ]


def test_statement_rate_does_not_apply_to_affiliates_that_supply_statements():
    daily_rows = [
        {
            "affiliate_id": affiliate_id,
            "business_date": days_ago(offset),
            "received": 60,
            "bs_extracted": 12 if offset <= 7 else 24,
        }
        for affiliate_id in (1, 59)
        for offset in range(1, 29)
    ]
    trends = affiliates.AffiliateTrends(
        affiliate_rows(*daily_rows), EXAMPLE_SETTINGS.last_days(7), EXAMPLE_SETTINGS
    )
    alerts_df = trends.alerts().where("measure = 'leads_to_statement'")
    assert rows(
        alerts_df, "affiliate_id", "applies", "leads", "baseline_rate", "flag"
    ) == [(1, True, 420, 0.4, True), (59, False, 420, None, None)]
    assert (
        column(trends.lines().where("measure = 'leads_to_statement'"), "affiliate_id")
        == [1] * 28
    )


def test_growing_loss_is_negative_change_and_zero_spend_returns_empty_summary():
    daily_rows = [
        {
            "source": "internal",
            "business_date": days_ago(offset),
            "adword_spent": 100,
            "revenue": 50,
            "profit": -60 if offset <= 7 else -50,
        }
        for offset in range(1, 11)
    ]
    summary_df = affiliates.PaidAcquisition(
        affiliate_rows(*daily_rows), LAST_30_DAYS
    ).summary()
    assert rows(summary_df, "measure", "window_value", "rel_change", "flag") == [
        ("profit", -570, -0.2, True),
        ("return_on_spend", 0.5, 0, False),
        ("revenue", 500, 0, False),
        ("spend", 1000, 0, False),
    ]
    assert (
        affiliates.PaidAcquisition(
            affiliate_rows({"source": "internal", "revenue": 5}), LAST_30_DAYS
        )
        .summary()
        .isEmpty()
    )


def test_live_reading_is_used_only_until_day_has_final_non_test_rows():
    final_df = affiliate_rows(
        {"affiliate_id": 1, "revenue": 10},
        {"affiliate_id": 13, "revenue": 99, "business_date": days_ago(2)},
    )
    live_df = affiliate_rows(
        *[{"business_date": days_ago(offset), "revenue": 3} for offset in (0, 1, 2)]
    )
    daily_df = money.compute_daily_financials(final_df, live_df, [13])
    assert rows(daily_df, "business_date", "is_live", "revenue") == [
        (days_ago(2), True, 3),
        (YESTERDAY, False, 10),
        (TODAY, True, 3),
    ]

    baseline_days_df = make_df(
        "target_date date, norm_date date",
        [(days_ago(9), days_ago(offset)) for offset in (1, 2, 3)],
    )
    comparison = only(
        money.compare_financials_to_baseline(
            daily_df, baseline_days_df, LAST_30_DAYS
        ).where("days_in_norm > 0")
    )
    assert (comparison.revenue, comparison.days_in_norm, comparison.norm_revenue) == (
        None,
        1,
        10,
    )


def test_detects_tiers_that_started_became_inactive_or_stopped_buying(five_weeks):
    events_df = lenders.tier_events(five_weeks, tiers(1, 2, 3), YESTERDAY)
    assert rows(events_df) == [
        (2, 2, "new tier", days_ago(5), 100, 4, 40),
        (3, 3, "offered nothing", days_ago(10), 100, 4, 40),
        (4, None, "stopped buying", days_ago(7), 100, 4, 40),
    ]


def test_tier_events_trigger_exactly_at_thresholds():
    boundary_df = tier_rows(
        *make_daily_tier_rows(1, range(1, 15)),
        *make_daily_tier_rows(2, range(1, 16)),
        *make_daily_tier_rows(3, range(6, 36)),
        *make_daily_tier_rows(4, range(5, 36)),
        *make_daily_tier_rows(5, [33]),
    )
    events_df = lenders.tier_events(boundary_df, tiers(), YESTERDAY)
    assert rows(events_df, "tier_id", "event", "offered_per_day") == [
        (1, "new tier", 100),
        (3, "offered nothing", 100),
        (5, "offered nothing", 100 / 3),
    ]


def test_lender_weeks_retains_lender_whose_revenue_dropped_to_zero(five_weeks):
    weekly_df = lenders.lender_weeks(five_weeks, tiers(1, 2, 3, 22), YESTERDAY, [22])
    assert weekly_df.count() == 12
    assert set(rows(weekly_df, "lender_id", "revenue_change")) == {
        (1, 0),
        (2, None),
        (3, -1),
    }


def test_tier_days_filters_by_lender_or_tier_ids(five_weeks):
    lookup_df = tiers(1, 1, 3)
    last_week = EXAMPLE_SETTINGS.last_days(7)
    assert (
        column(
            lenders.tier_days(five_weeks, lookup_df, last_week, lender_id=1), "tier_id"
        )
        == [1] * 7 + [2] * 7
    )
    assert (
        column(
            lenders.tier_days(five_weeks, lookup_df, last_week, tier_ids=[2, 3]),
            "offered",
        )
        == [0, 0] + [100] * 5
    )


def test_lender_revenue_uses_requested_range_while_trend_uses_longer_lookback(
    five_weeks,
):
    alerts_df = (
        lenders.LenderTrends(five_weeks, tiers(1, 2, 3), EXAMPLE_SETTINGS.last_days(7))
        .alerts()
        .where("measure = 'acceptance'")
    )
    assert rows(alerts_df, "lender_id", "baseline_rate", "flag", "revenue") == [
        (-4, 0.2, True, 0),
        (1, 0.2, False, Decimal(280)),
        (2, None, False, Decimal(200)),
    ]


def test_digest_keeps_top_entries_per_section():
    digest_df = digest.buyer_digest(
        alerts=make_df(
            "lender_id bigint, measure string, flag boolean, rel_change double, revenue bigint",
            [
                (1, "filter_pass", True, -0.5, 10),
                (1, "acceptance", False, 9.0, 10),
                (2, "acceptance", False, -0.5, 40),
                (3, "acceptance", False, None, 99),
            ],
        ),
        tier_totals=make_df(
            "lender_id bigint, tier_id bigint, revenue bigint",
            [(1, 10, 5), (1, 9, 5), (2, 8, 40)],
        ),
        weeks=make_df(
            "lender_id bigint, revenue_gap double",
            [(None, -7.0), (2, -7.0), (2, -7.0), (3, 0.0), (4, 2.0)],
        ),
        pairs=make_df(
            "lender_id bigint, affiliate_id bigint, flag boolean, enough boolean, rel_change double, sold_value bigint",
            [
                (1, 5, False, True, 0.25, 3),
                (1, 6, False, False, -0.9, 50),
                (1, 7, False, True, 0.2, 50),
            ],
        ),
        shifts=make_df(
            "scope string, buyer_id bigint, metric string, band string, shift int, rel_change double",
            [
                ("lender", 2, "Age", "65+", 1, 0.5),
                ("tier", 1, "Age", "65+", 1, 0.5),
                ("lender", 1, "Age", "65+", 0, 0.5),
            ],
        ),
        sizes=digest.DigestLimits(1, 1, 1, 1, 1, 1),
    )
    assert rows(digest_df) == [
        ("fall", 2, None, -7),
        ("flagged", 1, None, 10),
        ("flagged_tier", 1, "9", 5),
        ("mover", 2, None, 20),
        ("pair", 1, "5", 3),
        ("rise", 4, None, 2),
        ("shift", 2, "Age:65+", 0.5),
    ]
