import pytest
from pyspark.sql import functions as F

from leadlens.operators import comparisons, norms, pings
from tests.support import (
    EXAMPLE_SETTINGS,
    TODAY,
    days_ago,
    make_df,
    only,
    make_ping,
    rows,
    source,
)


def hours(*day_specs):
    """Build hourly ping data from (days ago, lead count, [(lender ID, sale count, price)]). All leads arrive at 10:00."""
    records = []
    for days_back, lead_count, sales in day_specs:
        records += [
            make_ping(
                days_ago(days_back), lead_id=str(i), affiliate_id=1, status_code=4
            )
            for i in range(lead_count)
        ]
        for lender_id, sale_count, price in sales:
            records += [
                make_ping(
                    days_ago(days_back),
                    affiliate_id=1,
                    lender_id=lender_id,
                    tier_id=lender_id,
                    status_code=1,
                    cost=price,
                )
            ] * sale_count
    pings_df = source("pings", records)
    return comparisons.HourlyPingData(
        pings.hourly_leads(pings_df),
        pings.hourly_sales(pings_df),
        pings.day_marks(pings_df),
    )


@pytest.mark.parametrize(
    ("ladder", "offsets", "rung", "chosen"),
    [
        ("hourly", [-1, -7, -14, -28, -35, -42, -63], 1, [-35, -28, -14, -7]),
        ("hourly", [-1, -7, -14, -56], 1, [-56, -14, -7]),
        ("hourly", [-1, -7, -28, -29, -63, 7], 2, [-28, -7, -1]),
        ("hourly", [-1, 7], 2, [-1]),
        ("hourly", [7, 14], None, []),
        ("period", [-1, -2, -3, 7], 2, [-3, -2, -1]),
        ("period", [-1, -35, 7, 14, 21, 35], 3, [7, 14, 21, 35]),
        ("period", [-1, 1, 2], 2, [-1]),
        ("period", [-29, 1, 2, 3, 4, 5], 4, [1, 2, 3, 4]),
        ("period", [-29, 29], None, []),
    ],
)
def test_baseline_days_come_from_first_satisfied_fallback_rule(
    ladder, offsets, rung, chosen
):
    dates_df = make_df(
        "business_date date", [(days_ago(100 - offset),) for offset in [0, 0, *offsets]]
    )
    baseline_days_df = norms.norm_days(dates_df, TODAY, ladder).where(
        F.col("target_date") == days_ago(100)
    )
    assert rows(baseline_days_df, "norm_date", "rung", "weight") == [
        (days_ago(100 - offset), rung, 1 / len(chosen)) for offset in chosen
    ]


def test_today_is_excluded_from_baseline_days():
    dates_df = make_df("business_date date", [(TODAY,), (days_ago(7),)])
    assert norms.norm_days(dates_df, TODAY, "period").isEmpty()
    assert rows(
        norms.norm_days(dates_df, TODAY, "hourly"), "target_date", "norm_date"
    ) == [(TODAY, days_ago(7))]


def test_by_hour_zero_fills_lenders_missing_from_baseline_days_and_keeps_only_top_tiers():
    hourly_data = hours(
        (0, 5, [(2, 1, 10), (24, 9, 10)]),
        (7, 6, [(1, 6, 10)]),
        (14, 3, []),
        (21, 3, []),
    )
    hourly_rows = (
        comparisons.DayComparison(hourly_data, TODAY, EXAMPLE_SETTINGS)
        .by_hour(top_tiers=1)
        .collect()
    )
    baseline = {
        (row.scope, row.entity_id): (row.leads, row.sold)
        for row in hourly_rows
        if row.side == "norm" and row.local_hour == 10
    }
    assert baseline == {
        ("total", None): (4, 2),
        ("affiliate", 1): (4, 2),
        ("lender", 1): (0, 2),
        ("lender", 2): (0, 0),
        ("tier", 2): (0, 0),
    }
    assert len(hourly_rows) == len(baseline) * 48


def test_lender_movers_deviate_significantly_from_baseline_rate():
    baseline_days = [
        (days_back, 10, [(1, 4, 1), (2, 4, 1), (3, 4, 1)]) for days_back in (7, 14, 21)
    ]
    movers_df = comparisons.DayComparison(
        hours((0, 20, [(1, 14, 1), (2, 10, 1)]), *baseline_days),
        TODAY,
        EXAMPLE_SETTINGS,
    ).lender_movers()
    assert rows(movers_df, "lender_id", "sold", "expected", "gap") == [
        (1, 14, 8, 6),
        (3, 0, 8, -8),
    ]


def test_price_only_change_has_no_mix_effect():
    hourly_data = hours(
        (0, 0, [(1, 50, 40), (2, 50, 10)]), (1, 0, [(1, 50, 30), (2, 50, 10)])
    )
    effects_df = comparisons.DayComparison(
        hourly_data, TODAY, EXAMPLE_SETTINGS
    ).mix_and_price()
    assert rows(effects_df, "lender_id", "mix_effect", "price_effect") == [
        (1, 0, 5),
        (2, 0, 0),
    ]


def test_mix_and_price_effects_sum_to_total_change_with_new_churned_and_other_lenders():
    hourly_data = hours(
        (0, 0, [(1, 3, 40), (2, 5, 12), (3, 2, 90)]),
        (1, 0, [(1, 6, 30), (2, 1, 10), (4, 3, 5)]),
    )
    effects = (
        comparisons.DayComparison(hourly_data, TODAY, EXAMPLE_SETTINGS)
        .mix_and_price(k=2)
        .collect()
    )
    assert sorted((row.place, row.lenders) for row in effects) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert sum(row.impact for row in effects) == pytest.approx(36 - 20.5)


def test_projection_equals_baseline_when_on_pace_and_gives_faster_pace_half_weight_at_forty_leads():
    hours_by_day = {
        TODAY: ["01", "02", "02", "02"] * 20,
        days_ago(1): ["01", "02", "20", "21"] * 20,
    }
    pings_df = source(
        "pings",
        [
            make_ping(day, hour, lead_id=str(i))
            for day, arrival_hours in hours_by_day.items()
            for i, hour in enumerate(arrival_hours)
        ],
    )
    hourly_data = comparisons.HourlyPingData(
        pings.hourly_leads(pings_df),
        pings.hourly_sales(pings_df),
        pings.day_marks(pings_df),
    )
    pace_df = (
        comparisons.DayComparison(hourly_data, TODAY, EXAMPLE_SETTINGS)
        .pace()
        .where("measure = 'leads'")
    )
    assert rows(pace_df, "local_hour", "so_far", "pace", "projected") == [
        (0, 0, None, None),
        (1, 20, 1, 80),
        (2, 80, 2, 140),
    ]


def test_pace_extends_to_last_hour_even_if_its_ping_was_created_on_previous_day():
    pings_df = source(
        "pings",
        [
            make_ping(TODAY, "02:00"),
            make_ping(TODAY, created_local=f"{days_ago(1)}T05:00"),
        ],
    )
    hourly_data = comparisons.HourlyPingData(
        pings.hourly_leads(pings_df),
        pings.hourly_sales(pings_df),
        pings.day_marks(pings_df),
    )
    assert (
        comparisons.DayComparison(hourly_data, TODAY, EXAMPLE_SETTINGS).pace().count()
        == 3 * 6
    )


def test_day_without_data_is_excluded_from_actuals_and_baseline():
    hourly_data = hours(
        (1, 5, []), (8, 40, []), (15, 10, []), (22, 10, []), (9, 99, [])
    )
    daily_df = (
        comparisons.PeriodComparison(
            hourly_data, EXAMPLE_SETTINGS.last_days(2), EXAMPLE_SETTINGS
        )
        .by_day()
        .where("scope = 'total'")
    )
    assert rows(daily_df, "business_date", "side", "leads") == [
        (days_ago(2), "day", 0),
        (days_ago(2), "norm", 0),
        (days_ago(1), "day", 5),
        (days_ago(1), "norm", 20),
    ]


def test_period_comparison_detects_lender_movers():
    hourly_data = hours(
        (1, 10, [(1, 9, 1)]),
        *[(days_back, 10, [(1, 2, 1)]) for days_back in (8, 15, 22)],
    )
    assert (
        only(
            comparisons.PeriodComparison(
                hourly_data, EXAMPLE_SETTINGS.last_days(3), EXAMPLE_SETTINGS
            ).lender_movers()
        ).gap
        == 7
    )


def test_period_comparison_rejects_more_than_ninety_days():
    with pytest.raises(ValueError):
        comparisons.PeriodComparison(
            hours(), EXAMPLE_SETTINGS.last_days(91), EXAMPLE_SETTINGS
        )
