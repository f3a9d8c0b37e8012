import pytest

from leadlens import DateRange
from leadlens.operators import series
from tests.support import days_ago, make_df, only, rows

SCHEMA = "entity int, business_date date, numerator bigint, denominator bigint"


def assess_series(baseline, recent, is_amount=False):
    """Return change stats and the drop flag for 21 baseline days followed by 7 recent days.

    `baseline` and `recent` are the daily (numerator, denominator) values for each period.
    """
    daily_df = make_df(
        SCHEMA,
        [
            (1, days_ago(offset), *(recent if offset <= 7 else baseline))
            for offset in range(1, 29)
        ],
    )
    sums_df = series.with_recent_flag(daily_df, series.observed_dates(daily_df)).agg(
        *series.recent_and_earlier_sums("numerator", "denominator")
    )
    return only(
        series.with_change_stats(sums_df).withColumn(
            "flag", series.is_significant_drop(is_amount)
        )
    )


def test_large_drop_with_sufficient_volume_is_flagged():
    result = assess_series((24, 60), (12, 60))
    assert (result.flag, result.shift, result.rel_change) == (
        True,
        -1,
        pytest.approx(-0.5),
    )
    assert result.z_score == pytest.approx(
        -0.2 / (0.35 * 0.65 * (1 / 420 + 1 / 1260)) ** 0.5
    )


def test_large_drop_with_low_volume_is_not_flagged():
    result = assess_series((2, 4), (0, 4))
    assert (result.enough, result.z_score, result.flag, result.shift) == (
        False,
        None,
        False,
        0,
    )


def test_statistically_significant_but_small_drop_is_not_flagged():
    result = assess_series((800, 2000), (770, 2000))
    assert result.z_score < -2 and not result.flag


def test_increase_is_positive_shift_and_not_flagged():
    result = assess_series((12, 60), (24, 60))
    assert (result.shift, result.flag) == (1, False)


def test_amount_drop_uses_larger_threshold_and_skips_significance_test():
    assert assess_series((1200, 60), (900, 60), is_amount=True).flag
    assert not assess_series((1200, 60), (1050, 60), is_amount=True).flag


def test_zero_baseline_is_not_flagged():
    result = assess_series((0, 60), (0, 60))
    assert (result.rel_change, result.z_score, result.flag) == (None, None, False)


def test_rolling_rate_is_ratio_of_sums_over_full_windows():
    daily_df = make_df(
        SCHEMA,
        [(1, days_ago(offset), 150, 300) for offset in range(2, 8)]
        + [(1, days_ago(1), 0, 3)],
    )
    rates_df = daily_df.select(
        "business_date", series.rolling_rate("numerator", "denominator", ["entity"])
    )
    assert [rate for _, rate in rows(rates_df)] == [None] * 6 + [900 / 1803]


def test_zero_fill_adds_unobserved_dates_only_with_calendar_spine():
    daily_df = make_df(SCHEMA, [(1, days_ago(3), 1, 2), (None, days_ago(1), 3, 4)])
    assert rows(
        series.zero_fill(daily_df, ["entity"], series.observed_dates(daily_df))
    ) == [
        (None, days_ago(3), 0, 0),
        (None, days_ago(1), 3, 4),
        (1, days_ago(3), 1, 2),
        (1, days_ago(1), 0, 0),
    ]
    assert (
        series.zero_fill(
            daily_df, ["entity"], DateRange(days_ago(3), days_ago(1)).calendar()
        ).count()
        == 6
    )
