from datetime import UTC, date, datetime

import pytest

from leadlens import DateRange, Settings, configure
from leadlens.plans.applicants import repeat_applicant_export
from tests.support import EXAMPLE_SETTINGS, YESTERDAY, days_ago, at


def test_today_uses_business_timezone():
    assert Settings(at("2026-10-13 12:59")).today == date(2026, 10, 13)
    assert Settings(at("2026-10-13 13:00")).today == date(2026, 10, 14)


def test_last_days_includes_only_complete_days():
    assert EXAMPLE_SETTINGS.last_days(30) == DateRange(
        date(2026, 9, 14), date(2026, 10, 13)
    )


@pytest.mark.parametrize(
    ("picked", "used"),
    [
        ((days_ago(9), days_ago(3)), (days_ago(9), days_ago(3))),
        ((days_ago(3), days_ago(9)), (days_ago(9), days_ago(3))),
        ((days_ago(900), days_ago(1)), (days_ago(900), YESTERDAY)),
    ],
)
def test_custom_range_sorts_bounds_without_truncating(picked, used):
    assert EXAMPLE_SETTINGS.custom_range(*picked) == DateRange(*used)


@pytest.mark.parametrize(
    "picked", [(days_ago(0), days_ago(9)), (days_ago(-5), days_ago(-9))]
)
def test_custom_range_rejects_today_and_future_dates(picked):
    with pytest.raises(ValueError, match="has not finished"):
        EXAMPLE_SETTINGS.custom_range(*picked)


def test_short_rolling_range_extends_to_28_days_for_trends():
    assert EXAMPLE_SETTINGS.last_days(7).for_trends() == EXAMPLE_SETTINGS.last_days(28)


def test_for_trends_extends_only_short_ranges():
    assert DateRange(date(2026, 9, 24), date(2026, 9, 30)).for_trends() == DateRange(
        date(2026, 9, 2), date(2026, 9, 30)
    )
    assert EXAMPLE_SETTINGS.last_days(28).for_trends() == EXAMPLE_SETTINGS.last_days(28)


def test_settings_are_parsed_from_toml():
    toml_text = 'now_utc = 2026-10-14T15:00:00+11:00\ntest_affiliates = [1, 2]\n[journeys]\n7 = "offline_referral"'
    settings = Settings.parse(toml_text, datetime.now(UTC))
    assert settings == Settings(
        at("2026-10-14 04:00"), test_affiliates=(1, 2), journeys={7: "offline_referral"}
    )


def test_unknown_setting_is_rejected():
    with pytest.raises(ValueError, match="test_afiliates"):
        Settings.parse("test_afiliates = [1]", datetime.now(UTC))


def test_export_key_is_excluded_from_repr():
    assert EXAMPLE_SETTINGS.export_key not in repr(EXAMPLE_SETTINGS)


def test_plan_raises_when_settings_are_not_configured(spark, small_data):
    configure(None)
    try:
        with pytest.raises(ValueError, match="give this plan its settings"):
            repeat_applicant_export(spark, small_data)
    finally:
        configure(EXAMPLE_SETTINGS)
