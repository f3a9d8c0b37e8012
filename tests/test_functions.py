import hashlib
import hmac
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from leadlens.functions import bands, labels, numbers, text, times
from leadlens.functions.pseudonyms import pseudonymise
from tests.support import at, make_df


def evaluate(schema, cases, expression):
    """Evaluate the expression for each case and return the results in input order."""
    input_df = make_df(
        schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    return [value for (value,) in input_df.select(expression).collect()]


def assert_expression_results(schema, cases, expression):
    assert evaluate(schema, list(cases), expression) == list(cases.values())


def test_to_local_time_handles_both_dst_transitions():
    cases = {
        at("2026-10-03 15:59"): at("2026-10-04 01:59"),
        at("2026-10-03 16:00"): at("2026-10-04 03:00"),
        at("2026-04-04 15:30"): at("2026-04-05 02:30"),
        at("2026-04-04 16:30"): at("2026-04-05 02:30"),
        at("2026-01-14 13:30"): at("2026-01-15 00:30"),
        None: None,
    }
    assert_expression_results(
        "t timestamp_ntz", cases, times.to_local_time("t", "Australia/Sydney")
    )


@pytest.mark.parametrize("zone", ["Australia/Sydney", "America/St_Johns"])
def test_local_date_matches_local_time_cast_to_date(zone):
    start_times = [
        at("1969-12-30"),
        at("2026-03-07"),
        at("2026-04-03"),
        at("2026-10-02"),
    ]
    timestamps = [
        start + timedelta(minutes=30 * step, microseconds=-1 * offset_micros)
        for start in start_times
        for step in range(150)
        for offset_micros in (0, 1)
    ]
    dates_match = times.local_date("t", zone) == times.to_local_time("t", zone).cast(
        "date"
    )
    assert all(evaluate("t timestamp_ntz", timestamps, dates_match))


def test_whole_second_and_minute_differences_count_boundaries_crossed():
    cases = [(at("2026-01-01 00:00:59.9"), at("2026-01-01 00:01:00.1"))]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(
        schema, cases, times.epoch_seconds("b") - times.epoch_seconds("a")
    ) == [1]
    assert evaluate(schema, cases, times.minutes_between("a", "b")) == [1]
    assert evaluate(schema, cases, times.seconds_between("a", "b").cast("double")) == [
        0.2
    ]


def test_seconds_between_ignores_session_time_zone_dst():
    cases = [(at("2026-03-08 01:30"), at("2026-03-08 02:30"))]
    assert evaluate(
        "a timestamp_ntz, b timestamp_ntz", cases, times.seconds_between("a", "b")
    ) == [3600]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years():
    birth_date = date(2008, 2, 29)
    cases = {
        (birth_date, date(2026, 2, 28)): 17,
        (birth_date, date(2026, 3, 1)): 18,
        (birth_date, date(2028, 2, 29)): 20,
    }
    assert_expression_results(
        "born date, day date", cases, times.age_in_years("born", "day")
    )


def test_sentinel_and_future_dates_become_null():
    cases = {
        date(1753, 1, 1): None,
        date(1910, 1, 1): date(1910, 1, 1),
        date(5687, 12, 1): None,
    }
    assert_expression_results(
        "d date",
        cases,
        times.null_if_date_out_of_range("d", date(1910, 1, 1), date(2026, 1, 1)),
    )


def test_id_is_extracted_only_from_name_suffix():
    cases = {
        "X(59)": 59,
        "X (195) \n": 195,
        "X (1) (2)": 2,
        "X (115) promo": None,
        f"X({'9' * 30})": None,
        "": None,
        None: None,
    }
    assert_expression_results("name string", cases, text.extract_id_from_name("name"))


def test_classify_user_agent_uses_first_matching_browser_and_os():
    cases = {
        "Windows Chrome/1 Safari/2 Edg/3": "Edge Windows",
        "iPhone like Mac OS X Safari": "Safari iOS",
        "Linux; Android CHROME": "Chrome Android",
        "firefox": "Firefox",
        "curl": "other",
        None: "other",
    }
    assert_expression_results("agent string", cases, text.classify_user_agent("agent"))


def test_band_lower_bound_is_inclusive():
    cases = {
        -5.0: "<18",
        17.999: "<18",
        18.0: "18-24",
        64.9: "55-64",
        65.0: "65+",
        float("nan"): "unknown",
        None: "unknown",
    }
    assert_expression_results(
        "age double",
        cases,
        bands.band_label(bands.band_order("age", bands.AGE), bands.AGE),
    )


def test_metric_requires_label_for_every_band():
    with pytest.raises(ValueError):
        bands.Metric("Height", (1, 2), ("short", "tall"))


def test_unknown_status_label_includes_status_code():
    assert_expression_results(
        "status_code int",
        {1: "Sold", 4: "Ignored", 7: "status 7"},
        labels.status_label(),
    )


def test_internal_source_overrides_affiliate_journey_type():
    cases = {
        ("internal", 5): "internal",
        ("external", 5): "offline_referral",
        ("external", 6): "unknown",
    }
    assert_expression_results(
        "source string, affiliate_id bigint",
        cases,
        labels.journey_type({5: "offline_referral"}),
    )
    assert evaluate(
        "source string, affiliate_id bigint", [("external", 5)], labels.journey_type({})
    ) == ["unknown"]


def test_relative_difference_divides_by_larger_magnitude():
    cases = {
        (100.0, 97.0): 0.03,
        (-4.0, 4.0): 2.0,
        (0.0, 0.0): 0.0,
        (0.0, 5.0): 1.0,
        (None, 1.0): None,
    }
    assert_expression_results(
        "a double, b double", cases, numbers.relative_difference("a", "b")
    )


# These are dummy keys; the second is longer than the SHA-256 block size.
@pytest.mark.parametrize("key", ["made-up-key", "schlüssel" * 10])
def test_pseudonymise_matches_standard_hmac_sha256(spark, key):
    lead_ids = ["lead-1", "", "žluťoučký"]
    expected = [
        hmac.new(key.encode(), lead_id.encode(), hashlib.sha256).hexdigest()
        for lead_id in lead_ids
    ]
    assert evaluate("id string", lead_ids, pseudonymise(spark, "id", key)) == expected


def test_pseudonymise_does_not_leak_key_in_query_plan(spark, capsys):
    key = "made-up-key"
    spark.range(3).select(pseudonymise(spark, F.col("id"), key)).explain(True)
    query_plan = capsys.readouterr().out.lower()
    assert all(
        bytes(byte ^ pad for byte in key.encode()).hex() not in query_plan
        for pad in (0, 0x36, 0x5C)
    )
    assert key not in query_plan


def test_pseudonymise_requires_key(spark):
    with pytest.raises(ValueError):
        pseudonymise(spark, "id", None)
