import random
from collections import defaultdict
from decimal import Decimal

import pytest

from leadlens import DateRange
from leadlens.operators import failures, lookups, pings, sketches
from leadlens.operators.pairs import PairTrends
from leadlens.plans.pings import approx_distinct_leads, distinct_leads_in_range
from tests.support import (
    EXAMPLE_SETTINGS,
    LAST_30_DAYS,
    YESTERDAY,
    days_ago,
    at,
    column,
    connect_duckdb,
    make_df,
    only,
    make_ping,
    rows,
    source,
    write_sources,
)


@pytest.fixture(scope="module")
def day():
    return source(
        "pings",
        [
            make_ping(
                YESTERDAY,
                "10:05:00",
                lead_id="L1",
                status_code=1,
                cost=30,
                affiliate_id=2,
            ),
            make_ping(
                YESTERDAY,
                "09:10:00",
                lead_id="L1",
                status_code=0,
                cost=82,
                affiliate_id=1,
            ),
            make_ping(YESTERDAY, "10:06:00", lead_id="L1", status_code=1),
            make_ping(
                YESTERDAY,
                "10:30:00",
                lead_id="L2",
                status_code=2,
                cost=9,
                affiliate_id=8,
            ),
            make_ping(
                YESTERDAY, "10:30:00", lead_id="L2", status_code=7, affiliate_id=3
            ),
            make_ping(YESTERDAY, "22:26:41", lead_id="L3", status_code=4),
            make_ping(YESTERDAY, "24:00:00", lead_id="L2", status_code=1, cost=5),
            make_ping(
                YESTERDAY, created_local=None, lead_id="L4", status_code=1, cost=5
            ),
        ],
    )


def test_lead_is_counted_once_under_hour_and_affiliate_of_first_timestamped_ping(day):
    assert rows(
        pings.hourly_leads(day), "local_hour", "affiliate_id", "leads", "sold_leads"
    ) == [(9, 1, 1, 1), (10, 8, 1, 0), (22, 0, 1, 0)]


def test_sold_value_sums_only_sold_pings_and_hourly_sales_require_valid_timestamp(day):
    sales_df = (
        pings.hourly_sales(day)
        .groupBy()
        .sum("reached", "sold", "sold_value", "filtered")
    )
    assert tuple(only(sales_df)) == (3, 2, 30, 1)
    summary = only(pings.compute_daily_summary(day))
    assert (summary.pings, summary.leads, summary.sold_value, summary.as_of) == (
        8,
        4,
        40,
        f"{YESTERDAY}T22:26",
    )


def test_reach_counts_only_pings_sent_to_live_lenders():
    statuses = [0] * 900 + [1] * 6 + [2] * 4
    ping_log = [
        make_ping(YESTERDAY, status_code=status, cost=10, application_id=str(i % 9))
        for i, status in enumerate(statuses)
    ]
    ping_log = source(
        "pings",
        [
            *ping_log,
            make_ping(
                YESTERDAY, status_code=1, cost=99, lender_id=24, application_id="0"
            ),
        ],
    )
    result = only(
        pings.reach(
            pings.pings_by_tier(ping_log),
            pings.compute_daily_totals(ping_log),
            LAST_30_DAYS,
            [24],
        )
    )
    assert (
        result.pings,
        result.acceptance_pct,
        result.sold_value,
        result.reached_per_application,
    ) == (911, 60, 60, 10 / 9)


def test_pair_totals_use_requested_range_while_trend_uses_longer_lookback():
    baseline_counts = [(0, 80, 0), (2, 15, 0), (1, 5, 250)]
    degraded_counts = [(0, 80, 0), (2, 19, 0), (1, 1, 50)]
    counts_df = make_df(
        "business_date date, affiliate_id bigint, lender_id bigint, status_code int, pings bigint, cost decimal(20,6)",
        [
            (days_ago(days_back), affiliate_id, 1, *status_totals)
            for days_back in range(1, 29)
            for affiliate_id in (1, 13)
            for status_totals in (
                degraded_counts if days_back <= 7 else baseline_counts
            )
        ],
    )
    pair = only(
        PairTrends(
            counts_df, EXAMPLE_SETTINGS.last_days(7), EXAMPLE_SETTINGS
        ).drilldown()
    )
    assert (
        pair.offered,
        pair.passed,
        pair.sold,
        pair.sold_value,
        pair.share_of_lender,
    ) == (700, 140, 7, Decimal(350), 1)
    assert (pair.current_rate, pair.baseline_rate, pair.flag) == (0.05, 0.25, True)


@pytest.mark.parametrize(
    ("listed", "traffic", "kept"),
    [
        ([True, None], "internal", [1]),
        ([True, None], "external", [2, 3]),
        ([False, False], "external", [1, 2, 3]),
        ([], "external", []),
        ([], "all", [1, 2, 3]),
    ],
)
def test_filter_by_traffic_uses_affiliate_lookup(listed, traffic, kept):
    affiliates_df = lookups.affiliate_lookup(
        source("affiliates", [{"is_internal": flag} for flag in listed])
    )
    hourly_df = make_df("affiliate_id bigint", [(1,), (2,), (3,)])
    assert (
        column(
            lookups.filter_by_traffic(hourly_df, affiliates_df, traffic), "affiliate_id"
        )
        == kept
    )


def test_failure_codes_and_messages_resolve_to_same_filter_name():
    tiers_df = source(
        "lender_tiers",
        [
            {"filters": [(10, "Too young "), (10, "Zzz"), (10, None), (11, " ")]},
            {"filters": None},
        ],
    )
    records = [
        {"tier_id": 1, "filter_code": 10},
        {"message": " Too young"},
        {"tier_id": 1, "filter_code": 11, "message": "own"},
        {"tier_id": 2, "filter_code": 10},
    ]
    failures_df = source(
        "failed_filters",
        [row | {"created_utc": at("2026-10-13")} for row in records]
        + [{"message": "undated"}],
    )
    daily_df = failures.count_daily_failures(
        failures.decode_failures(failures_df, tiers_df, EXAMPLE_SETTINGS.zone)
    )
    assert rows(daily_df, "place", "filter_name", "failures") == [
        (1, "Too young", 2),
        (2, "own", 1),
        (3, "unknown", 1),
    ]


def test_trailing_distinct_estimates_are_close_to_exact_counts(spark, data):
    ids_by_key = defaultdict(list)
    for day, affiliate_id, lead_id, application_id in (
        connect_duckdb(data)
        .execute(
            "SELECT business_date, affiliate_id, lead_id, application_id FROM pings"
        )
        .fetchall()
    ):
        for scope_key in (("affiliate", affiliate_id or 0), ("all", None)):
            ids_by_key[(*scope_key, day)].append((lead_id, application_id))

    estimates = approx_distinct_leads(spark, data).collect()
    assert {tuple(row[:3]) for row in estimates} == set(ids_by_key)
    for row in estimates:
        window_ids = [
            ids
            for day in DateRange.ending(row.business_date, 30).dates()
            for ids in ids_by_key.get((*row[:2], day), ())
        ]
        assert row.pings == len(window_ids)
        for estimate, ids in zip((row.leads, row.applications), zip(*window_ids)):
            assert estimate == pytest.approx(len(set(ids) - {None}), rel=0.05, abs=3)


def test_range_estimate_deduplicates_leads_across_days_at_high_cardinality(spark):
    pings_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2026-10-01', int(id % 3)) AS business_date",
        "string(id div 3) AS lead_id",
        "string(NULL) AS application_id",
        "id % 2 AS affiliate_id",
    )
    sketches_df = sketches.build_daily_sketches(
        source("pings").unionByName(pings_df, allowMissingColumns=True)
    )
    totals = only(
        sketches.estimate_distinct_in_range(sketches_df, LAST_30_DAYS).where(
            "scope = 'all'"
        )
    )
    assert (totals.pings, totals.leads, totals.applications) == (
        300_000,
        pytest.approx(100_000, rel=0.03),
        0,
    )


def test_trailing_window_spans_thirty_calendar_days_and_ignores_null_ids():
    records = [
        make_ping(days_ago(31), lead_id="too old"),
        make_ping(days_ago(30), lead_id="a"),
        *[make_ping(days_ago(1), lead_id="a", affiliate_id=5)] * 2,
        make_ping(days_ago(1)),
    ]
    trailing_df = sketches.estimate_trailing_distinct(
        sketches.build_daily_sketches(source("pings", records))
    )
    latest_df = trailing_df.where(trailing_df.business_date == YESTERDAY)
    assert rows(latest_df, "affiliate_id", "pings", "leads", "applications") == [
        (None, 4, 1, 0),
        (0, 2, 1, 0),
        (5, 2, 1, 0),
    ]


def test_stored_sketches_retain_days_expired_from_ping_log(spark, tmp_path):
    batches = {
        "older": [make_ping(days_ago(5), lead_id=lead_id) for lead_id in "ab"],
        "newer": [
            make_ping(days_ago(1), lead_id=lead_id) for lead_id in ("b", "c", "c", None)
        ],
    }
    for name, records in batches.items():
        approx_distinct_leads(
            spark,
            write_sources(tmp_path / name, pings=records),
            out_dir=f"{tmp_path}/sketches",
        )
    estimates_df = distinct_leads_in_range(spark, f"{tmp_path}/sketches")
    assert rows(estimates_df) == [("affiliate", 0, 6, 3, 0), ("all", None, 6, 3, 0)]
