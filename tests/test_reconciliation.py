import pytest

from leadlens.operators import pings, reconciliation
from leadlens.plans.reconciliation import reconcile_days
from tests.support import (
    EXAMPLE_SETTINGS,
    LAST_30_DAYS,
    YESTERDAY,
    days_ago,
    make_fetch,
    make_df,
    only,
    make_ping,
    rows,
    source,
    write_sources,
)

TOTALS_SCHEMA = "fetch_id bigint, shard_id bigint, business_date date, end_date date, sent bigint, accepted bigint, revenue bigint"


def test_daily_totals_must_sum_to_range_total_within_three_percent():
    daily_totals_df = make_df(
        TOTALS_SCHEMA,
        [
            (1, 1, days_ago(1), days_ago(1), 50, 0, 0),
            (2, 1, days_ago(2), days_ago(2), 47, 0, 0),
            (3, 2, days_ago(1), days_ago(1), 999, 0, 0),
        ],
    )
    range_rows = [
        (days_ago(3), days_ago(1), 100, 0),
        (days_ago(3), days_ago(1), 101, 0),
        (days_ago(3), days_ago(1), 97, 5),
        (days_ago(3), days_ago(1), 0, 0),
        (days_ago(1), days_ago(3), 97, 0),
    ]
    range_totals_df = make_df(
        TOTALS_SCHEMA,
        [(fetch_id, 1, *row, 0) for fetch_id, row in enumerate(range_rows)],
    )
    assert rows(
        reconciliation.verify_additivity(range_totals_df, daily_totals_df),
        "fetch_id",
        "days_found",
        "verdict",
    ) == [
        (0, 2, "match"),
        (1, 2, "mismatch"),
        (2, 2, "mismatch"),
        (3, 2, "mismatch"),
        (4, 0, "mismatch"),
    ]


def test_discrepancies_are_graded_and_overall_grade_is_worst(spark, tmp_path):
    sources_dir = write_sources(
        tmp_path / "sources",
        report_fetches=[
            make_fetch(
                "tiers",
                YESTERDAY,
                {"TotalSent": 100, "TotalAccepted": 1000, "TotalRevenue": 1000},
            ),
            make_fetch(
                "tiers",
                YESTERDAY,
                {"TotalSent": 96, "TotalAccepted": 994, "TotalRevenue": 995},
                purpose="recheck",
            ),
            make_fetch("affiliates", YESTERDAY, {"TotalRevenue": 1000}),
        ],
        pings=[make_ping(YESTERDAY, status_code=1)] * 98
        + [make_ping(YESTERDAY, status_code=1, affiliate_id=13)] * 2,
    )
    grades = dict(
        rows(
            reconcile_days(
                spark, sources_dir, EXAMPLE_SETTINGS, f"{tmp_path}/out", days=1
            ),
            "check_name",
            "grade",
        )
    )
    assert [
        grades[f"tiers_{measure}"] for measure in ("revenue", "accepted", "sent")
    ] == ["ok", "warn", "fail"]
    assert (
        grades["external_sold"],
        grades["internal_sold"],
        grades["revenue_across"],
    ) == ("warn", "fail", "warn")
    assert (grades["sent_reached"], grades["hourly_sold"], grades["hourly_value"]) == (
        "ok",
        "warn",
        "ok",
    )
    report = only(spark.read.json(f"{tmp_path}/out/report"))
    assert (report.overall[0].grade, len(report.findings)) == ("fail", 10)


def test_stored_day_missing_hourly_rows_fails_reconciliation_with_daily_counts():
    pings_df = source(
        "pings",
        [make_ping(day, status_code=1, cost=5) for day in (days_ago(1), days_ago(2))],
    )
    hourly_sales_df = pings.hourly_sales(pings_df).where(
        f"business_date = '{days_ago(2)}'"
    )
    outcomes_df = reconciliation.aggregate_stored_outcomes(
        pings.pings_by_tier(pings_df), hourly_sales_df
    )
    measures = sorted(
        {name for names in reconciliation.FEED_MEASURES.values() for name in names}
    )
    empty_reports_df = make_df(
        ", ".join(
            [
                "business_date date",
                "feed string",
                *[f"{name} bigint" for name in measures],
            ]
        ),
        [],
    )
    checks_df = reconciliation.reconcile_days(
        empty_reports_df,
        empty_reports_df,
        outcomes_df,
        EXAMPLE_SETTINGS.last_days(2),
        EXAMPLE_SETTINGS,
    )
    hourly_checks_df = checks_df.where("check_name IN ('hourly_sold', 'hourly_value')")
    assert (
        rows(hourly_checks_df, "business_date", "grade")
        == [(days_ago(2), "ok")] * 2 + [(days_ago(1), "fail")] * 2
    )


@pytest.mark.parametrize(
    ("bad_days", "expected"),
    [
        ([], (0, None, 0, False, "ok")),
        ([1], (1, days_ago(1), 1, True, "warn")),
        ([8, 9, 30], (3, days_ago(8), 0, False, "fail")),
    ],
)
def test_collection_health_counts_days_without_successful_fetch(bad_days, expected):
    attempts = [
        (1, "tiers", days_ago(offset), succeeded and offset not in bad_days)
        for offset in range(1, 40)
        for succeeded in (False, True)
    ]
    attempts = make_df(
        "shard_id bigint, kind string, business_date date, good boolean", attempts
    )
    health_df = reconciliation.collection_health(
        attempts, attempts, ["tiers"], LAST_30_DAYS
    )
    assert rows(
        health_df, "missing_days", "newest_missing", "failed_last_7", "stale", "grade"
    ) == [expected]
