from dataclasses import replace

import pytest

from leadlens.plans import affiliates, dashboard, lenders, norms, pings, quality
from tests.support import (
    EXAMPLE_SETTINGS,
    YESTERDAY,
    days_ago,
    assert_same_rows,
    only,
    rows,
)


@pytest.fixture(scope="module")
def site(spark, data, tmp_path_factory):
    site_dir = tmp_path_factory.mktemp("site")
    index = dashboard.export_report_pages(
        spark, data, out_dir=str(site_dir), days=14
    ).collect()
    (pages_dir,) = (site_dir / "pages").iterdir()
    return pages_dir, index


def test_every_page_section_has_data(site):
    pages_dir, index = site
    assert {row.page for row in index} >= {"affiliates", "lenders", "buyers", "day"}
    assert all(
        row.row_count > 0 and (pages_dir / row.page / row.section).is_dir()
        for row in index
    )


@pytest.mark.parametrize(
    ("section", "plan", "options"),
    [
        ("affiliates/scorecard", affiliates.affiliate_scorecard, {"days": 14}),
        ("lenders/alerts", lenders.lender_trends, {"days": 14}),
        ("lenders/affiliate_pairs", pings.pair_drilldown, {"days": 14}),
        ("buyers/profile", quality.buyer_profile, {"days": 14}),
        ("day/hours", norms.day_vs_norm, {"day": YESTERDAY, "traffic": "all"}),
    ],
)
def test_page_built_from_store_matches_report_built_from_sources(
    spark, data, site, section, plan, options
):
    report_df = plan(spark, data, **options)
    assert_same_rows(
        report_df.toArrow(),
        spark.read.schema(report_df.schema).json(str(site[0] / section)).collect(),
    )


def test_dashboard_csv_and_json_exports_match_and_exclude_credentials(
    spark, small_data, tmp_path
):
    dashboard.dashboard_export(spark, small_data, out_dir=str(tmp_path), days=10)
    schema = "local_date date, affiliate_id bigint, stage_code int, applications bigint, stage_events bigint"
    csv_df = spark.read.csv(
        f"{tmp_path}/csv/stage_counts", schema, header=True, enforceSchema=False
    )
    assert (
        rows(csv_df)
        == rows(spark.read.json(f"{tmp_path}/json/stage_counts", schema))
        != []
    )
    affiliate_columns = spark.read.json(f"{tmp_path}/json/affiliates").columns
    assert affiliate_columns == [
        "affiliate_id",
        "display_name",
        "is_active",
        "is_deleted",
        "is_internal",
        "name",
    ]


def test_buyer_digest_writes_single_document_with_context(spark, data, tmp_path):
    entries_df = lenders.buyer_digest(spark, data, out_dir=str(tmp_path))
    document = only(spark.read.json(f"{tmp_path}/buyer_digest"))
    assert (
        len(document.entries),
        len(document.source_days),
        len(document.collection),
    ) == (entries_df.count(), 56, 3)
    assert {event.event for event in document.tier_events} == {
        "new tier",
        "offered nothing",
        "stopped buying",
    }


def test_lender_trends_also_writes_trend_lines(spark, small_data, tmp_path):
    lenders.lender_trends(spark, small_data, out_dir=str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/lines").count()
        == lenders.lender_trend_lines(spark, small_data).count()
        > 0
    )


@pytest.mark.parametrize(
    "plan",
    [
        lenders.tier_league,
        lenders.tier_events,
        affiliates.affiliate_funnel,
        pings.ping_reach,
        quality.quality_lift,
    ],
)
def test_report_with_past_end_date_matches_report_run_on_following_day(
    spark, small_data, plan
):
    past_settings = replace(
        EXAMPLE_SETTINGS, now_utc=EXAMPLE_SETTINGS.start_of(days_ago(9))
    )
    assert rows(plan(spark, small_data, last_day=days_ago(10))) == rows(
        plan(spark, small_data, past_settings)
    )


def test_dashboard_filters_by_past_date_range_and_affiliate(spark, data):
    week = {"days": 7, "last_day": days_ago(8)}
    daily_df = dashboard.daily_applications(spark, data).where(
        EXAMPLE_SETTINGS.last_days(**week).contains("local_date")
    )
    assert rows(dashboard.daily_applications(spark, data, **week)) == rows(daily_df)
    volume_df = dashboard.daily_volume(spark, data, affiliate_id=59, **week)
    columns = ("local_date", "applications")
    assert rows(volume_df, *columns) == rows(
        daily_df.where("affiliate_id = 59"), *columns
    )
