"""Tests for the live page and the store audit, using a store small enough to verify by hand."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from leadlens.jobs.collection import collect_missing_days
from leadlens.jobs.store import ReportStore
from leadlens.plans import site
from leadlens.sources.catalog import SourceTables
from leadlens.streaming import views
from tests.support import (
    EXAMPLE_SETTINGS,
    TODAY,
    YESTERDAY,
    days_ago,
    make_fetch,
    only,
    make_ping,
    rows,
    source,
    write_sources,
)
from tests.test_streaming import ingest_batch

FETCH_KINDS = [
    "tiers",
    "lender_results",
    "affiliates",
    "internal_affiliates",
    "lender_lookup",
    "affiliate_lookup",
]


def make_sale(day, time="10:00:00", **overrides):
    defaults = {
        "lead_id": f"private {time}",
        "affiliate_id": 1,
        "lender_id": 7,
        "tier_id": 1,
        "status_code": 1,
        "cost": 5,
    }
    return make_ping(day, time, **defaults | overrides)


def money(kind, day, revenue, **overrides):
    item = {
        "AffiliateName": "Partner(1)",
        "TotalRevenue": revenue,
        "TotalProfit": revenue / 2,
    }
    return make_fetch(kind, day, {"Items": [item]}, **overrides)


def make_tier_report_fetch(day, sent):
    return make_fetch(
        "tiers",
        day,
        {"Items": [{"LenderTierId": 1, "TotalSent": sent, "TotalRevenue": 40}]},
    )


TABLES = {
    "pings": [
        make_sale(days_ago(3)),
        make_sale(days_ago(3), "10:30:00"),
        make_sale(days_ago(2)),
    ],
    "report_fetches": [
        money("internal_affiliates", days_ago(2), 40),
        make_tier_report_fetch(days_ago(2), 1000),
        make_tier_report_fetch(days_ago(3), 1000),
    ],
    "affiliates": [{"name": "Own site", "is_internal": True}, {"name": "Partner"}],
    "lender_tiers": [{"lender_id": 7, "name": "Gold", "lender_name": "Lender"}],
}


@pytest.fixture
def store(spark, tmp_path):
    store = ReportStore(spark, f"{tmp_path}/store")
    collect_missing_days(
        store,
        SourceTables(spark, write_sources(tmp_path / "in", **TABLES)),
        EXAMPLE_SETTINGS.last_days(3),
        EXAMPLE_SETTINGS,
        FETCH_KINDS,
    )
    return store


def test_live_data_fills_today_and_uncollected_yesterday_but_not_finalized_days(
    spark, store, tmp_path
):
    live_pings = [
        make_sale(TODAY),
        make_sale(TODAY, "11:45:10", affiliate_id=2),
        make_sale(TODAY, "12:01:00", affiliate_id=13),
    ]
    live_pings += [make_sale(YESTERDAY, "09:00:00"), make_sale(days_ago(2), "08:00:00")]
    for view in (views.hourly_leads, views.hourly_sales, views.day_marks):
        ingest_batch(
            view(store.live_folder(view.__name__)), source("pings", live_pings)
        )
    live_fetches = [
        money("internal_affiliates", day, 6, purpose="live")
        for day in (TODAY, YESTERDAY, days_ago(2))
    ]
    ingest_batch(
        views.live_money(store.live_folder("live_money")),
        source("report_fetches", live_fetches),
    )

    page_df = site.today_page(spark, store.folder, out_dir=f"{tmp_path}/site")
    assert (page_df.count(), rows(page_df.select("as_of").distinct())) == (
        3 * 6 * 24 + 9,
        [(f"{TODAY}T12:01",)],
    )
    filtered_df = page_df.where(
        "measure IN ('sold', 'profit', 'own_revenue') AND (day_value + norm_value = 0) IS NOT TRUE"
    )
    assert rows(filtered_df.drop("as_of").where("traffic != 'internal'")) == [
        ("all", "own_revenue", None, 6, 40),
        ("all", "profit", None, 3, 20),
        ("all", "sold", 9, 0, 1 / 3),
        ("all", "sold", 10, 1, 1),
        ("all", "sold", 11, 1, 0),
        ("external", "profit", None, None, None),
        ("external", "sold", 11, 1, 0),
    ]
    yesterday_df = spark.read.json(f"{tmp_path}/site/yesterday/figures").where(
        "traffic = 'all' AND day_value > 1"
    )
    assert rows(yesterday_df, "measure", "day_value") == [
        ("own_revenue", 6),
        ("profit", 3),
        ("sold_value", 5),
    ]
    names_df = (
        spark.read.json(f"{tmp_path}/site/today/hours")
        .select("name")
        .distinct()
        .dropna()
    )
    assert rows(names_df) == [("Gold",), ("Lender",), ("Own site",), ("Partner",)]
    assert not any(
        "private" in part_file.read_text()
        for part_file in (tmp_path / "site").glob("*/*/part-*")
    )


def test_audit_detects_missing_restated_corrupt_and_uncollected_days_without_modifying_store(
    spark, store, tmp_path
):
    store.table("affiliate_rows").clear(business_date=[days_ago(2)])
    (corrupt_file_uri,) = (
        store.table("pings_by_tier").read(business_date=[days_ago(3)]).inputFiles()
    )
    # Deliberately corrupt the file by overwriting it with non-Parquet content.
    Path(urlparse(corrupt_file_uri).path).write_text("corrupt")
    restated_fetches = [
        make_tier_report_fetch(days_ago(2), 995),
        make_tier_report_fetch(days_ago(3), 994),
    ]
    restated_tables = TABLES | {
        "report_fetches": TABLES["report_fetches"] + restated_fetches
    }
    sources_dir = write_sources(tmp_path / "restated", **restated_tables)
    paths_before = sorted(Path(store.folder).rglob("*"))

    audit_df = site.audit_store(
        spark,
        store.folder,
        out_dir=str(tmp_path),
        days=2,
        last_day=days_ago(2),
        sources_dir=sources_dir,
    )
    assert audit_df.count() == 2 * 20
    assert rows(
        audit_df.where("measure != 'collected' AND gap IS DISTINCT FROM 0").drop("gap")
    ) == [
        (days_ago(3), "lender_results", "pings", None, 2, "fail"),
        (days_ago(3), "lender_results", "sold", None, 2, "fail"),
        (days_ago(3), "tiers", "sent", 1000, 994, "warn"),
        (days_ago(2), "internal_affiliates", "revenue", 0, 40, "fail"),
        (days_ago(2), "tiers", "sent", 1000, 995, "ok"),
    ]
    assert (
        rows(audit_df.where("kind = 'quality'"), "stored", "grade") == [(0, "warn")] * 2
    )
    report = only(spark.read.json(f"{tmp_path}/report"))
    assert (report.overall[0].grade, len(report.kinds)) == ("fail", 9)
    assert [
        finding.grade
        for finding in report.findings
        if finding.kind in ("across_reports", "hourly")
    ] == ["fail"] * 2
    assert sorted(Path(store.folder).rglob("*")) == paths_before
