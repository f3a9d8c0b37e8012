import pytest
from pyspark.sql import functions as F

from leadlens.jobs import collection
from leadlens.jobs.backfill import ReportArchive
from leadlens.jobs.ledger import KINDS
from leadlens.jobs.pages import ReportPages
from leadlens.jobs.store import PARTITION_COLUMNS, ReportStore
from leadlens.settings import DateRange
from leadlens.sources.catalog import SourceTables
from leadlens.sources.guard import ColumnGuard
from tests.support import (
    EXAMPLE_SETTINGS,
    TODAY,
    YESTERDAY,
    days_ago,
    make_applicant,
    at,
    column,
    make_fetch,
    make_df,
    make_ping,
    rows,
    source,
    write_sources,
)

LAST_2_DAYS = EXAMPLE_SETTINGS.last_days(2)
TIER_REPORT = {"Items": [{"LenderTierId": 1, "TotalProcessed": 5}]}
COUNTS_SCHEMA = "business_date date, metric string, band string, n bigint"


def make_affiliate_report(affiliate_id):
    return {
        "Items": [{"AffiliateName": f"Partner({affiliate_id})", "TotalReceived": 5}]
    }


def make_single_day_sources(spark, folder, *extra_fetches):
    # The identifiers, password and email are fake, and contain "private" so that tests can search for leaks.
    ids = {"application_id": "private-application", "affiliate_id": 1}
    path = write_sources(
        folder,
        report_fetches=[
            make_fetch("tiers", YESTERDAY, TIER_REPORT),
            make_fetch("affiliates", YESTERDAY, make_affiliate_report(1)),
            *extra_fetches,
        ],
        pings=[
            make_ping(day, lead_id="private-lead", tier_id=1, status_code=1, **ids)
            for day in (YESTERDAY, TODAY)
        ],
        lead_metrics=[
            make_applicant({"Age": 30}, **ids),
            make_applicant({"Age": 30}, affiliate_id=2),
            make_applicant(None, days_ago(2)),
        ],
        affiliates=[{"name": "Partner", "password": "private-password"}],
        lender_tiers=[{"name": "Tier", "email": "private@lender.invalid"}],
    )
    return SourceTables(spark, path)


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, f"{tmp_path}/store")


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    """Return a store populated by a partial run of two kinds followed by a full run, simulating a restart."""
    folder = tmp_path_factory.mktemp("filled")
    sources = make_single_day_sources(
        spark,
        folder / "sources",
        make_fetch("internal_affiliates", YESTERDAY, make_affiliate_report(3)),
    )
    period = DateRange(days_ago(2), TODAY)
    collection.collect_missing_days(
        ReportStore(spark, f"{folder}/store"),
        sources,
        period,
        EXAMPLE_SETTINGS,
        kinds=["tiers", "lender_lookup"],
    )
    store = ReportStore(spark, f"{folder}/store")
    collection.collect_missing_days(store, sources, period, EXAMPLE_SETTINGS)
    return store


def test_restart_completes_store_and_skips_collected_days(filled):
    expected = [
        (kind, 2, 0, 1) if kind.endswith("lookup") else (kind, 1, 1, 1)
        for kind in sorted(KINDS)
    ]
    assert rows(collection.collection_summary(filled, LAST_2_DAYS)) == expected
    assert filled.table("tier_lookup").version() == 1
    assert filled.table("tier_rows").unused_folders() == []


def test_today_is_not_collected(filled):
    assert filled.stored_days("pings_by_tier") == {YESTERDAY}


def test_day_without_parent_report_is_marked_failed_with_reason(filled):
    failed_df = filled.ledger.read().where(
        "kind = 'quality_by_tier' AND status = 'failed'"
    )
    assert rows(failed_df, "business_date", "detail") == [
        (days_ago(2), "no parent report")
    ]


def test_unreadable_payloads_are_counted(filled):
    assert rows(filled["quality_days"]) == [(days_ago(2), 0, 1), (YESTERDAY, 2, 0)]


def test_pages_are_built_from_single_day_with_missing_metrics(spark, filled, tmp_path):
    index_df = ReportPages(
        filled, DateRange(YESTERDAY, days_ago(500)), EXAMPLE_SETTINGS
    ).export(str(tmp_path), ["lenders", "day"])
    row_counts = {
        f"{page}/{section}": row_count
        for page, section, row_count in rows(index_df, "page", "section", "row_count")
    }
    assert (
        row_counts["lenders/alerts"],
        row_counts["day/hours"],
        row_counts["day/movers"],
    ) == (3, 4 * 48, 0)
    assert rows(
        spark.read.json(f"{tmp_path}/lenders/tiers"),
        "tier_id",
        "lender_id",
        "processed",
    ) == [(1, -1, 5)]
    assert set(rows(index_df, "first_date", "last_date")) == {
        (days_ago(500), YESTERDAY)
    }


def test_no_identifier_or_credential_is_stored(filled):
    for table_name in PARTITION_COLUMNS:
        ColumnGuard(
            also_blocked=["lead_id", "application_id", "username", "payload"]
        ).check(filled[table_name].columns)
        assert "private" not in str(filled[table_name].collect())


def test_late_report_recomputes_breakdown_and_failed_kind_does_not_block_others(
    spark, store, tmp_path
):
    kinds = [
        "affiliates",
        "internal_affiliates",
        "lender_results",
        "quality_by_affiliate",
    ]
    early_sources = make_single_day_sources(spark, tmp_path / "early")
    # Deliberately overwrite the file with invalid Parquet.
    (tmp_path / "early" / "pings.parquet").write_text("corrupt")
    collection.collect_missing_days(
        store, early_sources, EXAMPLE_SETTINGS.last_days(1), EXAMPLE_SETTINGS, kinds
    )
    assert column(store.ledger.read().where("status = 'failed'"), "kind") == [
        "internal_affiliates",
        "lender_results",
    ]
    assert column(store["quality_by_affiliate"], "affiliate_id") == [1]

    late_sources = make_single_day_sources(
        spark,
        tmp_path / "late",
        make_fetch("internal_affiliates", YESTERDAY, make_affiliate_report(2)),
    )
    collection.collect_missing_days(
        store, late_sources, EXAMPLE_SETTINGS.last_days(1), EXAMPLE_SETTINGS, kinds
    )
    assert column(store["quality_by_affiliate"], "affiliate_id") == [1, 2]
    assert rows(store["affiliate_rows"], "source", "affiliate_id") == [
        ("external", 1),
        ("internal", 2),
    ]


def test_missing_days_are_sorted_newest_first_and_invalidate_affects_only_one_kind(
    store,
):
    assert [
        row.business_date
        for row in store.ledger.missing(
            EXAMPLE_SETTINGS.last_days(3), ["quality"]
        ).collect()
    ] == [days_ago(1), days_ago(2), days_ago(3)]
    for kind in ("quality", "lender_results"):
        store.ledger.record(kind, LAST_2_DAYS.dates())
    store.ledger.invalidate("quality")
    assert (
        column(store.ledger.missing(LAST_2_DAYS, ["quality", "lender_results"]), "kind")
        == ["quality"] * 2
    )


def test_recollecting_day_overwrites_partition_and_clears_it_when_empty(store):
    pings_df = source(
        "pings",
        [make_ping(day, lead_id="a") for day in (days_ago(2), YESTERDAY, TODAY)],
    )
    collection.collect_ping_log(store, pings_df, TODAY, [days_ago(2), YESTERDAY, TODAY])
    collection.collect_ping_log(
        store,
        source("pings", [make_ping(TODAY), make_ping(TODAY)]),
        TODAY,
        [YESTERDAY, TODAY],
    )
    assert rows(store["ping_days"], "business_date", "pings", "is_complete") == [
        (days_ago(2), 1, True),
        (TODAY, 2, False),
    ]
    assert store.stored_days("hourly_leads") == {days_ago(2)}


def test_unknown_source_is_rejected(store):
    with pytest.raises(ValueError, match="partners"):
        collection.collect_affiliate_report(
            store, source("report_fetches"), "partners", [YESTERDAY]
        )


def test_renamed_metric_merges_into_new_series_without_double_counting(store):
    history = [
        (days_ago(3), "old", "a", 4),
        (days_ago(2), "old", "a", 5),
        (days_ago(2), "new", "a", 7),
        (days_ago(2), "Age", "a", 1),
        (days_ago(1), "new", "a", 8),
    ]
    table = store.table("quality")
    table.replace(make_df(COUNTS_SCHEMA, history))
    for _ in range(2):
        store.rename_metric("old", "new")
    assert rows(table.read(), "business_date", "metric", "n") == [
        (days_ago(3), "new", 4),
        (days_ago(2), "Age", 1),
        (days_ago(2), "new", 7),
        (days_ago(1), "new", 8),
    ]
    assert (table.version(), len(table.unused_folders())) == (2, 2)


def test_affiliate_ids_are_backfilled_from_stored_names(store):
    stored_rows = [
        ("external", days_ago(1), "A(7)", None),
        ("internal", days_ago(1), "B(8)", 9),
        ("external", days_ago(2), "no id", None),
    ]
    store.table("affiliate_rows").replace(
        make_df(
            "source string, business_date date, affiliate_name string, affiliate_id bigint",
            stored_rows,
        )
    )
    store.fill_affiliate_ids()
    assert rows(store["affiliate_rows"], "affiliate_name", "affiliate_id") == [
        ("A(7)", 7),
        ("B(8)", 9),
        ("no id", None),
    ]


def test_backfill_keeps_successful_reports_until_their_kind_is_invalidated(
    spark, tmp_path
):
    archive = ReportArchive(spark, str(tmp_path))
    refetched_utc = at("2026-10-14 02:00")
    initial_fetches = [
        make_fetch("tiers", YESTERDAY, TIER_REPORT),
        make_fetch("affiliates", YESTERDAY, make_affiliate_report(1)),
    ]
    new_fetches = [
        make_fetch(kind, YESTERDAY, {}, fetched_utc=refetched_utc)
        for kind in ("tiers", "affiliates")
    ] + [make_fetch("tiers", days_ago(2), TIER_REPORT)]
    all_fetches_df = source("report_fetches", initial_fetches + new_fetches)
    archive.backfill(
        source("report_fetches", initial_fetches), all_fetches_df, LAST_2_DAYS
    )
    archive.invalidate("affiliates")
    archive.backfill(all_fetches_df, all_fetches_df, LAST_2_DAYS)

    succeeded_df = archive.ledger().where(F.col("status") == "ok")
    assert rows(succeeded_df, "fetch_id", "run_no", "items") == [
        (1, 1, 1),
        (4, 2, 0),
        (5, 2, 1),
    ]
    assert column(archive.reports.read(), "fetch_id") == [1, 4, 5]
    assert [
        row.business_date
        for row in archive.missing(all_fetches_df, LAST_2_DAYS).collect()
    ] == [days_ago(1), days_ago(2), days_ago(2)]


def test_only_invalidated_days_are_recollected(store):
    store.ledger.record("quality", LAST_2_DAYS.dates())
    store.ledger.invalidate("quality", [YESTERDAY])
    assert column(store.ledger.missing(LAST_2_DAYS, ["quality"]), "business_date") == [
        YESTERDAY
    ]


@pytest.mark.parametrize(
    ("late", "pinged_on"),
    [("lead_metrics", days_ago(2)), ("pings", days_ago(2)), ("pings", YESTERDAY)],
)
def test_breakdowns_are_recomputed_when_metrics_or_pings_arrive_after_report(
    spark, store, tmp_path, late, pinged_on
):
    tables = {
        "report_fetches": [
            make_fetch("tiers", days_ago(2), TIER_REPORT),
            make_fetch("affiliates", days_ago(2), make_affiliate_report(1)),
        ],
        "pings": [make_ping(pinged_on, application_id="a", tier_id=1, status_code=1)],
        "lead_metrics": [
            make_applicant({"Age": 30}, days_ago(2), application_id="a", affiliate_id=1)
        ],
    }
    for run_name, available_tables in {
        "early": tables | {late: []},
        "whole": tables,
    }.items():
        collection.collect_missing_days(
            store,
            SourceTables(spark, write_sources(tmp_path / run_name, **available_tables)),
            LAST_2_DAYS,
            EXAMPLE_SETTINGS,
        )
    assert rows(store["quality_by_tier"], "tier_id", "band", "result", "n") == [
        (1, "25-34", "Sold", 1)
    ]
    assert rows(store["quality_by_affiliate"], "affiliate_id", "band", "n") == [
        (1, "25-34", 1)
    ]


def test_payloads_are_parsed_once_per_run_for_all_three_quality_kinds(
    spark, store, tmp_path, monkeypatch
):
    original_read = collection.read_applicants
    parsed_row_counts = []

    def spy_read_applicants(lead_metrics, *metrics):
        parsed_row_counts.append(lead_metrics.count())
        return original_read(lead_metrics, *metrics)

    monkeypatch.setattr(collection, "read_applicants", spy_read_applicants)
    kinds = [
        "tiers",
        "affiliates",
        "quality",
        "quality_by_affiliate",
        "quality_by_tier",
    ]
    assert (
        collection.collect_missing_days(
            store,
            make_single_day_sources(spark, tmp_path / "sources"),
            LAST_2_DAYS,
            EXAMPLE_SETTINGS,
            kinds,
        )
        == []
    )
    assert parsed_row_counts == [3]
    assert [column(store[kind], "n") for kind in kinds[2:]] == [[2], [1], [2]]


def test_applicant_cache_adds_new_days_without_duplicates():
    metrics_df = source(
        "lead_metrics",
        [make_applicant({"Age": 30}, days_ago(offset)) for offset in (1, 2, 3)],
    )
    cache = collection.ParsedApplicantCache()
    for days in ([], [days_ago(2)], [days_ago(2), days_ago(1)], [days_ago(1)]):
        assert column(cache.on(metrics_df, days), "business_date") == days
