from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadlens import DateRange
from leadlens.jobs.warehouse import (
    Warehouse,
    build_aggregate_tables,
    build_base_tables,
    summarise_tables,
    write_validation_report,
)
from leadlens.operators import funnel, integrity, model
from leadlens.sources.guard import ColumnGuard
from tests.support import EXAMPLE_SETTINGS, at, column, make_df, only, rows, source

TIME_ZONE = EXAMPLE_SETTINGS.zone
MORNING = at("2026-10-13 22:00")


def event(stage_code, application_id="a", **columns):
    return {
        "stage_code": stage_code,
        "application_id": application_id,
        "affiliate_id": 1,
        "created_utc": MORNING,
        "loaded_utc": MORNING,
        **columns,
    }


def make_valid_tables():
    tables = {
        "stage_events": source(
            "stage_events", [event(stage) for stage in (1, 3, 4, 8, 9, 10, 11, 14)]
        ),
        "applications": source(
            "applications",
            [
                {
                    "application_id": "a",
                    "lead_id": "1",
                    "affiliate_id": 1,
                    "created_utc": MORNING,
                }
            ],
        ),
        "accepts": source("accepts", [{"application_id": "a", "created_utc": MORNING}]),
        "affiliates": source("affiliates", [{"name": "Partner"}]),
        "leads": source("leads", [{"created_utc": MORNING}]),
        "lender_tiers": source("lender_tiers", [{"lender_id": 1}]),
    }
    return {name: ColumnGuard().select(df) for name, df in tables.items()}


def run_integrity_checks(spark, staged_tables):
    base_tables = build_base_tables(spark, staged_tables, TIME_ZONE)
    return integrity.validate_model(
        spark,
        base_tables | build_aggregate_tables(base_tables, TIME_ZONE),
        staged_tables,
        EXAMPLE_SETTINGS.now_utc,
    )


def test_deduplication_applies_filter_to_earliest_loaded_record():
    early = at("2026-10-01")
    late = at("2026-10-02")
    old = at("2020-01-01")
    duplicate_events = [
        event(1, event_id=1, loaded_utc=early, created_utc=old),
        event(1, event_id=1, loaded_utc=late),
        event(2, event_id=2, loaded_utc=late, created_utc=old),
        event(3, event_id=2, loaded_utc=early),
    ]
    recent_df = model.deduplicate_events(
        source("stage_events", duplicate_events), model.created_since(early)
    )
    assert rows(recent_df, "event_id", "stage_code") == [(2, 3)]


def test_fact_stage_keeps_unknown_stages_with_null_labels():
    fact_df = model.fact_stage(
        source("stage_events", [event(11), event(0), event(None)]), TIME_ZONE
    )
    assert rows(fact_df, "event_id", "stage_label", "in_funnel", "date_key") == [
        (1, "offer_accepted", False, 20261014),
        (2, None, None, 20261014),
        (3, None, None, 20261014),
    ]


def test_loan_to_income_rounds_half_away_from_zero_and_is_null_when_undefined_or_overflowing():
    amounts = [
        (1, 20000),
        (-1, 20000),
        (2, 3),
        (5, 0),
        (None, 5),
        (99_999_999_999_999, 0.0001),
    ]
    applications_df = source(
        "applications",
        [{"loan_amount": loan, "monthly_income": income} for loan, income in amounts],
    )
    ratios = [
        ratio
        for _, ratio in rows(
            model.fact_application(applications_df, TIME_ZONE),
            "application_id",
            "loan_to_income",
        )
    ]
    assert ratios == [
        Decimal("0.0001"),
        Decimal("-0.0001"),
        Decimal("0.6667"),
        None,
        None,
        None,
    ]


def test_financial_year_starts_in_july_and_weeks_start_on_monday(spark):
    dim_date_df = model.dim_date(spark, DateRange(date(2026, 6, 30), date(2026, 7, 1)))
    assert rows(
        dim_date_df,
        "date_key",
        "financial_label",
        "financial_quarter",
        "day_of_week",
        "week_start",
    ) == [
        (20260630, "FY2026", 4, 2, date(2026, 6, 29)),
        (20260701, "FY2027", 1, 3, date(2026, 6, 29)),
    ]


def test_dim_affiliate_joins_group_names_from_lookup_table():
    affiliates_df = source("affiliates", [{"group_id": 5}, {"group_id": None}])
    joined_df = model.dim_affiliate(
        affiliates_df, make_df("group_id bigint, group_name string", [(5, "Group")])
    )
    assert rows(joined_df, "affiliate_id", "group_name") == [(1, "Group"), (2, None)]


def test_application_funnel_aggregates_only_journey_stages():
    events = [
        event(1, created_utc=at("2026-10-13 12:59:59.9"), affiliate_id=9),
        event(8, created_utc=at("2026-10-13 13:00:00.1")),
        event(10, created_utc=None),
        event(10, created_utc=None),
        event(15),
    ]
    journey = only(funnel.application_funnel(source("stage_events", events), TIME_ZONE))
    assert (
        journey.affiliate_id,
        journey.stage_events,
        journey.distinct_stages,
        journey.deepest_order,
    ) == (1, 4, 3, 90)
    assert (
        journey.journey_seconds,
        journey.date_key,
        journey.offer_count,
        journey.sell_never_completed,
    ) == (1, 20261013, 2, True)


def test_funnel_percentage_is_null_without_first_stage_and_can_exceed_100():
    events = [
        event(1),
        event(8),
        event(8),
        event(8, "b"),
        event(8, "c", affiliate_id=None),
    ]
    funnel_df = funnel.stage_funnel(source("stage_events", events), TIME_ZONE)
    assert rows(
        funnel_df, "affiliate_id", "stage_code", "stage_events", "pct_of_stage1"
    ) == [(None, 8, 1, None), (1, 1, 1, 100), (1, 8, 3, 200)]


def test_repeated_accept_increments_only_accept_events():
    tables = make_valid_tables()
    accepts_df = source(
        "accepts",
        [{"application_id": "a"}, {"application_id": "a"}, {"application_id": None}],
    )
    metrics = only(
        funnel.daily_performance(
            tables["applications"],
            accepts_df,
            model.dim_affiliate(tables["affiliates"]),
            TIME_ZONE,
        )
    )
    assert (
        metrics.applications,
        metrics.applications_sold,
        metrics.accept_events,
        metrics.sold_rate_pct,
    ) == (1, 1, 2, 100)


def test_build_is_idempotent_and_preserves_manually_added_stages(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build(make_valid_tables(), TIME_ZONE)
    first_summary = rows(summarise_tables(warehouse.register()))
    warehouse.merge_stages(
        make_df(
            model.dim_stage(spark).schema.toDDL(),
            [(1, "mistyped", 10, True), (18, "new", None, False)],
        )
    )
    warehouse.build(make_valid_tables(), TIME_ZONE)
    second_summary = rows(summarise_tables(warehouse.register()))
    assert set(first_summary) ^ set(second_summary) == {
        ("dim_stage", 17, None, None),
        ("dim_stage", 18, None, None),
    }
    assert column(
        spark.sql("SELECT * FROM dim_stage WHERE stage_code IN (1, 18)"), "stage_label"
    ) == ["new", "received"]


def test_incremental_refresh_after_failure_matches_full_build(spark, tmp_path):
    last_year = at("2025-06-01")
    june = at("2026-06-01")
    initial_events = [
        event(1, "done", created_utc=last_year),
        event(1, "resumed", created_utc=june),
        event(8, "resumed", created_utc=None),
        event(1, None),
    ]
    new_events = [
        event(9, "resumed"),
        event(1, "new"),
        event(8, None, created_utc=None),
        event(1, "done", event_id=1, loaded_utc=at("2027-01-01")),
    ]
    initial_tables, updated_tables = (
        make_valid_tables() | {"stage_events": source("stage_events", events)}
        for events in (initial_events, initial_events + new_events)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.refresh(initial_tables, TIME_ZONE)
    with pytest.raises(Exception, match="lost"):
        warehouse.refresh(
            updated_tables
            | {
                "leads": updated_tables["leads"].withColumn(
                    "city", F.raise_error("lost").cast("string")
                )
            },
            TIME_ZONE,
        )
    warehouse.refresh(updated_tables, TIME_ZONE)

    base_tables = build_base_tables(spark, updated_tables, TIME_ZONE)
    for name, expected_df in (
        base_tables | build_aggregate_tables(base_tables, TIME_ZONE)
    ).items():
        assert rows(warehouse[name], *expected_df.columns) == rows(expected_df)
    assert warehouse.table("fact_stage").unused_folders() == []
    for name in ("application_funnel", "stage_funnel"):
        assert not any(
            folder.endswith("202506")
            for folder in warehouse.table(name).unused_folders()
        )


def test_valid_model_passes_all_integrity_checks(spark, tmp_path):
    write_validation_report(
        run_integrity_checks(spark, make_valid_tables()), f"{tmp_path}/report"
    )
    report = only(spark.read.json(f"{tmp_path}/report"))
    assert (report.tally[0].passed, report.tally[0].failed) == (14, 0)
    assert [check.check_no for check in report.checks] == list(range(1, 15))


def test_invalid_source_data_fails_corresponding_checks(spark):
    stale_load_time = at("2026-10-13 03:59")
    invalid_tables = make_valid_tables() | {
        "stage_events": source(
            "stage_events",
            [
                event(stage, loaded_utc=stale_load_time)
                for stage in (1, 1, 4, 9, 10, 13, 99)
            ],
        ),
        "applications": source(
            "applications", [{"affiliate_id": 404}, {"created_utc": at("2001-01-01")}]
        ),
    }
    failed_df = run_integrity_checks(spark, invalid_tables).where(
        F.col("verdict") == "FAIL"
    )
    assert column(failed_df, "check_no") == [1, 2, 4, 5, 6, 7, 8, 9, 10, 13, 14]


@pytest.mark.parametrize(
    ("table", "damage", "failing"),
    [
        ("fact_stage", lambda df: df.where("stage_code != 14"), [3]),
        ("fact_stage", lambda df: df.withColumn("in_funnel", F.lit(True)), [12]),
        ("application_funnel", lambda df: df.drop("declined"), [10, 11]),
    ],
)
def test_invalid_model_table_fails_its_checks_without_blocking_others(
    spark, table, damage, failing
):
    staged_tables = make_valid_tables()
    tables = build_base_tables(spark, staged_tables, TIME_ZONE)
    tables |= build_aggregate_tables(tables, TIME_ZONE)
    results_df = integrity.validate_model(
        spark,
        tables | {table: damage(tables[table])},
        staged_tables,
        EXAMPLE_SETTINGS.now_utc,
    )
    assert column(results_df.where(F.col("verdict") == "FAIL"), "check_no") == failing
