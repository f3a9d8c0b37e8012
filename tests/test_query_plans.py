"""Tests for the physical plan properties that jobs need in order to scale to 1000x the data."""

import re

import pytest

from leadlens.functions.bands import NUMERIC_METRICS
from leadlens.plans import get_all_plans
from leadlens.plans.feeds import SourceFeeds
from tests.support import LAST_30_DAYS

PLANS = get_all_plans()


@pytest.fixture
def explained(spark, small_data, capsys):
    def explain(name: str) -> str:
        PLANS[name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    scans = [
        block
        for block in plan.split("\n\n")
        if "Scan parquet" in block and f"{table}.parquet" in block
    ]
    assert scans
    return scans


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        (
            "tier_league",
            "report_fetches",
            "GreaterThanOrEqual(business_date,2026-09-14)",
        ),
        ("affiliate_funnel", "report_fetches", "EqualTo(purpose,daily)"),
        ("ping_reach", "pings", "LessThanOrEqual(business_date,2026-10-13)"),
        (
            "lender_demographics",
            "lead_metrics",
            "GreaterThanOrEqual(business_date,2026-09-14)",
        ),
        ("failed_filter_weeks", "failed_filters", "GreaterThanOrEqual(created_utc"),
        ("daily_stage_counts", "stage_events", "GreaterThanOrEqual("),
        ("day_vs_norm", "pings", "In(business_date"),
    ],
)
def test_filters_are_pushed_down_to_every_scan(explained, name, table, pushed):
    assert all(pushed in scan for scan in find_table_scans(explained(name), table))


@pytest.mark.parametrize(
    ("name", "table", "unread"),
    [
        ("custom_field_profile", "custom_values", "field_value"),
        ("fact_application", "applications", "date_of_birth"),
        ("ping_league", "pings", "application_id"),
        ("daily_performance", "affiliates", "password"),
    ],
)
def test_unused_columns_are_pruned(explained, name, table, unread):
    assert not any(unread in scan for scan in find_table_scans(explained(name), table))


@pytest.mark.parametrize("name", ["tier_league", "collection_health", "json_shape"])
def test_json_payload_is_parsed_once(explained, name):
    assert explained(name).count("from_json(") == 1


@pytest.mark.parametrize("name", ["fact_stage", "tier_league"])
def test_rows_are_partially_deduplicated_before_shuffle(explained, name):
    assert re.search(r"row_number\(\), 1, Partial", explained(name))


@pytest.mark.parametrize(
    "name",
    [
        "norm_days",
        "period_vs_norm",
        "pair_rolling_lines",
        "source_days",
        "verify_additivity",
        "collection_health",
        "mix_price_breakdown",
        "signin_failure_bursts",
        "key_candidates",
        "json_shape",
    ],
)
def test_grid_and_range_plans_avoid_cross_joins_and_python_udfs(explained, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|InArrow", explained(name)
    )


def test_bands_are_exploded_after_join_and_pings_are_filtered_before_shuffle(
    spark, small_data, capsys
):
    feeds = SourceFeeds(spark, small_data)
    feeds.quality_by_tier(
        LAST_30_DAYS, feeds.tier_rows("processed"), NUMERIC_METRICS
    ).explain()
    plan = capsys.readouterr().out
    plan_nodes = re.findall(
        r"posexplode|SortMergeJoin \[application_id|BroadcastHashJoin .*LeftSemi", plan
    )
    assert [node.split()[0] for node in plan_nodes] == [
        "posexplode",
        "SortMergeJoin",
        "BroadcastHashJoin",
    ]
