"""Check that every plan with an exact reference SQL query matches it on regular, dirty and empty tables."""

from datetime import date

import pytest

from leadlens.plans import get_all_plans
from leadlens.plans.collection import collect_ping_log, rebuild_store
from leadlens.plans.lenders import apply_mapping_edits, explain_lender_moves
from leadlens.plans.statements import load_statement, list_statement_files
from leadlens.plans.warehouse import build_star_schema
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_dirty_copy,
    write_sources,
)

PLANS = get_all_plans()
PLANS_WITH_SQL = [name for name in PLANS if name in list_statement_files()]
STORE_PLANS = """
    pings_by_pair ping_day_totals ping_status_mix ping_reach ping_league pair_drilldown pair_rolling_lines
    band_sold_rates expected_sold_rate quality_lift lender_demographics buyer_profile buyer_mix_shifts
    affiliate_scorecard affiliate_league affiliate_funnel report_funnel_steps source_days affiliate_trends
    paid_acquisition latest_daily_totals lender_daily lender_trends tier_totals tier_league tier_days lender_weeks
    tier_events norm_days day_vs_norm intraday_pace lender_movers mix_price_breakdown period_vs_norm
    pings_by_affiliate hourly_leads hourly_sales hourly_filtered buyer_digest tier_identity lender_identity day_figures
""".split()
WAREHOUSE_PLANS = """
    application_funnel stage_funnel daily_performance compare_sale_definitions dashboard_export daily_stage_counts
    daily_volume funnel_totals affiliate_summary stage_profile journey_paths
""".split()
CASES = [
    (name, dataset)
    for dataset in ("ordinary", "awkward", "empty")
    for name in PLANS_WITH_SQL
]
CASES += [(name, "store") for name in STORE_PLANS] + [
    (name, "warehouse") for name in WAREHOUSE_PLANS
]


@pytest.fixture(scope="module")
def folders(spark, data, small_data, tmp_path_factory):
    store_dir, warehouse_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("store", "warehouse")
    )
    build_star_schema(spark, data, out_dir=warehouse_dir)
    collect_ping_log(spark, data, out_dir=store_dir)
    rebuild_store(spark, data, out_dir=store_dir)
    apply_mapping_edits(spark, data, out_dir=store_dir)
    return {
        "ordinary": data,
        "awkward": write_dirty_copy(small_data, tmp_path_factory.mktemp("awkward")),
        "empty": write_sources(tmp_path_factory.mktemp("empty")),
        "store": store_dir,
        "warehouse": warehouse_dir,
    }


def test_explain_lender_moves_from_store_and_failed_filters_matches_sql(
    spark, folders, data, tmp_path
):
    moves_df = explain_lender_moves(
        spark, folders["store"], out_dir=str(tmp_path), failures_dir=data
    )
    assert_matches_sql(moves_df.toArrow(), load_statement("explained_moves"), data)
    document = spark.read.json(f"{tmp_path}/lender_moves").first()
    assert (
        len(document.moves),
        len(document.collection),
        len(document.tier_days) % 35,
    ) == (moves_df.count(), 9, 0)
    assert (
        document.entries
        and document.failed_filters
        and any(lender.company for lender in document.lenders)
    )


def test_reconcile_days_on_store_matches_sql_on_sources(spark, folders, data):
    reconciled_df = PLANS["reconcile_days"](spark, folders["store"], sources_dir=data)
    assert_matches_sql(reconciled_df.toArrow(), load_statement("reconcile_days"), data)


def test_review_date_range_matches_key_metrics_of_individual_reports(
    spark, folders, data
):
    september = {"days": 30, "last_day": date(2026, 9, 30)}
    review_df = PLANS["review_date_range"](spark, folders["store"])
    metric_queries = {
        "period_vs_norm": (
            "sold",
            "SELECT side, sum(sold) FROM {0} WHERE scope = 'total' GROUP BY side",
        ),
        "ping_reach": ("sold_value", "SELECT 'all', sold_value FROM {0}"),
        "quality_lift": (
            "max_lift",
            "SELECT metric, max(lift_points) FROM {0} GROUP BY metric",
        ),
        "affiliate_funnel": (
            "sold",
            "SELECT source, leads FROM {0} WHERE step = 'sold'",
        ),
        "affiliate_scorecard": (
            "quality_index",
            "SELECT place, quality_index FROM {0}",
        ),
        "tier_league": ("profit", "SELECT place, profit FROM {0}"),
        "lender_trends": (
            "acceptance",
            "SELECT lender_id, current_rate FROM {0} WHERE measure = 'acceptance'",
        ),
        "buyer_profile": (
            "bought",
            "SELECT DISTINCT buyer_id, bought FROM {0} WHERE scope = 'lender'",
        ),
    }
    for report, (metric, sql) in metric_queries.items():
        expected = spark.sql(
            sql.format("{report}"), report=PLANS[report](spark, data, **september)
        ).collect()
        actual = (
            review_df.where(f"report = '{report}' AND figure = '{metric}'")
            .select("subject", "amount")
            .toArrow()
        )
        assert expected
        assert_same_rows(
            actual,
            [(str(subject), amount and float(amount)) for subject, amount in expected],
        )


def test_plan_requiring_raw_rows_rejects_report_store(spark, folders):
    with pytest.raises(ValueError, match="is a report store"):
        PLANS["failed_filter_weeks"](spark, folders["store"])
