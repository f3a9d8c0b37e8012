import pytest

from leadlens.cli import main
from leadlens.jobs.staging import WAREHOUSE_PLAN, parse_plan
from leadlens.jobs.store import ReportStore
from leadlens.jobs.warehouse import Warehouse
from leadlens.operators.comparisons import DayComparison, HourlyPingData
from leadlens.plans import get_all_plans
from leadlens.plans.collection import collect_lead_quality
from leadlens.plans.lenders import tier_days
from leadlens.plans.norms import day_vs_norm
from leadlens.plans.pings import ping_day_totals
from leadlens.plans.warehouse import stage_funnel
from leadlens.streaming import views
from tests.support import (
    EXAMPLE_SETTINGS,
    EXAMPLES_DIR,
    make_applicant,
    at,
    rows,
    write_sources,
)


def test_example_configs_pin_current_time_and_match_warehouse_plan():
    assert EXAMPLE_SETTINGS.now_utc == at("2026-10-14 04:00")
    assert parse_plan((EXAMPLES_DIR / "staging.toml").read_text()) == list(
        WAREHOUSE_PLAN
    )


def test_list_prints_every_plan(capsys):
    assert main(["list"]) == 0
    output = capsys.readouterr().out
    assert all(f"  {name} " in output for name in get_all_plans())


def test_run_executes_plan_with_settings_and_options(spark, small_data, tmp_path):
    options = [
        "--settings",
        str(EXAMPLES_DIR / "settings.toml"),
        "--set",
        "days=7",
        "--set",
        "tier_ids=[100, 104]",
    ]
    assert (
        main(
            [
                "run",
                "tier_days",
                "--data",
                small_data,
                "--result",
                f"{tmp_path}/result",
                *options,
            ]
        )
        == 0
    )
    assert (
        rows(spark.read.parquet(f"{tmp_path}/result"))
        == rows(tier_days(spark, small_data, days=7, tier_ids=[100, 104]))
        != []
    )


@pytest.mark.parametrize(
    ("option", "complaint"),
    [
        ("weeks=2", "does not take weeks"),
        ("days=week", "type int"),
        ("tier_ids=7", "type Sequence"),
    ],
)
def test_run_rejects_invalid_plan_option(small_data, capsys, option, complaint):
    assert main(["run", "tier_days", "--data", small_data, "--set", option]) == 2
    assert complaint in capsys.readouterr().err


def test_collect_fails_for_missing_source_but_not_for_days_without_input(
    spark, small_data, tmp_path
):
    args = [
        "collect",
        "--store",
        f"{tmp_path}/store",
        "--only",
        "quality",
        "--redo-days",
        "1",
        "--days",
        "60",
    ]
    args += ["--settings", str(EXAMPLES_DIR / "settings.toml")]
    assert main([*args, "--data", small_data]) == 0
    assert main([*args, "--data", f"{tmp_path}/nowhere"]) == 1


@pytest.mark.parametrize(
    ("table", "column", "code"),
    [("leads", "lead_id", 0), ("absent", "lead_id", 1), ("leads", "email", 2)],
)
def test_extract_exit_code_distinguishes_failed_table_from_rejected_plan(
    small_data, tmp_path, table, column, code
):
    plan_path = tmp_path / "plan.toml"
    plan_path.write_text(f'[[table]]\nsource = "{table}"\ncolumns = ["{column}"]')
    assert (
        main(
            [
                "extract",
                str(plan_path),
                "--source",
                small_data,
                "--staging",
                f"{tmp_path}/staging",
            ]
        )
        == code
    )


def test_warehouse_builds_from_staging_and_exits_nonzero_on_failed_check(
    spark, small_data, tmp_path
):
    settings_args = ["--settings", str(EXAMPLES_DIR / "settings.toml")]
    staging_args = ["--staging", f"{tmp_path}/staging"]
    assert (
        main(
            [
                "extract",
                str(EXAMPLES_DIR / "staging.toml"),
                "--source",
                small_data,
                *staging_args,
                *settings_args,
            ]
        )
        == 0
    )
    assert (
        main(["warehouse", "--out", f"{tmp_path}/model", *staging_args, *settings_args])
        == 1
    )
    assert rows(Warehouse(spark, f"{tmp_path}/model")["stage_funnel"]) == rows(
        stage_funnel(spark, small_data)
    )


def test_day_comparison_from_streaming_tables_matches_batch_result(
    spark, small_data, tmp_path
):
    spark.read.parquet(f"{small_data}/pings.parquet").write.parquet(
        f"{tmp_path}/landing"
    )
    live_dfs = []
    for table in ("hourly_leads", "hourly_sales", "day_marks"):
        assert (
            main(
                [
                    "stream",
                    table,
                    "--landing",
                    f"{tmp_path}/landing",
                    "--out",
                    f"{tmp_path}/{table}",
                ]
            )
            == 0
        )
        live_dfs.append(getattr(views, table)(f"{tmp_path}/{table}").read(spark))
    comparison_df = DayComparison(
        HourlyPingData(*live_dfs), EXAMPLE_SETTINGS.today, EXAMPLE_SETTINGS
    ).by_hour()
    assert rows(comparison_df) == rows(day_vs_norm(spark, small_data, traffic="all"))


def test_unpack_converts_landing_json_to_source_table(spark, tmp_path):
    partition_dir = tmp_path / "landing" / "business_date=2026-10-13"
    partition_dir.mkdir(parents=True)
    # The second document is deliberately truncated.
    (partition_dir / "pings.json").write_text(
        '[{"Id":1,"LeadId":"a"},{"Id":2,"LeadId":"a"}]\n[{"Id":3'
    )
    assert (
        main(
            [
                "unpack",
                "--landing",
                f"{tmp_path}/landing",
                "--out",
                f"{tmp_path}/sources",
            ]
        )
        == 1
    )
    assert rows(ping_day_totals(spark, f"{tmp_path}/sources")) == [
        (EXAMPLE_SETTINGS.yesterday, 2, 1, 0)
    ]


def test_repair_updates_store_in_place(spark, tmp_path):
    args = [
        "repair",
        "--store",
        f"{tmp_path}/store",
        "--rename-metric",
        "Age",
        "ApplicantAge",
    ]
    assert main(args) == 2
    sources_path = write_sources(
        tmp_path / "sources", lead_metrics=[make_applicant({"Age": 30})]
    )
    collect_lead_quality(spark, sources_path, f"{tmp_path}/store")
    assert main(args) == 0
    assert rows(ReportStore(spark, f"{tmp_path}/store")["quality"], "metric", "n") == [
        ("ApplicantAge", 1)
    ]
