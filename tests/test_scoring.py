import random
from datetime import date

import pytest

from leadlens.jobs.scoring import score_sale_probability, score_expected_revenue
from leadlens.plans.quality import lead_sale_score, lead_value_score
from leadlens.plans.statements import load_statement
from tests.support import (
    make_applicant,
    assert_same_rows,
    connect_duckdb,
    only,
    make_ping,
    rows,
    source,
)

CUT, EARLIER = date(2026, 10, 1), date(2026, 9, 1)


def test_sale_scores_meet_auc_and_calibration_thresholds_on_holdout(
    spark, data, tmp_path
):
    scored_rows = lead_sale_score(spark, data, out_dir=str(tmp_path)).collect()
    sold_scores, declined_scores = (
        [row.score for row in scored_rows if row.sold is label]
        for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in sold_scores for neg in declined_scores
    ) / (len(sold_scores) * len(declined_scores))
    assert auc >= 0.75
    assert sum(sold_scores + declined_scores) == pytest.approx(
        len(sold_scores), abs=0.10 * len(sold_scores + declined_scores)
    )
    assert all(0 <= row.score <= 1 and row.business_date >= CUT for row in scored_rows)
    assert only(spark.read.json(f"{tmp_path}/quality")).area_under_roc == pytest.approx(
        auc, abs=0.01
    )


def test_value_scores_beat_training_mean_baseline_on_holdout(spark, data, tmp_path):
    revenues = (
        connect_duckdb(data).execute(load_statement("applicant_revenues")).fetchall()
    )
    train_revenues = [float(revenue) for _, day, revenue in revenues if day < CUT]
    scored_df = lead_value_score(spark, data, out_dir=str(tmp_path))
    assert_same_rows(
        scored_df.drop("expected_revenue").toArrow(),
        [row for row in revenues if row[1] >= CUT],
    )

    pairs = [
        (float(actual), predicted)
        for actual, predicted in rows(scored_df, "revenue", "expected_revenue")
    ]
    model_error = sum((actual - predicted) ** 2 for actual, predicted in pairs) ** 0.5
    baseline_error = (
        sum(
            (actual - sum(train_revenues) / len(train_revenues)) ** 2
            for actual, _ in pairs
        )
        ** 0.5
    )
    assert (
        model_error <= 0.97 * baseline_error
        and min(predicted for _, predicted in pairs) >= 0
    )
    eval_metrics = only(spark.read.json(f"{tmp_path}/quality"))
    assert eval_metrics.rmse / eval_metrics.baseline_rmse == pytest.approx(
        model_error / baseline_error
    )


def test_holdout_labels_do_not_leak_and_missing_or_invalid_features_are_scored(
    tmp_path,
):
    rng = random.Random(1)
    ages = [rng.randrange(18, 80) for _ in range(300)]
    train_applicants = [
        make_applicant(
            {"Age": age, "Result": "Sold" if rng.randrange(100) < age else "Decline"},
            EARLIER,
        )
        for age in ages
    ]
    holdout_features = [
        {"Age": 20},
        {"Age": 70},
        {"Age": 70},
        {},
        {"Age": "NaN", "EmploymentStatus": "never seen"},
    ]

    def score_holdout(label):
        holdout_applicants = [
            make_applicant(features | {"Result": label})
            for features in holdout_features
        ]
        scored_df = score_sale_probability(
            source("lead_metrics", train_applicants + holdout_applicants),
            CUT,
            f"{tmp_path}/{label}",
        )
        return [score for _, score in rows(scored_df, "metric_id", "score")]

    young_score, old_score, duplicate_old_score, *edge_case_scores = sold_scores = (
        score_holdout("Sold")
    )
    assert sold_scores == pytest.approx(score_holdout("Decline"))
    assert young_score < old_score == duplicate_old_score and all(
        0 < score < 1 for score in edge_case_scores
    )


def test_returns_default_scores_without_training_data(tmp_path):
    lead_metrics_df = source(
        "lead_metrics", [make_applicant({"Age": 30}, application_id="a")]
    )
    assert only(
        score_sale_probability(lead_metrics_df, CUT, f"{tmp_path}/sale")
    ).score == pytest.approx(0.5)
    pings_df = source("pings", [make_ping(CUT, application_id="a")])
    assert (
        only(
            score_expected_revenue(
                lead_metrics_df,
                source("applications"),
                pings_df,
                CUT,
                f"{tmp_path}/value",
            )
        ).expected_revenue
        == 0
    )


def test_applicant_tables_are_not_broadcast_despite_small_size_estimates(
    spark, small_data, tmp_path, spooled_plans
):
    plans = spooled_plans("leadlens.jobs.scoring.spooled")
    lead_value_score(spark, small_data, out_dir=str(tmp_path))
    (plan,) = plans
    assert plan.count("SortMergeJoin") == 3 and "Broadcast" not in plan
