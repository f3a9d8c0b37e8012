"""Train on historical applicants to predict a new applicant's sale probability and expected revenue.

Both models are linear over hashed features. Each training pass returns fixed-size partial aggregates
regardless of the number of applicants, and values unseen in training need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.bands import (
    EMPLOYMENT_CATEGORIES,
    NUMERIC_METRICS,
    SPLIT_METRICS,
    UNKNOWN_ORDER,
    band_order,
)
from leadlens.functions.labels import DECLINED, SOLD, STATUS_LABELS, is_sold, lookup
from leadlens.functions.numbers import sum_money
from leadlens.functions.text import trim_to_null
from leadlens.operators.frames import salted_join, null_safe_not_in, union_by_name
from leadlens.session import create_local_df, spooled
from leadlens.sources.applicants import read_applicants
from leadlens.sources.exports import export
from leadlens.sources.payloads import parse_json_number, parse_json_text

NUM_HASH_FEATURES = 1024
# L2 regularisation strength, in rows: it stabilises small training sets and decays as the training set grows.
PRIOR_ROWS = 100
MAX_ITERATIONS = 20


def _bucketize_metrics(lead_metrics: DataFrame) -> DataFrame:
    """Return readable applicants with each numeric metric replaced by its band index."""
    return (
        read_applicants(lead_metrics, SPLIT_METRICS)
        .where("readable")
        .withColumns(
            {metric.name: parse_json_number(metric.name) for metric in NUMERIC_METRICS}
        )
        .withColumns(
            {metric.name: band_order(metric.name, metric) for metric in NUMERIC_METRICS}
        )
    )


def _metric_features() -> dict[str, Column]:
    """Build metric features. Each band index is both ordinal (for the trend) and categorical (for nonlinear effects)."""
    features = {
        metric.name: parse_json_text(metric.name) for metric in EMPLOYMENT_CATEGORIES
    }
    for metric in NUMERIC_METRICS:
        features[f"{metric.name}_band"] = F.col(metric.name).cast("string")
        features[f"{metric.name}_level"] = (
            F.nullif(metric.name, F.lit(UNKNOWN_ORDER)) - len(metric.edges) / 2
        )
    return features


def _application_features() -> dict[str, Column]:
    categories = {
        name: F.upper(trim_to_null(name))
        for name in ("state_code", "residential_status", "loan_purpose")
    }
    return categories | {
        name: F.floor(F.log2(name)).cast("string")
        for name in ("monthly_income", "loan_amount")
    }


def _build_examples(
    df: DataFrame,
    features: Mapping[str, Column],
    score_from: date,
    prior_labels: Iterable[float],
) -> DataFrame:
    """Build feature vectors, copying `target` to `label` only before `score_from` to prevent target leakage.

    `prior_labels` are added as synthetic rows without features, so a model can be fitted even with no history.
    """
    label = F.when(F.col("business_date") < score_from, F.col("target").cast("double"))
    input_df = df.withColumns({**features, "label": label})
    prior_df = create_local_df(
        df.sparkSession, [(prior,) for prior in prior_labels], "label double"
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=list(features), outputCol="features"
    )
    hashed_df = hasher.transform(union_by_name([input_df, prior_df]))
    return spooled(
        hashed_df.select("metric_id", "business_date", "target", "label", "features")
    )


def _fit_and_score(
    estimator: LogisticRegression | GeneralizedLinearRegression,
    examples: DataFrame,
    model_path: str,
) -> DataFrame:
    """Fit on the labelled examples, save the model, and score all examples with the reloaded model."""
    training_df = examples.dropna(subset="label")
    model = estimator.setRegParam(PRIOR_ROWS / training_df.count()).fit(training_df)
    model.save(model_path)
    return type(model).load(model_path).transform(examples)


def score_sale_probability(
    lead_metrics: DataFrame, score_from: date, folder: str
) -> DataFrame:
    """Predict each applicant's sale probability from `score_from` onward. Writes `model` and `quality`."""
    sold = lookup({STATUS_LABELS[SOLD]: True, STATUS_LABELS[DECLINED]: False}, "result")
    examples = _build_examples(
        _bucketize_metrics(lead_metrics).withColumn("target", sold),
        _metric_features(),
        score_from,
        (0.0, 1.0),
    )
    scored_df = (
        _fit_and_score(
            LogisticRegression(maxIter=MAX_ITERATIONS, tol=1e-4),
            examples,
            f"{folder}/model",
        )
        .where(F.col("business_date") >= score_from)
        .select(
            "metric_id",
            "business_date",
            F.col("target").alias("sold"),
            vector_to_array("probability")[1].alias("score"),
        )
    )

    labelled_df = scored_df.dropna(subset="sold").withColumn(
        "label", F.col("sold").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)
    evaluation_df = labelled_df.agg(
        F.count("*").alias("labelled_rows"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg("label").alias("share_sold"),
        F.avg("score").alias("mean_score"),
    )
    export(evaluation_df, f"{folder}/quality")
    return scored_df


def score_expected_revenue(
    lead_metrics: DataFrame,
    applications: DataFrame,
    pings: DataFrame,
    score_from: date,
    folder: str,
    excluded_lenders: Iterable[int] = (),
) -> DataFrame:
    """Predict each pinged applicant's expected revenue from `score_from` onward. Writes `model` and `quality`."""
    revenue = sum_money(
        "cost", is_sold() & null_safe_not_in("lender_id", excluded_lenders)
    )
    # Force a sort-merge join: both sides grow with traffic, so neither is safe to broadcast.
    application_df = applications.select(
        "application_id", *_application_features()
    ).hint("merge")
    revenue_df = (
        pings.groupBy("application_id")
        .agg(revenue.alias("target"))
        .join(application_df, "application_id", "left")
    )
    joined_df = salted_join(
        _bucketize_metrics(lead_metrics),
        revenue_df,
        ["application_id"],
        "metric_id",
        keyed=lead_metrics,
    )
    examples = _build_examples(
        joined_df, _metric_features() | _application_features(), score_from, (0.0,)
    )
    scored_df = (
        _fit_and_score(
            GeneralizedLinearRegression(family="gaussian"), examples, f"{folder}/model"
        )
        .where(F.col("business_date") >= score_from)
        .select(
            "metric_id",
            "business_date",
            F.col("target").alias("revenue"),
            F.greatest("prediction", F.lit(0.0)).alias("expected_revenue"),
        )
    )

    def compute_rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("revenue")) ** 2))

    training_mean = (
        examples.where(F.col("business_date") < score_from).agg(F.avg("label")).scalar()
    )
    evaluation_df = scored_df.withColumn("training_mean", training_mean).agg(
        F.count("*").alias("scored_rows"),
        compute_rmse("expected_revenue").alias("rmse"),
        compute_rmse("training_mean").alias("baseline_rmse"),
    )
    export(evaluation_df, f"{folder}/quality")
    return scored_df
