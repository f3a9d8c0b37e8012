import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm.arrays import CsrMatrix
from leadlens.llm.frames import sample_labelled_documents
from leadlens.llm.quality import OrdinalModel, score_quality, train_quality_model
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    junk,
    with_conflicting_columns,
)
from tests.support import make_df, rows

RATINGS_SCHEMA = "doc_id bigint, quality int"
# Fraction of corrupted words for each quality grade.
GRADES = {0: 0.9, 1: 0.5, 3: 0.15, 4: 0.0}


@pytest.fixture(scope="module")
def rated():
    rng = random.Random(9)
    graded_rows = [
        (n, junk(rng, 14, GRADES[grade]), grade)
        for n, grade in enumerate(rng.choices([*GRADES], k=600))
    ]
    return make_df(f"{DOCS_SCHEMA}, quality int", graded_rows)


@pytest.fixture(scope="module")
def model(rated):
    return train_quality_model(rated, rated.where("doc_id < 400"))


def test_model_predicts_held_out_grades_with_ordered_thresholds(rated, model):
    assert list(model.grades) == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    held_out_df = score_quality(rated.where("doc_id >= 400"), model, min_grade=3)
    mae_expr = F.avg(F.abs(F.col("expected_grade") - F.col("quality")))
    mae, accuracy = held_out_df.agg(
        mae_expr, F.avg((F.col("kept") == (F.col("quality") >= 3)).cast("int"))
    ).first()
    assert mae < 0.25 and accuracy > 0.97


def test_scores_all_edge_case_rows(model):
    scored = score_quality(
        with_conflicting_columns(make_df(DOCS_SCHEMA, EDGE_CASE_ROWS), "kept"), model
    ).collect()
    assert [(row.doc_id, row.text, row.result) for row in scored] == [
        (*row, "extra") for row in EDGE_CASE_ROWS
    ]
    assert all(
        0 <= row.expected_grade <= 4 and row.kept == (row.tail_probability >= 0.5)
        for row in scored
    )
    assert (
        scored[0].expected_grade == scored[1].expected_grade
        and scored[3] == scored[4]
        and scored[-1].kept
    )


def test_min_probability_is_inclusive_and_grade_above_max_has_zero_probability(model):
    docs_df = documents(["some words"])
    assert rows(
        score_quality(docs_df, model, min_grade=0, min_probability=1), "kept"
    ) == [(True,)]
    assert rows(score_quality(docs_df, model, min_grade=5), "tail_probability") == [
        (0.0,)
    ]


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, True)), ([(0, 0), (1, None), (None, 1)], (0.0, False))],
)
def test_too_few_grades_give_a_constant_model(ratings, expected):
    docs_df = documents(["a", None])
    constant_model = train_quality_model(docs_df, make_df(RATINGS_SCHEMA, ratings))
    assert (
        rows(score_quality(docs_df, constant_model), "expected_grade", "kept")
        == [expected] * 2
    )
    assert score_quality(documents([]), constant_model).collect() == []


def test_training_sample_is_bounded_and_deduplicated(rated):
    docs_df = make_df(
        DOCS_SCHEMA, [(1, "b"), (1, "a"), (2, "a"), (3, None), (None, "c")]
    )
    ratings_df = make_df(
        RATINGS_SCHEMA, [(1, 0), (1, 2), (2, 2), (3, 1), (4, 1), (None, 1)]
    )
    assert rows(
        sample_labelled_documents(docs_df, ratings_df, "quality", 3),
        "doc_id",
        "label",
        "text",
    ) == [(1, 2, "a"), (3, 1, "")]
    assert sample_labelled_documents(rated, rated, "quality", 50).count() == 50


def test_fit_minimises_reference_negative_log_likelihood():
    rng = np.random.default_rng(2)
    inputs = rng.random((80, 3))
    levels = np.digitize(inputs @ [4, -3, 1] + rng.logistic(size=80), [0, 1, 2.5])
    features = CsrMatrix(
        np.arange(0, 241, 3), np.tile(np.arange(3), 80), inputs.ravel()
    )
    fitted = OrdinalModel.fit(features, np.array(list(GRADES))[levels], penalty=0.5)

    def tail_probs(params, row):
        return [
            1,
            *[
                1 / (1 + math.exp(threshold - row @ params[:3]))
                for threshold in params[3:]
            ],
            0,
        ]

    def loss(params):
        likelihoods = [
            tail_probs(params, row)[level] - tail_probs(params, row)[level + 1]
            for row, level in zip(inputs, levels)
        ]
        return 0.25 * params[:3] @ params[:3] - sum(map(math.log, likelihoods))

    fitted_params = np.append(fitted.weights[:3], fitted.thresholds)
    assert (
        max(
            abs(loss(fitted_params + delta) - loss(fitted_params - delta)) / 2e-5
            for delta in 1e-5 * np.eye(6)
        )
        < 0.05
    )
    assert all(
        loss(fitted_params + delta) > loss(fitted_params)
        for delta in rng.normal(0, 0.05, (50, 6))
    )
    assert np.allclose(
        fitted.at_least(features),
        [tail_probs(fitted_params, row)[:-1] for row in inputs],
    )
