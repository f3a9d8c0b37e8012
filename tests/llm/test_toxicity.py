import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm.arrays import CsrMatrix
from leadlens.llm.block_max import BlockMaxIndex
from leadlens.llm.toxicity import STEM_LENGTHS, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    abusive,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import column, make_df, only

LABELS_SCHEMA = "doc_id bigint, toxic int"
TEXTS = [
    (abusive if doc_id % 5 == 0 else prose)(random.Random(doc_id), 10)
    for doc_id in range(600)
]


def train_model(**options):
    labels = make_df(
        LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    return train_toxicity_model(documents(TEXTS), labels, **options)


@pytest.fixture(scope="module")
def model():
    return train_model(select_terms=True)


def count_terms(text):
    tokens = text.replace(".", " ").split()
    return Counter(
        tokens
        + [
            f"{word[:length]}*"
            for word in tokens
            for length in STEM_LENGTHS
            if len(word) >= length
        ]
    )


def reference_tfidf_vectors(indexed_terms, weighting):
    """Return each text's L2-normalised TF-IDF vector over `indexed_terms`, as a dict."""
    counts_per_doc = [
        {term: n for term, n in count_terms(text).items() if term in indexed_terms}
        for text in TEXTS
    ]
    doc_freq = Counter(term for term_counts in counts_per_doc for term in term_counts)
    vectors = []
    for text, term_counts in zip(TEXTS, counts_per_doc):
        term_freq = {
            term: 1 + math.log(n) if weighting.sublinear else n
            for term, n in term_counts.items()
        }
        weights = {
            term: term_freq[term] * (1 + math.log(601 / (1 + doc_freq[term])))
            for term in term_counts
        }
        weights |= (
            {"all words": weighting.all_words * math.sqrt(len(text.split()))}
            if weights
            else {}
        )
        norm = math.hypot(*weights.values())
        vectors.append({term: weight / norm for term, weight in weights.items()})
    return vectors


def cosine(left, right):
    return sum(left[term] * right[term] for term in left.keys() & right.keys())


def test_default_model_ranks_all_examples_by_tfidf_over_full_vocabulary():
    default_model = train_model()
    assert (
        default_model.neighbours.weighting.all_words,
        len(default_model.neighbours.examples),
    ) == (0, 400)
    vectors = reference_tfidf_vectors(
        {term for text in TEXTS[:400] for term in count_terms(text)},
        default_model.neighbours.weighting,
    )
    for result in score_toxicity(
        documents(TEXTS).where("doc_id % 9 = 0"), default_model
    ).collect():
        nearest = sorted(
            (-cosine(vectors[result.doc_id], vectors[doc_id]), doc_id)
            for doc_id in range(400)
        )[:15]
        assert [neighbour.doc_id for neighbour in result.neighbours] == [
            doc_id for _, doc_id in nearest
        ]
        assert [neighbour.cosine for neighbour in result.neighbours] == pytest.approx(
            [-value for value, _ in nearest]
        )
    edge_case_results = score_toxicity(
        make_df(DOCS_SCHEMA, EDGE_CASE_ROWS), default_model
    ).collect()
    assert all(0 < row.score < 1 for row in edge_case_results) and (
        edge_case_results[0].neighbours,
        len(edge_case_results[-1].neighbours),
    ) == ([], 15)


def test_block_max_index_matches_brute_force_neighbours():
    rng = np.random.default_rng(13)
    dense = rng.integers(1, 4, (1200, 40)) * (rng.random((1200, 40)) < 0.06)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)

    def to_csr(matrix):
        row_indices, col_indices = np.nonzero(matrix)
        return CsrMatrix(
            np.searchsorted(row_indices, np.arange(len(matrix) + 1)),
            col_indices,
            matrix[row_indices, col_indices],
        )

    indexed_vectors = dense[np.argsort(dense[:1000].argmax(axis=1))]
    queries = dense[1000:]
    actual_indices, cosines = BlockMaxIndex(to_csr(indexed_vectors), 40).nearest(
        to_csr(queries), 7
    )
    exact_cosines = (queries @ indexed_vectors.T).round(12)
    expected_indices = np.argsort(-exact_cosines, axis=1, kind="stable")[:, :7]
    assert np.allclose(cosines, np.take_along_axis(exact_cosines, expected_indices, 1))
    assert (actual_indices == np.where(cosines > 0, expected_indices, -1)).all()


def test_classifies_held_out_texts_with_calibrated_scores(model):
    held_out_df = score_toxicity(documents(TEXTS).where("doc_id >= 400"), model)
    is_misclassified = (F.col("score") >= 0.7) != (F.col("doc_id") % 5 == 0)
    error_count, mean_score = held_out_df.agg(
        F.count_if(is_misclassified), F.avg("score")
    ).first()
    assert error_count == 0 and mean_score == pytest.approx(0.2, abs=0.02)


def test_reports_nearest_examples_by_corpus_wide_tfidf(model):
    indexed_terms = set(
        model.vocabulary.filter(model.neighbours.idf[:-1] > 0).to_pylist()
    )
    vectors = reference_tfidf_vectors(indexed_terms, model.neighbours.weighting)
    query = vectors[500]
    cosines = [cosine(query, example) for example in vectors[:400]]
    result = only(score_toxicity(documents([TEXTS[500]]), model))
    assert set(result.terms) == set(query) - {"all words"}
    assert [neighbour.cosine for neighbour in result.neighbours] == pytest.approx(
        sorted(cosines, reverse=True)[:15]
    )
    assert all(
        neighbour.toxic and neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
        for neighbour in result.neighbours
    )


def test_scores_all_edge_case_rows_without_truncation(model):
    input_rows = EDGE_CASE_ROWS + [(6, f"{VERY_LONG_TEXT} “VRAXING”,quolb!")]
    scored_rows = score_toxicity(
        with_conflicting_columns(make_df(DOCS_SCHEMA, input_rows), "score", "terms"),
        model,
    ).collect()
    assert [(row.doc_id, row.text, row.result) for row in scored_rows] == [
        (*row, "extra") for row in input_rows
    ]
    assert [row.score >= 0.7 for row in scored_rows] == [False] * len(
        EDGE_CASE_ROWS
    ) + [True]
    assert (scored_rows[0].score, scored_rows[0].neighbours) == (
        scored_rows[1].score,
        [],
    )


@pytest.mark.parametrize(
    ("labels", "high"),
    [([], False), ([(n, 1) for n in range(30)] + [(None, 0), (1, None)], True)],
)
def test_single_class_or_empty_labels_produce_constant_score(labels, high):
    docs = documents([*TEXTS[:30], None])
    constant_model = train_toxicity_model(
        docs, make_df(LABELS_SCHEMA, labels), select_terms=high
    )
    (score,) = set(column(score_toxicity(docs, constant_model), "score"))
    assert (score > 0.5) == high
    assert score_toxicity(documents([]), constant_model).collect() == []
