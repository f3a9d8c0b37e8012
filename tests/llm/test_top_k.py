import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm.top_k import quantise, top_k_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, only, rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_pruning_matches_brute_force_across_blocks(spread):
    rng = np.random.default_rng(4)
    matrix = (
        rng.normal(size=(900, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(3, spread, (900, 1))
    )
    matrix[::3], matrix[20] = matrix[0], 0
    input_rows = list(enumerate(matrix.astype(int).tolist()))
    result = top_k_inner_products(
        make_df(VECTORS_SCHEMA, input_rows[::20]),
        make_df(VECTORS_SCHEMA, input_rows),
        10,
        group_rows=16,
        block_rows=300,
    )
    assert rows(result) == brute_force_top_k(input_rows[::20], input_rows, 10)


def test_prunes_most_pairs_when_vector_norms_vary(spark):
    rng = np.random.default_rng(5)
    scored_pair_count = spark.sparkContext.accumulator(0)
    input_rows = list(
        enumerate(
            (rng.normal(size=(6000, 8)) * rng.lognormal(4, 1, (6000, 1)))
            .astype(int)
            .tolist()
        )
    )
    result = top_k_inner_products(
        make_df(VECTORS_SCHEMA, input_rows[::200]),
        make_df(VECTORS_SCHEMA, input_rows),
        block_rows=40,
        scored=scored_pair_count,
    )
    assert rows(result) == brute_force_top_k(input_rows[::200], input_rows, 10)
    assert 30 * 10 < scored_pair_count.value < 0.02 * 30 * 6000


def test_skips_invalid_vectors_and_keeps_duplicates():
    valid_rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [-3]),
        (3, []),
        (4, [1, 1, 5]),
        (5, [2_000_000_001, 1]),
        (6, [-2 * 10**9]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None])]
    vectors = with_conflicting_columns(
        make_df(VECTORS_SCHEMA, valid_rows + invalid_rows), "length", "score", "block"
    )
    assert rows(
        top_k_inner_products(vectors, vectors, block_rows=2)
    ) == brute_force_top_k(valid_rows, valid_rows, 10)


def test_handles_large_norm_vector_as_query_and_candidate():
    input_rows = [(1, [1, 0]), (2, [-1, 1]), (3, [0, 0]), (9, [2**62, 1])]
    vectors = make_df(VECTORS_SCHEMA, input_rows)
    assert rows(
        top_k_inner_products(vectors, vectors, 2, block_rows=3)
    ) == brute_force_top_k(input_rows, input_rows, 2)


def test_raises_on_potential_score_overflow():
    with pytest.raises(Exception, match="vectors 1 and 9 may not fit into 64 bits"):
        top_k_inner_products(
            make_df(VECTORS_SCHEMA, [(1, [2, 1])]),
            make_df(VECTORS_SCHEMA, [(9, [2**62, 0])]),
        ).collect()


def test_empty_queries_or_candidates_return_no_rows():
    non_empty_df = make_df(VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_df(VECTORS_SCHEMA, [])
    assert (
        top_k_inner_products(non_empty_df, empty_df).collect()
        == top_k_inner_products(empty_df, non_empty_df).collect()
        == []
    )


def test_quantise_rounds_down_and_maps_non_finite_values_to_null():
    vectors = make_df(
        "v array<float>", [([0.5, -0.0001, float("nan"), float("-inf"), None],)]
    )
    assert only(vectors.select(quantise(F.col("v"), 1024)))[0] == [
        512,
        -1,
        None,
        None,
        None,
    ]
