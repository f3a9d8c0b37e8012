import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadlens.llm import near_dedup
from leadlens.llm.components import connected_components
from leadlens.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from leadlens.llm.shingles import MinHash
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, rows


def brute_force_clusters(texts, shingle_size):
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        }
        - {()}
        for tokens in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and cluster_ids[i] != cluster_ids[j]
            and 100 * len(a & b) >= 80 * len(a | b)
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for index in rng.sample(range(len(tokens)), num_edits):
        (tokens[index],) = words(rng, 1)
    return tokens


def test_groups_match_brute_force_pairwise_comparison(monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    rng = random.Random(3)
    original = words(rng, 100)
    passage = words(rng, 80)
    chain = [words(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    token_lists = [
        apply_random_edits(rng, original, rng.randrange(9)) for _ in range(200)
    ] + chain
    token_lists += [passage + words(rng, rng.randrange(5, 40)) for _ in range(100)]
    token_lists += [words(rng, rng.randrange(4)) for _ in range(100)]
    texts = [rng.choice(" \n\t").join(tokens) for tokens in token_lists] + [
        "Émile",
        "émile",
        "WORD",
        " word\n",
    ]
    rng.shuffle(texts)
    assert rows(
        find_near_duplicate_groups(documents(texts).repartition(5), MinHash(2))
    ) == brute_force_clusters(texts, 2)


def test_templated_pages_generate_few_candidate_comparisons(monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    rng = random.Random(4)
    original_meetings = near_dedup._meetings
    candidate_counts = []

    def spy_meetings(members):
        candidate_counts.append(original_meetings(members).count())
        return original_meetings(members)

    def make_page(num_unique_words):
        return template + [f"own{rng.getrandbits(60)}" for _ in range(num_unique_words)]

    monkeypatch.setattr(near_dedup, "_meetings", spy_meetings)
    template = words(rng, 101)
    pages = [make_page(rng.randint(21, 24)) for _ in range(600)] + [
        make_page(12),
        make_page(13),
        make_page(13),
        make_page(14),
        make_page(5),
    ]
    texts = [" ".join(tokens) for tokens in [*pages, pages[0] + ["more"], pages[1][1:]]]
    assert rows(
        find_near_duplicate_groups(documents(texts), MinHash(2))
    ) == brute_force_clusters(texts, 2)
    assert sum(candidate_counts) < 2 * len(texts)


def test_edge_case_rows_get_expected_groups():
    input_rows = EDGE_CASE_ROWS + [
        (7, "one\ttwo"),
        (8, VERY_LONG_TEXT + " more"),
        (None, "ONE two"),
        (9, ""),
    ]
    assert rows(
        find_near_duplicate_groups(
            with_conflicting_columns(make_df(DOCS_SCHEMA, input_rows), "kept")
        ),
        "doc_id",
        "component_id",
        "kept",
    ) == [
        (None, None, True),
        (None, None, True),
        (None, 4, False),
        (-5, -5, True),
        (1, 1, True),
        (2, 2, True),
        (3, 3, True),
        *[(4, 4, True)] * 3,
        (7, 4, False),
        (8, -5, False),
        (9, 9, True),
    ]


def test_dedup_keeps_one_row_per_group_and_preserves_columns():
    docs_df = with_conflicting_columns(
        make_df(DOCS_SCHEMA, EDGE_CASE_ROWS[:-1] + [(7, "one\ttwo")]),
        "row_key",
        "place",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == rows(
        make_df(DOCS_SCHEMA, set(EDGE_CASE_ROWS[:-1]))
    )


def test_empty_input_has_no_groups():
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_similarity_threshold_is_inclusive():
    left = pa.array(["a b c d", "a b c", None])
    right = pa.array(["a b c d e", "a b c d", ""])
    assert MinHash(shingle_words=1).confirmed(left, right).to_pylist() == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimate_corrects_for_random_bit_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    pairs = []
    for trial in range(40):
        for overlap in (0, 50, 90):
            texts = [
                " ".join(f"{trial}-{n}" for n in range(start, start + 100))
                for start in (0, 100 - overlap)
            ]
            pairs.append(
                (
                    overlap / (200 - overlap),
                    *minhash.sketches(pa.array(texts)).field("signature").to_pylist(),
                )
            )
    grouped_pairs = make_df(
        "truth double, a array<bigint>, b array<bigint>", pairs
    ).groupBy("truth")
    for true_jaccard, mean_estimate in grouped_pairs.agg(
        F.avg(minhash.estimate(F.col("a"), F.col("b")))
    ).collect():
        assert mean_estimate == pytest.approx(true_jaccard, abs=0.03)


def test_connected_components_resolves_long_chains_across_partitions():
    nodes = random.Random(5).sample(range(1, 400), 300)
    edges = [*pairwise(nodes[:200]), *pairwise(nodes[200:]), (0, 0)]
    expected = sorted(
        (node, min(component))
        for component in (nodes[:200], nodes[200:])
        for node in component
        if node != min(component)
    )
    assert (
        rows(
            connected_components(
                make_df("a bigint, b bigint", edges).repartition(8), links_per_task=40
            )
        )
        == expected
    )
