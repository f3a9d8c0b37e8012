import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlens.llm import queries
from leadlens.llm.mixing import mix_sources, prose_ratio, repeat_documents, word_count
from tests.llm.corpus import VERY_LONG_TEXT, documents, with_conflicting_columns
from tests.support import make_df, rows

SIZED = "doc_id bigint, source string, size bigint, quality double"
WEIGHTS = "source string, weight double"


def reference_targets(sizes, weights, budget_ratio, max_epochs):
    """Compute per-source targets in exact fractions, iteratively redistributing any excess over the epoch cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining_budget = Fraction(budget_ratio) * sum(sizes.values()) - sum(
            capped.values()
        )
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped_weights
            if targets[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize("share", [0.3, 1.5, 2.9, 4])
def test_mix_matches_sequential_weighted_sampling_reference(share):
    rng = random.Random(5)
    weights = {"hot": 1, "a": 5, "b": 2, "tiny": 9, None: 3}
    sources = rng.choices(list(weights), [20, 6, 5, 1, 8], k=600)
    input_rows = [
        (n, source, rng.randint(0, 300), rng.uniform(0.1, 2))
        for n, source in enumerate(sources)
    ]
    docs_df = make_df(SIZED, input_rows)
    hashes = dict(
        rows(docs_df.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "size")))
    )
    sizes = Counter()
    for _, source, size, _ in input_rows:
        sizes[source] += size
    targets = reference_targets(sizes, weights, share, 3)
    cumulative_size = Counter()
    expected = {}

    def sampling_key(row):
        return (hashes[row[0]] % 2**64 / 2**64) ** (1 / row[3])

    for doc_id, source, size, _ in sorted(input_rows, key=sampling_key, reverse=True):
        epochs, remainder = divmod(targets[source], sizes[source])
        expected[doc_id] = epochs + (cumulative_size[source] + size / 2 < remainder)
        cumulative_size[source] += size

    actual = mix_sources(
        docs_df.repartition(5), make_df(WEIGHTS, weights.items()), share, 3, seed=7
    ).collect()
    assert {row.doc_id: row.copies for row in actual} == expected
    assert {row.source: row.target for row in actual} == pytest.approx(
        {s: float(t) for s, t in targets.items()}
    )
    assert all(
        row.taken == row.copies * row.size and row.source_size == sizes[row.source]
        for row in actual
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    pairs_df = spark.range(200_000).selectExpr(
        "id doc_id", "id div 2 source", "1 size", "1 + 2 * (id % 2) quality"
    )
    weights_df = spark.range(100_000).selectExpr("id source", "1 weight")
    copies_by_quality = dict(
        rows(mix_sources(pairs_df, weights_df, 0.5, 1).groupBy("quality").sum("copies"))
    )
    assert copies_by_quality[1] + copies_by_quality[3] == 100_000 and copies_by_quality[
        3
    ] / 100_000 == pytest.approx(0.75, abs=0.005)


def test_edge_case_rows_and_weights_get_expected_copy_counts():
    unrated = [
        (1, "a", 10, None),
        (2, "a", 10, 0),
        (3, "a", 10, math.nan),
        (4, "a", 10, -1),
    ]
    rated = [(5, "a", 10, 0.001), (5, "a", 10, 0.001), (None, "a", 20, 1)]
    excluded = [
        (6, "hollow", None, 1),
        (7, "hollow", -3, 1),
        (8, "unweighted", 40, 1),
        (9, "zero", 40, 1),
    ]
    weights_df = make_df(
        WEIGHTS,
        [
            ("a", 1),
            ("a", None),
            ("hollow", 5),
            ("zero", 0),
            ("zero", math.nan),
            ("absent", 7),
        ],
    )
    docs_df = with_conflicting_columns(
        make_df(SIZED, unrated + rated + excluded),
        "key",
        "pool",
        "weight",
        "copies",
        "epoch",
    )
    mixed_df = mix_sources(docs_df, weights_df, 0.75, 2)
    sampled_once = [(n, 1, 120) for n in (1, 2, 3, 4)]
    not_sampled = [(n, 0, 0) for n in (6, 7, 8, 9)]
    assert rows(mixed_df, "doc_id", "copies", "target") == [
        (None, 2, 120),
        *sampled_once,
        (5, 2, 120),
        (5, 2, 120),
        *not_sampled,
    ]
    assert set(rows(mixed_df, "key", "pool", "weight", "row")) == {("extra",) * 4}
    repeated_df = repeat_documents(mixed_df).where("doc_id > 3")
    assert rows(repeated_df, "doc_id", "epoch") == [
        (4, 0),
        (5, 0),
        (5, 0),
        (5, 1),
        (5, 1),
    ]


def test_empty_input_stays_empty_and_negative_budget_is_rejected():
    assert mix_sources(make_df(SIZED, []), make_df(WEIGHTS, []), 1, 1).collect() == []
    with pytest.raises(ValueError, match="finite"):
        mix_sources(make_df(SIZED, []), make_df(WEIGHTS, []), -1, 1)


def test_word_count_and_prose_ratio_use_full_text():
    metrics = (
        documents([None, "", " \t\v", "één two 34\n", VERY_LONG_TEXT])
        .select(word_count(), prose_ratio())
        .collect()
    )
    assert [size for size, _ in metrics] == [0, 0, 0, 2, len(VERY_LONG_TEXT.split())]
    assert [ratio for _, ratio in metrics[:4]] == pytest.approx([0, 0, 1, 8 / 11])


def test_source_mix_query_is_within_half_a_document_of_targets(spark, data):
    sizes_by_source = defaultdict(dict)
    for row in pq.read_table(f"{data}/documents.parquet").to_pylist():
        sizes_by_source[row["source"]][row["doc_id"]] = len(
            row["text"].encode().split()
        )
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted(sizes_by_source))
    }
    targets = reference_targets(
        {
            source: sum(doc_sizes.values())
            for source, doc_sizes in sizes_by_source.items()
        },
        weights,
        1.5,
        2,
    )
    actual = {row.doc_id: row for row in queries.source_mix(spark, data).collect()}
    for source, doc_sizes in sizes_by_source.items():
        assert all(
            actual[n].size == size and actual[n].taken in (0, size, 2 * size)
            for n, size in doc_sizes.items()
        )
        assert all(
            actual[n].target == pytest.approx(float(targets[source])) for n in doc_sizes
        )
        assert (
            abs(sum(actual[n].taken for n in doc_sizes) - targets[source])
            <= max(doc_sizes.values()) / 2
        )
