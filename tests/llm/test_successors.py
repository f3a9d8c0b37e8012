"""Tests for pairing each document with its successor, using an in-memory sort as the reference."""

import zlib
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlens.llm import successors
from leadlens.llm.fingerprints import compare_with_edited, compare_with_next
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import make_df, rows

SKEWED_ROWS = [([None, 7, i**3 - 500][i % 3], f"text {i}") for i in range(900)]
EDGE_CASE_ROWS = [
    (1, None),
    (1, ""),
    (2, "twice"),
    (2, "twice"),
    (None, "no id"),
    (2**63 - 1, "é" * 500_000),
    (-(2**63), "x"),
]


@pytest.mark.parametrize(
    "given",
    [SKEWED_ROWS + EDGE_CASE_ROWS, EDGE_CASE_ROWS, [(None, None)], []],
    ids=["hot", "odd", "one", "none"],
)
def test_successors_match_in_memory_sort(given):
    def sort_key(doc):
        return doc[0] is None, doc[0] or 0, zlib.crc32(doc[1].encode()), doc[1]

    sorted_docs = sorted(((doc_id, text or "") for doc_id, text in given), key=sort_key)
    pairs = zip(sorted_docs, sorted_docs[1:] + sorted_docs[:1])
    expected = [
        (doc_id, text, len(text), next_text, len(next_text))
        for (doc_id, text), (_, next_text) in pairs
    ]
    conflicting_columns = dict.fromkeys(
        ["place", "own", "range", "lent", "size", "next_text"], F.lit("other")
    )
    result = successors.with_successor(
        make_df(DOCS_SCHEMA, given).withColumns(conflicting_columns).repartition(3),
        size=F.length("text"),
    )
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_null_and_duplicate_ids_do_not_skew_ranges():
    docs = make_df(DOCS_SCHEMA, SKEWED_ROWS)
    boundaries = successors._sample_range_boundaries(docs)
    range_sizes = Counter(
        bisect_right(boundaries, row.place)
        for row in docs.select(successors._sort_key()).collect()
    )
    assert max(range_sizes.values()) < len(SKEWED_ROWS) / 15


def test_tree_is_built_once_and_reused_for_both_comparisons():
    paired_df = compare_with_next(
        make_df(
            DOCS_SCHEMA, [(1, "a\nb"), (2, "a\nc"), (3, "a\nc"), (4, None)]
        ).repartition(2)
    )
    compared_df = compare_with_edited(
        paired_df.withColumn("edited_text", F.lit("a\nb"))
    )
    assert rows(compared_df, "doc_id", "near_next", "near_edited") == [
        (1, 0.5, 1),
        (2, 1, 0.5),
        (3, 0, 0.5),
        (4, 0, 0),
    ]
    assert (
        paired_df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    )
