import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlens.llm.fingerprints import (
    ADDED,
    REMOVED,
    edits,
    with_merkle_tree,
    paragraph_similarity,
    build_merkle_tree,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows

LINES = [prose(random.Random(seed), 1) for seed in range(60)]


def compute_root_digest(text):
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += (leaf := digest("paragraph", line))
        if not line or leaf[0] in "01":
            sections.append("")
    return digest(
        "root", "".join(digest("section", leaves) for leaves in sections if leaves)
    )


def compare_text_pairs(*pairs):
    trees_df = make_df("old string, new string", pairs).select(
        build_merkle_tree("old").alias("a"), build_merkle_tree("new").alias("b")
    )
    results = trees_df.select(edits("a", "b"), paragraph_similarity("a", "b")).collect()
    return [
        ([(edit.side, edit.paragraph) for edit in changes], similarity)
        for changes, similarity in results
    ]


def test_root_digest_matches_reference_for_edge_case_rows():
    result_df = with_merkle_tree(
        with_conflicting_columns(make_df(DOCS_SCHEMA, EDGE_CASE_ROWS), "tree")
    )
    assert rows(result_df, "doc_id", "tree.root", "digest") == rows(
        make_df(
            "a bigint, b string, c string",
            [
                (doc_id, compute_root_digest(text), "extra")
                for doc_id, text in EDGE_CASE_ROWS
            ],
        )
    )


def test_roots_differ_unless_texts_are_equal():
    texts = ["a\nb", "a\nb", "b\na", "a\n\nb", "a\nb\n", "ab", "A\nb", "", None]
    assert (
        with_merkle_tree(documents(texts)).agg(F.count_distinct("tree.root")).first()[0]
        == 7
    )


def test_tree_diff_locates_edited_paragraphs():
    text = "\n".join(LINES)
    edited_text = "\n".join(
        [*LINES[:10], "new", *LINES[10:40], "rewritten", *LINES[41:]]
    )
    ((changes, similarity),) = compare_text_pairs((text, edited_text))
    assert changes == [(REMOVED, 40), (ADDED, 10), (ADDED, 41)]
    assert similarity == pytest.approx(
        1 - (len(LINES[40]) + 1 + 4 + 10) / (len(text) + len(edited_text) + 2)
    )


def test_similarity_counts_duplicates_and_ignores_reordering():
    assert compare_text_pairs(
        (None, ""), ("a", "b"), ("a\nb", "b\na"), ("a", "a\na\na"), ("", "é😀")
    ) == [
        ([], 1.0),
        ([(REMOVED, 0), (ADDED, 0)], 0.0),
        ([], 1.0),
        ([(ADDED, 1), (ADDED, 2)], 0.5),
        ([(REMOVED, 0), (ADDED, 0)], 0.0),
    ]


def test_detects_edit_at_end_of_very_long_text():
    assert compare_text_pairs((VERY_LONG_TEXT, VERY_LONG_TEXT + "!"))[0][0] == [
        (REMOVED, 11_999),
        (ADDED, 11_999),
    ]


def test_empty_input_stays_empty_and_plan_has_no_python_udf_or_shuffle(spark, capsys):
    assert with_merkle_tree(documents([])).isEmpty()
    with_merkle_tree(
        spark.range(3).select(F.col("id").cast("string").alias("text"))
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_similarity_and_edits_match_line_count_reference():
    rng = random.Random(9)
    line_pool = [*LINES[:12], "", ""]
    pairs = [
        ["\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(2)]
        for _ in range(200)
    ]
    for (old, new), (changes, similarity) in zip(
        pairs, compare_text_pairs(*map(tuple, pairs)), strict=True
    ):
        old_counts, new_counts = (Counter(text.split("\n")) for text in (old, new))
        common_chars = sum(
            len(line) + 1 for line in (old_counts & new_counts).elements()
        )
        assert similarity == pytest.approx(2 * common_chars / (len(old) + len(new) + 2))
        edit_counts = Counter(side for side, _ in changes)
        assert (edit_counts[REMOVED], edit_counts[ADDED]) == (
            (old_counts - new_counts).total(),
            (new_counts - old_counts).total(),
        )
