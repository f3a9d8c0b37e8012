import os
import random
import re
import time
from itertools import accumulate, groupby, pairwise

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import cut_repeated_passages
from leadlens.llm.queries import deduplicated_texts
from leadlens.llm.repeats import remove_duplicate_passages
from leadlens.session import SHUFFLE_CLEANUP_SETTING, spooled
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, rows


def remove_repeats_and_check_spans(texts, **options):
    """Return the deduplicated texts, asserting that the reported spans match exactly what was removed."""
    results = rows(
        remove_duplicate_passages(documents(texts).repartition(3), **options),
        "doc_id",
        "text",
        "removed",
    )
    for doc_id, deduped_text, removed in results:
        removed_offsets = {
            offset for start, end, _ in removed for offset in range(start, end)
        }
        assert deduped_text == "".join(
            char
            for offset, char in enumerate(texts[doc_id])
            if offset not in removed_offsets
        )
    return [deduped_text for _, deduped_text, _ in results]


def test_keeps_only_first_occurrence_of_each_line():
    rng = random.Random(10)
    line_pool = [words(rng, rng.randint(1, 4)) for _ in range(300)]
    texts = [
        "\n".join(
            rng.choice([" ", " \t"]).join(line)
            for line in rng.choices(line_pool, k=rng.randrange(9))
        )
        for _ in range(150)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append([])
        for line in text.splitlines():
            if tuple(line.split()) not in seen:
                seen.add(tuple(line.split()))
                expected[-1].append(line)
    assert [
        text.splitlines()
        for text in remove_repeats_and_check_spans(texts, unit="line", min_words=1)
    ] == expected


def test_paragraph_matching_ignores_case_and_line_breaks():
    texts = ["One two\nthree\n\nfour", "né 😀\n\none TWO three\n\nthree"]
    assert remove_repeats_and_check_spans(texts, unit="paragraph", min_words=1) == [
        texts[0],
        "né 😀\n\nthree",
    ]


def test_removes_passage_within_line_and_keeps_short_boilerplate():
    rng = random.Random(11)
    passage = prose(rng, 8)
    unique_texts = [prose(rng, 3) for _ in range(7)]
    texts = [
        f"{unique_texts[0]} {passage}\nAll rights reserved.",
        f"{unique_texts[1]} {passage} {unique_texts[2]}",
        f"{unique_texts[3]} {passage}\n{unique_texts[4]}",
        f"{unique_texts[5]}\nAll rights reserved.",
        f"half a sentence {passage} {unique_texts[6]}",
    ]
    assert remove_repeats_and_check_spans(texts) == [
        texts[0],
        f"{unique_texts[1]} {unique_texts[2]}",
        f"{unique_texts[3]} \n{unique_texts[4]}",
        texts[3],
        f"half a sentence {unique_texts[6]}",
    ]


def test_removes_duplicate_passage_without_punctuation():
    rng = random.Random(12)
    passage = words(rng, 100)
    first, second = remove_repeats_and_check_spans(
        [" ".join(words(rng, 40) + passage + words(rng, 40)) for _ in range(2)]
    )
    assert " ".join(passage) in first and len(second.split()) == 80


def brute_force_remove_repeats(texts, window_size):
    """Return each text's words, excluding those in any previously seen n-gram of `window_size` words."""
    seen, deduped = set(), []
    for tokens in map(str.split, texts):
        removed_positions = set()
        for start in range(len(tokens) - window_size + 1):
            ngram = tuple(tokens[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduped.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in removed_positions
            ]
        )
    return deduped


@pytest.mark.parametrize("min_words", [25, 51])
def test_fully_removes_passages_that_start_and_end_mid_sentence(min_words):
    rng, texts = random.Random(13), []
    for length in [*range(51, 66)] * 4:
        passage = words(rng, length)
        for position in range(rng.randint(12, 15), length - 1, rng.randint(14, 22)):
            passage[position] += "."
        for _ in range(3):
            unique_words = [f"{word}{len(texts)}" for word in words(rng, 6)]
            texts.append(" ".join(unique_words[:3] + passage + unique_words[3:]) + ".")
    rng.shuffle(texts)
    assert [
        text.split()
        for text in remove_repeats_and_check_spans(texts, min_words=min_words)
    ] == brute_force_remove_repeats(texts, 51)


def test_passage_match_requires_min_words_but_no_shared_unit():
    rng = random.Random(16)
    long_enough, too_short, repeated_in_doc = (
        " ".join(words(rng, count)) for count in (25, 24, 25)
    )
    texts = [
        f"a {long_enough} b {too_short} c",
        f"d {long_enough} e {too_short} f".replace(" ", "\n"),
        f"g {repeated_in_doc} h {repeated_in_doc} i",
    ]
    assert [
        text.split() for text in remove_repeats_and_check_spans(texts)
    ] == brute_force_remove_repeats(texts, 25)


def test_query_and_pipeline_deduplicate_short_lines(spark, tmp_path):
    docs = documents(
        [
            "One. Thanks.\nShare this",
            "share  THIS\ntwo\ntwo\nThanks.",
            "Three. Share this",
        ]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (0, "One. Thanks.\nShare this"),
        (1, "two\nThanks."),
        (2, "Three. Share this"),
    ]
    assert rows(deduplicated_texts(spark, str(tmp_path)), "doc_id", "text") == expected
    assert rows(cut_repeated_passages(spark, docs, str(tmp_path))) == expected


def test_combined_line_and_passage_deduplication_matches_brute_force(spark, tmp_path):
    rng = random.Random(17)
    passage_pool = [prose(rng, i % 5 + 1) for i in range(90)]

    def make_line():
        return rng.choice(["{0}", "{0}", "own{1} {0} own{1}."]).format(
            rng.choice(passage_pool), rng.getrandbits(60)
        )

    def find_duplicate_positions(kind, tokens, spans):
        positions = set()
        for start, end in spans:
            positions.update(
                range(start, end) if (kind, *tokens[start:end]) in seen else ()
            )
            seen.add((kind, *tokens[start:end]))
        return positions

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 6))) for _ in range(120)
    ]
    seen, expected = set(), []
    for text in texts:
        tokens = text.split()
        line_spans, sentence_spans = (
            pairwise(accumulate([0] + [len(unit.split()) for unit in text.split(sep)]))
            for sep in "\n."
        )
        duplicate_positions = find_duplicate_positions(
            "sentence", tokens, sentence_spans
        )
        duplicate_positions |= find_duplicate_positions(
            "window", tokens, [(i, i + 25) for i in range(len(tokens) - 24)]
        )
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(tokens)), duplicate_positions.__contains__
            )
            if is_duplicate
        ]
        removed_positions = find_duplicate_positions("line", tokens, line_spans).union(
            *[run for run in runs if len(run) >= 25]
        )
        expected.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in removed_positions
            ]
        )
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    results = rows(
        deduplicated_texts(spark, str(tmp_path)), "doc_id", "text", "removed"
    )
    assert [deduped_text.split() for _, deduped_text, _ in results] == expected
    kinds = {
        (kind, len(texts[doc_id][start:end].split()) >= 25)
        for doc_id, _, removed in results
        for start, end, kind in removed
    }
    assert kinds == {("line", False), ("passage", True)}


def test_removes_every_duplicate_51_gram_in_supplied_documents(spark, data):
    texts = (
        pq.read_table(f"{data}/documents.parquet").sort_by("doc_id")["text"].to_pylist()
    )
    results = rows(deduplicated_texts(spark, data), "doc_id", "removed")
    seen = set()
    duplicate_count = 0
    for text, (_, removed) in zip(texts, results, strict=True):
        matches = list(re.finditer(r"\S+", text, re.ASCII))
        tokens = [match[0] for match in matches]
        for i in range(len(matches) - 50):
            if (ngram_hash := hash(tuple(tokens[i : i + 51]))) in seen:
                duplicate_count += 1
                assert any(
                    start <= matches[i].start() and matches[i + 50].end() <= end
                    for start, end, _ in removed
                )
            seen.add(ngram_hash)
    assert duplicate_count


def test_deduplicates_copied_texts_without_storing_a_hash_per_word(monkeypatch):
    rng, spooled_dfs = random.Random(18), []
    originals = [words(rng, 400) for _ in range(10)]
    texts = [
        " ".join([*tokens[:200], f"own{n}", *tokens[200:]])
        for n, tokens in enumerate(originals * 3)
    ]
    monkeypatch.setattr(
        "leadlens.llm.repeats.spooled",
        lambda df: spooled_dfs.append(spooled(df)) or spooled_dfs[-1],
    )
    assert [
        text.split() for text in remove_repeats_and_check_spans(texts)
    ] == brute_force_remove_repeats(texts, 25)
    (windows_df,) = [df for df in spooled_dfs if "windows" in df.columns]
    assert sum(len(row.windows) for row in windows_df.collect()) < 400 * len(texts) / 5


def test_cleans_up_shuffle_files_and_restores_session_config(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            name
            for local_dir in local_dirs
            for _, _, names in os.walk(local_dir)
            for name in names
            if "shuffle_" in name
        }

    docs = documents([prose(random.Random(20), 8)] * 3)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    files_before = list_shuffle_files()
    remove_duplicate_passages(docs)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting


def test_preserves_all_edge_case_rows():
    input_rows = EDGE_CASE_ROWS + [
        (6, VERY_LONG_TEXT + "\nthe end"),
        (None, "one two"),
        (9, "A text without an id"),
    ]
    result = remove_duplicate_passages(
        with_conflicting_columns(
            make_df(DOCS_SCHEMA, input_rows), "removed", "rank", "cut"
        ),
        unit="line",
        min_words=1,
    )
    expected = [
        (None, None),
        (None, ""),
        (None, ""),
        *EDGE_CASE_ROWS[-1:],
        *EDGE_CASE_ROWS[:6],
        (6, "the end"),
        input_rows[-1],
    ]
    assert rows(result, "doc_id", "text", "rank") == [
        (*row, "extra") for row in expected
    ]


def test_handles_empty_or_blank_input_and_rejects_invalid_unit():
    assert remove_repeats_and_check_spans([]) == []
    assert remove_repeats_and_check_spans(["", " "]) == ["", " "]
    with pytest.raises(ValueError, match="unit"):
        remove_duplicate_passages(documents([]), unit="page")
