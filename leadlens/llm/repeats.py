"""Passage-level deduplication by hashing the paragraphs, lines or sentences of every document.

Each unit is normalised and hashed, digests are grouped across the corpus, and the occurrence with the
lowest `doc_id` and lowest offset is kept. All other occurrences are removed from the original text.

A passage may start and end mid-sentence, so sliding windows of words are compared as well. There is one
window per word, too many to group directly. Equal windows have the same anchor (minimizer), the minimum digest
of the shorter n-grams inside them, and adjacent windows usually share an anchor, forming a stretch. Anchors are
therefore grouped first. If all stretches of an anchor are identical, as in a copied text, the later ones are
duplicates in full. Individual windows are grouped only for the remaining shared anchors, which misses no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    from_byte_buffer,
    to_list_array,
    splitmix64,
    offsets_to_segment_ids,
    to_struct_array,
    expand_spans,
)
from leadlens.llm.frames import nest_columns, text_or_empty, unnest_columns
from leadlens.llm.words import TokenizedTexts
from leadlens.llm.workers import apply_text_udf
from leadlens.operators.frames import bloom_filter_by_keys, union_by_name
from leadlens.session import shuffles_released, spooled

UNITS = ("paragraph", "line", "sentence")
# Content-defined chunking: more than this many words from the end of a sentence, one word in
# `ANCHOR_SAMPLING_INTERVAL`, selected by its hash, also ends a unit.
LONG_SENTENCE_WORDS = 16
ANCHOR_SAMPLING_INTERVAL = 6
# Shorter sequences recur by chance, so they count as duplicates only when they consist of whole units.
MIN_WINDOW_WORDS = 25

_DOCUMENT_KEY = ["rank", "variant"]
_DIGESTS_TYPE = "units array<bigint>, lines array<bigint>, anchors array<bigint>, contents array<bigint>"
_REMOVAL_RESULT_TYPE = (
    "text string, removed array<struct<start: bigint, end: bigint, kind: string>>"
)


@dataclass(frozen=True)
class _WordSpans:
    """Spans of words. Span `i` belongs to text `rows[i]` and covers words `firsts[i]` to `ends[i]`, end exclusive."""

    rows: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray

    def where(self, selector: np.ndarray) -> _WordSpans:
        return _WordSpans(
            self.rows[selector],
            self.firsts[selector],
            self.ends[selector],
            self.digests[selector],
        )

    def first_in_text(self) -> np.ndarray:
        """Return a mask of the spans that are the first occurrence of their digest within their text."""
        codes = (
            pa.array(_salt_by_row(self.digests, self.rows))
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0

    def digests_by_text(self, n_texts: int) -> pa.Array:
        return to_list_array(
            np.searchsorted(self.rows, np.arange(n_texts + 1)),
            self.digests.view(np.int64),
        )

    def distinct_digests(self, n_texts: int) -> pa.Array:
        return self.where(self.first_in_text()).digests_by_text(n_texts)

    def stretches(self) -> tuple[_WordSpans, np.ndarray]:
        """Merge adjacent spans with the same digest. Return the merged spans and their offsets into the originals."""
        is_boundary = np.ones(len(self.rows) + 1, bool)
        is_boundary[1:-1] = (self.digests[1:] != self.digests[:-1]) | (
            self.rows[1:] != self.rows[:-1]
        )
        offsets = np.flatnonzero(is_boundary)
        return (
            replace(self.where(offsets[:-1]), ends=self.ends[offsets[1:] - 1]),
            offsets,
        )

    def among(self, digest_lists: pa.Array) -> np.ndarray:
        """Return a mask of the spans whose digest is in the list for their text. A null list is treated as empty."""
        rows = offsets_to_segment_ids(
            lengths_to_offsets(pc.fill_null(digest_lists.value_lengths(), 0).to_numpy())
        )
        value_set = pa.array(_salt_by_row(digest_lists.flatten().to_numpy(), rows))
        return pc.is_in(_salt_by_row(self.digests, self.rows), value_set).to_numpy(
            zero_copy_only=False
        )

    def repeated(self, seen_before: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices of spans that occurred earlier, in the same text or another."""
        is_duplicate = self.among(seen_before) | ~self.first_in_text()
        return self.firsts[is_duplicate], self.ends[is_duplicate]


class _TextBatch:
    """A batch of texts flattened into one word sequence, which can be split into different kinds of spans."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = to_byte_buffer(texts)
        self.words = TokenizedTexts.split(texts)
        self.hashes = self.words.hashes()
        self.rows = offsets_to_segment_ids(self.words.bounds)

    def units(self, unit: str) -> _WordSpans:
        data = self.data
        words = self.words
        hashes = self.hashes
        positions = np.arange(len(hashes))
        after_line_feed = np.searchsorted(
            words.starts, np.flatnonzero(data == ord("\n"))
        )
        is_boundary = np.bincount(after_line_feed, minlength=len(positions) + 1) >= (
            2 if unit == "paragraph" else 1
        )
        is_boundary[words.bounds] = True
        if unit == "sentence":
            is_boundary[1:] |= np.isin(data[words.ends - 1], list(b".!?"))
            sentence_offsets = np.flatnonzero(is_boundary)
            words_to_end = (
                np.repeat(sentence_offsets[1:], np.diff(sentence_offsets)) - positions
            )
            is_boundary[1:] |= (words_to_end > LONG_SENTENCE_WORDS) & (
                hashes % ANCHOR_SAMPLING_INTERVAL == 0
            )
        offsets = np.flatnonzero(is_boundary)
        position_in_unit = positions - np.repeat(offsets[:-1], np.diff(offsets))
        digests = _unordered_digests(
            hashes + position_in_unit.astype(np.uint64), offsets
        )
        return _WordSpans(self.rows[offsets[:-1]], offsets[:-1], offsets[1:], digests)

    def lines(self) -> _WordSpans:
        """Return line spans, rehashed so their digests differ from those of other units with the same words."""
        lines = self.units("line")
        return replace(lines, digests=splitmix64(lines.digests))

    def windows(self, width: int) -> _WordSpans:
        """Return every sliding window of `width` words."""
        return self._inside_texts(
            width, _sliding_reduce(_combine_hashes, self.hashes, width)
        )

    def anchors(self, width: int) -> _WordSpans:
        """Return the same spans as `windows`, each keyed by the minimum digest of its half-width n-grams."""
        half_width = width // 2
        return self._inside_texts(
            width,
            _sliding_reduce(
                np.minimum,
                _sliding_reduce(_combine_hashes, self.hashes, half_width),
                width - half_width + 1,
            ),
        )

    def _inside_texts(self, width: int, digests: np.ndarray) -> _WordSpans:
        starts = np.flatnonzero(self.rows[: len(digests)] == self.rows[width - 1 :])
        return _WordSpans(self.rows[starts], starts, starts + width, digests[starts])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of the given spans, which may overlap."""
        size = len(self.rows) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word indices of the maximal runs of true values in `mask`, within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.words.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(left) + right


def _unordered_digests(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-independent digest of the values between each pair of consecutive offsets."""
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(splitmix64(values))])[offsets]
    )


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two shorter windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _salt_by_row(digests: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Salt digests with their row index so that a whole batch can be searched at once."""
    return digests.view(np.uint64) + splitmix64(rows.astype(np.uint64))


def _compute_digests(
    unit: str, width: int | None, whole_lines: bool, texts: pa.Array
) -> pa.Array:
    batch = _TextBatch(texts)
    empty_lists = to_list_array(np.zeros(len(texts) + 1, int), np.empty(0, np.int64))
    anchors = contents = empty_lists
    if width:
        stretches, offsets = batch.anchors(width).stretches()
        anchors = stretches.digests_by_text(len(texts))
        contents = replace(
            stretches, digests=_unordered_digests(batch.windows(width).digests, offsets)
        ).digests_by_text(len(texts))
    return to_struct_array(
        units=batch.units(unit).distinct_digests(len(texts)),
        lines=(
            batch.lines().distinct_digests(len(texts)) if whole_lines else empty_lists
        ),
        anchors=anchors,
        contents=contents,
    )


def _compute_window_digests(
    width: int, texts: pa.Array, shared_anchors: pa.Array
) -> pa.Array:
    batch = _TextBatch(texts)
    stretches, offsets = batch.anchors(width).stretches()
    has_shared_anchor = np.repeat(stretches.among(shared_anchors), np.diff(offsets))
    return batch.windows(width).where(has_shared_anchor).distinct_digests(len(texts))


def _duplicate_passage_mask(
    batch: _TextBatch,
    unit: str,
    width: int | None,
    min_words: int,
    seen_before: pa.Array,
) -> np.ndarray:
    """Return a mask of the words in runs of duplicate units and windows that are at least `min_words` long."""
    is_duplicate = batch.covered(*batch.units(unit).repeated(seen_before))
    if width:
        stretches, _ = batch.anchors(width).stretches()
        duplicate_stretches = stretches.where(stretches.among(seen_before))
        is_duplicate |= batch.covered(
            duplicate_stretches.firsts, duplicate_stretches.ends
        )
        is_duplicate |= batch.covered(*batch.windows(width).repeated(seen_before))
    starts, ends = batch.runs(is_duplicate)
    long_enough = ends - starts >= min_words
    return batch.covered(starts[long_enough], ends[long_enough])


def _remove_duplicate_spans(
    unit: str,
    width: int | None,
    min_words: int,
    whole_lines: bool,
    texts: pa.Array,
    seen_before: pa.Array,
) -> pa.Array:
    batch = _TextBatch(texts)
    removal_mask = _duplicate_passage_mask(batch, unit, width, min_words, seen_before)
    passage_word_cumsum = lengths_to_offsets(removal_mask)
    if whole_lines:
        removal_mask |= batch.covered(*batch.lines().repeated(seen_before))
    start_words, end_words = batch.runs(removal_mask)
    kinds = pc.if_else(
        passage_word_cumsum[end_words] > passage_word_cumsum[start_words],
        "passage",
        "line",
    )
    data = batch.data
    text_offsets = batch.text_bounds
    words = batch.words
    rows = batch.rows[start_words]
    starts = words.starts[start_words]
    ends = np.minimum(
        np.append(words.starts, len(data))[end_words], text_offsets[rows + 1]
    )
    # Remove trailing whitespace with the passage, unless that would merge the start of its line with the next line.
    line_feeds = np.append(np.flatnonzero(data == ord("\n")), len(data))
    at_line_start = (starts == text_offsets[rows]) | (data[starts - 1] == ord("\n"))
    line_ends = line_feeds[np.searchsorted(line_feeds, words.ends[end_words - 1])]
    ends = np.where(at_line_start, ends, np.minimum(ends, line_ends))

    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    cleaned_texts = from_byte_buffer(
        np.delete(data, expand_spans(starts, ends - starts)),
        text_offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    text_start, start, end = (
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (text_offsets[rows], starts, ends)
    )
    return to_struct_array(
        text=pc.if_else(
            texts.is_valid(),
            cleaned_texts.view(pa.large_string()).cast(pa.string()),
            None,
        ),
        removed=to_list_array(
            span_offsets,
            to_struct_array(start=start - text_start, end=end - text_start, kind=kinds),
        ),
    )


def _explode_digests(df: DataFrame, digests: Column) -> DataFrame:
    return df.select(*_DOCUMENT_KEY, F.explode(digests).alias("digest"))


def _find_shared_digests(occurrences: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the rows whose digest occurs in multiple ranks, with its `earliest` rank and any `extra_aggs`.

    A Bloom filter avoids shuffling the unique digests a second time.
    """
    # Both sides of each join are read from storage, so adaptive execution can split a skewed digest or id.
    shared_digests = spooled(
        occurrences.groupBy("digest")
        .agg(
            F.min("rank").alias("earliest"), F.max("rank").alias("latest"), *extra_aggs
        )
        .where(F.col("earliest") < F.col("latest"))
        .drop("latest")
    )
    return bloom_filter_by_keys(
        occurrences.select(*_DOCUMENT_KEY, "digest"), shared_digests, "digest"
    ).join(shared_digests, "digest")


def _filter_later_occurrences(shared_digests: DataFrame) -> DataFrame:
    return shared_digests.where(F.col("rank") > F.col("earliest")).select(
        *_DOCUMENT_KEY, "digest"
    )


def _collect_digests_per_document(
    occurrences: DataFrame, **conditions: Column
) -> DataFrame:
    """Collect each document's digests into one set per condition. Set sizes are bounded by the document's length."""
    digest_sets = [
        F.collect_set(F.when(condition, F.col("digest"))).alias(name)
        for name, condition in conditions.items()
    ]
    return spooled(occurrences.groupBy(*_DOCUMENT_KEY).agg(*digest_sets))


def _find_duplicate_windows(
    keyed_docs: DataFrame, digests: DataFrame, width: int
) -> DataFrame:
    """Return the anchors of fully duplicated stretches and the digests of other windows that occurred earlier."""
    stretches = digests.select(
        *_DOCUMENT_KEY,
        F.inline(F.arrays_zip("anchors", "contents")).alias("digest", "content"),
    )
    shared_anchors = _find_shared_digests(
        stretches, (F.min("content") == F.max("content")).alias("alike")
    )
    same_content = F.col("alike")
    anchors = _collect_digests_per_document(
        shared_anchors,
        copied=same_content & (F.col("rank") > F.col("earliest")),
        differing=~same_content,
    )
    ambiguous_anchors = anchors.where(F.size("differing") > 0).drop("copied")
    candidate_docs = bloom_filter_by_keys(
        keyed_docs.select(*_DOCUMENT_KEY, "row.text"), ambiguous_anchors, "rank"
    ).join(ambiguous_anchors, _DOCUMENT_KEY)
    window_digests_col = apply_text_udf(
        partial(_compute_window_digests, width), "array<bigint>", "text", "differing"
    )
    windows = spooled(
        candidate_docs.select(*_DOCUMENT_KEY, window_digests_col.alias("windows"))
    )
    return union_by_name(
        [
            _explode_digests(anchors, F.col("copied")),
            _filter_later_occurrences(
                _find_shared_digests(_explode_digests(windows, F.col("windows")))
            ),
        ]
    )


def remove_duplicate_passages(
    docs: DataFrame,
    unit: str = "sentence",
    min_words: int = 25,
    whole_lines: bool = False,
) -> DataFrame:
    """Remove duplicate passages from `text` and record their positions as `removed` spans.

    A `unit` is a `paragraph` (ended by an empty line), a `line`, or a `sentence` within a line, which also
    detects passages pasted mid-line. Units are compared by their words, ignoring ASCII case and ASCII
    whitespace. A run of duplicate units is removed if it has at least `min_words` words: 1 removes every
    duplicate, while the default preserves stock phrases and short sentences that recur by chance.
    A span's `start` and `end` (exclusive) are code point offsets into the original text.

    In sentence mode, any `min_words` consecutive words that occurred earlier are also removed in full, regardless
    of sentence and line boundaries in either occurrence. Such a match needs at least `MIN_WINDOW_WORDS` words.
    With `whole_lines`, every later copy of a whole line is also removed, regardless of length. Spans removed
    only for that reason have `kind` set to `line`; all others have `passage`.

    Every row is returned, even if all its text is removed, and long texts are processed in full. Null and empty
    texts are unchanged. Rows with the same id have the same rank, so duplicate rows get identical results.
    Null ids rank last, ordered by a hash of their text. Other columns are preserved, except that an existing
    `removed` column is replaced. Empty input yields an empty result.
    """
    if unit not in UNITS:
        raise ValueError(f"the unit must be one of {', '.join(UNITS)}")
    null_id_rank = F.lit(2**63 - 1) - F.shiftrightunsigned(
        F.xxhash64(text_or_empty()), 4
    )
    keyed_docs = nest_columns(
        docs, rank=F.coalesce("doc_id", null_id_rank), variant=F.hash(text_or_empty())
    )
    width = max(min_words, MIN_WINDOW_WORDS) if unit == "sentence" else None

    digests_col = apply_text_udf(
        partial(_compute_digests, unit, width, whole_lines), _DIGESTS_TYPE, "row.text"
    )
    with shuffles_released(docs.sparkSession):
        digests = spooled(
            keyed_docs.select(*_DOCUMENT_KEY, digests_col.alias("found")).select(
                *_DOCUMENT_KEY, "found.*"
            )
        )
        duplicates = _filter_later_occurrences(
            _find_shared_digests(_explode_digests(digests, F.concat("units", "lines")))
        )
        if width:
            duplicates = duplicates.unionByName(
                _find_duplicate_windows(keyed_docs, digests, width)
            )
        duplicates_per_doc = _collect_digests_per_document(
            duplicates, seen_before=F.lit(True)
        )
    removal_col = apply_text_udf(
        partial(_remove_duplicate_spans, unit, width, min_words, whole_lines),
        _REMOVAL_RESULT_TYPE,
        "row.text",
        "seen_before",
    )
    result = keyed_docs.join(duplicates_per_doc, _DOCUMENT_KEY, "left").select(
        "row", removal_col.alias("cut")
    )
    cleaned_row = F.col("row").withField("text", F.col("cut.text"))
    return unnest_columns(
        result.select(cleaned_row.alias("row"), "cut.removed"), "removed"
    )
