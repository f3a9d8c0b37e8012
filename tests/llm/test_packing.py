import random
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadlens.llm.packing import (
    assemble_sequences,
    assign_pieces_to_sequences,
    tokenize_into_pieces,
)
from leadlens.llm.packing_plan import build_linear_groups, plan_packing
from leadlens.llm.queries import WORD_VOCABULARY
from leadlens.llm.tokens import ChunkEncoder, vocabulary_path
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_byte_bpe import TEXT_FRAGMENTS
from tests.support import make_df


def count_sequences(placements, capacity):
    """Return the sequence count, asserting that the (sequence, offset, length) placements are contiguous and within capacity."""
    used = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == used[sequence]
        used[sequence] += length
    assert max(used.values(), default=0) <= capacity
    return len(used)


def count_planned_sequences(lengths, capacity, **options):
    plan = plan_packing(np.bincount(lengths, minlength=capacity + 1), **options)
    placements = []
    for piece_index, length in enumerate(sorted(lengths, reverse=True)):
        first_piece, first_sequence, pieces_per_sequence, offset = plan[
            bisect_left(plan, (piece_index + 1,)) - 1
        ]
        sequence, slot = divmod(piece_index - first_piece, pieces_per_sequence)
        placements.append((first_sequence + sequence, offset + slot * length, length))
    return count_sequences(placements, capacity)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    groups = build_linear_groups(np.bincount([9, 8, 8, 8, 7, 6, 5, 5, 4]), 3)
    assert {size: list(length_counts) for size, length_counts in groups.items()} == {
        9: [[9, 1], [8, 2]],
        8: [[8, 1], [7, 1], [6, 1]],
        5: [[5, 2], [4, 1]],
    }


def test_random_histograms_are_fully_packed():
    rng = random.Random(6)
    for _ in range(200):
        capacity = rng.randint(1, 60)
        lengths = [
            rng.randint(1, capacity) for _ in range(rng.randint(1, 40))
        ] * rng.randint(1, 9)
        num_sequences = count_planned_sequences(
            lengths, capacity, groups=rng.randint(1, 20)
        )
        assert num_sequences <= 2 * best_fit_decreasing(lengths, capacity)


def optimal_sequence_count(lengths, capacity):
    """Return the optimal sequence count using bitmask DP to minimise (sequence count, tokens in last sequence) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        candidates = [
            (*best[subset ^ 1 << piece], length)
            for piece, length in enumerate(lengths)
            if subset >> piece & 1
        ]
        best.append(
            min(
                (n, used + last) if used + last <= capacity else (n + 1, last)
                for n, used, last in candidates
            )
        )
    return best[-1][0]


def test_small_packings_are_within_one_sequence_of_optimal():
    rng = random.Random(8)
    instances = [
        [rng.randint(10, 65) for _ in range(rng.randint(1, 11))] for _ in range(150)
    ]
    excess = [
        count_planned_sequences(lengths, 100) - optimal_sequence_count(lengths, 100)
        for lengths in instances
    ]
    assert set(excess) <= {0, 1} and sum(excess) <= 0.05 * len(instances)


def test_plan_beats_best_fit_decreasing_on_adversarial_input():
    lengths = [40] * 100 + [30] * 200
    assert (
        count_planned_sequences(lengths, 100),
        best_fit_decreasing(lengths, 100),
    ) == (100, 117)


def test_typical_lengths_need_under_half_a_percent_padding():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1, 50_000).astype(int) % 2048 + 1
    ).tolist()
    assert count_planned_sequences(lengths, 2048) < 1.005 * sum(lengths) / 2048


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_packing(
                np.append(0, np.random.default_rng(2).integers(10**8, size=2048))
            )
        )
        < 30_000
    )


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_pieces_match_reference_token_ids_split_at_capacity(vocabulary):
    rng = random.Random(7)
    input_rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))))
        for n in range(1000)
    ]
    input_rows += [(0, "a" + " a" * count) for count in (2045, 2046, 2047)]
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary)))
    reference_tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in input_rows:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_ids = np.array(ids[start : start + 2048], "<u4")
            expected.append((doc_id, piece, start, len(piece_ids), piece_ids.tobytes()))
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_df(DOCS_SCHEMA, input_rows), "ids", "length"),
        vocabulary_path(vocabulary),
    )
    assert list(map(tuple, pieces_df.collect())) == expected


def test_sequences_contain_every_piece_at_its_offset():
    rng = random.Random(8)
    docs_df = make_df(
        DOCS_SCHEMA,
        EDGE_CASE_ROWS[:-1]
        + [(n, prose(rng, rng.randint(1, 9))) for n in range(200)] * 2,
    )
    pieces_df = tokenize_into_pieces(docs_df, vocabulary_path(WORD_VOCABULARY), 128)
    placements_df = assign_pieces_to_sequences(
        with_conflicting_columns(pieces_df, "offset", "place"), 128
    )
    placements = placements_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(placements_df).collect()
    }
    assert len(placements) == pieces_df.count()
    assert len(sequences) == count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in placements], 128
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in placements
    )


def test_empty_input_produces_no_sequences():
    assert (
        assign_pieces_to_sequences(
            tokenize_into_pieces(documents([]), vocabulary_path(WORD_VOCABULARY))
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_pieces():
    with pytest.raises(ValueError, match="2 pieces"):
        assign_pieces_to_sequences(
            make_df(
                "doc_id bigint, piece int, length bigint",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )


def test_chunk_encoding_is_consistent_across_cache_hits_misses_and_evictions():
    rng = random.Random(16)
    encoder = ChunkEncoder(
        lambda chunks: [chunk.encode("utf-32-le") for chunk in chunks], capacity=200
    )
    for text in [prose(rng, 4) for _ in range(30)] + ["again"] * 300:
        assert "".join(map(chr, encoder(pa.array([text]))[0])) == text
