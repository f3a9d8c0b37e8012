import numpy as np
import pyarrow.parquet as pq
import pytest

from leadlens.llm.sharding import assign_shards, permute_indices, write_shards
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df, rows


@pytest.mark.parametrize("total", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(total):
    assert sorted(permute_indices(np.arange(total), total, seed=-7)) == list(
        range(total)
    )


def reference_shuffle_position(index, total, seed):
    """Permute `index` with an eight-round Feistel network (SplitMix64 round function), cycle-walking until in range."""

    def splitmix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value % 2**64 ^ value % 2**64 >> shift) * factor % 2**64
        return value

    radix = 2
    while radix * radix < total:
        radix *= 2
    while True:
        left, right = divmod(index, radix)
        for round_number in range(1, 9):
            left, right = (
                right,
                left
                ^ splitmix64(right + splitmix64(splitmix64(seed) + round_number))
                % radix,
            )
        if (index := left * radix + right) < total:
            return index


@pytest.mark.parametrize(
    ("total", "seed"), [(1, 0), (17, -7), (500, 9), (10**15, 2**70)]
)
def test_permutation_matches_reference_feistel_network(total, seed):
    indices = range(0, total, max(total // 500, 1))
    assert permute_indices(np.array(indices), total, seed).tolist() == [
        reference_shuffle_position(index, total, seed) for index in indices
    ]


def test_permutation_is_uncorrelated_and_seed_dependent():
    indices = np.arange(10_000)
    first, second = (permute_indices(indices, len(indices), seed) for seed in (0, 1))
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert 0 <= permute_indices(np.array([10**15]), 10**15 + 1, 0)[0] <= 10**15


def test_shard_assignment_depends_on_row_number_not_partitioning():
    docs = make_df("doc_id bigint", [(3 * index - 50,) for index in range(500)])
    positions = [reference_shuffle_position(index, 500, 9) for index in range(500)]
    expected = [
        (3 * index - 50, position % 24, position // 24)
        for index, position in enumerate(positions)
    ]
    for num_partitions in (1, 7):
        assert (
            rows(assign_shards(docs.repartition(num_partitions), 24, seed=9))
            == expected
        )


def test_edge_case_and_duplicate_rows_get_unique_positions():
    docs = with_conflicting_columns(
        make_df(DOCS_SCHEMA, EDGE_CASE_ROWS + [(4, "One Two")] * 200),
        "shard",
        "SLOT",
        "origin",
        "place",
    )
    sharded_df = assign_shards(docs.repartition(4), 5)
    assert rows(sharded_df, "slot", "shard") == [
        divmod(position, 5) for position in range(209)
    ]
    assert rows(sharded_df.drop("shard", "slot")) == rows(docs.drop("shard", "slot"))


def test_empty_input_produces_no_shards():
    assert assign_shards(documents([]), 3).collect() == []


def test_shards_are_written_in_slot_order(tmp_path):
    write_shards(
        assign_shards(documents(map(str, range(50))), 3), str(tmp_path / "out")
    )
    for shard, size in enumerate([17, 17, 16]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
