import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from leadlens.operators.frames import (
    asc_nulls_last_columns,
    top_k_per_group,
    salted_join,
    get_latest_per_group,
    null_safe_not_in,
    bloom_filter_by_keys,
    full_outer_join,
    top_k,
    top_k_with_other,
)
from leadlens.operators.sequences import with_sequence_columns
from tests.support import column, make_df, rows


def test_null_safe_not_in_keeps_null_ids():
    ids_df = make_df("id bigint", [(1,), (2,), (None,)])
    assert column(ids_df.where(null_safe_not_in("id", [2])), "id") == [None, 1]
    assert column(ids_df.where(null_safe_not_in("id", [])), "id") == [None, 1, 2]


def test_full_outer_join_matches_null_keys():
    left_df = make_df("k int, a int", [(1, 10), (None, 20)])
    right_df = make_df("k int, b int", [(None, 30), (2, 40)])
    assert rows(full_outer_join([left_df, right_df], ["k"])) == [
        (None, 20, 30),
        (1, 10, None),
        (2, None, 40),
    ]


def test_top_k_breaks_ties_by_key_with_nulls_last():
    scores_df = make_df(
        "team string, name string, score int",
        [("x", None, 5), ("x", "b", 5), ("y", "a", 5), ("y", "c", 9)],
    )
    order_by = [F.desc("score"), *asc_nulls_last_columns("name")]
    assert rows(top_k(scores_df, 3, "score", ties=["name"]), "place", "name") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]
    assert rows(top_k_per_group(scores_df, ["team"], order_by), "team", "name") == [
        ("x", "b"),
        ("y", "c"),
    ]


def test_top_k_with_other_preserves_total():
    impacts_df = make_df(
        "id int, impact int, price int",
        [(1, -9, 1), (2, 3, 1), (3, 2, 1), (None, 5, 1)],
    )
    result_df = top_k_with_other(impacts_df, "id", 2, F.abs("impact"), ["impact"])
    assert rows(result_df, "place", "id", "impact", "price", "members") == [
        (1, 1, -9, 1, 1),
        (2, None, 5, 1, 1),
        (3, None, 5, None, 2),
    ]
    assert (
        top_k_with_other(impacts_df, "id", 4, F.abs("impact"), ["impact"]).count() == 4
    )


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(5000).select(
        "id",
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") > 9, F.col("id") % 40)
        .alias("k"),
    )
    lookup_df = spark.range(30).select(
        F.col("id").alias("k"), (F.col("id") * 2).alias("v")
    )
    assert rows(salted_join(skewed_df, lookup_df, ["k"], "id"), "id", "v") == rows(
        skewed_df.join(lookup_df, "k"), "id", "v"
    )


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing, which would merge these small range partitions into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("size", [0, 1, 5, 3000])
def test_range_partitioned_sequence_columns_match_sequential_scan_per_key(
    many_ranges, size
):
    rng = random.Random(size)
    records = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(200)}"]),
            rng.randrange(3),
            row_id,
            rng.choice([None, 1, 5]),
        )
        for row_id in range(size)
    ]
    expected = []
    for _, group in groupby(
        sorted(records, key=lambda row: (str(row[0]), row[1:3])), key=lambda row: row[0]
    ):
        previous, running_total = None, 0
        for position, (_, _, row_id, value) in enumerate(group, start=1):
            expected.append((row_id, position, previous, running_total))
            previous = value
            running_total = running_total + (value or 0)

    sequenced_df = with_sequence_columns(
        make_df("k string, t int, id int, v int", records),
        ["k"],
        ["t", "id"],
        previous=["v"],
        earlier=["v"],
    )
    assert rows(sequenced_df, "id", "position", "previous_v", "earlier_v") == sorted(
        expected
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(
    spark, many_ranges
):
    sequenced_df = with_sequence_columns(
        spark.range(8000).select("id", F.lit("hot").alias("k"), F.lit(0).alias("t")),
        ["k"],
        ["t", "id"],
    )
    file_row_counts = [
        spark.read.parquet(path).count() for path in sequenced_df.inputFiles()
    ]
    assert sum(file_row_counts) == 8000 and max(file_row_counts) < 2000
    assert sequenced_df.where(F.col("position") != F.col("id") + 1).isEmpty()


@pytest.mark.parametrize("keys", [0, 1, 3_000, 3_000_000])
def test_bloom_filter_scales_with_key_count(spark, keys):
    filtered_df = bloom_filter_by_keys(
        spark.range(-200_000, keys), spark.range(keys), "id"
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") >= 0), F.count_if(F.col("id") < 0)
    ).first()
    assert true_positives == keys and false_positives < 0.01 * 200_000


@pytest.mark.parametrize(
    ("keys", "least", "most"),
    [(21_000, 0, 0.015), (38_000, 0.03, 0.055), (90_000, 1, 1)],
)
def test_bloom_filter_over_capacity_has_more_false_positives_but_no_false_negatives(
    spark, keys, least, most
):
    filtered_df = bloom_filter_by_keys(
        spark.range(-100_000, keys), spark.range(keys), "id", max_blocks=1024
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") >= 0), F.count_if(F.col("id") < 0)
    ).first()
    assert true_positives == keys and least <= false_positives / 100_000 <= most


def test_get_latest_per_group_drops_groups_with_only_stale_rows():
    reports_df = make_df(
        "kind string, hour int", [("a", 5), ("a", 9), ("b", 4), ("c", 5), ("d", None)]
    )
    assert rows(
        get_latest_per_group(reports_df, ["kind"], ["hour"], since=F.lit(5))
    ) == [("a", 9), ("c", 5)]
