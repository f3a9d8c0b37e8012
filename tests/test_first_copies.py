"""Tests for event deduplication within a window, which must not depend on the ID distribution."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from leadlens.operators.frames import bloom_filter_by_ids
from leadlens.operators.model import deduplicate_events
from tests.support import at, column, rows, source

ID_ORDERS = {
    "in sequence": lambda i: i,
    "with an outlier": lambda i: -(2**63) if i == 150 else i,
    "scrambled": lambda i: random.Random(i).getrandbits(64) - 2**63,
}


@pytest.mark.parametrize("order", ID_ORDERS)
def test_deduplication_keeps_events_whose_earliest_record_is_in_window(order):
    rng, records, expected = random.Random(3), [], []
    for i in range(300):
        event_id = ID_ORDERS[order](i)
        hours = rng.sample(range(9), rng.randint(1, 3))
        for hour in hours:
            in_window = i == 150 or (100 <= i < 200 and rng.random() < 0.7)
            loaded_utc = at("2026-10-14") + timedelta(hours=hour)
            records.append(
                {
                    "event_id": event_id,
                    "loaded_utc": loaded_utc,
                    "stage_code": int(in_window),
                    "affiliate_id": hour,
                }
            )
            if in_window and hour == min(hours):
                expected.append((event_id, hour))
    deduplicated_df = deduplicate_events(
        source("stage_events", records), F.col("stage_code") == 1
    )
    assert rows(deduplicated_df, "event_id", "affiliate_id") == sorted(expected)


def test_dense_ids_use_range_filter_and_sparse_ids_add_bloom_filter(spark):
    all_ids_df = spark.range(100_000)
    dense_df = bloom_filter_by_ids(all_ids_df, spark.range(500, 900), "id")
    assert column(dense_df, "id") == list(range(500, 900))
    assert "Join" not in dense_df._jdf.queryExecution().optimizedPlan().toString()

    sparse_ids = set(
        column(
            bloom_filter_by_ids(all_ids_df, spark.range(0, 100_000, 100), "id"), "id"
        )
    )
    assert (
        sparse_ids >= set(range(0, 100_000, 100))
        and len(sparse_ids) < 1000 + 0.02 * 99_000
    )
    assert bloom_filter_by_ids(all_ids_df, spark.range(0), "id").isEmpty()
