"""Tests for the predefined corpus queries against the supplied dataset."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlens.llm import queries
from leadlens.llm.quality import score_quality, train_quality_model
from tests.llm.test_packing import count_sequences
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def texts(data):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "name", ["duplicate_groups", "url_verdicts", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, data, name):
    conn = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data}/{table}.parquet'")
    expected = conn.execute(queries.load_sql(name))
    actual = getattr(queries, name)(spark, data).toArrow()
    assert actual.num_rows and actual.column_names == [
        column[0] for column in expected.description
    ]
    assert_same_rows(actual, expected.fetchall())


def test_token_round_trip_is_lossless(spark, data, texts):
    actual = dict(
        rows(queries.token_round_trip(spark, data), "doc_id", "decoded_sha256")
    )
    assert actual == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_shard_manifest_covers_every_document(spark, data, texts):
    actual = queries.shard_manifest(spark, data).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    docs_per_shard = Counter(row.shard for row in actual)
    assert (
        sorted(docs_per_shard) == list(range(24))
        and max(docs_per_shard.values()) - min(docs_per_shard.values()) <= 1
    )


def test_packing_is_within_one_percent_of_lower_bound(spark, data):
    placements = rows(
        queries.packed_documents(spark, data), "sequence_id", "offset", "length"
    )
    assert (
        count_sequences(placements, 2048)
        <= 1.01 * sum(length for _, _, length in placements) / 2048
    )


def test_dedup_empties_later_duplicate_texts(spark, data, texts):
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_id_by_text[text] != doc_id and len(text.split()) > 50
    ]
    deduped_texts = dict(
        rows(queries.deduplicated_texts(spark, data), "doc_id", "text")
    )
    assert deduped_texts.keys() == texts.keys() and {
        deduped_texts[doc_id] for doc_id in duplicate_ids
    } == {""}


def test_quality_model_is_accurate_on_held_out_ratings(spark, data):
    docs_df, labels_df = (
        queries.table(spark, data, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.where("doc_id % 3 != 0"))
    held_out_df = score_quality(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), model
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_toxicity_model_is_accurate_on_held_out_labels(spark, data):
    scored_df = (
        queries.toxicity_scores(spark, data)
        .where("held_out")
        .join(queries.table(spark, data, "labels"), "doc_id")
    )
    flag_rate_by_label = dict(rows(scored_df.groupBy("toxic").avg("predicted")))
    assert flag_rate_by_label[0] < 0.02 and flag_rate_by_label[1] > 0.7
