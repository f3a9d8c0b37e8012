import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadlens.session import spooled
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    abusive,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import column, make_df, rows

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a test corpus and return its path. Ids below 300 are labelled; the rest are unlabelled cases, one per stage."""
    rng = random.Random(14)
    path = tmp_path_factory.mktemp("corpus")
    generators = rng.choices([prose, junk, abusive], [3, 1, 1], k=300)
    original, passage = prose(rng, 30), prose(rng, 9)
    stage_cases = [
        original,
        junk(rng, 10),
        abusive(rng, 10),
        f"{original} kalo",
        f"{prose(rng, 20)} {passage}",
        f"{passage}\n{prose(rng, 20)}",
    ]
    docs_df = documents([generator(rng, 10) for generator in generators] + stage_cases)
    docs_df.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [
        (doc_id, int(generator is not junk), int(generator is abusive))
        for doc_id, generator in enumerate(generators)
    ]
    make_df("doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_removes_only_its_target_case(spark, folder, monkeypatch):
    stage_outputs = []

    def spool_and_capture(df):
        stage_outputs.append(spooled(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "spooled", spool_and_capture)
    corpus_pipeline.run(spark, folder)
    assert [column(df.where("doc_id >= 300"), "doc_id") for df in stage_outputs] == [
        [300, 302, 303, 304, 305],
        [300, 303, 304, 305],
        *[[300, 304, 305]] * 3,
    ]
    before, after = (rows(df.where("doc_id >= 300")) for df in stage_outputs[2:4])
    remaining_text = before[2][1].partition("\n")[2]
    assert after == [*before[:2], (305, remaining_text, len(remaining_text))]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name):
    clean_text = prose(random.Random(15), 10)
    docs_df = make_df(
        DOCS_SCHEMA, EDGE_CASE_ROWS + [(6, clean_text), (6, clean_text)]
    ).withColumn("n_chars", F.lit(None).cast("bigint"))
    docs_df = with_conflicting_columns(
        docs_df, "kept", "score", "removed", "others", "length"
    )
    result_df = spooled(STAGES[name](spark, docs_df, folder))
    assert result_df.where("doc_id = 6").count() == (1 if name == "near_dedup" else 2)
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert rows(
            result_df.select("kept", "score", "removed", "`a.b`").distinct()
        ) == [("extra",) * 4]
    assert STAGES[name](spark, docs_df.limit(0), folder).collect() == []
