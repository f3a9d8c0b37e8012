"""Five-stage pipeline, built on `leadlens.llm`, that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. The two classifiers
are trained on that directory's labelled documents and then score the input documents. Every stage
except the last preserves its input columns, regardless of their names.

Null and empty texts are scored like any other text and are treated as empty if retained. Null ids are
also retained. Duplicate rows get the same result from both classifiers and are collapsed to one row
during near-deduplication. Empty input produces empty output. No stage truncates long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.frames import nest_columns, unnest_columns
from leadlens.llm.near_dedup import drop_near_duplicates
from leadlens.llm.quality import score_quality, train_quality_model
from leadlens.llm.queries import TOXICITY_THRESHOLD, packing_manifest, table
from leadlens.llm.repeats import remove_duplicate_passages
from leadlens.llm.toxicity import score_toxicity, train_toxicity_model
from leadlens.session import spooled


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of a good quality rating is at least 0.5."""
    model = train_quality_model(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return unnest_columns(
        score_quality(nest_columns(docs, text=F.col("text")), model).where("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below `TOXICITY_THRESHOLD`, weighting terms by their frequency in `docs`."""
    training_tables = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = train_toxicity_model(*training_tables, corpus=docs, select_terms=True)
    return unnest_columns(
        score_toxicity(nest_columns(docs, text=F.col("text")), model).where(
            F.col("score") < TOXICITY_THRESHOLD
        )
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using 5-word shingles and a 0.8 similarity threshold."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and lines, drop documents left blank as a result, and update `n_chars`.

    Rows with the same id tie for first occurrence, so text shared only between them is kept in each.
    """
    other_columns = F.struct("*").withField("text", F.lit(""))
    deduplicated_df = remove_duplicate_passages(
        docs.select("doc_id", "text", other_columns.alias("others")), whole_lines=True
    )
    retained_df = deduplicated_df.where(
        (F.size("removed") == 0) | F.col("text").rlike(r"\S")
    )
    nested_df = retained_df.select(
        F.col("others").withField("text", F.col("text")).alias("row")
    )
    cleaned_df = unnest_columns(nested_df)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the sequence and offset of each chunk.

    Chunks with the same length or id are still assigned distinct positions.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet on shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spooled(stage(spark, docs, sf_dir))
    return docs
