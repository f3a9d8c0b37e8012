"""Queries that apply the corpus operators, with standard parameters, to a directory of Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `pages` (page_id, url) and
`embeddings` (vec_id, embedding). Each `.sql` file next to this module is the DuckDB version of the same-named query.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.byte_bpe import ByteBpe
from leadlens.llm.frames import with_row_number, text_or_empty
from leadlens.llm.mixing import mix_sources, prose_ratio, word_count
from leadlens.llm.near_dedup import find_near_duplicate_groups
from leadlens.llm.packing import assign_pieces_to_sequences, tokenize_into_pieces
from leadlens.llm.quality import score_quality, train_quality_model
from leadlens.llm.repeats import remove_duplicate_passages
from leadlens.llm.sharding import assign_shards
from leadlens.llm.shingles import MinHash
from leadlens.llm.tokens import vocabulary_path
from leadlens.llm.top_k import quantise, top_k_inner_products
from leadlens.llm.toxicity import score_toxicity, train_toxicity_model
from leadlens.llm.url_filter import apply_url_rules
from leadlens.session import create_local_df, spooled
from leadlens.sources.catalog import SourceTables

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (3, 1, 2)
# URL filtering rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return SourceTables(spark, data_dir).as_stored(name)


def load_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with SHA-256 digests of its token ids and decoded text."""
    bpe = ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return bpe.decode(
        bpe.encode(table(spark, data_dir, "documents")).select("doc_id", "ids")
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard, slot, stored size (text plus an 8-byte header) and checksum."""
    text = text_or_empty().cast("binary")
    entries = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    # Shards are balanced by row count, so adding a shard moves rows between existing ones and `grown_shard` is null.
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(entries, shards, entries.columns).select(
        *entries.columns, balance_strategy, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by fixed-point inner product for each vector whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 1024).alias("vector")
    )
    return top_k_inner_products(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's placement, with its token ids replaced by a checksum to avoid shuffling them."""
    pieces = tokenize_into_pieces(docs, vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the manifest for packing all documents into 2048-token sequences."""
    return packing_manifest(table(spark, data_dir, "documents"), tokenizer_dir)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected quality grade, its probability of grade 1 or better, and whether to keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(
        docs, train_quality_model(docs, table(spark, data_dir, "labels"))
    ).drop("text")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages and lines from each document, reporting the removed spans and their total length."""
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    deduplicated = remove_duplicate_passages(
        table(spark, data_dir, "documents").select("doc_id", "text"), whole_lines=True
    )
    return deduplicated.withColumn("removed_chars", removed_chars)


def _is_holdout() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting evidence. A third of the labels are held out for evaluation."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        docs, table(spark, data_dir, "labels").where(~_is_holdout()), select_terms=True
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
        "neighbours",
    )


def source_mix(
    spark: SparkSession, data_dir: str, share: float = 1.5, max_epochs: float = 2
) -> DataFrame:
    """Return the word count sampled from each document when mixing sources by `SOURCE_WEIGHTS`, preferring clean prose."""
    metric_cols = word_count().alias("size"), prose_ratio().alias("quality")
    docs = spooled(
        table(spark, data_dir, "documents").select("doc_id", "source", *metric_cols)
    )
    sources, _ = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.lit(list(SOURCE_WEIGHTS)), (F.col("number") % len(SOURCE_WEIGHTS)).cast("int")
    )
    mixed = mix_sources(docs, sources.withColumn("weight", weight), share, max_epochs)
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "source",
        "quality",
    )
