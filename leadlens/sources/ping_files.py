"""Ping logs landed as JSON documents in `business_date=YYYY-MM-DD` folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.payloads import with_parsed_document

# (source JSON key, target column, data type) for each ping field.
PING_FIELDS = (
    ("Id", "ping_id", "bigint"),
    ("LeadId", "lead_id", "string"),
    ("LeadApplicationId", "application_id", "string"),
    ("AffiliateId", "affiliate_id", "bigint"),
    ("LenderId", "lender_id", "bigint"),
    ("LenderTierId", "tier_id", "bigint"),
    ("StatusId", "status_code", "int"),
    ("Cost", "cost", "decimal(18,4)"),
    ("DateCreated", "created_local", "string"),
)


def read_documents(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Return one row per document with `business_date`, `file` and the parsed `document`, or raw `text` if malformed.

    A document is a top-level array of pings or an object with an `Items` array. By default files hold one
    document per line, so Spark can split large ones. Set `multiline` to read each file as a single
    document, such as a pretty-printed response.
    """
    raw_df = spark.read.text(folder, wholetext=multiline)
    if "business_date" not in raw_df.columns:
        if raw_df.inputFiles():
            raise ValueError(
                f"the files in {folder} are not in business_date=YYYY-MM-DD folders"
            )
        raw_df = raw_df.withColumn("business_date", F.lit(None).cast("date"))
    text = F.col("value")
    wrapped = F.when(
        text.rlike(r"\A\s*\["), F.concat(F.lit('{"Items":'), text, F.lit("}"))
    ).otherwise(text)
    item_schema = ", ".join(f"{key} {data_type}" for key, _, data_type in PING_FIELDS)
    non_blank_df = raw_df.where(text.rlike(r"\S")).withColumn(
        "file", F.col("_metadata.file_path")
    )
    parsed_df = with_parsed_document(
        non_blank_df, wrapped, f"struct<Items array<struct<{item_schema}>>>"
    )
    return parsed_df.select(
        "business_date",
        "file",
        "document",
        F.when(F.col("document").isNull(), text).alias("text"),
    )


def explode_documents(documents_df: DataFrame) -> DataFrame:
    """Explode documents to one row per ping, keeping a placeholder row for each empty or malformed document.

    Store this flattened form: Parquet is read in batches of thousands of rows, and a batch of nested
    documents would hold millions of pings.
    """
    file = F.when(F.col("document").isNull(), F.col("file")).alias("file")
    items_df = documents_df.select(
        "business_date",
        file,
        "text",
        F.posexplode_outer("document.Items").alias("place", "item"),
    )
    fields = [F.col("item")[key].alias(name) for key, name, _ in PING_FIELDS]
    return items_df.select(
        "business_date", "file", "text", F.isnotnull("place").alias("is_ping"), *fields
    )


def select_pings(exploded_df: DataFrame) -> DataFrame:
    """Select the pings from `explode_documents` output, with the columns of the `pings` table."""
    return exploded_df.where("is_ping").select(
        "business_date", *[name for _, name, _ in PING_FIELDS]
    )


def select_unreadable_documents(exploded_df: DataFrame) -> DataFrame:
    """Select the malformed documents from `explode_documents` output, for inspection or re-ingestion."""
    return exploded_df.where(F.isnotnull("file")).select(
        "business_date", "file", "text"
    )
