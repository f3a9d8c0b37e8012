"""Ingest ping logs from JSON files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.session import spooled
from leadlens.sources import ping_files
from leadlens.sources.exports import export


def read_landing(
    spark: SparkSession, folder: str, report_path: str, one_per_file: bool = False
) -> DataFrame:
    """Return the landed pings, parsed once for all downstream counts. Write unreadable documents to `report_path`."""
    parsed_df = spooled(
        ping_files.explode_documents(
            ping_files.read_documents(spark, folder, one_per_file)
        )
    )
    export(ping_files.select_unreadable_documents(parsed_df), report_path)
    return ping_files.select_pings(parsed_df)
