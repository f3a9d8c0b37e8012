"""Export results for users and downstream systems. Exports go to a new folder and never overwrite existing data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from leadlens.session import run_concurrently

FORMATS = ("json", "csv", "parquet")


def _cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimals to double so that JSON output has `0.0` and `12.5` instead of `0E-6` and `12.500000`."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def export(df: DataFrame, path: str, file_format: str = "json") -> None:
    """Write JSON Lines with ISO dates and explicit nulls, CSV with a header even when empty, or Parquet."""
    if file_format == "json":
        _cast_decimals_to_double(df).write.json(path, ignoreNullFields=False)
    elif file_format == "csv":
        df.write.csv(
            path,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    elif file_format == "parquet":
        df.write.parquet(path)
    else:
        raise ValueError(f"unknown format {file_format!r}; expected one of {FORMATS}")


def export_all(
    results: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> None:
    """Export each result to `<folder>/<name>` concurrently."""
    spark = next(iter(results.values())).sparkSession
    run_concurrently(
        spark,
        [
            partial(export, df, f"{folder}/{name}", file_format)
            for name, df in results.items()
        ],
    )


def export_document(
    spark: SparkSession, sections: Mapping[str, DataFrame], path: str
) -> None:
    """Write one JSON object with an array per section, each sorted by its columns from left to right.

    The document is a single row, so use this only for briefings with bounded sections, such as top-k lists
    or one row per check, day or tier. Use `export` for results that grow with data volume.
    """
    section_arrays = [
        _cast_decimals_to_double(df)
        .agg(F.sort_array(F.collect_list(F.struct("*"))))
        .scalar()
        .alias(name)
        for name, df in sections.items()
    ]
    spark.range(1, numPartitions=1).select(section_arrays).write.json(
        path, ignoreNullFields=False
    )
