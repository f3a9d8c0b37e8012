"""Data profiling for undocumented sources. Profiles report names and counts, never raw values."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from leadlens.functions.labels import lookup
from leadlens.functions.numbers import coalesce_zero, percent, total
from leadlens.functions.text import normalise_field_name
from leadlens.operators.frames import explode_rows, union_by_name
from leadlens.session import create_local_df

MAX_LOOKUP_ROWS = 500
CODE_COLUMN_PATTERN = re.compile(
    "status|state|stage|type|code|reason|error|result|outcome|flag", re.IGNORECASE
)

# Column name substrings that suggest sensitive content. Deliberately broad, so expect false positives.
SENSITIVE_SUBSTRINGS = {
    "BANKING": "bsb sortcode accountnum accountno acct iban swift cardnum cvv bankaccount".split(),
    "IDENTITY": "tfn medicare passport licen ssn nationalid dob birth".split(),
    "CREDENTIAL": "password passwd secret token apikey hash salt".split(),
    "CONTACT/PII": "email phone mobile address postcode surname lastname firstname fullname".split(),
}


def _value(field: StructField) -> Column:
    return F.col(f"`{field.name}`")


def _value_if_type(field: StructField, data_type: type) -> Column:
    return _value(field) if isinstance(field.dataType, data_type) else F.lit(None)


def filled_rows(table: DataFrame) -> DataFrame:
    """Count each column's non-null values and the table's total rows in a single pass."""
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(_value(field)).alias("filled_rows"),
        )
        for field in table.schema
    ]
    counts_array = F.array(*counts).cast(
        "array<struct<column_name: string, filled_rows: bigint>>"
    )
    stats = table.agg(counts_array.alias("columns"), F.count("*").alias("table_rows"))
    return stats.select(F.inline("columns"), "table_rows")


def table_size(table: DataFrame) -> DataFrame:
    """Return the exact row and column counts, and whether the table is small enough to be a lookup table."""
    row_count = F.count("*")
    return table.agg(
        row_count.alias("table_rows"),
        F.lit(len(table.columns)).alias("table_columns"),
        row_count.between(1, MAX_LOOKUP_ROWS).alias("is_lookup"),
    )


def column_profile(table: DataFrame, stored_bytes: int | None = None) -> DataFrame:
    """Profile each column's type, null count and max string length, plus cardinality for code-like columns."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(_value(field)).alias("filled"),
            F.max(F.length(_value_if_type(field, StringType).cast("string"))).alias(
                "max_length"
            ),
        )
        for ordinal, field in enumerate(table.schema, start=1)
    ]
    code_fields = [
        field for field in table.schema if CODE_COLUMN_PATTERN.search(field.name)
    ]
    is_code = F.col("column_name").isin([field.name for field in code_fields])
    # Count distinct values in a separate pass, so Spark only expands rows for the few code columns.
    map_args = [
        arg
        for field in code_fields
        for arg in (F.lit(field.name), F.count_distinct(_value(field)))
    ]
    distinct_count = (
        table.agg(F.create_map(*map_args)).scalar()[F.col("column_name")]
        if code_fields
        else F.lit(None)
    )
    return (
        table.agg(
            F.array(*column_stats).alias("columns"), F.count("*").alias("table_rows")
        )
        .select(F.inline("columns"), "table_rows")
        .select(
            "column_name",
            "ordinal",
            "data_type",
            "table_rows",
            F.lit(stored_bytes).cast("bigint").alias("table_bytes"),
            F.col("table_rows").between(1, MAX_LOOKUP_ROWS).alias("is_lookup"),
            (F.col("table_rows") - F.col("filled")).alias("null_rows"),
            "max_length",
            is_code.alias("code_like"),
            distinct_count.cast("bigint").alias("distinct_values"),
        )
    )


def get_sensitive_category(column_name: str) -> str | None:
    name = column_name.lower().replace("_", "")
    return next(
        (
            category
            for category, substrings in SENSITIVE_SUBSTRINGS.items()
            if any(substring in name for substring in substrings)
        ),
        None,
    )


def find_sensitive_columns(table: DataFrame) -> DataFrame:
    """Return the columns whose names suggest sensitive content, with their non-null counts."""
    categories = {
        name: category
        for name in table.columns
        if (category := get_sensitive_category(name))
    }
    return filled_rows(table.select([f"`{name}`" for name in categories])).select(
        "column_name",
        lookup(categories, "column_name").cast("string").alias("category"),
        "filled_rows",
        "table_rows",
    )


def diff_schemas(left: DataFrame, right: DataFrame) -> DataFrame:
    """List the columns of both tables with presence flags and non-null counts, using `left` for shared columns."""
    right_only_columns = [
        f"`{name}`" for name in right.columns if name not in left.columns
    ]
    non_null_counts = [
        filled_rows(left),
        *(
            [filled_rows(right.select(right_only_columns))]
            if right_only_columns
            else []
        ),
    ]
    name = F.col("column_name")
    return union_by_name(non_null_counts).select(
        name,
        name.isin(left.columns).alias("in_left"),
        name.isin(right.columns).alias("in_right"),
        "filled_rows",
    )


def date_coverage(table: DataFrame) -> DataFrame:
    """Return row counts and min/max stored dates per date column and year, to expose gaps and sentinel values."""
    date_fields = [
        field
        for field in table.schema
        if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType)
    ]
    dates = F.array(*[_value(field).cast("date") for field in date_fields]).cast(
        "array<date>"
    )
    column_names = F.lit([field.name for field in date_fields]).cast("array<string>")
    column_window = Window.partitionBy("position")
    return (
        table.select(F.posexplode(dates).alias("position", "day"))
        .groupBy("position", F.year("day").alias("calendar_year"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
        .select(
            F.get(column_names, "position").alias("column_name"),
            "calendar_year",
            "row_count",
            F.col("first").cast("string").alias("first_date"),
            F.col("last").cast("string").alias("last_date"),
            F.min("first").over(column_window).cast("string").alias("column_first"),
            F.max("last").over(column_window).cast("string").alias("column_last"),
        )
    )


def key_candidates(
    tables: Mapping[str, DataFrame], parent_tables: Mapping[str, str]
) -> DataFrame:
    """Check each `*_id` column for uniqueness and for referential integrity with its parent table.

    `parent_tables` maps a column name to the table that should contain all its values. Value counts for
    all columns are computed in one pass per table. Each value then has at most one row per table, so
    the parent lookup uses a small window instead of one join per column.
    """
    spark = next(iter(tables.values())).sparkSession
    id_fields = [
        (name, field)
        for name, table in tables.items()
        for field in table.schema
        if field.name.endswith("_id")
    ]
    metadata_rows = [
        (index, name, field.name, parent_tables.get(field.name))
        for index, (name, field) in enumerate(id_fields)
    ]
    column_metadata = (
        create_local_df(
            spark,
            metadata_rows,
            "column_no int, table_name string, column_name string, home string",
        )
        .withColumn("is_parent", F.col("home") == F.col("table_name"))
        .withColumn("parent_table", F.nullif("home", "table_name"))
    )

    id_values = defaultdict(list)
    for index, (name, field) in enumerate(id_fields):
        as_number = _value_if_type(field, IntegralType).cast("bigint")
        as_text = F.when(as_number.isNull(), _value(field).cast("string"))
        id_values[name].append(
            {"column_no": index, "number": as_number, "text": as_text}
        )
    unpivoted = union_by_name(
        tables[name].select(explode_rows(*values)) for name, values in id_values.items()
    )
    is_non_null = F.col("number").isNotNull() | F.col("text").isNotNull()
    is_in_parent = is_non_null & F.col("in_parent")
    key_stats = (
        unpivoted.groupBy("column_no", "number", "text")
        .count()
        .join(F.broadcast(column_metadata), "column_no")
        .withColumn(
            "in_parent",
            F.bool_or("is_parent").over(
                Window.partitionBy("number", "text", "column_name")
            ),
        )
        .groupBy("column_no")
        .agg(
            total("count").alias("table_rows"),
            total("count", is_non_null).alias("filled_rows"),
            F.count_if(is_non_null).alias("distinct_values"),
            F.count_if(is_in_parent).alias("values_in_parent"),
            total("count", is_in_parent).alias("rows_in_parent"),
        )
    )
    has_parent = F.col("parent_table").isNotNull()
    return column_metadata.join(key_stats, "column_no", "left").select(
        "table_name",
        "column_name",
        *[
            coalesce_zero(name).alias(name)
            for name in ("table_rows", "filled_rows", "distinct_values")
        ],
        (coalesce_zero("distinct_values") == coalesce_zero("table_rows")).alias(
            "is_key"
        ),
        "parent_table",
        *[
            F.when(has_parent, coalesce_zero(name)).alias(name)
            for name in ("values_in_parent", "rows_in_parent")
        ],
    )


def profile_fields(key_values: DataFrame) -> DataFrame:
    """Return the row count, affiliate count and date range per field of a key/value table. Values are never read."""
    total_rows = key_values.agg(F.count("*")).scalar()
    return (
        key_values.groupBy(normalise_field_name("field_name").alias("field_name"))
        .agg(
            F.count("*").alias("rows_held"),
            F.count_distinct("affiliate_id").alias("affiliates"),
            F.min("created_utc").cast("date").alias("first_seen"),
            F.max("created_utc").cast("date").alias("last_seen"),
        )
        .withColumn("pct_of_rows", percent("rows_held", total_rows))
    )
