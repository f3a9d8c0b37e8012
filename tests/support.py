"""Test helpers for building small tables and comparing results against DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StringType, StructType

from leadlens.settings import Settings
from leadlens.sources.schemas import SCHEMAS

EXAMPLES_DIR = Path(__file__).resolve().parents[1] / "examples"
EXAMPLE_SETTINGS = Settings.parse(
    (EXAMPLES_DIR / "settings.toml").read_text(), datetime.min
)
TODAY = EXAMPLE_SETTINGS.today
YESTERDAY = EXAMPLE_SETTINGS.yesterday
LAST_30_DAYS = EXAMPLE_SETTINGS.last_days(30)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        (
            dict(row)
            if isinstance(row, dict)
            else dict(zip(schema.names, row, strict=True))
        )
        for row in rows
    ]
    decimal_columns = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    for record in records:
        assert set(record) <= set(schema.names)
        record.update(
            {
                name: Decimal(str(record[name]))
                for name in decimal_columns
                if record.get(name) is not None
            }
        )
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    struct = StructType.fromDDL(schema)
    return SparkSession.active().createDataFrame(_to_arrow_table(struct, rows), struct)


def _add_sequential_ids(table_name: str, rows: Iterable[dict]) -> list[dict]:
    id_field = StructType.fromDDL(SCHEMAS[table_name])[0]
    id_type = str if isinstance(id_field.dataType, StringType) else int
    return [
        {id_field.name: id_type(row_number), **row}
        for row_number, row in enumerate(rows, start=1)
    ]


def source(table_name: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Create a source DataFrame. Each row's ID defaults to its 1-based row number."""
    return make_df(SCHEMAS[table_name], _add_sequential_ids(table_name, rows))


def write_sources(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every source table as Parquet and return the directory. Tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table_name, schema in SCHEMAS.items():
        arrow_table = _to_arrow_table(
            StructType.fromDDL(schema),
            _add_sequential_ids(table_name, tables.get(table_name, ())),
        )
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def write_landing_file(landing_dir: Path, schema: str, rows: Iterable[dict]) -> None:
    """Add a Parquet file to a stream's landing directory, with an mtime one second after the previous file's."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(StructType.fromDDL(schema), rows),
        landing_dir / f"{file_index}.parquet",
    )
    os.utime(landing_dir / f"{file_index}.parquet", (1e9 + file_index,) * 2)


def make_ping(day: date, time: str = "10:00:00", **overrides) -> dict:
    return {"business_date": day, "created_local": f"{day}T{time}", **overrides}


def make_fetch(kind: str, day: date, payload: dict | str | None, **overrides) -> dict:
    """Build a fetch record, defaulting to a daily fetch of shard 1 with HTTP status 200."""
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    defaults = {
        "shard_id": 1,
        "purpose": "daily",
        "end_date": day,
        "fetched_utc": at("2026-10-14"),
        "http_status": 200,
    }
    return {
        **defaults,
        "kind": kind,
        "business_date": day,
        "payload": payload_text,
        **overrides,
    }


def make_applicant(
    payload: dict | str | None, day: date = YESTERDAY, **overrides
) -> dict:
    return {
        "business_date": day,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        **overrides,
    }


def _null_safe_sort_key(row: Sequence) -> tuple:
    return tuple((value is not None, value) for value in row)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df`, or just the given columns, as sorted tuples with nulls first."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_null_safe_sort_key,
    )


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in rows(df, name)]


def only(df: DataFrame):
    (row,) = df.collect()
    return row


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def assert_same_rows(actual: pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Only floating-point columns are compared with a tolerance."""
    float_mask = [pa.types.is_floating(field.type) for field in actual.schema]

    def sort_rows(records: Iterable[Sequence]) -> list[Sequence]:
        return sorted(
            records,
            key=lambda row: _null_safe_sort_key(
                [value for value, is_float in zip(row, float_mask) if not is_float]
                + list(row)
            ),
        )

    def values_match(left, right, is_float: bool) -> bool:
        if is_float and None not in (left, right):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sort_rows(zip(*(values.to_pylist() for values in actual.columns)))
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(values_match, actual_row, expected_row, float_mask)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    cursor = connect_duckdb(data_dir).execute(sql)
    assert actual.column_names == [description[0] for description in cursor.description]
    assert_same_rows(actual, cursor.fetchall())


NON_NULLABLE_COLUMNS = {
    "business_date",
    "loaded_utc",
    "end_date",
    "fetched_utc",
    "kind",
    "purpose",
    "shard_id",
    "at_utc",
}
SKEWED_KEY_COLUMNS = {
    "application_id",
    "lead_id",
    "affiliate_id",
    "tier_id",
    "username",
    "ip_address",
}


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    """Copy the tables, nulling 1/12 of nullable values, skewing 1/3 of each join key to a hot key and adding duplicates.

    A replayed stage event may differ from the original, and may even have an earlier load timestamp.
    """
    connection = connect_duckdb(data_dir)
    hot_keys = {
        "application_id": "(SELECT max_by(application_id, created_utc) FROM applications)",
        "lead_id": "(SELECT min(lead_id) FROM leads)",
        "affiliate_id": "59",
        "tier_id": "(SELECT min(tier_id) FROM lender_tiers)",
        "username": "'shared'",
        "ip_address": "'198.51.100.1'",
    }
    replay_projection = "* REPLACE (loaded_utc + INTERVAL (if(event_id % 2 = 0, 7, -7)) SECOND AS loaded_utc)"
    duplicate_projections = {"pings": "*", "stage_events": replay_projection}
    for table in SCHEMAS:
        id_column, *other_columns = [
            row[0] for row in connection.execute(f"DESCRIBE {table}").fetchall()
        ]
        row_key = f"{id_column}, loaded_utc" if table == "stage_events" else id_column

        def build_dirty_expr(name: str) -> str:
            hash_bucket = f"hash(concat({row_key}, '{name}')) % 12"
            value = (
                f"if({hash_bucket} >= 8, {hot_keys[name]}, {name})"
                if name in SKEWED_KEY_COLUMNS
                else name
            )
            return (
                name
                if name in NON_NULLABLE_COLUMNS
                else f"if({hash_bucket} = 0, NULL, {value}) AS {name}"
            )

        union_clause = (
            f" UNION ALL SELECT {duplicate_projections[table]} FROM {table} WHERE {id_column} % 9 = 0"
            if table in duplicate_projections
            else ""
        )
        query = f"SELECT {id_column}, {', '.join(map(build_dirty_expr, other_columns))} FROM (SELECT * FROM {table}{union_clause})"
        connection.execute(
            f"COPY ({query} ORDER BY hash({id_column})) TO '{output_dir}/{table}.parquet'"
        )
    return str(output_dir)
