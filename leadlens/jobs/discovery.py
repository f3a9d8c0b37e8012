"""Profile the tables of a folder or database concurrently, continuing past any that cannot be read."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators import profiling
from leadlens.operators.frames import union_by_name
from leadlens.session import run_concurrently, create_local_df, log_failure
from leadlens.sources.catalog import DatabaseTables, SourceTables

Source = SourceTables | DatabaseTables
NOTES_SCHEMA = "table_name string, note string"


def _collect_profiles(
    source: Source, table_names: Sequence[str], profiler: Callable[[str], DataFrame]
) -> DataFrame:
    """Profile each table independently, collecting only the result (one row per column, or per column and year)."""
    failures = []

    def try_profile(name: str) -> DataFrame | None:
        try:
            profile_df = profiler(name).select(F.lit(name).alias("table_name"), "*")
            return create_local_df(
                source.spark, profile_df.collect(), profile_df.schema
            )
        except Exception as error:
            failures.append((name, log_failure(f"profiling {name}", error)))
            return None

    results = run_concurrently(
        source.spark, [partial(try_profile, name) for name in table_names]
    )
    profiles = [df for df in results if df is not None]
    return union_by_name(
        [*profiles, create_local_df(source.spark, failures, NOTES_SCHEMA)]
    ).coalesce(1)


def profile_tables(
    source: Source,
    table_names: Sequence[str],
    profiler: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a `profiling` operator to each table. A table that fails yields one row with the error in `note`."""
    return _collect_profiles(
        source, table_names, lambda name: profiler(source.as_stored(name))
    )


def profile_columns(source: Source, table_names: Sequence[str]) -> DataFrame:
    """Run `profiling.column_profile` on each table, including the table's stored size."""

    def profile_table(name: str) -> DataFrame:
        return profiling.column_profile(
            source.as_stored(name), source.stored_bytes(name)
        )

    return _collect_profiles(source, table_names, profile_table)
