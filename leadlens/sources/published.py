"""Versioned Parquet tables with atomic commits, so that readers never see partial writes.

Spark's overwrite mode deletes old files before or while writing new ones, so a failed job loses
data, and a date partition with no new rows is never cleared. Here each write goes to a new folder
and is then committed by creating a small versioned manifest that lists the table's folders and
their file counts.
"""

from __future__ import annotations

import json
import threading
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlens.sources.files import Folder

# Maps partition columns to the values to match, which may include None. An empty scope matches the whole table.
PartitionScope = Mapping[str, Iterable]
Transform = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_publish_lock = threading.Lock()


def _version_file_name(version: int) -> str:
    return f"_version-{version:010d}.json"


def _parse_partition_path(folder: str) -> dict[str, str]:
    return {
        name: unquote(value)
        for name, value in (part.split("=", 1) for part in folder.split("/"))
    }


def _filter_partition_folders(
    folders: Iterable[str], scope: PartitionScope
) -> list[str]:
    filters = {
        name: {
            _NULL_PARTITION if value is None else str(value) for value in scope[name]
        }
        for name in scope
    }
    return [
        folder
        for folder in folders
        if all(_parse_partition_path(folder)[name] in filters[name] for name in filters)
    ]


def _filter_to_scope(rows: DataFrame, scope: PartitionScope) -> DataFrame:
    for name in scope:
        values = list(scope[name])
        non_null_values = [value for value in values if value is not None]
        rows = rows.where(
            F.col(name).isin(non_null_values) | (F.isnull(name) & F.lit(None in values))
        )
    return rows


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


class PublishedTable:
    """A versioned Parquet table that supports one writing application at a time and any number of readers."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = tuple(partition_by)
        self._folder = Folder(spark, self.path)

    def version(self) -> int:
        """Return the latest published version, or 0 if the table does not exist yet.

        Manifests are numbered consecutively, so a binary search finds the latest without listing the folder.
        """
        upper_bound = 1
        while self._folder.has(_version_file_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._folder.has(_version_file_name(n)),
        )

    def _current(self) -> dict:
        version = self.version()
        manifest = (
            json.loads(self._folder.read(_version_file_name(version)))
            if version
            else {"version": 0, "folders": {}}
        )
        # Legacy manifests list folders without file counts, so each is treated as having one file.
        return manifest | {"folders": Counter(manifest["folders"])}

    def read(
        self, fallback_schema: StructType | str | None = None, **scope: Iterable
    ) -> DataFrame:
        """Read a snapshot of the table, or of the partitions in `scope`. Later writes do not affect the result.

        Folders outside the scope are pruned before listing, so they add no listing cost and may even be missing.
        If the table does not exist, return an empty DataFrame with `fallback_schema`, or raise if none is given.
        """
        manifest, scope = self._current(), {
            name: list(values) for name, values in scope.items()
        }
        if manifest["version"]:
            folders = _filter_partition_folders(manifest["folders"], scope)
            return _filter_to_scope(
                self._scan(folders, StructType.fromJson(manifest["schema"])), scope
            )
        if fallback_schema is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return _create_empty_df(
            self.spark,
            (
                StructType.fromDDL(fallback_schema)
                if isinstance(fallback_schema, str)
                else fallback_schema
            ),
        )

    def salvage(self, **scope: Sequence) -> DataFrame:
        """Read an existing table, skipping corrupt and missing files, and add each row's `file_path`."""
        manifest = self._current()
        schema = StructType.fromJson(manifest["schema"])
        if existing_folders := list(
            filter(
                self._folder.has, _filter_partition_folders(manifest["folders"], scope)
            )
        ):
            rows = self._scan(
                existing_folders,
                schema,
                ignoreCorruptFiles=True,
                ignoreMissingFiles=True,
            )
            return rows.select("*", "_metadata.file_path")
        return _create_empty_df(self.spark, schema.add("file_path", "string"))

    def published_files(self, name: str, **scope: Iterable) -> list[tuple[str, int]]:
        """Return the value of partition column `name` and the published file count for each active folder."""
        folders = self._current()["folders"]
        return [
            (_parse_partition_path(folder)[name], folders[folder])
            for folder in _filter_partition_folders(folders, scope)
        ]

    def partition_values(self, name: str, **scope: Iterable) -> set[str]:
        """Return the values of partition column `name` that have data, using only the manifest."""
        return {value for value, _ in self.published_files(name, **scope)}

    def replace(
        self,
        rows: DataFrame,
        attach_metrics: Transform | None = None,
        **scope: Sequence,
    ) -> None:
        """Overwrite the whole table, or the partitions in `scope`, with `rows`.

        In-scope partitions with no new rows are cleared, and rows outside the scope are not written.
        `attach_metrics` is applied after the last shuffle, where Spark counts a retried task only once.
        """
        self._publish(
            self._write(_filter_to_scope(rows, scope), attach_metrics),
            scope,
            schema=rows.schema.jsonValue(),
        )

    def replace_days(self, rows: DataFrame) -> None:
        """Dynamically overwrite by the first partition column, replacing only the values present in `rows`."""
        written_folders = self._write(rows)
        name = self.partition_by[0]
        overwrite_scope = {
            name: [_parse_partition_path(folder)[name] for folder in written_folders]
        }
        self._publish(written_folders, overwrite_scope, schema=rows.schema.jsonValue())

    def append(self, rows: DataFrame, **drop_scope: Sequence) -> None:
        """Append rows to any partitions and, in the same commit, drop the existing data in `drop_scope`, if given."""
        self._publish(
            self._write(rows), drop_scope or None, schema=rows.schema.jsonValue()
        )

    def clear(self, **scope: Iterable) -> None:
        """Logically delete the partitions in `scope`, or all rows if no scope is given."""
        if self.version():
            self._publish({}, scope)

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Run an insert-only merge: append rows with new keys and leave existing rows unchanged."""
        self.append(
            rows.join(self.read(rows.schema), list(keys), "left_anti").select(
                rows.columns
            )
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str], **scope: Sequence) -> None:
        """Upsert `rows` using a null-safe match on `keys`, rewriting only the partitions in `scope`."""
        existing_df = self.read(rows.schema, **scope)
        unmatched_df = existing_df.join(
            rows, [existing_df[key].eqNullSafe(rows[key]) for key in keys], "left_anti"
        )
        self.replace(rows.unionByName(unmatched_df), **scope)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders for retention cleanup: replaced data and failed or in-progress writes."""
        active_folders = set(self._current()["folders"])
        return [
            f"{self.path}/{folder}"
            for folder in self._leaves("write=*")
            if folder not in active_folders
        ]

    def _leaves(self, write_dir: str, *subpatterns: str) -> list[str]:
        return self._folder.find(
            "/".join(
                [write_dir, *(f"{name}=*" for name in self.partition_by), *subpatterns]
            )
        )

    def _write(
        self, rows: DataFrame, attach_metrics: Transform | None = None
    ) -> Mapping[str, int]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        if self.partition_by:
            # Rebalance to write one file per small partition and split skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        (attach_metrics(rows) if attach_metrics else rows).write.partitionBy(
            *self.partition_by
        ).parquet(f"{self.path}/{write_dir}")
        return Counter(
            file.rpartition("/")[0] for file in self._leaves(write_dir, "part-*")
        )

    def _publish(
        self, added: Mapping[str, int], drop_scope: PartitionScope | None, **updates
    ) -> None:
        with _publish_lock:
            manifest = self._current()
            dropped = (
                set()
                if drop_scope is None
                else set(_filter_partition_folders(manifest["folders"], drop_scope))
            )
            folders = {
                name: count
                for name, count in manifest["folders"].items()
                if name not in dropped
            } | dict(added)
            new_manifest = (
                manifest
                | updates
                | {"version": manifest["version"] + 1, "folders": folders}
            )
            self._folder.create(
                _version_file_name(new_manifest["version"]), json.dumps(new_manifest)
            )

    def _scan(
        self, folders: Sequence[str], schema: StructType, **options: bool
    ) -> DataFrame:
        if not folders:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).options(basePath=self.path, **options)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            [f"`{name}`" for name in schema.names]
        )
