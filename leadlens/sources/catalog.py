"""Source table catalogs backed by a Parquet folder or a JDBC database."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.sources.files import Folder
from leadlens.sources.schemas import SCHEMAS


class SourceTables:
    """A folder with one `<name>.parquet` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = Folder(spark, self.folder)

    def path(self, name: str) -> str:
        if not self._files.has(f"{name}.parquet"):
            raise FileNotFoundError(f"there is no table {name} in {self.folder}")
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a known table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read any table with its stored schema, for jobs that copy or profile its columns."""
        return self.spark.read.parquet(self.path(name))

    def stored_bytes(self, name: str) -> int:
        return self._files.size(f"{name}.parquet")


def build_guid_predicates(key: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that partition a random GUID column evenly. Every value, even null, matches exactly one.

    Some databases sort GUIDs by the first group and others by the last, so each boundary is encoded in both.
    """
    prefixes = [
        f"{256 * index // num_partitions:02x}" for index in range(1, num_partitions)
    ]
    bounds = [
        f"'{prefix}000000-0000-0000-0000-{prefix}0000000000'" for prefix in prefixes
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
    ]
    return [
        f"({key} < {bounds[0]} OR {key} IS NULL)",
        *inner_predicates,
        f"{key} >= {bounds[-1]}",
    ]


class DatabaseTables:
    """Tables read over JDBC, with column pruning and predicate pushdown.

    `split_columns` maps each large table to an integer or GUID partition column, which is used to read
    `connections` key ranges in parallel. `options` are passed to Spark's JDBC source.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        split_columns: Mapping[str, str] | None = None,
        connections: int = 8,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._split_columns = dict(split_columns or {})
        self._connections = connections
        self._options = {"url": url, "fetchsize": "10000", **(options or {})}

    def _load(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options, **options).load()

    def as_stored(self, name: str) -> DataFrame:
        key = self._split_columns.get(name)
        unpartitioned_df = self._load(dbtable=name)
        if key and unpartitioned_df.select(key).dtypes[0][1] == "string":
            predicates = build_guid_predicates(key, self._connections)
            return self.spark.read.jdbc(
                self._options["url"],
                name,
                predicates=predicates,
                properties=self._options,
            )
        if key:
            lower, upper = self._load(
                query=f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {name}"
            ).first()
            if lower is not None:
                return self._load(
                    dbtable=name,
                    partitionColumn=key,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self._connections,
                )
        return unpartitioned_df

    def stored_bytes(self, name: str) -> None:
        """Return None, because JDBC has no portable way to query a table's size."""
        return None


def read_generations(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union successive generations of a table, adding a `generation` column that identifies each row's source.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    dfs = [
        spark.read.parquet(path).withColumn("generation", F.lit(name))
        for name, path in paths.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
