"""SparkSession setup, shared temporary storage and helpers that run Spark jobs eagerly."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadlens.sources.files import Folder

T = TypeVar("T")
log = logging.getLogger("leadlens")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 8

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON payloads compress about 30x, so a default-sized input split would take minutes to parse.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One report refresh compiles about 1,000 classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended options. Results do not depend on these options."""
    builder = SparkSession.builder.appName("leadlens").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. On a cluster, configure it with `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="leadlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that downstream branches and retries do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spooled(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in a new temporary folder, which is deleted when the application exits.

    Prefer this to `checkpointed` for large DataFrames: Parquet is much smaller and supports column pruning.
    """
    path = new_temp_path(df.sparkSession, "spool")
    df.write.parquet(path)
    Folder(df.sparkSession, path).remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes, instead of at the driver's next garbage collection.

    Intended for a chain of `spooled` steps that each run only once. The previous setting is restored on exit.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, as a local relation that the optimizer knows is small."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def collect_distinct_dates(df: DataFrame, column: str = "business_date") -> list[date]:
    """Return a column's distinct non-null dates in ascending order. Low cardinality makes them safe to collect."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    Wait for all jobs to finish, then raise the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def log_failure(operation: str, error: Exception) -> str:
    """Log a non-fatal failure and return a one-line summary for a ledger or run history."""
    # Py4J puts the JVM error message on the second line; the first only names the failed call.
    message = str(getattr(error, "java_exception", None) or error)
    summary = f"{type(error).__name__}: {next(iter(message.strip().splitlines()), '')}"
    log.warning("%s failed: %s", operation, summary)
    log.debug("%s failed", operation, exc_info=error)
    return summary
