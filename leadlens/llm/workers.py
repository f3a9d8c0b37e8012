"""Helpers for running this package's Arrow and NumPy code in Spark tasks with bounded memory."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName
from leadlens.session import get_shared_folder
from leadlens.sources.files import Folder

SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PREPARED_APPLICATIONS = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package source to the executors once per application, so it need not be installed on them.

    Unless already configured, also cap the Arrow batch size at a few slices, as both the JVM and Python buffer batches.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _PREPARED_APPLICATIONS or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = get_shared_folder(spark)
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    Folder(spark, folder).create(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(Folder(spark, folder).uri(archive_name))
    _PREPARED_APPLICATIONS.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused Arrow memory. Python workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_BYTES` of texts or id lists, as processing needs many times the input size."""
    is_list = pa.types.is_list(values.type)
    sizes = pc.fill_null(
        values.value_lengths() if is_list else pc.binary_length(values), 0
    ).to_numpy()
    sizes = sizes.astype(np.int64) * (
        values.type.value_type.byte_width if is_list else 1
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
        if start < end
    )
    release_memory()


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: ColumnOrName,
    *other_cols: ColumnOrName,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of a text column and any additional columns."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if other_cols else (batch,)
            for rows in iter_slices(columns[0]):
                yield func(*[column[rows] for column in columns])

    prepare_workers(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_col, *other_cols)
