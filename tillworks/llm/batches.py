"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillworks import storage
from tillworks.llm import ragged

# Fixed per-row overhead, which bounds the row count of a batch even when its texts are empty.
_BYTES_PER_ROW = 64

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors when it runs from a source directory."""
    package_dir = Path(__file__).parent.parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    work_dir = storage.create_work_folder(spark, "code")
    zip_path = storage.join(work_dir, f"{Path(work_dir).name}.zip")
    storage.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, zip_path))
    _shipped_contexts.add(spark.sparkContext)


def map_in_batches(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    batch_size: int,
) -> Column:
    """Apply ``func`` to a string or list column in batches of about ``batch_size`` bytes or items.

    An oversized value is never split: it is processed as its own batch.
    """
    ship_package(SparkSession.active())

    @arrow_udf(return_type)
    def batched_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch, batch_size):
                yield func(batch[row_slice])

    return batched_udf(values)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    batch_bytes: int,
) -> Column:
    """Run ``map_in_batches`` after replacing invalid UTF-8, so ``func`` can decode the text."""
    return map_in_batches(func, make_valid_utf8(text), return_type, batch_bytes)


def iter_batch_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Iterate over slices of a string or list column, each of about ``size`` bytes or items."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return ragged.batch_slices(
        length_func(values).fill_null(0).to_numpy() + _BYTES_PER_ROW, size
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into flat values and offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat values into a binary column, which Spark transfers much faster than arrays."""
    buffers = pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(
        values
    )
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def to_struct_array(**columns: np.ndarray | pa.Array) -> pa.Array:
    """Combine columns into a single struct column."""
    return pa.record_batch(columns).to_struct_array()
