"""Convert columns between Spark, Arrow and NumPy in batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import curbflow
from curbflow.sources.filesystem import Location
from curbflow.sources.scratch import create_temp_folder

# Vectorized code needs tens of bytes per byte of text, and is fastest when that working set fits in the CPU cache.
SLICE_BYTES = 512 * 1024

MEMORY_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * SLICE_BYTES),
    # With vectored reads of a mounted file, each reader thread retains an off-heap buffer as large as the
    # column chunk. A single wide text column gains little from parallel reads anyway.
    "parquet.hadoop.vectored.io.enabled": "false",
}

Batches = Iterable[pa.RecordBatch]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it even if it is installed only on the driver.

    Also apply any :data:`MEMORY_SETTINGS` not already set in the session or its Hadoop configuration.
    """
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for key, value in MEMORY_SETTINGS.items():
        if hadoop_conf.get(key) is None:
            spark.conf.set(key, value)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(curbflow.__file__).parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        target = Location(spark, f"{create_temp_folder(spark)}/curbflow-library.zip")
        target.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri())
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library importable on the executors."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def to_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 value offsets of a string or binary column without nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary column to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous segments to n + 1 offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(offsets: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive segments with up to ``max_size`` elements. A larger segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_size(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about :data:`SLICE_BYTES` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(to_bytes_and_offsets(batch["text"])[1]):
            yield batch[row_slice]
