"""Helpers for Arrow text batches within a task: splitting by byte size and converting to and from flat arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Target bytes of text per batch. Peak memory is a small multiple of this, or of the longest text if that is larger.
BATCH_BYTES = 2 << 20

# Per-row overhead added to the text size, so batches of empty texts are also bounded.
_ROW_BYTES = 32

# Spark's default limit is 64 MB, and each batch is copied several times off-heap during transfer to Python.
ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``2 * BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_MAX_BYTES_CONF, 2 * BATCH_BYTES)


def map_in_arrow(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit. Python workers are reused, so each task releases unused memory."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def id_field_ddl(df: DataFrame, name: str = "doc_id") -> str:
    """Return the DDL field definition for a column that a Python function passes through unchanged."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def slice_by_bytes(sizes: np.ndarray, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` each. A slice can exceed the limit only by its last row."""
    row_bytes = sizes.astype(np.int64) + _ROW_BYTES
    chunk_ids = (np.cumsum(row_bytes) - row_bytes) // max_bytes
    for start, stop in pairwise([*find_run_starts(chunk_ids).tolist(), len(sizes)]):
        yield slice(start, stop)


def split_texts_by_bytes(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split an array of non-null texts into chunks of about ``max_bytes`` each."""
    return (
        texts[row_slice]
        for row_slice in slice_by_bytes(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def split_batches_by_bytes(
    batches: Batches, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches of any size into chunks with about ``BATCH_BYTES`` of data in ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(pc.binary_length(batch[column]).to_numpy()):
            yield batch[row_slice]


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert item sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    sizes = np.maximum(stops - starts, 0)
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def lookup_indices(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``table``, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(table)).fill_null(-1).to_numpy()
