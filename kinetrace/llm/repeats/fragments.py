"""Split texts into fragments so that all occurrences of a window fall in fragments with the same key.

A window is any substring of the minimum repeat length. Its anchor is the k-mer inside it with the smallest hash
(a minimizer; Roberts et al., 2004), so equal windows have equal anchors at the same offset from their start.
That offset is the window's *column*. Consecutive windows with the same anchor form one fragment:

``doc_id``, ``start``, ``size``   location of its bytes
``lead``                          column of its first window; decreases by one for each subsequent window
``key``, ``digest``               hashes of the bytes shared by all its windows, and of the whole fragment
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    sequence,
    substring,
    xxhash64,
)

from kinetrace.llm.batches import (
    split_batches_by_bytes,
    get_bytes_and_offsets,
    map_in_arrow,
    find_run_starts,
)

# Number of windows per chunk in the minimizer search; small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 16

_BYTE_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def get_anchor_length(window: int) -> int:
    """Return the anchor length: the largest power of two that fits in half a window."""
    return 1 << max(window.bit_length() - 2, 0)


def build_fragments(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the fragments of all texts, without their bytes. Every window belongs to exactly one fragment."""

    def extract_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            if len(data) < window:
                continue
            text_indices, starts, ends, anchors = _find_fragment_bounds(
                data, offsets, window
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "start": (starts - offsets[text_indices]).astype(np.int32),
                    "size": (ends - starts).astype(np.int32),
                    "lead": (anchors - starts).astype(np.int32),
                    "key": _hash_byte_ranges(
                        data, anchors, anchors + get_anchor_length(window)
                    ),
                    "digest": _hash_byte_ranges(data, starts, ends),
                }
            )

    return map_in_arrow(
        texts_df,
        extract_fragments,
        "doc_id long, start int, size int, lead int, key long, digest long",
    )


def get_strip_widths(window: int) -> list[int]:
    """Return the decreasing strip widths used to split an oversized key, ending with a single column."""
    n_columns = window - get_anchor_length(window) + 1
    return [
        8**power for power in reversed(range(10)) if 2 * 8**power <= n_columns
    ] or [1]


def split_fragments(fragments_df: DataFrame, window: int, width: int) -> DataFrame:
    """Split fragments, which must include ``bytes``, into strips of ``width`` columns keyed on longer substrings.

    The windows in a strip share all but ``width - 1`` of their bytes, and the shared bytes become the key. Equal
    windows still get the same key, but a passage common to many documents no longer groups their differing contexts.
    """
    last_column = col("lead") - col("size") + window
    strips = sequence(floor(last_column / width), floor(col("lead") / width))
    strip_start = (col("strip") * width).cast("int")
    lead = least("lead", strip_start + width - 1)
    offset = col("lead") - lead
    size = window + lead - greatest(last_column, strip_start)
    split_df = fragments_df.withColumn("strip", explode(strips)).select(
        "doc_id",
        (col("start") + offset).alias("start"),
        size.alias("size"),
        lead.alias("lead"),
        xxhash64(
            "strip",
            substring("bytes", col("lead") - strip_start + 1, window - width + 1),
        ).alias("key"),
        substring("bytes", offset + 1, size).alias("bytes"),
    )
    return split_df.withColumn("digest", xxhash64("bytes"))


def _find_fragment_bounds(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor position of each fragment in a buffer of concatenated texts."""
    change_points, anchors = [], []
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        minimizers = _find_minimizers(
            data[chunk_start : chunk_start + _CHUNK_BYTES + window - 1], window
        )
        run_starts = find_run_starts(minimizers)
        change_points.append(run_starts + chunk_start)
        anchors.append(minimizers[run_starts].astype(np.int64) + chunk_start)
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    merged_run_starts = find_run_starts(anchors)
    change_points = change_points[merged_run_starts]
    anchors = anchors[merged_run_starts]
    boundaries = np.unique(
        np.concatenate([change_points, offsets, np.maximum(offsets - window + 1, 0)])
    )
    starts = boundaries[:-1]
    ends = boundaries[1:] + window - 1
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = ends <= offsets[text_indices + 1]
    return (
        text_indices[in_bounds],
        starts[in_bounds],
        ends[in_bounds],
        anchors[np.searchsorted(change_points, starts[in_bounds], "right") - 1],
    )


def _find_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each window's leftmost minimum hash. Hashes and minima are both computed by doubling."""
    hashes, span_length = _BYTE_HASHES[data], 1
    while span_length < get_anchor_length(window):
        hashes = (
            hashes[:-span_length] * (_BYTE_HASHES[span_length.bit_length()] | 1)
            + hashes[span_length:]
        )
        span_length *= 2
    n_columns = window - span_length + 1
    minima = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span_length = 1
    while span_length < n_columns:
        step = min(span_length, n_columns - span_length)
        minima = np.minimum(minima[:-step], minima[step:])
        span_length += step
    return minima.astype(np.uint32)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    raw_bytes = data.tobytes()
    hashes = [
        xxhash.xxh3_64_intdigest(raw_bytes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)
