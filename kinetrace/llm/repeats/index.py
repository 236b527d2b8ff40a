"""Build suffix indexes for many fragment collections using sequential file I/O, and scan them for repeats.

Fragments are transposed into columns of symbols. Each pass reads every collection's partial index from shared
storage, inserts its next columns and writes it to new files. A task therefore holds one collection at a time, and
losing an executor only requires recomputing part of one pass.

A symbol is eight bytes, aligned to the fragment's anchor. This reduces the column and row counts by a factor of eight
and is lossless: equal windows have the same offset from their anchors, so they are split into the same symbols.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from kinetrace.llm.batches import (
    get_bytes_and_offsets,
    map_in_arrow,
    ranges,
    find_run_starts,
)
from kinetrace.llm.repeats.bwt import Transform
from kinetrace.llm.repeats.fragments import get_anchor_length
from kinetrace.sources.storage import materialize_steps

SYMBOL_BYTES = 8
COLUMNS_PER_PASS = 16

# Average number of fragments indexed together.
FRAGMENTS_PER_COLLECTION = 1024

_FIELD_TYPES = dict.fromkeys(
    ["starts", "sizes", "paddings", "columns", "heights", *Transform._fields], np.int32
)
_FIELD_TYPES |= {"doc_ids": np.int64, "alphabet": np.uint8}
_INDEX_SCHEMA = ", ".join(f"{name} binary" for name in _FIELD_TYPES)

# Small row groups keep memory usage low when scanning these wide rows.
_INDEX_WRITE_OPTIONS = {
    "parquet.block.size": "4194304",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


def find_repeated_windows(
    fragments_df: DataFrame, window: int, columns_per_pass: int = COLUMNS_PER_PASS
) -> DataFrame:
    """Return spans ``(doc_id, start, end)`` of repeated windows in the fragments, which must include ``bytes``.

    Fragments are bucketed into collections by key. Keys can share a collection, since equal windows are repeats
    regardless of key.
    """
    width = min(SYMBOL_BYTES, get_anchor_length(window))
    n_fragments, max_size = fragments_df.agg(count("*"), F.max("size")).first()
    n_collections = max(math.ceil(n_fragments / FRAGMENTS_PER_COLLECTION), 1)
    n_passes = (
        math.ceil((max_size // width + 2) / columns_per_pass) if n_fragments else 0
    )

    def insert_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            collection.advanced(columns_per_pass, width).to_batch()
            for collection in _read_collections(batches)
        )

    def scan_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            collection.repeats(window, width)
            for collection in _read_collections(batches)
        )

    def init_index(fragments: pa.Table) -> pa.Table:
        return pa.table(
            Collection.of(fragments, width).advanced(columns_per_pass, width).to_batch()
        )

    bucketed_df = fragments_df.select(
        pmod("key", lit(n_collections)).alias("number"),
        "doc_id",
        "start",
        "lead",
        "bytes",
    )
    initial_index_df = bucketed_df.groupBy("number").applyInArrow(
        init_index, _INDEX_SCHEMA
    )
    passes = [
        lambda index_df: map_in_arrow(index_df, insert_columns, _INDEX_SCHEMA)
    ] * (n_passes - 1)
    final_index_df = materialize_steps(
        initial_index_df, passes, "suffix-index", _INDEX_WRITE_OPTIONS
    )
    return map_in_arrow(final_index_df, scan_repeats, "doc_id long, start int, end int")


@dataclass(frozen=True)
class Collection:
    """Fragments sorted longest first and padded to whole symbols, with their index and the columns left to insert.

    ``columns`` concatenates the symbol columns from right to left, and ``heights`` holds the fragment count of each.
    """

    doc_ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    paddings: np.ndarray
    alphabet: np.ndarray
    columns: np.ndarray
    heights: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, fragments: pa.Table, width: int) -> "Collection":
        """Transpose fragments into columns of ``width``-byte symbols."""
        data, offsets = get_bytes_and_offsets(fragments["bytes"].combine_chunks())
        sizes = np.diff(offsets)
        left_pad = -fragments["lead"].to_numpy() % width
        right_pad = -(left_pad + sizes) % width
        lengths = (left_pad + sizes + right_pad) // width
        ends = np.cumsum(lengths)
        padded = np.zeros(ends[-1] * width, np.uint8)
        padded[ranges(ends * width - right_pad - sizes, ends * width - right_pad)] = (
            data
        )
        unique_symbols, symbol_ids = np.unique(
            padded.view(f">u{width}").astype(np.uint64), return_inverse=True
        )
        alphabet = np.insert(unique_symbols, 0, 0).astype(f">u{width}").view(np.uint8)

        order = np.argsort(-lengths)
        heights = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        columns = np.concatenate(
            [
                symbol_ids[ends[order[:height]] - 1 - i] + 1
                for i, height in enumerate(heights)
            ]
        )
        metadata = (
            fragments["doc_id"].to_numpy(),
            fragments["start"].to_numpy(),
            sizes,
            right_pad,
        )
        empty_transform = Transform.of_empty_strings(len(order))
        return cls(
            *(field[order] for field in metadata),
            alphabet,
            columns,
            heights,
            *empty_transform,
        )

    def advanced(self, n_columns: int, width: int) -> "Collection":
        """Return a copy of the collection with the next ``n_columns`` columns inserted in order."""
        transform = Transform(self.bwt, self.lcp, self.rows)
        columns = self.columns
        for height in self.heights[:n_columns]:
            transform = transform.with_column(
                columns[:height], self.alphabet.reshape(-1, width)
            )
            columns = columns[height:]
        return replace(
            self,
            columns=columns,
            heights=self.heights[n_columns:],
            **transform._asdict(),
        )

    def repeats(self, window: int, width: int) -> pa.RecordBatch:
        """Return a span for each run of consecutive repeated windows. The index must be complete.

        A window starts ``shift`` bytes before a suffix. Two windows are equal if their BWT symbols end with the
        same ``shift`` bytes and the LCP values between their rows cover the remaining bytes.
        """
        string_ids, lengths = Transform(self.bwt, self.lcp, self.rows).suffix_array()
        has_long_lcp = self.lcp > window - width
        rows = np.flatnonzero(has_long_lcp | np.append(has_long_lcp[1:], False))
        string_ids, lcp = string_ids[rows], self.lcp[rows]
        sizes = self.sizes[string_ids]
        offsets = sizes + self.paddings[string_ids] - lengths[rows] * width
        prev_symbols = self.alphabet.view(f">u{width}").astype(np.uint64)[
            self.bwt[rows]
        ]

        matches = []
        for shift in range(width):
            candidates = np.flatnonzero(
                (offsets >= shift) & (offsets - shift + window <= sizes)
            )
            lcp_intervals = np.cumsum(lcp < window - shift)[candidates]
            prefixes = prev_symbols[candidates] % np.uint64(256**shift)
            order = np.lexsort([prefixes, lcp_intervals])
            duplicates = np.flatnonzero(
                (np.diff(lcp_intervals[order]) == 0) & (np.diff(prefixes[order]) == 0)
            )
            repeated = candidates[order[np.union1d(duplicates, duplicates + 1)]]
            matches.append(string_ids[repeated] << 32 | offsets[repeated] - shift)

        packed_positions = np.sort(np.concatenate(matches))
        run_starts = find_run_starts(
            packed_positions - np.arange(len(packed_positions))
        )
        fragment_ids, offsets = np.divmod(packed_positions[run_starts], 1 << 32)
        starts = self.starts[fragment_ids] + offsets
        ends = starts + np.diff(run_starts, append=len(packed_positions)) - 1 + window
        spans = [
            self.doc_ids[fragment_ids],
            starts.astype(np.int32),
            ends.astype(np.int32),
        ]
        return pa.record_batch(spans, ["doc_id", "start", "end"])

    def to_batch(self) -> pa.RecordBatch:
        """Serialize the collection as a single-row record batch."""
        fields = {
            name: [getattr(self, name).astype(dtype).tobytes()]
            for name, dtype in _FIELD_TYPES.items()
        }
        return pa.record_batch(fields)


def _read_collections(batches: Iterable[pa.RecordBatch]) -> Iterator[Collection]:
    for batch in batches:
        for row in range(len(batch)):
            fields = {
                name: np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in _FIELD_TYPES.items()
            }
            yield Collection(**fields)
