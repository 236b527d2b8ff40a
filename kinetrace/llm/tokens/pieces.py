"""Split texts at boundaries that no token crosses, so that the pieces can be tokenized independently.

This avoids passing a long text to a tokenizer all at once. Most pieces are common words, so
each task caches its results and tokenizes only the cache misses.
"""

import os
import string
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kinetrace.llm.batches import (
    split_texts_by_bytes,
    binary_array,
    get_bytes_and_offsets,
)

# Limits on the total bytes of pieces per tokenizer call and in each task's cache.
MAX_BYTES_PER_CALL = 256 << 10
MAX_CACHE_BYTES = 6 << 20

# Non-ASCII characters that a tokenizer may treat as whitespace. SentencePiece represents a space as U+2581.
_UNICODE_SPACES = [
    char for char in map(chr, range(0x80, 0x3001)) if char.isspace() or char in "᠎▁"
]


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _build_boundary_table(left_bytes: bytes, right_bytes: bytes) -> np.ndarray:
    boundaries = np.zeros((256, 256), bool)
    boundaries[np.ix_(list(left_bytes), list(right_bytes))] = True
    return boundaries


def no_boundaries() -> np.ndarray:
    """Return a boundary table (a mask of the byte pairs a text may be split between) that allows no splits."""
    return np.zeros((256, 256), bool)


def space_boundaries(spaces: str = " ") -> np.ndarray:
    """Return a boundary table that splits between a word and the following space."""
    return _build_boundary_table(bytes(range(0x21, 0x100)), spaces.encode())


def byte_level_boundaries(special_tokens: Iterable[str] = ()) -> np.ndarray:
    """Return a boundary table that splits where a byte-level regex match always ends, except within special tokens.

    A match of letters, digits or other visible characters never extends into another of these character classes.
    """
    letters = string.ascii_letters.encode()
    digits = string.digits.encode()
    punctuation = string.punctuation.encode()
    boundaries = (
        space_boundaries(string.whitespace)
        | _build_boundary_table(letters, digits + punctuation)
        | _build_boundary_table(digits, letters + punctuation)
    )
    for token in special_tokens:
        for left, right in pairwise(token.encode()):
            boundaries[left, right] = False
    return boundaries


def split_at_boundaries(
    texts: pa.Array, boundaries: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts and return a flat array of pieces with the offsets delimiting each text's pieces.

    Never splits after whitespace or before a text's last byte, since that would alter a whitespace run.
    """
    data, offsets = get_bytes_and_offsets(texts)
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_space_suffix = np.zeros(1 << 16, bool)
    is_space_suffix[
        [int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES]
    ] = True
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundaries.ravel()[byte_pairs]
    is_boundary[2:] &= ~is_space_suffix[byte_pairs]
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, piece_offsets).view(pa.string()), np.searchsorted(
        piece_offsets, offsets
    )


class PieceCache:
    """Memoizes a batch function over pieces, computing cache misses in batches of similar byte size."""

    def __init__(self, batch_fn: Callable[[list[str]], list], result_type: pa.DataType):
        self._function = batch_fn
        self._known = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._results[:0],
                *map(self._look_up, split_texts_by_bytes(pieces, 16 << 20)),
            ]
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        uncached_batches = split_texts_by_bytes(
            encoded.dictionary[n_cached:], MAX_BYTES_PER_CALL
        )
        new_results = (
            pa.array(self._function(batch.to_pylist()), self._results.type)
            for batch in uncached_batches
        )
        results = pa.concat_arrays([self._results, *new_results])
        if encoded.dictionary.nbytes <= MAX_CACHE_BYTES:
            self._known, self._results = encoded.dictionary, results
        return results.take(encoded.indices[n_cached:])
