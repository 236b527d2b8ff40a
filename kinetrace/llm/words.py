"""Tokenize batches of texts and compute 64-bit hashes of their words and word shingles."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from kinetrace.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
    find_run_starts,
)

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_LETTER_OR_DIGIT = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)

# An odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``."""

    spellings: pa.DictionaryArray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spelling_hashes(self, normalize: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Normalize and hash each vocabulary entry."""
        vocabulary = normalize(self.spellings.dictionary.view(pa.string())).view(
            pa.binary()
        )
        hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(vocabulary)).view(np.int64)

    def per_word(self, vocabulary_values: np.ndarray) -> np.ndarray:
        """Expand one value per vocabulary entry into one value per word, along the last axis."""
        return vocabulary_values.take(self.spellings.indices.to_numpy(), axis=-1)

    def hashes(self, normalize: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Return the hash of each normalized word."""
        return self.per_word(self.spelling_hashes(normalize))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _extract_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    words = binary_array(
        data[word_mask], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(words, np.searchsorted(starts, offsets), starts, ends)


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    data, offsets = get_bytes_and_offsets(texts)
    return _extract_words(data, offsets, _NOT_SPACE[data])


def split_on_whitespace_and_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on whitespace and punctuation from the ASCII, Latin-1 and General Punctuation blocks.

    The texts must be valid UTF-8.
    """
    data, offsets = get_bytes_and_offsets(texts)
    word_mask = _LETTER_OR_DIGIT[data]
    latin1_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data == 0xE2)
    punct_starts = e2_starts[data[e2_starts + 1] == 0x80]
    word_mask[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return _extract_words(data, offsets, word_mask)


def _rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        window_hashes += hashes[shift : shift + n_windows].view(np.uint64)
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes.view(np.int64)


def compute_shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    shingles = _rolling_hash(hashes, width)

    def get_text_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            return _rolling_hash(hashes[start:stop], max(stop - start, 1))
        sorted_shingles = np.sort(shingles[start : stop - width + 1])
        return sorted_shingles[find_run_starts(sorted_shingles)]

    return [
        get_text_shingles(start, stop) for start, stop in pairwise(offsets.tolist())
    ]
