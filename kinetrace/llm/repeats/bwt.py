"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013) and Cox et al. (2016). Strings are processed from right to
left. Each step inserts one more suffix of every string, using the partial BWT to derive its rank and its longest
common prefix (LCP) with its neighbors. Strings are never compared directly.

Row ``i`` represents the ``i``-th smallest suffix. ``bwt`` holds the symbol preceding it, and ``lcp`` the length in
bytes of its common prefix with the previous row. A symbol is a few bytes, encoded as an index in a sorted ``alphabet``.
"""

from typing import NamedTuple

import numpy as np

# Sentinel that precedes each string's longest suffix inserted so far. The first alphabet entry is reserved for it.
END_MARKER = 0

_ROW_BITS = 32


class Transform(NamedTuple):
    """Partial BWT and LCP array, plus the row of the longest inserted suffix of each string that is still active."""

    bwt: np.ndarray
    lcp: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_empty_strings(cls, n_strings: int) -> "Transform":
        """Create the initial index, before any column is inserted."""
        return cls(
            np.zeros(n_strings, np.int32),
            np.zeros(n_strings, np.int32),
            np.arange(n_strings, dtype=np.int32),
        )

    def with_column(self, column: np.ndarray, alphabet: np.ndarray) -> "Transform":
        """Prepend a symbol to each of the first ``len(column)`` strings. ``alphabet`` has a row of bytes per symbol."""
        active_rows = self.rows[: len(column)]
        # Every suffix is a symbol followed by an indexed suffix, so (symbol, row) keys sort in suffix order.
        sort_keys = self.bwt.astype(np.int64) << _ROW_BITS | np.arange(len(self.bwt))
        sort_keys[active_rows] |= column.astype(np.int64) << _ROW_BITS
        sorted_keys = np.concatenate(
            [np.zeros(len(column), np.int64), np.sort(sort_keys)]
        )
        new_rows = np.searchsorted(sorted_keys, sort_keys[active_rows])

        is_existing = np.ones(len(sorted_keys), bool)
        is_existing[new_rows] = False
        bwt, lcp = np.zeros((2, len(sorted_keys)), np.int32)
        bwt[is_existing], lcp[is_existing] = sort_keys >> _ROW_BITS, self.lcp
        changed_rows = np.concatenate(
            [new_rows, new_rows[new_rows + 1 < len(sorted_keys)] + 1]
        )
        lcp[changed_rows] = self._common_bytes(
            sorted_keys[changed_rows - 1], sorted_keys[changed_rows], alphabet
        )
        return Transform(bwt, lcp, new_rows.astype(np.int32))

    def _common_bytes(
        self, prev_keys: np.ndarray, keys: np.ndarray, alphabet: np.ndarray
    ) -> np.ndarray:
        """Compute adjacent suffixes' LCP. If the first symbols match, it is their width plus an LCP range minimum."""
        (prev_symbols, prev_rows), (symbols, rows) = np.divmod(
            prev_keys, 1 << _ROW_BITS
        ), np.divmod(keys, 1 << _ROW_BITS)
        lcp = (alphabet[prev_symbols] == alphabet[symbols]).argmin(axis=1) * (
            prev_symbols != END_MARKER
        )
        same_symbol = prev_symbols == symbols
        lcp[same_symbol] = alphabet.shape[1] + _range_minima(
            self.lcp, prev_rows[same_symbol] + 1, rows[same_symbol] + 1
        )
        return lcp

    def suffix_array(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string ID and suffix length in symbols, by LF-mapping from the empty suffixes."""
        lf_mapping = np.empty(len(self.bwt), np.int64)
        lf_mapping[np.argsort(self.bwt, kind="stable")] = np.arange(len(self.bwt))
        string_ids, lengths = np.zeros((2, len(self.bwt)), np.int64)
        rows = np.arange(np.count_nonzero(self.bwt == END_MARKER))
        string_ids[rows] = rows
        while len(rows := rows[self.bwt[rows] != END_MARKER]):
            string_ids[lf_mapping[rows]], lengths[lf_mapping[rows]] = (
                string_ids[rows],
                lengths[rows] + 1,
            )
            rows = lf_mapping[rows]
        return string_ids, lengths


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using one scan and a sparse table over segments between endpoints."""
    endpoints, endpoint_indices = np.unique(
        np.concatenate([starts, stops]), return_inverse=True
    )
    sparse_table = [
        np.minimum.reduceat(np.append(values, values.dtype.type(0)), endpoints)
    ]
    while (step := 1 << len(sparse_table) - 1) < len(endpoints):
        sparse_table.append(
            np.concatenate(
                [
                    np.minimum(sparse_table[-1][:-step], sparse_table[-1][step:]),
                    sparse_table[-1][-step:],
                ]
            )
        )
    low, high = endpoint_indices.reshape(2, -1)
    level = np.frexp(high - low)[1] - 1
    sparse_table = np.stack(sparse_table)
    return np.minimum(
        sparse_table[level, low], sparse_table[level, high - (1 << level)]
    )
