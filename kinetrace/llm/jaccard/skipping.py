"""Set similarity join of two bounded blocks, with index-level and answer-level skipping (Wang et al., 2017).

Index level: each token's posting list is partitioned into blocks by set size, and each block is sorted by token
position. Once an entry occurs too late in its set to reach the threshold, the rest of the block can be skipped.

Answer level: a probe that is similar to an earlier one reuses that probe's cached overlaps, and
adjusts them by reading only the posting lists of the tokens in which the two differ.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from kinetrace.llm.batches import sizes_to_offsets, ranges


def find_similar_sets(
    probes: Sequence[np.ndarray],
    indexed: Sequence[np.ndarray] | None,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each probe that has matches, with the indices of the sets that meet the Jaccard threshold.

    Sets are non-empty arrays of distinct tokens. Without ``indexed``, each probe is compared with those after it.
    """
    ranked_sets, n_tokens = _reindex_by_frequency([*probes, *(indexed or ())])
    index = SkipIndex(
        ranked_sets[len(probes) :] if indexed else ranked_sets, n_tokens, threshold
    )
    cache = None
    for probe_id in sorted(range(len(probes)), key=lambda i: len(ranked_sets[i])):
        tokens = ranked_sets[probe_id]
        candidates = index.candidates(tokens)
        if not indexed:
            candidates = candidates[candidates > probe_id]
        if not len(candidates):
            continue
        if cache is None or not cache.resembles(tokens):
            cache = CachedOverlaps(tokens, index)
        overlaps = cache.overlaps_of(tokens, candidates)
        matches = candidates[
            overlaps >= index.needed_overlap(len(tokens), index.sizes[candidates])
        ]
        if len(matches):
            yield probe_id, matches


def _reindex_by_frequency(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Renumber the tokens by ascending frequency and sort each set."""
    _, tokens, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return [
        np.sort(set_ranks)
        for set_ranks in np.split(
            ranks[tokens], sizes_to_offsets(list(map(len, sets)))[1:-1]
        )
    ], len(counts)


class SkipIndex:
    """Inverted index over sets sorted rarest token first: blocked posting lists for prefixes, plain ones for all tokens."""

    def __init__(self, sets: Sequence[np.ndarray], n_tokens: int, threshold: Fraction):
        self._over = threshold.numerator
        self._under = threshold.denominator
        self.n_tokens = n_tokens
        self.sizes = np.array(list(map(len, sets)))
        self._offsets = sizes_to_offsets(self.sizes)
        self._tokens = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        self._holders = set_ids[np.argsort(self._tokens)]
        self._lists = sizes_to_offsets(np.bincount(self._tokens, minlength=n_tokens))

        self._stride = int(self.sizes.max()) + 1
        prefix_indices = ranges(
            self._offsets[:-1], self._offsets[:-1] + self._prefix_length(self.sizes)
        )
        set_ids = set_ids[prefix_indices]
        token_and_size = (
            self._tokens[prefix_indices] * self._stride + self.sizes[set_ids]
        )
        self._blocks, block_ids = np.unique(token_and_size, return_inverse=True)
        block_and_position = (
            block_ids * self._stride + prefix_indices - self._offsets[set_ids]
        )
        order = np.argsort(block_and_position)
        self._entries = block_and_position[order]
        self._entry_sets = set_ids[order]
        self._block_starts = sizes_to_offsets(np.bincount(block_ids))

    def _prefix_length(self, size):
        return size + (-size * self._over // self._under) + 1

    def needed_overlap(self, size, other_size):
        """Return the minimum overlap that sets of the given sizes need to reach the threshold."""
        return -(-(size + other_size) * self._over // (self._over + self._under))

    def candidates(self, tokens: np.ndarray) -> np.ndarray:
        """Return the sets that share a token with the probe early enough in both to reach the threshold."""
        size = len(tokens)
        positions = np.arange(self._prefix_length(size))
        min_size = min(size - len(positions) + 1, self._stride)
        max_sizes = np.minimum(
            (size - positions) * (self._over + self._under) // self._over - size,
            self._stride - 1,
        )
        token_keys = tokens[positions] * self._stride
        find_block = self._blocks.searchsorted
        blocks = ranges(
            find_block(token_keys + min_size),
            find_block(token_keys + max_sizes, "right"),
        )
        sizes = self._blocks[blocks] % self._stride
        last_positions = sizes - self.needed_overlap(size, sizes)
        skip_from = self._entries.searchsorted(
            blocks * self._stride + last_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self._entry_sets[ranges(self._block_starts[blocks], skip_from)])
        )

    def count_marked(self, token_mask: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count the tokens selected by ``token_mask`` in each given set by scanning the sets in full."""
        hits = token_mask[
            self._tokens[ranges(self._offsets[set_ids], self._offsets[set_ids + 1])]
        ]
        return np.diff(sizes_to_offsets(hits)[sizes_to_offsets(self.sizes[set_ids])])

    def count_held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains by reading their posting lists. Intended for few tokens."""
        set_ids = self._holders[ranges(self._lists[tokens], self._lists[tokens + 1])]
        return np.bincount(set_ids, minlength=len(self.sizes))


class CachedOverlaps:
    """Cached overlaps of a reference set, from which the overlaps of similar sets are derived incrementally."""

    def __init__(self, tokens: np.ndarray, index: SkipIndex):
        self._tokens, self._index = tokens, index
        self._holds = np.zeros(index.n_tokens, bool)
        self._holds[tokens] = True
        self._overlaps = np.full(len(index.sizes), -1)

    def resembles(self, tokens: np.ndarray) -> bool:
        """Return whether the symmetric difference with the reference set is at most half the size of ``tokens``."""
        return 2 * (
            len(self._tokens) + len(tokens) - 2 * self._holds[tokens].sum()
        ) <= len(tokens)

    def overlaps_of(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the exact overlap of ``tokens`` with each candidate. Each candidate is fully scanned at most once."""
        uncached = candidates[self._overlaps[candidates] < 0]
        if len(uncached):
            self._overlaps[uncached] = self._index.count_marked(self._holds, uncached)
        added = tokens[~self._holds[tokens]]
        removed = np.setdiff1d(self._tokens, tokens, assume_unique=True)
        return (
            self._overlaps
            + self._index.count_held(added)
            - self._index.count_held(removed)
        )[candidates]
