"""Find all maximal-scoring segments of a sequence and estimate their significance relative to clean text."""

from typing import NamedTuple

import numpy as np

from kinetrace.llm.batches import find_run_starts


class Segments(NamedTuple):
    """Parallel arrays holding each segment's text index, half-open position range and total score."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    score: np.ndarray


def find_maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> Segments:
    """Find all maximal-scoring segments in each text in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those to its left and right. Segments start
    and end on positive scores, so the scan visits only those positions and uses prefix sums for the rest.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    positive_indices = np.flatnonzero(scores > 0)
    text_indices = np.searchsorted(offsets, positive_indices, "right") - 1
    segments = [
        segment
        for positions in np.split(positive_indices, find_run_starts(text_indices)[1:])
        for segment in _merge_segments(
            positions.tolist(),
            prefix_sums[positions].tolist(),
            prefix_sums[positions + 1].tolist(),
        )
    ]
    start, stop = np.array(segments, np.int64).reshape(-1, 2).T
    return Segments(
        np.searchsorted(offsets, start, "right") - 1,
        start,
        stop,
        prefix_sums[stop] - prefix_sums[start],
    )


def _merge_segments(
    positions: list[int], start_sums: list[float], end_sums: list[float]
) -> list[tuple[int, int]]:
    """Merge segments on a stack, linking each to the nearest earlier one with a lower starting prefix sum."""
    spans, lows, highs, predecessors = [], [], [], []
    for position, low, high in zip(positions, start_sums, end_sums):
        start, prev_idx = position, len(spans) - 1
        while True:
            while prev_idx >= 0 and lows[prev_idx] >= low:
                prev_idx = predecessors[prev_idx]
            if prev_idx < 0 or highs[prev_idx] >= high:
                break
            start = spans[prev_idx][0]
            low = lows[prev_idx]
            merge_idx = prev_idx
            prev_idx = predecessors[prev_idx]
            del (
                spans[merge_idx:],
                lows[merge_idx:],
                highs[merge_idx:],
                predecessors[merge_idx:],
            )
        spans.append((start, position + 1))
        lows.append(low)
        highs.append(high)
        predecessors.append(prev_idx)
    return spans


class ExtremeValueLaw(NamedTuple):
    """Gumbel distribution of the maximum segment score in clean text (Karlin and Altschul, 1990).

    A clean text of ``n`` words is expected to contain ``rate * n * exp(-decay * s)`` segments scoring at least ``s``.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_words: int, n_segments: int, total_score: float
    ) -> "ExtremeValueLaw":
        """Fit to clean-text segments by maximum likelihood, adding a pseudo-segment of score 1 to handle empty input."""
        return cls(
            (n_segments + 1) / (n_words + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log probability that a clean text of this length has a segment scoring at least as high."""
        log_expected = np.log(self.rate * n_words) - self.decay * scores
        p_value = -np.expm1(-np.exp(np.maximum(log_expected, -30)))
        return np.where(log_expected < -30, -log_expected, -np.log(p_value))
