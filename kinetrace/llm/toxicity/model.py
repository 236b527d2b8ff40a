"""Score texts with a fitted toxicity model."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from kinetrace.llm.batches import (
    split_texts_by_bytes,
    get_bytes_and_offsets,
    limit_arrow_batch_size,
    list_array,
    lookup_indices,
)
from kinetrace.llm.relations import valid_utf8_text
from kinetrace.llm.toxicity.segments import ExtremeValueLaw, find_maximal_segments
from kinetrace.llm.words import TokenizedTexts, split_on_whitespace_and_punctuation

DEFAULT_THRESHOLD = 0.3

# A passage is significant if its p-value, relative to clean text of the same length, is below this level.
SIGNIFICANCE_LEVEL = 0.01

STEM_LENGTHS = (4, 6)

_PREDICTION_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"


def hash_word_tokens(words: TokenizedTexts) -> np.ndarray:
    """Return one row of hashes per word form: lowercase, then prefix stems to cover rare variants of known words."""

    def extract_stems(length: int, terms: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(pc.utf8_lower(terms), 0, length), str(length), "-"
        )

    normalizers = [
        pc.utf8_lower,
        *(partial(extract_stems, length) for length in STEM_LENGTHS),
    ]
    return np.stack(list(map(words.spelling_hashes, normalizers)))


def sublinear_tf(term_counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency, ``1 + floor(log2(count))``, of per-text token counts."""
    return np.frexp(term_counts)[1].astype(np.int64)


class LogOddsScorer(NamedTuple):
    """Converts a token's counts in toxic and clean documents to a smoothed log-odds score.

    The Dirichlet prior adds ``prior`` pseudocounts to every token, split by the overall class proportions, so rare
    tokens start at even odds. Only log-odds above ``margin`` count; otherwise a language that is merely more common
    in toxic documents would accumulate score over a long text. ``gap`` is a per-word penalty that ends passages.
    """

    toxic_share: float
    prior: float
    margin: float
    gap: float

    def odds(self, toxic_counts, clean_counts):
        """Return the ratio of smoothed toxic to clean rates. Accepts NumPy arrays or Spark columns of counts."""
        return (toxic_counts / self.toxic_share + self.prior) / (
            clean_counts / (1 - self.toxic_share) + self.prior
        )

    def scores(self, toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
        """Return each token's log-odds minus the margin, clipped at zero."""
        return np.maximum(
            np.log(self.odds(toxic_counts, clean_counts)) - self.margin, 0
        )


def evidence(
    text_indices: np.ndarray, surprisal: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return ``log1p`` of each text's total surprisal over significant segments, falling back to its best segment."""
    total = np.bincount(
        text_indices, surprisal * (surprisal > -np.log(SIGNIFICANCE_LEVEL)), n_texts
    ).astype(np.float64)
    np.maximum.at(total, text_indices, surprisal)
    return np.log1p(total)


class CalibrationCurve(NamedTuple):
    """Logistic mapping from evidence to probability, with a ``floor`` to account for toxic texts with no evidence."""

    floor: float = 0.0
    slope: float = 0.0
    intercept: float = -5.0

    def at(self, evidence_scores: np.ndarray) -> np.ndarray:
        """Return the probability of toxicity for each evidence score."""
        return self.floor + (1 - self.floor) / (
            1 + np.exp(-self.intercept - self.slope * evidence_scores)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: class counts of predictive tokens, a null distribution of segment scores and a calibration curve."""

    tokens: np.ndarray
    toxic_counts: np.ndarray
    clean_counts: np.ndarray
    odds: LogOddsScorer
    law: ExtremeValueLaw = ExtremeValueLaw(1.0, 1.0)
    curve: CalibrationCurve = CalibrationCurve()

    def word_scores(
        self, words: TokenizedTexts, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's summed token scores minus the gap penalty, using leave-one-out counts if given ``labels``.

        Scores are quantized to multiples of 1/1024 so that sums are exact and results do not depend on batching.
        """
        token_hashes = hash_word_tokens(words)
        vocab_indices = words.per_word(
            lookup_indices(self.tokens, token_hashes.ravel()).reshape(
                token_hashes.shape
            )
        )
        form_idx, word_idx = np.nonzero(vocab_indices >= 0)
        token_idx = vocab_indices[form_idx, word_idx]
        toxic_counts = self.toxic_counts[token_idx]
        clean_counts = self.clean_counts[token_idx]
        if labels is not None:
            text_idx = words.text_numbers()[word_idx]
            _, pair_idx, term_counts = np.unique(
                text_idx * len(self.tokens) + token_idx,
                return_inverse=True,
                return_counts=True,
            )
            tf = sublinear_tf(term_counts)[pair_idx]
            toxic_counts = toxic_counts - tf * labels[text_idx]
            clean_counts = clean_counts - tf * ~labels[text_idx]
        scores = (
            np.bincount(
                word_idx,
                self.odds.scores(toxic_counts, clean_counts),
                len(words.starts),
            )
            - self.odds.gap
        )
        return np.round(1024 * scores) / 1024

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict the toxicity score and significant passages for each valid UTF-8 text."""
        words = split_on_whitespace_and_punctuation(texts)
        segments = find_maximal_segments(self.word_scores(words), words.offsets)
        surprisal = self.law.surprise(
            segments.score, np.diff(words.offsets)[segments.text]
        )
        score = self.curve.at(evidence(segments.text, surprisal, len(texts)))

        is_significant = surprisal > -np.log(SIGNIFICANCE_LEVEL)
        text_idx, start_idx, stop_idx, log_odds = (
            column[is_significant] for column in segments
        )
        data, offsets = get_bytes_and_offsets(texts)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return (
                byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            ).astype(np.int32)

        text_start = to_code_point_offsets(offsets[text_idx])
        start = to_code_point_offsets(words.starts[start_idx]) - text_start
        end = to_code_point_offsets(words.ends[stop_idx - 1]) - text_start
        fields = [start, end, log_odds, np.exp(-surprisal[is_significant])]
        passages = pa.StructArray.from_arrays(
            fields, ["start", "end", "log_odds", "p_value"]
        )
        passages_per_text = list_array(
            passages, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )
        return pa.StructArray.from_arrays(
            [score, passages_per_text], ["score", "passages"]
        )

    def verdict(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return a struct column with the predicted ``score`` and ``passages`` for ``text_col``."""
        limit_arrow_batch_size(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(broadcast_model.value.judge, split_texts_by_bytes(batch))

        return toxicity(valid_utf8_text(text_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability as ``score``, and significant ``passages``.

    Each passage has a half-open ``start``/``end`` range in code points, ``log_odds`` and ``p_value``. Each input row
    produces one output row, including duplicates and null IDs. Text that is null or has no words gets the minimum score.
    """
    return docs.select(
        "doc_id", model.verdict(docs.sparkSession).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter to rows that score below ``threshold``, preserving all columns. Does not shuffle."""
    return docs.filter(model.verdict(docs.sparkSession)["score"] < threshold)
