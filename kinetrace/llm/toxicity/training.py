"""Fit the toxicity model to labeled documents."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, size

from kinetrace.functions.numeric import SEED, seeded_uniform
from kinetrace.llm.batches import (
    Batches,
    split_batches_by_bytes,
    list_array,
    map_in_arrow,
    find_run_starts,
)
from kinetrace.llm.relations import valid_utf8_text
from kinetrace.llm.toxicity.model import (
    CalibrationCurve,
    ToxicityModel,
    LogOddsScorer,
    evidence,
    sublinear_tf,
    hash_word_tokens,
)
from kinetrace.llm.toxicity.segments import ExtremeValueLaw, find_maximal_segments
from kinetrace.llm.words import (
    split_on_whitespace_and_punctuation,
    compute_shingle_sets,
)
from kinetrace.operators.skew import attach
from kinetrace.sources.storage import scratch_scope, materialize


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_fit_docs: int = 50_000,
    max_tokens: int = 200_000,
    prior: float = 6.0,
    margin: float = 1.5,
    gap: float = 0.02,
) -> ToxicityModel:
    """Fit a model to the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``), using only text features.

    Samples at most ``max_fit_docs`` labels by ID hash and keeps the ``max_tokens`` most predictive tokens; these
    limits bound the data that is collected and broadcast. Exact and near duplicates count once, so a heavily
    duplicated text cannot dominate its words' scores. See ``LogOddsScorer`` for the other parameters.

    Null labels and labels with no matching document are ignored, and an ID with conflicting labels counts as toxic.
    If there are no toxic examples, the model gives every text the same near-zero score.
    """
    with scratch_scope(docs.sparkSession):
        examples_df = _sample_training_examples(docs, labels, max_fit_docs)
        counts_df = materialize(
            _count_tokens_by_class(examples_df), "toxic-token-counts"
        )
        n_toxic, n_clean = (
            total or 0
            for total in counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
        )
        scorer = LogOddsScorer(
            (n_toxic + 1) / (n_toxic + n_clean + 2), prior, margin, gap
        )
        # Calibration is leave-one-out, so it also needs tokens that become predictive when a document is held out.
        max_odds = scorer.odds(col("toxic"), col("clean") - col("most_in_one"))
        predictive_tokens_df = counts_df.filter(max_odds > math.exp(margin)).orderBy(
            max_odds.desc(), "token"
        )
        vocab_table = predictive_tokens_df.limit(max_tokens).toArrow()
        model = ToxicityModel(
            *(vocab_table[name].to_numpy() for name in ("token", "toxic", "clean")),
            scorer,
        )
        return _calibrate_model(model, examples_df) if n_toxic else model


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_fit_docs: int
) -> DataFrame:
    """Sample labeled texts and deduplicate them within each class by their minimum shingle hash (MinHash)."""

    def add_minhash(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = split_on_whitespace_and_punctuation(batch["text"])
            shingle_sets = compute_shingle_sets(
                words.hashes(pc.utf8_lower), words.offsets, 5
            )
            yield batch.append_column(
                "family",
                pa.array(
                    [shingles[0] if len(shingles) else 0 for shingles in shingle_sets],
                    pa.int64(),
                ),
            )

    label = col("toxic").cast("int")
    valid_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label) == 1).alias("toxic"))
    )
    # Downsample first so that each task does not send a full sample to the single task that applies the limit.
    sample_key = seeded_uniform(SEED, ["doc_id"])
    downsampled_df = valid_labels_df.filter(
        sample_key * valid_labels_df.count() < 2 * max_fit_docs + 50
    )
    sample_df = materialize(
        downsampled_df.orderBy(sample_key, "doc_id").limit(max_fit_docs), "toxic-labels"
    )
    texts_df = attach(docs.select("doc_id", "text"), sample_df, ["doc_id"]).select(
        "toxic", valid_utf8_text()
    )
    grouped = map_in_arrow(
        texts_df, add_minhash, "toxic boolean, text string, family long"
    ).groupBy("family", "toxic")
    return materialize(
        grouped.agg(F.min("text").alias("text")).drop("family"), "toxic-examples"
    )


def _count_tokens_by_class(examples_df: DataFrame) -> DataFrame:
    """Return each token's summed sublinear term frequency per class, and its maximum in any single clean example."""

    def count_batch_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = split_on_whitespace_and_punctuation(batch["text"])
            token_hashes = hash_word_tokens(words)
            tokens, token_indices = np.unique(token_hashes, return_inverse=True)
            pair_keys = (
                words.per_word(token_indices.reshape(token_hashes.shape)) * len(batch)
                + words.text_numbers()
            )
            pair_keys, term_counts = np.unique(pair_keys, return_counts=True)
            starts = find_run_starts(pair_keys // len(batch))
            tf = sublinear_tf(term_counts)
            toxic_tf = (
                tf
                * batch["toxic"].to_numpy(zero_copy_only=False)[pair_keys % len(batch)]
            )
            clean_tf = tf - toxic_tf
            aggregates = (
                np.add.reduceat(toxic_tf, starts),
                np.add.reduceat(clean_tf, starts),
                np.maximum.reduceat(clean_tf, starts),
            )
            yield pa.record_batch(
                [tokens, *aggregates], ["token", "toxic", "clean", "most_in_one"]
            )

    partial_counts_df = map_in_arrow(
        examples_df,
        count_batch_tokens,
        "token long, toxic long, clean long, most_in_one long",
    )
    return (
        partial_counts_df.groupBy("token")
        .agg(F.sum("toxic"), F.sum("clean"), F.max("most_in_one"))
        .toDF(*partial_counts_df.columns)
    )


def _calibrate_model(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Fit the null distribution and the calibration curve to leave-one-out scores of the training examples."""
    broadcast_model = examples_df.sparkSession.sparkContext.broadcast(model)

    def score_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = split_on_whitespace_and_punctuation(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            segments = find_maximal_segments(
                broadcast_model.value.word_scores(words, is_toxic), words.offsets
            )
            scores = list_array(
                segments.score,
                np.searchsorted(segments.text, np.arange(len(batch) + 1)),
            )
            yield pa.record_batch(
                {"toxic": is_toxic, "n_words": np.diff(words.offsets), "scores": scores}
            )

    scored_df = materialize(
        map_in_arrow(
            examples_df,
            score_segments,
            "toxic boolean, n_words long, scores array<double>",
        ),
        "segments",
    )
    total_score = aggregate("scores", lit(0.0), lambda acc, score: acc + score)
    clean_stats_df = scored_df.filter(~col("toxic")).agg(
        F.sum("n_words"), F.sum(size("scores")), F.sum(total_score)
    )
    null_distribution = ExtremeValueLaw.fit(
        *(total or 0 for total in clean_stats_df.first())
    )

    def compute_evidence(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices = pc.list_parent_indices(batch["scores"]).to_numpy()
            surprisal = null_distribution.surprise(
                batch["scores"].flatten().to_numpy(),
                batch["n_words"].to_numpy()[text_indices],
            )
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "evidence": evidence(text_indices, surprisal, len(batch)),
                }
            )

    evidence_table = map_in_arrow(
        scored_df, compute_evidence, "toxic boolean, evidence double"
    ).toArrow()
    evidence_table = evidence_table.sort_by(
        [("evidence", "ascending"), ("toxic", "ascending")]
    )
    return replace(
        model,
        law=null_distribution,
        curve=_fit_platt_scaling(
            evidence_table["evidence"].to_numpy(), evidence_table["toxic"].to_numpy()
        ),
    )


def _fit_platt_scaling(
    evidence_scores: np.ndarray, is_toxic: np.ndarray
) -> CalibrationCurve:
    """Fit a non-decreasing logistic curve, smoothing labels so that separable data has a finite fit (Platt, 1999)."""
    is_undetected = is_toxic & (evidence_scores == 0)
    floor = is_undetected.sum() / ((evidence_scores == 0).sum() + 1)
    evidence_scores = evidence_scores[~is_undetected]
    is_toxic = is_toxic[~is_undetected]
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    features = np.column_stack([evidence_scores, np.ones(len(evidence_scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        coefficients += step / max(1.0, np.abs(step).max() / 2)
    return (
        CalibrationCurve(floor, *coefficients)
        if coefficients[0] > 0
        else CalibrationCurve(floor)
    )
