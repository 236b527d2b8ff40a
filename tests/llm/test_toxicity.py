"""Tests for maximal segment search against brute force, and for the toxicity model on held-out documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kinetrace.llm import queries
from kinetrace.llm.batches import sizes_to_offsets
from kinetrace.llm.toxicity.model import drop_toxic, score_toxicity
from kinetrace.llm.toxicity.segments import ExtremeValueLaw, find_maximal_segments
from kinetrace.llm.toxicity.training import fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import compute_roc_auc, get_data_folder

# Nonsense words used as a placeholder for abusive language.
TOXIC_TEXT = "Grumk, snörfle grumk"


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def best_segments(scores: list[int], low: int, high: int) -> list[tuple[int, int]]:
    """Find maximal segments by brute force: take the shortest maximum-sum segment, then recurse on both sides."""
    spans = [
        (start, stop)
        for start in range(low, high)
        for stop in range(start + 1, high + 1)
    ]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    return [
        *best_segments(scores, low, start),
        (start, stop),
        *best_segments(scores, stop, high),
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(n, 40)} {TOXIC_TEXT * (n % 4 == 0)} {prose(1000 + n, 40)}"
        for n in range(400)
    ]
    duplicates = [f"{TOXIC_TEXT} harmless teapot"] * 200
    label_rows = [(n, int(n % 4 == 0 or n >= 400)) for n in range(600)]
    edge_case_labels = [(1, None), (None, 1), (600, 0)]
    return fit_toxicity(
        documents(spark, [*texts, *duplicates, None]),
        labels(spark, label_rows + edge_case_labels),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-5, 5), max_size=14), min_size=1, max_size=3))
def test_maximal_segments_match_brute_force(scores_per_text):
    scores = sum(scores_per_text, [])
    offsets = sizes_to_offsets(list(map(len, scores_per_text)))
    actual = find_maximal_segments(np.array(scores, float), offsets)
    expected = [
        span
        for low, high in zip(offsets, offsets[1:])
        for span in best_segments(scores, low, high)
    ]
    assert list(zip(actual.start, actual.stop)) == expected


def test_extreme_value_distribution_predicts_false_positive_rate():
    rng = np.random.default_rng(0)
    offsets = np.arange(2001) * 500
    scores = np.where(
        rng.random(1_000_000) < 0.005, rng.exponential(1, 1_000_000), -0.5
    )
    segments = find_maximal_segments(scores, offsets)
    distribution = ExtremeValueLaw.fit(
        len(scores), len(segments.score), segments.score.sum()
    )
    is_significant = distribution.surprise(
        segments.score, np.full(len(segments.score), 500)
    ) > -np.log(0.05)
    assert len(set(segments.text[is_significant])) / 2000 == pytest.approx(
        0.05, abs=0.02
    )


def test_classifies_held_out_documents_accurately(spark):
    data_dir = get_data_folder("sf0.1")
    labels_df = queries.table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "label"
    )
    scored_pdf = (
        queries.toxicity(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert compute_roc_auc(scored_pdf) > 0.97
    assert scored_pdf[scored_pdf.label == 1].predicted.mean() > 0.93
    assert scored_pdf[scored_pdf.label == 0].predicted.mean() < 0.01


def test_locates_all_toxic_passages_in_long_text(spark, model):
    text = f"{prose(5000, 100_000)} «{TOXIC_TEXT}» {prose(5001, 100_000)} {TOXIC_TEXT.upper()}"
    actual = collect_by_id(
        score_toxicity(documents(spark, [text, prose(5002, 200_000)]), model)
    )
    assert [text[span["start"] : span["end"]] for span in actual[0]["passages"]] == [
        TOXIC_TEXT,
        TOXIC_TEXT.upper(),
    ]
    assert actual[0]["score"] > 0.5 and actual[1]["score"] < 0.1


def test_benign_words_from_duplicated_toxic_text_score_low(spark, model):
    assert (
        collect_by_id(score_toxicity(documents(spark, ["harmless teapot"]), model))[0][
            "score"
        ]
        < 0.1
    )


def test_edge_case_and_duplicate_rows_are_scored_and_filtered_independently(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "calm", "calm", TOXIC_TEXT, TOXIC_TEXT, "calm"]
    docs = documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, 51, None, None]
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert (
        filtered_df.count() == len(texts) - 2
        and filtered_df.where(col("text") == TOXIC_TEXT).isEmpty()
    )


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)], [(2, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, marks):
    docs = documents(spark, [TOXIC_TEXT, "calm", None])
    assert drop_toxic(docs, fit_toxicity(docs, labels(spark, marks))).count() == 3
