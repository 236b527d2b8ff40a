"""Tests for detector inference, training with early stopping, and model persistence."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from kinetrace.models import network, store
from kinetrace.models.sequence import WEIGHT_SCHEMA, RecurrentModel
from kinetrace.models.training import TrainingConfig, train_sequence_model
from kinetrace.models.trees import (
    compute_sampling_rates,
    train_boosted_trees,
    train_forest,
)
from kinetrace.operators.metrics import accuracy_and_loss
from kinetrace.operators.scaling import Scaler
from kinetrace.operators.sequences import WINDOW_KEY
from kinetrace.plans import scoring
from kinetrace.queries.sql_parts import LABELLED_FRAMES_SQL
from kinetrace.queries.turn_models import score_turn_windows
from kinetrace.streaming.monitor import monitor_turn_model
from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    reference_detector_scores,
    run_sql,
)


def make_noisy_windows(spark, n_windows: int = 6000, flip_validation: bool = False):
    """Build three-step windows labelled by a noisy threshold on the magnitude of the last step's first feature."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(n_windows, 3, 2))
    is_validation = np.arange(n_windows) % 5 == 0
    labels = (np.abs(features[:, -1, 0]) + rng.normal(0, 0.3, n_windows) > 1.3) ^ (
        is_validation & flip_validation
    )
    features[::500, 0, 1], features[1::500, 0, 1] = 1e300, np.nan
    columns = {
        "no": np.arange(n_windows),
        "features": features.tolist(),
        "label": labels.astype(np.int32),
    }
    table = pa.table(
        columns | {"split": np.where(is_validation, "validation", "train")}
    )
    return spark.createDataFrame(table).withColumn("weight", lit(1.0))


def test_scores_are_independent_of_batch_size_and_position():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=shape)
        for name, shape in network.get_weight_shapes(3).items()
    }
    for row in rng.normal(size=(20, network.LSTM_UNITS)):
        scores = np.concatenate(
            [
                network.probability(weights, np.tile(row, (size, 1)))
                for size in (1, 7, 1001)
            ]
        )
        np.testing.assert_allclose(scores, scores[0], rtol=1e-12)


def test_recurrent_detector_matches_reference_implementation(spark, data_dir):
    frames_pdf = run_sql(
        f"{LABELLED_FRAMES_SQL} ORDER BY 1, 2, 3", data_dir
    ).to_pandas()
    tracks = frames_pdf.fillna(0).groupby(["recording_id", "track_id"])[
        ["x_velocity", "y_velocity", "heading_change"]
    ]
    windows = [
        values[end - 10 : end]
        for _, t in tracks
        for values in [t.to_numpy()]
        for end in range(10, len(t) + 1)
    ]
    scored_pdf = score_turn_windows(spark, data_dir).orderBy(*WINDOW_KEY).toPandas()
    np.testing.assert_allclose(
        scored_pdf["score"], reference_detector_scores(data_dir, windows), rtol=1e-9
    )
    assert (scored_pdf["prediction"] == (scored_pdf["score"] > 0.5)).all()


def test_missing_and_non_finite_weights_default_to_zero(spark):
    rows = [
        ("out_bias", 0, 0, 2.0),
        ("out_kernel", 3, 0, np.nan),
        ("out_bias", 5, 0, 9.0),
        ("other", 0, 0, 9.0),
    ]
    model = RecurrentModel.from_weight_table(spark.createDataFrame(rows, WEIGHT_SCHEMA))
    assert sum(np.abs(tensor).sum() for tensor in model.weights.values()) == 2


def test_empty_weight_table_scores_one_half_but_is_rejected_by_monitor(
    spark, odd_dir, output
):
    weights_path = f"{output}/weights.parquet"
    spark.createDataFrame([], WEIGHT_SCHEMA).write.parquet(weights_path)
    scored_df = scoring.score_turn_windows(
        spark, weights_path, f"{odd_dir}/urban_tracks.parquet"
    )
    assert scored_df.select("score", "prediction").distinct().collect() == [(0.5, 0)]
    with pytest.raises(ValueError, match="no cell"):
        monitor_turn_model(
            spark, weights_path, f"{odd_dir}/live_frames.parquet", output
        )


def test_training_returns_best_epoch_model_with_matching_metrics(spark):
    windows_df = make_noisy_windows(spark)
    model, history_df = train_sequence_model(
        windows_df, ["a", "b"], 3, TrainingConfig(epochs=4, max_fit_rows=2000)
    )
    epochs = history_df.collect()
    (best,) = [epoch for epoch in epochs if epoch.is_best]
    assert best.validation_loss == min(epoch.validation_loss for epoch in epochs)

    scored_df = model.score(windows_df)
    assert compute_roc_auc(scored_df.where("split = 'validation'").toPandas()) > 0.93
    for split, *metrics in accuracy_and_loss(scored_df, by=["split"]).collect():
        assert metrics == pytest.approx(
            [best[f"n_{split}"], best[f"{split}_accuracy"], best[f"{split}_loss"]],
            abs=1e-3,
        )


def test_training_stops_early_when_validation_loss_does_not_improve(spark):
    windows_df = make_noisy_windows(spark, flip_validation=True)
    _, history_df = train_sequence_model(
        windows_df, ["a", "b"], 3, TrainingConfig(epochs=10, patience=2)
    )
    assert history_df.select("epoch", "is_best").collect() == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_model_depends_only_on_train_split_and_sample_weights(spark):
    def train_and_score(windows_df) -> np.ndarray:
        model, _ = train_sequence_model(
            windows_df, ["a", "b"], 3, TrainingConfig(epochs=1)
        )
        return (
            model.score(make_noisy_windows(spark, 300))
            .orderBy("no")
            .toPandas()["score"]
            .to_numpy()
        )

    baseline = train_and_score(make_noisy_windows(spark))
    np.testing.assert_allclose(
        train_and_score(make_noisy_windows(spark, flip_validation=True).repartition(5)),
        baseline,
        rtol=1e-6,
    )
    assert (
        train_and_score(
            make_noisy_windows(spark).withColumn("weight", 1 + 9.0 * col("label"))
        ).mean()
        > baseline.mean() + 0.05
    )


def test_downsampling_keeps_all_rows_of_rare_class():
    assert compute_sampling_rates({0: 9000, 1: 100}, 1000) == {0: 0.1, 1: 1}
    assert compute_sampling_rates({0: 2000, 1: 5000}, 1000) == {0: 0.25, 1: 0.1}
    assert compute_sampling_rates({0: 20, 1: 50}, 1000) == {0: 1, 1: 1}


def test_sequence_model_save_load_round_trip(spark, output):
    windows_df = make_noisy_windows(spark, 300)
    model, _ = train_sequence_model(windows_df, ["a", "b"], 3, TrainingConfig(epochs=1))
    store.save_model(spark, model, output, Scaler({"a": (1.0, 2.0)}))
    assert_same_rows(
        store.load_sequence_model(spark, output).score(windows_df),
        model.score(windows_df),
        tolerance=0,
    )
    assert store.load_model_scaler(spark, output) == Scaler({"a": (1.0, 2.0)})


@pytest.fixture
def labelled_rows(spark):
    a_expr = "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE id END AS a"
    return spark.range(400).selectExpr(
        "id", a_expr, "id % 7 AS b", "int(id >= 300) AS label", "1d AS weight"
    )


def test_tree_model_handles_missing_values_and_save_load_round_trip(
    spark, labelled_rows, output
):
    model = train_boosted_trees(labelled_rows, ["a", "b"], n_trees=3)
    assert compute_roc_auc(model.score(labelled_rows).toPandas()) > 0.98
    store.save_model(spark, model, output)
    assert_same_rows(
        store.load_model(spark, output).score(labelled_rows),
        model.score(labelled_rows),
        tolerance=0,
    )
    assert store.load_model_scaler(spark, output) is None
    with pytest.raises(ValueError, match="single rows"):
        store.load_sequence_model(spark, output)


def test_unseen_class_gets_zero_probability(labelled_rows):
    classified_df = train_forest(labelled_rows, ["a", "b"], n_classes=3).classify(
        labelled_rows
    )
    assert {row.probabilities[2] for row in classified_df.collect()} == {0}


def test_tree_training_rejects_empty_input(labelled_rows):
    with pytest.raises(ValueError, match="no rows"):
        train_forest(labelled_rows.limit(0), ["a", "b"], n_classes=2)
