"""End-to-end tests for the classifier training jobs: holdout metrics, evaluation reports and saved models."""

from math import ceil

import numpy as np
import pandas as pd
import pytest

from kinetrace.models.store import load_model
from kinetrace.operators.features import TURN_FEATURES, UNSMOOTHED_FEATURES
from kinetrace.plans import features, highway, scoring, stops, turn_models, workflow
from kinetrace.queries import highway as highway_queries
from kinetrace.queries import stops as stop_queries
from kinetrace.queries.live import STREAM_LATEST_FRAMES_SQL
from kinetrace.queries.tables import table_path, urban_path
from kinetrace.queries.turns import LABEL_TURNS_SQL, TURN_WINDOWS_SQL
from kinetrace.schemas import HIGHWAY_SCHEMA
from kinetrace.sources.tables import read_csv
from kinetrace.streaming import monitor
from kinetrace.streaming.batches import read_batches
from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    run_sql,
    track,
    write_files,
    write_parquet_rows,
)

# Enough trees to fit the data, in a tenth of the training time of the full ensembles.
N_TREES = 10
HOLDOUT_PREDICATE = "recording_id % 10 IN (0, 5, 6)"
FRAME_LABELS_SQL = f"SELECT recording_id, track_id, frame, turn_binary AS label FROM ({LABEL_TURNS_SQL})"
FULL_WINDOW_FILTER_SQL = "QUALIFY row_number() OVER (PARTITION BY recording_id, track_id ORDER BY frame) >= 10"


def assert_keys_and_labels_match(scored_df, sql: str, data_dir: str) -> None:
    """Assert that the scored rows have exactly the keys and labels returned by the SQL query."""
    expected = run_sql(sql, data_dir)
    assert_same_rows(scored_df.select(expected.column_names), expected)


def assert_min_auc(scored_pdf: pd.DataFrame, min_auc: float) -> None:
    assert scored_pdf["score"].between(0, 1).all()
    assert (scored_pdf["prediction"] == (scored_pdf["score"] > 0.5)).all()
    assert compute_roc_auc(scored_pdf) >= min_auc


def assert_reports_match(
    spark, output: str, test_pdf: pd.DataFrame, label_col: str = "label"
) -> None:
    """Assert that the saved confusion matrix and classification report are consistent with the test set."""
    confusion_matrix = read_csv(spark, f"{output}/test/confusion_matrix").toPandas()
    assert confusion_matrix["n_rows"].sum() == len(test_pdf)
    assert (
        confusion_matrix.query("true_label == prediction")["n_rows"].sum()
        == (test_pdf[label_col] == test_pdf["prediction"]).sum()
    )
    class_report = read_csv(spark, f"{output}/test/class_report").toPandas()
    assert class_report.query("entry == 'macro'")["support"].sum() == len(test_pdf)


def test_lane_direction_classifier(spark, data_dir, output):
    scored_df = highway.lane_direction_classifier(
        spark, table_path(data_dir, "highway_tracks"), output
    )
    labels_sql = f"SELECT recording_id, track_id, lane_change FROM ({highway_queries.LANE_CHANGE_DIRECTION_SQL})"
    assert_keys_and_labels_match(scored_df, labels_sql, data_dir)
    vehicles_pdf = scored_df.toPandas()
    probabilities = vehicles_pdf[["p0", "p1", "p2"]].to_numpy()
    test_pdf = vehicles_pdf.query("split == 'test'")
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (vehicles_pdf["prediction"] == probabilities.argmax(axis=1)).all()
    assert len(test_pdf) == ceil(len(vehicles_pdf) / 5)
    assert (test_pdf["prediction"] == test_pdf["lane_change"]).groupby(
        test_pdf["lane_change"]
    ).mean().mean() >= 0.7
    assert_reports_match(spark, output, test_pdf, "lane_change")
    assert read_csv(spark, f"{output}/validation/metrics").first().n_rows == ceil(
        (len(vehicles_pdf) - len(test_pdf)) / 5
    )
    metrics = read_csv(spark, f"{output}/test/metrics").first()
    assert metrics.n_rows == len(test_pdf)
    assert metrics.accuracy == pytest.approx(
        (test_pdf["prediction"] == test_pdf["lane_change"]).mean()
    )


@pytest.mark.parametrize("n_vehicles", [1, 2])
def test_lane_change_classifier_scores_all_vehicles_in_small_dataset(
    spark, tmp_path, output, n_vehicles
):
    rows = [
        row
        for n in range(n_vehicles)
        for row in track(n, lane_id=[2, 2 + n], y=[0.0, 3.0 * n])
    ]
    scored_df = highway.lane_change_classifier(
        spark,
        write_parquet_rows(tmp_path / "few.parquet", rows, HIGHWAY_SCHEMA),
        output,
    )
    assert [0 <= row.score <= 1 for row in scored_df.collect()] == [True] * n_vehicles


def test_lane_change_classifier_reuses_merged_table(spark, data_dir, output):
    highway.merge_highway_recordings(
        spark, table_path(data_dir, "highway_tracks"), output
    )
    scored_df = highway.lane_change_classifier(spark, f"{output}/no-such-input", output)
    assert_same_rows(scored_df, highway_queries.lane_change_classifier(spark, data_dir))
    labels_sql = f"SELECT recording_id, track_id, lane_change AS label FROM ({highway_queries.LANE_CHANGE_ANY_SQL})"
    assert_keys_and_labels_match(scored_df, labels_sql, data_dir)
    test_pdf = scored_df.where("split = 'test'").toPandas()
    assert_min_auc(test_pdf, 0.8)
    assert_reports_match(spark, output, test_pdf)


TEST_BLOCKS_SQL = f"""
SELECT recording_id, track_id, start_frame, label FROM ({stop_queries.STOP_TRAINING_SET_SQL}) WHERE split = 'test'
"""
TEST_FRAMES_SQL = f"SELECT recording_id, track_id, frame, label FROM ({stop_queries.CLASS_WEIGHTS_SQL}) WHERE {HOLDOUT_PREDICATE}"


@pytest.fixture(scope="module")
def from_labelled_files(spark, data_dir):
    return stop_queries.stop_workflow_end_to_end(spark, data_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(stops.stop_classifier_weighted, TEST_BLOCKS_SQL, id="weighted"),
        pytest.param(
            stops.stop_classifier_oversampled, TEST_BLOCKS_SQL, id="oversampled"
        ),
        pytest.param(
            stops.stop_classifier_by_recording, TEST_FRAMES_SQL, id="by recording"
        ),
    ],
)
def test_stop_classifiers(spark, data_dir, output, from_labelled_files, job, sql):
    scored_df = job(
        spark, urban_path(data_dir), table_path(data_dir, "stop_annotations"), output
    )
    assert_keys_and_labels_match(scored_df, sql, data_dir)
    test_pdf = scored_df.toPandas()
    assert_min_auc(test_pdf, 0.85)
    assert_reports_match(spark, output, test_pdf)
    assert read_csv(spark, f"{output}/test/roc_auc").first().auc == pytest.approx(
        compute_roc_auc(test_pdf)
    )
    assert (
        read_csv(spark, f"{output}/test/roc_curve").count()
        == test_pdf["score"].nunique() + 1
    )
    assert 4 <= read_csv(spark, f"{output}/history").count() <= 10

    model_name = job.__name__.removeprefix("stop_classifier_")
    retrained_df = from_labelled_files.where(
        from_labelled_files.model_name == model_name
    ).drop("model_name")
    assert_same_rows(retrained_df.toDF(*scored_df.columns), scored_df)
    if model_name == "by_recording":
        for point in (
            read_csv(spark, f"{output}/test/precision_recall_curve").dropna().collect()
        ):
            flagged_labels = test_pdf["label"][test_pdf["score"] >= point.threshold]
            expected = (
                flagged_labels.mean() if len(flagged_labels) else 1,
                flagged_labels.sum() / test_pdf["label"].sum(),
            )
            assert (point.precision, point.recall) == pytest.approx(expected)


def test_stop_training_rejects_missing_label_column(spark, data_dir, output):
    with pytest.raises(ValueError, match="no column for stopped_before_pedestrian"):
        stops.train_stop_classifiers(spark, urban_path(data_dir), output)


def test_train_on_saved_features_rejects_missing_feature_column(
    spark, tmp_path, output
):
    write_files(
        tmp_path / "features",
        {"part.csv": ["recording_id,track_id,frame,turn_binary,heading", "1,1,1,0,0"]},
    )
    with pytest.raises(ValueError, match="no column for heading_change"):
        turn_models.train_on_saved_features(spark, str(tmp_path), output)


def test_stop_training_history(spark, data_dir):
    epochs = (
        stop_queries.stop_training_history(spark, data_dir).orderBy("epoch").collect()
    )
    n_frames = run_sql(LABEL_TURNS_SQL, data_dir).num_rows
    assert {(epoch.n_train, epoch.n_validation) for epoch in epochs} == {
        (4 * n_frames // 5, ceil(n_frames / 5))
    }
    (best_epoch,) = [epoch for epoch in epochs if epoch.is_best]
    assert best_epoch == min(epochs, key=lambda epoch: epoch.validation_loss)
    assert [epoch.epoch for epoch in epochs] == list(
        range(1, min(best_epoch.epoch + 3, 10) + 1)
    )
    assert best_epoch.validation_loss < 0.6
    assert best_epoch.validation_accuracy >= 0.75


def assert_both_models_valid(
    spark, scored_df, test_set_sql: str, data_dir: str, output: str
) -> None:
    assert_keys_and_labels_match(
        scored_df.where("model_name = 'trees'"), test_set_sql, data_dir
    )
    assert_keys_and_labels_match(
        scored_df.where("model_name = 'sequence'"),
        f"SELECT * FROM ({test_set_sql}) {FULL_WINDOW_FILTER_SQL}",
        data_dir,
    )
    test_pdf = scored_df.toPandas()
    for _, model_pdf in test_pdf.groupby("model_name"):
        assert_min_auc(model_pdf, 0.9)
    assert_reports_match(spark, output, test_pdf)


def assert_saved_model_scores_match(
    spark, scored_df, data_dir: str, output: str
) -> None:
    """Assert that scoring raw frames with the saved model reproduces the training job's scores."""
    rescored_df = scoring.score_turn_windows(
        spark, f"{output}/model", urban_path(data_dir)
    )
    expected_df = scored_df.withColumnRenamed("frame", "end_frame").select(
        rescored_df.columns
    )
    assert_same_rows(
        rescored_df.join(expected_df, rescored_df.columns[:3], "left_semi"), expected_df
    )


def test_train_turn_models_reuses_saved_features_and_saves_best_model(
    spark, data_dir, output
):
    features.engineer_turn_features(spark, urban_path(data_dir), f"{output}/features")
    scored_df = turn_models.train_turn_models(
        spark, f"{output}/no-such-input", output, n_trees=N_TREES
    )
    assert_both_models_valid(
        spark,
        scored_df,
        f"{FRAME_LABELS_SQL} WHERE {HOLDOUT_PREDICATE}",
        data_dir,
        output,
    )
    assert load_model(spark, f"{output}/model").features == TURN_FEATURES
    best_result = max(
        read_csv(spark, f"{output}/validation/comparison").collect(),
        key=lambda row: row.auc,
    )
    scored_df = scored_df.where(scored_df.model_name == best_result.model_name)
    assert_saved_model_scores_match(spark, scored_df, data_dir, output)

    paths = f"{output}/model", f"{output}/features/test", f"{output}/monitor"
    monitor.monitor_engineered_features(spark, *paths, interval=None).awaitTermination()
    monitor_scores_df = read_batches(spark, f"{output}/monitor/scores").drop(
        "file_name", "line_no"
    )
    assert_same_rows(monitor_scores_df, scored_df.drop("model_name"))
    with pytest.raises(ValueError, match="needs engineered features"):
        monitor.monitor_turn_model(spark, *paths)


def test_train_turn_models_with_ordered_split(spark, data_dir, output):
    scored_df = turn_models.train_turn_models_ordered(
        spark, urban_path(data_dir), output, n_trees=N_TREES
    )
    labels = run_sql(f"{FRAME_LABELS_SQL} ORDER BY 1, 2, 3", data_dir)[
        "label"
    ].to_numpy()
    n_train = 4 * len(labels) // 5
    assert_both_models_valid(
        spark,
        scored_df,
        f"{FRAME_LABELS_SQL} ORDER BY 1, 2, 3 OFFSET {n_train}",
        data_dir,
        output,
    )
    class_weights = dict(read_csv(spark, f"{output}/class_weights").collect())
    assert class_weights == pytest.approx(
        {0: 1, 1: n_train / (2 * labels[:n_train].sum())}
    )
    assert load_model(spark, f"{output}/model").features == UNSMOOTHED_FEATURES
    assert_saved_model_scores_match(
        spark, scored_df.where("model_name = 'sequence'"), data_dir, output
    )

    features.engineer_features_unsmoothed(
        spark, urban_path(data_dir), f"{output}/saved"
    )
    retrained_df = turn_models.train_on_saved_features(
        spark, f"{output}/saved", f"{output}/again", n_trees=N_TREES
    )
    assert_same_rows(retrained_df, scored_df)


def test_saved_table_workflow_preserves_label_threshold_and_scores_all_rows_when_sampling(
    spark, data_dir, output
):
    options = {"threshold": 5, "n_trees": N_TREES, "max_fit_rows": 2000}
    assert (
        workflow.saved_table_workflow(
            spark, urban_path(data_dir), output, stage="label", **options
        )
        is None
    )
    scored_df = workflow.saved_table_workflow(
        spark, f"{output}/no-such-input", output, **options
    )
    labels_sql = FRAME_LABELS_SQL.replace(
        "turn_binary AS label", "(abs(heading_change) > 5)::INT AS label"
    )
    n_train = 4 * run_sql(labels_sql, data_dir).num_rows // 5
    assert_both_models_valid(
        spark,
        scored_df,
        f"{labels_sql} ORDER BY 1, 2, 3 OFFSET {n_train}",
        data_dir,
        f"{output}/models",
    )


def test_heading_features_cause_target_leakage(spark, data_dir, output):
    scored_df = turn_models.turn_leakage_check(
        spark, urban_path(data_dir), output, n_trees=N_TREES
    )
    auc_by_feature_set = dict(
        read_csv(spark, f"{output}/test/comparison")
        .select("model_name", "auc")
        .collect()
    )
    for feature_set, min_auc in (("without_heading", 0.8), ("with_heading", 0.95)):
        subset_df = scored_df.where(scored_df.feature_set == feature_set)
        assert_keys_and_labels_match(
            subset_df, f"{FRAME_LABELS_SQL} WHERE {HOLDOUT_PREDICATE}", data_dir
        )
        assert_min_auc(subset_df.toPandas(), min_auc)
    assert auc_by_feature_set["with_heading"] > auc_by_feature_set["without_heading"]


def test_turn_window_classifier(spark, data_dir, output):
    scored_df = turn_models.turn_window_classifier(spark, urban_path(data_dir), output)
    assert_keys_and_labels_match(
        scored_df, f"SELECT * EXCLUDE (features) FROM ({TURN_WINDOWS_SQL})", data_dir
    )
    windows_pdf = scored_df.toPandas()
    tracks_pdf = windows_pdf.drop_duplicates(["recording_id", "track_id", "split"])
    assert not tracks_pdf.duplicated(["recording_id", "track_id"]).any()
    assert (tracks_pdf["split"] == "test").sum() == ceil(len(tracks_pdf) / 5)
    assert_min_auc(windows_pdf.query("split == 'test'"), 0.9)
    assert_reports_match(spark, output, windows_pdf.query("split == 'test'"))
    assert read_csv(spark, f"{output}/overview").first().n_windows == len(windows_pdf)
    assert_saved_model_scores_match(spark, scored_df, data_dir, output)


def test_reloaded_model_scores_received_frames(spark, data_dir, output):
    live_frames_path = table_path(data_dir, "live_frames")
    scored_df = scoring.score_with_reloaded_model(
        spark, urban_path(data_dir), live_frames_path, output
    )
    sql = f"WITH urban_tracks AS ({STREAM_LATEST_FRAMES_SQL}) SELECT * EXCLUDE (features) FROM ({TURN_WINDOWS_SQL})"
    assert_keys_and_labels_match(scored_df, sql, data_dir)
    assert_same_rows(
        scoring.score_received_frames(spark, f"{output}/model", live_frames_path),
        scored_df.drop("score_before_save"),
    )
    windows_pdf = scored_df.toPandas()
    assert_min_auc(windows_pdf, 0.9)
    np.testing.assert_allclose(
        windows_pdf["score"], windows_pdf["score_before_save"], atol=1e-12
    )
