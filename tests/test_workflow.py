"""Tests for the turn workflows on delivered files, including failure recovery and reruns after input changes."""

import pytest

from kinetrace.models.store import load_model, load_model_scaler
from kinetrace.operators.features import TURN_FEATURES
from kinetrace.plans import workflow
from kinetrace.queries.deliveries import IMPORTED_TURN_LABELS_SQL
from kinetrace.queries.tables import table_path
from kinetrace.sources.tables import read_csv
from kinetrace.streaming.batches import read_batches
from kinetrace.streaming.monitor import monitor_engineered_features
from tests.odd_tables import DELIVERED_FILES
from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    get_data_folder,
    run_sql,
    write_files,
)

TRACK_COUNTS_SQL = f"""
SELECT file_name, recording_id, track_id, count(*) AS n_rows, count(*) FILTER (row_no >= 10) AS n_windows,
    count(*) FILTER (row_no >= 10 AND turn_binary = 1) AS n_positive
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, recording_id, track_id ORDER BY frame, line_no) AS row_no
    FROM ({IMPORTED_TURN_LABELS_SQL}))
GROUP BY ALL
"""


def test_stage_raises_when_input_is_missing(spark, output):
    with pytest.raises(ValueError, match="cannot run stage 'train'"):
        workflow.turn_workflow(spark, "unused", output, stage="train")


def test_workflow_resumes_after_failure(spark, output, monkeypatch):
    data_dir = get_data_folder("sf0.1")
    assert (
        workflow.turn_workflow(
            spark, table_path(data_dir, "track_file_lines"), output, stage="import"
        )
        is None
    )

    def fail(*_):
        raise RuntimeError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="interrupted"
    ):
        patch.setattr(workflow, "_train", fail)
        workflow.turn_workflow(spark, "no-such-input", output)

    monkeypatch.setattr(workflow, "_engineer", fail)
    tracks_df = workflow.turn_workflow(spark, "no-such-input", output)
    assert_same_rows(
        tracks_df.drop("split", "n_predicted", "n_hit"),
        run_sql(TRACK_COUNTS_SQL, data_dir),
    )
    assert tracks_df.where("(split = 'train') != (n_predicted IS NULL)").isEmpty()

    test_totals = tracks_df.where("split = 'test'").toPandas().sum(numeric_only=True)
    n_false_positives = test_totals.n_predicted - test_totals.n_hit
    n_negatives = test_totals.n_windows - test_totals.n_positive
    recall_by_class = {
        0: 1 - n_false_positives / n_negatives,
        1: test_totals.n_hit / test_totals.n_positive,
    }
    assert sum(recall_by_class.values()) / 2 >= 0.8
    report_df = spark.read.parquet(f"{output}/monitor/report")
    assert dict(report_df.select("class_label", "recall").collect()) == pytest.approx(
        recall_by_class
    )
    assert load_model(spark, f"{output}/model").features == TURN_FEATURES
    assert set(load_model_scaler(spark, f"{output}/model").statistics) == set(
        TURN_FEATURES
    )


def test_workflow_reruns_all_stages_when_input_changes(
    spark, tmp_path, output, monkeypatch
):
    calls = []
    for name in (
        "import_track_files",
        "_engineer",
        "_train",
        "_monitor",
        "_track_outcomes",
    ):
        monkeypatch.setattr(workflow, name, lambda *_, name=name: calls.append(name))
    for new_files in (list(DELIVERED_FILES)[:1], [], list(DELIVERED_FILES)[1:2]):
        input_dir = write_files(
            tmp_path / "delivery", {name: DELIVERED_FILES[name] for name in new_files}
        )
        calls.clear()
        workflow.turn_workflow(spark, input_dir, output)
        assert len(calls) == (5 if new_files else 1)


def test_monitor_reproduces_test_scores_for_model_trained_from_files(spark, output):
    data_dir = get_data_folder("sf0.1")
    scored_df = workflow.train_turn_models_from_files(
        spark, table_path(data_dir, "track_file_lines"), output, n_trees=10
    )
    labels_sql = f"SELECT file_name, line_no, turn_binary AS label FROM ({IMPORTED_TURN_LABELS_SQL})"
    tree_labels_df = scored_df.where("model_name = 'trees'").select(
        "file_name", "line_no", "label"
    )
    assert_same_rows(tree_labels_df, run_sql(labels_sql, data_dir))
    test_df = scored_df.where("split = 'test'")
    assert all(
        compute_roc_auc(model_pdf) >= 0.9
        for _, model_pdf in test_df.toPandas().groupby("model_name")
    )

    paths = f"{output}/model", f"{output}/engineered/test", f"{output}/monitor"
    monitor_engineered_features(spark, *paths, interval=None).awaitTermination()
    best_model_name = (
        read_csv(spark, f"{output}/validation/comparison")
        .where("model_rank = 1")
        .first()
        .model_name
    )
    monitor_scores_df = read_batches(spark, f"{output}/monitor/scores")
    expected_df = test_df.where(test_df.model_name == best_model_name)
    assert_same_rows(monitor_scores_df, expected_df.select(monitor_scores_df.columns))
    assert (
        sum(
            row.support
            for row in spark.read.parquet(f"{output}/monitor/report").collect()
        )
        == expected_df.count()
    )
