"""Tests for shuffle and write volume: jobs preserve track bucketing and compress per-frame CSV tables."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from kinetrace.operators import buckets
from kinetrace.operators.features import turn_features
from kinetrace.operators.tracks import TRACK_HASH
from kinetrace.plans import features, stops, turn_models, workflow
from kinetrace.queries.tables import table_path, urban_path, urban_tracks
from kinetrace.schemas import URBAN_SCHEMA
from kinetrace.sources.tables import read_table, write_csv
from kinetrace.streaming import turns as live
from tests.support import force_large_data_paths, assert_same_rows, get_physical_plan

SHUFFLE_PLAN_NODE = "Exchange hashpartitioning"


def spy_on_first_argument(monkeypatch, module, name):
    """Patch a module function and return a list that records the first argument of each call."""
    captured, original_fn = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: captured.append(args[0])
        or original_fn(*args, **kwargs),
    )
    return captured


def assert_compressed(table_dir):
    files = list(Path(table_dir).rglob("part-*"))
    contents = [gzip.decompress(file.read_bytes()) for file in files]
    assert all(
        content.startswith(b"recording_id,track_id,frame,") for content in contents
    )
    assert sum(file.stat().st_size for file in files) < sum(map(len, contents)) / 2


@pytest.mark.parametrize("files_each", [0, 100], ids=["shuffled", "in place"])
def test_materialize_by_track_preserves_features_and_does_not_colocate_hot_tracks(
    spark, odd_dir, monkeypatch, files_each
):
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 100)
    monkeypatch.setattr(buckets, "MAX_FILES_EACH", files_each)
    frames_df = urban_tracks(spark, odd_dir)
    with force_large_data_paths(spark):
        features_df = buckets.materialize_by_track(frames_df, "features", turn_features)
    assert 0 < features_df.filter(isnull(TRACK_HASH)).count() < features_df.count()
    assert_same_rows(features_df.drop(TRACK_HASH), turn_features(frames_df))
    assert not spark.catalog.listTables(pattern="kinetrace_*")


def test_files_written_from_buckets_are_rebucketed_without_shuffle(
    spark, data_dir, output, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 2_000)
    shuffle_inputs = spy_on_first_argument(monkeypatch, buckets, "gathered")
    frames_df = urban_tracks(spark, data_dir)
    write_csv(
        buckets.materialize_by_track(frames_df.repartition(9), "frames").drop(
            TRACK_HASH
        ),
        output,
        gzipped=True,
    )
    assert len(shuffle_inputs) == 1
    rebucketed_df = buckets.materialize_by_track(
        read_table(spark, output, URBAN_SCHEMA), "frames"
    )
    assert len(shuffle_inputs) == 1
    assert_same_rows(rebucketed_df.drop(TRACK_HASH), frames_df)


def test_saved_table_workflow_compresses_tables_and_trains_without_shuffle(
    spark, data_dir, output, monkeypatch
):
    window_dfs = spy_on_first_argument(monkeypatch, turn_models, "train_sequence_model")
    workflow.saved_table_workflow(
        spark, urban_path(data_dir), output, n_trees=0, max_fit_rows=500
    )
    assert SHUFFLE_PLAN_NODE not in get_physical_plan(window_dfs[0])
    assert_compressed(f"{output}/labels/labelled")
    assert_compressed(f"{output}/engineered/features")


def test_train_and_test_features_are_compressed_without_precision_loss(
    spark, odd_dir, output
):
    features_df = features.engineer_turn_features(spark, urban_path(odd_dir), output)
    assert_compressed(f"{output}/train")
    assert_compressed(f"{output}/test")
    assert_same_rows(
        features.read_engineered_features(spark, output), features_df, tolerance=0
    )


def test_turn_models_are_trained_and_scored_without_shuffling_features(
    spark, data_dir, output, monkeypatch
):
    window_dfs = spy_on_first_argument(monkeypatch, turn_models, "train_sequence_model")
    score_dfs = spy_on_first_argument(monkeypatch, turn_models, "write_parquet")
    turn_models.train_turn_models(
        spark, urban_path(data_dir), output, n_trees=1, epochs=1, max_fit_rows=500
    )
    assert SHUFFLE_PLAN_NODE not in get_physical_plan(
        window_dfs[0]
    ) + get_physical_plan(score_dfs[0])


def test_stop_workflow_compresses_labels_and_builds_blocks_once(
    spark, data_dir, output, monkeypatch
):
    input_dfs = spy_on_first_argument(monkeypatch, stops, "stop_training_set")
    monkeypatch.setattr(
        stops,
        "_train_and_test",
        lambda examples_df, key_cols, *_: examples_df.select(*key_cols),
    )
    stops.stop_workflow(
        spark, urban_path(data_dir), table_path(data_dir, "stop_annotations"), output
    )
    assert [TRACK_HASH in df.columns for df in input_dfs] == [True]
    assert_compressed(f"{output}/labelled")


def test_stream_builds_windows_from_materialized_rows_without_shuffle(
    spark, data_dir, output, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        live, "append_batch", lambda df, *_: plans.append(get_physical_plan(df))
    )
    live.stream_turn_windows(
        spark, table_path(data_dir, "live_frames"), output, interval=None
    ).awaitTermination()
    assert "Window" in plans[0] and SHUFFLE_PLAN_NODE not in plans[0]


def test_unsmoothed_features_are_compressed_without_precision_loss(
    spark, odd_dir, output
):
    features_df = features.engineer_features_unsmoothed(
        spark, urban_path(odd_dir), output
    )
    assert_compressed(f"{output}/features")
    assert_same_rows(
        read_table(spark, f"{output}/features", features_df.schema),
        features_df,
        tolerance=0,
    )
