"""Tests for streaming jobs, covering batch boundaries, restarts, replayed batches and invalid input."""

import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kinetrace.models.store import load_model
from kinetrace.operators.features import UNSMOOTHED_FEATURES
from kinetrace.operators.tracks import apply_track_steps
from kinetrace.plans.features import scaled_unsmoothed_features
from kinetrace.plans.turn_models import train_turn_models_ordered
from kinetrace.queries import deliveries, live
from kinetrace.queries.sql_parts import finite_or_null_sql
from kinetrace.queries.tables import table_path, urban_path, urban_tracks
from kinetrace.schemas import FRAME_KEY, LIVE_SCHEMA, header_name
from kinetrace.streaming import batches, history, latest, monitor, tracks, turns
from kinetrace.streaming.batches import read_batches
from kinetrace.streaming.feeds import start_line_stream
from tests.support import (
    force_large_data_paths,
    assert_same_rows,
    column,
    get_data_folder,
    reference_detector_scores,
    run_sql,
    settings,
    track,
    write_files,
    write_parquet_rows,
)

FILE_TRACK_WINDOW_SQL = "WINDOW w AS (PARTITION BY file_name, recording_id, track_id ORDER BY frame, line_no)"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture(scope="module")
def detector(data_dir):
    return table_path(data_dir, "turn_model_weights")


def send_frames(inbox: str, frames: range) -> None:
    """Write the given frames to the inbox for one track that turns left by 11 degrees per frame."""
    start = datetime(2031, 3, 1, tzinfo=UTC)
    timestamps = [start + timedelta(seconds=frame) for frame in frames]
    rows = track(
        frame=frames,
        message_id=frames,
        received_at=timestamps,
        heading=[11 * frame for frame in frames],
    )
    write_parquet_rows(Path(inbox, ".partial"), rows, LIVE_SCHEMA)
    Path(inbox, ".partial").rename(Path(inbox, f"{frames.start}.parquet"))


def replay_with_crash(
    odd_dir: str, inbox: str, start_query, monkeypatch, module, writer_name: str
) -> None:
    """Replay the log in three batches, crashing the second right after `writer_name` runs and then retrying it."""
    log = pq.read_table(table_path(odd_dir, "live_frames"))
    log = log.sort_by([("received_at", "ascending"), ("message_id", "ascending")])
    original_writer = getattr(module, writer_name)

    def write_and_crash(*args):
        original_writer(*args)
        raise RuntimeError("crashed")

    for i, row_indices in enumerate(np.array_split(np.arange(len(log)), 3)):
        pq.write_table(log.take(row_indices[::-1]), f"{inbox}/{i}.parquet")
        if i == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crashed"
            ):
                patch.setattr(module, writer_name, write_and_crash)
                start_query().awaitTermination()
        start_query().awaitTermination()


def expected_scores(log_dir: str, model_dir: str) -> pd.DataFrame:
    sql = f"""
    SELECT w.*, received_at FROM ({live.STREAM_TURN_WINDOWS_SQL}) w
    JOIN (SELECT *, frame AS end_frame FROM ({live.STREAM_TURN_LABELS_SQL})) USING (recording_id, track_id, end_frame)
    JOIN live_frames USING (message_id) ORDER BY 1, 2, 3
    """
    windows = run_sql(sql, log_dir)
    scores = reference_detector_scores(model_dir, windows["features"].to_pylist())
    return (
        windows.drop("features")
        .to_pandas()
        .assign(score=scores, prediction=(scores > 0.5).astype(int))
    )


def assert_report_matches(report_df, scored_pdf: pd.DataFrame) -> None:
    rows = report_df.collect()
    assert sorted(row.class_label for row in rows) == [0, 1]
    for row in rows:
        predictions = scored_pdf["prediction"][scored_pdf["label"] == row.class_label]
        tp = (predictions == row.class_label).sum()
        n_predicted = (scored_pdf["prediction"] == row.class_label).sum()
        counts = (len(predictions), (predictions == 0).sum(), (predictions == 1).sum())
        metrics = (
            tp / n_predicted,
            tp / len(predictions),
            2 * tp / (n_predicted + len(predictions)),
        )
        assert row[1:] == pytest.approx((*counts, *metrics))


def assert_history_matches(history_df, scored_pdf: pd.DataFrame) -> None:
    actual = (
        history_df.orderBy("poll_time").toArrow().to_pandas().set_index("poll_time")
    )
    polls = scored_pdf["received_at"].dt.floor("5s") + pd.Timedelta("5s")
    counts = pd.crosstab(
        polls, 2 * scored_pdf["label"] + scored_pdf["prediction"]
    ).reindex(columns=range(4), fill_value=0)
    totals = counts.cumsum()
    assert list(actual.index) == list(counts.index)
    expected = np.column_stack(
        [counts.sum(axis=1), totals, (totals[0] + totals[3]) / totals.sum(axis=1)]
    )
    np.testing.assert_allclose(actual.to_numpy(), expected)


def test_window_is_appended_when_its_last_row_arrives(spark, inbox, output):
    end_frames = []
    for frames in (range(6), range(6, 12)):
        send_frames(inbox, frames)
        turns.stream_turn_windows(
            spark, inbox, output, interval=None
        ).awaitTermination()
        end_frames.append(
            column(read_batches(spark, f"{output}/windows"), "end_frame", ["end_frame"])
        )
    assert end_frames == [[], [9, 10, 11]]


def test_label_stream_recovers_from_crash_and_counts_dropped_rows(
    spark, odd_dir, inbox, output, monkeypatch
):
    def start_query():
        return turns.stream_turn_labels(spark, inbox, output, interval=None)

    replay_with_crash(odd_dir, inbox, start_query, monkeypatch, turns, "append_batch")
    expected = run_sql(live.STREAM_TURN_LABELS_SQL, odd_dir)
    assert_same_rows(read_batches(spark, f"{output}/labels"), expected)
    n_late = (
        pq.read_metadata(table_path(odd_dir, "live_frames")).num_rows
        - expected.num_rows
        - 3
    )
    intake_counts = read_batches(spark, f"{output}/intake").toPandas().sum().to_dict()
    assert intake_counts == {
        "n_accepted": expected.num_rows,
        "n_late": n_late,
        "n_unkeyed": 3,
    }


def test_latest_frames_stream_recovers_from_crash(
    spark, odd_dir, inbox, output, monkeypatch
):
    def start_query():
        return latest.stream_latest_frames(spark, inbox, output, interval=None)

    replay_with_crash(
        odd_dir, inbox, start_query, monkeypatch, latest, "replace_partitions"
    )
    expected = run_sql(live.STREAM_LATEST_FRAMES_SQL, odd_dir)
    assert_same_rows(latest.read_latest_frames(spark, output), expected)
    assert read_batches(spark, f"{output}/unkeyed").count() == 3

    pq.write_table(pq.read_table(f"{inbox}/0.parquet"), f"{inbox}/0-again.parquet")
    start_query().awaitTermination()
    assert_same_rows(latest.read_latest_frames(spark, output), expected)
    assert latest.read_unkeyed_messages(spark, output).count() == 3


def test_upsert_retry_restores_lost_partition(spark, odd_dir, output):
    log_df = spark.read.parquet(table_path(odd_dir, "live_frames")).dropna(
        subset=FRAME_KEY
    )
    first_batch_df = log_df.where("message_id < 60")
    second_batch_df = log_df.where("message_id >= 60")
    latest.upsert_frames(first_batch_df, output, batch_id=0)
    latest.upsert_frames(second_batch_df, output, batch_id=1)
    # Simulate a crash after a partition is cleared but before it is rewritten.
    log_df.limit(0).write.parquet(f"{output}/frames/tracks=0_0", mode="overwrite")
    assert latest.read_latest_frames(spark, output).where("recording_id = 1").isEmpty()
    latest.upsert_frames(second_batch_df, output, batch_id=1)
    assert_same_rows(
        latest.read_latest_frames(spark, output),
        run_sql(live.STREAM_LATEST_FRAMES_SQL, odd_dir),
    )


def test_monitor_does_not_double_count_windows(
    spark, odd_dir, data_dir, detector, inbox, output, monkeypatch
):
    def start_query():
        return monitor.monitor_turn_model(spark, detector, inbox, output, interval=None)

    replay_with_crash(
        odd_dir, inbox, start_query, monkeypatch, monitor, "add_to_totals"
    )
    scored_pdf = expected_scores(odd_dir, data_dir)
    assert_report_matches(spark.read.parquet(f"{output}/report"), scored_pdf)
    assert spark.read.parquet(f"{output}/confusion_matrix").toPandas()[
        "n_rows"
    ].sum() == len(scored_pdf)


def test_history_accumulates_across_midnight_and_crash(
    spark, odd_dir, data_dir, detector, inbox, output, monkeypatch
):
    def start_query():
        return history.monitor_poll_history(
            spark, detector, inbox, output, interval=None
        )

    replay_with_crash(
        odd_dir, inbox, start_query, monkeypatch, history, "replace_partitions"
    )
    assert len(list(Path(output, "history").glob("day=*"))) == 2
    assert_history_matches(
        history.read_poll_history(spark, output), expected_scores(odd_dir, data_dir)
    )


def test_full_log_scores_and_metrics_match_reference(spark, data_dir):
    expected = expected_scores(data_dir, data_dir)
    actual = live.stream_window_scores(spark, data_dir).orderBy(
        "recording_id", "track_id", "end_frame"
    )
    pd.testing.assert_frame_equal(
        actual.toArrow().to_pandas(),
        expected[actual.columns],
        check_dtype=False,
        rtol=1e-9,
    )
    assert_report_matches(live.monitor_turn_model(spark, data_dir), expected)
    assert_history_matches(live.monitor_poll_history(spark, data_dir), expected)


def test_monitor_fails_to_start_without_model(spark, inbox, output):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        monitor.monitor_turn_model(spark, f"{output}/model", inbox, output)
    assert not spark.streams.active


def test_polling_monitor_tolerates_empty_short_and_corrupt_input(
    spark, detector, inbox, output
):
    query = monitor.monitor_turn_model(
        spark, detector, inbox, output, window_length=4, interval=0.1
    )

    def count_processed_windows() -> int:
        time.sleep(0.3)
        query.processAllAvailable()
        return sum(
            row.support for row in spark.read.parquet(f"{output}/report").collect()
        )

    try:
        send_frames(inbox, range(100, 100))
        assert count_processed_windows() == 0
        send_frames(inbox, range(3))
        # This file is intentionally corrupt.
        Path(inbox, "damaged.parquet").write_text("not a table")
        assert count_processed_windows() == 0
        send_frames(inbox, range(3, 6))
        assert count_processed_windows() == 3
        rejected = {
            Path(row.file_name).name
            for row in read_batches(spark, f"{output}/rejected_files").collect()
        }
        assert rejected == {"100.parquet", "damaged.parquet"}
    finally:
        query.stop()


def test_label_stream_reads_csv_feed(spark, inbox, output):
    headings = [0, 15, "inf", 9]
    rows = [
        f"{n},2031-03-01T00:00:0{n}Z,1,1,{n},{n},{heading}" + "," * 10
        for n, heading in enumerate(headings)
    ]
    write_files(Path(inbox), {"feed.csv": [",".join(LIVE_SCHEMA.names), *rows]})
    turns.stream_turn_labels(
        spark, inbox, output, file_format="csv", interval=None
    ).awaitTermination()
    assert column(read_batches(spark, f"{output}/labels"), "heading_change") == [
        0,
        15,
        0,
        0,
    ]


def test_backlog_files_with_overlapping_timestamps_are_processed_together(
    spark, data_dir, inbox, output
):
    log = pq.read_table(table_path(data_dir, "live_frames"))
    for i in range(7):
        pq.write_table(log.take(np.arange(i, len(log), 7)), f"{inbox}/{i}.parquet")
    turns.stream_turn_labels(spark, inbox, output, interval=None).awaitTermination()
    assert_same_rows(
        read_batches(spark, f"{output}/labels"),
        run_sql(live.STREAM_TURN_LABELS_SQL, data_dir),
    )


def test_hot_tracks_are_split_and_recover_from_crash_during_state_update(
    spark, odd_dir, inbox, output, monkeypatch
):
    def start_query():
        return turns.stream_turn_windows(spark, inbox, output, interval=None)

    with force_large_data_paths(spark, group_rows=8):
        replay_with_crash(
            odd_dir, inbox, start_query, monkeypatch, tracks, "replace_partitions"
        )
    assert_same_rows(
        read_batches(spark, f"{output}/windows"),
        run_sql(live.STREAM_TURN_WINDOWS_SQL, odd_dir),
    )


def test_features_are_updated_as_later_rows_arrive(
    spark, odd_dir, inbox, output, monkeypatch
):
    def start_query():
        return turns.stream_turn_features(
            spark, f"{output}/scaler", inbox, output, interval=None
        )

    scaled_unsmoothed_features(urban_tracks(spark, odd_dir))[1].save(
        spark, f"{output}/scaler"
    )
    replay_with_crash(
        odd_dir, inbox, start_query, monkeypatch, turns, "replace_partitions"
    )
    expected = run_sql(live.STREAM_TURN_FEATURES_SQL, odd_dir)
    assert_same_rows(turns.read_live_features(spark, output), expected, tolerance=1e-6)


def test_csv_feed_resolves_columns_by_name_and_reports_rejected_files(
    spark, detector, inbox, output
):
    folder = get_data_folder("sf0.001")
    log_pdf = pq.read_table(table_path(folder, "live_frames")).to_pandas()
    log_pdf[0::3].rename(columns=header_name).to_csv(f"{inbox}/camel.csv", index=False)
    log_pdf[1::3].iloc[:, ::-1].assign(remark="a, b").to_csv(
        f"{inbox}/_reordered.csv", index=False
    )
    log_pdf[2::3].astype(dict.fromkeys(["message_id", *FRAME_KEY], float)).to_csv(
        f"{inbox}/floats.csv", index=False
    )
    # These files are intentionally invalid.
    log_pdf[:3].drop(columns="heading").to_csv(f"{inbox}/no heading.csv", index=False)
    log_pdf[:3].assign(frame="soon").to_csv(f"{inbox}/words.csv", index=False)
    write_files(Path(inbox), {"nothing.csv": [], "prose.csv": ["not a table"]})

    monitor.monitor_turn_model(
        spark, detector, inbox, output, file_format="csv", interval=None
    ).awaitTermination()
    assert_report_matches(
        spark.read.parquet(f"{output}/report"), expected_scores(folder, folder)
    )
    rejected = read_batches(spark, f"{output}/rejected_files").collect()
    reasons = {
        "no heading": "missing_feature",
        "words": "bad_record",
        "nothing": "empty",
        "prose": "bad_header",
    }
    assert {Path(row.file_name).stem: row.status for row in rejected} == reasons


def test_file_monitor_reports_status_and_confusion_counts_per_file(spark, data_dir):
    windows = run_sql(
        f"""
        SELECT file_name, list([x_velocity, y_velocity, change]) OVER (w ROWS 9 PRECEDING) AS features,
            abs(change) > 10 AS label
        FROM (SELECT *, coalesce(heading - lag(heading) OVER w, 0) AS change
              FROM (SELECT * REPLACE ({finite_or_null_sql(["heading", "x_velocity", "y_velocity"])})
                    FROM ({deliveries.READ_TRACK_FILES_SQL})) {FILE_TRACK_WINDOW_SQL})
        {FILE_TRACK_WINDOW_SQL} QUALIFY row_number() OVER w >= 10
        """,
        data_dir,
    )
    outcomes = 2 * windows["label"].to_numpy() + (
        reference_detector_scores(data_dir, windows["features"].to_pylist()) > 0.5
    )
    schemas_pdf = run_sql(deliveries.INFER_FILE_SCHEMAS_SQL, data_dir).to_pandas()
    headers = schemas_pdf.groupby("file_name")["column_name"].agg(set)
    expected = {}
    for validation_result in run_sql(
        deliveries.VALIDATE_TRACK_FILES_SQL, data_dir
    ).to_pylist():
        name, status = validation_result["file_name"], validation_result["status"]
        if status == "ok" and not {"xVelocity", "yVelocity"} <= headers[name]:
            status = "missing_feature"
        counts = np.bincount(
            outcomes[windows["file_name"].to_numpy() == name], minlength=4
        ) * (status == "ok")
        expected[name] = [status, counts.sum(), *counts]
    assert {
        name: rest
        for name, *rest in deliveries.monitor_track_files(spark, data_dir).collect()
    } == expected


def test_engineered_feed_is_scored_using_model_feature_list(
    spark, odd_dir, inbox, output
):
    train_turn_models_ordered(
        spark, urban_path(get_data_folder("sf0.001")), output, n_trees=0
    )
    model, (df, _) = load_model(spark, f"{output}/model"), scaled_unsmoothed_features(
        urban_tracks(spark, odd_dir)
    )
    pdf = df.toPandas().sort_values("frame")
    first_half = pdf[: len(pdf) // 2]
    second_half = pdf[len(pdf) // 2 :].astype(float).iloc[:, ::-1].assign(extra=1)
    first_half.drop(columns=UNSMOOTHED_FEATURES[-1]).to_csv(
        f"{inbox}/short.csv", index=False
    )
    for i, batch_pdf in enumerate([first_half, second_half]):
        batch_pdf.to_csv(f"{inbox}/{i}.csv", index=False)
        paths = f"{output}/model", inbox, f"{output}/monitor"
        monitor.monitor_engineered_features(
            spark, *paths, interval=None
        ).awaitTermination()
    actual = read_batches(spark, f"{output}/monitor/scores").select(*FRAME_KEY, "score")
    assert_same_rows(
        actual,
        model.score(apply_track_steps(df, model.windows())).select(actual.columns),
    )
    assert read_batches(spark, f"{output}/monitor/rejected_files").select(
        "status"
    ).collect() == [("missing_feature",)]


def test_batch_reads_only_affected_partitions(spark, output):
    df = spark.range(20).selectExpr("100 * id AS recording_id", "1L AS track_id")
    partitioned_df = df.select("*", batches.track_partition_id())
    batches.replace_partitions(partitioned_df, batches.TRACK_PARTITION, output, 0)
    affected_df = batches.read_affected_partitions(
        output, partitioned_df.schema, df.where("recording_id = 700")
    )
    assert len(affected_df.inputFiles()) == affected_df.count() == 1


def test_old_batch_folders_are_cleaned_up(spark, output, monkeypatch):
    monkeypatch.setattr(batches, "BUNDLE_BATCHES", 3)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
            "id", "0 AS key"
        )
        batches.append_batch(batch_df, f"{output}/rows", batch_id)
        totals_df = batches.add_to_totals(
            batch_df, ["key"], f"{output}/totals", batch_id
        )
    assert column(read_batches(spark, f"{output}/rows"), "id", ["id"]) == list(range(7))
    assert totals_df.collect() == [(0, 21)]
    assert [
        len(list(Path(output).glob(pattern)))
        for pattern in ("rows/*/batch=*", "totals/*")
    ] == [3, 2]


def test_batch_input_files_are_resolved_after_checkpoint_compaction(
    spark, inbox, output
):
    seen = []
    with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": 2}):
        for name in "abc":
            write_files(Path(inbox), {name: []})
            query = start_line_stream(
                spark, inbox, output, "*", lambda df, _: seen.append(df.collect()), None
            )
            query.awaitTermination()
    assert seen == [[(name, 1, "")] for name in "abc"]
