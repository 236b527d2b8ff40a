"""Resumable multi-stage turn workflows.

Each stage reads only what upstream stages wrote under the output directory. The ``progress`` checkpoint stores
the number of finished stages, an input fingerprint and the settings, so an interrupted run resumes at the next
stage, and a run with changed input or settings restarts from the first.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from kinetrace.models.store import save_model
from kinetrace.models.trees import MAX_FIT_ROWS, N_BOOSTED_TREES
from kinetrace.operators.features import TURN_FEATURES
from kinetrace.operators.scaling import Scaler
from kinetrace.operators.sequences import WINDOW_LENGTH
from kinetrace.operators.splits import TEST, TRAIN, in_split
from kinetrace.operators.tracks import (
    IMPORTED_TRACK_SPEC,
    apply_track_steps,
    row_number_step,
)
from kinetrace.operators.turns import TURN_THRESHOLD
from kinetrace.operators.weights import balanced_weights, count_classes
from kinetrace.plans import turn_models
from kinetrace.plans.features import (
    engineer_features_unsmoothed,
    engineer_saved_tables,
    read_engineered_features,
)
from kinetrace.plans.ingest import import_track_files
from kinetrace.plans.turns import label_turns
from kinetrace.schemas import FRAME_KEY
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import (
    exists,
    is_write_complete,
    new_scratch_path,
    materialize,
)
from kinetrace.sources.tables import (
    Paths,
    read_csv,
    create_small_df,
    write_csv,
    write_parquet,
)
from kinetrace.streaming.batches import read_batches
from kinetrace.streaming.monitor import monitor_engineered_features

logger = logging.getLogger(__name__)

_PROGRESS_SCHEMA = "n_finished_stages int, input string, settings string"


def turn_workflow(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    stage: str | None = None,
) -> DataFrame | None:
    """Ingest delivered CSV files, train and save a turn model, and evaluate it on the test tracks.

    The stages are import, engineer, train and monitor. Runs all unfinished stages, or only ``stage`` if given,
    which marks downstream stages as unfinished. Writes ``processed``, ``engineered``, ``model``, ``history``
    and ``monitor``. Once the last stage is done, returns each track's window, turn and true positive counts.
    """
    stages = {
        "import": lambda: import_track_files(
            spark, input_path, f"{output_path}/processed"
        ),
        "engineer": lambda: _engineer(spark, output_path),
        "train": lambda: _train(spark, output_path),
        "monitor": lambda: _monitor(spark, output_path),
    }
    return (
        _track_outcomes(spark, output_path)
        if _run_stages(spark, stages, stage, input_path, output_path)
        else None
    )


def train_turn_models_from_files(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    n_trees: int = N_BOOSTED_TREES,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Ingest delivered CSV files, train and compare boosted trees and a sequence model, and save the better one.

    Writes ``processed`` and ``engineered``, followed by all outputs of ``train_turn_models``. Returns both
    models' scores for the train and test records.
    """
    import_track_files(spark, input_path, f"{output_path}/processed")
    _engineer(spark, output_path)
    train_options = {
        "features_path": f"{output_path}/engineered",
        "n_trees": n_trees,
        "max_fit_rows": max_fit_rows,
    }
    scores_df = turn_models.train_turn_models(
        spark, input_path, output_path, score_all=True, **train_options
    )
    return scores_df.select(
        "model_name",
        "file_name",
        "line_no",
        *FRAME_KEY,
        "split",
        "label",
        "score",
        "prediction",
    )


def saved_table_workflow(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    threshold: float = TURN_THRESHOLD,
    n_trees: int = N_BOOSTED_TREES,
    max_fit_rows: int = MAX_FIT_ROWS,
    stage: str | None = None,
) -> DataFrame | None:
    """Label turns at ``threshold``, build the 21 features from the saved labels, and train on the saved features.

    The stages are label, engineer and train, which write under ``labels``, ``engineered`` and ``models``. Runs all
    unfinished stages, or only ``stage`` if given. Once the last stage is done, returns both models' test scores.
    """
    labels_path, features_path, models_path = (
        f"{output_path}/{name}" for name in ("labels", "engineered", "models")
    )
    train_options = {"n_trees": n_trees, "max_fit_rows": max_fit_rows}
    stages = {
        "label": lambda: label_turns(
            spark, input_path, labels_path, threshold=threshold
        ),
        "engineer": lambda: engineer_features_unsmoothed(
            spark, f"{labels_path}/labelled", features_path, labelled=True
        ),
        "train": lambda: turn_models.train_on_saved_features(
            spark, features_path, models_path, **train_options
        ),
    }
    is_done = _run_stages(
        spark,
        stages,
        stage,
        input_path,
        output_path,
        f"{float(threshold)} {n_trees} {max_fit_rows}",
    )
    return (
        spark.read.parquet(f"{models_path}/scores").drop("split") if is_done else None
    )


def _run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], object]],
    only: str | None,
    input_path: Paths,
    output_path: str,
    settings: str | None = None,
) -> bool:
    """Run the unfinished stages, or just the stage named by ``only``, and return whether all are now finished.

    Input that was deleted after the first stage read it is treated as unchanged.
    """
    stage_names = list(stages)
    progress_path = f"{output_path}/progress"
    current_signature = (_compute_input_fingerprint(spark, input_path), settings)
    n_finished, *saved_signature = (
        read_csv(spark, progress_path, _PROGRESS_SCHEMA).first()
        if is_write_complete(spark, progress_path)
        else (0, *current_signature)
    )
    if (
        only is None
        and [current_signature[0] or saved_signature[0], settings] != saved_signature
    ):
        logger.info("the input or the settings have changed, so all stages run again")
        n_finished = 0
    if only is not None and only not in stage_names[: n_finished + 1]:
        raise ValueError(
            f"cannot run stage {only!r}; the stages that can run now are {stage_names[: n_finished + 1]}"
        )

    def save_progress(n_stages: int) -> None:
        write_csv(
            create_small_df(spark, [(n_stages, *saved_signature)], _PROGRESS_SCHEMA),
            progress_path,
        )

    for stage_index in (
        range(n_finished, len(stage_names))
        if only is None
        else [stage_names.index(only)]
    ):
        if is_write_complete(spark, progress_path):
            save_progress(stage_index)
        logger.info("running stage %s", stage_names[stage_index])
        stages[stage_names[stage_index]]()
        n_finished, saved_signature = stage_index + 1, (
            saved_signature if stage_index else current_signature
        )
        save_progress(n_finished)
    return n_finished == len(stage_names)


def _compute_input_fingerprint(spark: SparkSession, input_path: Paths) -> str | None:
    """Return a checksum of the input files' paths, sizes and modification times, or None if any path is missing."""
    paths = [input_path] if isinstance(input_path, str) else list(input_path)
    if not all(exists(spark, path) for path in paths):
        return None
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def _engineer(spark: SparkSession, output_path: str) -> None:
    processed_path = f"{output_path}/processed"
    engineer_saved_tables(
        spark,
        f"{processed_path}/{TRAIN}",
        f"{processed_path}/{TEST}",
        f"{output_path}/engineered",
    )


def _train(spark: SparkSession, output_path: str) -> None:
    features_df = materialize(
        read_engineered_features(spark, f"{output_path}/engineered", [TRAIN]),
        "engineered",
    )
    features_df = turn_models.hold_out_validation(
        features_df.withColumnRenamed("turn_binary", "label")
    )
    class_weights = balanced_weights(count_classes(features_df))
    model, history_df = turn_models.train_on_tracks(
        features_df, TURN_FEATURES, class_weights, turn_models.ENGINEERED_SCHEDULE
    )
    write_csv(history_df, f"{output_path}/history")
    save_model(
        spark,
        model,
        f"{output_path}/model",
        Scaler.load(spark, f"{output_path}/engineered/scaler"),
    )


def _monitor(spark: SparkSession, output_path: str) -> None:
    """Score the saved test table with the reloaded model in a streaming query.

    Each run starts a new query rather than resuming one, because the model may have changed.
    """
    scratch_path = new_scratch_path(spark, "monitor")
    paths = f"{output_path}/model", f"{output_path}/engineered/{TEST}", scratch_path
    monitor_engineered_features(spark, *paths, interval=None).awaitTermination()

    def save_table(name: str) -> None:
        write_parquet(
            read_batches(spark, f"{scratch_path}/{name}"),
            f"{output_path}/monitor/{name}",
        )

    run_concurrently(
        spark,
        *[
            partial(save_table, name)
            for name in ("scores", "report", "confusion_matrix")
        ],
    )


def _track_outcomes(spark: SparkSession, output_path: str) -> DataFrame:
    track_key = list(IMPORTED_TRACK_SPEC.key)
    is_window_end = col("row_no") >= WINDOW_LENGTH - 1
    numbered_df = apply_track_steps(
        read_engineered_features(spark, f"{output_path}/engineered"),
        row_number_step(),
        spec=IMPORTED_TRACK_SPEC,
    )
    track_counts_df = numbered_df.groupBy(*track_key, "split").agg(
        count("*").alias("n_rows"),
        count_if(is_window_end).alias("n_windows"),
        count_if(is_window_end & (col("turn_binary") == 1)).alias("n_positive"),
    )
    prediction_counts_df = (
        spark.read.parquet(f"{output_path}/monitor/scores")
        .groupBy(track_key)
        .agg(
            F.sum("prediction").alias("n_predicted"),
            F.sum(col("prediction") * col("label")).alias("n_hit"),
        )
    )
    test_count_cols = {
        name: when(in_split(TEST), coalesce(name, lit(0)))
        for name in ("n_predicted", "n_hit")
    }
    return track_counts_df.join(prediction_counts_df, track_key, "left").withColumns(
        test_count_cols
    )
