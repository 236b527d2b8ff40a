"""Pedestrian-stop jobs: labelling, class balancing, and training of three classifiers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when
from pyspark.sql.types import StructType

from kinetrace.functions.numeric import SEED
from kinetrace.models.store import save_model
from kinetrace.models.training import TrainingConfig, train_sequence_model
from kinetrace.operators import stops
from kinetrace.operators.buckets import materialize_by_track
from kinetrace.operators.oversampling import (
    union_synthetic_blocks,
    generate_synthetic_blocks,
)
from kinetrace.operators.scaling import Scaler, fit_standard_scaler
from kinetrace.operators.sequences import BLOCK_KEY, WINDOW_LENGTH
from kinetrace.operators.splits import (
    HOLDOUT_FRACTION,
    TEST,
    TRAIN,
    in_split,
    ordered_split,
    recording_split,
)
from kinetrace.operators.stop_blocks import (
    STOP_WEIGHT,
    materialize_labelled_motion,
    stop_training_set,
)
from kinetrace.operators.weights import (
    balanced_weights,
    count_classes,
    class_weight_column,
)
from kinetrace.plans.reports import (
    CLASS_REPORTS,
    ROC_REPORTS,
    union_model_scores,
    write_reports,
)
from kinetrace.schemas import FRAME_KEY, URBAN_MOTION, URBAN_SCHEMA
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import ZSTD_OPTIONS, materialize
from kinetrace.sources.tables import (
    Paths,
    read_stop_annotations,
    read_table,
    read_urban_tracks,
    overwrite_recordings_csv,
    write_csv,
    write_parquet,
)

STOP_SCHEDULE = TrainingConfig(epochs=10, patience=3)

CLASSIFIERS = ("weighted", "oversampled", "by_recording")

# (frames, annotations); annotations is None if the frames already have the stop flag column.
StopInputs = tuple[DataFrame, DataFrame | None]

# Return type of ``stop_training_set``.
TrainingSet = tuple[DataFrame, Scaler]


def expand_annotations(
    spark: SparkSession, annotations_path: Paths, output_path: str
) -> DataFrame:
    """Give every annotated track id a span of its own, and list faulty entries in ``unusable_annotations``."""
    annotations_df = read_stop_annotations(spark, annotations_path)
    write_csv(
        stops.find_invalid_entries(annotations_df),
        f"{output_path}/unusable_annotations",
    )
    return stops.expand_annotations(annotations_df)


def label_pedestrian_stops(
    spark: SparkSession,
    tracks_path: Paths,
    annotations_path: Paths,
    output_path: str,
    *,
    recordings: Sequence[int] | None = None,
) -> DataFrame:
    """Convert manually annotated spans into a per-frame stop flag.

    Writes the frames to ``labelled`` (gzipped CSV) and the annotation entries that match no frames to
    ``unusable_annotations`` (plain CSV), both partitioned by recording. A run overwrites only the
    recordings that it processes.
    """
    frames_df, annotations_df = read_urban_tracks(
        spark, tracks_path
    ), read_stop_annotations(spark, annotations_path)
    if recordings is not None:
        recording_filter = col("recording_id").isin(list(recordings))
        frames_df, annotations_df = frames_df.filter(
            recording_filter
        ), annotations_df.filter(recording_filter)

    def write_labelled_frames() -> DataFrame:
        labelled_df = materialize(
            stops.label_stops(frames_df, annotations_df), "stop-labels", ZSTD_OPTIONS
        )
        overwrite_recordings_csv(
            labelled_df, f"{output_path}/labelled", gzipped=True, rebalance=False
        )
        return labelled_df

    def write_annotation_report() -> None:
        overwrite_recordings_csv(
            _build_annotation_report(frames_df, annotations_df),
            f"{output_path}/unusable_annotations",
        )

    return run_concurrently(spark, write_labelled_frames, write_annotation_report)[0]


def _build_annotation_report(
    frames_df: DataFrame, annotations_df: DataFrame
) -> DataFrame:
    """List the invalid annotation entries of each recording.

    A recording without any gets one row with the problem ``none``, so that results from earlier runs are overwritten.
    """
    invalid_entries_df = stops.find_invalid_entries(annotations_df, frames_df)
    invalid_recordings_df = invalid_entries_df.select("recording_id").distinct()
    valid_recordings_df = (
        frames_df.select("recording_id")
        .distinct()
        .join(invalid_recordings_df, "recording_id", "left_anti")
    )
    return invalid_entries_df.unionByName(
        valid_recordings_df.withColumn("problem", lit("none")), allowMissingColumns=True
    )


def oversample_stop_blocks(
    spark: SparkSession,
    tracks_path: Paths,
    annotations_path: Paths,
    output_path: str,
    *,
    exact: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Balance the non-test blocks by oversampling the minority class with synthetic blocks.

    Writes the Parquet tables ``synthetic``, which records how each block was generated, and ``balanced``.
    """
    blocks_df, _ = stop_training_set(
        *_read_inputs(spark, tracks_path, annotations_path)
    )
    train_val_df = blocks_df.filter(~in_split(TEST)).select(
        *BLOCK_KEY, "features", "label"
    )
    synthetic_df = write_parquet(
        generate_synthetic_blocks(train_val_df, seed=seed, exact=exact),
        f"{output_path}/synthetic",
    )
    write_parquet(
        union_synthetic_blocks(train_val_df, synthetic_df), f"{output_path}/balanced"
    )
    return synthetic_df


def stop_classifier_weighted(
    spark: SparkSession,
    tracks_path: Paths,
    annotations_path: Paths,
    output_path: str,
    *,
    stop_weight: float = STOP_WEIGHT,
) -> DataFrame:
    """Train on ten-frame blocks with the stop class upweighted, and test on the last 20% of the frames.

    Writes ``model``, the learning curves in ``history``, the test ``scores``, and reports under ``test``.
    """
    inputs = _read_inputs(spark, tracks_path, annotations_path)
    return _run_weighted_classifier(
        stop_training_set(*inputs, stop_weight=stop_weight), output_path
    )


def stop_classifier_oversampled(
    spark: SparkSession,
    tracks_path: Paths,
    annotations_path: Paths,
    output_path: str,
    *,
    exact: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Train on ten-frame blocks balanced by synthetic oversampling, and test on the last 20% of the frames.

    Only training blocks are interpolated, so validation and test blocks are real and unseen.
    Writes ``model``, the learning curves in ``history``, the test ``scores``, and reports under ``test``.
    """
    inputs = _read_inputs(spark, tracks_path, annotations_path)
    return _run_oversampled_classifier(
        stop_training_set(*inputs), output_path, exact, seed
    )


def stop_classifier_by_recording(
    spark: SparkSession,
    tracks_path: Paths,
    annotations_path: Paths,
    output_path: str,
    *,
    test_recordings: Sequence[int] | None = None,
) -> DataFrame:
    """Train on single frames with balanced class weights, and test on held-out recordings.

    Writes ``model``, the learning curves in ``history``, the test ``scores``, and reports under ``test``.
    """
    return _run_recording_split_classifier(
        _read_inputs(spark, tracks_path, annotations_path), output_path, test_recordings
    )


def train_stop_classifiers(
    spark: SparkSession,
    labelled_path: Paths,
    output_path: str,
    *,
    classifiers: Sequence[str] = CLASSIFIERS,
) -> DataFrame:
    """Train and test stop classifiers on saved frames that have the stop flag, without reading annotations.

    Each classifier writes the same outputs as its standalone job, in a subdirectory named after it.
    Returns all test scores, with each block keyed by its first frame.
    """
    if unknown_classifiers := set(classifiers) - set(CLASSIFIERS):
        raise ValueError(
            f"there is no stop classifier {unknown_classifiers.pop()!r}; choose from {', '.join(CLASSIFIERS)}"
        )
    schema = StructType(list(URBAN_SCHEMA)).add(stops.STOP_FLAG, "integer")
    required_columns = (*FRAME_KEY, *URBAN_MOTION, stops.STOP_FLAG)
    frames_df = read_table(spark, labelled_path, schema, required_columns)
    inputs = (
        materialize_by_track(frames_df.select(*required_columns), "labelled-frames"),
        None,
    )

    def train_block_classifiers() -> dict[str, DataFrame]:
        trainers = {
            "weighted": _run_weighted_classifier,
            "oversampled": _run_oversampled_classifier,
        }
        selected_names = [name for name in trainers if name in classifiers]
        training_set = stop_training_set(*inputs) if selected_names else None
        training_tasks = [
            partial(trainers[name], training_set, f"{output_path}/{name}")
            for name in selected_names
        ]
        return dict(zip(selected_names, run_concurrently(spark, *training_tasks)))

    def train_frame_classifier() -> dict[str, DataFrame]:
        name = "by_recording"
        return (
            {name: _run_recording_split_classifier(inputs, f"{output_path}/{name}")}
            if name in classifiers
            else {}
        )

    block_scores, frame_scores = run_concurrently(
        spark, train_block_classifiers, train_frame_classifier
    )
    scores = block_scores | frame_scores
    return union_model_scores(
        {
            name: scores[name].withColumnRenamed("start_frame", "frame")
            for name in classifiers
        }
    )


def stop_workflow(
    spark: SparkSession,
    tracks_path: Paths,
    annotations_path: Paths,
    output_path: str,
    *,
    stage: str | None = None,
) -> DataFrame | None:
    """Label pedestrian stops once, then train and test all three classifiers on the saved labelled frames.

    The stages are label, weighted, oversampled and by_recording. Runs all of them, or only ``stage`` if given.
    """
    if stage in (None, "label"):
        label_pedestrian_stops(spark, tracks_path, annotations_path, output_path)
    if stage == "label":
        return None
    classifiers = CLASSIFIERS if stage is None else [stage]
    return train_stop_classifiers(
        spark, f"{output_path}/labelled", output_path, classifiers=classifiers
    )


def stop_training_history(
    spark: SparkSession,
    tracks_path: Paths,
    annotations_path: Paths,
    *,
    epochs: int = STOP_SCHEDULE.epochs,
    patience: int = STOP_SCHEDULE.patience,
) -> DataFrame:
    """Return the learning curves of the single-frame classifier, validated on the last 20% of the frames."""
    frames_df = materialize_labelled_motion(
        *_read_inputs(spark, tracks_path, annotations_path)
    )
    frames_df = frames_df.withColumn(
        "split",
        ordered_split(
            frames_df, FRAME_KEY, test_share=0, validation_share=HOLDOUT_FRACTION
        ),
    )
    examples_df, _ = _build_single_frame_examples(
        frames_df, frames_df.filter(in_split(TRAIN))
    )
    return train_sequence_model(
        examples_df, URBAN_MOTION, 1, TrainingConfig(epochs, patience)
    )[1]


def _read_inputs(
    spark: SparkSession, tracks_path: Paths, annotations_path: Paths
) -> StopInputs:
    return read_urban_tracks(spark, tracks_path, URBAN_MOTION), read_stop_annotations(
        spark, annotations_path
    )


def _run_weighted_classifier(training_set: TrainingSet, output_path: str) -> DataFrame:
    blocks_df, scaler = training_set
    return _train_and_test(blocks_df, BLOCK_KEY, WINDOW_LENGTH, scaler, output_path)


def _run_oversampled_classifier(
    training_set: TrainingSet, output_path: str, exact: bool = True, seed: int = SEED
) -> DataFrame:
    blocks_df, scaler = training_set
    synthetic_df = generate_synthetic_blocks(
        blocks_df.filter(in_split(TRAIN)), seed=seed, exact=exact
    )
    examples_df = (
        union_synthetic_blocks(blocks_df, synthetic_df)
        .na.fill({"split": TRAIN})
        .withColumn("weight", lit(1.0))
    )
    return _train_and_test(examples_df, BLOCK_KEY, WINDOW_LENGTH, scaler, output_path)


def _run_recording_split_classifier(
    inputs: StopInputs, output_path: str, test_recordings: Sequence[int] | None = None
) -> DataFrame:
    frames_df = recording_split(materialize_labelled_motion(*inputs), test_recordings)
    train_val_df = frames_df.filter(in_split(TRAIN))
    train_val_split = ordered_split(
        train_val_df, FRAME_KEY, test_share=0, validation_share=HOLDOUT_FRACTION
    )
    frames_df = frames_df.withColumn(
        "split", when(in_split(TRAIN), train_val_split).otherwise(TEST)
    )
    examples_df, scaler = _build_single_frame_examples(frames_df, train_val_df)
    return _train_and_test(
        examples_df, FRAME_KEY, 1, scaler, output_path, "precision_recall_curve"
    )


def _build_single_frame_examples(
    frames_df: DataFrame, fit_df: DataFrame
) -> tuple[DataFrame, Scaler]:
    """Convert each frame to a standardised one-row window, fitting the scaler and class weights on ``fit_df``."""
    scaler, class_counts = run_concurrently(
        frames_df.sparkSession,
        lambda: fit_standard_scaler(fit_df, URBAN_MOTION),
        lambda: count_classes(fit_df),
    )
    features_col = array(array(*URBAN_MOTION)).alias("features")
    weight_col = class_weight_column(balanced_weights(class_counts)).alias("weight")
    return (
        scaler.transform(frames_df).select(
            *FRAME_KEY, "split", features_col, "label", weight_col
        ),
        scaler,
    )


def _train_and_test(
    examples_df: DataFrame,
    key: Sequence[str],
    length: int,
    scaler: Scaler,
    output_path: str,
    *extra_reports: str,
) -> DataFrame:
    spark = examples_df.sparkSession
    model, history_df = train_sequence_model(
        examples_df, URBAN_MOTION, length, STOP_SCHEDULE
    )
    test_scores_df = model.score(
        examples_df.filter(in_split(TEST)).select(*key, "features", "label")
    )
    saved_scores_df, _, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            union_model_scores({"sequence": test_scores_df}), f"{output_path}/scores"
        ),
        lambda: save_model(spark, model, f"{output_path}/model", scaler),
        lambda: write_csv(history_df, f"{output_path}/history"),
    )
    write_reports(
        saved_scores_df,
        f"{output_path}/test",
        "accuracy_and_loss",
        *CLASS_REPORTS,
        *ROC_REPORTS,
        *extra_reports,
    )
    return saved_scores_df.drop("model_name")
