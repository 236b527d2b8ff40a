"""Jobs that train, evaluate and save turn classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinetrace.functions.numeric import SEED
from kinetrace.models.sequence import SequenceModel
from kinetrace.models.store import Model, save_model
from kinetrace.models.training import TrainingConfig, train_sequence_model
from kinetrace.models.trees import MAX_FIT_ROWS, N_BOOSTED_TREES, train_boosted_trees
from kinetrace.operators.buckets import materialize_by_track
from kinetrace.operators.features import (
    HEADING_FEATURES,
    TURN_FEATURES,
    UNSMOOTHED_FEATURES,
    UNSMOOTHED_SCHEMA,
    WINDOW_FEATURES,
    WINDOW_INPUTS,
    kinematics,
)
from kinetrace.operators.profiling import recording_overview
from kinetrace.operators.scaling import Scaler
from kinetrace.operators.sequences import (
    WINDOW_KEY,
    WINDOW_LENGTH,
    flagged_frames,
    summarise_turn_windows,
    sliding_windows,
    build_turn_windows,
)
from kinetrace.operators.splits import (
    HOLDOUT_FRACTION,
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    ordered_split,
    random_split,
    recording_split,
    train_or_test,
)
from kinetrace.operators.tracks import TRACK_HASH, apply_track_steps, infer_track_spec
from kinetrace.operators.turns import heading_change, turn_labels
from kinetrace.operators.weights import (
    balanced_weights,
    count_classes,
    positive_weights,
    class_weight_column,
)
from kinetrace.plans.features import (
    engineer_track_features,
    has_engineered_tables,
    read_engineered_features,
    scaled_unsmoothed_features,
)
from kinetrace.plans.reports import (
    CLASS_REPORTS,
    ROC_REPORTS,
    union_model_scores,
    write_reports,
)
from kinetrace.schemas import FRAME_KEY, TRACK_KEY, URBAN_MEASURES, URBAN_MOTION
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import materialize
from kinetrace.sources.tables import (
    Paths,
    read_table,
    read_urban_tracks,
    create_small_df,
    write_csv,
    write_csv_tables,
    write_parquet,
)

ENGINEERED_SCHEDULE = TrainingConfig(epochs=20, patience=5)
ORDERED_SCHEDULE = TrainingConfig(epochs=10, patience=3)
WINDOW_SCHEDULE = TrainingConfig(epochs=10, patience=10)


def train_turn_models(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    features_path: str | None = None,
    n_trees: int = N_BOOSTED_TREES,
    max_fit_rows: int = MAX_FIT_ROWS,
    window_length: int = WINDOW_LENGTH,
    epochs: int = ENGINEERED_SCHEDULE.epochs,
    learning_rate: float = ENGINEERED_SCHEDULE.learning_rate,
    score_all: bool = False,
) -> DataFrame:
    """Train boosted trees and a sequence model on the 28 engineered features, and save the better one.

    Starts from the engineered tables in ``features_path``, by default ``<output_path>/features``, and
    builds them there if they are absent. The larger ROC area on the validation tracks decides. Writes
    ``model``, ``history``, ``scores``, and reports below ``validation`` and ``test``. Returns the test
    scores, or with ``score_all`` those of the training rows too.
    """
    features_path = features_path or f"{output_path}/features"
    if has_engineered_tables(spark, features_path):
        features_df = materialize_by_track(
            read_engineered_features(spark, features_path), "engineered"
        )
    else:
        features_df = engineer_track_features(spark, input_path, features_path)
    features_df = features_df.filter(in_split(TRAIN, TEST)).withColumnRenamed(
        "turn_binary", "label"
    )
    # Keep all splits in one DataFrame, because a union of them would need another shuffle by track.
    features_df = hold_out_validation(features_df, among=in_split(TRAIN))
    train_val_df = features_df.filter(~in_split(TEST))
    class_counts = count_classes(train_val_df)

    tree_train_df = (
        train_val_df.filter(in_split(TRAIN))
        .drop(TRACK_HASH)
        .withColumn("weight", class_weight_column(positive_weights(class_counts)))
    )
    config = replace(
        ENGINEERED_SCHEDULE,
        epochs=epochs,
        learning_rate=learning_rate,
        max_fit_rows=max_fit_rows,
    )
    tree_model, (sequence_model, history_df) = run_concurrently(
        spark,
        lambda: train_boosted_trees(
            tree_train_df, TURN_FEATURES, n_trees, max_fit_rows
        ),
        lambda: train_on_tracks(
            train_val_df,
            TURN_FEATURES,
            balanced_weights(class_counts),
            config,
            length=window_length,
        ),
    )
    models = {"trees": tree_model, "sequence": sequence_model}
    eval_df = (
        features_df if score_all else features_df.filter(in_split(VALIDATION, TEST))
    )
    scores_df = _write_scores(models, eval_df, output_path)
    test_scores_df = scores_df.filter(in_split(TEST))

    def save_best_model() -> None:
        reports = write_reports(
            scores_df.filter(in_split(VALIDATION)),
            f"{output_path}/validation",
            "comparison",
        )
        best_row = reports["comparison"].filter(col("model_rank") == 1).first()
        scaler = Scaler.load(spark, f"{features_path}/scaler")
        save_model(
            spark,
            models[best_row.model_name if best_row else "trees"],
            f"{output_path}/model",
            scaler,
        )

    run_concurrently(
        spark,
        save_best_model,
        lambda: write_csv(history_df, f"{output_path}/history"),
        lambda: write_reports(
            test_scores_df,
            f"{output_path}/test",
            "comparison",
            *CLASS_REPORTS,
            *ROC_REPORTS,
        ),
    )
    return (
        scores_df.withColumn("split", train_or_test())
        if score_all
        else test_scores_df.drop("split")
    )


def train_turn_models_ordered(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    n_trees: int = N_BOOSTED_TREES,
    max_fit_rows: int = MAX_FIT_ROWS,
    window_length: int = WINDOW_LENGTH,
) -> DataFrame:
    """Train both turn models on the 21 unsmoothed features, and test on the last 20% in recording order.

    Writes the sequence ``model``, ``class_weights``, ``history``, ``scores``, and reports under ``test``.
    If ``n_trees`` is 0, only the sequence model is trained.
    """
    features_df, scaler = scaled_unsmoothed_features(
        read_urban_tracks(spark, input_path, URBAN_MEASURES)
    )
    return _train_with_ordered_split(
        features_df, scaler, output_path, n_trees, max_fit_rows, window_length
    )


def train_on_saved_features(
    spark: SparkSession,
    features_path: str,
    output_path: str,
    *,
    n_trees: int = N_BOOSTED_TREES,
    max_fit_rows: int = MAX_FIT_ROWS,
    window_length: int = WINDOW_LENGTH,
) -> DataFrame:
    """Train and test like ``train_turn_models_ordered``, using tables saved by ``engineer_features_unsmoothed``."""
    saved_df = read_table(
        spark, f"{features_path}/features", UNSMOOTHED_SCHEMA, UNSMOOTHED_SCHEMA.names
    )
    features_df = materialize_by_track(saved_df, "features")
    scaler = Scaler.load(spark, f"{features_path}/scaler")
    return _train_with_ordered_split(
        features_df, scaler, output_path, n_trees, max_fit_rows, window_length
    )


def _train_with_ordered_split(
    features_df: DataFrame,
    scaler: Scaler,
    output_path: str,
    n_trees: int,
    max_fit_rows: int,
    window_length: int,
) -> DataFrame:
    spark = features_df.sparkSession
    config = replace(ORDERED_SCHEDULE, max_fit_rows=max_fit_rows)
    features_df = features_df.withColumn(
        "split", ordered_split(features_df, FRAME_KEY)
    ).withColumnRenamed("turn_binary", "label")
    train_df = features_df.filter(in_split(TRAIN))
    class_weights = positive_weights(count_classes(train_df))
    tree_train_df = train_df.drop(TRACK_HASH).withColumn(
        "weight", class_weight_column(class_weights)
    )

    tree_model, (sequence_model, history_df) = run_concurrently(
        spark,
        lambda: (
            train_boosted_trees(
                tree_train_df, UNSMOOTHED_FEATURES, n_trees, max_fit_rows
            )
            if n_trees
            else None
        ),
        lambda: train_on_tracks(
            hold_out_validation(train_df),
            UNSMOOTHED_FEATURES,
            class_weights,
            config,
            window_length,
        ),
    )
    models = (
        {"trees": tree_model, "sequence": sequence_model}
        if tree_model
        else {"sequence": sequence_model}
    )
    test_scores_df = _write_scores(
        models, features_df.filter(in_split(TEST)), output_path
    )
    class_weights_df = create_small_df(
        spark, class_weights.items(), "label int, weight double"
    )
    run_concurrently(
        spark,
        lambda: save_model(spark, sequence_model, f"{output_path}/model", scaler),
        lambda: write_csv_tables(
            output_path, {"history": history_df, "class_weights": class_weights_df}
        ),
        lambda: write_reports(test_scores_df, f"{output_path}/test", *CLASS_REPORTS),
    )
    return test_scores_df.drop("split")


def turn_leakage_check(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    test_recordings: Sequence[int] | None = None,
    n_trees: int = N_BOOSTED_TREES,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train boosted trees with and without heading-derived features to measure target leakage.

    The label is a threshold on heading change, so the gap between the two models shows how much of
    the performance comes from the label definition. Writes ``scores`` and ``test/comparison``.
    """
    frames_df = read_urban_tracks(spark, input_path, URBAN_MEASURES)
    features_df = apply_track_steps(
        frames_df, heading_change(), turn_labels(), kinematics()
    )
    features_df = features_df.select(
        *FRAME_KEY, col("turn_binary").alias("label"), *URBAN_MOTION, *HEADING_FEATURES
    )
    features_df = recording_split(
        materialize(features_df, "kinematics"), test_recordings
    )
    train_df = features_df.filter(in_split(TRAIN))
    train_df = train_df.withColumn(
        "weight", class_weight_column(positive_weights(count_classes(train_df)))
    )

    feature_sets = {
        "without_heading": URBAN_MOTION,
        "with_heading": (*URBAN_MOTION, *HEADING_FEATURES),
    }
    training_tasks = [
        partial(train_boosted_trees, train_df, features, n_trees, max_fit_rows)
        for features in feature_sets.values()
    ]
    models = dict(zip(feature_sets, run_concurrently(spark, *training_tasks)))
    test_scores_df = _write_scores(
        models, features_df.filter(in_split(TEST)), output_path
    )
    write_reports(test_scores_df, f"{output_path}/test", "comparison")
    return test_scores_df.drop("split").withColumnRenamed("model_name", "feature_set")


def turn_window_classifier(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    window_length: int = WINDOW_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Train, test and save a classifier of smoothed turns over windows of velocity and heading change.

    Whole tracks are held out, because overlapping windows would leak across splits and inflate the test
    metrics. Writes ``model``, ``history``, ``recordings``, ``overview``, ``scores``, and reports under ``test``.
    """
    frames_df = read_urban_tracks(spark, input_path, WINDOW_INPUTS)
    flagged_df = materialize(flagged_frames(frames_df, window_length), "flagged-frames")
    windows_df = random_split(
        build_turn_windows(flagged_df),
        TRACK_KEY,
        validation_share=HOLDOUT_FRACTION,
        seed=seed,
    )
    model, history_df = train_on_turn_windows(windows_df, window_length)

    scores_df = model.score(
        windows_df.select(*WINDOW_KEY, "split", "features", "label")
    )
    scores_df = write_parquet(
        union_model_scores({"sequence": scores_df}), f"{output_path}/scores"
    )
    run_concurrently(
        spark,
        lambda: save_model(spark, model, f"{output_path}/model"),
        lambda: write_csv_tables(
            output_path,
            {"history": history_df, "recordings": recording_overview(frames_df)},
        ),
        lambda: write_csv(
            summarise_turn_windows(flagged_df, window_length), f"{output_path}/overview"
        ),
        lambda: write_reports(
            scores_df.filter(in_split(TEST)), f"{output_path}/test", *CLASS_REPORTS
        ),
    )
    return scores_df.drop("model_name").withColumn("split", train_or_test())


def hold_out_validation(df: DataFrame, among: Column | None = None) -> DataFrame:
    """Assign a random 20% of the tracks to ``validation`` and the rest to ``train``.

    The seed differs from the test split's, so the two splits are independent. For ``among``, see ``random_split``.
    """
    track_key = infer_track_spec(df.columns).key
    return random_split(
        df,
        track_key,
        test_share=0,
        validation_share=HOLDOUT_FRACTION,
        seed=SEED + 1,
        among=among,
    )


def train_on_tracks(
    df: DataFrame,
    features: Sequence[str],
    class_weights: Mapping[int, float],
    config: TrainingConfig,
    length: int = WINDOW_LENGTH,
) -> tuple[SequenceModel, DataFrame]:
    """Train a sequence model on sliding windows over ``df``, which must have ``label`` and ``split`` columns."""
    spec = infer_track_spec(df.columns)
    windows_df = apply_track_steps(df, sliding_windows(features, length), spec=spec)
    windows_df = windows_df.select(
        *spec.row_key,
        "split",
        "features",
        "label",
        class_weight_column(class_weights).alias("weight"),
    )
    return train_sequence_model(windows_df, features, length, config)


def train_on_turn_windows(
    windows_df: DataFrame, length: int = WINDOW_LENGTH
) -> tuple[SequenceModel, DataFrame]:
    """Train a sequence model, without class weights, on turn windows that have a ``split`` column."""
    return train_sequence_model(
        windows_df.withColumn("weight", lit(1.0)),
        WINDOW_FEATURES,
        length,
        WINDOW_SCHEDULE,
    )


def _write_scores(
    models: Mapping[str, Model], df: DataFrame, output_path: str
) -> DataFrame:
    """Score ``df`` with each model and write the combined ``scores`` table.

    Tree models score single rows, and sequence models score the window ending at each row.
    """
    spec = infer_track_spec(df.columns)

    def compute_scores(model: Model) -> DataFrame:
        input_df = (
            apply_track_steps(df, model.windows(), spec=spec)
            if isinstance(model, SequenceModel)
            else df
        )
        return model.score(input_df).select(
            *spec.row_key, "split", "label", "score", "prediction"
        )

    return write_parquet(
        union_model_scores(
            {name: compute_scores(model) for name, model in models.items()}
        ),
        f"{output_path}/scores",
    )
