"""Highway jobs: cleaning, merging, and the two lane-change classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinetrace.functions.numeric import SEED
from kinetrace.models.store import save_model
from kinetrace.models.trees import train_forest
from kinetrace.operators import lanes
from kinetrace.operators.cleaning import clean_tracks
from kinetrace.operators.splits import (
    HOLDOUT_FRACTION,
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    random_split,
    train_or_test,
)
from kinetrace.operators.weights import class_weight_column
from kinetrace.plans.reports import CLASS_REPORTS, union_model_scores, write_reports
from kinetrace.schemas import HIGHWAY_MOTION, TRACK_KEY
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import is_write_complete, materialize
from kinetrace.sources.tables import (
    Paths,
    read_highway_tracks,
    write_csv,
    write_parquet,
)

DIRECTION_WEIGHTS = (1.0, 2.0, 2.0)
CHANGE_WEIGHTS = (1.0, 2.0)

_CLASSIFIER_INPUTS = ("lane_id", *HIGHWAY_MOTION)


def clean_highway_tracks(
    spark: SparkSession, input_path: Paths, output_path: str
) -> DataFrame:
    """Fill missing values, deduplicate rows and cast ids to integers. Writes the CSV table ``cleaned``."""
    return write_csv(
        clean_tracks(read_highway_tracks(spark, input_path)), f"{output_path}/cleaned"
    )


def merge_highway_recordings(
    spark: SparkSession, input_path: Paths, output_path: str
) -> DataFrame:
    """Merge recordings into one table with sequential vehicle ids and a binary lane-change label.

    Writes the Parquet table ``merged``, and reports vehicle id collisions in ``shared_ids``.
    """
    frames = read_highway_tracks(spark, input_path, ["lane_id"])
    registry = lanes.build_vehicle_registry(frames)
    merged, _ = run_concurrently(
        spark,
        lambda: write_parquet(
            lanes.merge_recordings(frames, registry), f"{output_path}/merged"
        ),
        lambda: write_csv(
            lanes.find_merged_id_collisions(registry), f"{output_path}/shared_ids"
        ),
    )
    return merged


def lane_direction_classifier(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    class_weights: Sequence[float] = DIRECTION_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Train a classifier that predicts from a vehicle's motion whether it kept its lane, moved left or moved right.

    Writes ``model``, per-vehicle ``scores``, and reports under ``validation`` and ``test``.
    """
    frames = read_highway_tracks(spark, input_path, _CLASSIFIER_INPUTS)
    labels = lanes.compute_lane_directions(frames)
    scored = _train_and_score_vehicles(
        frames, labels, lanes.N_DIRECTIONS, class_weights, seed, output_path
    )
    probability_cols = [
        col("probabilities")[i].alias(f"p{i}") for i in range(lanes.N_DIRECTIONS)
    ]
    return scored.select(
        *TRACK_KEY,
        col("label").alias("lane_change"),
        train_or_test(),
        *probability_cols,
        "prediction",
    )


def lane_change_classifier(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    merged_path: str | None = None,
    class_weights: Sequence[float] = CHANGE_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Train a binary classifier that predicts from a vehicle's motion whether it changed lane.

    Reuses the merged table at ``merged_path`` (default ``<output_path>/merged``) if it exists.
    Writes ``model``, per-vehicle ``scores``, and reports under ``validation`` and ``test``.
    """
    merged_path = merged_path or f"{output_path}/merged"
    if is_write_complete(spark, merged_path):
        frames = spark.read.parquet(merged_path)
        labels = frames.select(*TRACK_KEY, "lane_change").distinct()
    else:
        frames = read_highway_tracks(spark, input_path, _CLASSIFIER_INPUTS)
        labels = lanes.flag_lane_changes(frames)
    scored = _train_and_score_vehicles(
        frames, labels, 2, class_weights, seed, output_path
    )
    return scored.select(*TRACK_KEY, train_or_test(), "label", "score", "prediction")


def _train_and_score_vehicles(
    frames: DataFrame,
    labels: DataFrame,
    n_classes: int,
    class_weights: Sequence[float],
    seed: int,
    output_path: str,
) -> DataFrame:
    if len(class_weights) != n_classes:
        raise ValueError(
            f"expected {n_classes} class weights, got {len(class_weights)}"
        )
    spark = frames.sparkSession
    feature_cols = lanes.PROFILE_FEATURES
    profiles = materialize(
        lanes.label_vehicles(lanes.build_vehicle_profiles(frames), labels), "profiles"
    )
    vehicles = random_split(
        profiles, TRACK_KEY, validation_share=HOLDOUT_FRACTION, seed=seed
    )
    if vehicles.filter(in_split(TRAIN)).isEmpty():
        # With only one non-test vehicle, use it for training instead of validation.
        vehicles = vehicles.withColumn("split", train_or_test())
    train_df = vehicles.filter(in_split(TRAIN)).withColumn(
        "weight", class_weight_column(dict(enumerate(class_weights)))
    )
    model = train_forest(train_df, feature_cols, n_classes, seed, allow_empty=True)

    predictions = model.score(vehicles) if n_classes == 2 else model.classify(vehicles)
    scored = write_parquet(
        union_model_scores({"forest": predictions.drop(*feature_cols)}),
        f"{output_path}/scores",
    )
    run_concurrently(
        spark,
        lambda: save_model(spark, model, f"{output_path}/model"),
        lambda: write_reports(
            scored.filter(in_split(VALIDATION)), f"{output_path}/validation", "metrics"
        ),
        lambda: write_reports(
            scored.filter(in_split(TEST)),
            f"{output_path}/test",
            "metrics",
            *CLASS_REPORTS,
        ),
    )
    return scored
