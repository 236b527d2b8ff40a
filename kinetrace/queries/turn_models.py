"""Queries that train and apply turn classifiers."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.plans import scoring, workflow
from kinetrace.plans import turn_models as jobs
from kinetrace.queries.tables import table_path, urban_path
from kinetrace.sources.storage import new_scratch_path


def train_turn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and a sequence model on 28 features and return their scores on the held-out recordings."""
    return jobs.train_turn_models(
        spark, urban_path(data_dir), new_scratch_path(spark, "turn-models")
    )


def train_turn_models_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and a sequence model on 21 features and return their scores on the last 20% of frames."""
    return jobs.train_turn_models_ordered(
        spark, urban_path(data_dir), new_scratch_path(spark, "turn-models")
    )


def turn_workflow_from_saved_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' test scores for turns over 5 degrees, saving labels and features as intermediate tables."""
    return workflow.saved_table_workflow(
        spark,
        urban_path(data_dir),
        new_scratch_path(spark, "turn-workflow"),
        threshold=5,
    )


def turn_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boosted-tree test scores with and without the features the label is derived from."""
    return jobs.turn_leakage_check(
        spark, urban_path(data_dir), new_scratch_path(spark, "leakage")
    )


def turn_window_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on 80% of the tracks and return every turn window with its split and score."""
    return jobs.turn_window_classifier(
        spark, urban_path(data_dir), new_scratch_path(spark, "window-classifier")
    )


def score_with_reloaded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical frames, save and reload it, then score windows of live frames."""
    live_path = table_path(data_dir, "live_frames")
    return scoring.score_with_reloaded_model(
        spark,
        urban_path(data_dir),
        live_path,
        new_scratch_path(spark, "reloaded-model"),
    )


def score_turn_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every window of historical frames using the turn model weights stored in ``data_dir``."""
    return scoring.score_turn_windows(
        spark, table_path(data_dir, "turn_model_weights"), urban_path(data_dir)
    )
