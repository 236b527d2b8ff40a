"""Batch scoring jobs that apply a saved turn model to recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinetrace.models.sequence import SequenceModel
from kinetrace.models.store import (
    load_model,
    load_model_scaler,
    load_sequence_model,
    save_model,
)
from kinetrace.operators.cleaning import get_latest_versions
from kinetrace.operators.features import (
    TURN_FEATURES,
    UNSMOOTHED_FEATURES,
    WINDOW_FEATURES,
    WINDOW_INPUTS,
    turn_features,
    unsmoothed_features,
)
from kinetrace.operators.sequences import WINDOW_KEY, turn_windows
from kinetrace.operators.splits import TRAIN
from kinetrace.operators.tracks import apply_track_steps
from kinetrace.operators.turns import heading_change
from kinetrace.plans.turn_models import train_on_turn_windows
from kinetrace.schemas import FRAME_KEY, LIVE_SCHEMA, URBAN_MEASURES
from kinetrace.sources.storage import materialize
from kinetrace.sources.tables import Paths, read_table, read_urban_tracks

_FEATURE_BUILDERS = {
    TURN_FEATURES: turn_features,
    UNSMOOTHED_FEATURES: unsmoothed_features,
}


def score_turn_windows(
    spark: SparkSession, model_path: str, input_path: Paths
) -> DataFrame:
    """Score every window of an archive with a saved turn model or a table of recurrent weights.

    If the model was trained on engineered features, they are computed with the default rolling window
    size and scaled with the scaler from training. For tree models a window is a single frame.
    """
    model = load_model(spark, model_path, allow_blank=True)
    scaler = load_model_scaler(spark, model_path)
    if model.features == WINDOW_FEATURES:
        input_df = apply_track_steps(
            read_urban_tracks(spark, input_path, WINDOW_INPUTS),
            heading_change(),
            model.windows(),
        )
    elif model.features in _FEATURE_BUILDERS:
        frames_df = read_urban_tracks(
            spark, input_path, (*URBAN_MEASURES, *model.features)
        )
        features_df = _FEATURE_BUILDERS[model.features](frames_df).select(
            *FRAME_KEY, *model.features
        )
        input_df = scaler.transform(materialize(features_df, "features"))
        if isinstance(model, SequenceModel):
            input_df = apply_track_steps(input_df, model.windows())
    else:
        raise ValueError(f"the model at {model_path} is not a turn model")
    return model.score(input_df.withColumnRenamed("frame", "end_frame")).select(
        *WINDOW_KEY, "score", "prediction"
    )


def score_received_frames(
    spark: SparkSession, model_path: str, live_path: Paths
) -> DataFrame:
    """Score the labelled turn windows of logged live messages with a saved window classifier.

    Unlike a streaming query, this batch job sees late frames and corrections, so it uses the latest
    version of each frame.
    """
    model = load_sequence_model(spark, model_path)
    return model.score(_read_live_windows(spark, live_path, model))


def score_with_reloaded_model(
    spark: SparkSession, archive_path: Paths, live_path: Paths, output_path: str
) -> DataFrame:
    """Train on the archive, save the ``model``, then reload it and score newly received frames.

    ``score_before_save`` holds the in-memory model's score, to verify the save/load round trip.
    """
    archive_df = materialize(
        turn_windows(read_urban_tracks(spark, archive_path, WINDOW_INPUTS)),
        "turn-windows",
    )
    trained_model, _ = train_on_turn_windows(archive_df.withColumn("split", lit(TRAIN)))
    save_model(spark, trained_model, f"{output_path}/model")

    reloaded_model = load_sequence_model(spark, f"{output_path}/model")
    windows_df = trained_model.with_probability(
        _read_live_windows(spark, live_path, reloaded_model), "score_before_save"
    )
    return reloaded_model.score(windows_df).select(
        *WINDOW_KEY, "label", "score", "prediction", "score_before_save"
    )


def _read_live_windows(
    spark: SparkSession, live_path: Paths, model: SequenceModel
) -> DataFrame:
    if model.features != WINDOW_FEATURES:
        raise ValueError(
            f"turn windows hold {WINDOW_FEATURES}, but the model takes {model.features}"
        )
    latest_df = materialize(
        get_latest_versions(read_table(spark, live_path, LIVE_SCHEMA, WINDOW_INPUTS)),
        "received-frames",
    )
    return turn_windows(latest_df, model.length)
