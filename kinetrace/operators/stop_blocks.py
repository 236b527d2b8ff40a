"""Training data for the pedestrian-stop classifiers that take blocks of frames as input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, transform, when

from kinetrace.operators.cleaning import nullify_non_finite
from kinetrace.operators.scaling import Scaler, fit_standard_scaler
from kinetrace.operators.sequences import BLOCK_KEY, WINDOW_LENGTH, blocks
from kinetrace.operators.splits import (
    HOLDOUT_FRACTION,
    TEST,
    TIME_ORDER,
    TRAIN,
    in_split,
    ordered_split,
)
from kinetrace.operators.stops import STOP_FLAG, deduplicate_and_label_stops
from kinetrace.operators.tracks import (
    RECORDED_TRACK_SPEC,
    TRACK_HASH,
    WindowStep,
    TrackSpec,
    apply_track_steps,
)
from kinetrace.operators.weights import class_weight_column
from kinetrace.schemas import TRACK_KEY, URBAN_MOTION
from kinetrace.sources.storage import ZSTD_OPTIONS, materialize

STOP_WEIGHT = 10.0


def materialize_labelled_motion(
    frames: DataFrame, annotations: DataFrame | None = None
) -> DataFrame:
    """Materialize the deduplicated frames with their keys, finite motion values and stop ``label``.

    Without ``annotations``, the frames must already have a stop flag, which is used as is.
    """
    return materialize(
        _label_distinct_frames(frames, annotations).withColumnRenamed(
            STOP_FLAG, "label"
        ),
        "stop-frames",
        ZSTD_OPTIONS,
    )


def _label_distinct_frames(
    frames: DataFrame,
    annotations: DataFrame | None,
    *steps: WindowStep,
    spec: TrackSpec = RECORDED_TRACK_SPEC
) -> DataFrame:
    cleaned = nullify_non_finite(frames, URBAN_MOTION)
    columns = [*spec.row_key, *URBAN_MOTION]
    if annotations is None:
        bucket_cols = [TRACK_HASH] if TRACK_HASH in frames.columns else []
        return apply_track_steps(
            cleaned.select(*columns, STOP_FLAG, *bucket_cols), *steps, spec=spec
        ).drop(TRACK_HASH)
    return deduplicate_and_label_stops(
        cleaned.select(columns), annotations, *steps, spec=spec
    )


def stop_training_set(
    frames: DataFrame,
    annotations: DataFrame | None,
    length: int = WINDOW_LENGTH,
    stop_weight: float = STOP_WEIGHT,
) -> tuple[DataFrame, Scaler]:
    """Return standardised, class-weighted blocks with a chronological ``split``, and the fitted scaler.

    To prevent leakage, the latest 20% of frames are held out for testing before the scaler is fitted
    or any block is built. The latest 20% of the remaining blocks form the validation set.
    """
    # Compute the split boundary from the keys alone, so labelling and block building share one shuffle of the wide rows.
    keys = materialize(frames.select(*TIME_ORDER).distinct(), "frame-keys")
    split_frames = frames.withColumn("split", ordered_split(keys, TIME_ORDER))
    spec = TrackSpec(key=(*TRACK_KEY, "split"))
    labelled = _label_distinct_frames(
        split_frames,
        annotations,
        blocks(URBAN_MOTION, STOP_FLAG, length, all_rows=True),
        spec=spec,
    )
    labelled = materialize(labelled, "stop-frames", ZSTD_OPTIONS)
    scaler = fit_standard_scaler(labelled.filter(in_split(TRAIN)), URBAN_MOTION)

    def standardise(values: Column) -> Column:
        return array(
            [
                coalesce(scaler.scale(name, values[i]), lit(0.0))
                for i, name in enumerate(URBAN_MOTION)
            ]
        )

    features = transform("features", standardise).alias("features")
    blocks_df = labelled.filter(col("features").isNotNull()).select(
        *BLOCK_KEY, "split", features, "label"
    )
    train_validation_split = ordered_split(
        blocks_df.filter(in_split(TRAIN)),
        ("start_frame", *TRACK_KEY),
        test_share=0,
        validation_share=HOLDOUT_FRACTION,
    )
    split = when(in_split(TRAIN), train_validation_split).otherwise(TEST)
    return (
        blocks_df.withColumns(
            {"split": split, "weight": class_weight_column({1: stop_weight})}
        ),
        scaler,
    )
