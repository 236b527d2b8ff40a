"""Feature engineering and scaling jobs. Each saves its fitted scaler so it can be applied to new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinetrace.operators import features
from kinetrace.operators.buckets import materialize_by_track
from kinetrace.operators.cleaning import nullify_non_finite, fill_missing
from kinetrace.operators.profiling import describe_columns
from kinetrace.operators.scaling import (
    Scaler,
    fit_robust_scaler,
    fit_standard_scaler,
    scaler_from_quartiles,
)
from kinetrace.operators.splits import TEST, TRAIN, in_split, recording_split
from kinetrace.operators.tracks import (
    TRACK_HASH,
    TrackSpec,
    apply_track_steps,
    infer_track_spec,
)
from kinetrace.operators.turns import heading_change
from kinetrace.schemas import (
    FRAME_KEY,
    IMPORTED_SCHEMA,
    LABELLED_SCHEMA,
    URBAN_MEASURES,
    URBAN_MOTION,
    URBAN_SCHEMA,
)
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import is_write_complete, materialize
from kinetrace.sources.tables import (
    Paths,
    column_names,
    read_table,
    read_urban_tracks,
    create_small_df,
    union_recordings,
    write_csv_tables,
    write_parquet,
)


def engineer_turn_features(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    rolling_size: int = features.ROLLING_SIZE,
    test_recordings: Sequence[int] | None = None,
) -> DataFrame:
    """Build the 28 smoothed turn features and apply a robust scaler fitted on the training recordings only.

    Writes the CSV tables ``train`` and ``test`` (both gzipped), ``feature_list`` and ``scaler``.
    """
    return engineer_track_features(
        spark, input_path, output_path, rolling_size, test_recordings
    ).drop(TRACK_HASH)


def engineer_track_features(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    rolling_size: int = features.ROLLING_SIZE,
    test_recordings: Sequence[int] | None = None,
) -> DataFrame:
    """Like ``engineer_turn_features``, but the result keeps ``TRACK_HASH`` for downstream window steps."""
    frames = recording_split(
        read_urban_tracks(spark, input_path, URBAN_SCHEMA.names), test_recordings
    )
    return _engineer_split_frames(frames, rolling_size, output_path)


def engineer_saved_tables(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    *,
    rolling_size: int = features.ROLLING_SIZE,
) -> DataFrame:
    """Build the 28 smoothed turn features from previously saved train and test tables.

    The tables may hold imported records, or urban frames with or without turn labels. Existing
    labels are kept. Writes the CSV tables ``train`` and ``test`` (both gzipped), ``feature_list`` and ``scaler``.
    """
    columns = column_names(spark, train_path)
    archive_schema = LABELLED_SCHEMA if "turn_binary" in columns else URBAN_SCHEMA
    schema = IMPORTED_SCHEMA if "file_name" in columns else archive_schema
    required_cols = set(schema.names) - {"file_id", "turn_label", "split"}
    split_dfs = {
        TRAIN: read_table(spark, train_path, schema, required_cols),
        TEST: read_table(spark, test_path, schema, required_cols),
    }
    frames = union_recordings(
        df.withColumn("split", lit(split)) for split, df in split_dfs.items()
    )
    frames = frames.withColumns(
        {
            name: col(name).cast("double")
            for name, dtype in frames.dtypes
            if dtype == "float"
        }
    )
    return _engineer_split_frames(frames, rolling_size, output_path).drop(TRACK_HASH)


def _engineer_split_frames(
    frames: DataFrame, rolling_size: int, output_path: str
) -> DataFrame:
    spec = infer_track_spec(frames.columns)
    columns = [*features.build_engineered_schema(spec).names, TRACK_HASH]
    # Treat a track that spans both splits as two tracks, so test rows cannot leak into training features.
    split_spec = TrackSpec((*spec.key, "split"), spec.order)
    unscaled = materialize_by_track(
        frames,
        "features",
        lambda tracks: features.turn_features(tracks, rolling_size, split_spec).select(
            columns
        ),
    )
    scaler = fit_robust_scaler(unscaled.filter(in_split(TRAIN)), features.TURN_FEATURES)
    scaled = scaler.transform(unscaled)
    split_dfs = {
        split: scaled.filter(in_split(split)).drop(TRACK_HASH)
        for split in (TRAIN, TEST)
    }
    write_csv_tables(
        output_path,
        split_dfs | _build_metadata_tables(frames.sparkSession, scaler),
        gzipped=split_dfs,
    )
    return scaled


def _build_metadata_tables(spark: SparkSession, scaler: Scaler) -> dict[str, DataFrame]:
    feature_list = create_small_df(
        spark, enumerate(scaler.statistics, 1), "feature_no int, feature string"
    )
    return {"feature_list": feature_list, "scaler": scaler.table(spark)}


def has_engineered_tables(spark: SparkSession, path: str) -> bool:
    """Return whether the train, test and scaler tables under ``path`` have all been fully written."""
    return all(
        is_write_complete(spark, f"{path}/{name}") for name in (TRAIN, TEST, "scaler")
    )


def read_engineered_features(
    spark: SparkSession, path: str, splits: Sequence[str] = (TRAIN, TEST)
) -> DataFrame:
    """Read the engineered features saved under ``path``, whether built from an archive or an import."""
    schema = features.build_engineered_schema(
        infer_track_spec(column_names(spark, f"{path}/{splits[0]}"))
    )
    return read_table(
        spark, [f"{path}/{split}" for split in splits], schema, schema.names
    )


def scaled_unsmoothed_features(
    frames: DataFrame, rolling_size: int = features.ROLLING_SIZE
) -> tuple[DataFrame, Scaler]:
    """Build the 21 unsmoothed features, robust-scale them over all rows and impute missing values with the median.

    The result includes ``TRACK_HASH`` for downstream window steps. If the input is already bucketed by track, features
    are recomputed on each pass, which needs no shuffle and avoids materializing a table three times the input size.
    """
    columns = [*FRAME_KEY, "turn_binary", *features.UNSMOOTHED_FEATURES, TRACK_HASH]

    def compute_features(tracks: DataFrame) -> DataFrame:
        return features.unsmoothed_features(tracks, rolling_size).select(columns)

    unscaled = (
        compute_features(frames)
        if TRACK_HASH in frames.columns
        else materialize_by_track(frames, "features", compute_features)
    )
    scaler = fit_robust_scaler(unscaled, features.UNSMOOTHED_FEATURES)
    return (
        fill_missing(scaler.transform(unscaled), features.UNSMOOTHED_FEATURES),
        scaler,
    )


def engineer_features_unsmoothed(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    rolling_size: int = features.ROLLING_SIZE,
    labelled: bool = False,
) -> DataFrame:
    """Build the 21 unsmoothed turn features, with no missing or infinite values.

    With ``labelled``, the input is the saved output of ``label_turns``, and its labels are kept.
    Writes the CSV tables ``features`` (gzipped), ``feature_list`` and ``scaler``.
    """
    required_cols = (*URBAN_MEASURES, "heading_change", "turn_binary")
    frames = read_table(
        spark, input_path, LABELLED_SCHEMA if labelled else URBAN_SCHEMA, required_cols
    )
    frames = materialize_by_track(frames, "labelled") if labelled else frames
    scaled, scaler = scaled_unsmoothed_features(frames, rolling_size)
    scaled = scaled.drop(TRACK_HASH)
    write_csv_tables(
        output_path,
        {"features": scaled} | _build_metadata_tables(spark, scaler),
        gzipped=["features"],
    )
    return scaled


def standard_scale(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    test_recordings: Sequence[int] | None = None,
) -> DataFrame:
    """Standardise the ten motion columns using statistics from the training recordings, and save the ``scaler``."""
    frames = _split_by_recording(spark, input_path, URBAN_MOTION, test_recordings)
    scaler = fit_standard_scaler(frames.filter(in_split(TRAIN)), URBAN_MOTION)
    scaler.save(spark, f"{output_path}/scaler")
    return scaler.transform(frames)


def robust_scale(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    test_recordings: Sequence[int] | None = None,
) -> DataFrame:
    """Scale the eleven measurement columns by the training recordings' median and IQR, and save the ``scaler``."""
    frames = _split_by_recording(spark, input_path, URBAN_MEASURES, test_recordings)
    scaler = fit_robust_scaler(frames.filter(in_split(TRAIN)), URBAN_MEASURES)
    scaler.save(spark, f"{output_path}/scaler")
    return scaler.transform(frames)


def _split_by_recording(
    spark: SparkSession,
    input_path: Paths,
    columns: Sequence[str],
    test_recordings: Sequence[int] | None,
) -> DataFrame:
    frames = read_urban_tracks(spark, input_path, columns)
    deduplicated = materialize(
        apply_track_steps(
            nullify_non_finite(frames, columns).select(*FRAME_KEY, *columns)
        ),
        "distinct-frames",
    )
    return recording_split(deduplicated, test_recordings).select(
        *FRAME_KEY, "split", *columns
    )


def robust_scale_approx(
    spark: SparkSession, input_path: Paths, output_path: str
) -> DataFrame:
    """Fit a robust scaler on the kinematic features using approximate quartiles, and return the quartiles.

    Writes the ``scaler`` and the Parquet table ``scaled``.
    """
    feature_cols = features.KINEMATIC_FEATURES
    frames = read_urban_tracks(spark, input_path, features.KINEMATIC_INPUTS)
    unscaled = apply_track_steps(frames, heading_change(), features.kinematics())
    unscaled = materialize(unscaled.select(*FRAME_KEY, *feature_cols), "kinematics")
    column_stats = (
        describe_columns(unscaled, feature_cols, exact=False)
        .select("column_name", "n_values", "p25", "p50", "p75")
        .collect()
    )
    scaler = scaler_from_quartiles(
        {
            name: quartiles if n_values else None
            for name, n_values, *quartiles in column_stats
        }
    )
    run_concurrently(
        spark,
        lambda: scaler.save(spark, f"{output_path}/scaler"),
        lambda: write_parquet(scaler.transform(unscaled), f"{output_path}/scaled"),
    )
    return create_small_df(
        spark,
        [(*row, scaler.statistics[row.column_name][1]) for row in column_stats],
        "column_name string, n_values bigint, p25 double, p50 double, p75 double, spread double",
    )
