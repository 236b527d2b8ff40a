"""Jobs that label and profile turns in an archive of urban recordings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinetrace.operators import profiling, turns
from kinetrace.operators.buckets import materialize_by_track
from kinetrace.operators.tracks import TRACK_HASH
from kinetrace.schemas import LABELLED_SCHEMA
from kinetrace.sources.storage import materialize
from kinetrace.sources.tables import (
    Paths,
    read_table,
    read_urban_tracks,
    write_csv_tables,
)


def label_turns(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    threshold: float = turns.TURN_THRESHOLD,
    wrap: bool = False,
) -> DataFrame:
    """Label every frame as a left turn, a right turn or straight.

    Writes the CSV tables ``labelled`` (gzipped), ``label_shares`` and ``recordings``, which includes the overall total.
    """
    label_fn = partial(turns.label_turns, threshold=threshold, wrap=wrap)
    labelled_df = materialize_by_track(
        _read_frames(spark, input_path), "labelled", label_fn
    ).drop(TRACK_HASH)
    reports = {
        "label_shares": profiling.label_distribution(labelled_df),
        "recordings": profiling.recording_overview(labelled_df),
    }
    write_csv_tables(
        output_path, {"labelled": labelled_df, **reports}, gzipped=["labelled"]
    )
    return labelled_df


def turn_summary(
    spark: SparkSession, input_path: Paths, *, threshold: float = turns.TURN_THRESHOLD
) -> DataFrame:
    """Count each recording's left-turn frames, right-turn frames and segments."""
    return turns.summarise_turns(_read_frames(spark, input_path), threshold)


def profile_report(
    spark: SparkSession, input_path: Paths, *, labelled: bool = False
) -> DataFrame:
    """Report dataset size, column statistics, missing values, per-label statistics and statistical tests.

    If ``labelled`` is set, the input is a table saved by ``label_turns`` and its existing labels are used.
    """
    if labelled:
        frames_df = read_table(
            spark, input_path, LABELLED_SCHEMA, ("heading_change", "turn_label")
        )
    else:
        frames_df = turns.label_turns(_read_frames(spark, input_path))
    return profiling.profile_report(materialize(frames_df, "labelled"))


def _read_frames(spark: SparkSession, input_path: Paths) -> DataFrame:
    return read_urban_tracks(spark, input_path, needed=["heading"])
