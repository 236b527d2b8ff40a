"""Pedestrian stop queries: labelling, training blocks, oversampling and classifiers."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.operators import stop_blocks as training
from kinetrace.operators import stops, weights
from kinetrace.operators.oversampling import find_block_neighbours, find_minority_class
from kinetrace.operators.sequences import BLOCK_KEY, blocks
from kinetrace.operators.splits import TEST, in_split
from kinetrace.plans import stops as jobs
from kinetrace.queries.sql_parts import (
    FRAME_COLUMNS,
    TRACK_COLUMNS,
    render_per_column,
    finite_or_null_sql,
)
from kinetrace.queries.tables import (
    stop_annotations,
    table_path,
    urban_path,
    urban_tracks,
)
from kinetrace.schemas import FRAME_KEY, URBAN_MOTION
from kinetrace.sources.storage import new_scratch_path, materialize


def _input_paths(data_dir: str) -> tuple[str, str]:
    return urban_path(data_dir), table_path(data_dir, "stop_annotations")


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return urban_tracks(spark, data_dir), stop_annotations(spark, data_dir)


def expand_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each annotation into one frame range per listed track ID."""
    return jobs.expand_annotations(
        spark,
        table_path(data_dir, "stop_annotations"),
        new_scratch_path(spark, "spans"),
    )


_ENTRIES_SQL = """
SELECT *, CASE WHEN regexp_full_match(entry, ' *[0-9]{1,18} *') THEN trim(entry)::BIGINT END AS track_id
FROM (SELECT *, unnest(coalesce(string_split(track_ids, ','), [NULL])) AS entry FROM stop_annotations)
"""
EXPAND_ANNOTATIONS_SQL = f"SELECT {TRACK_COLUMNS}, initial_frame, ending_frame FROM ({_ENTRIES_SQL}) WHERE track_id IS NOT NULL"


def unusable_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List annotation entries that cannot label any frame, with the reason, for annotators to fix."""
    return stops.find_invalid_entries(
        stop_annotations(spark, data_dir), urban_tracks(spark, data_dir)
    )


UNUSABLE_ANNOTATIONS_SQL = f"""
SELECT recording_id, entry, initial_frame, ending_frame,
    CASE WHEN track_id IS NULL THEN 'not_an_id'
        WHEN initial_frame IS NULL OR ending_frame IS NULL THEN 'missing_bound'
        WHEN initial_frame > ending_frame THEN 'reversed_bounds'
        WHEN is_known IS NULL THEN 'unknown_track' END AS problem
FROM ({_ENTRIES_SQL}) LEFT JOIN (SELECT DISTINCT {TRACK_COLUMNS}, true AS is_known FROM urban_tracks) USING ({TRACK_COLUMNS})
WHERE problem IS NOT NULL
"""


def label_pedestrian_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each urban row falls within an annotated stop."""
    return jobs.label_pedestrian_stops(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "stop-labels")
    )


LABEL_PEDESTRIAN_STOPS_SQL = f"""
SELECT u.*, EXISTS (
    SELECT 1 FROM ({EXPAND_ANNOTATIONS_SQL}) a
    WHERE a.recording_id = u.recording_id AND a.track_id = u.track_id
        AND u.frame BETWEEN a.initial_frame AND a.ending_frame)::INT AS stopped_before_pedestrian
FROM urban_tracks u
"""
_LABELLED_MOTION_SQL = f"""
SELECT DISTINCT {FRAME_COLUMNS}, {finite_or_null_sql(URBAN_MOTION)}, stopped_before_pedestrian AS label FROM ({LABEL_PEDESTRIAN_STOPS_SQL})
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated frame's stop label with its balanced, positive-only and fixed class weights.

    Stops are rare, so an unweighted model can score well by never predicting one.
    """
    frames_df, annotations_df = _load_tables(spark, data_dir)
    labelled_df = stops.deduplicate_and_label_stops(
        frames_df.select(*FRAME_KEY), annotations_df
    )
    labelled_df = materialize(
        labelled_df.withColumnRenamed(stops.STOP_FLAG, "label"), "stop-labels"
    )
    class_counts = weights.count_classes(labelled_df)
    return labelled_df.withColumns(
        {
            "balanced_weight": weights.class_weight_column(
                weights.balanced_weights(class_counts)
            ),
            "positive_weight": weights.class_weight_column(
                weights.positive_weights(class_counts)
            ),
            "fixed_weight": weights.class_weight_column({1: training.STOP_WEIGHT}),
        }
    )


CLASS_WEIGHTS_SQL = f"""
SELECT {FRAME_COLUMNS}, label, n / (k * c) AS balanced_weight, if(label = 1, n / (2 * c), 1) AS positive_weight,
    if(label = 1, 10, 1)::DOUBLE AS fixed_weight
FROM (
    SELECT *, count(*) OVER () AS n, count(DISTINCT label) OVER () AS k, count(*) OVER (PARTITION BY label) AS c
    FROM ({_LABELLED_MOTION_SQL}))
"""


def stop_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into 10-row blocks of unscaled motion features, each labelled by its first row."""
    blocks_df = stops.deduplicate_and_label_stops(
        *_load_tables(spark, data_dir), blocks(URBAN_MOTION, stops.STOP_FLAG)
    )
    return blocks_df.select(*BLOCK_KEY, "features", "label")


def _blocks(source: str, partition_columns: str) -> str:
    return f"""
    SELECT {partition_columns}, min(frame) AS start_frame, list([{render_per_column("#", URBAN_MOTION)}] ORDER BY frame) AS features,
        arg_min(label, frame) AS label
    FROM (SELECT *, (row_number() OVER (PARTITION BY {partition_columns} ORDER BY frame) - 1) // 10 AS block FROM ({source}))
    GROUP BY {partition_columns}, block HAVING count(*) = 10
    """


STOP_BLOCKS_SQL = _blocks(_LABELLED_MOTION_SQL, TRACK_COLUMNS)


def stop_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stop classifier's dataset: standardised, weighted blocks with a chronological split."""
    blocks_df, _ = training.stop_training_set(*_load_tables(spark, data_dir))
    return blocks_df


_STANDARDISE_TEMPLATE = """coalesce(
    (# - avg(#) FILTER (early) OVER ()) / coalesce(nullif(stddev_pop(#) FILTER (early) OVER (), 0), 1), 0) AS #"""
_STANDARDISED_SPLIT_SQL = f"""
SELECT * REPLACE ({render_per_column(_STANDARDISE_TEMPLATE, URBAN_MOTION)})
FROM (SELECT *, row_number() OVER (ORDER BY frame, {TRACK_COLUMNS}) <= 4 * count(*) OVER () // 5 AS early FROM ({_LABELLED_MOTION_SQL}))
"""
STOP_TRAINING_SET_SQL = f"""
SELECT {TRACK_COLUMNS}, start_frame,
    CASE WHEN NOT early THEN 'test'
        WHEN row_number() OVER (side ORDER BY start_frame, {TRACK_COLUMNS}) <= 4 * count(*) OVER side // 5 THEN 'train'
        ELSE 'validation' END AS split,
    features, label, if(label = 1, 10, 1)::DOUBLE AS weight
FROM ({_blocks(_STANDARDISED_SPLIT_SQL, f"{TRACK_COLUMNS}, early")}) WINDOW side AS (PARTITION BY early)
"""


def _load_minority_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_minority_class(
        stop_training_set(spark, data_dir).filter(~in_split(TEST))
    ).blocks


def stop_block_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class training block.

    Oversampling interpolates between these neighbours. Test blocks are excluded.
    """
    return find_block_neighbours(_load_minority_blocks(spark, data_dir))


def stop_block_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per block within the minority class, with about 95% recall.

    The cost is linear in the number of blocks, whereas the exact search is superlinear.
    """
    return find_block_neighbours(_load_minority_blocks(spark, data_dir), exact=False)


def oversample_stop_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synthetic minority-class blocks that balance the training set, with the lineage of each."""
    return jobs.oversample_stop_blocks(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "oversampled")
    )


def stop_classifier_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the block classifier with a 10x class weight for stops and return its test scores."""
    return jobs.stop_classifier_weighted(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "stop-classifier")
    )


def stop_classifier_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the block classifier on synthetically oversampled blocks and return its test scores."""
    return jobs.stop_classifier_oversampled(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "stop-classifier")
    )


def stop_classifier_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the single-frame classifier and return its scores on the held-out recordings."""
    return jobs.stop_classifier_by_recording(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "stop-classifier")
    )


def stop_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-frame classifier's loss and accuracy after each epoch."""
    return jobs.stop_training_history(spark, *_input_paths(data_dir))


def stop_workflow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and save the recordings once, train all three stop classifiers on them and return the test scores."""
    return jobs.stop_workflow(
        spark, *_input_paths(data_dir), new_scratch_path(spark, "stop-workflow")
    )
