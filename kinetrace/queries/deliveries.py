"""Queries on a delivery of CSV recordings, stored in the data directory as a table of raw lines."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.operators.profiling import label_crosstab
from kinetrace.plans import ingest, workflow
from kinetrace.queries.sql_parts import (
    FRAME_COLUMNS,
    LABEL_COUNT_AGGS,
    TRACK_COLUMNS,
    TURN_LABEL_EXPR,
)
from kinetrace.queries.tables import table_path
from kinetrace.schemas import FRAME_KEY, URBAN_MEASURES, header_name
from kinetrace.sources.deliveries import REQUIRED_HEADERS, load_delivery
from kinetrace.sources.lines import read_lines
from kinetrace.sources.storage import new_scratch_path
from kinetrace.streaming import deliveries as watching
from kinetrace.streaming import monitor
from kinetrace.streaming.batches import read_batches


def _lines_path(data_dir: str) -> str:
    return table_path(data_dir, "track_file_lines")


def _field_text_sql(column: str) -> str:
    return f"coalesce(fields[list_position(header, '{header_name(column)}')], '')"


_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_INTEGER_TYPES = {
    "recording_id": "BIGINT",
    "track_id": "BIGINT",
    "frame": "INT",
    "track_lifetime": "INT",
}
_INTEGER_CASTS = ", ".join(
    f"""CASE WHEN regexp_full_match({_field_text_sql(name)}, {_NUMBER_PATTERN}) AND try_cast({_field_text_sql(name)} AS DECIMAL(38, 18)) % 1 = 0
        THEN try_cast(try_cast({_field_text_sql(name)} AS DECIMAL(38, 18)) AS {sql_type}) END AS {name}"""
    for name, sql_type in _INTEGER_TYPES.items()
)
_MEASURE_CASTS = ", ".join(
    f"try_cast(nullif({_field_text_sql(name)}, 'NaN') AS DOUBLE) AS {name}"
    for name in URBAN_MEASURES
)
_VALID_MEASURES_PREDICATE = " AND ".join(
    f"({_field_text_sql(name)} IN ('', 'NaN', 'inf', '-inf') OR regexp_full_match({_field_text_sql(name)}, {_NUMBER_PATTERN}))"
    for name in URBAN_MEASURES
)
_TRACK_FILES_CTE = f"""
WITH lines AS (SELECT * FROM track_file_lines WHERE ends_with(file_name, 'tracks.csv')),
split AS (
    SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 AS is_header,
        [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM lines WHERE line_text <> ''),
headers AS (SELECT file_name, fields AS header FROM split WHERE is_header),
records AS (
    SELECT *, {_INTEGER_CASTS}, {_MEASURE_CASTS},
        len(fields) <= len(header) AND list_count([{", ".join(_INTEGER_TYPES)}]) = 4 AND {_VALID_MEASURES_PREDICATE} AS is_sound
    FROM split JOIN headers USING (file_name) WHERE NOT is_header),
verdicts AS (
    SELECT file_name,
        CASE WHEN header IS NULL THEN 'empty'
            WHEN list_unique(header) < len(header) OR NOT list_has_all(header, {list(REQUIRED_HEADERS)})
                THEN 'bad_header'
            WHEN bad_line IS NOT NULL THEN 'bad_record' ELSE 'ok' END AS status,
        coalesce(n, 0) AS n_records, CASE WHEN status = 'bad_record' THEN bad_line END AS first_bad_line
    FROM (SELECT DISTINCT file_name FROM lines)
    LEFT JOIN headers USING (file_name)
    LEFT JOIN (
        SELECT file_name, count(*) AS n, min(line_no) FILTER (NOT is_sound) AS bad_line FROM records GROUP BY ALL)
        USING (file_name)),
loaded AS (
    SELECT file_name, line_no, split_part(file_name, '.', 1) AS file_id, {", ".join([*_INTEGER_TYPES, *URBAN_MEASURES])}
    FROM records JOIN verdicts USING (file_name) WHERE status = 'ok')
"""


def validate_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each delivered file.

    The status is ``empty`` if there is no header, ``bad_header`` if a column name is duplicated or a required one
    is missing, ``bad_record`` if a line has too many fields or a value of the wrong type, and ``ok`` otherwise.
    """
    return ingest.validate_track_files(spark, _lines_path(data_dir))


VALIDATE_TRACK_FILES_SQL = f"{_TRACK_FILES_CTE} SELECT * FROM verdicts"


def read_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid files into one typed table, tagging each record with its file name and line number."""
    return ingest.read_track_files(
        spark, _lines_path(data_dir), new_scratch_path(spark, "delivery")
    )


READ_TRACK_FILES_SQL = f"{_TRACK_FILES_CTE} SELECT * FROM loaded"


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each delivered file with types inferred from their values."""
    return ingest.infer_file_schemas(spark, _lines_path(data_dir))


INFER_FILE_SCHEMAS_SQL = f"""
{_TRACK_FILES_CTE},
cells AS (
    SELECT c.*, line_no, nullif(nullif(fields[column_no], ''), 'NaN') AS text
    FROM (
        SELECT file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
        FROM headers) c
    LEFT JOIN records USING (file_name))
SELECT file_name, column_no, column_name,
    CASE WHEN count(line_no) = 0 THEN 'string'
        WHEN bool_and(try_cast(text AS BIGINT) IS NOT NULL AND regexp_full_match(text, '[+-]?[0-9]+')) THEN 'bigint'
        WHEN bool_and(text IS NULL OR text IN ('inf', '-inf') OR regexp_full_match(text, {_NUMBER_PATTERN})) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(line_no) - count(text) AS n_missing
FROM cells GROUP BY file_name, column_no, column_name
"""


def import_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the records of valid files with turn labels and a random train/test split by track."""
    imported_df = ingest.import_track_files(
        spark, _lines_path(data_dir), new_scratch_path(spark, "import")
    )
    label_columns = ("heading", "heading_change", "turn_label", "turn_binary")
    return imported_df.select(
        "file_name", "line_no", "file_id", *FRAME_KEY, *label_columns, "split"
    )


# The output of import_track_files without the random split column.
IMPORTED_TURN_LABELS_SQL = f"""
{_TRACK_FILES_CTE}
SELECT *, {TURN_LABEL_EXPR}
FROM (
    SELECT *, coalesce(heading - lag(heading) OVER (PARTITION BY file_name, {TRACK_COLUMNS} ORDER BY frame, line_no), 0)
        AS heading_change
    FROM (
        SELECT file_name, line_no, file_id, {FRAME_COLUMNS},
            CASE WHEN isfinite(heading) THEN try_cast(heading AS FLOAT) END AS heading
        FROM loaded))
"""


def turn_labels_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records of each valid file by turn label, to help spot an anomalous delivery."""
    records_df = load_delivery(read_lines(spark, _lines_path(data_dir))).records
    labelled_df = ingest.label_records(
        records_df.select("file_name", "line_no", "file_id", *FRAME_KEY, "heading")
    )
    return label_crosstab(labelled_df, "file_id")


TURN_LABELS_BY_FILE_SQL = f"SELECT file_id, {LABEL_COUNT_AGGS} FROM ({IMPORTED_TURN_LABELS_SQL}) GROUP BY file_id"


def stream_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivery as a stream and return each file's status, row count and track count."""
    output_path = new_scratch_path(spark, "watched-delivery")
    watching.stream_track_files(
        spark, _lines_path(data_dir), output_path, interval=None
    ).awaitTermination()
    return watching.read_file_statuses(spark, output_path)


STREAM_TRACK_FILES_SQL = f"""
{_TRACK_FILES_CTE}
SELECT file_name, status, count(line_no) AS n_loaded, count(DISTINCT ({TRACK_COLUMNS})) FILTER (line_no IS NOT NULL) AS n_tracks
FROM verdicts LEFT JOIN loaded USING (file_name) GROUP BY ALL
"""


def turn_workflow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run import, training and monitoring, and report the windows, turns and detected turns per track."""
    return workflow.turn_workflow(
        spark, _lines_path(data_dir), new_scratch_path(spark, "turn-workflow")
    )


def train_turn_models_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and a sequence model on 80% of the tracks, then score every delivered record."""
    return workflow.train_turn_models_from_files(
        spark, _lines_path(data_dir), new_scratch_path(spark, "turn-models")
    )


def monitor_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's status and the saved turn detector's performance on its windows."""
    output_path = new_scratch_path(spark, "monitored-delivery")
    paths = (
        table_path(data_dir, "turn_model_weights"),
        _lines_path(data_dir),
        output_path,
    )
    monitor.monitor_track_files(spark, *paths, interval=None).awaitTermination()
    return read_batches(spark, f"{output_path}/files")
