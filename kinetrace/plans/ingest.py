"""Jobs that ingest delivered CSV recordings and write a typed snapshot of an archive."""

from pyspark.sql import DataFrame, SparkSession

from kinetrace.functions.numeric import SEED
from kinetrace.operators import profiling
from kinetrace.operators.cleaning import nullify_non_finite, cast_doubles_to_float
from kinetrace.operators.splits import (
    HOLDOUT_FRACTION,
    TEST,
    TRAIN,
    in_split,
    random_split,
)
from kinetrace.operators.tracks import IMPORTED_TRACK_SPEC
from kinetrace.operators.turns import TURN_THRESHOLD, label_turns
from kinetrace.schemas import IMPORTED_SCHEMA
from kinetrace.session import run_concurrently
from kinetrace.sources.deliveries import infer_schemas, load_delivery
from kinetrace.sources.lines import TRACK_FILE_PATTERN, read_lines
from kinetrace.sources.storage import materialize
from kinetrace.sources.tables import (
    Paths,
    read_snapshot,
    read_urban_tracks,
    write_csv,
    write_csv_tables,
    write_snapshot,
)


def validate_track_files(
    spark: SparkSession, input_path: Paths, *, pattern: str = TRACK_FILE_PATTERN
) -> DataFrame:
    """Return each input file's validation result, with the reason and first failing line for invalid files."""
    return load_delivery(read_lines(spark, input_path, pattern)).verdicts


def infer_file_schemas(
    spark: SparkSession, input_path: Paths, *, pattern: str = TRACK_FILE_PATTERN
) -> DataFrame:
    """Infer each input file's column names and types, to detect schema drift before loading."""
    return infer_schemas(read_lines(spark, input_path, pattern))


def read_track_files(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    pattern: str = TRACK_FILE_PATTERN,
) -> DataFrame:
    """Read all valid files into one typed DataFrame. Invalid files are listed in ``rejected_files``."""
    delivery = load_delivery(read_lines(spark, input_path, pattern))
    write_csv(delivery.rejected, f"{output_path}/rejected_files")
    return delivery.records


def import_track_files(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    *,
    pattern: str = TRACK_FILE_PATTERN,
    threshold: float = TURN_THRESHOLD,
    test_share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Load the valid files in single precision, label turns, and randomly split by track.

    Writes the CSV tables ``train`` and ``test``, along with ``rejected_files``, ``column_statistics``,
    ``missing_counts``, ``label_counts`` and ``label_counts_by_file``.
    """
    records = read_track_files(spark, input_path, output_path, pattern=pattern)
    labelled = materialize(label_records(records, threshold), "labelled")
    imported = random_split(
        labelled, IMPORTED_TRACK_SPEC.key, test_share, seed=seed
    ).select(IMPORTED_SCHEMA.names)

    tables = {
        TRAIN: imported.filter(in_split(TRAIN)),
        TEST: imported.filter(in_split(TEST)),
        "missing_counts": profiling.missing_counts(imported),
        "label_counts": profiling.label_distribution(imported),
        "label_counts_by_file": profiling.label_crosstab(imported, "file_name"),
    }
    profiled_cols = [*profiling.NUMERIC_COLUMNS, "heading_change"]
    run_concurrently(
        spark,
        lambda: write_csv_tables(output_path, tables),
        lambda: write_csv(
            profiling.describe_columns(imported, profiled_cols),
            f"{output_path}/column_statistics",
        ),
    )
    return imported


def label_records(records: DataFrame, threshold: float = TURN_THRESHOLD) -> DataFrame:
    """Cast records to single precision and add turn labels. Materializes the records so they are parsed only once."""
    parsed = materialize(
        nullify_non_finite(cast_doubles_to_float(records), ["heading"]), "records"
    )
    return cast_doubles_to_float(
        label_turns(parsed, threshold, spec=IMPORTED_TRACK_SPEC)
    )


def snapshot_urban_tracks(
    spark: SparkSession, input_path: Paths, output_path: str
) -> DataFrame:
    """Write the frames in single precision to the Parquet table ``snapshot``, partitioned by recording."""
    write_snapshot(
        cast_doubles_to_float(read_urban_tracks(spark, input_path)),
        f"{output_path}/snapshot",
    )
    return read_snapshot(spark, f"{output_path}/snapshot")
