"""Readers and writers for Parquet and CSV tables.

Readers accept a Parquet table or CSV files with a header, optionally gzipped, given as a file, a directory,
a glob pattern or a list of these. Column names may match the schemas or use camel case.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructField, StructType

from kinetrace.schemas import (
    ANNOTATION_SCHEMA,
    ARRIVAL_ORDER,
    BINARY_SCORE_SCHEMA,
    CLASS_SCORE_SCHEMA,
    FRAME_KEY,
    HIGHWAY_SCHEMA,
    URBAN_SCHEMA,
    header_name,
)
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import copy_missing_files, exists, new_scratch_path

Paths = str | Sequence[str]

CSV_FILE_PATTERN = "*.{csv,csv.gz}"

# Header names that differ from the camel-case form of their column.
_HEADER_ALIASES = {"track_id": "id", "track_ids": "trackId"}
_KEY_COLUMNS = (*FRAME_KEY, *ARRIVAL_ORDER, "track_ids", "sample_id", "model_name")
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip is not splittable, so cap the file size. Higher compression levels are much slower for little gain.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 500_000,
}


def union_recordings(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def read_table(
    spark: SparkSession,
    paths: Paths,
    schema: StructType,
    needed: Collection[str] = (),
    *,
    lenient: bool = False,
) -> DataFrame:
    """Read Parquet or CSV input and conform it to ``schema``.

    A missing key or ``needed`` column raises an error; other missing columns are filled with null.
    CSV files under one path must share a header, or the read fails; pass other layouts as
    separate paths. CSV files without a recording column use the first number in the file name.
    Unparseable values also fail the read, or become null if ``lenient`` is set.
    """

    def read_path(path: str) -> DataFrame:
        is_csv = _is_csv(spark, path)
        raw_df = (
            _read_csv_as_strings(spark, path)
            if is_csv
            else _read_parquet(spark, path, schema)
        )
        if raw_df.schema == schema:
            return raw_df
        columns = [
            _resolve_column(field, raw_df.columns, is_csv, field.name in needed)
            for field in schema
        ]
        typed_columns = [
            (col.try_cast if lenient else col.cast)(field.dataType)
            for field, col in zip(schema, columns)
        ]
        return raw_df.select(typed_columns).toDF(*schema.names)

    return union_recordings(
        map(read_path, [paths] if isinstance(paths, str) else paths)
    )


def column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a Parquet or CSV table."""
    return (
        _read_csv_as_strings(spark, path)
        if _is_csv(spark, path)
        else spark.read.parquet(path)
    ).columns


def _is_csv(spark: SparkSession, path: str) -> bool:
    folders = path, f"{path}/recording=*"
    return path.endswith((".csv", ".csv.gz")) or any(
        exists(spark, f"{folder}/{CSV_FILE_PATTERN}") for folder in folders
    )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its stored schema, falling back to ``schema`` for an empty directory."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema).parquet(path)


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    # Spark ignores file names starting with an underscore or a dot, so read renamed copies of those files.
    copy_dir = new_scratch_path(spark, "hidden-files")
    paths = (
        [path, copy_dir]
        if copy_missing_files(spark, f"{path}/[._]{CSV_FILE_PATTERN}", copy_dir, "copy")
        else [path]
    )
    return spark.read.csv(
        paths, enforceSchema=False, pathGlobFilter=CSV_FILE_PATTERN, **_CSV_DIALECT
    )


def _resolve_column(
    field: StructField, header: Sequence[str], is_csv: bool, is_required: bool
) -> Column:
    """Resolve a field to an input column by name or alias. CSV integers may be formatted as ``3.0``."""
    candidates = (field.name, header_name(field.name), _HEADER_ALIASES.get(field.name))
    name = next((candidate for candidate in candidates if candidate in header), None)
    if name is not None:
        is_integer = is_csv and isinstance(field.dataType, IntegralType)
        return (
            nullif(regexp_replace(name, r"\.\d*$", ""), lit("NaN"))
            if is_integer
            else F.col(name)
        )
    if is_csv and field.name == "recording_id" and not is_required:
        # File names are URL-encoded, so skip digits that belong to a percent escape.
        return regexp_extract("_metadata.file_name", r"(?:%..|\D)*+(\d+)", 1).cast(
            field.dataType
        )
    if is_required or field.name in _KEY_COLUMNS:
        raise ValueError(
            f"the input with the columns {','.join(header)} has no column for {field.name}"
        )
    return lit(None)


def read_urban_tracks(
    spark: SparkSession, paths: Paths, needed: Collection[str] = ()
) -> DataFrame:
    """Read tracks of road users at a junction, with one row per track and frame."""
    return read_table(spark, paths, URBAN_SCHEMA, needed)


def read_highway_tracks(
    spark: SparkSession, paths: Paths, needed: Collection[str] = ()
) -> DataFrame:
    """Read highway vehicle tracks. A vehicle may have conflicting rows for the same frame."""
    return read_table(spark, paths, HIGHWAY_SCHEMA, needed)


def read_stop_annotations(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read manually annotated frame ranges in which tracks wait for a pedestrian. Malformed bounds become null."""
    return read_table(
        spark, paths, ANNOTATION_SCHEMA, ("initial_frame", "ending_frame"), lenient=True
    )


def read_binary_scores(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read a log of class 1 probabilities per model and sample."""
    return read_table(spark, paths, BINARY_SCORE_SCHEMA, BINARY_SCORE_SCHEMA.names)


def read_class_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log of class probabilities per model and sample."""
    return read_table(spark, path, CLASS_SCORE_SCHEMA, CLASS_SCORE_SCHEMA.names)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files, validating the header against ``schema``. Types are inferred if no schema is given."""
    return spark.read.csv(
        path, schema, inferSchema=schema is None, enforceSchema=False, **_CSV_DIALECT
    )


def write_csv(rows: DataFrame, path: str, *, gzipped: bool = False) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back. ``gzipped`` shrinks numeric data to a third of its size."""
    # Local DataFrames from ``create_small_df`` are easier to inspect as a single file.
    output_df = rows.coalesce(1) if rows.isLocal() else rows
    output_df.write.options(**_GZIP_OPTIONS if gzipped else {}).csv(
        path, mode="overwrite", **_CSV_DIALECT
    )
    return read_csv(rows.sparkSession, path, rows.schema)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv_tables(
    output_dir: str, tables: Mapping[str, DataFrame], *, gzipped: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Write CSV tables concurrently to ``<output_dir>/<name>``, compressing those listed in ``gzipped``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_csv, df, f"{output_dir}/{name}", gzipped=name in gzipped)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def _with_recording_partition(rows: DataFrame, *, rebalance: bool = True) -> DataFrame:
    """Add a separate ``recording`` partition column, so the data files retain ``recording_id`` and its type.

    Rebalancing writes a small recording to one file and splits a large one across tasks.
    """
    rows = rows.withColumn("recording", F.col("recording_id"))
    return rows.hint("rebalance", "recording") if rebalance else rows


def overwrite_recordings_csv(
    rows: DataFrame, path: str, *, gzipped: bool = False, rebalance: bool = True
) -> None:
    """Write CSV files partitioned by recording, overwriting only the partitions present in ``rows``.

    Input already clustered by recording produces few files, so ``rebalance`` can be disabled to avoid a shuffle.
    """
    writer = _with_recording_partition(rows, rebalance=rebalance).write.partitionBy(
        "recording"
    )
    writer = writer.options(
        partitionOverwriteMode="dynamic", **_GZIP_OPTIONS if gzipped else {}
    )
    writer.csv(path, mode="overwrite", **_CSV_DIALECT)


def write_snapshot(rows: DataFrame, path: str) -> None:
    """Overwrite a Parquet snapshot, partitioned so that each recording can be read independently."""
    if rows.isEmpty():
        # An empty partitioned write leaves no file to infer the schema from.
        write_parquet(_with_recording_partition(rows), path)
    else:
        writer = (
            _with_recording_partition(rows)
            .write.partitionBy("recording")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(path, mode="overwrite")


def read_snapshot(
    spark: SparkSession, path: str, recordings: Sequence[int] | None = None
) -> DataFrame:
    """Read a snapshot with its stored schema, pruning partitions to ``recordings`` if given."""
    df = spark.read.parquet(path)
    if recordings is not None:
        df = df.where(F.col("recording").isin(list(recordings)))
    return df.drop("recording")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as fitted statistics or a learning curve."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
