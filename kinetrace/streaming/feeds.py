"""Streaming sources for directories and append-only tables, with tracking of every input file.

Each batch includes all data available at trigger time. A backlog of any size is therefore
processed in one batch, and results do not depend on how it is split into files.
"""

import json
from collections.abc import Callable, Sequence
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from kinetrace.schemas import (
    ARRIVAL_ORDER,
    FRAME_KEY,
    LINE_SCHEMA,
    LIVE_SCHEMA,
    header_name,
)
from kinetrace.session import run_concurrently
from kinetrace.sources.deliveries import FileValidationRules, load_delivery
from kinetrace.sources.lines import (
    filter_by_file_name,
    add_line_numbers,
    plain_name,
    plain_path,
    copy_hidden_files,
    with_file_metadata,
    glob_with_visible_copies,
)
from kinetrace.sources.storage import make_folder, read_text
from kinetrace.sources.tables import CSV_FILE_PATTERN, read_table
from kinetrace.streaming.batches import BatchHandler, append_batch, start_foreach_batch

# Status of a Parquet file that is empty, corrupt or missing.
STATUS_NO_READABLE_ROWS = "no_readable_rows"

# By default, Spark silently skips files modified more than a week before the newest file.
_FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "ignoreMissingFiles": True}


def build_live_rules(measures: Sequence[str] = ()) -> FileValidationRules:
    """Build validation rules for live frame files. If given, ``measures`` are required and no others are read."""
    keys = (*ARRIVAL_ORDER, *FRAME_KEY)
    schema = (
        StructType([LIVE_SCHEMA[name] for name in (*keys, *measures)])
        if measures
        else LIVE_SCHEMA
    )
    return FileValidationRules(schema, keys, measures)


def start_row_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: FileValidationRules,
    handler: BatchHandler,
    *,
    file_format: str,
    interval: float | None,
    skip_unreadable: bool = False,
) -> StreamingQuery:
    """Stream rows from Parquet or CSV files under ``input_path`` to ``handler``.

    Files must arrive atomically. Columns are resolved by name, in snake or camel case. Each skipped file is
    appended to ``rejected_files`` with the reason. CSV files may be gzipped. A corrupt Parquet or gzip file
    fails the query unless ``skip_unreadable`` is set, in which case rows before the corruption are read.
    """

    def process_batch(
        records_df: DataFrame, rejected_df: DataFrame, batch_id: int
    ) -> None:
        run_concurrently(
            records_df.sparkSession,
            lambda: handler(records_df, batch_id),
            lambda: append_batch(
                rejected_df, f"{output_path}/rejected_files", batch_id
            ),
        )

    def process_csv_batch(lines_df: DataFrame, batch_id: int) -> None:
        delivery = load_delivery(lines_df, rules, tagged=False)
        process_batch(delivery.records, delivery.rejected, batch_id)

    def process_parquet_batch(df: DataFrame, batch_id: int) -> None:
        loaded_files_df = df.select("_file").distinct().select(plain_path(col("_file")))
        rejected_df = _list_batch_files(
            df.sparkSession, output_path, batch_id, plain_path
        ).subtract(loaded_files_df)
        process_batch(
            df.drop("_file"),
            rejected_df.withColumn("status", lit(STATUS_NO_READABLE_ROWS)),
            batch_id,
        )

    if file_format == "csv":
        pattern = "*.csv" if input_path.endswith(".parquet") else CSV_FILE_PATTERN
        stream_options = {"subfolders": True, "skip_unreadable": skip_unreadable}
        return start_line_stream(
            spark,
            input_path,
            output_path,
            pattern,
            process_csv_batch,
            interval,
            **stream_options,
        )
    if input_path.endswith(".parquet"):
        read_table(spark, input_path, rules.schema, (*rules.required, *rules.features))
    stream_df = _read_parquet_stream(spark, input_path, rules.schema, skip_unreadable)
    return start_foreach_batch(stream_df, process_parquet_batch, output_path, interval)


def start_line_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pattern: str,
    handler: BatchHandler,
    interval: float | None,
    *,
    subfolders: bool = False,
    skip_unreadable: bool = False,
) -> StreamingQuery:
    """Stream numbered lines from files matching ``pattern`` to ``handler``.

    ``input_path`` may also be a ``.parquet`` table of lines to which complete files are appended. With
    ``subfolders``, files are identified by path. A file whose name starts with an underscore or a dot does
    not trigger a batch; it is picked up after the next batch or on restart.
    """
    if input_path.endswith(".parquet"):
        lines_df = spark.readStream.load(
            _to_stream_source_path(input_path),
            "parquet",
            LINE_SCHEMA,
            **_FILE_STREAM_OPTIONS,
        )
        return start_foreach_batch(
            filter_by_file_name(lines_df, pattern), handler, output_path, interval
        )

    name_fn = plain_path if subfolders else plain_name
    copy_dir = f"{output_path}/hidden_files"
    options = _FILE_STREAM_OPTIONS | {
        "pathGlobFilter": glob_with_visible_copies(pattern),
        "recursiveFileLookup": subfolders,
    }
    options["ignoreCorruptFiles"] = skip_unreadable

    def process_batch(df: DataFrame, batch_id: int) -> None:
        handler(
            add_line_numbers(
                df, _list_batch_files(df.sparkSession, output_path, batch_id, name_fn)
            ),
            batch_id,
        )
        copy_hidden_files(spark, input_path, pattern, copy_dir)

    make_folder(spark, copy_dir)
    copy_hidden_files(spark, input_path, pattern, copy_dir)
    streams = (
        spark.readStream.load(path, "text", **options)
        for path in (input_path, copy_dir)
    )
    input_df, copies_df = (
        with_file_metadata(stream_df, name_fn) for stream_df in streams
    )
    return start_foreach_batch(
        input_df.union(copies_df), process_batch, output_path, interval
    )


def _to_stream_source_path(path: str) -> str:
    """Convert a ``.parquet`` path to a glob, since Spark can only stream a single file through a glob pattern."""
    return (
        f"{path.removesuffix('parquet')}{{parquet}}"
        if path.endswith(".parquet")
        else path
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, skip_unreadable: bool
) -> DataFrame:
    column_types = {
        name: field.dataType
        for field in schema
        for name in (field.name, header_name(field.name))
    }
    options = _FILE_STREAM_OPTIONS | {
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": skip_unreadable,
    }
    read_schema = StructType([StructField(*field) for field in column_types.items()])
    columns = [coalesce(name, header_name(name)).alias(name) for name in schema.names]
    stream_df = spark.readStream.load(
        _to_stream_source_path(path), "parquet", read_schema, **options
    )
    return stream_df.select(*columns, col("_metadata.file_path").alias("_file"))


def _list_batch_files(
    spark: SparkSession,
    output_path: str,
    batch_id: int,
    name_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the ``file_name`` of every file in a batch, read from the stream's checkpoint.

    The batch itself omits files that produced no rows, and a directory listing would grow without bound.
    """
    checkpoint_dir = f"{output_path}/checkpoint"

    def read_log_offsets(batch: int) -> list[int]:
        _version, _metadata, *source_offsets = read_text(
            spark, f"{checkpoint_dir}/offsets/{batch}"
        ).splitlines()
        return [
            -1 if offset == "-" else json.loads(offset)["logOffset"]
            for offset in source_offsets
        ]

    offset_ranges = enumerate(
        zip(
            read_log_offsets(batch_id - 1) if batch_id else repeat(-1),
            read_log_offsets(batch_id),
        )
    )
    log_paths = [
        f"{checkpoint_dir}/sources/{source_id}/{log_offset}{{,.compact}}"
        for source_id, (previous_offset, end_offset) in offset_ranges
        for log_offset in range(previous_offset + 1, end_offset + 1)
    ]
    # Every tenth log file is compacted and repeats all earlier entries, so filter those out.
    is_current_entry = col("batchId").cast("string") == substring_index(
        "_metadata.file_name", ".", 1
    )
    entries_df = spark.read.json(log_paths, "path string, batchId long")
    return entries_df.filter(is_current_entry).select(
        name_fn(col("path")).alias("file_name")
    )
