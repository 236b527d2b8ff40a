"""Streaming ingestion of CSV recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from kinetrace.schemas import TRACK_KEY
from kinetrace.session import run_concurrently
from kinetrace.sources.deliveries import load_delivery
from kinetrace.sources.lines import TRACK_FILE_PATTERN
from kinetrace.streaming.batches import POLL_SECONDS, append_batch, read_batches
from kinetrace.streaming.feeds import start_line_stream


def stream_track_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    pattern: str = TRACK_FILE_PATTERN,
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Watch a directory, appending valid files to ``records`` and each file's validation result to ``verdicts``.

    Files must arrive atomically, e.g. via a rename. ``input_path`` may also be a ``.parquet`` table of
    lines to which complete files are appended.
    """

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        delivery = load_delivery(lines_df)
        run_concurrently(
            lines_df.sparkSession,
            lambda: append_batch(delivery.records, f"{output_path}/records", batch_id),
            lambda: append_batch(
                delivery.verdicts, f"{output_path}/verdicts", batch_id
            ),
        )

    return start_line_stream(
        spark, input_path, output_path, pattern, process_batch, interval
    )


def read_file_statuses(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the status of each processed file, with its row and track counts in ``records``."""
    tracks_df = (
        read_batches(spark, f"{output_path}/records")
        .groupBy("file_name", *TRACK_KEY)
        .count()
    )
    counts_df = tracks_df.groupBy("file_name").agg(
        F.sum("count").alias("n_loaded"), count("*").alias("n_tracks")
    )
    statuses_df = read_batches(spark, f"{output_path}/verdicts").select(
        "file_name", "status"
    )
    return statuses_df.join(counts_df, "file_name", "left").na.fill(0)
