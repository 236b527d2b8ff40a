"""Streaming upserts of the latest version of each live frame, handling late, duplicate and corrected messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from kinetrace.functions.numeric import all_not_null
from kinetrace.operators.cleaning import get_latest_versions
from kinetrace.schemas import FRAME_KEY, LIVE_SCHEMA, URBAN_SCHEMA
from kinetrace.session import run_concurrently
from kinetrace.streaming.batches import (
    POLL_SECONDS,
    TRACK_PARTITION,
    append_batch,
    read_batches,
    read_partitioned,
    read_affected_partitions,
    replace_partitions,
    track_partition_id,
)
from kinetrace.streaming.feeds import build_live_rules, start_row_stream

_TABLE_SCHEMA = StructType([*LIVE_SCHEMA, StructField(TRACK_PARTITION, StringType())])


def stream_latest_frames(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    file_format: str = "parquet",
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Upsert the latest message for each frame into ``frames``, even if messages arrive out of order.

    Messages with a null key are appended to ``unkeyed``. The table itself is the only state,
    so late data is never dropped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: upsert_frames(
                batch_df.filter(all_not_null(FRAME_KEY)), output_path, batch_id
            ),
            lambda: append_batch(
                batch_df.filter(~all_not_null(FRAME_KEY)),
                f"{output_path}/unkeyed",
                batch_id,
            ),
        )

    return start_row_stream(
        spark,
        input_path,
        output_path,
        build_live_rules(),
        process_batch,
        file_format=file_format,
        interval=interval,
    )


def read_latest_frames(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the table maintained by ``stream_latest_frames`` under ``output_path``."""
    frames_df = read_partitioned(spark, f"{output_path}/frames", _TABLE_SCHEMA)
    return frames_df.select(*URBAN_SCHEMA.names, "message_id", "received_at")


def read_unkeyed_messages(spark: SparkSession, output_path: str) -> DataFrame:
    """Read and deduplicate the messages quarantined for having a null key."""
    return read_batches(spark, f"{output_path}/unkeyed").distinct()


def upsert_frames(messages_df: DataFrame, output_path: str, batch_id: int) -> None:
    """Upsert a batch into ``frames``, reading and rewriting only the affected partitions."""
    path = f"{output_path}/frames"
    versions_df = read_affected_partitions(
        path, _TABLE_SCHEMA, messages_df
    ).unionByName(messages_df.select("*", track_partition_id()))
    replace_partitions(
        get_latest_versions(versions_df), TRACK_PARTITION, path, batch_id
    )
