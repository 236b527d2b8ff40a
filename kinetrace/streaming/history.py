"""Per-poll history of a monitored model's cumulative confusion counts.

The history is partitioned by day. A batch rewrites only the partitions from its earliest
poll onward, which is normally just the current day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from kinetrace.operators.ordering import running_sum, add_running_aggregates
from kinetrace.sources.storage import materialize
from kinetrace.streaming.batches import (
    POLL_SECONDS,
    read_partitioned,
    replace_partitions,
)
from kinetrace.streaming.monitor import OUTCOMES, confusion_count_aggs
from kinetrace.streaming.turns import load_live_model, start_scoring

SECONDS_PER_DAY = 86_400

# Each cumulative count has a ``new_<name>`` column holding the increment for that poll.
_NEW = [f"new_{name}" for name in OUTCOMES]
_SCHEMA = ", ".join(
    ["poll_time timestamp", *[f"{name} bigint" for name in (*_NEW, *OUTCOMES, "day")]]
)


def monitor_poll_history(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    *,
    poll_seconds: float = POLL_SECONDS,
    file_format: str = "parquet",
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Maintain a ``history`` table of cumulative confusion counts and accuracy for each poll with scored windows.

    A window is assigned to the first poll after its last row was received, regardless of processing time.
    A backfill therefore produces the same history as a live run and shows when the model began to degrade.
    """
    model = load_live_model(spark, model_path)

    def process_batch(scored_df: DataFrame, batch_id: int) -> None:
        update_poll_history(
            count_outcomes_per_poll(scored_df, poll_seconds),
            f"{output_path}/history",
            batch_id,
        )

    stream_options = {
        "file_format": file_format,
        "interval": interval,
        "skip_unreadable": True,
    }
    return start_scoring(
        spark, model, input_path, output_path, process_batch, **stream_options
    )


def read_poll_history(spark: SparkSession, output_path: str) -> DataFrame:
    """Return each poll's number of new windows, with cumulative confusion counts and accuracy through that poll."""
    history_df = read_partitioned(
        spark, f"{output_path}/history", f"n_new bigint, accuracy double, {_SCHEMA}"
    )
    return history_df.select("poll_time", "n_new", *OUTCOMES, "accuracy")


def count_outcomes_per_poll(
    scored_df: DataFrame, poll_seconds: float = POLL_SECONDS
) -> DataFrame:
    """Aggregate scored windows into confusion counts per poll interval."""
    poll_time = window("received_at", f"{poll_seconds} seconds")["end"].alias(
        "poll_time"
    )
    polls_df = (
        scored_df.select(poll_time, "label", "prediction")
        .groupBy("poll_time")
        .agg(*confusion_count_aggs("new_"))
    )
    return polls_df.withColumn(
        "day", floor(unix_seconds("poll_time") / SECONDS_PER_DAY)
    )


def update_poll_history(polls_df: DataFrame, table_path: str, batch_id: int) -> None:
    """Merge a batch's polls into the history and recompute cumulative counts from the earliest affected day."""
    polls_df = materialize(polls_df, "polls")
    history_df = read_partitioned(polls_df.sparkSession, table_path, _SCHEMA)
    is_affected = col("day") >= lit(polls_df.agg(F.min("day")).first()[0])
    prior_totals = (
        history_df.filter(~is_affected)
        .agg(*[F.max(name).alias(name) for name in OUTCOMES])
        .first()
    )

    affected_df = (
        history_df.filter(is_affected).select(polls_df.columns).unionByName(polls_df)
    )
    merged_df = affected_df.groupBy("day", "poll_time").agg(
        *[F.sum(name).alias(name) for name in _NEW]
    )
    sums = {name: running_sum(f"new_{name}") for name in OUTCOMES}
    cumulative_df = add_running_aggregates(
        merged_df, [], ["poll_time"], sums, stretch=col("day")
    )
    cumulative_df = cumulative_df.withColumns(
        {name: col(name) + (prior_totals[name] or 0) for name in OUTCOMES}
    )

    accuracy = (col("true_negatives") + col("true_positives")) / sum(map(col, OUTCOMES))
    updated_df = cumulative_df.withColumns(
        {"n_new": sum(map(col, _NEW)), "accuracy": accuracy}
    )
    replace_partitions(updated_df, "day", table_path, batch_id)
