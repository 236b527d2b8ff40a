"""Performance monitoring of a saved turn model on new data.

A monitor adds each batch's confusion counts to its running totals and republishes its tables
from those totals, so the cost per batch does not grow with the number of rows already processed.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from kinetrace.models.sequence import SequenceModel
from kinetrace.models.store import load_model
from kinetrace.operators.features import build_feature_schema
from kinetrace.operators.metrics import (
    class_metrics,
    confusion_counts,
    confusion_matrix,
    sum_where,
)
from kinetrace.operators.tracks import IMPORTED_TRACK_SPEC, apply_track_steps
from kinetrace.operators.turns import heading_change, turn_labels
from kinetrace.schemas import FRAME_KEY
from kinetrace.session import run_concurrently
from kinetrace.sources.deliveries import (
    RECORDING_RULES,
    FileValidationRules,
    load_delivery,
)
from kinetrace.sources.lines import TRACK_FILE_PATTERN
from kinetrace.sources.storage import (
    ZSTD_OPTIONS,
    replace_table_atomically,
    materialize,
)
from kinetrace.streaming.batches import POLL_SECONDS, add_to_totals, append_batch
from kinetrace.streaming.feeds import start_line_stream, start_row_stream
from kinetrace.streaming.tracks import StatefulTrackProcessor
from kinetrace.streaming.turns import (
    load_live_model,
    get_required_measures,
    start_scoring,
)

# The cells of a binary confusion matrix as (label, prediction).
OUTCOMES = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}


def monitor_turn_model(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    *,
    window_length: int | None = None,
    file_format: str = "parquet",
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Score a live feed with a saved sequence model and maintain a cumulative report.

    Publishes ``report`` and ``confusion_matrix`` after each batch and appends to ``rejected_files``. Fails to start
    without a model. ``window_length`` defaults to the model's own; recurrent models accept any length.
    """
    model = load_live_model(spark, model_path, window_length)
    publish_report = partial(_publish_report, output_path)
    stream_options = {
        "file_format": file_format,
        "interval": interval,
        "skip_unreadable": True,
    }
    return start_scoring(
        spark, model, input_path, output_path, publish_report, **stream_options
    )


def monitor_track_files(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    *,
    pattern: str = TRACK_FILE_PATTERN,
    window_length: int | None = None,
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Score incoming CSV recordings with a saved sequence model and record the result for every file.

    Appends each file's status, window count and confusion counts to ``files``, and files that could not be scored
    to ``rejected_files``. Publishes ``report`` and ``confusion_matrix`` over all files after each batch.
    """
    model = load_live_model(spark, model_path, window_length)
    rules = replace(RECORDING_RULES, features=get_required_measures(model.features))

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        delivery = load_delivery(lines_df, rules)
        records_df = materialize(
            delivery.records.select(*IMPORTED_TRACK_SPEC.row_key, *rules.features),
            "records",
        )
        windows_df = apply_track_steps(
            records_df,
            heading_change(),
            turn_labels(),
            model.windows(),
            spec=IMPORTED_TRACK_SPEC,
        )
        scored_df = materialize(
            model.score(windows_df).select("file_name", _label_column(), "prediction"),
            "scored",
        )
        counts_df = scored_df.groupBy("file_name").agg(
            count("*").alias("n_windows"), *confusion_count_aggs()
        )
        files_df = (
            delivery.verdicts.select("file_name", "status")
            .join(counts_df, "file_name", "left")
            .na.fill(0)
        )
        run_concurrently(
            lines_df.sparkSession,
            lambda: append_batch(files_df, f"{output_path}/files", batch_id),
            lambda: append_batch(
                delivery.rejected, f"{output_path}/rejected_files", batch_id
            ),
            lambda: _publish_report(output_path, scored_df, batch_id),
        )

    return start_line_stream(
        spark, input_path, output_path, pattern, process_batch, interval
    )


def monitor_engineered_features(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_path: str,
    *,
    file_format: str = "csv",
    interval: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Score incoming files that already contain ``turn_binary`` and the saved model's features.

    Tracks must arrive in frame order and may span files. Imported records are distinguished by ``file_name``
    and ``line_no``, which default to an empty string and 0 for other rows. Publishes ``report`` and
    ``confusion_matrix`` after each batch, and appends to ``scores`` and ``rejected_files``.
    """
    model = load_model(spark, model_path)
    key = IMPORTED_TRACK_SPEC.row_key
    schema = build_feature_schema([*key, "turn_binary"], model.features)
    rules = FileValidationRules(schema, (*FRAME_KEY, "turn_binary"), model.features)

    def score_batch(df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(df).select(*key, _label_column(), "score", "prediction")
        labelled_df = append_batch(scored_df, f"{output_path}/scores", batch_id).filter(
            col("label").isin(0, 1)
        )
        _publish_report(output_path, labelled_df, batch_id)

    steps = [model.windows()] if isinstance(model, SequenceModel) else []
    processor = StatefulTrackProcessor(
        steps,
        [*model.features, "turn_binary"],
        IMPORTED_TRACK_SPEC,
        arrival=IMPORTED_TRACK_SPEC.order,
    )
    process_tracks = processor.handler(output_path, score_batch)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        process_tracks(
            materialize(
                df.na.fill({"file_name": "", "line_no": 0}), "engineered", ZSTD_OPTIONS
            ),
            batch_id,
        )

    stream_options = {
        "file_format": file_format,
        "interval": interval,
        "skip_unreadable": True,
    }
    return start_row_stream(
        spark, input_path, output_path, rules, process_batch, **stream_options
    )


def confusion_count_aggs(prefix: str = "") -> list[Column]:
    """Return aggregate expressions that count the scored rows in each cell of a binary confusion matrix."""
    return [
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            f"{prefix}{name}"
        )
        for name, (label, prediction) in OUTCOMES.items()
    ]


def build_binary_report(counts_df: DataFrame) -> DataFrame:
    """Build a classification report with support, confusion counts, precision, recall and F1 for each class."""
    is_actual_class = col("label") == col("class_label")
    count_aggs = [
        sum_where(is_actual_class & (col("prediction") == value)).alias(
            f"predicted_{value}"
        )
        for value in (0, 1)
    ]
    report_df = class_metrics(counts_df, (), *count_aggs)
    return report_df.select(
        "class_label",
        "support",
        "predicted_0",
        "predicted_1",
        "precision",
        "recall",
        "f1",
    )


def _label_column() -> Column:
    return col("turn_binary").alias("label")


def _publish_report(output_path: str, scored: DataFrame, batch_id: int) -> None:
    totals_df = add_to_totals(
        confusion_counts(scored, by=()),
        ["label", "prediction"],
        f"{output_path}/totals",
        batch_id,
    )
    run_concurrently(
        scored.sparkSession,
        lambda: replace_table_atomically(
            build_binary_report(totals_df), f"{output_path}/report"
        ),
        lambda: replace_table_atomically(
            confusion_matrix(totals_df, by=()), f"{output_path}/confusion_matrix"
        ),
    )
