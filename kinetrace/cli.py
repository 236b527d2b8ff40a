"""Command-line interface: ``python -m kinetrace <job> ...``.

Each job's arguments are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinetrace import queries
from kinetrace.plans import (
    features,
    highway,
    ingest,
    reports,
    scoring,
    stops,
    turn_models,
    turns,
    workflow,
)
from kinetrace.session import build_session
from kinetrace.sources.storage import scratch_scope
from kinetrace.streaming import deliveries, history, latest, monitor
from kinetrace.streaming import turns as live_turns


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    registry = {}
    for module_name in queries.QUERY_MODULES:
        module = import_module(f"{queries.__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = function
    return registry


QUERIES = _discover_queries()


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of standard tables."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return QUERIES[name](spark, data_dir)


JOBS = (
    ingest.validate_track_files,
    ingest.infer_file_schemas,
    ingest.read_track_files,
    ingest.import_track_files,
    ingest.snapshot_urban_tracks,
    highway.clean_highway_tracks,
    highway.merge_highway_recordings,
    highway.lane_direction_classifier,
    highway.lane_change_classifier,
    stops.expand_annotations,
    stops.label_pedestrian_stops,
    stops.oversample_stop_blocks,
    stops.stop_classifier_weighted,
    stops.stop_classifier_oversampled,
    stops.stop_classifier_by_recording,
    stops.stop_training_history,
    stops.train_stop_classifiers,
    stops.stop_workflow,
    turns.label_turns,
    turns.turn_summary,
    turns.profile_report,
    features.standard_scale,
    features.robust_scale,
    features.robust_scale_approx,
    features.engineer_turn_features,
    features.engineer_saved_tables,
    features.engineer_features_unsmoothed,
    turn_models.train_turn_models,
    turn_models.train_turn_models_ordered,
    turn_models.train_on_saved_features,
    turn_models.turn_leakage_check,
    turn_models.turn_window_classifier,
    scoring.score_turn_windows,
    scoring.score_received_frames,
    scoring.score_with_reloaded_model,
    reports.compare_models,
    workflow.turn_workflow,
    workflow.train_turn_models_from_files,
    workflow.saved_table_workflow,
    deliveries.stream_track_files,
    latest.stream_latest_frames,
    live_turns.stream_turn_labels,
    live_turns.stream_turn_features,
    live_turns.stream_turn_windows,
    live_turns.stream_window_scores,
    monitor.monitor_turn_model,
    monitor.monitor_track_files,
    monitor.monitor_engineered_features,
    history.monitor_poll_history,
    query,
)

OPTION_HELP = {
    "annotations_path": "stop annotations: a Parquet table or CSV files",
    "archive_path": "urban frames to learn from",
    "class_weights": "one weight per class, in class order",
    "classifiers": f"which to train, of {', '.join(stops.CLASSIFIERS)}",
    "data_dir": "a folder that holds the standard tables as <table>.parquet",
    "epochs": "the most epochs to train for",
    "exact": "search neighbours exactly; switch off for very large minorities",
    "features_path": "where the engineered tables are, or are to be built",
    "file_format": "format of the arriving files: parquet or csv",
    "input_path": "a Parquet table, or a file, folder or pattern of CSV files; for a stream, the folder to watch",
    "interval": "seconds between polls",
    "labelled": "the input is a table that label_turns saved",
    "labelled_path": "frames with their stop flag, as label_pedestrian_stops saved them",
    "learning_rate": "the window model's step size",
    "live_path": "logged live messages to score",
    "max_fit_rows": "fit each model to a sample of about this many rows at most; all rows are still scored",
    "merged_path": "a merged table to start from, if it exists",
    "model_path": "a saved model's folder, or a .parquet table of recurrent weights",
    "n_trees": "the number of boosted trees",
    "name": "one of the queries listed below",
    "output_path": "the folder below which results are written",
    "patience": "stop after this many epochs without a lower validation loss",
    "pattern": "names of the files to take; * and ? are wildcards",
    "poll_seconds": "seconds of arrival time that one history row covers",
    "recordings": "process only these recordings",
    "rolling_size": "rows in the window of the rolling statistics",
    "scaler_path": "the scaler that engineer_features_unsmoothed saved",
    "score_all": "also score the training rows",
    "seed": "seed of the random draws",
    "stage": "run only the stage of this name",
    "stop_weight": "weight of a stop block against 1 for the others",
    "test_path": "the saved test table",
    "test_recordings": "recordings to hold out, instead of those whose id ends in 0, 5 or 6",
    "test_share": "share of the tracks to hold out",
    "threshold": "degrees of heading change per row beyond which a row is a turn",
    "tracks_path": "urban frames: a Parquet table or CSV files",
    "train_path": "the saved train table",
    "window_length": "rows per window",
    "wrap": "wrap heading changes, so that crossing 0/360 is no turn",
}


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to ``add_argument`` options. Unions use their first non-None member."""
    if get_origin(annotation) is UnionType:
        return _get_argparse_options(
            next(member for member in get_args(annotation) if member is not NoneType)
        )
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "+"}
    return (
        {"action": argparse.BooleanOptionalAction}
        if annotation is bool
        else {"type": annotation}
    )


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name = parameter.name
        default = parameter.default
        options = _get_argparse_options(parameter.annotation)
        help_text = OPTION_HELP.get(name, name.replace("_", " "))
        if default is inspect.Parameter.empty:
            parser.add_argument(name, help=help_text, **options)
        else:
            help_text += "" if default is None else " (default: %(default)s)"
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help=help_text,
                **options,
            )
        if name == "interval":
            once_help = "work off what has arrived, then stop"
            parser.add_argument(
                "--once", dest=name, action="store_const", const=None, help=once_help
            )
    if inspect.signature(job).return_annotation is not StreamingQuery:
        parser.add_argument(
            "--show",
            type=int,
            default=20,
            help="result rows to print (default: %(default)s)",
        )
        parser.add_argument(
            "--save",
            metavar="PATH",
            help="also write the whole result as a new Parquet table",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="kinetrace", description="Vehicle-trajectory analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "'")
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            job.__name__,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=formatter,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
        if job is query:
            subparser.epilog = "\n".join(
                f"{name}\n    {func.__doc__.splitlines()[0]}"
                for name, func in QUERIES.items()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, print the first rows of its result, and clean up its scratch tables."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    show_limit = options.pop("show", 0)
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            result = job(spark, **options)
            if isinstance(result, StreamingQuery):
                _await_stream(result)
            elif result is not None:
                _output_result(result, show_limit, save_path)
    except (ValueError, FileNotFoundError) as error:
        sys.exit(f"kinetrace: {error}")


def _await_stream(stream: StreamingQuery) -> None:
    try:
        stream.awaitTermination()
    except KeyboardInterrupt:
        stream.stop()


def _output_result(
    result_df: DataFrame, show_limit: int, save_path: str | None
) -> None:
    if save_path:
        result_df.write.parquet(save_path)
        result_df = result_df.sparkSession.read.parquet(save_path)
    if show_limit:
        result_df.show(show_limit, truncate=40)
