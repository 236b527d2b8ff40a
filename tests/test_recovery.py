"""Tests that results are unchanged after task retries or cache loss."""

from contextlib import nullcontext

import pytest
from pyspark import TaskContext

from kinetrace.models import training, trees
from kinetrace.operators.features import turn_features
from kinetrace.operators.ordering import add_row_numbers
from kinetrace.operators.splits import assign_unit_splits
from kinetrace.queries.tables import urban_tracks
from kinetrace.schemas import FRAME_KEY
from tests.support import force_large_data_paths, assert_same_rows


def fail_on_first_attempt(df):
    """Return the same rows, but make each task fail on its first attempt after emitting all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.repartition(3, "frame").mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda df: add_row_numbers(df, FRAME_KEY, "position"), id="positions"
        ),
        pytest.param(lambda df: assign_unit_splits(df, FRAME_KEY), id="random split"),
        pytest.param(turn_features, id="features"),
    ],
)
def test_task_retries_do_not_change_results(spark, odd_dir, operator):
    frames_df = urban_tracks(spark, odd_dir)
    expected = operator(frames_df).toArrow()
    with force_large_data_paths(spark):
        assert_same_rows(operator(fail_on_first_attempt(frames_df)), expected)


def test_training_history_is_unchanged_after_cache_loss(spark, monkeypatch):
    exprs = (
        "array(array(sin(id))) AS features",
        "int(sin(id) > 0.5) AS label",
        "1 AS weight",
        "'train' AS split",
    )
    windows_df = spark.range(5000).selectExpr("id", *exprs)

    def train_and_get_history():
        return training.train_sequence_model(
            windows_df, ["a"], 1, training.TrainingConfig(epochs=2)
        )[1]

    expected = train_and_get_history()
    monkeypatch.setattr(trees, "cached", nullcontext)
    assert_same_rows(train_and_get_history(), expected, tolerance=1e-6)
