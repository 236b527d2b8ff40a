"""Tests for row numbering, positional cutoffs, running aggregates and dataset splits."""

from collections import Counter
from math import ceil

import pytest
from pyspark.sql.functions import col, floor, lit, when, xxhash64

from kinetrace.operators import ordering, splits
from kinetrace.operators.ordering import (
    RANGE,
    running_max,
    running_sum,
    add_running_aggregates,
)
from kinetrace.queries.frames import random_split_frames, random_split_tracks
from tests.support import force_large_data_paths, assert_same_rows, column, run_sql


@pytest.fixture
def keys(spark):
    """Return 3,000 distinct, unsorted keys, skewed so that half have the same value in the first column."""
    group = when(col("id") % 2 == 0, "é").otherwise((col("id") % 13).cast("string"))
    return spark.range(3000, numPartitions=5).select(
        group.alias("group"), xxhash64("id").alias("number")
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, keys):
    with force_large_data_paths(spark):
        numbered_df = ordering.add_row_numbers(
            keys, ["group", "number"], "position", start=10
        )
    assert column(numbered_df, "position", ["group", "number"]) == list(range(10, 3010))


def test_duplicate_rows_are_distributed_across_range_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(lit(7).alias("key"))
    with force_large_data_paths(spark):
        partition_sizes = Counter(
            column(
                ordering.materialize_range_partitions(duplicates_df, ["key"]),
                RANGE,
                ["key"],
            )
        )
    assert sum(partition_sizes.values()) == 4000
    assert max(partition_sizes.values()) <= 1000


@pytest.mark.parametrize("margin", [1, 15], ids=["bracket misses", "bracket holds"])
@pytest.mark.parametrize("position", [0, 1, 2400, 2999, 3000])
def test_before_position_selects_exact_sorted_prefix(
    keys, monkeypatch, position, margin
):
    monkeypatch.setattr(ordering, "SAMPLE_KEYS", 200)
    monkeypatch.setattr(ordering, "SAMPLE_MARGIN", margin)
    prefix_df = keys.filter(ordering.before_position(keys, position, 3000))
    assert sorted(prefix_df.collect()) == sorted(keys.collect())[:position]


def test_chunked_running_aggregates_match_unchunked(spark):
    df = spark.range(200).selectExpr(
        "id % 3 AS track", "id AS frame", "if(id % 50 < 30, NULL, id % 17) AS value"
    )
    aggregates = {"total": running_sum("value"), "peak": running_max("value")}
    chunked_df = add_running_aggregates(
        df, ["track"], ["frame"], aggregates, stretch=floor(col("frame") / 20)
    )
    assert_same_rows(
        chunked_df, add_running_aggregates(df, ["track"], ["frame"], aggregates)
    )


def test_adjacent_slices_cover_each_distinct_row_once(keys):
    duplicated_df = keys.unionAll(keys.limit(100))
    slices = [
        splits.slice_rows(duplicated_df, keys.columns, *bounds).collect()
        for bounds in ((0, 1234), (1234, 9999))
    ]
    assert sorted(sum(slices, [])) == [
        (*key, position) for position, key in enumerate(sorted(keys.collect()))
    ]


@pytest.mark.parametrize(
    ("n_rows", "kept"),
    [(0, 0), (1, 0), (5, 4), (6, 4), (15, 12), (10**15 + 1, 8 * 10**14)],
)
def test_holdout_size_rounds_up(n_rows, kept):
    assert splits.count_after_holdout(n_rows) == kept


def test_rejects_holdout_fraction_above_one():
    with pytest.raises(ValueError, match="share"):
        splits.count_after_holdout(10, 1.5)


def test_random_split_has_exact_sizes_and_ignores_partitioning_and_duplicates(keys):
    split_df = splits.assign_unit_splits(keys, keys.columns, validation_share=0.2)
    assert Counter(column(split_df, "split", ["number"])) == {
        "train": 1920,
        "validation": 480,
        "test": 600,
    }
    repartitioned_df = keys.unionAll(keys).repartition(3, "number")
    assert_same_rows(
        splits.assign_unit_splits(repartitioned_df, keys.columns, validation_share=0.2),
        split_df,
    )


def test_random_split_is_uniform_and_varies_with_seed(keys):
    first_df, second_df = (
        splits.assign_unit_splits(keys, keys.columns, seed=seed).filter(
            "split = 'test'"
        )
        for seed in (1, 2)
    )
    assert 250 < first_df.filter("group = 'é'").count() < 350
    assert 80 < first_df.intersect(second_df).count() < 160


def test_random_split_assigns_each_group_to_one_split(keys):
    group_splits = (
        splits.random_split(keys, ["group"])
        .select("group", "split")
        .distinct()
        .collect()
    )
    assert Counter(split for _, split in group_splits) == {"train": 11, "test": 3}


def test_explicit_test_recordings_override_default_holdout(spark):
    recordings_df = spark.range(4, 8).toDF("recording_id")
    assert column(splits.recording_split(recordings_df), "split", ["recording_id"]) == [
        "train",
        "test",
        "test",
        "train",
    ]
    assert column(
        splits.recording_split(recordings_df, [7]), "split", ["recording_id"]
    ) == ["train"] * 3 + ["test"]


def test_random_split_queries_hold_out_20_percent(spark, data_dir):
    track_key = "recording_id, track_id"
    sql = f"SELECT count(DISTINCT ({track_key}, frame)), count(DISTINCT ({track_key})) FROM urban_tracks"
    n_frames, n_tracks = run_sql(sql, data_dir).to_pylist()[0].values()
    frame_counts, track_counts = (
        dict(query(spark, data_dir).groupBy("split").count().collect())
        for query in (random_split_frames, random_split_tracks)
    )
    assert frame_counts == {"test": ceil(n_frames / 5), "train": 4 * n_frames // 5}
    n_train_val = 4 * n_tracks // 5
    assert track_counts == {
        "test": ceil(n_tracks / 5),
        "validation": ceil(n_train_val / 5),
        "train": 4 * n_train_val // 5,
    }
