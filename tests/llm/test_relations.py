"""Test the shared helpers that mitigate data skew from hot keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, col, spark_partition_id, when

from kinetrace.llm.relations import (
    select_texts_with_id,
    with_lists,
    limit_duplicate_rows,
)
from tests.llm.corpus import documents
from tests.support import force_large_data_paths


@pytest.mark.parametrize("needed", [1, 2])
def test_caps_copies_of_each_distinct_row(spark, needed):
    input_counts = Counter(
        {(1, "a"): 50, (1, "b"): 1, (2, "a"): 2, (3, ""): 3, (4, "a"): 1}
    )
    ids, texts = zip(*input_counts.elements())
    result_df = limit_duplicate_rows(
        select_texts_with_id(documents(spark, texts, ids)), needed
    )
    assert Counter(map(tuple, result_df.collect())) == {
        row: min(count, needed) for row, count in input_counts.items()
    }


@pytest.mark.parametrize("texts", [[], ["a", "a", None]])
def test_returns_input_unchanged_when_ids_are_unique(spark, texts):
    df = select_texts_with_id(documents(spark, texts))
    assert limit_duplicate_rows(df) is df


def test_list_shuffle_join_distributes_hot_and_null_keys_and_preserves_rows(spark):
    join_key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id"))
    skewed_df = spark.range(1800, numPartitions=16).select("id", join_key.alias("site"))
    lookup_df = spark.range(-1, 900).select(
        col("id").alias("site"), array("id").alias("nodes")
    )
    with force_large_data_paths(spark):
        results = (
            with_lists(skewed_df, lookup_df, "site", "nodes")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in results) == list(range(1800))
    assert all(
        row.nodes == ([row.site] if row.site in range(-1, 900) else None)
        for row in results
    )
    for hot_key in (-1, None):
        assert (
            max(Counter(row.task for row in results if row.site == hot_key).values())
            < 300
        )
