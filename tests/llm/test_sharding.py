"""Tests for lookup table balance and stability, and for lossless round trips through shard files."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from kinetrace.llm.sharding import (
    assign_shards,
    build_lookup_table,
    build_shard_manifest,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, get_physical_plan


def test_equal_weight_shards_differ_by_at_most_one_slot():
    slot_counts = Counter(build_lookup_table(64))
    assert (
        sorted(slot_counts) == list(range(64))
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(build_lookup_table({1: 1, 2: 3, 5: 0.5}, 10_007))
    assert [slot_counts[shard] for shard in (1, 2, 5)] == pytest.approx(
        [10_007 * w / 4.5 for w in (1, 3, 0.5)], abs=2
    )


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(50)
    after = build_lookup_table([shard for shard in range(50) if shard != 17])
    assert sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(("shards", "slots"), [(4, 100), (8, 7), (0, 7), ({1: 0}, 7)])
def test_build_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_duplicate_texts_are_distributed_evenly_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(20_000).selectExpr("id as doc_id", "'same' as text"), 10, slots=1009
    )
    assert "hashpartitioning" not in get_physical_plan(sharded_df)
    assert [
        row.n_docs for row in build_shard_manifest(sharded_df).collect()
    ] == pytest.approx([2000] * 10, rel=0.1)


def test_edge_case_rows_round_trip_through_assigned_shards(spark, output):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), "twice", "twice", "no id"]
    docs = documents(spark, texts, [*range(len(texts) - 3), 99, 99, None])
    written_df = write_shards(docs, output, 5, slots=101)
    shard_by_slot = build_lookup_table(5, 101)
    assert_same_rows(written_df.drop("slot", "shard"), docs.drop("slot", "shard"))
    assert all(
        shard_by_slot[row.slot] == row.shard
        for row in written_df.select("slot", "shard").collect()
    )
    assert_same_rows(
        build_shard_manifest(written_df),
        build_shard_manifest(assign_shards(docs, 5, slots=101)),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, output, 5, slots=101)
