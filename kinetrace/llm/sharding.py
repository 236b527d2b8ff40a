"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards take turns claiming
their next free slot. Equally weighted shards differ by at most one slot, and adding or removing a shard moves
few rows between the other shards. Assigning a row costs one hash and one lookup in the broadcast table.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

DEFAULT_SLOTS = 65_537

# The table is built on the driver and broadcast, so its size is capped regardless of data volume.
MAX_SLOTS = 5_000_011

ShardSpec = int | Sequence[int] | Mapping[int, float]


def build_lookup_table(shards: ShardSpec, slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard ID assigned to each slot.

    ``shards`` is a count, a list of shard IDs, or a mapping of IDs to weights; slots are allocated in proportion
    to weight. Set ``slots`` to at least 100 times the shard count, and keep it fixed when resharding.
    """
    weights = _parse_shard_weights(shards)
    if not len(weights) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"slots must be a prime between the number of shards and {MAX_SLOTS}"
        )
    # The table size is prime, so any step size visits every slot.
    next_slot = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, seed=1) % slots
        for shard in weights
    }
    step = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, seed=2) % (slots - 1) + 1
        for shard in weights
    }
    heap = sorted((0.0, shard, 0) for shard in weights)
    slot_to_shard = [None] * slots
    for _ in range(slots):
        _, shard, n_assigned = heap[0]
        while slot_to_shard[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + step[shard]) % slots
        slot_to_shard[next_slot[shard]] = shard
        heapq.heapreplace(
            heap, ((n_assigned + 1) / weights[shard], shard, n_assigned + 1)
        )
    return slot_to_shard


def assign_shards(
    df: DataFrame, shards: ShardSpec, *, key: str = "doc_id", slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    Assignment depends only on the key cast to a string. Rows with duplicate keys share a shard, as do rows with
    null keys, while duplicate texts and documents from the same source are distributed evenly.
    """
    shard_ids = pa.array(build_lookup_table(shards, slots), pa.int32())
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": pa.array(range(slots), pa.int32()), "shard": shard_ids})
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(slots)).cast("int")
    slotted_df = (
        df.withColumn("slot", slot)
        .drop("shard")
        .select("slot", struct("*").alias("row"))
    )
    return slotted_df.join(broadcast(lookup_df), "slot").select("row.*", "shard")


def write_shards(
    df: DataFrame,
    path: str,
    shards: ShardSpec,
    *,
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write Parquet partitioned by shard (``shard=N``) to a new ``path``, and return the data read back from it.

    Oversized shards are split across multiple write tasks.
    """
    sharded_df = assign_shards(df, shards, key=key, slots=slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def build_shard_manifest(sharded_df: DataFrame) -> DataFrame:
    """Return per-shard ``n_docs``, ``n_bytes`` and an order-independent ``checksum`` of IDs and texts to verify copies."""
    return sharded_df.groupBy("shard").agg(
        count("*").alias("n_docs"),
        coalesce(F.sum(octet_length("text")), lit(0)).alias("n_bytes"),
        F.sum(xxhash64("doc_id", "text").cast("decimal(38,0)")).alias("checksum"),
    )


def _parse_shard_weights(shards: ShardSpec) -> dict[int, float]:
    shard_ids = range(shards) if isinstance(shards, int) else shards
    weights = (
        dict(shard_ids)
        if isinstance(shard_ids, Mapping)
        else dict.fromkeys(shard_ids, 1.0)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be a shard, and every shard needs a positive weight"
        )
    return weights


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
