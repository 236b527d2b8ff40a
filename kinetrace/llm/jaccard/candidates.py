"""Candidate generation by corpus-wide prefix filtering: find the distinct sets that could match and their join keys.

Under a global shingle ordering, two similar sets must share a shingle in their prefixes. Shingles are ordered by
ascending frequency, so a document with enough unique shingles cannot match and is pruned before any set is shuffled.

Shingles are counted by a compact key: their bucket plus 32 bits of their hash. A key collision only inflates
a frequency and adds a false-positive candidate, since sets are verified using their full hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    lit,
    posexplode,
    sort_array,
)

from kinetrace.llm.batches import (
    Batches,
    split_batches_by_bytes,
    binary_array,
    get_bytes_and_offsets,
    list_array,
    map_in_arrow,
    sizes_to_offsets,
    lookup_indices,
    find_run_starts,
)
from kinetrace.llm.words import compute_shingle_sets, split_on_whitespace
from kinetrace.operators.skew import MAX_HOT_KEYS, max_group_rows

# Target number of shingles per bucket. Each bucket is counted in memory.
SHINGLES_PER_BUCKET = 1_500_000

# A token packs a 7-bit frequency class, a 24-bit bucket and a 32-bit key into a long, so tokens sort rarest first.
_MAX_BUCKETS = 1 << 24
_HOT_FREQUENCY_CLASS = 127

# Minimum document frequency within a batch for a shingle to be reported as a potential hot key.
_MIN_LOCAL_FREQUENCY = 3


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the set of shingle hashes for each text, after ASCII lowercasing."""
    words = split_on_whitespace(texts)
    return compute_shingle_sets(
        words.hashes(pc.ascii_lower), words.offsets, shingle_words
    )


def profile_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with the ``size`` and ``fingerprint`` of its shingle set.

    The last row of each batch holds that batch's frequent shingles in ``common``.
    """

    def profile_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            is_frequent = counts >= _MIN_LOCAL_FREQUENCY
            common = pa.StructArray.from_arrays(
                [shingles[is_frequent], counts[is_frequent]], ["shingle", "holders"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_rows": batch["n_rows"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(
                        (xxhash.xxh3_128_digest(hashes.data) for hashes in sets),
                        pa.binary(),
                    ),
                    "common": list_array(
                        common, np.append(np.zeros(len(batch), int), len(common))
                    ),
                }
            )

    profile_ddl = "size long, fingerprint binary, common array<struct<shingle: long, holders: long>>"
    return map_in_arrow(
        texts, profile_batches, f"doc_id long, n_rows long, {profile_ddl}"
    )


def find_shared_prefix_tokens(
    texts: DataFrame,
    profile: DataFrame,
    sets: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """For each set in ``sets``, return one row per prefix ``token`` that also occurs in another document.

    Each row includes the set's ``doc_id`` and ``size``, plus ``rest``, the number of tokens from this one onward.
    """
    n_shingles = profile.agg(F.sum("size")).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(
        max(math.ceil(n_shingles / SHINGLES_PER_BUCKET), 8 * n_cores), _MAX_BUCKETS
    )
    postings = _build_postings(
        texts, shingle_words, n_buckets, _find_hot_shingles(profile)
    )
    bucket_tokens = postings.groupBy("bucket").applyInArrow(
        _find_shared_tokens, "doc_id long, tokens array<long>"
    )
    shared_tokens = bucket_tokens.groupBy("doc_id").agg(
        flatten(collect_list("tokens")).alias("tokens")
    )
    # Shingles unique to a document sort first, so only the remainder of the prefix holds shared tokens.
    prefix_length = (
        F.size("tokens")
        - ceil(col("size") * threshold.numerator / threshold.denominator)
        + 1
    )
    candidates = shared_tokens.join(sets.select("doc_id", "size"), "doc_id").filter(
        prefix_length > 0
    )
    prefix = posexplode(F.slice(sort_array("tokens"), 1, prefix_length)).alias(
        "place", "token"
    )
    exploded = candidates.select(
        "doc_id", "size", F.size("tokens").alias("n_shared"), prefix
    )
    return exploded.select(
        "token", "doc_id", "size", (col("n_shared") - col("place")).alias("rest")
    )


def with_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, its shingle set packed as binary."""

    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            packed = binary_array(
                np.concatenate(sets), sizes_to_offsets(list(map(len, sets)))
            )
            yield batch.drop_columns("text").append_column("shingles", packed)

    return map_in_arrow(
        df,
        shingle_batches,
        df.drop("text").withColumn("shingles", lit(None).cast("binary")).schema,
    )


def _find_hot_shingles(profile: DataFrame) -> np.ndarray:
    """Return up to ``MAX_HOT_KEYS`` shingles too frequent for a single bucket, in ascending order of frequency."""
    counts = (
        profile.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    hot_keys = counts.filter(col("holders") > max_group_rows(profile.sparkSession))
    return (
        hot_keys.orderBy(desc("holders"), "shingle")
        .limit(MAX_HOT_KEYS)
        .toArrow()["shingle"]
        .to_numpy()[::-1]
        .copy()
    )


def _build_postings(
    texts: DataFrame, shingle_words: int, n_buckets: int, hot_shingles: np.ndarray
) -> DataFrame:
    """Build postings of shingle keys and document ids, packed into one row per batch and bucket.

    Hot shingles need no counting, so they are keyed by rank and spread across negative buckets by document id.
    """
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_shingles)

    def emit_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = build_shingle_sets(batch["text"], shingle_words)
            shingles, ids = np.concatenate(sets), np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, sets))
            )
            buckets = ((shingles >> 32) % n_buckets).astype(np.int32)
            keys = shingles.astype(np.uint32)
            if len(hot_broadcast.value):
                ranks = lookup_indices(hot_broadcast.value, shingles)
                is_hot = ranks >= 0
                buckets[is_hot], keys[is_hot] = (
                    -1 - ids[is_hot] % 1_000_000_007 % n_buckets,
                    ranks[is_hot],
                )
            order = (
                np.sort(buckets.astype(np.int64) << 32 | np.arange(len(buckets)))
                & 0xFFFFFFFF
            )
            starts = find_run_starts(buckets[order])
            offsets = np.append(starts, len(order))
            # Delta-encode the ids: the deltas are small and compress much better than the raw values.
            deltas = (
                np.diff(bucket_ids, prepend=0)
                for bucket_ids in np.split(ids[order], offsets[1:])[:-1]
            )
            yield pa.record_batch(
                {
                    "bucket": buckets[order[starts]],
                    "keys": binary_array(keys[order], offsets),
                    "ids": pa.array(
                        (pa.compress(chunk, "zstd", asbytes=True) for chunk in deltas),
                        pa.binary(),
                    ),
                }
            )

    return map_in_arrow(texts, emit_postings, "bucket int, keys binary, ids binary")


def _find_shared_tokens(postings: pa.Table) -> pa.Table:
    """Return the tokens in one bucket that occur at least twice, grouped by document."""
    bucket = postings["bucket"][0].as_py()
    data, offsets = get_bytes_and_offsets(postings["keys"].combine_chunks())
    keys = data.view(np.uint32)
    sizes = (2 * np.diff(offsets)).tolist()
    deltas = (
        pa.decompress(compressed, size, "zstd")
        for compressed, size in zip(postings["ids"].to_pylist(), sizes)
    )
    ids = np.concatenate([np.frombuffer(chunk, np.int64).cumsum() for chunk in deltas])
    if bucket < 0:
        tokens = keys.astype(np.int64) | _HOT_FREQUENCY_CLASS << 56
    else:
        distinct_keys, counts = np.unique(keys, return_counts=True)
        distinct_keys = distinct_keys[counts > 1]
        counts = counts[counts > 1]
        frequency_class = np.minimum(
            4 * np.log2(counts), _HOT_FREQUENCY_CLASS - 1
        ).astype(np.int64)
        indices = lookup_indices(distinct_keys, keys)
        ids = ids[indices >= 0]
        tokens = (frequency_class << 56 | bucket << 32 | distinct_keys)[
            indices[indices >= 0]
        ]
    starts = find_run_starts(ids)
    return pa.table(
        {
            "doc_id": ids[starts],
            "tokens": list_array(tokens, np.append(starts, len(ids))),
        }
    )
