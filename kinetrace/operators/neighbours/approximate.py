"""Approximate nearest-neighbour search whose cost scales linearly with the number of points.

Each pass computes every point's permutation prefix, the ordered list of its nearest random pivots (Esuli, 2012).
Sorting by prefix brings nearby points together, and the sorted points are split into buckets that are searched
independently. Buckets are equally sized regardless of the data distribution. Passes repeat with new pivots
until the recall on a sample of probe points, whose true neighbours are known, reaches the target.
"""

import logging
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    explode,
    floor,
    inline,
    lit,
    row_number,
)

from kinetrace.functions.numeric import SEED
from kinetrace.operators.neighbours.points import (
    N_NEIGHBOURS,
    merge_top_k_matches,
    closest,
    matches,
    matches_type,
    vectors_to_matrix,
    explode_neighbours,
    sample_points,
)
from kinetrace.operators.ordering import add_row_numbers
from kinetrace.sources.storage import materialize

logger = logging.getLogger(__name__)

# With this many probes, the estimated recall is within about 0.015 of the true recall.
N_PROBES = 1_000
TARGET_RECALL = 0.95

# Points per bucket. Larger buckets need fewer passes, but each pass takes longer.
PAGE_POINTS = 1_024
MAX_PASSES = 32

# A prefix of six pivot indices below 1,024 packs into one 64-bit integer.
MAX_PIVOTS = 1_024
ADDRESS_LENGTH = 6

_ROUNDING = 1e-9


def near_neighbours(
    points: DataFrame,
    k: int = N_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    page_points: int = PAGE_POINTS,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each point, with an estimated recall of at least ``recall``.

    No task holds more than ``page_points`` points at once. Raises ``ValueError`` if ``MAX_PASSES`` passes miss the target.
    """
    n_points = points.count()
    n_buckets = max(ceil(n_points / max(page_points, 2 * (k + 1))), 1)
    probes_df = _compute_exact_kth_distances(points, n_points, k)
    top_k_df = None
    for pass_no in range(1, MAX_PASSES + 1):
        candidates_df = _search_buckets(
            _assign_buckets(points, n_points, n_buckets, SEED + pass_no), k
        )
        top_k_df = materialize(
            merge_top_k_matches(
                (
                    candidates_df
                    if top_k_df is None
                    else candidates_df.unionByName(top_k_df)
                ),
                k,
            ),
            "near-matches",
        )
        estimated_recall = _estimate_recall(top_k_df, probes_df)
        logger.info(
            "pass %d: %.1f%% of the probes' matches are true neighbours",
            pass_no,
            100 * estimated_recall,
        )
        if estimated_recall >= recall:
            return explode_neighbours(top_k_df)
    raise ValueError(
        f"{MAX_PASSES} passes gave a recall of only {estimated_recall:.3f}; use larger pages or the exact search"
    )


def _compute_exact_kth_distances(points: DataFrame, n_points: int, k: int) -> DataFrame:
    """Compute the exact k-th nearest-neighbour distance for up to ``N_PROBES`` sampled points in one scan."""
    probes = sample_points(points, n_points, N_PROBES, SEED)
    probe_ids = probes["id"].combine_chunks()
    probe_vectors = vectors_to_matrix(probes["vector"])

    def compute_probe_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, distances = closest(
                probe_vectors, vectors_to_matrix(batch["vector"]), k + 1
            )
            yield pa.record_batch({"id": probe_ids, "distances": distances.tolist()})

    schema = (
        f"id {points.schema['id'].dataType.simpleString()}, distances array<double>"
    )
    distances_df = points.mapInArrow(compute_probe_distances, schema).select(
        "id", explode("distances").alias("distance")
    )
    # Keep k + 1 rows per probe, because its nearest match is itself.
    ranked_df = distances_df.withColumn(
        "place", row_number().over(Window.partitionBy("id").orderBy("distance"))
    )
    return materialize(
        ranked_df.filter(col("place") <= k + 1)
        .groupBy("id")
        .agg(F.max("distance").alias("reach")),
        "probes",
    )


def _estimate_recall(top_k_df: DataFrame, probes_df: DataFrame) -> float:
    """Return the fraction of the probes' matches that lie within their exact k-th neighbour distance."""
    probe_matches_df = top_k_df.join(broadcast(probes_df), "id").select(
        inline("matches"), "reach"
    )
    is_false_match = col("distance") > col("reach") + _ROUNDING
    return 1 - (probe_matches_df.agg(avg(is_false_match.cast("int"))).first()[0] or 0)


def _assign_buckets(
    points: DataFrame, n_points: int, n_buckets: int, seed: int
) -> DataFrame:
    """Sort points by permutation prefix and split them into equal-sized buckets, numbered in ``page``."""
    pivots = vectors_to_matrix(
        sample_points(points, n_points, min(2 * n_buckets, MAX_PIVOTS), seed)["vector"]
    )

    @arrow_udf("bigint")
    def encode_prefix(vectors: pa.Array) -> pa.Array:
        indices, distances = closest(vectors_to_matrix(vectors), pivots, ADDRESS_LENGTH)
        furthest_first = np.take_along_axis(
            indices, np.argsort(-distances, axis=1), axis=1
        )
        return pa.array(furthest_first @ MAX_PIVOTS ** np.arange(indices.shape[1]))

    numbered_df = add_row_numbers(
        points.withColumn("address", encode_prefix("vector")),
        ["address", "draw"],
        "position",
    )
    return numbered_df.withColumn(
        "page", floor(col("position") / max(n_points, 1) * n_buckets)
    )


def _search_buckets(bucketed_df: DataFrame, k: int) -> DataFrame:
    def search(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("position")
        vectors = vectors_to_matrix(bucket["vector"])
        indices, distances = closest(vectors, vectors, k, skip_self=True)
        return pa.table(
            {"id": bucket["id"], "matches": matches(bucket["id"], indices, distances)}
        )

    schema = bucketed_df.select(
        "id", lit(None).cast(matches_type(bucketed_df)).alias("matches")
    ).schema
    return bucketed_df.groupBy("page").applyInArrow(search, schema)
