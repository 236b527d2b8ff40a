"""Exact nearest-neighbour search by Euclidean distance, without comparing all pairs.

Points are partitioned into Voronoi cells around k-means pivots (Lu et al., 2012). Each point first probes its
nearest few cells to get an upper bound on its neighbour distances, then searches only the cells within that bound.
Cells get finer as the data grows, so the fraction of pairs compared falls. To handle skew, a large cell is split into
buckets (``page``) and its queries into batches (``party``), so no task holds more than one bucket and one batch.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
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
    squared_distances,
)
from kinetrace.sources.storage import materialize
from kinetrace.sources.tables import create_small_df

# Size limits for the broadcast pivots and per-cell tables, and for the sample used to fit the pivots.
MAX_CELLS = 16_384
MAX_PIVOT_SAMPLE = 100_000
PIVOT_ITERATIONS = 6

INITIAL_PROBE_CELLS = 3
POINTS_PER_BUCKET = 8_192

# Prevents floating-point error from pruning a cell that is within the distance bound.
_DISTANCE_TOLERANCE_FACTOR = 1 + 1e-9


def nearest_neighbours(
    points: DataFrame, k: int = N_NEIGHBOURS, page_points: int = POINTS_PER_BUCKET
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point, or all other points if there are fewer than ``k``."""
    spark = points.sparkSession
    n_points = points.count()
    pivots = spark.sparkContext.broadcast(fit_pivots(points, n_points))

    @arrow_udf("struct<near: array<int>, gap: double>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        cells, distances = closest(
            vectors_to_matrix(vectors), pivots.value, INITIAL_PROBE_CELLS
        )
        nearest_cells = pa.array(
            list(np.take_along_axis(cells, np.argsort(distances, axis=1), axis=1)),
            pa.list_(pa.int32()),
        )
        return pa.StructArray.from_arrays(
            [nearest_cells, distances.min(axis=1)], ["near", "gap"]
        )

    nearest_cells_df = points.withColumn("place", find_nearest_cells("vector")).select(
        *points.columns, "place.*"
    )
    members_df = materialize(
        nearest_cells_df.withColumn("cell", col("near")[0]), "cell-members"
    )
    cell_stats = (
        members_df.groupBy("cell")
        .agg(ceil(count("*") / page_points), F.max("gap"))
        .collect()
    )
    bucket_counts_df = broadcast(
        create_small_df(
            spark, [row[:2] for row in cell_stats], "cell int, n_pages bigint"
        )
    )
    radii = np.full(len(pivots.value), -np.inf)
    for cell, _, radius in cell_stats:
        radii[cell] = radius

    @arrow_udf("array<int>")
    def find_cells_within_bound(vectors: pa.Array, bounds: pa.Array) -> pa.Array:
        return pa.array(
            find_candidate_cells(
                vectors_to_matrix(vectors), bounds.to_numpy(), pivots.value, radii
            ),
            pa.list_(pa.int32()),
        )

    def explode_queries(queries_df: DataFrame, cells: Column) -> DataFrame:
        return queries_df.select(
            "id", "vector", "draw", "near", explode(cells).alias("cell")
        ).join(bucket_counts_df, "cell")

    own_bucket = pmod("draw", "n_pages")
    candidates_df = members_df.join(bucket_counts_df, "cell").withColumn(
        "page", own_bucket
    )
    initial_matches_df = _search_buckets(
        explode_queries(members_df, col("near")).withColumn("page", own_bucket),
        candidates_df,
        k,
        page_points,
    )
    distance_bound = coalesce(get("matches", k - 1)["distance"], lit(np.inf))
    matched_df = members_df.join(merge_top_k_matches(initial_matches_df, k), "id")
    bounded_df = materialize(
        matched_df.withColumn(
            "cells", find_cells_within_bound("vector", distance_bound)
        ),
        "bounds",
    )

    bucket_queries_df = explode_queries(bounded_df, col("cells")).withColumn(
        "page", explode(sequence(lit(0), col("n_pages") - 1))
    )
    remaining_queries_df = bucket_queries_df.filter(
        ~array_contains("near", col("cell")) | (col("page") != own_bucket)
    )
    all_matches_df = bounded_df.select("id", "matches").unionByName(
        _search_buckets(remaining_queries_df, candidates_df, k, page_points)
    )
    return explode_neighbours(merge_top_k_matches(all_matches_df, k))


def fit_pivots(points: DataFrame, n_points: int) -> np.ndarray:
    """Fit about ``sqrt(n_points)`` pivots by running k-means on a sample of the points."""
    n_cells = min(isqrt(n_points) + 1, MAX_CELLS)
    sample = vectors_to_matrix(
        sample_points(points, n_points, min(32 * n_cells, MAX_PIVOT_SAMPLE), SEED)[
            "vector"
        ]
    )
    pivots = np.unique(sample[:n_cells], axis=0)
    for _ in range(PIVOT_ITERATIONS if len(sample) else 0):
        cells = closest(sample, pivots, 1)[0].ravel()
        sums = np.zeros_like(pivots)
        np.add.at(sums, cells, sample)
        non_empty_cells, sizes = np.unique(cells, return_counts=True)
        pivots = np.unique(sums[non_empty_cells] / sizes[:, None], axis=0)
    return pivots


def find_candidate_cells(
    vectors: np.ndarray, bounds: np.ndarray, pivots: np.ndarray, radii: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each query point, the cells that may contain a point closer than its distance bound.

    A cell's points lie within its radius and beyond the hyperplane separating it from the query's own cell.
    A query that already has enough exact duplicates has a bound of 0 and no candidate cells.
    """
    for rows, sq_distances in squared_distances(vectors, pivots):
        nearest_pivots = pivots[sq_distances.argmin(axis=1)]
        pivot_distances = np.sqrt(
            np.abs(
                np.vstack(
                    [chunk for _, chunk in squared_distances(nearest_pivots, pivots)]
                )
            )
        )
        hyperplane_distances = (
            sq_distances - sq_distances.min(axis=1, keepdims=True)
        ) / (2 * np.where(pivot_distances > 0, pivot_distances, np.inf))
        ball_distances = np.sqrt(np.abs(sq_distances)) - radii
        yield from map(
            np.flatnonzero,
            np.maximum(hyperplane_distances, ball_distances)
            < _DISTANCE_TOLERANCE_FACTOR * bounds[rows, None],
        )


def _search_buckets(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, batch_size: int
) -> DataFrame:
    """Find each query's nearest ``matches`` in the bucket it targets, excluding the query point itself."""
    n_batches = ceil(count("*") / F.max("n_pages") / batch_size).alias("n_parties")
    batch_counts_df = broadcast(queries_df.groupBy("cell").agg(n_batches))
    cogroup_key = ("cell", "page", "party")
    batched_queries_df = queries_df.join(batch_counts_df, "cell").withColumn(
        "party", pmod(xxhash64("draw"), "n_parties")
    )
    candidates_df = candidates_df.join(batch_counts_df, "cell").withColumn(
        "party", explode(sequence(lit(0), col("n_parties") - 1))
    )

    def search(batch: pa.Table, bucket: pa.Table) -> pa.Table:
        batch = batch if len(bucket) else batch[:0]
        bucket = bucket.sort_by("draw")
        indices, distances = closest(
            vectors_to_matrix(batch["vector"]),
            vectors_to_matrix(bucket["vector"]),
            k + 1,
        )
        return pa.table(
            {"id": batch["id"], "matches": matches(bucket["id"], indices, distances)}
        )

    # Both sides derive from the same DataFrame, so re-alias their columns to avoid ambiguous references.
    columns = ("id", "vector", "draw", *cogroup_key)
    batched_queries_df, candidates_df = (
        df.select([col(name).alias(name) for name in columns]).groupBy(*cogroup_key)
        for df in (batched_queries_df, candidates_df)
    )
    schema = queries_df.select(
        "id", lit(None).cast(matches_type(queries_df)).alias("matches")
    ).schema
    matches_df = batched_queries_df.cogroup(candidates_df).applyInArrow(search, schema)
    return matches_df.withColumn(
        "matches", F.filter("matches", lambda match: match["neighbour"] != col("id"))
    )
