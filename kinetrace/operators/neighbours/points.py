"""Shared utilities for exact and approximate nearest neighbour search.

A points DataFrame has an ``id``, a ``vector`` and a deterministic random hash, ``draw``. A search returns
``matches`` for each point, an array of (distance, neighbour). The NumPy helpers process one bounded batch at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    posexplode,
    sort_array,
    struct,
)

from kinetrace.functions.numeric import SEED, seeded_uniform, seeded_hash
from kinetrace.sources.storage import materialize

N_NEIGHBOURS = 5

_CHUNK_SIZE = 256


def materialize_points(
    df: DataFrame, key_cols: Sequence[str], vector: Column
) -> DataFrame:
    """Build and materialize a points DataFrame. Vectors must be equal-length arrays of finite doubles."""
    points_df = df.select(
        struct(*key_cols).alias("id"),
        vector.alias("vector"),
        seeded_hash(SEED, key_cols).alias("draw"),
    )
    return materialize(points_df, "points")


def sample_points(
    points_df: DataFrame, n_points: int, sample_size: int, seed: int
) -> pa.Table:
    """Return a deterministic random sample of at most ``sample_size`` points, independent of partitioning."""
    random_value = seeded_uniform(seed, ["draw"])
    return (
        points_df.filter(random_value * n_points < 2 * sample_size + 50)
        .orderBy(random_value)
        .limit(sample_size)
        .toArrow()
    )


def matches_type(points_df: DataFrame) -> str:
    """Return the DDL type string of the ``matches`` column."""
    return f"array<struct<distance: double, neighbour: {points_df.schema['id'].dataType.simpleString()}>>"


def merge_top_k_matches(batch_matches_df: DataFrame, k: int) -> DataFrame:
    """Merge per-batch results into each point's ``k`` nearest distinct matches, sorted by distance."""
    candidates = array_distinct(sort_array(flatten(collect_list("matches"))))
    return batch_matches_df.groupBy("id").agg(
        F.slice(candidates, 1, k).alias("matches")
    )


def explode_neighbours(top_k_df: DataFrame) -> DataFrame:
    """Return one row per match: the key, 1-based ``neighbour_rank``, ``neighbour_``-prefixed key and ``distance``."""
    key_cols = top_k_df.schema["id"].dataType.names
    neighbour_key_cols = [
        col("match.neighbour")[name].alias(f"neighbour_{name}") for name in key_cols
    ]
    ranked_df = top_k_df.select("id", posexplode("matches").alias("place", "match"))
    return ranked_df.select(
        "id.*",
        (col("place") + 1).alias("neighbour_rank"),
        *neighbour_key_cols,
        "match.distance",
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of vectors to a 2D NumPy array with one row per point."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def squared_distances(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the squared distance matrix in chunks, centring inputs on the target median to limit rounding error."""
    centre = np.median(targets, axis=0)
    targets = targets - centre
    target_sq_norms = (targets**2).sum(axis=1)
    for start in range(0, len(queries), _CHUNK_SIZE):
        chunk = queries[start : start + _CHUNK_SIZE] - centre
        sq_distances = (-2 * chunk) @ targets.T
        sq_distances += target_sq_norms
        sq_distances += (chunk**2).sum(axis=1)[:, None]
        yield slice(start, start + len(chunk)), sq_distances


def closest(
    queries: np.ndarray, targets: np.ndarray, k: int, skip_self: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest targets, unsorted."""
    k = min(k, len(targets) - skip_self)
    indices = np.zeros((len(queries), k), int)
    distances = np.zeros((len(queries), k))
    for row_slice, sq_distances in squared_distances(queries, targets) if k else ():
        if skip_self:
            np.fill_diagonal(sq_distances[:, row_slice], np.inf)
        indices[row_slice] = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        distances[row_slice] = np.linalg.norm(
            queries[row_slice, None] - targets[indices[row_slice]], axis=2
        )
    return indices, distances


def matches(
    ids: pa.ChunkedArray, indices: np.ndarray, distances: np.ndarray
) -> pa.Array:
    """Convert the output of ``closest`` to an Arrow ``matches`` column."""
    fields = [pa.array(distances.ravel()), ids.take(indices.ravel()).combine_chunks()]
    offsets = np.arange(len(indices) + 1, dtype=np.int32) * indices.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["distance", "neighbour"])
    )
