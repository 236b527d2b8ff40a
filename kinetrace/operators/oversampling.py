"""Binary class balancing by oversampling with synthetic minority blocks (SMOTE; Chawla et al., 2002).

Whole blocks are interpolated so that each synthetic block remains a plausible piece of a trajectory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, flatten, lit, pmod, zip_with

from kinetrace.functions.numeric import SEED, seeded_uniform, seeded_hash
from kinetrace.operators.neighbours.approximate import near_neighbours
from kinetrace.operators.neighbours.exact import nearest_neighbours
from kinetrace.operators.neighbours.points import N_NEIGHBOURS, materialize_points
from kinetrace.operators.ordering import add_row_numbers
from kinetrace.operators.sequences import BLOCK_KEY
from kinetrace.operators.weights import count_classes
from kinetrace.session import run_concurrently
from kinetrace.sources.storage import ZSTD_OPTIONS, materialize

SAMPLES_PER_TASK = 250_000
MAX_BROADCAST_SEGMENTS = 20_000


@dataclass(frozen=True)
class MinorityClass:
    """The minority class's blocks and the number of additional blocks needed to match the majority class."""

    label: int
    blocks: DataFrame
    size: int
    shortfall: int


def find_minority_class(blocks_df: DataFrame) -> MinorityClass:
    """Return the less frequent of classes 0 and 1, or class 1 on a tie."""
    counts = {0: 0, 1: 0} | count_classes(blocks_df)
    label = int(counts[1] <= counts[0])
    return MinorityClass(
        label,
        blocks_df.filter(col("label") == label),
        counts[label],
        counts[1 - label] - counts[label],
    )


def find_block_neighbours(
    blocks_df: DataFrame,
    key_cols: Sequence[str] = BLOCK_KEY,
    k: int = N_NEIGHBOURS,
    *,
    exact: bool = True,
) -> DataFrame:
    """Find each block's ``k`` nearest neighbours, using its flattened ``features`` as the vector."""
    search_fn = nearest_neighbours if exact else near_neighbours
    return search_fn(materialize_points(blocks_df, key_cols, flatten("features")), k)


def generate_synthetic_blocks(
    blocks_df: DataFrame,
    key_cols: Sequence[str] = BLOCK_KEY,
    k: int = N_NEIGHBOURS,
    seed: int = SEED,
    *,
    exact: bool = True,
) -> DataFrame:
    """Generate enough minority blocks to balance the classes, or none if the minority has fewer than two blocks.

    Each block is interpolated at a random ``fraction`` between a random source block and one of its ``k``
    nearest neighbours. All random values are hashes of ``sample_no``, so runs are reproducible. The
    source-neighbour pairs (segments) are materialized, so re-evaluating the result does not repeat the search.
    """
    minority = find_minority_class(blocks_df)
    neighbour_key_cols = [f"neighbour_{name}" for name in key_cols]
    minority_df = minority.blocks.select(*key_cols, "features")
    neighbours_df, sources_df = run_concurrently(
        blocks_df.sparkSession,
        lambda: find_block_neighbours(minority_df, key_cols, k, exact=exact),
        lambda: add_row_numbers(minority_df, key_cols, "source_no"),
    )
    segments_df = neighbours_df.join(
        minority_df.toDF(*neighbour_key_cols, "towards"), neighbour_key_cols
    ).join(sources_df, list(key_cols))
    segments_df = materialize(segments_df, "segments", ZSTD_OPTIONS)
    # Samples are uniformly distributed over segments, so the join can only have hot keys when there are few segments.
    if minority.size * k <= MAX_BROADCAST_SEGMENTS:
        segments_df = broadcast(segments_df)

    def interpolate(source_row: Column, neighbour_row: Column) -> Column:
        return zip_with(
            source_row, neighbour_row, lambda a, b: a + col("fraction") * (b - a)
        )

    samples_df = _draw_samples(blocks_df.sparkSession, minority, k, seed)
    return samples_df.join(segments_df, ["source_no", "neighbour_rank"]).select(
        "sample_no",
        lit(minority.label).alias("label"),
        *[col(name).alias(f"source_{name}") for name in key_cols],
        *neighbour_key_cols,
        "fraction",
        zip_with("features", "towards", interpolate).alias("features"),
    )


def _draw_samples(
    spark: SparkSession, minority: MinorityClass, k: int, seed: int
) -> DataFrame:
    """Return one row per block to generate, with its ``source_no``, ``neighbour_rank`` and ``fraction``."""

    def random_index(salt: str, n_choices: int) -> Column:
        return pmod(seeded_hash(seed, [lit(salt), "sample_no"]), max(n_choices, 1))

    n_samples = minority.shortfall if minority.size > 1 else 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_samples // SAMPLES_PER_TASK
    )
    random_cols = {
        "source_no": random_index("source", minority.size),
        "neighbour_rank": random_index("neighbour", min(k, minority.size - 1)) + 1,
        "fraction": seeded_uniform(seed, ["sample_no"]),
    }
    return (
        spark.range(1, n_samples + 1, numPartitions=n_partitions)
        .toDF("sample_no")
        .withColumns(random_cols)
    )


def union_synthetic_blocks(blocks_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Append the synthetic blocks to the originals. Only synthetic blocks have a non-null ``sample_no``."""
    return blocks_df.unionByName(
        synthetic_df.select("sample_no", "features", "label"), allowMissingColumns=True
    )
