"""Tests for nearest-neighbour search against a brute-force baseline, and for neighbour-based oversampling."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from kinetrace.operators.neighbours import approximate
from kinetrace.operators.neighbours.approximate import near_neighbours
from kinetrace.operators.neighbours.exact import (
    find_candidate_cells,
    fit_pivots,
    nearest_neighbours,
)
from kinetrace.operators.neighbours.points import materialize_points, closest
from kinetrace.operators.oversampling import (
    find_minority_class,
    generate_synthetic_blocks,
)
from kinetrace.operators.sequences import BLOCK_KEY
from kinetrace.plans.stops import oversample_stop_blocks
from kinetrace.queries import stops as stop_queries
from kinetrace.queries.tables import table_path, urban_path
from tests.support import (
    force_large_data_paths,
    assert_same_rows,
    get_data_folder,
    run_sql,
)


@pytest.fixture(scope="module")
def cloud():
    """Return a point cloud with clusters, duplicate points and one extreme outlier."""
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(12, 6)).repeat(80, axis=0) * 3 + rng.normal(
        size=(960, 6)
    )
    return np.vstack([clusters, np.zeros((400, 6)), np.full((1, 6), 1e4)])


def make_points(spark, vectors: np.ndarray, n_partitions: int = 3):
    table = pa.table(
        {
            "no": np.arange(len(vectors)),
            "vector": pa.array(list(vectors), pa.list_(pa.float64())),
        }
    )
    return materialize_points(
        spark.createDataFrame(table).repartition(n_partitions), ["no"], col("vector")
    )


def brute_force_knn_distances(vectors: np.ndarray, k: int = 5) -> np.ndarray:
    return np.array(
        [
            np.sort(np.linalg.norm(vectors - vector, axis=1))[1 : k + 1]
            for vector in vectors
        ]
    )


def validate_and_get_distances(neighbours_df, vectors: np.ndarray) -> np.ndarray:
    """Return distances by point and rank after checking for duplicates, self-matches and incorrect distances."""
    pdf = neighbours_df.orderBy("no", "neighbour_rank").toPandas()
    assert not pdf.duplicated(["no", "neighbour_no"]).any()
    assert (pdf["no"] != pdf["neighbour_no"]).all()
    offsets = vectors[pdf["no"]] - vectors[pdf["neighbour_no"]]
    np.testing.assert_allclose(pdf["distance"], np.linalg.norm(offsets, axis=1))
    return pdf["distance"].to_numpy().reshape(len(vectors), -1)


@pytest.mark.parametrize(
    "page_points", [50, 8192], ids=["crowded cells", "roomy cells"]
)
def test_exact_search_matches_brute_force(spark, cloud, page_points):
    neighbours_df = nearest_neighbours(
        make_points(spark, cloud), page_points=page_points
    )
    np.testing.assert_allclose(
        validate_and_get_distances(neighbours_df, cloud),
        brute_force_knn_distances(cloud),
    )


def test_approximate_search_has_high_recall_and_is_independent_of_partitioning(
    spark, cloud
):
    neighbours_df = near_neighbours(make_points(spark, cloud), page_points=100)
    distances = validate_and_get_distances(neighbours_df, cloud)
    assert (np.diff(distances) >= 0).all()
    assert (distances <= brute_force_knn_distances(cloud)[:, -1:] + 1e-9).mean() >= 0.93
    with force_large_data_paths(spark):
        assert_same_rows(
            near_neighbours(make_points(spark, cloud, n_partitions=7), page_points=100),
            neighbours_df,
        )


def test_raises_when_target_recall_is_not_reached_within_max_passes(
    spark, cloud, monkeypatch
):
    monkeypatch.setattr(approximate, "MAX_PASSES", 1)
    with pytest.raises(ValueError, match="recall of only"):
        near_neighbours(make_points(spark, cloud), page_points=10)


@pytest.fixture(scope="module")
def real_blocks():
    """Return about 1,500 stop blocks as 100-dimensional vectors, in random order."""
    blocks_sql = stop_queries.STOP_TRAINING_SET_SQL
    sql = f"SELECT flatten(features) FROM ({blocks_sql}) WHERE label = 1 AND split <> 'test' ORDER BY 1"
    return np.random.default_rng(0).permutation(
        run_sql(sql, get_data_folder("sf0.1"))[0].to_pylist()
    )


def test_approximate_search_recall_across_pages_of_real_blocks(spark, real_blocks):
    distances = validate_and_get_distances(
        near_neighbours(make_points(spark, real_blocks), page_points=200), real_blocks
    )
    assert (
        distances <= brute_force_knn_distances(real_blocks)[:, -1:] + 1e-9
    ).mean() >= 0.9


def test_candidate_pair_fraction_decreases_with_data_size(spark, real_blocks):
    def compute_candidate_fraction(vectors: np.ndarray) -> float:
        pivots = fit_pivots(make_points(spark, vectors), len(vectors))
        cells, distances = (result.ravel() for result in closest(vectors, pivots, 1))
        radii = np.array(
            [
                distances[cells == cell].max(initial=-np.inf)
                for cell in range(len(pivots))
            ]
        )
        candidate_cells = find_candidate_cells(
            vectors, brute_force_knn_distances(vectors)[:, -1], pivots, radii
        )
        return np.mean(
            [np.isin(cells, candidates).mean() for candidates in candidate_cells]
        )

    assert compute_candidate_fraction(real_blocks) < min(
        0.2, 0.7 * compute_candidate_fraction(real_blocks[:400])
    )


@pytest.mark.parametrize("search", [nearest_neighbours, near_neighbours])
@pytest.mark.parametrize("n_points", [0, 1, 4])
def test_search_returns_all_pairs_with_fewer_than_k_points(spark, search, n_points):
    assert search(make_points(spark, np.eye(4)[:n_points])).count() == n_points * (
        n_points - 1
    )


def make_labeled_blocks(spark, labels: list[int]):
    rows = [
        (1, 1, index, [[float(index), 1.0]], label)
        for index, label in enumerate(labels)
    ]
    schema = "recording_id bigint, track_id bigint, start_frame int, features array<array<double>>, label int"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(
    ("labels", "minority", "n_synthetic"),
    [
        ([0, 0, 1, 1, 1, 1, 1], 0, 3),
        ([0, 0, 1, 1], 1, 0),
        ([0, 0, 0, 1], 1, 0),
        ([0, 0], 1, 0),
    ],
)
def test_oversampling_requires_class_imbalance_and_two_minority_samples(
    spark, labels, minority, n_synthetic
):
    blocks_df = make_labeled_blocks(spark, labels)
    assert find_minority_class(blocks_df).label == minority
    assert [row.label for row in generate_synthetic_blocks(blocks_df).collect()] == [
        minority
    ] * n_synthetic


@pytest.fixture(scope="module")
def training_blocks(data_dir):
    blocks = run_sql(stop_queries.STOP_TRAINING_SET_SQL, data_dir).to_pylist()
    return [block for block in blocks if block["split"] != "test"]


@pytest.fixture(scope="module")
def stop_vectors(training_blocks):
    stop_blocks = [block for block in training_blocks if block["label"] == 1]
    return dict(
        sorted(
            (tuple(block[name] for name in BLOCK_KEY), np.ravel(block["features"]))
            for block in stop_blocks
        )
    )


@pytest.mark.parametrize(
    ("query", "recall"),
    [
        (stop_queries.stop_block_neighbours, 1),
        (stop_queries.stop_block_neighbours_approx, 0.9),
    ],
)
def test_stop_block_neighbour_queries_meet_target_recall(
    spark, data_dir, stop_vectors, query, recall
):
    actual = (
        query(spark, data_dir)
        .orderBy(*BLOCK_KEY, "neighbour_rank")
        .toPandas()["distance"]
        .to_numpy()
    )
    expected = brute_force_knn_distances(np.array(list(stop_vectors.values())))
    assert np.isclose(actual.reshape(expected.shape), expected).mean() >= recall


@pytest.mark.parametrize("exact", [True, False])
def test_oversampling_balances_classes_by_interpolation(
    spark, data_dir, output, training_blocks, stop_vectors, exact
):
    annotations_path = table_path(data_dir, "stop_annotations")
    synthetic_rows = oversample_stop_blocks(
        spark, urban_path(data_dir), annotations_path, output, exact=exact
    ).collect()
    n_majority = len(training_blocks) - len(stop_vectors)
    assert sorted(row.sample_no for row in synthetic_rows) == list(
        range(1, n_majority - len(stop_vectors) + 1)
    )

    kth_distances = dict(
        zip(
            stop_vectors,
            brute_force_knn_distances(np.array(list(stop_vectors.values())))[:, -1],
        )
    )
    for row in synthetic_rows:
        source = stop_vectors[row[2:5]]
        neighbour = stop_vectors[row[5:8]]
        assert row[2:5] != row[5:8]
        assert np.linalg.norm(source - neighbour) <= kth_distances[row[2:5]] + 1e-9
        np.testing.assert_allclose(
            np.ravel(row.features),
            source + row.fraction * (neighbour - source),
            atol=1e-9,
        )
    assert np.mean([row.fraction for row in synthetic_rows]) == pytest.approx(
        0.5, abs=0.05
    )
    assert len({row[2:5] for row in synthetic_rows}) > 0.95 * len(stop_vectors)

    balanced_rows = (
        spark.read.parquet(f"{output}/balanced").select("label", "sample_no").collect()
    )
    assert Counter(row.label for row in balanced_rows) == {0: n_majority, 1: n_majority}
    assert sum(row.sample_no is None for row in balanced_rows) == len(training_blocks)
