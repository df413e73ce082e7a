"""Test nearest neighbours, PCA, k-means and 2D layout against NumPy reference implementations."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from airshed.operators import neighbours
from airshed.operators.cells import build_cell_tree
from airshed.operators.kmeans import kmeans
from airshed.operators.layout import compute_2d_layout
from airshed.operators.neighbours import APPROXIMATE_REACH, nearest_neighbours
from airshed.plans.similarity import ProfileSpace
from airshed.queries import profiles
from airshed.queries.sql import build_statement
from airshed.sources.scratch import create_snapshot
from tests.build import collect_sorted
from tests.compare import run_sql


def make_vectors(spark, points):
    table = pa.table({"id": range(len(points)), "vector": points.tolist()})
    return create_snapshot(spark.createDataFrame(table))


def make_blobs(num_blobs, size, width, centre_std):
    rng = np.random.default_rng(4)
    return np.vstack(
        [
            rng.normal(centre, 1, (size, width))
            for centre in rng.normal(0, centre_std, (num_blobs, width))
        ]
    )


def pairwise_distances(points):
    distances = np.stack([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def brute_force_knn(points, k):
    return np.argsort(pairwise_distances(points).round(8), axis=1, kind="stable")[
        :, : min(k, len(points) - 1)
    ]


def mean_recall(actual, expected):
    return np.mean(
        [len(set(a) & set(b)) / len(b) for a, b in zip(actual, expected, strict=True)]
    )


def matrix(df, column, num_rows):
    return (
        df.orderBy(df.columns[:2]).toPandas()[column].to_numpy().reshape(num_rows, -1)
    )


def load_z_scores(folder):
    standardized = run_sql(build_statement("standardized_profiles"), folder).to_pandas()
    return standardized.pivot(index="location_id", columns="feature", values="z")


@pytest.fixture(scope="module")
def z(odd):
    return load_z_scores(odd)


@pytest.mark.parametrize(
    ("points", "cell_rows"),
    [
        (
            np.vstack(
                [make_blobs(6, 150, 5, 3), np.zeros((400, 5)), np.full((1, 5), 80)]
            ),
            25,
        ),
        (np.array(list(product(range(9), repeat=3)), float), 60),
        (make_blobs(1, 4, 3, 1), 100),
    ],
    ids=[
        "blobs, copies and a loner",
        "lattice full of ties",
        "fewer rows than neighbours",
    ],
)
def test_exact_neighbours_match_brute_force(spark, points, cell_rows):
    neighbours_df = nearest_neighbours(
        make_vectors(spark, points), 7, cell_rows=cell_rows
    )
    expected = brute_force_knn(points, 7)
    assert (matrix(neighbours_df, "neighbour_id", len(points)) == expected).all()
    assert matrix(neighbours_df, "distance", len(points)) == pytest.approx(
        np.take_along_axis(pairwise_distances(points), expected, 1)
    )


def test_approximate_neighbours_have_high_recall_on_unclustered_data(spark):
    points = make_blobs(1, 3000, 16, 1)
    neighbours_df = nearest_neighbours(
        make_vectors(spark, points), 15, APPROXIMATE_REACH, cell_rows=200
    )
    assert (
        mean_recall(
            matrix(neighbours_df, "neighbour_id", len(points)),
            brute_force_knn(points, 15),
        )
        > 0.93
    )


def test_cell_size_is_bounded_and_radius_search_prunes_most_cells(spark):
    vectors = make_vectors(spark, make_blobs(20, 100, 4, 10))
    tree = build_cell_tree(vectors, 150)
    cell_sizes = collect_sorted(tree.members.groupBy("cell").count(), "count")
    assert sum(cell_sizes) == 2000 and max(cell_sizes) <= 150
    assert (
        tree.cells_in_reach(vectors.frame.selectExpr("*", "2D AS radius")).count()
        < 2000 * len(cell_sizes) / 5
    )


def test_profile_neighbours(spark, odd, z):
    expected = z.index.to_numpy()[brute_force_knn(z.to_numpy(), 15)]
    assert (
        matrix(profiles.profile_neighbours(spark, odd), "neighbour_id", len(z))
        == expected
    ).all()
    assert (
        mean_recall(
            matrix(
                profiles.approx_profile_neighbours(spark, odd), "neighbour_id", len(z)
            ),
            expected,
        )
        >= 0.9
    )


def test_approximate_profile_neighbours_probe_fewer_cells_than_exact(
    spark, data_root, monkeypatch
):
    folder = str(data_root / "sf0.1")
    original_fn = neighbours.meet_in_cells
    sizes_per_call = []

    def record_cell_sizes(probes, members, sizes, *args):
        sizes_per_call.append(collect_sorted(sizes.frame, "size"))
        return original_fn(probes, members, sizes, *args)

    monkeypatch.setattr(neighbours, "meet_in_cells", record_cell_sizes)
    queries = (profiles.profile_neighbours, profiles.approx_profile_neighbours)
    exact, approximate = (
        set(collect_sorted(query(spark, folder), "location_id", "neighbour_id"))
        for query in queries
    )
    assert len(approximate) == len(exact) and len(exact & approximate) >= 0.9 * len(
        exact
    )
    assert (
        len(sizes_per_call[1]) >= 10
        and sum(sizes_per_call[1]) < sum(sizes_per_call[0]) / 2
    )


def test_principal_components_match_svd(spark, odd, z):
    _, singular_values, components = np.linalg.svd(z.to_numpy(), full_matrices=False)
    expected = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in components[:3]]
    )
    loadings_df = profiles.profile_pca_loadings(spark, odd)
    assert matrix(loadings_df, "loading", 3) == pytest.approx(expected)
    assert matrix(loadings_df, "explained_share", 3)[:, 0] == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )
    scores = np.array(
        collect_sorted(
            profiles.profile_pca_scores(spark, odd), "location_id", "pc1", "pc2", "pc3"
        )
    )
    assert scores[:, 1:] == pytest.approx(z.to_numpy() @ expected.T)


def test_handles_zero_variance_profiles(spark):
    constant_df = spark.range(3).selectExpr(
        "id AS location_id", "0.1D AS a", "double(NULL) AS b", "7D AS c"
    )
    space = ProfileSpace(constant_df, ["a", "b", "c"])
    assert set(collect_sorted(space.standardized(), "z")) == {0}
    assert space.loadings().isEmpty()
    assert set(collect_sorted(space.scores(), "pc1", "pc2", "pc3")) == {(0, 0, 0)}
    assert (
        collect_sorted(space.clusters(), "cluster", "cluster_size", "distance")
        == [(0, 3, 0)] * 3
    )
    assert collect_sorted(space.layout(), "x", "y") == [(0, 0)] * 3


def check_clusters_and_get_cost(points, clusters_df):
    """Assert that clusters are consistent and have converged, and return the within-cluster sum of squares."""
    _, labels, sizes, reported_distances = np.array(
        collect_sorted(clusters_df, *clusters_df.columns)
    ).T
    labels = labels.astype(int)
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centroid_distances = np.stack(
        [
            np.linalg.norm(points - points[labels == n].mean(axis=0), axis=1)
            for n in range(4)
        ],
        axis=1,
    )
    assert reported_distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels]
    )
    assert (sizes == np.bincount(labels)[labels]).all() and (
        centroid_distances.argmin(axis=1) == labels
    ).mean() >= 0.99
    return np.square(reported_distances).sum()


def test_kmeans_cost_matches_brute_force_optimum(spark):
    points = make_blobs(1, 8, 3, 1)
    assignments = (np.array((0, *labels)) for labels in product(range(4), repeat=7))
    optimal_cost = min(
        sum(
            points[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in set(labels)
        )
        for labels in assignments
    )
    assert check_clusters_and_get_cost(
        points, kmeans(make_vectors(spark, points).frame, 4)
    ) == pytest.approx(optimal_cost)


@pytest.mark.parametrize(
    "points",
    [make_blobs(4, 300, 3, 3), np.vstack([np.zeros((500, 3)), np.eye(3)])],
    ids=["blobs", "nearly all copies"],
)
def test_kmeans_converges(spark, points):
    check_clusters_and_get_cost(points, kmeans(make_vectors(spark, points).frame, 4))


def test_kmeans_assigns_small_distant_group_to_separate_cluster(spark):
    groups = [*np.split(make_blobs(3, 10_000, 4, 10), 3), make_blobs(1, 8, 4, 1) + 70]
    reference_cost = sum(group.var(axis=0).sum() * len(group) for group in groups)
    points = np.vstack(groups)
    assert (
        check_clusters_and_get_cost(
            points, kmeans(make_vectors(spark, points).frame, 4)
        )
        <= 1.25 * reference_cost
    )


def test_station_clusters(spark, odd, z):
    check_clusters_and_get_cost(z.to_numpy(), profiles.station_clusters(spark, odd))


def linear_projection(points):
    centred = points - points.mean(axis=0)
    return centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T


def test_layout_separates_clusters_across_many_cells(spark):
    points = make_blobs(12, 80, 16, 1.5)
    embedding = np.array(
        collect_sorted(
            compute_2d_layout(make_vectors(spark, points).frame, 16, cell_rows=150),
            "id",
            "x",
            "y",
        )
    )[:, 1:]

    def compute_knn_purity(positions):
        return (
            brute_force_knn(positions, 10) // 80
            == np.arange(len(points))[:, None] // 80
        ).mean()

    assert compute_knn_purity(embedding) > max(
        0.95, compute_knn_purity(linear_projection(points))
    )


def test_layout_neighbour_recall_is_stable_as_cell_count_grows(spark):
    points = make_blobs(4, 250, 5, 2)

    def compute_recall(cell_rows):
        embedding = collect_sorted(
            compute_2d_layout(
                make_vectors(spark, points).frame, 5, cell_rows=cell_rows
            ),
            "id",
            "x",
            "y",
        )
        return mean_recall(
            brute_force_knn(np.array(embedding)[:, 1:], 15), brute_force_knn(points, 15)
        )

    assert compute_recall(cell_rows=32) > 0.93 * compute_recall(cell_rows=1024)


def test_profile_layout_has_higher_neighbour_recall_than_linear_projection(
    spark, sample
):
    z_scores = load_z_scores(sample)
    embedding = np.array(
        collect_sorted(
            profiles.profile_embedding_2d(spark, sample), "location_id", "x", "y"
        )
    )
    true_neighbours = brute_force_knn(z_scores.to_numpy(), 15)
    assert (embedding[:, 0] == z_scores.index).all()
    assert mean_recall(
        brute_force_knn(embedding[:, 1:], 15), true_neighbours
    ) > mean_recall(
        brute_force_knn(linear_projection(z_scores.to_numpy()), 15), true_neighbours
    )


def test_layout_of_edge_case_profiles_is_complete_and_deterministic(spark, odd, z):
    first_run, second_run = (
        collect_sorted(
            profiles.profile_embedding_2d(spark, odd), "location_id", "x", "y"
        )
        for _ in range(2)
    )
    assert [row[0] for row in first_run] == list(z.index) and np.isfinite(
        [row[1:] for row in first_run]
    ).all()
    assert first_run == second_run
