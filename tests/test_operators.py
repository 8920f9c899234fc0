"""Test the generic operators against brute-force implementations on edge-case inputs."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tallyard.operators.apportionment import allocate_highest_averages
from tallyard.operators.kmeans import cluster_vectors
from tallyard.operators.moments import compute_vector_moments
from tallyard.operators.nearest import iter_candidate_pairs, compute_nearest_distance
from tallyard.operators.numbering import with_row_number
from tallyard.operators.proximity import join_within_radius
from tallyard.operators.regions import find_connected_regions
from tallyard.operators.tables import create_local_dataframe
from tests.support.plain_readers import group_by_key
from tests.support.rows import assert_same_rows, collect_rows


@pytest.fixture
def random():
    return np.random.default_rng(3)


def make_vectors_df(spark, matrix):
    rows = enumerate(np.asarray(matrix).tolist())
    return create_local_dataframe(spark, rows, "id int, vector array<double>")


def test_row_numbers_are_consecutive_across_partitions(spark, random):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (["hot", "hot", "rare", None][v % 4], int(v)) for v in random.permutation(2000)
    ]
    df = create_local_dataframe(session, rows, "name string, value int")
    expected = [
        (*row, row_number)
        for group_rows in group_by_key(rows, lambda row: row[0]).values()
        for row_number, row in enumerate(sorted(group_rows, key=lambda row: -row[1]), 1)
    ]
    assert_same_rows(with_row_number(df, ["name"], [desc("value")], "number"), expected)


@pytest.mark.parametrize(
    "layout", ["city and villages", "one line", "one site", "no sites"]
)
def test_nearest_distance_is_exact_for_any_site_layout(spark, random, layout):
    sites = {
        "city and villages": np.vstack(
            [
                random.normal(0, 5, (2000, 2)),
                random.uniform(-1e5, 1e5, (300, 2)),
                np.ones((500, 2)),
            ]
        ),
        "one line": np.column_stack([np.full(500, 7.0), np.arange(500.0)]),
        "one site": np.array([[3.0, 4.0]]),
        "no sites": np.empty((0, 2)),
    }[layout]
    points = np.vstack(
        [random.normal(0, scale, (150, 2)) for scale in (5, 1e3, 1e7)] + [sites[:9]]
    )
    expected = [
        (index, min(np.hypot(*(sites - point).T).tolist(), default=None))
        for index, point in enumerate(points)
    ]
    point_rows = [(index, *point) for index, point in enumerate(points)]
    result_df = compute_nearest_distance(
        create_local_dataframe(
            spark, [*point_rows, (-1, None, None)], "id int, x double, y double"
        ),
        create_local_dataframe(spark, [*sites, (None, None)], "x double, y double"),
    )
    assert_same_rows(result_df, [*expected, (-1, None)])


def test_comparisons_per_point_grow_slowly_with_site_count(spark):
    def make_random_points_df(n_rows: int, seed: int):
        return spark.range(0, n_rows, 1, 2).selectExpr(
            "id", f"rand({seed}) x", f"rand(-{seed}) y"
        )

    comparisons_1k, comparisons_100k = (
        [
            pairs_df.count() / 200
            for pairs_df in iter_candidate_pairs(
                make_random_points_df(200, 7), make_random_points_df(n_sites, 70)
            )
        ]
        for n_sites in (1000, 100_000)
    )
    assert comparisons_100k[-1] < 1.5 * comparisons_1k[-1]
    assert sum(comparisons_100k) < 2 * sum(comparisons_1k)


def test_radius_join_returns_each_pair_once_with_skewed_cells(spark, random):
    points = np.vstack(
        [random.normal(0, 1, (150, 2)), random.uniform(-40, 40, (150, 2))]
    )
    rows = [(index, *point) for index, point in enumerate(points)]
    df = create_local_dataframe(
        spark, [*rows, (-1, None, None)], "id int, x double, y double"
    )
    pairs_df = join_within_radius(df, df, 5.0, points_per_slice=8).select(
        "point.id", "site.id"
    )
    expected = np.argwhere(np.linalg.norm(points[:, None] - points, axis=2) < 5)
    assert sorted(map(list, pairs_df.collect())) == expected.tolist()


def flood_fill(labels: dict[tuple[int, int], int]) -> list[tuple]:
    regions, visited = [], set()
    for start_cell in sorted(labels):
        size, stack = 0, [start_cell]
        while stack:
            x, y = cell = stack.pop()
            if cell not in visited and labels.get(cell) == labels[start_cell]:
                visited.add(cell)
                size += 1
                stack += [(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)]
        if size:
            regions.append((*start_cell, labels[start_cell], size, 3 * size))
    return regions


@pytest.mark.parametrize("layout", ["patches", "snake", "far apart", "nothing"])
def test_connected_regions_are_merged_across_tiles(spark, random, layout):
    grid = [(x, y) for x in range(-30, 30) for y in range(-30, 30)]
    labels = {
        "patches": {
            cell: int(random.random() < 0.65) for cell in grid if random.random() < 0.9
        },
        "snake": {
            (x, y): int(y % 2 == 0 or x == (29 if y % 4 == 1 else -30)) for x, y in grid
        },
        "far apart": {
            (-(2**31), 0): 1,
            (2**31 - 1, 5): 1,
            (2**31 - 2, 5): 1,
            (0, 0): 1,
            (1, 1): 1,
        },
        "nothing": {},
    }[layout]
    rows = [(*cell, label, 3) for cell, label in labels.items()]
    cells_df = create_local_dataframe(
        spark, rows, "x int, y int, label int, weight bigint"
    )
    assert_same_rows(
        find_connected_regions(cells_df, first_tile_bits=2), flood_fill(labels)
    )


@pytest.mark.parametrize("seats", [1, 7, 150])
def test_highest_averages_matches_sequential_seat_allocation(spark, random, seats):
    areas = [
        [5],
        [10, 10, 10, 10],
        [6, 3, 2, 1],
        [149, 1],
        [1] * 151,
        [10**15 + 1, 10**15, 10**15],
    ]
    areas += [
        random.integers(1, high, random.integers(2, 30)).tolist()
        for high in [5, 999] * 40
    ]
    areas += [(1 + random.pareto(0.7, 20) * 50).astype(int).tolist() for _ in range(40)]
    expected = []
    for area, votes in enumerate(areas):
        seats_won = {
            party: 0 for party, count in enumerate(votes) if count * seats >= sum(votes)
        }
        for _ in range(seats if seats_won else 0):
            seats_won[
                max(
                    seats_won,
                    key=lambda party: Fraction(votes[party], seats_won[party] + 1),
                )
            ] += 1
        expected += [
            (area, party, count, seats_won.get(party, 0))
            for party, count in enumerate(votes)
        ]
    totals_df = create_local_dataframe(
        spark, expected, "area int, party int, votes bigint"
    )
    assert_same_rows(
        allocate_highest_averages(totals_df, ["area"], "party", seats), expected
    )


def test_moments_are_numerically_stable_with_large_mean_and_constant_feature(
    spark, random
):
    varying_features = random.normal(size=(500, 3)) @ random.normal(size=(3, 3)) + 1e6
    matrix = np.column_stack([varying_features, np.full(500, 1 / 3)])
    moments = compute_vector_moments(make_vectors_df(spark, matrix), "vector", 4)
    assert moments.count == 500
    assert moments.correlations()[:3, :3] == pytest.approx(
        np.corrcoef(varying_features.T), abs=1e-9
    )
    assert np.isnan(moments.correlations()[3]).all()
    assert len(moments.components()) == 3


@pytest.mark.parametrize("n_distinct", [1, 3, 5, 6])
def test_kmeans_fills_empty_clusters_while_distinct_vectors_remain(spark, n_distinct):
    # One vector is so frequent that equal-sized bucket initialization puts every centroid on it.
    matrix = [[0.1, 0.0]] * 200 + [[0.1, float(step)] for step in range(1, n_distinct)]
    clustered_df = cluster_vectors(
        make_vectors_df(spark, matrix), "vector", 5, np.array([1.0, 0.0])
    )
    clusters, distances = zip(*collect_rows(clustered_df.select("cluster", "distance")))
    assert len(set(clusters)) == min(5, n_distinct)
    assert max(distances) == pytest.approx(0.5 if n_distinct == 6 else 0, abs=1e-12)
