"""Connected components, co-located stations and regional episodes, checked against brute-force implementations."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest

from airshed.operators.components import connected_components
from airshed.operators.proximity import EARTH_RADIUS_METRES, cluster_by_proximity
from airshed.queries import countries, stations
from airshed.queries.sql import build_statement
from tests.compare import run_sql

DEGREES_PER_METRE = np.degrees(1 / EARTH_RADIUS_METRES)


def flood_fill(nodes, get_neighbours):
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= neighbours
            component += neighbours
        components.append(sorted(component))
    return sorted(components)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = np.random.default_rng(0)
    chain = rng.permutation(400).tolist()
    edges = [
        *pairwise(chain),
        *((1000, 1000 + n) for n in range(1, 200)),
        (0, 0),
        (chain[1], chain[0]),
    ]
    edges += [(a, b) for a, b in rng.integers(2000, 2400, (220, 2)).tolist() if a != b]
    adjacency = defaultdict(set)
    nodes_by_component = defaultdict(list)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == flood_fill(
        adjacency, adjacency.get
    )


def sites_by_haversine(points):
    lat, lon = np.radians(points[["latitude", "longitude"]].to_numpy()).T
    sin_half_dlat = np.sin((lat[:, None] - lat) / 2)
    sin_half_dlon = np.sin((lon[:, None] - lon) / 2)
    haversine = sin_half_dlat**2 + np.outer(np.cos(lat), np.cos(lat)) * sin_half_dlon**2
    adjacency = 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine)) <= 100
    ids = points.iloc[:, 0].to_numpy()
    components = flood_fill(range(len(points)), lambda i: np.flatnonzero(adjacency[i]))
    return sorted(
        (ids[i], ids[component].min(), len(component))
        for component in components
        for i in component
    )


def test_proximity_clustering_handles_dense_points_chains_and_antimeridian(spark):
    rng = np.random.default_rng(2)
    offsets_metres = [
        rng.uniform(0, 2200, (700, 2)),
        np.column_stack([5000 + 99.9 * np.arange(30), np.zeros(30)]),
        np.column_stack([9000 + 100.1 * np.arange(5), np.zeros(5)]),
        np.full((50, 2), 12_000.0),
        *(rng.uniform(0, 40, (60, 2)) + (15_000 + 138.5 * n, 0) for n in range(10)),
    ]
    coordinates = np.vstack(
        [
            np.vstack(offsets_metres) * DEGREES_PER_METRE + (10, 0),
            [(60, 179.9996), (60, -179.9996)],
        ]
    )
    points = pd.DataFrame(
        coordinates, rng.permutation(len(coordinates)), ["latitude", "longitude"]
    ).reset_index(names="id")
    actual = cluster_by_proximity(spark.createDataFrame(points), 100).collect()
    assert sorted(actual) == sites_by_haversine(points)


def test_colocated_station_groups(spark, odd):
    expected = sites_by_haversine(
        run_sql(build_statement("clean_stations"), odd).to_pandas()
    )
    assert sorted(stations.colocated_station_groups(spark, odd).collect()) == expected
    assert max(size for *_, size in expected) > 2


def test_regional_episodes(spark, odd):
    daily_pdf, stations_pdf = (
        run_sql(build_statement(name), odd).to_pandas()
        for name in ("station_daily_means", "clean_stations")
    )
    daily_pdf = daily_pdf.merge(stations_pdf, on="location_id")
    cells = daily_pdf.groupby(
        ["parameter", "date", daily_pdf.latitude // 1, daily_pdf.longitude // 1]
    )
    peaks = cells.daily_mean.max()[cells.above_who.mean() > 0.5].to_dict()

    def get_neighbours(node):
        pollutant, day, lat, lon = node
        return [
            (pollutant, day + timedelta(d_day), lat + d_lat, lon + d_lon)
            for d_day, d_lat, d_lon in product((-1, 0, 1), repeat=3)
        ]

    expected = [
        (
            *episode[0],
            episode[-1][1],
            len(episode),
            len({node[2:] for node in episode}),
            round(max(map(peaks.get, episode)), 6),
        )
        for episode in flood_fill(peaks, get_neighbours)
    ]
    actual = sorted(countries.regional_episodes(spark, odd).collect())
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])
