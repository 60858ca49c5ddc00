"""Tests for the proximity searches against brute force, with and without the code paths for dense areas."""

import math
import random

import pytest
from pyspark.sql import functions as F

from bayflow.operators import grid, proximity
from bayflow.operators.grid import POSITION
from bayflow.operators.range_counts import sum_neighbour_weights, patch
from tests.builders import make_df
from tests.compare import collect_sorted_rows

DENSITY_THRESHOLDS = [8, 10_000]
LOCATIONS_SCHEMA = "target int, latitude double, longitude double"


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> int:
    dlat = math.radians(b[0] - a[0])
    dlon = math.radians(b[1] - a[1])
    haversine = (
        math.sin(dlat / 2) ** 2
        + math.cos(math.radians(a[0]))
        * math.cos(math.radians(b[0]))
        * math.sin(dlon / 2) ** 2
    )
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1))) + 0.5)


@pytest.fixture(scope="module")
def positions() -> list[tuple[float, float]]:
    """Return (0, 0) placeholders, nested clusters a metre to kilometres wide, and antimeridian and polar points."""
    rng = random.Random(7)

    def generate_cluster(latitude, longitude, max_offset_deg, count):
        points = [
            (
                latitude + rng.uniform(-max_offset_deg, max_offset_deg),
                longitude + rng.uniform(-max_offset_deg, max_offset_deg),
            )
            for _ in range(count)
        ]
        return [(lat, (lon + 180) % 360 - 180) for lat, lon in points]

    clusters = [
        generate_cluster(0.002, 0.002, max_offset_deg, 50)
        for max_offset_deg in (1e-5, 3e-4, 3e-3, 3e-2)
    ]
    polar_points = [
        (90 - rng.uniform(0, 0.006), rng.uniform(-180, 180)) for _ in range(30)
    ]
    all_points = (
        [(0.0, 0.0)] * 40
        + sum(clusters, [])
        + generate_cluster(-16.5, 180, 4e-3, 40)
        + polar_points
        + [(90.0, 0.0), (90.0, 77.0), (45.0, 45.0)]
    )
    return rng.sample(all_points, len(all_points))


@pytest.fixture(scope="module")
def places(spark, positions):
    rows = [
        {"target": target_id, "latitude": lat, "longitude": lon}
        for target_id, (lat, lon) in enumerate(positions)
    ]
    return make_df(spark, rows, LOCATIONS_SCHEMA)


@pytest.mark.parametrize("crowd", DENSITY_THRESHOLDS)
def test_radius_join_returns_each_pair_once(places, positions, crowd):
    pairs = proximity.join_within_radius(
        places.withColumnRenamed("target", "origin"), places, 400, crowd
    )
    distances = [
        (i, j, haversine_metres(a, b))
        for i, a in enumerate(positions)
        for j, b in enumerate(positions)
    ]
    assert collect_sorted_rows(pairs.select("origin", "target", "distance_m")) == [
        pair for pair in distances if pair[2] <= 400
    ]


@pytest.mark.parametrize("crowd", DENSITY_THRESHOLDS)
def test_nearest_neighbours_are_exact_within_each_group(places, positions, crowd):
    origins = places.withColumn("team", F.col("target") % 3 % 2)
    targets = places.withColumn("team", F.col("target") % 2)
    expected = []
    for group, origin in sorted(
        {(origin_id % 3 % 2, origin) for origin_id, origin in enumerate(positions)}
    ):
        ranked = sorted(
            (haversine_metres(origin, target), target_id)
            for target_id, target in enumerate(positions)
            if target_id % 2 == group
        )
        expected += [
            (group, *origin, distance, target_id)
            for distance, target_id in ranked[:3]
            if distance <= 1000
        ]
    result_df = proximity.find_nearest_neighbours(
        origins, targets, 3, 1000, on=["team"], crowd=crowd
    )
    assert (
        sorted(
            collect_sorted_rows(
                result_df.select("team", *POSITION, "distance_m", "target")
            )
        )
        == expected
    )


def test_candidate_pairs_between_dense_clusters_scale_linearly(spark, monkeypatch):
    rng = random.Random(1)
    original_join = grid.join_within
    pair_counts = []

    def counting_join(probes, members, join_key, *args):
        pair_counts[-1] += probes.join(members, join_key).count()
        return original_join(probes, members, join_key, *args)

    monkeypatch.setattr(grid, "join_within", counting_join)
    for size in (500, 1000):
        origins, targets = (
            [(lat + rng.uniform(0, 4e-4), rng.uniform(0, 4e-4)) for _ in range(size)]
            for lat in (47.0, 47.005)
        )
        input_dfs = [
            make_df(
                spark,
                [
                    {"target": n, **dict(zip(POSITION, point))}
                    for n, point in enumerate(points)
                ],
                LOCATIONS_SCHEMA,
            )
            for points in (origins, targets)
        ]
        pair_counts.append(0)
        actual = collect_sorted_rows(
            proximity.find_nearest_neighbours(*input_dfs, 1, 1000, crowd=64).select(
                *POSITION, "distance_m", "target"
            )
        )
        assert sorted(actual) == sorted(
            (*a, *min((haversine_metres(a, b), n) for n, b in enumerate(targets)))
            for a in origins
        )
    assert pair_counts[1] < 3 * pair_counts[0] and pair_counts[1] < 50 * 1000


@pytest.mark.parametrize("crowd", DENSITY_THRESHOLDS)
def test_neighbours_are_counted_exactly_per_patch(places, positions, crowd):
    sites = places.groupBy(*POSITION).agg(F.count("*").alias("weight"))
    patches = {
        row[:2]: row[2]
        for row in collect_sorted_rows(sites.select(*POSITION, F.to_json(patch(400))))
    }
    expected = {}
    for origin in patches:
        for target in positions:
            if haversine_metres(origin, target) <= 400:
                expected[*origin, patches[target]] = (
                    expected.get((*origin, patches[target]), 0) + 1
                )
    totals = sum_neighbour_weights(sites, 400, crowd).select(
        *POSITION, F.to_json("other_patch"), "weight"
    )
    assert sorted(collect_sorted_rows(totals)) == sorted(
        (*key, weight) for key, weight in expected.items()
    )
    assert all(
        haversine_metres(a, b) <= 400
        for a in patches
        for b in patches
        if patches[a] == patches[b]
    )
