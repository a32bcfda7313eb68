"""Compare spatial operators with brute-force results, including dense clusters and exact ties."""

import numpy as np
import pyarrow as pa
import pytest

from acrewatch.operators import joins, proximity
from acrewatch.operators.graph import connected_components
from acrewatch.operators.zonal import Zones
from acrewatch.plans import geography, harvest
from acrewatch.session import session_settings
from tests.support import (
    NAN,
    assert_matches_reference_sql,
    county,
    record,
    response,
    collect_sorted_rows,
    site,
    square,
    weather,
    write_inputs,
)


def generate_clustered_points(seed: int, count: int) -> list[list[float]]:
    """Generate points on a 0.01-degree grid, two dense clusters one box width apart, and duplicates of one point."""
    rng = np.random.default_rng(seed)
    grid_points = rng.integers(-30, 30, (count, 2)) / 100
    clusters = rng.normal(0, 1e-4, (count, 2)) + rng.choice([0.0, 0.06], (count, 1))
    return np.vstack([grid_points, clusters, np.full((count, 2), 0.11)]).tolist()


def make_points_df(spark, id_col: str, points):
    lons, lats = zip(*points)
    return spark.createDataFrame(
        pa.table({id_col: range(len(points)), "lon": lons, "lat": lats})
    )


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "salted"])
def test_pixel_to_site_bbox_join_matches_brute_force(spark, monkeypatch, strategy):
    monkeypatch.setattr(
        joins, "BROADCAST_ROWS", 10**6 if strategy == "broadcast" else 0
    )
    monkeypatch.setattr(joins, "CROWDED_ROWS", 3 if strategy == "salted" else 10**6)
    sites = [*generate_clustered_points(1, 40), (1e300, -1e300), (NAN, 0.0)]
    pixels = [*generate_clustered_points(2, 60), (1e300, -1e300), (2e300, -1e300)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        zones = Zones(make_points_df(spark, "site_id", sites), 0.03)
        matched_df = zones.to_sites(zones.match(make_points_df(spark, "pixel", pixels)))
        plan = matched_df._jdf.queryExecution().executedPlan().toString()
        actual = collect_sorted_rows(matched_df, "site_id", "pixel")
    assert ("BroadcastHashJoin" in plan, "_salt" in plan) == (
        strategy == "broadcast",
        strategy == "salted",
    )
    assert actual == [
        (site_id, pixel_id)
        for site_id, (lon, lat) in enumerate(sites)
        for pixel_id, (x, y) in enumerate(pixels)
        if lon - 0.03 <= x <= lon + 0.03 and lat - 0.03 <= y <= lat + 0.03
    ]


def test_site_counties_handles_holes_islands_overlaps_and_shared_borders(
    spark, tmp_path
):
    boundaries = [
        county(
            5,
            [square(0, 0, 4), square(1, 1, 2)[::-1], square(1.75, 1.75, 0.5)[:-1]],
            "Ring",
        ),
        county(3, [square(3.5, 3.5)], None, None),
        county(9, [square(4, 0, 2)], "East"),
    ]
    points = [
        (0.5, 0.5),
        (1.2, 1.2),
        (2.0, 2.0),
        (3.75, 3.75),
        (4.0, 1.0),
        (0.0, 0.0),
        (0.5, 4.0),
        (None, 1.0),
    ]
    input_dir = write_inputs(
        tmp_path,
        boundaries=boundaries,
        sites=[site(i, *point) for i, point in enumerate(points)],
    )
    ring = (5, "WESTLAND", "RING")
    unmatched = (None, None, "UNKNOWN")
    expected = [
        ring,
        unmatched,
        ring,
        (3, None, "UNKNOWN"),
        (9, "WESTLAND", "EAST"),
        ring,
        unmatched,
        unmatched,
    ]
    assert collect_sorted_rows(geography.site_counties(spark, input_dir)) == [
        (i, *row) for i, row in enumerate(expected)
    ]


def test_site_counties_handles_concave_polygons_at_different_scales(spark, tmp_path):
    rng = np.random.default_rng(3)
    angles = np.linspace(0, 2 * np.pi, 800, endpoint=False)
    scales = [0.01, 0.3, 5.0, 80.0]
    polygons = [
        (
            np.column_stack([np.cos(angles), np.sin(angles)])
            * rng.uniform(0.2, 1, (800, 1))
            * s
        )
        for s in scales
    ]
    points = np.vstack([rng.uniform(-s, s, (150, 2)) for s in scales]).tolist()
    boundaries = [county(i, [polygon.tolist()]) for i, polygon in enumerate(polygons)]
    input_dir = write_inputs(
        tmp_path,
        boundaries=boundaries,
        sites=[site(i, *point) for i, point in enumerate(points)],
    )
    assert_matches_reference_sql(
        geography.site_counties(spark, input_dir), input_dir, "site_counties"
    )


@pytest.mark.parametrize("job", ["site_overlap_groups", "nearest_weather_point"])
def test_proximity_search_is_exact_in_dense_clusters(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(proximity, "LEAF_POINTS", 8)
    collinear_points = [(5 + 0.055 * i, 5.0) for i in range(40)]
    sites = [
        site(i, *point)
        for i, point in enumerate(
            [*generate_clustered_points(4, 120), *collinear_points]
        )
    ]
    cells = [
        weather("2020-07-01", lon=x + 0.005, lat=y)
        for x, y in [*generate_clustered_points(5, 120), (4.745, 5.0)]
    ]
    input_dir = write_inputs(tmp_path, sites=sites, weather_cells=cells)
    assert_matches_reference_sql(
        getattr(geography, job)(spark, input_dir), input_dir, job
    )


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled = (1000 + np.random.default_rng(6).permutation(300)).tolist()
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(shuffled, shuffled[1:]),
        *((2500, n) for n in range(2000, 2100)),
    ]
    edge_table = pa.table(dict(zip("ab", zip(*edges, (7000, 7000)))))
    nodes_by_root = {
        0: range(1, 300),
        1000: range(1001, 1300),
        2000: [*range(2001, 2100), 2500],
    }
    expected = [(node, root) for root, nodes in nodes_by_root.items() for node in nodes]
    assert (
        collect_sorted_rows(connected_components(spark.createDataFrame(edge_table)))
        == expected
    )


def test_neighbour_yield_fill_propagates_one_hop_at_a_time(spark, tmp_path):
    names = {0: "Elm", 6: "Ash"}
    adjacent_counties = [
        county(i, [square(i, 0)], names.get(i, "Other")) for i in range(7)
    ]
    duplicates = [
        county(10, [square(2, 0)], "Other"),
        county(11, [square(2, 0)[::-1]], "Other"),
    ]
    corner_county = county(20, [square(7, 1)], "Other")
    responses = [response(1, [record("100"), record("200", county_name="ASH")])]
    input_dir = write_inputs(
        tmp_path,
        boundaries=[*adjacent_counties, *duplicates, corner_county],
        yield_responses=responses,
    )
    filled_df = harvest.neighbour_yield_fill(spark, input_dir)
    assert collect_sorted_rows(
        filled_df.where("year = 2020"), "county_id", "yield", "hops"
    ) == [
        *[
            (0, 100, 0),
            (1, 100, 1),
            (2, 100, 2),
            (3, 125, 3),
            (4, 200, 2),
            (5, 200, 1),
            (6, 200, 0),
        ],
        *[(10, 100, 2), (11, 100, 2), (20, None, None)],
    ]
    assert set(
        collect_sorted_rows(filled_df.where("year != 2020"), "yield", "hops")
    ) == {(None, None)}
