"""Test connected components, running areas, group runs and route simplification against brute-force references."""

import math
import random
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import DataFrame

from stridelake.operators import groups
from stridelake.operators.components import connected_components
from stridelake.operators.simplify import simplify_routes
from stridelake.plans import routes, routes_sql
from tests.awkward import write_tables
from tests.building import make_df, make_point
from tests.comparing import assert_rows, assert_results_equal, collect_records, run_sql


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_connected_components_on_chain_star_and_sparse_graph(strained):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(250)] + [
        (-1, -leaf) for leaf in range(2, 200)
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(110)] + [
        (5, 5),
        (1, 0),
    ]
    labels = collect_records(
        connected_components(make_df(strained, "a long, b long", edges))
    )
    actual = {
        frozenset(row["node"] for row in labels if row["component"] == component)
        for component in {row["component"] for row in labels}
    }
    assert actual == find_connected_components(edges)
    assert len(labels) == sum(map(len, actual))


@pytest.mark.parametrize("tables", ["awkward_folder", "sample_folder", "empty_folder"])
def test_running_areas_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    positions = collect_records(
        run_sql("SELECT latitude, longitude FROM run_points", folder)
    )
    fix_counts = Counter(
        tuple(math.floor(degrees * 1000) for degrees in position.values())
        for position in positions
        if None not in position.values() and any(position.values())
    )
    neighbor_pairs = (
        (cell, (cell[0] + dy, cell[1] + dx))
        for cell, dy, dx in product(fix_counts, [-1, 0, 1], [-1, 0, 1])
    )
    areas = find_connected_components(
        (cell, neighbor) for cell, neighbor in neighbor_pairs if neighbor in fix_counts
    )
    expected = [
        (*min(area), len(area), sum(map(fix_counts.get, area))) for area in areas
    ]
    assert_rows(routes.running_areas(spark, folder), expected)


def visits_as_points(visits: Iterable[tuple[str, int, int]]) -> dict[str, list[dict]]:
    """Build a run_points table from (session, minute, cell) tuples."""
    points = [
        make_point(
            point_id, 60 * minute, session_id=session, latitude=1.0005 + cell / 1000
        )
        for point_id, (session, minute, cell) in enumerate(visits)
    ]
    return {"run_points": points}


def test_mass_start_alone_does_not_form_group(spark, tmp_path):
    mass_start = [(f"s{runner:02}", 0, 0) for runner in range(40)]
    second_encounters = [("s01", 9, 4), ("s02", 9, 4), ("s02", 30, 8), ("s03", 30, 8)]
    same_minute_encounter = [("s10", 0, 1), ("s11", 0, 1)]
    folder = write_tables(
        tmp_path,
        visits_as_points(mass_start + second_encounters + same_minute_encounter),
    )
    actual = routes.group_runs(spark, folder)
    assert_rows(
        actual.where("group_size > 1"),
        [(session, "s01", 3) for session in ("s01", "s02", "s03")],
    )
    assert actual.count() == 40


def test_race_bystanders_add_one_comparison_per_runner(spark, tmp_path, monkeypatch):
    race_visits = [
        (f"runner {i}", minute, minute) for i in range(30) for minute in range(20)
    ]
    bystander_visits = [(f"bystander {minute}", minute, minute) for minute in range(20)]
    second_encounter = [("bystander 3", 11, 11)]
    folder = write_tables(
        tmp_path, visits_as_points(race_visits + bystander_visits + second_encounter)
    )
    original_paths, path_counts = groups._paths, []

    def spy_paths(visits: DataFrame) -> DataFrame:
        paths = original_paths(visits)
        path_counts.append(paths.count())
        return paths

    monkeypatch.setattr(groups, "_paths", spy_paths)
    assert_results_equal(
        routes.group_runs(spark, folder), run_sql(routes_sql.GROUP_RUNS, folder)
    )
    assert 0 < sum(path_counts) < 2 * len(race_visits)


def test_group_runs_match_sql_on_random_visits(strained, tmp_path):
    rng = random.Random(11)
    visits = [
        (f"s{rng.randrange(90)}", rng.randrange(14), rng.randrange(9))
        for _ in range(330)
    ]
    visits += [("everywhere", rng.randrange(14), rng.randrange(9)) for _ in range(25)]
    folder = write_tables(tmp_path, visits_as_points(visits))
    expected = run_sql(routes_sql.GROUP_RUNS, folder)
    assert len(set(expected["group_size"].to_pylist())) > 2
    assert_results_equal(routes.group_runs(strained, folder), expected)


def squared_distance(point: tuple, start: tuple, end: tuple) -> Fraction:
    (x, y), (end_x, end_y) = ((p[0] - start[0], p[1] - start[1]) for p in (point, end))
    squared_length = end_x**2 + end_y**2
    projection = (
        min(max(Fraction(x * end_x + y * end_y, squared_length), 0), 1)
        if squared_length
        else 0
    )
    return (x - projection * end_x) ** 2 + (y - projection * end_y) ** 2


def douglas_peucker_interior(route: list[tuple]) -> list[tuple]:
    farthest = max(
        route[1:-1],
        key=lambda point: squared_distance(point, route[0], route[-1]),
        default=None,
    )
    if farthest is None or squared_distance(farthest, route[0], route[-1]) <= 100**2:
        return []
    split = route.index(farthest)
    return [
        *douglas_peucker_interior(route[: split + 1]),
        farthest,
        *douglas_peucker_interior(route[split:]),
    ]


def simplify_reference_routes(channels: list[dict]) -> list[tuple]:
    rows = []
    for activity in channels:
        coordinates = (activity["latlng"] or {}).get("data") or []
        route = [
            (round(pair[0] * 1e6), round(pair[1] * 1e6), sample_no)
            for sample_no, pair in enumerate(coordinates)
            if pair and len(pair) == 2 and None not in pair and any(pair)
        ]
        vertices = {*route[:1], *douglas_peucker_interior(route), *route[-1:]}
        rows += [
            (activity["activity_id"], sample_no, *coordinates[sample_no])
            for _, _, sample_no in vertices
        ]
    return rows


@pytest.mark.parametrize("tables", ["awkward_folder", "sample_folder", "empty_folder"])
def test_route_simplify_matches_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    channels = collect_records(
        run_sql("SELECT activity_id, latlng FROM activity_channels", folder)
    )
    assert_rows(
        routes.route_simplify(spark, folder), simplify_reference_routes(channels)
    )


def test_simplify_routes_handles_ties_loops_and_tolerance_boundary(spark):
    rng = random.Random(5)
    grid_routes = [
        [[1 + rng.randrange(4) / 1e4, rng.randrange(-2, 3) / 1e4] for _ in range(size)]
        for size in range(30)
    ]
    global_route = [[-80.0, -170.0], [0.0001, 0.0], [0.000111, 0.0], [80.0, 170.0]]
    route_without_fixes = [[0.0, 0.0], None, [], [None, 1.0]]
    channels = [
        {"activity_id": activity_id, "latlng": {"data": coordinates}}
        for activity_id, coordinates in enumerate(
            [*grid_routes, global_route, route_without_fixes]
        )
    ]
    assert_rows(
        simplify_routes(make_df(spark, "activity_channels", channels)),
        simplify_reference_routes(channels),
    )
    assert simplify_routes(make_df(spark, "activity_channels", channels[-1:])).isEmpty()
