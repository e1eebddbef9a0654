"""Tests that tiled spatial searches match brute force. Small tiles make most results cross a tile boundary."""

import random

import pytest

from lotwatch import Box, City, Grid
from lotwatch.functions.grid import CELL
from lotwatch.operators.components import connected_components
from lotwatch.operators.frames import create_small_df
from lotwatch.operators.proximity import (
    find_connected_areas,
    find_nearest_neighbour,
    sum_within_radius,
)
from tests.support import collect_sorted_rows

# Around the origin, the lexicographic order of building keys differs from their numeric order.
TEST_CITY = City(
    Box(south=-0.004, north=0.004, west=-0.004, east=0.004), Grid("0.0001")
)
LATTICE = [(y, x) for y in range(-50, 50) for x in range(-50, 50) if (y + x) % 2 == 0]


def name(cell):
    return f"[({cell[0] * TEST_CITY.grid.half},{cell[1] * TEST_CITY.grid.half})]"


def distance(a, b):
    return abs(a[0] - b[0]) + abs(a[1] - b[1])


def buildings(spark, cells, core_cells=()):
    rows = [
        {
            "cell_y": y,
            "cell_x": x,
            "building": name((y, x)),
            "is_core": (y, x) in core_cells,
        }
        for y, x in cells
    ]
    return create_small_df(
        spark, rows, "cell_y bigint, cell_x bigint, building string, is_core boolean"
    )


def label_connected_components(nodes, get_neighbours):
    """Label each node with the first node, in the given order, from which it can be reached."""
    labels = {}
    for root in nodes:
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = root
                frontier += get_neighbours(node)
    return labels


@pytest.mark.parametrize(("reach", "tile_side"), [(0, 4), (5, 16), (7, 3)])
def test_sum_within_radius_spans_tile_boundaries(spark, reach, tile_side):
    cells = random.Random(reach).sample(LATTICE, 400)
    weighted_df = buildings(spark, cells).selectExpr(
        *CELL, "1L AS one", "cell_x * cell_x AS weight"
    )
    result_df = sum_within_radius(weighted_df, ["one", "weight"], reach, tile_side)
    neighbours_by_cell = {
        cell: [other for other in cells if distance(cell, other) <= 2 * reach]
        for cell in cells
    }
    expected = [
        (*cell, len(neighbours), sum(x * x for _, x in neighbours))
        for cell, neighbours in neighbours_by_cell.items()
    ]
    assert collect_sorted_rows(
        result_df, *CELL, "one_around", "weight_around"
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("reach", "core_count", "tile_side"),
    [(2, 900, 8), (3, 380, 16), (3, 380, 512), (1, 0, 8)],
)
def test_connected_areas_merge_across_tile_boundaries(
    spark, reach, core_count, tile_side
):
    cells = random.Random(reach).sample(LATTICE, 900)
    core_cells = set(cells[:core_count])
    core_neighbours = {
        cell: [core for core in core_cells if distance(cell, core) <= 2 * reach]
        for cell in cells
    }
    area_by_core = label_connected_components(
        sorted(core_cells, key=name), core_neighbours.get
    )
    expected = [
        (
            name(cell),
            min(
                (name(area_by_core[core]) for core in core_neighbours[cell]),
                default=None,
            ),
        )
        for cell in cells
    ]
    result_df = find_connected_areas(
        buildings(spark, cells, core_cells), reach, tile_side
    )
    assert collect_sorted_rows(result_df, "building", "area") == sorted(expected)


@pytest.mark.parametrize(
    ("target_count", "strip_cells"),
    [(0, 800), (1, 800), (4, 1), (250, 800), (250, 10**6)],
)
def test_finds_nearest_neighbour_at_any_distance_excluding_self(
    spark, target_count, strip_cells
):
    cells = random.Random(target_count).sample(LATTICE, 500)
    targets = cells[:target_count]
    expected = [
        (
            *cell,
            *min(
                (
                    (distance(cell, target), name(target))
                    for target in targets
                    if target != cell
                ),
                default=(None, None),
            ),
        )
        for cell in cells
    ]
    result_df = find_nearest_neighbour(
        buildings(spark, cells), buildings(spark, targets), TEST_CITY, strip_cells
    )
    assert collect_sorted_rows(result_df, *CELL, "distance", "target") == sorted(
        expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((450, leaf) for leaf in range(300, 600)),
        (700, 700),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ] * 2
    symmetric_edges = [*edges, *((b, a) for a, b in edges)]
    roots = label_connected_components(
        sorted({a for a, _ in symmetric_edges}),
        lambda node: [b for a, b in symmetric_edges if a == node],
    )
    result_df = connected_components(
        create_small_df(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int"),
        "a",
        "b",
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
