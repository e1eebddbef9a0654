"""Exact proximity queries over buildings, without pairwise joins.

Every input has one row per building, or per building and day. Spark partitions the map into tiles and
adds a halo to each: the few outside buildings that can affect its result. A task then processes the
tile with a vectorised kernel. A tile has a fixed number of cells, so its size is bounded regardless of
the number of records per building.

Rotated by 45 degrees, the centres of both grids form one square lattice ``(u, v)``, on which the
region within a Manhattan distance of ``radius`` cell widths is a square.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lead

from lotwatch.city import City
from lotwatch.cluster import checkpointed
from lotwatch.functions.grid import CELL
from lotwatch.operators import kernels
from lotwatch.operators.components import connected_components

# A tile or strip has about 250,000 cells, which a task processes in about a second.
TILE_SIDE = 512
STRIP_CELLS = 250_000

# Use smaller tiles when the input has one row per cell and day.
DATED_TILE_SIDE = 64

_TILE = ("tile_u", "tile_v")
_TILE_COLUMNS = (*_TILE, "u", "v", "at_home", "on_seam")


def sum_within_radius(
    buildings: DataFrame,
    measures: Sequence[str],
    radius: int,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add ``<measure>_around``, the sum of each count within ``radius``, including the building itself."""
    tiles = _replicate_to_tiles(buildings, radius, tile_side)
    added_schema = ", ".join(f"{name}_around bigint" for name in measures)
    return _apply_per_tile(
        tiles, added_schema, kernels.sum_surroundings, measures, radius
    ).drop(*_TILE_COLUMNS)


def count_before_and_after(
    sites: DataFrame,
    events: DataFrame,
    radius: int,
    ring_radius: int,
    days: int,
    tile_side: int = DATED_TILE_SIDE,
) -> DataFrame:
    """Count events in the ``days`` before and after each site (a cell and a ``day``), excluding the day itself.

    ``events`` has a ``count`` per cell and ``day``. ``near_before`` and ``near_after`` sum the events within
    ``radius``. ``ring_before`` and ``ring_after`` sum those beyond it but within ``ring_radius``.
    """
    if ring_radius < radius:
        raise ValueError("The ring cannot end inside the near zone.")
    tiled_sites = checkpointed(
        _replicate_to_tiles(
            sites.selectExpr(*CELL, "day", "0L AS count", "true AS is_site"),
            0,
            tile_side,
        )
    )
    tiled_events = _replicate_to_tiles(
        events.selectExpr(*CELL, "day", "count", "false AS is_site"),
        ring_radius,
        tile_side,
    )
    tiles = tiled_sites.unionByName(
        tiled_events.join(
            tiled_sites.select(*_TILE).distinct(), list(_TILE), "left_semi"
        )
    )
    added_schema = (
        "near_before bigint, near_after bigint, ring_before bigint, ring_after bigint"
    )
    site_counts = _apply_per_tile(
        tiles, added_schema, kernels.count_before_and_after, radius, ring_radius, days
    )
    return site_counts.drop("count", "is_site", *_TILE_COLUMNS)


def find_connected_areas(
    buildings: DataFrame, radius: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Add an ``area`` label to rows that have a cell, a ``building`` name and an ``is_core`` flag.

    An area is a connected component of core buildings linked within ``radius``, labelled with its smallest
    building name. A non-core building gets the smallest area label within ``radius``, or null if there is none.
    Components are first resolved per tile, so only those crossing tile boundaries need iterative merging.
    """
    tiles = _replicate_to_tiles(buildings, radius, tile_side).filter(
        "at_home OR is_core"
    )
    local_components = checkpointed(
        _apply_per_tile(tiles, "piece string", kernels.label_pieces, radius)
    )

    # A core building replicated to several tiles links its local components across those tiles.
    cell_window = Window.partitionBy(*CELL)
    boundary_edges = local_components.filter("on_seam AND is_core").select(
        "piece", F.min("piece").over(cell_window).alias("other")
    )
    roots = connected_components(boundary_edges, "piece", "other").withColumnRenamed(
        "node", "piece"
    )

    memberships = local_components.filter("at_home AND piece IS NOT NULL").join(
        roots, "piece", "left"
    )
    assigned_df = memberships.groupBy(*buildings.columns).agg(
        F.min(coalesce("root", "piece")).alias("area")
    )
    return assigned_df.unionByName(
        local_components.filter("piece IS NULL").selectExpr(
            *buildings.columns, "piece AS area"
        )
    )


def find_nearest_neighbour(
    cells: DataFrame, targets: DataFrame, city: City, strip_cells: int = STRIP_CELLS
) -> DataFrame:
    """Return the name of each cell's nearest ``target``, excluding itself, and the ``distance`` in half cells.

    The search distance is unbounded, and ties go to the smallest name. The bounding box is partitioned
    into north-south strips. Of the targets outside a strip, only the closest per row and side can be a
    nearest neighbour, so each target is replicated only as far as the adjacent targets in its row.
    """
    box, half_cell = city.box, float(city.grid.half)
    strip_width = max(1, int(strip_cells / ((box.north - box.south) / half_cell + 1)))
    # A cell centre can be up to 1.5 cells from its point, so it may fall outside the bounding box.
    west = int(box.west / half_cell) - 4
    east = int(box.east / half_cell) + 4

    row_window = Window.partitionBy("cell_y").orderBy("cell_x")
    candidates = targets.select(
        *CELL,
        city.grid.name().alias("target"),
        lag("cell_x", default=west).over(row_window).alias("before"),
        lead("cell_x", default=east).over(row_window).alias("after"),
    ).selectExpr(
        *CELL,
        "target",
        f"explode(sequence(floor(before / {strip_width}), floor(after / {strip_width}))) AS strip",
    )
    queries = cells.selectExpr(
        *CELL,
        "CAST(NULL AS STRING) AS target",
        f"floor(cell_x / {strip_width}) AS strip",
    )
    schema = "cell_y bigint, cell_x bigint, target string, distance bigint"
    return (
        queries.unionByName(candidates)
        .groupBy("strip")
        .applyInArrow(kernels.find_nearest, schema)
    )


def _apply_per_tile(
    tiles: DataFrame,
    added_schema: str,
    kernel: Callable[..., pa.Table],
    *kernel_args: object,
) -> DataFrame:
    schema = f"{tiles.schema.toDDL()}, {added_schema}"
    return tiles.groupBy(*_TILE).applyInArrow(
        lambda tile: kernel(tile, *kernel_args), schema
    )


def _replicate_to_tiles(buildings: DataFrame, radius: int, tile_side: int) -> DataFrame:
    """Assign each building to its home tile and replicate it to every other tile within ``radius``."""
    first_tile = {axis: f"floor(({axis} - {radius}) / {tile_side})" for axis in "uv"}
    last_tile = {axis: f"floor(({axis} + {radius}) / {tile_side})" for axis in "uv"}
    return (
        buildings.selectExpr(
            "*",
            "shiftright(cell_y + cell_x, 1) AS u",
            "shiftright(cell_y - cell_x, 1) AS v",
        )
        .selectExpr(
            "*", f"explode(sequence({first_tile['u']}, {last_tile['u']})) AS tile_u"
        )
        .selectExpr(
            "*", f"explode(sequence({first_tile['v']}, {last_tile['v']})) AS tile_v"
        )
        .selectExpr(
            "*",
            f"tile_u = floor(u / {tile_side}) AND tile_v = floor(v / {tile_side}) AS at_home",
            f"{first_tile['u']} < {last_tile['u']} OR {first_tile['v']} < {last_tile['v']} AS on_seam",
        )
    )
