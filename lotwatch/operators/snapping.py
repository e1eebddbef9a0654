"""Snap points to the nearest centre of two overlapping grids, matching exact decimal arithmetic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotwatch.functions.geo import POINT, Axes, grid_line_position
from lotwatch.functions.grid import CELL, Grid
from lotwatch.operators.frames import with_columns_no_pushdown

# Columns holding a point's candidate centre on each grid, in half-cell units.
PLAIN_CENTRE = ("plain_y", "plain_x")
SHIFTED_CENTRE = ("shifted_y", "shifted_x")

# Distances in degrees that differ by less than this are compared again as decimals. It is well
# above the float error of a distance, and so small that nearly all points skip the slow path.
TIE_TOLERANCE = 1e-11


def snap(
    points: DataFrame, grid: Grid, point_cols: Axes = POINT, into: Axes = CELL
) -> DataFrame:
    """Add the nearest candidate centre by Manhattan distance. Ties go to the plain grid.

    Coordinates must be valid latitudes and longitudes, or null.
    """
    return _choose_nearest_centre(
        with_candidate_centres(points, grid, point_cols),
        point_cols,
        grid.half_nanos,
        into,
    )


def with_candidate_centres(
    points: DataFrame, grid: Grid, point_cols: Axes = POINT
) -> DataFrame:
    """Add each point's candidate centres on the plain and shifted grids."""
    return _add_grid_centres(points, point_cols, grid.half_nanos, grid.rounding)


def snap_at_widths(
    points: DataFrame, widths: Sequence[str], rounding: str = "trunc"
) -> DataFrame:
    """Snap points at every width in a single pass, returning one row per point and ``grid_width``."""
    map_entries = ", ".join(
        f"'{width}', {Grid(width, rounding).half_nanos}L" for width in widths
    )
    exploded = points.selectExpr(
        "*", f"explode(map({map_entries})) AS (grid_width, _half)"
    )
    return _choose_nearest_centre(
        _add_grid_centres(exploded, POINT, "_half", rounding), POINT, "_half", CELL
    ).drop("_half")


def _add_grid_centres(
    points: DataFrame, point_cols: Axes, half_nanos: int | str, rounding: str
) -> DataFrame:
    """Add the ``PLAIN_CENTRE`` and ``SHIFTED_CENTRE`` columns.

    ``half_nanos`` is half the cell width in nanodegrees, as a literal or a column name.
    """

    def cell_index_sql(position: str) -> str:
        return (
            f"(({position}) DIV 4)"
            if rounding == "trunc"
            else f"shiftright({position}, 2)"
        )

    # Positions relative to the half-cell lines are in quarter cells; the shifted grid is offset by two.
    positions = {
        "_quarters_y": grid_line_position(point_cols[0], half_nanos),
        "_quarters_x": grid_line_position(point_cols[1], half_nanos),
    }
    centres = {}
    for position_col, plain_col, shifted_col in zip(
        positions, PLAIN_CENTRE, SHIFTED_CENTRE
    ):
        centres[plain_col] = expr(f"2 * {cell_index_sql(position_col)} + 1")
        centres[shifted_col] = expr(f"2 * {cell_index_sql(f'{position_col} + 2')}")
    # Blocking pushdown also stops Catalyst from compiling downstream expressions once per feed in a union.
    return (
        with_columns_no_pushdown(points, positions)
        .withColumns(centres)
        .drop(*positions)
    )


def _choose_nearest_centre(
    candidates: DataFrame, point_cols: Axes, half_nanos: int | str, into: Axes
) -> DataFrame:
    def float_distance_sql(centre_cols: Axes) -> str:
        return " + ".join(
            f"abs({cell} * ({half_nanos} / 1e9) - `{axis}`)"
            for cell, axis in zip(centre_cols, point_cols)
        )

    def decimal_distance_sql(centre_cols: Axes) -> str:
        # Spark casts a double to a decimal via its string representation.
        to_decimal = "try_cast({} AS DECIMAL(34, 24))".format
        deltas = (
            f"{to_decimal(f'{cell} * {half_nanos} * 1e-9BD')} - {to_decimal(f'`{axis}`')}"
            for cell, axis in zip(centre_cols, point_cols)
        )
        return " + ".join(f"abs({delta})" for delta in deltas)

    margin = (
        f"({float_distance_sql(SHIFTED_CENTRE)}) - ({float_distance_sql(PLAIN_CENTRE)})"
    )
    tie_break = f"{decimal_distance_sql(PLAIN_CENTRE)} <= {decimal_distance_sql(SHIFTED_CENTRE)}"
    nearest_centre = [
        expr(f"if(_plain_wins, {plain_col}, {shifted_col})")
        for plain_col, shifted_col in zip(PLAIN_CENTRE, SHIFTED_CENTRE)
    ]
    return (
        candidates.withColumn("_margin", expr(margin))
        .withColumn(
            "_plain_wins",
            expr(f"if(abs(_margin) > {TIE_TOLERANCE}, _margin > 0, {tie_break})"),
        )
        .withColumns(dict(zip(into, nearest_centre)))
        .drop("_margin", "_plain_wins", *PLAIN_CENTRE, *SHIFTED_CENTRE)
    )
