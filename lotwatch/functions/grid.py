"""Two overlapping grids whose cell centres represent buildings.

The second grid is offset from the first by half a cell on both axes, so every centre is an integer
number of half cells from the origin. Jobs shuffle these two indices, ``cell_y`` and ``cell_x``, and
convert them to degrees and a building name only for output.
"""

import re
from dataclasses import dataclass
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftleft, shiftright

from lotwatch.functions.geo import NANODEGREES, Axes

CELL = ("cell_y", "cell_x")
BUILDING = ("building", "building_lat", "building_lng")


@dataclass(frozen=True)
class Grid:
    """A grid of cells ``width`` degrees wide. The width is a string to avoid floating-point error.

    ``trunc`` assigns a point to a cell by truncating toward zero. It defines the standard building
    names, although for negative coordinates it returns the centre of the next higher cell. ``floor``
    returns the true nearest centre.
    """

    width: str
    rounding: Literal["trunc", "floor"] = "trunc"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[0-9]+(\.[0-9]{1,6})?", self.width) or not self.half:
            raise ValueError(
                f"A grid width is a positive number with at most six decimals, not {self.width!r}."
            )
        if self.rounding not in ("trunc", "floor"):
            raise ValueError(f"Rounding is 'trunc' or 'floor', not {self.rounding!r}.")

    @property
    def half(self) -> Decimal:
        """Half the cell width, in degrees."""
        return (Decimal(self.width) / 2).normalize()

    @property
    def half_nanos(self) -> int:
        """Half the cell width, in nanodegrees."""
        return int(self.half * NANODEGREES)

    def cells_within(self, degrees: str) -> int:
        """Return the number of whole cell widths that fit in a distance."""
        if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", degrees):
            raise ValueError(
                f"A distance is an unsigned number of degrees, not {degrees!r}."
            )
        return int(Decimal(degrees) // Decimal(self.width))

    def degrees(self, half_cells: str) -> Column:
        """Convert a column from half-cell units to degrees."""
        return expr(f"`{half_cells}` * {self.half_nanos}L / {NANODEGREES}")

    def name(self, cell: Axes = CELL) -> Column:
        """The building's name, its centre in fixed decimals: ``[(42.33140,-83.04570)]``."""
        lat, lng = (f"try_cast(`{axis}` * {self.half:f}BD AS STRING)" for axis in cell)
        return expr(f"concat('[(', {lat}, ',', {lng}, ')]')")

    def building_columns(self) -> dict[str, Column]:
        """Return the ``BUILDING`` columns (name and centre coordinates) for ``withColumns``."""
        return dict(zip(BUILDING, (self.name(), *map(self.degrees, CELL))))


def pack_cell_key() -> Column:
    """Pack both cell indices into one bigint, for sketches that take a single key."""
    return expr("shiftleft(cell_y, 32) | (cell_x & 4294967295)")


def unpack_cell_key(key: str) -> dict[str, Column]:
    """Unpack a key from :func:`pack_cell_key` into cell index columns for ``withColumns``."""
    return {"cell_y": shiftright(key, 32), "cell_x": shiftright(shiftleft(key, 32), 32)}
