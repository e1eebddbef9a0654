"""The study area and the grid that divides it into buildings."""

from dataclasses import dataclass

from lotwatch.functions.geo import Box
from lotwatch.functions.grid import Grid


@dataclass(frozen=True)
class City:
    """A study area. Records outside ``box`` are excluded, and each ``grid`` cell represents one building."""

    box: Box
    grid: Grid


# The default city limits in degrees, with grid cells about 11 metres wide.
CITY = City(Box(south=42.257, north=42.453, west=-83.308, east=-82.896), Grid("0.0001"))
