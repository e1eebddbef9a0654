"""Bounding boxes, distances and map tiles for coordinates in degrees."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright

EARTH_RADIUS_METRES = 6_371_000
NANODEGREES = 1_000_000_000

# A pair of column names: the north-south axis, then the east-west axis.
Axes = tuple[str, str]

# Coordinate columns added during cleaning, for a record's location and a ticket's mailing address.
POINT = ("point_lat", "point_lng")
MAILING_POINT = ("mailing_lat", "mailing_lng")


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (
            -90 <= self.south <= self.north <= 90
            and -180 <= self.west <= self.east <= 180
        ):
            raise ValueError(f"{self} is not an area on the globe.")

    def contains(self, lat: str, lng: str) -> Column:
        """Check whether the point is inside the box. Never true for a null or NaN coordinate."""
        return expr(
            f"`{lat}` >= {self.south}D AND `{lat}` <= {self.north}D "
            f"AND `{lng}` >= {self.west}D AND `{lng}` <= {self.east}D"
        )


GLOBE = Box(south=-90, north=90, west=-180, east=180)


def grid_line_position(coordinate: str, spacing: int | str) -> Column:
    """Return 2k if the coordinate is on grid line k, or 2k + 1 if it is between lines k and k + 1.

    ``spacing`` is the distance between lines in nanodegrees, as a number or a column name.

    Floating-point division would put about a third of the coordinates that lie exactly on a line,
    such as 42.3314, on the wrong side, so division is only used to find the nearest line. That line
    is reconstructed as the double its decimal form parses to. Since parsing preserves order,
    comparing the two doubles is equivalent to comparing the two decimals.
    """
    nearest_line = f"rint(`{coordinate}` * ({NANODEGREES} / {spacing}))"
    offset_sign = f"signum(`{coordinate}` - {nearest_line} * {spacing} / {NANODEGREES})"
    return expr(f"try_cast(2 * {nearest_line} + {offset_sign} AS BIGINT)")


def tile_index(coordinate: str, zoom: int) -> Column:
    """Return ``floor(coordinate * 10 ** zoom)`` with decimal semantics: 42.33 is in tile 4233 at zoom 2."""
    if not 0 <= zoom <= 9:
        raise ValueError(f"A zoom level runs from 0 to 9, not {zoom}.")
    return shiftright(grid_line_position(coordinate, NANODEGREES // 10**zoom), 1)


def haversine_metres(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the great-circle distance between two points, rounded to the nearest metre."""
    haversine = (
        f"pow(sin(radians(`{lat_b}` - `{lat_a}`) / 2), 2) + cos(radians(`{lat_a}`)) "
        f"* cos(radians(`{lat_b}`)) * pow(sin(radians(`{lng_b}` - `{lng_a}`) / 2), 2)"
    )
    # Clamp to 1: floating-point error can push the haversine of antipodal points just above it.
    central_angle = f"2 * asin(sqrt(if({haversine} > 1, 1D, {haversine})))"
    return expr(f"floor({EARTH_RADIUS_METRES} * {central_angle} + 0.5D)")
