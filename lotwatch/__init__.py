"""Building-level analytics over a city's geotagged incident feeds, on Apache Spark."""

from lotwatch.city import CITY, City
from lotwatch.feeds import CALLS, CRIMES, FEEDS, PERMITS, VIOLATIONS, Feed
from lotwatch.functions.geo import Box
from lotwatch.functions.grid import Grid

__all__ = [
    "CALLS",
    "CITY",
    "CRIMES",
    "FEEDS",
    "PERMITS",
    "VIOLATIONS",
    "Box",
    "City",
    "Feed",
    "Grid",
]
