"""DuckDB reference queries for the jobs in :mod:`lotwatch.plans.maps` that do not use sampling."""

from lotwatch.plans.inputs_sql import COUNTS_PER_FEED, WITH_STAGES

PERMIT_LAYER = f"""{WITH_STAGES}
SELECT lat, lng, 7::DOUBLE AS radius, 'black' AS color
FROM points WHERE feed = 'demolition_permits'"""

DENSITY_TILES = f"""{WITH_STAGES},
zooms AS (SELECT zoom, (10 ** (15 - zoom))::BIGINT AS side FROM unnest([1, 2, 3]) levels(zoom))
SELECT zoom, py // side - (py % side < 0)::INT AS tile_y, px // side - (px % side < 0)::INT AS tile_x,
    {COUNTS_PER_FEED}, coalesce(sum(fine), 0) AS fine_sum
FROM incidents, zooms GROUP BY 1, 2, 3"""
