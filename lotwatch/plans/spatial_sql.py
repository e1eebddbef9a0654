"""Brute-force DuckDB SQL equivalents of the queries in :mod:`lotwatch.plans.spatial`."""

from lotwatch.plans.inputs_sql import COUNTS_PER_FEED, WITH_STAGES

# ``y`` and ``x`` are in units of 1e-5 degrees.
_WITH_SITES = f"""{WITH_STAGES},
sites AS MATERIALIZED (
    SELECT building, y // 10000000000 AS y, x // 10000000000 AS x, {COUNTS_PER_FEED}
    FROM incidents GROUP BY 1, 2, 3),
studied AS (SELECT * FROM sites WHERE violations_count + demolition_count > 0),
demolished AS (SELECT * FROM sites WHERE demolition_count > 0)"""

_DISTANCE = "abs(a.y - b.y) + abs(a.x - b.x)"


def _within_distance_sql(distance: int) -> str:
    return f"b.x BETWEEN a.x - {distance} AND a.x + {distance} AND {_DISTANCE} <= {distance}"


def _build_cluster_ctes(sites_table: str, distance: int) -> str:
    return f"""
    links AS MATERIALIZED (
        SELECT a.building, b.building AS other FROM {sites_table} a JOIN {sites_table} b ON {_within_distance_sql(distance)}),
    reached(building, other) AS (
        FROM links UNION
        SELECT reached.building, links.other FROM reached JOIN links ON reached.other = links.building),
    areas AS (SELECT building, min(other) AS area FROM reached GROUP BY building)"""


NEIGHBOURHOOD_COUNTS = f"""{_WITH_SITES},
pairs AS (
    SELECT a.building, b.* EXCLUDE (building)
    FROM studied a JOIN sites b ON {_within_distance_sql(50)} AND a.building != b.building)
SELECT building, count(pairs.y) AS neighbours,
    count(*) FILTER (pairs.demolition_count > 0) AS near_demolished,
    coalesce(sum(pairs.violations_count), 0)::BIGINT AS near_violations,
    coalesce(sum(pairs.calls_count), 0)::BIGINT AS near_calls,
    coalesce(sum(pairs.crimes_count), 0)::BIGINT AS near_crimes
FROM studied LEFT JOIN pairs USING (building) GROUP BY building"""

NEAREST_DEMOLITION = f"""{_WITH_SITES},
nearest AS (
    SELECT a.building, min({{distance: {_DISTANCE}, name: b.building}}) AS best
    FROM studied a JOIN demolished b ON a.building != b.building GROUP BY a.building)
SELECT building, best.name AS nearest_demolished, best.distance / 1e5 AS distance_degrees
FROM studied LEFT JOIN nearest USING (building)"""

DEMOLITION_CLUSTERS = f"""{_WITH_SITES}, {_build_cluster_ctes("demolished", 20)}
SELECT building, area AS cluster_id, count(*) OVER (PARTITION BY area) AS cluster_buildings,
    (sum(demolition_count) OVER (PARTITION BY area))::BIGINT AS cluster_permits
FROM demolished JOIN areas USING (building)"""

CRIME_HOTSPOTS = f"""{_WITH_SITES},
scenes AS (SELECT * FROM sites WHERE crimes_count > 0),
rated AS MATERIALIZED (
    SELECT a.building, a.y, a.x, a.crimes_count, sum(b.crimes_count) >= 40 AS is_core
    FROM scenes a JOIN scenes b ON {_within_distance_sql(30)} GROUP BY 1, 2, 3, 4),
cores AS (SELECT * FROM rated WHERE is_core), {_build_cluster_ctes("cores", 30)},
attached AS (
    SELECT a.building, min(area) AS hotspot
    FROM rated a JOIN cores b ON {_within_distance_sql(30)} JOIN areas ON areas.building = b.building GROUP BY 1)
SELECT building, crimes_count, is_core, hotspot FROM rated LEFT JOIN attached USING (building)"""
