"""DuckDB reference queries for the output of :mod:`lotwatch.streaming.jobs` after all input is processed."""

from lotwatch.plans.files_sql import WITH_DELIVERIES
from lotwatch.plans.inputs_sql import (
    BUILDING_NAME,
    IN_BOX,
    WITH_STAGES,
    snap_to_grid_sql,
    build_stage_ctes,
)

INGESTED_RECORDS = f"""{WITH_DELIVERIES}, {build_stage_ctes("delivered_")},
located AS MATERIALIZED (
    SELECT * FROM (
        SELECT file_id, 'violations' AS feed, ticket_id AS record_id, lat, lng FROM tickets
        UNION ALL SELECT file_id, 'demolition_permits', permit_id, lat, lng FROM permits
        UNION ALL SELECT file_id, 'service_calls', call_id, lat, lng FROM calls
        UNION ALL SELECT file_id, 'crimes', incident_id, lat, lon FROM delivered_crimes)
    WHERE {IN_BOX})
SELECT file_id, feed, record_id, {BUILDING_NAME} AS building FROM {snap_to_grid_sql("located")}"""

ENRICHED_CALLS = f"""{WITH_STAGES}
SELECT record_id AS call_id, building, rating, coalesce(violations_count, 0) AS violations_count,
    coalesce(fine_sum, 0) AS fine_sum, coalesce(label = 1, false) AS has_permit
FROM incidents LEFT JOIN features USING (building) WHERE feed = 'service_calls'"""

WEEKLY_CRIME_DENSITY = f"""{WITH_STAGES},
dated AS (
    SELECT *, 10000000000000 AS side FROM incidents WHERE feed = 'crimes' AND event_time IS NOT NULL)
SELECT date_trunc('week', event_time)::DATE AS week_start,
    py // side - (py % side < 0)::INT AS tile_y, px // side - (px % side < 0)::INT AS tile_x,
    count(*) AS crimes_count
FROM dated GROUP BY 1, 2, 3"""

REPEAT_VIOLATIONS = f"""{WITH_STAGES},
gaps AS (
    SELECT building, record_id, event_time, event_time > INTERVAL 720 HOURS
        + lag(event_time) OVER (PARTITION BY building ORDER BY event_time) AS after_gap
    FROM incidents WHERE feed = 'violations' AND event_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY building ORDER BY event_time) AS episode
    FROM gaps)
SELECT building, min(event_time) AS first_issued_at, max(event_time) AS last_issued_at,
    count(DISTINCT record_id) AS tickets
FROM numbered GROUP BY building, episode HAVING count(DISTINCT record_id) >= 3"""
