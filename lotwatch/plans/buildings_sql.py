"""DuckDB reference queries for :mod:`lotwatch.plans.buildings`."""

from lotwatch.plans.inputs_sql import (
    BUILDING_NAME,
    COUNTS_PER_FEED,
    IN_BOX,
    WITH_STAGES,
    build_feature_ctes,
    snap_to_grid_sql,
)

BUILDING_FEATURES = f"{WITH_STAGES} SELECT * FROM features"
BUILDING_FINES = f"{WITH_STAGES} SELECT * FROM by_violations"
BUILDING_CALLS = f"{WITH_STAGES} SELECT * FROM by_calls"
BUILDING_PERMITS = f"{WITH_STAGES} SELECT * FROM by_permits"
BUILDING_CRIMES = f"{WITH_STAGES} SELECT * FROM by_crimes"

FEATURES_AS_OF = f"""{WITH_STAGES},
known AS (
    SELECT * FROM incidents
    WHERE feed = 'demolition_permits' AND event_time >= '2024-01-01'
        OR feed != 'demolition_permits' AND event_time < '2024-01-01' AND recorded_at < '2024-01-01')
SELECT * FROM (WITH {build_feature_ctes("known")} SELECT * FROM features)
WHERE violations_count > 0 AND building NOT IN (
    SELECT building FROM incidents WHERE feed = 'demolition_permits' AND event_time < '2024-01-01')"""

BUILDING_KEYS = f"""{WITH_STAGES}
SELECT feed, record_id, building, building_lat, building_lng FROM incidents"""

NEAREST_CENTRE_KEYS = f"""{WITH_STAGES},
keyed AS (SELECT feed, record_id, lat, lng, building FROM incidents)
SELECT feed, record_id, building, {BUILDING_NAME} AS nearest_building
FROM {snap_to_grid_sql("keyed", floor=True)}"""

BUILDING_SOURCE_COUNTS = f"""{WITH_STAGES}
SELECT building, {COUNTS_PER_FEED},
    bool_or(feed IN ('violations', 'demolition_permits')) AS in_study
FROM incidents GROUP BY building"""

GRID_WIDTH_SWEEP = f"""{WITH_STAGES},
widths AS (SELECT unnest(['0.00005', '0.0001', '0.0002', '0.0005', '0.001']) AS grid_width),
centres AS (
    SELECT grid_width, {COUNTS_PER_FEED} FROM {snap_to_grid_sql("points, widths", "grid_width")}
    GROUP BY grid_width, y, x HAVING violations_count + demolition_count > 0)
SELECT grid_width, count(violations_count) AS buildings,
    count(*) FILTER (demolition_count > 0) AS demolished,
    count(*) FILTER (demolition_count > 0 AND violations_count > 0) AS demolished_with_violation,
    coalesce(sum(calls_count), 0)::BIGINT AS matched_calls,
    coalesce(sum(crimes_count), 0)::BIGINT AS matched_crimes
FROM widths LEFT JOIN centres USING (grid_width) GROUP BY grid_width"""

SCATTERED_ADDRESSES = f"""{WITH_STAGES},
in_box AS MATERIALIZED (SELECT * FROM tickets WHERE {IN_BOX}),
placed AS (
    SELECT violation_street_number AS street_number,
        upper(trim(violation_street_name, ' ')) AS street_name, y, x, count(*) AS tickets
    FROM {snap_to_grid_sql("in_box")} WHERE street_number > 0 AND street_name != '' GROUP BY ALL)
SELECT street_number, street_name, count(*) AS buildings, sum(tickets)::BIGINT AS violations_count,
    violations_count - max(tickets) AS stray_violations
FROM placed GROUP BY 1, 2 HAVING buildings > 1"""

OWNER_DISTANCE = f"""{WITH_STAGES},
in_box AS MATERIALIZED (SELECT * FROM tickets WHERE {IN_BOX}),
distances AS (
    SELECT {BUILDING_NAME} AS building,
        CASE WHEN abs(mailing_lat) <= 90 AND abs(mailing_lng) <= 180 THEN
            round(2 * 6371000 * asin(least(1, sqrt(
                sin(radians(mailing_lat - lat) / 2) ** 2 + cos(radians(lat))
                * cos(radians(mailing_lat)) * sin(radians(mailing_lng - lng) / 2) ** 2))))::BIGINT
        END AS metres
    FROM {snap_to_grid_sql("in_box")})
SELECT building, count(*) AS violations_count, count(metres) AS measured_count,
    count(*) FILTER (metres > 1000) AS absentee_count,
    avg(metres) AS mean_metres, max(metres) AS max_metres
FROM distances GROUP BY building"""

RECOVER_TICKET_BUILDINGS = f"""{WITH_STAGES},
addressed AS (
    SELECT ticket_id, lat, lng,
        nullif(violation_street_number, 0) || ' ' || nullif(lower(trim(violation_street_name, ' ')), '') AS address
    FROM all_tickets),
sited AS (
    SELECT ticket_id, address, {BUILDING_NAME} AS own FROM {snap_to_grid_sql(f"(FROM addressed WHERE {IN_BOX})")}
    UNION ALL SELECT ticket_id, address, NULL FROM addressed WHERE ({IN_BOX}) IS NOT TRUE),
judged AS (
    SELECT *, own IS NOT NULL AND NOT at_fallback AS located FROM (
        SELECT *, own IS NOT NULL AND count(DISTINCT address) OVER (PARTITION BY own) > 20 AS at_fallback FROM sited)),
votes AS (SELECT address, own, count(*) AS votes FROM judged WHERE located GROUP BY ALL),
majorities AS (SELECT address, own AS majority FROM votes QUALIFY votes > sum(votes) OVER (PARTITION BY address) / 2)
SELECT ticket_id, at_fallback,
    CASE WHEN located THEN 'located' WHEN majority IS NOT NULL THEN 'recovered'
        WHEN address IN (SELECT address FROM votes) THEN 'ambiguous' ELSE 'unmatched' END AS status,
    if(located, own, majority) AS building
FROM judged LEFT JOIN majorities USING (address)"""
