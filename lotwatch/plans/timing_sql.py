"""DuckDB SQL equivalents of the queries in :mod:`lotwatch.plans.timing`."""

from lotwatch.plans.inputs_sql import WITH_STAGES

# ``y`` and ``x`` are in units of 1e-5 degrees.
_WITH_DATES = f"""{WITH_STAGES},
dated AS MATERIALIZED (
    SELECT feed, building, y // 10000000000 AS y, x // 10000000000 AS x, event_time::DATE AS day
    FROM incidents WHERE event_time::DATE != DATE '1970-01-01'),
permitted AS (
    SELECT building, y, x, min(day) AS permit_date FROM dated WHERE feed = 'demolition_permits' GROUP BY ALL)"""

TIME_TO_DEMOLITION = f"""{_WITH_DATES},
ticketed AS (SELECT building, min(day) AS start FROM dated WHERE feed = 'violations' GROUP BY ALL),
durations AS (
    SELECT permit_date, coalesce(
        permit_date, (SELECT max(day) FROM dated WHERE feed IN ('violations', 'demolition_permits'))) - start AS days
    FROM ticketed LEFT JOIN permitted USING (building) WHERE permit_date IS NULL OR permit_date >= start),
steps AS (
    SELECT days::INT AS days, (sum(count(*)) OVER (ORDER BY days DESC))::BIGINT AS at_risk,
        count(permit_date) AS demolished, count(*) - count(permit_date) AS censored
    FROM durations GROUP BY days)
SELECT *, product(1 - demolished / at_risk) OVER (ORDER BY days) AS survival FROM steps"""

CRIME_AFTER_DEMOLITION = f"""{_WITH_DATES},
offences AS (SELECT * FROM dated WHERE feed = 'crimes'),
pairs AS (
    SELECT a.building, permit_date, abs(a.y - b.y) + abs(a.x - b.x) AS distance, b.day - permit_date AS delay
    FROM permitted a LEFT JOIN offences b ON b.x BETWEEN a.x - 100 AND a.x + 100)
SELECT building, permit_date,
    count(*) FILTER (distance <= 50 AND delay BETWEEN -180 AND -1) AS near_before,
    count(*) FILTER (distance <= 50 AND delay BETWEEN 1 AND 180) AS near_after,
    count(*) FILTER (distance BETWEEN 51 AND 100 AND delay BETWEEN -180 AND -1) AS ring_before,
    count(*) FILTER (distance BETWEEN 51 AND 100 AND delay BETWEEN 1 AND 180) AS ring_after,
    coalesce(permit_date BETWEEN (SELECT min(day) + 180 FROM offences) AND (SELECT max(day) - 180 FROM offences),
        false) AS fully_observed
FROM pairs GROUP BY building, permit_date"""
