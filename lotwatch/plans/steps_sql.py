"""DuckDB SQL equivalents of the queries in :mod:`lotwatch.plans.steps` that do not use sampling."""

from lotwatch.plans.inputs_sql import WITH_STAGES, degrees

_POINT_COLUMNS = "feed, record_id, lat AS point_lat, lng AS point_lng"

TICKETS_WITHOUT_OWNER = """
SELECT * EXCLUDE (description, mailing_address, mailing_city, mailing_state, mailing_zip_code)
FROM violations"""

RECORD_TIMES = (
    f"{WITH_STAGES} SELECT feed, record_id, event_time, recorded_at FROM records"
)

TICKET_CODES = f"""{WITH_STAGES}
SELECT ticket_id, coalesce(violation_code, 'unknown') AS violation_code FROM tickets"""

TICKET_AMOUNTS = f"""{WITH_STAGES}
SELECT ticket_id, fine_amt, admin_fee, state_fee, late_fee, clean_up_cost, judgment_amt
FROM all_tickets"""

TICKET_BALANCES = f"""{WITH_STAGES}
SELECT ticket_id, judgment_amt,
    list_sum([0, fine_amt, admin_fee, state_fee, late_fee, clean_up_cost]) AS charges,
    judgment_amt - charges AS unexplained
FROM all_tickets"""

PAYMENT_STATUSES = f"""{WITH_STAGES}
SELECT payment_status, count(*) AS row_count,
    count(*) FILTER (judgment_amt > (SELECT avg(judgment_amt) FROM tickets)) AS above_mean
FROM tickets GROUP BY payment_status"""

CALL_NUMBERS = f"{WITH_STAGES} SELECT call_id, lat, lng, rating FROM calls"

CALLS_WITH_ANY_NUMBER = f"{CALL_NUMBERS} WHERE coalesce(lat, lng, rating) IS NOT NULL"

GEOTAGGED_ADDRESSES = f"""{WITH_STAGES}
SELECT feed, record_id, address FROM records WHERE address LIKE '%(%,%)%'"""

ADDRESS_POINTS = f"""{WITH_STAGES}
SELECT {_POINT_COLUMNS} FROM records WHERE feed IN ('violations', 'demolition_permits')"""

POINTS_IN_BOX = f"{WITH_STAGES} SELECT {_POINT_COLUMNS} FROM points"

GRID_CANDIDATES = f"""{WITH_STAGES}
SELECT {_POINT_COLUMNS}, {degrees("y0")} AS plain_lat, {degrees("x0")} AS plain_lng,
    {degrees("y1")} AS shifted_lat, {degrees("x1")} AS shifted_lng
FROM incidents"""

SNAPPED_POINTS = (
    f"{WITH_STAGES} SELECT {_POINT_COLUMNS}, building_lat, building_lng FROM incidents"
)

STUDY_BUILDINGS = f"""{WITH_STAGES}
SELECT building, building_lat, building_lng, demolition_count, violations_count FROM joined"""

BUILDING_LABELS = f"""{WITH_STAGES}
SELECT building, coalesce(demolition_count, 0) AS demolition_count, label
FROM features LEFT JOIN by_permits USING (building)"""

UNFILLED_FEATURES = (
    f"{WITH_STAGES} SELECT * EXCLUDE (demolition_count), demolition_count FROM joined"
)

FEATURES_OF_ALL_BUILDINGS = f"""{WITH_STAGES},
everything AS (
    SELECT * FROM (SELECT DISTINCT building, building_lat, building_lng FROM incidents)
    NATURAL LEFT JOIN by_violations NATURAL LEFT JOIN by_calls NATURAL LEFT JOIN by_crimes)
SELECT building, coalesce(COLUMNS(* EXCLUDE (building)), 0) FROM everything"""
