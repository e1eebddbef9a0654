"""DuckDB reference queries that fully recompute the results of :mod:`lotwatch.plans.maintenance`."""

from lotwatch.feeds import FEEDS
from lotwatch.plans.files_sql import WITH_DELIVERIES
from lotwatch.plans.inputs_sql import WITH_STAGES, build_stage_ctes

_WITH_COMBINED = f"{WITH_DELIVERIES}, " + ", ".join(
    f"combined_{feed.name} AS (FROM {feed.name} UNION ALL BY NAME FROM delivered_{feed.name})"
    for feed in FEEDS
)

CURRENT_TICKETS = f"""{_WITH_COMBINED}
SELECT ticket_id, recorded_at, judgment_amt, fine_amt, payment_status, violation_address
FROM combined_violations WHERE ticket_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY ticket_id ORDER BY
    recorded_at DESC NULLS LAST, judgment_amt DESC NULLS LAST, fine_amt DESC NULLS LAST,
    payment_status DESC NULLS LAST, violation_address DESC NULLS LAST)"""

REFRESHED_BUILDING_FEATURES = f"""{_WITH_COMBINED},
baseline AS (WITH {build_stage_ctes()} SELECT building FROM features),
touched AS (WITH {build_stage_ctes("delivered_")} SELECT building FROM incidents),
refreshed AS (WITH {build_stage_ctes("combined_")} SELECT * FROM features)
SELECT *, CASE WHEN building NOT IN (FROM baseline) THEN 'new'
    WHEN building IN (FROM touched) THEN 'updated' ELSE 'same' END AS change_kind
FROM refreshed"""

PUBLISHED_INCIDENT_COUNTS = f"""{WITH_STAGES}
SELECT feed, year(event_time)::INT AS event_year, count(*) AS row_count,
    count(DISTINCT building) AS buildings
FROM incidents GROUP BY 1, 2"""
