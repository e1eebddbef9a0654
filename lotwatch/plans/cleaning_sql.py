"""DuckDB reference queries for :mod:`lotwatch.plans.cleaning`."""

from lotwatch.plans.inputs_sql import IN_BOX, WITH_STAGES

CLEAN_VIOLATIONS = f"""{WITH_STAGES}
SELECT ticket_id, violation_code, fine_amt, admin_fee, state_fee, late_fee, clean_up_cost,
    judgment_amt, lat AS violation_lat, lng AS violation_lng, mailing_lat, mailing_lng
FROM tickets"""

CLEAN_PERMITS = f"""{WITH_STAGES}
SELECT permit_id, building_use, contractor, lat AS site_lat, lng AS site_lng
FROM permits WHERE {IN_BOX}"""

CLEAN_CALLS = f"""{WITH_STAGES}
SELECT call_id, issue_type, lat, lng, rating FROM calls WHERE {IN_BOX}"""

CLEAN_CRIMES = f"""
SELECT incident_id, category, lat, lon FROM (SELECT *, lon AS lng FROM crimes) WHERE {IN_BOX}"""
