"""DuckDB reference queries for :mod:`lotwatch.plans.quality`."""

from lotwatch.feeds import FEEDS
from lotwatch.plans.inputs_sql import IN_BOX, WITH_STAGES, parse_coordinate_sql

REJECTED_RECORDS = f"""{WITH_STAGES}
SELECT feed, record_id, CASE
    WHEN feed IN ('violations', 'demolition_permits') AND coalesce(address, '') NOT LIKE '%(%,%)%'
        THEN 'no_geotag'
    WHEN lat IS NULL OR lng IS NULL OR isnan(lat) OR isnan(lng) THEN 'no_point'
    ELSE 'outside_box' END AS reason
FROM records WHERE ({IN_BOX}) IS NOT TRUE"""

UNREADABLE_VALUES = rf"""
WITH texts AS (
    SELECT 'violations' AS feed, ticket_id AS record_id, column_name, raw_text
    FROM violations UNPIVOT (raw_text FOR column_name IN (
        fine_amt, admin_fee, state_fee, late_fee, clean_up_cost, judgment_amt,
        violation_address, mailing_address))
    UNION ALL
    SELECT 'demolition_permits', permit_id, 'site_location', site_location FROM demolition_permits)
SELECT * FROM texts WHERE CASE
    WHEN column_name IN ('violation_address', 'mailing_address', 'site_location')
    THEN regexp_matches(raw_text, '\([^\r\n]*\)')
        AND ({parse_coordinate_sql("raw_text", 1)} IS NULL OR {parse_coordinate_sql("raw_text", 2)} IS NULL)
    ELSE contains(regexp_extract(raw_text, '[0-9]+([,.][0-9]+)?'), ',') END"""

REPEATED_RECORDS = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS feed, count(DISTINCT {feed.record_id}) AS records,
        count(*) - records AS further_versions,
        (SELECT count(*) FROM {feed.name}) - count(*) AS exact_copies
    FROM (SELECT DISTINCT * FROM {feed.name})""" for feed in FEEDS
)

ENTRY_DELAYS = f"""{WITH_STAGES}
SELECT feed, floor((recorded_at::DATE - event_time::DATE) / 7)::BIGINT AS weeks_late,
    count(*) AS row_count
FROM records GROUP BY 1, 2"""
