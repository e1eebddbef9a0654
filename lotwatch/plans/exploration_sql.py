"""DuckDB reference queries for :mod:`lotwatch.plans.exploration`."""

from lotwatch.plans.inputs_sql import IN_BOX, WITH_STAGES

SOURCE_ROW_COUNTS = f"""{WITH_STAGES}
SELECT feed, count(record_id) AS raw_rows,
    count(*) FILTER (if(feed = 'violations', address LIKE '%(%,%)%', {IN_BOX})) AS clean_rows
FROM unnest(['violations', 'demolition_permits', 'service_calls', 'crimes']) feeds(feed)
LEFT JOIN records USING (feed) GROUP BY feed"""

MAILING_FREQUENCIES = f"""{WITH_STAGES}
SELECT column_name, column_value, count(*) AS row_count
FROM tickets UNPIVOT INCLUDE NULLS (
    column_value FOR column_name IN (mailing_state, mailing_city, mailing_zip_code))
GROUP BY ALL"""

VIOLATION_CODE_COUNTS = f"""{WITH_STAGES}
SELECT coalesce(violation_code, 'unknown') AS violation_code, count(*) AS row_count
FROM tickets GROUP BY 1"""

FEE_TOTALS_BY_CODE = f"""{WITH_STAGES}
SELECT coalesce(violation_code, 'unknown') AS violation_code, count(*) AS row_count,
    coalesce(sum(fine_amt), 0) AS fine_total, coalesce(sum(admin_fee), 0) AS admin_fee_total,
    coalesce(sum(state_fee), 0) AS state_fee_total, coalesce(sum(late_fee), 0) AS late_fee_total,
    coalesce(sum(clean_up_cost), 0) AS clean_up_total,
    coalesce(sum(judgment_amt), 0) AS judgment_total
FROM tickets GROUP BY 1"""

STREET_NUMBER_MEANS = f"""{WITH_STAGES}
SELECT violation_street_number, avg(judgment_amt) AS mean_judgment
FROM tickets GROUP BY 1 HAVING count(judgment_amt) > 5"""

TOP_STREET_NUMBERS = f"""
SELECT (row_number() OVER (
    ORDER BY mean_judgment DESC, violation_street_number NULLS FIRST))::INT AS place, *
FROM ({STREET_NUMBER_MEANS}) QUALIFY place <= 200"""

RATING_HISTOGRAM = f"""{WITH_STAGES}
SELECT rating, count(*) AS row_count FROM points WHERE rating IS NOT NULL GROUP BY rating"""

VIOLATIONS_PER_BUILDING = (
    f"{WITH_STAGES} SELECT building, violations_count FROM by_violations"
)

EXPLORATION_REPORT = f"""
SELECT 'source_row_counts' AS report, count(*) AS row_count FROM ({SOURCE_ROW_COUNTS})
UNION ALL SELECT 'mailing_frequencies', count(*) FROM ({MAILING_FREQUENCIES})
UNION ALL SELECT 'violation_code_counts', count(*) FROM ({VIOLATION_CODE_COUNTS})
UNION ALL SELECT 'top_street_numbers', count(*) FROM ({TOP_STREET_NUMBERS})
UNION ALL SELECT 'rating_histogram', count(*) FROM ({RATING_HISTOGRAM})
UNION ALL SELECT 'violations_per_building', count(*) FROM ({VIOLATIONS_PER_BUILDING})"""
