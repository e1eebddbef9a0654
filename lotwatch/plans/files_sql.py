"""DuckDB reference queries for :mod:`lotwatch.plans.files`, run against an archive of deliveries."""

from lotwatch.feeds import FEEDS, Feed
from lotwatch.plans.inputs_sql import parse_number_sql, build_stage_ctes

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# ``lines`` has one row per header (line 1) or record, with a list of its unquoted fields.
_LINES_CTES = r"""
texts AS (
    SELECT file_id, feed, list_filter(
        list_transform(regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+\n?'),
            lambda line: regexp_replace(line, '\r?\n$', '')),
        lambda line: line != '') AS found
    FROM export_files),
lines AS (
    SELECT file_id, feed, line_no, line, list_transform(
        if(feed = 'demolition_permits',
            regexp_extract_all(line || chr(9), '((?:"[^"]*"|[^"\t])*)\t', 1),
            regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM (SELECT *, unnest(found) AS line, generate_subscripts(found, 1) AS line_no FROM texts))"""


def _try_cast_sql(text: str, kind: str) -> str:
    if kind == "string":
        return text
    if kind == "double":
        return parse_number_sql(text)
    pattern, kind = (
        (_TIMESTAMP_PATTERN, "timestamp")
        if kind == "timestamp_ntz"
        else ("[+-]?[0-9]+", kind)
    )
    return (
        f"try_cast(if(regexp_full_match({text}, '{pattern}'), {text}, NULL) AS {kind})"
    )


def _build_delivery_cte(feed: Feed) -> str:
    columns = enumerate(feed.columns.items(), 1)
    select_list = ", ".join(
        f"{_try_cast_sql(f'fields[{index}]', dtype)} AS {name}"
        for index, (name, dtype) in columns
    )
    return f"""delivered_{feed.name} AS (
        SELECT file_id, {select_list} FROM lines WHERE feed = '{feed.name}' AND line_no > 1)"""


WITH_DELIVERIES = f"WITH {_LINES_CTES}, {', '.join(map(_build_delivery_cte, FEEDS))}"

DELIVERED_VIOLATIONS = f"{WITH_DELIVERIES} SELECT * FROM delivered_violations"
DELIVERED_PERMITS = f"{WITH_DELIVERIES} SELECT * FROM delivered_demolition_permits"
BUILDING_FEATURES_FROM_FILES = (
    f"{WITH_DELIVERIES}, {build_stage_ctes('delivered_')} SELECT * FROM features"
)

_WITH_SCHEMAS = rf"""WITH {_LINES_CTES},
cells AS (
    SELECT feed, file_id, line_no, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(fields) AS value
    FROM lines WHERE feed IN ('violations', 'demolition_permits', 'service_calls', 'crimes')),
names AS (
    SELECT feed, column_no, coalesce(value, '') AS column_name FROM cells WHERE line_no = 1
    QUALIFY file_id = min(file_id) OVER (PARTITION BY feed)),
types AS (
    SELECT feed, column_no, CASE
        WHEN count({_try_cast_sql("value", "int")}) = count(*) THEN 'int'
        WHEN count({_try_cast_sql("value", "bigint")}) = count(*) THEN 'bigint'
        WHEN bool_and({parse_number_sql("value")} IS NOT NULL
            OR regexp_full_match(value, '[\x00-\x20]*NaN[\x00-\x20]*')) THEN 'double'
        WHEN count({_try_cast_sql("value", "timestamp_ntz")}) = count(*) THEN 'timestamp' END AS found
    FROM cells WHERE line_no > 1 AND value IS NOT NULL GROUP BY feed, column_no),
schemas AS (
    SELECT feed, column_no, column_name, coalesce(found, 'string') AS column_type
    FROM names LEFT JOIN types USING (feed, column_no))"""

INFERRED_SCHEMA = f"{_WITH_SCHEMAS} SELECT * FROM schemas"

INFERRED_SCAN = f"""{_WITH_SCHEMAS}
SELECT file_id, feed, line_no - 1 AS record_no, column_no, column_name, column_type,
    if(column_type IN ('int', 'bigint'), {_try_cast_sql("value", "bigint")}, NULL) AS whole_value,
    if(column_type = 'double', if(contains(value, 'NaN'), 'NaN'::DOUBLE, {parse_number_sql("value")}), NULL) AS double_value,
    if(column_type = 'timestamp', {_try_cast_sql("value", "timestamp_ntz")}, NULL) AS time_value,
    if(column_type = 'string', value, NULL) AS text_value
FROM (SELECT *, fields[column_no] AS value FROM lines JOIN schemas USING (feed) WHERE line_no > 1)"""

FILE_AUDIT = f"""WITH {_LINES_CTES},
measured AS (
    SELECT file_id, line,
        len(fields) - first(len(fields)) OVER (PARTITION BY file_id ORDER BY line_no) AS surplus
    FROM lines QUALIFY line_no > 1),
files AS (
    SELECT file_id, feed, nullif(min(file_id) OVER (PARTITION BY feed, body), file_id) AS copy_of
    FROM export_files)
SELECT file_id, feed, count(line) AS record_count, count(*) FILTER (surplus < 0) AS short_records,
    count(*) FILTER (surplus > 0) AS long_records,
    count(*) FILTER (contains(line, chr(10))) AS multiline_records, copy_of
FROM files LEFT JOIN measured USING (file_id) GROUP BY file_id, feed, copy_of"""
