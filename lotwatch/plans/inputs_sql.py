"""DuckDB reference SQL for the shared input stages.

It favours clarity and is independent of the Spark implementation: it uses decimals instead of double
comparisons, joins instead of a single aggregation, and all-pairs comparisons instead of tiling.
"""


def parse_number_sql(text: str) -> str:
    """Return SQL that parses a decimal number, ignoring surrounding whitespace and control characters."""
    pattern = r"^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*$"
    return f"try_cast(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"


def parse_amount_sql(text: str) -> str:
    """Return SQL that extracts the amount from a currency string."""
    return f"try_cast(regexp_extract({text}, '[0-9]+([,.][0-9]+)?') AS DOUBLE)"


def parse_coordinate_sql(address: str, index: int) -> str:
    """Return SQL that extracts the latitude (index 1) or longitude (index 2) from an address."""
    geotag = rf"regexp_extract({address}, '\([^\r\n\x85\x{{2028}}\x{{2029}}]*?\)')"
    return parse_number_sql(
        f"string_split(regexp_replace({geotag}, '[()]', '', 'g'), ',')[{index}]"
    )


def to_femtodegrees_sql(degrees: str) -> str:
    """Return SQL that converts a coordinate, via its string form, to an integer in units of 1e-15 degrees."""
    return f"replace(({degrees})::VARCHAR::DECIMAL(18, 15)::VARCHAR, '.', '')::BIGINT"


def snap_to_grid_sql(
    points: str, cell_width: str = "'0.0001'", floor: bool = False
) -> str:
    """Return SQL that adds both grids' cell centres, and the nearer one as ``y`` and ``x``, in femtodegrees."""

    def centre_sql(coordinate: str, offset: str) -> str:
        shifted = f"({coordinate} + {offset})"
        cell = (
            f"({shifted} // w - ({shifted} % w < 0)::INT)"
            if floor
            else f"({shifted} // w)"
        )
        return f"{cell} * w - {offset} + w // 2"

    return f"""(
        SELECT *, if(plain, y0, y1) AS y, if(plain, x0, x1) AS x FROM (
            SELECT *, abs(y0 - py) + abs(x0 - px) <= abs(y1 - py) + abs(x1 - px) AS plain FROM (
                SELECT *, {centre_sql("py", "0")} AS y0, {centre_sql("px", "0")} AS x0,
                    {centre_sql("py", "w // 2")} AS y1, {centre_sql("px", "w // 2")} AS x1
                FROM (SELECT *, {to_femtodegrees_sql("lat")} AS py, {to_femtodegrees_sql("lng")} AS px,
                          {to_femtodegrees_sql(cell_width)} AS w FROM {points}))))"""


def degrees(femtodegrees: str) -> str:
    """Return SQL that converts a cell centre or distance from femtodegrees to degrees."""
    return f"(({femtodegrees}) // 1000000 / 1e9)"


BUILDING_NAME = f"printf('[(%.5f,%.5f)]', {degrees('y')}, {degrees('x')})"
IN_BOX = "lat BETWEEN 42.257::DOUBLE AND 42.453::DOUBLE AND lng BETWEEN -83.308::DOUBLE AND -82.896::DOUBLE"


def build_stage_ctes(prefix: str = "") -> str:
    """Build the CTEs for every stage from the ``<prefix><feed>`` tables to the feature table."""
    return f"""
    all_tickets AS (
        SELECT * REPLACE (
                {parse_amount_sql("fine_amt")} AS fine_amt, {parse_amount_sql("admin_fee")} AS admin_fee,
                {parse_amount_sql("state_fee")} AS state_fee, {parse_amount_sql("late_fee")} AS late_fee,
                {parse_amount_sql("clean_up_cost")} AS clean_up_cost, {parse_amount_sql("judgment_amt")} AS judgment_amt),
            {parse_coordinate_sql("violation_address", 1)} AS lat, {parse_coordinate_sql("violation_address", 2)} AS lng,
            {parse_coordinate_sql("mailing_address", 1)} AS mailing_lat, {parse_coordinate_sql("mailing_address", 2)} AS mailing_lng
        FROM {prefix}violations),
    tickets AS (SELECT * FROM all_tickets WHERE violation_address LIKE '%(%,%)%'),
    permits AS (
        SELECT *, {parse_coordinate_sql("site_location", 1)} AS lat, {parse_coordinate_sql("site_location", 2)} AS lng
        FROM {prefix}demolition_permits),
    calls AS (
        SELECT * REPLACE ({parse_number_sql("lat")} AS lat, {parse_number_sql("lng")} AS lng,
            try_cast(trunc({parse_number_sql("rating")}) AS INT) AS rating)
        FROM {prefix}service_calls),
    records AS (
        SELECT 'violations' AS feed, ticket_id AS record_id, recorded_at, issued_at AS event_time,
            violation_address AS address, lat, lng, fine_amt AS fine, NULL::INT AS rating
        FROM all_tickets
        UNION ALL SELECT 'demolition_permits', permit_id, recorded_at, issued_at, site_location,
            lat, lng, NULL, NULL FROM permits
        UNION ALL SELECT 'service_calls', call_id, recorded_at, opened_at, NULL,
            lat, lng, NULL, rating FROM calls
        UNION ALL SELECT 'crimes', incident_id, recorded_at, occurred_at, NULL,
            lat, lon, NULL, NULL FROM {prefix}crimes),
    points AS MATERIALIZED (SELECT * FROM records WHERE {IN_BOX}),
    incidents AS MATERIALIZED (
        SELECT *, {BUILDING_NAME} AS building,
            {degrees("y")} AS building_lat, {degrees("x")} AS building_lng
        FROM {snap_to_grid_sql("points")}),
    {build_feature_ctes("incidents")}"""


def build_feature_ctes(incidents_table: str) -> str:
    """Build the CTEs that aggregate an incidents table into the feature table."""
    return f"""
    by_violations AS (
        SELECT building, building_lat, building_lng, count(*) AS violations_count,
            sum(fine) AS fine_sum, avg(fine) AS fine_avg, min(fine) AS fine_min, max(fine) AS fine_max
        FROM {incidents_table} WHERE feed = 'violations' GROUP BY ALL),
    by_permits AS (
        SELECT building, building_lat, building_lng, count(*) AS demolition_count
        FROM {incidents_table} WHERE feed = 'demolition_permits' GROUP BY ALL),
    by_calls AS (
        SELECT building, building_lat, building_lng, count(*) AS calls_count,
            sum(rating)::DOUBLE / count(rating) AS rating_avg,
            min(rating) AS rating_min, max(rating) AS rating_max
        FROM {incidents_table} WHERE feed = 'service_calls' GROUP BY ALL),
    by_crimes AS (
        SELECT building, building_lat, building_lng, count(*) AS crimes_count
        FROM {incidents_table} WHERE feed = 'crimes' GROUP BY ALL),
    joined AS (
        SELECT * FROM by_permits
        FULL JOIN by_violations USING (building, building_lat, building_lng)
        LEFT JOIN by_calls USING (building, building_lat, building_lng)
        LEFT JOIN by_crimes USING (building, building_lat, building_lng)),
    features AS (
        SELECT building, building_lat, building_lng, (demolition_count IS NOT NULL)::DOUBLE AS label,
            coalesce(COLUMNS(* EXCLUDE (building, building_lat, building_lng, demolition_count)), 0)
        FROM joined)"""


WITH_STAGES = f"WITH RECURSIVE {build_stage_ctes()}"

COUNTS_PER_FEED = """
    count(*) FILTER (feed = 'violations') AS violations_count,
    count(*) FILTER (feed = 'demolition_permits') AS demolition_count,
    count(*) FILTER (feed = 'service_calls') AS calls_count,
    count(*) FILTER (feed = 'crimes') AS crimes_count"""
