"""DuckDB SQL equivalents of the reports on the incident table."""

from quadrille.plans.inputs_sql import (
    UPDATED_INCIDENTS,
    parse_finite_number_sql,
    trim_sql,
    parse_timestamp_sql,
)

_FIELD = '"(?:[^"]|"")*"|[^",]*'


def _field_by_header_sql(heading: str) -> str:
    return f"if(status = 'ok', fields[list_position(headings, '{heading}')], NULL)"


_CLASSIFIED = f"""
WITH split AS (
    SELECT *, if(regexp_full_match(line || ',', '(({_FIELD}),)+'),
                 [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
                  FOR field IN regexp_extract_all(line || ',', '({_FIELD}),', 1)], NULL) AS fields
    FROM incident_lines
),
headers AS (
    SELECT file_name, line_id AS header_id, line AS header,
           if({trim_sql("line")} != '', fields, NULL) AS headings
    FROM split QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
),
classified AS (
    SELECT *, CASE WHEN line = header THEN 'header'
                   WHEN {trim_sql("line")} != '' AND len(fields) = len(headings) THEN 'ok'
                   ELSE 'malformed' END AS status
    FROM split JOIN headers USING (file_name) WHERE line_id != header_id
)"""

LOADED_EXPORTS = f"""{_CLASSIFIED}
SELECT line_id, status, {_field_by_header_sql("Category")} AS category, {_field_by_header_sql("DayOfWeek")} AS day_of_week,
       {_field_by_header_sql("PdDistrict")} AS pd_district, {_field_by_header_sql("Details")} AS details,
       {parse_finite_number_sql(_field_by_header_sql("X"))} AS x, {parse_finite_number_sql(_field_by_header_sql("Y"))} AS y
FROM classified
"""

EXPORT_FIELDS = f"""{_CLASSIFIED}
SELECT line_id, generate_subscripts(fields, 1)::INT AS column_no, file_name, unnest(headings) AS heading,
       unnest(fields) AS field_value
FROM classified WHERE status = 'ok'
"""

INCIDENTS_AFTER_UPDATES = f"WITH {UPDATED_INCIDENTS} FROM updated"

QUALITY_REPORT = f"""
WITH checked AS (
    SELECT *, {parse_timestamp_sql("occurred")} AS time,
           row_number() OVER (
               PARTITION BY occurred, category, details, day_of_week, pd_district, outcome, address, x, y
               ORDER BY incident_id) AS copy
    FROM incidents
)
SELECT pd_district, count(*) AS n_rows, count(*) FILTER (category IS NULL) AS no_category,
       count(*) FILTER ({parse_finite_number_sql("x")} IS NULL OR {parse_finite_number_sql("y")} IS NULL) AS no_position,
       count(*) FILTER (time IS NULL) AS bad_time,
       count(time) FILTER (day_of_week IS DISTINCT FROM dayname(time)) AS wrong_weekday,
       count(*) FILTER (copy > 1) AS repeated
FROM checked GROUP BY pd_district
"""

TRENDS = f"""
WITH dated AS (
    FROM (SELECT pd_district, category, ({parse_timestamp_sql("occurred")})::DATE AS day FROM incidents)
    WHERE COLUMNS(*) IS NOT NULL
),
days AS (SELECT min(day) AS first_day, unnest(range(max(day) - min(day) + 1)) AS day_no FROM dated),
daily AS (
    SELECT pd_district, category, day_no, coalesce(n, 0) AS n
    FROM (SELECT *, first_day + day_no::INT AS day FROM (SELECT DISTINCT pd_district, category FROM dated), days)
    LEFT JOIN (SELECT *, count(*) AS n FROM dated GROUP BY ALL) USING (pd_district, category, day)
)
SELECT pd_district, category, sum(n)::BIGINT AS n, count(*)::INT AS n_days,
       if(n_days > 1, regr_intercept(daily.n, day_no), NULL) AS intercept,
       if(n_days > 1, regr_slope(daily.n, day_no), NULL) AS slope
FROM daily GROUP BY pd_district, category
"""

INCIDENT_COUNT = "SELECT count(*) AS n FROM incidents"

FIRST_INCIDENT = "FROM incidents ORDER BY incident_id LIMIT 1"

DISTRICT_INCIDENTS = (
    "FROM incidents WHERE pd_district IN ('ARVENMOOR', 'SKELL''S REACH')"
)

DISTRICT_CATEGORIES = """
SELECT pd_district, category, count(*) AS cnt
FROM incidents WHERE pd_district = 'SKELL''S REACH' AND category IS NOT NULL GROUP BY ALL
"""

EVIDENCE_COUNTS = """
WITH counts AS (
    SELECT 'pd_district' AS feature, pd_district AS feature_value, category, count(*) AS cnt
    FROM incidents WHERE pd_district IN ('ARVENMOOR', 'SKELL''S REACH') GROUP BY ALL
    UNION ALL
    SELECT 'day_of_week', day_of_week, category, count(*)
    FROM incidents WHERE day_of_week IN ('Tuesday', 'Saturday') GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY feature, feature_value ORDER BY cnt, category))::INT AS place
FROM counts WHERE category IS NOT NULL
"""

SESSION_ANSWERS = """
SELECT 1 AS statement_no, NULL::VARCHAR AS category, NULL::VARCHAR AS x, NULL::VARCHAR AS y, count(*) AS cnt
FROM incidents
UNION ALL
SELECT 2, category, NULL, NULL, count(*) FROM incidents WHERE pd_district = 'SKELL''S REACH' GROUP BY category
UNION ALL
SELECT 3, category, NULL, NULL, count(*) FROM incidents WHERE day_of_week = 'Tuesday' GROUP BY category
UNION ALL
SELECT 4, NULL, x, y, count(*) FROM incidents WHERE category = 'PETTY THEFT' GROUP BY x, y
"""
