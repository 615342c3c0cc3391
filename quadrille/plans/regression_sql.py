"""DuckDB SQL equivalents of the regression reports that need no linear algebra."""

from quadrille.plans.inputs_sql import parse_finite_number_sql

_ROWS = f"""
WITH parsed AS (
    SELECT line_id, file_name, [{parse_finite_number_sql("field")} FOR field IN string_split(line, ',')] AS numbers,
           list_count(numbers) = len(numbers) AS is_numeric
    FROM yx_lines
),
classified AS (
    SELECT *, CASE WHEN NOT is_numeric THEN 'not_numeric'
                   WHEN len(numbers) = arg_min(len(numbers), line_id) FILTER (is_numeric) OVER same_file
                   THEN 'ok' ELSE 'wrong_width' END AS status
    FROM parsed WINDOW same_file AS (PARTITION BY file_name)
),
good AS (SELECT line_id, file_name, numbers FROM classified WHERE status = 'ok'),
cells AS (
    SELECT *, if(i = 0, 1, field) AS term
    FROM (SELECT line_id, file_name, numbers[1] AS y, len(numbers) AS width,
                 (generate_subscripts(numbers, 1) - 1)::INT AS i, unnest(numbers) AS field
          FROM good)
)"""

GOOD_ROWS = f"{_ROWS} FROM good"

LOADED_ROWS = f"""{_ROWS}
SELECT line_id, file_name, status, if(status = 'ok', numbers[1], NULL) AS y,
       if(status = 'ok', len(numbers) - 1, NULL)::INT AS n_features
FROM classified
"""

LABELLED_ROWS = f"""{_ROWS}
SELECT line_id, y, nullif(i, 0) AS feature, if(i > 0, field, NULL) AS value FROM cells WHERE i > 0 OR width = 1
"""

DESIGN_MATRIX = f"{_ROWS} SELECT line_id, i AS term, cells.term AS value FROM cells"

NORMAL_EQUATIONS = f"""{_ROWS}
SELECT a.file_name, a.i, b.i AS j, fsum(a.term * b.term) AS gram, fsum(a.term * a.y) AS moment
FROM cells AS a JOIN cells AS b USING (line_id) GROUP BY ALL
"""

GRAM_MATRICES = f"SELECT file_name, i, j, gram FROM ({NORMAL_EQUATIONS})"

MOMENT_VECTORS = (
    f"{_ROWS} SELECT file_name, i, fsum(term * y) AS moment FROM cells GROUP BY ALL"
)

FEATURE_CORRELATIONS = f"""{_ROWS}
SELECT a.file_name, a.i, b.i AS j, count(*) AS n_rows,
       if(min(a.field) < max(a.field) AND min(b.field) < max(b.field), corr(a.field, b.field), NULL)
       AS correlation
FROM cells AS a JOIN cells AS b USING (line_id) WHERE a.i < b.i GROUP BY ALL
"""
