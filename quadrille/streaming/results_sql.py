"""DuckDB SQL for the expected results of the streaming jobs after all input has been processed."""

from quadrille.plans.forecasting_sql import (
    LABELLED,
    VALID_REQUESTS,
    model_counts_sql,
    ranked_scores_sql,
)
from quadrille.plans.hotspots_sql import kmeans_sql
from quadrille.plans.inputs_sql import DUMP_PAGES, LATEST_EDITS

INLINK_COUNTS = f"""
WITH {DUMP_PAGES}
SELECT dst, count(*) AS n_links, count(DISTINCT line_id) AS n_lines
FROM (SELECT line_id, unnest(targets) AS dst FROM page_lines) GROUP BY dst
"""

LATEST_PAGES = f"WITH {LATEST_EDITS} SELECT * EXCLUDE (targets), len(targets) AS out_degree FROM latest_edits"

CLASS_COUNTS = model_counts_sql("incidents")

REQUEST_ANSWERS = f"""
WITH {LABELLED},
valid AS ({VALID_REQUESTS}),
leaders AS (
    FROM {ranked_scores_sql("FROM labelled", "FROM valid", "request_id", scoring="as_written")}
    WHERE place = 1 AND score > 0
)
SELECT request_id,
       CASE WHEN request_id NOT IN (SELECT request_id FROM valid) THEN 'bad_alpha'
            WHEN score IS NULL THEN 'no_match' ELSE 'ok' END AS status,
       category, score
FROM (SELECT DISTINCT request_id FROM forecast_requests) LEFT JOIN leaders USING (request_id)
"""

WINDOW_COUNTS = f"""{kmeans_sql(0)}
SELECT cluster AS post_id, occurred::DATE - back::INT AS window_start, count(*) AS n
FROM assigned, range(7) AS days(back) WHERE occurred IS NOT NULL GROUP BY ALL
"""
