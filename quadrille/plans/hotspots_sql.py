"""DuckDB SQL equivalents of the non-random hot spot reports, using brute-force nearest-centre search."""

from quadrille.plans.forecasting_sql import ranked_scores_sql
from quadrille.plans.inputs_sql import POINTS

_POSTS = "SELECT 0 AS run, post_id AS cluster, x AS cx, y AS cy FROM patrol_posts"


def _approx_equal_sql(a: str, b: str) -> str:
    equal_when_rounded = f"printf('%.6f', {a})::DOUBLE = printf('%.6f', {b})::DOUBLE"
    return f"CASE WHEN abs({a} - {b}) < 2e-6 THEN {equal_when_rounded} ELSE false END"


def kmeans_sql(
    iterations: int,
    members_sql: str = "SELECT *, 0 AS run FROM points",
    start: str = _POSTS,
    moving: str = "true",
) -> str:
    """Build the k-means CTEs ``assigned`` and ``clusters`` per ``run``. Only ``moving`` points update the centres."""
    ctes = [POINTS, f"members AS ({members_sql})", f"c0 AS ({start})"]
    for iteration in range(iterations + 1):
        ctes.append(f"""a{iteration} AS MATERIALIZED (
                SELECT *, {_approx_equal_sql('x', 'cx')} AND {_approx_equal_sql('y', 'cy')} AS matched,
                       (x - cx) * (x - cx) + (y - cy) * (y - cy) AS square
                FROM members JOIN c{iteration} USING (run)
                QUALIFY row_number() OVER (PARTITION BY run, incident_id
                    ORDER BY if(matched, cluster, NULL) NULLS LAST, square, cluster DESC) = 1),
            c{iteration + 1} AS MATERIALIZED (
                SELECT run, cluster, coalesce(favg(x), c.cx) AS cx, coalesce(favg(y), c.cy) AS cy
                FROM c{iteration} AS c LEFT JOIN (FROM a{iteration} WHERE {moving}) USING (run, cluster)
                GROUP BY run, cluster, c.cx, c.cy)""")
    return f"""WITH {", ".join(ctes)},
        assigned AS (FROM a{iterations}),
        clusters AS (
            SELECT run, cluster, c.cx, c.cy, count(x) AS n, coalesce(fsum(square), 0) AS sse
            FROM c{iterations} AS c LEFT JOIN assigned USING (run, cluster) GROUP BY ALL)"""


def _initial_centres_sql(k: str) -> str:
    return f"""SELECT run, row_number() OVER (PARTITION BY run ORDER BY min(incident_id)) AS cluster, x AS cx, y AS cy
               FROM members GROUP BY run, x, y QUALIFY cluster <= {k}"""


LOCATED_INCIDENTS = f"WITH {POINTS} SELECT incident_id, x, y FROM points"

BUSIEST_POSITIONS = f"""
WITH {POINTS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, x, y))::INT AS cluster_id, 'C' || cluster_id AS label,
       x AS cx, y AS cy, count(*) AS n
FROM points GROUP BY x, y QUALIFY cluster_id <= 10
"""

DISTANCES_TO_FIRST_POST = f"""
WITH {POINTS}
SELECT incident_id, sqrt((points.x - post.x) ^ 2 + (points.y - post.y) ^ 2) AS distance
FROM points, (FROM patrol_posts ORDER BY post_id LIMIT 1) AS post
"""

NEAREST_POSTS = f"""{kmeans_sql(0)}
SELECT incident_id, cluster AS post_id, matched, sqrt(square) AS distance FROM assigned
"""

NEAREST_HOTSPOTS = f"{kmeans_sql(3)} SELECT incident_id, cluster AS post_id, sqrt(square) AS distance FROM assigned"

MATCHING_POSTS = f"{kmeans_sql(0)} SELECT incident_id, if(matched, cluster, NULL) AS post_id FROM assigned"

POST_LOADS = f"""{kmeans_sql(0)}
SELECT cluster AS post_id, 'C' || row_number() OVER (ORDER BY cluster) AS label, n FROM clusters
"""

MOVED_POSTS = f"{kmeans_sql(0)} SELECT cluster AS post_id, cx, cy FROM c1"

FIRST_POST_MEMBERS = f"""{kmeans_sql(0)}
SELECT incident_id, cluster AS post_id, x, y FROM assigned WHERE cluster = (SELECT min(cluster) FROM c0)
"""

POST_SILHOUETTES = f"""{kmeans_sql(0)},
means AS (
    SELECT p.incident_id, p.cluster, q.cluster AS other, favg((p.x - q.x) ^ 2 + (p.y - q.y) ^ 2) AS mean
    FROM assigned AS p, assigned AS q WHERE p.incident_id != q.incident_id GROUP BY ALL
),
measured AS (
    SELECT incident_id, min(mean) FILTER (other = cluster) AS a, min(mean) FILTER (other != cluster) AS b
    FROM means GROUP BY incident_id
)
SELECT cluster AS post_id, count(*) AS n, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM assigned LEFT JOIN measured USING (incident_id) GROUP BY cluster
"""

FITTED_POSTS = (
    f"{kmeans_sql(10)} SELECT cluster AS post_id, cx, cy, n, sse FROM clusters"
)

LARGEST_HOTSPOT = f"""{kmeans_sql(3, "SELECT *, 0 AS run FROM points WHERE category = 'CAR BREAK-IN'")}
SELECT incident_id, cluster AS post_id, x, y
FROM assigned WHERE cluster = (SELECT cluster FROM clusters ORDER BY n DESC, cluster LIMIT 1)
"""

OUTLIERS = f"""{kmeans_sql(3)}
SELECT cluster AS post_id,
       (row_number() OVER (PARTITION BY cluster ORDER BY round(sqrt(square), 9) DESC, incident_id))::INT AS place,
       incident_id, sqrt(square) AS distance
FROM assigned QUALIFY place <= 10
"""

_BY_YEAR = "SELECT *, year(occurred)::INT AS run FROM points WHERE occurred IS NOT NULL"
_POSTS_EACH_YEAR = f"SELECT years.run, cluster, cx, cy FROM (SELECT DISTINCT run FROM members) AS years, ({_POSTS})"

YEARLY_DRIFT = f"""{kmeans_sql(3, _BY_YEAR, _POSTS_EACH_YEAR)}
SELECT a.run AS incident_year, a.cluster AS post_id, a.cx, a.cy, a.n,
       sqrt((a.cx - b.cx) ^ 2 + (a.cy - b.cy) ^ 2) AS shift
FROM clusters AS a LEFT JOIN clusters AS b ON b.cluster = a.cluster AND b.run = a.run - 1
"""

_BY_CATEGORY = "SELECT *, category AS run FROM points WHERE category IS NOT NULL"

CATEGORY_HOTSPOTS = f"""{kmeans_sql(3, _BY_CATEGORY, _initial_centres_sql("3"))}
SELECT run AS category, cluster::INT AS cluster_id, cx, cy, n FROM clusters
"""

CLUSTER_COUNTS = f"""{kmeans_sql(3, "SELECT *, unnest(range(1, 11)) AS run FROM points", _initial_centres_sql("run"))}
SELECT run::INT AS k, sum(sse) AS sse, min(n) AS smallest, max(n) AS largest
FROM clusters GROUP BY run HAVING count(*) = run
"""

_CLUSTER_DAYS = """
SELECT *, 1::DOUBLE AS alpha
FROM (SELECT DISTINCT cluster FROM assigned), (SELECT DISTINCT day_of_week FROM assigned)
WHERE day_of_week IS NOT NULL"""

HOTSPOT_FORECAST = f"""{kmeans_sql(3, "SELECT *, 0 AS run FROM points WHERE category IS NOT NULL")}
SELECT cluster AS post_id, day_of_week, place, category, score
FROM {ranked_scores_sql("FROM assigned", _CLUSTER_DAYS, "cluster, day_of_week", ("cluster", "day_of_week"))}
WHERE place <= 3
"""

_SPLIT_BY_YEAR = "SELECT *, 0 AS run, year(occurred) < 2024 AS trains FROM points WHERE occurred IS NOT NULL"

HOTSPOT_BACK_TEST = f"""{kmeans_sql(3, _SPLIT_BY_YEAR, moving="trains")},
radii AS (SELECT cluster, quantile_disc(sqrt(square), 0.5) AS radius FROM assigned WHERE trains GROUP BY cluster)
SELECT cluster AS post_id, c.cx, c.cy, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       radius, count(*) FILTER (trains AND sqrt(square) <= radius + 1e-9) AS train_inside,
       count(*) FILTER (NOT trains AND sqrt(square) <= radius + 1e-9) AS test_inside
FROM clusters AS c LEFT JOIN radii USING (cluster) LEFT JOIN assigned USING (cluster)
GROUP BY cluster, c.cx, c.cy, radius
"""
