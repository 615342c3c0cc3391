"""DuckDB SQL equivalents of the category forecasts, scoring each row independently."""

from quadrille.plans.inputs_sql import (
    UPDATED_INCIDENTS,
    parse_finite_number_sql,
    parse_timestamp_sql,
)

_FEATURES = ("pd_district", "day_of_week")

LABELLED = f"""
timed AS (SELECT *, {parse_timestamp_sql("occurred")} AS time, hour(time) AS hour FROM incidents),
labelled AS (FROM timed WHERE category IS NOT NULL)"""


def model_counts_sql(rows: str, features: tuple[str, ...] = _FEATURES) -> str:
    """Build SQL for the model's class and feature counts over the incident table ``rows``."""
    columns = {"total": "''", **{feature: feature for feature in features}}
    return " UNION ALL ".join(
        f"""SELECT '{feature}' AS feature, {column}::VARCHAR AS feature_value, category, count(*) AS cnt
            FROM {rows} WHERE category IS NOT NULL AND {column} IS NOT NULL GROUP BY ALL"""
        for feature, column in columns.items()
    )


def ranked_scores_sql(
    train_sql: str,
    asked: str,
    key: str,
    features: tuple[str, ...] = _FEATURES,
    scoring: str = "laplace",
) -> str:
    """Build SQL that scores and ranks every category in ``train_sql`` for each row of ``asked``.

    ``asked`` must have an ``alpha`` column. ``skip_null`` scoring is ``laplace`` with null features ignored.
    """
    factor_templates = {
        "laplace": "({0}_cnt + alpha) / (n + alpha * (SELECT count(DISTINCT {0}) FROM train))",
        "as_written": "if({0}_cnt > 0, ({0}_cnt + alpha) / n, 0)",
    }
    factor_templates["skip_null"] = (
        f"if({{0}} IS NULL, 1, {factor_templates['laplace']})"
    )
    joins = " ".join(
        f"""LEFT JOIN (SELECT category, {feature}, count(*) AS {feature}_seen FROM train GROUP BY ALL)
            USING (category, {feature})"""
        for feature in features
    )
    feature_exprs = ", ".join(
        f"coalesce({feature}_seen, 0) AS {feature}_cnt, {factor_templates[scoring].format(feature)} AS {feature}_factor"
        for feature in features
    )
    prior = "(prior + 17 * alpha)" if scoring == "as_written" else "prior"
    return f"""(
        WITH train AS ({train_sql}),
        classes AS (SELECT category, count(*) AS n, n / sum(n) OVER () AS prior FROM train GROUP BY category),
        factors AS (SELECT *, {feature_exprs} FROM (FROM ({asked}), classes) {joins}),
        scores AS (SELECT *, {" * ".join([prior, *(f"{name}_factor" for name in features)])} AS score FROM factors)
        SELECT *, score / sum(score) OVER (PARTITION BY {key}) AS probability,
               (row_number() OVER (PARTITION BY {key} ORDER BY printf('%.9e', score)::DOUBLE DESC, category))::INT
               AS place
        FROM scores)"""


def single_request_sql(district: str, weekday: str, scoring: str) -> str:
    """Build SQL that ranks all categories in ``labelled`` for a district and weekday, with alpha 1."""
    request_sql = f"SELECT '{district}' AS pd_district, '{weekday}' AS day_of_week, 1::DOUBLE AS alpha"
    return ranked_scores_sql("FROM labelled", request_sql, "alpha", scoring=scoring)


_SCORES = single_request_sql("SKELL''S REACH", "Saturday", "as_written")

_LOG_LOSS = "avg(-ln(greatest(coalesce(probability, 0), 1e-15))) AS log_loss"

CATEGORY_COUNTS = "SELECT category, count(*) AS n FROM incidents WHERE category IS NOT NULL GROUP BY category"

CATEGORY_PRIORS = f"SELECT *, (sum(n) OVER ())::BIGINT AS total, n / total AS prior FROM ({CATEGORY_COUNTS})"

OUTCOME_PRIORS = """
SELECT outcome, count(*) AS n, (sum(n) OVER ())::BIGINT AS total, n / total AS prior
FROM incidents WHERE outcome IS NOT NULL GROUP BY outcome
"""

MATCHING_COUNTS = f"""
FROM ({model_counts_sql("incidents")})
WHERE feature = 'pd_district' AND feature_value = 'SKELL''S REACH'
   OR feature = 'day_of_week' AND feature_value = 'Saturday'
"""

RAREST_MATCHES = f"{MATCHING_COUNTS} ORDER BY cnt, category, feature"

CATEGORY_SCORES = f"""
WITH {LABELLED}
SELECT category, n, prior, pd_district_cnt AS district_cnt, day_of_week_cnt AS weekday_cnt,
       pd_district_factor AS district_factor, day_of_week_factor AS weekday_factor, score
FROM {_SCORES}
"""

CATEGORY_MATCHES = (
    f"SELECT category, n, prior, district_cnt, weekday_cnt FROM ({CATEGORY_SCORES})"
)

CATEGORY_FACTORS = f"""
SELECT category, unnest(['pd_district', 'day_of_week']) AS feature,
       unnest([district_factor, weekday_factor]) AS likelihood
FROM ({CATEGORY_SCORES})
"""

LIKELIEST_CATEGORIES = f"""
WITH {LABELLED}
SELECT place, category, score FROM {single_request_sql("SKELL''S REACH", "Saturday", "laplace")} WHERE place <= 3
"""

STORED_MODEL = f"""
WITH counts AS ({model_counts_sql("incidents")}),
seen AS (SELECT DISTINCT feature, feature_value FROM counts WHERE feature != 'total'),
cells AS (SELECT *, count(*) OVER (PARTITION BY feature, category) AS n_values FROM seen, ({CATEGORY_PRIORS}))
SELECT feature, feature_value, category, coalesce(counts.cnt, 0) AS cnt, n, prior,
       (coalesce(counts.cnt, 0) + 1) / (n + n_values) AS likelihood
FROM cells LEFT JOIN counts USING (feature, feature_value, category)
"""

CORRECTED_COUNTS = f"""
WITH {UPDATED_INCIDENTS}
SELECT feature, feature_value, category, coalesce(a.cnt, 0) AS cnt_before, coalesce(b.cnt, 0) AS cnt_after
FROM ({model_counts_sql("incidents")}) AS a
FULL JOIN ({model_counts_sql("updated")}) AS b USING (feature, feature_value, category)
"""

_GRID = """
SELECT *, 1::DOUBLE AS alpha
FROM (SELECT DISTINCT pd_district FROM labelled), (SELECT DISTINCT day_of_week FROM labelled)
WHERE pd_district IS NOT NULL AND day_of_week IS NOT NULL"""

FORECAST_GRID = f"""
WITH {LABELLED}
SELECT pd_district, day_of_week, place, category, score, probability
FROM {ranked_scores_sql("FROM labelled", _GRID, "pd_district, day_of_week")} WHERE place <= 3
"""

VALID_REQUESTS = f"""
FROM (SELECT DISTINCT request_id, pd_district, day_of_week, {parse_finite_number_sql("alpha")} AS alpha
      FROM forecast_requests)
WHERE alpha >= 0"""

ANSWERED_REQUESTS = f"""
WITH {LABELLED}
SELECT request_id, place, category, score
FROM {ranked_scores_sql("FROM labelled", VALID_REQUESTS, "request_id")} WHERE place <= 3
"""

_LATER_ROWS = """
SELECT incident_id, category AS actual, strftime(time, '%Y-%m') AS test_month, pd_district, day_of_week,
       1::DOUBLE AS alpha
FROM labelled WHERE year(time) >= 2024"""

_BACK_TEST = f"""
WITH {LABELLED},
tested AS (
    SELECT incident_id, actual, test_month, arg_min(category, place) AS predicted,
           min(place) FILTER (category = actual) AS true_place,
           min(probability) FILTER (category = actual) AS probability
    FROM {ranked_scores_sql("FROM labelled WHERE year(time) < 2024", _LATER_ROWS, "incident_id")}
    GROUP BY ALL
)"""

MONTHLY_BACK_TEST = f"""{_BACK_TEST}
SELECT test_month, count(*) AS n_test, count(*) FILTER (true_place = 1) AS top1_hits,
       count(*) FILTER (true_place <= 3) AS top3_hits, {_LOG_LOSS}
FROM tested GROUP BY test_month
"""

CONFUSION = f"""{_BACK_TEST}
SELECT actual, predicted, count(*) AS n, n / sum(n) OVER (PARTITION BY actual) AS share_of_actual,
       n / sum(n) OVER (PARTITION BY predicted) AS share_of_predicted
FROM tested GROUP BY actual, predicted
"""

_TRUE_PROBABILITIES = " UNION ALL ".join(
    "SELECT incident_id, alpha, probability FROM "
    + ranked_scores_sql(
        f"FROM folded WHERE fold != {fold}",
        f"FROM tests WHERE fold = {fold}",
        "incident_id, alpha",
    )
    + " WHERE category = actual"
    for fold in range(5)
)

ALPHA_SEARCH = f"""
WITH {LABELLED},
folded AS (SELECT *, (incident_id % 5 + 5) % 5 AS fold FROM labelled),
tests AS (
    SELECT incident_id, fold, category AS actual, pd_district, day_of_week,
           unnest([0.01, 0.1, 1, 10, 100]::DOUBLE[]) AS alpha
    FROM folded
)
SELECT alpha, count(*) AS n_test, {_LOG_LOSS}, row_number() OVER (ORDER BY round(log_loss, 9), alpha) = 1 AS best
FROM tests LEFT JOIN ({_TRUE_PROBABILITIES}) USING (incident_id, alpha) GROUP BY alpha
"""

_ALL_FEATURES = (*_FEATURES, "address", "hour")
_OPEN_ROWS = (
    "SELECT * EXCLUDE (category), 1::DOUBLE AS alpha FROM timed WHERE category IS NULL"
)

SUGGESTED_CATEGORIES = f"""
WITH {LABELLED}
SELECT incident_id, category, probability
FROM {ranked_scores_sql("FROM labelled", _OPEN_ROWS, "incident_id", _ALL_FEATURES, "skip_null")} WHERE place = 1
"""

FEATURE_INFORMATION = f"""
WITH {LABELLED},
shares AS (
    SELECT feature, feature_value, cnt, sum(cnt) OVER (PARTITION BY feature) AS total, cnt / total AS joint,
           sum(cnt) OVER (PARTITION BY feature, category) / total AS of_category,
           sum(cnt) OVER (PARTITION BY feature, feature_value) / total AS of_value
    FROM ({model_counts_sql("labelled", _ALL_FEATURES)})
)
SELECT feature, coalesce(sum(cnt), 0)::BIGINT AS n_rows, count(DISTINCT feature_value) AS n_values,
       coalesce(-sum(joint * log2(of_category)), 0) AS category_bits,
       coalesce(sum(joint * log2(joint / of_category / of_value)), 0) AS shared_bits
FROM (SELECT unnest({list(_ALL_FEATURES)}) AS feature) LEFT JOIN shares USING (feature) GROUP BY feature
"""
