"""Loading, maintaining and inspecting the incident reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import scratch
from quadrille.jobs.incident_table import IncidentTable
from quadrille.operators import incident_reports
from quadrille.operators.selection import filter_in, get_first_row, split_by_range
from quadrille.sources.headed_csv import explode_fields
from quadrille.sources.incident_csv import load_exports
from quadrille.sources.lines import get_load_statuses
from quadrille.sources.tables import load_lines, load_table, query_view, registered

DISTRICT_QUESTION = """
SELECT pd_district, category, count(*) AS cnt
FROM incidents
WHERE pd_district = :district AND category IS NOT NULL
GROUP BY pd_district, category
"""

EVIDENCE_QUESTION = """
SELECT feature, feature_value, category, count(*) AS cnt,
       row_number() OVER (PARTITION BY feature, feature_value ORDER BY count(*), category) AS place
FROM (SELECT * FROM incidents WHERE pd_district IN ({districts}) OR day_of_week IN ({weekdays}))
     UNPIVOT (feature_value FOR feature IN (pd_district, day_of_week))
WHERE category IS NOT NULL
  AND if(feature = 'pd_district', feature_value IN ({districts}), feature_value IN ({weekdays}))
GROUP BY feature, feature_value, category
"""

SESSION_QUESTIONS = (
    "SELECT count(*) AS cnt FROM filed_reports;",
    "SELECT category, count(*) AS cnt FROM filed_reports WHERE pd_district = :district GROUP BY category",
    "SELECT category, count(*) AS cnt FROM filed_reports WHERE day_of_week = :weekday GROUP BY category",
    "SELECT x, y, count(*) AS cnt FROM filed_reports WHERE category = :category GROUP BY x, y",
)


def loaded_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed table and a quarantine, and return each line's load status."""
    load_result = load_exports(
        load_lines(spark, data_dir, "incident_lines"),
        output or scratch.new_temp_path(spark),
    )
    output_columns = "category", "day_of_week", "pd_district", "details", "x", "y"
    return get_load_statuses(load_result).select("line_id", "status", *output_columns)


def export_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field of the CSV exports as a string with its header name, including unknown columns."""
    return explode_fields(
        load_lines(spark, data_dir, "incident_lines"), on_error="drop"
    )


def incidents_after_updates(
    spark: SparkSession, data_dir: str, runs: int = 2, output: str | None = None
) -> DataFrame:
    """Create the incident table, merge the update feed in ``runs`` batches, and read the table back."""
    table = IncidentTable(spark, output or scratch.new_temp_path(spark))
    table.create(load_table(spark, data_dir, "incidents"))
    for updates in split_by_range(
        load_table(spark, data_dir, "incident_updates"), "update_id", runs
    ):
        table.merge(updates)
    return table.reports()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues per district that would distort forecasts and hot spots."""
    return incident_reports.build_quality_report(
        load_table(spark, data_dir, "incidents")
    )


def trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to the daily incident counts for each district and category."""
    return incident_reports.fit_daily_trends(
        load_table(spark, data_dir, "incidents"), "pd_district", "category"
    )


def incident_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incident reports."""
    return load_table(spark, data_dir, "incidents").agg(F.count("*").alias("n"))


def first_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident with the lowest ``incident_id``."""
    return get_first_row(load_table(spark, data_dir, "incidents"), ["incident_id"])


def district_incidents(
    spark: SparkSession,
    data_dir: str,
    districts: Sequence[str] = ("ARVENMOOR", "SKELL'S REACH"),
) -> DataFrame:
    """Return the incidents in the given districts."""
    return filter_in(load_table(spark, data_dir, "incidents"), "pd_district", districts)


def district_categories(
    spark: SparkSession, data_dir: str, district: str = "SKELL'S REACH"
) -> DataFrame:
    """Return a district's category counts using a parameterized SQL query."""
    return query_view(
        load_table(spark, data_dir, "incidents"),
        "incidents",
        DISTRICT_QUESTION,
        {"district": district},
    )


def evidence_counts(
    spark: SparkSession,
    data_dir: str,
    districts: Sequence[str] = ("ARVENMOOR", "SKELL'S REACH"),
    weekdays: Sequence[str] = ("Tuesday", "Saturday"),
) -> DataFrame:
    """Query category counts in SQL for each given district and weekday, ranked by ascending count."""
    filters = {
        "districts": list(districts) or [None],
        "weekdays": list(weekdays) or [None],
    }
    params = {
        f"{name}_{i}": value
        for name, values in filters.items()
        for i, value in enumerate(values)
    }
    placeholders = {
        name: ", ".join(f":{name}_{i}" for i in range(len(values)))
        for name, values in filters.items()
    }
    query = EVIDENCE_QUESTION.format_map(placeholders)
    return query_view(
        load_table(spark, data_dir, "incidents"), "incidents", query, params
    )


def session_answers(
    spark: SparkSession,
    data_dir: str,
    district: str = "SKELL'S REACH",
    weekday: str = "Tuesday",
    category: str = "PETTY THEFT",
) -> DataFrame:
    """Register the incidents as a view once, run four SQL queries against it, and union the results."""
    with registered(
        load_table(spark, data_dir, "incidents"), "filed_reports"
    ) as run_query:
        results = [
            run_query(sql, district=district, weekday=weekday, category=category)
            for sql in SESSION_QUESTIONS
        ]
    numbered_results = (
        result.withColumn("statement_no", F.lit(number))
        for number, result in enumerate(results, 1)
    )
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), numbered_results
    )
    return combined.select("statement_no", "category", "x", "y", "cnt")
