"""Data quality checks and trend analysis for incident reports. All input columns are strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.frames import with_columns_evaluated_once
from quadrille.functions.text import parse_finite_number, parse_timestamp
from quadrille.operators.joins import join_lookup
from quadrille.scratch import Staged

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def filter_valid_timestamps(incidents: DataFrame) -> DataFrame:
    """Parse ``occurred`` as a timestamp and drop rows where it is missing or invalid."""
    return with_columns_evaluated_once(
        incidents, occurred=parse_timestamp("occurred")
    ).filter("occurred IS NOT NULL")


def build_quality_report(incidents: DataFrame) -> DataFrame:
    """Count the rows and the failures of each quality check per district, including the null district.

    A report is a duplicate if it matches another on every column except the id. Only reports with a non-unique
    hash are shuffled in full for an exact comparison.
    """
    content_cols = [name for name in incidents.columns if name != "incident_id"]
    reports = incidents.select(*content_cols, F.xxhash64(*content_cols).alias("digest"))
    time = F.col("time")
    checks = {
        "no_category": F.isnull("category"),
        "no_position": parse_finite_number("x").isNull()
        | parse_finite_number("y").isNull(),
        "bad_time": time.isNull(),
        "wrong_weekday": time.isNotNull()
        & ~F.get(F.lit(WEEKDAYS), F.weekday(time)).eqNullSafe(F.col("day_of_week")),
    }
    flags = (condition.alias(name) for name, condition in checks.items())
    flagged = Staged(
        reports.withColumn("time", parse_timestamp("occurred")).select(
            "pd_district", "digest", *flags
        )
    ).frame
    duplicate_hashes = Staged(
        flagged.groupBy("digest").count().filter("count > 1").select("digest")
    )
    duplicate_counts = (
        join_lookup(reports, duplicate_hashes, ["digest"], "semi")
        .groupBy(content_cols)
        .agg(F.expr("count(*) - 1 AS repeated"))
    )
    check_results = flagged.unionByName(
        duplicate_counts.select("pd_district", "repeated"), allowMissingColumns=True
    )
    return check_results.groupBy("pd_district").agg(
        F.count("digest").alias("n_rows"),
        *(F.count_if(name).alias(name) for name in checks),
        F.expr("nvl(sum(repeated), 0) AS repeated"),
    )


def fit_daily_trends(incidents: DataFrame, *by: str) -> DataFrame:
    """Fit a least-squares line to each group's daily counts, over the combined date range of all groups.

    Days without incidents count as 0 but are never materialized: with days indexed from 0, the slope and
    intercept can be derived from a group's incident count and the sum of its incidents' day indices.
    """
    valid_incidents = filter_valid_timestamps(
        incidents.select(*by, "occurred").dropna(subset=list(by))
    )
    days = valid_incidents.select(*by, F.unix_date(F.to_date("occurred")).alias("day"))
    agg_exprs = map(
        F.expr,
        (
            "count(*) AS n",
            "sum(day) AS day_sum",
            "min(day) AS first",
            "max(day) AS last",
        ),
    )
    group_stats = Staged(
        days.groupBy(*by).agg(*agg_exprs),
        first=F.expr("nvl(min(first), 0)"),
        last=F.expr("nvl(max(last), 0)"),
    )
    first_day = group_stats.metrics["first"]
    last_day = group_stats.metrics["last"]
    n_days = last_day - first_day + 1
    twice_centred_sum = 2 * F.col("day_sum") - F.col("n") * (first_day + last_day)
    slope = F.try_divide(twice_centred_sum, F.lit(n_days * (n_days**2 - 1) / 6))
    intercept = F.col("n") / n_days - slope * ((n_days - 1) / 2)
    trends = group_stats.frame.withColumns(
        {"n_days": F.lit(n_days), "intercept": intercept, "slope": slope}
    )
    return trends.select(*by, "n", "n_days", "intercept", "slope")
