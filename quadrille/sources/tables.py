"""Load the Parquet tables used by the built-in reports, and query any DataFrame with SQL."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import files
from quadrille.session import get_core_count

_MIN_REPARTITION_BYTES = 2 << 20
_SPLIT_BYTES = 128 << 20
_LINES_PER_CHUNK = 128

REPORT_FIELDS = (
    "occurred",
    "category",
    "details",
    "day_of_week",
    "pd_district",
    "outcome",
    "address",
    "x",
    "y",
)

_REPORT_SCHEMA = ", ".join(f"{field} string" for field in REPORT_FIELDS)
_LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "wiki_lines": _LINES_SCHEMA,
    "wiki_edits": "edit_id bigint, edited_at timestamp_ntz, title string, deleted boolean, body string",
    "link_pairs": "src string, dst string",
    "incidents": f"incident_id bigint, {_REPORT_SCHEMA}",
    "incident_updates": (
        f"update_id bigint, incident_id bigint, changed_at timestamp_ntz, deleted boolean, {_REPORT_SCHEMA}"
    ),
    "incident_lines": _LINES_SCHEMA,
    "forecast_requests": (
        "request_id bigint, asked_at timestamp_ntz, pd_district string, day_of_week string, alpha string"
    ),
    "patrol_posts": "post_id bigint, post_name string, x double, y double",
    "yx_lines": _LINES_SCHEMA,
    "x_lines": "line_id bigint, model_name string, line string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw lines, repartitioning across all cores if its input splits would underuse them.

    Parsing a line costs far more than shuffling it. A table with a full split for every core is not shuffled.
    """
    lines = load_table(spark, data_dir, name)
    num_cores = get_core_count(spark)
    if (
        _MIN_REPARTITION_BYTES
        < files.size_in_bytes(spark, _path(data_dir, name))
        < num_cores * _SPLIT_BYTES
    ):
        return lines.repartition(num_cores, F.expr(f"line_id DIV {_LINES_PER_CHUNK}"))
    return lines


def query_view(
    rows: DataFrame, name: str, sql: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query with ``rows`` available as the table ``name``.

    ``params`` are bound to named parameter markers (``:param``), so quotes in values need no escaping.
    The name is scoped to this statement and does not affect any view in the session.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a table name")
    statement = sql.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
    query = f"WITH {name} AS (SELECT * FROM {{rows}}) (\n{statement}\n)"
    return rows.sparkSession.sql(query, args=dict(params or {}), rows=rows)


@contextmanager
def registered(rows: DataFrame, name: str) -> Iterator[Callable[..., DataFrame]]:
    """Register ``rows`` as a temp view under an unused name, and yield a reusable ``run_query(sql, **params)``.

    ``params`` are bound to named parameter markers (``:param``). The view is dropped on exit; results remain valid.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a table name")
    spark = rows.sparkSession
    rows.createTempView(name)
    with ExitStack() as stack:
        stack.callback(spark.catalog.dropTempView, name)
        yield lambda sql, /, **params: spark.sql(sql, args=params)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
