"""Compare every report expressible in SQL with its reference query on typical, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from quadrille.plans import (
    forecasting,
    forecasting_sql,
    hotspots,
    hotspots_sql,
    incidents,
    incidents_sql,
    link_graph,
    link_graph_sql,
    ranking,
    ranking_sql,
    regression,
    regression_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_MODULES = {
    link_graph: link_graph_sql,
    ranking: ranking_sql,
    regression: regression_sql,
    incidents: incidents_sql,
    forecasting: forecasting_sql,
    hotspots: hotspots_sql,
}

# Each reference query is named after its report function, in uppercase.
REPORT_SQL_CASES = [
    pytest.param(report, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in REFERENCE_SQL_MODULES.items()
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since running them serially would leave most cores idle."""

    def compare(report, sql):
        assert_matches_sql(report(spark, data_dir), data_dir, sql)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    sql_by_report = {params["report"]: params["sql"] for params in selected_params}
    with ThreadPoolExecutor(5) as pool:
        yield {
            report: pool.submit(compare, report, sql)
            for report, sql in sql_by_report.items()
        }


@pytest.mark.parametrize(("report", "sql"), REPORT_SQL_CASES)
def test_report_matches_reference_sql(comparisons, report, sql):
    comparisons[report].result()
