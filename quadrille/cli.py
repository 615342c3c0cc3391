"""Command-line interface for the end-to-end jobs, data loads and reports. Exits with 0 on success and 1 on failure."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from quadrille.bad_rows import OnError
from quadrille.jobs.briefing import build_patrol_briefing
from quadrille.jobs.category_forecast import TOP_K, forecast_from_csv
from quadrille.jobs.hotspots import SEED, hotspots_from_csv
from quadrille.jobs.rank_dump import rank_dump
from quadrille.jobs.regression_models import fit_file
from quadrille.operators.naive_bayes import SCORINGS
from quadrille.operators.pagerank import DAMPING, ITERATIONS
from quadrille.plans import (
    forecasting,
    hotspots,
    incidents,
    link_graph,
    ranking,
    regression,
)
from quadrille.session import build_session
from quadrille.sources.incident_csv import load_exports
from quadrille.sources.lines import read_numbered_lines
from quadrille.sources.numeric_rows import load_rows
from quadrille.sources.wiki_dump import load_pages

LOADS = {"pages": load_pages, "numbers": load_rows, "incidents": load_exports}

REPORTS = {
    name: report
    for module in (link_graph, ranking, regression, incidents, forecasting, hotspots)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its result as tab-separated lines."""
    return run_command(_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Call the subcommand's ``run`` handler with a SparkSession and the parsed options, and return the exit code."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    handler = options.pop("run")
    try:
        handler(
            SparkSession.getActiveSession()
            or build_session(f"{parser.prog} {command}"),
            **options,
        )
    except (ValueError, OSError, RuntimeError, PySparkException, Py4JError) as error:
        print(f"{command} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _rank(spark: SparkSession, **options) -> None:
    rank_dump(spark, **options)
    print(f"ranking written to {options['output']}")


def _regress(spark: SparkSession, **options) -> None:
    _print_result(fit_file(spark, **options))


def _forecast(spark: SparkSession, scoring: str, **options) -> None:
    _print_result(
        forecast_from_csv(spark, scorings=[scoring], **options).drop("scoring")
    )


def _hotspots(spark: SparkSession, **options) -> None:
    _print_result(hotspots_from_csv(spark, **options))


def _briefing(spark: SparkSession, **options) -> None:
    _print_result(build_patrol_briefing(spark, **options))


def _load(
    spark: SparkSession, kind: str, inputs: list[str], output: str, on_error: OnError
) -> None:
    result = LOADS[kind](read_numbered_lines(spark, inputs), output, on_error)
    print(
        f"{result.accepted.count()} lines accepted and {result.quarantine.count()} quarantined under {output}"
    )


def _report(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    REPORTS[name](spark, data_dir).write.parquet(output)
    print(f"{name} written to {output}")


def _print_result(result_df: DataFrame) -> None:
    """Print the header and rows as tab-separated values, sorted by the first column."""
    for row in [result_df.columns, *sorted(result_df.collect())]:
        print(*row, sep="\t")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadrille", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    error_args = argparse.ArgumentParser(add_help=False)
    error_args.add_argument(
        "--on-error",
        choices=["fail", "drop"],
        default="fail",
        help="what bad input rows do",
    )
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument(
        "path",
        help="incident CSV with a header, or a folder or glob pattern of such files",
    )
    csv_args.add_argument(
        "--multi-line", action="store_true", help="quoted fields may hold line breaks"
    )

    rank = commands.add_parser(
        "rank", parents=[error_args], help="rank the pages of a wiki dump"
    )
    rank.add_argument("inputs", nargs="+", help="dump files, folders or glob patterns")
    rank.add_argument("output", help="new folder for the ranking")
    rank.add_argument("--iterations", type=int, default=ITERATIONS)
    rank.add_argument("--damping", type=float, default=DAMPING)
    rank.add_argument(
        "--parts", dest="single_file", action="store_false", help="write several files"
    )
    rank.set_defaults(run=_rank)

    regress = commands.add_parser(
        "regress", parents=[error_args], help="fit a least-squares regression"
    )
    regress.add_argument("path", help="file of y,x1,...,xp lines")
    regress.set_defaults(run=_regress)

    forecast = commands.add_parser(
        "forecast",
        parents=[csv_args, error_args],
        help="name the likeliest offence categories",
    )
    forecast.add_argument("district")
    forecast.add_argument("weekday")
    forecast.add_argument("alpha", help="smoothing value, at least 0")
    forecast.add_argument("--scoring", choices=SCORINGS, default="laplace")
    forecast.add_argument(
        "-k", type=int, default=TOP_K, help="how many categories to name"
    )
    forecast.set_defaults(run=_forecast)

    cluster = commands.add_parser(
        "hotspots",
        parents=[csv_args, error_args],
        help="cluster one category's incidents",
    )
    cluster.add_argument("k", type=int)
    cluster.add_argument("iterations", type=int)
    cluster.add_argument("category")
    cluster.add_argument("--seed", type=int, default=SEED)
    cluster.set_defaults(run=_hotspots)

    briefing = commands.add_parser(
        "briefing",
        parents=[csv_args, error_args],
        help="likeliest categories and their hot spots",
    )
    briefing.add_argument("district")
    briefing.add_argument("weekday")
    briefing.add_argument("alpha", help="smoothing value, at least 0")
    briefing.add_argument("-k", type=int, default=3, help="hot spots per category")
    briefing.add_argument("--iterations", type=int, default=3)
    briefing.add_argument("--seed", type=int, default=SEED)
    briefing.set_defaults(run=_briefing)

    load = commands.add_parser(
        "load",
        parents=[error_args],
        help="turn raw files into a table and a quarantine",
    )
    load.add_argument("kind", choices=LOADS)
    load.add_argument("inputs", nargs="+", help="text files, folders or glob patterns")
    load.add_argument("output", help="new folder for both tables")
    load.set_defaults(run=_load)

    reports = commands.add_parser(
        "report", help="run a ready-made report over a folder of tables"
    )
    report_commands = reports.add_subparsers(dest="name", required=True, metavar="name")
    for name, report_fn in REPORTS.items():
        report = report_commands.add_parser(
            name, help=inspect.getdoc(report_fn).splitlines()[0]
        )
        report.add_argument("data_dir", help="folder of Parquet tables")
        report.add_argument("output", help="new folder for the result")
    reports.set_defaults(run=_report)
    return parser
