"""Read and write rankings as ``rank<TAB>page`` lines in descending rank order, without a header or quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import files
from quadrille.session import get_shuffle_partitions
from quadrille.sources.lines import read_lines, read_numbered_lines

SINGLE_FILE_NAME = "ranking.tsv"

# Spark pads part numbers to five digits, so additional part files would not sort correctly by name.
_MAX_PART_FILES = 100_000


def sort_by_rank(ranks: DataFrame) -> DataFrame:
    """Sort pages by descending rank. The page name is part of the range partitioning key to avoid skew from ties."""
    return ranks.select("page_rank", "page").orderBy(F.desc("page_rank"), "page")


def write_ranking(ranks: DataFrame, output_dir: str, single_file: bool = False) -> None:
    """Write a ranking to a new directory as part files that are globally sorted when read in name order.

    With ``single_file``, lines are still formatted in parallel, but a single task sorts and writes them;
    prefer multiple files for very large rankings. Each file is committed atomically. A page name containing
    a line break fails the job.
    """
    spark = ranks.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    page = F.col("page")
    line_break_error = F.raise_error(
        F.concat(F.lit("a page name holds a line break: "), page)
    )
    validated_page = F.when(
        page.contains("\n") | page.contains("\r"), line_break_error
    ).otherwise(page)
    line = F.concat_ws("\t", F.col("page_rank").cast("string"), validated_page).alias(
        "line"
    )
    lines = ranks.select("page_rank", "page", line)
    sort_keys = [F.desc("page_rank"), "page"]
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions(sort_keys)
    elif get_shuffle_partitions(spark) > _MAX_PART_FILES:
        lines = lines.repartitionByRange(
            _MAX_PART_FILES, *sort_keys
        ).sortWithinPartitions(sort_keys)
    else:
        lines = sort_by_rank(ranks).select(line)
    # Single-file output needs no _SUCCESS marker because the final rename signals completion.
    options = {
        "maxRecordsPerFile": 0,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": not single_file,
    }
    lines.select("line").write.options(**options).text(output_dir, compression="none")
    if single_file:
        (part_file,) = files.list_visible_names(spark, output_dir)
        files.commit_file(
            spark, f"{output_dir}/{part_file}", f"{output_dir}/{SINGLE_FILE_NAME}"
        )


def read_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``page`` and ``page_rank`` from a saved ranking."""
    return _parse_ranking_lines(read_lines(spark, input_dir))


def read_numbered_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a saved ranking with a 1-based ``line_no``, counted across files in name order."""
    return _parse_ranking_lines(
        read_numbered_lines(spark, input_dir), F.col("line_id").alias("line_no")
    )


def _parse_ranking_lines(lines: DataFrame, *extra_columns: Column) -> DataFrame:
    fields = F.split("line", "\t", 2)
    return lines.select(
        fields[1].alias("page"),
        fields[0].cast("double").alias("page_rank"),
        *extra_columns,
    )
