"""Apply one corpus operator to a Parquet table and write a new one. Exits with 0 on success and 1 on failure."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille import files
from quadrille.cli import run_command
from quadrille.llm.language_model import LanguageModel
from quadrille.llm.mixing import fit_mixture, train_domain_classifier
from quadrille.llm.neighbours import find_nearest_neighbours
from quadrille.llm.packing import SEQUENCE_LENGTHS, pack_sequences, training_costs
from quadrille.llm.piecewise_hash import piecewise_hash
from quadrille.llm.quality import co_train
from quadrille.llm.sharding import ShardTree
from quadrille.llm.simhash import drop_near_duplicates
from quadrille.llm.substrings import remove_repeated_passages
from quadrille.llm.subwords import Vocabulary
from quadrille.llm.surrogates import replace_personal_data
from quadrille.scratch import Staged, scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run the operator selected on the command line and return the exit code."""
    return run_command(_parser(), argv)


def _run_job(
    spark: SparkSession, job: Callable[..., None], table: str, output: str, **options
) -> None:
    """Run ``job`` on the input table, failing fast if the output path already exists."""
    if files.exists(spark, output):
        raise FileExistsError(f"{output} already exists")
    with scope():
        job(spark.read.parquet(table), output, **options)


def _dedup(docs: DataFrame, output: str, **options) -> None:
    """keep one document of each group of near copies"""
    drop_near_duplicates(docs, **options).write.parquet(output)


def _filter(
    docs: DataFrame, output: str, labels: str, metadata: list[str], **options
) -> None:
    """keep the documents that a co-trained quality classifier accepts"""
    co_train(docs, docs.sparkSession.read.parquet(labels), metadata).accept(
        docs, **options
    ).write.parquet(output)


def _mix(
    docs: DataFrame,
    output: str,
    labels: str,
    weights: list[tuple[str, float]],
    **options,
) -> None:
    """drop or repeat documents until the domains have their shares of the words"""
    classifier = train_domain_classifier(docs, docs.sparkSession.read.parquet(labels))
    mixture = fit_mixture(docs, classifier, dict(weights), **options)
    mixture.resample(docs).write.parquet(output)
    for domain, target in mixture.target.items():
        print(
            f"{domain}: {mixture.expected[domain]:.0f} words expected, {target:.0f} wanted"
        )


def _hide(docs: DataFrame, output: str, key_file: Path) -> None:
    """replace personal data by keyed look-alikes"""
    replace_personal_data(docs, key_file.read_text().strip()).write.parquet(output)


def _shard(docs: DataFrame, output: str, **options) -> None:
    """write shards of near-equal size and similar metadata"""
    ShardTree.fit(docs, **options).write(docs, output)


def _fingerprint(docs: DataFrame, output: str) -> None:
    """list each document's piecewise hash"""
    docs.select(
        "doc_id", piecewise_hash(F.col("text")).alias("fingerprint")
    ).write.parquet(output)


def _pack(
    docs: DataFrame, output: str, vocabulary: str | None, lengths: Sequence[int]
) -> None:
    """pack the documents' subwords into training sequences"""
    pack_sequences(
        docs, Vocabulary.load(vocabulary), training_costs(lengths)
    ).write.parquet(output)


def _trim(docs: DataFrame, output: str, **options) -> None:
    """remove passages that have occurred earlier"""
    remove_repeated_passages(docs, **options).write.parquet(output)


def _score(
    docs: DataFrame, output: str, vocabulary: str | None, learn_from: str | None = None
) -> None:
    """list each document's log10 probability and its perplexity per subword"""
    tokenizer = Vocabulary.load(vocabulary)
    columns = "doc_id", tokenizer.encode(F.col("text")).alias("ids")
    training_df = encoded_df = Staged(docs.select(*columns)).frame
    if learn_from:
        training_df = Staged(
            docs.sparkSession.read.parquet(learn_from).select(*columns)
        ).frame
    score = LanguageModel.train(training_df, tokenizer).log10_probability(F.col("ids"))
    scored_df = encoded_df.select(
        "doc_id",
        tokenizer.length(F.col("ids")).alias("n_subwords"),
        score.alias("score"),
    )
    scored_df.withColumn(
        "perplexity", F.expr("pow(10, -score / n_subwords)")
    ).write.parquet(output)


def _search(vectors: DataFrame, output: str, queries: str, **options) -> None:
    """list the nearest embeddings to each query"""
    find_nearest_neighbours(
        vectors, vectors.sparkSession.read.parquet(queries), **options
    ).write.parquet(output)


def _weight(argument: str) -> tuple[str, float]:
    domain, weight = argument.rsplit("=", 1)
    return domain, float(weight)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadrille.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable[..., None]) -> argparse.ArgumentParser:
        """Register a subcommand for ``job``. Omitted options fall back to the operator's defaults."""
        subparser = subparsers.add_parser(
            name, help=job.__doc__, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("table", help="Parquet file or folder to read")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(run=_run_job, job=job)
        return subparser

    dedup = add_command("dedup", _dedup)
    dedup.add_argument("--shingle-words", type=int)
    dedup.add_argument(
        "--max-distance", type=int, help="bits in which linked fingerprints may differ"
    )

    quality = add_command("filter", _filter)
    quality.add_argument(
        "labels", help="Parquet table of doc_id and quality, which is 0 or 1"
    )
    quality.add_argument(
        "--metadata",
        nargs="+",
        default=["source", "lang"],
        help="columns for the page view",
    )
    quality.add_argument(
        "--threshold", type=float, help="least probability of good quality"
    )

    mix = add_command("mix", _mix)
    mix.add_argument("labels", help="Parquet table of doc_id and domain")
    mix.add_argument("weights", nargs="+", type=_weight, metavar="domain=weight")
    mix.add_argument("--budget", type=float, help="words in the result")
    mix.add_argument("--max-rate", type=float, help="how often a document may be taken")

    add_command("hide", _hide).add_argument(
        "key_file", type=Path, help="local file that holds the secret key"
    )

    shard = add_command("shard", _shard)
    shard.add_argument("dimensions", nargs="+", help="columns to split by")
    shard.add_argument("--target-bytes", type=int)
    shard.add_argument(
        "--shards", type=int, help="a fixed number of shards instead of a target size"
    )

    add_command("fingerprint", _fingerprint)
    add_command("trim", _trim).add_argument(
        "--window", type=int, help="words from which a passage counts"
    )

    pack = add_command("pack", _pack)
    score = add_command("score", _score)
    pack.add_argument(
        "--lengths",
        nargs="+",
        type=int,
        default=SEQUENCE_LENGTHS,
        help="permitted sequence lengths",
    )
    score.add_argument(
        "--learn-from", help="documents to train on instead of the scored ones"
    )
    for command in (pack, score):
        command.add_argument(
            "--vocabulary",
            default=None,
            help="tiktoken rank file, if not the one in TOKENIZER_DIR",
        )

    search = add_command("search", _search)
    search.add_argument(
        "queries", help="Parquet table of vec_id and embedding, like the searched one"
    )
    search.add_argument("-k", type=int, help="neighbours per query")
    search.add_argument(
        "--recall", type=float, help="share of the true neighbours to calibrate for"
    )
    return parser
