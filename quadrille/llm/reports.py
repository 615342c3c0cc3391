"""Reports that run each corpus operator on a full table with default settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.llm.language_model import LanguageModel
from quadrille.llm.mixing import Mixture, fit_mixture, train_domain_classifier
from quadrille.llm.neighbours import find_nearest_neighbours
from quadrille.llm.packing import plan_sequences
from quadrille.llm.quality import SCORE_COLUMNS, co_train
from quadrille.llm.sharding import ShardTree
from quadrille.llm.simhash import find_near_duplicate_groups
from quadrille.llm.substrings import remove_repeated_passages
from quadrille.llm.subwords import Vocabulary
from quadrille.llm.surrogates import replace_personal_data
from quadrille.llm.word_frequencies import WordFrequencies
from quadrille.scratch import Staged

QUALITY_THRESHOLD = 0.5
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

# Set your own key: surrogates generated with the trial key give no protection if the originals can be guessed.
SURROGATE_KEY_CONF = "spark.quadrille.surrogates.secret"
TRIAL_KEY = "for trial runs only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_language_mixture(docs: DataFrame, labelled_df: DataFrame) -> Mixture:
    """Fit sampling rates targeting ``LANGUAGE_WEIGHTS``, trusting ``lang`` only for documents in ``labelled_df``."""
    labels_df = docs.selectExpr("doc_id", "lang AS domain").join(
        labelled_df.select("doc_id"), "doc_id", "semi"
    )
    return fit_mixture(
        docs, train_domain_classifier(docs, Staged(labels_df).frame), LANGUAGE_WEIGHTS
    )


def with_surrogates(docs: DataFrame) -> DataFrame:
    """Replace personal data with surrogates using the session's secret key, and recompute ``n_chars``."""
    pseudonymised_df = replace_personal_data(
        docs, docs.sparkSession.conf.get(SURROGATE_KEY_CONF, TRIAL_KEY)
    )
    return pseudonymised_df.withColumn(
        "n_chars", F.expr("nvl2(n_chars, nvl(length(text), n_chars), NULL)")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality (text view, page view, combined) and a ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = co_train(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored_df.select(
        "doc_id",
        *SCORE_COLUMNS,
        (F.col("quality_score") >= QUALITY_THRESHOLD).alias("keep"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that give each language its target share of tokens."""
    docs = read_table(spark, data_dir, "documents")
    rates_df = fit_language_mixture(docs, read_table(spark, data_dir, "labels")).rates(
        docs
    )
    return rates_df.select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "copies"
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with personal data replaced by realistic surrogates."""
    return with_surrogates(read_table(spark, data_dir, "documents"))


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot. Shards are size-balanced and clustered by language, source and length.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires refitting the tree.
    """
    tree = ShardTree.fit(
        read_table(spark, data_dir, "documents"),
        ["lang", "source", "n_chars"],
        shards=shards,
    )
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
    return tree.assignments().selectExpr(*columns)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document, or of its chunks, in training sequences of 512 to 8,192 tokens."""
    return plan_sequences(read_table(spark, data_dir, "documents"), Vocabulary.load())


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier text, and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window
    )
    normalised_text = F.trim(
        F.regexp_replace(F.nvl("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and self-attention models, with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = Vocabulary.load()
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 1")
    frequencies = WordFrequencies(docs, ~held_out)
    token_ids = vocabulary.encode(F.col("text"), lower_case=True)
    counts_df = frequencies.tally(
        docs, "doc_id", held_out.alias("held_out"), token_ids.alias("ids")
    )

    model = LanguageModel.train(counts_df.filter("NOT held_out"), vocabulary)
    scored_df = frequencies.score(
        counts_df.withColumn("score", model.log10_probability(F.col("ids"))).drop("ids")
    )
    columns = (
        "n_tokens",
        "n_known",
        f"{frequencies.tokens}L AS train_tokens",
        "base_score",
        "score",
    )
    return scored_df.selectExpr("doc_id", "held_out", *columns)


def similar_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 100 = 0"), k
    )
