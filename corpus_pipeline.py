"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. Every stage except the last preserves its input columns, including any extra ones. All columns are
nullable, texts are never truncated, and empty input produces empty output.

Executors hold several off-heap copies of each batch of texts and retain that memory for later tasks, so stages that
run Python code cap the session's Arrow batch size at ``BATCH_BYTES``. The setting stays in effect after a stage
returns because its result is evaluated lazily, on write; ``run`` restores the original value.
"""

from pyspark.sql import DataFrame, SparkSession

from quadrille.llm.packing import pack_sequences
from quadrille.llm.quality import co_train
from quadrille.llm.reports import (
    QUALITY_THRESHOLD,
    fit_language_mixture,
    read_table,
    with_surrogates,
)
from quadrille.llm.simhash import drop_near_duplicates
from quadrille.llm.subwords import Vocabulary
from quadrille.scratch import Staged
from quadrille.session import limit_batch_bytes, restoring_batch_bytes

BATCH_BYTES = 3 << 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the co-trained quality classifier, or whose text is null or has no words.

    Duplicate rows get the same result. The score threshold is inclusive.
    """
    limit_batch_bytes(spark, BATCH_BYTES)
    return co_train(docs, read_table(spark, sf_dir, "labels")).accept(
        docs, QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each group connected by a SimHash Hamming distance of at most 3.

    Duplicate rows collapse to one. Texts that are null or have no words form a single group, and null ids sort last.
    """
    limit_batch_bytes(spark, BATCH_BYTES)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with surrogate values, without dropping any documents.

    Null and empty texts are unchanged, and duplicate rows stay identical. ``n_chars`` is updated unless it is null.
    """
    return with_surrogates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target language distribution.

    Copies keep their ``doc_id``. Texts that are null or have no words are dropped, and duplicate rows are each sampled
    the same number of times.
    """
    limit_batch_bytes(spark, BATCH_BYTES)
    return fit_language_mixture(docs, read_table(spark, sf_dir, "labels")).resample(
        docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into subwords and pack them into sequences of 512 to 8,192 tokens.

    A null or empty text becomes a single end token, oversized texts are split, and duplicate rows are each packed.
    """
    limit_batch_bytes(spark, BATCH_BYTES)
    return pack_sequences(docs, Vocabulary.load())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", hide_personal_data),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    staged = None
    with restoring_batch_bytes(spark):
        for _, stage in STAGES:
            staged = Staged(stage(spark, docs, sf_dir)).replacing(staged)
            docs = staged.frame
    return docs
