"""A unigram word-frequency model, used as the baseline for language model scores.

Texts are tokenized by lower-casing A-Z, splitting on ASCII whitespace and appending one end-of-text token.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.llm.batches import (
    lengths_to_bounds,
    split_words_flat,
    iter_slices,
    to_list_array,
    segment_sums,
)
from quadrille.scratch import Staged
from quadrille.session import get_shuffle_partitions

SMOOTHING = 0.5
COMMON_WORDS = 250_000
COMMON_BYTES = 8 << 20

# A large chunk of texts shares one word hash table, but is tokenized in slices that fit in the CPU cache.
_TABLE_BYTES = 32 << 20
_SLICE_BYTES = 1 << 18
_ENTRY_BYTES = 64


class WordFrequencies:
    """Exact word counts over the rows of ``docs`` where ``is_training`` is true.

    The counts are staged in a table. Only the most frequent words, up to ``COMMON_WORDS`` and ``COMMON_BYTES``, are
    broadcast. They are selected over all rows, so the join on the remaining words has no hot keys.
    """

    def __init__(self, docs: DataFrame, is_training: Column):
        flagged_docs = docs.select(
            "text", F.nvl(is_training, F.lit(False)).alias("trains")
        )
        partial_counts = flagged_docs.mapInArrow(
            _count_words, "word string, seen long, trained long"
        )
        # The counts are pre-aggregated, so another partial aggregation before the shuffle would remove few rows.
        by_word = partial_counts.repartition("word").groupBy("word")
        self._counts = Staged(
            by_word.agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained")),
            tokens=F.expr("nvl(sum(trained), 0)"),
            distinct=F.expr("count_if(trained > 0)"),
            ends=F.expr("nvl(sum(if(word = '', trained, 0)), 0)"),
            table_bytes=F.expr(
                f"nvl(sum(2L * octet_length(word) + {_ENTRY_BYTES}), 0)"
            ),
        )
        self.tokens: int = self._counts.metrics["tokens"]
        self.distinct: int = self._counts.metrics["distinct"]

    def tally(self, docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Scan the texts once and stage the ``tally`` and ``serial`` columns that ``score`` requires.

        ``passthrough_cols`` are evaluated in the same pass and staged with them.
        """
        doc_stats = docs.select(*passthrough_cols, self._common_part().alias("tally"))
        return Staged(
            doc_stats.withColumn("serial", F.monotonically_increasing_id())
        ).frame

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Replace ``tally`` and ``serial`` with ``n_tokens``, ``n_known`` (seen in training) and ``base_score``.

        The score is the sum of ``log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))`` over the tokens. A null
        text is treated as empty, so it has only the end-of-text token.
        """
        rare_counts = self._with_counts(
            doc_stats.select("serial", F.explode("tally.rare").alias("word"))
        )
        gain = F.sum(F.log10(1 + F.col("trained") / SMOOTHING)).alias("rare_gain")
        rare_stats = rare_counts.groupBy("serial").agg(
            F.count("*").alias("rare_known"), gain
        )

        n_end_tokens = self._counts.metrics["ends"]
        unseen_log_prob = math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1))
        )
        base_score = (
            F.expr("gain + nvl(rare_gain, 0)")
            + math.log10(1 + n_end_tokens / SMOOTHING)
            + F.col("n_tokens") * unseen_log_prob
        )
        n_known = F.expr(
            f"known + nvl(rare_known, 0) + {int(n_end_tokens > 0)} AS n_known"
        )
        passthrough = F.struct(
            *(f"`{name}`" for name in doc_stats.drop("tally", "serial").columns)
        ).alias("carried")
        common_stats = doc_stats.select(
            passthrough, "serial", "tally.n_tokens", "tally.known", "tally.gain"
        )
        joined = common_stats.join(rare_stats, "serial", "left")
        return joined.select(
            "carried.*", "n_tokens", n_known, base_score.alias("base_score")
        )

    def _with_counts(self, words: DataFrame) -> DataFrame:
        """Inner-join ``words`` to nonzero ``trained`` counts, using a shuffle hash join partitioned by table size."""
        n_partitions = max(
            get_shuffle_partitions(words.sparkSession),
            1 + self._counts.metrics["table_bytes"] // _TABLE_BYTES,
        )
        training_counts = (
            self._counts.frame.filter("trained > 0")
            .select("word", "trained")
            .repartition(n_partitions, "word")
        )
        return words.repartition(n_partitions, "word").join(
            training_counts.hint("shuffle_hash"), "word"
        )

    def _common_part(self) -> Column:
        """Compute each text's token counts, the score gain of its common words over unseen ones, and its rare words."""
        common_words = self._counts.frame.sparkSession.sparkContext.broadcast(
            self._common_words()
        )

        def compute_stats(texts: pa.Array) -> pa.Array:
            (words, bounds), counts = _tokenize_lowercase(texts), np.append(
                common_words.value["trained"].to_numpy(), 0
            )
            indices = (
                pc.index_in(words, common_words.value["word"]).fill_null(-1).to_numpy()
            )
            is_rare = indices < 0
            fields = {
                "n_tokens": np.diff(bounds) + 1,
                "known": segment_sums((counts > 0)[indices], bounds),
                "gain": segment_sums(np.log10(1 + counts / SMOOTHING)[indices], bounds),
                "rare": to_list_array(
                    words.filter(is_rare).combine_chunks(),
                    lengths_to_bounds(segment_sums(is_rare, bounds)),
                ),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        @F.arrow_udf("n_tokens long, known long, gain double, rare array<string>")
        def compute_stats_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [compute_stats(chunk) for chunk in iter_slices(texts, _TABLE_BYTES)]
            )

        return compute_stats_udf("text")

    def _common_words(self) -> pa.Table:
        """Collect the most frequent words within the broadcast limits, in whole frequency bins (four per doubling)."""
        binned = self._counts.frame.withColumn("band", F.expr("int(4 * log2(seen))"))
        histogram = (
            binned.groupBy("band")
            .agg(F.count("*"), F.sum(F.octet_length("word")))
            .collect()
        )
        min_bin, total_words, total_bytes = math.inf, 0, 0
        for bin_id, bin_words, bin_bytes in sorted(histogram, reverse=True):
            total_words = total_words + bin_words
            total_bytes = total_bytes + bin_bytes
            if total_words <= COMMON_WORDS and total_bytes <= COMMON_BYTES:
                min_bin = bin_id
        return (
            binned.filter(F.col("band") >= min_bin)
            .select("word", "trained")
            .toArrow()
            .combine_chunks()
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for large chunks of each batch. The end-of-text token counts as the empty string."""
    for batch in batches:
        is_training = batch["trains"].to_numpy(zero_copy_only=False)
        offset = 0
        for texts in iter_slices(batch["text"], _TABLE_BYTES):
            yield _build_word_count_batch(
                texts, is_training[offset : offset + len(texts)]
            )
            offset += len(texts)
        yield pa.record_batch(
            {
                "word": [""],
                "seen": [len(is_training)],
                "trained": [int(is_training.sum())],
            }
        )


def _build_word_count_batch(texts: pa.Array, is_training: np.ndarray) -> pa.RecordBatch:
    words, bounds = _tokenize_lowercase(texts)
    words = words.dictionary_encode().combine_chunks()
    codes, (total_counts, training_counts) = words.indices.to_numpy(), np.zeros(
        (2, len(words.dictionary)), np.int64
    )
    np.add.at(total_counts, codes, 1)
    np.add.at(training_counts, codes[is_training.repeat(np.diff(bounds))], 1)
    return pa.record_batch(
        {
            "word": words.dictionary.cast(pa.string()),
            "seen": total_counts,
            "trained": training_counts,
        }
    )


def _tokenize_lowercase(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Lower-case the texts (ASCII only) and tokenize them with ``split_words_flat``."""
    words, bounds = zip(
        *(
            split_words_flat(pc.ascii_lower(chunk))
            for chunk in iter_slices(texts, _SLICE_BYTES)
        ),
        strict=True,
    )
    return pa.chunked_array(words), lengths_to_bounds(
        np.concatenate([*map(np.diff, bounds)])
    )
