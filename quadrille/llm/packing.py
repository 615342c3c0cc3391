"""Pack documents into training sequences of several allowed lengths, with little padding and few document splits."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm.batches import flat_bytes, to_list_array
from quadrille.llm.best_fit import pack_best_fit
from quadrille.llm.subwords import Vocabulary
from quadrille.operators.joins import join_lookup
from quadrille.operators.running_totals import SortedRuns
from quadrille.scratch import Staged

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_TASK = 8192

_PLACEMENT = ["sequence_id", "capacity", "position", "doc_id", "start", "n_tokens"]


def training_costs(lengths: Sequence[int] = SEQUENCE_LENGTHS) -> dict[int, float]:
    """Return the training cost for each sequence length: fixed overhead, a per-token term and an attention term."""
    return {length: 128 + length + length**2 / 32768 for length in lengths}


def plan_sequences(
    docs: DataFrame, vocabulary: Vocabulary, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Return the packing plan: ``sequence_id, capacity, position, doc_id, start, n_tokens``, one row per piece.

    ``costs`` maps the allowed lengths to their costs, and defaults to ``training_costs()``. A document consists of its
    subwords and an end token, so a null or empty text has one token. Only documents over the maximum length are
    split, into pieces of that length and a remainder. ``start`` is the token offset in the document and ``position``
    the offset in the sequence, both zero-based. Duplicate rows and rows with a null id are packed like any other;
    extra columns are ignored. The result does not depend on how the input is partitioned.
    """
    lengths = Staged(_tokenize_with_row_ids(docs, vocabulary).drop("ids")).frame
    return _assign_pieces_to_sequences(lengths, costs).select(_PLACEMENT)


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Build the sequences planned by ``plan_sequences``, including their tokens.

    Each has its ``sequence_id``, ``capacity``, ``n_tokens`` and unpadded ``token_ids``, and the ``doc_ids``,
    ``starts`` and ``lengths`` of its pieces in order, from which attention masks can be built.
    """
    id_type = vocabulary.id_type
    id_bytes = vocabulary.id_type.itemsize

    @F.arrow_udf("array<int>")
    def concat_ids(pieces: pa.Array) -> pa.Array:
        data, bounds = flat_bytes(pieces.flatten())
        piece_offsets = pieces.offsets.to_numpy()
        return to_list_array(
            data.view(id_type).astype(np.int32),
            bounds[piece_offsets - piece_offsets[0]] // id_bytes,
        )

    encoded_df = Staged(_tokenize_with_row_ids(docs, vocabulary)).frame
    plan_df = _assign_pieces_to_sequences(encoded_df.drop("ids"), costs)
    pieces_by_row = Staged(
        plan_df.groupBy("serial").agg(
            F.collect_list(F.struct(*_PLACEMENT)).alias("pieces")
        )
    )
    pieces_df = join_lookup(
        encoded_df.select("serial", "ids"), pieces_by_row, ["serial"]
    ).select("ids", F.inline("pieces"))
    sliced_df = pieces_df.withColumn(
        "ids",
        F.expr(f"substring(ids, int({id_bytes} * start + 1), {id_bytes} * n_tokens)"),
    )
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(position, doc_id, start, n_tokens, ids))) AS pieces"
    )
    by_sequence = sliced_df.repartition("sequence_id").groupBy(
        "sequence_id", "capacity"
    )
    packed_df = by_sequence.agg(F.sum("n_tokens").alias("n_tokens"), sorted_pieces)
    piece_cols = map(
        F.expr,
        [
            "pieces.doc_id AS doc_ids",
            "pieces.start AS starts",
            "pieces.n_tokens AS lengths",
        ],
    )
    return packed_df.select(
        "sequence_id",
        "capacity",
        "n_tokens",
        *piece_cols,
        concat_ids("pieces.ids").alias("token_ids"),
    )


def _tokenize_with_row_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize and add a ``serial`` row id to distinguish duplicates. It is only stable once the table is written."""
    ids = vocabulary.encode(F.col("text"))
    encoded_df = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("digest"),
        ids.alias("ids"),
    )
    return encoded_df.withColumns(
        {
            "length": vocabulary.length(F.col("ids")),
            "serial": F.monotonically_increasing_id(),
        }
    )


def _assign_pieces_to_sequences(
    lengths: DataFrame, costs: Mapping[int, float] | None
) -> DataFrame:
    """Partition the pieces round-robin, longest first, and bin-pack each partition.

    Every partition gets the length distribution of the whole corpus, and duplicate texts go to different partitions.
    """
    costs = dict(training_costs() if costs is None else costs)
    if (
        not costs
        or min(costs) < 1
        or not all(0 < cost < math.inf for cost in costs.values())
    ):
        raise ValueError(f"lengths and their costs must be positive, not {costs}")
    max_length = max(costs)
    split_df = lengths.withColumn(
        "start", F.expr(f"explode(sequence(0L, length - 1, {max_length}))")
    )
    pieces_df = split_df.withColumn(
        "n_tokens", F.expr(f"int(least(length - start, {max_length}))")
    ).drop("length")
    n_partitions = max(1, math.ceil(pieces_df.count() / PIECES_PER_TASK))

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("before")
        bins, positions, capacities = map(
            np.array, pack_best_fit(partition["n_tokens"].to_pylist(), costs)
        )
        placement = {
            "sequence_id": bins * n_partitions + partition["hand"][0].as_py(),
            "capacity": capacities[bins].astype(np.int32),
            "position": positions.astype(np.int32),
        }
        return pa.table(
            placement
            | {
                name: partition[name]
                for name in ("doc_id", "start", "n_tokens", "serial")
            }
        )

    ranked = SortedRuns(
        pieces_df,
        [],
        [F.desc("n_tokens"), "digest", "start", "doc_id", "serial"],
        F.lit(1),
    )
    partitioned_df = (
        ranked.with_totals()
        .withColumn("hand", F.col("before") % n_partitions)
        .drop("digest", "total")
    )
    schema = "sequence_id long, capacity int, position int, doc_id long, start long, n_tokens int, serial long"
    return partitioned_df.groupBy("hand").applyInArrow(pack_partition, schema)
