"""Subword tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import os
import re
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    iter_slices,
)

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern applied before byte-level BPE merges. The group is matched without backtracking.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# BPE merging is quadratic in word length. Chunks end at a word boundary unless the word reaches 20,000 characters.
_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?=[ \n]))|.{1,20000}", re.DOTALL)

# A large batch of texts shares one word dictionary, but is pre-tokenized in slices that fit in the CPU cache.
_DICTIONARY_BYTES = 32 << 20
_SLICE_BYTES = 1 << 18
_WORDS_PER_BATCH = 1 << 15


class Vocabulary(NamedTuple):
    """The bytes of each subword, indexed by token id. The id after the last subword is the end-of-text token."""

    pieces: list[bytes]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a tiktoken rank file, by default ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory.

        Only the driver reads the file; executors receive its contents with their tasks.
        """
        lines = (
            Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
            .read_bytes()
            .splitlines()
        )
        pieces_by_rank = {
            int(rank): base64.b64decode(piece)
            for piece, rank in map(bytes.split, lines)
        }
        return cls([pieces_by_rank[rank] for rank in range(len(pieces_by_rank))])

    @property
    def end_id(self) -> int:
        """The end-of-text token id appended to every text."""
        return len(self.pieces)

    @property
    def id_type(self) -> np.dtype:
        """The dtype that ``encode`` uses to store token ids."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encode(self, text: Column, lower_case: bool = False) -> Column:
        """Return a text's token ids followed by ``end_id``, packed into a binary value.

        Null texts are treated as empty. ``lower_case`` applies to A-Z only.
        """
        encoder = Encoder(self)

        @F.arrow_udf("binary")
        def subword_ids(texts: pa.Array) -> pa.Array:
            batches = iter_slices(texts, _DICTIONARY_BYTES)
            ids = pa.concat_arrays(
                [
                    encoder.encode(pc.ascii_lower(batch) if lower_case else batch)
                    for batch in batches
                ]
            )
            # The worker outlives the task, and Arrow's pool would otherwise retain the dictionary's memory.
            pa.default_memory_pool().release_unused()
            return ids

        return subword_ids(text)

    def length(self, packed_ids: Column) -> Column:
        """Return the number of token ids in a value produced by ``encode``."""
        return (F.octet_length(packed_ids) / self.id_type.itemsize).cast("long")


class Encoder:
    """A BPE encoder that encodes each distinct word only once, producing the same ids as encoding whole texts.

    A space next to a printable ASCII character always starts a ``SPLIT_PATTERN`` match, so it is a safe split point.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {piece: rank for rank, piece in enumerate(self._vocabulary.pieces)}
        return tiktoken.Encoding(
            "subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _piece_bytes(self) -> np.ndarray:
        return np.array([len(piece) for piece in self._vocabulary.pieces])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, including its end-of-text token."""
        words, word_bounds = zip(
            *map(_pretokenize, iter_slices(texts, _SLICE_BYTES)), strict=True
        )
        dict_array = pa.chunked_array(words).dictionary_encode().combine_chunks()
        batch_offsets = range(0, len(dict_array.dictionary) or 1, _WORDS_PER_BATCH)
        encoded_words = pa.concat_arrays(
            [
                self._encode_words(
                    dict_array.dictionary.slice(offset, _WORDS_PER_BATCH)
                )
                for offset in batch_offsets
            ]
        )
        slices = zip(
            lengths_to_bounds([len(chunk) for chunk in words])[:-1],
            word_bounds,
            strict=True,
        )
        encoded_slices = [
            self._ended(
                encoded_words.take(dict_array.indices.slice(start, bounds[-1])), bounds
            )
            for start, bounds in slices
        ]
        return pa.concat_arrays(encoded_slices)

    def _ended(self, encoded_words: pa.Array, word_bounds: np.ndarray) -> pa.Array:
        (ids, id_bounds), id_type = flat_bytes(encoded_words), self._vocabulary.id_type
        text_bounds = id_bounds[word_bounds] // id_type.itemsize
        terminated_ids = np.insert(
            ids.view(id_type), text_bounds[1:], self._vocabulary.end_id
        )
        return to_binary_array(
            terminated_ids, text_bounds + np.arange(len(text_bounds))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in bulk, concatenating them wherever the tokenizer is guaranteed to split them again."""
        data, bounds = flat_bytes(words)
        runs = to_binary_array(
            data, bounds[~_find_split_points(data, bounds)[bounds]]
        ).cast(pa.string())
        chunks = (
            chunk for run in runs.to_pylist() for chunk in _CHUNK_PATTERN.findall(run)
        )
        encoded_chunks = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in chunks
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded_chunks]).astype(
            self._vocabulary.id_type
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_bounds(self._piece_bytes.take(ids)), bounds)
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words with their leading space. Return the words and each text's word bounds."""
    data, bounds = flat_bytes(texts)
    is_split_point = _find_split_points(data, bounds)
    is_split_point[bounds] = True
    split_points = np.flatnonzero(is_split_point)
    return to_binary_array(data, split_points), np.searchsorted(split_points, bounds)


def _find_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a printable character or precede one in the same text."""
    is_printable = np.append((data > ord(" ")) & (data <= ord("~")), False)
    is_printable_continuation = is_printable.copy()
    is_printable_continuation[bounds] = False
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (data[1:] == ord(" ")) & (
        is_printable[:-2] | is_printable_continuation[2:]
    )
    return is_split_point
