"""Context-triggered piecewise hashes (Kornblum, 2006): short fingerprints that stay similar when a text is edited.

A rolling hash of the last seven bytes ends a piece once every ``block size`` bytes on average. Since the boundaries
are content-defined, an edit changes only the pieces that it touches. A signature has one character per piece.
"""

import math
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.llm.batches import mix64

# The Base64 alphabet.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW_BYTES = 7


def piecewise_hash(text: Column, max_pieces: int = 64) -> Column:
    """Hash the UTF-8 bytes of a whole text to ``block size:signature:signature at twice that size``.

    The block size is a power of two that yields at most ``max_pieces`` characters while half of it yields more, so
    signatures are never truncated. A run of identical pieces is one character. Null and empty texts hash to ``1::``.
    """
    if max_pieces < 1:
        raise ValueError(f"a signature needs at least one piece, not {max_pieces}")

    @F.arrow_udf("string")
    def hash_texts(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text.as_py() or b"", max_pieces)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(fingerprints, pa.string())

    return hash_texts(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    Signatures with the same block size score 1 minus their edit distance divided by the longer length, and the
    highest score is returned. Fingerprints whose block sizes differ by more than a factor of two score 0.
    """
    left_size, left_fine, left_coarse = _fields(left)
    right_size, right_fine, right_coarse = _fields(right)
    return (
        F.when(
            left_size == right_size,
            F.greatest(
                _edit_similarity(left_fine, right_fine),
                _edit_similarity(left_coarse, right_coarse),
            ),
        )
        .when(left_size == 2 * right_size, _edit_similarity(left_fine, right_coarse))
        .when(2 * left_size == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left_size != right_size, 0.0)
    )


def _fields(fingerprint: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        F.split_part(fingerprint, F.lit(":"), F.lit(index)) for index in (1, 2, 3)
    )
    return block_size.cast("long"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )


def _fingerprint(text: bytes, max_pieces: int) -> str:
    windows = np.ndarray(len(text), "<u8", bytes(7) + text, strides=1) >> np.uint64(
        64 - 8 * WINDOW_BYTES
    )
    rolling_hashes = mix64(~windows)

    @cache
    def compute_signature(exponent: int) -> str:
        boundaries = (
            np.flatnonzero(rolling_hashes[:-1] < (1 << 64 >> exponent)) + 1
        ).tolist()
        pieces = (
            text[start:stop] for start, stop in pairwise([0, *boundaries, len(text)])
        )
        return "".join(
            [
                ALPHABET[xxhash.xxh3_64_intdigest(piece) % 64]
                for piece, _ in groupby(pieces)
                if piece
            ]
        )

    exponent = math.ceil(math.log2(max(len(text) / max_pieces, 1)))
    while len(compute_signature(exponent)) > max_pieces:
        exponent += 1
    while exponent and len(compute_signature(exponent - 1)) <= max_pieces:
        exponent -= 1
    return f"{1 << exponent}:{compute_signature(exponent)}:{compute_signature(exponent + 1)}"
