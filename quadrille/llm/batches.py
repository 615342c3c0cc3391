"""Array utilities for Arrow text batches, shared by executor-side code. Null texts are treated as empty."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_BYTES = 256


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes for each vocabulary entry."""
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                self.vocabulary.cast(pa.large_binary()).to_numpy(False),
            )
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts with ``split_words_flat`` and dictionary-encode the words."""
    words, bounds = split_words_flat(texts)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def split_words_flat(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat word array with the bounds of each text."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_tokens = tokens.flatten()
    is_word = pc.binary_length(flat_tokens).to_numpy() > 0
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    return flat_tokens.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def word_offsets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the start offset of each ``split_words`` word in the buffer returned by ``flat_bytes``."""
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[bounds] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)


def iter_slices(values: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` bytes to limit memory use. Values are never split."""
    ends = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(ends // target_bytes)) + 1), len(values)]
    ):
        yield values[start:stop]


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the bounds of each value."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split a flat array at ``bounds`` into one binary value per segment."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(data: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Split a flat array at ``bounds`` into one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), data)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), width)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. Booleans are summed as 0 or 1."""
    non_empty = np.flatnonzero(np.diff(bounds))
    totals = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def segment_histograms(
    values: np.ndarray, bounds: np.ndarray, num_bins: int
) -> np.ndarray:
    """Count the occurrences of each value in ``range(num_bins)`` per segment."""
    num_segments = len(bounds) - 1
    flat_indices = (
        np.repeat(np.arange(num_segments) * num_bins, np.diff(bounds)) + values
    )
    return np.bincount(flat_indices, minlength=num_segments * num_bins).reshape(
        num_segments, num_bins
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses each input bit across the output."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _ODD_MULTIPLIER
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes by repeatedly doubling smaller windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_size += step
    return hashes
