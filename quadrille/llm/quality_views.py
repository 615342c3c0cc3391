"""Feature extraction for the quality classifier's two co-training views. The feature sets are disjoint."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.llm.batches import (
    as_matrix,
    flat_bytes,
    segment_histograms,
    iter_slices,
    segment_ids,
    split_words,
    window_hashes,
)

WORD_BUCKETS = 128
METADATA_BUCKETS = 64

# Byte classes: lowercase, uppercase, digits, prose punctuation, "!" and "?", other symbols, and non-ASCII bytes.
_BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
]

NUM_TEXT_FEATURES = 2 * (len(_BYTE_CLASSES) + 5) + WORD_BUCKETS
NUM_PAGE_FEATURES = 5 + METADATA_BUCKETS
VIEWS = (
    slice(0, NUM_TEXT_FEATURES),
    slice(NUM_TEXT_FEATURES, NUM_TEXT_FEATURES + NUM_PAGE_FEATURES),
)

_SLICE_BYTES = 1 << 20


def metadata_buckets(metadata: Sequence[Column | str]) -> Column:
    """Return the hash bucket of each metadata value. Nulls are bucketed like any other value."""
    buckets = (
        F.pmod(F.xxhash64(F.lit(index), value), METADATA_BUCKETS)
        for index, value in enumerate(metadata)
    )
    return F.array(*buckets).cast("array<int>")


def extract_features(texts: pa.Array, buckets: pa.Array) -> np.ndarray:
    """Return a float16 feature matrix with one row per document and both ``VIEWS`` concatenated."""
    feature_batches = [
        np.hstack([_content_features(batch), _layout_features(batch)])
        for batch in iter_slices(texts, _SLICE_BYTES)
    ]
    indicators = np.zeros((len(texts), METADATA_BUCKETS))
    np.put_along_axis(
        indicators, as_matrix(buckets, len(buckets[0])).astype(np.intp), 0.25, axis=1
    )
    return np.hstack([np.vstack(feature_batches), indicators]).astype(np.float16)


def has_words(features: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows whose text has at least one word."""
    return features[:, NUM_TEXT_FEATURES - WORD_BUCKETS : NUM_TEXT_FEATURES].any(axis=1)


def _content_features(texts: pa.Array) -> np.ndarray:
    """Compute layout-independent features: byte class ratios, repetition ratios and a hashed bag of words."""
    byte_counts = segment_histograms(*flat_bytes(texts), 256)
    class_counts = np.stack(
        [byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES],
        axis=1,
    )
    n_bytes = class_counts.sum(axis=1).clip(1)

    words = split_words(texts)
    hashes = words.hashes()[:, 0][words.codes]
    text_ids = segment_ids(words.bounds)
    n_words = np.diff(words.bounds).clip(1)
    adjacent_repeat_text_ids = text_ids[1:][
        (words.codes[1:] == words.codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    within_one_text = text_ids[:-3] == text_ids[3:]
    repeat_counts = [
        np.bincount(adjacent_repeat_text_ids, minlength=len(texts)),
        *_count_repeats(hashes, text_ids, len(texts)),
        _count_repeats(
            window_hashes(hashes, 4)[within_one_text],
            text_ids[3:][within_one_text],
            len(texts),
        )[0],
    ]
    ratios = np.column_stack(
        [
            class_counts / n_bytes[:, None],
            *(count / n_words for count in repeat_counts),
            n_words / n_bytes,
        ]
    )
    bag_of_words = (
        segment_histograms(
            (hashes % WORD_BUCKETS).astype(np.intp), words.bounds, WORD_BUCKETS
        )
        / n_words[:, None]
    )
    return np.hstack([ratios, np.sqrt(ratios), bag_of_words / 2])


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate hashes and the number of duplicates of its most frequent hash."""
    keys, counts = np.unique(
        text_ids << 40 | (hashes >> np.uint64(24)).astype(np.int64), return_counts=True
    )
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys >> 40, counts - 1)
    return np.bincount(keys >> 40, counts - 1, n_texts), max_repeats


def _layout_features(texts: pa.Array) -> np.ndarray:
    """Compute content-independent features from the page size, line count and line lengths."""
    data, bounds = flat_bytes(texts)
    line_bounds = np.union1d(np.flatnonzero(data == ord("\n")) + 1, bounds)
    line_lengths = np.diff(line_bounds)
    text_ids = np.searchsorted(bounds, line_bounds[:-1], "right") - 1
    n_bytes = np.diff(bounds)
    n_lines = np.bincount(text_ids, minlength=len(texts)).clip(1)
    max_length = np.zeros_like(n_bytes)
    np.maximum.at(max_length, text_ids, line_lengths)
    n_distinct_lengths = np.bincount(
        np.unique(text_ids << 32 | line_lengths) >> 32, minlength=len(texts)
    )
    return np.column_stack(
        [
            *(np.log1p([n_bytes, n_lines, max_length]) / 4),
            max_length / n_bytes.clip(1),
            n_distinct_lengths / n_lines,
        ]
    )
