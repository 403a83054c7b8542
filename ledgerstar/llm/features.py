"""Content and metadata feature views for the quality classifier, built from disjoint columns."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.arrays import to_utf8_buffer, list_array, run_start_mask
from ledgerstar.llm.tasks import Columns, map_blocks
from ledgerstar.llm.vectors import as_matrix
from ledgerstar.llm.words import Words

WORD_BUCKETS = 64
METADATA_BUCKETS = 128
SHORT_WORD_LENGTH = 3
NGRAM_SIZE = 3
# Weights text shape features above any single word bucket under the same regularisation penalty.
SHAPE_WEIGHT = 5.0

# ASCII character classes whose fractions are used as features. All other bytes form one more class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(b) in chars)
        for b in range(256)
    ],
    np.int32,
)
NUM_TEXT_FEATURES = _NUM_CHAR_CLASSES + 5 + WORD_BUCKETS


def extract_feature_views(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text ``content`` features and hashed ``metadata`` features."""
    size_bucket = "floor(log2(greatest(double(n_chars), 0) + 1))"
    fields = {"source": "source", "lang": "lang", "size": size_bucket}
    hash_exprs = (
        f"pmod(hash('{name}', {sql}), {METADATA_BUCKETS})"
        for name, sql in fields.items()
    )
    buckets = map(F.expr, hash_exprs)
    with_metadata = documents.select(
        "doc_id", F.array(*buckets).alias("metadata"), "text"
    )
    passthrough_cols = ["doc_id", "metadata"]
    return map_blocks(
        with_metadata,
        _content,
        "content array<float>",
        carry=passthrough_cols,
        sized_by="text",
    )


def to_view_matrices(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Convert rows from :func:`extract_feature_views` to content and metadata matrices."""
    one_hot = np.zeros((len(rows), METADATA_BUCKETS), np.uint8)
    row_idx = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["metadata"]).to_numpy()
    )
    one_hot[row_idx, pc.list_flatten(rows["metadata"]).to_numpy()] = 1
    return as_matrix(rows["content"], NUM_TEXT_FEATURES, np.float32), one_hot


def _content(block: pa.RecordBatch) -> Columns:
    """Compute the square roots of character class, repetition and hashed word frequencies."""
    num_texts = len(block)
    words = Words.of(block["text"])
    data, offsets = to_utf8_buffer(block["text"])
    char_fractions = _category_fractions(
        np.diff(offsets), _BYTE_TO_CHAR_CLASS[data], _NUM_CHAR_CLASSES
    )
    buckets = (words.hashes[0] % WORD_BUCKETS).astype(np.int32)[words.codes]

    text_idx = np.repeat(np.arange(num_texts), words.counts)
    is_short = (
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes] <= SHORT_WORD_LENGTH
    )
    text_word_keys, term_counts = np.unique(
        text_idx << 32 | words.codes, return_counts=True
    )
    max_term_counts = np.ones(num_texts, np.int64)
    np.maximum.at(max_term_counts, text_word_keys >> 32, term_counts)
    counts = (
        np.ones(num_texts),
        np.bincount(text_idx[is_short], minlength=num_texts),
        np.bincount(text_word_keys >> 32, term_counts - 1, num_texts),
        max_term_counts - 1,
        _count_repeated_ngrams(words),
    )
    word_fractions = np.stack(counts, axis=1) / np.maximum(words.counts, 1)[:, None]
    shape_features = SHAPE_WEIGHT * np.sqrt(np.hstack([char_fractions, word_fractions]))
    features = np.hstack(
        [
            shape_features,
            np.sqrt(_category_fractions(words.counts, buckets, WORD_BUCKETS)),
        ]
    )
    flat_features = features.astype(np.float32).ravel()
    return {
        "content": list_array(
            np.arange(num_texts + 1) * NUM_TEXT_FEATURES, flat_features
        )
    }


def _category_fractions(
    lengths: np.ndarray, categories: np.ndarray, num_categories: int
) -> np.ndarray:
    """Return the fraction of elements in each category, for each list of the given lengths."""
    flat_idx = np.repeat(np.arange(len(lengths)) * num_categories, lengths) + categories
    counts = np.bincount(flat_idx, minlength=len(lengths) * num_categories).reshape(
        -1, num_categories
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _count_repeated_ngrams(words: Words) -> np.ndarray:
    """Count the n-grams in each text that repeat an earlier n-gram of the same text."""
    text_idx, positions = words.windows(NGRAM_SIZE)
    fingerprints = words.fingerprints(text_idx, positions, NGRAM_SIZE)
    ngram_keys = np.sort(text_idx << 40 | (fingerprints >> 24).astype(np.int64))
    return np.bincount(
        ngram_keys[~run_start_mask(ngram_keys)] >> 40, minlength=len(words.counts)
    )
