"""Word tokenization and n-gram fingerprinting for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerstar.llm.arrays import enumerate_lists, lengths_to_offsets

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace without normalization. Texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Two independent 64-bit hashes per vocabulary entry, as an array with two rows."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, word_bytes))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()

    def padded(self, width: int) -> Words:
        """Return a copy with non-empty texts padded to at least ``width`` words with blank tokens."""
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        codes = np.insert(
            self.codes, np.repeat(self.offsets[1:], pad_counts), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([" "], self.vocabulary.type)]
        )
        return Words(vocabulary, codes, lengths_to_offsets(self.counts + pad_counts))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every sliding window of ``width`` words."""
        return enumerate_lists(np.maximum(self.counts - width + 1, 0))

    def fingerprints(
        self, text_indices: np.ndarray, positions: np.ndarray, width: int, half: int = 0
    ) -> np.ndarray:
        """Compute one 64-bit half of the 128-bit fingerprint of each given window."""
        hashes = self.hashes[half][self.codes]
        window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for shift in range(width):
            window_hashes += hashes[shift : shift + len(window_hashes)]
            window_hashes *= HASH_MULTIPLIER
        return window_hashes[self.offsets[text_indices] + positions]
