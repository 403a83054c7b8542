"""Tokenize documents and split them into chunks that each fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerstar.llm.arrays import enumerate_lists, concat_lists, lengths_to_offsets
from ledgerstar.llm.inputs import deduplicate_by_key, read_vocabulary, sanitize_text
from ledgerstar.llm.tasks import MEGABYTE, Columns, map_blocks
from ledgerstar.llm.words import Words

TEXT_BYTES_PER_BLOCK = 8 * MEGABYTE
# Size limit for each worker's cache of tokenized words.
MAX_CACHE_BYTES = 32 * MEGABYTE
ENCODE_BATCH_SIZE = 1024
# A tokenizer is assumed to ignore whitespace if it encodes this text the same whole as by word.
_WHITESPACE_PROBE = " One  two,\tthree's\n\n4 5\r\n\x0b\x0c(six) é "


def tokenize_and_chunk(
    documents: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into ``capacity``-token chunks.

    Returns one row per chunk: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset
    in the document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Only a
    document's last chunk can be shorter than ``capacity``. ``tokenizer_path`` is a ``tokenizers``
    JSON file and defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    Null or empty text yields only ``eos_token_id``. Rows with a null id are dropped, and duplicate
    ids keep the text that sorts last. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if capacity < 1:
        raise ValueError("A piece holds at least one token")
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(
        read_vocabulary(tokenizer_path, "word_bpe_49k.json")
    )

    def chunk_block(block: pa.RecordBatch) -> Columns:
        encoded = _get_encoder(tokenizer_broadcast.value).encode(block["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_token_id).astype(
            "<u4", copy=False
        )
        token_counts = np.diff(offsets) + 1
        doc_idx, chunk_idx = enumerate_lists(-(-token_counts // capacity))
        lengths = np.minimum(token_counts[doc_idx] - chunk_idx * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        return {
            "doc_id": block["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": chunk_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
        }

    return map_blocks(
        deduplicate_by_key(documents, "doc_id", sanitize_text()),
        chunk_block,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        sized_by="text",
        block_size=TEXT_BYTES_PER_BLOCK,
    )


class _Encoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, file: str):
        # Each task has one core, so extra threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = {**json.loads(file), "truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        full_text_ids = self._ask([_WHITESPACE_PROBE])
        per_word_ids = self._ask(_WHITESPACE_PROBE.split())
        self._ignores_spacing = full_text_ids.values.equals(per_word_ids.values)
        self._words, self._ids = pa.array([], pa.string()), self._ask([])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._ignores_spacing:
            return self._ask(texts.to_pylist())
        words = Words.of(texts)
        # Build the hash table on the block's vocabulary, since it is the smaller side.
        vocab_idx = pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words.vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        new_words = words.vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._ids, self._ask(new_words.to_numpy(zero_copy_only=False))]
        )
        if self._words.nbytes + self._ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return concat_lists(ids.take(cache_idx), words.codes, words.offsets)

    def _ask(self, texts: Sequence[str]) -> pa.ListArray:
        token_ids = (
            encoding.ids
            for batch in batched(texts, ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return pa.array(token_ids, pa.list_(pa.uint32()), size=len(texts))


@lru_cache(maxsize=1)
def _get_encoder(file: str) -> _Encoder:
    return _Encoder(file)
