"""Byte-level BPE encoding and decoding, with merges applied through a pair occurrence index.

Each task processes its partition in bounded batches rather than word by word. It stores a batch's
distinct words as one linked list of symbols and indexes the positions of every mergeable pair. It
then pops the lowest rank from the index, merges all of its occurrences at once and indexes the new
adjacent pairs by rank, repeating until the index is empty. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.arrays import (
    to_utf8_buffer,
    run_start_indices,
    concat_lists,
    list_array,
    lengths_to_offsets,
    run_start_mask,
)
from ledgerstar.llm.inputs import read_vocabulary, sanitize_text
from ledgerstar.llm.pretokens import split_words
from ledgerstar.llm.tasks import MEGABYTE, Columns, map_blocks

TEXT_BYTES_PER_INDEX = 6 * MEGABYTE
NONE = -1


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize ``text`` and return ``passthrough_cols`` with the token ``ids``.

    ``tokenizer_path`` is a byte-level BPE file from the tokenizers library and defaults to
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. The ids match that library's output. Special
    tokens are not added, but any that appear literally in the text are mapped to their ids.

    Rows are encoded independently without truncation, so duplicate rows and null ids are preserved.
    Null or empty text gives an empty array. Other columns are ignored, and empty input gives no rows.
    """
    return _map_with_vocabulary(
        documents.select(*passthrough_cols, sanitize_text()),
        tokenizer_path,
        lambda vocabulary, texts: {"ids": vocabulary.encode(texts)},
        "ids array<int>",
    )


def decode_ids(
    encoded: DataFrame,
    tokenizer_path: str | None = None,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode ``ids``, including special tokens, and return ``passthrough_cols`` with the ``text``.

    Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return _map_with_vocabulary(
        encoded.select(
            *passthrough_cols,
            F.coalesce("ids", F.array()).cast("array<bigint>").alias("ids"),
        ),
        tokenizer_path,
        lambda vocabulary, ids: {"text": vocabulary.decode(ids)},
        "text string",
    )


def round_trip(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode like :func:`encode_texts` and decode the ids into ``decoded`` in the same task."""

    def encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> Columns:
        ids = vocabulary.encode(texts)
        return {"ids": ids, "decoded": vocabulary.decode(ids)}

    texts = documents.select(*passthrough_cols, sanitize_text())
    return _map_with_vocabulary(
        texts, tokenizer_path, encode_and_decode, "ids array<int>, decoded string"
    )


def _map_with_vocabulary(
    df: DataFrame,
    path: str | None,
    transform: Callable[[Vocabulary, pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Broadcast the vocabulary and replace the last column with the output of ``transform``."""
    *passthrough_cols, input_col = df.columns
    vocabulary = Vocabulary.parse(read_vocabulary(path, "byte_bpe_50k.json"))
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)
    return map_blocks(
        df,
        lambda block: transform(broadcast_vocabulary.value, block[input_col]),
        schema,
        carry=passthrough_cols,
        sized_by=input_col,
        block_size=TEXT_BYTES_PER_INDEX,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. ``merges`` has one (left, right, result) row per rank."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def parse(cls, content: str) -> Vocabulary:
        """Parse tokenizer JSON. Raises :class:`ValueError` unless it is plain byte-level BPE."""
        config = json.loads(content)
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (max([*ids.values(), *special_ids.values()]) + 2)
        for token, token_id in ids.items():
            token_bytes[token_id] = bytes(map(char_to_byte.get, token))
        for token, token_id in special_ids.items():
            token_bytes[token_id] = token.encode()

        merge_rules = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merge_rules], np.int64
        )
        token_ranks = np.full(len(token_bytes), NONE)
        token_ranks[merges[:, 2]] = np.arange(len(merges))
        if (token_ranks[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
            raise ValueError("A merge must come after the merges that make its parts")
        pair_keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(pair_keys)
        byte_ids = np.array([ids[char] for char in alphabet])
        return cls(
            pa.array(token_bytes),
            byte_ids,
            merges,
            pair_keys[order],
            order,
            special_ids,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``NONE`` if it has no merge rule."""
        pair_keys = left << 32 | right
        indices = np.minimum(
            self.sorted_pairs.searchsorted(pair_keys), len(self.merges) - 1
        )
        return np.where(
            self.sorted_pairs[indices] == pair_keys, self.sorted_ranks[indices], NONE
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, applying merges once per distinct word."""
        words, offsets = split_words(texts, self.special_ids)
        words = words.dictionary_encode()
        return concat_lists(
            _PairIndex(self, words.dictionary).merge_all(), words.indices, offsets
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        empty_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        tokens = self.spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
        )
        token_lists = list_array(
            lengths_to_offsets(ids.value_lengths().to_numpy()), tokens
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(token_lists, b"").to_pylist()
        ]


class _PairIndex:
    """A linked list of all words' symbols, with an index from merge rank to pair positions.

    ``rank_at`` holds the rank of the pair starting at each position. Deletion is lazy: when a pair
    changes, its stale entry stays in the index and is filtered out via ``rank_at`` at merge time.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, self.offsets = to_utf8_buffer(words)
        self.vocabulary = vocabulary
        self.symbols = vocabulary.byte_ids[data]
        self.following = np.arange(1, len(data) + 1)
        self.preceding = np.arange(-1, len(data) - 1)
        self.following[self.offsets[1:] - 1] = self.preceding[self.offsets[:-1]] = NONE
        for token, token_id in vocabulary.special_ids.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                start, end = self.offsets[word_idx : word_idx + 2]
                self.symbols[start:end] = self.following[start:end] = NONE
                self.symbols[start] = token_id
        self.rank_at = np.full(len(data), NONE, np.int32)
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._file(np.flatnonzero(self.following != NONE))

    def merge_all(self) -> pa.ListArray:
        """Apply merges in ascending rank order and return the token ids of each word."""
        while self.active_ranks:
            self._merge(heapq.heappop(self.active_ranks))
        is_token = self.symbols != NONE
        return list_array(
            lengths_to_offsets(is_token)[self.offsets],
            self.symbols[is_token].astype(np.int32),
        )

    def _merge(self, rank: int) -> None:
        positions = np.concatenate(self.occurrences.pop(rank))
        positions = positions[self.rank_at[positions] == rank]
        if not len(positions):
            return
        left_id, right_id, merged_id = self.vocabulary.merges[rank]
        if left_id == right_id:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.following[positions]
        next_positions = self.following[right_positions]
        self.symbols[positions], self.symbols[right_positions] = merged_id, NONE
        self.rank_at[positions] = self.rank_at[right_positions] = NONE
        self.following[positions] = next_positions
        has_next = next_positions != NONE
        prev_positions = self.preceding[positions]
        self.preceding[next_positions[has_next]] = positions[has_next]
        # If the previous symbol was also merged away, the merge that consumed it indexes the pair.
        prev_positions = prev_positions[
            (prev_positions != NONE) & (self.symbols[prev_positions] != NONE)
        ]
        self._file(np.concatenate((prev_positions, positions[has_next])))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical symbols, starting from the left."""
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (np.arange(len(positions)) - run_start_indices(is_run_start)) % 2 == 0
        ]

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        ranks = self.vocabulary.ranks(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        self.rank_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != NONE])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = np.flatnonzero(run_start_mask(ranks))
        bounds = pairwise([*starts.tolist(), len(positions)])
        for rank, (start, end) in zip(ranks[starts].tolist(), bounds, strict=True):
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.occurrences[rank].append(positions[start:end])


def _byte_alphabet() -> list[str]:
    """Map bytes to tokenizer characters: visible bytes to themselves, the rest to U+0100 onwards."""
    fallback_codepoints = iter(range(0x100, 0x200))
    visible = {byte for byte in range(0x21, 0x100) if chr(byte).isprintable()}
    return [
        chr(byte if byte in visible else next(fallback_codepoints))
        for byte in range(0x100)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normaliser or further options is supported"
        )
