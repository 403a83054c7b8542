"""Cross-document substring deduplication using fixed-size anchors.

Each document is split into non-overlapping n-grams of half a window, called *anchors*. At any
offset, a duplicate window contains a complete anchor of the earlier document. The steps are:

1. Index the anchors, and probe the index with every sliding n-gram of the same length.
2. Extend each hit and its matching anchor left and right into the windows that contain them.
   Extensions are matched by 128-bit fingerprint rather than pairwise, so an anchor shared by a
   third of the corpus costs no more per hit than any other.
3. Merge overlapping matches into maximal duplicate spans, and remove them.

Duplicates within a block of documents are resolved locally, so each block shuffles a fingerprint
at most once, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.arrays import run_start_indices, lengths_to_offsets, run_start_mask
from ledgerstar.llm.inputs import deduplicate_by_key, sanitize_text
from ledgerstar.llm.packets import BucketLayout, group_into_lists
from ledgerstar.llm.tasks import MEGABYTE, Columns, Workspace, map_blocks
from ledgerstar.llm.words import HASH_MULTIPLIER, Words
from ledgerstar.storage.scratch import stage

TEXT_PER_BLOCK = 4 * MEGABYTE
TEXT_PER_BUCKET = 8 * MEGABYTE

_POSITION_FIELDS = {"doc_id": "bigint", "position": "int"}
_PROBE_FIELDS = {**_POSITION_FIELDS, "settled": "boolean", "key": "int"}
_EXTENSION_FIELDS = {
    **_POSITION_FIELDS,
    "settled": "boolean",
    "high": "bigint",
    "low": "bigint",
}
_POSITIONS_SCHEMA = "doc_id bigint, _positions array<int>"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start:int,end:int>>"


def remove_repeats(
    documents: DataFrame, window: int = 13, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every ``window``-word sequence also found in a document with a smaller ``doc_id``.

    Returns one row per document: ``doc_id``, the ``carry`` columns, the remaining ``text``,
    ``n_words`` before removal, ``n_removed``, and ``repeats``, the removed word ranges
    (end-exclusive). Windows are matched against the original input, and repeats confined to one
    document are kept. Words are split on ASCII whitespace, and whitespace between the remaining
    words is preserved.

    Null text is treated as empty, text shorter than a window is unchanged, and long text is
    searched in full. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
    text that sorts last. Other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    spark = documents.sparkSession
    deduped_df = deduplicate_by_key(documents, "doc_id", sanitize_text(), *carry)
    texts_df = deduped_df.select("doc_id", "text")
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = BucketLayout.sized(spark, total_bytes, TEXT_PER_BUCKET)
    finder = _RepeatFinder(window, buckets)
    with Workspace(spark) as work:
        probes_df = map_blocks(
            texts_df,
            finder.probes,
            buckets.ddl(**_PROBE_FIELDS),
            sized_by="text",
            block_size=TEXT_PER_BLOCK,
        )
        hits_df = work.stage(finder.resolve(probes_df, finder.hit_anchors)).rows
        candidates_df = texts_df.join(hits_df, "doc_id")
        extensions_df = map_blocks(
            candidates_df,
            finder.extend,
            buckets.ddl(**_EXTENSION_FIELDS),
            sized_by="text",
        )
        matches_df = stage(finder.resolve(extensions_df, finder.match_extensions)).rows
    joined_df = deduped_df.join(matches_df, "doc_id", "left")
    return map_blocks(
        joined_df, finder.cut, _RESULT_SCHEMA, carry=["doc_id", *carry], sized_by="text"
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Duplicate search stages. The bucket count scales with input size to keep buckets small."""

    window: int
    buckets: BucketLayout

    @property
    def anchor(self) -> int:
        """The largest anchor length for which every window contains a complete anchor."""
        return (self.window + 1) // 2

    def resolve(
        self, packets: DataFrame, match_fn: Callable[[Columns], np.ndarray]
    ) -> DataFrame:
        """Return each document's ``_positions`` that matched locally or that ``match_fn`` selects."""

        def resolve_bucket(entries: Columns) -> Columns:
            is_match = entries["settled"].copy()
            pending = np.flatnonzero(~is_match)
            is_match[
                pending[
                    match_fn(
                        {name: values[pending] for name, values in entries.items()}
                    )
                ]
            ] = True
            doc_id = entries["doc_id"][is_match]
            position = entries["position"][is_match]
            return self.buckets.pack(
                _hash_doc_id(doc_id), doc_id=doc_id, position=position
            )

        matches_df = self.buckets.apply(
            packets, resolve_bucket, self.buckets.ddl(**_POSITION_FIELDS)
        )
        return self.buckets.apply(matches_df, _group_by_document, _POSITIONS_SCHEMA)

    def probes(self, block: pa.RecordBatch) -> Columns:
        """Emit probes for all anchor-length n-grams. Duplicates within the block count as hits."""
        words = Words.of(block["text"])
        doc_index, position = words.windows(self.anchor)
        fingerprints = words.fingerprints(doc_index, position, self.anchor)
        # Sort anchors first among equal n-grams, so the entry sent to the index is an anchor.
        order = np.argsort(fingerprints >> 1 << 1 | (position % self.anchor > 0))
        is_first = run_start_mask(fingerprints[order])
        is_unique = is_first & np.roll(is_first, -1)
        locations = block["doc_id"].to_numpy()[doc_index], position
        # 32-bit keys are enough within a bucket, since the extension step discards false positives.
        short_keys = fingerprints.astype(np.int32)
        return self._send(
            locations, order[is_first], order[~is_unique], fingerprints, key=short_keys
        )

    def hit_anchors(self, entries: Columns) -> np.ndarray:
        """Return indices of probes that match an anchor other than themselves, and of those anchors."""
        keys = entries["key"]
        anchor_keys = pa.array(keys[entries["position"] % self.anchor == 0])
        hit_indices = np.flatnonzero(
            pc.is_in(keys, anchor_keys).to_numpy(zero_copy_only=False)
        )
        _, anchor_ids, hit_counts = np.unique(
            keys[hit_indices], return_inverse=True, return_counts=True
        )
        return hit_indices[hit_counts[anchor_ids] > 1]

    def extend(self, block: pa.RecordBatch) -> Columns:
        """Extend hits to windows, marking those seen in the block's earlier documents as ``settled``."""
        words = Words.of(block["text"])
        hits = _block_word_positions(block, words)
        max_extension = self.window - self.anchor
        doc_index, position = words.windows(self.window)
        near_hit = _coverage_mask(
            np.maximum(hits - max_extension, 0), hits + 1, len(words.codes)
        )
        is_candidate = near_hit[words.offsets[doc_index] + position]
        doc_index, position = doc_index[is_candidate], position[is_candidate]
        high, low = (
            words.fingerprints(doc_index, position, self.window, half)
            for half in (0, 1)
        )
        doc_id = block["doc_id"].to_numpy()[doc_index]
        first_indices, duplicate_indices = _split_first_and_repeats(high, low, doc_id)
        keys = {"high": high.view(np.int64), "low": low.view(np.int64)}
        return self._send(
            (doc_id, position), first_indices, duplicate_indices, high, **keys
        )

    def match_extensions(self, entries: Columns) -> np.ndarray:
        """Return indices of windows that also appear in a document with a smaller id."""
        return _split_first_and_repeats(
            entries["high"], entries["low"], entries["doc_id"]
        )[1]

    def cut(self, block: pa.RecordBatch) -> Columns:
        """Merge matched windows into duplicate spans and remove them from each text."""
        words = Words.of(block["text"])
        starts = self._with_recurrences(words, _block_word_positions(block, words))
        removed = _coverage_mask(starts, starts + self.window, len(words.codes))
        n_removed = np.diff(lengths_to_offsets(removed)[words.offsets])
        texts = block["text"].cast(pa.binary()).to_pylist()
        repeats = [[]] * len(block)
        for row in np.flatnonzero(n_removed):
            spans = _find_runs(
                removed[words.offsets[row] : words.offsets[row + 1]]
            ).tolist()
            texts[row], repeats[row] = _remove_spans(texts[row], spans), [
                tuple(span) for span in spans
            ]
        return {
            "text": texts,
            "n_words": words.counts,
            "n_removed": n_removed,
            "repeats": repeats,
        }

    def _with_recurrences(self, words: Words, matched_starts: np.ndarray) -> np.ndarray:
        """Propagate each match to all occurrences in its document, since only one was looked up."""
        doc_index, position = words.windows(self.window)
        starts = words.offsets[doc_index] + position
        high = words.fingerprints(doc_index, position, self.window)
        is_matched = _coverage_mask(
            matched_starts, matched_starts + 1, len(words.codes)
        )[starts]
        is_candidate = pc.is_in(high, pa.array(high[is_matched])).to_numpy(
            zero_copy_only=False
        )
        doc_index = doc_index[is_candidate]
        starts = starts[is_candidate]
        high = high[is_candidate]
        is_matched = is_matched[is_candidate]
        low = words.fingerprints(doc_index, position[is_candidate], self.window, half=1)
        order = np.lexsort((~is_matched, doc_index, low, high))
        group_starts = run_start_indices(
            run_start_mask(high[order], low[order], doc_index[order])
        )
        return starts[order[is_matched[order][group_starts]]]

    def _send(
        self,
        locations: tuple[np.ndarray, np.ndarray],
        pending: np.ndarray,
        settled: np.ndarray,
        fingerprints: np.ndarray,
        **keys: np.ndarray,
    ) -> Columns:
        """Pack entries for the shuffle, bucketing pending ones by fingerprint and settled ones by id."""
        pending, settled = np.sort(pending), np.sort(settled)
        doc_id, position = (values[np.append(pending, settled)] for values in locations)
        return self.buckets.pack(
            np.append(fingerprints[pending], _hash_doc_id(doc_id[len(pending) :])),
            doc_id=doc_id,
            position=position.astype(np.int32),
            settled=np.arange(len(doc_id)) >= len(pending),
            **{
                name: np.pad(values[pending], (0, len(settled)))
                for name, values in keys.items()
            },
        )


def _hash_doc_id(doc_id: np.ndarray) -> np.ndarray:
    return doc_id.view(np.uint64) * HASH_MULTIPLIER


def _group_by_document(entries: Columns) -> Columns:
    return group_into_lists(
        "doc_id", entries["doc_id"], {"_positions": entries["position"]}
    )


def _split_first_and_repeats(
    high: np.ndarray, low: np.ndarray, doc_id: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index from each fingerprint's first document, and all indices from later ones."""
    order = np.lexsort((doc_id, low, high))
    is_first = run_start_mask(high[order], low[order])
    sorted_ids = doc_id[order]
    return order[is_first], order[sorted_ids > sorted_ids[run_start_indices(is_first)]]


def _block_word_positions(block: pa.RecordBatch, words: Words) -> np.ndarray:
    """Convert per-document ``_positions`` to word offsets from the start of the block."""
    position_counts = pc.list_value_length(block["_positions"]).fill_null(0).to_numpy()
    return (
        np.repeat(words.offsets[:-1], position_counts)
        + block["_positions"].flatten().to_numpy()
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of True values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _remove_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """Remove the given word ranges and their trailing whitespace from the text."""
    data = np.frombuffer(text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(_find_runs(~is_space)[:, 0], len(text))
    bounds = [0, *word_starts[np.ravel(spans)], len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return remaining.rstrip() if bounds[-2] == len(text) else remaining
