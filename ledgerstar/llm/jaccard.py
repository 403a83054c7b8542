"""Jaccard similarity join on documents' word shingles, using a MinHash LSH forest.

1. Each distinct text gets one path of MinHash values per tree. Paths are packed into integers, so
   the sorted paths are the leaves of the trie and a prefix is a contiguous range of them.
2. The leaves are range-partitioned and sorted. Most share no prefix with a neighbour and are pruned.
3. Each remaining text backs off to shorter prefixes, in all trees at once, until it finds all of
   its links with the target probability. Larger nodes mean more links that could be missed, and
   therefore more backoff.
4. Texts that share a node are verified exactly. Comparison is block against block, so candidate
   pairs are never materialised and a node of any size is split across tasks of bounded size.

A large cluster of near duplicates would still have quadratic cost, so its texts are first compared
with a consensus shingle set. Those within half the distance threshold of it form the cluster's
*core*. By the triangle inequality they are all linked to each other, so these links only need to
be counted.

The forest is from Bawa, Condie and Ganesan, "LSH Forest" (2005).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.columns import named_exprs
from ledgerstar.llm.arrays import list_array, run_start_mask
from ledgerstar.llm.inputs import deduplicate_by_key, sanitize_text
from ledgerstar.llm.links import (
    LINK_SUMMARY_SCHEMA,
    ROUNDING_TOLERANCE,
    summarise_core_links,
    assign_components,
    summarise_links,
    group_exact_duplicates,
)
from ledgerstar.llm.tasks import (
    MEGABYTE,
    Columns,
    Workspace,
    map_blocks,
    map_groups,
    task_count,
)
from ledgerstar.llm.words import HASH_MULTIPLIER, Words
from ledgerstar.operators.joins import lookup
from ledgerstar.storage.scratch import stage

# A prefix can be shortened by this many MinHash values, each stored as a few bits of the path.
PREFIX_BACKOFF_LEVELS = 2
BITS_PER_VALUE = 4
MAX_DEPTH = 16
LEAVES_PER_TASK = 10_000_000
# Approximate cap on the number of texts in a block, however short they are.
TEXTS_PER_BLOCK = 1024
SHINGLES_PER_MATMUL = 2048
# A cluster's consensus is the set of shingles found in a majority of this many sampled texts.
CONSENSUS_SAMPLE_SIZE = 7


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and the resulting false negative probability."""

    shingle_words: int
    threshold: float
    trees: int
    target_recall: float

    def miss_chance(self, prefix: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of this length."""
        return (1 - self.threshold**prefix) ** self.trees

    @property
    def depth(self) -> int:
        """The longest prefix length that meets the target recall for a text with a single link."""
        for prefix in range(MAX_DEPTH, 0, -1):
            if self.miss_chance(prefix) <= 1 - self.target_recall:
                return prefix
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )

    @property
    def climbs(self) -> range:
        """The allowed backoff levels, as the number of values dropped from a prefix."""
        return range(min(PREFIX_BACKOFF_LEVELS, self.depth - 1) + 1)

    def sign(self, block: pa.RecordBatch) -> Columns:
        """Compute each text's shingle count and its MinHash path in every tree."""
        words = Words.of(block["text"]).padded(self.shingle_words)
        text_idx, positions = words.windows(self.shingle_words)
        shingles = (
            words.fingerprints(text_idx, positions, self.shingle_words) >> 32
        ).astype(np.uint32)
        text_starts = np.flatnonzero(positions == 0)
        seeds = np.random.default_rng(0).integers(
            1 << 32, size=(self.depth, self.trees)
        )
        paths = np.tile(
            np.arange(self.trees, dtype=np.uint64) << 32, (len(text_starts), 1)
        )
        for level, multipliers in enumerate(seeds.astype(np.uint32) | 1):
            minhashes = [
                np.minimum.reduceat(shingles * m, text_starts) for m in multipliers
            ]
            values = np.stack(minhashes, axis=1).astype(np.uint64)
            if level < self.depth - self.climbs[-1]:
                paths = (paths ^ (paths >> 29) ^ values) * HASH_MULTIPLIER
            else:
                paths = paths << BITS_PER_VALUE | (values * HASH_MULTIPLIER) >> (
                    64 - BITS_PER_VALUE
                )
        offsets = np.append(0, np.cumsum(words.counts > 0)) * self.trees
        return {
            "shingles": np.bincount(text_idx, minlength=len(block)),
            "paths": list_array(offsets, paths.view(np.int64).ravel()),
        }

    def drop_lone_leaves(self, leaves: pa.RecordBatch) -> Columns:
        """Keep the sorted leaves that share a prefix with a neighbour, plus both ends of the batch."""
        paths = leaves["path"].to_numpy()
        matches_previous = ~run_start_mask(paths >> (BITS_PER_VALUE * self.climbs[-1]))
        keep_mask = matches_previous | np.append(matches_previous[1:], True)
        keep_mask[0] = True
        return {
            "doc_id": leaves["doc_id"].to_numpy()[keep_mask],
            "path": paths[keep_mask],
        }


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    trees: int = 40,
    target_recall: float = 0.9999,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose shingle sets have similarity >= ``threshold``.

    Returns one row per document: ``doc_id``; ``n_links``, the number of documents linked to it;
    ``component_id``, the smallest id in its connected component; and ``kept``, whether that is its
    own id. There are no false positives. ``target_recall`` is the probability of finding all of a
    document's links even if they are exactly at the threshold. Each task compares two blocks of
    about ``block_shingles`` shingles.

    Words are split on ASCII whitespace and are case-sensitive. A text shorter than a shingle is
    treated as one shingle; null or blank text has no links. Texts are never truncated. Rows with a
    null id are dropped, and duplicate ids are deduplicated to the text that sorts last. Other
    columns are ignored, and empty input gives no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    forest = LSHForest(shingle_words, threshold, trees, target_recall)
    backoff_levels = forest.climbs
    texts = deduplicate_by_key(documents, "doc_id", sanitize_text())
    with Workspace(documents.sparkSession) as workspace:
        signatures = workspace.stage(_compute_signatures(texts, forest)).rows
        members = workspace.stage(group_exact_duplicates(signatures, "doc_id"))
        originals = members.rows.filter("doc_id = original")
        leaves = workspace.stage(
            _find_shared_leaves(originals, forest, members.row_count)
        ).rows
        trie = workspace.stage(_compute_node_sizes(leaves, backoff_levels)).rows
        candidates = _choose_prefix_backoff(leaves, trie, forest).join(
            originals.drop("paths", "original"), "doc_id"
        )
        doc_blocks = _assign_blocks(
            workspace, workspace.stage(candidates).rows, texts, forest, block_shingles
        )
        block_pairs = workspace.stage(
            _find_candidate_block_pairs(leaves, doc_blocks, backoff_levels)
        ).rows
        task_assignments = workspace.stage(
            _assign_blocks_to_tasks(block_pairs, block_shingles)
        ).rows
        task_inputs = doc_blocks.join(task_assignments, "block").join(texts, "doc_id")
        verified = map_groups(
            task_inputs.drop("block", "climb").groupBy("host", "turn"),
            partial(_verify_candidates, forest=forest),
            LINK_SUMMARY_SCHEMA,
        )
        cores = doc_blocks.filter("block.is_core").selectExpr(
            "doc_id", "copies", "block.leader AS core"
        )
        summaries = workspace.stage(
            verified.union(summarise_core_links(cores, "doc_id"))
        ).rows
        return stage(assign_components(members.rows, "doc_id", summaries)).rows


def _compute_signatures(texts: DataFrame, forest: LSHForest) -> DataFrame:
    signatures = map_blocks(
        texts.withColumn("digest", F.unhex(F.sha2("text", 256))),
        forest.sign,
        "shingles bigint, paths array<bigint>",
        carry=["doc_id", "digest"],
        sized_by="text",
        block_size=MEGABYTE,
    )
    return signatures.withColumn("digest", F.expr("IF(shingles > 0, digest, NULL)"))


def _find_shared_leaves(
    originals: DataFrame, forest: LSHForest, row_count: int
) -> DataFrame:
    num_partitions = task_count(
        originals.sparkSession, row_count * forest.trees, LEAVES_PER_TASK
    )
    leaves = originals.selectExpr("doc_id", "explode(paths) AS path")
    sorted_leaves = leaves.repartitionByRange(
        num_partitions, "path", "doc_id"
    ).sortWithinPartitions("path")
    return map_blocks(
        sorted_leaves, forest.drop_lone_leaves, "doc_id bigint, path bigint"
    )


def _prefix_expr(climb: int | str) -> str:
    return f"shiftright(path, {BITS_PER_VALUE} * {climb})"


def _compute_node_sizes(leaves: DataFrame, backoff_levels: range) -> DataFrame:
    """Compute the text count and smallest ``doc_id`` under each path's prefix, per backoff level.

    Pre-aggregating by path limits each window to the number of possible suffixes of a prefix.
    """
    paths = leaves.groupBy("path").agg(
        *named_exprs(texts="count(*)", first="min(doc_id)")
    )
    windows = {
        level: f"OVER (PARTITION BY root, {_prefix_expr(level)})"
        for level in backoff_levels
    }
    return (
        paths.withColumn("root", F.expr(_prefix_expr(backoff_levels[-1])))
        .repartition("root")
        .selectExpr(
            "path",
            *(
                f"sum(texts) {window} AS texts_{level}"
                for level, window in windows.items()
            ),
            *(
                f"min(first) {window} AS first_{level}"
                for level, window in windows.items()
            ),
        )
    )


def _choose_prefix_backoff(
    leaves: DataFrame, trie: DataFrame, forest: LSHForest
) -> DataFrame:
    """Choose each text's backoff level and its ``leader``, the smallest ``doc_id`` in its nodes.

    The size of its largest node estimates how many links it may have, each of which can be missed.
    """
    *lower_levels, max_level = forest.climbs
    when_clauses = " ".join(
        f"WHEN (max(texts_{max_level}) - 1) * {forest.miss_chance(forest.depth - level)}D"
        f" <= {1 - forest.target_recall}D THEN {level}"
        for level in lower_levels
    )
    min_ids = ", ".join(f"min(first_{level})" for level in forest.climbs)
    return (
        lookup(
            leaves,
            trie.filter(f"texts_{max_level} > 1"),
            "path",
            "inner",
            spread_by="doc_id",
        )
        .groupBy("doc_id")
        .agg(
            *named_exprs(
                climb=f"CASE {when_clauses} WHEN true THEN {max_level} END",
                firsts=f"array({min_ids})",
            )
        )
        .selectExpr("doc_id", "climb", "firsts[climb] AS leader")
    )


def _assign_blocks(
    workspace: Workspace,
    candidates: DataFrame,
    texts: DataFrame,
    forest: LSHForest,
    block_shingles: int,
) -> DataFrame:
    """Assign each text to a block. If a cluster spans several, its core gets separate blocks."""
    initial_blocks = _split_into_blocks(
        candidates.withColumn("is_core", F.lit(False)), block_shingles
    )
    staged = workspace.stage(initial_blocks, crowded="count_if(block.parts > 1)")
    if not staged.figures["crowded"]:
        return staged.rows
    large_clusters = staged.rows.filter("block.parts > 1").select("doc_id", "block.*")
    samples = (
        large_clusters.groupBy(
            "leader", "parts", F.pmod(F.hash("doc_id"), F.lit(CONSENSUS_SAMPLE_SIZE))
        )
        .agg(*named_exprs(doc_id="min(doc_id)"))
        .selectExpr(
            "doc_id",
            "leader",
            "explode(sequence(0L, parts - 1)) AS part",
            "true AS votes",
        )
    )
    assignments = workspace.stage(
        samples.union(large_clusters.selectExpr("doc_id", "leader", "part", "false"))
    ).rows
    grouped = assignments.join(texts, "doc_id").groupBy("leader", "part")
    core_flags = map_groups(
        grouped, partial(_find_core, forest=forest), "doc_id long, is_core boolean"
    )
    flagged = candidates.join(
        workspace.stage(core_flags).rows, "doc_id", "left"
    ).fillna({"is_core": False})
    return workspace.stage(_split_into_blocks(flagged, block_shingles)).rows


def _find_core(seated: pa.Table, forest: LSHForest) -> Columns:
    """Flag the core texts in one partition of a cluster by their similarity to the consensus.

    The consensus is built from the sampled rows (``votes``), which are replicated to every partition.
    """
    is_sample = seated["votes"].to_numpy()
    text_idx, shingle_ids = _build_shingle_sets(
        seated["text"].combine_chunks(), forest.shingle_words
    )
    in_consensus = 2 * np.bincount(shingle_ids, is_sample[text_idx]) > is_sample.sum()
    intersection = np.bincount(text_idx, in_consensus[shingle_ids])
    similarity = intersection / (
        np.bincount(text_idx) + in_consensus.sum() - intersection
    )
    is_core = similarity > (1 + forest.threshold) / 2 + ROUNDING_TOLERANCE
    return {
        "doc_id": seated["doc_id"].to_numpy()[~is_sample],
        "is_core": is_core[~is_sample],
    }


def _split_into_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each (``leader``, ``is_core``) group into blocks of about ``block_shingles``."""
    weight = f"sum(greatest(shingles, {block_shingles // TEXTS_PER_BLOCK}))"
    groups = candidates.groupBy("leader", *named_exprs(of_core="is_core")).agg(
        *named_exprs(total=weight, parts=f"ceil({weight} / {block_shingles})")
    )
    block = """struct(total div parts AS weight, leader, is_core, parts,
                      pmod(xxhash64(doc_id), parts) AS part)"""
    return lookup(
        candidates,
        groups,
        "leader",
        "inner",
        spread_by="doc_id",
        where="is_core = of_core",
    ).select("doc_id", "copies", "climb", *named_exprs(block=block))


def _find_candidate_block_pairs(
    leaves: DataFrame, doc_blocks: DataFrame, backoff_levels: range
) -> DataFrame:
    """Return the block pairs that share a trie node, with the larger block as ``host``.

    A core is paired as a single unit, and never with itself. All other blocks pair with themselves.
    """
    collapsed_block = F.col("block").withField(
        "part", F.expr("IF(block.is_core, 0, block.part)")
    )
    paths = (
        leaves.join(doc_blocks, "doc_id")
        .select("path", "climb", collapsed_block.alias("block"))
        .distinct()
    )
    probes = paths.selectExpr(
        "climb", f"{_prefix_expr('climb')} AS node", "block AS asker"
    )
    prefix_index = paths.withColumn(
        "climb", F.explode(F.lit(list(backoff_levels)))
    ).selectExpr("climb", f"{_prefix_expr('climb')} AS node", "block")
    return (
        probes.distinct()
        .join(prefix_index.distinct(), ["climb", "node"])
        .selectExpr("greatest(asker, block) AS host", "least(asker, block) AS guest")
        .filter("host <> guest OR NOT host.is_core")
        .distinct()
        .withColumn("host", _explode_block_parts("host"))
        .withColumn("guest", _explode_block_parts("guest"))
    )


def _explode_block_parts(block: str) -> Column:
    parts = F.expr(
        f"IF({block}.is_core, sequence(0L, {block}.parts - 1), array({block}.part))"
    )
    return F.explode(
        F.transform(parts, lambda part: F.col(block).withField("part", part))
    )


def _assign_blocks_to_tasks(block_pairs: DataFrame, block_shingles: int) -> DataFrame:
    """Assign blocks to tasks, keyed by (``host``, ``turn``).

    The blocks paired with each ``host`` are split into batches of about ``block_shingles``, and
    ``turn`` is the batch number.
    """
    preceding_weight = (
        "sum(guest.weight) OVER (PARTITION BY host ORDER BY guest) - guest.weight"
    )
    return (
        block_pairs.withColumn(
            "turn", F.expr(f"({preceding_weight}) div {block_shingles}")
        )
        .selectExpr("host", "turn", "explode(array(host, guest)) AS block")
        .distinct()
        .withColumn("is_host", F.expr("block = host"))
    )


def _verify_candidates(seated: pa.Table, forest: LSHForest) -> Columns:
    """Verify links between the ``host`` block and its paired blocks by exact Jaccard similarity.

    Texts within a non-core ``host`` block are also compared with each other in its first batch.
    """
    host_idx = np.flatnonzero(seated["is_host"].to_numpy())
    text_idx, shingle_ids = _build_shingle_sets(
        seated["text"].combine_chunks(), forest.shingle_words
    )
    sizes = np.bincount(text_idx, minlength=len(seated))
    intersection = _count_shared_shingles(text_idx, shingle_ids, host_idx, len(seated))
    is_match = (
        intersection / (sizes[host_idx, None] + sizes - intersection)
        >= forest.threshold
    )
    needs_self_join = (
        seated["turn"][0].as_py() == 0 and not seated["host"][0]["is_core"].as_py()
    )
    is_match[:, host_idx] &= (host_idx[:, None] < host_idx) & needs_self_join
    left, right = np.nonzero(is_match)
    ids = seated["doc_id"].to_numpy()
    copies = seated["copies"].to_numpy()
    return summarise_links(ids, copies, host_idx[left], right)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle id) pairs, sorted by shingle id.

    Shingles are dictionary-encoded rather than hashed, so their ids cannot collide.
    """
    words = Words.of(texts).padded(width)
    text_idx, positions = words.windows(width)
    windows = np.lib.stride_tricks.sliding_window_view(words.codes, width)
    windows = np.ascontiguousarray(windows[words.offsets[text_idx] + positions])
    buffers = [None, pa.py_buffer(windows)]
    shingle_bytes = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(windows), buffers
    )
    codes = shingle_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    pairs = np.sort(codes * len(texts) + text_idx)
    shingle_ids, text_idx = np.divmod(pairs[run_start_mask(pairs)], len(texts))
    return text_idx, shingle_ids


def _count_shared_shingles(
    text: np.ndarray, shingle_ids: np.ndarray, host_idx: np.ndarray, texts: int
) -> np.ndarray:
    """Count the shingles that each text in ``host_idx`` shares with every text other than itself."""
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    text = text[is_shared]
    col_idx = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
    intersection = np.zeros((len(host_idx), texts))
    for start in range(0, col_idx.max(initial=-1) + 1, SHINGLES_PER_MATMUL):
        chunk = slice(*np.searchsorted(col_idx, [start, start + SHINGLES_PER_MATMUL]))
        incidence = np.zeros((texts, col_idx[chunk][-1] - start + 1), np.float32)
        incidence[text[chunk], col_idx[chunk] - start] = 1
        intersection += incidence[host_idx] @ incidence.T
    return intersection
