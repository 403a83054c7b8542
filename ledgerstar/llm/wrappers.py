"""Extract the main text of web pages using per-host wrapper induction.

Each host's pages are hash-partitioned into cohorts of bounded size, so large hosts do not cause
skew. Within a cohort, each page's DOM tree is aligned with an incrementally built tree, the
wrapper, using simple tree matching (Yang, 1991). Text that is constant across pages in a wrapper
slot is template text. Slots with varying text are content, except for menus and elements that the
markup identifies as boilerplate, since ads and comments also vary.

Without semantic markup, the wrapper also locates the article: it is in the slots that contain most
of the varying text across all pages. Slots with repeated records, such as author and comment pairs,
are excluded from that total so that a long discussion does not outweigh a short article.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.columns import named_exprs
from ledgerstar.llm.alignment import find_max_weight_alignment
from ledgerstar.llm.dom import HEADINGS, Block, Node, parse
from ledgerstar.llm.inputs import sanitize_text
from ledgerstar.llm.tasks import MEGABYTE, Columns, map_groups, task_count
from ledgerstar.operators.joins import lookup
from ledgerstar.storage.scratch import stage

# Minimum count and fraction of the pages populating a slot that must share a text for it to be
# classified as template. The thresholds are stricter inside an element marked as the article.
TEMPLATE_THRESHOLDS = (2, 0.5)
TEMPLATE_THRESHOLDS_IN_ARTICLE = (5, 0.9)
# Link density above which a slot is classified as a menu.
MENU_SHARE = 0.7
# If no element is marked as the article, use the smallest one with this fraction of the content.
ARTICLE_SHARE = 0.7
# Lower threshold for an element that contains the headline.
HEADLINED_SHARE = 0.5
# Use vectorized alignment when both sibling lists are longer than this. The result is the same.
FEW_SIBLINGS = 24
# Minimum average number of pages per cohort, regardless of page size. This keeps the probability
# that a cohort has too few pages for template detection below one in a billion.
MIN_COHORT_PAGES = 32
HTML_PER_TASK = 128 * MEGABYTE

_HOST = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_CONTAINERS = (
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
)
# Siblings sharing one of these labels are unrelated. Any other shared label marks sections of the
# same text.
_LAYOUT_LABELS = ("div", "table", "td", "tr")

# Maps each matched child node to the index of its slot and the match for its own children.
type Match = dict[Node, tuple[int, Match]]


def extract_main_text(
    pages: DataFrame, *, cohort_pages: int = 128, cohort_bytes: int = 8 * MEGABYTE
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each ``html``, one line per block.

    Character references are decoded and whitespace within a block is collapsed. Every page is
    parsed in full and contributes to its cohort's wrapper. Cohorts have about ``cohort_pages``
    pages, or fewer if they would exceed ``cohort_bytes``, but still enough for template detection.

    Each input row produces one output row, including duplicates and rows with a null ID. Duplicate
    pages count once for template detection. A host's only page is extracted using markup alone.
    Pages without a URL are grouped under one host. Null HTML produces empty text. Other columns
    are ignored, and empty input produces no rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1)).alias(
        "host"
    )
    id_columns = F.col("page_id").cast("long"), F.col("url").cast("string")
    host_pages = pages.select(*id_columns, sanitize_text("html"), host)
    effective_bytes = f"greatest(octet_length(html), {cohort_bytes // cohort_pages})"
    cohorts_by_size = f"ceil(sum({effective_bytes}) / {cohort_bytes})"
    max_cohorts = f"count(*) DIV {min(cohort_pages, MIN_COHORT_PAGES)}"
    agg_exprs = named_exprs(
        cohorts=f"least({cohorts_by_size}, {max_cohorts})",
        size="sum(octet_length(html))",
    )
    host_stats = stage(
        host_pages.groupBy("host").agg(*agg_exprs), size="coalesce(sum(size), 0)"
    )
    large_hosts = stage(host_stats.rows.filter("cohorts > 1").drop("size")).rows
    # Pages with a null ID may also share a URL, so include their HTML in the salt.
    salt = F.expr("xxhash64(page_id, url, IF(page_id IS NULL, html, NULL))")
    salted = lookup(
        host_pages.withColumn("lot", salt), large_hosts, "host", spread_by="lot"
    )
    bucketed = salted.withColumn(
        "cohort", F.expr("pmod(lot, coalesce(cohorts, 1))")
    ).drop("lot")
    num_partitions = task_count(
        pages.sparkSession, host_stats.figures["size"], HTML_PER_TASK
    )
    grouped = (
        bucketed.drop("cohorts")
        .repartition(num_partitions, "host", "cohort")
        .groupBy("host", "cohort")
    )
    return map_groups(
        grouped, _extract_cohort, "page_id bigint, url string, text string"
    )


def _extract_cohort(pages: pa.Table) -> Columns:
    pages = pages.sort_by([("page_id", "ascending"), ("html", "ascending")])
    trees = [_remove_boilerplate(parse(html.as_py())) for html in pages["html"]]
    wrapper = Wrapper(trees)
    texts = [wrapper.main_text(tree) for tree in trees]
    return {"page_id": pages["page_id"], "url": pages["url"], "text": texts}


@dataclass(eq=False, slots=True)
class Slot:
    """A position in a host's layout, with statistics on the text observed there."""

    label: str
    children: list[Slot] = field(default_factory=list)
    texts: Counter[str] = field(default_factory=Counter)
    pages: int = 0
    characters: int = 0
    linked: int = 0
    repeats: bool = False

    def record(self, blocks: list[Block]) -> None:
        """Update the statistics with one page's text blocks."""
        self.pages += 1
        self.texts.update({block.text for block in blocks})
        self.characters += _total_text_length(blocks)
        self.linked += sum(block.linked for block in blocks)

    def holds_template(self, text: str, thresholds: tuple[int, float]) -> bool:
        """Return whether ``text`` occurs in this slot on enough pages to be template text."""
        min_pages, min_fraction = thresholds
        return self.texts[text] >= max(min_pages, min_fraction * self.pages)

    def usual_content(self) -> float:
        """Return the mean length of non-template text across the pages that populate this slot."""
        varying_texts = (
            text
            for text in self.texts
            if not self.holds_template(text, TEMPLATE_THRESHOLDS)
        )
        return sum(len(text) * self.texts[text] for text in varying_texts) / max(
            self.pages, 1
        )


class Wrapper:
    """The shared layout induced from a set of DOM trees, with a mapping from nodes to slots."""

    def __init__(self, trees: Iterable[Node]):
        self._slots: dict[Node, Slot] = {}
        root, seen = Slot(""), set()
        for tree in trees:
            content = tuple(block.text for node in tree.walk() for block in node.blocks)
            self._absorb(
                tree, root, match_trees(tree, root)[1], is_witness=content not in seen
            )
            seen.add(content)
        self._usual = {slot: slot.usual_content() for slot in set(self._slots.values())}

    def main_text(self, tree: Node) -> str:
        """Extract the non-template article text from one of the trees used to build the wrapper."""
        if articles := self._marked_articles(tree):
            thresholds = TEMPLATE_THRESHOLDS_IN_ARTICLE
            blocks = [
                block
                for node in articles
                for block in self._content(node.walk(), thresholds)
            ]
            all_blocks = [
                block for node in articles for block in self._content(node.walk(), None)
            ]
            # A mostly constant article is a near-duplicate rather than a template, so keep it all.
            blocks = (
                blocks
                if 2 * _total_text_length(blocks) > _total_text_length(all_blocks)
                else all_blocks
            )
        else:
            roots = list(_find_outermost(tree, "main")) or [tree]
            blocks = [block for root in roots for block in self._unmarked_article(root)]
        return "\n".join(block.text for block in sorted(blocks))

    def _absorb(self, node: Node, slot: Slot, match: Match, is_witness: bool) -> None:
        """Merge a node into its slot, inserting new slots in order for unmatched children."""
        self._slots[node] = slot
        slot.repeats |= node.repeats
        if is_witness and node.blocks:
            slot.record(node.blocks)
        num_inserted = position = 0
        for child in node.children:
            index, child_match = match.get(child, (None, {}))
            if index is None:
                slot.children.insert(position, Slot(child.label))
                num_inserted += 1
            else:
                position = index + num_inserted
            self._absorb(child, slot.children[position], child_match, is_witness)
            position += 1

    def _content(
        self,
        nodes: Iterable[Node],
        thresholds: tuple[int, float] | None = TEMPLATE_THRESHOLDS,
    ) -> Iterator[Block]:
        """Yield each node's blocks, skipping menus and, if ``thresholds`` is set, template text."""
        for node in nodes:
            slot = self._slots[node]
            if slot.linked <= MENU_SHARE * slot.characters or node.tag == "h1":
                for block in node.blocks:
                    if not (thresholds and slot.holds_template(block.text, thresholds)):
                        yield block

    def _marked_articles(self, tree: Node) -> list[Node]:
        """Return the elements marked as articles, excluding comments and teasers."""
        articles = list(_find_outermost(tree, "article"))
        with_headline = [node for node in articles if node.holds("h1")]
        standalone = [node for node in articles if not self._is_record(node)]
        return with_headline or standalone or ([] if tree.holds("h1") else articles)

    def _unmarked_article(self, root: Node) -> set[Block]:
        """Return the blocks of the main content subtree, the headline and the lead between them."""
        body = set(self._content(self._heaviest(root).walk()))
        headlines = set(self._content(node for node in root.walk() if node.tag == "h1"))
        if body and headlines:
            start, end = min(headlines), min(body)
            lead_blocks = self._content(
                node for node in root.walk() if node.tag in ("p", "h2")
            )
            body.update(block for block in lead_blocks if start < block < end)
        return body | headlines

    def _heaviest(self, root: Node) -> Node:
        weights: dict[Node, float] = {}
        total = self._weigh(root, weights)

        def contains_article(node: Node, siblings: list[Node]) -> bool:
            if node.tag not in _CONTAINERS or weights[node] <= HEADLINED_SHARE * total:
                return False
            if node.label == "div" and not node.children:
                return False
            same_label = [
                other
                for other in siblings
                if other.label == node.label and weights[other]
            ]
            if len(same_label) > 1 and node.label not in _LAYOUT_LABELS:
                return False
            is_large = weights[node] > ARTICLE_SHARE * total
            has_headline = node.holds("h1")
            return (
                (is_large and has_headline)
                if root.role == "main"
                else (is_large or has_headline)
            )

        node = root
        while candidates := [
            child for child in node.children if contains_article(child, node.children)
        ]:
            node = candidates[0]
        return node

    def _weigh(self, node: Node, weights: dict[Node, float]) -> float:
        """Populate ``weights`` with each subtree's mean body text length, summed over its slots."""
        weight = 0.0
        if node.tag not in HEADINGS and not self._is_record(node):
            own_weight = (
                self._usual[self._slots[node]] if any(self._content([node])) else 0
            )
            weight = own_weight + sum(
                self._weigh(child, weights) for child in node.children
            )
        weights[node] = weight
        return weight

    def _is_record(self, node: Node) -> bool:
        """Return whether a node is a repeated item: an article, or several fields with no title."""
        if not self._slots[node].repeats or node.tag not in ("article", "div", "li"):
            return False
        fields = {descendant.label for descendant in node.walk() if descendant.blocks}
        return node.tag == "article" or (
            len(fields) > 1 and not node.holds("h1", "h2", "h3")
        )


def match_trees(node: Node, slot: Slot) -> tuple[int, Match]:
    """Return ``(weight, match)`` for the maximum-weight match preserving ancestry and order.

    Matched nodes have the same label. A pair has weight 1, or 2 if the node's text was already seen
    in the slot. Sibling lists are aligned in full, so runtime scales with the product of their
    lengths.
    """
    return _Matcher().match(node, slot, by_text=True)


class _Matcher:
    """Simple tree matching. Slots must not be modified while the matcher is in use."""

    def __init__(self):
        # Aligning long lists evaluates pairs repeatedly. Memoize to avoid cost exponential in depth.
        self._long: dict[tuple[Node, Slot, bool], tuple[int, Match]] = {}

    def match(self, node: Node, slot: Slot, by_text: bool) -> tuple[int, Match]:
        weight = 1 + (
            by_text and any(block.text in slot.texts for block in node.blocks)
        )
        if not (node.children and slot.children):
            return weight, {}
        if min(len(node.children), len(slot.children)) <= FEW_SIBLINGS:
            children_weight, match = self._align_short(
                node.children, slot.children, by_text
            )
        else:
            if (key := (node, slot, by_text)) not in self._long:
                self._long[key] = self._align_long(
                    node.children, slot.children, by_text
                )
            children_weight, match = self._long[key]
        return weight + children_weight, match

    def _align_short(
        self, nodes: list[Node], slots: list[Slot], by_text: bool
    ) -> tuple[int, Match]:
        # best[j] is the maximum-weight alignment of the nodes so far with the first j slots.
        best = [(0, ())] * (len(slots) + 1)
        for node in nodes:
            prev, best = best, best[:1]
            for j, slot in enumerate(slots):
                best.append(best[j] if best[j][0] > prev[j + 1][0] else prev[j + 1])
                if node.label == slot.label:
                    gain, child_match = self.match(node, slot, by_text)
                    if prev[j][0] + gain > best[-1][0]:
                        best[-1] = prev[j][0] + gain, (
                            *prev[j][1],
                            (node, (j, child_match)),
                        )
        return best[-1][0], dict(best[-1][1])

    def _align_long(
        self, nodes: list[Node], slots: list[Slot], by_text: bool
    ) -> tuple[int, Match]:
        weight, match = 0, {}
        for i, j in find_max_weight_alignment(
            len(nodes), len(slots), self._gains(nodes, slots, by_text)
        ):
            gain, child_match = self.match(nodes[i], slots[j], by_text)
            weight += gain
            match[nodes[i]] = j, child_match
        return weight, match

    def _gains(
        self, nodes: list[Node], slots: list[Slot], by_text: bool
    ) -> Callable[[int], np.ndarray]:
        """Return a function that maps a node's index to its match weight against each slot.

        Subtrees that differ only in text absent from the other side have equal weights and are
        grouped together. For a pair with no shared text, the weight depends only on their shapes.
        """
        shared_texts = (
            _collect_texts(nodes) & _collect_texts(slots) if by_text else set()
        )
        unique_nodes, node_group_ids = _deduplicate_trees(nodes, shared_texts)
        unique_slots, slot_group_ids = _deduplicate_trees(slots, shared_texts)
        node_shapes, node_shape_ids = _deduplicate_trees(unique_nodes, set())
        slot_shapes, slot_shape_ids = _deduplicate_trees(unique_slots, set())
        inverted_index = defaultdict(list)
        for group_id, slot in enumerate(unique_slots):
            for text in _collect_texts([slot]) & shared_texts:
                inverted_index[slot.label, text].append(group_id)

        @lru_cache
        def compute_shape_gains(shape_id: int) -> np.ndarray:
            node = node_shapes[shape_id]
            gains = np.zeros(len(slot_shapes), np.int32)
            for j, slot in enumerate(slot_shapes):
                if node.label == slot.label:
                    gains[j] = self.match(node, slot, by_text=False)[0]
            return gains[slot_shape_ids]

        @lru_cache
        def compute_group_gains(group_id: int) -> np.ndarray:
            node = unique_nodes[group_id]
            gains = compute_shape_gains(node_shape_ids[group_id]).copy()
            for j in {
                j
                for text in _collect_texts([node])
                for j in inverted_index[node.label, text]
            }:
                gains[j] = self.match(node, unique_slots[j], by_text=True)[0]
            return gains[slot_group_ids]

        return lambda index: compute_group_gains(node_group_ids[index])


def _deduplicate_trees[T: (Node, Slot)](
    trees: list[T], texts: set[str]
) -> tuple[list[T], np.ndarray]:
    """Group trees by shape and ``texts``, returning one tree per group and each tree's group ID."""

    def build_key(tree: T) -> tuple:
        return (
            tree.label,
            frozenset(texts.intersection(tree.texts)),
            *map(build_key, tree.children),
        )

    ids_by_key: dict[tuple, int] = {}
    group_ids = [
        ids_by_key.setdefault(build_key(tree), len(ids_by_key)) for tree in trees
    ]
    return list(dict(zip(group_ids, trees, strict=True)).values()), np.array(group_ids)


def _collect_texts(trees: Iterable[Node | Slot]) -> set[str]:
    texts, stack = set(), list(trees)
    while stack:
        tree = stack.pop()
        texts.update(tree.texts)
        stack += tree.children
    return texts


def _remove_boilerplate(tree: Node) -> Node:
    """Prune boilerplate in place, keeping headers inside the content or containing the headline."""
    page_length = _subtree_text_length(tree)
    headlines = [node for node in tree.walk() if node.tag == "h1"]

    def prune(node: Node, ancestor_roles: frozenset[str]) -> None:
        ancestor_roles = ancestor_roles | {node.role}
        retained_children = []
        has_text = bool(node.blocks)
        for child in node.children:
            is_boilerplate = child.role in ("furniture", "hidden")
            if child.role == "header" and ancestor_roles.isdisjoint(
                ("article", "main")
            ):
                is_boilerplate = (
                    node is tree or not headlines or headlines[-1] not in child.walk()
                )
            if is_boilerplate and not _wraps_main_content(child, page_length):
                continue
            prune(child, ancestor_roles)
            if not (
                "article" in ancestor_roles
                and has_text
                and _contains_only_comments(child)
            ):
                retained_children.append(child)
                has_text = has_text or (child.role != "header" and child.holds("p"))
        node.children = retained_children

    prune(tree, frozenset())
    return tree


def _wraps_main_content(node: Node, page_length: int) -> bool:
    """Return whether apparent boilerplate, such as 'sidebar-layout', contains the article."""
    if any(_find_outermost(node, "main")):
        return True
    if node.tag == "div" and node.role == "furniture":
        if any(article.holds("h1") for article in _find_outermost(node, "article")):
            return True
    is_layout = (
        node.tag == "form"
        and sum(child.tag in _CONTAINERS for child in node.children) > 1
    )
    has_title = node.holds(*HEADINGS) if is_layout else node.holds("h1")
    return (
        has_title and node.holds("p") and 2 * _subtree_text_length(node) > page_length
    )


def _contains_only_comments(node: Node) -> bool:
    """Return whether a node following an article's text has only comments (nested articles)."""
    if node.role == "article":
        return not node.holds("h1")
    non_headings = [child for child in node.children if child.tag not in HEADINGS]
    return bool(non_headings) and all(map(_contains_only_comments, non_headings))


def _find_outermost(node: Node, role: str) -> Iterator[Node]:
    if node.role == role:
        yield node
    else:
        for child in node.children:
            yield from _find_outermost(child, role)


def _subtree_text_length(root: Node) -> int:
    return sum(_total_text_length(node.blocks) for node in root.walk())


def _total_text_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)
