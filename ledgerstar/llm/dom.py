"""Parse HTML into a tree of block-level elements, each holding its own text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import batched
from typing import NamedTuple

# From this depth on, descendants are flattened into siblings to bound the tree height. Elements
# with a role get a higher limit, beyond which descendants inherit a hidden or boilerplate role.
MAX_DEPTH = 100
MAX_DEPTH_WITH_ROLE = 120
# Containers without a class are identified by position, until this many matching ones form a list.
UNLABELED_RUN_LENGTH = 8

# Elements that end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not readable text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Void elements (no end tag) and document-level wrappers.
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and words in a class, id or role, that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright footer masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

# Every alternative also matches truncated markup, so malformed input is never rescanned.
_MARKUP = re.compile(
    r"""
      <!--.*?(?:-->|\Z)                                   # comments
    | <(?:[!?]|/(?![a-z]))[^>]*+>?                        # declarations
    | <(script|style|textarea|title)(?=[\s/>]).*?         # elements that hold no markup
      (?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)                               # other tags, and their attributes
      ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{8})[0-9]*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as 'tag-cookies' or 'has-comments' describe a topic or state, not an element's role.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)-\S*")
_FRAGMENT_HREF = re.compile(r"""href\s*=\s*["']?#""", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A text block with its position in the page and the number of its characters inside links."""

    order: int
    text: str
    linked: int


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a run of structurally identical siblings such as an article's paragraphs.

    ``label`` is the tag plus the words of its class and id. ``role`` is 'furniture' (boilerplate),
    'hidden', 'header', 'article', 'main' or empty. ``repeats`` is true if an adjacent sibling has
    the same structure.
    """

    tag: str
    label: str = ""
    role: str = ""
    repeats: bool = False
    blocks: list[Block] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)

    @property
    def texts(self) -> set[str]:
        """The texts of this node's own blocks."""
        return {block.text for block in self.blocks}

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def holds(self, *tags: str) -> bool:
        """Return whether this node or any descendant has one of ``tags``."""
        return any(node.tag in tags for node in self.walk())

    def is_built_like(self, other: Node) -> bool:
        """Return whether the two subtrees have the same structure, ignoring text."""
        return (
            (self.label, self.role) == (other.label, other.role)
            and len(self.children) == len(other.children)
            and all(map(Node.is_built_like, self.children, other.children))
        )


def parse(html: str) -> Node:
    """Parse any string into a tree in linear time, even if its markup is malformed."""
    builder = _TreeBuilder()
    leading_text, *rest = _MARKUP.split(html)
    builder.add_text(leading_text)
    for _, slash, tag, attributes, text in batched(rest, _MARKUP.groups + 1):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self):
        self._open = [Node("html")]
        # For each open element, the node its children are attached to, and that node's depth.
        self._holders = [(self._open[0], 0)]
        self._open_tags: dict[str, int] = defaultdict(int, html=1)
        self._text: list[str] = []
        self._blocks = self._linked = 0
        self._in_link = False
        self._silenced_by: list[str] = []
        self._silenced_tags: dict[str, int] = defaultdict(int)

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def add_text(self, text: str) -> None:
        if text and not self._silenced_by:
            self._text.append(unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)))
            self._linked += len(self._text[-1].strip()) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in IGNORED_TAGS or self._stays_silent(tag, opens=True):
            return
        label, role = _get_label_and_role(tag, attributes)
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close()
            if tag != "hr":
                self._enter(Node(tag, label, role))
        elif tag == "br":
            self._text.append(" ")
        elif (
            tag in NON_TEXT_TAGS
            or role in ("hidden", "furniture")
            and self._open[-1].tag != "pre"
        ):
            if not attributes.endswith("/"):
                self._silence(tag)
        elif tag == "a":
            is_heading_anchor = self._open[
                -1
            ].tag in HEADINGS and _FRAGMENT_HREF.search(attributes)
            self._in_link = "href" in attributes.lower() and not is_heading_anchor

    def end(self, tag: str) -> None:
        if self._stays_silent(tag, opens=False):
            return
        self._in_link &= tag != "a"
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._is_open(tag):
                while self._close().tag != tag:
                    pass

    def _stays_silent(self, tag: str, opens: bool) -> bool:
        """Track nesting inside a suppressed element and return whether to skip this tag.

        An unclosed suppressed element ends with its enclosing block.
        """
        if not self._silenced_by:
            return False
        if not opens and self._silenced_tags[tag]:
            while (closed_tag := self._silenced_by.pop()) != tag:
                self._silenced_tags[closed_tag] -= 1
            self._silenced_tags[tag] -= 1
            return True
        ends_block = (tag == "p" == self._open[-1].tag) if opens else self._is_open(tag)
        if ends_block:
            self._silenced_by.clear()
            self._silenced_tags.clear()
            return False
        if opens:
            self._silence(tag)
        return True

    def _silence(self, tag: str) -> None:
        self._silenced_by.append(tag)
        self._silenced_tags[tag] += 1

    def _is_open(self, tag: str) -> bool:
        return self._open_tags[tag] > 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self._open[-1].blocks.append(
                Block(self._blocks, text, min(self._linked, len(text)))
            )
            self._blocks += 1
        self._text, self._linked = [], 0

    def _enter(self, node: Node) -> None:
        parent, (container, depth) = self._open[-1], self._holders[-1]
        if (
            parent is not container
            and parent.role in ("hidden", "furniture")
            and node.role != "main"
        ):
            node.role = parent.role
        within_depth_limit = depth + 1 < (
            MAX_DEPTH_WITH_ROLE if node.role else MAX_DEPTH
        )
        self._open.append(node)
        self._holders.append(
            (node, depth + 1) if within_depth_limit else (container, depth)
        )
        self._open_tags[node.tag] += 1

    def _close(self) -> Node:
        node = self._open.pop()
        self._holders.pop()
        self._open_tags[node.tag] -= 1
        siblings = self._holders[-1][0].children
        min_run = UNLABELED_RUN_LENGTH if node.label in ("div", "section", "td") else 1
        if siblings and node.is_built_like(siblings[-1]):
            node.repeats = siblings[-1].repeats = True
        if (
            node.repeats
            and len(siblings) >= min_run
            and all(map(node.is_built_like, siblings[-min_run:]))
        ):
            for target, source in zip(siblings[-1].walk(), node.walk(), strict=True):
                target.blocks += source.blocks
        elif node.blocks or node.children:
            siblings.append(node)
        return node


@lru_cache(maxsize=4096)
def _get_label_and_role(tag: str, attributes: str) -> tuple[str, str]:
    """Derive an element's label and role from its tag and attributes."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore a heading's id, since it is usually generated from the heading text.
    label_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    label_text = _MODIFIER.sub(
        "", " ".join(attrs.get(name, "") for name in label_attrs)
    )
    words = sorted({word.lower() for word in _WORD.findall(label_text)})
    role_hints = (tag, attrs.get("role"), attrs.get("itemprop"))
    is_marked_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if is_marked_hidden or _HIDDEN_STYLE.search(attrs.get("style", "")):
        role = "hidden"
    elif "main" in role_hints:
        role = "main"
    elif tag in BOILERPLATE_TAGS or BOILERPLATE_WORDS.intersection(words):
        role = "furniture"
    elif "article" in role_hints or "articleBody" in role_hints:
        role = "article"
    else:
        role = "header" if "header" in (tag, *words) else ""
    return " ".join([tag, *words]), role
