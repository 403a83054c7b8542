"""Credential detection in text using known patterns and the characters-per-token ratio.

A tokenizer trained on natural text encodes words, and names built from words, as long tokens.
Random strings split into tokens of one or two characters. Hashes and identifiers do too, but they
are not secrets, so they are detected and excluded from the randomness check.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from ledgerstar.llm.inputs import read_vocabulary, sanitize_text
from ledgerstar.llm.tasks import Columns, map_blocks

RANDOM = "random"
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Known secret formats: kind -> (regex that captures the secret, minimum length of the capture).
KNOWN_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = (*KNOWN_PATTERNS, RANDOM)

# Splits text before the merge ranks from the .tiktoken file are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Allowlist of formats that tokenize like random strings but are not secrets.
_NON_SECRET_PATTERN = re.compile(
    r"""
      (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
    | (?i:md5|sha1|sha256|sha384|sha512)-.+                        # integrity attributes
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                  # ULIDs
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                   # content addresses
    | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,}                         # bank account numbers
    | [0-9TZ+/_-]+                                                 # numbers, dates and times
    """,
    re.VERBOSE,
)
_UUID = re.compile(r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
# One segment of a name or path: a single-case word or camelCase words, then optional digits.
# A secret can match this too, so the letters must also tokenize like words.
_NAME_PART = re.compile(r"(?:[a-z]{,23}+(?:[A-Z][a-z]{2,}+)*+|[A-Z]{1,23}+)[0-9]*+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGEST_LABEL = re.compile(
    r"(?i:md5|sha-?\d+|checksum|digest|commit|etag|base64)\W{1,4}\Z"
)
_LABEL_LENGTH = 16
_TOKENIZE_CHUNK_SIZE = 1024


class Span(NamedTuple):
    """A detected secret, in code point offsets. ``secret_start`` excludes any leading label."""

    kind: str
    start: int
    end: int
    secret_start: int


def scan_secrets(
    documents: DataFrame,
    ranks_path: str | None = None,
    *,
    max_chars_per_token: float = 1.9,
    min_length: int = 20,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan ``text`` for secrets and return the ``carry`` columns, ``spans`` and ``redacted`` text.

    Spans are sorted by start offset, then by ``KINDS`` order, and are end-exclusive. Spans from
    different known patterns may overlap. A string of at least ``min_length`` characters that no
    known pattern covers is flagged as 'random' if it averages at most ``max_chars_per_token``.
    Otherwise its segments are checked, so words in a path or name do not mask an embedded secret.
    Candidate strings consist of letters, digits and ``+/_-``. ``ranks_path`` is a .tiktoken file
    and defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    Each row is scanned independently and in full, so duplicate rows and null ids are preserved.
    Null text is treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    sc = documents.sparkSession.sparkContext
    ranks = sc.broadcast(read_vocabulary(ranks_path, "byte_bpe_50k.tiktoken"))
    candidate_pattern = re.compile(f"{_KEY_CHARACTER}{{{min_length},}}={{0,2}}")
    hyphenated_pattern = re.compile(f"[A-Za-z0-9-]{{{min_length},}}")
    alnum_pattern = re.compile(f"[A-Za-z0-9]{{{min_length},}}")
    # Every finding contains a match for this, and Arrow filters rows much faster than Python.
    prefilter_pattern = f"{_ASSIGNMENT}|{_KEY_CHARACTER}{{{min(min_length, KNOWN_PATTERNS['access'][1])}}}"

    def find_embedded_secrets(
        match: re.Match, is_random: Callable[[re.Match], bool]
    ) -> Iterator[re.Match]:
        for segment in hyphenated_pattern.finditer(match.string, *match.span()):
            if secrets := list(
                filter(is_random, alnum_pattern.finditer(match.string, *segment.span()))
            ):
                yield from secrets
            elif _is_secret_candidate(segment) and is_random(segment):
                yield segment

    def scan_block(block: pa.RecordBatch) -> Columns:
        texts = block["text"]
        is_random = partial(
            _is_random, _load_encoding(ranks.value), max_chars_per_token
        )
        candidate_mask = pc.match_substring_regex(texts, prefilter_pattern)
        spans, redacted = [[]] * len(block), []
        for row in np.flatnonzero(candidate_mask.to_numpy(zero_copy_only=False)):
            text = texts[row].as_py()
            findings = list(_find_known_patterns(text))
            covered = _coverage_mask(text, findings)
            for match in filter(_is_secret_candidate, candidate_pattern.finditer(text)):
                for secret in (
                    [match]
                    if is_random(match)
                    else find_embedded_secrets(match, is_random)
                ):
                    if not covered[slice(*secret.span())].all():
                        findings.append(Span(RANDOM, *secret.span(), secret.start()))
            spans[row] = sorted(
                findings, key=lambda span: (span.start, KINDS.index(span.kind))
            )
            redacted.append(_redact(text, findings))
        output_texts = pc.replace_with_mask(
            texts, candidate_mask, pa.array(redacted, texts.type)
        )
        return {"spans": spans, "redacted": output_texts}

    return map_blocks(
        documents.select(*carry, sanitize_text()),
        scan_block,
        "spans array<struct<kind:string,start:int,end:int,secret_start:int>>, redacted string",
        carry=carry,
        sized_by="text",
    )


@lru_cache(maxsize=1)
def _load_encoding(ranks: str) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line)
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "secrets",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )


def _is_random(
    encoding: tiktoken.Encoding, max_chars_per_token: float, match: re.Match
) -> bool:
    """Return whether a match has few characters per token and is not just words and identifiers."""
    parts = re.split("[+/_=-]", _UUID.sub("", match[0]))
    parts = [part for part in parts if not _NON_SECRET_PATTERN.fullmatch(part)]
    if all(map(_NAME_PART.fullmatch, parts)):
        words = _WORD.findall(" ".join(parts))
        n_tokens = sum(_count_word_tokens(encoding, word) for word in words)
        if (
            n_tokens == len(words)
            or sum(map(len, words)) > max_chars_per_token * n_tokens
        ):
            return False
    return len(match[0]) <= max_chars_per_token * _count_tokens(encoding, match[0])


def _count_word_tokens(encoding: tiktoken.Encoding, word: str) -> int:
    """Count a word's tokens, returning 1 if its lowercase, space-prefixed form is a single token."""
    is_single_token = _count_tokens(encoding, f" {word.lower()}") == 1
    return 1 if is_single_token else _count_tokens(encoding, word)


def _count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Count tokens in chunks, since tokenizing one long word can take quadratic time."""
    chunks = (
        text[start : start + _TOKENIZE_CHUNK_SIZE]
        for start in range(0, len(text), _TOKENIZE_CHUNK_SIZE)
    )
    return sum(map(len, map(encoding.encode_ordinary, chunks)))


def _find_known_patterns(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in KNOWN_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(), match.start(1))


def _coverage_mask(text: str, spans: list[Span]) -> np.ndarray:
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    return covered


def _is_secret_candidate(match: re.Match) -> bool:
    """Return True unless the match's format or preceding label marks it as a hash or identifier."""
    label_range = max(match.start() - _LABEL_LENGTH, 0), match.start()
    return not (
        _NON_SECRET_PATTERN.fullmatch(match[0])
        or _DIGEST_LABEL.search(match.string, *label_range)
    )


def _redact(text: str, spans: list[Span]) -> str:
    """Replace each secret with a placeholder, merging overlapping spans."""
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
