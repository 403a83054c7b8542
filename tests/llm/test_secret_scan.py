"""Secret scans. Every credential, digest and identifier here is made up for the tests."""

import hashlib
import re
import string
from random import Random

import pytest

from ledgerstar.llm.queries import find_secrets
from ledgerstar.llm.secret_scan import scan_secrets
from tests.llm.corpus import collect_by_key, documents

# Secret type -> (regex, capture group whose length is checked, minimum length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NON_SECRETS = """internationalization_and_localization Donaudampfschifffahrtsgesellschaft
    AbstractSingletonProxyFactoryBean /usr/lib/x86_64-linux-gnu/libxml2 MAX_TCP_RX_BUFFER_SZ_1024
    123e4567-e89b-12d3-a456-426614174000 01ARZ3NDEKTSV4RRFFQ69G5FAV 31415926535897932384
    9233A8ECF7C5B09FE5949719B6B82BC439E9329B sha384-oqVuAfXRKap7fdgcCY5uykM6R9GqQ8Kuxy9rx7HNQ
    /files/123e4567-e89b-12d3-a456-426614174000/v2 /orders/01ARZ3NDEKTSV4RRFFQ69G5FAV
    lentokonesuihkuturbiinimoottoriapumekaanikko ANTIDISESTABLISHMENTARIANISM
    checksum: Q2hlY2sgSW50ZWdyaXR5IQzX9k"""


def find_expected_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_known_secret_formats_match_reference_regexes(spark, tmp_path):
    rng = Random(6)
    parts = [
        "Token",
        "API_key",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "short",
        "AKIA",
    ]
    parts += ["0123456789ab", "ABCDEFGH", "secret="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1000)]
    texts += [None, "", "word " * 200_000 + "passwd=hunter22"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result = collect_by_key(find_secrets(spark, str(tmp_path)))
    assert len(result) == len(texts)
    for doc_id, row in result.items():
        spans = find_expected_spans(texts[doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in SECRET_PATTERNS
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(SECRET_PATTERNS))
        ] == spans


def test_detects_random_strings_but_not_names_digests_or_identifiers(spark):
    rng = Random(7)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(300)
    ]
    texts = [*enumerate(f"é use {key}, please" for key in keys), (-1, NON_SECRETS)]
    long_token = "".join(rng.choices(string.ascii_letters, k=500_000))
    result = collect_by_key(scan_secrets(documents(spark, [*texts, (-2, long_token)])))
    assert result.pop(-2).redacted == "[SECRET]"
    assert result.pop(-1)[1:] == ([], NON_SECRETS)
    detected = [row for row in result.values() if row.spans == [("random", 6, 38, 6)]]
    assert len(detected) >= 0.98 * len(keys)
    assert {row.redacted for row in detected} == {"é use [SECRET], please"}


@pytest.mark.parametrize(
    ("before", "alphabet"),
    [
        (
            "https://hooks.example.com/services/notifications/incoming/",
            string.ascii_letters,
        ),
        ("production_service_account_", string.ascii_letters + string.digits),
        ("use ", string.ascii_lowercase),
        ("use ", string.ascii_uppercase),
    ],
)
def test_detects_prefixed_and_single_case_keys(spark, before, alphabet):
    rng = Random(14)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    result = scan_secrets(
        documents(spark, enumerate(before + key for key in keys))
    ).collect()
    assert sum(row.redacted.endswith("[SECRET]") for row in result) >= 0.9 * len(keys)


@pytest.mark.parametrize(
    "before", ["use ", "https://example.com/services/notifications/incoming/"]
)
@pytest.mark.parametrize("groups", [(20,), (23,), (4, 4, 4, 4, 4), (8,) * 8])
def test_detects_keys_that_resemble_names(spark, before, groups):
    rng = Random(19)
    keys = [
        "-".join("".join(rng.choices(alphabet, k=length)) for length in groups)
        for alphabet in [string.ascii_lowercase, string.ascii_uppercase] * 500
    ]
    result = scan_secrets(
        documents(spark, enumerate(before + key for key in keys))
    ).collect()
    assert sum(row.redacted.endswith("[SECRET]") for row in result) >= 0.9 * len(keys)


def test_redacts_overlapping_spans_once_and_preserves_row_count(spark):
    text = f'a token = "{"0f" * 20}" b'
    result = scan_secrets(
        documents(spark, [(None, text), (1, text), (1, text)])
    ).collect()
    assert [row.redacted for row in result] == ['a token = "[SECRET]" b'] * 3
    assert scan_secrets(documents(spark, [])).count() == 0
