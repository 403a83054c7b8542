"""Tests for anchor-based substring deduplication against a brute-force sliding-window search."""

import re
from random import Random

import pytest

from ledgerstar.llm.queries import remove_repeated_passages
from ledgerstar.llm.sql import REMOVE_REPEATED_PASSAGES_SQL
from ledgerstar.llm.substrings import remove_repeats
from tests.llm.corpus import collect_by_key, documents, generate_text, run_sql
from tests.support import assert_tables_equal


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_duplicates(texts, window):
    seen, removed = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split(text)
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        starts = [n for n, ngram in enumerate(ngrams) if ngram in seen]
        removed[doc_id] = {n for start in starts for n in range(start, start + window)}
        seen.update(ngrams)
    return removed


@pytest.mark.parametrize(
    ("window", "through_relays"), [(4, False), (13, False), (13, True)]
)
def test_matches_brute_force_across_repeat_lengths_and_offsets(
    spark, monkeypatch, window, through_relays
):
    if through_relays:
        monkeypatch.setattr("ledgerstar.llm.substrings.TEXT_PER_BUCKET", 5000)
        monkeypatch.setattr("ledgerstar.llm.packets.MAX_ADDRESSES", 10)
    rng = Random(window)
    passage, long_doc, word_lists = (
        generate_text(rng, 60),
        generate_text(rng, 30_000),
        [],
    )
    for length in (window - 1, window, window + 1):
        for offset in range(window):
            shared = generate_text(rng, length)
            word_lists += [
                generate_text(rng, prefix_len) + shared
                for prefix_len in (offset, rng.randrange(9))
            ]
    word_lists += [
        generate_text(rng, n % 9) + passage + generate_text(rng, n % 4)
        for n in range(60)
    ]
    word_lists += [rng.choices("ab", k=rng.randrange(60)) for _ in range(80)]
    word_lists += [
        long_doc,
        long_doc[-40:],
        ["so"] * 20,
        ["so"] * 300,
        long_doc[:20] + ["x"] + long_doc[:20],
    ]
    rng.shuffle(word_lists)
    joined_texts = [
        rng.choice([" ", "\n", " \t\r"]).join(words) for words in word_lists
    ]
    texts = dict(enumerate([*joined_texts, None, "", " ", "\xa0".join(passage)], -3))
    docs_df = documents(
        spark, [*texts.items(), (0, texts[0]), (1, None), (None, texts[2])]
    )

    result = collect_by_key(remove_repeats(docs_df, window))
    expected = brute_force_duplicates(texts, window)
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        words, removed = split(texts[doc_id]), expected[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {n for start, end in row.repeats for n in range(start, end)} == removed
        assert not any(end in removed for _, end in row.repeats)
        assert split(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert removed or row.text == (texts[doc_id] or "")


def test_preserves_formatting_around_removed_spans(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "é\n\na b c  one\ttwo\na b c\n")])
    assert collect_by_key(remove_repeats(docs_df, 3, carry=["source"]))[2][1:3] == (
        "web",
        "é\n\none\ttwo",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    expected = run_sql(sample_dir, "documents", REMOVE_REPEATED_PASSAGES_SQL)
    assert_tables_equal(remove_repeated_passages(spark, sample_dir).toArrow(), expected)
