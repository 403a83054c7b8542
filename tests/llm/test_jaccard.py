"""Tests for the LSH forest join, using a brute-force pairwise comparison as the reference."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerstar.llm import jaccard
from ledgerstar.llm.jaccard import BITS_PER_VALUE, LSHForest, jaccard_join
from tests.llm.corpus import (
    expected_components,
    count_grouped_rows,
    documents,
    generate_text,
)
from tests.support import to_sorted_tuples


def brute_force_clusters(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").split()
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_sets[doc_id] = {tuple(words[n : n + 5]) for n in starts}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left and 5 * len(left & right) >= 4 * len(left | right)
    ]
    return expected_components(texts, edges)


def apply_random_edits(rng, words, num_edits):
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = generate_text(rng, 1)[0]
    return edited_words


def test_link_counts_and_components_match_brute_force(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = Random(3)
    base_doc = generate_text(rng, 120)
    long_doc = generate_text(rng, 30_000)
    boundary_doc = generate_text(rng, 104)
    word_lists = [
        *(apply_random_edits(rng, base_doc, rng.randint(0, 3)) for _ in range(150)),
        *(long_doc[start : start + 100] for start in range(0, 64, 8)),
        *(generate_text(rng, 60) for _ in range(60)),
        *(
            long_doc,
            apply_random_edits(rng, long_doc, 50),
            long_doc[:15_000] + generate_text(rng, 15_000),
        ),
        *(boundary_doc, boundary_doc[:84], boundary_doc[21:]),
        *(
            ["so"] * 9,
            ["so"] * 40,
            ["two", "words"],
            ["two", "words"],
            ["two", "Words"],
        ),
    ]
    rng.shuffle(word_lists)
    texts = dict(
        enumerate([*map(" ".join, word_lists), None, "", " \n", "two\twords "], -5)
    )
    df = documents(spark, [*texts.items(), (0, texts[0]), (1, None), (None, texts[2])])
    assert to_sorted_tuples(
        jaccard_join(df, block_shingles=4000)
    ) == brute_force_clusters(texts)


def test_counts_near_duplicate_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = Random(15)
    base_doc = generate_text(rng, 120)
    texts = dict(
        enumerate(" ".join(apply_random_edits(rng, base_doc, 1)) for _ in range(900))
    )
    texts |= {900: texts[0], 901: " ".join(base_doc[:103])}
    rows_read = count_grouped_rows(monkeypatch, jaccard)
    result_df = jaccard_join(documents(spark, texts.items()), block_shingles=4000)
    assert to_sorted_tuples(result_df) == brute_force_clusters(texts)
    assert sum(rows_read) < 3 * len(texts)


def test_prefix_collision_rates_match_expected_probability():
    rng = Random(4)
    forest = LSHForest(5, 0.8, 40, 0.9999)
    pairs = [(words := generate_text(rng, 104), words[:84]) for _ in range(300)]
    texts = [" ".join(words) for pair in pairs for words in pair]
    paths = np.array(forest.sign(pa.record_batch({"text": texts}))["paths"].to_pylist())
    for levels_up in forest.climbs:
        prefixes = paths >> (BITS_PER_VALUE * levels_up)
        matches = prefixes[::2] == prefixes[1::2]
        assert matches.mean() == pytest.approx(
            0.8 ** (forest.depth - levels_up), abs=0.02
        )
        assert matches.any(axis=1).all()


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert to_sorted_tuples(
        jaccard_join(documents(spark, texts.items()))
    ) == brute_force_clusters(texts)


def test_rejects_unreachable_target_recall(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        jaccard_join(documents(spark, []), threshold=0.1, trees=2)
