"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerstar.llm import quality
from ledgerstar.llm.features import METADATA_BUCKETS, NUM_TEXT_FEATURES
from ledgerstar.llm.inputs import read_table
from ledgerstar.llm.quality import PENALTY, Ensemble, LinearModel, score_quality
from ledgerstar.session import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_key,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, quality int")
    )


def test_predicts_held_out_labels_with_calibrated_scores(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.01", n) for n in ("documents", "labels")
    )
    scores = collect_by_key(score_quality(docs_df, labels_df.filter("doc_id % 2 = 0")))
    assert len(scores) == docs_df.count()
    held_out = labels_df.filter("doc_id % 2 = 1").collect()
    true_labels = np.array([row.quality for row in held_out])
    probabilities = np.array([scores[row.doc_id].score for row in held_out])
    assert (probabilities[true_labels == 1] >= 0.5).mean() >= 0.97
    assert (probabilities[true_labels == 0] < 0.5).mean() >= 0.8
    assert probabilities.mean() == pytest.approx(true_labels.mean(), abs=0.03)


def test_co_training_extends_metadata_model_to_unlabelled_sources(spark):
    rng, rows = Random(12), []
    for doc_id in range(1200):
        is_good = doc_id % 2
        # The spam is synthetic test data.
        text = (" " if is_good else "$$$ ").join(generate_text(rng, 40))
        source = f"{'labelled' if doc_id < 200 else 'other'}-{'press' if is_good else 'spam'}"
        rows.append((doc_id, text, "en", source, 300))
    edge_cases = [
        (-1, None, None, None, None),
        (-2, "", "en", "x", -4),
        (None, "no id", "en", "x", 5),
    ]
    long_spam = (
        -3,
        " ".join(generate_text(rng, 500)) + "$$$ x" * 200_000,
        "en",
        "x",
        10**6,
    )
    docs_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [*rows, rows[0], *edge_cases, long_spam], DOCUMENT_SCHEMA
        )
    )
    known_labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    labels_df = make_labels_df(
        spark, [*known_labels, (0, 1), (201, None), (None, 1), (5000, 0), (203, 7)]
    )

    scores = collect_by_key(score_quality(docs_df, labels_df))
    assert scores.keys() == set(range(-3, 1200))
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert all(scores[doc_id].kept == doc_id % 2 for doc_id in range(1200))
    assert not scores[-3].kept
    assert scores[1000].metadata_score < 0.1 < 0.9 < scores[1001].metadata_score
    baseline_scores = collect_by_key(score_quality(docs_df, labels_df, exchanges=0))
    assert baseline_scores[1000].metadata_score == baseline_scores[1001].metadata_score


def test_each_co_training_round_scores_all_remaining_unlabelled_documents(
    spark, monkeypatch
):
    rng = Random(18)
    original_pseudo_labels = quality._pseudo_labels
    rounds = []

    def spy_pseudo_labels(work, pool_df, *args):
        pseudo_labelled = original_pseudo_labels(work, pool_df, *args)
        rounds.append(
            (
                collect_by_key(pool_df).keys(),
                [view["doc_id"].to_pylist() for view in pseudo_labelled],
            )
        )
        return pseudo_labelled

    monkeypatch.setattr(quality, "_pseudo_labels", spy_pseudo_labels)
    # The spam is synthetic test data.
    texts = [
        (" " if doc_id % 2 else "$$$ ").join(generate_text(rng, 40))
        for doc_id in range(900)
    ]
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(200)])
    score_quality(documents(spark, enumerate(texts)), labels_df)

    unlabelled_ids = set(range(200, 900))
    assert len(rounds) == 3
    for scored_ids, (content_ids, metadata_ids) in rounds:
        assert len(scored_ids) == len(unlabelled_ids)
        assert scored_ids == unlabelled_ids
        assert len(content_ids) == 40
        unlabelled_ids -= {*content_ids, *metadata_ids}


def test_fit_peak_memory_is_under_twice_the_training_data_size():
    rng = np.random.default_rng(21)
    num_labelled = 20_000
    num_pseudo_labelled = 12_000
    content = rng.random(
        (num_labelled + num_pseudo_labelled, NUM_TEXT_FEATURES), np.float32
    )
    metadata = rng.integers(METADATA_BUCKETS, size=(len(content), 3), dtype=np.int32)
    labels = (content[:, 0] > 0.5).astype(float)
    table = pa.table(
        {"content": list(content), "metadata": list(metadata), "label": labels}
    )
    tracemalloc.start()
    try:
        model = Ensemble.fit(table[:num_labelled], [table[num_labelled:]] * 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * table.nbytes
    assert (model.score(table)["score"].round() == labels).mean() > 0.98


def test_fit_converges_to_optimum_over_rows_with_nonzero_weight():
    rng = np.random.default_rng(22)
    features = rng.normal(size=(5000, 6))
    weights = rng.choice([0, 0.25, 1], 5000)
    labels = (features[:, 0] + rng.normal(size=5000) > 1).astype(float)
    features[weights == 0] += 100
    model = LinearModel.fit(features, labels, weights)

    feature_means = features[weights > 0].mean(axis=0)
    residuals = weights * (labels - 1 / (1 + np.exp(-model.log_odds(features))))
    assert (features - feature_means).T @ residuals == pytest.approx(
        PENALTY * model.slopes, abs=1e-3
    )
    assert residuals.sum() == pytest.approx(
        PENALTY * (model.intercept + feature_means @ model.slopes), abs=1e-3
    )


@pytest.mark.parametrize(("known", "kept"), [([], True), ([(1, 0)], False)])
def test_handles_insufficient_training_labels(spark, known, kept):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    scores_df = score_quality(docs_df, make_labels_df(spark, known), exchanges=1)
    assert [row.kept for row in scores_df.collect()] == [kept, kept]


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(documents(spark, []), make_labels_df(spark, [(1, 1)])).count()
        == 0
    )
