"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses only a document's text, the other only its metadata. In each co-training round
Spark scores all documents that have no label or pseudo-label with both, and a bounded sample of
each classifier's high-confidence predictions becomes training data for the other. The classifiers
are calibrated on out-of-fold predictions and blended with weights learned from those predictions,
so an uninformative view cannot degrade the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.features import to_view_matrices, extract_feature_views
from ledgerstar.llm.inputs import bounded_sample, deduplicate_by_key, sanitize_text
from ledgerstar.llm.tasks import Columns, Workspace, map_blocks
from ledgerstar.storage.scratch import stage

FOLDS = 4
NEWTON_STEPS = 30
PENALTY = 1.0
PSEUDO_LABEL_WEIGHT = 0.25
# Maximum number of training rows held in double precision at a time.
ROWS_PER_BLOCK = 512

_VIEWS = ("content", "metadata")
_SCORES_SCHEMA = "content_score double, metadata_score double, score double"


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    threshold: float = 0.5,
    exchanges: int = 3,
    confidence: float = 0.9,
    max_labelled: int = 20_000,
    growth: float = 0.2,
) -> DataFrame:
    """Score partially labelled documents (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``).

    Returns one row per document: ``doc_id``; the probability that its ``label`` is 1 based on text
    (``content_score``), metadata (``metadata_score``) and both (``score``); and ``kept``, whether
    the score is at least ``threshold``. Labelled documents are scored like any other.

    The classifiers are trained on at most ``max_labelled`` labelled documents. In each of the
    ``exchanges`` co-training rounds, each view pseudo-labels at most ``growth`` times the labelled
    sample size for the other view, sampled from predictions with a class probability of at least
    ``confidence``. All documents are scored, using their full text.

    Null text is treated as empty, and null metadata as a distinct value. Labels other than 0 and 1
    are ignored, and conflicting labels resolve to 0. If the labels contain only one class, all
    documents get that class; with no labels, all are kept. Rows with a null id are dropped, and
    rows are deduplicated by id, keeping the text that sorts last. Other columns are ignored, and
    empty input produces empty output.
    """
    deduped_df = deduplicate_by_key(
        documents, "doc_id", sanitize_text(), "lang", "source", "n_chars"
    )
    labels_df = labels.select("doc_id", F.col(label).cast("double").alias("label"))
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    with Workspace(documents.sparkSession) as work:
        staged_features = work.stage(
            extract_feature_views(deduped_df).join(labels_df, "doc_id", "left"),
            labelled="count(label)",
        )
        labelled_df = staged_features.rows.filter("label IS NOT NULL")
        labelled_count = staged_features.figures["labelled"]
        sample = bounded_sample(
            labelled_df, "doc_id", max_labelled, labelled_count
        ).toArrow()
        pseudo_labelled = [sample.slice(0, 0)] * len(_VIEWS)
        model = Ensemble.fit(sample, pseudo_labelled)
        quota = round(growth * len(sample))
        for exchange in range(exchanges):
            pool = _filter_unlabelled(
                staged_features.rows.filter("label IS NULL"), pseudo_labelled
            )
            predictions = _pseudo_labels(work, pool, model, confidence, quota, exchange)
            cross_view_pairs = zip(pseudo_labelled, reversed(predictions), strict=True)
            pseudo_labelled = [
                pa.concat_tables([old, new.cast(old.schema)])
                for old, new in cross_view_pairs
            ]
            model = Ensemble.fit(sample, pseudo_labelled)
        scored_df = map_blocks(
            staged_features.rows, model.score, _SCORES_SCHEMA, carry=["doc_id"]
        )
        return stage(scored_df.withColumn("kept", F.col("score") >= threshold)).rows


def _filter_unlabelled(rows: DataFrame, pseudo_labelled: list[pa.Table]) -> DataFrame:
    """Return the rows that neither view has pseudo-labelled yet."""
    ids = pa.concat_tables(pseudo_labelled).select(["doc_id"]).combine_chunks()
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(ids)), "doc_id", "left_anti"
    )


def _pseudo_labels(
    work: Workspace,
    pool: DataFrame,
    model: Ensemble,
    confidence: float,
    quota: int,
    exchange: int,
) -> list[pa.Table]:
    """Return up to ``quota`` high-confidence documents per view, with their predicted labels."""
    confidence_filters = {
        view: f"greatest({view}_score, 1 - {view}_score) >= {confidence}"
        for view in _VIEWS
    }
    scored_df = map_blocks(pool, model.score, _SCORES_SCHEMA, carry=pool.columns)
    count_exprs = {
        view: f"count_if({condition})" for view, condition in confidence_filters.items()
    }
    confident = work.stage(
        scored_df.filter(" OR ".join(confidence_filters.values())), **count_exprs
    )
    # Salt the sampling key per round, since earlier rounds took the documents with the lowest hashes.
    candidates_df = confident.rows.withColumn(
        "lot", F.xxhash64("doc_id", F.lit(exchange))
    )
    return [
        bounded_sample(
            candidates_df.filter(condition), "lot", quota, confident.figures[view]
        )
        .withColumn("label", F.round(f"{view}_score"))
        .select(pool.columns)
        .toArrow()
        for view, condition in confidence_filters.items()
    ]


@dataclass(frozen=True)
class LinearModel:
    """Log-odds as a linear function of features."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1
    ) -> LinearModel:
        """Fit an L2-regularized logistic regression using Newton's method.

        Rows with zero weight are excluded. The gradient and Hessian are accumulated block by block
        to avoid copying the full feature matrix.
        """
        weights = np.broadcast_to(weights, labels.shape)
        train_indices = np.flatnonzero(weights)
        blocks = np.split(
            train_indices, range(ROWS_PER_BLOCK, len(train_indices), ROWS_PER_BLOCK)
        )
        feature_means = sum(
            features[rows].sum(axis=0, dtype=float) for rows in blocks
        ) / len(train_indices)
        theta = np.zeros(len(feature_means) + 1)
        for _ in range(NEWTON_STEPS):
            gradient = PENALTY * theta
            hessian = PENALTY * np.eye(len(theta))
            for rows in blocks:
                design = np.hstack(
                    [features[rows] - feature_means, np.ones((len(rows), 1))]
                )
                probs = _sigmoid(design @ theta)
                gradient += design.T @ (weights[rows] * (probs - labels[rows]))
                design *= np.sqrt(weights[rows] * probs * (1 - probs))[:, None]
                hessian += design.T @ design
            step = np.linalg.solve(hessian, gradient)
            theta -= step
            if np.abs(step).max() < 1e-3:
                break
        return cls(theta[:-1], theta[-1] - feature_means @ theta[:-1])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        # A matrix product would first copy all features to double precision.
        return np.einsum("ij,j->i", features, self.slopes) + self.intercept


@dataclass(frozen=True)
class Ensemble:
    """A calibrated classifier for each view, plus a model that blends their log-odds."""

    views: tuple[LinearModel, ...]
    blend: LinearModel

    @classmethod
    def fit(cls, sample: pa.Table, pseudo_labelled: list[pa.Table]) -> Ensemble:
        """Fit each view's classifier on the labelled sample and the other view's pseudo-labels."""
        labels = sample["label"].to_numpy()
        if len(np.unique(labels)) < 2:
            prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
            constant_models = [
                LinearModel(np.zeros(matrix.shape[1]), prior)
                for matrix in to_view_matrices(sample)
            ]
            return cls(
                tuple(constant_models), LinearModel(np.zeros(len(_VIEWS)), prior)
            )
        fitted = [
            _fit_calibrated_classifier(view, sample, table)
            for view, table in enumerate(pseudo_labelled)
        ]
        view_models, oof_log_odds = zip(*fitted, strict=True)
        return cls(view_models, LinearModel.fit(np.stack(oof_log_odds, axis=1), labels))

    def score(self, block: pa.RecordBatch) -> Columns:
        """Return the positive-class probability from each view and from the blended model."""
        content, metadata = map(
            LinearModel.log_odds, self.views, to_view_matrices(block)
        )
        blended = self.blend.log_odds(np.stack([content, metadata], axis=1))
        log_odds = {
            "content_score": content,
            "metadata_score": metadata,
            "score": blended,
        }
        return {name: _sigmoid(values) for name, values in log_odds.items()}


def _fit_calibrated_classifier(
    view: int, sample: pa.Table, pseudo_labelled: pa.Table
) -> tuple[LinearModel, np.ndarray]:
    """Return one view's Platt-scaled classifier and its out-of-fold log-odds on ``sample``."""
    labels = sample["label"].to_numpy()
    pseudo_labels = pseudo_labelled["label"].to_numpy()
    fold_ids = np.append(
        np.arange(len(labels)) % FOLDS, np.full(len(pseudo_labels), FOLDS)
    )
    train_features = _build_feature_matrix(
        view, pa.concat_tables([sample, pseudo_labelled])
    )
    labelled_features = train_features[: len(labels)]
    targets = np.append(labels, pseudo_labels)
    weights = np.where(fold_ids < FOLDS, 1, PSEUDO_LABEL_WEIGHT)
    fold_models = [
        LinearModel.fit(train_features, targets, weights * (fold_ids != fold))
        for fold in range(FOLDS)
    ]
    oof_log_odds = np.choose(
        fold_ids[: len(labels)],
        [model.log_odds(labelled_features) for model in fold_models],
    )[:, None]
    calibrator = LinearModel.fit(oof_log_odds, labels)
    if calibrator.slopes[0] < 0:
        # Treat a view that performs worse than chance on held-out rows as uninformative.
        calibrator = LinearModel.fit(np.zeros_like(oof_log_odds), labels)
    slopes = (
        np.mean([model.slopes for model in fold_models], axis=0) * calibrator.slopes[0]
    )
    intercept = (
        np.mean([model.intercept for model in fold_models]) * calibrator.slopes[0]
        + calibrator.intercept
    )
    return LinearModel(slopes, intercept), calibrator.log_odds(oof_log_odds)


def _build_feature_matrix(view: int, rows: pa.Table) -> np.ndarray:
    """Build one view's feature matrix block by block to avoid a second full copy."""
    empty = to_view_matrices(rows.slice(0, 0))[view]
    matrix = np.empty((len(rows), empty.shape[1]), empty.dtype)
    for start in range(0, len(rows), ROWS_PER_BLOCK):
        block = slice(start, start + ROWS_PER_BLOCK)
        matrix[block] = to_view_matrices(rows[block])[view]
    return matrix


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
