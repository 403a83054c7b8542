"""Test models for holdout accuracy, data leakage and edge-case handling."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest

from ledgerstar.bank.sql import POSTING
from ledgerstar.models.atm_demand import forecast_atm_withdrawals
from ledgerstar.models.dormancy import predict_dormancy
from ledgerstar.models.overdrawn import predict_overdrawn_accounts
from ledgerstar.models.segments import segment_accounts
from ledgerstar.models.unusual_months import (
    PRIOR_MONTHS,
    PRIOR_VARIANCE,
    SIGNALS,
    score_unusual_account_months,
)
from tests.banks import make_edge_case_bank, make_tiny_bank, write_bank_sources
from tests.support import assert_tables_equal, run_sql, to_sorted_tuples

KNOWN_ACCOUNT_FILTER = "account_id IN (SELECT id FROM src_account)"
# Expected output of each model, excluding the last column, which holds the prediction.
GROUND_TRUTH_SQL = {
    predict_overdrawn_accounts: f"""
        SELECT account_id, coalesce(sum(amount), 0) < 0 AS overdrawn FROM src_ledger
        WHERE {KNOWN_ACCOUNT_FILTER} AND transaction_date <= '2019-06-30' GROUP BY account_id
        HAVING bool_or(transaction_date < '2019-06-01' AND posted_at < '2019-06-01')""",
    predict_dormancy: f"""
        SELECT account_id, max(transaction_date) < '2019-04-01' AS went_idle FROM src_ledger
        WHERE {KNOWN_ACCOUNT_FILTER} AND amount <> 0 AND transaction_date BETWEEN '2019-01-01' AND '2019-06-30'
        GROUP BY account_id
        HAVING bool_or(transaction_date < '2019-04-01' AND posted_at < '2019-04-01')""",
    forecast_atm_withdrawals: """
        SELECT *, (SELECT count(*) FROM src_ledger l WHERE l.location_id = grid.location_id
                   AND transaction_date = forecast_date AND amount < 0) AS actual
        FROM (SELECT id AS location_id, DATE '2019-06-01' + unnest(range(30))::INT AS forecast_date
              FROM src_location
              WHERE location_type_id IN (SELECT id FROM src_location_type WHERE name = 'ATM')
        ) grid""",
    segment_accounts: f"""
        WITH {POSTING}
        SELECT account_id, count(*) / count(DISTINCT date_key) AS per_month,
               avg((amount > 0)::INT) AS inflow_share,
               avg((amount < 0 AND is_atm)::INT) AS atm_share
        FROM posting WHERE {KNOWN_ACCOUNT_FILTER} AND in_calendar AND amount <> 0 GROUP BY account_id""",
}
HISTORY_END_DATES = {
    predict_overdrawn_accounts: date(2019, 5, 31),
    predict_dormancy: date(2019, 3, 31),
    forecast_atm_withdrawals: date(2019, 5, 31),
}


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize("model", GROUND_TRUTH_SQL)
def test_rows_and_labels_match_ground_truth(spark, awkward_dir, model):
    result = model(spark, awkward_dir).toArrow()
    assert_tables_equal(
        result.select(result.column_names[:-1]),
        run_sql(awkward_dir, GROUND_TRUTH_SQL[model]),
    )
    assert np.all(result.columns[-1].to_numpy() >= 0)


@pytest.mark.parametrize("model", HISTORY_END_DATES)
def test_postings_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model
):
    tables = make_edge_case_bank(seed=7)
    cutoff_date = HISTORY_END_DATES[model]
    historical_postings = [
        row for row in tables["src_ledger"] if row[2] and row[2] <= cutoff_date
    ]
    tables["src_ledger"] = [
        row for row in historical_postings if row[5].date() <= cutoff_date
    ]
    history_only_predictions = [
        row[-1]
        for row in to_sorted_tuples(model(spark, write_bank_sources(tmp_path, tables)))
    ]
    full_data_predictions = [
        row[-1] for row in to_sorted_tuples(model(spark, awkward_dir))
    ]
    assert history_only_predictions == pytest.approx(full_data_predictions, abs=1e-9)


@pytest.mark.parametrize("model", [*GROUND_TRUTH_SQL, score_unusual_account_months])
@pytest.mark.parametrize("postings", [0, 2])
def test_predictions_are_finite_with_minimal_history(spark, tmp_path, model, postings):
    tables = make_tiny_bank()
    tables["src_ledger"] = tables["src_ledger"][:postings]
    rows = to_sorted_tuples(model(spark, write_bank_sources(tmp_path, tables)))
    assert all(
        np.isfinite(value) for row in rows for value in row if isinstance(value, float)
    )
    assert rows or not postings


@pytest.mark.parametrize("model", [predict_overdrawn_accounts, predict_dormancy])
def test_classifiers_meet_auc_and_calibration_thresholds(spark, large_dir, model):
    predictions = model(spark, large_dir).toArrow().to_pandas()
    labels = predictions.iloc[:, 1]
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    mann_whitney_u = (
        predictions.probability.rank()[labels].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert mann_whitney_u / (num_positives * num_negatives) > 0.85
    assert predictions.probability.between(0, 1).all()
    assert predictions.probability.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_forecast_explains_most_of_the_variance(spark, large_dir):
    forecasts = forecast_atm_withdrawals(spark, large_dir).toArrow().to_pandas()
    assert (
        (forecasts.forecast - forecasts.actual) ** 2
    ).mean() < 0.4 * forecasts.actual.var()
    assert forecasts.forecast.sum() == pytest.approx(forecasts.actual.sum(), rel=0.1)


def test_segments_are_compact(spark, large_dir):
    accounts = segment_accounts(spark, large_dir).toArrow().to_pandas()
    features = np.c_[
        np.log(accounts.per_month), accounts.inflow_share, accounts.atm_share
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(accounts.segment) == set(range(5))
    assert (
        np.log(accounts.per_month)
        .groupby(accounts.segment)
        .mean()
        .is_monotonic_increasing
    )
    centroids = np.array(
        [features[accounts.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == accounts.segment).mean() > 0.98
    assert (
        squared_distances[np.arange(len(features)), accounts.segment].sum()
        < 0.35 * (features**2).sum()
    )


def test_anomaly_scores_match_leave_one_out_reference(spark, awkward_dir):
    scores = score_unusual_account_months(spark, awkward_dir).toArrow().to_pandas()
    account_months_sql = f"WITH {POSTING} SELECT DISTINCT account_id, date_key FROM posting WHERE in_calendar"
    assert (
        len(scores)
        == run_sql(
            awkward_dir, f"{account_months_sql} AND {KNOWN_ACCOUNT_FILTER}"
        ).num_rows
    )
    assert scores.sort_values("priority").score.is_monotonic_decreasing
    for _, account_months in scores.groupby("account_id"):
        log_signals = np.log1p(
            account_months[list(SIGNALS)].astype(float).abs().to_numpy()
        )
        for i, score in enumerate(account_months.score):
            other_months = np.delete(log_signals, i, axis=0)
            sample_weight = len(other_months) / (len(other_months) + PRIOR_MONTHS)
            smoothed_std = np.sqrt(
                sample_weight * other_months.var(axis=0)
                + (1 - sample_weight) * PRIOR_VARIANCE
            )
            z_scores = (
                sample_weight
                * (log_signals[i] - other_months.mean(axis=0))
                / smoothed_std
            )
            assert score == pytest.approx(np.sqrt((z_scores**2).mean()), abs=1e-6)


def test_injected_anomalies_rank_first(spark, tmp_path):
    """Account 1 has small amounts and account 2 large amounts; each has one anomalous month."""
    postings = [(1, 5, -900, 2)] * 6 + [(2, 9, 9_000_000, 1), (3, 1, 10**9, 1)]
    for month in range(1, 13):
        postings += [(1, month, 100 + month, 1), (1, month, -90, 1)]
        postings += [(2, month, 80_000, 1), (2, month, -70_000 - month, 2)]
    tables = make_tiny_bank()
    tables["src_ledger"] = [
        (
            posting_id,
            account_id,
            date(2018, month, 3),
            Decimal(amount),
            location_id,
            datetime(2018, month, 3),
        )
        for posting_id, (account_id, month, amount, location_id) in enumerate(postings)
    ]
    scores_df = score_unusual_account_months(
        spark, write_bank_sources(tmp_path, tables)
    )
    ranked_rows = scores_df.sort("priority").collect()
    assert [row.priority for row in ranked_rows] == list(range(1, 26))
    assert [
        (r.account_id, r.date_key.month, r.main_signal, r.direction)
        for r in ranked_rows[:2]
    ] == [
        (1, 5, "outflow_amount_atm", "more"),
        (2, 9, "inflow_amount", "more"),
    ]
    assert (
        ranked_rows[-1].account_id,
        ranked_rows[-1].score,
        ranked_rows[-1].main_signal,
    ) == (3, 0, None)
