"""Predict which accounts will be overdrawn at the end of the next month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_all_accounts
from ledgerstar.bank.schedule import END_OF_MAY
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.money import sum_or_zero
from ledgerstar.models.panel import (
    KNOWN_AT_CUTOFF,
    fit_and_score,
    known_sum,
    months_by_cutoff,
)
from ledgerstar.sources.tables import open_sources

TRAINING_MONTHS = 6
LOOKBACK_MONTHS = 6

# Amounts are normalized by the account's mean absolute monthly net flow (swing) to remove currency
# and scale effects, and bounded with tanh so that a few outliers don't dominate the fit.
FEATURES = {
    "is_overdrawn": "double(balance < 0)",
    "near_cover": "tanh(balance / swing)",
    "far_cover": "tanh(balance / swing / 4)",
    "projected_cover": "tanh((balance + drift) / swing / 2)",
    "trend": "drift / swing",
    "last_month": "net_0 / swing",
    "has_overdraft": "double(coalesce(allowed_overdraft, 0) > 0)",
}


def overdraft_risk(
    ledger: DataFrame,
    accounts: DataFrame,
    month_end: date,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Return each account's ``probability`` of a negative balance one month after ``month_end``.

    Only accounts with transaction history are scored. ``training_months`` limits the training set
    to one labelled row per account for each of that many previous month ends. Balances are always
    computed from the full history.
    """
    monthly_net_flows = months_by_cutoff(
        ledger,
        month_end,
        range(training_months + 1),
        LOOKBACK_MONTHS,
        net="sum(amount)",
    )
    net_lags = {
        f"net_{lag}": known_sum("net", lag, lag) for lag in range(LOOKBACK_MONTHS)
    }
    panel = (
        monthly_net_flows.groupBy("account_id", "cutoff")
        .agg(
            *named_exprs(
                was_used=f"bool_or({KNOWN_AT_CUTOFF})",
                balance=f"double({sum_or_zero('net', KNOWN_AT_CUTOFF)})",
                label=f"{sum_or_zero('net', 'age >= cutoff - 1')} < 0",
                **net_lags,
            )
        )
        .filter("was_used")
        .join(accounts, "account_id")
        .selectExpr(
            "*",
            f"({' + '.join(net_lags)}) / {LOOKBACK_MONTHS} AS drift",
            f"({' + '.join(f'abs({column})' for column in net_lags)}) / {LOOKBACK_MONTHS} + 1 AS swing",
        )
    )
    return fit_and_score(panel.select("*", *named_exprs(**FEATURES)), list(FEATURES))


def predict_overdrawn_accounts(
    spark: SparkSession,
    source_dir: str,
    month_end: date = END_OF_MAY,
    training_months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Predict from history through ``month_end`` and join actual outcomes from the full ledger.

    The model is trained on the previous ``training_months`` month ends.
    """
    sources = open_sources(spark, source_dir)
    outcomes = (
        sources.ledger.filter(
            f"transaction_date <= last_day(add_months(DATE'{month_end}', 1))"
        )
        .groupBy("account_id")
        .agg(*named_exprs(overdrawn=f"{sum_or_zero('amount')} < 0"))
    )
    predictions = overdraft_risk(
        sources.ledger, get_all_accounts(sources), month_end, training_months
    )
    return outcomes.join(predictions, "account_id")
