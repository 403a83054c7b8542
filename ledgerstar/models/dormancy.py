"""Predict which active accounts will become dormant in the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_all_accounts
from ledgerstar.bank.schedule import INITIAL_LOAD_DAY
from ledgerstar.functions.columns import named_exprs
from ledgerstar.models.panel import (
    KNOWN_AT_CUTOFF,
    fit_and_score,
    known_sum,
    months_by_cutoff,
)
from ledgerstar.sources.tables import open_sources

TRAINING_QUARTERS = 4
LOOKBACK_MONTHS = 12

FEATURES = {
    "last_month": "ln(1 + month_0)",
    "month_before": "ln(1 + month_1)",
    "first_month": "ln(1 + month_2)",
    "this_quarter": "ln(1 + quarter_0)",
    "previous_quarter": "ln(1 + quarter_1)",
    "earlier_half_year": "ln(1 + half_year_1)",
    "silence": "silent_days / 90",
    # Expected number of transactions during the inactive period, at the account's average rate.
    "missed_movements": "ln(1 + silent_days * (quarter_0 + quarter_1) / 180)",
}


def dormancy_risk(
    ledger: DataFrame,
    accounts: DataFrame,
    quarter_end: date,
    training_quarters: int = TRAINING_QUARTERS,
) -> DataFrame:
    """Return the ``probability`` that each account active this quarter is dormant next quarter.

    An account is active if it has a non-zero transaction. ``training_quarters`` limits the training
    set to one labelled row per active account for each of that many previous quarter ends.
    """
    monthly_activity = months_by_cutoff(
        ledger.filter("amount <> 0"),
        quarter_end,
        range(0, 3 * training_quarters + 1, 3),
        LOOKBACK_MONTHS,
        movements="count(*)",
        last_date="max(transaction_date)",
    )
    cutoff_date = f"last_day(add_months(DATE'{quarter_end}', -cutoff))"
    panel = (
        monthly_activity.groupBy("account_id", "cutoff")
        .agg(
            *named_exprs(
                **{
                    f"month_{lag}": known_sum("movements", lag, lag) for lag in range(3)
                },
                quarter_0=known_sum("movements", 0, 2),
                quarter_1=known_sum("movements", 3, 5),
                half_year_1=known_sum("movements", 6, 11),
                silent_days=f"datediff({cutoff_date}, max(last_date) FILTER (WHERE {KNOWN_AT_CUTOFF}))",
                label="NOT bool_or(cutoff - age BETWEEN 1 AND 3)",
            )
        )
        .filter("quarter_0 > 0")
        .join(accounts, "account_id", "left_semi")
    )
    return fit_and_score(panel.select("*", *named_exprs(**FEATURES)), list(FEATURES))


def predict_dormancy(
    spark: SparkSession,
    source_dir: str,
    quarter_end: date = INITIAL_LOAD_DAY,
    training_quarters: int = TRAINING_QUARTERS,
) -> DataFrame:
    """Predict from history through ``quarter_end`` and join actual outcomes from the full ledger.

    The model is trained on the previous ``training_quarters`` quarter ends.
    """
    sources = open_sources(spark, source_dir)
    in_next_quarter = f"""transaction_date > DATE'{quarter_end}'
                          AND transaction_date <= last_day(add_months(DATE'{quarter_end}', 3))"""
    next_quarter_activity = (
        sources.ledger.filter(f"amount <> 0 AND {in_next_quarter}")
        .groupBy("account_id")
        .agg(*named_exprs(movements="count(*)"))
    )
    return (
        dormancy_risk(
            sources.ledger, get_all_accounts(sources), quarter_end, training_quarters
        )
        .join(next_quarter_activity, "account_id", "left")
        .selectExpr("account_id", "movements IS NULL AS went_idle", "probability")
    )
