"""Anomaly scoring that ranks account-months by deviation from the account's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import filter_known_accounts
from ledgerstar.bank.channels import with_atm_flag
from ledgerstar.bank.snapshot import (
    ACCOUNT_MONTH,
    FLOW_AMOUNTS,
    aggregate_by_account_month,
)
from ledgerstar.functions.money import sum_or_zero
from ledgerstar.operators.ordering import assign_surrogate_keys
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.scratch import stage

SIGNALS = {
    "transactions": "count(*)",
    **FLOW_AMOUNTS,
    "atm_withdrawals": "count_if(amount < 0 AND is_atm)",
    "outflow_amount_atm": sum_or_zero("amount", "amount < 0 AND is_atm"),
}
# Prior on each account's log-scale variance, and its weight in months. It prevents a short or
# constant history from inflating the score of a small change.
PRIOR_VARIANCE = 1.0
PRIOR_MONTHS = 3


def score_months(monthly_df: DataFrame) -> DataFrame:
    """Add ``score``, ``main_signal`` and ``direction`` to account-months with ``SIGNALS`` columns.

    Each log-transformed signal gets a leave-one-out z-score against the account's other months,
    so an outlier cannot distort its own baseline. The score is the root mean square of those
    z-scores, and is 0 if the account has only one month.
    """
    n_others = "(count(*) OVER (PARTITION BY account_id) - 1)"
    log_df = monthly_df.selectExpr(
        "*", *[f"ln(1 + abs(double({s}))) AS _{s}" for s in SIGNALS]
    )

    def z_score_sql(column: str) -> str:
        def leave_one_out_mean(expr: str) -> str:
            return f"try_divide(sum({expr}) OVER (PARTITION BY account_id) - {expr}, {n_others})"

        mean = leave_one_out_mean(column)
        variance = f"{leave_one_out_mean(f'{column} * {column}')} - pow({mean}, 2)"
        smoothed_variance = f"""({n_others} * ({variance}) + {PRIOR_MONTHS * PRIOR_VARIANCE})
                      / ({n_others} + {PRIOR_MONTHS})"""
        shrinkage_factor = f"{n_others} / ({n_others} + {PRIOR_MONTHS})"
        return f"coalesce({shrinkage_factor} * ({column} - {mean}) / sqrt({smoothed_variance}), 0)"

    z_scores = log_df.selectExpr(
        "*", *[f"{z_score_sql(f'_{s}')} AS z_{s}" for s in SIGNALS]
    )
    mean_square = f"({' + '.join(f'z_{s} * z_{s}' for s in SIGNALS)}) / {len(SIGNALS)}"
    candidates = [
        f"struct(round(abs(z_{s}), 6) AS size, '{s}' AS name, z_{s} AS z)"
        for s in SIGNALS
    ]
    return z_scores.selectExpr(
        *monthly_df.columns,
        f"round(sqrt({mean_square}), 6) AS score",
        f"greatest({', '.join(candidates)}) AS main",
    ).selectExpr(
        "* EXCEPT (main)",
        "IF(score > 0, main.name, NULL) AS main_signal",
        "IF(score > 0, IF(main.z > 0, 'more', 'less'), NULL) AS direction",
    )


def score_unusual_account_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every account-month with its anomaly score and review ``priority`` (1 is highest).

    ``main_signal`` is the measure with the largest deviation, and ``direction`` is 'more' or
    'less' depending on whether it is above or below the baseline.
    """
    sources = open_sources(spark, source_dir)
    monthly_df = aggregate_by_account_month(
        with_atm_flag(sources.ledger, sources), **SIGNALS
    )
    scored = stage(score_months(filter_known_accounts(monthly_df, sources)))
    sortable_df = scored.rows.selectExpr("*", "-score AS usualness")
    order_by = ["usualness", *ACCOUNT_MONTH]
    ranked_df = assign_surrogate_keys(
        sortable_df, "priority", order_by, row_count=scored.row_count
    )
    return ranked_df.select("priority", *scored.rows.columns)
