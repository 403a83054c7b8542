"""Reports on outflows by channel and ATM usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_all_accounts
from ledgerstar.bank.channels import atm_withdrawals, with_atm_flag, with_channel
from ledgerstar.bank.snapshot import (
    aggregate_by_account_month,
    filter_to_calendar_range,
)
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import quarter_end
from ledgerstar.functions.money import sum_or_zero
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.tables import open_sources


def channel_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly outflows by currency and channel, with each channel's share."""
    sources = open_sources(spark, source_dir)
    outflows = with_channel(sources.ledger.filter("amount < 0"), sources)
    total_outflow = "sum(outflow_amount) OVER (PARTITION BY date_key, currency_id)"
    return (
        aggregate_by_account_month(
            outflows, "channel", outflows="count(*)", amount="sum(amount)"
        )
        .join(get_all_accounts(sources), "account_id")
        .groupBy("date_key", "currency_id", "channel")
        .agg(
            *named_exprs(
                outflow_count="sum(outflows)", outflow_amount=sum_or_zero("amount")
            )
        )
        .selectExpr(
            "*", f"double(outflow_amount) / double({total_outflow}) AS amount_share"
        )
    )


def atm_monthly_cash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate cash withdrawals by ATM, month and currency, with the peak day by amount."""
    sources = open_sources(spark, source_dir)
    currencies = get_all_accounts(sources).select("account_id", "currency_id")
    atm_postings = atm_withdrawals(filter_to_calendar_range(sources.ledger), sources)
    withdrawals = lookup(
        atm_postings, currencies, "account_id", "inner", spread_by="id"
    ).selectExpr("*", "last_day(transaction_date) AS date_key")
    group_cols = ["location_id", "currency_id", "date_key"]
    # Grouping sets give daily totals (for the peak) and distinct accounts in a single pass.
    subtotals = withdrawals.groupingSets(
        [[*group_cols, "transaction_date"], [*group_cols, "account_id"]],
        *group_cols,
        "transaction_date",
        "account_id",
    ).agg(*named_exprs(withdrawals="count(*)", amount="sum(amount)"))
    is_daily_total = "account_id IS NULL"
    return (
        subtotals.groupBy(*group_cols)
        .agg(
            *named_exprs(
                withdrawals=f"sum(withdrawals) FILTER (WHERE {is_daily_total})",
                accounts="count(account_id)",
                cash_out=sum_or_zero("-amount", is_daily_total),
                peak=f"min(struct(amount, transaction_date)) FILTER (WHERE {is_daily_total})",
            )
        )
        .selectExpr(
            "* EXCEPT (peak)",
            "peak.transaction_date AS peak_date",
            "-peak.amount AS peak_cash_out",
        )
    )


def atm_reliant_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers whose only outflows in a quarter, across accounts, were ATM withdrawals."""
    sources = open_sources(spark, source_dir)
    outflows = with_atm_flag(
        filter_to_calendar_range(sources.ledger).filter("amount < 0"), sources
    )
    group_cols = named_exprs(
        quarter_end=quarter_end("transaction_date"), atm="IF(is_atm, location_id, NULL)"
    )
    return (
        outflows.groupBy("account_id", *group_cols)
        .agg(*named_exprs(outflows="count(*)"))
        .join(get_all_accounts(sources), "account_id")
        .groupBy("customer_id", "quarter_end")
        .agg(
            *named_exprs(
                withdrawals="sum(outflows)",
                atms_used="count(DISTINCT atm)",
                only_atms="bool_and(atm IS NOT NULL)",
            )
        )
        .filter("only_atms")
        .drop("only_atms")
        .join(
            sources.customers.selectExpr("id AS customer_id"),
            "customer_id",
            "left_semi",
        )
    )
