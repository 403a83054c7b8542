"""Approximate aggregations that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_all_accounts, get_complete_accounts
from ledgerstar.bank.customers import with_city
from ledgerstar.bank.snapshot import (
    aggregate_by_account_month,
    filter_to_calendar_range,
    build_monthly_snapshot,
)
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import year_end
from ledgerstar.functions.money import cast_or_fail, round_to_cents
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.tables import BankSources, open_sources
from ledgerstar.storage.tables import TableSpec, Warehouse

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KiB.
HLL_PRECISION = 14
# A KLL sketch of this size has a normalized rank error of at most about 0.15%.
KLL_SIZE = 2000
PERCENTS = (5, 25, 50, 75, 95)
# A frequent-items sketch tracking this many keys has a count error below 0.04% of the row count.
TRACKED_KEYS = 10_000
SKETCHES_PER_MERGE = 1000

ACTIVE_CUSTOMER_SKETCHES = TableSpec(
    "fact",
    "active_customer_sketches",
    "region string, date_key date NOT NULL, customers binary NOT NULL",
)


def monthly_customer_sketches(sources: BankSources) -> DataFrame:
    """Build a HyperLogLog sketch of customers with a posting, per region and month."""
    customer_regions = with_city(sources.customers, sources.cities).selectExpr(
        "id AS customer_id", "region"
    )
    owners = get_all_accounts(sources).select("account_id", "customer_id")
    return (
        aggregate_by_account_month(sources.ledger, transactions="count(*)")
        .join(lookup(owners, customer_regions, "customer_id", "inner"), "account_id")
        .groupBy("region", "date_key")
        .agg(*named_exprs(customers=f"hll_sketch_agg(customer_id, {HLL_PRECISION})"))
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and yearly active customers per region by merging the monthly sketches."""
    periods = f"stack(2, 'month', date_key, 'year', {year_end('date_key')})"
    return (
        sketches.selectExpr("*", f"{periods} AS (period_type, period_end)")
        .groupBy("region", "period_type", "period_end")
        .agg(
            *named_exprs(
                active_customers="hll_sketch_estimate(hll_union_agg(customers))"
            )
        )
    )


def approx_active_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store monthly active-customer sketches per region and return monthly and yearly estimates."""
    table = Warehouse(spark, warehouse_dir).table(ACTIVE_CUSTOMER_SKETCHES)
    table.replace(monthly_customer_sketches(open_sources(spark, source_dir)))
    return estimate_active_customers(table.read())


def approx_balance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate closing balance percentiles for active accounts, per currency and month.

    Balances are sketched as integer cents, so each percentile is an actual account balance.
    """
    sources = open_sources(spark, source_dir)
    cents = cast_or_fail("current_balance * 100", "bigint")
    percentiles = ", ".join(
        f"{percent}, kll_sketch_get_quantile_bigint(sketch, {percent / 100}D)"
        for percent in PERCENTS
    )
    return (
        build_monthly_snapshot(sources.ledger)
        .filter("current_balance IS NOT NULL")
        .join(get_complete_accounts(sources), "account_id")
        .groupBy("currency_id", "date_key")
        .agg(
            *named_exprs(
                accounts="count(*)",
                sketch=f"kll_sketch_agg_bigint({cents}, {KLL_SIZE})",
            )
        )
        .selectExpr("*", f"stack({len(PERCENTS)}, {percentiles}) AS (percent, cents)")
        .selectExpr("*", f"{round_to_cents('cents * 0.01')} AS balance")
        .select("currency_id", "date_key", "percent", "accounts", "balance")
    )


def approx_heavy_keys(
    spark: SparkSession, source_dir: str, share: float = 0.003
) -> DataFrame:
    """Find accounts and locations estimated to have at least ``share`` of a year's postings."""
    top_k = math.ceil(2 / share)
    max_tracked = max(TRACKED_KEYS, 10 * top_k)
    key_types = ("account", "location")
    # Merge in two stages so that no single task reads the sketches for the whole ledger.
    partial_sketches = (
        filter_to_calendar_range(open_sources(spark, source_dir).ledger)
        .selectExpr(
            "*", f"spark_partition_id() div {SKETCHES_PER_MERGE} AS merge_group"
        )
        .groupBy(*named_exprs(year="year(transaction_date)"), "merge_group")
        .agg(
            *named_exprs(
                row_count="count(*)",
                **{
                    key: f"approx_top_k_accumulate({key}_id, {max_tracked})"
                    for key in key_types
                },
            )
        )
    )
    top_k_exprs = ", ".join(
        f"'{key}', approx_top_k_estimate({key}, {top_k})" for key in key_types
    )
    return (
        partial_sketches.groupBy("year")
        .agg(
            *named_exprs(
                year_rows="sum(row_count)",
                **{
                    key: f"approx_top_k_combine({key}, {max_tracked})"
                    for key in key_types
                },
            )
        )
        .selectExpr(
            "year",
            "year_rows",
            f"stack({len(key_types)}, {top_k_exprs}) AS (key_type, top)",
        )
        .selectExpr("*", "inline(top) AS (key_id, estimated_rows)")
        .filter(f"key_id IS NOT NULL AND estimated_rows >= {share} * year_rows")
        .select("year", "key_type", "key_id", "year_rows", "estimated_rows")
    )
