"""Checks for duplicate and late-arriving ledger postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.money import TOTAL_TYPE
from ledgerstar.sources.tables import open_sources


def find_double_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transactions posted more than once under different ids, with the excess amount.

    Postings are duplicates if they match on account, date, amount and location. ``first_id`` is
    the id of the posting that arrived first.
    """
    transaction_keys = ["account_id", "transaction_date", "amount", "location_id"]
    return (
        open_sources(spark, source_dir)
        .ledger.filter(
            "account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount <> 0"
        )
        .groupBy(*transaction_keys)
        .agg(
            *named_exprs(first_id="min(struct(posted_at, id)).id", postings="count(*)")
        )
        .filter("postings > 1")
        .selectExpr(
            "first_id",
            *transaction_keys,
            "postings",
            f"CAST(amount * (postings - 1) AS {TOTAL_TYPE}) AS excess_amount",
        )
    )


def posting_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile posting delays by arrival month, to help size the lookback window for refreshes."""
    delay_band = """CASE WHEN delay IS NULL THEN 'undated'
                   WHEN delay < 0 THEN 'ahead'
                   WHEN delay = 0 THEN 'same_day'
                   WHEN delay <= 7 THEN 'week'
                   WHEN delay <= 31 THEN 'month'
                   ELSE 'longer' END"""
    return (
        open_sources(spark, source_dir)
        .ledger.selectExpr("transaction_date", "CAST(posted_at AS date) AS posted_on")
        .selectExpr("*", "datediff(posted_on, transaction_date) AS delay")
        .groupBy(*named_exprs(posted_month="last_day(posted_on)", band=delay_band))
        .agg(
            *named_exprs(
                row_count="count(*)",
                earlier_month_rows="count_if(transaction_date < trunc(posted_on, 'month'))",
                max_delay_days="max(delay)",
            )
        )
    )
