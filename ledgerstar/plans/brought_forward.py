"""Maintain brought-forward balances so that a refresh avoids a full ledger scan.

A closing balance depends on an account's full history. The balance in the fact table cannot serve
as the opening balance, because it is rounded and misses late-arriving postings. This table
summarizes all postings that arrived by a month-end watermark: one exact sum per account for those
dated on or before it, plus the few future-dated postings unchanged. The ledger is append-only and
records arrival times, so the summary cannot go stale, and a refresh only needs the postings that
arrived after the watermark.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerstar.bank.snapshot import dated_through, filter_posted_after, posted_through
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.dates import ONE_DAY
from ledgerstar.operators.calendar import CALENDAR_END, CALENDAR_START
from ledgerstar.storage.tables import TableSpec, Warehouse

BROUGHT_FORWARD = TableSpec(
    "integration",
    "balance_brought_forward",
    """account_id bigint NOT NULL, transaction_date date NOT NULL, id bigint, location_id bigint,
       amount decimal(28,6)""",
)
_SETTLED_THROUGH = "settled_through"


def settled_through(warehouse: Warehouse) -> date | None:
    """Return the watermark, the last arrival date covered by the stored balances, if any."""
    return warehouse.table(BROUGHT_FORWARD).day_mark(_SETTLED_THROUGH)


def condensed_ledger(
    warehouse: Warehouse, ledger: DataFrame, first_month: date
) -> DataFrame:
    """Return a compacted ledger with the same balances and flows from ``first_month`` onward.

    ``first_month`` must be the first day of a month that has begun, and ``ledger`` must contain all
    postings that arrived before it. The stored balances are first rolled forward to that date. If
    they are already past it, the ledger is returned unchanged.
    """
    table = warehouse.table(BROUGHT_FORWARD)
    columns = table.schema.names
    watermark = table.day_mark(_SETTLED_THROUGH)
    month_end = first_month - ONE_DAY
    if first_month <= CALENDAR_START or (watermark and watermark > month_end):
        return ledger
    if watermark != month_end:
        new_postings_df = posted_through(
            filter_posted_after(ledger, watermark), month_end
        ).select(*columns)
        combined_df = (
            new_postings_df.union(table.read()) if watermark else new_postings_df
        )
        table.replace(
            _compact_postings(combined_df, month_end),
            {_SETTLED_THROUGH: month_end.isoformat()},
        )
    return filter_posted_after(ledger, month_end).select(*columns).union(table.read())


def _compact_postings(postings_df: DataFrame, day: date) -> DataFrame:
    """Sum each account's postings dated on or before ``day``, keeping later ones as separate rows."""
    is_future_dated = f"transaction_date > DATE'{day}'"
    grouping_cols = named_exprs(
        transaction_date=f"greatest(transaction_date, DATE'{day}')",
        id=f"IF({is_future_dated}, id, NULL)",
        location_id=f"IF({is_future_dated}, location_id, NULL)",
    )
    return (
        dated_through(postings_df.filter("account_id IS NOT NULL"), CALENDAR_END)
        .groupBy("account_id", *grouping_cols)
        .agg(*named_exprs(amount="sum(amount)"))
    )
