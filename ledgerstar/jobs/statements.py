"""Export monthly statement summaries for printing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.accounts import get_complete_accounts
from ledgerstar.bank.snapshot import build_monthly_snapshot
from ledgerstar.functions.dates import ordinal_suffix
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.delimited import read_delimited, write_delimited
from ledgerstar.sources.tables import BankSources, open_sources
from ledgerstar.storage.scratch import new_shared_path

STATEMENT_COLUMNS = """
    account_id bigint, period string, heading string, addressee string, masked_number string,
    closing_balance decimal(28,2)"""


def build_statement_summaries(sources: BankSources) -> DataFrame:
    """Return one summary per account and active month, with ``STATEMENT_COLUMNS`` and ``year``."""
    addressees = sources.customers.selectExpr(
        "id AS customer_id", "concat(first_name, ' ', last_name) AS addressee"
    )
    accounts = lookup(
        get_complete_accounts(sources),
        addressees,
        "customer_id",
        skew_from=sources.accounts,
    )
    return (
        build_monthly_snapshot(sources.ledger)
        .join(accounts, "account_id")
        .selectExpr(
            "account_id",
            "date_format(date_key, 'yyyyMMdd') AS period",
            f"""concat(date_format(date_key, 'EEEE d'), {ordinal_suffix("date_key")},
                       date_format(date_key, ' MMMM yyyy')) AS heading""",
            "addressee",
            "concat('****', right(coalesce(account_number, ''), 4)) AS masked_number",
            "current_balance AS closing_balance",
            "year(date_key) AS year",
        )
    )


def export_monthly_statements(
    spark: SparkSession, source_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write statement summaries as sorted CSV files partitioned by year, and read them back.

    ``export_dir`` must not exist yet; it defaults to a new directory in shared scratch space.
    """
    export_dir = export_dir or new_shared_path(spark, "statements")
    summaries = build_statement_summaries(open_sources(spark, source_dir))
    write_delimited(
        summaries, export_dir, folder_by="year", sort_by=["account_id", "period"]
    )
    return read_delimited(spark, export_dir, STATEMENT_COLUMNS).drop("year")
