"""Streaming job that generates overdraft alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.bank.accounts import get_all_accounts
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.money import sum_or_zero
from ledgerstar.operators.joins import lookup
from ledgerstar.operators.ordering import running_totals
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.pruning import read_since
from ledgerstar.storage.scratch import ScratchSpace, StagedData
from ledgerstar.storage.tables import PendingWrite, Table, TableSpec, Warehouse
from ledgerstar.streaming.job import StreamJob
from ledgerstar.streaming.replay import replay_in_order

_POSTING_COLUMNS = (
    "id bigint NOT NULL, account_id bigint NOT NULL, posted_at timestamp_ntz NOT NULL"
)
_POSTED_DATE_EXPR = "CAST(posted_at AS date)"

OVERDRAFT_ALERTS = TableSpec(
    "fact",
    "overdraft_alerts",
    f"""{_POSTING_COLUMNS}, balance_after decimal(28,6) NOT NULL, allowed_overdraft decimal(18,2) NOT NULL,
        month_end date NOT NULL""",
    partition_by="month_end",
    sort_by="account_id",
)
MOVEMENT_LOG = TableSpec(
    "integration",
    "movement_log",
    f"{_POSTING_COLUMNS}, amount decimal(18,6) NOT NULL, posted_on date NOT NULL",
    partition_by="posted_on",
    sort_by="account_id",
)
LIVE_BALANCES = TableSpec(
    "integration",
    "live_balances",
    """account_id bigint NOT NULL, balance decimal(28,6) NOT NULL,
       latest struct<posted_at: timestamp_ntz, id: bigint>""",
)


class OverdraftAlertStream(StreamJob):
    """Emit an alert for each posting that moves an account from within its overdraft limit to over it.

    Postings are applied in order of ``posted_at``, then id, starting from the stored balances.
    If a posting arrives out of order, its account is recomputed from that posting's date onward
    and the account's alerts for that period are replaced. Other accounts and earlier dates are
    neither read from the movement log nor rewritten.
    """

    name = "overdraft_alerts"
    feeds = ("src_ledger",)

    def apply(self, batch_id: int, postings: DataFrame) -> None:
        balances_table = self.warehouse.table(LIVE_BALANCES)
        log_table = self.warehouse.table(MOVEMENT_LOG)
        if not self.lacks(balances_table, batch_id):
            return
        movements_df = postings.filter("account_id IS NOT NULL AND amount <> 0")
        log_write = log_table.write(
            movements_df.withColumn("posted_on", F.expr(_POSTED_DATE_EXPR))
        )
        if not log_write.row_count:
            return
        with ScratchSpace(self.spark) as scratch:
            positions = scratch.stage(
                self._positions(log_table.read_draft(log_write), balances_table.read()),
                late="count(since)",
            )
            self._store_alerts(batch_id, log_table, log_write, positions, scratch)
            if self.lacks(log_table, batch_id):
                log_table.append_draft(log_write, self.marks(batch_id))
            balances_table.upsert(positions.rows, ["account_id"], self.marks(batch_id))

    def result(self) -> DataFrame:
        return self.warehouse.read(OVERDRAFT_ALERTS).drop("month_end")

    def _positions(self, movements_df: DataFrame, balances_df: DataFrame) -> DataFrame:
        """Return each affected account's new state. For late data, ``since`` is the date to recompute from."""
        batch_totals_df = movements_df.groupBy("account_id").agg(
            *named_exprs(
                net="sum(amount)",
                first="min(struct(posted_at, id))",
                last="max(struct(posted_at, id))",
            )
        )
        limits_df = get_all_accounts(self.sources).selectExpr(
            "account_id", "coalesce(allowed_overdraft, 0) AS allowed_overdraft"
        )
        # The semi joins let a small batch filter the large tables before they are shuffled.
        return (
            batch_totals_df.join(
                balances_df.join(batch_totals_df, "account_id", "left_semi"),
                "account_id",
                "left",
            )
            .join(
                limits_df.join(batch_totals_df, "account_id", "left_semi"),
                "account_id",
                "left",
            )
            .selectExpr(
                "account_id",
                "allowed_overdraft",
                "IF(first < latest, CAST(first.posted_at AS date), NULL) AS since",
                "coalesce(balance, 0) AS opening",
                "coalesce(balance, 0) + net AS balance",
                "greatest(latest, last) AS latest",
            )
        )

    def _store_alerts(
        self,
        batch_id: int,
        log_table: Table,
        log_write: PendingWrite,
        positions: StagedData,
        scratch: ScratchSpace,
    ) -> None:
        alerts_table = self.warehouse.table(OVERDRAFT_ALERTS)
        if not self.lacks(alerts_table, batch_id):
            return
        movements_df = log_table.read_draft(log_write)
        row_count = log_write.row_count
        positions_df = positions.rows
        stale_alerts_df = None
        if positions.figures["late"]:
            late_df = positions_df.filter("since IS NOT NULL").select(
                "account_id", "since"
            )
            replayed = scratch.stage(read_since(log_table, late_df))
            rollback_df = replayed.rows.groupBy("account_id").agg(
                *named_exprs(undone=sum_or_zero("amount"))
            )
            opening_balance = F.expr("opening - coalesce(undone, 0)")
            positions_df = positions_df.join(
                rollback_df, "account_id", "left"
            ).withColumn("opening", opening_balance)
            movements_df = movements_df.union(replayed.rows)
            row_count = row_count + replayed.row_count
            recent_alerts_df = read_since(alerts_table, late_df)
            stale_alerts_df = lookup(
                recent_alerts_df,
                late_df,
                "account_id",
                "left_semi",
                where=f"{_POSTED_DATE_EXPR} >= since",
            )
        alerts_df = _detect_overdraft_breaches(
            movements_df, positions_df, row_count
        ).selectExpr("*", f"last_day({_POSTED_DATE_EXPR}) AS month_end")
        alerts_table.upsert(
            alerts_df, ["id", "month_end"], self.marks(batch_id), stale_alerts_df
        )


def stream_overdraft_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the full ledger and return the postings that breached an account's overdraft limit."""
    return replay_in_order(
        OverdraftAlertStream(Warehouse(spark), open_sources(spark, source_dir))
    )


def _detect_overdraft_breaches(
    movements_df: DataFrame, positions_df: DataFrame, row_count: int
) -> DataFrame:
    totals_df = running_totals(
        movements_df, "account_id", ["posted_at", "id"], "amount", row_count
    )
    opening_df = positions_df.select("account_id", "opening", "allowed_overdraft")
    return (
        lookup(
            totals_df.filter("amount < 0"),
            opening_df,
            "account_id",
            "inner",
            skew_from=movements_df,
        )
        .selectExpr("*", "opening + running_total AS balance_after")
        .filter("balance_after < -allowed_overdraft")
        .filter("balance_after - amount >= -allowed_overdraft")
    )
