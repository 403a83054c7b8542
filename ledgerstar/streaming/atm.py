"""Streaming jobs that aggregate and sessionize ATM withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.bank.channels import atm_withdrawals
from ledgerstar.functions.columns import named_exprs
from ledgerstar.functions.money import sum_or_zero
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.pruning import read_since
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import TableSpec, Warehouse
from ledgerstar.streaming.job import StreamJob
from ledgerstar.streaming.replay import replay_in_order

ATM_VISITS = TableSpec(
    "integration",
    "atm_visits",
    """location_id bigint NOT NULL, hour_start timestamp_ntz NOT NULL, account_id bigint,
       withdrawals bigint NOT NULL, date_key date NOT NULL""",
    partition_by="date_key",
)
ATM_HOURLY = TableSpec(
    "fact",
    "atm_hourly",
    """location_id bigint NOT NULL, hour_start timestamp_ntz NOT NULL, withdrawals bigint NOT NULL,
       accounts bigint NOT NULL, date_key date NOT NULL""",
    partition_by="date_key",
)
_ATM_HOUR_KEYS = ("location_id", "hour_start", "date_key")

_SESSION_COLUMNS = """
    account_id bigint NOT NULL, first_posted_at timestamp_ntz NOT NULL,
    last_posted_at timestamp_ntz NOT NULL, withdrawals bigint NOT NULL"""
# Sessions of any length, with one row per ATM used. Both tables are partitioned by session end date.
ATM_SESSIONS = TableSpec(
    "integration",
    "atm_runs",
    f"{_SESSION_COLUMNS}, location_id bigint, cash_out decimal(28,6), date_key date NOT NULL",
    partition_by="date_key",
    sort_by="account_id",
)
ATM_BURSTS = TableSpec(
    "fact",
    "atm_bursts",
    f"{_SESSION_COLUMNS}, atms_used bigint, cash_out decimal(28,6), date_key date NOT NULL",
    partition_by="date_key",
)
SESSION_GAP_MINUTES = 10
MIN_BURST_WITHDRAWALS = 3
_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
_SESSION_KEYS = ("account_id", "first_posted_at", "last_posted_at", "date_key")


class AtmHourlyStream(StreamJob):
    """Computes withdrawal counts and exact distinct account counts per ATM and clock hour.

    Distinct counts are not additive, so the job stores hourly activity per account and recomputes
    the hours affected by each micro-batch. It reads only the date partitions of those hours.
    """

    name = "atm_hourly"
    feeds = ("src_ledger",)

    def apply(self, batch_id: int, postings: DataFrame) -> None:
        visits_table = self.warehouse.table(ATM_VISITS)
        if not self.lacks(visits_table, batch_id):
            return
        pending = visits_table.write(
            atm_withdrawals(postings, self.sources)
            .groupBy(
                "location_id",
                *named_exprs(hour_start=_floor_timestamp("posted_at", 60)),
                "account_id",
            )
            .agg(*named_exprs(withdrawals="count(*)"))
            .selectExpr("*", "CAST(hour_start AS date) AS date_key"),
            days="collect_set(date_key)",
        )
        if not pending.row_count:
            return
        new_visits = visits_table.read_draft(pending)
        existing_visits = visits_table.read(set(pending.figures["days"]))
        affected_hours = new_visits.select("hour_start").distinct()
        hourly_counts = (
            new_visits.union(
                lookup(existing_visits, affected_hours, "hour_start", "left_semi")
            )
            .groupBy(*_ATM_HOUR_KEYS)
            .agg(
                *named_exprs(
                    withdrawals="sum(withdrawals)",
                    accounts="count(DISTINCT account_id)",
                )
            )
        )
        self.warehouse.table(ATM_HOURLY).upsert(hourly_counts, _ATM_HOUR_KEYS)
        visits_table.append_draft(pending, self.marks(batch_id))

    def result(self) -> DataFrame:
        return self.warehouse.read(ATM_HOURLY).drop("date_key")


class AtmBurstStream(StreamJob):
    """Detects bursts of rapid withdrawals by sessionizing each account's ATM activity.

    Each micro-batch recomputes those sessions of its accounts that end late enough for it to extend
    or merge them. Sessions that are still open are reported with their current totals.
    """

    name = "atm_bursts"
    feeds = ("src_ledger",)

    def apply(self, batch_id: int, postings: DataFrame) -> None:
        sessions_table = self.warehouse.table(ATM_SESSIONS)
        if not self.lacks(sessions_table, batch_id):
            return
        withdrawals = atm_withdrawals(
            postings.filter("account_id IS NOT NULL"), self.sources
        )
        cutoff_expr = f"min(first_posted_at) - {_SESSION_GAP_INTERVAL}"
        with ScratchSpace(self.spark) as scratch:
            new_sessions = scratch.stage(_to_sessions(withdrawals))
            if not new_sessions.row_count:
                return
            by_account = new_sessions.rows.groupBy("account_id")
            cutoff_dates = scratch.stage(
                by_account.agg(*named_exprs(since=f"CAST({cutoff_expr} AS date)"))
            ).rows
            existing_sessions = scratch.stage(
                read_since(sessions_table, cutoff_dates)
            ).rows
            partial_sessions = existing_sessions.drop("date_key").unionByName(
                new_sessions.rows
            )
            merged_sessions = scratch.stage(merge_sessions(partial_sessions)).rows
            bursts_table = self.warehouse.table(ATM_BURSTS)
            bursts_table.upsert(
                _detect_bursts(merged_sessions),
                _SESSION_KEYS,
                deletions=_detect_bursts(existing_sessions),
            )
            sessions_table.upsert(
                merged_sessions,
                [*_SESSION_KEYS, "location_id"],
                self.marks(batch_id),
                deletions=existing_sessions,
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(ATM_BURSTS).drop("date_key")


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each account's partial sessions that overlap or are at most the session gap apart.

    Start times are grouped into buckets as wide as the gap, so sessions in the same bucket always
    merge. The window that finds session boundaries therefore processes only one row per bucket,
    even for high-volume accounts.
    """
    bucketed = partial_sessions.selectExpr(
        "*", f"{_floor_timestamp('first_posted_at', SESSION_GAP_MINUTES)} AS slot"
    )
    window_spec = "PARTITION BY account_id ORDER BY slot"
    prev_max_end = f"max(slot_last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    session_bounds = (
        bucketed.groupBy("account_id", "slot")
        .agg(
            *named_exprs(
                slot_first="min(first_posted_at)", slot_last="max(last_posted_at)"
            )
        )
        .selectExpr(
            "*",
            f"IF(slot_first <= {prev_max_end} + {_SESSION_GAP_INTERVAL}, NULL, slot_first) AS start",
        )
        .selectExpr(
            "*",
            f"max(start) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS first_posted_at",
        )
        .selectExpr(
            "*",
            "max(slot_last) OVER (PARTITION BY account_id, first_posted_at) AS last_posted_at",
        )
        .selectExpr("*", "CAST(last_posted_at AS date) AS date_key")
    )
    return (
        bucketed.groupBy("account_id", "slot", "location_id")
        .agg(*named_exprs(withdrawals="sum(withdrawals)", cash_out="sum(cash_out)"))
        .join(session_bounds, ["account_id", "slot"])
        .groupBy(*_SESSION_KEYS, "location_id")
        .agg(
            *named_exprs(
                withdrawals="sum(withdrawals)", cash_out=sum_or_zero("cash_out")
            )
        )
    )


def stream_atm_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the whole ledger, and return withdrawals and distinct accounts per ATM and hour."""
    return replay_in_order(
        AtmHourlyStream(Warehouse(spark), open_sources(spark, source_dir))
    )


def stream_atm_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the whole ledger, and return the sessions with three or more withdrawals."""
    return replay_in_order(
        AtmBurstStream(Warehouse(spark), open_sources(spark, source_dir))
    )


def _to_sessions(withdrawals: DataFrame) -> DataFrame:
    return withdrawals.selectExpr(
        "account_id",
        "location_id",
        "posted_at AS first_posted_at",
        "posted_at AS last_posted_at",
        "1 AS withdrawals",
        "-amount AS cash_out",
    )


def _detect_bursts(sessions: DataFrame) -> DataFrame:
    agg_exprs = named_exprs(
        withdrawals="sum(withdrawals)",
        atms_used="count(*)",
        cash_out=sum_or_zero("cash_out"),
    )
    return (
        sessions.groupBy(*_SESSION_KEYS)
        .agg(*agg_exprs)
        .filter(f"withdrawals >= {MIN_BURST_WITHDRAWALS}")
    )


def _floor_timestamp(timestamp: str, minutes: int) -> str:
    """Return SQL that floors a timestamp_ntz to a multiple of ``minutes`` within its hour.

    Avoids date_trunc, which would apply a time zone.
    """
    day = f"CAST(CAST({timestamp} AS date) AS timestamp_ntz)"
    minute = f"int(minute({timestamp}) div {minutes} * {minutes})"
    return f"({day} + make_dt_interval(0, hour({timestamp}), {minute}))"
