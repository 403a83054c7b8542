"""Ingestion, surrogate key assignment, archiving and backfills for posting-level tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerstar.bank.accounts import build_overdraft_history
from ledgerstar.bank.channels import IS_ATM_CHANNEL, get_location_channels, with_channel
from ledgerstar.bank.snapshot import filter_to_calendar_range
from ledgerstar.functions.columns import named_exprs
from ledgerstar.operators.calendar import in_calendar
from ledgerstar.operators.changes import delete_matching, first_per_group, update_from
from ledgerstar.operators.history import END_OF_TIME, valid_on
from ledgerstar.operators.joins import lookup
from ledgerstar.operators.ordering import assign_surrogate_keys
from ledgerstar.plans.deliveries import append_new_rows, build_id_filter
from ledgerstar.plans.restate import (
    ACCOUNT_MONTH_ACTIVITY,
    apply_postings,
    require_activity,
)
from ledgerstar.session import run_concurrently
from ledgerstar.sources.ledger_lines import FIELDS, parse_ledger_lines
from ledgerstar.sources.tables import ARRIVAL_PARTITION, SOURCE_SCHEMAS, BankSources
from ledgerstar.storage.scratch import ScratchSpace
from ledgerstar.storage.tables import TableSpec, Warehouse

LEDGER_COPY = TableSpec("integration", "ledger", SOURCE_SCHEMAS["src_ledger"])
LEDGER_ARCHIVE = TableSpec(
    "integration", "ledger_archive", SOURCE_SCHEMAS["src_ledger"]
)
LANDED_LEDGER = TableSpec(
    "integration",
    "landed_ledger",
    f"{SOURCE_SCHEMAS['src_ledger']}, {ARRIVAL_PARTITION} date NOT NULL",
    partition_by=ARRIVAL_PARTITION,
)
KEYED_LEDGER = TableSpec(
    "integration",
    "keyed_ledger",
    f"ledger_key bigint NOT NULL, load_no int NOT NULL, {SOURCE_SCHEMAS['src_ledger']}",
    surrogate_key="ledger_key",
)
DELIVERED_POSTING_COLUMNS = """
    id bigint NOT NULL, account_id bigint, transaction_date date, amount decimal(18,6),
    location_id bigint, line_id bigint NOT NULL"""
REJECTED_LINE_COLUMNS = f"{SOURCE_SCHEMAS['src_ledger_line']}, status string NOT NULL"
DELIVERED_POSTINGS = TableSpec(
    "integration", "delivered_postings", DELIVERED_POSTING_COLUMNS
)
REJECTED_LINES = TableSpec(
    "integration", "rejected_ledger_lines", REJECTED_LINE_COLUMNS
)
ADDED_POSTINGS = TableSpec(
    "integration",
    "added_postings",
    f"{DELIVERED_POSTING_COLUMNS}, delivery int NOT NULL",
)
_DELIVERY = "delivery"
FACT_TRANSACTION = TableSpec(
    "fact",
    "fact_transaction",
    """id bigint NOT NULL, account_id bigint NOT NULL, transaction_date date NOT NULL,
       amount decimal(18,6), valid_from date NOT NULL, allowed_overdraft decimal(18,2),
       channel string, date_key date NOT NULL""",
    partition_by="date_key",
)
REJECTED_POSTINGS = TableSpec(
    "integration",
    "rejected_postings",
    """id bigint NOT NULL, account_id bigint, transaction_date date, amount decimal(18,6),
       reason string NOT NULL""",
)


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append a batch's valid lines as typed postings and quarantine the rest with their raw text.

    Earlier batches are preserved, and lines that are already stored are skipped.
    """
    accepted = warehouse.table(DELIVERED_POSTINGS)
    rejected = warehouse.table(REJECTED_LINES)
    with ScratchSpace(warehouse.spark) as scratch:
        parsed = scratch.stage(parse_for_storage(lines)).rows
        run_concurrently(
            warehouse.spark,
            lambda: append_new_rows(
                accepted, parsed.filter("status = 'ok'"), "line_id"
            ),
            lambda: append_new_rows(
                rejected, parsed.filter("status <> 'ok'"), "line_id"
            ),
        )


def load_delivery(warehouse: Warehouse, sources: BankSources, lines: DataFrame) -> int:
    """Load a batch of lines into the monthly fact table and return the number of fact rows written.

    Malformed lines are quarantined. Valid lines are deduplicated by id, keeping the first, and ids
    already in the ledger or an earlier batch are skipped. New postings are stored with a batch
    number, and the last batch applied to the fact table is recorded. The load is therefore
    idempotent, and the next call completes a partially loaded batch.
    """
    require_activity(warehouse)
    postings_table = warehouse.table(ADDED_POSTINGS)
    quarantine = warehouse.table(REJECTED_LINES)
    batch_no = postings_table.mark(_DELIVERY, 0) + 1
    with ScratchSpace(warehouse.spark) as scratch:
        parsed = scratch.stage(parse_for_storage(lines)).rows
        valid = parsed.filter("status = 'ok'").selectExpr(
            "*", f"{batch_no} AS delivery"
        )
        existing_ids = sources.ledger.select("id").union(
            postings_table.read().select("id")
        )
        duplicate_ids = build_id_filter(scratch, valid, "id")(existing_ids)
        new_postings = delete_matching(
            first_per_group(valid, ["id"], ["line_id"]), duplicate_ids, ["id"]
        )
        pending_write, _ = run_concurrently(
            warehouse.spark,
            lambda: postings_table.write(new_postings),
            lambda: append_new_rows(
                quarantine, parsed.filter("status <> 'ok'"), "line_id"
            ),
        )
    if pending_write.row_count:
        postings_table.append_draft(pending_write, {_DELIVERY: batch_no})
    last_stored_batch = postings_table.mark(_DELIVERY, 0)
    last_applied_batch = warehouse.table(ACCOUNT_MONTH_ACTIVITY).mark(_DELIVERY, 0)
    if last_applied_batch == last_stored_batch:
        return 0
    unapplied = postings_table.read().filter(f"delivery > {last_applied_batch}")
    with ScratchSpace(warehouse.spark) as scratch:
        if last_applied_batch + 1 < batch_no:
            # Earlier batches are unapplied (e.g. after a reload) and may now be in the ledger.
            in_ledger = build_id_filter(scratch, unapplied, "id")(sources.ledger)
            unapplied = delete_matching(unapplied, in_ledger, ["id"])
        return apply_postings(
            warehouse, sources, unapplied, {_DELIVERY: last_stored_batch}
        )


def land_postings(warehouse: Warehouse, postings: DataFrame) -> int:
    """Add postings to the landed ledger, partitioned by arrival date, and return the number added.

    Existing postings are skipped. Only partitions that receive new postings are rewritten.
    """
    table = warehouse.table(LANDED_LEDGER)
    arrival_date_expr = f"CAST(posted_at AS date) AS {ARRIVAL_PARTITION}"
    incoming = postings.selectExpr(*FIELDS, "posted_at", arrival_date_expr)
    if table.is_empty:
        return table.replace(incoming)
    with ScratchSpace(warehouse.spark) as scratch:
        partitions_expr = f"collect_set({ARRIVAL_PARTITION})"
        existing = table.read(set(incoming.selectExpr(partitions_expr).first()[0]))
        new_postings = scratch.stage(
            delete_matching(incoming, existing, ["id"]), days=partitions_expr
        )
        if affected_partitions := set(new_postings.figures["days"]):
            table.replace_partitions(
                table.read(affected_partitions).union(new_postings.rows),
                affected_partitions,
            )
        return new_postings.row_count


def with_landed_ledger(warehouse: Warehouse, sources: BankSources) -> BankSources:
    """Return sources that use the landed ledger, so loads can prune partitions already processed."""
    table = warehouse.table(LANDED_LEDGER)
    if not table.exists:
        raise FileNotFoundError(f"Land the ledger first: {table.path}")
    return sources.with_tables(src_ledger=table.read())


def parse_for_storage(lines: DataFrame) -> DataFrame:
    """Parse ledger lines, keeping the raw text only for malformed lines."""
    return parse_ledger_lines(lines).selectExpr(
        "* EXCEPT (raw_line)", "IF(status = 'ok', NULL, raw_line) AS raw_line"
    )


def append_keyed_postings(
    warehouse: Warehouse, postings: DataFrame, load_no: int
) -> int:
    """Append postings with consecutive surrogate keys, ordered by account, date and id.

    Keys continue from the highest stored key. Load numbers must increase, so repeating a load is a
    no-op. Returns the number of rows added.
    """
    table = warehouse.table(KEYED_LEDGER)
    if load_no <= table.mark("load_no", 0):
        return 0
    sort_columns = ["account_id", "transaction_date", "id"]
    keyed = assign_surrogate_keys(
        postings, "ledger_key", sort_columns, after=table.highest_key
    )
    return table.append(
        keyed.selectExpr("*", f"{load_no} AS load_no"), {"load_no": load_no}
    )


def archive_accounts(warehouse: Warehouse, accounts: DataFrame) -> int:
    """Move all postings for ``accounts`` from the ledger copy to the archive and return the count.

    The archive is published first. If the job fails between the two writes, the next run finds the
    postings already archived and only deletes them from the ledger copy.
    """
    ledger = warehouse.table(LEDGER_COPY)
    archive = warehouse.table(LEDGER_ARCHIVE)
    postings = ledger.read()
    with ScratchSpace(warehouse.spark) as scratch:
        account_ids = scratch.stage(accounts.select("account_id")).rows
        to_archive = scratch.stage(
            lookup(postings, account_ids, "account_id", "left_semi")
        )
        if to_archive.row_count:
            archive.append(delete_matching(to_archive.rows, archive.read(), ["id"]))
            ledger.replace(lookup(postings, account_ids, "account_id", "left_anti"))
        return to_archive.row_count


def backfill_channels(warehouse: Warehouse, sources: BankSources) -> None:
    """Add ``channel`` and ``is_atm`` to the ledger copy and backfill them for known location types."""
    ledger = warehouse.table(LEDGER_COPY)
    ledger.add_columns("channel string, is_atm boolean")
    channels = get_location_channels(sources).selectExpr(
        "*", f"{IS_ATM_CHANNEL} AS is_atm"
    )
    with ScratchSpace(warehouse.spark) as scratch:
        # Staging gives the lookup table accurate size statistics, so it is broadcast if it fits.
        ledger.replace(
            update_from(ledger.read(), scratch.stage(channels).rows, "location_id")
        )


def load_transaction_fact(warehouse: Warehouse, sources: BankSources) -> None:
    """Rebuild the transaction fact table with the account version valid on each transaction date.

    Postings outside the calendar range or with no matching version are quarantined with a reason.
    """
    ledger = sources.ledger.select(*FIELDS)
    with ScratchSpace(warehouse.spark) as scratch:
        versions = scratch.stage(
            build_overdraft_history(sources).drop("currency_id")
        ).rows

        def write_accepted() -> None:
            enriched = lookup(
                with_channel(filter_to_calendar_range(ledger), sources),
                versions,
                "account_id",
                "inner",
                spread_by="id",
                where=valid_on("transaction_date"),
                skew_from=ledger,
            )
            fact_rows = enriched.selectExpr(
                "*", "last_day(transaction_date) AS date_key"
            )
            warehouse.table(FACT_TRANSACTION).replace(fact_rows)

        def write_rejected() -> None:
            warehouse.table(REJECTED_POSTINGS).replace(
                _find_rejected_postings(ledger, versions, scratch)
            )

        run_concurrently(warehouse.spark, write_accepted, write_rejected)


def _find_rejected_postings(
    ledger: DataFrame, versions: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the postings rejected from the transaction fact table, each with a ``reason``.

    Only accounts with no version, or with postings before their first version, are joined back to
    the ledger. There are usually few enough to broadcast, avoiding a second shuffle of the ledger.
    """
    first_posting_dates = ledger.groupBy("account_id").agg(
        *named_exprs(first_use="min(transaction_date)")
    )
    opening_dates = versions.groupBy("account_id").agg(
        *named_exprs(opened_on="min(valid_from)")
    )
    accounts_missing_history = scratch.stage(
        first_posting_dates.join(opening_dates, "account_id", "left")
        .filter("opened_on IS NULL OR first_use < opened_on")
        .selectExpr("account_id", f"coalesce(opened_on, {END_OF_TIME}) AS opened_on")
    )
    reason = f"""CASE WHEN account_id IS NULL THEN 'no account'
                      WHEN transaction_date IS NULL THEN 'no date'
                      WHEN NOT {in_calendar("transaction_date")} THEN 'outside calendar'
                      WHEN transaction_date < opened_on THEN 'no account version' END"""
    joined = lookup(ledger, accounts_missing_history.rows, "account_id", spread_by="id")
    return joined.selectExpr("*", f"{reason} AS reason").filter("reason IS NOT NULL")
