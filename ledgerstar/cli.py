"""Command-line interface for schedulers and operators."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from ledgerstar.audits.star import build_constraint_report
from ledgerstar.bank.accounts import get_account_extract
from ledgerstar.catalog import find_jobs
from ledgerstar.plans.history import merge_accounts, merge_customers
from ledgerstar.plans.names import publish_views
from ledgerstar.plans.postings import land_postings, load_delivery, with_landed_ledger
from ledgerstar.plans.refresh import go_live, refresh_fact, run_night
from ledgerstar.plans.restate import restate_by_arrival
from ledgerstar.session import build_session
from ledgerstar.sources.tables import BankSources, open_source_database, open_sources
from ledgerstar.storage.tables import Warehouse
from ledgerstar.streaming.atm import AtmBurstStream, AtmHourlyStream
from ledgerstar.streaming.dimensions import (
    AccountHistoryStream,
    CurrentCustomerStream,
    CustomerHistoryStream,
)
from ledgerstar.streaming.facts import FactStream, WarehouseStream
from ledgerstar.streaming.ledger_lines import LedgerLineStream
from ledgerstar.streaming.overdrafts import OverdraftAlertStream

STREAMS = {
    stream_cls.name: stream_cls
    for stream_cls in (
        WarehouseStream,
        FactStream,
        AccountHistoryStream,
        CustomerHistoryStream,
        CurrentCustomerStream,
        LedgerLineStream,
        AtmHourlyStream,
        AtmBurstStream,
        OverdraftAlertStream,
    )
}

_REQUIRED_OPTIONS = {
    "sources": {"help": "folder of the source tables"},
    "warehouse": {"help": "root folder of the warehouse"},
    "workday": {"help": "business day, as YYYY-MM-DD", "type": date.fromisoformat},
    "landing": {"help": "folder with one subfolder of arriving files per source table"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.handler(args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(
                f"--{option}", required=True, **_REQUIRED_OPTIONS[option]
            )
        return subparser

    def add_load_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, "warehouse", *options)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--sources", **_REQUIRED_OPTIONS["sources"])
        source_group.add_argument(
            "--source-database", help="catalog database of the source tables"
        )
        subparser.add_argument(
            "--landed-ledger",
            action="store_true",
            help="read the ledger that land-ledger keeps",
        )
        return subparser

    initial_load_parser = add_load_command("initial-load", _initial_load, "workday")
    initial_load_parser.add_argument(
        "--load-id", help="repeat it to resume a load that stopped"
    )
    for name, handler in (("workday", _workday), ("merge-accounts", _merge_accounts)):
        add_load_command(name, handler, "workday").add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="stamp for changed rows; default: now",
        )
    add_load_command("merge-customers", _merge_customers, "workday")
    refresh_parser = add_load_command("refresh", _refresh, "workday")
    refresh_parser.add_argument(
        "--watermark",
        type=date.fromisoformat,
        help="repair what is dated after this day",
    )
    add_load_command("restate", _restate, "workday")
    add_load_command("deliver", _load_deliveries)
    add_load_command("land-ledger", _land_ledger)
    add_command("publish", _publish, "warehouse")
    add_command("check", _check, "warehouse")
    add_command("unused", _list_unused, "warehouse")

    stream_parser = add_load_command("stream", _stream, "landing")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; default: stop once caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    add_command("list", _list)
    run_parser = add_command("run", _run, "sources")
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    return parser


def _open(args: argparse.Namespace) -> tuple[Warehouse, BankSources]:
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    if args.source_database:
        sources = open_source_database(spark, args.source_database)
    else:
        sources = open_sources(spark, args.sources)
    return warehouse, (
        with_landed_ledger(warehouse, sources) if args.landed_ledger else sources
    )


def _initial_load(args: argparse.Namespace) -> None:
    """Build the star schema from transactions posted through the workday and set the watermark."""
    go_live(*_open(args), args.workday, args.load_id)


def _workday(args: argparse.Namespace) -> None:
    """Merge the workday's customer updates and account extract, then refresh the fact table."""
    warehouse, sources = _open(args)
    if get_account_extract(sources, args.workday).isEmpty():
        raise SystemExit(f"The account extract of {args.workday} has not arrived")
    print(
        f"{run_night(warehouse, sources, args.workday, args.run_time)} fact rows written"
    )


def _merge_accounts(args: argparse.Namespace) -> None:
    """Merge the workday's account extract into the account dimension."""
    warehouse, sources = _open(args)
    accounts_df = get_account_extract(sources, args.workday)
    print(
        f"{merge_accounts(warehouse, accounts_df, args.workday, args.run_time)} versions added"
    )


def _merge_customers(args: argparse.Namespace) -> None:
    """Merge each customer's latest update as of the workday into the customer dimension."""
    print(f"{merge_customers(*_open(args), args.workday)} versions added")


def _refresh(args: argparse.Namespace) -> None:
    """Recompute months with postings dated after the watermark, and release held months."""
    rows_written = refresh_fact(
        *_open(args),
        args.workday,
        watermark=args.watermark,
        see_later_postings=args.watermark is not None,
        release_held=True,
    )
    print(f"{rows_written} fact rows written")


def _restate(args: argparse.Namespace) -> None:
    """Apply postings that arrived on or before the workday, regardless of transaction date."""
    print(f"{restate_by_arrival(*_open(args), args.workday)} fact rows written")


def _load_deliveries(args: argparse.Namespace) -> None:
    """Load delivered ledger lines into the fact table, skipping lines already loaded."""
    warehouse, sources = _open(args)
    print(
        f"{load_delivery(warehouse, sources, sources.ledger_lines)} fact rows written"
    )


def _land_ledger(args: argparse.Namespace) -> None:
    """Ingest source postings into the landed ledger, partitioned by arrival date."""
    warehouse, sources = _open(args)
    print(f"{land_postings(warehouse, sources.ledger)} postings landed")


def _publish(args: argparse.Namespace) -> None:
    """Publish the current star schema snapshot as the dimension.* and fact.* catalog views."""
    publish_views(Warehouse(build_session(), args.warehouse))


def _check(args: argparse.Namespace) -> int:
    """Validate the star schema's constraints and exit with status 1 on any violation."""
    report_df = build_constraint_report(Warehouse(build_session(), args.warehouse))
    failed_checks = report_df.filter("violations > 0").collect()
    for row in failed_checks:
        print(f"{row.table_name}: {row.rule}: {row.violations}")
    return 1 if failed_checks else 0


def _list_unused(args: argparse.Namespace) -> None:
    """List superseded data directories that a retention policy can expire."""
    for directory in Warehouse(build_session(), args.warehouse).unused_folders():
        print(directory)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in the landing directory."""
    job = STREAMS[args.name](*_open(args))
    job.start(args.landing, args.interval, args.files_per_batch).awaitTermination()


def _list(args: argparse.Namespace) -> None:
    """List the jobs, audits, reports and models that 'run' accepts."""
    for name, job in find_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a job, audit, report or model with its default dates."""
    result_df = find_jobs()[args.job](build_session(), args.sources)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
