"""Tests that the I/O cost of a small batch stays constant when the history is ten times longer."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import partial
from itertools import product

import pytest

from ledgerstar.session import run_concurrently
from ledgerstar.sources.tables import open_sources
from ledgerstar.storage.tables import Warehouse
from ledgerstar.streaming.atm import AtmBurstStream, AtmHourlyStream
from ledgerstar.streaming.dimensions import AccountHistoryStream, CurrentCustomerStream
from ledgerstar.streaming.facts import FactStream, WarehouseStream
from ledgerstar.streaming.overdrafts import OverdraftAlertStream
from tests.banks import make_customer_update, make_tiny_bank, write_bank_sources
from tests.events import EventLog

STREAMS = (
    FactStream,
    WarehouseStream,
    AccountHistoryStream,
    CurrentCustomerStream,
    AtmHourlyStream,
    AtmBurstStream,
    OverdraftAlertStream,
)
ACCOUNTS = range(1, 51)
LAST_DAY = date(2019, 6, 20)
SHORT = 3
LONG = 30


def make_daily_activity_bank(days, accounts, overdraft_limit):
    """Build source tables with a daily extract, customer update and ATM overdraft per account.

    The last account has no matching customer, so its monthly rows accumulate in quarantine.
    """
    tables = make_tiny_bank() | {
        "src_ledger": [],
        "src_account_extract": [],
        "src_customer_update": [],
    }
    tables["src_customer"] = [
        (n, *tables["src_customer"][0][1:]) for n in ACCOUNTS[:-1]
    ]
    tables["src_account"] = [(n, "A", Decimal(10), n, 1, 1) for n in ACCOUNTS]
    for day, n in product(days, accounts):
        base_id = day.toordinal() * 1000 + n * 10
        for offset, amount in enumerate((-10, -10, -10, 30)):
            posted_at = datetime.combine(day, time(9, offset))
            tables["src_ledger"].append(
                (base_id + offset, n, day, Decimal(amount), 2, posted_at)
            )
        tables["src_account_extract"].append(
            (n, day, "A", Decimal(overdraft_limit), n, 1, 1)
        )
        tables["src_customer_update"].append(
            make_customer_update(base_id, min(n, 49), str(day))
        )
    return tables


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory):
    def make_sources(*bank_args):
        return open_sources(
            spark,
            write_bank_sources(
                tmp_path_factory.mktemp("bank"), make_daily_activity_bank(*bank_args)
            ),
        )

    days = [LAST_DAY - timedelta(days=30 * n) for n in range(LONG)]
    histories = {
        months: make_sources(days[:months], ACCOUNTS, 10) for months in (SHORT, LONG)
    }
    late_batch = make_sources([LAST_DAY - timedelta(days=40)], [1, 2], 20)

    def measure_batch_cost(stream_cls, months):
        job = stream_cls(Warehouse(spark), histories[months])
        job.prepare()
        job.apply(0, *map(job.sources.table, job.feeds))
        with event_log.labelled(f"{job.name} {months}"):
            job.apply(1, *map(late_batch.table, job.feeds))

    with EventLog(spark, tmp_path_factory.mktemp("events")) as event_log:
        run_concurrently(
            spark,
            *[
                partial(measure_batch_cost, *case)
                for case in product(STREAMS, histories)
            ],
        )
        return event_log.read()


@pytest.mark.parametrize("name", [stream.name for stream in STREAMS])
def test_rows_read_and_written_do_not_grow_with_history(costs, name, record_property):
    short_cost, long_cost = (costs[f"{name} {months}"] for months in (SHORT, LONG))
    record_property(
        "rows",
        [(cost.rows_read, cost.rows_written) for cost in (short_cost, long_cost)],
    )
    assert 0 < long_cost.rows_written == short_cost.rows_written
    assert 0 < long_cost.rows_read <= 1.1 * short_cost.rows_read
