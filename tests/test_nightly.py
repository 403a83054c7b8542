"""Test successive nightly loads and full reloads of a warehouse with active readers."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from ledgerstar.audits.star import build_constraint_report
from ledgerstar.bank.star import (
    CUSTOMER,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT_ACCOUNT_MONTH,
    LOAD_ID,
    STAR_TABLES,
    read_star,
)
from ledgerstar.jobs.recovery import run_until_publish
from ledgerstar.plans.customers import REJECTED_CUSTOMER_UPDATES
from ledgerstar.plans.dimensions import load_dimension
from ledgerstar.plans.facts import REJECTED_ACCOUNT_MONTHS
from ledgerstar.plans.history import merge_customers
from ledgerstar.plans.names import publish_views
from ledgerstar.plans.refresh import go_live, run_night
from ledgerstar.plans.watermark import LOAD_WATERMARK, read_watermark
from ledgerstar.storage.tables import Warehouse
from tests.banks import make_customer_update
from tests.support import to_sorted_tuples

MAR = date(2019, 3, 31)
APR = date(2019, 4, 30)
MID_MAY = date(2019, 5, 15)
ALWAYS, OPEN = date(1753, 1, 1), date.max
OWNERS_BY_NAME_SQL = """SELECT DISTINCT customer_key, customer_id
                    FROM fact.AccountDetails JOIN dimension.Customer USING (customer_key)"""


def test_rejected_months_are_reprocessed_when_late_customer_arrives(warehouse, bank):
    account_attrs = ("A-007", None, 2, 1, 1)
    sources = bank(
        src_account=[(7, *account_attrs)],
        src_account_extract=[(7, APR, *account_attrs), (7, MID_MAY, *account_attrs)],
        src_ledger=[
            (20, 7, date(2019, 2, 2), Decimal(5), 1, datetime(2019, 2, 2)),
            (21, 7, date(2019, 2, 3), Decimal(1), 1, datetime(2019, 4, 3)),
            (22, 7, date(2019, 4, 4), Decimal(30), 1, datetime(2019, 4, 4)),
        ],
        src_customer_update=[
            make_customer_update(1, 2, "2019-04-05", first_name=None),
            make_customer_update(2, 1, "2019-04-06", city=None),
            make_customer_update(3, 2, "2019-05-02", first_name="Bo"),
            make_customer_update(4, 1, "2019-05-03", city=None, first_name="Anna"),
        ],
    )

    def get_rejected_months():
        rejected_df = warehouse.read(REJECTED_ACCOUNT_MONTHS)
        return to_sorted_tuples(
            rejected_df.selectExpr("month(date_key)", "reason", "current_balance")
        )

    go_live(warehouse, sources, MAR)
    assert run_night(warehouse, sources, APR) == 3
    assert get_rejected_months() == [
        (2, "missing customer", 5),
        (4, "missing customer", 36),
    ]
    assert [run_night(warehouse, sources, MID_MAY) for _ in range(2)] == [2, 0]
    assert get_rejected_months() == []
    assert merge_customers(warehouse, sources, date(2019, 5, 2)) == 0

    star_df = read_star(
        warehouse, ["account_id", "current_balance"], {DIM_CUSTOMER: ["first_name"]}
    )
    reprocessed_rows = [(date(2019, 2, 28), 7, 6, "Bo"), (APR, 7, 36, "Bo")]
    assert to_sorted_tuples(star_df.filter("account_id = 7")) == reprocessed_rows
    columns = [
        "customer_key",
        "customer_id",
        "first_name",
        "city_id",
        "valid_from",
        "valid_to",
    ]
    assert to_sorted_tuples(warehouse.read(DIM_CUSTOMER).select(columns)) == [
        (1, 1, "Ana", 1, ALWAYS, APR),
        (2, 1, "Anna", None, APR, OPEN),
        (3, 2, "Bo", 1, MID_MAY, OPEN),
    ]
    assert to_sorted_tuples(
        warehouse.read(REJECTED_CUSTOMER_UPDATES).select("update_id")
    ) == [(1,)]
    assert read_watermark(warehouse) == MID_MAY
    assert build_constraint_report(warehouse).filter("violations > 0").isEmpty()


def test_readers_see_consistent_snapshot_during_reload(spark, warehouse, bank):
    go_live(warehouse, bank(), MAR)
    publish_views(warehouse)
    reader_session = spark.newSession()
    # The reload reassigns surrogate key 1 to a new customer with a lower ID.
    updated_sources = bank(src_customer=[(0, "First", "Comer", *[None] * 4, True, 1)])
    reload = partial(go_live, sources=updated_sources, load_day=APR, load_id="reload")

    def get_published_versions():
        return [
            warehouse.table(spec).version for spec in (*STAR_TABLES, LOAD_WATERMARK)
        ]

    initial_versions = get_published_versions()
    observed_versions = []
    assert run_until_publish(FACT_ACCOUNT_MONTH, warehouse, reload)
    publish_views(warehouse)
    assert to_sorted_tuples(reader_session.sql(OWNERS_BY_NAME_SQL)) == [(1, 1)]
    reload(
        Warehouse(
            spark,
            warehouse.root,
            lambda *_: observed_versions.append(get_published_versions()),
        ),
        load_id="again",
    )
    assert len(observed_versions) > len(STAR_TABLES) and all(
        versions == initial_versions for versions in observed_versions
    )

    assert read_watermark(warehouse) == APR
    assert to_sorted_tuples(reader_session.sql(OWNERS_BY_NAME_SQL)) == [(1, 1)]
    assert not [
        folder
        for folder in warehouse.unused_folders()
        if initial_versions[0].folders[0] in folder
    ]
    publish_views(warehouse)
    assert to_sorted_tuples(reader_session.sql(OWNERS_BY_NAME_SQL)) == [(2, 1)]
    assert to_sorted_tuples(
        reader_session.table("fact.AccountDetails")
    ) == to_sorted_tuples(warehouse.read(FACT_ACCOUNT_MONTH))

    with pytest.raises(RuntimeError, match="reload the whole star"):
        load_dimension(warehouse, CUSTOMER, bank())
    warehouse.table(DIM_ACCOUNT).set_marks({LOAD_ID: "another"})
    with pytest.raises(RuntimeError, match="different loads"):
        read_star(warehouse, [], {})
