"""Test that incremental loads match a full load regardless of batch boundaries."""

from datetime import date

import pytest

from ledgerstar.bank.snapshot import ACCOUNT_MONTH, MEASURES
from ledgerstar.bank.sql import (
    COMPLETE_ACCOUNT,
    POSTING,
    FACT_MEASURES,
    build_snapshot_cte,
)
from ledgerstar.bank.star import FACT_ACCOUNT_MONTH
from ledgerstar.plans.dimensions import load_missing_dimensions
from ledgerstar.plans.refresh import refresh_fact
from ledgerstar.plans.restate import restate_by_arrival
from ledgerstar.sources.tables import open_sources
from tests.banks import make_edge_case_bank, write_bank_sources
from tests.support import assert_tables_equal, run_sql

# Cover mid-month, month end, the first of the next month, and a multi-month gap.
WORKDAYS = (date(2018, 12, 15), date(2018, 12, 31), date(2019, 1, 1), date(2019, 4, 15))
LAST_WORKDAY = date(2019, 5, 20)


@pytest.mark.parametrize(
    ("load", "with_late_postings"), [(refresh_fact, False), (restate_by_arrival, True)]
)
def test_incremental_loads_match_full_load(
    spark, warehouse, tmp_path, load, with_late_postings
):
    tables = make_edge_case_bank(seed=11)
    if not with_late_postings:
        ledger = tables["src_ledger"]
        tables["src_ledger"] = [
            row for row in ledger if not row[2] or row[2] >= row[5].date()
        ]
    source_dir = write_bank_sources(tmp_path / "bank", tables)
    sources = open_sources(spark, source_dir)
    load_missing_dimensions(warehouse, sources)
    for workday in (*WORKDAYS, LAST_WORKDAY):
        load(warehouse, sources, workday)

    # A restatement includes future-dated postings; a refresh defers them to their transaction date.
    cutoff_date = date.max if load is restate_by_arrival else LAST_WORKDAY
    full_load_sql = f"""
        WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_snapshot_cte("fact", LAST_WORKDAY, cutoff_date)}
        SELECT account_id, date_key, {FACT_MEASURES}
        FROM fact WHERE account_id IN (SELECT id FROM complete_account)"""
    fact_df = warehouse.read(FACT_ACCOUNT_MONTH)
    assert_tables_equal(
        fact_df.select(*ACCOUNT_MONTH, *MEASURES).toArrow(),
        run_sql(source_dir, full_load_sql),
    )
    assert fact_df.select("account_details_key").distinct().count() == fact_df.count()
