"""Tests that sketch estimates match exact results within their error bounds."""

import bisect
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerstar.bank.sql import COMPLETE_ACCOUNT, POSTING, build_snapshot_cte
from ledgerstar.reports import sketches
from tests.banks import make_tiny_bank, write_bank_sources
from tests.support import run_sql, to_sorted_tuples


def make_high_cardinality_bank(size=40_000):
    """Build sources with enough customers in one region and month to force approximation."""
    rng, tables = random.Random(2), make_tiny_bank()
    customer_fields = tables["src_customer"][0][1:]
    tables["src_customer"] = [(i, *customer_fields) for i in range(size)]
    tables["src_account"] = [(i, None, None, i, 1, 1) for i in range(size)]
    account_ids = [*range(size), *(int(rng.paretovariate(1)) for _ in range(size))]
    rng.shuffle(account_ids)
    tables["src_ledger"] = [
        (
            i,
            account_id,
            date(2019, rng.randint(1, 2), 1),
            Decimal(rng.randint(-(10**6), 10**9)) / 1000,
            rng.choice([None, 1, i]),
            datetime(2019, 3, 1),
        )
        for i, account_id in enumerate(account_ids)
    ]
    return tables


@pytest.fixture(scope="module", params=["sample", "awkward", "crowded"])
def folder(request, spark, data_dir, awkward_dir, tmp_path_factory):
    if request.param == "crowded":
        return write_bank_sources(
            tmp_path_factory.mktemp("crowded"), make_high_cardinality_bank()
        )
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.01")


def test_approx_active_customers(spark, folder):
    query = f"""
        WITH {POSTING}, active AS (
            SELECT region, date_key, customer_id FROM posting
            JOIN src_account a ON a.id = account_id JOIN src_customer p ON p.id = customer_id
            LEFT JOIN src_city c ON c.id = city_id WHERE in_calendar)
        SELECT region, 'month', date_key, count(DISTINCT customer_id) FROM active GROUP BY ALL
        UNION ALL
        SELECT region, 'year', make_date(year(date_key), 12, 31), count(DISTINCT customer_id)
        FROM active GROUP BY ALL"""
    exact = to_sorted_tuples(run_sql(folder, query))
    estimated = to_sorted_tuples(sketches.approx_active_customers(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    exact_counts = [row[3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_approx_balance_quantiles(spark, folder):
    query = f"""
        WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_snapshot_cte("fact")}
        SELECT currency_id, date_key, current_balance
        FROM fact JOIN complete_account a ON a.id = account_id WHERE current_balance IS NOT NULL"""
    groups = defaultdict(list)
    for currency, month, balance in to_sorted_tuples(run_sql(folder, query)):
        groups[currency, month].append(balance)
    estimated = to_sorted_tuples(sketches.approx_balance_quantiles(spark, folder))
    assert [row[:3] for row in estimated] == [
        (*g, p) for g in groups for p in (5, 25, 50, 75, 95)
    ]
    for currency, month, percentile, count, balance in estimated:
        values = groups[currency, month]
        min_rank = bisect.bisect_left(values, balance) + 1
        max_rank = bisect.bisect_right(values, balance)
        assert count == len(values) and min_rank <= max_rank
        tolerance = 0.01 * count + 1
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_heavy_keys(spark, folder, monkeypatch, setting):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    setting("spark.sql.files.maxPartitionBytes", "200k")
    query = f"""
        WITH {POSTING}, dated AS (
            SELECT *, year(date_key) AS year, count(*) OVER (PARTITION BY year(date_key)) AS n
            FROM posting WHERE in_calendar)
        SELECT * FROM (SELECT year, 'account', account_id AS id, n, count(*) FROM dated GROUP BY ALL
                       UNION ALL
                       SELECT year, 'location', location_id, n, count(*) FROM dated GROUP BY ALL)
        WHERE id IS NOT NULL"""
    exact = {row[:3]: row[3:] for row in to_sorted_tuples(run_sql(folder, query))}
    estimated = {
        row[:3]: row[3:]
        for row in to_sorted_tuples(sketches.approx_heavy_keys(spark, folder))
    }
    assert {
        key for key, (total, count) in exact.items() if count >= 0.004 * total
    } <= set(estimated)
    for key, (year_row_count, estimated_count) in estimated.items():
        total, count = exact[key]
        assert year_row_count == total and count >= 0.002 * total
        assert abs(estimated_count - count) <= 0.001 * total
