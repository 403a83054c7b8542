"""DuckDB reference queries over the source tables, matching the audits at their default dates."""

from ledgerstar.bank.sql import (
    CALENDAR,
    COMPLETE_ACCOUNT,
    FLOWS,
    POSTING,
    build_snapshot_cte,
)

CHECK_UNIQUE_KEYS_SQL = """
SELECT *, count(*) AS row_count
FROM (SELECT 'ledger_id' AS check_name, id::TEXT AS key_value FROM src_ledger
      UNION ALL SELECT 'account_number', account_number FROM src_account
      UNION ALL SELECT 'national_id', national_id_number FROM src_customer
      UNION ALL SELECT 'update_id', update_id::TEXT FROM src_customer_update
      UNION ALL SELECT 'extract_key', workday || '|' || id FROM src_account_extract)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT 'src_ledger' AS table_name, 'transaction_date' AS column_name, id AS row_id,
       NULL::BIGINT AS missing_id, transaction_date AS missing_date
FROM src_ledger WHERE transaction_date NOT {CALENDAR}
UNION ALL
SELECT *, NULL FROM (
    SELECT 'src_ledger', 'account_id', c.id, account_id AS missing_id
    FROM src_ledger c ANTI JOIN src_account p ON p.id = account_id
    UNION ALL SELECT 'src_ledger', 'location_id', c.id, location_id
    FROM src_ledger c ANTI JOIN src_location p ON p.id = location_id
    UNION ALL SELECT 'src_account', 'customer_id', c.id, customer_id
    FROM src_account c ANTI JOIN src_customer p ON p.id = customer_id
    UNION ALL SELECT 'src_account', 'currency_id', c.id, currency_id
    FROM src_account c ANTI JOIN src_currency p ON p.id = currency_id
    UNION ALL SELECT 'src_account', 'employee_id', c.id, employee_id
    FROM src_account c ANTI JOIN src_employee p ON p.id = employee_id
    UNION ALL SELECT 'src_customer', 'city_id', c.id, city_id
    FROM src_customer c ANTI JOIN src_city p ON p.id = city_id
    UNION ALL SELECT 'src_employee', 'city_id', c.id, city_id
    FROM src_employee c ANTI JOIN src_city p ON p.id = city_id
    UNION ALL SELECT 'src_location', 'location_type_id', c.id, location_type_id
    FROM src_location c ANTI JOIN src_location_type p ON p.id = location_type_id)
WHERE missing_id IS NOT NULL"""

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT table_name, id AS row_id, string_agg(name, ',' ORDER BY place) AS null_columns,
       count(*)::INT AS null_count
FROM (SELECT 'src_ledger' AS table_name, id, 'account_id' AS name, 1 AS place
      FROM src_ledger WHERE account_id IS NULL
      UNION ALL SELECT 'src_ledger', id, 'transaction_date', 2
      FROM src_ledger WHERE transaction_date IS NULL
      UNION ALL SELECT 'src_account', id, 'customer_id', 1
      FROM src_account WHERE customer_id IS NULL
      UNION ALL SELECT 'src_account', id, 'currency_id', 2
      FROM src_account WHERE currency_id IS NULL
      UNION ALL SELECT 'src_account', id, 'employee_id', 3
      FROM src_account WHERE employee_id IS NULL)
GROUP BY table_name, id"""

FIND_DOUBLE_POSTINGS_SQL = """
SELECT first(id ORDER BY posted_at, id) AS first_id, account_id, transaction_date, amount,
       location_id, count(*) AS postings, (sum(amount) - amount)::DECIMAL(28,6) AS excess_amount
FROM src_ledger WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount <> 0
GROUP BY account_id, transaction_date, amount, location_id HAVING count(*) > 1"""

POSTING_DELAY_PROFILE_SQL = """
SELECT last_day(posted_at) AS posted_month,
       CASE WHEN delay >= 32 THEN 'longer' WHEN delay >= 8 THEN 'month' WHEN delay >= 1 THEN 'week'
            WHEN delay = 0 THEN 'same_day' WHEN delay < 0 THEN 'ahead' ELSE 'undated' END AS band,
       count(*) AS row_count,
       count(*) FILTER (last_day(transaction_date) < last_day(posted_at)) AS earlier_month_rows,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, posted_at::DATE - transaction_date AS delay FROM src_ledger) GROUP BY ALL"""

RECONCILE_LEDGER_TOTALS_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}
SELECT date_key, disposition, count(*) AS row_count, {FLOWS},
       if(disposition = 'loaded', count(DISTINCT account_id), NULL) AS fact_rows,
       if(disposition = 'loaded', coalesce(sum(amount), 0), NULL)::DECIMAL(28,6) AS fact_net
FROM (SELECT p.*, CASE WHEN a.id IS NULL THEN 'no_account' WHEN date_key IS NULL THEN 'no_date'
                       WHEN NOT in_calendar THEN 'outside_calendar'
                       WHEN c.id IS NULL THEN 'missing_member' ELSE 'loaded' END AS disposition
      FROM posting p
      LEFT JOIN src_account a ON a.id = account_id
      LEFT JOIN complete_account c ON c.id = account_id)
GROUP BY date_key, disposition"""

AUDIT_STALE_FACT_ROWS_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_snapshot_cte("loaded", "2019-03-31", "2019-03-31")},
{build_snapshot_cte("rebuilt", dated="2019-03-31")}
SELECT account_id, date_key, if(s.inflows IS NULL, 'missing', 'changed') AS status,
       s.current_balance AS stored_balance, r.current_balance AS rebuilt_balance,
       (r.inflow_amount - coalesce(s.inflow_amount, 0))::DECIMAL(28,6) AS inflow_delta,
       (r.outflow_amount - coalesce(s.outflow_amount, 0))::DECIMAL(28,6) AS outflow_delta
FROM rebuilt r LEFT JOIN loaded s USING (account_id, date_key)
WHERE account_id IN (SELECT id FROM complete_account)
  AND (s.current_balance IS DISTINCT FROM r.current_balance
       OR s.inflow_amount IS DISTINCT FROM r.inflow_amount
       OR s.outflow_amount IS DISTINCT FROM r.outflow_amount)"""

AUDIT_BALANCE_ROLLFORWARD_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_snapshot_cte("loaded", "2019-03-31", "2019-03-31")},
{build_snapshot_cte("refreshed", dated="2019-06-30", after="2019-03-31")},
fact AS (
    SELECT account_id, date_key, coalesce(current_balance, 0) AS balance,
           (inflow_amount + outflow_amount)::DECIMAL(28,6) AS net_amount
    FROM (SELECT * FROM loaded UNION ALL SELECT * FROM refreshed)
    WHERE account_id IN (SELECT id FROM complete_account))
SELECT f.account_id, f.date_key, p.date_key AS previous_date_key, p.balance AS previous_balance,
       f.net_amount, f.balance AS current_balance,
       (f.balance - p.balance - f.net_amount)::DECIMAL(28,6) AS gap
FROM fact f ASOF JOIN fact p ON p.account_id = f.account_id AND f.date_key > p.date_key
WHERE gap NOT BETWEEN -0.01 AND 0.01"""

RESOLVE_DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE held AS (
    SELECT * FROM (SELECT id, 1 AS kind, national_id_number AS value FROM src_customer
                   UNION ALL
                   SELECT id, 2, regexp_replace(phone_number, '[^0-9]', '', 'g') FROM src_customer)
    WHERE regexp_matches(value, '[1-9]')),
link AS (SELECT a.id AS here, b.id AS there FROM held a JOIN held b USING (kind, value)),
reach AS (
    SELECT id AS customer_id, id AS other FROM src_customer
    UNION
    SELECT customer_id, there FROM reach JOIN link ON here = other)
SELECT customer_id, min(other) AS person_id, count(*) AS registrations FROM reach GROUP BY ALL"""

REJECTED_ACCOUNT_MONTHS_SQL = f"""
WITH {POSTING}, {build_snapshot_cte("fact")}
SELECT account_id, date_key,
       'missing ' || concat_ws(', ', if(c.id IS NULL, 'customer', NULL),
                                     if(u.id IS NULL, 'currency', NULL),
                                     if(e.id IS NULL, 'employee', NULL)) AS reason,
       current_balance, inflow_amount, outflow_amount
FROM fact
JOIN src_account a ON a.id = account_id
LEFT JOIN src_customer c ON c.id = customer_id
LEFT JOIN src_currency u ON u.id = currency_id
LEFT JOIN src_employee e ON e.id = employee_id
WHERE c.id IS NULL OR u.id IS NULL OR e.id IS NULL"""

_HAS_LONG_NAME = (
    "greatest(len(first_name), len(last_name), len(name), len(region)) > 100"
)
CHECK_STAR_CONSTRAINTS_SQL = f"""
WITH dimension(member, too_long) AS (
    SELECT 'customer', count(*) FROM src_customer LEFT JOIN src_city c ON c.id = city_id
    WHERE {_HAS_LONG_NAME} OR length(gender) > 1 OR length(national_id_number) > 15
       OR length(phone_number) > 20
    UNION ALL SELECT 'employee', count(*) FROM src_employee LEFT JOIN src_city c ON c.id = city_id
    WHERE {_HAS_LONG_NAME} OR length(gender) > 1 OR length(national_id_number) > 15
       OR length(job_title) > 50 OR length(marital_status) > 1
    UNION ALL SELECT 'currency', count(*) FROM src_currency
    WHERE length(code) > 5 OR length(name) > 100 OR length(short_name) > 20
       OR length(country_name) > 100
    UNION ALL SELECT 'account', count(*) FROM src_account WHERE length(account_number) > 20
    UNION ALL SELECT 'date', 0)
SELECT 'dim_' || member AS table_name, 'text length' AS rule, too_long AS violations FROM dimension
UNION ALL SELECT 'dim_' || member, unnest(['primary key', 'required columns']), 0 FROM dimension
UNION ALL SELECT 'fact_account_month', 'foreign key ' || member || '_key', 0 FROM dimension
UNION ALL SELECT 'fact_account_month', unnest(['primary key', 'required columns']), 0"""
