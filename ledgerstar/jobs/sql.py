"""DuckDB reference queries over the source tables for the batch jobs, using their default dates."""

from ledgerstar.bank.sql import (
    BALANCE_AND_FLOWS,
    CALENDAR,
    COMPLETE_ACCOUNT,
    COMPLETE_EXTRACT,
    FIRST_DAY,
    OPEN_END,
    OVERDRAFT_VERSION,
    PARSED_LINE,
    POSTING,
    FACT_MEASURES,
    build_merged_accounts_cte,
    build_refreshed_snapshots_cte,
    build_snapshot_cte,
)

_KEY_BY_ID = "row_number() OVER (ORDER BY id)"
_IS_COMPLETE = "account_id IN (SELECT id FROM complete_account)"
_IS_LAST_RUN = "run = max(run) OVER (PARTITION BY account_id, date_key)"
_KEYED_VERSIONS = """
    SELECT row_number() OVER (ORDER BY insert_order, account_id) AS account_key,
           * EXCLUDE (step, insert_order)
    FROM account_version"""
_UPDATE_PROBLEM = """update_problem AS (
    SELECT DISTINCT update_id, c.name AS column_name, customer_id,
           if(c.text IS NULL, 'null', 'too_long') AS problem, length(c.text)::INT AS actual_length
    FROM (SELECT *, unnest([
              {name: 'first_name', text: first_name, required: true, size: 100},
              {name: 'last_name', text: last_name, required: true, size: 100},
              {name: 'is_active', text: is_active::TEXT, required: true, size: NULL},
              {name: 'gender', text: gender, required: false, size: 1},
              {name: 'national_id_number', text: national_id_number, required: false, size: 15},
              {name: 'phone_number', text: phone_number, required: false, size: 20}]) AS c
          FROM src_customer_update)
    WHERE (c.required AND c.text IS NULL) OR length(c.text) > c.size)"""

INITIAL_LOAD_SQL = f"""
WITH {POSTING}, {build_snapshot_cte("fact")}
SELECT account_id, date_key, strftime(date_key, '%b%Y') AS month_year, account_number,
       customer_id, cc.name AS customer_city, employee_id, ec.name AS employee_city,
       u.code AS currency_code, {BALANCE_AND_FLOWS},
       atm_amount::DECIMAL(18,6) AS outflow_amount_atm
FROM fact
JOIN src_account a ON a.id = account_id
JOIN src_customer c ON c.id = customer_id
JOIN src_employee e ON e.id = employee_id
JOIN src_currency u ON u.id = currency_id
LEFT JOIN src_city cc ON cc.id = c.city_id
LEFT JOIN src_city ec ON ec.id = e.city_id"""

LOAD_DIM_CUSTOMER_SQL = """
SELECT row_number() OVER (ORDER BY p.id) AS customer_key, p.id AS customer_id, first_name,
       last_name, gender, national_id_number, date_of_birth, NULL::TEXT AS region_name,
       phone_number, is_active, c.name AS city_name, region, population
FROM src_customer p LEFT JOIN src_city c ON c.id = city_id"""

LOAD_DIM_CURRENCY_SQL = f"""
SELECT {_KEY_BY_ID} AS currency_key, id AS currency_id, code, name, short_name, country_name
FROM src_currency"""

LOAD_DIM_EMPLOYEE_SQL = """
SELECT row_number() OVER (ORDER BY p.id) AS employee_key, p.id AS employee_id, first_name,
       last_name, national_id_number, job_title, date_of_birth, marital_status, gender, hire_date,
       c.name AS city_name, region, population
FROM src_employee p LEFT JOIN src_city c ON c.id = city_id"""

LOAD_DIM_ACCOUNT_SQL = f"""
SELECT {_KEY_BY_ID} AS account_key, id AS account_id, account_number, allowed_overdraft
FROM src_account"""

INSERT_INFERRED_ACCOUNTS_SQL = """
SELECT row_number() OVER (ORDER BY is_inferred, account_id) AS account_key, *
FROM (SELECT id AS account_id, account_number, allowed_overdraft, false AS is_inferred,
             NULL::TIMESTAMP AS first_posted_at
      FROM src_account
      UNION ALL
      SELECT account_id, NULL, NULL, true, min(posted_at) FROM src_ledger
      WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM src_account)
      GROUP BY account_id)"""

LOAD_FACT_MONTHLY_SQL = f"""
WITH {POSTING}, {build_snapshot_cte("fact")}
SELECT row_number() OVER (ORDER BY account_id, date_key) AS account_details_key, customer_key,
       currency_key, employee_key, account_key, date_key, {FACT_MEASURES}
FROM fact
JOIN (SELECT *, {_KEY_BY_ID} AS account_key FROM src_account) a ON a.id = account_id
JOIN (SELECT id, {_KEY_BY_ID} AS customer_key FROM src_customer) c ON c.id = customer_id
JOIN (SELECT id, {_KEY_BY_ID} AS currency_key FROM src_currency) u ON u.id = currency_id
JOIN (SELECT id, {_KEY_BY_ID} AS employee_key FROM src_employee) e ON e.id = employee_id"""

LOAD_FACT_ALL_OR_NOTHING_SQL = f"""
WITH {POSTING},
counts AS (
    SELECT count(*) AS everything, count(*) - count(c.id) AS no_customer,
           count(*) - count(u.id) AS no_currency, count(*) - count(e.id) AS no_employee,
           count(*) FILTER (c.id IS NOT NULL AND u.id IS NOT NULL AND e.id IS NOT NULL) AS complete
    FROM (SELECT DISTINCT account_id, date_key FROM posting WHERE in_calendar)
    JOIN src_account a ON a.id = account_id
    LEFT JOIN src_customer c ON c.id = customer_id
    LEFT JOIN src_currency u ON u.id = currency_id
    LEFT JOIN src_employee e ON e.id = employee_id)
SELECT 1 AS attempt, everything AS candidate_rows, no_customer AS missing_customer,
       no_currency AS missing_currency, no_employee AS missing_employee,
       everything = complete AS published, if(everything = complete, complete, 0) AS stored_rows
FROM counts
UNION ALL
SELECT 2, complete, 0, 0, 0, true, complete FROM counts"""

INITIAL_LOAD_RESTART_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT},
sizes(table_name, row_count) AS (
    SELECT 'dim_customer', count(*) FROM src_customer
    UNION ALL SELECT 'dim_currency', count(*) FROM src_currency
    UNION ALL SELECT 'dim_employee', count(*) FROM src_employee
    UNION ALL SELECT 'dim_account', count(*) FROM src_account
    UNION ALL SELECT 'dim_date', DATE '2030-01-01' - DATE '2000-01-01'
    UNION ALL SELECT 'fact_account_month', count(DISTINCT (account_id, date_key))
              FROM posting WHERE in_calendar AND {_IS_COMPLETE})
SELECT *, row_count AS distinct_keys,
       if(table_name = 'dim_date', NULL, nullif(row_count, 0)) AS max_key
FROM sizes"""

SEED_LOAD_WATERMARK_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}
SELECT 'fact_account_month' AS fact_name, max(date_key) AS last_aggregation
FROM posting WHERE in_calendar AND posted_at < '2019-04-01' AND {_IS_COMPLETE}"""

ENABLE_DIMENSION_HISTORY_SQL = f"""
SELECT table_name, id AS member_id,
       row_number() OVER (PARTITION BY table_name ORDER BY id) AS member_key,
       {FIRST_DAY} AS valid_from, {OPEN_END} AS valid_to, NULL::TIMESTAMP AS modified_date
FROM (SELECT 'dim_customer' AS table_name, id FROM src_customer
      UNION ALL SELECT 'dim_currency', id FROM src_currency
      UNION ALL SELECT 'dim_employee', id FROM src_employee
      UNION ALL SELECT 'dim_account', id FROM src_account)"""

DETECT_ACCOUNT_CHANGES_SQL = """
SELECT coalesce(o.id, n.id) AS account_id,
       CASE WHEN o.id IS NULL THEN 'new'
            WHEN n.id IS NULL THEN 'gone'
            WHEN coalesce(o.account_number, '') <> coalesce(n.account_number, '')
                THEN if(coalesce(o.allowed_overdraft, 0) = coalesce(n.allowed_overdraft, 0),
                        'number', 'both')
            WHEN coalesce(o.allowed_overdraft, 0) <> coalesce(n.allowed_overdraft, 0)
                THEN 'overdraft' END AS change_type,
       o.account_number AS old_number, n.account_number AS new_number,
       o.allowed_overdraft AS old_overdraft, n.allowed_overdraft AS new_overdraft
FROM src_account o
FULL JOIN (SELECT DISTINCT * FROM src_account_extract WHERE workday = '2019-04-30') n ON n.id = o.id
WHERE change_type IS NOT NULL"""

MERGE_DIM_ACCOUNT_SQL = f"""
WITH RECURSIVE {build_merged_accounts_cte("VALUES (1, DATE '2019-04-30', DATE '2019-04-30')")}
SELECT * EXCLUDE (modified_on), modified_on + TIME '23:00:00' AS modified_date
FROM ({_KEYED_VERSIONS})"""

_TWO_MERGES = """VALUES (1, DATE '2019-04-15', DATE '2019-04-15'),
                        (2, DATE '2019-04-30', DATE '2019-04-30')"""
MERGE_DIM_ACCOUNT_RESTART_SQL = f"""
WITH RECURSIVE {build_merged_accounts_cte(_TWO_MERGES)}
SELECT * EXCLUDE (modified_on) FROM ({_KEYED_VERSIONS})"""

_OUT_OF_ORDER_MERGES = """VALUES (1, DATE '2019-04-15', DATE '2019-04-30'),
                                 (2, DATE '2019-04-30', DATE '2019-04-30'),
                                 (3, DATE '2019-05-15', DATE '2019-04-20')"""
MERGE_DIM_ACCOUNT_OUT_OF_ORDER_SQL = f"""
WITH RECURSIVE {build_merged_accounts_cte(_OUT_OF_ORDER_MERGES)}
SELECT * EXCLUDE (modified_on) FROM ({_KEYED_VERSIONS})"""

_EVERY_MERGE = """SELECT row_number() OVER (ORDER BY workday)::INT, workday, workday
                  FROM src_account_extract GROUP BY workday"""
REPLAY_ACCOUNT_HISTORY_SQL = (
    f"WITH RECURSIVE {build_merged_accounts_cte(_EVERY_MERGE)} {_KEYED_VERSIONS}"
)

DIM_ACCOUNT_AS_OF_SQL = f"""
SELECT DISTINCT ON (account_id) * FROM ({REPLAY_ACCOUNT_HISTORY_SQL})
WHERE valid_from <= '2019-05-15' ORDER BY valid_from DESC"""

MERGE_DIM_CUSTOMER_SQL = f"""
WITH RECURSIVE edit AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS step
    FROM (SELECT id AS customer_id, {FIRST_DAY} AS day, first_name, last_name, phone_number,
                 city_id, is_active
          FROM src_customer
          UNION ALL
          (SELECT DISTINCT ON (customer_id, changed_at::DATE) customer_id, changed_at::DATE,
                  first_name, last_name, phone_number, city_id, is_active
           FROM src_customer_update ORDER BY changed_at DESC, update_id DESC))),
state AS (
    SELECT step, customer_id, first_name, last_name, phone_number, city_id, is_active,
           day AS valid_from, {OPEN_END} AS valid_to, true AS is_first
    FROM edit WHERE step = 1
    UNION ALL (
        WITH paired AS (
            SELECT s, e, s.city_id IS DISTINCT FROM e.city_id
                         OR s.is_active IS DISTINCT FROM e.is_active AS closed
            FROM state s JOIN edit e ON e.customer_id = s.customer_id AND e.step = s.step + 1
            WHERE s.valid_to = {OPEN_END})
        SELECT e.step, e.customer_id,
            if(coalesce(s.first_name, '') = coalesce(e.first_name, ''), s.first_name, e.first_name),
            if(coalesce(s.last_name, '') = coalesce(e.last_name, ''), s.last_name, e.last_name),
            if(coalesce(s.phone_number, '') = coalesce(e.phone_number, ''),
               s.phone_number, e.phone_number),
            s.city_id, s.is_active, s.valid_from, if(closed, e.day, s.valid_to), s.is_first
        FROM paired
        UNION ALL
        SELECT e.step, e.customer_id, e.first_name, e.last_name, e.phone_number, e.city_id,
               e.is_active, e.day, {OPEN_END}, false
        FROM paired WHERE closed))
SELECT row_number() OVER (ORDER BY valid_from, is_first, customer_id) AS customer_key,
       * EXCLUDE (step, is_first)
FROM (SELECT DISTINCT ON (customer_id, valid_from) * FROM state ORDER BY step DESC)"""

CONFORM_CUSTOMER_UPDATES_SQL = f"WITH {_UPDATE_PROBLEM} SELECT * FROM update_problem"

UPSERT_CUSTOMERS_SQL = f"""
WITH {_UPDATE_PROBLEM},
winner AS (
    SELECT DISTINCT ON (customer_id) * FROM src_customer_update
    WHERE update_id NOT IN (SELECT update_id FROM update_problem)
    ORDER BY changed_at DESC, update_id DESC)
SELECT * EXCLUDE (update_id, changed_at),
       if(customer_id IN (SELECT id FROM src_customer), 'replaced', 'inserted') AS action, update_id
FROM winner
UNION ALL
SELECT *, 'kept', NULL FROM src_customer WHERE id NOT IN (SELECT customer_id FROM winner)"""

STAGE_TOUCHED_MONTHS_SQL = f"""
WITH {POSTING},
touched AS (
    SELECT account_id, date_key, min(transaction_date) AS first_new_date, count(*) AS new_rows
    FROM posting
    WHERE transaction_date BETWEEN '2019-04-16' AND '2019-06-15'
      AND account_id IN (SELECT id FROM src_account)
    GROUP BY ALL)
SELECT *, (SELECT count(*) FROM posting p
           WHERE p.account_id = t.account_id AND p.date_key = t.date_key
             AND transaction_date <= '2019-06-15') AS month_rows
FROM touched t"""

REFRESH_FACT_MONTHLY_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_refreshed_snapshots_cte("2019-04-15", "2019-05-15")}
SELECT row_number() OVER (ORDER BY run, account_id, date_key) AS account_details_key,
       account_id, date_key, {FACT_MEASURES}
FROM written WHERE {_IS_COMPLETE} QUALIFY {_IS_LAST_RUN}"""

REFRESH_FACT_RESTART_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_refreshed_snapshots_cte("2019-04-15", "2019-04-30")}
SELECT account_id, date_key, {BALANCE_AND_FLOWS}, DATE '2019-04-30' AS last_aggregation
FROM written WHERE {_IS_COMPLETE} QUALIFY {_IS_LAST_RUN}"""

REFRESH_FACT_FIVE_KEY_MATCH_SQL = f"""
WITH {POSTING}, {COMPLETE_EXTRACT}, {build_refreshed_snapshots_cte("2019-04-15", "2019-04-30")}
SELECT account_id, workday, current_balance::DECIMAL(18,2) AS current_balance,
       count(*) OVER (PARTITION BY account_id) = 2 AS double_counted
FROM (SELECT w.* FROM written w
      JOIN complete_extract e ON e.id = w.account_id AND e.workday = w.workday AND run > 0
      QUALIFY run = max(run) OVER (PARTITION BY account_id, customer_id, currency_id, employee_id,
                                                coalesce(allowed_overdraft, 0)))"""

_THREE_MERGES = f"{_TWO_MERGES}, (3, DATE '2019-06-15', DATE '2019-06-15')"
RUN_WORKDAY_LOADS_SQL = f"""
WITH RECURSIVE {build_merged_accounts_cte(_THREE_MERGES)}, {POSTING}, {COMPLETE_ACCOUNT}, {COMPLETE_EXTRACT},
{build_refreshed_snapshots_cte("2019-04-15", "2019-04-30", "2019-06-15")},
accepted AS (
    SELECT w.*, customer_id, employee_id, {FIRST_DAY} AS as_of
    FROM written w JOIN complete_account a ON a.id = account_id AND run = 0
    UNION ALL
    SELECT w.*, customer_id, employee_id, w.workday
    FROM written w
    JOIN complete_extract e ON e.id = account_id AND e.workday = w.workday AND run > 0)
SELECT account_id, date_key, customer_id, employee_id, valid_from, allowed_overdraft,
       current_balance::DECIMAL(18,2) AS current_balance
FROM accepted JOIN account_version USING (account_id)
WHERE valid_from <= as_of AND as_of < valid_to
QUALIFY {_IS_LAST_RUN}"""

CATCH_UP_REFRESHES_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT},
runs(run_no, workday, since, watermark) AS (VALUES
    (1, DATE '2019-03-31', DATE '1999-12-31', DATE '2019-03-31'),
    (2, DATE '2019-04-10', DATE '2019-03-31', DATE '2019-04-10'),
    (3, DATE '2019-04-10', DATE '2019-04-10', DATE '2019-04-10'),
    (4, DATE '2019-04-05', DATE '2019-04-10', DATE '2019-04-10'),
    (5, DATE '2019-05-20', DATE '2019-04-10', DATE '2019-05-20'),
    (6, DATE '2019-06-30', DATE '2019-05-20', DATE '2019-06-30')),
written AS (
    SELECT run_no, run_no = min(run_no) OVER (PARTITION BY account_id, date_key) AS is_new
    FROM runs JOIN posting ON transaction_date > since AND transaction_date <= workday
                          AND posted_at::DATE <= workday
    WHERE {_IS_COMPLETE} GROUP BY run_no, account_id, date_key)
SELECT run_no, workday, count(*) FILTER (NOT is_new) AS rows_replaced,
       count(*) FILTER (is_new) AS rows_added,
       sum(count(*) FILTER (is_new)) OVER (ORDER BY run_no)::BIGINT AS fact_rows, watermark
FROM runs LEFT JOIN written USING (run_no) GROUP BY run_no, workday, watermark"""

REPROCESS_FROM_WATERMARK_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_snapshot_cte("loaded", posted="2019-03-31")},
{build_snapshot_cte("repaired", dated="2019-03-31", after="2019-01-31")}
SELECT account_id, date_key, {BALANCE_AND_FLOWS}
FROM (SELECT *, 0 AS run FROM loaded UNION ALL SELECT *, 1 FROM repaired)
WHERE {_IS_COMPLETE} QUALIFY {_IS_LAST_RUN}"""

RESTATE_LATE_MONTHS_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_snapshot_cte("fact", posted="2019-04-30")}
SELECT account_id, date_key, {BALANCE_AND_FLOWS},
       EXISTS (SELECT 1 FROM src_ledger l
               WHERE l.account_id = fact.account_id AND transaction_date <= fact.date_key
                 AND posted_at::DATE BETWEEN '2019-04-01' AND '2019-04-30') AS restated
FROM fact WHERE {_IS_COMPLETE}"""

INGEST_LEDGER_FILES_SQL = f"WITH {PARSED_LINE} SELECT * FROM parsed_line"

ASSIGN_LEDGER_KEYS_SQL = """
SELECT id, if(posted_at < '2019-04-01', 1, 2) AS load_no,
       row_number() OVER (ORDER BY posted_at >= '2019-04-01', account_id NULLS FIRST,
                                   transaction_date NULLS FIRST, id) AS ledger_key
FROM src_ledger"""

ARCHIVE_VANISHED_ACCOUNTS_SQL = """
WITH vanished AS (
    SELECT id FROM src_account WHERE EXISTS (SELECT 1 FROM src_account_extract)
    EXCEPT
    SELECT id FROM src_account_extract
    WHERE workday = (SELECT max(workday) FROM src_account_extract))
SELECT last_day(posted_at) AS posted_month, count(*) - count(v.id) AS kept_rows,
       coalesce(sum(amount) FILTER (v.id IS NULL), 0)::DECIMAL(28,6) AS kept_amount,
       count(v.id) AS archived_rows,
       coalesce(sum(amount) FILTER (v.id IS NOT NULL), 0)::DECIMAL(28,6) AS archived_amount
FROM src_ledger LEFT JOIN vanished v ON v.id = account_id
GROUP BY posted_month"""

BACKFILL_LEDGER_CHANNEL_SQL = """
SELECT l.id, location_id, amount, t.name AS channel,
       if(t.id IS NULL, NULL, coalesce(t.name = 'ATM', false)) AS is_atm
FROM src_ledger l
LEFT JOIN src_location p ON p.id = location_id
LEFT JOIN src_location_type t ON t.id = location_type_id"""

LOAD_FACT_TRANSACTION_SQL = f"""
WITH {POSTING}, {OVERDRAFT_VERSION}
SELECT id, p.account_id, transaction_date, amount, valid_from, allowed_overdraft, channel
FROM posting p
ASOF JOIN overdraft_version v ON v.account_id = p.account_id AND transaction_date >= valid_from
WHERE in_calendar"""

EXPORT_MONTHLY_STATEMENTS_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_snapshot_cte("fact")}
SELECT account_id, strftime(date_key, '%Y%m%d') AS period,
       strftime(date_key, '%A %d') || if(day(date_key) = 31, 'st', 'th')
           || strftime(date_key, ' %B %Y') AS heading,
       first_name || ' ' || last_name AS addressee,
       concat('****', right(account_number, 4)) AS masked_number, current_balance AS closing_balance
FROM fact JOIN complete_account a ON a.id = account_id JOIN src_customer c ON c.id = customer_id"""

LAND_LEDGER_BY_ARRIVAL_DAY_SQL = (
    "SELECT *, posted_at::DATE AS posted_on FROM src_ledger"
)

LOAD_FACT_FROM_DELIVERIES_SQL = f"""
WITH {PARSED_LINE}, {COMPLETE_ACCOUNT},
delivered AS (
    SELECT DISTINCT ON (id) *, TIMESTAMP '2019-07-31' AS posted_at
    FROM parsed_line WHERE status = 'ok' AND id NOT IN (SELECT id FROM src_ledger)
    ORDER BY line_id),
whole_ledger AS (FROM src_ledger UNION ALL BY NAME FROM delivered),
{POSTING.replace("src_ledger", "whole_ledger")}, {build_snapshot_cte("fact")}
SELECT account_id, date_key, {BALANCE_AND_FLOWS} FROM fact WHERE {_IS_COMPLETE}"""

PUBLISH_STAR_BY_NAME_SQL = f"""
WITH {POSTING}, {build_snapshot_cte("first_load", posted="2019-03-31")}, {build_snapshot_cte("second_load")},
account AS (
    SELECT *, row_number() OVER (PARTITION BY load_no ORDER BY id) AS account_key
    FROM (SELECT *, 1 AS load_no FROM src_account
          UNION SELECT * EXCLUDE workday, 2 FROM src_account_extract
                WHERE workday = (SELECT max(workday) FROM src_account_extract)))
SELECT f.load_no, account_id, date_key, account_key, account_number, customer_id, currency_id,
       employee_id, current_balance::DECIMAL(18,2) AS current_balance
FROM (SELECT *, 1 AS load_no FROM first_load UNION ALL SELECT *, 2 FROM second_load) f
JOIN account a ON a.id = account_id AND a.load_no = f.load_no
WHERE customer_id IN (SELECT id FROM src_customer) AND currency_id IN (SELECT id FROM src_currency)
  AND employee_id IN (SELECT id FROM src_employee)"""

# For each load that affects a month, the month is written by the first nightly run, on or after
# that load, in which its postings are visible and all of its dimension members exist.
RUN_NIGHTLY_WAREHOUSE_SQL = f"""
WITH night AS (
    SELECT workday, lag(workday, 1, DATE '2019-03-31') OVER (ORDER BY workday) AS since,
           workday AS dated_through
    FROM (SELECT DISTINCT workday FROM src_account_extract)
    UNION ALL SELECT DATE '2019-03-31', DATE '1999-12-31', {OPEN_END}),
customer AS (
    SELECT DISTINCT ON (workday, customer_id) workday, customer_id, city_id, is_active
    FROM night
    JOIN (SELECT * RENAME (id AS customer_id) FROM src_customer
          UNION ALL BY NAME FROM src_customer_update)
      ON changed_at IS NULL OR (changed_at::DATE <= workday AND dated_through = workday)
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND is_active IS NOT NULL
    ORDER BY changed_at DESC NULLS LAST, update_id DESC),
account AS (
    SELECT * RENAME (id AS account_id),
           coalesce(is_active IS NOT NULL AND currency_id IN (SELECT id FROM src_currency)
                    AND employee_id IN (SELECT id FROM src_employee), false) AS is_complete
    FROM (SELECT *, DATE '2019-03-31' AS workday FROM src_account
          UNION BY NAME FROM src_account_extract)
    LEFT JOIN customer USING (workday, customer_id)),
seen AS (
    SELECT workday, account_id, last_day(transaction_date) AS date_key,
           bool_or(transaction_date > since) AS is_touched,
           sum(sum(amount)) OVER (PARTITION BY workday, account_id ORDER BY date_key) AS balance
    FROM night JOIN src_ledger ON posted_at::DATE <= workday AND transaction_date <= dated_through
    GROUP BY workday, account_id, date_key),
offered AS (
    SELECT *, max(workday) FILTER (is_touched)
                  OVER (PARTITION BY account_id, date_key ORDER BY workday) AS touched_on
    FROM seen JOIN account USING (workday, account_id) WHERE date_key {CALENDAR})
SELECT DISTINCT ON (account_id, date_key)
       account_id, date_key, customer_id, currency_id, employee_id,
       coalesce(allowed_overdraft, 0) AS allowed_overdraft, city_id, is_active,
       round(balance, 2)::DECIMAL(18,2) AS current_balance
FROM offered WHERE is_complete AND touched_on IS NOT NULL ORDER BY touched_on DESC, workday"""
