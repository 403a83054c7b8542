"""DuckDB reference queries for each stream's expected output after processing all source data."""

from ledgerstar.bank.sql import (
    COMPLETE_ACCOUNT,
    OVERDRAFT_VERSION,
    PARSED_LINE,
    POSTING,
    FACT_MEASURES,
    build_snapshot_cte,
)

STREAM_FACT_MONTHLY_SQL = f"""
WITH {POSTING}, {COMPLETE_ACCOUNT}, {build_snapshot_cte("fact")}
SELECT account_id, date_key, {FACT_MEASURES}
FROM fact WHERE account_id IN (SELECT id FROM complete_account)"""

STREAM_MERGE_DIM_ACCOUNT_SQL = f"""
WITH {OVERDRAFT_VERSION}
SELECT row_number() OVER (ORDER BY valid_from, is_first, account_id) AS account_key,
       account_id, allowed_overdraft, valid_from, valid_to
FROM (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY account_id) AS is_first
      FROM overdraft_version)"""

STREAM_CURRENT_CUSTOMERS_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (SELECT * FROM src_customer_update
          UNION ALL BY NAME SELECT * RENAME (id AS customer_id) FROM src_customer)
    ORDER BY changed_at DESC NULLS LAST, update_id DESC)
SELECT customer_id, first_name, last_name, phone_number, is_active, c.name AS city_name, region,
       changed_at
FROM latest LEFT JOIN src_city c ON c.id = city_id"""

STREAM_APPEND_LEDGER_LINES_SQL = f"""
WITH {PARSED_LINE}
SELECT DISTINCT ON (id) id, account_id, transaction_date, amount, location_id, line_id
FROM parsed_line WHERE status = 'ok' AND id NOT IN (SELECT id FROM src_ledger) ORDER BY line_id"""

STREAM_ATM_HOURLY_SQL = f"""
WITH {POSTING}
SELECT location_id, date_trunc('hour', posted_at) AS hour_start, count(*) AS withdrawals,
       count(DISTINCT account_id) AS accounts
FROM posting WHERE is_atm AND amount < 0 GROUP BY ALL"""

STREAM_OVERDRAFT_ALERTS_SQL = """
SELECT l.id, account_id, posted_at,
       sum(amount) OVER (PARTITION BY account_id ORDER BY posted_at, l.id)::DECIMAL(28,6)
           AS balance_after,
       coalesce(a.allowed_overdraft, 0) AS allowed_overdraft
FROM src_ledger l JOIN src_account a ON a.id = account_id
QUALIFY balance_after < -coalesce(a.allowed_overdraft, 0)
    AND balance_after - amount >= -coalesce(a.allowed_overdraft, 0)"""

STREAM_ATM_BURSTS_SQL = f"""
WITH {POSTING},
withdrawal AS (
    SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY account_id ORDER BY posted_at) AS pause
    FROM posting WHERE is_atm AND amount < 0 AND account_id IS NOT NULL)
SELECT account_id, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       count(*) AS withdrawals, count(DISTINCT location_id) AS atms_used,
       sum(-amount)::DECIMAL(28,6) AS cash_out
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE)
                    OVER (PARTITION BY account_id ORDER BY posted_at) AS run
      FROM withdrawal)
GROUP BY account_id, run HAVING count(*) >= 3"""
