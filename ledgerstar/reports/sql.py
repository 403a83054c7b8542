"""DuckDB SQL equivalents of the reports over the source tables, using the default dates."""

from ledgerstar.bank.sql import (
    CALENDAR,
    COMPLETE_ACCOUNT,
    DAY_BALANCE,
    FLOWS,
    OPEN_END,
    OVERDRAFT_VERSION,
    POSTING,
    FACT_MEASURES,
    build_snapshot_cte,
)

_IS_KNOWN = "account_id IN (SELECT id FROM src_account)"
_QUARTER_END = "(date_trunc('quarter', transaction_date) + INTERVAL 3 MONTH)::DATE - 1"
_OWNED_POSTING = f"""{POSTING}, {COMPLETE_ACCOUNT}, owned AS (
    SELECT p.*, customer_id, currency_id, employee_id
    FROM posting p JOIN complete_account a ON a.id = account_id)"""
_CALENDAR_DAY = """calendar_day AS (
    SELECT d, dayofweek(d) + 1 AS weekday,
           row_number() OVER (PARTITION BY last_day(d), dayofweek(d) ORDER BY d) AS dow_in_month,
           count(*) FILTER (dayofweek(d) = 0 OR day(d) = 1)
               OVER (PARTITION BY last_day(d) ORDER BY d) AS week_of_month,
           count(*) FILTER (dayofweek(d) = 0 OR dayofyear(d) = 1)
               OVER (PARTITION BY year(d) ORDER BY d) AS week_of_year
    FROM (SELECT unnest(range(DATE '2000-01-01', DATE '2030-01-01', INTERVAL 1 DAY))::DATE AS d))"""

MONTH_TO_DATE_SNAPSHOT_SQL = f"""
WITH {POSTING}, {build_snapshot_cte("april", dated="2019-04-15", after="2019-03-31")}
SELECT account_id, date_key, {FACT_MEASURES} FROM april WHERE {_IS_KNOWN}"""

DENSE_MONTHLY_BALANCES_SQL = f"""
WITH {POSTING}, {build_snapshot_cte("sparse", dated="2019-06-30")},
grid AS (
    SELECT account_id, last_day(unnest(range(date_trunc('month', min(date_key)),
                                             DATE '2019-07-01', INTERVAL 1 MONTH))) AS date_key
    FROM sparse WHERE {_IS_KNOWN} GROUP BY account_id)
SELECT g.account_id, g.date_key, g.date_key = s.date_key AS has_activity,
       if(has_activity, inflow_amount + outflow_amount, 0)::DECIMAL(28,6) AS net_amount,
       current_balance
FROM grid g ASOF JOIN sparse s ON s.account_id = g.account_id AND g.date_key >= s.date_key"""

DAILY_BALANCES_SQL = f"""
WITH {DAY_BALANCE}
SELECT b.account_id, balance_date, count(*) AS transactions,
       coalesce(sum(amount), 0)::DECIMAL(28,6) AS net_amount, closing_balance,
       lead(balance_date, 1, {OPEN_END})
           OVER (PARTITION BY b.account_id ORDER BY balance_date) AS valid_to
FROM day_balance b
JOIN src_ledger l ON l.account_id = b.account_id AND transaction_date = balance_date
GROUP BY b.account_id, balance_date, closing_balance"""

AVERAGE_DAILY_BALANCE_SQL = f"""
WITH {DAY_BALANCE},
grid AS (
    SELECT *, unnest(generate_series(date_trunc('month', date_key), date_key, INTERVAL 1 DAY)) AS d
    FROM (SELECT DISTINCT account_id, last_day(balance_date) AS date_key FROM day_balance
          WHERE balance_date {CALENDAR} AND {_IS_KNOWN}))
SELECT account_id, date_key, avg(balance) AS average_balance, min(balance) AS min_balance,
       max(balance) AS max_balance, count(*) FILTER (balance < 0)::INT AS days_overdrawn
FROM (SELECT g.*, coalesce(closing_balance, 0) AS balance FROM grid g
      ASOF LEFT JOIN day_balance b ON b.account_id = g.account_id AND d::DATE >= balance_date)
GROUP BY account_id, date_key"""

RUNNING_BALANCE_PER_TRANSACTION_SQL = """
SELECT id, account_id, row_number() OVER statement AS line_no,
       (sum(amount) OVER statement)::DECIMAL(28,6) AS running_balance
FROM src_ledger WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW statement AS (PARTITION BY account_id ORDER BY transaction_date, id)"""

QUARTER_END_BALANCES_SQL = f"""
WITH {_OWNED_POSTING},
quarters AS (
    SELECT currency_id, {_QUARTER_END} AS quarter_end, count(DISTINCT account_id) AS active_accounts
    FROM owned WHERE in_calendar GROUP BY ALL)
SELECT currency_id, quarter_end, active_accounts,
       sum(greatest(balance, 0))::DECIMAL(28,2) AS deposits,
       sum(least(balance, 0))::DECIMAL(28,2) AS overdrawn_amount,
       count(*) FILTER (balance < 0) AS overdrawn_accounts
FROM (SELECT q.*, account_id, round(sum(amount), 2) AS balance FROM quarters q
      JOIN owned o ON o.currency_id = q.currency_id AND transaction_date <= quarter_end
      GROUP BY ALL)
GROUP BY ALL"""

OVERDRAFT_BREACHES_SQL = f"""
WITH {DAY_BALANCE},
limited AS (
    SELECT b.*, CASE WHEN e.id IS NOT NULL THEN coalesce(e.allowed_overdraft, 0)
                     WHEN a.id IS NOT NULL THEN coalesce(a.allowed_overdraft, 0)
                END AS allowed_overdraft
    FROM day_balance b
    ASOF LEFT JOIN src_account_extract e ON e.id = account_id AND balance_date >= workday
    LEFT JOIN src_account a ON a.id = account_id)
SELECT *, abs(closing_balance + allowed_overdraft)::DECIMAL(28,6) AS excess
FROM limited WHERE closing_balance < -allowed_overdraft"""

OVERDRAWN_SPELLS_SQL = f"""
WITH {DAY_BALANCE},
held AS (
    SELECT *, lead(balance_date, 1, DATE '2019-07-01')
                  OVER (PARTITION BY account_id ORDER BY balance_date) AS until
    FROM day_balance WHERE balance_date <= '2019-06-30' AND {_IS_KNOWN}),
overdrawn_day AS (
    SELECT *, unnest(range(balance_date, until, INTERVAL 1 DAY))::DATE AS d
    FROM held WHERE closing_balance < 0)
SELECT account_id, min(d) AS start_date, max(d) AS end_date, count(*)::INT AS days,
       min(closing_balance) AS lowest_balance, max(d) = '2019-06-30' AS is_open
FROM (SELECT *, d - (row_number() OVER (PARTITION BY account_id ORDER BY d))::INT AS spell
      FROM overdrawn_day)
GROUP BY account_id, spell"""

OVERDRAFT_EXPOSURE_DAILY_SQL = f"""
WITH {OVERDRAFT_VERSION}
SELECT date_key, currency_id, count(*) AS accounts,
       count(*) FILTER (allowed_overdraft > 0) AS accounts_with_overdraft,
       count(*) FILTER (valid_from = date_key) AS new_versions,
       coalesce(sum(allowed_overdraft), 0)::DECIMAL(28,2) AS total_overdraft
FROM (SELECT unnest(range(DATE '2019-04-01', DATE '2019-07-01', INTERVAL 1 DAY))::DATE AS date_key)
JOIN overdraft_version ON valid_from <= date_key AND date_key < valid_to
GROUP BY date_key, currency_id"""

TRAILING_FLOWS_30_DAYS_SQL = f"""
WITH {POSTING}, {DAY_BALANCE}
SELECT b.account_id, balance_date AS end_date, count(*) FILTER (amount > 0) AS inflow_count,
       sum(inflow)::DECIMAL(28,6) AS inflow_amount, count(*) FILTER (amount < 0) AS outflow_count,
       sum(outflow)::DECIMAL(28,6) AS outflow_amount,
       min(amount) FILTER (amount < 0) AS largest_outflow
FROM day_balance b JOIN posting p ON p.account_id = b.account_id
                                 AND transaction_date BETWEEN balance_date - 29 AND balance_date
GROUP BY ALL"""

FIRST_LAST_TRANSACTION_PER_MONTH_SQL = f"""
WITH {POSTING}
SELECT DISTINCT account_id, date_key, first_value(id) OVER w AS first_id,
       first_value(transaction_date) OVER w AS first_date,
       first_value(amount) OVER w AS first_amount, last_value(id) OVER w AS last_id,
       last_value(transaction_date) OVER w AS last_date, last_value(amount) OVER w AS last_amount,
       min(amount) OVER w AS min_amount, max(amount) OVER w AS max_amount
FROM posting WHERE in_calendar AND account_id IS NOT NULL
WINDOW w AS (PARTITION BY account_id, date_key ORDER BY transaction_date, id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""

TOP_ACCOUNTS_BY_OUTFLOW_SQL = f"""
WITH {_OWNED_POSTING}
SELECT currency_id, date_key,
       (rank() OVER (PARTITION BY currency_id, date_key ORDER BY sum(amount), account_id))::INT
           AS place,
       account_id, customer_id, count(*) AS outflow_count,
       sum(amount)::DECIMAL(28,6) AS outflow_amount
FROM owned WHERE in_calendar AND amount < 0
GROUP BY currency_id, date_key, account_id, customer_id QUALIFY place <= 10"""

DORMANT_ACCOUNTS_SQL = """
SELECT a.id AS account_id, customer_id, max(transaction_date) AS last_movement_date,
       date_diff('month', max(transaction_date), DATE '2019-06-30')::INT AS months_idle,
       coalesce(sum(amount), 0)::DECIMAL(28,6) AS balance
FROM src_account a
LEFT JOIN src_ledger l ON l.account_id = a.id AND amount <> 0 AND transaction_date <= '2019-06-30'
GROUP BY a.id, customer_id HAVING count(*) FILTER (transaction_date >= '2019-01-01') = 0"""

ACCOUNT_COHORT_RETENTION_SQL = f"""
WITH {POSTING},
member AS (
    SELECT account_id, min(date_key) AS cohort_month,
           count(*) OVER (PARTITION BY min(date_key)) AS cohort_size
    FROM posting WHERE in_calendar AND {_IS_KNOWN} GROUP BY account_id)
SELECT cohort_month, date_diff('month', cohort_month, date_key)::INT AS months_since,
       count(DISTINCT account_id) AS active_accounts, cohort_size,
       count(DISTINCT account_id) / cohort_size AS retention
FROM posting JOIN member USING (account_id) WHERE in_calendar
GROUP BY cohort_month, months_since, cohort_size"""

LEDGER_CALENDAR_SQL = f"""
WITH {_CALENDAR_DAY}
SELECT d AS date_key, day(d)::TINYINT AS day,
       if(day(d) // 10 = 1, 'th', coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th')) AS day_suffix,
       weekday::TINYINT AS weekday, dayname(d) AS week_day_name, isodow(d) > 5 AS is_weekend,
       false AS is_holiday, NULL::TEXT AS holiday_text, dow_in_month::TINYINT AS dow_in_month,
       dayofyear(d)::SMALLINT AS day_of_year, week_of_month::TINYINT AS week_of_month,
       week_of_year::TINYINT AS week_of_year, week(d)::TINYINT AS iso_week_of_year,
       month(d)::TINYINT AS month, monthname(d) AS month_name, quarter(d)::TINYINT AS quarter,
       ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name, year(d)::INT AS year,
       strftime(d, '%m%Y') AS mmyyyy, strftime(d, '%b%Y') AS month_year,
       min(d) OVER m AS first_day_of_month, max(d) OVER m AS last_day_of_month,
       min(d) OVER q AS first_day_of_quarter, max(d) OVER q AS last_day_of_quarter,
       min(d) OVER y AS first_day_of_year, max(d) OVER y AS last_day_of_year,
       max(d) OVER m + 1 AS first_day_of_next_month, max(d) OVER y + 1 AS first_day_of_next_year,
       (SELECT count(*) FROM src_ledger WHERE transaction_date = d) AS transactions,
       (SELECT count(*) FROM src_ledger WHERE transaction_date = d AND amount < 0) AS outflows
FROM calendar_day
WINDOW y AS (PARTITION BY year(d)), q AS (PARTITION BY year(d), quarter(d)),
       m AS (PARTITION BY year(d), month(d))
QUALIFY last_day_of_month IN (SELECT last_day(transaction_date) FROM src_ledger)"""

CALENDAR_ACTIVITY_PROFILE_SQL = f"""
WITH {_CALENDAR_DAY}
SELECT year(d)::INT AS year, week_of_month::TINYINT AS week_of_month, weekday::TINYINT AS weekday,
       dow_in_month::TINYINT AS dow_in_month, isodow(d) > 5 AS is_weekend,
       count(DISTINCT d)::INT AS days, count(id) AS transactions,
       count(*) FILTER (amount < 0) AS outflows, count(id) / count(DISTINCT d) AS per_day
FROM calendar_day LEFT JOIN src_ledger ON transaction_date = d
WHERE last_day(d) IN (SELECT last_day(transaction_date) FROM src_ledger) GROUP BY ALL"""

WEEKLY_FLOWS_SQL = f"""
WITH {POSTING}, {_CALENDAR_DAY},
weeks AS (
    SELECT d, 'sunday' AS scheme, year(d) AS year, week_of_year AS week FROM calendar_day
    UNION ALL SELECT d, 'iso', isoyear(d), week(d) FROM calendar_day)
SELECT scheme, year::INT AS year, week::TINYINT AS week, currency_id, count(*) AS transactions,
       {FLOWS}
FROM posting JOIN weeks ON d = transaction_date JOIN src_account a ON a.id = account_id
GROUP BY ALL"""

YEAR_OVER_YEAR_FLOWS_SQL = f"""
WITH {_OWNED_POSTING},
months AS (SELECT currency_id, date_key, {FLOWS} FROM owned WHERE in_calendar GROUP BY ALL)
SELECT m.*,
       (SELECT sum(y.inflow_amount + y.outflow_amount) FROM months y
        WHERE y.currency_id = m.currency_id AND year(y.date_key) = year(m.date_key)
          AND y.date_key <= m.date_key)::DECIMAL(28,6) AS ytd_net_amount,
       p.inflow_amount AS prior_inflow_amount, p.outflow_amount AS prior_outflow_amount,
       m.inflow_amount::DOUBLE / nullif(p.inflow_amount, 0)::DOUBLE AS inflow_ratio
FROM months m
LEFT JOIN months p ON p.currency_id = m.currency_id
                  AND p.date_key = last_day(m.date_key - INTERVAL 1 YEAR)"""

CHANNEL_MIX_MONTHLY_SQL = f"""
WITH {POSTING}
SELECT date_key, currency_id, channel, count(*) AS outflow_count,
       sum(amount)::DECIMAL(28,6) AS outflow_amount,
       sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY date_key, currency_id))::DOUBLE
           AS amount_share
FROM posting JOIN src_account a ON a.id = account_id WHERE in_calendar AND amount < 0
GROUP BY date_key, currency_id, channel"""

ATM_MONTHLY_CASH_SQL = f"""
WITH {POSTING}
SELECT location_id, currency_id, date_key, count(*) AS withdrawals,
       count(DISTINCT account_id) AS accounts, sum(-amount)::DECIMAL(28,6) AS cash_out,
       first(transaction_date ORDER BY day_cash DESC, transaction_date) AS peak_date,
       max(day_cash)::DECIMAL(28,6) AS peak_cash_out
FROM (SELECT p.*, currency_id,
             sum(-amount) OVER (PARTITION BY location_id, currency_id, transaction_date) AS day_cash
      FROM posting p JOIN src_account a ON a.id = account_id
      WHERE in_calendar AND is_atm AND amount < 0)
GROUP BY ALL"""

ATM_RELIANT_CUSTOMERS_SQL = f"""
WITH {POSTING}
SELECT customer_id, {_QUARTER_END} AS quarter_end, count(*) AS withdrawals,
       count(DISTINCT location_id) AS atms_used
FROM posting JOIN src_account a ON a.id = account_id JOIN src_customer c ON c.id = customer_id
WHERE in_calendar AND amount < 0
GROUP BY customer_id, quarter_end HAVING count(*) FILTER (NOT is_atm) = 0"""

CUSTOMER_MONTHLY_POSITION_SQL = f"""
WITH {_OWNED_POSTING},
months AS (
    SELECT customer_id, currency_id, date_key, count(DISTINCT account_id) AS active_accounts,
           {FLOWS}
    FROM owned WHERE in_calendar GROUP BY ALL)
SELECT m.*, coalesce(sum(amount), 0)::DECIMAL(28,6) AS total_balance
FROM months m JOIN owned o ON o.customer_id = m.customer_id AND o.currency_id = m.currency_id
                          AND transaction_date <= m.date_key
GROUP BY ALL"""

REGIONAL_FLOW_ROLLUP_SQL = f"""
WITH {_OWNED_POSTING}
SELECT currency_id, year(date_key)::INT AS year,
       CASE grouping(region, c.id) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END
           AS rollup_level,
       region, c.id AS city_id, count(DISTINCT customer_id) AS customers, {FLOWS}
FROM owned JOIN src_customer p ON p.id = customer_id LEFT JOIN src_city c ON c.id = p.city_id
WHERE in_calendar GROUP BY currency_id, year(date_key), ROLLUP (region, c.id)"""

FLOWS_BY_HISTORICAL_REGION_SQL = f"""
WITH {POSTING},
placed AS (
    SELECT DISTINCT ON (p.id) p.*, currency_id, c.city_id AS first_city,
           if(u.update_id IS NULL, c.city_id, u.city_id) AS city
    FROM posting p
    JOIN src_account a ON a.id = account_id
    LEFT JOIN src_customer c ON c.id = a.customer_id
    LEFT JOIN src_customer_update u ON u.customer_id = a.customer_id
                                   AND changed_at::DATE <= transaction_date
    WHERE in_calendar ORDER BY changed_at DESC, update_id DESC)
SELECT date_key, currency_id, here.region, count(*) AS transactions, {FLOWS},
       count(*) FILTER (here.region IS DISTINCT FROM there.region) AS moved_transactions
FROM placed
LEFT JOIN src_city here ON here.id = city
LEFT JOIN src_city there ON there.id = first_city
GROUP BY ALL"""

AGE_BAND_FLOWS_SQL = f"""
WITH {_OWNED_POSTING}
SELECT year(date_key)::INT AS year, currency_id,
       if(date_of_birth <= transaction_date,
          (strftime(transaction_date, '%Y%m%d')::INT - strftime(date_of_birth, '%Y%m%d')::INT)
              // 100000 * 10, NULL) AS age_band,
       gender, count(DISTINCT customer_id) AS customers, count(*) AS outflow_count,
       sum(amount)::DECIMAL(28,6) AS outflow_amount,
       sum(if(is_atm, amount, 0))::DECIMAL(28,6) AS outflow_amount_atm
FROM owned JOIN src_customer c ON c.id = customer_id WHERE in_calendar AND amount < 0
GROUP BY ALL"""

EMPLOYEE_PORTFOLIO_SQL = f"""
WITH {COMPLETE_ACCOUNT},
book AS (
    SELECT a.id, employee_id, customer_id, count(l.id) AS transactions, sum(amount) AS balance
    FROM complete_account a
    LEFT JOIN src_ledger l ON l.account_id = a.id AND transaction_date <= '2019-03-31'
    GROUP BY ALL)
SELECT e.id AS employee_id, job_title, count(b.id) AS accounts,
       count(DISTINCT customer_id) AS customers,
       coalesce(sum(transactions), 0)::BIGINT AS transactions,
       count(*) FILTER (balance < 0) AS overdrawn_accounts,
       (dense_rank() OVER (PARTITION BY job_title ORDER BY count(b.id) DESC))::INT AS title_rank
FROM src_employee e LEFT JOIN book b ON b.employee_id = e.id GROUP BY e.id, job_title"""
