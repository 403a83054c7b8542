"""Common table expressions for the DuckDB reference queries in the ``sql`` modules.

The reference queries define each job's expected output, which the tests compare with the Spark
result. They deliberately use simple, slower logic (range joins and sequential merges) so that they
are unlikely to share a bug with the Spark implementation.
"""

from __future__ import annotations

CALENDAR = "BETWEEN DATE '2000-01-01' AND DATE '2029-12-31'"
FIRST_DAY = "DATE '1753-01-01'"
OPEN_END = "DATE '9999-12-31'"

COMPLETE_ACCOUNT = """complete_account AS (
    SELECT * FROM src_account
    WHERE customer_id IN (SELECT id FROM src_customer)
      AND currency_id IN (SELECT id FROM src_currency)
      AND employee_id IN (SELECT id FROM src_employee))"""

COMPLETE_EXTRACT = """complete_extract AS (
    SELECT DISTINCT * FROM src_account_extract
    WHERE customer_id IN (SELECT id FROM src_customer)
      AND currency_id IN (SELECT id FROM src_currency)
      AND employee_id IN (SELECT id FROM src_employee))"""

POSTING = f"""posting AS (
    SELECT l.*, last_day(transaction_date) AS date_key, t.name AS channel,
           coalesce(t.name = 'ATM', false) AS is_atm, transaction_date {CALENDAR} AS in_calendar,
           greatest(amount, 0) AS inflow, least(amount, 0) AS outflow
    FROM src_ledger l
    LEFT JOIN src_location p ON p.id = l.location_id
    LEFT JOIN src_location_type t ON t.id = p.location_type_id)"""

FLOWS = """sum(inflow)::DECIMAL(28,6) AS inflow_amount,
           sum(outflow)::DECIMAL(28,6) AS outflow_amount"""

BALANCE_AND_FLOWS = """current_balance::DECIMAL(18,2) AS current_balance,
    inflow_amount::DECIMAL(18,6) AS inflow_amount,
    outflow_amount::DECIMAL(18,6) AS outflow_amount"""

FACT_MEASURES = """current_balance::DECIMAL(18,2) AS current_balance,
    inflows::INT AS inflow_transactions_quantity, inflow_amount::DECIMAL(18,6) AS inflow_amount,
    outflows::INT AS outflow_transactions_quantity, outflow_amount::DECIMAL(18,6) AS outflow_amount,
    atm_outflows::INT AS outflow_transactions_quantity_atm,
    atm_amount::DECIMAL(18,6) AS outflow_amount_atm"""

DAY_BALANCE = """day_balance AS (
    SELECT DISTINCT account_id, transaction_date AS balance_date,
           coalesce(sum(amount) OVER (PARTITION BY account_id ORDER BY transaction_date), 0)
               ::DECIMAL(28,6) AS closing_balance
    FROM src_ledger WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL)"""

OVERDRAFT_VERSION = f"""overdraft_version AS (
    SELECT *, lead(valid_from, 1, {OPEN_END})
                  OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to
    FROM (SELECT *
          FROM (SELECT id AS account_id, {FIRST_DAY} AS valid_from, allowed_overdraft, currency_id
                FROM src_account
                UNION SELECT id, workday, allowed_overdraft, currency_id FROM src_account_extract)
          QUALIFY coalesce(allowed_overdraft, 0) IS DISTINCT FROM
              lag(coalesce(allowed_overdraft, 0)) OVER (PARTITION BY account_id ORDER BY valid_from)
    ))"""

PARSED_LINE = r"""line_fields AS (
    SELECT line_id, raw_line, [nullif(trim(x, ' '), '') FOR x IN string_split(raw_line, ',')] AS f
    FROM src_ledger_line),
line_values AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\d') THEN try_strptime(f[3], '%Y-%m-%d')
             WHEN regexp_full_match(f[3], '\d{8}') THEN try_strptime(f[3], '%Y%m%d')
             WHEN regexp_full_match(f[3], '\d\d/\d\d/\d{4}') THEN try_strptime(f[3], '%m/%d/%Y')
        END::DATE AS line_date,
        CASE WHEN regexp_full_match(f[4], '-?\d+(\.\d+)?') THEN try_cast(f[4] AS DECIMAL(18,6))
        END AS line_amount
    FROM line_fields),
line_status AS (
    SELECT *,
        CASE WHEN raw_line IS NULL OR trim(raw_line, ' ') = '' THEN 'blank'
             WHEN f[1] = 'id' THEN 'header'
             WHEN len(f) <> 5 THEN 'bad_field_count'
             WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '\d{1,18}')
                 OR NOT regexp_full_match(f[2], '\d{1,18}')
                 OR NOT regexp_full_match(f[5], '\d{1,18}') THEN 'bad_id'
             WHEN f[3] IS NOT NULL AND (line_date IS NULL OR year(line_date) < 1) THEN 'bad_date'
             WHEN f[4] IS NOT NULL AND line_amount IS NULL THEN 'bad_amount'
             ELSE 'ok' END AS status
    FROM line_values),
parsed_line AS (
    SELECT line_id, status, try_cast(f[1] AS BIGINT) AS id, try_cast(f[2] AS BIGINT) AS account_id,
           line_date AS transaction_date, line_amount AS amount,
           try_cast(f[5] AS BIGINT) AS location_id
    FROM line_status WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT line_id, status FROM line_status WHERE status <> 'ok')"""


def build_snapshot_cte(
    name: str,
    posted: str = "9999-12-31",
    dated: str = "9999-12-31",
    after: str = "1999-12-31",
) -> str:
    """Build a CTE of measures for account-months with a ``posting`` dated later than ``after``.

    ``posted`` and ``dated`` are inclusive cutoffs for the posting date and the transaction date.
    ``dated`` is also returned as the ``workday`` column.
    """
    in_month = "p.date_key = m.date_key"
    return f"""{name} AS (
    WITH seen AS (
        SELECT * FROM posting WHERE posted_at::DATE <= '{posted}' AND transaction_date <= '{dated}')
    SELECT m.account_id, m.date_key, DATE '{dated}' AS workday,
           round(sum(amount), 2)::DECIMAL(28,2) AS current_balance,
           count(*) FILTER ({in_month} AND amount > 0) AS inflows,
           sum(inflow) FILTER ({in_month})::DECIMAL(28,6) AS inflow_amount,
           count(*) FILTER ({in_month} AND amount < 0) AS outflows,
           sum(outflow) FILTER ({in_month})::DECIMAL(28,6) AS outflow_amount,
           count(*) FILTER ({in_month} AND amount < 0 AND is_atm) AS atm_outflows,
           coalesce(sum(outflow) FILTER ({in_month} AND is_atm), 0) AS atm_amount
    FROM (SELECT DISTINCT account_id, date_key FROM seen
          WHERE in_calendar AND transaction_date > '{after}') m
    JOIN seen p ON p.account_id = m.account_id AND p.transaction_date <= m.date_key
    GROUP BY m.account_id, m.date_key)"""


def build_refreshed_snapshots_cte(*workdays: str) -> str:
    """Build the ``written`` CTE: rows from the 2019-03-31 load (``run`` 0) and each refresh."""
    days = ["2019-03-31", *workdays]
    ctes = [build_snapshot_cte("run_0", posted=days[0])]
    ctes += [
        build_snapshot_cte(f"run_{n}", days[n], days[n], days[n - 1])
        for n in range(1, len(days))
    ]
    selects = [f"SELECT *, {n} AS run FROM run_{n}" for n in range(len(days))]
    return f"{', '.join(ctes)}, written AS ({' UNION ALL '.join(selects)})"


def build_merged_accounts_cte(merges_query: str) -> str:
    """Build the ``account_version`` CTE: the account history after a sequence of merges.

    ``merges_query`` returns (1-based step, workday, effective date). The generated SQL must follow
    ``WITH RECURSIVE``.
    """
    return f"""merges(step, workday, effective) AS ({merges_query}),
incoming AS (SELECT DISTINCT * FROM merges JOIN src_account_extract USING (workday)),
versions AS (
    SELECT 0 AS step, id AS account_id, account_number, allowed_overdraft,
           {FIRST_DAY} AS valid_from, {OPEN_END} AS valid_to, NULL::DATE AS modified_on,
           0 AS insert_order
    FROM src_account
    UNION ALL (
        WITH paired AS (
            SELECT v.*, i.effective, i.account_number AS number, i.allowed_overdraft AS overdraft,
                   i.id IS NOT NULL
                       AND coalesce(v.account_number, '') <> coalesce(number, '') AS renamed,
                   i.id IS NOT NULL
                       AND coalesce(v.allowed_overdraft, 0) <> coalesce(overdraft, 0) AS closed
            FROM versions v
            LEFT JOIN incoming i ON i.step = v.step + 1 AND i.id = v.account_id
                AND v.valid_to = {OPEN_END} AND v.valid_from <= i.effective
            WHERE v.step < (SELECT max(step) FROM merges))
        SELECT step + 1, account_id, if(renamed, number, account_number), allowed_overdraft,
               valid_from, if(closed, effective, valid_to),
               if(renamed OR closed, effective, modified_on), insert_order
        FROM paired
        UNION ALL
        SELECT step + 1, account_id, number, overdraft, effective, {OPEN_END}, effective,
               2 * step + 1
        FROM paired WHERE closed
        UNION ALL
        SELECT step, id, account_number, allowed_overdraft, effective, {OPEN_END}, effective,
               2 * step
        FROM incoming
        WHERE step = (SELECT max(step) + 1 FROM paired)
          AND id NOT IN (SELECT account_id FROM paired))),
account_version AS (SELECT * FROM versions WHERE step = (SELECT max(step) FROM versions))"""
