"""Star schema definition: five dimensions and a monthly account snapshot fact table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerstar.bank.customers import CUSTOMER_COLUMNS, with_city
from ledgerstar.operators.history import HISTORY_COLUMNS
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.tables import BankSources
from ledgerstar.storage.tables import Table, TableSpec, Warehouse

_CITY_COLUMNS = "city_name varchar(100), region varchar(100), population decimal(10,3)"

DIM_CUSTOMER = TableSpec(
    "dimension",
    "dim_customer",
    f"""customer_key bigint NOT NULL, customer_id bigint NOT NULL, {CUSTOMER_COLUMNS},
        region_name varchar(100), {_CITY_COLUMNS}""",
    surrogate_key="customer_key",
)
DIM_CURRENCY = TableSpec(
    "dimension",
    "dim_currency",
    """currency_key bigint NOT NULL, currency_id bigint NOT NULL, code varchar(5),
       name varchar(100), short_name varchar(20), country_name varchar(100)""",
    surrogate_key="currency_key",
)
DIM_EMPLOYEE = TableSpec(
    "dimension",
    "dim_employee",
    f"""employee_key bigint NOT NULL, employee_id bigint NOT NULL,
        first_name varchar(100) NOT NULL, last_name varchar(100) NOT NULL,
        national_id_number varchar(15), job_title varchar(50), date_of_birth date,
        marital_status varchar(1), gender varchar(1), hire_date date, {_CITY_COLUMNS}""",
    surrogate_key="employee_key",
)
DIM_ACCOUNT = TableSpec(
    "dimension",
    "dim_account",
    """account_key bigint NOT NULL, account_id bigint NOT NULL, account_number varchar(20),
       allowed_overdraft decimal(18,2)""",
    surrogate_key="account_key",
)
DIM_DATE = TableSpec(
    "dimension",
    "dim_date",
    """date_key date NOT NULL, day tinyint NOT NULL, day_suffix varchar(2) NOT NULL,
       weekday tinyint NOT NULL, week_day_name varchar(10) NOT NULL, is_weekend boolean NOT NULL,
       is_holiday boolean NOT NULL, holiday_text varchar(64), dow_in_month tinyint NOT NULL,
       day_of_year smallint NOT NULL, week_of_month tinyint NOT NULL,
       week_of_year tinyint NOT NULL, iso_week_of_year tinyint NOT NULL, month tinyint NOT NULL,
       month_name varchar(10) NOT NULL, quarter tinyint NOT NULL, quarter_name varchar(6) NOT NULL,
       year int NOT NULL, mmyyyy varchar(6) NOT NULL, month_year varchar(7) NOT NULL,
       first_day_of_month date NOT NULL, last_day_of_month date NOT NULL,
       first_day_of_quarter date NOT NULL, last_day_of_quarter date NOT NULL,
       first_day_of_year date NOT NULL, last_day_of_year date NOT NULL,
       first_day_of_next_month date NOT NULL, first_day_of_next_year date NOT NULL""",
)

# account_id is stable across SCD versions, so a refresh can find the rows to replace without a
# join. load_day, when set, is the workday whose dimension versions the row references.
FACT_ACCOUNT_MONTH = TableSpec(
    "fact",
    "fact_account_month",
    """account_details_key bigint NOT NULL, customer_key bigint NOT NULL,
       currency_key bigint NOT NULL, employee_key bigint NOT NULL, account_key bigint NOT NULL,
       date_key date NOT NULL, current_balance decimal(18,2),
       inflow_transactions_quantity int NOT NULL, inflow_amount decimal(18,6) NOT NULL,
       outflow_transactions_quantity int NOT NULL, outflow_amount decimal(18,6) NOT NULL,
       outflow_transactions_quantity_atm int NOT NULL, outflow_amount_atm decimal(18,6) NOT NULL,
       account_id bigint NOT NULL, load_day date""",
    surrogate_key="account_details_key",
    partition_by="date_key",
)

STAR_TABLES = (
    DIM_CUSTOMER,
    DIM_CURRENCY,
    DIM_EMPLOYEE,
    DIM_ACCOUNT,
    DIM_DATE,
    FACT_ACCOUNT_MONTH,
)
# Table metadata key identifying the initial load that the surrogate keys originate from.
LOAD_ID = "initial_load_id"

# History of each account's owner, account officer and currency.
ACCOUNT_OWNERSHIP = TableSpec(
    "integration",
    "account_ownership",
    f"""ownership_key bigint NOT NULL, account_id bigint NOT NULL, customer_id bigint,
        currency_id bigint, employee_id bigint, {HISTORY_COLUMNS}""",
    surrogate_key="ownership_key",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension with surrogate keys and a function that reads its members from the sources."""

    spec: TableSpec
    natural_key: str
    members: Callable[[BankSources], DataFrame]

    @property
    def surrogate_key(self) -> str:
        """Name of the surrogate key column, also used for the fact table's foreign key."""
        return self.spec.surrogate_key

    def source_rows(self, sources: BankSources) -> DataFrame:
        """Return the source rows with the dimension's column names and no surrogate key."""
        return self.members(sources).withColumnRenamed("id", self.natural_key)


CUSTOMER = Dimension(
    DIM_CUSTOMER, "customer_id", lambda s: with_city(s.customers, s.cities)
)
CURRENCY = Dimension(DIM_CURRENCY, "currency_id", lambda s: s.currencies)
EMPLOYEE = Dimension(
    DIM_EMPLOYEE, "employee_id", lambda s: with_city(s.employees, s.cities)
)
ACCOUNT = Dimension(DIM_ACCOUNT, "account_id", lambda s: s.accounts)

DIMENSIONS = (CUSTOMER, CURRENCY, EMPLOYEE, ACCOUNT)


def open_star(warehouse: Warehouse) -> dict[TableSpec, Table]:
    """Open the six star schema tables.

    Raises :class:`RuntimeError` if a reload was committed while they were being opened.
    """
    tables = {spec: warehouse.table(spec) for spec in STAR_TABLES}
    if len({table.mark(LOAD_ID) for table in tables.values()}) > 1:
        raise RuntimeError(
            "The tables of the star stem from different loads; open them again"
        )
    return tables


def get_skew_candidates(fact_df: DataFrame, join_key: str) -> DataFrame:
    """Return the fact rows to scan for skewed values of ``join_key``.

    An account has one row per month regardless of transaction volume, so the account key needs no
    skew detection.
    """
    return fact_df.limit(0) if join_key == DIM_ACCOUNT.surrogate_key else fact_df


def read_star(
    warehouse: Warehouse,
    measures: Sequence[str],
    attributes: Mapping[TableSpec, Sequence[str]],
) -> DataFrame:
    """Read the fact table's ``date_key`` and measures, joined to dimension attributes.

    ``attributes`` maps each dimension to the SQL expressions to select from it.
    """
    surrogate_keys = [spec.surrogate_key for spec in attributes if spec.surrogate_key]
    tables = open_star(warehouse)
    joined_df = fact_df = (
        tables[FACT_ACCOUNT_MONTH].read().select("date_key", *surrogate_keys, *measures)
    )
    for spec, expressions in attributes.items():
        join_key = spec.surrogate_key or "date_key"
        dim_df = tables[spec].read().selectExpr(join_key, *expressions)
        joined_df = lookup(
            joined_df,
            dim_df,
            join_key,
            skew_from=get_skew_candidates(fact_df, join_key),
        )
    return joined_df.drop(*surrogate_keys)


def register_views(warehouse: Warehouse) -> None:
    """Register each star schema table's current snapshot as a temp view of the same name."""
    for spec, table in open_star(warehouse).items():
        table.read().createOrReplaceTempView(spec.name)
