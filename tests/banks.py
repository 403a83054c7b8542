"""Small bank datasets for tests. All names, numbers and malformed lines are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerstar.sources.tables import SOURCE_SCHEMAS

WORKDAYS = [
    date(2019, *day) for day in ((4, 15), (4, 30), (5, 15), (5, 31), (6, 15), (6, 30))
]
NAMES = ["Ana", " Ana  ", "ANA", "", 'Jo "Q", Jr', "two\nlines", "cr\r\nlf", "back\\"]
NAMES += ["𠮷é", "x" * 101]
TITLES = ["Teller", None]
NUMBERS = [None, "", "A-1", "a-1", "A-1 ", "7", "𠮷𠮷𠮷𠮷𠮷", "QZ" + "9" * 19]
OVERDRAFTS = [
    None,
    Decimal(0),
    Decimal(0),
    Decimal("50.00"),
    Decimal("120.50"),
    Decimal("-10.00"),
]
NATIONAL_IDS = [
    None,
    "",
    "000",
    "n/a",
    "C1",
    "c1",
    "C2",
    "C3",
    "C4",
    "5551",
    "C" + "4" * 15,
]
BIRTHDAYS = [
    None,
    date(1900, 1, 1),
    date(1988, 2, 29),
    date(1999, 4, 15),
    date(2019, 5, 1),
]
PHONES = [
    None,
    "",
    "0-0",
    "n/a",
    "555-1",
    "(555) 1",
    "555 2",
    "5553",
    "555.4",
    "5" * 21,
]
AMOUNTS = [
    "0",
    "0.005",
    "-0.005",
    "0.000001",
    "-50",
    "50",
    "-50",
    "-20.25",
    "99.999999",
    "-120.5",
]
EDGE_DATES = [
    "1970-01-01",
    "1999-12-31",
    "2000-01-01",
    "2000-12-31",
    "2016-02-29",
    "2029-12-31",
]
EDGE_DATES += [
    "2030-01-01",
    "2019-01-31",
    "2019-02-01",
    "2019-03-31",
    "2019-04-01",
    "2019-04-15",
]
EDGE_DATES += [
    "2019-04-16",
    "2019-06-30",
    "2019-07-01",
    "2018-12-31",
    "2018-02-28",
    "2018-03-01",
]


def write_bank_sources(folder, tables):
    """Write a mapping of table name to row tuples as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SOURCE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=10_000)
    return str(folder)


def make_tiny_bank():
    """Build a dataset of six accounts and sixteen postings, small enough to verify by hand.

    Location 1 is a branch and 2 an ATM. Postings 1 to 10 are in the ledger as of 31 March 2019.
    """

    def make_posting(
        posting_id, account_id, transaction_date, amount, location_id, posted_on=None
    ):
        posted_at = datetime.fromisoformat(f"{posted_on or transaction_date} 12:00")
        amount = amount and Decimal(amount)
        return (
            posting_id,
            account_id,
            date.fromisoformat(transaction_date),
            amount,
            location_id,
            posted_at,
        )

    def make_account(account_number, overdraft):
        return account_number, overdraft and Decimal(overdraft), 1, 1, 1

    extract_date = date(2019, 4, 30)
    return {
        "src_city": [(1, "Oldtown", "North", Decimal("12.5"))],
        "src_currency": [(1, "0807", "Crown", "CRN", "Nowhere")],
        "src_location_type": [(1, "Branch"), (2, "ATM")],
        "src_location": [(1, 1), (2, 2)],
        "src_employee": [
            (1, "Eve", "Clerk", None, "Teller", None, "S", "F", None, None)
        ],
        "src_customer": [
            (1, "Ana", "Client", "F", "C1", date(1980, 1, 1), "555-1", True, 1)
        ],
        "src_account": [
            (1, *make_account("A-001", "1000")),
            (2, *make_account("A-002", None)),
            (3, *make_account("A-003", "500")),
            (4, *make_account(None, "0")),
            (5, *make_account("A-005", "100")),
        ],
        "src_account_extract": [
            (1, extract_date, *make_account("B-001", "2500")),
            (2, extract_date, *make_account("A-002", "0")),
            (3, extract_date, *make_account("a-003", "500")),
            (4, extract_date, *make_account("", "300")),
            (6, extract_date, *make_account("A-006", "50")),
            (6, extract_date, *make_account("A-006", "50")),
        ],
        "src_ledger": [
            make_posting(1, 1, "1999-12-31", "50", 1),
            make_posting(2, 1, "2019-01-01", "100", 1),
            make_posting(3, 1, "2019-01-15", "-30", 2),
            make_posting(4, 1, "2019-01-15", "-5", None),
            make_posting(5, 1, "2019-01-31", "20.005", 2),
            make_posting(6, 1, "2019-03-10", "0", 1),
            make_posting(7, 2, "2019-02-28", None, 1),
            make_posting(8, 2, "2019-03-05", "-40", 99),
            make_posting(9, 3, "2019-03-20", "-10", 2),
            make_posting(10, 99, "2019-03-01", "7", 1),
            make_posting(11, 3, "2019-03-25", "60", 1, posted_on="2019-04-02"),
            make_posting(12, 1, "2019-04-10", "-15", 2),
            make_posting(13, 1, "2019-04-20", "200", 1),
            make_posting(14, 3, "2019-04-30", "-1", 1),
            make_posting(15, 6, "2019-04-30", "25", 1),
            make_posting(16, 1, "2019-05-01", "9", 1),
        ],
    }


def make_customer_update(update_id, customer_id, changed_at, city=1, first_name="Ana"):
    """Build a customer update row whose attributes default to those of the tiny bank's customer."""
    attributes = first_name, "Client", "F", "C1", date(1980, 1, 1), "555-1", True, city
    return update_id, customer_id, datetime.fromisoformat(changed_at), *attributes


def make_edge_case_bank(seed):
    """Generate random bank data with many nulls, ties, duplicates, unknown ids and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_foreign_key(valid_ids):
        return choice(valid_ids) if rng.random() < 0.9 else choice([None, 9999])

    city_ids = range(1, 6)
    employee_ids = range(1, 7)
    customer_ids = range(-2, 18)
    location_ids = range(1, 11)
    account_ids = [*range(1, 30), 2**40]

    def make_customer():
        birth_date = choice(BIRTHDAYS)
        gender = choice(["F", "f", "M", " ", None])
        details = (
            choice(NATIONAL_IDS),
            birth_date,
            choice(PHONES),
            rng.random() < 0.8,
            sample_foreign_key(city_ids),
        )
        return choice(NAMES), choice(NAMES), gender, *details

    def make_account():
        details = choice(NUMBERS), choice(OVERDRAFTS)
        return (
            *details,
            sample_foreign_key(customer_ids),
            sample_foreign_key([1, 2]),
            sample_foreign_key(employee_ids),
        )

    def mutate_fields(old_row, new_row, rate):
        return tuple(
            new if rng.random() < rate else old
            for old, new in zip(old_row, new_row, strict=True)
        )

    customers = {customer_id: make_customer() for customer_id in customer_ids}
    accounts = {account_id: make_account() for account_id in account_ids}
    tables = {
        "src_city": [
            (n, choice(NAMES), choice(["North", "north", "South", None]), Decimal(n))
            for n in city_ids
        ],
        "src_currency": [
            (1, "007", "Crown", "C ", None),
            (2, "007", None, None, "X"),
            (3, None, None, None, None),
        ],
        "src_location_type": list(
            enumerate(["ATM", "ATM", "atm", "ATM ", None, "Branch"])
        ),
        "src_location": list(
            zip(location_ids, [0, 0, 1, 2, 3, 4, 5, None, 77, 1], strict=True)
        ),
        "src_employee": [
            (
                n,
                "E",
                choice(NAMES),
                None,
                choice(TITLES),
                None,
                "S",
                "F",
                None,
                sample_foreign_key(city_ids),
            )
            for n in [*employee_ids, 50, 51]
        ],
        "src_customer": [(customer_id, *row) for customer_id, row in customers.items()],
        "src_account": [(account_id, *row) for account_id, row in accounts.items()],
        "src_account_extract": [],
        "src_customer_update": [],
    }
    for day_index, workday in enumerate(WORKDAYS):
        accounts[100 + day_index] = make_account()
        for account_id in accounts:
            accounts[account_id] = mutate_fields(
                accounts[account_id], make_account(), 0.25
            )
            num_copies = choice([0, 1, 1, 1, 1, 1, 2])
            tables["src_account_extract"] += [
                (account_id, workday, *accounts[account_id])
            ] * num_copies
    for update_id in range(150):
        customer_id = choice([*customer_ids, 1, 1, 1, 200, 9999])
        updated_customer = mutate_fields(
            customers.get(customer_id) or make_customer(), make_customer(), 0.3
        )
        customers[customer_id] = updated_customer
        date_parts = 2019, choice([4, 5, 6]), choice([1, 2, 15, 30])
        changed_at = datetime(*date_parts, choice([0, 23]), choice([0, 59]))
        update = (
            update_id,
            customer_id,
            changed_at,
            *mutate_fields(updated_customer, [None] * 8, 0.05),
        )
        tables["src_customer_update"] += [update] * choice([1, 1, 1, 2])
    tables["src_ledger"] = _make_edge_case_ledger(
        rng, [*accounts, *[1] * 15], location_ids, sample_foreign_key
    )
    tables["src_ledger_line"] = _make_edge_case_lines(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_edge_case_ledger(rng, accounts, locations, sample_foreign_key):
    choice, rows = rng.choice, []
    while len(rows) < 2500:
        account_id = sample_foreign_key(accounts)
        posted_on = date(2019, 6, 30) - timedelta(
            days=rng.randrange(choice([100, 600]))
        )
        posted_on = choice(
            [posted_on] * 8 + [date(2018, 11, 4), date(2019, 3, 31), date(2019, 4, 15)]
        )
        posted_at = datetime.combine(
            posted_on, choice([time(0), time(9, 55), time(23, 50), time.max])
        )
        for _ in range(choice([1, 1, 1, 2, 5])):
            shifted_date = posted_at.date() - timedelta(
                days=choice([-20, -1, 1, 7, 8, 31, 32, 100])
            )
            edge_date = date.fromisoformat(choice(EDGE_DATES))
            transaction_date = choice(
                [posted_at.date()] * 9 + [shifted_date, shifted_date, edge_date, None]
            )
            amount = (
                Decimal(choice(AMOUNTS))
                if account_id != 2 and rng.random() < 0.95
                else None
            )
            rows.append(
                (
                    account_id,
                    transaction_date,
                    amount,
                    sample_foreign_key([*locations, 1, 1, 1, 3]),
                    posted_at,
                )
            )
            posted_at += timedelta(seconds=choice([0, 60, 600, 600, 600.000001]))
    posting_ids = rng.sample(range(1, 4000), len(rows))
    return [
        (posting_id, *row) for posting_id, row in zip(posting_ids, rows, strict=True)
    ]


def _make_edge_case_lines(rng):
    choice = rng.choice

    def make_field(valid_values, invalid_values):
        return choice(["{}", "{}", " {} "]).format(
            choice(valid_values if rng.random() < 0.9 else invalid_values)
        )

    invalid_ids = ["-1", "1.0", "١٢", "1" * 19, "7\n", "\t7"]
    valid_dates = [
        "",
        "2019-07-04",
        "20190704",
        "02/29/2020",
        "0001-01-01",
        "1582-10-10",
        "99991231",
    ]
    invalid_dates = [
        "2019-02-29",
        "0000-01-01",
        "2019-7-4",
        "13/01/2019",
        "2019-07-04 10:15:00",
    ]
    valid_amounts = [
        "",
        "-0",
        "12",
        "-0.0000005",
        "1.00000049999",
        "999999999999.9999994",
        "1".zfill(51),
    ]
    invalid_amounts = [
        "999999999999.9999995",
        "1" * 60,
        "+1",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "--1",
    ]

    def make_line():
        valid_ids = [rng.randrange(3950, 4080), f"00{rng.randrange(3950, 4080)}"]
        fields = [
            make_field(valid_ids, [*invalid_ids, ""]),
            make_field(["", 1, "9" * 18], invalid_ids),
            make_field(valid_dates, invalid_dates),
            make_field(valid_amounts, invalid_amounts),
            make_field(["", 2], invalid_ids),
        ]
        # Clear the account id, since the maximum posting amount would overflow its monthly total.
        if "999999999999." in fields[3] and fields[1].strip() == "1":
            fields[1] = ""
        line = ",".join(fields)
        return choice(
            [line] * 30 + [None, "", "  ", " id ,x", ",,,,", line + ",", f'"{line}"']
        )

    return [
        (line_id, f"postings_{line_id // 100}.csv", make_line())
        for line_id in range(400)
    ]
