"""Source readers, the line parser and delimited files. The broken text is made up for the tests."""

import csv
from datetime import date
from decimal import Decimal

from ledgerstar.session import create_small_dataframe
from ledgerstar.sources.delimited import read_delimited, write_delimited
from ledgerstar.sources.ledger_lines import parse_ledger_lines
from ledgerstar.sources.tables import open_source_database
from tests.support import to_sorted_tuples

JULY_4 = date(2019, 7, 4)
MAX_AMOUNT = Decimal("999999999999.999999")
VALID_LINES = {
    "1,2,2019-07-04,-3.5,4": (1, 2, JULY_4, Decimal("-3.5"), 4),
    " 007 ,, 20190704 , , ": (7, None, JULY_4, None, None),
    "1,,07/04/2019,-0.0000005,": (1, None, JULY_4, Decimal("-0.000001"), None),
    f"1,,0001-01-01,{'0' * 99}1.0000004{'9' * 99},": (
        1,
        None,
        date.min,
        Decimal(1),
        None,
    ),
    f"{'9' * 18},,,999999999999.9999994,": (10**18 - 1, None, None, MAX_AMOUNT, None),
}
REJECTED_LINES_BY_STATUS = {
    "blank": [None, "", "   "],
    "header": ["id,account_id,transaction_date,amount,location_id", " id "],
    "bad_field_count": ["\t", "1;2;3;4;5", "1,2,2019-07-04,3,50,4", "x" * 5000],
    "bad_id": [
        ",,,,",
        "ID,,,,",
        '"1",,,,',
        "١,,,,",
        f"{'1' * 19},,,,",
        "1,-2,bad,,",
        "1,,,,4\n",
    ],
    "bad_date": [
        "1,,2019-02-29,bad,",
        "1,,0000-01-01,,",
        "1,,2019-7-4,,",
        "1,,31/12/2019,,",
    ],
    "bad_amount": [
        f"1,,,{text}," for text in (f"{MAX_AMOUNT}5", "1" * 60, "+1", "1e3", ".5", "5.")
    ],
}


def parse(spark, lines):
    parsed_df = parse_ledger_lines(
        create_small_dataframe(spark, [(line,) for line in lines], "raw_line string")
    )
    return {line: tuple(fields) for line, *fields in to_sorted_tuples(parsed_df)}


def test_parses_valid_lines(spark):
    assert parse(spark, VALID_LINES) == {
        line: ("ok", *fields) for line, fields in VALID_LINES.items()
    }


def test_rejected_lines_get_first_matching_status(spark):
    expected = {
        line: (status, *[None] * 5)
        for status, lines in REJECTED_LINES_BY_STATUS.items()
        for line in lines
    }
    assert parse(spark, expected) == expected


def test_delimited_text_round_trips_and_is_sorted(spark, tmp_path):
    values = [None, "", " ", " a ", "a,b", '"', '""', 'a"b', '"a"', "\\", '\\"']
    values += ["a\nb", "a\rb", "a\r\nb", "\n", "\r", "a\r"]
    values += ["\t", "#x", "\ufeffx", "a\x00b", "𠮷é ", "null", "x" * 70_000]
    rows = [(-i, text, text, 2018 + i % 2) for i, text in enumerate(values)]
    schema = "id long, middle string, last string"
    path = tmp_path / "export"
    write_delimited(
        create_small_dataframe(spark, rows, f"{schema}, year int"),
        str(path),
        "year",
        ["id"],
    )
    assert to_sorted_tuples(read_delimited(spark, str(path), schema)) == sorted(rows)
    assert sorted(folder.name for folder in path.glob("year=*")) == [
        "year=2018",
        "year=2019",
    ]
    for file in path.glob("*/*.csv"):
        with file.open(newline="", encoding="utf-8") as text:
            ids = [int(record["id"]) for record in csv.DictReader(text)]
        assert ids == sorted(ids)


def test_catalog_sources_are_cast_to_declared_schema(spark):
    spark.sql("CREATE DATABASE operations")
    source_df = spark.sql("SELECT 'ATM' AS Name, 2 AS ID, 0 AS other")
    source_df.write.saveAsTable("operations.src_location_type")
    actual_df = open_source_database(spark, "operations").location_types
    assert (actual_df.dtypes, to_sorted_tuples(actual_df)) == (
        [("id", "bigint"), ("name", "string")],
        [(2, "ATM")],
    )
