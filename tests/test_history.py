"""Test slowly changing dimension (SCD) merges against a sequential reference implementation."""

import random
from datetime import date, datetime

import pytest

from ledgerstar.operators.history import (
    HistoryRules,
    apply_changes,
    history_violations,
    versions_on,
)
from ledgerstar.session import create_small_dataframe
from tests.support import to_sorted_tuples

OPEN_END_DATE = date.max
RULES = HistoryRules(
    "id",
    "key",
    versioned={"cap": "0", "city": None},
    overwritten={"name": "''"},
    carried=("note",),
)
CHANGE_SCHEMA = """id long, name string, cap int, city int, note int,
            valid_from date, modified_date timestamp_ntz"""
FIELDS = ["id", "name", "cap", "city", "note", "valid_from", "modified_date"]


def april(day):
    return date(2019, 4, day)


def merge_sequentially(existing_rows, changes):
    versions = [
        {**row, "valid_to": OPEN_END_DATE, "is_changed": False} for row in existing_rows
    ]
    for change in sorted(changes, key=lambda change: change["valid_from"]):
        current = [
            v
            for v in versions
            if v["id"] == change["id"] and v["valid_to"] == OPEN_END_DATE
        ]
        audit_fields = {"modified_date": change["modified_date"], "is_changed": True}
        if current:
            (version,) = current
            if version["valid_from"] > change["valid_from"]:
                continue
            if (version["name"] or "") != (change["name"] or ""):
                version.update(audit_fields, name=change["name"])
            if (version["cap"] or 0, version["city"]) == (
                change["cap"] or 0,
                change["city"],
            ):
                continue
            version.update(audit_fields, valid_to=change["valid_from"])
        versions.append(
            {**change, **audit_fields, "key": None, "valid_to": OPEN_END_DATE}
        )
    return versions


def test_batch_merge_matches_sequential_merge(spark):
    rng = random.Random(3)
    choice = rng.choice

    def make_row(member_id, day, modified_at):
        values = (
            choice([None, "", "a", "A"]),
            choice([None, 0, 0, 5]),
            choice([None, 1, 1, 1, 1]),
            day,
        )
        return dict(
            zip(FIELDS, (member_id, *values, april(day), modified_at), strict=True)
        )

    existing_rows = [
        {**make_row(member_id, choice([1, 1, 4]), None), "key": -member_id}
        for member_id in range(300)
    ]
    changes = [
        make_row(member_id, day, datetime(2019, 4, day, 23))
        for member_id in range(50, 400)
        for day in rng.sample(range(2, 10), rng.randrange(7))
    ]
    merged_df = apply_changes(
        create_small_dataframe(
            spark,
            [tuple(r.values()) for r in existing_rows],
            f"{CHANGE_SCHEMA}, key long",
        ),
        create_small_dataframe(
            spark, [tuple(r.values()) for r in changes], CHANGE_SCHEMA
        ),
        RULES,
    )
    columns = [*FIELDS, "key", "valid_to", "is_changed"]
    expected = [
        tuple(v[name] for name in columns)
        for v in merge_sequentially(existing_rows, changes)
    ]
    assert sorted(to_sorted_tuples(merged_df.select(*columns)), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    ("intervals", "fault"),
    [
        ([(1, 5), (5, 5), (5, None)], None),
        ([(1, 5)], "no open version"),
        ([(1, None), (5, None)], "open version is not the last"),
        ([(1, 6), (5, None)], "versions overlap"),
        ([(1, 4), (5, None)], "gap between versions"),
        ([(5, 4), (6, None)], "invalid interval"),
    ],
)
def test_detects_validity_interval_violations(spark, intervals, fault):
    rows = [
        (key, 9, april(start), april(end) if end else OPEN_END_DATE)
        for key, (start, end) in enumerate(intervals)
    ]
    dimension_df = create_small_dataframe(
        spark, rows, "key long, id long, valid_from date, valid_to date"
    )
    assert to_sorted_tuples(history_violations(dimension_df, RULES)) == (
        [(fault, "9")] if fault else []
    )


@pytest.mark.parametrize(
    ("day", "keys"),
    [
        (april(1), []),
        (april(4), [1]),
        (april(5), [3]),
        (OPEN_END_DATE, [3]),
        (None, [3]),
    ],
)
def test_valid_to_is_exclusive_for_closed_versions(spark, day, keys):
    rows = [
        (1, april(2), april(5)),
        (2, april(5), april(5)),
        (3, april(5), OPEN_END_DATE),
    ]
    dimension_df = create_small_dataframe(
        spark, rows, "key long, valid_from date, valid_to date"
    )
    assert [row.key for row in versions_on(dimension_df, day).collect()] == keys
