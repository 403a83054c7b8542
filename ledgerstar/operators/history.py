"""Slowly changing dimensions: overwritten (Type 1) and versioned (Type 2) attributes.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Versions are never
deleted, because facts reference them. A version invalidated by a correction gets an empty interval.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from ledgerstar.operators.changes import update_where
from ledgerstar.operators.constraints import primary_key_violations

BEGINNING_OF_TIME = "DATE'1753-01-01'"
END_OF_TIME = "DATE'9999-12-31'"
IS_OPEN = f"valid_to = {END_OF_TIME}"
WAS_VALID = "valid_from < valid_to"
HISTORY_COLUMNS = "valid_from date, valid_to date, modified_date timestamp_ntz"


@dataclass(frozen=True)
class HistoryRules:
    """SCD configuration for a dimension.

    ``versioned`` and ``overwritten`` map each attribute to the SQL literal that replaces null in
    comparisons, or to None if null equals only null. ``carried`` attributes are not compared;
    a version keeps the values it was created with.
    """

    natural_key: str
    surrogate_key: str
    versioned: Mapping[str, str | None]
    overwritten: Mapping[str, str | None] = field(default_factory=dict)
    carried: tuple[str, ...] = ()

    @property
    def attributes(self) -> list[str]:
        """All attribute columns in a change record."""
        return [*self.overwritten, *self.versioned, *self.carried]

    def differs(self, attribute: str, old: str, new: str) -> str:
        """Return a null-safe SQL predicate testing whether two values of an attribute differ."""
        default = {**self.overwritten, **self.versioned}[attribute] or "NULL"
        return (
            f"(coalesce({old}, {default}) IS DISTINCT FROM coalesce({new}, {default}))"
        )

    @property
    def has_blank(self) -> str:
        """SQL testing if any Type 1 attribute with a null replacement is null or equal to it."""
        columns = [name for name, default in self.overwritten.items() if default]
        return _any_sql([f"NOT {self.differs(name, name, 'NULL')}" for name in columns])


def with_open_history(members: DataFrame) -> DataFrame:
    """Add the history columns, giving each row an unbounded validity interval."""
    return members.selectExpr(
        "*",
        f"{BEGINNING_OF_TIME} AS valid_from",
        f"{END_OF_TIME} AS valid_to",
        "CAST(NULL AS timestamp_ntz) AS modified_date",
    )


def fill_missing_history(dimension: DataFrame) -> DataFrame:
    """Backfill missing validity intervals as unbounded, leaving existing ones unchanged."""
    interval = {"valid_from": BEGINNING_OF_TIME, "valid_to": END_OF_TIME}
    return update_where(dimension, "valid_from IS NULL", interval)


def valid_on(day: str) -> str:
    """Return a SQL predicate testing whether a version is valid on the date expression ``day``."""
    return f"valid_from <= {day} AND ({day} < valid_to OR {IS_OPEN})"


def versions_on(dimension: DataFrame, day: date | None) -> DataFrame:
    """Return each member's version as of ``day``, or its open version if ``day`` is None.

    A dimension without history columns is returned unchanged.
    """
    if "valid_to" not in dimension.columns:
        return dimension
    return dimension.filter(IS_OPEN if day is None else valid_on(f"DATE'{day}'"))


def backdate_first_versions(dimension: DataFrame, natural_key: str) -> DataFrame:
    """Drop never-valid versions and backdate each member's first to ``BEGINNING_OF_TIME``."""
    if "valid_to" not in dimension.columns:
        return with_open_history(dimension)
    is_first = f"valid_from = min(valid_from) OVER (PARTITION BY {natural_key})"
    return update_where(
        dimension.filter(WAS_VALID), is_first, {"valid_from": BEGINNING_OF_TIME}
    )


def detect_changes(
    old_df: DataFrame, new_df: DataFrame, rules: HistoryRules
) -> DataFrame:
    """Compare two snapshots, each with one row per member, and return the members that differ.

    The ``old`` and ``new`` structs are null where that snapshot lacks the member. For members in
    both, ``overwrites`` and ``versions`` flag Type 1 and Type 2 changes respectively.
    """
    key = rules.natural_key
    attributes_struct = f"struct({', '.join(rules.attributes)})"

    def any_changed_sql(attributes: Mapping[str, str | None]) -> str:
        return _any_sql(
            [rules.differs(name, f"old.{name}", f"new.{name}") for name in attributes]
        )

    return (
        old_df.selectExpr(key, f"{attributes_struct} AS old")
        .join(new_df.selectExpr(key, f"{attributes_struct} AS new"), key, "full")
        .selectExpr(
            "*",
            f"{any_changed_sql(rules.overwritten)} AS overwrites",
            f"{any_changed_sql(rules.versioned)} AS versions",
        )
        .filter("old IS NULL OR new IS NULL OR overwrites OR versions")
    )


def apply_changes(
    open_versions: DataFrame, changes: DataFrame, rules: HistoryRules
) -> DataFrame:
    """Apply any number of days of changes to the open versions, in a single shuffle.

    ``changes`` contains the natural key, the attributes, the effective date as ``valid_from``,
    and ``modified_date``. One row per member and day is expected, which bounds each window
    partition by the number of days; a member with duplicates is flagged ``is_ambiguous``. The
    result is equivalent to merging each day in order:

    * a Type 1 change overwrites the attribute in the open version;
    * a Type 2 change then closes that version and opens a new one;
    * a new member gets its first version;
    * a change dated before the start of the member's open version is skipped.

    Returns the existing versions and the new ones, which have a null surrogate key. ``is_changed``
    flags the rows that must be written, and ``is_new_member`` flags a new member's first version.
    """
    states = _forward_fill_versions(
        _flag_changes(_build_timeline(open_versions, changes, rules), rules), rules
    )
    # A version's last row holds its final state, except for Type 1 updates in the closing change.
    return states.filter("_next IS NULL OR _next._opens").selectExpr(
        rules.natural_key,
        *[
            f"IF(_next._overwrites_{n}, _next.{n}, _held_{n}.{n}) AS {n}"
            for n in rules.overwritten
        ],
        "_opened.*",
        f"coalesce(_next.valid_from, {END_OF_TIME}) AS valid_to",
        "IF(_next IS NULL, _touched.modified_date, _next.modified_date) AS modified_date",
        "_next IS NOT NULL OR _touched._is_change AS is_changed",
        "is_ambiguous",
    )


def history_violations(dimension: DataFrame, rules: HistoryRules) -> DataFrame:
    """Return ``(rule, value)`` rows for duplicate surrogate keys and invalid version histories.

    Each member's intervals must have no overlaps or gaps, and only the last one must be open.
    Empty intervals are allowed anywhere.
    """
    partition_by = f"PARTITION BY {rules.natural_key}"
    is_empty = f"(valid_from = valid_to AND NOT {IS_OPEN})"
    next_valid_from = f"lead(IF({is_empty}, NULL, valid_from)) IGNORE NULLS"
    violation = f"""CASE WHEN (valid_from <= valid_to) IS NOT TRUE THEN 'invalid interval'
                     WHEN {is_empty} THEN IF(_all_empty, 'no open version', NULL)
                     WHEN _next_from IS NULL THEN IF({IS_OPEN}, NULL, 'no open version')
                     WHEN {IS_OPEN} THEN 'open version is not the last'
                     WHEN valid_to > _next_from THEN 'versions overlap'
                     WHEN valid_to < _next_from THEN 'gap between versions' END"""
    interval_violations = (
        dimension.selectExpr(
            "*",
            f"{next_valid_from} OVER ({partition_by} ORDER BY valid_from, valid_to) AS _next_from",
            f"bool_and({is_empty}) OVER ({partition_by}) AS _all_empty",
        )
        .selectExpr(
            f"{violation} AS rule", f"CAST({rules.natural_key} AS string) AS value"
        )
        .filter("rule IS NOT NULL")
    )
    return interval_violations.union(
        primary_key_violations(dimension, [rules.surrogate_key])
    )


def _build_timeline(
    open_versions: DataFrame, changes: DataFrame, rules: HistoryRules
) -> DataFrame:
    """Union each member's open version with the changes effective on or after its start date."""
    columns = [rules.natural_key, *rules.attributes, "valid_from", "modified_date"]
    existing = open_versions.selectExpr(
        *columns, rules.surrogate_key, "false AS _is_change"
    )
    incoming = changes.selectExpr(
        *columns, f"NULL AS {rules.surrogate_key}", "true AS _is_change"
    )
    return (
        existing.union(incoming)
        .selectExpr("*", f"first(valid_from) {_cumulative_window(rules)} AS _start")
        .filter("valid_from >= _start")
    )


def _flag_changes(timeline: DataFrame, rules: HistoryRules) -> DataFrame:
    """Flag new versions with ``_opens`` and Type 1 changes with ``_overwrites_<attribute>``.

    Comparing with the previous row is equivalent to comparing with the stored version, because
    that row either became the stored value or compared equal to it.
    """

    def changed_sql(name: str) -> str:
        return rules.differs(name, f"lag({name}) {_timeline_window(rules)}", name)

    return timeline.selectExpr(
        "*",
        f"row_number() {_timeline_window(rules)} = 1 AS _is_first",
        f"lag(IF(_is_change, valid_from, NULL)) {_timeline_window(rules)} <=> valid_from AS _is_repeat",
        f"{_any_sql([changed_sql(name) for name in rules.versioned])} AS _versions",
        *[f"{changed_sql(name)} AS _overwrites_{name}" for name in rules.overwritten],
    ).selectExpr(
        "*",
        "_is_first OR _versions AS _opens",
        "_is_first AND _is_change AS is_new_member",
    )


def _forward_fill_versions(flagged_df: DataFrame, rules: HistoryRules) -> DataFrame:
    """Compute the open version's state after each row, and add the following row as ``_next``.

    Values are wrapped in structs so that nulls are forward-filled like any other value.
    """

    def ffill_sql(columns: list[str], condition: str) -> str:
        value = f"CASE WHEN {condition} THEN struct({', '.join(columns)}) END"
        return f"last({value}) IGNORE NULLS {_cumulative_window(rules)}"

    version_cols = [
        rules.surrogate_key,
        *rules.versioned,
        *rules.carried,
        "valid_from",
        "is_new_member",
    ]
    overwrite_flags = [f"_overwrites_{name}" for name in rules.overwritten]
    next_cols = ", ".join(
        ["_opens", "valid_from", "modified_date", *rules.overwritten, *overwrite_flags]
    )
    return flagged_df.selectExpr(
        rules.natural_key,
        f"{ffill_sql(version_cols, '_opens')} AS _opened",
        f"{ffill_sql(['modified_date', '_is_change'], _any_sql(['_opens', *overwrite_flags]))} AS _touched",
        *[
            f"{ffill_sql([n], f'_opens OR _overwrites_{n}')} AS _held_{n}"
            for n in rules.overwritten
        ],
        f"bool_or(_is_repeat) {_cumulative_window(rules)} AS is_ambiguous",
        f"lead(struct({next_cols})) {_timeline_window(rules)} AS _next",
    )


def _timeline_window(rules: HistoryRules, frame: str = "") -> str:
    return f"OVER (PARTITION BY {rules.natural_key} ORDER BY _is_change, valid_from {frame})"


def _cumulative_window(rules: HistoryRules) -> str:
    return _timeline_window(rules, "ROWS UNBOUNDED PRECEDING")


def _any_sql(conditions: list[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"
