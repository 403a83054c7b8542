"""Posting files: lines of ``id,account_id,transaction_date,amount,location_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("id", "account_id", "transaction_date", "amount", "location_id")

# Valid field formats. Anchoring with \A and \z rejects a trailing newline, which $ would accept.
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE_PATTERN = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
_US_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
# Captures the sign, up to 12 integer digits, and the 7 decimals needed to round to decimal(18,6).
_AMOUNT_PATTERN = r"\A(-?)0*([0-9]{1,12})(?:(\.[0-9]{1,7}+)[0-9]*+)?\z"


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding a ``status`` column and the five typed fields.

    The status is the first match among 'blank', 'header', 'bad_field_count', 'bad_id',
    'bad_date', 'bad_amount' and 'ok'. The fields are null unless it is 'ok'. Quotes are treated as
    literal characters, surrounding spaces are trimmed, and every field except ``id`` may be empty.
    Malformed input never fails the job.
    """
    split_df = lines.selectExpr("*", "split(raw_line, ',') AS _fields")
    trimmed_df = split_df.selectExpr(
        "*",
        *[
            f"nullif(trim(get(_fields, {i})), '') AS _text_{name}"
            for i, name in enumerate(FIELDS)
        ],
    )
    parsers = (_parse_id, _parse_id, _parse_date, _parse_amount, _parse_id)
    typed_df = trimmed_df.withColumns(
        {
            name: parse(F.col(f"_text_{name}"))
            for name, parse in zip(FIELDS, parsers, strict=True)
        }
    )

    def is_malformed(name: str) -> str:
        return f"(_text_{name} IS NOT NULL AND {name} IS NULL)"

    status_expr = f"""
        CASE WHEN coalesce(trim(raw_line), '') = '' THEN 'blank'
             WHEN _text_id = 'id' THEN 'header'
             WHEN size(_fields) <> {len(FIELDS)} THEN 'bad_field_count'
             WHEN id IS NULL OR {is_malformed("account_id")} OR {is_malformed("location_id")}
                 THEN 'bad_id'
             WHEN {is_malformed("transaction_date")} THEN 'bad_date'
             WHEN {is_malformed("amount")} THEN 'bad_amount'
             ELSE 'ok' END"""
    return typed_df.selectExpr("*", f"{status_expr} AS status").selectExpr(
        *lines.columns,
        "status",
        *[f"IF(status = 'ok', {n}, NULL) AS {n}" for n in FIELDS],
    )


def _parse_id(text: Column) -> Column:
    return F.when(text.rlike(_ID_PATTERN), text.try_cast("bigint"))


def _parse_date(text: Column) -> Column:
    iso_text = F.regexp_replace(
        F.regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
        _US_DATE_PATTERN,
        "$3-$1-$2",
    )
    return F.regexp_extract(iso_text, _ISO_DATE_PATTERN, 0).try_cast("date")


def _parse_amount(text: Column) -> Column:
    truncated = F.regexp_replace(text, _AMOUNT_PATTERN, "$1$2$3")
    return F.when(text.rlike(_AMOUNT_PATTERN), truncated.try_cast("decimal(18,6)"))
