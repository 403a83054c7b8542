"""Customer rules: row validation and slowly changing dimension (SCD) tracking."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerstar.operators.changes import last_per_group
from ledgerstar.operators.constraints import column_problems
from ledgerstar.operators.history import HistoryRules
from ledgerstar.operators.joins import lookup

CUSTOMER_COLUMNS = """
    first_name varchar(100) NOT NULL, last_name varchar(100) NOT NULL, gender varchar(1),
    national_id_number varchar(15), date_of_birth date, phone_number varchar(20),
    is_active boolean NOT NULL, city_id bigint"""

# Updates are ordered by event time; arrival order only breaks ties.
EDIT_ORDER = ("changed_at", "update_id")

CUSTOMER_HISTORY = HistoryRules(
    natural_key="customer_id",
    surrogate_key="customer_key",
    overwritten={"first_name": "''", "last_name": "''", "phone_number": "''"},
    versioned={"city_id": None, "is_active": None},
    carried=(
        "gender",
        "national_id_number",
        "date_of_birth",
        "city_name",
        "region",
        "population",
    ),
)
# The nightly merge brings the whole row up to date.
NIGHTLY_CUSTOMER_HISTORY = replace(
    CUSTOMER_HISTORY,
    overwritten=dict.fromkeys(
        [
            "first_name",
            "last_name",
            "phone_number",
            "gender",
            "national_id_number",
            "date_of_birth",
        ]
    ),
    carried=("city_name", "region", "population"),
)


def with_city(people: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_name``, ``region`` and ``population``; null for a null or unknown city."""
    city_attributes = cities.selectExpr(
        "id AS city_id", "name AS city_name", "region", "population"
    )
    return lookup(people, city_attributes, "city_id")


def with_validation_errors(updates: DataFrame) -> DataFrame:
    """Add ``problems``, listing the column constraints an update violates (empty if valid)."""
    return updates.withColumn(
        "problems", column_problems(StructType.fromDDL(CUSTOMER_COLUMNS))
    )


def get_daily_changes(updates: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the latest update per customer and day, as change records for ``CUSTOMER_HISTORY``."""
    dated_updates = updates.selectExpr("*", "CAST(changed_at AS date) AS valid_from")
    latest_per_day = last_per_group(
        dated_updates, ["customer_id", "valid_from"], EDIT_ORDER
    )
    return with_city(latest_per_day, cities).withColumnRenamed(
        "changed_at", "modified_date"
    )
