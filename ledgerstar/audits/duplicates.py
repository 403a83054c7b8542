"""Entity resolution for duplicate customer registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.functions.columns import named_exprs
from ledgerstar.operators.components import connected_components
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.tables import open_sources


def group_registrations(customers: DataFrame) -> DataFrame:
    """Return each customer's ``person_id`` (the smallest id in its cluster) and the cluster size.

    Registrations match on national id or on the digits of the phone number. Values with no digit
    from 1 to 9, such as 'n/a' or all zeros, are treated as placeholders and never match.
    """
    identifiers = customers.selectExpr(
        "id",
        """explode(array('national id ' || national_id_number,
                         'phone ' || regexp_replace(phone_number, '[^0-9]', ''))) AS identifier""",
    ).filter("identifier RLIKE '[1-9]'")
    # An edge to the smallest id per identifier connects all matches without generating every pair.
    min_ids = identifiers.groupBy("identifier").agg(*named_exprs(first_id="min(id)"))
    edges = lookup(identifiers, min_ids, "identifier").select("id", "first_id")

    duplicates = connected_components(edges).toDF("customer_id", "person_id")
    duplicate_counts = duplicates.groupBy("person_id").agg(
        *named_exprs(repeats="count(*)")
    )
    resolved_customers = (
        customers.selectExpr("id AS customer_id")
        .join(duplicates, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(person_id, customer_id) AS person_id")
    )
    return lookup(
        resolved_customers, duplicate_counts, "person_id", skew_from=duplicates
    ).selectExpr(
        "customer_id", "person_id", "coalesce(repeats, 0) + 1 AS registrations"
    )


def resolve_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group registrations that belong to the same person, following matches transitively."""
    return group_registrations(open_sources(spark, source_dir).customers)
