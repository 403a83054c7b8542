"""Transaction channel lookups. A posting's channel is the name of its location type."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerstar.operators.joins import lookup
from ledgerstar.sources.tables import BankSources

# Exact match, including case and whitespace: 'atm', 'ATM ' and 'Shared ATM' are other channels.
IS_ATM_CHANNEL = "channel <=> 'ATM'"


def get_atm_locations(sources: BankSources) -> DataFrame:
    """Return the ``location_id`` of every ATM."""
    atm_types = _select_channels(sources).filter(IS_ATM_CHANNEL)
    atms = lookup(
        _select_locations(sources), atm_types, "location_type_id", "left_semi"
    )
    return atms.select("location_id")


def get_location_channels(sources: BankSources) -> DataFrame:
    """Return ``location_id`` and ``channel`` for locations with a known type."""
    location_channels = lookup(
        _select_locations(sources),
        _select_channels(sources),
        "location_type_id",
        "inner",
    )
    return location_channels.select("location_id", "channel")


def with_channel(postings: DataFrame, sources: BankSources) -> DataFrame:
    """Add ``channel``, which is null if the location or its type is null or unknown."""
    postings_with_type = lookup(
        postings, _select_locations(sources), "location_id", spread_by="id"
    )
    enriched = lookup(
        postings_with_type,
        _select_channels(sources),
        "location_type_id",
        spread_by="id",
    )
    return enriched.drop("location_type_id")


def with_atm_flag(postings: DataFrame, sources: BankSources) -> DataFrame:
    """Add ``is_atm``, which is never null."""
    atms = get_atm_locations(sources).selectExpr("location_id", "true AS _at_atm")
    # A brought-forward balance row summarizes many postings and has an account_id but no id.
    flagged = lookup(postings, atms, "location_id", spread_by=["id", "account_id"])
    return flagged.selectExpr(*postings.columns, "_at_atm IS NOT NULL AS is_atm")


def atm_withdrawals(postings: DataFrame, sources: BankSources) -> DataFrame:
    """Return the postings with a negative amount at an ATM."""
    outflows = postings.filter("amount < 0")
    return lookup(
        outflows, get_atm_locations(sources), "location_id", "left_semi", spread_by="id"
    )


def _select_locations(sources: BankSources) -> DataFrame:
    return sources.locations.selectExpr("id AS location_id", "location_type_id")


def _select_channels(sources: BankSources) -> DataFrame:
    return sources.location_types.selectExpr(
        "id AS location_type_id", "name AS channel"
    )
