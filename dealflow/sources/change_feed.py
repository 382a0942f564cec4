"""The deal change feed. Records can be late or duplicated, so arrival order is unreliable."""

from pyspark.sql import DataFrame

from dealflow.operators.latest import latest_per_key
from dealflow.sources.schemas import conform_to_schema

# Order a deal's versions by update time, using feed position as the tiebreaker.
VERSION_ORDER = ("updated_at", "update_id")


def latest_versions(updates: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each deal, projected to its key, ordering columns and ``columns`` if any are given."""
    projected = (
        updates.select("deal_id", *VERSION_ORDER, *columns) if columns else updates
    )
    return latest_per_key(projected, ["deal_id"], VERSION_ORDER)


def upsert_deals(deals: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``deals`` upserted with the latest version of each deal in ``updates``."""
    unchanged_deals = deals.join(
        updates.select("deal_id").distinct(), "deal_id", "left_anti"
    )
    return conform_to_schema(unchanged_deals, "deals").union(
        conform_to_schema(latest_versions(updates), "deals")
    )
