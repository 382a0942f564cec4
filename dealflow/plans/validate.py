"""Warehouse validation to detect drift in the data, storage or report logic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dealflow.domain import SNAPSHOT_TIME
from dealflow.functions.dates import DateOrDatetime
from dealflow.quality.fingerprints import reconcile_fingerprints
from dealflow.sources.tables import replace_warehouse


def validate_warehouse(
    accounts: DataFrame,
    deals: DataFrame,
    target: str,
    expected: Mapping[str, str | None],
    as_of: DateOrDatetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Reload both tables into ``target``, run the four reports on that copy and check its fingerprints.

    Returns ``(label, actual, expected, passed)`` for all twelve fingerprints, even if some fail.
    """
    return reconcile_fingerprints(
        *replace_warehouse(accounts, deals, target), expected, as_of
    )
