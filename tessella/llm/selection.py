"""Pick the rows that a written table of ids names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_IDS = 2_000_000
"""So many ids or pairs, 16 to 32 MB, are sent to all executors at most; more are joined by a shuffle."""


def small(table: DataFrame) -> DataFrame:
    """A written table of ids or id pairs, marked to be sent to all executors if it is short."""
    return F.broadcast(table) if table.count() <= BROADCAST_IDS else table


def named(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """Rows whose id is in ``ids``, a written table.  The texts of other rows are not shuffled
    unless ``ids`` is long."""
    return rows.join(small(ids), column, "left_semi")
