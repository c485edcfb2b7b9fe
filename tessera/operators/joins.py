"""Join helpers that broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for an explicitly broadcast side. Rows of the sides we broadcast are a
# few short strings, so this stays far below the executor memory of any cluster.
BROADCAST_ROW_LIMIT = 200_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs as its own small job (``limit(max_rows + 1)`` stops early). Above the
    bound the frame is returned unmarked and Catalyst/AQE choose a shuffle join.
    """
    measured = small.limit(max_rows + 1).count()
    return F.broadcast(small) if measured <= max_rows else small
