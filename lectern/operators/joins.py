"""Join helpers with an explicit, checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is replicated to every task; above it the join
# falls back to a shuffle join that Spark plans (and adaptive execution may
# still turn into a broadcast from measured sizes).
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only after proving it has at most
    ``max_rows`` rows. The check reads at most ``max_rows + 1`` rows, so it
    costs a bounded scan of the small side only."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
