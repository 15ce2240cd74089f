"""Position snapshots: deduplication, point-in-time snapshot choice, holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.asof import asof_lookup

POSITION_COLUMNS = ["snapshot_ts", "account", "ticket", "symbol", "type", "volume", "profit",
                    "comment", "magic"]


def distinct_positions(positions: DataFrame) -> DataFrame:
    """Positions with exact repeats of a ``(snapshot_ts, ticket)`` row counted once."""
    return positions.select(*POSITION_COLUMNS).dropDuplicates(["snapshot_ts", "ticket"])


def snapshot_at(probes: DataFrame, positions: DataFrame, probe_time: str) -> DataFrame:
    """The newest snapshot time ``<= probe_time`` over the whole positions table.

    Both sides are reduced to distinct times first (hourly snapshots, bar
    closes), so the single ordered window runs over a small table.
    Returns ``probe_time, snapshot_ts``.
    """
    snaps = positions.select("snapshot_ts").distinct()
    return asof_lookup(probes, snaps, [], probe_time, "snapshot_ts", ["snapshot_ts"], "backward",
                       inclusive=True)


def holdings(positions: DataFrame, magic: int | None = None) -> DataFrame:
    """Distinct ``(snapshot_ts, symbol, magic)`` held in each snapshot."""
    p = positions.select("snapshot_ts", "symbol", "magic")
    if magic is not None:
        p = p.filter(F.col("magic") == magic)
    return p.distinct()
