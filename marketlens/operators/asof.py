"""Point-in-time (as-of) lookups.

``DataFrame`` has no as-of join, and an inequality join is quadratic per key.
The lookup here is a union of probe rows and event rows, ordered by time in
one window per key, where each probe takes the last event seen so far
(``last(..., ignorenulls=True)``). The event payload travels as one struct, so
fields of different events never mix, and ties are broken explicitly.

Callers first reduce their probes to distinct ``(key, time)`` pairs, run the
lookup on that small table and equi-join the answer back, so the sort never
sees the wide fact rows. The window is partitioned by key and day; a probe
with nothing earlier in its day is answered from the nearest earlier day
that has events, so no partition grows with the length of the history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Default time bucket of a lookup: probes are resolved inside their (key, day).
BUCKET_SECONDS = 86_400


def _window_lookup(pr: DataFrame, ev: DataFrame, keys: list[str], direction: str, inclusive: bool) -> DataFrame:
    """Ordered-window lookup on normalised frames.

    ``pr`` holds ``keys, _t``; ``ev`` holds ``keys, _t, _k`` (tie) and ``_v``
    (payload struct). Returns ``keys, _t, _found`` (the payload or NULL).
    """
    # events that qualify at equal time must sort before the probe
    ev_ord, pr_ord = (0, 1) if inclusive else (1, 0)
    e = ev.select(*keys, "_t", F.lit(ev_ord).alias("_o"), "_k", "_v")
    p = pr.select(*keys, "_t", F.lit(pr_ord).alias("_o"), F.lit(None).cast(ev.schema["_k"].dataType).alias("_k"),
                  F.lit(None).cast(ev.schema["_v"].dataType).alias("_v"))
    if direction == "backward":
        order = [F.col("_t").asc(), F.col("_o").asc(), F.col("_k").asc_nulls_first()]
    elif direction == "forward":
        order = [F.col("_t").desc(), F.col("_o").asc(), F.col("_k").desc_nulls_first()]
    else:
        raise ValueError("direction must be 'backward' or 'forward'")
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(*order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.last("_v", ignorenulls=True).over(w)
    return e.unionByName(p).withColumn("_found", found).filter(F.col("_o") == pr_ord).select(*keys, "_t", "_found")


def asof_lookup(probes: DataFrame, events: DataFrame, by: Sequence[str], probe_time: str,
                event_time: str | Column, payload: Sequence[str | Column],
                direction: str = "backward", inclusive: bool = True,
                tie: str | Column | None = None, prefix: str = "",
                bucket_seconds: int | None = BUCKET_SECONDS) -> DataFrame:
    """For each distinct ``(by, probe_time)`` of ``probes``, the matching event.

    ``backward``: the latest event with ``event_time <= probe_time`` (``<`` when
    not inclusive); ``forward``: the earliest with ``event_time >=`` (``>``).
    Among events at the same time the largest ``tie`` wins backward and the
    smallest forward. Returns ``by``, ``probe_time`` and the payload columns
    (prefixed), NULL where no event qualifies.

    With ``bucket_seconds`` the ordered window is partitioned by key and time
    bucket, so no partition holds more than one bucket of one key, however
    long the history or hot the key. A probe with no event in its own bucket
    takes the edge event (last backward, first forward) of the nearest bucket
    before (after) it, found by the same lookup over one row per key and bucket.
    """
    by = list(by)
    et = F.col(event_time) if isinstance(event_time, str) else event_time
    tie_col = F.lit(0) if tie is None else (F.col(tie) if isinstance(tie, str) else tie)
    pcols = [F.col(p) if isinstance(p, str) else p for p in payload]
    ev = events.select(*by, et.alias("_t"), tie_col.alias("_k"), F.struct(*pcols).alias("_v"))
    pr = probes.select(*by, F.col(probe_time).alias("_t")).distinct()
    names = ev.schema["_v"].dataType.names
    if bucket_seconds is None:
        res = _window_lookup(pr, ev, by, direction, inclusive)
    else:
        span = bucket_seconds * 1_000_000
        bucket = F.floor(F.unix_micros("_t") / span).cast("long")
        evb, prb = ev.withColumn("_b", bucket), pr.withColumn("_b", bucket)
        inner = _window_lookup(prb, evb, by + ["_b"], direction, inclusive)
        # one edge event per key and bucket: its last (backward) or first (forward)
        rank = F.struct("_t", "_k")
        pick = F.max_by if direction == "backward" else F.min_by
        edges = (evb.groupBy(*by, "_b").agg(pick(F.struct("_t", "_k", "_v"), rank).alias("_e"))
                 .select(*by, F.col("_b").alias("_t"), F.col("_e._k").alias("_k"), F.col("_e._v").alias("_v")))
        # every event of an earlier (later) bucket is strictly before (after) the probe's bucket
        carry = _window_lookup(prb.select(*by, F.col("_b").alias("_t")).distinct(), edges, by, direction,
                               inclusive=False).withColumnRenamed("_t", "_b").withColumnRenamed("_found", "_carry")
        res = (inner.join(carry, [*by, "_b"], "left")
               .select(*by, "_t", F.coalesce("_found", "_carry").alias("_found")))
    return res.select(*by, F.col("_t").alias(probe_time), *[F.col(f"_found.{n}").alias(prefix + n) for n in names])


def validity_ranges(events: DataFrame, by: Sequence[str], time: str, tie: str | None = None,
                    valid_to: str = "valid_to") -> DataFrame:
    """Adds ``valid_to``: the time of the key's next event (NULL for the newest)."""
    order = [time] + ([tie] if tie else [])
    return events.withColumn(valid_to, F.lead(time).over(Window.partitionBy(*by).orderBy(*order)))
