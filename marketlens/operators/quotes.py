"""Quote lookups from clean ticks: latest quote, quote before or after a time.

Ticks are the bulk of the data, so they are never sorted for a lookup. They
are first reduced by a hash aggregate (with map-side partial aggregation, so
a hot symbol is combined before the shuffle) to the first and last tick of
each ``(symbol, minute)``. Lookups then run as-of over those minute rows.
This is exact for probe times on whole minutes, which bar closes (bar open
plus timeframe length) and hourly position snapshots are.

Minutes are closed on the left for "before t" and "at or after t" lookups and
on the right for "at or before t" and "after t", so ticks exactly at a probe
time fall on the correct side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import MICROS
from marketlens.operators.asof import asof_lookup

GRANULE_SECONDS = 60
QUOTE = ["ts", "seq", "bid", "ask"]


def minute_quotes(ticks: DataFrame, closed: str = "left", granule: int = GRANULE_SECONDS) -> DataFrame:
    """First and last tick (by ``ts, seq``) of each symbol and minute.

    ``closed='left'`` buckets ``[m, m + 1min)``; ``'right'`` buckets ``(m - 1min, m]``.
    Returns ``symbol, b_start, b_end, first (struct), last (struct)``.
    """
    g = granule * MICROS
    us = F.unix_micros("ts")
    start = us - F.pmod(us, F.lit(g)) if closed == "left" else us - F.pmod(us - 1, F.lit(g)) - 1
    order = F.struct("ts", "seq")
    q = F.struct(*QUOTE)
    return (ticks.select("symbol", "ts", "seq", "bid", "ask", start.alias("_b"))
            .groupBy("symbol", "_b")
            .agg(F.min_by(q, order).alias("first"), F.max_by(q, order).alias("last"))
            .select("symbol", F.timestamp_micros("_b").alias("b_start"),
                    F.timestamp_micros(F.col("_b") + g).alias("b_end"), "first", "last"))


def quote_lookup(probes: DataFrame, ticks: DataFrame, probe_time: str, direction: str = "backward",
                 inclusive: bool = False, prefix: str = "q_", granule: int = GRANULE_SECONDS) -> DataFrame:
    """Quote of each distinct ``(symbol, probe_time)`` of ``probes``.

    backward, not inclusive: latest tick with ``ts < t``; inclusive: ``ts <= t``.
    forward, inclusive: earliest tick with ``ts >= t``; not inclusive: ``ts > t``.
    Returns ``symbol, probe_time`` and ``{prefix}ts, seq, bid, ask``. All times must be multiples
    of ``granule`` seconds; a longer one leaves fewer rows to search.
    """
    if direction == "backward":
        buckets = minute_quotes(ticks, "left" if not inclusive else "right", granule)
        # every tick of a bucket is before (or at) the probe once the bucket has ended
        ev = buckets.select("symbol", F.col("b_end").alias("_et"), F.col("last").alias("q"))
        res = asof_lookup(probes, ev, ["symbol"], probe_time, "_et", ["q"], "backward", inclusive=True)
    elif direction == "forward":
        buckets = minute_quotes(ticks, "left" if inclusive else "right", granule)
        ev = buckets.select("symbol", F.col("b_start").alias("_et"), F.col("first").alias("q"))
        res = asof_lookup(probes, ev, ["symbol"], probe_time, "_et", ["q"], "forward", inclusive=True)
    else:
        raise ValueError("direction must be 'backward' or 'forward'")
    return res.select("symbol", probe_time, *[F.col(f"q.{c}").alias(prefix + c) for c in QUOTE])


def quote_at(probes: DataFrame, ticks: DataFrame, probe_time: str, prefix: str = "q_") -> DataFrame:
    """The latest tick with ``ts <= t`` of each distinct ``(symbol, t)``, at any time, whole minute or not.

    The ticks of the probe's own minute are searched one by one, all earlier ones by minute.
    Probes without a tick give no row. Columns as in ``quote_lookup``.
    """
    minute = lambda t: F.timestamp_micros(F.unix_micros(t) - F.pmod(F.unix_micros(t), F.lit(GRANULE_SECONDS * MICROS)))
    asked = probes.select("symbol", probe_time).distinct().withColumn("_minute", minute(probe_time))
    within = (asked.join(ticks.select("symbol", *QUOTE).withColumn("_minute", minute("ts")), ["symbol", "_minute"])
              .filter(F.col("ts") <= F.col(probe_time)).groupBy("symbol", probe_time)
              .agg(F.max_by(F.struct(*QUOTE), F.struct("ts", "seq")).alias("_own")))
    earlier = quote_lookup(asked, ticks, "_minute", "backward", prefix="_")
    found = (asked.join(within, ["symbol", probe_time], "left").join(earlier, ["symbol", "_minute"], "left")
             .withColumn("q", F.coalesce("_own", F.when(F.col("_ts").isNotNull(), F.struct(*[F.col(f"_{c}").alias(c) for c in QUOTE])))))
    return found.filter(F.col("q").isNotNull()).select("symbol", probe_time, *[F.col(f"q.{c}").alias(prefix + c) for c in QUOTE])


def latest_quotes(ticks: DataFrame) -> DataFrame:
    """Newest tick per symbol by ``(ts, seq)``: ``symbol, ts, seq, bid, ask``."""
    return (ticks.groupBy("symbol")
            .agg(F.max_by(F.struct(*QUOTE), F.struct("ts", "seq")).alias("q"))
            .select("symbol", *[F.col(f"q.{c}").alias(c) for c in QUOTE]))
