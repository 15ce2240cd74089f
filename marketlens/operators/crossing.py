"""The first tick at which an order's stop or target is reached.

No order scans all later ticks. The lowest and highest closing price of each minute are rolled
up to hours, days and longer periods; each period holds the extremes of its parts. An order
looks for the first part that reaches a level in its own hour, then in the rest of its day, and
so on, and from there goes back down to the minute. That is a fixed number of equi-joins
whatever the length of the history, and only the ticks of two minutes per order are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import MICROS
from marketlens.session import cut_lineage

TOLERANCE = 1e-9
# How many parts each period has: minutes an hour, hours a day, days and blocks of days above it.
PARTS = (60, 24, 32, 32)


def _minute(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / (60 * MICROS)).cast("long")


def _reaches(low: Column, high: Column) -> Column:
    """Whether prices from ``low`` to ``high`` reach the order's stop or target."""
    return (low <= F.col("_stop") + TOLERANCE) | (high >= F.col("_target") - TOLERANCE)


def minute_extremes(ticks: DataFrame) -> DataFrame:
    """Lowest and highest closing price of each symbol, side and minute.

    Buys close at the bid. Sells close at the ask, which is negated, so that for both sides the
    stop lies below and the target above.
    """
    by_minute = ticks.groupBy("symbol", _minute("ts").alias("part")).agg(
        F.min("bid").alias("low_bid"), F.max("bid").alias("high_bid"),
        F.min("ask").alias("low_ask"), F.max("ask").alias("high_ask"))
    sides = F.array(F.struct(F.lit("buy").alias("side"), F.col("low_bid").alias("low"), F.col("high_bid").alias("high")),
                    F.struct(F.lit("sell").alias("side"), (-F.col("high_ask")).alias("low"), (-F.col("low_ask")).alias("high")))
    return by_minute.select("symbol", "part", F.inline(sides))


def price_periods(ticks: DataFrame) -> list[DataFrame]:
    """Per level, shortest first: ``symbol, side, period`` and its ``parts`` (part, low, high) in time order.

    The last level is one period without end.
    """
    levels, extremes = [], minute_extremes(ticks)
    for size in (*PARTS, None):
        period = F.floor(F.col("part") / size).cast("long") if size else F.lit(0).cast("long")
        levels.append(cut_lineage(
            extremes.groupBy("symbol", "side", period.alias("period"))
            .agg(F.sort_array(F.collect_list(F.struct("part", "low", "high"))).alias("parts"),
                 F.min("low").alias("low"), F.max("high").alias("high"))))
        extremes = levels[-1].select("symbol", "side", F.col("period").alias("part"), "low", "high")
    return [level.select("symbol", "side", "period", "parts") for level in levels]


def _first_part(orders: DataFrame, level: DataFrame, period: Column, after: Column, name: str) -> DataFrame:
    """Adds ``name``: the first part of ``period``, later than ``after``, that reaches a level of the order."""
    found = F.filter("parts", lambda x: (x["part"] > after) & _reaches(x["low"], x["high"]))
    return (orders.withColumn("period", period).join(level, ["symbol", "side", "period"], "left")
            .withColumn(name, F.get(found, F.lit(0))["part"]).drop("period", "parts"))


def first_exits(orders: DataFrame, ticks: DataFrame, key: list[str]) -> DataFrame:
    """``key``, ``exit_ts``, ``exit_price`` and ``outcome`` of each order that reached its stop or target.

    ``orders`` has ``key`` (unique), ``symbol, side, sl, tp`` and the tick it was filled at,
    ``entry_ts, entry_seq``; only later ticks, by time and id, close it. A tick that reaches both
    levels counts as ``stop``. A missing level is never reached; orders still open give no row.
    ``ticks`` (``symbol, ts, seq, bid, ask``) may hold the same tick several times.
    """
    sign = F.when(F.col("side") == "buy", 1.0).otherwise(-1.0)
    key = [c for c in key if c != "symbol"]
    orders = orders.select("symbol", *key, *[c for c in ("side",) if c not in key], "entry_ts", "entry_seq",
                           (sign * F.col("sl")).alias("_stop"), (sign * F.col("tp")).alias("_target"),
                           _minute("entry_ts").alias("_own0"))
    levels = price_periods(ticks)
    found = orders
    for i, level in enumerate(levels):
        size = PARTS[i] if i < len(PARTS) else None
        own = F.floor(F.col(f"_own{i}") / size).cast("long") if size else F.lit(0).cast("long")
        found = found.withColumn(f"_own{i + 1}", own)
        found = _first_part(found, level, F.col(f"_own{i + 1}"), F.col(f"_own{i}"), f"_at{i}")
    for i in reversed(range(len(PARTS))):
        # what was found among the nearer parts comes first in time
        found = _first_part(found, levels[i], F.when(F.col(f"_at{i}").isNull(), F.col(f"_at{i + 1}")), F.lit(-1), "_down")
        found = found.withColumn(f"_at{i}", F.coalesce(f"_at{i}", "_down")).drop("_down")

    minutes = found.withColumn("_minute", F.explode(F.array_compact(F.array("_own0", "_at0"))))
    quotes = ticks.select("symbol", _minute("ts").alias("_minute"), "ts", "seq", "bid", "ask")
    price = F.when(F.col("side") == "buy", F.col("bid")).otherwise(-F.col("ask"))
    later = (F.col("ts") > F.col("entry_ts")) | ((F.col("ts") == F.col("entry_ts")) & (F.col("seq") > F.col("entry_seq")))
    closing = minutes.join(quotes, ["symbol", "_minute"]).withColumn("_price", price).filter(later & _reaches(F.col("_price"), F.col("_price")))
    stopped = F.coalesce(F.col("_price") <= F.col("_stop") + TOLERANCE, F.lit(False))
    exit_tick = F.struct("ts", F.abs("_price").alias("price"), F.when(stopped, "stop").otherwise("target").alias("outcome"))
    return (closing.groupBy("symbol", *key).agg(F.min_by(exit_tick, F.struct("ts", "seq")).alias("x"))
            .select("symbol", *key, F.col("x.ts").alias("exit_ts"), F.col("x.price").alias("exit_price"), "x.outcome"))
