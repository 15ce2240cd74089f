"""What would have become of past entries and positions: brackets followed tick by tick, thresholds compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.crossing import first_exits
from marketlens.plans.exits import is_auto
from marketlens.plans.features import KEY
from marketlens.plans.strategies import (BAND_REVERSAL_SQL, MACD_CONFLUENCE_SQL, band_reversal_intents,
                                        macd_confluence_intents, stored_inputs, with_bar_end)
from marketlens.session import cut_lineage
from marketlens.sources.tables import read_table
from marketlens.sources.ticks import CLEAN_TICKS_SQL, usable_quotes

# Money stops and profit targets that the strategies use, in account currency.
STOPS = (-15.0, -20.0, -100.0)
TARGETS = (5.0, 10.0, 30.0)

# SQL statement of bracket_backtest: for each bracketed entry, the first later tick of all that
# reaches its stop or target.
BRACKET_BACKTEST_SQL = f"""
WITH clean AS ({CLEAN_TICKS_SQL}),
e AS (
  SELECT 'macd_confluence_advisor' AS strategy, * FROM ({MACD_CONFLUENCE_SQL})
  UNION ALL SELECT 'rsi_band_reversal_advisor', * FROM ({BAND_REVERSAL_SQL})
),
closes AS (
  SELECT strategy, server, symbol, timeframe, time, side, price, sl, tp,
         time + CASE timeframe WHEN 'M15' THEN INTERVAL 15 MINUTE WHEN 'H1' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 DAY END AS bar_end
  FROM e
),
filled AS (
  SELECT closes.*, max({{'ts': ts, 'seq': seq}}) FILTER (ts < bar_end) AS before,
         min({{'ts': ts, 'seq': seq}}) FILTER (ts >= bar_end) AS after
  FROM closes JOIN clean USING (symbol) GROUP BY ALL
),
entries AS (
  SELECT * EXCLUDE (before, after), CASE strategy WHEN 'macd_confluence_advisor' THEN after ELSE before END AS entry
  FROM filled WHERE before IS NOT NULL
),
ticked AS (SELECT symbol, {{'ts': ts, 'seq': seq}} AS tick, bid, ask FROM clean),
followed AS (
  SELECT entries.*, min({{'tick': tick, 'price': CASE side WHEN 'buy' THEN bid ELSE ask END}}) FILTER (
           tick > entry AND CASE side WHEN 'buy' THEN bid <= sl + 1e-9 OR bid >= tp - 1e-9
                                      ELSE ask >= sl - 1e-9 OR ask <= tp + 1e-9 END) AS x
  FROM entries JOIN ticked USING (symbol) GROUP BY ALL
),
ended AS (
  SELECT *, x.price AS exit_price, CASE side WHEN 'buy' THEN x.price - price ELSE price - x.price END AS move FROM followed
)
SELECT strategy, server, symbol, timeframe, time, side, price, sl, tp,
       CASE WHEN x IS NULL THEN 'open'
            WHEN side = 'buy' AND exit_price <= sl + 1e-9 OR side = 'sell' AND exit_price >= sl - 1e-9 THEN 'stop'
            ELSE 'target' END AS outcome,
       x.tick.ts AS exit_ts, exit_price, move, move / nullif(abs(price - sl), 0) AS r_multiple
FROM ended
"""

# SQL statement of exit_threshold_sweep: each position replayed under each pair of thresholds.
EXIT_SWEEP_SQL = """
WITH p AS (SELECT DISTINCT symbol, ticket, snapshot_ts, profit FROM positions WHERE comment = 'auto' AND profit IS NOT NULL),
grid AS (SELECT * FROM (VALUES (-15.0::DOUBLE), (-20), (-100)) s(stop_at), (VALUES (5.0::DOUBLE), (10), (30)) t(target_at)),
ends AS (
  SELECT symbol, ticket, stop_at, target_at,
         arg_min(profit, snapshot_ts) FILTER (profit <= stop_at OR profit >= target_at) AS closed_at,
         arg_max(profit, snapshot_ts) AS last_profit
  FROM p, grid GROUP BY ALL
)
SELECT symbol, stop_at, target_at, count(*) AS n_positions, count(*) FILTER (closed_at <= stop_at) AS n_stopped,
       count(*) FILTER (closed_at >= target_at) AS n_hit, count(*) FILTER (closed_at IS NULL) AS n_open,
       sum(coalesce(closed_at, last_profit)) AS total_profit, min(coalesce(closed_at, last_profit)) AS worst_profit
FROM ends GROUP BY ALL
"""


def follow_brackets(entries: DataFrame, ticks: DataFrame, key: list[str]) -> DataFrame:
    """Adds to each entry how its trade ended: ``outcome, exit_ts, exit_price, move, r_multiple``.

    ``entries`` as in ``first_exits``, with the ``price`` paid. The exit price is that of the tick
    that reached a level, not the level itself. A trade that reached neither is ``open``.
    """
    c = F.col
    ended = entries.join(first_exits(entries, ticks, key), key, "left")
    move = F.when(c("side") == "buy", c("exit_price") - c("price")).otherwise(c("price") - c("exit_price"))
    risk = F.abs(c("price") - c("sl"))
    return (ended.withColumn("outcome", F.coalesce("outcome", F.lit("open"))).withColumn("move", move)
            .withColumn("r_multiple", F.when(risk > 0, c("move") / risk)))


def bracket_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of the two bracketing advisors, and whether its stop or its target came first."""
    inp = stored_inputs(spark, folder)
    key = ["strategy", *KEY]
    macd = macd_confluence_intents(inp).withColumn("strategy", F.lit("macd_confluence_advisor"))
    band = band_reversal_intents(inp).withColumn("strategy", F.lit("rsi_band_reversal_advisor"))
    entries = cut_lineage(with_bar_end(macd.unionByName(band)).select(*key, "bar_end", "side", "price", "sl", "tp"))
    # the MACD advisor is filled at the first tick from the bar's close on, the other at the last one before it
    filling = F.when(F.col("strategy") == "macd_confluence_advisor", F.col("after")).otherwise(F.col("before"))
    filled = (entries.join(inp.ticks, ["symbol", "bar_end"]).filter(F.col("before").isNotNull())
              .select(*key, "side", "price", "sl", "tp", filling["ts"].alias("entry_ts"), filling["seq"].alias("entry_seq")))
    return follow_brackets(cut_lineage(filled), usable_quotes(spark, folder), key).select(
        *key, "side", "price", "sl", "tp", "outcome", "exit_ts", "exit_price", "move", "r_multiple")


def sweep_thresholds(positions: DataFrame, stops: tuple[float, ...] = STOPS,
                     targets: tuple[float, ...] = TARGETS) -> DataFrame:
    """What the auto positions of each symbol would have earned under each stop and target.

    A position closes at its first snapshot at or past either threshold and earns that snapshot's
    profit, else that of its last one. One pass finds when each threshold was first reached; the
    pairs are compared per position after that. Repeated snapshot rows change nothing.
    """
    p = positions.filter(is_auto() & F.col("profit").isNotNull())
    firsts = [F.max_by("profit", "snapshot_ts").alias("last_profit")]
    for name, levels, reached in (("stop", stops, lambda x: F.col("profit") <= x), ("target", targets, lambda x: F.col("profit") >= x)):
        for i, level in enumerate(levels):
            when = F.when(reached(level), F.col("snapshot_ts"))
            firsts += [F.min(when).alias(f"{name}_ts{i}"), F.min_by("profit", when).alias(f"{name}_profit{i}")]
    pairs = []
    for i, stop in enumerate(stops):
        for j, target in enumerate(targets):
            stop_ts, target_ts = F.col(f"stop_ts{i}"), F.col(f"target_ts{j}")
            stopped = stop_ts.isNotNull() & (target_ts.isNull() | (stop_ts <= target_ts))
            hit = ~stopped & target_ts.isNotNull()
            earned = F.when(stopped, F.col(f"stop_profit{i}")).when(hit, F.col(f"target_profit{j}")).otherwise(F.col("last_profit"))
            pairs.append(F.struct(F.lit(float(stop)).alias("stop_at"), F.lit(float(target)).alias("target_at"),
                                  stopped.alias("stopped"), hit.alias("hit"), earned.alias("earned")))
    ends = p.groupBy("symbol", "ticket").agg(*firsts).select("symbol", F.inline(F.array(*pairs)))
    return ends.groupBy("symbol", "stop_at", "target_at").agg(
        F.count(F.lit(1)).alias("n_positions"), F.count_if("stopped").alias("n_stopped"), F.count_if("hit").alias("n_hit"),
        F.count_if(~F.col("stopped") & ~F.col("hit")).alias("n_open"),
        F.sum("earned").alias("total_profit"), F.min("earned").alias("worst_profit"))


def exit_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Earnings of every symbol's auto positions under each of the strategies' stops and targets."""
    return sweep_thresholds(read_table(spark, folder, "positions"))
