"""Replays over stored history: the orders of each trading session, and prices under each news verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import trading_session
from marketlens.operators.quotes import latest_quotes, quote_at
from marketlens.plans.exits import PORTFOLIO_EXIT_SQL, screen_portfolio
from marketlens.plans.news import VERDICT_HISTORY_SQL
from marketlens.plans.strategies import (BTC_CCI_SQL, GOLD_TREND_SQL, SESSION_STRATEGIES, cci_dip_intents,
                                        gold_trend_intents, stored_inputs, with_bar_end)
from marketlens.session import cut_lineage, new_run_dir
from marketlens.sources.tables import read_table, read_written
from marketlens.sources.ticks import CLEAN_TICKS_SQL, usable_quotes
from marketlens.sources.verdicts import verdict_history

ORDER_COLUMNS = ["strategy", "order_time", "server", "symbol", "timeframe", "ticket", "session", "rule",
                 "side", "volume", "price", "comment"]

# SQL statement of session_order_replay: Asia (1) is 07:00-15:30 in Shanghai, Europe (2) until
# 19:30, the US (3) 20:30-07:00, all to the second.
SESSION_REPLAY_SQL = f"""
WITH orders AS (
  SELECT 'crypto_cci' AS strategy, time + INTERVAL 15 MINUTE AS order_time, server, symbol, timeframe, 0::BIGINT AS ticket,
         rule, side, volume, price, comment FROM ({BTC_CCI_SQL})
  UNION ALL
  SELECT 'gold_trend', time + INTERVAL 1 HOUR, server, symbol, timeframe, 0, rule, side, volume, price, comment
  FROM ({GOLD_TREND_SQL})
  UNION ALL
  SELECT 'exits', snapshot_ts, '', symbol, '', ticket, reason, side, volume, NULL, comment FROM ({PORTFOLIO_EXIT_SQL})
),
timed AS (SELECT *, (CAST(floor(epoch_us(order_time) / 1000000) AS BIGINT) + 28800) % 86400 AS second FROM orders),
routed AS (
  SELECT *, CASE WHEN second BETWEEN 25200 AND 55800 THEN 1 WHEN second > 55800 AND second <= 70200 THEN 2
                 WHEN second >= 73800 OR second < 25200 THEN 3 END AS session FROM timed
)
SELECT strategy, order_time, server, symbol, timeframe, ticket, session, rule, side, volume, price, comment FROM routed
WHERE strategy = 'crypto_cci' AND session IN (1, 2) OR strategy = 'gold_trend' AND session = 2 OR strategy = 'exits' AND session = 3
QUALIFY strategy <> 'exits' OR row_number() OVER (PARTITION BY strategy, ticket ORDER BY order_time) = 1
"""

# SQL statement of verdict_price_response: bids at the start and the end of each verdict's validity.
VERDICT_RESPONSE_SQL = f"""
WITH clean AS ({CLEAN_TICKS_SQL}),
pairs AS (
  SELECT h.*, i.symbol FROM ({VERDICT_HISTORY_SQL}) h JOIN instruments i ON i.topic = h.topic
  WHERE valid_to IS NULL OR valid_to <> valid_from
),
quoted AS (
  SELECT topic, label, verdict_id, symbol, arg_max(bid, (ts, seq)) FILTER (ts <= valid_from) AS first_bid,
         arg_max(bid, (ts, seq)) FILTER (valid_to IS NULL OR ts <= valid_to) AS last_bid
  FROM pairs JOIN clean USING (symbol) GROUP BY ALL
)
SELECT topic, label, count(DISTINCT verdict_id) AS n_verdicts, count(*) AS n_pairs,
       avg(last_bid / first_bid - 1) AS mean_change, avg(CASE WHEN last_bid > first_bid THEN 1.0 ELSE 0 END) AS share_up
FROM quoted WHERE first_bid IS NOT NULL GROUP BY ALL
"""


def session_orders(entries: DataFrame, closes: DataFrame) -> DataFrame:
    """Every order that the session of its time allows.

    ``entries`` are intents with their ``strategy`` and ``bar_end``, ``closes`` close orders. A
    ticket is closed once, at the first snapshot of a session that screens exits.
    """
    sent = entries.withColumn("ticket", F.lit(0).cast("long")).withColumnRenamed("bar_end", "order_time")
    exits = closes.select(
        F.lit("exits").alias("strategy"), F.col("snapshot_ts").alias("order_time"), F.lit("").alias("server"), "symbol",
        F.lit("").alias("timeframe"), "ticket", F.col("reason").alias("rule"), "side", "volume",
        F.lit(None).cast("double").alias("price"), "comment")

    def in_session(orders: DataFrame) -> DataFrame:
        runs = F.lit(False)
        for session, strategies in SESSION_STRATEGIES.items():
            runs = runs | ((F.col("session") == session) & F.col("strategy").isin(strategies))
        return orders.withColumn("session", trading_session("order_time")).filter(runs).select(*ORDER_COLUMNS)

    first = in_session(exits).groupBy("ticket").agg(F.min_by(F.struct(*ORDER_COLUMNS), "order_time").alias("o")).select("o.*")
    return in_session(sent).unionByName(first)


def session_order_replay(spark: SparkSession, folder: str) -> DataFrame:
    """All orders that would have been sent had each session run its own strategies, as a stored table."""
    inp = stored_inputs(spark, folder)
    entries = (cci_dip_intents(inp).withColumn("strategy", F.lit("crypto_cci"))
               .unionByName(gold_trend_intents(inp).withColumn("strategy", F.lit("gold_trend"))))
    orders = session_orders(with_bar_end(entries), screen_portfolio(inp.positions))
    place = new_run_dir(spark, "session_orders")
    orders.write.parquet(place)
    return read_written(spark, place, orders.schema)


def price_response(history: DataFrame, instruments: DataFrame, ticks: DataFrame) -> DataFrame:
    """How the symbols of a topic moved while each of its verdicts was current, by topic and label.

    A verdict replaced at the very time it was given is left out, and so is a symbol without a
    quote by then. The newest verdict is followed to the symbol's newest quote.
    """
    pairs = (history.filter(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from")))
             .join(instruments.select("topic", "symbol"), "topic")
             .select("topic", "label", "verdict_id", "symbol", "valid_from", "valid_to"))
    pairs = cut_lineage(pairs)
    times = pairs.select("symbol", F.explode(F.array_compact(F.array("valid_from", "valid_to"))).alias("at")).distinct()
    quotes = cut_lineage(quote_at(times, ticks, "at").select("symbol", "at", F.col("q_bid").alias("bid")))
    start = quotes.select("symbol", F.col("at").alias("valid_from"), F.col("bid").alias("first_bid"))
    end = quotes.select("symbol", F.col("at").alias("valid_to"), F.col("bid").alias("end_bid"))
    newest = latest_quotes(ticks).select("symbol", F.col("bid").alias("newest_bid"))
    moved = (pairs.join(start, ["symbol", "valid_from"]).join(end, ["symbol", "valid_to"], "left").join(newest, "symbol")
             .withColumn("last_bid", F.when(F.col("valid_to").isNull(), F.col("newest_bid")).otherwise(F.col("end_bid"))))
    return moved.groupBy("topic", "label").agg(
        F.count_distinct("verdict_id").alias("n_verdicts"), F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.col("last_bid") / F.col("first_bid") - 1).alias("mean_change"),
        F.avg((F.col("last_bid") > F.col("first_bid")).cast("double")).alias("share_up"))


def verdict_price_response(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes under the stored news verdicts, to judge whether gating entries by them pays."""
    return price_response(verdict_history(read_table(spark, folder, "verdict_texts")),
                          read_table(spark, folder, "instruments"), usable_quotes(spark, folder))
