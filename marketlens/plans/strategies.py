"""Strategy jobs: entry signals for every bar of every series, as order intents.

Each bar is evaluated at its close (``bar_end`` = open time + timeframe
length) with a point-in-time quote from the clean ticks, so no rule ever sees
data from after the moment it would have run. Point-in-time lookups (quotes,
news verdicts, position snapshots) are done on distinct ``(key, time)``
probes and equi-joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.prices import round_to_digits
from marketlens.functions.time import MICROS, TIMEFRAME_SECONDS, bar_end, period_start, trading_session
from marketlens.operators import indicators as ind
from marketlens.operators import rules
from marketlens.operators.forming import forming_features, history_before, running_bars, with_typical_mean
from marketlens.operators.positions import distinct_positions, holdings, snapshot_at
from marketlens.operators.quotes import GRANULE_SECONDS, QUOTE, quote_lookup
from marketlens.operators.recursive import with_recurrences
from marketlens.operators.scans import band_reversal_scan, cooldown_filter
from marketlens.plans.features import (ATR_SQL, AVERAGE_BODY_SQL, BOLLINGER_SQL, CCI_SQL, KEY, KEY_SQL,
                                      MACD_SMA_SQL, NUMBERED_BARS_SQL, REVERSION_FEATURES_SQL, RSI_WILDER_SQL,
                                      SMA_SQL, TRADING_SESSION_SQL, TREND_FEATURES_SQL, numbered_bars,
                                      reversion_frame_of, trend_frame)
from marketlens.session import cut_lineage, new_run_dir
from marketlens.sources.bars import MERGED_BARS_SQL, SERIES, merged_bars
from marketlens.sources.tables import read_table, read_written
from marketlens.sources.ticks import CLEAN_TICKS_SQL, clean_ticks, usable_quotes
from marketlens.sources.verdicts import label_spans, verdict_at, verdict_history

INTENT_COLUMNS = [*KEY, "rule", "side", "volume", "price", "magic", "comment"]
BRACKET_INTENT_COLUMNS = [*INTENT_COLUMNS, "sl", "tp"]
MACD_MAGIC = 8898
BAND_MAGIC = 123456


@dataclass(frozen=True)
class StrategyInputs:
    """What the strategy jobs read: merged bars, clean ticks and the small tables."""

    bars: DataFrame
    ticks: DataFrame
    instruments: DataFrame
    verdict_texts: DataFrame
    positions: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> StrategyInputs:
    """Inputs computed from the stored tables (lazily, inside each job's plan)."""
    return StrategyInputs(merged_bars(spark, folder), usable_quotes(spark, folder),
                          read_table(spark, folder, "instruments"), read_table(spark, folder, "verdict_texts"),
                          read_table(spark, folder, "positions"))


def stored_inputs(spark: SparkSession, folder: str) -> StrategyInputs:
    """Inputs for several strategies at once: the bar merge, and the quotes at every bar close, are
    computed once and stored in the shared folder. ``ticks`` holds those quotes (``closing_quotes``)."""
    inp = read_inputs(spark, folder)
    bars = cut_lineage(inp.bars)
    return StrategyInputs(bars, cut_lineage(closing_quotes(bars, inp.ticks)), inp.instruments,
                          inp.verdict_texts, inp.positions)


def closing_quotes(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each symbol and ``bar_end`` of ``bars``, the last quote ``before`` it and the first ``after`` (or at) it.

    ``with_quote`` takes this table in place of ticks. ``bars`` are read twice, so they should be stored.
    """
    closes = bar_keys(bars).select("symbol", "bar_end").distinct()
    quarter = TIMEFRAME_SECONDS["M15"]
    off_quarter = F.pmod(F.unix_micros("bar_end"), F.lit(quarter * MICROS)) != 0
    granule = quarter if closes.filter(off_quarter).isEmpty() else GRANULE_SECONDS
    before = quote_lookup(closes, ticks, "bar_end", "backward", prefix="", granule=granule)
    after = quote_lookup(closes, ticks, "bar_end", "forward", inclusive=True, prefix="", granule=granule)
    quote = lambda name: F.when(F.col("ts").isNotNull(), F.struct(*QUOTE)).alias(name)
    return (before.select("symbol", "bar_end", quote("before"))
            .join(after.select("symbol", "bar_end", quote("after")), ["symbol", "bar_end"]))


def with_bar_end(df: DataFrame) -> DataFrame:
    return df.withColumn("bar_end", bar_end("time", "timeframe"))


def bar_keys(bars: DataFrame) -> DataFrame:
    """Key and close time of each bar: the probe table of point-in-time lookups.

    Lookups take their probes from here rather than from a feature frame, so
    a feature frame is computed once and only joined to the lookup's answer.
    """
    return with_bar_end(bars.select(*KEY))


def with_quote(df: DataFrame, ticks: DataFrame, direction: str = "backward", how: str = "inner",
               probes: DataFrame | None = None) -> DataFrame:
    """Adds ``bid``, ``ask`` (and ``quote_ts``) of the quote at each bar close.

    backward: latest clean tick with ``ts < bar_end``; forward: earliest with
    ``ts >= bar_end``. ``how='inner'`` drops bars without a quote. ``probes``
    (``symbol, bar_end``, default ``df``) are the closes to look up. ``ticks`` may also be
    the ``closing_quotes`` of those closes, which are only joined.
    """
    if "bar_end" in ticks.columns:
        found = "before" if direction == "backward" else "after"
        q = ticks.select("symbol", "bar_end", *[F.col(f"{found}.{c}").alias(f"q_{c}") for c in QUOTE])
    else:
        q = quote_lookup(df if probes is None else probes, ticks, "bar_end", direction,
                         inclusive=(direction == "forward"))
    q = q.select("symbol", "bar_end", F.col("q_ts").alias("quote_ts"), F.col("q_bid").alias("bid"),
                 F.col("q_ask").alias("ask"))
    if how == "inner":
        q = q.filter(F.col("quote_ts").isNotNull())
    return df.join(q, ["symbol", "bar_end"], how)


def as_intents(signals: DataFrame, magic: int = rules.DEFAULT_MAGIC,
               comment: str | None = rules.DEFAULT_COMMENT) -> DataFrame:
    """Project exploded signal structs ``s`` to intent rows."""
    return signals.select(*KEY, "s.rule", "s.side", "s.volume", "s.price",
                          F.lit(magic).cast("bigint").alias("magic"),
                          F.lit(comment).cast("string").alias("comment"))


def write_intents(intents: DataFrame, out_dir: str) -> str:
    """Persist intents as Parquet partitioned by timeframe."""
    intents.write.mode("overwrite").partitionBy("timeframe").parquet(out_dir)
    return out_dir


def _written(spark: SparkSession, intents: DataFrame, job: str, columns) -> DataFrame:
    out = write_intents(intents, new_run_dir(spark, job))
    return read_written(spark, out, intents.schema).select(*columns)


# ---------------------------------------------------------------- SQL statements of the lookups
# Plain SQL over the stored tables; the tests run them on a separate SQL engine
# and compare with the DataFrame jobs.

_BARS_WITH_END_SQL = f"""
WITH merged AS ({MERGED_BARS_SQL}),
b AS (SELECT server, symbol, timeframe, time,
             time + CASE timeframe WHEN 'M15' THEN INTERVAL 15 MINUTE WHEN 'H1' THEN INTERVAL 1 HOUR
                                   WHEN 'D1' THEN INTERVAL 1 DAY END AS bar_end FROM merged)"""

QUOTE_ASOF_SQL = _BARS_WITH_END_SQL + f""",
clean AS ({CLEAN_TICKS_SQL})
SELECT server, symbol, timeframe, time, bar_end, bk.ts AS back_ts, bk.bid AS back_bid, bk.ask AS back_ask,
       fw.ts AS fwd_ts, fw.bid AS fwd_bid, fw.ask AS fwd_ask
FROM b
LEFT JOIN LATERAL (SELECT ts, bid, ask FROM clean c WHERE c.symbol = b.symbol AND c.ts < b.bar_end
                   ORDER BY ts DESC, seq DESC LIMIT 1) bk ON true
LEFT JOIN LATERAL (SELECT ts, bid, ask FROM clean c WHERE c.symbol = b.symbol AND c.ts >= b.bar_end
                   ORDER BY ts, seq LIMIT 1) fw ON true
"""

VERDICT_ASOF_SQL = _BARS_WITH_END_SQL + """,
bt AS (SELECT b.*, i.topic FROM b LEFT JOIN instruments i USING (symbol)),
v AS (SELECT * FROM verdict_texts QUALIFY row_number() OVER (PARTITION BY verdict_id) = 1),
vl AS (SELECT topic, as_of, verdict_id,
              CASE WHEN contains(text, '多') THEN 'bullish' WHEN contains(text, '空') THEN 'bearish'
                   WHEN contains(text, '中性') THEN 'neutral' ELSE 'unknown' END AS label FROM v)
SELECT server, symbol, timeframe, time, topic, coalesce(m.label, 'missing') AS label, m.as_of
FROM bt
LEFT JOIN LATERAL (SELECT label, as_of FROM vl WHERE vl.topic = bt.topic AND vl.as_of <= bt.bar_end
                   ORDER BY as_of DESC, verdict_id DESC LIMIT 1) m ON true
"""

POSITION_LOOKUP_SQL = _BARS_WITH_END_SQL + """,
snaps AS (SELECT DISTINCT snapshot_ts FROM positions),
bs AS (SELECT b.*, (SELECT max(snapshot_ts) FROM snaps WHERE snapshot_ts <= b.bar_end) AS snapshot_ts FROM b),
firsts AS (SELECT snapshot_ts, symbol, arg_min(type, ticket) AS pos_type FROM positions WHERE magic = 8898
           GROUP BY snapshot_ts, symbol)
SELECT server, symbol, timeframe, time, bs.snapshot_ts, CAST(coalesce(f.pos_type, -1) AS INTEGER) AS pos_type
FROM bs LEFT JOIN firsts f USING (snapshot_ts, symbol)
"""

SENTIMENT_GATE_SQL = f"""
SELECT server, symbol, timeframe, time, topic, as_of FROM ({VERDICT_ASOF_SQL}) v WHERE label = 'bullish'
"""

SESSION_ROUTER_SQL = f"""
SELECT server, symbol, timeframe, time, s.session, r.strategy
FROM ({TRADING_SESSION_SQL}) s
JOIN (VALUES (1, 'crypto_cci'), (2, 'gold_trend'), (2, 'crypto_cci'), (3, 'exits')) r(session, strategy)
  ON s.session = r.session
"""

BTC_CCI_SQL = f"""
WITH c AS ({CCI_SQL}),
clean AS ({CLEAN_TICKS_SQL})
SELECT server, symbol, timeframe, time, 'cci_dip' AS rule, 'buy' AS side, 0.02 AS volume, q.ask AS price,
       CAST(234000 AS BIGINT) AS magic, 'auto' AS comment
FROM c
JOIN LATERAL (SELECT ask FROM clean t WHERE t.symbol = c.symbol AND t.ts < c.time + INTERVAL 15 MINUTE
              ORDER BY ts DESC, seq DESC LIMIT 1) q ON true
WHERE timeframe = 'M15' AND cci_12 <= -150
"""

GOLD_TREND_SQL = f"""
WITH t AS ({TREND_FEATURES_SQL}),
clean AS ({CLEAN_TICKS_SQL}),
v AS (SELECT * FROM verdict_texts QUALIFY row_number() OVER (PARTITION BY verdict_id) = 1),
vl AS (SELECT topic, as_of, verdict_id,
              CASE WHEN contains(text, '多') THEN 'bullish' WHEN contains(text, '空') THEN 'bearish'
                   WHEN contains(text, '中性') THEN 'neutral' ELSE 'unknown' END AS label FROM v),
x AS (
  SELECT t.*, q.bid, i.topic FROM t
  JOIN LATERAL (SELECT bid FROM clean c WHERE c.symbol = t.symbol AND c.ts < t.time + INTERVAL 1 HOUR
                ORDER BY ts DESC, seq DESC LIMIT 1) q ON true
  LEFT JOIN instruments i USING (symbol)
),
g AS (
  SELECT x.* FROM x
  JOIN LATERAL (SELECT label FROM vl WHERE vl.topic = x.topic AND vl.as_of <= x.time + INTERVAL 1 HOUR
                ORDER BY as_of DESC, verdict_id DESC LIMIT 1) k ON true
  WHERE k.label = 'bullish'
    AND coalesce(close > resistance, false)::INT + coalesce(hist > 0, false)::INT
        + coalesce(sma_5 > sma_20, false)::INT >= 2
),
s AS (
  SELECT g.*, CASE WHEN bid > resistance THEN 'breakout' WHEN bid > support AND bid < support + 3 THEN 'support'
                   WHEN rsi < 30 THEN 'oversold' WHEN cci < 100 THEN 'cci' END AS rule
  FROM g
)
SELECT server, symbol, timeframe, time, rule, 'buy' AS side,
       CASE rule WHEN 'breakout' THEN 0.04 WHEN 'support' THEN 0.10 ELSE 0.02 END AS volume, bid AS price,
       CAST(234000 AS BIGINT) AS magic, 'auto' AS comment
FROM s WHERE rule IS NOT NULL
"""


def _quoted_reversion_sql(tail: str) -> str:
    """Reversion features priced with the last clean tick before each M15 close, then ``tail``."""
    return f"""
WITH f AS ({REVERSION_FEATURES_SQL}),
clean AS ({CLEAN_TICKS_SQL}),
x AS (
  SELECT f.*, q.bid, q.ask FROM f
  JOIN LATERAL (SELECT bid, ask FROM clean c WHERE c.symbol = f.symbol AND c.ts < f.time + INTERVAL 15 MINUTE
                ORDER BY ts DESC, seq DESC LIMIT 1) q ON true
){tail}"""


_INTENT_TAIL_SQL = """
SELECT server, symbol, timeframe, time, rule, side, volume, price, CAST(234000 AS BIGINT) AS magic,
       'auto' AS comment
FROM {rows} WHERE rule IS NOT NULL"""

_TIERS_SQL = """,
tiers AS (
  SELECT server, symbol, timeframe, time, 'buy1' AS rule, 'buy' AS side, 0.02 AS volume, bid AS price FROM x
  WHERE bid <= lower AND (rsi BETWEEN 28 AND 30 OR cci BETWEEN -150 AND -145)
  UNION ALL SELECT server, symbol, timeframe, time, 'buy2', 'buy', 0.03, bid FROM x
  WHERE bid <= lower AND (rsi BETWEEN 22 AND 25 OR cci BETWEEN -200 AND -195)
  UNION ALL SELECT server, symbol, timeframe, time, 'buy3', 'buy', 0.04, bid FROM x
  WHERE bid <= lower AND (rsi BETWEEN 15 AND 20 OR cci BETWEEN -280 AND -260)
  UNION ALL SELECT server, symbol, timeframe, time, 'sell1', 'sell', 0.02, bid FROM x
  WHERE ask >= upper AND (rsi BETWEEN 70 AND 72 OR cci BETWEEN 200 AND 220)
  UNION ALL SELECT server, symbol, timeframe, time, 'sell2', 'sell', 0.03, bid FROM x
  WHERE ask >= upper AND (rsi BETWEEN 80 AND 82 OR cci BETWEEN 250 AND 260)
  UNION ALL SELECT server, symbol, timeframe, time, 'sell3', 'sell', 0.04, bid FROM x
  WHERE ask >= upper AND (rsi >= 85 OR cci >= 280)
)"""


def _regime_sql(daily_filter: bool, sells: bool) -> str:
    dip = "ask < lower AND daily_rsi < 45" if daily_filter else "ask < lower"
    rally = "bid > upper AND daily_rsi > 65"
    out = f""",
dips AS (
  SELECT server, symbol, timeframe, time, 'buy' AS side, ask AS price,
         CASE WHEN {dip} AND (rsi <= 30 OR cci <= -200) THEN 'dip_strong'
              WHEN {dip} AND rsi BETWEEN 40 AND 50 AND cci <= -150 THEN 'dip_mild' END AS rule
  FROM x
)"""
    if sells:
        out += f""",
rallies AS (
  SELECT server, symbol, timeframe, time, 'sell' AS side, bid AS price,
         CASE WHEN {rally} AND (rsi >= 75 OR cci >= 200) THEN 'rally_strong'
              WHEN {rally} AND rsi BETWEEN 65 AND 70 AND cci >= 150 THEN 'rally_mild' END AS rule
  FROM x
)"""
    sides = "SELECT * FROM dips UNION ALL SELECT * FROM rallies" if sells else "SELECT * FROM dips"
    return out + f""",
regime AS (
  SELECT server, symbol, timeframe, time, rule, side,
         CASE WHEN rule LIKE '%strong' THEN 0.03 ELSE 0.02 END AS volume, price
  FROM ({sides}) WHERE rule IS NOT NULL
)"""


TIERED_REVERSION_SQL = _quoted_reversion_sql(_TIERS_SQL + _INTENT_TAIL_SQL.format(rows="tiers"))

REGIME_REVERSION_SQL = _quoted_reversion_sql(_regime_sql(True, True) + _INTENT_TAIL_SQL.format(rows="regime"))

OIL_DIP_SQL = _quoted_reversion_sql(_regime_sql(False, False) + _INTENT_TAIL_SQL.format(rows="regime"))

REGIME_ROUTED_SQL = _quoted_reversion_sql(_TIERS_SQL + _regime_sql(True, True) + """,
extreme AS (SELECT server, symbol, timeframe, time, coalesce(daily_rsi >= 65 OR daily_rsi <= 40, false) AS hot FROM x),
routed AS (
  SELECT t.* FROM tiers t JOIN extreme e USING (server, symbol, timeframe, time) WHERE NOT e.hot
  UNION ALL
  SELECT g.* FROM regime g JOIN extreme e USING (server, symbol, timeframe, time) WHERE e.hot
)""" + _INTENT_TAIL_SQL.format(rows="routed"))

_BAR_LENGTH_SQL = ("CASE timeframe WHEN 'M15' THEN INTERVAL 15 MINUTE WHEN 'H1' THEN INTERVAL 1 HOUR "
                   "WHEN 'D1' THEN INTERVAL 1 DAY END")

MACD_CONFLUENCE_SQL = f"""
WITH x AS (
  SELECT {KEY_SQL}, b.close, m.main, m.signal, lag(m.main) OVER k AS m1, lag(m.signal) OVER k AS s1,
         lag(m.signal, 2) OVER k AS s2, w.rsi_sma AS rsi, s.sma_20, bb.middle, a.atr,
         b.time + {_BAR_LENGTH_SQL} AS bar_end
  FROM ({NUMBERED_BARS_SQL.strip()} SELECT * FROM numbered) b
  JOIN ({MACD_SMA_SQL}) m USING (server, symbol, timeframe, time)
  JOIN ({RSI_WILDER_SQL}) w USING (server, symbol, timeframe, time)
  JOIN ({SMA_SQL}) s USING (server, symbol, timeframe, time)
  JOIN ({BOLLINGER_SQL}) bb USING (server, symbol, timeframe, time)
  JOIN ({ATR_SQL}) a USING (server, symbol, timeframe, time)
  WINDOW k AS (PARTITION BY server, symbol, timeframe ORDER BY time)
),
sig AS (
  SELECT *,
    coalesce(m1 < s2 AND main > s1, false) AND coalesce(rsi > 30 AND rsi < 70, false)
      AND coalesce(close > sma_20 AND close > middle, false) AS buy,
    coalesce(m1 > s2 AND main < s1, false) AND coalesce(rsi > 30 AND rsi < 70, false)
      AND coalesce(close < sma_20 AND close < middle, false) AS sell
  FROM x
),
clean AS ({CLEAN_TICKS_SQL}),
q AS (
  SELECT sig.*, CASE WHEN buy THEN f.ask ELSE f.bid END AS price FROM sig
  JOIN LATERAL (SELECT bid, ask FROM clean c WHERE c.symbol = sig.symbol AND c.ts >= sig.bar_end
                ORDER BY ts, seq LIMIT 1) f ON true
  WHERE buy OR sell
),
snaps AS (SELECT DISTINCT snapshot_ts FROM positions),
held AS (SELECT DISTINCT snapshot_ts, symbol FROM positions WHERE magic = 8898),
o AS (SELECT q.*, (SELECT max(snapshot_ts) FROM snaps WHERE snapshot_ts <= q.bar_end) AS snap FROM q)
SELECT {KEY_SQL}, CASE WHEN buy THEN 'cross_up' ELSE 'cross_down' END AS rule,
       CASE WHEN buy THEN 'buy' ELSE 'sell' END AS side, 0.1 AS volume, price, CAST(8898 AS BIGINT) AS magic,
       CAST(NULL AS VARCHAR) AS comment,
       CASE WHEN buy THEN price - 1.5 * atr ELSE price + 1.5 * atr END AS sl,
       CASE WHEN buy THEN price + 3 * atr ELSE price - 3 * atr END AS tp
FROM o WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.snapshot_ts = o.snap AND h.symbol = o.symbol)
"""

BAR_COOLDOWN_SQL = f"""
WITH RECURSIVE c AS (
  SELECT s.*, n.rn AS bar_no FROM ({BTC_CCI_SQL}) s
  JOIN ({NUMBERED_BARS_SQL.strip()} SELECT * FROM numbered) n USING (server, symbol, timeframe, time)
),
k AS (SELECT *, row_number() OVER (PARTITION BY server, symbol, timeframe ORDER BY bar_no) AS i FROM c),
acc AS (
  SELECT server, symbol, timeframe, i, bar_no AS last, true AS ok, bar_no FROM k WHERE i = 1
  UNION ALL
  SELECT n.server, n.symbol, n.timeframe, n.i,
         CASE WHEN n.bar_no >= acc.last + 3 THEN n.bar_no ELSE acc.last END, n.bar_no >= acc.last + 3, n.bar_no
  FROM acc JOIN k n ON n.server = acc.server AND n.symbol = acc.symbol AND n.timeframe = acc.timeframe
   AND n.i = acc.i + 1
)
SELECT k.server, k.symbol, k.timeframe, k.time, k.rule, CAST(k.bar_no AS BIGINT) AS bar_no, k.side, k.volume, k.price
FROM k JOIN acc USING (server, symbol, timeframe, i) WHERE acc.ok
"""

BAND_REVERSAL_SQL = f"""
WITH RECURSIVE f AS (
  SELECT {KEY_SQL}, b.rn, b.time + {_BAR_LENGTH_SQL} AS bar_end, w.rsi_sma AS rsi, bb.upper_p, bb.lower_p,
         a.atr, ab.avg_body, lag(b.close) OVER k - lag(b.open) OVER k AS prev_body
  FROM ({NUMBERED_BARS_SQL.strip()} SELECT * FROM numbered) b
  JOIN ({RSI_WILDER_SQL}) w USING (server, symbol, timeframe, time)
  JOIN ({BOLLINGER_SQL}) bb USING (server, symbol, timeframe, time)
  JOIN ({ATR_SQL}) a USING (server, symbol, timeframe, time)
  JOIN ({AVERAGE_BODY_SQL}) ab USING (server, symbol, timeframe, time)
  WINDOW k AS (PARTITION BY server, symbol, timeframe ORDER BY time)
),
clean AS ({CLEAN_TICKS_SQL}),
e AS (
  SELECT f.*, q.bid, q.ask, i.digits,
         coalesce(rsi >= 70 AND prev_body < avg_body / 2, false) AS trig,
         coalesce(q.bid > upper_p, false) AS above, coalesce(q.bid < lower_p, false) AS below,
         atr IS NOT NULL AND i.digits IS NOT NULL AS can_order,
         row_number() OVER (PARTITION BY server, symbol, timeframe ORDER BY f.rn) AS j
  FROM f
  JOIN LATERAL (SELECT bid, ask FROM clean c WHERE c.symbol = f.symbol AND c.ts < f.bar_end
                ORDER BY ts DESC, seq DESC LIMIT 1) q ON true
  LEFT JOIN instruments i USING (symbol)
),
st AS (
  SELECT server, symbol, timeframe, 0 AS j, CAST(NULL AS BIGINT) AS last, false AS latched,
         CAST(NULL AS VARCHAR) AS act
  FROM e WHERE j = 1
  UNION ALL
  SELECT n.server, n.symbol, n.timeframe, n.j,
         CASE WHEN (CASE WHEN (st.last IS NOT NULL AND n.rn < st.last + 3) THEN NULL WHEN (CASE WHEN (st.last IS NOT NULL AND n.rn < st.last + 3) THEN st.latched ELSE st.latched OR n.trig END) AND n.above AND n.can_order AND coalesce(n.rsi > 75, false) THEN 'sell_2' WHEN (CASE WHEN (st.last IS NOT NULL AND n.rn < st.last + 3) THEN st.latched ELSE st.latched OR n.trig END) AND n.above AND n.can_order AND coalesce(n.rsi > 70, false) THEN 'sell_1' WHEN NOT (CASE WHEN (st.last IS NOT NULL AND n.rn < st.last + 3) THEN st.latched ELSE st.latched OR n.trig END) AND n.below AND coalesce(n.rsi < 30, false) AND n.can_order THEN 'buy' END) IS NOT NULL THEN n.rn ELSE st.last END,
         (CASE WHEN (st.last IS NOT NULL AND n.rn < st.last + 3) THEN st.latched ELSE st.latched OR n.trig END),
         (CASE WHEN (st.last IS NOT NULL AND n.rn < st.last + 3) THEN NULL WHEN (CASE WHEN (st.last IS NOT NULL AND n.rn < st.last + 3) THEN st.latched ELSE st.latched OR n.trig END) AND n.above AND n.can_order AND coalesce(n.rsi > 75, false) THEN 'sell_2' WHEN (CASE WHEN (st.last IS NOT NULL AND n.rn < st.last + 3) THEN st.latched ELSE st.latched OR n.trig END) AND n.above AND n.can_order AND coalesce(n.rsi > 70, false) THEN 'sell_1' WHEN NOT (CASE WHEN (st.last IS NOT NULL AND n.rn < st.last + 3) THEN st.latched ELSE st.latched OR n.trig END) AND n.below AND coalesce(n.rsi < 30, false) AND n.can_order THEN 'buy' END)
  FROM st
  JOIN e n ON n.server = st.server AND n.symbol = st.symbol AND n.timeframe = st.timeframe AND n.j = st.j + 1
),
t AS (SELECT e.*, st.act FROM e JOIN st USING (server, symbol, timeframe, j) WHERE st.act IS NOT NULL),
p AS (
  SELECT t.*, CASE WHEN act = 'buy' THEN ask ELSE bid END AS price, power(10, digits) AS m FROM t
),
s AS (
  SELECT p.*, CASE WHEN act = 'buy' THEN round((price - 2 * atr) * m) / m
                   ELSE round((price + 2 * atr) * m) / m END AS sl FROM p
)
SELECT {KEY_SQL}, CASE WHEN act = 'buy' THEN 'oversold_buy' ELSE 'overbought_sell' END AS rule,
       CASE WHEN act = 'buy' THEN 'buy' ELSE 'sell' END AS side,
       CASE act WHEN 'sell_2' THEN 0.02 ELSE 0.01 END AS volume, price, CAST(123456 AS BIGINT) AS magic,
       CAST(NULL AS VARCHAR) AS comment, sl,
       CASE WHEN act = 'buy' THEN round((price + (price - sl)) * m) / m
            ELSE round((price - (sl - price)) * m) / m END AS tp
FROM s
"""


def _intent_part(name: str, sql: str, deviation: int, bracketed: bool) -> str:
    stops = "sl, tp" if bracketed else "CAST(NULL AS DOUBLE) AS sl, CAST(NULL AS DOUBLE) AS tp"
    return f"""SELECT '{name}' AS strategy, server, symbol, timeframe, time, rule, side, volume, price, {stops},
       {deviation} AS deviation, magic, comment FROM ({sql})"""


# SQL statement of order_intent_table: the union of every strategy's statement with order fields and ids.
ORDER_INTENTS_SQL = f"""
WITH u AS (
{_intent_part("gold_trend_signals", GOLD_TREND_SQL, 5, False)}
UNION ALL {_intent_part("btc_cci_signals", BTC_CCI_SQL, 5, False)}
UNION ALL {_intent_part("tiered_reversion_signals", TIERED_REVERSION_SQL, 5, False)}
UNION ALL {_intent_part("regime_reversion_signals", REGIME_REVERSION_SQL, 5, False)}
UNION ALL {_intent_part("oil_dip_signals", OIL_DIP_SQL, 5, False)}
UNION ALL {_intent_part("macd_confluence_advisor", MACD_CONFLUENCE_SQL, 5, True)}
UNION ALL {_intent_part("rsi_band_reversal_advisor", BAND_REVERSAL_SQL, 10, True)}
)
SELECT sha256(concat_ws(chr(31), strategy, server, symbol, timeframe, CAST(epoch_us(time) AS VARCHAR), rule))
         AS intent_id,
       strategy, server, symbol, timeframe, time, rule, side, volume, price, sl, tp,
       CAST(deviation AS INTEGER) AS deviation, magic, 'GTC' AS type_time, 'IOC' AS type_filling, comment
FROM u
"""

# SQL statement of flat_only_intents: intents whose symbol is not held under their magic
# number in the snapshot current at the bar's close.
FLAT_ONLY_SQL = f"""
WITH i AS ({ORDER_INTENTS_SQL}),
snaps AS (SELECT DISTINCT snapshot_ts FROM positions),
o AS (SELECT i.*, (SELECT max(snapshot_ts) FROM snaps WHERE snapshot_ts <= i.time + {_BAR_LENGTH_SQL}) AS snap
      FROM i)
SELECT intent_id, strategy, server, symbol, timeframe, time, rule, side, volume, price, magic FROM o
WHERE NOT EXISTS (SELECT 1 FROM positions p WHERE p.snapshot_ts = o.snap AND p.symbol = o.symbol
                  AND p.magic = o.magic)
"""

EXHAUSTION_LATCH_SQL = f"""
WITH x AS (
  SELECT {KEY_SQL}, w.rsi_sma AS rsi, a.avg_body,
         lag(b.close) OVER s - lag(b.open) OVER s AS prev_body
  FROM ({NUMBERED_BARS_SQL.strip()} SELECT * FROM numbered) b
  JOIN ({RSI_WILDER_SQL}) w USING (server, symbol, timeframe, time)
  JOIN ({AVERAGE_BODY_SQL}) a USING (server, symbol, timeframe, time)
  WINDOW s AS (PARTITION BY server, symbol, timeframe ORDER BY time)
),
t AS (SELECT *, coalesce(rsi >= 70 AND prev_body < avg_body / 2, false) AS trigger FROM x)
SELECT {KEY_SQL}, trigger,
       bool_or(trigger) OVER (PARTITION BY server, symbol, timeframe ORDER BY time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latched
FROM t"""


# ---------------------------------------------------------------- news gate

def bars_with_topic(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Adds each bar's news ``topic`` (NULL when the symbol has no instrument row)."""
    return bars.join(instruments.select("symbol", "topic"), "symbol", "left")


def with_verdict(df: DataFrame, verdict_texts: DataFrame, at: str = "bar_end",
                 probes: DataFrame | None = None) -> DataFrame:
    """Adds ``label`` and ``as_of`` of the verdict current at ``at`` for the row's topic.

    ``probes`` (``topic, at``, default ``df``) are the times to look up.
    """
    v = verdict_at(df if probes is None else probes, verdict_history(verdict_texts), at) \
        .select("topic", at, "label", "as_of")
    return (df.join(v, ["topic", at], "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit("missing"))))


def verdict_asof_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """For every bar, the verdict current at its close for its symbol's topic."""
    b = with_bar_end(merged_bars(spark, folder).select(*KEY))
    b = bars_with_topic(b, read_table(spark, folder, "instruments"))
    return with_verdict(b, read_table(spark, folder, "verdict_texts")) \
        .select(*KEY, "topic", "label", "as_of")


def sentiment_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose topic's current verdict is bullish; a missing verdict blocks."""
    return verdict_asof_lookup(spark, folder).filter(F.col("label") == "bullish") \
        .select(*KEY, "topic", "as_of")


# ---------------------------------------------------------------- trend (H1)

def trend_intents(h1_bars: DataFrame, ticks: DataFrame, instruments: DataFrame,
                  verdict_texts: DataFrame) -> DataFrame:
    """Long-only trend entries of merged H1 bars: vote of two, bullish gate, first matching branch."""
    keys = bar_keys(h1_bars)
    t = with_bar_end(trend_frame(ind.with_row_number(h1_bars)))
    t = with_quote(t, ticks, probes=keys)
    t = bars_with_topic(t, instruments)
    t = with_verdict(t, verdict_texts, probes=bars_with_topic(keys, instruments))
    entry = rules.trend_entry(F.col("bid"))
    gated = t.filter((F.col("label") == "bullish") & (F.size(rules.trend_votes()) >= 2))
    return as_intents(gated.withColumn("s", entry).filter(F.col("s").isNotNull()))


def gold_trend_intents(inp: StrategyInputs) -> DataFrame:
    """Trend entries of every H1 series."""
    h1 = inp.bars.filter(F.col("timeframe") == "H1")
    return trend_intents(h1, inp.ticks, inp.instruments, inp.verdict_texts)


# Trend branches whose entry marks the bar as traded; the RSI and CCI branches
# never mark it, so they may order again on later ticks of the same bar.
MARKING_RULES = ("breakout", "support")


def once_per_bar_filter(entries: DataFrame, bar_keys, order_cols, marks: Column) -> DataFrame:
    """Keep the entries of each bar up to its first marking evaluation, or all when none marks.

    Every row of the marking evaluation itself survives (all its tiers); rows
    of later evaluations in that bar are dropped. One window per bar, so the
    partition is bounded by one bar's ticks however hot the symbol is.
    """
    at = F.struct(*order_cols)
    first_mark = F.min(F.when(marks, at)).over(Window.partitionBy(*bar_keys))
    return entries.withColumn("_first_mark", first_mark) \
        .filter(F.col("_first_mark").isNull() | (at <= F.col("_first_mark"))).drop("_first_mark")


def once_per_bar_entries(h1_bars: DataFrame, ticks: DataFrame, instruments: DataFrame,
                         verdict_texts: DataFrame) -> DataFrame:
    """Trend entries at every tick of the forming H1 bar, at most one marking entry per bar.

    ``ticks`` (symbol, ts, seq, bid) are judged by what was known when they came: the bars
    before theirs and the forming bar so far. They are priced at their own bid; the news
    gate is the verdict current at the tick. After the first evaluation whose entry marks
    the bar, later ticks of that bar give no entries. Periods without a stored bar give none.
    """
    # a topic's verdict is the same for all its series: hours without a bullish one need no evaluation
    keys = bars_with_topic(h1_bars.select("symbol", "time"), instruments)
    spans = label_spans(keys, verdict_history(verdict_texts), "time", 3600, "bullish")
    hours = bars_with_topic(history_before(h1_bars, SERIES), instruments).join(spans, ["topic", "time"])
    running = running_bars(ticks.withColumn("time", period_start("ts", 3600)), ("symbol", "time"))
    bullish = F.exists("spans", lambda x: (F.col("ts") >= x["start"]) & (x["end"].isNull() | (F.col("ts") < x["end"])))
    seen = with_typical_mean(running.join(hours, ["symbol", "time"]).filter(bullish))
    now = forming_features()
    seen = seen.select(*KEY, "ts", "seq", "bid", "close", now["rsi_zero"].alias("rsi"), now["cci_20"].alias("cci"),
                       *[now[name].alias(name) for name in ("hist", "sma_5", "sma_20", "resistance", "support")])
    entries = seen.filter(F.size(rules.trend_votes()) >= 2).withColumn("s", rules.trend_entry(F.col("bid")))
    entries = entries.filter(F.col("s").isNotNull()).withColumn("marks_bar", F.col("s.rule").isin(*MARKING_RULES))
    kept = once_per_bar_filter(entries, KEY, ["ts", "seq"], F.col("marks_bar"))
    return kept.select(*KEY, "ts", "seq", "s.rule", "s.side", "s.volume", "s.price",
                       F.lit(rules.DEFAULT_MAGIC).cast("bigint").alias("magic"),
                       F.lit(rules.DEFAULT_COMMENT).cast("string").alias("comment"), "marks_bar")


def once_per_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Trend entries of every stored tick, evaluated on the bar as it formed."""
    bars = merged_bars(spark, folder).filter(F.col("timeframe") == "H1")
    ticks = clean_ticks(spark, folder).select("symbol", "ts", "seq", "bid")
    return once_per_bar_entries(bars, ticks, read_table(spark, folder, "instruments"), read_table(spark, folder, "verdict_texts"))


def gold_trend_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Trend entries written to an intent table and read back."""
    return _written(spark, gold_trend_intents(read_inputs(spark, folder)), "gold_trend_signals", INTENT_COLUMNS)


def trend_vote_frame(spark: SparkSession, folder: str) -> DataFrame:
    return trend_frame(numbered_bars(spark, folder, ("H1",)))


# ---------------------------------------------------------------- CCI dip (M15)

def cci_dip_frame(inp: StrategyInputs) -> DataFrame:
    """M15 bars with CCI(12), bar number and quote at close."""
    m15 = inp.bars.filter(F.col("timeframe") == "M15")
    b = with_bar_end(ind.with_row_number(m15).select(*KEY, "rn", ind.cci_col(12).alias("cci")))
    return with_quote(b, inp.ticks, probes=bar_keys(m15))


def cci_dip_intents(inp: StrategyInputs) -> DataFrame:
    f = cci_dip_frame(inp).filter(rules.holds(F.col("cci") <= -150))
    return as_intents(f.withColumn("s", rules.signal("cci_dip", "buy", 0.02, F.col("ask"))))


def btc_cci_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Buy 0.02 at ask on every M15 bar whose CCI(12) is at or below -150."""
    return cci_dip_intents(read_inputs(spark, folder))


def bar_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """CCI dip signals accepted only three bars after the last accepted one."""
    f = cci_dip_frame(read_inputs(spark, folder)).filter(rules.holds(F.col("cci") <= -150))
    cands = f.select(*KEY, F.lit("cci_dip").alias("rule"), F.col("rn").cast("bigint").alias("bar_no"),
                     F.lit("buy").alias("side"), F.lit(0.02).alias("volume"), F.col("ask").alias("price"))
    return cooldown_filter(cands, SERIES, "bar_no", 3)


# ---------------------------------------------------------------- reversion (M15)

def reversion_signal_frame(inp: StrategyInputs) -> DataFrame:
    """M15 reversion features with the quote at each bar close."""
    m15 = inp.bars.filter(F.col("timeframe") == "M15")
    return with_quote(with_bar_end(reversion_frame_of(inp.bars, inp.instruments)), inp.ticks,
                      probes=bar_keys(m15))


def _explode_intents(df: DataFrame, arr: Column) -> DataFrame:
    return as_intents(df.select("*", F.explode(arr).alias("s")))


def _tiered(c=F.col) -> Column:
    return rules.tiered_reversion(c("bid"), c("ask"))


def _regime(c=F.col) -> Column:
    return rules.regime_reversion(c("bid"), c("ask"))


def _oil(c=F.col) -> Column:
    return rules.oil_dip(c("ask"))


def reversion_intents(inp: StrategyInputs) -> DataFrame:
    """Tiered, regime and oil-dip intents from one reversion feature frame.

    The three rule sets read the same features and quote, so they are
    evaluated in one pass: each row's signals are tagged with their rule set
    and exploded once. Adds ``strategy``.
    """
    def tagged(name: str, arr: Column) -> Column:
        return F.transform(arr, lambda s: F.struct(F.lit(name).alias("strategy"), s.alias("s")))

    arr = F.concat(tagged("tiered_reversion_signals", _tiered()),
                   tagged("regime_reversion_signals", _regime()),
                   tagged("oil_dip_signals", _oil()))
    x = reversion_signal_frame(inp).select(*KEY, F.explode(arr).alias("x"))
    return x.select(F.col("x.strategy").alias("strategy"), *KEY, F.col("x.s").alias("s")) \
        .select("strategy", *KEY, "s.rule", "s.side", "s.volume", "s.price",
                F.lit(rules.DEFAULT_MAGIC).cast("bigint").alias("magic"),
                F.lit(rules.DEFAULT_COMMENT).cast("string").alias("comment"))


def tiered_reversion_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Band-touch entries with independent RSI-or-CCI tiers, all priced at bid."""
    return _explode_intents(reversion_signal_frame(read_inputs(spark, folder)), _tiered())


def regime_reversion_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Dip buys and rally sells filtered by the daily RSI, first match per side."""
    return _explode_intents(reversion_signal_frame(read_inputs(spark, folder)), _regime())


def oil_dip_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Long-only dip entries with no daily filter."""
    return _explode_intents(reversion_signal_frame(read_inputs(spark, folder)), _oil())


def regime_routed_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Regime rules when the daily RSI is extreme, tiered rules otherwise."""
    f = reversion_signal_frame(read_inputs(spark, folder))
    arr = F.when(rules.extreme_daily(F.col("daily_rsi")), _regime()).otherwise(_tiered())
    return _explode_intents(f, arr)


# ---------------------------------------------------------------- MACD advisor

def _flat_only(df: DataFrame, positions: DataFrame, magic_col: Column,
               probes: DataFrame | None = None) -> DataFrame:
    """Drop rows whose symbol is held under ``magic_col`` in the snapshot current at bar close.

    ``probes`` (with ``bar_end``, default ``df``) are the closes to look up.
    """
    snap = snapshot_at(df if probes is None else probes, positions, "bar_end")
    held = holdings(positions).withColumnRenamed("magic", "_held_magic")
    d = df.withColumn("_magic", magic_col).join(snap, "bar_end", "left")
    d = d.join(held, (d.snapshot_ts == held.snapshot_ts) & (d.symbol == held.symbol)
               & (d._magic == held._held_magic), "left_anti")
    return d.drop("_magic", "snapshot_ts")


def macd_confluence_intents(inp: StrategyInputs) -> DataFrame:
    """MACD cross with RSI and average filters, bracketed by ATR, only when flat."""
    b = ind.with_atr(ind.with_row_number(inp.bars), 14)
    b = b.select(*KEY, "rn", "close", "atr", ind.sma_col(20).alias("sma_20"),
                 ind.bollinger_cols(20)["middle"].alias("middle"))
    p = (12, 26, 9)
    r = with_recurrences(b, [("macd_main", p, "main"), ("macd_main_sma", p, "signal"),
                             ("rsi_sma", 14, "rsi")])
    w = ind.series_window()
    up, down = ind.strict_cross(F.col("main"), F.lag("signal", 1).over(w),
                                F.lag("main", 1).over(w), F.lag("signal", 2).over(w))
    c = F.col
    neutral = rules.holds((c("rsi") > 30) & (c("rsi") < 70))
    buy = up & neutral & rules.holds((c("close") > c("sma_20")) & (c("close") > c("middle")))
    sell = down & neutral & rules.holds((c("close") < c("sma_20")) & (c("close") < c("middle")))
    sig = r.select(*KEY, "atr", buy.alias("buy"), sell.alias("sell")).filter(c("buy") | c("sell"))
    keys = bar_keys(inp.bars)
    sig = with_quote(with_bar_end(sig), inp.ticks, direction="forward", probes=keys)
    price = F.when(c("buy"), c("ask")).otherwise(c("bid"))
    sgn = F.when(c("buy"), F.lit(1.0)).otherwise(F.lit(-1.0))
    out = sig.select(*KEY, "bar_end",
                     F.when(c("buy"), F.lit("cross_up")).otherwise(F.lit("cross_down")).alias("rule"),
                     F.when(c("buy"), F.lit("buy")).otherwise(F.lit("sell")).alias("side"),
                     F.lit(0.1).alias("volume"), price.alias("price"),
                     F.lit(MACD_MAGIC).cast("bigint").alias("magic"), F.lit(None).cast("string").alias("comment"),
                     (price - sgn * 1.5 * c("atr")).alias("sl"), (price + sgn * 3.0 * c("atr")).alias("tp"))
    out = _flat_only(out, inp.positions, F.col("magic"), probes=keys)
    return out.select(*BRACKET_INTENT_COLUMNS)


def macd_confluence_advisor(spark: SparkSession, folder: str) -> DataFrame:
    """MACD confluence entries of every series, with ATR brackets, only when flat."""
    return macd_confluence_intents(read_inputs(spark, folder))


# ---------------------------------------------------------------- band reversal advisor

def band_reversal_candidates(bars: DataFrame, ticks: DataFrame, instruments: DataFrame,
                             absolute_body: bool = False) -> DataFrame:
    """Rows that could set the latch or trade, with the flags the scan reads.

    ``bars`` are merged bars of any set of series; features are computed per
    series, each bar is priced with the last quote before its close (bars
    without a quote are not evaluated), and only rows that can change state
    are kept for the sequential scan. The small-candle test compares the
    previous bar's signed body (close - open), so any falling candle passes;
    ``absolute_body=True`` compares its size instead.
    """
    b = ind.with_atr(ind.with_row_number(bars), 14)
    bb = ind.bollinger_cols(20)
    w = ind.series_window()
    prev_body = F.lag("close", 1).over(w) - F.lag("open", 1).over(w)
    if absolute_body:
        prev_body = F.abs(prev_body)
    b = b.select(*KEY, "rn", "close", "open", "atr", bb["upper_p"].alias("upper"), bb["lower_p"].alias("lower"),
                 ind.avg_body_col(20).alias("avg_body"),
                 prev_body.alias("prev_body"))
    r = with_recurrences(b, [("rsi_sma", 14, "rsi")])
    r = with_quote(with_bar_end(r), ticks, probes=bar_keys(bars))
    r = r.join(instruments.select("symbol", "digits"), "symbol", "left")
    c = F.col
    flags = r.select(
        *KEY, "bar_end", c("rn").cast("bigint").alias("bar_no"), "bid", "ask", "atr", "digits",
        rules.holds((c("rsi") >= 70) & (c("prev_body") < c("avg_body") / 2)).alias("trigger"),
        rules.holds(c("bid") > c("upper")).alias("above_upper"),
        rules.holds(c("bid") < c("lower")).alias("below_lower"),
        rules.holds(c("rsi") > 75).alias("rsi_gt75"), rules.holds(c("rsi") > 70).alias("rsi_gt70"),
        rules.holds(c("rsi") < 30).alias("rsi_lt30"),
        (c("atr").isNotNull() & c("digits").isNotNull()).alias("can_order"))
    return flags.filter(c("trigger") | (c("above_upper") & c("rsi_gt70")) | (c("below_lower") & c("rsi_lt30")))


def band_reversal_orders(trades: DataFrame) -> DataFrame:
    """Price, stop and target of scanned trades: stop 2 ATR away, rounded; target mirrors it."""
    c = F.col
    is_buy = c("side") == "buy"
    price = F.when(is_buy, c("ask")).otherwise(c("bid"))
    sl = F.when(is_buy, round_to_digits(price - 2 * c("atr"), c("digits"))) \
        .otherwise(round_to_digits(price + 2 * c("atr"), c("digits")))
    t = trades.withColumn("price", price).withColumn("sl", sl)
    tp = F.when(is_buy, round_to_digits(c("price") + (c("price") - c("sl")), c("digits"))) \
        .otherwise(round_to_digits(c("price") - (c("sl") - c("price")), c("digits")))
    return t.select(*KEY, "rule", "side", "volume", "price", F.lit(BAND_MAGIC).cast("bigint").alias("magic"),
                    F.lit(None).cast("string").alias("comment"), "sl", tp.alias("tp"))


def band_reversal_intents(inp: StrategyInputs) -> DataFrame:
    cands = band_reversal_candidates(inp.bars, inp.ticks, inp.instruments)
    return band_reversal_orders(band_reversal_scan(cands, SERIES, 3))


def rsi_band_reversal_advisor(spark: SparkSession, folder: str) -> DataFrame:
    """RSI/Bollinger reversal entries with latch, three-bar cooldown and 2-ATR brackets."""
    return band_reversal_intents(read_inputs(spark, folder))


def exhaustion_latch(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the latch set by the first overbought bar after a small or falling candle."""
    b = numbered_bars(spark, folder)
    w = ind.series_window()
    b = b.select(*KEY, "close", ind.avg_body_col(20).alias("avg_body"),
                 (F.lag("close", 1).over(w) - F.lag("open", 1).over(w)).alias("prev_body"))
    r = with_recurrences(b, [("rsi_sma", 14, "rsi")])
    trig = rules.holds((F.col("rsi") >= 70) & (F.col("prev_body") < F.col("avg_body") / 2))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (r.withColumn("trigger", trig)
            .withColumn("latched", F.max(F.col("trigger").cast("int")).over(run) == 1)
            .select(*KEY, "trigger", "latched"))


# ---------------------------------------------------------------- positions per bar

def position_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Side of the first MACD-strategy position in the symbol at each bar close; -1 when flat."""
    b = with_bar_end(merged_bars(spark, folder).select(*KEY))
    pos = distinct_positions(read_table(spark, folder, "positions"))
    snap = snapshot_at(b, pos, "bar_end")
    first = (pos.filter(F.col("magic") == MACD_MAGIC).groupBy("snapshot_ts", "symbol")
             .agg(F.min_by("type", "ticket").alias("pos_type")))
    return (b.join(snap, "bar_end", "left").join(first, ["snapshot_ts", "symbol"], "left")
            .select(*KEY, "snapshot_ts", F.coalesce(F.col("pos_type"), F.lit(-1)).cast("int").alias("pos_type")))


# ---------------------------------------------------------------- sessions, quotes

# Strategies each trading session runs: 1 Asia, 2 Europe, 3 US.
SESSION_STRATEGIES = {1: ["crypto_cci"], 2: ["gold_trend", "crypto_cci"], 3: ["exits"]}


def session_router(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar close tagged with its Shanghai session and the strategies that session runs."""
    b = with_bar_end(merged_bars(spark, folder).select(*KEY))
    s = F.col("session")
    runs = None
    for k, names in SESSION_STRATEGIES.items():
        arr = F.array(*[F.lit(n) for n in names])
        runs = F.when(s == k, arr) if runs is None else runs.when(s == k, arr)
    return (b.withColumn("session", trading_session(F.col("bar_end")))
            .select(*KEY, "session", F.explode(runs).alias("strategy")))


def quote_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar with the last quote before its close and the first at or after it."""
    b = with_bar_end(merged_bars(spark, folder).select(*KEY))
    t = usable_quotes(spark, folder)
    back = quote_lookup(b, t, "bar_end", "backward", inclusive=False, prefix="back_")
    fwd = quote_lookup(b, t, "bar_end", "forward", inclusive=True, prefix="fwd_")
    return (b.join(back, ["symbol", "bar_end"], "left").join(fwd, ["symbol", "bar_end"], "left")
            .select(*KEY, "bar_end", "back_ts", "back_bid", "back_ask", "fwd_ts", "fwd_bid", "fwd_ask"))


# ---------------------------------------------------------------- intent table

INTENT_TABLE_COLUMNS = ["intent_id", "strategy", *KEY, "rule", "side", "volume", "price", "sl", "tp",
                        "deviation", "magic", "type_time", "type_filling", "comment"]

STRATEGY_DEVIATION = {"rsi_band_reversal_advisor": 10}


def intent_id(*cols: Column) -> Column:
    """Stable text id of an intent key (SHA-256 of its fields, time as epoch micros)."""
    return F.sha2(F.concat_ws("\u001f", *[c.cast("string") for c in cols]), 256)


def collect_intents(spark: SparkSession, folder: str) -> DataFrame:
    """Union of every strategy's intents with market-order fields and stable ids.

    The bar merge and the quotes at bar closes are stored once for all strategies, and
    the three reversion rule sets share one feature frame.
    """
    inp = stored_inputs(spark, folder)
    parts = {
        "gold_trend_signals": gold_trend_intents(inp),
        "btc_cci_signals": cci_dip_intents(inp),
        "macd_confluence_advisor": macd_confluence_intents(inp),
        "rsi_band_reversal_advisor": band_reversal_intents(inp),
    }
    u = reversion_intents(inp)
    for name, df in parts.items():
        d = df.select(F.lit(name).alias("strategy"), *df.columns)
        u = u.unionByName(d, allowMissingColumns=True)
    dev = F.when(F.col("strategy") == "rsi_band_reversal_advisor", F.lit(10)).otherwise(F.lit(5))
    return u.select(
        intent_id(F.col("strategy"), F.col("server"), F.col("symbol"), F.col("timeframe"),
                  F.unix_micros("time"), F.col("rule")).alias("intent_id"),
        "strategy", *KEY, "rule", "side", "volume", "price", "sl", "tp", dev.cast("int").alias("deviation"),
        "magic", F.lit("GTC").alias("type_time"), F.lit("IOC").alias("type_filling"), "comment")


def order_intent_table(spark: SparkSession, folder: str) -> DataFrame:
    """All strategy intents written as one table and read back."""
    return _written(spark, collect_intents(spark, folder), "order_intent_table", INTENT_TABLE_COLUMNS)


FLAT_COLUMNS = ["intent_id", "strategy", *KEY, "rule", "side", "volume", "price", "magic"]


def flat_only_intents(spark: SparkSession, folder: str) -> DataFrame:
    """Intents of strategies that hold nothing in the symbol under their own magic number.

    The intent table is written first; the snapshot lookup and the anti-join
    then read the stored table instead of recomputing every strategy.
    """
    i = with_bar_end(_written(spark, collect_intents(spark, folder), "flat_only_intents", INTENT_TABLE_COLUMNS))
    return _flat_only(i, read_table(spark, folder, "positions"), F.col("magic")).select(*FLAT_COLUMNS)


# ---------------------------------------------------------------- contextual exits

def contextual_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Screen auto positions against a target chosen from the latest M15 signals.

    The bar is the newest M15 bar of the position's symbol (any server) closed
    at or before the snapshot. Target 30 when the tiered or regime rules fired
    on that bar, 5 when the tiered rules did not sell there, 10 when the regime
    rules did not sell there; the lowest applicable target is used; stop -15.
    """
    from marketlens.operators.asof import asof_lookup
    from marketlens.plans.exits import close_orders, is_auto, money_screen

    pos = distinct_positions(read_table(spark, folder, "positions")).filter(is_auto())
    m15 = with_bar_end(merged_bars(spark, folder).filter(F.col("timeframe") == "M15").select(*KEY))
    ev = m15.select("symbol", "bar_end", "time").distinct()
    bar = asof_lookup(pos, ev, ["symbol"], "snapshot_ts", "bar_end", [F.col("time").alias("bar_time")],
                      "backward", inclusive=True)
    c = F.col
    is_t = c("strategy") == "tiered_reversion_signals"
    is_r = c("strategy") == "regime_reversion_signals"
    sell = c("side") == "sell"
    # one pass over the reversion intents gives all four flags of each bar
    sig = (reversion_intents(read_inputs(spark, folder)).filter(is_t | is_r)
           .groupBy("symbol", "time")
           .agg(F.bool_or(is_t).alias("t_any"), F.bool_or(is_t & sell).alias("t_sell"),
                F.bool_or(is_r).alias("r_any"), F.bool_or(is_r & sell).alias("r_sell"))
           .withColumnRenamed("time", "bar_time"))
    p = (pos.join(bar.filter(F.col("bar_time").isNotNull()), ["symbol", "snapshot_ts"])
         .join(sig, ["symbol", "bar_time"], "left"))
    fired = F.coalesce(c("t_any"), F.lit(False)) | F.coalesce(c("r_any"), F.lit(False))
    target = F.least(F.when(fired, F.lit(30.0)),
                     F.when(~F.coalesce(c("t_sell"), F.lit(False)), F.lit(5.0)),
                     F.when(~F.coalesce(c("r_sell"), F.lit(False)), F.lit(10.0)))
    p = p.withColumn("target_used", target)
    reason = money_screen(-15.0, c("target_used"), F.lit(True), F.lit(True))
    screened = p.withColumn("reason", reason).filter(c("reason").isNotNull())
    return close_orders(screened, "target_used")
