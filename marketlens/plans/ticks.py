"""Jobs over the tick table: cleansing, bars from ticks, first ticks, forming bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.time import TIMEFRAME_SECONDS, MICROS, period_start, timeframes_array
from marketlens.plans.features import TREND_FEATURES_SQL
from marketlens.operators import indicators as ind
from marketlens.operators.forming import forming_features, history_before, running_bars, with_typical_mean
from marketlens.operators.quotes import latest_quotes
from marketlens.session import new_run_dir
from marketlens.sources.tables import read_table, read_written
from marketlens.sources.ticks import CLEAN_TICKS_SQL, clean_ticks, cleanse_ticks, usable_quotes, write_tick_tables

BAR_COLUMNS = ["symbol", "timeframe", "time", "bar_end", "open", "high", "low", "close",
               "tick_volume", "spread", "real_volume"]


# SQL statement of tick_cleanse: the clean tick table itself.
TICK_CLEANSE_SQL = CLEAN_TICKS_SQL


def tick_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean tick table and its quarantine; return the clean table."""
    raw = read_table(spark, folder, "ticks").select("seq", "symbol", "ts", "bid", "ask", "received_at")
    clean, quarantine = cleanse_ticks(raw)
    clean_path, _ = write_tick_tables(clean, quarantine, new_run_dir(spark, "tick_cleanse"))
    return read_written(spark, clean_path, clean.schema).select("seq", "symbol", "ts", "bid", "ask", "received_at")


def _finest_bars(ticks: DataFrame, seconds: int) -> DataFrame:
    """OHLC of each symbol and epoch-aligned period of ``seconds`` from bid ticks."""
    order = F.struct("ts", "seq")
    return (ticks.select("symbol", "ts", "seq", "bid", period_start("ts", seconds).alias("time"))
            .groupBy("symbol", "time")
            .agg(F.min_by("bid", order).alias("open"), F.max("bid").alias("high"),
                 F.min("bid").alias("low"), F.max_by("bid", order).alias("close"),
                 F.count(F.lit(1)).alias("tick_volume")))


def _roll_up(bars: DataFrame, seconds: int) -> DataFrame:
    """Coarser bars from finer ones; periods nest because all align to the epoch."""
    return (bars.select("*", period_start("time", seconds).alias("_p"))
            .groupBy("symbol", "_p")
            .agg(F.min_by("open", "time").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "time").alias("close"),
                 F.sum("tick_volume").alias("tick_volume"))
            .withColumnRenamed("_p", "time"))


def _finish(bars: DataFrame, tf: str) -> DataFrame:
    sec = TIMEFRAME_SECONDS[tf]
    return bars.select("symbol", F.lit(tf).alias("timeframe"), "time",
                       F.timestamp_micros(F.unix_micros("time") + sec * MICROS).alias("bar_end"),
                       "open", "high", "low", "close", "tick_volume",
                       F.lit(None).cast("int").alias("spread"), F.lit(None).cast("bigint").alias("real_volume"))


def build_tick_bars(ticks: DataFrame, timeframes=("M15", "H1", "D1")) -> DataFrame:
    """M15, H1 and D1 bars from clean ticks; periods without ticks give no bar.

    Ticks are aggregated once, to the finest timeframe, with map-side partial
    aggregation (a hot symbol is combined before the shuffle); coarser bars
    are rolled up from those rows instead of re-reading the ticks.
    """
    tfs = sorted(timeframes, key=lambda t: TIMEFRAME_SECONDS[t])
    finest = _finest_bars(ticks, TIMEFRAME_SECONDS[tfs[0]])
    out = [_finish(finest, tfs[0])]
    for tf in tfs[1:]:
        out.append(_finish(_roll_up(finest, TIMEFRAME_SECONDS[tf]), tf))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def tick_bars_build(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of every symbol and timeframe from the clean ticks."""
    return build_tick_bars(clean_ticks(spark, folder)).select(*BAR_COLUMNS)


def first_tick_per_bar(spark: SparkSession, folder: str) -> DataFrame:
    """The first tick (by ts, seq) of every bar period of every symbol."""
    t = usable_quotes(spark, folder)
    order = F.struct("ts", "seq")
    q = F.struct("ts", "seq", "bid", "ask")
    finest = (t.select("symbol", "ts", "seq", "bid", "ask", period_start("ts", 900).alias("time"))
              .groupBy("symbol", "time").agg(F.min_by(q, order).alias("q")))
    parts = [finest.select("symbol", F.lit("M15").alias("timeframe"), "time", "q")]
    for tf in ("H1", "D1"):
        parts.append(finest.groupBy("symbol", period_start("time", TIMEFRAME_SECONDS[tf]).alias("time"))
                     .agg(F.min_by("q", F.struct("q.ts", "q.seq")).alias("q"))
                     .select("symbol", F.lit(tf).alias("timeframe"), "time", "q"))
    res = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return res.select("symbol", "timeframe", "time", "q.seq", "q.ts", "q.bid", "q.ask")


# A tick counts towards a bar when it arrives at most this long after the bar's close.
LATE_AFTER_SECONDS = 600


def tick_bar_deadlines(ticks: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """One row per tick and timeframe with its bar's open time and arrival deadline."""
    tfs = F.explode(F.array(*[F.struct(F.lit(tf).alias("tf"), F.lit(sec * MICROS).alias("len"))
                              for tf, sec in TIMEFRAME_SECONDS.items()]))
    x = ticks.select("symbol", "ts", "seq", "bid", "received_at", tfs.alias("_tf"))
    us = F.unix_micros("ts")
    start = us - F.pmod(us, F.col("_tf.len"))
    return x.select("symbol", F.col("_tf.tf").alias("timeframe"), F.timestamp_micros(start).alias("time"),
                    "ts", "seq", "bid", "received_at",
                    F.timestamp_micros(start + F.col("_tf.len") + late_after_seconds * MICROS).alias("deadline"))


def late_tick_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per bar, the clean ticks that arrived more than ten minutes after the bar closed.

    These are the ticks a live bar feed leaves out of its bars; the count is
    a feed-latency report per symbol, timeframe and bar.
    """
    rows = tick_bar_deadlines(clean_ticks(spark, folder).select("symbol", "ts", "seq", "bid", "received_at"))
    return (rows.filter(F.col("received_at") > F.col("deadline"))
            .groupBy("symbol", "timeframe", "time")
            .agg(F.count(F.lit(1)).alias("late_ticks"),
                 F.max(F.unix_micros("received_at") - F.unix_micros("deadline")).alias("worst_delay_us")))


# SQL statement of latest_quote: the newest clean tick of each symbol by (ts, seq).
LATEST_QUOTE_SQL = f"""
WITH clean AS ({CLEAN_TICKS_SQL})
SELECT symbol, ts, seq, bid, ask FROM clean
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, seq DESC) = 1
"""

# Clean ticks once per timeframe with the epoch-aligned start ``p`` (seconds)
# of the period holding each tick; a tick exactly at a period end opens the next.
_TICK_PERIODS_SQL = f"""
WITH clean AS ({CLEAN_TICKS_SQL}),
periods AS (
  SELECT *, 'M15' AS timeframe, CAST(900 AS BIGINT) AS secs FROM clean
  UNION ALL SELECT *, 'H1' AS timeframe, CAST(3600 AS BIGINT) AS secs FROM clean
  UNION ALL SELECT *, 'D1' AS timeframe, CAST(86400 AS BIGINT) AS secs FROM clean
),
x AS (SELECT *, (epoch_us(ts) // (secs * 1000000)) * secs AS p FROM periods)"""

# SQL statement of tick_bars_build: OHLC of bid per symbol, timeframe and period.
TICK_BARS_SQL = _TICK_PERIODS_SQL + """
SELECT symbol, timeframe, to_timestamp(p) AS time, to_timestamp(p + secs) AS bar_end,
       arg_min(bid, (ts, seq)) AS open, max(bid) AS high, min(bid) AS low, arg_max(bid, (ts, seq)) AS close,
       count(*) AS tick_volume, CAST(NULL AS INTEGER) AS spread, CAST(NULL AS BIGINT) AS real_volume
FROM x GROUP BY symbol, timeframe, p, secs
"""

# SQL statement of first_tick_per_bar: the first tick by (ts, seq) of every period.
FIRST_TICK_SQL = _TICK_PERIODS_SQL + """
SELECT symbol, timeframe, to_timestamp(p) AS time, seq, ts, bid, ask FROM x
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, p ORDER BY ts, seq) = 1
"""

# SQL statement of late_tick_counts: ticks received more than ten minutes after their bar's close.
LATE_TICKS_SQL = _TICK_PERIODS_SQL + """,
d AS (SELECT *, (p + secs + 600) * 1000000 AS deadline_us FROM x)
SELECT symbol, timeframe, to_timestamp(p) AS time, count(*) AS late_ticks,
       max(epoch_us(received_at) - deadline_us) AS worst_delay_us
FROM d WHERE epoch_us(received_at) > deadline_us GROUP BY symbol, timeframe, p
"""

# SQL statement of forming_bar: running OHLC of each M15 and H1 period at every tick, and a
# 20-bar mean of the 19 previous bars' closes and this tick's bid.
FORMING_BAR_SQL = _TICK_PERIODS_SQL + """,
y AS (SELECT * FROM x WHERE timeframe IN ('M15', 'H1')),
closes AS (SELECT symbol, timeframe, p, arg_max(bid, (ts, seq)) AS close FROM y GROUP BY symbol, timeframe, p),
ctx AS (
  SELECT symbol, timeframe, p,
         sum(close) OVER (PARTITION BY symbol, timeframe ORDER BY p ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) AS s19,
         count(close) OVER (PARTITION BY symbol, timeframe ORDER BY p ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING)
           AS n19
  FROM closes
)
SELECT seq, timeframe, symbol, to_timestamp(p) AS time, first_value(bid) OVER run AS open,
       max(bid) OVER run AS high, min(bid) OVER run AS low, bid AS close, count(*) OVER run AS n_ticks,
       CASE WHEN n19 = 19 THEN (s19 + bid) / 20 END AS sma_20
FROM y JOIN ctx USING (symbol, timeframe, p)
WINDOW run AS (PARTITION BY symbol, timeframe, p ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def latest_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Newest clean bid and ask per symbol."""
    return latest_quotes(usable_quotes(spark, folder)).select("symbol", "ts", "seq", "bid", "ask")


def forming_bar(spark: SparkSession, folder: str) -> DataFrame:
    """The unfinished M15 and H1 bar as seen at every tick, with a 20-bar SMA.

    Running aggregates are windows over one bar period (bounded by time, so a
    hot symbol never lands in one task). The SMA adds this tick's bid to the
    sum of the 19 previous completed bars, which is computed once per bar on
    the bar table and equi-joined to the ticks.
    """
    t = clean_ticks(spark, folder).select("seq", "symbol", "ts", "bid")
    bars = build_tick_bars(t, ("M15", "H1"))
    prev = Window.partitionBy("symbol", "timeframe").orderBy("time").rowsBetween(-19, -1)
    bar_ctx = bars.select("symbol", "timeframe", "time", F.sum("close").over(prev).alias("_s19"),
                          F.count("close").over(prev).alias("_n19"))
    tfs = F.explode(F.array(*[F.struct(F.lit(tf).alias("tf"), F.lit(TIMEFRAME_SECONDS[tf] * MICROS).alias("len"))
                              for tf in ("M15", "H1")]))
    ex = t.select("*", tfs.alias("_tf"))
    us = F.unix_micros("ts")
    ex = ex.select("seq", "symbol", "ts", "bid", F.col("_tf.tf").alias("timeframe"),
                   F.timestamp_micros(us - F.pmod(us, F.col("_tf.len"))).alias("time"))
    w = Window.partitionBy("symbol", "timeframe", "time").orderBy("ts", "seq")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fb = ex.select("seq", "timeframe", "symbol", "time", "bid",
                   F.first("bid").over(run).alias("open"), F.max("bid").over(run).alias("high"),
                   F.min("bid").over(run).alias("low"), F.col("bid").alias("close"),
                   F.count(F.lit(1)).over(run).alias("n_ticks"))
    j = fb.join(bar_ctx, ["symbol", "timeframe", "time"], "left")
    return j.select("seq", "timeframe", "symbol", "time", "open", "high", "low", "close", "n_ticks",
                    F.when(F.col("_n19") == 19, (F.col("_s19") + F.col("close")) / 20).alias("sma_20"))


def ticks_by_timeframe(ticks: DataFrame) -> DataFrame:
    """Each tick once per timeframe, with the start of the period that holds it as ``time``."""
    tf = F.explode(timeframes_array())
    return ticks.select("*", tf.alias("_tf")).select(
        *ticks.columns, F.col("_tf.timeframe").alias("timeframe"),
        period_start("ts", F.col("_tf.seconds").cast("bigint") * MICROS).alias("time"))


def live_tick_features(spark: SparkSession, folder: str) -> DataFrame:
    """All strategy indicators at every tick, with the unfinished bar as the newest row.

    This is what a live strategy sees before a bar closes. Ticks are shuffled once, by bar;
    the running bar, and the join with what earlier bars contribute, share that shuffle.
    """
    # copies of a tick don't change a bar's prices, so the bars need no clean tick table
    bars = build_tick_bars(usable_quotes(spark, folder))
    before = history_before(bars, ("symbol", "timeframe"))
    ticks = ticks_by_timeframe(clean_ticks(spark, folder).select("seq", "symbol", "ts", "bid"))
    running = running_bars(ticks, ("symbol", "timeframe", "time"))
    seen = with_typical_mean(running.join(before, ["symbol", "timeframe", "time"]))
    return seen.select("seq", "timeframe", "symbol", "time", "close",
                       *[c.alias(name) for name, c in forming_features().items()])


# SQL statement of tick_indicator_chain: the trend feature statement run over the H1 bars built
# from the clean ticks (given as the ``bars`` it reads, one series per symbol).
TICK_CHAIN_SQL = f"""
WITH bars AS (
  SELECT '' AS server, symbol, timeframe, time, open, high, low, close, tick_volume, spread, real_volume,
         TIMESTAMPTZ '9999-01-01 00:00:00+00' AS downloaded_at
  FROM ({TICK_BARS_SQL}) b WHERE timeframe = 'H1'
)
SELECT symbol, time, close, rsi, hist, sma_5, sma_20, cci, resistance, support FROM ({TREND_FEATURES_SQL}) t
"""


def tick_indicator_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ticks to H1 trend features: clean, build bars, compute the indicators."""
    from marketlens.plans.features import TREND_COLUMNS, trend_frame
    bars = build_tick_bars(clean_ticks(spark, folder), ("M15", "H1")).filter(F.col("timeframe") == "H1")
    bars = bars.repartition("symbol")
    numbered = ind.with_row_number(bars, ("symbol",))
    return trend_frame(numbered, keys=("symbol",)).select("symbol", "time", *TREND_COLUMNS)
