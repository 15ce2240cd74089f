"""Indicator jobs over the merged bar table.

Every job reads the stored downloads, merges them (one shuffle by series) and
computes its columns with series windows and, for recurrences, one keyed scan;
both reuse the merge's partitioning. A series is ``(server, symbol,
timeframe)`` in time order; row 1 is the oldest bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.time import bar_end
from marketlens.operators import indicators as ind
from marketlens.operators.recursive import with_recurrences
from marketlens.sources.bars import MERGED_BARS_SQL, SERIES, merged_bars
from marketlens.sources.tables import read_table, read_written

KEY = [*SERIES, "time"]
SMA_PERIODS = (5, 14, 20, 21, 50)
CCI_PERIODS = (12, 14, 20)
RSI_SPAN_PERIODS = (12, 14, 20)


def numbered_bars(spark: SparkSession, folder: str, timeframes: tuple[str, ...] | None = None) -> DataFrame:
    """Merged bars with ``rn`` (1 = oldest bar of the series).

    Filtering whole timeframes keeps whole series, so no warm-up row is lost;
    the filter reaches the Parquet scan.
    """
    bars = merged_bars(spark, folder)
    if timeframes:
        bars = bars.filter(F.col("timeframe").isin(*timeframes))
    return ind.with_row_number(bars)


# ---------------------------------------------------------------- bounded windows

# ---------------------------------------------------------------- SQL statements of the bounded windows
# Plain SQL over the stored tables for the window indicators; the tests run
# them on a separate SQL engine and compare with the DataFrame jobs.

NUMBERED_BARS_SQL = f"""
WITH merged AS ({MERGED_BARS_SQL}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY server, symbol, timeframe ORDER BY time) AS rn FROM merged
)"""
_SERIES_ROWS = "PARTITION BY server, symbol, timeframe ORDER BY time ROWS BETWEEN {n} PRECEDING AND CURRENT ROW"

SMA_SQL = NUMBERED_BARS_SQL + """
SELECT server, symbol, timeframe, time,
""" + ",\n".join(f"  CASE WHEN rn >= {n} THEN avg(close) OVER ({_SERIES_ROWS.format(n=n - 1)}) END AS sma_{n}"
                  for n in (5, 14, 20, 21, 50)) + """
FROM numbered"""

GAIN_LOSS_SQL = NUMBERED_BARS_SQL + """
SELECT server, symbol, timeframe, time,
  coalesce(greatest(close - lag(close) OVER w, 0), 0) AS gain,
  coalesce(greatest(lag(close) OVER w - close, 0), 0) AS loss
FROM numbered
WINDOW w AS (PARTITION BY server, symbol, timeframe ORDER BY time)"""

SUPPORT_RESISTANCE_SQL = NUMBERED_BARS_SQL + f"""
SELECT server, symbol, timeframe, time,
  max(high) OVER ({_SERIES_ROWS.format(n=19)}) AS resistance,
  min(low) OVER ({_SERIES_ROWS.format(n=19)}) AS support
FROM numbered"""

AVERAGE_BODY_SQL = NUMBERED_BARS_SQL + f"""
SELECT server, symbol, timeframe, time, avg(abs(close - open)) OVER ({_SERIES_ROWS.format(n=19)}) AS avg_body
FROM numbered"""

BAR_SHIFT_SQL = NUMBERED_BARS_SQL + """
SELECT server, symbol, timeframe, time,
""" + ",\n".join(f"  lag({c}, {k}) OVER (PARTITION BY server, symbol, timeframe ORDER BY time) AS {c}_{k}"
                  for k in (1, 2) for c in ("open", "high", "low", "close")) + """
FROM numbered"""

ATR_SQL = NUMBERED_BARS_SQL + f""",
ranges AS (
  SELECT *, greatest(high, lag(close) OVER s) - least(low, lag(close) OVER s) AS tr
  FROM numbered WINDOW s AS (PARTITION BY server, symbol, timeframe ORDER BY time)
)
SELECT server, symbol, timeframe, time,
  CASE WHEN rn >= 15 THEN avg(tr) OVER ({_SERIES_ROWS.format(n=13)}) END AS atr
FROM ranges"""

CURRENT_BAR_SQL = f"""
WITH merged AS ({MERGED_BARS_SQL})
SELECT server, symbol, timeframe, max(time) AS newest_time, count(*) AS n_bars,
       arg_max(is_forming, time) AS forming
FROM merged GROUP BY server, symbol, timeframe"""

_W20 = "w AS (PARTITION BY server, symbol, timeframe ORDER BY time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"

BOLLINGER_SQL = NUMBERED_BARS_SQL + f"""
SELECT server, symbol, timeframe, time,
  CASE WHEN rn >= 20 THEN avg(close) OVER w END AS middle,
  CASE WHEN rn >= 20 THEN avg(close) OVER w + 2 * stddev_samp(close) OVER w END AS upper_s,
  CASE WHEN rn >= 20 THEN avg(close) OVER w - 2 * stddev_samp(close) OVER w END AS lower_s,
  CASE WHEN rn >= 20 THEN avg(close) OVER w + 2 * stddev_pop(close) OVER w END AS upper_p,
  CASE WHEN rn >= 20 THEN avg(close) OVER w - 2 * stddev_pop(close) OVER w END AS lower_p
FROM numbered WINDOW {_W20}"""


def _deviation_sql(frame: str) -> str:
    """Mean absolute deviation of a list column from the list's own mean; 0 for equal values."""
    return (f"CASE WHEN list_max({frame}) = list_min({frame}) THEN 0.0 "
            f"ELSE list_avg(list_transform({frame}, lambda x: abs(x - list_avg({frame})))) END")


MEAN_DEVIATION_SQL = NUMBERED_BARS_SQL + f""",
framed AS (SELECT *, list((high + low + close) / 3) OVER w AS tp20 FROM numbered WINDOW {_W20})
SELECT server, symbol, timeframe, time, CASE WHEN rn >= 20 THEN {_deviation_sql("tp20")} END AS md
FROM framed"""

CCI_SQL = NUMBERED_BARS_SQL + """,
framed AS (
  SELECT *, (high + low + close) / 3 AS tp,
""" + ",\n".join(f"    list((high + low + close) / 3) OVER ({_SERIES_ROWS.format(n=n - 1)}) AS tp{n}"
                  for n in (12, 14, 20)) + """
  FROM numbered
),
deviations AS (
  SELECT *, """ + ", ".join(f"{_deviation_sql(f'tp{n}')} AS md{n}" for n in (12, 14, 20)) + """
  FROM framed
)
SELECT server, symbol, timeframe, time,
""" + ",\n".join(f"  CASE WHEN rn >= {n} AND md{n} <> 0 THEN (tp - list_avg(tp{n})) / (0.015 * md{n}) END AS cci_{n}"
                  for n in (12, 14, 20)) + """
FROM deviations"""

LATEST_MA_SQL = f"""
WITH merged AS ({MERGED_BARS_SQL}),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY server, symbol, timeframe ORDER BY time DESC) AS k FROM merged
)
SELECT server, symbol, timeframe, max(time) AS time, CASE WHEN count(*) >= 20 THEN avg(close) END AS ma,
       CAST(count(*) AS INTEGER) AS bars_used, count(*) >= 20 AS enough_history
FROM newest WHERE k <= 20 GROUP BY server, symbol, timeframe"""

# Close time of a merged bar in SQL.
_BAR_END_SQL = ("time + CASE timeframe WHEN 'M15' THEN INTERVAL 15 MINUTE WHEN 'H1' THEN INTERVAL 1 HOUR "
                "WHEN 'D1' THEN INTERVAL 1 DAY END")

_ATR_ROWS_SQL = ATR_SQL.replace("SELECT server, symbol, timeframe, time,\n  CASE WHEN rn >= 15",
                                "SELECT server, symbol, timeframe, time, close,\n  CASE WHEN rn >= 15")

ATR_BRACKET_SQL = f"""
WITH a AS ({_ATR_ROWS_SQL})
SELECT server, symbol, timeframe, time, close - 1.5 * atr AS buy_sl, close + 3 * atr AS buy_tp,
       close + 1.5 * atr AS sell_sl, close - 3 * atr AS sell_tp
FROM a"""

ONE_R_BRACKET_SQL = f"""
WITH a AS ({_ATR_ROWS_SQL}),
s AS (
  SELECT a.*, power(10, i.digits) AS k,
         round((close - 2 * atr) * power(10, i.digits)) / power(10, i.digits) AS buy_sl,
         round((close + 2 * atr) * power(10, i.digits)) / power(10, i.digits) AS sell_sl
  FROM a JOIN instruments i USING (symbol) WHERE atr IS NOT NULL
)
SELECT server, symbol, timeframe, time, buy_sl, round((close + (close - buy_sl)) * k) / k AS buy_tp,
       sell_sl, round((close - (sell_sl - close)) * k) / k AS sell_tp
FROM s"""

# Session of each bar close by Shanghai clock time, in microseconds since local midnight.
TRADING_SESSION_SQL = f"""
WITH merged AS ({MERGED_BARS_SQL}),
b AS (SELECT server, symbol, timeframe, time, {_BAR_END_SQL} AS bar_end FROM merged),
l AS (SELECT *, timezone('Asia/Shanghai', bar_end) AS local FROM b),
t AS (SELECT *, epoch_us(local) - epoch_us(date_trunc('day', local)) AS us FROM l)
SELECT server, symbol, timeframe, time, bar_end,
  CASE WHEN us >= 7 * 3600000000 AND us <= 55800000000 THEN 1
       WHEN us > 55800000000 AND us <= 70200000000 THEN 2
       WHEN us >= 73800000000 OR us < 7 * 3600000000 THEN 3 END AS session
FROM t"""


def _recursive_sql(states: dict[str, tuple[str, str]], select: str) -> str:
    """A ``WITH RECURSIVE`` statement stepping through each series in row order.

    ``states`` maps a state name to (its value on row 1, its next value from
    the previous row's states ``r.*`` and the current row ``n.*``); the
    current row offers ``close``, ``gain``, ``loss`` and the 14-row means of
    gain and loss, ``mg14`` and ``ml14``. ``select`` lists the output
    expressions over the stepped rows.
    """
    first = ", ".join(f"{v0} AS {k}" for k, (v0, _) in states.items())
    step = ", ".join(f"{v1} AS {k}" for k, (_, v1) in states.items())
    return NUMBERED_BARS_SQL.replace("WITH merged", "WITH RECURSIVE merged", 1) + f""",
steps AS (
  SELECT server, symbol, timeframe, time, rn, close,
         coalesce(greatest(close - lag(close) OVER s, 0), 0) AS gain,
         coalesce(greatest(lag(close) OVER s - close, 0), 0) AS loss
  FROM numbered WINDOW s AS (PARTITION BY server, symbol, timeframe ORDER BY time)
),
means AS (
  SELECT *, avg(gain) OVER ({_SERIES_ROWS.format(n=13)}) AS mg14,
            avg(loss) OVER ({_SERIES_ROWS.format(n=13)}) AS ml14
  FROM steps
),
r AS (
  SELECT server, symbol, timeframe, time, rn, close, gain, loss, {first} FROM means WHERE rn = 1
  UNION ALL
  SELECT n.server, n.symbol, n.timeframe, n.time, n.rn, n.close, n.gain, n.loss, {step}
  FROM r JOIN means n ON n.server = r.server AND n.symbol = r.symbol AND n.timeframe = r.timeframe
   AND n.rn = r.rn + 1
)
SELECT server, symbol, timeframe, time, {select} FROM r"""


def _smooth(state: str, value: str, a: str) -> str:
    return f"(1 - {a}) * r.{state} + {a} * n.{value}"


def _span_rsi_sql(g: str, l_: str) -> str:
    return f"CASE WHEN {l_} = 0 THEN CASE WHEN {g} > 0 THEN 100.0 END ELSE 100 - 100 / (1 + {g} / {l_}) END"


EMA_SQL = _recursive_sql(
    {"e12": ("close", _smooth("e12", "close", "2.0 / 13")), "e26": ("close", _smooth("e26", "close", "2.0 / 27"))},
    "e12 AS ema_12, e26 AS ema_26")

RSI_SPAN_SQL = _recursive_sql(
    {f"{x}{n}": ("CAST(0 AS DOUBLE)", _smooth(f"{x}{n}", v, f"2.0 / {n + 1}"))
     for n in RSI_SPAN_PERIODS for x, v in (("g", "gain"), ("l", "loss"))},
    ", ".join(f"{_span_rsi_sql(f'g{n}', f'l{n}')} AS rsi_{n}" for n in RSI_SPAN_PERIODS))

_MEAN_SEEDED = "CASE WHEN n.rn = 15 THEN n.{m} WHEN n.rn > 15 THEN (1 - 1.0 / 14) * r.{s} + 1.0 / 14 * n.{v} END"

RSI_WILDER_SQL = _recursive_sql(
    {"gz": ("CAST(0 AS DOUBLE)", _smooth("gz", "gain", "1.0 / 14")),
     "lz": ("CAST(0 AS DOUBLE)", _smooth("lz", "loss", "1.0 / 14")),
     "gs": ("CAST(NULL AS DOUBLE)", _MEAN_SEEDED.format(m="mg14", s="gs", v="gain")),
     "ls": ("CAST(NULL AS DOUBLE)", _MEAN_SEEDED.format(m="ml14", s="ls", v="loss"))},
    "CASE WHEN rn >= 14 THEN CASE WHEN lz = 0 THEN 100.0 ELSE 100 - 100 / (1 + gz / lz) END END AS rsi_zero, "
    "CASE WHEN rn >= 15 THEN CASE WHEN ls = 0 THEN CASE WHEN gs > 0 THEN 100.0 ELSE 50.0 END "
    "ELSE 100 - 100 / (1 + gs / ls) END END AS rsi_sma")

_NEXT_LINE = f"(({_smooth('e12', 'close', '2.0 / 13')}) - ({_smooth('e26', 'close', '2.0 / 27')}))"

MACD_HISTOGRAM_SQL = _recursive_sql(
    {"e12": ("close", _smooth("e12", "close", "2.0 / 13")), "e26": ("close", _smooth("e26", "close", "2.0 / 27")),
     "sig": ("CAST(NULL AS DOUBLE)",
             f"CASE WHEN n.rn = 26 THEN {_NEXT_LINE} WHEN n.rn > 26 THEN (1 - 0.2) * r.sig + 0.2 * {_NEXT_LINE} END")},
    "CASE WHEN rn >= 26 THEN e12 - e26 END AS line, CASE WHEN rn >= 34 THEN sig END AS signal, "
    "CASE WHEN rn >= 34 THEN e12 - e26 - sig END AS hist")

MACD_SMA_SQL = _recursive_sql(
    {"e12": ("close", _smooth("e12", "close", "2.0 / 13")), "e26": ("close", _smooth("e26", "close", "2.0 / 27"))},
    "e12 - e26 AS main, CASE WHEN rn >= 9 THEN avg(e12 - e26) OVER "
    "(PARTITION BY server, symbol, timeframe ORDER BY time ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) END AS signal")

CROSSOVER_SQL = f"""
SELECT server, symbol, timeframe, time,
  coalesce(lag(main) OVER w < lag(signal) OVER w AND main > signal, false) AS up,
  coalesce(lag(main) OVER w > lag(signal) OVER w AND main < signal, false) AS down,
  coalesce(lag(main) OVER w < lag(signal, 2) OVER w AND main > lag(signal) OVER w, false) AS up_shifted,
  coalesce(lag(main) OVER w > lag(signal, 2) OVER w AND main < lag(signal) OVER w, false) AS down_shifted
FROM ({MACD_SMA_SQL}) m
WINDOW w AS (PARTITION BY server, symbol, timeframe ORDER BY time)"""

MULTI_TIMEFRAME_SQL = f"""
WITH r AS ({RSI_SPAN_SQL}),
d AS (SELECT server, symbol, time, rsi_20 FROM r WHERE timeframe = 'D1')
SELECT r.server, r.symbol, r.timeframe, r.time, k.time AS daily_time, k.rsi_20 AS daily_rsi
FROM r
LEFT JOIN LATERAL (
  SELECT time, rsi_20 FROM d
  WHERE d.server = r.server AND d.symbol = r.symbol
    AND d.time + INTERVAL 1 DAY <= r.time + CASE r.timeframe WHEN 'M15' THEN INTERVAL 15 MINUTE
                                                             ELSE INTERVAL 1 HOUR END
  ORDER BY d.time DESC LIMIT 1) k ON true
WHERE r.timeframe IN ('M15', 'H1')"""

# SQL statement of intraday_forming_rsi: the closed-day RSI(20) and one more step of it with
# the intraday close as the forming day's price.
_SPAN_STATE_SQL = _recursive_sql(
    {f"{x}20": ("CAST(0 AS DOUBLE)", _smooth(f"{x}20", v, "2.0 / 21")) for x, v in (("g", "gain"), ("l", "loss"))},
    f"rn, close, g20, l20, {_span_rsi_sql('g20', 'l20')} AS rsi_20")

INTRADAY_FORMING_RSI_SQL = f"""
WITH r AS ({_SPAN_STATE_SQL}),
d AS (SELECT server, symbol, time, close, g20, l20, rsi_20 FROM r WHERE timeframe = 'D1'),
j AS (
  SELECT r.server, r.symbol, r.timeframe, r.time, r.close, k.time AS daily_time, k.rsi_20 AS daily_rsi,
         (1 - 2.0 / 21) * k.g20 + 2.0 / 21 * greatest(r.close - k.close, 0) AS g,
         (1 - 2.0 / 21) * k.l20 + 2.0 / 21 * greatest(k.close - r.close, 0) AS l
  FROM r
  LEFT JOIN LATERAL (
    SELECT time, close, g20, l20, rsi_20 FROM d
    WHERE d.server = r.server AND d.symbol = r.symbol
      AND d.time + INTERVAL 1 DAY <= r.time + CASE r.timeframe WHEN 'M15' THEN INTERVAL 15 MINUTE
                                                               ELSE INTERVAL 1 HOUR END
    ORDER BY d.time DESC LIMIT 1) k ON true
  WHERE r.timeframe IN ('M15', 'H1')
)
SELECT server, symbol, timeframe, time, close, daily_time, daily_rsi, {_span_rsi_sql('g', 'l')} AS forming_rsi
FROM j"""

KEY_SQL = "server, symbol, timeframe, time"

TREND_FEATURES_SQL = f"""
WITH b AS ({NUMBERED_BARS_SQL.strip()} SELECT {KEY_SQL}, close FROM numbered WHERE timeframe = 'H1')
SELECT {KEY_SQL}, b.close, w.rsi_zero AS rsi, m.hist, s.sma_5, s.sma_20, c.cci_20 AS cci, l.resistance, l.support
FROM b
JOIN ({RSI_WILDER_SQL}) w USING (server, symbol, timeframe, time)
JOIN ({MACD_HISTOGRAM_SQL}) m USING (server, symbol, timeframe, time)
JOIN ({SMA_SQL}) s USING (server, symbol, timeframe, time)
JOIN ({CCI_SQL}) c USING (server, symbol, timeframe, time)
JOIN ({SUPPORT_RESISTANCE_SQL}) l USING (server, symbol, timeframe, time)"""

TREND_VOTE_SQL = f"""
SELECT {KEY_SQL},
  list_filter([CASE WHEN close > resistance THEN 'close_above_resistance' END,
               CASE WHEN hist > 0 THEN 'macd_positive' END,
               CASE WHEN sma_5 > sma_20 THEN 'fast_above_slow' END], lambda x: x IS NOT NULL) AS votes,
  coalesce(close > resistance, false)::INT + coalesce(hist > 0, false)::INT
    + coalesce(sma_5 > sma_20, false)::INT >= 2 AS passed
FROM ({TREND_FEATURES_SQL}) t"""

LATEST_SNAPSHOT_SQL = f"""
SELECT * FROM ({TREND_FEATURES_SQL}) t
QUALIFY row_number() OVER (PARTITION BY server, symbol, timeframe ORDER BY time DESC) = 1"""

REVERSION_FEATURES_SQL = f"""
SELECT {KEY_SQL},
  CASE WHEN i.asset_class = 'crypto' THEN r.rsi_12 ELSE r.rsi_20 END AS rsi,
  CASE WHEN i.asset_class = 'crypto' THEN c.cci_12 ELSE c.cci_20 END AS cci,
  bb.upper_s AS upper, bb.lower_s AS lower, bb.middle, s.sma_14, s.sma_50, abs(s.sma_14 - s.sma_50) AS gap,
  d.daily_rsi
FROM ({RSI_SPAN_SQL}) r
JOIN ({CCI_SQL}) c USING (server, symbol, timeframe, time)
JOIN ({BOLLINGER_SQL}) bb USING (server, symbol, timeframe, time)
JOIN ({SMA_SQL}) s USING (server, symbol, timeframe, time)
JOIN ({MULTI_TIMEFRAME_SQL}) d USING (server, symbol, timeframe, time)
LEFT JOIN instruments i USING (symbol)
WHERE timeframe = 'M15'"""



def sma(spark: SparkSession, folder: str) -> DataFrame:
    """Simple moving averages of close at 5, 14, 20, 21 and 50 bars."""
    b = numbered_bars(spark, folder)
    return b.select(*KEY, *[ind.sma_col(n).alias(f"sma_{n}") for n in SMA_PERIODS])


def gain_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Close-to-close change split into gain and loss (both 0 on row 1)."""
    b = numbered_bars(spark, folder)
    gl = ind.gain_loss_cols()
    return b.select(*KEY, gl["gain"].alias("gain"), gl["loss"].alias("loss"))


def rolling_mean_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute deviation of the typical price over 20-bar frames."""
    b = numbered_bars(spark, folder)
    return b.select(*KEY, ind.mean_deviation_col(20).alias("md"))


def cci(spark: SparkSession, folder: str) -> DataFrame:
    """Commodity channel index at 12, 14 and 20 bars."""
    b = numbered_bars(spark, folder)
    return b.select(*KEY, *[ind.cci_col(n).alias(f"cci_{n}") for n in CCI_PERIODS])


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """20-bar bands of two deviations, sample and population variants."""
    b = numbered_bars(spark, folder)
    bb = ind.bollinger_cols(20, 2.0)
    return b.select(*KEY, *[bb[c].alias(c) for c in ("middle", "upper_s", "lower_s", "upper_p", "lower_p")])


def atr(spark: SparkSession, folder: str) -> DataFrame:
    """14-bar average true range, simple mean, first value on row 15."""
    return ind.with_atr(numbered_bars(spark, folder), 14).select(*KEY, "atr")


def support_resistance(spark: SparkSession, folder: str) -> DataFrame:
    """Highest high and lowest low of the last 20 bars including the current one."""
    b = numbered_bars(spark, folder)
    return b.select(*KEY, ind.resistance_col(20).alias("resistance"), ind.support_col(20).alias("support"))


def average_body(spark: SparkSession, folder: str) -> DataFrame:
    """Mean candle body over up to 20 bars including the current one."""
    b = numbered_bars(spark, folder)
    return b.select(*KEY, ind.avg_body_col(20).alias("avg_body"))


def bar_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low and close one and two rows back."""
    b = numbered_bars(spark, folder)
    return b.select(*KEY, *[ind.shift_col(c, k).alias(f"{c}_{k}")
                            for k in (1, 2) for c in ("open", "high", "low", "close")])


def latest_ma_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Newest 20-bar average per series, flagging series shorter than 20 bars.

    The descending ``row_number() <= 20`` filter becomes a per-partition group
    limit, so only the newest 20 bars of each series reach the aggregate.
    """
    b = merged_bars(spark, folder)
    newest = Window.partitionBy(*SERIES).orderBy(F.col("time").desc())
    top = b.withColumn("_k", F.row_number().over(newest)).filter(F.col("_k") <= 20)
    agg = top.groupBy(*SERIES).agg(F.max("time").alias("time"), F.avg("close").alias("_ma"),
                                   F.count(F.lit(1)).cast("int").alias("bars_used"))
    return agg.select(*SERIES, "time", F.when(F.col("bars_used") >= 20, F.col("_ma")).alias("ma"),
                      "bars_used", (F.col("bars_used") >= 20).alias("enough_history"))


def current_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Newest bar time, bar count and forming flag of every series."""
    b = merged_bars(spark, folder)
    return (b.groupBy(*SERIES)
            .agg(F.max_by(F.struct("time", "is_forming"), "time").alias("n"), F.count(F.lit(1)).alias("n_bars"))
            .select(*SERIES, F.col("n.time").alias("newest_time"), "n_bars",
                    F.col("n.is_forming").alias("forming")))


def trading_session(spark: SparkSession, folder: str) -> DataFrame:
    """Trading session of each bar close by Shanghai clock time."""
    from marketlens.functions.time import trading_session as session
    b = merged_bars(spark, folder).select(*KEY)
    return b.select(*KEY, bar_end("time", "timeframe").alias("bar_end"),
                    session(bar_end("time", "timeframe")).alias("session"))


# ---------------------------------------------------------------- recurrences

def ema(spark: SparkSession, folder: str) -> DataFrame:
    """EMA of close at spans 12 and 26, seeded with the first close."""
    b = merged_bars(spark, folder).select(*KEY, "close")
    return with_recurrences(b, [("ema", 12, "ema_12"), ("ema", 26, "ema_26")]).select(*KEY, "ema_12", "ema_26")


def rsi_span(spark: SparkSession, folder: str) -> DataFrame:
    """RSI from span-smoothed gains and losses at 12, 14 and 20 (no warm-up)."""
    b = merged_bars(spark, folder).select(*KEY, "close")
    specs = [("rsi_span", n, f"rsi_{n}") for n in RSI_SPAN_PERIODS]
    return with_recurrences(b, specs).select(*KEY, *[s[2] for s in specs])


def rsi_wilder(spark: SparkSession, folder: str) -> DataFrame:
    """Wilder RSI(14) from the zero seed and from the simple-mean seed."""
    b = merged_bars(spark, folder).select(*KEY, "close")
    return with_recurrences(b, [("rsi_zero", 14, "rsi_zero"), ("rsi_sma", 14, "rsi_sma")]) \
        .select(*KEY, "rsi_zero", "rsi_sma")


def macd_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """MACD(12, 26) line, 9-bar EMA signal and histogram with warm-up masks."""
    b = merged_bars(spark, folder).select(*KEY, "close")
    p = (12, 26, 9)
    return with_recurrences(b, [("macd_line", p, "line"), ("macd_signal", p, "signal"),
                                ("macd_hist", p, "hist")]).select(*KEY, "line", "signal", "hist")


def macd_sma_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Unmasked MACD main line with a 9-bar simple mean as signal."""
    b = merged_bars(spark, folder).select(*KEY, "close")
    p = (12, 26, 9)
    return with_recurrences(b, [("macd_main", p, "main"), ("macd_main_sma", p, "signal")]) \
        .select(*KEY, "main", "signal")


def crossover(spark: SparkSession, folder: str) -> DataFrame:
    """Strict MACD main/signal crosses, textbook and with the signal one bar older."""
    b = macd_sma_signal(spark, folder)
    w = ind.series_window()
    m1, s1, s2 = F.lag("main", 1).over(w), F.lag("signal", 1).over(w), F.lag("signal", 2).over(w)
    up, down = ind.strict_cross(F.col("main"), F.col("signal"), m1, s1)
    up_s, down_s = ind.strict_cross(F.col("main"), s1, m1, s2)
    return b.select(*KEY, up.alias("up"), down.alias("down"), up_s.alias("up_shifted"),
                    down_s.alias("down_shifted"))


# ---------------------------------------------------------------- feature rows

TREND_COLUMNS = ["close", "rsi", "hist", "sma_5", "sma_20", "cci", "resistance", "support"]


def trend_frame(bars: DataFrame, keys=SERIES) -> DataFrame:
    """H1 trend features of numbered bars (``rn`` present): windows, then one scan."""
    w = bars.select(*keys, "time", "rn", "open", "high", "low", "close",
                    ind.sma_col(5, keys).alias("sma_5"), ind.sma_col(20, keys).alias("sma_20"),
                    ind.cci_col(20, keys).alias("cci"), ind.resistance_col(20, keys).alias("resistance"),
                    ind.support_col(20, keys).alias("support"))
    specs = [("rsi_zero", 14, "rsi"), ("macd_hist", (12, 26, 9), "hist")]
    return with_recurrences(w, specs, keys=keys)


def trend_features(spark: SparkSession, folder: str) -> DataFrame:
    """The H1 trend feature row of every bar."""
    return trend_frame(numbered_bars(spark, folder, ("H1",))).select(*KEY, *TREND_COLUMNS)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest trend feature row of each H1 series, NULL indicators kept."""
    t = trend_features(spark, folder)
    return (t.groupBy(*SERIES).agg(F.max_by(F.struct("time", *TREND_COLUMNS), "time").alias("r"))
            .select(*SERIES, *[F.col(f"r.{c}").alias(c) for c in ["time", *TREND_COLUMNS]]))


def trend_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Which trend conditions hold on each H1 bar, and whether two or more pass."""
    from marketlens.operators.rules import trend_votes
    t = trend_features(spark, folder)
    votes = trend_votes()
    return t.select(*KEY, votes.alias("votes"), (F.size(votes) >= 2).alias("passed"))


def with_daily_rsi(numbered: DataFrame, rsi_col: str = "rsi_20", carry: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``daily_time`` and ``daily_rsi`` to intraday rows without look-ahead.

    ``numbered`` holds all timeframes with ``rsi_col`` computed per series. The
    newest D1 bar of the same server and symbol whose close (time + 1 day) is
    at or before the intraday close is carried forward by one window over
    ``(server, symbol)`` ordered by close time, D1 rows first on ties.
    Columns named in ``carry`` come along from that D1 row as ``daily_<name>``.
    """
    end = bar_end("time", "timeframe")
    is_d1 = F.col("timeframe") == "D1"
    daily = F.when(is_d1, F.struct(F.col("time").alias("t"), F.col(rsi_col).alias("r"),
                                   *[F.col(c).alias(f"c_{c}") for c in carry]))
    w = (Window.partitionBy("server", "symbol")
         .orderBy(end.asc(), F.when(is_d1, 0).otherwise(1).asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.last(daily, ignorenulls=True).over(w)
    out = (numbered.withColumn("_d", found).filter(~is_d1)
           .withColumn("daily_time", F.col("_d.t")).withColumn("daily_rsi", F.col("_d.r")))
    for c in carry:
        out = out.withColumn(f"daily_{c}", F.col(f"_d.c_{c}"))
    return out.drop("_d")


def forming_rsi_col(n: int, gain: Column, loss: Column, prev_close: Column, price: Column) -> Column:
    """Span RSI(n) one step past a closed bar, with ``price`` as the forming bar's close.

    ``gain`` and ``loss`` are the closed bar's span-smoothed gain and loss and
    ``prev_close`` its close: the step the RSI takes once the forming bar is
    appended to the series with its current price.
    """
    a = 2.0 / (n + 1)
    change = price - prev_close
    g = (1 - a) * gain + a * F.greatest(change, F.lit(0.0))
    l_ = (1 - a) * loss + a * F.greatest(-change, F.lit(0.0))
    return F.when(l_ == 0, F.when(g > 0, F.lit(100.0))).otherwise(100 - 100 / (1 + g / l_))


def multi_timeframe_join(spark: SparkSession, folder: str) -> DataFrame:
    """Daily RSI(20) of the last closed day on every M15 and H1 bar."""
    b = merged_bars(spark, folder).select(*KEY, "close")
    r = with_recurrences(b, [("rsi_span", 20, "rsi_20")])
    return with_daily_rsi(r).select(*KEY, "daily_time", "daily_rsi")


def intraday_forming_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Daily RSI(20) of the forming day beside that of the last closed day, on every M15 and H1 bar.

    A strategy that reads daily bars while the day is open sees the forming
    day as the newest row, priced at the current close. ``forming_rsi`` is
    that reading: one span-RSI step from the last closed day's smoothed gain
    and loss with the intraday bar's close as the day's price. ``daily_rsi``
    is the closed-day value, which never changes within the day. Neither
    looks past the intraday bar's close.
    """
    return forming_daily_rsi(merged_bars(spark, folder))


def forming_daily_rsi(bars: DataFrame, n: int = 20) -> DataFrame:
    """Closed-day and forming-day daily RSI(n) on every intraday bar of merged ``bars``."""
    b = bars.select(*KEY, "close")
    r = with_recurrences(b, [("rsi_span", n, "rsi_d"), ("span_gain", n, "gain_d"), ("span_loss", n, "loss_d")])
    d = with_daily_rsi(r, "rsi_d", carry=("gain_d", "loss_d", "close"))
    forming = forming_rsi_col(n, F.col("daily_gain_d"), F.col("daily_loss_d"), F.col("daily_close"),
                              F.col("close"))
    return d.select(*KEY, "close", "daily_time", "daily_rsi", forming.alias("forming_rsi"))


def reversion_frame_of(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """M15 reversion features of merged ``bars``, with the symbol's RSI/CCI period and daily RSI.

    The period is 12 for crypto instruments and 20 otherwise; the instruments
    table is a fixed-size dimension, joined without a hint so the planner can
    broadcast it by its measured size. Whole M15 and D1 series are kept, so no
    warm-up row is lost.
    """
    b = ind.with_row_number(bars.filter(F.col("timeframe").isin("M15", "D1")))
    w = b.select(*KEY, "rn", "close",
                 *[ind.cci_col(n).alias(f"cci_{n}") for n in (12, 20)],
                 *[c.alias(n) for n, c in ind.bollinger_cols(20, 2.0).items() if n in ("middle", "upper_s", "lower_s")],
                 ind.sma_col(14).alias("sma_14"), ind.sma_col(50).alias("sma_50"))
    r = with_recurrences(w, [("rsi_span", 12, "rsi_12"), ("rsi_span", 20, "rsi_20")])
    r = with_daily_rsi(r)
    inst = instruments.select("symbol", "asset_class")
    crypto = F.coalesce(F.col("asset_class") == "crypto", F.lit(False))
    return (r.join(inst, "symbol", "left")
            .select(*KEY, "close",
                    F.when(crypto, F.col("rsi_12")).otherwise(F.col("rsi_20")).alias("rsi"),
                    F.when(crypto, F.col("cci_12")).otherwise(F.col("cci_20")).alias("cci"),
                    F.col("upper_s").alias("upper"), F.col("lower_s").alias("lower"), "middle",
                    "sma_14", "sma_50", F.abs(F.col("sma_14") - F.col("sma_50")).alias("gap"),
                    "daily_rsi"))


def reversion_frame(spark: SparkSession, folder: str) -> DataFrame:
    """M15 reversion features of the stored bar downloads."""
    return reversion_frame_of(merged_bars(spark, folder), read_table(spark, folder, "instruments"))


def reversion_features(spark: SparkSession, folder: str) -> DataFrame:
    """The M15 reversion feature row with the daily RSI joined without look-ahead."""
    return reversion_frame(spark, folder).drop("close")


# ---------------------------------------------------------------- brackets

def atr_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded stop and target at 1.5 and 3 ATR from the close, both sides."""
    b = ind.with_atr(numbered_bars(spark, folder), 14)
    c, a = F.col("close"), F.col("atr")
    return b.select(*KEY, (c - 1.5 * a).alias("buy_sl"), (c + 3 * a).alias("buy_tp"),
                    (c + 1.5 * a).alias("sell_sl"), (c - 3 * a).alias("sell_tp"))


def one_r_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Stop two ATR away rounded to the symbol's digits; target mirrors the rounded stop."""
    from marketlens.functions.prices import round_to_digits
    b = ind.with_atr(numbered_bars(spark, folder), 14).filter(F.col("atr").isNotNull())
    inst = read_table(spark, folder, "instruments").select("symbol", "digits")
    j = b.join(inst, "symbol", "inner")
    c, a, d = F.col("close"), F.col("atr"), F.col("digits")
    buy_sl = round_to_digits(c - 2 * a, d)
    sell_sl = round_to_digits(c + 2 * a, d)
    return j.select(*KEY, buy_sl.alias("buy_sl"), round_to_digits(c + (c - buy_sl), d).alias("buy_tp"),
                    sell_sl.alias("sell_sl"), round_to_digits(c - (sell_sl - c), d).alias("sell_tp"))


# ---------------------------------------------------------------- panel

PANEL_COLUMNS = ["sma_5", "sma_20", "sma_50", "ema_12", "ema_26", "rsi_14", "rsi_zero", "rsi_sma",
                 "cci_14", "cci_20", "middle", "upper_s", "lower_s", "upper_p", "lower_p", "atr",
                 "support", "resistance", "avg_body", "hist"]


# SQL statement of indicator_panel: the per-indicator statements joined on the bar key.
INDICATOR_PANEL_SQL = f"""
SELECT {KEY_SQL}, s.sma_5, s.sma_20, s.sma_50, e.ema_12, e.ema_26, r.rsi_14, w.rsi_zero, w.rsi_sma,
       c.cci_14, c.cci_20, b.middle, b.upper_s, b.lower_s, b.upper_p, b.lower_p, a.atr, l.support, l.resistance,
       g.avg_body, m.hist
FROM ({SMA_SQL}) s
JOIN ({EMA_SQL}) e USING (server, symbol, timeframe, time)
JOIN ({RSI_SPAN_SQL}) r USING (server, symbol, timeframe, time)
JOIN ({RSI_WILDER_SQL}) w USING (server, symbol, timeframe, time)
JOIN ({CCI_SQL}) c USING (server, symbol, timeframe, time)
JOIN ({BOLLINGER_SQL}) b USING (server, symbol, timeframe, time)
JOIN ({ATR_SQL}) a USING (server, symbol, timeframe, time)
JOIN ({SUPPORT_RESISTANCE_SQL}) l USING (server, symbol, timeframe, time)
JOIN ({AVERAGE_BODY_SQL}) g USING (server, symbol, timeframe, time)
JOIN ({MACD_HISTOGRAM_SQL}) m USING (server, symbol, timeframe, time)
"""


def indicator_panel_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator for every bar of every series, one wide row per bar."""
    b = ind.with_atr(numbered_bars(spark, folder), 14)
    bb = ind.bollinger_cols(20, 2.0)
    w = b.select(*KEY, "close", "atr",
                 *[ind.sma_col(n).alias(f"sma_{n}") for n in (5, 20, 50)],
                 *[ind.cci_col(n).alias(f"cci_{n}") for n in (14, 20)],
                 *[bb[c].alias(c) for c in ("middle", "upper_s", "lower_s", "upper_p", "lower_p")],
                 ind.support_col(20).alias("support"), ind.resistance_col(20).alias("resistance"),
                 ind.avg_body_col(20).alias("avg_body"))
    specs = [("ema", 12, "ema_12"), ("ema", 26, "ema_26"), ("rsi_span", 14, "rsi_14"),
             ("rsi_zero", 14, "rsi_zero"), ("rsi_sma", 14, "rsi_sma"), ("macd_hist", (12, 26, 9), "hist")]
    return with_recurrences(w, specs).select(*KEY, *PANEL_COLUMNS)


def write_indicator_panel(panel: DataFrame, out_dir: str) -> str:
    """Persist the panel partitioned by timeframe for the strategy jobs."""
    panel.write.mode("overwrite").partitionBy("timeframe").parquet(out_dir)
    return out_dir


def indicator_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the panel, write it partitioned by timeframe, return the stored table."""
    from marketlens.session import new_run_dir
    panel = indicator_panel_frame(spark, folder)
    out = write_indicator_panel(panel, new_run_dir(spark, "indicator_panel"))
    return read_written(spark, out, panel.schema).select(*KEY, *PANEL_COLUMNS)
