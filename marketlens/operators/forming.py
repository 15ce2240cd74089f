"""Indicators of the unfinished bar, as they stand at each of its ticks.

A live strategy sees the history of finished bars and one more that is still forming. What
the finished bars contribute is the same for every tick of a period: the state of each
smoother at the last of them, and the rows of the open frames. It is worked out once per
bar. Each tick then takes one step from there with the forming bar's open, high, low and
close so far, in plain column expressions. Nothing of a bar's later ticks can reach an
earlier row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators.recursive import with_recurrences

FRAME = 20
ATR_ROWS = 14
RSI_ROWS = 14
MACD = (12, 26, 9)
SMOOTHED = ["ema_fast", "ema_slow", "signal", "zero_gain", "zero_loss", "mean_gain", "mean_loss"]
FEATURES = ["rsi_zero", "rsi_sma", "hist", "sma_5", "sma_20", "cci_20", "resistance", "support",
            "upper_p", "lower_p", "atr", "avg_body"]


def history_before(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each bar, a struct ``before`` of what the bars before it contribute to its indicators.

    ``keys`` name a series; ``bars`` also has time, open, high, low and close. The bar's own
    prices don't enter its struct.
    """
    keys = list(keys)
    series = ind.series_window(keys)
    last = lambda n: series.rowsBetween(-n, -1)
    specs = [("ema", MACD[0], "ema_fast"), ("ema", MACD[1], "ema_slow"), ("macd_signal_state", MACD, "signal"),
             ("wilder_gain", RSI_ROWS, "zero_gain"), ("wilder_loss", RSI_ROWS, "zero_loss"),
             ("seeded_gain", RSI_ROWS, "mean_gain"), ("seeded_loss", RSI_ROWS, "mean_loss")]
    # the smoothers run before any frame is collected: lists are slow to hand to Python
    rows = with_recurrences(bars.select(*keys, "time", "open", "high", "low", "close"), specs, keys=keys)
    rows = ind.with_row_number(rows, keys)
    rows = rows.select("*", ind.typical_price().alias("typical"), ind.true_range_col(keys).alias("range"),
                       *[c.alias(name) for name, c in ind.gain_loss_cols(keys).items()])
    frame = last(FRAME - 1)
    before = {
        "rn": F.col("rn"), "last_close": F.lag("close").over(series),
        "closes_4": F.sum("close").over(last(4)), "closes": F.sum("close").over(frame),
        "n_closes": F.count("close").over(frame), "close_variance": F.var_pop("close").over(frame),
        "max_close": F.max("close").over(frame), "min_close": F.min("close").over(frame),
        "typicals": F.sum("typical").over(frame), "typical_list": F.collect_list("typical").over(frame),
        "max_typical": F.max("typical").over(frame), "min_typical": F.min("typical").over(frame),
        "highest": F.max("high").over(frame), "lowest": F.min("low").over(frame),
        "ranges": F.sum("range").over(last(ATR_ROWS - 1)),
        "bodies": F.sum(F.abs(F.col("close") - F.col("open"))).over(frame),
        "gains": F.sum("gain").over(last(RSI_ROWS - 1)), "losses": F.sum("loss").over(last(RSI_ROWS - 1)),
        **{name: F.lag(name).over(series) for name in SMOOTHED},
    }
    named = rows.select(*keys, "time", *[c.alias(f"_{name}") for name, c in before.items()])
    return named.select(*keys, "time", F.struct(*[F.col(f"_{name}").alias(name) for name in before]).alias("before"))


def running_bars(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each tick with the open, high, low and close of its bar so far.

    ``keys`` name a bar; ``ticks`` also has ts, seq and bid. A window never holds more than
    the ticks of one bar.
    """
    run = Window.partitionBy(*keys).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ticks.select("*", F.first("bid").over(run).alias("open"), F.max("bid").over(run).alias("high"),
                        F.min("bid").over(run).alias("low"), F.col("bid").alias("close"))


def _rsi(gain: Column, loss: Column, both_zero: float) -> Column:
    return (F.when(loss > 0, 100 - 100 / (1 + gain / loss))
            .when(gain > 0, F.lit(100.0)).otherwise(F.lit(both_zero)))


def with_typical_mean(seen: DataFrame) -> DataFrame:
    """Adds the forming bar's ``typical`` price and ``typical_mean``, that of its frame.

    As columns they are worked out once a row, not once for each bar of the frame.
    """
    seen = seen.withColumn("typical", (F.col("high") + F.col("low") + F.col("close")) / 3)
    return seen.withColumn("typical_mean", (F.col("before.typicals") + F.col("typical")) / FRAME)


def forming_features() -> dict[str, Column]:
    """Every indicator of the bar that open, high, low and close describe, which follows ``before``.

    The rows come from ``with_typical_mean``.
    """
    b = lambda name: F.col(f"before.{name}")
    close, high, low, rn = F.col("close"), F.col("high"), F.col("low"), b("rn")
    step = lambda state, value, weight: F.coalesce((1 - weight) * state + weight * value, value)

    change = F.coalesce(close - b("last_close"), F.lit(0.0))
    gain, loss = F.greatest(change, F.lit(0.0)), F.greatest(-change, F.lit(0.0))
    wilder = 1 / RSI_ROWS
    # the mean of the first changes starts the seeded version
    seeded = lambda state, total, value: F.when(rn == RSI_ROWS + 1, (total + value) / RSI_ROWS).otherwise((1 - wilder) * state + wilder * value)
    fast, slow, smooth = (2 / (n + 1) for n in MACD)
    line = step(b("ema_fast"), close, fast) - step(b("ema_slow"), close, slow)

    full = lambda n, value: F.when(rn >= n, value)
    mean = (b("closes") + close) / FRAME
    # squared distances from the mean, by the spread of the earlier closes around their own mean:
    # differences of large sums would lose digits
    shift = b("closes") / b("n_closes") - mean
    squares = (close - mean) * (close - mean) + b("n_closes") * (b("close_variance") + shift * shift)
    flat = (b("max_close") == close) & (b("min_close") == close)
    deviation = F.when(flat, F.lit(0.0)).otherwise(F.sqrt(squares / FRAME))
    typical, typical_mean = F.col("typical"), F.col("typical_mean")
    distance = F.aggregate(b("typical_list"), F.abs(typical - typical_mean), lambda total, x: total + F.abs(x - typical_mean)) / FRAME
    same = (b("max_typical") == typical) & (b("min_typical") == typical)
    true_range = F.greatest(high, b("last_close")) - F.least(low, b("last_close"))
    return {
        "rsi_zero": full(RSI_ROWS, _rsi(step(b("zero_gain"), gain, wilder), step(b("zero_loss"), loss, wilder), 100.0)),
        "rsi_sma": full(RSI_ROWS + 1, _rsi(seeded(b("mean_gain"), b("gains"), gain), seeded(b("mean_loss"), b("losses"), loss), 50.0)),
        "hist": full(MACD[1] + MACD[2] - 1, line - step(b("signal"), line, smooth)),
        "sma_5": full(5, (b("closes_4") + close) / 5),
        "sma_20": full(FRAME, mean),
        "cci_20": full(FRAME, F.when(~same, F.try_divide(typical - typical_mean, 0.015 * distance))),
        "resistance": F.greatest(b("highest"), high),
        "support": F.least(b("lowest"), low),
        "upper_p": full(FRAME, mean + 2 * deviation),
        "lower_p": full(FRAME, mean - 2 * deviation),
        "atr": full(ATR_ROWS + 1, (b("ranges") + true_range) / ATR_ROWS),
        "avg_body": (F.coalesce(b("bodies"), F.lit(0.0)) + F.abs(close - F.col("open"))) / F.least(rn, F.lit(FRAME)),
    }
