"""Bounded-frame indicators as native window expressions.

Every function takes a bar DataFrame (``time``, ``open``, ``high``, ``low``,
``close`` plus the series key columns) and returns it with extra columns.
Frames count rows, not clock time: a missing bar is simply no row. All windows
of one job share one partitioning and order, so Catalyst evaluates them in a
single sort per series and keeps them inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("server", "symbol", "timeframe")


def series_window(keys: Sequence[str] = SERIES, order: str = "time"):
    return Window.partitionBy(*keys).orderBy(order)


def frame(n: int, keys: Sequence[str] = SERIES):
    """The n-row frame ending at the current row."""
    return series_window(keys).rowsBetween(-(n - 1), 0)


def with_row_number(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Adds ``rn``: 1 for the oldest bar of each series."""
    return df.withColumn("rn", F.row_number().over(series_window(keys)))


def full(n: int, value: Column) -> Column:
    """``value`` on rows with a full n-row frame, NULL before (needs ``rn``)."""
    return F.when(F.col("rn") >= n, value)


def sma_col(n: int, keys=SERIES, col: str = "close") -> Column:
    return full(n, F.avg(col).over(frame(n, keys)))


def typical_price() -> Column:
    return (F.col("high") + F.col("low") + F.col("close")) / 3


def mean_deviation_col(n: int, keys=SERIES, col: Column | None = None) -> Column:
    """Mean absolute distance of the frame's values from that frame's own mean.

    The frame is collected as an array (bounded by n) and reduced with a
    native higher-order ``aggregate``, so no Python runs. A frame of equal
    values has deviation exactly 0: its floating-point mean can differ from
    the value in the last bit, which must not read as a tiny deviation.
    """
    vals = F.collect_list(col if col is not None else typical_price()).over(frame(n, keys))
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / F.size(vals)
    # bound as a lambda variable, the mean is worked out once a frame and not once an element
    distance = F.transform(F.array(mean), lambda m: F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + F.abs(x - m)))
    dev = distance[0] / F.size(vals)
    flat = F.array_max(vals) == F.array_min(vals)
    return full(n, F.when(flat, F.lit(0.0)).otherwise(dev))


def cci_col(n: int, keys=SERIES) -> Column:
    """(tp - mean tp) / (0.015 * mean deviation); NULL on a flat frame."""
    tp = typical_price()
    m = F.avg(tp).over(frame(n, keys))
    md = mean_deviation_col(n, keys)
    return full(n, F.try_divide(tp - m, F.lit(0.015) * md))


def bollinger_cols(n: int = 20, k: float = 2.0, keys=SERIES) -> dict[str, Column]:
    """Middle band and the sample and population bands of k deviations."""
    w = frame(n, keys)
    mid = F.avg("close").over(w)
    sd_s = F.stddev_samp("close").over(w)
    sd_p = F.stddev_pop("close").over(w)
    return {
        "middle": full(n, mid),
        "upper_s": full(n, mid + k * sd_s), "lower_s": full(n, mid - k * sd_s),
        "upper_p": full(n, mid + k * sd_p), "lower_p": full(n, mid - k * sd_p),
    }


def true_range_col(keys=SERIES) -> Column:
    """max(high, previous close) - min(low, previous close); NULL on row 1."""
    prev = F.lag("close").over(series_window(keys))
    return F.when(prev.isNotNull(), F.greatest("high", prev) - F.least("low", prev))


def atr_col(n: int = 14, keys=SERIES, tr: str = "tr") -> Column:
    """Simple mean of n true ranges (column ``tr``); first value on row n + 1."""
    return F.when(F.col("rn") > n, F.avg(tr).over(frame(n, keys)))


def with_atr(df: DataFrame, n: int = 14, keys=SERIES, name: str = "atr") -> DataFrame:
    """Adds the n-bar average true range (needs ``rn``)."""
    return (df.withColumn("_tr", true_range_col(keys))
            .withColumn(name, atr_col(n, keys, "_tr")).drop("_tr"))


def _level_frame(n: int, keys, include_current: bool):
    w = series_window(keys)
    return w.rowsBetween(-(n - 1), 0) if include_current else w.rowsBetween(-n, -1)


def resistance_col(n: int = 20, keys=SERIES, include_current: bool = True) -> Column:
    """Highest high of the last n bars, the current one included by default.

    With the current bar included, a close can never exceed the level; pass
    ``include_current=False`` for the n bars before it (NULL on row 1).
    """
    return F.max("high").over(_level_frame(n, keys, include_current))


def support_col(n: int = 20, keys=SERIES, include_current: bool = True) -> Column:
    """Lowest low of the last n bars, the current one included by default."""
    return F.min("low").over(_level_frame(n, keys, include_current))


def avg_body_col(n: int = 20, keys=SERIES) -> Column:
    """Mean |close - open| over up to n rows ending here (short history allowed)."""
    return F.avg(F.abs(F.col("close") - F.col("open"))).over(frame(n, keys))


def shift_col(col: str, k: int, keys=SERIES) -> Column:
    return F.lag(col, k).over(series_window(keys))


def gain_loss_cols(keys=SERIES) -> dict[str, Column]:
    """Non-negative gain and loss of the close-to-close change; both 0 on row 1."""
    change = F.col("close") - F.lag("close").over(series_window(keys))
    return {
        "gain": F.coalesce(F.greatest(change, F.lit(0.0)), F.lit(0.0)),
        "loss": F.coalesce(F.greatest(-change, F.lit(0.0)), F.lit(0.0)),
    }


def strict_cross(a_now: Column, b_now: Column, a_prev: Column, b_prev: Column) -> tuple[Column, Column]:
    """Strict up and down crosses; NULL operands give false."""
    up = F.coalesce((a_prev < b_prev) & (a_now > b_now), F.lit(False))
    down = F.coalesce((a_prev > b_prev) & (a_now < b_now), F.lit(False))
    return up, down
