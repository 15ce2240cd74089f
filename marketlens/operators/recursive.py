"""Recursive indicators (EMA, RSI, MACD) as keyed scans over bounded chunks.

Spark has no exponential smoothing function, and a recurrence cannot be
written as a bounded window. Each series is numbered in time order and cut
into chunks of ``chunk_rows`` rows; every chunk also receives copies of the
``warmup_rows`` rows before it. ``applyInPandas`` runs all requested
recurrences over one chunk at a time with pandas' compiled ``ewm`` kernels,
starting at the first warm-up row as if the series began there, and returns
only the chunk's own rows. A group therefore never holds more than
``chunk_rows + warmup_rows`` rows however long a series grows, and the chunks
of one long series are spread over many tasks.

The warm-up makes the start state irrelevant: a smoother with weight ``a``
forgets its start by ``(1 - a) ** warmup_rows``, and the warm-up is sized so
that this is below 1e-30 for the slowest smoother requested (at least 1,000
rows, the history the strategies were designed around). A series no longer
than one chunk is computed in a single pass from its true first row, so the
result is the textbook recursion exactly. The one case a warm-up cannot
recover is a whole warm-up of unchanged closes right before a chunk: the
smoothed gains and losses are then both zero at the warm-up's end, and an
RSI reads as flat there instead of keeping its decayed earlier ratio.

Specs are ``(kind, params, name)``:

* ``("ema", n, name)``           y1 = x1, y_t = (1-a) y_(t-1) + a x_t, a = 2/(n+1)
* ``("rsi_span", n, name)``      100 - 100/(1 + G/L) of span-smoothed gain/loss;
                                 100 when only L is 0, NULL when both are
* ``("span_gain", n, name)``     G of ``rsi_span`` (span-smoothed gain), for one more step
* ``("span_loss", n, name)``     L of ``rsi_span`` (span-smoothed loss)
* ``("wilder_gain", n, name)``, ``("wilder_loss", n, name)``     the smoothed changes of ``rsi_zero``
* ``("seeded_gain", n, name)``, ``("seeded_loss", n, name)``     those of ``rsi_sma``, NULL on rows <= n
* ``("rsi_zero", n, name)``      Wilder (a = 1/n) from a zero seed, NULL on rows < n
* ``("rsi_sma", n, name)``       Wilder seeded with the mean of changes 2..n+1,
                                 NULL on rows <= n, 50 when flat
* ``("macd_line", (f, s, g), name)``    EMA_f - EMA_s, NULL on rows < s
* ``("macd_signal", (f, s, g), name)``  EMA_g of the line seeded on row s, NULL on rows < s+g-1
* ``("macd_signal_state", (f, s, g), name)``  the same from row s on, for one more step
* ``("macd_hist", (f, s, g), name)``    line - signal, NULL on rows < s+g-1
* ``("macd_main", (f, s), name)``       EMA_f - EMA_s from row 1
* ``("macd_main_sma", (f, s, g), name)`` g-row simple mean of the main line
"""

from __future__ import annotations

from collections.abc import Sequence

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERIES = ("server", "symbol", "timeframe")

# Rows per chunk of a series handed to one pandas call.
CHUNK_ROWS = 100_000
# Least warm-up copied in front of a chunk.
MIN_WARMUP_ROWS = 1_000
# Weight of the start state that may remain after the warm-up.
WARMUP_RESIDUE = 1e-30


def _ema(x: np.ndarray, alpha: float) -> np.ndarray:
    if len(x) == 0:
        return x.astype("float64")
    return pd.Series(x, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()


def _gain_loss(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = np.diff(close, prepend=close[:1]) if len(close) else close
    return np.clip(d, 0.0, None), np.clip(-d, 0.0, None)


def _rsi(g: np.ndarray, l: np.ndarray, both_zero: float) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        r = 100.0 - 100.0 / (1.0 + g / l)
    r = np.where(l == 0, np.where(g > 0, 100.0, both_zero), r)
    return r


def _rolling_mean(x: np.ndarray, n: int) -> np.ndarray:
    out = np.full(len(x), np.nan)
    if len(x) >= n:
        out[n - 1:] = np.lib.stride_tricks.sliding_window_view(x, n).sum(axis=1) / n
    return out


def _slowest_weights(kind: str, p) -> tuple[float, int]:
    """(smallest smoothing weight, longest plain window) of one spec."""
    if kind in ("ema", "rsi_span", "span_gain", "span_loss"):
        return 2.0 / (p + 1), 1
    if kind in ("rsi_zero", "rsi_sma", "wilder_gain", "wilder_loss", "seeded_gain", "seeded_loss"):
        return 1.0 / p, p + 1
    if kind in ("macd_line", "macd_signal", "macd_signal_state", "macd_hist", "macd_main", "macd_main_sma"):
        weights = [2.0 / (n + 1) for n in p]
        return min(weights), (p[2] if kind == "macd_main_sma" else 1) + max(p)
    raise ValueError(f"unknown recurrence {kind!r}")


def warmup_rows(specs: Sequence[tuple]) -> int:
    """Rows of history that make every requested recurrence forget its start."""
    need = MIN_WARMUP_ROWS
    for kind, p, _ in specs:
        a, window = _slowest_weights(kind, p)
        need = max(need, math.ceil(math.log(WARMUP_RESIDUE) / math.log(1.0 - a)) + window)
    return need


def compute_recurrences(close: np.ndarray, specs: Sequence[tuple],
                        rn: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """All requested recurrences over consecutive closes, oldest first.

    The smoothers start at the first close given. ``rn`` holds the rows'
    numbers in the whole series (1 = oldest) and drives the warm-up masks;
    by default the closes are the whole series.
    """
    n_rows = len(close)
    rn = np.arange(1, n_rows + 1) if rn is None else np.asarray(rn)
    cache: dict = {}

    def ema(n):
        key = ("ema", n)
        if key not in cache:
            cache[key] = _ema(close, 2.0 / (n + 1))
        return cache[key]

    gain, loss = _gain_loss(close)
    out: dict[str, np.ndarray] = {}
    for kind, p, name in specs:
        if kind == "ema":
            out[name] = ema(p)
        elif kind == "rsi_span":
            a = 2.0 / (p + 1)
            out[name] = _rsi(_ema(gain, a), _ema(loss, a), np.nan)
        elif kind == "span_gain":
            out[name] = _ema(gain, 2.0 / (p + 1))
        elif kind == "span_loss":
            out[name] = _ema(loss, 2.0 / (p + 1))
        elif kind in ("wilder_gain", "wilder_loss"):
            out[name] = _ema(gain if kind == "wilder_gain" else loss, 1.0 / p)
        elif kind in ("seeded_gain", "seeded_loss"):
            x = gain if kind == "seeded_gain" else loss
            out[name] = np.full(n_rows, np.nan)
            if n_rows > p:
                out[name][p:] = _ema(np.concatenate([[x[1:p + 1].mean()], x[p + 1:]]), 1.0 / p)
        elif kind == "rsi_zero":
            a = 1.0 / p
            r = _rsi(_ema(gain, a), _ema(loss, a), 100.0)
            out[name] = np.where(rn >= p, r, np.nan)
        elif kind == "rsi_sma":
            a = 1.0 / p
            r = np.full(n_rows, np.nan)
            if n_rows > p:
                g = _ema(np.concatenate([[gain[1:p + 1].mean()], gain[p + 1:]]), a)
                l_ = _ema(np.concatenate([[loss[1:p + 1].mean()], loss[p + 1:]]), a)
                r[p:] = _rsi(g, l_, 50.0)
            out[name] = r
        elif kind in ("macd_line", "macd_signal", "macd_signal_state", "macd_hist"):
            f, s, g = p
            line = ema(f) - ema(s)
            sig = np.full(n_rows, np.nan)
            if n_rows >= s:
                sig[s - 1:] = _ema(line[s - 1:], 2.0 / (g + 1))
            ready = rn >= s + g - 1
            if kind == "macd_line":
                out[name] = np.where(rn >= s, line, np.nan)
            elif kind == "macd_signal_state":
                out[name] = sig
            elif kind == "macd_signal":
                out[name] = np.where(ready, sig, np.nan)
            else:
                out[name] = np.where(ready, line - sig, np.nan)
        elif kind == "macd_main":
            f, s = p[:2]
            out[name] = ema(f) - ema(s)
        elif kind == "macd_main_sma":
            f, s, g = p
            out[name] = _rolling_mean(ema(f) - ema(s), g)
        else:
            raise ValueError(f"unknown recurrence {kind!r}")
    return out


def with_recurrences(df: DataFrame, specs: Sequence[tuple], keys: Sequence[str] = SERIES,
                     order: str = "time", value: str = "close", chunk_rows: int = CHUNK_ROWS,
                     warmup: int | None = None) -> DataFrame:
    """Adds one DOUBLE column per spec, computed by keyed scans over bounded chunks.

    All other columns pass through unchanged. NaN results become NULL.
    ``warmup`` defaults to what the slowest smoother needs; a chunk never
    holds fewer rows than its warm-up.
    """
    specs = list(specs)
    names = [name for _, _, name in specs]
    keys = list(keys)
    lead = warmup_rows(specs) if warmup is None else warmup
    chunk_rows = max(chunk_rows, lead)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(n, T.DoubleType()) for n in names])
    out_names = schema.names

    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(order)).cast("long")
    numbered = df.withColumn("_rn", rn)
    chunk = F.floor((F.col("_rn") - 1) / chunk_rows).cast("long")
    home = F.struct(chunk.alias("c"), F.lit(True).alias("own"))
    # the last `lead` rows of a chunk are also sent, as warm-up, to the next chunk
    ahead = F.struct((chunk + 1).alias("c"), F.lit(False).alias("own"))
    in_tail = F.pmod(F.col("_rn") - 1, F.lit(chunk_rows)) >= chunk_rows - lead
    targets = F.when(in_tail, F.array(home, ahead)).otherwise(F.array(home))
    placed = (numbered.withColumn("_to", F.explode(targets))
              .withColumn("_chunk", F.col("_to.c")).withColumn("_own", F.col("_to.own")).drop("_to"))
    work_schema = T.StructType(list(placed.schema.fields) + [T.StructField(n, T.DoubleType()) for n in names])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_rn", kind="stable").reset_index(drop=True)
        res = compute_recurrences(pdf[value].to_numpy(dtype="float64"), specs,
                                  pdf["_rn"].to_numpy(dtype="int64"))
        for n in names:
            col = pd.Series(res[n], dtype="float64")
            pdf[n] = col.where(~col.isna(), None)
        return pdf[pdf["_own"].astype(bool)]

    scanned = placed.groupBy(*keys, "_chunk").applyInPandas(scan, schema=work_schema)
    return scanned.select(*out_names)
