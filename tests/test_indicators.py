"""Window indicators on a hand-built series, against worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators.recursive import with_recurrences

CLOSES = [10.0, 11.0, 10.0, 12.0, 13.0]
OPENS = [10.0, 10.0, 11.0, 10.0, 12.0]


@pytest.fixture(scope="module")
def series(spark):
    t0 = dt.datetime(2025, 1, 6, 0, 0)
    rows = [("srv", "GOLD", "H1", t0 + dt.timedelta(hours=i), o, c + 1, c - 1, c)
            for i, (o, c) in enumerate(zip(OPENS, CLOSES))]
    # a second series with one bar, to check that windows never cross series
    rows.append(("srv", "OIL", "H1", t0, 70.0, 71.0, 69.0, 70.5))
    df = spark.createDataFrame(rows, "server string, symbol string, timeframe string, time timestamp, "
                                     "open double, high double, low double, close double")
    return ind.with_row_number(df)


def _gold(df, col):
    return [r[col] for r in df.filter(F.col("symbol") == "GOLD").orderBy("time").collect()]


def _approx(xs):
    return [None if x is None else pytest.approx(x, abs=1e-6) for x in xs]


def test_sma_masks_short_frames(series):
    got = _gold(series.select("symbol", "time", ind.sma_col(3).alias("v")), "v")
    assert got == _approx([None, None, 10.333333, 11.0, 11.666667])


def test_average_body_uses_rows_that_exist(series):
    got = _gold(series.select("symbol", "time", ind.avg_body_col(3).alias("v")), "v")
    assert got == _approx([0.0, 0.5, 0.666667, 1.333333, 1.333333])


def test_atr_first_value_after_n_true_ranges(series):
    got = _gold(ind.with_atr(series, 3), "atr")
    assert got == _approx([None, None, None, 2.333333, 2.333333])


def test_gain_loss_zero_on_first_row(series):
    gl = ind.gain_loss_cols()
    df = series.select("symbol", "time", gl["gain"].alias("gain"), gl["loss"].alias("loss"))
    assert _gold(df, "gain") == _approx([0.0, 1.0, 0.0, 2.0, 1.0])
    assert _gold(df, "loss") == _approx([0.0, 0.0, 1.0, 0.0, 0.0])


def test_shift_counts_rows(series):
    df = series.select("symbol", "time", ind.shift_col("close", 1).alias("c1"), ind.shift_col("close", 2).alias("c2"))
    assert _gold(df, "c1") == [None, 10.0, 11.0, 10.0, 12.0]
    assert _gold(df, "c2") == [None, None, 10.0, 11.0, 10.0]
    oil = df.filter(F.col("symbol") == "OIL").first()
    assert oil["c1"] is None and oil["c2"] is None


def test_ema_seeded_with_first_close(series):
    df = with_recurrences(series, [("ema", 3, "ema_3")])
    assert _gold(df, "ema_3") == _approx([10.0, 10.5, 10.25, 11.125, 12.0625])


ALL_SPECS = [("ema", 12, "ema_12"), ("rsi_span", 20, "rsi_span"), ("rsi_zero", 14, "rsi_zero"),
             ("rsi_sma", 14, "rsi_sma"), ("macd_line", (12, 26, 9), "line"),
             ("macd_signal", (12, 26, 9), "signal"), ("macd_hist", (12, 26, 9), "hist"),
             ("macd_main", (12, 26), "main"), ("macd_main_sma", (12, 26, 9), "main_sma")]


def test_chunked_scan_equals_one_pass(spark):
    """Long series cut into chunks with warm-up give the one-pass recursion."""
    import numpy as np

    from marketlens.operators.recursive import compute_recurrences

    rng = np.random.default_rng(7)
    t0 = dt.datetime(2020, 1, 1)
    rows, expected = [], {}
    for sym, n in (("AAA", 2600), ("BBB", 900)):
        close = 100 + np.cumsum(rng.normal(0, 1, n))
        close[300:340] = close[299]  # a flat stretch, shorter than the warm-up
        expected[sym] = compute_recurrences(close, ALL_SPECS)
        rows += [("srv", sym, "M15", t0 + dt.timedelta(minutes=15 * i), float(c)) for i, c in enumerate(close)]
    df = spark.createDataFrame(rows, "server string, symbol string, timeframe string, time timestamp, "
                                     "close double")
    got = with_recurrences(df.repartition(3), ALL_SPECS, chunk_rows=1000).toPandas()
    assert len(got) == 3500
    for sym, exp in expected.items():
        g = got[got["symbol"] == sym].sort_values("time")
        for _, _, name in ALL_SPECS:
            want = np.asarray(exp[name], dtype="float64")
            have = g[name].to_numpy(dtype="float64")
            assert np.array_equal(np.isnan(want), np.isnan(have)), name
            ok = ~np.isnan(want)
            assert np.allclose(have[ok], want[ok], rtol=1e-12, atol=1e-9), name


def test_flat_prices_have_no_cci(spark):
    """A constant price whose floating mean is off in the last bit still has zero deviation."""
    t0 = dt.datetime(2025, 1, 6)
    v = 2559.1130052850367
    rows = [("srv", "FLAT", "H1", t0 + dt.timedelta(hours=i), v, v, v, v) for i in range(25)]
    df = ind.with_row_number(spark.createDataFrame(
        rows, "server string, symbol string, timeframe string, time timestamp, open double, high double, "
              "low double, close double"))
    got = df.select("rn", ind.mean_deviation_col(20).alias("md"), ind.cci_col(20).alias("cci")) \
        .filter(F.col("rn") >= 20).collect()
    assert all(r.md == 0.0 and r.cci is None for r in got)
