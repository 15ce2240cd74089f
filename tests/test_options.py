"""Daily RSI of the forming day against a brute-force recomputation, and the behaviour options."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import indicators as ind
from marketlens.operators.recursive import compute_recurrences
from marketlens.operators.scans import band_reversal_decisions
from marketlens.plans.features import forming_daily_rsi
from marketlens.sources.news import keyword_union


def _span_rsi_last(closes):
    return compute_recurrences(np.asarray(closes, dtype="float64"), [("rsi_span", 20, "r")])["r"][-1]


def test_forming_day_rsi_matches_recomputation(spark):
    """Each H1 bar: daily closes of the days closed by then, plus its own close as the forming day."""
    rng = np.random.default_rng(3)
    t0 = dt.datetime(2025, 3, 3)
    rows = []
    days = [d for d in range(45) if d not in (10, 11)]  # two days without a daily bar
    d1 = {d: 100 + float(rng.normal(0, 2)) + d * 0.1 for d in days}
    for d in days:
        rows.append(("srv", "AAA", "D1", t0 + dt.timedelta(days=d), d1[d]))
    h1 = [(t0 + dt.timedelta(hours=h), 100 + float(rng.normal(0, 2))) for h in range(0, 45 * 24, 5)]
    rows += [("srv", "AAA", "H1", t, c) for t, c in h1]
    rows.append(("srv", "AAA", "H1", t0 + dt.timedelta(days=50), 99.0))  # after the last daily bar
    df = spark.createDataFrame(rows, "server string, symbol string, timeframe string, time timestamp, close double")
    got = forming_daily_rsi(df).toPandas().sort_values("time").reset_index(drop=True)
    assert len(got) == len(h1) + 1
    for r in got.itertuples():
        end = r.time + pd.Timedelta(hours=1)
        closed = [d1[d] for d in days if t0 + dt.timedelta(days=d + 1) <= end]
        if not closed:
            assert pd.isna(r.forming_rsi) and pd.isna(r.daily_rsi)
            continue
        for have, want in ((r.daily_rsi, _span_rsi_last(closed)),
                           (r.forming_rsi, _span_rsi_last(closed + [r.close]))):
            assert (pd.isna(have) and np.isnan(want)) or have == pytest.approx(want, abs=1e-9)


def test_levels_can_leave_out_the_current_bar(spark):
    t0 = dt.datetime(2025, 1, 6)
    highs = [5.0, 7.0, 6.0, 9.0]
    df = spark.createDataFrame([("s", "X", "H1", t0 + dt.timedelta(hours=i), h, h - 2) for i, h in enumerate(highs)],
                               "server string, symbol string, timeframe string, time timestamp, high double, "
                               "low double")
    got = df.select("time", ind.resistance_col(2).alias("with_now"),
                    ind.resistance_col(2, include_current=False).alias("before"),
                    ind.support_col(2, include_current=False).alias("sup")).orderBy("time").collect()
    assert [r.with_now for r in got] == [5.0, 7.0, 7.0, 9.0]
    assert [r.before for r in got] == [None, 5.0, 7.0, 7.0]
    assert [r.sup for r in got] == [None, 3.0, 3.0, 4.0]


def _rows(*flags):
    cols = ["bar_no", "trigger", "above_upper", "below_lower", "rsi_gt75", "rsi_gt70", "rsi_lt30", "can_order"]
    return pd.DataFrame(list(flags), columns=cols)


def test_latch_stays_on_unless_reset_on_trade():
    rows = _rows((1, True, True, False, True, True, False, True),     # latches and sells
                 (10, False, False, True, False, False, True, True))  # oversold: a buy only when unlatched
    kept, st = band_reversal_decisions(rows, 3)
    assert [t[1] for t in kept] == ["overbought_sell"] and st["latched"]
    reset, st = band_reversal_decisions(rows, 3, reset_on_trade=True)
    assert [t[1] for t in reset] == ["overbought_sell", "oversold_buy"] and not st["latched"]


def test_keyword_union_can_keep_each_url_once(spark):
    # made-up news titles for the test
    items = spark.createDataFrame(
        [("p1", 0, "r1", 0, "gold and oil rally", "u1"), ("p2", 0, "r1", 1, "oil slips", "u2")],
        "payload_id string, item_pos int, run_id string, keyword_pos int, title string, url string")
    kws = ["gold", "oil"]
    every = sorted((r.url, r.keyword_pos) for r in keyword_union(items, kws).collect())
    once = sorted((r.url, r.keyword_pos) for r in keyword_union(items, kws, distinct_urls=True).collect())
    assert every == [("u1", 0), ("u1", 1), ("u2", 1)]
    assert once == [("u1", 0), ("u2", 1)]
