"""Indicators of the unfinished bar against the finished-bar indicators of the ticks so far."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens.plans import features, ticks
from marketlens.operators import forming
from marketlens.operators import indicators as ind
from marketlens.operators.recursive import with_recurrences

SCHEMA = "seq long, symbol string, ts timestamp, bid double, ask double, received_at timestamp"


def finished(bars):
    """The batch indicators of bars that are all taken as finished."""
    keys = ("symbol", "timeframe")
    rows = ind.with_atr(ind.with_row_number(bars, keys), keys=keys)
    bands = ind.bollinger_cols(keys=keys)
    rows = rows.select(*keys, "time", "rn", "close", "atr", ind.sma_col(5, keys).alias("sma_5"), ind.sma_col(20, keys).alias("sma_20"),
                       ind.cci_col(20, keys).alias("cci_20"), ind.resistance_col(20, keys).alias("resistance"),
                       ind.support_col(20, keys).alias("support"), bands["upper_p"].alias("upper_p"),
                       bands["lower_p"].alias("lower_p"), ind.avg_body_col(20, keys).alias("avg_body"))
    return with_recurrences(rows, [("rsi_zero", 14, "rsi_zero"), ("rsi_sma", 14, "rsi_sma"), ("macd_hist", (12, 26, 9), "hist")], keys=keys)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Made-up ticks of two symbols, one of which never changes its price, in shuffled order."""
    rng, rows, price = random.Random(4), [], 50.0
    for i in range(160):
        price = round(price + rng.choice([-0.3, -0.1, 0, 0.1, 0.2]), 2)
        at = 1_735_700_000 + i * 500 + rng.randrange(300)
        rows += [(2 * i, "UP", at, price, price + 0.1), (2 * i + 1, "FLAT", at, 7.1, 7.2)]
    rows += rows[5:9] + [(900, "UP", 1_735_700_100, None, 1.0), (901, "UP", 1_735_700_100, 9.0, 8.0)]
    rng.shuffle(rows)
    folder = str(tmp_path_factory.mktemp("feed"))
    table = spark.createDataFrame(rows, "seq long, symbol string, at long, bid double, ask double")
    table = table.select("seq", "symbol", F.timestamp_seconds("at").alias("ts"), "bid", "ask", F.timestamp_seconds(F.col("at") + 1).alias("received_at"))
    table.write.parquet(f"{folder}/ticks.parquet")
    return folder


def rows_of(df, by):
    return {tuple(r[k] for k in by): r.asDict() for r in df.collect()}


def agree(got, want):
    for name in forming.FEATURES:
        a, b = got[name], want[name]
        assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), (name, a, b)


def test_last_tick_of_a_bar_gives_the_finished_bar(spark, feed):
    live = ticks.live_tick_features(spark, feed).cache()
    assert live.count() == 3 * 320
    want = rows_of(finished(ticks.tick_bars_build(spark, feed)), ("symbol", "timeframe", "time"))
    last = live.groupBy("symbol", "timeframe", "time").agg(F.max_by(F.struct(*forming.FEATURES), "seq").alias("x")).select("symbol", "timeframe", "time", "x.*")
    got = rows_of(last, ("symbol", "timeframe", "time"))
    assert got.keys() == want.keys() and len(got) > 150
    for key in got:
        agree(got[key], want[key])


def test_later_ticks_change_nothing(spark, feed, tmp_path):
    live = rows_of(ticks.live_tick_features(spark, feed).where("seq in (119, 120, 250)"), ("seq", "timeframe"))
    for seq in (119, 120, 250):
        folder = str(tmp_path / str(seq))
        spark.read.parquet(f"{feed}/ticks.parquet").where(F.col("seq") <= seq).write.parquet(f"{folder}/ticks.parquet")
        newest = finished(ticks.tick_bars_build(spark, folder)).where(F.col("symbol") == ("FLAT" if seq % 2 else "UP"))
        newest = rows_of(newest.groupBy("timeframe").agg(F.max_by(F.struct(*forming.FEATURES), "time").alias("x")).select("timeframe", "x.*"), ("timeframe",))
        for timeframe in ("M15", "H1", "D1"):
            agree(live[seq, timeframe], newest[(timeframe,)])


def test_a_tick_carries_one_list_of_earlier_bars(spark, feed):
    """Every tick of a bar gets a copy of what came before it, so that has to stay small."""
    before = forming.history_before(ticks.tick_bars_build(spark, feed), ("symbol", "timeframe")).schema["before"].dataType
    assert [f.name for f in before.fields if f.dataType.typeName() == "array"] == ["typical_list"]
