"""Quotes stored once for every bar close, against lookups of each strategy's own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketlens.plans.strategies import closing_quotes, with_bar_end, with_quote


@pytest.mark.parametrize("off_quarter", [0, 120])
def test_stored_quotes_equal_lookups(spark, off_quarter):
    """Made-up ticks, some exactly at a close; bars may also open off the quarter of an hour."""
    rng = random.Random(3)
    times = [rng.choice([900 * rng.randrange(1, 60), rng.randrange(54_000)]) for _ in range(90)]
    ticks = spark.createDataFrame([(i, at, 1.0 + i, 2.0 + i) for i, at in enumerate(times)], "seq long, at long, bid double, ask double")
    ticks = ticks.select(F.lit("UP").alias("symbol"), F.timestamp_seconds("at").alias("ts"), "seq", "bid", "ask")
    bars = spark.range(70).select(F.lit("srv").alias("server"), F.lit("UP").alias("symbol"), F.lit("M15").alias("timeframe"),
                                  F.timestamp_seconds(F.col("id") * 900 + F.when(F.col("id") % 7 == 3, off_quarter).otherwise(0)).alias("time"))
    closes, stored = with_bar_end(bars), closing_quotes(bars, ticks)
    for direction in ("backward", "forward"):
        want, got = (sorted(tuple(r) for r in with_quote(closes, source, direction).collect()) for source in (ticks, stored))
        assert got == want and len(want) > 40
