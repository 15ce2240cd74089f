"""Once-per-bar entry filter and bar cooldown, against brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlens.operators.scans import cooldown_filter
from marketlens.plans.strategies import once_per_bar_filter


def test_marking_entry_blocks_later_ticks_of_its_bar(spark):
    rows = [
        # bar A: tick 2 marks; its two rows (tiers) survive, tick 3 is dropped
        ("A", 1, 1, "cci", False), ("A", 2, 2, "breakout", True), ("A", 2, 2, "extra_tier", False),
        ("A", 3, 3, "support", True),
        # bar B: nothing marks, every entry survives
        ("B", 1, 4, "cci", False), ("B", 2, 5, "oversold", False),
    ]
    df = spark.createDataFrame(rows, "bar string, ts long, seq long, rule string, marks boolean")
    kept = once_per_bar_filter(df, ["bar"], ["ts", "seq"], F.col("marks"))
    got = sorted((r.bar, r.ts, r.rule) for r in kept.collect())
    assert got == [("A", 1, "cci"), ("A", 2, "breakout"), ("A", 2, "extra_tier"),
                   ("B", 1, "cci"), ("B", 2, "oversold")]


def _brute_cooldown(bars, gap):
    accepted = []
    for b in sorted(bars):
        if not accepted or b - accepted[-1] >= gap:
            accepted.append(b)
    return accepted


def test_cooldown_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for series in ("S1", "S2", "S3"):
        bars = sorted(rng.sample(range(200), 60))
        rows += [(series, b) for b in bars]
    df = spark.createDataFrame(rows, "series string, bar_no long")
    kept = cooldown_filter(df, ["series"], "bar_no", 3).collect()
    for series in ("S1", "S2", "S3"):
        got = sorted(r.bar_no for r in kept if r.series == series)
        assert got == _brute_cooldown([b for s, b in rows if s == series], 3)


def test_cooldown_in_small_chunks_matches_brute_force(spark):
    """Chunks of 7 bar numbers, with empty chunks between some candidates."""
    rng = random.Random(11)
    rows = []
    for series in ("S1", "S2"):
        bars = sorted(rng.sample(range(1, 120), 45) + [200, 201, 203, 260])
        rows += [(series, b) for b in bars]
    df = spark.createDataFrame(rows, "series string, bar_no long")
    kept = cooldown_filter(df, ["series"], "bar_no", 3, chunk_bars=7).collect()
    for series in ("S1", "S2"):
        got = sorted(r.bar_no for r in kept if r.series == series)
        assert got == _brute_cooldown([b for s, b in rows if s == series], 3)


def test_band_reversal_in_small_chunks_matches_one_pass(spark):
    """The latch and cooldown carried across chunks give the one-pass decisions."""
    import pandas as pd

    from marketlens.operators.scans import band_reversal_decisions, band_reversal_scan

    rng = random.Random(5)
    flags = ["trigger", "above_upper", "below_lower", "rsi_gt75", "rsi_gt70", "rsi_lt30", "can_order"]
    rows = []
    for series in ("S1", "S2", "S3"):
        bars = sorted(rng.sample(range(1, 400), 150))
        for b in bars:
            trig = rng.random() < (0.02 if series != "S3" else 0.0)
            rows.append((series, b, trig, rng.random() < 0.5, rng.random() < 0.5, rng.random() < 0.3,
                         rng.random() < 0.6, rng.random() < 0.6, rng.random() < 0.9))
    schema = "series string, bar_no long, " + ", ".join(f"{f} boolean" for f in flags)
    df = spark.createDataFrame(rows, schema)
    got = band_reversal_scan(df, ["series"], 3, chunk_bars=10).collect()
    for series in ("S1", "S2", "S3"):
        pdf = pd.DataFrame([r for r in rows if r[0] == series], columns=["series", "bar_no", *flags])
        trades, _ = band_reversal_decisions(pdf.sort_values("bar_no").reset_index(drop=True), 3)
        want = sorted((int(pdf.iloc[i].bar_no), rule, vol) for i, rule, _, vol in trades)
        have = sorted((r.bar_no, r.rule, r.volume) for r in got if r.series == series)
        assert have == want
        assert len(want) > 0


def test_entries_see_nothing_of_later_ticks(spark):
    """Made-up rising bars and one forming bar; a wild last tick must not change earlier entries."""
    from marketlens.plans.strategies import once_per_bar_entries

    start = 1_735_689_600  # a full hour
    at = lambda seconds: F.timestamp_seconds(F.lit(start) + seconds)
    price = lambda n: 100 + n * n / 2000
    bars = spark.range(60).select(F.lit("srv").alias("server"), F.lit("UP").alias("symbol"), F.lit("H1").alias("timeframe"),
                                  at(F.col("id") * 3600).alias("time"), price(F.col("id")).alias("open"), (price(F.col("id")) + 0.1).alias("high"),
                                  (price(F.col("id")) - 0.1).alias("low"), (price(F.col("id")) + 0.05).alias("close"))
    instruments = spark.createDataFrame([("UP", "gold")], "symbol string, topic string")
    verdicts = spark.createDataFrame([(1, "gold", "黄金市场情绪分析结果:\n多")], "verdict_id long, topic string, text string").withColumn("as_of", at(F.lit(0)))

    def entries(last_bid):
        bids = [101.8, 101.9, 101.85, 101.9, last_bid]
        ticks = spark.createDataFrame(list(enumerate(bids)), "seq long, bid double").select(F.lit("UP").alias("symbol"), at(59 * 3600 + F.col("seq") * 60).alias("ts"), "seq", "bid")
        return sorted((r.seq, r.rule, r.price) for r in once_per_bar_entries(bars, ticks, instruments, verdicts).collect())

    # the first entry marks the bar; a crash at its end would hide it from anyone who looked ahead
    assert entries(101.9) == entries(1.0) == [(0, "support", 101.8)]


def test_label_spans_hold_the_current_verdict_of_every_minute(spark):
    """Made-up verdicts, two of them at the same time, against a lookup of each minute."""
    from marketlens.sources.verdicts import label_spans, verdict_at, verdict_history

    rows = [(1, 0, "多"), (2, 3000, "空"), (3, 4000, "多"), (4, 5000, "多"), (5, 5000, "空"), (6, 6000, "多"), (7, 7200, "中性"), (8, 11000, "多")]
    verdicts = spark.createDataFrame(rows, "verdict_id long, at long, text string").select(
        "verdict_id", "text", F.lit("gold").alias("topic"), F.timestamp_seconds("at").alias("as_of"))
    history = verdict_history(verdicts)
    hours = spark.range(5).select(F.lit("gold").alias("topic"), F.timestamp_seconds(F.col("id") * 3600).alias("time"))
    minutes = spark.range(300).select(F.lit("gold").alias("topic"), F.timestamp_seconds(F.col("id") * 60).alias("ts"))
    want = {r.ts for r in verdict_at(minutes, history, "ts").filter("label = 'bullish'").collect()}
    spans = label_spans(hours, history, "time", 3600, "bullish")
    inside = F.exists("spans", lambda x: (F.col("ts") >= x["start"]) & (x["end"].isNull() | (F.col("ts") < x["end"])))
    got = minutes.withColumn("time", F.date_trunc("hour", "ts")).join(spans, ["topic", "time"]).filter(inside)
    assert {r.ts for r in got.collect()} == want and 100 < len(want) < 300
