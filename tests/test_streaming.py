"""Streaming jobs: equal to their batch form, and unchanged by a stop and restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.plans import exits as batch_exits
from marketlens.sources.news import ingest_payloads
from marketlens.sources.tables import read_table
from marketlens.sources.ticks import clean_ticks
from marketlens.plans.ticks import late_tick_counts, tick_bar_deadlines
from marketlens.streaming.bars import TickBarStream
from marketlens.streaming.exits import ExitStream
from marketlens.streaming.news import NewsIngestStream
from marketlens.streaming.common import stream_table


def _odd(data_dir: str) -> str:
    here = os.path.join(data_dir, "odd")
    return here if os.path.isdir(here) else os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")


def _split_table(src_folder: str, name: str, dst: str, parts: int, arrival: str) -> list[str]:
    """Cut a stored table into ``parts`` files in arrival order; return their paths.

    The small odd-row tables are stored shuffled; a live feed delivers files
    in arrival order, so rows are sorted by their ``arrival`` column first.
    """
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet")).sort_by(arrival)
    os.makedirs(dst, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _same(a, b):
    a, b = a.cache(), b.cache()
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _on_time_bars(ticks):
    rows = tick_bar_deadlines(ticks).filter(F.col("received_at") <= F.col("deadline"))
    key = F.struct("ts", "seq")
    return rows.groupBy("symbol", "timeframe", "time").agg(
        F.min_by("bid", key).alias("open"), F.max("bid").alias("high"), F.min("bid").alias("low"),
        F.max_by("bid", key).alias("close"), F.count(F.lit(1)).alias("tick_volume"))


def test_tick_bars_restart_gives_same_rows(spark, data_dir, tmp_path):
    odd = _odd(data_dir)
    staged = str(tmp_path / "staged")
    inbox = str(tmp_path / "inbox" / "ticks.parquet")
    parts = _split_table(odd, "ticks", staged, 3, "received_at")
    os.makedirs(inbox)
    out = str(tmp_path / "out")
    schema = spark.read.parquet(os.path.join(odd, "ticks.parquet")).schema
    # first run sees the first part only, and stops without closing the open bars
    shutil.copy(parts[0], inbox)
    job = TickBarStream(spark, out)
    job.run(spark.readStream.schema(schema).parquet(inbox))
    first = job.closed_bars().count()
    for p in parts[1:]:
        shutil.copy(p, inbox)
    job = TickBarStream(spark, out)
    job.run(spark.readStream.schema(schema).parquet(inbox), flush_at_end=True)
    cols = ["symbol", "timeframe", "time", "open", "high", "low", "close", "tick_volume"]
    got = job.closed_bars().select(*cols)
    assert got.groupBy("symbol", "timeframe", "time").count().filter("count > 1").count() == 0
    assert first <= got.count()
    _same(got, _on_time_bars(clean_ticks(spark, odd)).select(*cols))
    want_late = late_tick_counts(spark, odd).select("symbol", "timeframe", "time", "late_ticks")
    _same(job.late_tick_counts(), want_late)


def test_exit_stream_one_order_per_ticket(spark, data_dir, tmp_path):
    odd = _odd(data_dir)
    job = ExitStream(spark, str(tmp_path / "exits"))
    job.run(stream_table(spark, odd, "positions"))
    got = job.close_orders()
    screened = batch_exits.portfolio_exit_screen(spark, odd)
    want = (screened.groupBy("ticket")
            .agg(F.min_by(F.struct(*screened.columns), F.struct("snapshot_ts", "reason")).alias("o"))
            .select("o.*"))
    _same(got, want)


def test_news_stream_equals_batch_ingest(spark, data_dir, tmp_path):
    odd = _odd(data_dir)
    job = NewsIngestStream(spark, str(tmp_path / "news"))
    job.run(stream_table(spark, odd, "news_payloads"))
    items, bad = ingest_payloads(read_table(spark, odd, "news_payloads"))
    _same(job.item_rows(), items.select(*job.item_rows().columns))
    _same(job.quarantine_rows(), bad)
