"""Bars from the live tick stream: M15, H1 and D1, each appended once after it closes.

A tick belongs to a bar when it arrives (``received_at``) at most
``LATE_AFTER`` after that bar's close; later ticks are counted per bar in a
late-tick side table and left out of every bar. Re-deliveries of a tick id
(``seq``) are removed by Spark's streaming deduplication, whose state is kept
for ``redelivery_horizon`` of arrival time.

Per micro-batch only the bars still open are kept as state (a few rows per
symbol and timeframe, whatever the history length): their partial OHLC is
merged with the batch's ticks, and bars whose close plus ``LATE_AFTER`` lies
before the newest arrival time seen so far are appended to the bar sink and
leave the state. The state is versioned by batch, so a replayed batch reads
exactly the state its first attempt read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.time import MICROS
from marketlens.plans.ticks import BAR_COLUMNS, LATE_AFTER_SECONDS, tick_bar_deadlines
from marketlens.session import new_run_dir, path_exists
from marketlens.sources.ticks import quote_problem
from marketlens.streaming.common import BatchSink, batch_label, run_until_caught_up, stream_table

BAR_KEY = ["symbol", "timeframe", "time"]

BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("timeframe", T.StringType()),
    T.StructField("time", T.TimestampType()), T.StructField("bar_end", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("tick_volume", T.LongType()), T.StructField("spread", T.IntegerType()),
    T.StructField("real_volume", T.LongType()),
])
LATE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("timeframe", T.StringType()),
    T.StructField("time", T.TimestampType()), T.StructField("late_ticks", T.LongType()),
])
_FIRST = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType())])
OPEN_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("timeframe", T.StringType()),
    T.StructField("time", T.TimestampType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("tick_volume", T.LongType()),
    T.StructField("first", _FIRST), T.StructField("last", _FIRST),
])
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampType())])


def _deadline(df: DataFrame) -> F.Column:
    return F.timestamp_micros(F.unix_micros("time") + F.when(F.col("timeframe") == "M15", 900 * MICROS)
                              .when(F.col("timeframe") == "H1", 3600 * MICROS)
                              .otherwise(86400 * MICROS) + LATE_AFTER_SECONDS * MICROS)


def _closed_bars(merged: DataFrame) -> DataFrame:
    return merged.select("symbol", "timeframe", "time",
                         F.timestamp_micros(F.unix_micros(_deadline(merged)) - LATE_AFTER_SECONDS * MICROS)
                         .alias("bar_end"),
                         "open", "high", "low", "close", "tick_volume",
                         F.lit(None).cast("int").alias("spread"), F.lit(None).cast("bigint").alias("real_volume"))


def _latest(*times):
    known = [t for t in times if t is not None]
    return max(known) if known else None


class TickBarStream:
    """State, sinks and micro-batch logic of one tick-to-bar stream below ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.bars = BatchSink(f"{out_dir}/bars", BAR_SCHEMA)
        self.late = BatchSink(f"{out_dir}/late_ticks", LATE_SCHEMA)
        self.open = BatchSink(f"{out_dir}/state/open_bars", OPEN_SCHEMA)
        self.clock = BatchSink(f"{out_dir}/state/clock", CLOCK_SCHEMA)
        self.checkpoint = f"{out_dir}/checkpoint"

    def _state_before(self, label: str | None) -> tuple[DataFrame, object]:
        """Open bars and clock as left by the state version ``label`` (None: empty)."""
        if label is None:
            return self.spark.createDataFrame([], OPEN_SCHEMA), None
        opened = self.open.read(self.spark, with_batch=True).filter(F.col("batch_id") == label).drop("batch_id")
        row = self.clock.read(self.spark, with_batch=True).filter(F.col("batch_id") == label).first()
        return opened, (row["clock"] if row else None)

    def _latest_label(self, below: int | None = None) -> str | None:
        """Newest state version, optionally among versions of batches below ``below``."""
        if not path_exists(self.spark, self.clock.path):
            return None
        labels = self.clock.read(self.spark, with_batch=True).select("batch_id")
        if below is not None:
            labels = labels.filter(F.substring("batch_id", 1, 12).cast("bigint") < below)
        row = labels.agg(F.max("batch_id").alias("m")).first()
        return row["m"] if row else None

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        """One micro-batch of distinct usable ticks."""
        label = batch_label(batch_id)
        prev_open, clock = self._state_before(self._latest_label(below=batch_id))
        rows = tick_bar_deadlines(ticks, LATE_AFTER_SECONDS).persist()
        try:
            newest = rows.agg(F.max("received_at").alias("m")).first()["m"]
            closed_before = F.lit(False) if clock is None else F.col("deadline") < F.lit(clock)
            is_late = (F.col("received_at") > F.col("deadline")) | closed_before
            late = (rows.filter(is_late).groupBy(*BAR_KEY).agg(F.count(F.lit(1)).alias("late_ticks")))
            on_time = rows.filter(~is_late)
            key = F.struct("ts", "seq")
            partial = on_time.groupBy(*BAR_KEY).agg(
                F.min_by("bid", key).alias("open"), F.max("bid").alias("high"), F.min("bid").alias("low"),
                F.max_by("bid", key).alias("close"), F.count(F.lit(1)).alias("tick_volume"),
                F.min(key).alias("first"), F.max(key).alias("last"))
            merged = (prev_open.unionByName(partial).groupBy(*BAR_KEY).agg(
                F.min_by("open", "first").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                F.max_by("close", "last").alias("close"), F.sum("tick_volume").alias("tick_volume"),
                F.min("first").alias("first"), F.max("last").alias("last")))
            new_clock = _latest(clock, newest)
            if new_clock is None:
                done = merged.filter(F.lit(False))
                still_open = merged
            else:
                is_done = _deadline(merged) < F.lit(new_clock)
                done = merged.filter(is_done)
                still_open = merged.filter(~is_done)
            self.late.write(late, label)
            self.bars.write(_closed_bars(done), label)
            self.open.write(still_open, label)
            self.clock.write(self.spark.createDataFrame([(new_clock,)], CLOCK_SCHEMA), label)
        finally:
            rows.unpersist()

    def flush(self) -> None:
        """Close every bar still open: the end of the feed closes all bars.

        The flushed bars are appended once; the clock moves past their
        deadlines, so ticks for them arriving after a later restart are
        counted as late instead of revising a bar already written.
        """
        last = self._latest_label()
        if last is None or last.endswith("-end"):
            return
        opened, clock = self._state_before(last)
        label = last + "-end"
        newest = opened.agg(F.max(_deadline(opened)).alias("m")).first()["m"]
        clock = _latest(clock, newest)
        if clock is None:
            return
        self.bars.write(_closed_bars(opened), label)
        self.late.write(self.spark.createDataFrame([], LATE_SCHEMA), label)
        self.open.write(self.spark.createDataFrame([], OPEN_SCHEMA), label)
        # advance by one microsecond so every flushed deadline lies strictly before the clock
        bump = self.spark.createDataFrame([(clock,)], CLOCK_SCHEMA).select(
            F.timestamp_micros(F.unix_micros("clock") + 1).alias("clock"))
        self.clock.write(bump, label)

    def run(self, tick_stream: DataFrame, redelivery_horizon: str = "1 day", flush_at_end: bool = False,
            timeout_s: float | None = None) -> None:
        """Process all ticks the stream holds now; optionally close the open bars after."""
        distinct = (tick_stream.select("seq", "symbol", "ts", "bid", "ask", "received_at")
                    .withWatermark("received_at", redelivery_horizon)
                    # a damaged delivery must not stand in for a good one of the same tick
                    .filter(quote_problem().isNull())
                    .dropDuplicatesWithinWatermark(["seq"]))
        run_until_caught_up(distinct, self.process, self.checkpoint, None, timeout_s)
        if flush_at_end:
            self.flush()

    def closed_bars(self) -> DataFrame:
        return self.bars.read(self.spark).select(*BAR_COLUMNS)

    def late_tick_counts(self) -> DataFrame:
        """Late ticks per bar, summed over all micro-batches."""
        return (self.late.read(self.spark).groupBy(*BAR_KEY)
                .agg(F.sum("late_ticks").alias("late_ticks")))


def stream_tick_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Run the tick-to-bar stream over the stored ticks to the end of the feed; return its bars."""
    job = TickBarStream(spark, new_run_dir(spark, "stream_tick_bars"))
    job.run(stream_table(spark, folder, "ticks"), flush_at_end=True)
    return job.closed_bars()


def stream_late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the tick-to-bar stream over the stored ticks; return its late-tick side table.

    One row per bar that received ticks more than ten minutes after its close,
    with how many: the ticks the live bars left out, to watch feed latency.
    """
    job = TickBarStream(spark, new_run_dir(spark, "stream_late_ticks"))
    job.run(stream_table(spark, folder, "ticks"), flush_at_end=True)
    return job.late_tick_counts()
