"""Strategy signals on the live bar stream: each intent appended once, when its bar closes.

The bar stream carries terminal downloads. Each micro-batch upserts them into
a merged bar table (latest download wins), stored partitioned by timeframe and
symbol, so only the partitions of the series the batch touched are read and
rewritten (dynamic partition overwrite). The strategy then runs over the
closed bars of those series only; intents whose key is already in the sink
from an earlier batch are dropped with an anti-join. Indicator recursions and
the latch/cooldown scan therefore always see the whole closed history of a
series, which keeps the result equal to the batch job over the same closed
bars, and a restart rebuilds nothing: the merged table and the sink are the
state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.scans import band_reversal_scan
from marketlens.plans.features import KEY
from marketlens.plans.strategies import (BRACKET_INTENT_COLUMNS, INTENT_COLUMNS, band_reversal_candidates,
                                         band_reversal_orders, trend_intents)
from marketlens.session import cut_lineage, new_run_dir, path_exists
from marketlens.sources.bars import MERGED_COLUMNS, SERIES, merge_bar_downloads
from marketlens.sources.tables import read_table
from marketlens.sources.ticks import usable_quotes
from marketlens.streaming.common import BatchSink, batch_label, run_until_caught_up, stream_table

INTENT_KEY = [*KEY, "rule"]
_PARTS = ["timeframe", "symbol"]

INTENT_SCHEMA = T.StructType([
    T.StructField("server", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()), T.StructField("time", T.TimestampType()),
    T.StructField("rule", T.StringType()), T.StructField("side", T.StringType()),
    T.StructField("volume", T.DoubleType()), T.StructField("price", T.DoubleType()),
    T.StructField("magic", T.LongType()), T.StructField("comment", T.StringType()),
])
BRACKET_INTENT_SCHEMA = T.StructType(INTENT_SCHEMA.fields + [
    T.StructField("sl", T.DoubleType()), T.StructField("tp", T.DoubleType())])


class BarSignalStream:
    """Merged bar state, intent sink and micro-batch logic below ``out_dir``.

    ``strategy`` maps closed merged bars (of any set of whole series) to
    intents keyed by ``server, symbol, timeframe, time, rule``.
    """

    def __init__(self, spark: SparkSession, out_dir: str, strategy: Callable[[DataFrame], DataFrame],
                 schema: T.StructType, timeframes: tuple[str, ...] | None = None):
        self.spark = spark
        self.strategy = strategy
        self.timeframes = timeframes
        self.merged_path = f"{out_dir}/state/merged_bars"
        self.intents = BatchSink(f"{out_dir}/intents", schema)
        self.checkpoint = f"{out_dir}/checkpoint"

    def _touched_history(self, touched: DataFrame) -> DataFrame | None:
        if not path_exists(self.spark, self.merged_path):
            return None
        stored = self.spark.read.parquet(self.merged_path)
        # joining on the partition columns lets the planner prune the scan to the touched series
        return stored.join(touched, _PARTS, "left_semi").select(*MERGED_COLUMNS)

    def process(self, downloads: DataFrame, batch_id: int) -> None:
        new = downloads
        if self.timeframes:
            new = new.filter(F.col("timeframe").isin(*self.timeframes))
        new = new.persist()
        try:
            touched = new.select(*_PARTS).distinct()
            old = self._touched_history(touched)
            rows = new.select(*SERIES, "time", "open", "high", "low", "close", "tick_volume", "spread",
                              "real_volume", "downloaded_at")
            if old is not None:
                rows = old.drop("is_forming").unionByName(rows)
            merged = cut_lineage(merge_bar_downloads(rows))
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*_PARTS).parquet(self.merged_path))
            closed = self._touched_history(touched).filter(~F.col("is_forming"))
            emitted = self.intents.read_before(self.spark, batch_id).select(*INTENT_KEY)
            fresh = self.strategy(closed).join(emitted, INTENT_KEY, "left_anti")
            self.intents.write(fresh, batch_label(batch_id))
        finally:
            new.unpersist()

    def run(self, bar_stream: DataFrame, timeout_s: float | None = None) -> None:
        run_until_caught_up(bar_stream, self.process, self.checkpoint, None, timeout_s)

    def appended(self) -> DataFrame:
        return self.intents.read(self.spark)


def trend_signal_stream(spark: SparkSession, folder: str, out_dir: str) -> BarSignalStream:
    """H1 trend entries of every symbol; quotes come from the clean ticks, verdicts are read once."""
    instruments = read_table(spark, folder, "instruments")
    verdicts = read_table(spark, folder, "verdict_texts")

    def strategy(closed: DataFrame) -> DataFrame:
        # the tick table is read again per batch so ticks stored since the last batch are seen
        return trend_intents(closed, usable_quotes(spark, folder), instruments, verdicts)

    return BarSignalStream(spark, out_dir, strategy, INTENT_SCHEMA, ("H1",))


def band_reversal_stream(spark: SparkSession, folder: str, out_dir: str) -> BarSignalStream:
    """The band reversal advisor; latch and cooldown are rebuilt from each touched series' history."""
    instruments = read_table(spark, folder, "instruments")

    def strategy(closed: DataFrame) -> DataFrame:
        cands = band_reversal_candidates(closed, usable_quotes(spark, folder), instruments)
        return band_reversal_orders(band_reversal_scan(cands, SERIES, 3))

    return BarSignalStream(spark, out_dir, strategy, BRACKET_INTENT_SCHEMA)


def stream_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the trend signal stream over the stored bar downloads; return the intents it appended."""
    job = trend_signal_stream(spark, folder, new_run_dir(spark, "stream_signals"))
    job.run(stream_table(spark, folder, "bars"))
    return job.appended().select(*INTENT_COLUMNS)


def stream_band_reversal(spark: SparkSession, folder: str) -> DataFrame:
    """Run the band reversal stream over the stored bar downloads; return the intents it appended."""
    job = band_reversal_stream(spark, folder, new_run_dir(spark, "stream_band_reversal"))
    job.run(stream_table(spark, folder, "bars"))
    return job.appended().select(*BRACKET_INTENT_COLUMNS)
