"""Exit screening on the live position-snapshot stream: one close order per ticket, ever.

Each micro-batch is screened with the portfolio rules; per ticket only the
earliest qualifying snapshot of the batch is kept, and tickets that already
have an order in the sink from an earlier batch are dropped with an anti-join
against the sink (whose size is the number of tickets ever closed, not the
number of snapshots).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans.exits import CLOSE_COLUMNS, screen_portfolio
from marketlens.session import new_run_dir
from marketlens.streaming.common import BatchSink, batch_label, run_until_caught_up, stream_table

CLOSE_SCHEMA = T.StructType([
    T.StructField("snapshot_ts", T.TimestampType()), T.StructField("ticket", T.LongType()),
    T.StructField("account", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()), T.StructField("volume", T.DoubleType()),
    T.StructField("reason", T.StringType()), T.StructField("comment", T.StringType()),
])


class ExitStream:
    """Close-order sink and micro-batch logic of one exit stream below ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, stop: float = -15.0, target: float = 5.0):
        self.spark = spark
        self.orders = BatchSink(f"{out_dir}/close_orders", CLOSE_SCHEMA)
        self.checkpoint = f"{out_dir}/checkpoint"
        self.stop, self.target = stop, target

    def process(self, snapshots: DataFrame, batch_id: int) -> None:
        screened = screen_portfolio(snapshots, self.stop, self.target)
        first = (screened.groupBy("ticket")
                 .agg(F.min_by(F.struct(*CLOSE_COLUMNS), F.struct("snapshot_ts", "reason")).alias("o"))
                 .select("o.*"))
        done = self.orders.read_before(self.spark, batch_id).select("ticket")
        self.orders.write(first.join(done, "ticket", "left_anti"), batch_label(batch_id))

    def run(self, position_stream: DataFrame, timeout_s: float | None = None) -> None:
        run_until_caught_up(position_stream, self.process, self.checkpoint, None, timeout_s)

    def close_orders(self) -> DataFrame:
        return self.orders.read(self.spark).select(*CLOSE_COLUMNS)


def stream_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exit stream over the stored snapshots; return the close orders it appended."""
    job = ExitStream(spark, new_run_dir(spark, "stream_exits"))
    job.run(stream_table(spark, folder, "positions"))
    return job.close_orders()
