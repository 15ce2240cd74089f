"""News search replies ingested as they arrive, each reply processed once.

Replies are stateless to ingest: every micro-batch is exploded into item rows
and quarantine rows by the same code as the batch job, and both go to
batch-keyed sinks, so a replayed batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.session import new_run_dir
from marketlens.sources.news import ITEM_COLUMNS, ingest_payloads
from marketlens.streaming.common import BatchSink, batch_label, run_until_caught_up, stream_table

ITEM_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("item_pos", T.LongType()),
    T.StructField("run_id", T.StringType()), T.StructField("keyword", T.StringType()),
    T.StructField("keyword_pos", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField("ctime", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("keyword", T.StringType()), T.StructField("reason", T.StringType()),
])


class NewsIngestStream:
    """Item and quarantine sinks of one news ingest stream below ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.items = BatchSink(f"{out_dir}/news_items", ITEM_SCHEMA)
        self.quarantine = BatchSink(f"{out_dir}/news_quarantine", QUARANTINE_SCHEMA)
        self.checkpoint = f"{out_dir}/checkpoint"

    def process(self, payloads: DataFrame, batch_id: int) -> None:
        payloads = payloads.persist()
        try:
            items, bad = ingest_payloads(payloads)
            self.items.write(items, batch_label(batch_id))
            self.quarantine.write(bad, batch_label(batch_id))
        finally:
            payloads.unpersist()

    def run(self, payload_stream: DataFrame, timeout_s: float | None = None) -> None:
        run_until_caught_up(payload_stream, self.process, self.checkpoint, None, timeout_s)

    def item_rows(self) -> DataFrame:
        return self.items.read(self.spark).select(*ITEM_COLUMNS)

    def quarantine_rows(self) -> DataFrame:
        return self.quarantine.read(self.spark)


def stream_news_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the stored replies; return the item rows it appended."""
    job = NewsIngestStream(spark, new_run_dir(spark, "stream_news_ingest"))
    job.run(stream_table(spark, folder, "news_payloads"))
    return job.item_rows()
