"""Tick cleansing: one row per tick id with a usable quote.

The feed re-delivers ticks (same ``seq`` and values, later ``received_at``)
and sometimes sends unusable quotes. Every bar and quote job reads the clean
table produced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

CLEAN_COLUMNS = ["seq", "symbol", "ts", "bid", "ask", "received_at"]


# SQL of the clean tick table over the ``ticks`` view: each tick id that was
# delivered with a usable quote, as that was first delivered.
CLEAN_TICKS_SQL = """
SELECT seq, symbol, ts, bid, ask, received_at FROM ticks
WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid > 0 AND ask >= bid
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at) = 1
"""


def _first_delivery(ticks: DataFrame) -> DataFrame:
    """Collapse re-deliveries: one row per ``seq``, the earliest with a usable quote.

    A tick that never came with one keeps its earliest delivery.
    A hash aggregate on ``seq`` with map-side partial aggregation; ``seq`` is a
    tick id, so the shuffle is evenly spread whatever the symbol skew.
    """
    delivery = F.struct("symbol", "ts", "bid", "ask", "received_at")
    order = F.struct(quote_problem().isNotNull(), "received_at")
    return ticks.groupBy("seq").agg(F.min_by(delivery, order).alias("q")).select("seq", "q.*")


def quote_problem(bid="bid", ask="ask"):
    """Why a quote is unusable, or NULL when it is usable (first that applies)."""
    b, a = F.col(bid), F.col(ask)
    return (F.when(b.isNull() | a.isNull(), F.lit("null_quote"))
            .when(b <= 0, F.lit("nonpositive_bid"))
            .when(a < b, F.lit("crossed")))


def classify_ticks(ticks: DataFrame) -> DataFrame:
    """Distinct ticks with a ``reason`` column (NULL for usable quotes)."""
    return _first_delivery(ticks).withColumn("reason", quote_problem())


def cleanse_ticks(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ticks into the clean table and the quarantine.

    Returns ``(clean, quarantine)``: ``clean`` has ``seq, symbol, ts, bid, ask,
    received_at``; ``quarantine`` has one row per distinct unusable ``seq`` with
    its ``reason`` (null_quote, nonpositive_bid or crossed).
    """
    classified = classify_ticks(ticks)
    clean = classified.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = classified.filter(F.col("reason").isNotNull()).select(*CLEAN_COLUMNS, "reason")
    return clean, quarantine


def clean_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The clean tick table computed from the stored raw ticks."""
    raw = read_table(spark, folder, "ticks").select("seq", "symbol", "ts", "bid", "ask", "received_at")
    return cleanse_ticks(raw)[0]


def usable_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered tick with a usable quote, re-deliveries included: ``seq, symbol, ts, bid, ask``.

    Re-deliveries carry the same tick id and values, so the first, last or nearest
    quote is the same with and without them. Lookups read this filter of the scan;
    only tick counts and arrival times need the shuffle of ``clean_ticks``.
    """
    raw = read_table(spark, folder, "ticks").select("seq", "symbol", "ts", "bid", "ask")
    return raw.filter(quote_problem().isNull())


def write_tick_tables(clean: DataFrame, quarantine: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the clean table (partitioned by day) and the quarantine as Parquet.

    The clean rows are range-partitioned on ``(day, symbol, ts)`` before the
    write: each task holds a contiguous slice, so it writes one or two day
    folders instead of a small file in every day, files come out sorted by
    symbol and time (tight min/max statistics for filter pushdown), and a day
    or symbol too big for one task is split across several by the sampled
    range bounds.
    """
    clean_path, quarantine_path = f"{out_dir}/ticks_clean", f"{out_dir}/ticks_quarantine"
    (clean.withColumn("day", F.to_date(F.col("ts")))
     .repartitionByRange("day", "symbol", "ts")
     .sortWithinPartitions("day", "symbol", "ts")
     .write.mode("overwrite").partitionBy("day").parquet(clean_path))
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path
