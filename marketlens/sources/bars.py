"""Bar tables: merging terminal downloads, ingesting CSV exports, exporting CSV.

A bar series is ``(server, symbol, timeframe)``. Downloads of one series can
overlap; the latest download of a bar wins because an earlier copy may have
been taken while the bar was still forming.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.time import bar_end
from marketlens.session import cut_lineage, path_exists
from marketlens.sources.tables import read_table, read_written

SERIES = ["server", "symbol", "timeframe"]
BAR_VALUES = ["open", "high", "low", "close", "tick_volume", "spread", "real_volume"]
MERGED_COLUMNS = [*SERIES, "time", *BAR_VALUES, "downloaded_at", "is_forming"]

# English CSV header of a bar export, and the Chinese header of the same eight
# columns in the same order (time, open, high, low, close, volume, spread,
# real volume).
CSV_HEADER_EN = ["time", "open", "high", "low", "close", "tick_volume", "spread", "real_volume"]
CSV_HEADER_ZH = ["时间", "开盘价", "最高价", "最低价", "收盘价", "成交量", "点差", "实际成交量"]


# SQL of the merged bar table over the ``bars`` view: the latest download of
# each bar wins, and a bar still forming at its download is flagged.
MERGED_BARS_SQL = """
SELECT server, symbol, timeframe, time, open, high, low, close, tick_volume, spread, real_volume,
       downloaded_at,
       time + CASE timeframe WHEN 'M15' THEN INTERVAL 15 MINUTE WHEN 'H1' THEN INTERVAL 1 HOUR
                             WHEN 'D1' THEN INTERVAL 1 DAY END > downloaded_at AS is_forming
FROM bars
QUALIFY row_number() OVER (PARTITION BY server, symbol, timeframe, time ORDER BY downloaded_at DESC) = 1
"""


def merge_bar_downloads(downloads: DataFrame) -> DataFrame:
    """One bar per ``(server, symbol, timeframe, time)``; the latest download wins.

    ``max_by`` is combined map-side before the shuffle, so repeated downloads
    and exact copies of a bar collapse where they are read and only one row
    per bar and input split crosses the network, however many copies one
    series has. The series windows downstream then shuffle the merged bars
    (one row per bar) by series.
    ``is_forming`` marks bars whose close lies after their download.
    """
    return (downloads
            .select(*SERIES, "time", *BAR_VALUES, "downloaded_at")
            .groupBy(*SERIES, "time")
            .agg(F.max_by(F.struct(*BAR_VALUES, "downloaded_at"), "downloaded_at").alias("b"))
            .select(*SERIES, "time", *[F.col(f"b.{c}").alias(c) for c in BAR_VALUES],
                    F.col("b.downloaded_at").alias("downloaded_at"))
            .withColumn("is_forming", bar_end("time", "timeframe") > F.col("downloaded_at")))


def merged_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The merged bar table computed from the stored downloads."""
    return merge_bar_downloads(read_table(spark, folder, "bars"))


def upsert_bar_table(spark: SparkSession, downloads: DataFrame, table_path: str) -> DataFrame:
    """Merge new downloads into the persistent bar table at ``table_path``.

    The stored table already holds ``downloaded_at``, so merging it with new
    downloads gives the same rows as one merge over all downloads, and
    re-running with the same input changes nothing. The merged result is
    checkpointed before the table is overwritten, so the overwrite never reads
    the files it replaces.
    """
    new = downloads.select(*SERIES, "time", *BAR_VALUES, "downloaded_at")
    if path_exists(spark, table_path):
        old = spark.read.parquet(table_path).select(*SERIES, "time", *BAR_VALUES, "downloaded_at")
        new = old.unionByName(new)
    merged = cut_lineage(merge_bar_downloads(new))
    merged.write.mode("overwrite").partitionBy("timeframe").parquet(table_path)
    return read_written(spark, table_path, merged.schema).select(*MERGED_COLUMNS)


# ---------------------------------------------------------------- CSV exports

_PATH_BY_FOLDER = r"^exports/([^/]+)/([^/]+)/[^/]+\.csv$"
_PATH_BY_NAME = r"^exports/(.+)_([^_/]+)\.csv$"
_TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_bar_exports(files: DataFrame) -> DataFrame:
    """Split saved CSV exports into lines and type them.

    Returns one row per non-blank data line with ``file_id, written_at,
    line_no`` (1-based, header is line 1), the typed bar columns, ``symbol``
    and ``timeframe`` from the path, and ``reason`` (NULL for a good line).
    """
    content = F.regexp_replace(F.col("content"), "^\\x{FEFF}", "")
    sym = F.coalesce(F.nullif(F.regexp_extract("path", _PATH_BY_FOLDER, 1), F.lit("")),
                     F.nullif(F.regexp_extract("path", _PATH_BY_NAME, 1), F.lit("")))
    tf = F.coalesce(F.nullif(F.regexp_extract("path", _PATH_BY_FOLDER, 2), F.lit("")),
                    F.nullif(F.regexp_extract("path", _PATH_BY_NAME, 2), F.lit("")))
    lines = (files
             .select("file_id", "written_at", sym.alias("symbol"), tf.alias("timeframe"),
                     F.posexplode(F.split(content, "\r?\n")).alias("pos", "line"))
             .select("*", (F.col("pos") + 1).alias("line_no"))
             .filter((F.col("line_no") > 1) & (F.trim(F.col("line")) != "")))
    fields = F.split(F.col("line"), ",", -1)
    t = F.element_at(fields, 1)
    ts = F.try_make_timestamp(
        *[F.regexp_extract(t, _TIME_TEXT, i).try_cast("int") for i in range(1, 6)],
        F.regexp_extract(t, _TIME_TEXT, 6).try_cast("decimal(8,6)"), F.lit("UTC"))
    ts = F.when(t.rlike(_TIME_TEXT), ts)
    prices = {name: F.element_at(fields, i + 2).try_cast("double")
              for i, name in enumerate(["open", "high", "low", "close"])}
    typed = lines.select(
        "file_id", "written_at", "line_no", "symbol", "timeframe",
        ts.alias("time"), *[v.alias(k) for k, v in prices.items()],
        F.element_at(fields, 6).try_cast("bigint").alias("tick_volume"),
        F.element_at(fields, 7).try_cast("int").alias("spread"),
        F.element_at(fields, 8).try_cast("bigint").alias("real_volume"),
        F.size(fields).alias("n_fields"))
    good_prices = None
    for k in prices:
        cond = _finite(F.col(k))
        good_prices = cond if good_prices is None else good_prices & cond
    reason = (F.when(F.col("symbol").isNull() | F.col("timeframe").isNull(), F.lit("bad_path"))
              .when(F.col("n_fields") != 8, F.lit("field_count"))
              .when(F.col("time").isNull(), F.lit("bad_time"))
              .when(~good_prices, F.lit("bad_price")))
    return typed.withColumn("reason", reason).drop("n_fields")


def ingest_bar_exports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed bar table and line quarantine from saved CSV exports.

    One bar per ``(symbol, timeframe, time)``; where files overlap, the file
    with the latest ``written_at`` wins, ties by the larger ``file_id``.
    """
    parsed = parse_bar_exports(files)
    good = parsed.filter(F.col("reason").isNull())
    bars = (good.groupBy("symbol", "timeframe", "time")
            .agg(F.max_by(F.struct(*BAR_VALUES[:7], "file_id"),
                          F.struct("written_at", "file_id")).alias("b"))
            .select("symbol", "timeframe", "time", "b.*"))
    quarantine = parsed.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "reason")
    return bars, quarantine


def write_bar_exports(bars: DataFrame, quarantine: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write ingested bars partitioned by symbol and timeframe, plus the quarantine.

    Range partitioning on ``(symbol, timeframe, time)`` gives each task a
    contiguous slice, so a series is written by one task or, when long, split
    in time order over several, and each folder gets few, sorted files.
    """
    bar_path, q_path = f"{out_dir}/bars", f"{out_dir}/bar_line_quarantine"
    (bars.repartitionByRange("symbol", "timeframe", "time")
     .sortWithinPartitions("symbol", "timeframe", "time")
     .write.mode("overwrite").partitionBy("symbol", "timeframe").parquet(bar_path))
    quarantine.write.mode("overwrite").parquet(q_path)
    return bar_path, q_path


def utc_text(ts: F.Column) -> F.Column:
    """``YYYY-MM-DD HH:MM:SS`` of an instant in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def export_bars_csv(bars: DataFrame, out_dir: str) -> str:
    """Write one CSV folder per series with an English header, bars in time order.

    The bars are range-partitioned on ``(series, time)``: each task writes a
    contiguous time slice of one or a few series, so a long series is split
    over several tasks whose part files, in name order, continue each other
    in time (each with its header). Empty series have no rows and so no folder.
    """
    (bars.select(*SERIES, "time", *BAR_VALUES)
     .repartitionByRange(*SERIES, "time")
     .sortWithinPartitions(*SERIES, "time")
     .select(*SERIES, utc_text(F.col("time")).alias("time"), *BAR_VALUES)
     .write.mode("overwrite").partitionBy(*SERIES)
     .option("header", True).option("nullValue", "").option("emptyValue", "")
     .csv(out_dir))
    return out_dir


BAR_CSV_SCHEMA = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("tick_volume", T.LongType()), T.StructField("spread", T.IntegerType()),
    T.StructField("real_volume", T.LongType()),
    T.StructField("server", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("timeframe", T.StringType()),
])


def read_bars_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read exported CSV folders back into typed bars."""
    df = (spark.read.schema(BAR_CSV_SCHEMA).option("header", True).option("basePath", out_dir)
          .csv(os.path.join(out_dir, "*", "*", "*")))
    t = F.regexp_extract("time", _TIME_TEXT, 0)
    ts = F.try_make_timestamp(*[F.regexp_extract(t, _TIME_TEXT, i).try_cast("int") for i in range(1, 6)],
                              F.regexp_extract(t, _TIME_TEXT, 6).try_cast("decimal(8,6)"), F.lit("UTC"))
    return df.select(*SERIES, ts.alias("time"), *BAR_VALUES)
