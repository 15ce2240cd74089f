"""Bar table jobs: merge downloads, ingest CSV exports, export CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import new_run_dir
from marketlens.sources.bars import (
    BAR_VALUES, MERGED_BARS_SQL, MERGED_COLUMNS, SERIES, export_bars_csv, ingest_bar_exports, merged_bars,
    read_bars_csv, upsert_bar_table, write_bar_exports,
)
from marketlens.sources.tables import read_table, read_written

EXPORT_COLUMNS = ["symbol", "timeframe", "time", *BAR_VALUES, "file_id"]


# SQL statement of bar_download_merge: the merged bar table itself.
BAR_MERGE_SQL = MERGED_BARS_SQL


def bar_download_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all stored downloads into a persistent merged bar table and return it."""
    table = f"{new_run_dir(spark, 'bar_download_merge')}/bars"
    return upsert_bar_table(spark, read_table(spark, folder, "bars"), table).select(*MERGED_COLUMNS)


def bar_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest saved CSV exports: write the bar table and the line quarantine, return the bars."""
    bars, quarantine = ingest_bar_exports(read_table(spark, folder, "bar_files"))
    bar_path, _ = write_bar_exports(bars, quarantine, new_run_dir(spark, "bar_export_ingest"))
    return read_written(spark, bar_path, bars.schema).select(*EXPORT_COLUMNS)


def bars_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one CSV folder per series and return the files read back."""
    out = export_bars_csv(merged_bars(spark, folder), new_run_dir(spark, "bars_csv_export"))
    return read_bars_csv(spark, out).select(*SERIES, "time", *BAR_VALUES)


# History a live strategy loads per series before computing its indicators.
RECENT_BARS = 1000
RECENT_COLUMNS = [*SERIES, "time", *BAR_VALUES, "is_forming"]

# SQL of recent_bars over the ``bars`` view: the newest 1,000 merged bars of each series.
RECENT_BARS_SQL = f"""
WITH merged AS ({MERGED_BARS_SQL})
SELECT {", ".join(RECENT_COLUMNS)} FROM merged
QUALIFY row_number() OVER (PARTITION BY server, symbol, timeframe ORDER BY time DESC) <= {RECENT_BARS}
"""


def newest_bars(bars: DataFrame, n: int = RECENT_BARS) -> DataFrame:
    """The newest ``n`` bars of each series (all of a shorter series).

    The descending ``row_number() <= n`` filter is planned as a per-partition
    group limit, so each task keeps at most n rows per series before the
    final window instead of sorting whole series.
    """
    newest = Window.partitionBy(*SERIES).orderBy(F.col("time").desc())
    return bars.withColumn("_k", F.row_number().over(newest)).filter(F.col("_k") <= n).drop("_k")


def recent_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 1,000 merged bars of every series: the history window a live strategy loads."""
    return newest_bars(merged_bars(spark, folder)).select(*RECENT_COLUMNS)
