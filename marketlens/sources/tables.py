"""Reading the stored tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet``. Readers select
only the columns a job needs, so Catalyst prunes the scan and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = (
    "instruments", "ticks", "bars", "bar_files", "positions", "news_payloads",
    "article_pages", "sentiment_marks", "verdict_texts",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` below ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet folder this job just wrote, read back with the schema it was written with.

    Passing the schema keeps an empty result readable (a folder holding no
    data files has no schema to discover) and skips schema inference.
    """
    return spark.read.schema(schema).parquet(path)
