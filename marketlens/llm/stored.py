"""Intermediate results as compressed tables, which take much less room than checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import new_run_dir
from marketlens.sources.tables import read_written


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as a table in the shared folder and read back, which also cuts their lineage."""
    place = new_run_dir(rows.sparkSession, "intermediate")
    rows.write.parquet(place)
    return read_written(rows.sparkSession, place, rows.schema)
