"""Prepare the documents table for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept, and is written as Parquet before
the next one reads it, so a failed run can be looked into and lost executors cost at most
the stage they worked on. An empty table passes through all stages and stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import exact_dedup, mixing, quality, segmentation, shingle_join
from marketlens.session import new_run_dir
from marketlens.sources.tables import read_table, read_written


BATCH_ROWS = 1_000


def send_fewer_rows(spark: SparkSession) -> None:
    """Let Python workers get at most ``BATCH_ROWS`` documents at once: they are long, and Spark's default is 10,000."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(name))
    spark.conf.set(name, min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. A null text is judged as an empty one."""
    send_fewer_rows(spark)
    return quality.keep_good(spark, docs, folder)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id; a null text equals an empty one."""
    send_fewer_rows(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles.

    Documents without words are in no group, and all of them stay.
    """
    send_fewer_rows(spark)
    return shingle_join.drop_similar(docs, width=5, percent=80)


def mix_document_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target shares."""
    return mixing.mix_sources(docs, copy_col=None)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of each text as piece ids; repeats of a document get different ones."""
    send_fewer_rows(spark)
    return segmentation.sample_segmentations(docs, segmentation.model_path(), number_copies=True)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_document_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table below ``folder``."""
    docs, place = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        kept, path = stage(spark, docs, folder), f"{place}/stage-{number}"
        kept.write.parquet(path)
        docs = read_written(spark, path, kept.schema)
    return docs
