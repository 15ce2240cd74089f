"""Session helpers: where jobs put the tables they write.

Jobs that persist a table (merged bars, order intents, exported CSV folders,
stream sinks and checkpoints) write below one shared folder. On a cluster that
folder is the one named by ``spark.checkpoint.dir``, which every executor can
reach; it is read from the session. ``spark.marketlens.outputDir`` overrides
it, and when neither is set the session's warehouse location is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.marketlens.outputDir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, lineage cuts and stream checkpoints."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # no shared folder configured: use the session's table storage location
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketlens-shared"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/marketlens/_lineage")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Uses a reliable ``checkpoint()`` so a lost executor never forces the whole
    upstream plan to be recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
