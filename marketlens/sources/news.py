"""News search replies: ingest, time filter, keyword union, JSON snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.tables import read_table

# The news search keywords in their fixed order: gold, US dollar, Federal
# Reserve, war, CPI, Trump.
KEYWORDS = ["黄金", "美元", "美联储", "战争", "CPI", "特朗普"]

ITEM_FIELDS = ["title", "ctime", "url", "source"]
ITEM_COLUMNS = ["payload_id", "item_pos", "run_id", "keyword", "keyword_pos", *ITEM_FIELDS]


def keyword_pos(keyword: Column, keywords=KEYWORDS) -> Column:
    """0-based place of ``keyword`` in the fixed keyword order (NULL if absent)."""
    pos = F.array_position(F.array(*[F.lit(k) for k in keywords]), keyword)
    return F.when(pos > 0, pos - 1).cast("int")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Each reply with its item list (``items``) or the ``reason`` it has none.

    A usable body is valid JSON that is an array of items or an object whose
    ``result.newslist`` is an array. Parsing uses the VARIANT type, so JSON
    escapes are decoded once and malformed text gives NULL instead of failing.
    The parser stops after the first value, so the body is parsed within an array
    and within an object: whatever follows that value spoils one of them.
    """
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    closed = F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}"))).isNotNull()
    v = F.when((F.size(alone) == 1) & closed, F.get(alone, F.lit(0)))
    items = F.coalesce(F.try_variant_get(v, "$", "array<variant>"),
                       F.try_variant_get(v, "$.result.newslist", "array<variant>"))
    reason = F.when(v.isNull(), F.lit("not_json")).when(items.isNull(), F.lit("no_item_list"))
    return payloads.select("payload_id", "run_id", "keyword", "requested_at",
                           items.alias("items"), reason.alias("reason"))


def explode_items(classified: DataFrame) -> DataFrame:
    """One row per item of each usable reply, in list order (``item_pos`` 0-based)."""
    x = classified.filter(F.col("reason").isNull()).select(
        "payload_id", "run_id", "keyword", "requested_at", F.posexplode("items").alias("item_pos", "item"))
    return x.select("payload_id", F.col("item_pos").cast("bigint").alias("item_pos"), "run_id", "keyword",
                    keyword_pos(F.col("keyword")).alias("keyword_pos"),
                    *[F.try_variant_get(F.col("item"), f"$.{f}", "string").alias(f) for f in ITEM_FIELDS],
                    "requested_at")


def ingest_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(items, quarantine)`` from raw replies; quarantine has ``payload_id, reason``."""
    c = classify_payloads(payloads)
    quarantine = c.filter(F.col("reason").isNotNull()).select("payload_id", "run_id", "keyword", "reason")
    return explode_items(c), quarantine


def news_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested items (with ``requested_at``) from the stored replies."""
    return ingest_payloads(read_table(spark, folder, "news_payloads"))[0]


def write_news_items(items: DataFrame, quarantine: DataFrame, out_dir: str) -> tuple[str, str]:
    item_path, q_path = f"{out_dir}/news_items", f"{out_dir}/news_quarantine"
    items.write.mode("overwrite").parquet(item_path)
    quarantine.write.mode("overwrite").parquet(q_path)
    return item_path, q_path


# ---------------------------------------------------------------- time filter

_CTIME = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})\z"
NEWS_ZONE = "+08:00"


def published_at(ctime: Column, zone: str = NEWS_ZONE) -> Column:
    """Instant of a ``yyyy-M-d H:m`` local time in ``zone``; NULL for any other text."""
    parts = [F.regexp_extract(ctime, _CTIME, i).try_cast("int") for i in range(1, 6)]
    ts = F.try_make_timestamp(*parts, F.lit(0).cast("decimal(8,6)"), F.lit(zone))
    return F.when(ctime.rlike(_CTIME), ts)


def recent_items(items: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Items whose time parses and is no more than ``lookback_days`` before the search."""
    pub = published_at(F.col("ctime"))
    cutoff = F.col("requested_at") - F.make_dt_interval(F.lit(lookback_days))
    return items.withColumn("published_at", pub).filter(F.col("published_at") >= cutoff)


# ---------------------------------------------------------------- keyword union

def keyword_union(items: DataFrame, keywords=KEYWORDS, distinct_urls: bool = False) -> DataFrame:
    """Each run's keyword hits by case-sensitive title substring, in keyword order.

    The corpus is the run's items with a URL, one per URL (first by keyword and
    list position). An item whose title holds several keywords appears once
    under each, so it is scored once per keyword; ``distinct_urls=True`` keeps
    only its first keyword. The keywords are a fixed short list, exploded per
    row rather than joined.
    """
    corpus = (items.filter(F.col("url").isNotNull())
              .groupBy("run_id", "url")
              .agg(F.min_by("title", F.struct("keyword_pos", "item_pos", "payload_id")).alias("title")))
    kw = F.posexplode(F.array(*[F.lit(k) for k in keywords])).alias("keyword_pos", "kw")
    hits = corpus.select("run_id", "url", "title", kw).filter(F.contains(F.col("title"), F.col("kw")))
    if distinct_urls:
        first = hits.groupBy("run_id", "url").agg(F.min("keyword_pos").alias("keyword_pos"))
        hits = hits.join(first, ["run_id", "url", "keyword_pos"], "left_semi")
    return hits.select("run_id", F.col("keyword_pos").cast("int").alias("keyword_pos"), "url", "title")


# ---------------------------------------------------------------- snapshots

SNAPSHOT_ITEM = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS]))


def export_snapshots(spark: SparkSession, items: DataFrame, out_dir: str) -> str:
    """Write one ``news_RUNID.json`` per run: a JSON array of its items in order.

    Each run's items (a bounded list: six keywords, one reply each) are
    gathered by one aggregate and rendered with ``to_json``, which keeps
    non-ASCII text as is. Spark names its own part files, so each run's single
    file is renamed to its snapshot name afterwards.
    """
    per_run = (items.groupBy("run_id")
               .agg(F.sort_array(F.collect_list(F.struct("keyword_pos", "item_pos", "payload_id",
                                                          F.struct(*ITEM_FIELDS).alias("it")))).alias("xs"))
               .select("run_id", F.to_json(F.transform("xs", lambda x: x["it"]), {"ignoreNullFields": "false"}).alias("value")))
    staging = f"{out_dir}/_staging"
    per_run.repartition("run_id").write.mode("overwrite").partitionBy("run_id").text(staging)
    _rename_run_files(spark, staging, out_dir)
    return out_dir


def _rename_run_files(spark: SparkSession, staging: str, out_dir: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(staging)
    fs = root.getFileSystem(conf)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("run_id=")):
            continue
        run_id = unescape(name[len("run_id="):])
        parts = [p for p in fs.listStatus(st.getPath()) if p.getPath().getName().startswith("part-")]
        for p in parts:
            fs.rename(p.getPath(), jvm.org.apache.hadoop.fs.Path(f"{out_dir}/news_{run_id}.json"))
    fs.delete(root, True)


def read_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Snapshot files read back: one row per item with ``run_id`` and 0-based ``pos``."""
    raw = (spark.read.option("wholetext", True).option("pathGlobFilter", "news_*.json").text(out_dir)
           .select(F.regexp_extract(F.col("_metadata.file_name"), r"^news_(.*)\.json$", 1).alias("run_id"),
                   F.from_json("value", SNAPSHOT_ITEM).alias("xs")))
    return raw.select("run_id", F.posexplode("xs").alias("pos", "it")) \
        .select("run_id", F.col("pos").cast("bigint").alias("pos"), *[F.col(f"it.{f}").alias(f) for f in ITEM_FIELDS])
