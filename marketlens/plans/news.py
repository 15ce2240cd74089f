"""News jobs: from raw search replies to enriched articles, batches and verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.html import boilerplate_text, main_content, ok_pages, paragraphs, repaired_html
from marketlens.operators.sentiment import Scorer, score, verdict_text
from marketlens.session import cut_lineage, new_run_dir, path_exists, shared_root
from marketlens.sources.news import (
    ITEM_COLUMNS, export_snapshots, ingest_payloads, keyword_union, news_items, read_snapshots,
    recent_items, write_news_items,
)
from marketlens.sources.tables import read_table, read_written
from marketlens.sources.verdicts import current_labels, verdict_history, verdict_label, write_verdict_history

BATCH_SIZE = 5
BODY_CHARS = 600
PREVIEW_CHARS = 100


# SQL statement of news_payload_ingest: one row per item of every reply that is a JSON array of
# items or an object holding result.newslist as one; keyword order 黄金, 美元, 美联储, 战争, CPI, 特朗普.
NEWS_INGEST_SQL = """
WITH p AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM news_payloads),
l AS (SELECT *, CASE WHEN json_type(j) = 'ARRAY' THEN j
                     WHEN json_type(j, '$.result.newslist') = 'ARRAY' THEN json_extract(j, '$.result.newslist') END AS lst
      FROM p),
x AS (SELECT payload_id, run_id, keyword, lst, unnest(range(CAST(json_array_length(lst) AS BIGINT))) AS item_pos
      FROM l WHERE lst IS NOT NULL)
SELECT payload_id, CAST(item_pos AS BIGINT) AS item_pos, run_id, keyword,
       CAST(list_position(['黄金', '美元', '美联储', '战争', 'CPI', '特朗普'], keyword) - 1 AS INTEGER) AS keyword_pos,
       json_extract_string(lst, '$[' || item_pos || '].title') AS title,
       json_extract_string(lst, '$[' || item_pos || '].ctime') AS ctime,
       json_extract_string(lst, '$[' || item_pos || '].url') AS url,
       json_extract_string(lst, '$[' || item_pos || '].source') AS source
FROM x
"""

# SQL statement of recent_news: items whose ctime (UTC+8 wall time, yyyy-M-d H:m) lies at most
# three days before the search.
RECENT_NEWS_SQL = f"""
WITH i AS ({NEWS_INGEST_SQL}),
t AS (
  SELECT i.*, r.requested_at,
         CASE WHEN regexp_full_match(ctime, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}')
              THEN try_strptime(ctime, '%Y-%m-%d %H:%M') END AS local
  FROM i JOIN news_payloads r USING (payload_id)
),
u AS (SELECT *, timezone('UTC', local - INTERVAL 8 HOUR) AS published_at FROM t WHERE local IS NOT NULL)
SELECT payload_id, item_pos, run_id, keyword_pos, title, url, published_at FROM u
WHERE published_at >= requested_at - INTERVAL 3 DAY
"""


def news_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exploded item table and the payload quarantine; return the items."""
    items, quarantine = ingest_payloads(read_table(spark, folder, "news_payloads"))
    item_path, _ = write_news_items(items, quarantine, new_run_dir(spark, "news_payload_ingest"))
    return read_written(spark, item_path, items.schema).select(*ITEM_COLUMNS)


RECENT_COLUMNS = ["payload_id", "item_pos", "run_id", "keyword_pos", "title", "url", "published_at"]


def recent_news_frame(spark: SparkSession, folder: str) -> DataFrame:
    return recent_items(news_items(spark, folder))


def recent_news(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose time parses and is at most three days older than the search."""
    return recent_news_frame(spark, folder).select(*RECENT_COLUMNS)


# SQL statement of news_keyword_union: each run's items (one per URL) under every keyword their
# title contains, in keyword order.
NEWS_KEYWORD_SQL = f"""
WITH i AS ({NEWS_INGEST_SQL}),
corpus AS (
  SELECT run_id, url, arg_min(title, (keyword_pos, item_pos, payload_id)) AS title
  FROM i WHERE url IS NOT NULL GROUP BY run_id, url
),
kw AS (SELECT * FROM (VALUES (0, '黄金'), (1, '美元'), (2, '美联储'), (3, '战争'), (4, 'CPI'), (5, '特朗普'))
       k(keyword_pos, word))
SELECT run_id, CAST(kw.keyword_pos AS INTEGER) AS keyword_pos, url, title
FROM corpus JOIN kw ON contains(corpus.title, kw.word)
"""


def news_keyword_union(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword hits of each run rebuilt by title substring, in keyword order."""
    return keyword_union(news_items(spark, folder))


def repair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with mojibake undone where the text is UTF-8 read as Latin-1."""
    p = read_table(spark, folder, "article_pages").select("url", "html")
    fixed, repaired = repaired_html(F.col("html"))
    return p.select("url", fixed.alias("html_fixed"), repaired.alias("repaired"))


def page_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    return paragraphs(ok_pages(read_table(spark, folder, "article_pages")))


def extract_main_content(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every fetched page, with the container it came from."""
    return main_content(page_paragraphs(spark, folder))


def boilerplate_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty paragraph of a page that holds no promotional phrase."""
    return page_paragraphs(spark, folder).select("url", boilerplate_text(F.col("paras")).alias("text"))


ENRICHED_COLUMNS = ["payload_id", "item_pos", "run_id", "keyword_pos", "title", "url", "published_at",
                    "status", "body", "preview"]


def enrich_items(items: DataFrame, pages: DataFrame) -> DataFrame:
    """Every item with its article body or a status; items are never dropped.

    Pages are repaired and extracted once each, then left-joined to the items
    on the exact URL (an article recurring across runs is extracted once).
    """
    text = main_content(paragraphs(ok_pages(pages)))
    meta = pages.select("url", F.col("status").alias("page_status"))
    j = items.join(meta, "url", "left").join(text.select("url", "text"), "url", "left")
    c = F.col
    status = (F.when(c("url").isNull() | (c("url") == ""), F.lit("no_url"))
              .when(c("page_status").isNull() | (c("page_status") != 200), F.lit("fetch_failed"))
              .when(F.coalesce(c("text"), F.lit("")) == "", F.lit("no_content"))
              .otherwise(F.lit("ok")))
    body = F.when(status == "ok", c("text"))
    return j.select(*[x for x in ENRICHED_COLUMNS if x not in ("status", "body", "preview")],
                    status.alias("status"), body.alias("body"),
                    F.substring(body, 1, PREVIEW_CHARS).alias("preview"))


def enriched_news(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_items(recent_news_frame(spark, folder), read_table(spark, folder, "article_pages"))


def news_article_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched news table and return it."""
    out = new_run_dir(spark, "news_article_enrich")
    enriched = enriched_news(spark, folder)
    enriched.write.mode("overwrite").parquet(out)
    return read_written(spark, out, enriched.schema).select(*ENRICHED_COLUMNS)


def with_batches(enriched: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Number each run's items by (keyword_pos, item_pos, payload_id); cut into batches.

    A run holds at most a few dozen items, so the per-run window is small.
    """
    w = Window.partitionBy("run_id").orderBy("keyword_pos", "item_pos", "payload_id")
    return (enriched.withColumn("pos", F.row_number().over(w).cast("bigint"))
            .withColumn("batch_no", F.floor((F.col("pos") - 1) / size).cast("bigint")))


def news_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of five per run, numbered before invalid items are removed."""
    return with_batches(enriched_news(spark, folder)).select(
        "payload_id", "item_pos", "run_id", "pos", "batch_no", "status")


def scoring_prompts(batched: DataFrame, body_chars: int = BODY_CHARS) -> DataFrame:
    """Scorable items (title and body present) with their prompt text."""
    c = F.col
    ok = c("title").isNotNull() & (c("title") != "") & c("body").isNotNull()
    prompt = F.concat(F.lit("Title: "), c("title"), F.lit("\nBody: "), F.substring(c("body"), 1, body_chars))
    return batched.filter(ok).withColumn("prompt", prompt)


def scoring_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Title plus the first 600 characters of the body for every scorable article."""
    return scoring_prompts(with_batches(enriched_news(spark, folder))).select(
        "payload_id", "item_pos", "run_id", "batch_no", "prompt")


# ---------------------------------------------------------------- scoring levels

RUN, RUN_TOPIC = ("run_id",), ("run_id", "topic")


def _question(text: Column, keys: tuple[str, ...]) -> Column:
    """What the scorer is asked; it names the topic where verdicts are made for each topic."""
    return F.concat(F.lit("Likely effect on: "), F.col("topic"), F.lit("\n"), text) if "topic" in keys else text


def article_scores(prompts: DataFrame, scorer: Scorer | None = None, keys: tuple[str, ...] = RUN) -> DataFrame:
    """Per article: ``response, stance, error`` from the scorer.

    ``keys`` name what one overall verdict is for, here and in the next two levels: a run, or a
    run and a topic.
    """
    asked = prompts.withColumn("prompt", _question(F.col("prompt"), keys))
    return score(asked.select("payload_id", "item_pos", *keys, "batch_no", "pos", "title", "prompt"), "prompt", scorer)


def batch_scores(articles: DataFrame, scorer: Scorer | None = None, keys: tuple[str, ...] = RUN) -> DataFrame:
    """Per batch: titles and article results joined in order, then summarised.

    Batches with no successfully scored article drop out, as do batches whose
    summary call fails.
    """
    ok = articles.filter(F.col("error").isNull() & F.col("response").isNotNull())
    per = (ok.groupBy(*keys, "batch_no")
           .agg(F.sort_array(F.collect_list(F.struct("pos", F.concat_ws("\n", "title", "response").alias("t"))))
                .alias("xs"), F.count(F.lit(1)).alias("n_articles"))
           .select(*keys, "batch_no", "n_articles",
                   _question(F.array_join(F.transform("xs", lambda x: x["t"]), "\n\n"), keys).alias("batch_text")))
    scored = score(per, "batch_text", scorer)
    return scored.filter(F.col("error").isNull()).select(
        *keys, "batch_no", "n_articles", "batch_text", F.col("response").alias("summary"), "stance")


def overall_scores(batches: DataFrame, runs: DataFrame, scorer: Scorer | None = None,
                   keys: tuple[str, ...] = RUN) -> DataFrame:
    """Per run: batch summaries reduced to one verdict, or a status when there are none.

    ``runs`` lists every run (``keys, as_of``), so a run with no summary still
    gets a row with status ``no_summaries``.
    """
    per = (batches.groupBy(*keys)
           .agg(F.sort_array(F.collect_list(F.struct("batch_no", "summary"))).alias("xs"))
           .select(*keys, _question(F.array_join(F.transform("xs", lambda x: x["summary"]), "\n\n"), keys).alias("summaries")))
    scored = score(per, "summaries", scorer)
    j = runs.join(scored, list(keys), "left")
    status = (F.when(F.col("summaries").isNull(), F.lit("no_summaries"))
              .when(F.col("error").isNotNull(), F.lit("failed"))
              .otherwise(F.lit("ok")))
    return j.select(*keys, "as_of", F.col("response").alias("overall"), "stance", "error",
                    status.alias("status"))


def _scored_articles(spark, folder, scorer=None):
    return article_scores(scoring_prompts(with_batches(enriched_news(spark, folder))), scorer)


def article_sentiment(spark: SparkSession, folder: str, scorer: Scorer | None = None) -> DataFrame:
    """Stance and reason per scorable article; failed articles are left out."""
    a = _scored_articles(spark, folder, scorer)
    return a.filter(F.col("error").isNull()).select(
        "payload_id", "item_pos", "run_id", "batch_no", "stance", F.col("response").alias("reason"))


def batch_sentiment(spark: SparkSession, folder: str, scorer: Scorer | None = None) -> DataFrame:
    """Summary per batch of five articles."""
    return batch_scores(_scored_articles(spark, folder, scorer), scorer)


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return (read_table(spark, folder, "news_payloads").groupBy("run_id")
            .agg(F.max("requested_at").alias("as_of")))


def overall_sentiment(spark: SparkSession, folder: str, scorer: Scorer | None = None) -> DataFrame:
    """One verdict per run, or a status when a run has no batch summaries."""
    b = batch_scores(_scored_articles(spark, folder, scorer), scorer)
    return overall_scores(b, _runs(spark, folder), scorer)


def news_verdicts(spark: SparkSession, folder: str, topic: str = "gold",
                  scorer: Scorer | None = None) -> DataFrame:
    """Verdict rows ``(topic, as_of, text, status)`` of every run."""
    o = overall_sentiment(spark, folder, scorer)
    text = F.when(F.col("status") == "ok", verdict_text()).otherwise(
        F.concat(F.lit("no verdict: "), F.col("status")))
    return o.select(F.lit(topic).alias("topic"), "run_id", "as_of", text.alias("text"), "status", "stance")


def news_sentiment_verdicts(spark: SparkSession, folder: str, scorer: Scorer | None = None) -> DataFrame:
    """Score articles, batches and runs; append the verdicts to a history table."""
    out = new_run_dir(spark, "news_sentiment_verdicts")
    v = news_verdicts(spark, folder, scorer=scorer)
    v.write.mode("append").partitionBy("topic").parquet(out)
    return read_written(spark, out, v.schema).select("topic", "run_id", "as_of", "text", "status", "stance")


TOPIC_VERDICT_COLUMNS = ["run_id", "topic", "as_of", "n_articles", "n_batches", "label", "text"]


def topic_verdicts(prompts: DataFrame, runs: DataFrame, topics: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """One verdict for every run (``run_id, as_of``) and topic, from the run's ``prompts``.

    Every article is judged once for each topic, so the scorer is asked as often as that. A failed
    article or batch loses only itself. Where no verdict comes about, the label is ``unknown``
    and the text says why.
    """
    counts = prompts.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_articles"), F.count_distinct("batch_no").alias("n_batches"))
    # the product of runs and topics is the result itself; articles then join it by their run
    asked = cut_lineage(runs.crossJoin(topics.select("topic").filter(F.col("topic").isNotNull()).distinct()))
    articles = article_scores(prompts.join(asked.select(*RUN_TOPIC), "run_id"), scorer, RUN_TOPIC)
    overall = overall_scores(batch_scores(articles, scorer, RUN_TOPIC), asked, scorer, RUN_TOPIC)
    given = (F.col("status") == "ok") & F.col("overall").isNotNull()
    why = F.when(F.col("n_articles").isNull(), "no articles").when(F.col("status") == "no_summaries", "no summaries").otherwise("the last call failed")
    return (overall.join(counts, "run_id", "left")
            .withColumn("label", F.when(given, verdict_label(F.col("overall"))).otherwise(F.lit("unknown")))
            .withColumn("text", F.when(given, F.col("overall")).otherwise(F.concat(F.lit("no verdict: "), why)))
            .fillna(0, ["n_articles", "n_batches"]).select(*TOPIC_VERDICT_COLUMNS))


def append_verdicts(spark: SparkSession, verdicts: DataFrame, path: str) -> None:
    """Add the ``verdicts`` of runs and topics that the history at ``path`` doesn't hold yet."""
    if path_exists(spark, path):
        verdicts = verdicts.join(read_written(spark, path, verdicts.schema).select(*RUN_TOPIC), list(RUN_TOPIC), "left_anti")
    verdicts.write.mode("append").parquet(path)


def topic_news_verdicts(spark: SparkSession, folder: str, scorer: Scorer | None = None,
                        history_path: str | None = None) -> DataFrame:
    """A verdict of every run for every instrument topic, also added to a history that stays between calls.

    The history is kept at ``history_path``, by default in the shared folder. It keeps the first
    verdict of each run and topic.
    """
    prompts = cut_lineage(scoring_prompts(with_batches(enriched_news(spark, folder))))
    verdicts = cut_lineage(topic_verdicts(prompts, _runs(spark, folder), read_table(spark, folder, "instruments"), scorer))
    append_verdicts(spark, verdicts, history_path or f"{shared_root(spark)}/marketlens/topic_verdicts")
    return verdicts


# ---------------------------------------------------------------- verdict store, snapshots

HISTORY_COLUMNS = ["verdict_id", "topic", "valid_from", "valid_to", "label", "text"]

# Verdict label in SQL: the first of these substrings found, in this order.
_LABEL_SQL = ("CASE WHEN contains(text, '多') THEN 'bullish' WHEN contains(text, '空') THEN 'bearish' "
              "WHEN contains(text, '中性') THEN 'neutral' ELSE 'unknown' END")

VERDICT_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM verdict_texts QUALIFY row_number() OVER (PARTITION BY verdict_id) = 1)
SELECT verdict_id, topic, as_of AS valid_from,
       lead(as_of) OVER (PARTITION BY topic ORDER BY as_of, verdict_id) AS valid_to, {_LABEL_SQL} AS label, text
FROM v
"""

CURRENT_VERDICT_SQL = f"""
WITH topics AS (SELECT DISTINCT topic FROM instruments WHERE topic IS NOT NULL),
newest AS (SELECT topic, arg_max(text, (as_of, verdict_id)) AS text, max(as_of) AS as_of
           FROM verdict_texts GROUP BY topic)
SELECT topic, CASE WHEN n.text IS NULL THEN 'missing' ELSE {_LABEL_SQL.replace("text", "n.text")} END AS label,
       n.as_of
FROM topics LEFT JOIN newest n USING (topic)
"""


def verdict_history_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-topic verdict history with labels and validity ranges."""
    h = verdict_history(read_table(spark, folder, "verdict_texts"))
    out = write_verdict_history(h, new_run_dir(spark, "verdict_history_store"))
    return read_written(spark, out, h.schema).select(*HISTORY_COLUMNS)


def current_verdict_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label of the newest verdict of every instrument topic."""
    return current_labels(read_table(spark, folder, "instruments"), read_table(spark, folder, "verdict_texts"))


def news_snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON snapshot per run and return the snapshots read back."""
    out = export_snapshots(spark, news_items(spark, folder), new_run_dir(spark, "news_snapshot_export"))
    return read_snapshots(spark, out)
