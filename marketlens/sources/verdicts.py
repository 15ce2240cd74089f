"""News verdict history: labels, validity ranges, point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import period_start
from marketlens.operators.asof import asof_lookup, validity_ranges

# Verdict vocabulary, checked in this priority order as plain substrings of the
# saved text: "多" (long) is bullish, "空" (short) bearish, "中性" neutral.
VERDICT_VOCABULARY = [("多", "bullish"), ("空", "bearish"), ("中性", "neutral")]


def verdict_label(text: Column, vocabulary=VERDICT_VOCABULARY) -> Column:
    """First vocabulary word found in ``text``; ``unknown`` otherwise, NULL for NULL text."""
    expr = None
    for word, label in vocabulary:
        cond = F.contains(text, F.lit(word))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("unknown")))


def verdict_history(verdict_texts: DataFrame) -> DataFrame:
    """One row per verdict with its label and validity range.

    Repeated rows of a ``verdict_id`` are alike and count once. ``valid_to`` is
    the next verdict of the same topic by ``(as_of, verdict_id)``.
    """
    v = (verdict_texts.select("verdict_id", "topic", "as_of", "text")
         .dropDuplicates(["verdict_id"])
         .withColumn("label", verdict_label(F.col("text"))))
    v = validity_ranges(v, ["topic"], "as_of", tie="verdict_id")
    return v.select("verdict_id", "topic", F.col("as_of").alias("valid_from"), "valid_to", "label", "text")


def write_verdict_history(history: DataFrame, out_dir: str) -> str:
    history.write.mode("overwrite").partitionBy("topic").parquet(out_dir)
    return out_dir


def current_labels(instruments: DataFrame, verdict_texts: DataFrame) -> DataFrame:
    """Label of the newest verdict of every instrument topic; ``missing`` when none."""
    topics = instruments.select("topic").filter(F.col("topic").isNotNull()).distinct()
    newest = (verdict_texts.groupBy("topic")
              .agg(F.max_by(F.struct("as_of", "text"), F.struct("as_of", "verdict_id")).alias("v")))
    return (topics.join(newest, "topic", "left")
            .select("topic", F.coalesce(verdict_label(F.col("v.text")), F.lit("missing")).alias("label"),
                    F.col("v.as_of").alias("as_of")))


def verdict_at(probes: DataFrame, history: DataFrame, probe_time: str) -> DataFrame:
    """Newest verdict of each distinct ``(topic, probe_time)`` with ``valid_from <= probe_time``.

    Ties on ``valid_from`` go to the larger ``verdict_id``. Verdicts never expire.
    Returns ``topic, probe_time, label, as_of, verdict_id``.
    """
    return asof_lookup(probes.filter(F.col("topic").isNotNull()), history, ["topic"], probe_time,
                       "valid_from", ["label", F.col("valid_from").alias("as_of"), "verdict_id"],
                       "backward", inclusive=True, tie="verdict_id")


def label_spans(probes: DataFrame, history: DataFrame, start: str, seconds: int, label: str) -> DataFrame:
    """When ``label`` was a topic's current verdict, for each distinct ``(topic, start)`` of ``probes``.

    ``start`` begins an epoch-aligned period of ``seconds``. ``spans`` holds one struct per verdict,
    from ``start`` up to, not including, ``end`` (NULL: none followed yet). An end may lie after the
    period's. Periods without such a verdict give no row.
    """
    asked = probes.select("topic", start).filter(F.col("topic").isNotNull())
    carried = asof_lookup(asked, history, ["topic"], start, "valid_from", ["label", "valid_to"],
                          "backward", inclusive=True, tie="verdict_id").withColumn("_from", F.col(start))
    begun = history.select("topic", period_start("valid_from", seconds).alias(start), "label", "valid_to",
                           F.col("valid_from").alias("_from"))
    spans = carried.unionByName(begun).filter(F.col("label") == label)
    return spans.groupBy("topic", start).agg(
        F.collect_list(F.struct(F.col("_from").alias("start"), F.col("valid_to").alias("end"))).alias("spans"))
