"""Article stance classifier trained on human labels with Spark ML.

Text is the extracted main content of each fetched page, normalised (lower
case, white space collapsed) so predictions do not depend on either. Tokens
are Latin words plus single CJK characters; unigrams and bigrams are hashed
(no vocabulary is collected on the driver). The terms whose presence depends most
on the label, by a chi-squared test over the training rows, feed a multinomial
logistic regression: there are far fewer labels than terms. A fifth of the labelled URLs, picked by a
stable hash of the URL, is held out for the accuracy report.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.html import main_content, ok_pages, paragraphs
from marketlens.session import new_run_dir
from marketlens.sources.tables import read_table, read_written

HOLDOUT_BUCKETS = 5
SELECTED_TERMS = 60


def article_texts(pages: DataFrame) -> DataFrame:
    """``url, text`` of status-200 pages with non-empty extracted text, normalised."""
    t = main_content(paragraphs(ok_pages(pages)))
    norm = F.trim(F.regexp_replace(F.lower(F.col("text")), r"(?U)\s+", " "))
    return t.select("url", norm.alias("text")).filter(F.col("text") != "")


def is_holdout(url: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(url), F.lit(HOLDOUT_BUCKETS)) == 0


def feature_pipeline() -> Pipeline:
    """Normalised text to the presence of the hashed terms that tell the labels apart best."""
    tok = RegexTokenizer(inputCol="text", outputCol="tokens", gaps=False,
                         pattern=r"(?U)[a-z0-9]+|[^\sa-z0-9\p{Punct}]", toLowercase=True)
    bi = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    tf1 = HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=1 << 13, binary=True)
    tf2 = HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=1 << 14, binary=True)
    vec = VectorAssembler(inputCols=["tf1", "tf2"], outputCol="present")
    telling = UnivariateFeatureSelector(featuresCol="present", outputCol="features", labelCol="y", selectionMode="numTopFeatures")
    telling = telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(SELECTED_TERMS)
    return Pipeline(stages=[tok, bi, tf1, tf2, vec, telling])


def classifier() -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="y", family="multinomial",
                              maxIter=100, regParam=0.05, elasticNetParam=0.0)


def train_and_predict(pages: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(predictions, metrics)``.

    predictions: ``url, label, probability`` for every page with text;
    metrics: one row with ``n_train, n_holdout, accuracy`` on the held-out URLs.
    """
    texts = article_texts(pages)
    labelled = texts.join(marks.select("url", "label"), "url")
    train = labelled.filter(~is_holdout(F.col("url")))
    indexer = StringIndexer(inputCol="label", outputCol="y").fit(train)
    indexed = indexer.transform(train)
    feats = feature_pipeline().fit(indexed)
    lr = classifier().fit(feats.transform(indexed))
    to_label = IndexToString(inputCol="prediction", outputCol="pred_label", labels=indexer.labels)
    scored = to_label.transform(lr.transform(feats.transform(texts)))
    preds = scored.select("url", F.col("pred_label").alias("label"),
                          F.array_max(vector_to_array("probability")).alias("probability"))
    checked = (labelled.select("url", F.col("label").alias("truth"), is_holdout(F.col("url")).alias("held"))
              .join(preds, "url"))
    hit = (F.col("truth") == F.col("label")).cast("double")
    metrics = checked.agg(F.sum((~F.col("held")).cast("long")).alias("n_train"),
                         F.sum(F.col("held").cast("long")).alias("n_holdout"),
                         F.avg(F.when(F.col("held"), hit)).alias("accuracy"))
    return preds, metrics


def article_stance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted stance of every fetched article; the held-out accuracy is written beside it."""
    preds, metrics = train_and_predict(read_table(spark, folder, "article_pages"),
                                       read_table(spark, folder, "sentiment_marks"))
    out = new_run_dir(spark, "article_stance_model")
    metrics.write.mode("overwrite").json(f"{out}/metrics")
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    return read_written(spark, f"{out}/predictions", preds.schema)
