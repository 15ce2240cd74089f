"""URL filters: a listed rule decides where one fits, mined association rules elsewhere.

The pages that listed rules judge are labelled examples. FP-growth finds the combinations
of URL tokens that go with a block among them; combinations with enough support and
confidence become rules. A mined rule is looked up by its rarest token, so a URL meets
only the rules that could fit it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

#: Rule (host, then path prefix) and what it says of the pages it fits.
LISTED_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
MAX_TOKENS = 3
BLOCKED = "verdict=block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a parent domain of it and starts the path, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels and the path's words, each marked with where it stood."""
    marked = lambda text, by, mark: F.transform(F.filter(F.split(text, by), lambda t: t != ""), lambda t: F.concat(F.lit(mark), t))
    return F.array_distinct(F.concat(marked(host, r"\.", "host="), marked(path, r"[/._-]+", "path=")))


def mine_block_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with a block: ``tokens``, ``rarest``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` and ``blocked``. A combination has at most three tokens.
    """
    spark = labelled.sparkSession
    empty = spark.createDataFrame([], "tokens array<string>, rarest string, confidence double, support double")
    if labelled.isEmpty():
        return empty
    items = labelled.select(F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCKED)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where((F.col("consequent") == F.array(F.lit(BLOCKED))) & (F.size("antecedent") <= MAX_TOKENS))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), F.col("freq").alias("token_freq"))
    by_token = rules.withColumn("token", F.explode("antecedent")).join(single, "token")
    return by_token.groupBy(F.col("antecedent").alias("tokens")).agg(
        F.min_by("token", F.struct("token_freq", "token")).alias("rarest"), F.first("confidence").alias("confidence"), F.first("support").alias("support")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Verdict on every row of ``pages`` (page_id, url).

    Returns page_id, host, path, the listed ``rule`` that decided (or null) and the
    ``verdict`` allow or block. A URL without a listed rule is blocked if a mined rule
    fits it, else allowed; null, empty and malformed URLs are allowed. Repeated rows are
    judged alike.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    tokens = url_tokens(F.col("host"), F.col("path"))

    labelled = ruled.where("rule is not null").select(tokens.alias("tokens"), F.col("rule").isin(blocking).alias("blocked"))
    mined = mine_block_rules(labelled).select(F.col("tokens").alias("needed"), F.col("rarest").alias("token"))
    open_urls = ruled.where("rule is null").select("host", "path").distinct().withColumn("tokens", tokens)
    caught = (
        open_urls.withColumn("token", F.explode("tokens")).join(mined, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .select("host", "path").distinct().withColumn("caught", F.lit(True))
    )
    verdict = F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(blocking), "block").otherwise("allow"))
    return ruled.join(caught, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(verdict, F.when(F.col("caught"), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The URL filter over every row of the ``pages`` table."""
    return judge_urls(read_table(spark, folder, "pages"), LISTED_RULES)
