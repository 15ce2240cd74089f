"""Mix document sources towards target shares by Poisson replication.

A document of source ``s`` appears ``Poisson(rate_s)`` times in the mixture, where
``rate_s`` is the source's target number of rows over its present number. The count
is read off the inverted Poisson distribution at a number hashed from the seed and
the document id, so a rerun or a recomputed task gives the same mixture. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.columns import quoted, uniform, unused_name
from marketlens.sources.tables import read_table

SEED = 20_240_607
#: Means above this are split into equal parts, whose counts add up: exp(-mean) must not vanish.
LARGEST_MEAN = 200.0
#: Sources with at least one in this many rows have their rates sent to every task.
COMMON = 10_000


def source_key(source: Column) -> Column:
    """A join key that is never null: named sources carry a prefix."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.5) -> tuple[DataFrame, int, int]:
    """The repetition rate of every source, the number of rows, and the size of the smallest source.

    The table has ``source_key``, ``source_rows`` and ``source_rate``. The mixture has as
    many rows as ``docs`` on average. ``weights`` gives the target share of each named
    source (scaled to sum to one; sources it leaves out get none). Without it a source of
    ``n`` rows weighs ``n ** smoothing``, which lifts small sources and holds back large ones.
    """
    rows = F.col("source_rows")
    counts = docs.groupBy(source_key(F.col("source")).alias("source_key")).agg(F.count(F.lit(1)).alias("source_rows"))
    if weights is None:
        share = F.pow(rows.cast("double"), F.lit(float(smoothing)))
    else:
        given = [F.lit(x) for s, w in weights.items() for x in ("null" if s is None else f"={s}", float(w))]
        share = F.coalesce(F.create_map(*given)[F.col("source_key")], F.lit(0.0)) if given else F.lit(0.0)
    total, shares, smallest = counts.agg(F.sum(rows), F.sum(share), F.min(rows)).first()
    scale = (total or 0) / (shares or 1.0)
    return counts.withColumn("source_rate", F.lit(scale) * share / rows), total or 0, smallest or 0


def with_rates(docs: DataFrame, name: str, id_key: Column, weights: dict[str | None, float] | None, smoothing: float) -> DataFrame:
    """``docs`` with the rate of each row's source as column ``name``.

    Sources with at least one row in ``COMMON`` are so few that every task can hold them.
    Only the others are joined by a shuffle, in which rows of common sources are spread by
    their id, so no task gets all rows of a large source.
    """
    rates, total, smallest = source_rates(docs, weights, smoothing)
    common = F.col("source_rows") * COMMON >= total
    key, other, found = source_key(F.col("source")), unused_name(docs, f"{name}_key"), unused_name(docs, f"{name}_other")
    table = lambda chosen, key_name, rate_name: chosen.select(F.col("source_key").alias(key_name), F.col("source_rate").alias(rate_name))
    rated = docs.join(F.broadcast(table(rates.where(common), other, name)), key == quoted(other), "left").drop(other)
    if smallest * COMMON >= total:
        return rated
    # keys of sources start with "=" or are "null", so a spread key meets none
    spread = F.when(quoted(name).isNull(), key).otherwise(F.concat(F.lit("+"), id_key))
    rated = rated.join(table(rates.where(~common), other, found), spread == quoted(other), "left")
    return rated.withColumn(name, F.coalesce(quoted(name), quoted(found))).drop(other, found)


def poisson_count(rate: Column, key: Column, seed: int) -> Column:
    """The Poisson(``rate``) count of a row, by inverting the distribution at a hash of ``key``."""
    parts = F.greatest(F.lit(1), F.ceil(rate / LARGEST_MEAN).cast("int"))
    mean = rate / parts
    # twelve standard deviations past the mean lie beyond every 53-bit uniform number
    steps = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")

    def one_part(part: Column) -> Column:
        at = uniform(seed, part, key)

        def step(state: Column, k: Column) -> Column:
            p = state["p"] * mean / k
            ahead = F.struct((state["k"] + 1).alias("k"), p.alias("p"), (state["below"] + p).alias("below"))
            return F.when(state["below"] <= at, ahead).otherwise(state)

        start = F.struct(F.lit(0).alias("k"), F.exp(-mean).alias("p"), F.exp(-mean).alias("below"))
        return F.aggregate(F.sequence(F.lit(1), steps), start, step, lambda state: state["k"])

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + one_part(part))


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    smoothing: float = 0.5,
    seed: int = SEED,
    copy_col: str | None = "copy",
) -> DataFrame:
    """``docs`` (needs ``doc_id`` and ``source``) replicated to the target mixture, globally shuffled.

    Each row appears as often as its Poisson count says; a count of zero leaves it out.
    ``copy_col`` numbers the copies of a row from 1 (None: no such column; a taken name
    is lengthened). Rows with equal ids get equal counts. A null source is a source like
    any other, a null id hashes like any other id, and an empty table stays empty.
    """
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    copy, place = unused_name(docs, copy_col or "copy"), unused_name(docs, "shuffle_key")
    rate = unused_name(docs, f"{copy}_rate")
    rated = with_rates(docs, rate, id_key, weights, smoothing)
    copies = rated.withColumn(copy, poisson_count(quoted(rate), id_key, seed)).drop(rate).where(quoted(copy) > 0)
    copies = copies.withColumn(copy, F.explode(F.sequence(F.lit(1), quoted(copy))))
    mixed = copies.withColumn(place, F.xxhash64(F.lit(seed), id_key, quoted(copy)))
    mixed = mixed.repartition(quoted(place)).sortWithinPartitions(quoted(place)).drop(place)
    return mixed if copy_col else mixed.drop(copy)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed to square-root source shares: its columns and ``copy``."""
    return mix_sources(read_table(spark, folder, "documents"))
