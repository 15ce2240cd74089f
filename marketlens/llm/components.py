"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    the smallest node it knows, then its smaller ones. Each step is a grouped minimum and a
    join on the node, so no component is ever gathered in one place.
    """
    smallest = lambda edges: edges.groupBy("a").agg(F.min("b").alias("root"))
    state = lambda edges: edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        roots = smallest(both).select("a", F.least("a", "root").alias("root"))
        handed = both.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        roots = smallest(handed)
        rest = handed.join(roots, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = cut_lineage(rest.union(roots.select("a", F.col("root").alias("b"))).distinct())
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
