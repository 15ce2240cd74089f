"""Exact deduplication over a sharded index of live text digests.

Each shard of the index keeps its live digests in buckets and a cuckoo filter over
them. A digest that the filter doesn't know is new; a hit is verified against the
stored bucket. The filter supports deletion, and when an insertion finds no free slot
it is rebuilt at twice the size from the stored digests.

A shard is built by one task. Copies of a text are merged by the task that reads them
before anything is shuffled, so a text with any number of copies sends at most one row
from each input split to its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.columns import quoted, unused_name
from marketlens.session import cut_lineage
from marketlens.sources.tables import read_table

SLOTS = 4  # of a filter bucket
MAX_KICKS = 200
GROUPS = "digest binary, keep_id long, group_size long"


class CuckooFilter:
    """Approximate membership of digests, with deletion: 16-bit fingerprints in buckets of four."""

    def __init__(self, buckets: int = 256):
        self.mask = buckets - 1
        self.slots: list[list[int]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little")
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ ((mark + 1) * 0x5BD1E995 & self.mask)

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.slots[a] or mark in self.slots[b]

    def add(self, digest: bytes) -> bool:
        """False if no slot could be freed; the filter must then be rebuilt larger."""
        mark, a, b = self._places(digest)
        for place in (a, b):
            if len(self.slots[place]) < SLOTS:
                self.slots[place].append(mark)
                return True
        for kick in range(MAX_KICKS):
            bucket = self.slots[b]
            mark, bucket[kick % SLOTS] = bucket[kick % SLOTS], mark
            b = self._other(b, mark)
            if len(self.slots[b]) < SLOTS:
                self.slots[b].append(mark)
                return True
        return False

    def remove(self, digest: bytes) -> None:
        mark, a, b = self._places(digest)
        self.slots[a if mark in self.slots[a] else b].remove(mark)


class DigestShard:
    """The live digests of one shard with the largest id and the number of rows of each."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.live: dict[bytes, tuple[int | None, int]] = {}

    def insert(self, digest: bytes, doc_id: int | None, rows: int) -> None:
        if digest in self.filter and (known := self.live.get(digest)):
            ids = [x for x in (known[0], doc_id) if x is not None]
            self.live[digest] = (max(ids, default=None), known[1] + rows)
            return
        self.live[digest] = (doc_id, rows)
        if not self.filter.add(digest):
            self._resize()

    def delete(self, digest: bytes) -> None:
        if digest in self.filter and self.live.pop(digest, None):
            self.filter.remove(digest)

    def _resize(self) -> None:
        buckets = len(self.filter.slots)
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(self.filter.add(digest) for digest in self.live):
                return


def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert (digest, keep_id, group_size) rows into a shard; a row of size zero deletes its digest."""
    shard, retired = DigestShard(), []
    for batch in batches:
        for digest, doc_id, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows:
                shard.insert(digest, doc_id, rows)
            else:
                retired.append(digest)
    for digest in retired:
        shard.delete(digest)
    rows = [(digest, *entry) for digest, entry in shard.live.items()]
    for start in range(0, len(rows), 20_000):
        digests, ids, sizes = zip(*rows[start : start + 20_000], strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())],
            ["digest", "keep_id", "group_size"],
        )


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes after lower-casing A-Z; null counts as empty."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        # bytes.lower() changes ASCII letters only
        return pa.array([hashlib.sha256((t or "").encode().lower()).digest() for t in texts.to_pylist()], pa.binary())

    return digest(text)


def live_groups(digests: DataFrame, index: DataFrame | None = None, retired: DataFrame | None = None) -> DataFrame:
    """The index after inserting ``digests`` (digest, doc_id) and deleting ``retired`` (digest).

    ``index`` is an earlier result of this function, or None for an empty index. Returns
    one row per live digest: digest, keep_id (largest doc_id), group_size (rows).
    """
    rows = digests.select("digest", F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    rows = rows.mapInArrow(merge_shard, GROUPS)
    if index is not None:
        rows = rows.unionByName(index)
    if retired is not None:
        gone = retired.select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"))
        rows = rows.unionByName(gone)
    return rows.repartition("digest").mapInArrow(merge_shard, GROUPS)


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), telling which equal text stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty.
    The row with the largest doc_id of a group stays (``keep_id``). If that very row is
    repeated, one of the repeats is marked ``kept``. Rows with a null id stay only when
    the whole group has none. An empty table gives an empty result.
    """
    digests = cut_lineage(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    # repeats of one row travel as a count, so that no join key outgrows its rows' ids
    rows = digests.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("repeats"))
    return (
        rows.join(live_groups(digests), "digest")
        .withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``copy_groups`` doesn't mark as kept; all columns stay."""
    digest, keep = unused_name(docs, "text_digest"), unused_name(docs, "keep_id")
    marked = docs.withColumn(digest, text_digest(F.col("text")))
    groups = live_groups(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    keepers = groups.select(F.col("digest").alias(digest + "_kept"), F.col("keep_id").alias(keep))
    same = (quoted(digest) == quoted(digest + "_kept")) & F.col("doc_id").eqNullSafe(quoted(keep))
    return marked.join(keepers, same, "left_semi").dropDuplicates(["doc_id", digest]).select(*map(quoted, docs.columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts of the ``documents`` table, one row per document."""
    return copy_groups(read_table(spark, folder, "documents"))
