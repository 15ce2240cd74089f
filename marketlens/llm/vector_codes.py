"""Vectors compressed to one codebook index for each of their parts.

Components become integers first, so every distance, mean and tie is exact and the codes
don't depend on how rows are dealt to tasks. Codebooks are fitted in rounds: each task adds
up the parts it assigned to each entry, Spark adds up the tasks, and only the codebooks, a
few thousand numbers, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.integers import exact_product, finite, to_integers
from marketlens.session import cut_lineage
from marketlens.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
CODED = "vec_id long, label long, code string, error long"


def in_parts(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Vectors as integers, by part: (part, row, position within the part)."""
    matrix = to_integers(column, scale)
    return matrix.reshape(len(matrix), parts, -1).transpose(1, 0, 2)


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and its squared distance."""
    beyond = (entries**2).sum(1) - 2 * exact_product(points, entries)  # without the point's own square
    nearest = beyond.argmin(1)
    return nearest, (points**2).sum(1) + beyond[np.arange(len(points)), nearest]


def part_sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """One task's sums: (part, entry, position, total), with the number of points at position -1."""
    parts, entries, width = codebooks.shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        for total, points, book in zip(totals, in_parts(batch.column(0), parts, scale), codebooks, strict=True):
            chosen = assign(points, book)[0][:, None] == np.arange(entries)
            counted = np.column_stack([np.ones(len(points), np.int64), points])
            total += exact_product(chosen.T.astype(np.int64), np.ascontiguousarray(counted.T))
    at = np.nonzero(totals)
    columns = [*(pa.array(x.astype(np.int32)) for x in (at[0], at[1], at[2] - 1)), pa.array(totals[at])]
    yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "position", "total"])


def encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """(vec_id, label, vector) to (vec_id, label, code, error)."""
    for batch in batches:
        pairs = [assign(points, book) for points, book in zip(in_parts(batch.column(2), len(codebooks), scale), codebooks, strict=True)]
        digits = np.column_stack([chosen for chosen, _ in pairs])
        codes = ["".join(map("{:02x}".format, row)) for row in digits.tolist()]
        error = sum(error for _, error in pairs)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])


def usable_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """The rows of ``vectors`` that can be coded, as vec_id, label and vector.

    All are as long as the one with the smallest id; others are left out, as are null
    vectors and those that hold nulls, NaN or infinities.
    """
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    found = found.where(finite(F.col("vector")) & (F.size("vector") > 0))
    first = found.orderBy(F.asc_nulls_last("vec_id"), "vector").select(F.size("vector").alias("n")).limit(1).collect()
    if not first:
        return found
    if first[0]["n"] % parts:
        raise ValueError(f"vectors of {first[0]['n']} numbers can't be cut into {parts} equal parts")
    return found.where(F.size("vector") == first[0]["n"])


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks (part, entry, position) fitted to all of ``vectors`` (vec_id, vector).

    They start as the parts of the ``entries`` smallest ids; of rows that share an id, the
    smallest vector counts. In each round an entry becomes the floored mean of the parts
    nearest to it. Entries that no part is nearest to stay.
    """
    ids = vectors.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(entries)
    start = vectors.join(F.broadcast(ids), vectors["vec_id"].eqNullSafe(ids["vec_id"]), "left_semi").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = start.orderBy(F.asc_nulls_last("vec_id")).select("vector").toArrow().combine_chunks()
    if not rows.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.ascontiguousarray(in_parts(pa.concat_arrays(rows["vector"].chunks), parts, scale))
    for _ in range(rounds):
        known = codebooks
        summed = vectors.select("vector").mapInArrow(lambda batches, known=known: part_sums(batches, known, scale), "part int, entry int, position int, total long")
        totals = np.zeros((parts, codebooks.shape[1], codebooks.shape[2] + 1), np.int64)
        for part, entry, position, total in summed.groupBy("part", "entry", "position").agg(F.sum("total")).collect():
            totals[part, entry, position + 1] = total
        count = totals[:, :, :1]
        codebooks = np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), known)
    return codebooks


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label) and the codebooks they refer to.

    The codes are rows of vec_id, label, ``code`` (two hex digits for each part) and
    ``error``, the squared distance to what the code stands for. Repeated rows are coded
    each; an empty table gives none.
    """
    usable = usable_vectors(vectors, parts)
    codebooks = fit_codebooks(usable, parts, entries, rounds, scale)
    return usable.mapInArrow(lambda batches: encode(batches, codebooks, scale), CODED), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all ``embeddings``, with the errors added up by label and a digest of the codebooks."""
    coded, codebooks = compress(read_table(spark, folder, "embeddings"))
    coded = cut_lineage(coded)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
