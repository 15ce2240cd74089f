"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is filed under its anchor, the 32 neighbouring bytes of it
with the smallest hash, so equal windows meet under equal anchors wherever they stand. The
windows of one anchor occurrence follow each other and form one record.

Records that occur twice in full need no closer look. Different records of one anchor may
still share windows. Windows that have their anchor at nearly the same place share a core
around it, so a record is refiled under the core of each half of its windows; most cores
have one record and are done. The records of a core are sorted as suffixes, and neighbours
in suffix order tell which windows have an earlier or a later match. A core with more
records than one task should sort is refiled under longer cores, in the end under single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.stored import stored
from marketlens.sources.tables import read_table

LENGTH = 400
SEED_BYTES = 32
PLACE_BITS = 20
SORT_BYTES = 2_000_000  # of records sorted together, unless one core has more
CORE_RECORDS = 4_096  # with one core, that one task sorts


def records(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """(place of the anchor, first window, last window) for each run of windows with one anchor."""
    slice_bytes = (1 << PLACE_BITS) - 1
    for offset in range(0, max(len(text) - length + 1, 0), slice_bytes - length + 1):
        data = np.frombuffer(text[offset : offset + slice_bytes], np.uint8)
        eights = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64)[:, 0]
        seeds = len(data) - SEED_BYTES + 1
        value = np.zeros(seeds, np.uint64)
        for i in range(0, SEED_BYTES, 8):
            value = (value + eights[i : i + seeds]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        # the place in the low bits makes the leftmost of equal seeds the smallest
        place = np.uint64((1 << PLACE_BITS) - 1)
        smallest = window_minimum((value & ~place) | np.arange(seeds, dtype=np.uint64), length - SEED_BYTES + 1)
        begin = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
        at = (smallest[begin] & place).astype(np.int64)
        end = np.append(begin[1:], len(smallest)) - 1
        yield from zip((at + offset).tolist(), (begin + offset).tolist(), (end + offset).tolist(), strict=True)


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of fixed blocks."""
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def core_keys(data: bytes, at: int, first: int, last: int, near: int, width: int, ways: int, length: int) -> list[int | None]:
    """Digests of the cores of a record's windows, which start ``near`` to ``near`` + ``width`` - 1 bytes before the anchor.

    They are divided in ``ways``. All windows of a division cover its core; where the record
    has no such window there is none.
    """
    part, out = -(-width // ways), []
    for low in range(near, near + part * ways, part):
        high = low + part - 1
        has = low < near + width and at - high <= last and at - low >= first
        out.append(xxhash.xxh64_intdigest(data[at - low : at - high + length], low) - (1 << 63) if has else None)
    return out


def piece_batch(rows: list[tuple], ways: int) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * (6 + ways)
    kinds = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.int64()] * ways
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], piece_names(ways))


def piece_names(ways: int) -> list[str]:
    return ["record", "text_key", "first", "last", "at", "near", *(f"core_{i}" for i in range(ways))]


def piece_schema(ways: int) -> str:
    return ", ".join(f"{name} {'int' if name in ('first', 'last', 'at', 'near') else 'long'}" for name in piece_names(ways))


def record_rows(batches: Iterator[pa.RecordBatch], length: int, ways: int) -> Iterator[pa.RecordBatch]:
    """(text_key, text) to its records; ``record`` digests their bytes."""
    seen: set[int] = set()  # the copies that one task reads of a text count once
    width = length - SEED_BYTES + 1
    for batch in batches:
        rows = []
        for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = b"" if key in seen else text.encode()
            seen.add(key)
            for at, first, last in records(data, length):
                digest = xxhash.xxh64_intdigest(data[first : last + length]) - (1 << 63)
                rows.append((digest, key, first, last, at, 0, *core_keys(data, at, first, last, 0, width, ways, length)))
        yield piece_batch(rows, ways)


def refiled_rows(batches: Iterator[pa.RecordBatch], length: int, width: int, ways: int) -> Iterator[pa.RecordBatch]:
    """(text_key, text, places) to the pieces at ``places``, with the cores of their ``width`` windows."""
    for batch in batches:
        rows = []
        for key, text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text.encode()
            for p in places:
                digest = xxhash.xxh64_intdigest(data[p["first"] : p["last"] + length]) - (1 << 63)
                cores = core_keys(data, p["at"], p["first"], p["last"], p["near"], width, ways, length)
                rows.append((digest, key, p["first"], p["last"], p["at"], p["near"], *cores))
        yield piece_batch(rows, ways)


def cut_records(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(text_key, text, places) to (core, text_key, first, bytes) of the records at ``places``."""
    for batch in batches:
        rows = []
        for key, text, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text.encode()
            rows += [(p["core"], key, p["first"], data[p["first"] : p["last"] + length]) for p in places]
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["core", "text_key", "first", "bytes"])


def matches(data: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the string of ``length`` bytes at each position of ``windows`` occurs earlier, and later, at another.

    Suffixes are sorted by doubling the number of bytes they are compared by. In the final
    order the suffixes that agree in ``length`` bytes are neighbours, so a position has a
    previous factor that long exactly if a smaller position stands in its run.
    """
    places = np.arange(len(data), dtype=np.uint64)
    bits = np.uint64(len(data).bit_length())
    rank, known = data.astype(np.uint64) + np.uint64(1), 1
    while known < length:
        step = min(known, length - known)
        after = np.append(rank[step:], np.zeros(step, np.uint64))[: len(rank)]
        if 3 * int(bits) <= 64 and len(data) > 256:
            # both ranks and the place fit one number, which sorts much faster than an index
            joint = np.sort((rank << bits | after) << bits | places)
            order, joint = (joint & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), joint >> bits
        else:
            order = np.lexsort((after, rank))
            joint = np.stack([rank[order], after[order]], 1).view(np.dtype([("rank", "u8"), ("after", "u8")])).ravel()
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.append(0, np.cumsum(joint[1:] != joint[:-1])).astype(np.uint64) + np.uint64(1)
        known += step
    # places of equal rank stand in order: the first of a run is its smallest position, the last its largest
    wanted = np.zeros(len(data), bool)
    wanted[windows] = True
    order = order[wanted[order]]
    same = rank[order][1:] == rank[order][:-1]
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def matched_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Records sorted by core to the spans (text_key, begin, end) of windows that occur twice."""
    held: list[tuple[int, int, int, bytes]] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= SORT_BYTES and row[0] != held[-1][0]:
                yield spans_of(held, length)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield spans_of(held, length)


def spans_of(held: list[tuple[int, int, int, bytes]], length: int) -> pa.RecordBatch:
    sizes = np.array([len(row[3]) for row in held])
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(held)), sizes)
    inside = np.arange(len(owner)) - begins[owner]
    windows = np.flatnonzero(inside <= sizes[owner] - length)
    earlier, later = matches(np.frombuffer(b"".join(row[3] for row in held), np.uint8), windows, length)
    at = np.flatnonzero(earlier | later)
    new = np.append(True, (np.diff(at) > 1) | (np.diff(owner[at]) > 0))[: len(at)]
    first, last = at[new], at[np.append(new[1:], True)[: len(at)]]
    keys, starts = np.array([row[1] for row in held], np.int64), np.array([row[2] for row in held])
    moved = starts[owner[first]] - begins[owner[first]]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[owner[first]]), pa.array((first + moved).astype(np.int32)), pa.array((last + moved + length).astype(np.int32))], ["text_key", "begin", "end"]
    )


def cut_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, text_key, copied, spans) to what is left of each text."""
    for batch in batches:
        rows = []
        for doc_id, text, key, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = (text or "").encode()
            merged: list[list[int]] = []
            for begin, end in sorted((s["begin"], min(s["end"], len(data))) for s in found or () if s["text_key"] == key and len(data) >= length):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([begin, end])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((doc_id, len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text) without its repeated strings.

    Removes each byte that a string of ``length`` bytes covers which also starts anywhere
    else in the table, in the same text too. Matches never cross texts. Returns doc_id,
    n_bytes, n_removed, n_spans (runs removed), kept_sha256 and the ``kept`` bytes. A null
    text counts as empty; shorter texts stay whole; repeated rows are copies of each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_key"))
    copies = keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))

    def with_text(places: DataFrame) -> DataFrame:
        """(text_key, text, places), each text once."""
        listed = places.groupBy("text_key").agg(F.collect_list(F.struct("core", "first", "last", "at", "near")).alias("places"))
        sources = listed.join(copies, "text_key").select("text_key", F.col("first_id").alias("source_id"), "places")
        found = texts.join(sources, F.col("doc_id").eqNullSafe(F.col("source_id"))).where(F.xxhash64("text") == F.col("text_key"))
        return found.select("text_key", "text", "places")

    span = lambda rows: rows.select("text_key", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))
    width, ways = length - SEED_BYTES + 1, 2
    keyed_texts = texts.select(F.xxhash64("text").alias("text_key"), "text")
    found = stored(keyed_texts.mapInArrow(lambda b: record_rows(b, length, 2), piece_schema(ways)))
    spans, compared = [], []
    while found is not None:
        # one place of each record; all else about it is the same everywhere
        same = {name: F.min(F.col(name) - F.col("first")) for name in ("last", "at")} | {name: F.min(name) for name in ("near", *(f"core_{i}" for i in range(ways)))}
        kinds = found.groupBy("record").agg(
            F.min("text_key").alias("text_key"), F.min_by("first", "text_key").alias("first"), *(column.alias(name) for name, column in same.items()),
            ((F.min("text_key") != F.max("text_key")) | (F.min("first") != F.max("first"))).alias("repeated"),
        )
        kinds = stored(kinds.withColumns({name: F.col(name) + F.col("first") for name in ("last", "at")}))
        spans.append(span(found.join(kinds.where("repeated").select("record"), "record", "left_semi")))

        part = -(-width // ways)
        cores = kinds.select("text_key", "first", "last", "at", "near", F.posexplode(F.array(*(f"core_{i}" for i in range(ways)))).alias("number", "core")).where("core is not null")
        shared = cores.groupBy("core").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        near = F.col("near") + F.col("number") * part
        cores = cores.join(shared, "core").select(
            "core", "members", "text_key", "at", near.alias("near"),
            F.greatest("first", F.col("at") - near - part + 1).alias("first"), F.least("last", F.col("at") - near).alias("last"),
        )
        cores = stored(cores)
        width, ways, found = part, min(part, 8), None
        if width == 1:
            spans.append(span(cores))
            break
        compared.append(cores.where(F.col("members") <= CORE_RECORDS))
        common = cores.where(F.col("members") > CORE_RECORDS)
        if not common.isEmpty():
            refile = lambda b, width=width, ways=ways: refiled_rows(b, length, width, ways)
            found = stored(with_text(common).mapInArrow(refile, piece_schema(ways)))
    cut = with_text(reduce(DataFrame.union, compared)).mapInArrow(lambda b: cut_records(b, length), "core long, text_key long, first int, bytes binary")
    spans.append(cut.repartition("core").sortWithinPartitions("core").mapInArrow(lambda b: matched_spans(b, length), "text_key long, begin int, end int"))
    copied = copies.where("copies > 1").select("text_key", F.lit(0).alias("begin"), F.lit(2**31 - 1).alias("end"))
    spans = reduce(DataFrame.union, [*spans, copied]).groupBy("text_key").agg(F.collect_list(F.struct("text_key", "begin", "end")).alias("spans"))
    by_doc = keyed.distinct().join(spans, "text_key").groupBy(F.col("doc_id").alias("span_id")).agg(F.flatten(F.collect_list("spans")).alias("spans"))
    joined = texts.join(by_doc, F.col("doc_id").eqNullSafe(F.col("span_id")), "left")
    return joined.select("doc_id", "text", F.xxhash64("text").alias("text_key"), "spans").mapInArrow(
        lambda b: cut_texts(b, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digests of what repeated strings leave of every row of ``documents``."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
