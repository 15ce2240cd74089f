"""Groups of documents whose word shingles overlap, joined in the metric space of Jaccard distance.

Two documents link when their shingle sets are similar enough. The join never compares all
pairs:

1. The hash space is cut so finely that two linked documents agree in some of the parts.
   Only documents that share a part's digest can link. Digests are made for a range of set
   sizes, and documents near the end of a range are replicated into the next.
2. Documents that shared digests connect are a region. Most regions fit one task. A larger
   one is first divided anew: its members only stay together if they share some of their
   rarest shingles, and if it is still large, only if short signatures of theirs allow a
   link. What is large even then are near copies. Those are measured against a pivot and
   dealt to rings around it: by the triangle inequality, links stay within a ring or lead
   to the next, and the innermost ring is linked through the pivot already.
3. Within a task sets are joined recursively by further pivots, with documents near a
   border on both sides of it.

All of this is exact. Equal sets are one node throughout, whatever the number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.columns import quoted, unused_name
from marketlens.llm.components import components
from marketlens.llm.stored import stored
from marketlens.session import cut_lineage
from marketlens.sources.tables import read_table

PERCENT = 85
WIDTH = 4
MAX_KNOWN_WORDS = 30_000
FAMILIES = 6
CELL = 512  # documents of a region that one task compares with as many others
LEAF = 96
SIGNATURE_BITS = 2048
SIGNED_CELL = 4096  # signatures that one task compares with as many others
HELD_DIGESTS = 500_000
HELD_SHINGLES = 500_000  # that are compared together
HELD_CELLS = 2_000_000  # of a table of sets and shingles
BLOCK_BYTES = 40_000_000  # of text for each block of digests
BATCH_BYTES = 8_000_000  # of packed digests that a Python worker gets at once
DIGEST_BITS = 40  # kept within a block; digests that only agree so far cost a comparison, not a result
MARK_WORDS = 1 << 18  # of 64 bits
BUCKET_BITS = 20  # of a shingle's hash, by which shingles are counted
FOUND = ["doc_id", "n_shingles", "set_key", "pivot"]
PACKED = ["block", *FOUND, "keys", "owners", "digests"]
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of the words met so far; emptied when it grows past its bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer than
    ``width`` words is one shingle, a text without words none.
    """
    words = (text or "").encode().lower().split()
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return one
    value = np.full(len(one) - width + 1, width, np.uint64)
    for i in range(width):
        value = value * ODD + one[i : len(one) - width + 1 + i]
    return np.unique(mixed(value))


class PartDigests:
    """Digests of parts of a set, of which linked sets share at least one.

    Linked sets of a level differ in ``most`` shingles at most. The hash space is cut into
    groups, more than half as many as that, so one group holds a single difference or none;
    of its three parts, two then agree.
    """

    def __init__(self, percent: int):
        self.percent, self.levels, self.edges, self.spares = percent, [1], {}, {}

    def _range(self, level: int) -> tuple[int, int]:
        """The smallest and the largest size of a level."""
        while len(self.levels) < level + 2:
            self.levels.append(max(self.levels[-1] + 1, self.levels[-1] * 5 // 4))
        return self.levels[level], self.levels[level + 1] - 1

    def _spare(self, level: int, groups: int) -> int:
        """How many groups to add, so that few sets have more than that with two empty parts.

        The number is two standard deviations above the mean of the level's smallest sets.
        """
        if level not in self.spares:
            least, spare = self._range(level)[0] * self.percent / 100, 0
            empty = lambda n: 3 * n * math.exp(-2 * least / 3 / n)
            while spare <= groups // 2 and spare < empty(groups + spare) + 2 * math.sqrt(empty(groups + spare)):
                spare += 1
            # sets so small that this never ends are better off with other divisions of the hash space
            self.spares[level] = spare if spare <= groups // 2 else int(groups > 4)
        return self.spares[level]

    def of(self, found: np.ndarray) -> np.ndarray:
        out, level = [], 0
        while self._range(level)[1] < len(found):
            level += 1
        # a linked set may be larger by the similarity's inverse, and pairs meet at the larger one's level
        while self._range(level)[0] * self.percent <= len(found) * 100:
            most = 2 * self._range(level)[1] * (100 - self.percent) // (100 + self.percent)
            spare = self._spare(level, most // 2 + 1)
            out.append(self._groups(found, level, most // 2 + 1 + spare, spare) if most else mixed(mixed(found).sum(keepdims=True) + np.uint64(level)))
            level += 1
        return np.concatenate(out)

    def _groups(self, found: np.ndarray, level: int, groups: int, spare: int) -> np.ndarray:
        """For each group the digests of two of its parts, in the three ways there are.

        ``spare`` + 1 groups at least agree that far. Should a set have so many groups in
        which two parts are empty, nothing else may agree, so another division of the hash
        space is added, which a linked set then adds as well; the last one counts empty parts too.
        """
        if groups not in self.edges:
            self.edges[groups] = np.arange(3 * groups, dtype=np.uint64) * np.uint64((2**64 - 1) // (3 * groups))
        out = []
        for family in range(FAMILIES):
            values = np.sort(found * (ODD + np.uint64(2 * family))) if family else found
            begin = np.searchsorted(values, self.edges[groups])
            count = np.diff(begin, append=len(values))
            sums = np.zeros(3 * groups, np.uint64)
            sums[count > 0] = np.add.reduceat(mixed(values), begin[count > 0])
            sums, count = sums.reshape(-1, 3), count.reshape(-1, 3)
            sums, count = (sums.sum(1, keepdims=True) - sums).ravel(), (count.sum(1, keepdims=True) - count).ravel()
            wanted = count > 0 if family < FAMILIES - 1 else np.ones(len(count), bool)
            salt = np.flatnonzero(wanted).astype(np.uint64) + np.uint64((level * FAMILIES + family + 1) << 32)
            out.append(mixed(sums[wanted] + mixed(salt)))
            if (count.reshape(-1, 3) == 0).any(1).sum() <= spare:
                break
        return np.concatenate(out)


def set_key(found: np.ndarray) -> int:
    """A 64-bit digest of a whole set."""
    return int(mixed(mixed(found + ODD).sum(keepdims=True) + np.uint64(len(found)))[0].astype(np.int64))


def linked_owners(digests: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where new digests begin among sorted ones, and each owner linked with the first of its digest.

    A link is one number, with the owner in its upper half and the first in its lower.
    """
    new = np.append(True, digests[1:] != digests[:-1])[: len(digests)]
    again, shared = np.flatnonzero(~new), np.flatnonzero(new[:-1] & ~new[1:])
    one, two = owners[again].astype(np.uint64), owners[shared[np.searchsorted(shared, again) - 1]].astype(np.uint64)
    return new, np.unique((one << np.uint64(32) | two)[one != two])


def link_rows(links: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Links between owners as rows that link their keys."""
    one, two = keys[(links >> np.uint64(32)).astype(np.int64)], keys[(links & np.uint64(2**32 - 1)).astype(np.int64)]
    nothing = pa.nulls(len(links), pa.int64())
    return pa.RecordBatch.from_arrays([nothing, nothing, pa.array(one), pa.array(two)], FOUND)


def pack_digests(digests: dict[int, np.ndarray], blocks: int) -> Iterator[pa.RecordBatch]:
    """Links between sets that share digests, then the distinct digests, one row for each block of their range."""
    keys = np.fromiter(digests, np.int64, len(digests))
    owners = np.repeat(np.arange(len(keys), dtype=np.uint16), [len(d) for d in digests.values()])
    values = np.concatenate(list(digests.values()))
    digests.clear()
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    del order
    new, links = linked_owners(values, owners)
    yield with_blocks(link_rows(links, keys), blocks)
    values, owners = values[new], owners[new]
    span = (2**64 - 1) // blocks + 1
    starts, unused = np.arange(blocks, dtype=np.uint64) * np.uint64(span), np.uint64(max(span.bit_length() - DIGEST_BITS, 0))
    begin = np.searchsorted(values, starts)
    end = np.append(begin[1:], len(values))
    for block in np.flatnonzero(end > begin):
        part = slice(begin[block], end[block])
        used, owner = np.unique(owners[part], return_inverse=True)
        # gaps between sorted numbers are small, and their empty leading bytes compress well when they stand together
        gaps = np.diff((values[part] - starts[block]) >> unused, prepend=np.uint64(0))
        planes = gaps.view(np.uint8).reshape(-1, 8).T
        packed = [pa.array([x.tobytes()], pa.binary()) for x in (keys[used], owner.astype(np.uint16), planes)]
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *[pa.nulls(1, pa.int64())] * 4, *packed], PACKED)


def with_blocks(rows: pa.RecordBatch, blocks: int) -> pa.RecordBatch:
    """Rows that only travel along, dealt evenly to the blocks."""
    dealt = pa.array(np.arange(rows.num_rows, dtype=np.int32) % blocks)
    return pa.RecordBatch.from_arrays([dealt, *rows.columns, *[pa.nulls(rows.num_rows, pa.binary())] * 3], PACKED)


def describe_sets(batches: Iterator[pa.RecordBatch], width: int, percent: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to a row with the size and key of each set, and the packed digests of all sets.

    An empty set has no key. Sets without a document id aren't compared.
    """
    hashes, parts = WordHashes(), PartDigests(percent)
    digests: dict[int, np.ndarray] = {}
    held = 0
    for batch in batches:
        sizes, keys = [], []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = shingles(text, width, hashes)
            sizes.append(len(found))
            keys.append(set_key(found) if len(found) else None)
            if len(found) and doc_id is not None and keys[-1] not in digests:
                digests[keys[-1]] = parts.of(found)
                held += len(digests[keys[-1]])
                if held >= HELD_DIGESTS or len(digests) > np.iinfo(np.uint16).max:
                    yield from pack_digests(digests, blocks)  # which empties them
                    held = 0
        rows = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.nulls(len(keys), pa.int64())]
        yield with_blocks(pa.RecordBatch.from_arrays(rows, FOUND), blocks)
    if digests:
        yield from pack_digests(digests, blocks)


def link_block(held: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
    """Links between the sets that share a digest of one block, whose packed rows are ``held``.

    Empties ``held``. Each digest stands in one number with its owner, and these are sorted in
    place, so the block takes little more memory than its digests.
    """
    keys, number = np.unique(np.concatenate([np.frombuffer(row[0], np.int64) for row in held]), return_inverse=True)
    bits = len(keys).bit_length()
    unused = np.uint64(max(DIGEST_BITS + bits - 64, 0))
    values = np.empty(sum(len(row[1]) // 2 for row in held), np.uint64)
    begin, used = len(values), len(number)
    while held:
        own, owners, planes = held.pop()
        used -= len(own) // 8
        digests = np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel().cumsum(dtype=np.uint64)
        begin -= len(digests)
        values[begin : begin + len(digests)] = digests >> unused << np.uint64(bits) | number[used:][np.frombuffer(owners, np.uint16)].astype(np.uint64)
    values.sort()
    links, begin = [np.empty(0, np.uint64)], 0
    while begin < len(values):
        # whole runs of a digest, some at a time
        last = values[min(begin + HELD_DIGESTS, len(values)) - 1] | np.uint64((1 << bits) - 1)
        end = np.searchsorted(values, last, "right")
        part = values[begin:end]
        links.append(linked_owners(part >> np.uint64(bits), part & np.uint64((1 << bits) - 1))[1])
        begin = end
    return link_rows(np.unique(np.concatenate(links)), keys)


def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block to links between the sets that share a digest; other rows pass."""
    held, current = [], None
    for batch in batches:
        passing = batch.column("digests").is_null()
        yield batch.filter(passing).select(FOUND)
        for at in np.flatnonzero(~passing.to_numpy(zero_copy_only=False)):
            block, *packed = (batch.column(name)[at].as_py() for name in ("block", "keys", "owners", "digests"))
            if held and block != current:
                yield link_block(held)  # which empties it
            current = block
            held.append(packed)
    if held:
        yield link_block(held)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Let Python workers get at most ``BATCH_BYTES`` at once meanwhile: packed digests are long rows."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_with(pivot: np.ndarray, values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many shingles each of several sets, laid end to end, has in common with ``pivot``."""
    at = np.minimum(np.searchsorted(pivot, values), len(pivot) - 1)
    return np.add.reduceat((pivot[at] == values).astype(np.int64), begins)


def measure_pairs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(set_key, pivot, text, pivot_text) to (set_key, pivot, shared, in_either); another text of a repeated id is left out."""
    hashes, last, two = WordHashes(), None, np.empty(0, np.uint64)
    for batch in batches:
        rows = []
        for key, pivot, text, pivot_text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if pivot_text != last:
                last, two = pivot_text, shingles(pivot_text, width, hashes)
                right = set_key(two) == pivot
            if right and set_key(one := shingles(text, width, hashes)) == key:
                shared = int(shared_with(two, one, np.zeros(1, np.int64))[0])
                rows.append((key, pivot, shared, len(one) + len(two) - shared))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["set_key", "pivot", "shared", "in_either"])


def shared_with_each(pivot: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of ``sets`` has in common with ``pivot``, for some sets at a time."""
    ends = np.cumsum([len(s) for s in sets])
    cuts = [0, *(np.flatnonzero(np.diff(ends // HELD_SHINGLES)) + 1), len(sets)]
    pieces = [sets[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.concatenate([shared_with(pivot, np.concatenate(p), np.cumsum([0, *(len(s) for s in p[:-1])])) for p in pieces])


def shared_by_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` have in common.

    The hash space is gone through in parts, and the shingles of a part in blocks, so memory
    grows neither with the length of the sets nor with the number of different shingles.
    """
    shared = np.zeros((len(sets), len(sets)), np.float32)
    parts = sum(len(s) for s in sets) // HELD_SHINGLES + 1
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)
    cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in sets])
    width = max(HELD_CELLS // len(sets), 1)
    for begin, end in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        values = np.concatenate([s[a:b] for s, a, b in zip(sets, begin, end, strict=True)])
        owner = np.repeat(np.arange(len(sets)), end - begin)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        same = values[1:] == values[:-1]
        common = np.append(same, False) | np.append(False, same) if len(values) else same  # a shingle of one set only adds nothing
        values, owner = values[common], owner[common]
        code = np.cumsum(np.append(False, values[1:] != values[:-1]))[: len(values)]
        for low in range(0, code[-1] + 1 if len(code) else 0, width):
            block = slice(*np.searchsorted(code, [low, low + width]))
            has = np.zeros((len(sets), min(width, code[-1] + 1 - low)), np.float32)
            has[owner[block], code[block] - low] = 1
            shared += has @ has.T
    return shared.astype(np.int64)


def join_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of a set in its group, equal for all that links connect.

    Joins recursively: the distance to a pivot divides the sets in two, and those near the
    border, as far as the triangle inequality lets links cross it, go to both sides.
    """
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])

    def unite(rows: np.ndarray) -> None:
        met = root[rows]
        if (met != met[0]).any():
            root[np.isin(root, met)] = met.min()

    def visit(rows: np.ndarray, depth: int) -> None:
        if (root[rows] == root[rows[0]]).all():
            return
        if len(rows) > LEAF and depth < 12:
            pivot = rows[depth * 7919 % len(rows)]
            shared = shared_with_each(sets[pivot], [sets[i] for i in rows])
            either = sizes[rows] + sizes[pivot] - shared
            unite(rows[100 * shared >= percent * either])
            away = 1 - shared / either
            middle, reach = np.median(away), (1 - percent / 100) / 2 + 1e-9
            near, far = away <= middle + reach, away >= middle - reach
            if near.sum() < 0.9 * len(rows) and far.sum() < 0.9 * len(rows):
                visit(rows[near], depth + 1)
                visit(rows[far], depth + 1)
                return
        for i, shared in enumerate(shared_by_pairs([sets[i] for i in rows])):
            unite(np.append(rows[i], rows[100 * shared >= percent * (sizes[rows[i]] + sizes[rows] - shared)]))

    if sets:
        visit(root.copy(), 0)
    return root


def count_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(set_key, text) to (bucket, n): how many shingles of one task's texts fall into each bucket."""
    hashes, counts = WordHashes(), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            np.add.at(counts, bucket(shingles(text, width, hashes)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])


def bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def rare_shingles(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(set_key, text) to the set's rarest shingles, (shingle, set_key).

    There are so many of them that no link is possible without one in common.
    """
    hashes = WordHashes()
    for batch in batches:
        rare, keys = [np.empty(0, np.uint64)], []
        for key, text in zip(batch.column("set_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found = shingles(text, width, hashes)
            if len(found) and set_key(found) == key:
                order = np.lexsort((found, counts[bucket(found)]))
                rare.append(found[order[: len(found) + 1 + len(found) * -percent // 100]])
                keys.append(np.full(len(rare[-1]), key))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rare).view(np.int64)), pa.array(np.concatenate([np.empty(0, np.int64), *keys]))], ["shingle", "set_key"])


def rare_regions(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Finer regions (set_key, pivot, size) of ``members`` (set_key, text); sets without any partner are left out.

    Passages that very many documents share tie unrelated ones together. In any one order of
    all shingles, linked sets share one of their first few, so with the rarest first, common
    passages tie nothing. Counts by bucket are enough for that order, and few enough for every task.
    """
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    known = members.mapInArrow(lambda b: count_shingles(b, width), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[known["bucket"].to_numpy()] = known["n"].to_numpy()
    rare = stored(members.mapInArrow(lambda b: rare_shingles(b, width, percent, counts), "shingle long, set_key long"))
    first = rare.groupBy("shingle").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last")).where("first < last").drop("last")
    links = rare.join(first, "shingle").where("set_key > first").select(F.col("set_key").alias("a"), F.col("first").alias("b")).distinct()
    return sized_regions(links)


def sized_regions(links: DataFrame) -> DataFrame:
    """set_key, pivot and size of the regions that ``links`` (a, b) connect."""
    regions = stored(components(links).toDF("set_key", "pivot"))
    return regions.join(regions.groupBy("pivot").agg(F.count(F.lit(1)).alias("size")), "pivot")


def sign_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(set_key, pivot, text) to (set_key, pivot, n, signature): the size of each set, and for each
    bucket of hashes whether it holds an odd number of shingles."""
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for key, pivot, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = shingles(text, width, hashes)
            if set_key(found) == key:
                odd = np.bincount((found % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
                rows.append((key, pivot, len(found), np.packbits(odd.astype(bool)).tobytes()))
        keys, pivots, sizes, signatures = zip(*rows, strict=True) if rows else [()] * 4
        columns = [pa.array(x, pa.int64()) for x in (keys, pivots, sizes)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(signatures, pa.binary())], ["set_key", "pivot", "n", "signature"])


def near_signatures(keys: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of one in its group, equal for all that possible links connect.

    Signatures differ in no more buckets than the sets differ in shingles, so no link is missed.
    ``sizes`` ascend.
    """
    root = np.arange(len(keys))
    last = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(keys)):
        others = slice(i + 1, last[i])
        differ = np.bitwise_count(signatures[others] ^ signatures[i]).sum(1, dtype=np.int64)
        met = root[others][differ * (100 + percent) <= (sizes[others] + sizes[i]) * (100 - percent)]
        if (met != root[i]).any():
            met = np.unique(np.append(met, root[i]))
            root[np.isin(root, met)] = met[0]
    return root


def signature_regions(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Finer regions (set_key, pivot, size) of ``members`` (set_key, pivot, text), by their signatures.

    Only signatures travel, and only to sets of the same or the next range of sizes. Sets
    without any partner are left out.
    """

    def join_signatures(table: pa.Table) -> pa.Table:
        keys, sizes = table["set_key"].to_numpy(), table["n"].to_numpy()
        keys, first = np.unique(keys, return_index=True)
        order = first[np.argsort(sizes[first], kind="stable")]
        keys, sizes = table["set_key"].to_numpy()[order], sizes[order]
        signatures = np.frombuffer(b"".join(table["signature"].take(pa.array(order)).to_pylist()), np.uint64).reshape(len(order), -1)
        root = near_signatures(keys, sizes, signatures, percent)
        inner = root != np.arange(len(root))
        return pa.table({"a": keys[inner], "b": keys[root[inner]]})

    signed = stored(members.select("set_key", "pivot", "text").mapInArrow(lambda b: sign_sets(b, width), "set_key long, pivot long, n long, signature binary"))
    ring = F.floor(F.log("n") / -math.log(percent / 100 - 1e-9)).cast("int") + 1
    placed = meetings(signed.select("pivot", "set_key", ring.alias("ring")), SIGNED_CELL)
    links = placed.join(signed.drop("pivot"), "set_key").groupBy("pivot", "one", "two").applyInArrow(join_signatures, "a long, b long")
    return sized_regions(links)


def meetings(ringed: DataFrame, capacity: int) -> DataFrame:
    """Which cells of ``capacity`` members meet: pivot, set_key and the two cells, ``one`` and ``two``.

    ``ringed`` (pivot, set_key, ring) deals the members of each region to rings. Members meet
    those of their own ring and of the two beside it, except that ring 0 doesn't meet itself.
    """
    cells = ringed.groupBy("pivot", "ring").agg(F.ceil(F.count(F.lit(1)) / capacity).cast("int").alias("cells"))
    after = cells.select("pivot", (F.col("ring") - 1).alias("ring"), F.col("cells").alias("cells_after"))
    before = cells.select("pivot", (F.col("ring") + 1).alias("ring"), F.col("cells").alias("cells_before"))
    counted = cells.join(after, ["pivot", "ring"], "left").join(before, ["pivot", "ring"], "left")

    own = F.pmod(F.xxhash64("set_key"), F.col("cells")).cast("int")
    cell = lambda ring, number: F.struct(ring.alias("ring"), number.alias("cell"))
    every = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    me = cell(F.col("ring"), F.col("own"))
    meets = F.concat(
        F.when(F.col("ring") > 0, F.transform(every(F.col("cells")), lambda c: cell(F.col("ring"), c))).otherwise(F.array().cast("array<struct<ring:int,cell:int>>")),
        F.transform(every(F.coalesce("cells_after", F.lit(0))), lambda c: cell(F.col("ring") + 1, c)),
        F.transform(every(F.coalesce("cells_before", F.lit(0))), lambda c: cell(F.col("ring") - 1, c)),
    )
    placed = ringed.join(counted, ["pivot", "ring"]).withColumn("own", own).withColumn("other", F.explode(meets))
    return placed.select("pivot", "set_key", F.least(me, F.col("other")).alias("one"), F.greatest(me, F.col("other")).alias("two"))


def region_links(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect what is linked within each region.

    ``members`` (doc_id, set_key, pivot, size) has one document of each set, and the size of
    its region. A region that one task can hold is joined there. The members of a larger one are first
    measured against its pivot.
    """

    def join_cell(table: pa.Table) -> pa.Table:
        hashes, sets = WordHashes(), {}
        for key, text in zip(table["set_key"].to_pylist(), (text.as_py() for text in table["text"]), strict=True):
            # a repeated id may bring another text
            if key not in sets and set_key(found := shingles(text, width, hashes)) == key:
                sets[key] = found
        keys, root = np.fromiter(sets, np.int64, len(sets)), join_sets(list(sets.values()), percent)
        inner = root != np.arange(len(root))
        return pa.table({"a": keys[inner], "b": keys[root[inner]]})

    # Texts travel instead of sets, whose hashes don't compress. Most texts have no partner: a bitmap
    # of hashed ids, of at most MARK_WORDS rows, keeps nearly all of those out of the join's shuffle.
    mark = F.xxhash64("doc_id")
    word, bit = F.pmod(mark, F.lit(MARK_WORDS)), F.shiftrightunsigned(mark, 58).cast("int")
    marks = members.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), 58) as int))")).alias("bits"))
    marked = texts.join(F.broadcast(marks), word == F.col("word")).where(F.getbit("bits", bit) == 1).select("doc_id", "text")
    chosen = marked.join(members, "doc_id").select("set_key", "pivot", "size", "text")

    def join_small(rows: DataFrame) -> DataFrame:
        # one shuffle by region serves both the removal of repeated rows and the grouping
        rows = rows.where(F.col("size") <= CELL).repartition("pivot").dropDuplicates(["pivot", "set_key", "text"])
        return rows.select("pivot", "set_key", "text").groupBy("pivot").applyInArrow(join_cell, "a long, b long")

    tied = stored(chosen.where(F.col("size") > CELL).select("set_key", "text").distinct())
    finer = stored(rare_regions(tied, width, percent))
    finest = stored(signature_regions(tied.join(finer.where(F.col("size") > CELL), "set_key"), width, percent))
    divided = tied.join(finer.where(F.col("size") <= CELL).unionByName(finest), "set_key")
    small = join_small(chosen).union(join_small(divided))
    large = stored(divided.where(F.col("size") > CELL).select("set_key", "pivot", "text"))
    pivots = large.where("set_key = pivot").select("pivot", F.col("text").alias("pivot_text"))
    measured = large.join(pivots, "pivot").select("set_key", "pivot", "text", "pivot_text")
    pairs = cut_lineage(measured.mapInArrow(lambda b: measure_pairs(b, width), "set_key long, pivot long, shared long, in_either long"))
    reach = 1 - percent / 100
    linked = F.col("shared") * 100 >= F.col("in_either") * percent
    # rings around the pivot: links only connect a ring with itself and the next
    ring = F.when(linked, 0).otherwise(1 + F.floor((1 - F.col("shared") / F.col("in_either") - reach) / (reach + 1e-6)).cast("int"))
    ringed = pairs.select("pivot", "set_key", F.greatest(ring, F.lit(0)).alias("ring"))
    # the innermost ring is linked already
    placed = meetings(ringed, CELL)
    found = placed.join(large.select("set_key", "text"), "set_key").groupBy("pivot", "one", "two").applyInArrow(join_cell, "a long, b long")
    to_pivot = pairs.where(linked).select(F.col("set_key").alias("a"), F.col("pivot").alias("b"))
    return small.union(to_pivot).union(found)


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Documents link when their intersection has at least ``percent`` hundredths of their
    union. ``component_id`` is the smallest doc_id that links lead to. A null text counts as
    empty; documents without words link with nothing and are their own component. Rows with
    a null id only join documents with the very same shingles.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = 16 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    packed = texts.mapInArrow(
        lambda b: describe_sets(b, width, percent, blocks),
        "block int, doc_id long, n_shingles long, set_key long, pivot long, keys binary, owners binary, digests binary",
    )
    found = packed.repartition("block").sortWithinPartitions("block").mapInArrow(link_blocks, "doc_id long, n_shingles long, set_key long, pivot long")
    with small_batches(docs.sparkSession):
        found = cut_lineage(found)
    described = found.where("n_shingles is not null").drop("pivot")
    nodes = described.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    regions = components(found.where("pivot is not null").select(F.col("set_key").alias("a"), F.col("pivot").alias("b"))).toDF("set_key", "pivot")

    # one document of each set that has a partner
    sizes = regions.groupBy("pivot").agg(F.count(F.lit(1)).alias("size"))
    members = regions.join(sizes, "pivot").join(nodes, "set_key").select(F.col("first_id").alias("doc_id"), "set_key", "pivot", "size")
    roots = components(region_links(stored(members), texts, width, percent)).toDF("set_key", "root")
    named = roots.join(nodes, "set_key").groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = nodes.join(roots.join(named, "root").select("set_key", "component_id"), "set_key", "left")
    names = names.select("set_key", F.coalesce("component_id", "first_id").alias("component_id"))
    return described.join(names, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the smallest doc_id; all columns stay.

    Rows with a null id stay. If the row that stays is repeated, all its repeats do.
    """
    keep = unused_name(docs, "kept_id")
    kept = similar_groups(docs, width, percent).where("doc_id = component_id").select(F.col("doc_id").alias(keep)).distinct()
    known = docs.where(F.col("doc_id").isNotNull()).join(kept, F.col("doc_id") == quoted(keep), "left_semi")
    return known.unionByName(docs.where(F.col("doc_id").isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents of the ``documents`` table, one row per document."""
    return similar_groups(read_table(spark, folder, "documents"))
