"""Sampled subword segmentations without replacement, and their decoding.

The pieces of a SentencePiece model span a lattice over a text. Its segmentations are
sampled with Gumbel top-k: a best-first (A*) search over regions of the lattice, ordered
by the perturbed score of the best segmentation in each region, emits distinct
segmentations in falling order of perturbed score. A region holds the segmentations that
share their first words with one already emitted and differ from it in the next.

Pieces never cross a space from the left, so the lattice falls apart at words and is
worked out once for each distinct word of a batch. Random numbers are hashed from the row's key.
"""

from __future__ import annotations

import heapq
import math
import os
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
#: A run without spaces is cut after this many characters; no piece of a model is longer than the space part.
UNIT = re.compile(r" {1,16}[^ ]{0,48}|[^ ]{1,48}")
#: Texts whose words can't simply be split at single spaces.
UNEVEN = re.compile(r"  |[^ ]{47}|\0| $")
BATCH_CHARS = 1_000_000
SPACE = "▁"  # how models write a space
SCHEMA = "doc_id long, sample int, ids array<int>, log_prob double, perturbed_score double, inclusion double"


def model_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


@dataclass
class Pieces:
    """A model's pieces with their weights; small enough to travel with a task."""

    texts: list[str]
    weights: np.ndarray
    first_byte: int  # the piece <0x00>

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a model. Merge ranks (BPE) become weights by Zipf's law; log-probabilities stay."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        scores = np.array([model.get_score(i) for i in ids])
        ranked = scores[~np.array(special)].min() < -100
        weights = 1 / (2 + np.minimum(-scores, len(ids))) if ranked else np.exp(scores)
        return cls(["" if s else model.id_to_piece(i).replace(SPACE, " ") for i, s in zip(ids, special, strict=True)], weights, model.piece_to_id("<0x00>"))


class Lattice:
    """The pieces of a model as a trie, and the lattices of the words looked up last."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.size = pieces, len(pieces.texts)
        self.longest = max(map(len, pieces.texts))
        alphabet = sorted({c for text in pieces.texts if len(text) > 1 for c in text})
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in alphabet]] = range(1, len(alphabet) + 1)
        # a character without a piece is written as its UTF-8 bytes: marked by its code above the model's ids
        self.single = np.arange(0x110000, dtype=np.int32) + self.size
        self.single[:128] = np.arange(128) + pieces.first_byte
        nodes: dict[str, int] = {"": 1}
        for text in pieces.texts:
            for end in range(1, len(text) + 1) if len(text) > 1 else ():
                nodes.setdefault(text[:end], len(nodes) + 1)
        self.next = np.zeros((len(nodes) + 1, len(alphabet) + 1), np.int32)  # node 0: no such piece
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        for text, node in nodes.items():
            if text:
                self.next[nodes[text[:-1]], self.letter[ord(text[-1])]] = node
        for i, text in enumerate(pieces.texts):
            if len(text) == 1:
                self.single[ord(text)] = i
            elif text:
                self.piece[nodes[text]] = i
        self.weight = np.append(pieces.weights, [1 / (2 + self.size), 0.0])  # then: bytes, no piece

    def look_up(self, words: list[str]) -> None:
        """Lay out the pieces of every word as edges, with the chance of each at its position.

        Positions are numbered by their distance from the word's end, so each follows those
        it leads to, and the edges of a position stand together, longest first.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
        order = np.argsort(left.astype(np.uint8), kind="stable")
        place = np.empty(len(codes), np.int64)
        place[order] = np.arange(len(codes))
        self.start = place[starts]

        found, count = [(np.arange(len(codes)), self.single[codes])], np.ones(len(codes), np.int64)
        letters, at = self.letter[codes], np.arange(len(codes))
        node = self.next[1, letters]
        for length in range(1, self.longest):
            inside = (left[at] > length) & (node > 0)
            at, node = at[inside], node[inside]
            node = self.next[node, letters[at + length]]
            ids = self.piece[node]
            found.append((at[ids >= 0], ids[ids >= 0]))
            count[found[-1][0]] += 1
        self.first = np.append(0, np.cumsum(count[order]))
        self.ids = np.empty(self.first[-1], np.int32)
        self.to = np.empty(self.first[-1], np.int64)  # -1: the word's end
        slot = self.first[place]
        for length in range(len(found), 0, -1):
            at, ids = found[length - 1]
            edge = slot[at]
            slot[at] += 1
            self.ids[edge] = ids
            self.to[edge] = np.where(left[at] == length, -1, place[np.minimum(at + length, len(codes) - 1)])

        self.share = self.weight[np.minimum(self.ids, self.size)]
        mass = np.ones(len(codes) + 1)  # of all ways from a position to its word's end; the last stands for the end
        bounds = np.searchsorted(left[order], np.arange(1, left.max(initial=0) + 2))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            edges = slice(self.first[a], self.first[b])
            self.share[edges] *= mass[self.to[edges]]
            mass[a:b] = np.add.reduceat(self.share[edges], self.first[a:b] - self.first[a])
        self.share /= np.repeat(mass[:-1], np.diff(self.first))
        self.log_share = np.log(self.share)
        self.below = np.cumsum(self.share)  # grows by one at each position

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One segmentation of each word: piece ids, where each word's begin, and log-probabilities."""
        live, at = np.arange(len(words)), self.start[words]
        log_prob, count, steps = np.zeros(len(words)), np.zeros(len(words), np.int64), []
        while len(live):
            aim = at + uniforms(keys[live] + np.uint64(len(steps)))
            edge, last = self.first[at], self.first[at + 1] - 1
            behind = np.nonzero((self.below[edge] < aim) & (edge < last))[0]
            while len(behind):
                edge[behind] += 1
                behind = behind[(self.below[edge[behind]] < aim[behind]) & (edge[behind] < last[behind])]
            steps.append((live, self.ids[edge]))
            log_prob[live] += self.log_share[edge]
            count[live] += 1
            at = self.to[edge]
            live, at = live[at >= 0], at[at >= 0]
        begins = np.append(0, np.cumsum(count))
        ids = np.empty(begins[-1], np.int32)
        for step, (rows, chosen) in enumerate(steps):
            ids[begins[rows] + step] = chosen
        return ids, begins, np.minimum(log_prob, 0)

    def draw_other(self, word: int, known: list[tuple[int, ...]], randoms: Iterator[float]) -> tuple[list[int], float]:
        """A segmentation of one word that isn't in ``known``, and its log-probability among all."""
        at, out, log_prob = int(self.start[word]), [], 0.0
        edges = lambda place: range(self.first[place], self.first[place + 1])
        while at >= 0:
            here = edges(at)
            ids, share = self.ids[here.start : here.stop].tolist(), self.share[here.start : here.stop].tolist()
            free = share.copy()
            for other in known:
                gone, place = 1.0, at
                for piece in other:
                    edge = next(e for e in edges(place) if self.ids[e] == piece)
                    gone, place = gone * float(self.share[edge]), int(self.to[edge])
                free[ids.index(other[0])] -= gone
            free = [f if f > 1e-12 * s else 0.0 for f, s in zip(free, share, strict=True)]
            aim, pick = next(randoms) * sum(free), max(i for i, f in enumerate(free) if f)
            for i, f in enumerate(free):
                aim -= f
                if aim < 0 and f:
                    pick = i
                    break
            out.append(ids[pick])
            log_prob += math.log(share[pick])
            known = [other[1:] for other in known if other[0] == ids[pick]]
            at = int(self.to[here.start + pick])
        return out, log_prob


def uniforms(keys: np.ndarray) -> np.ndarray:
    """Repeatable uniform numbers in (0, 1) from 64-bit keys."""
    x = keys * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)) * 2.0**-52 + 2.0**-53


@dataclass
class Sample:
    """A segmentation of a whole text, word by word."""

    ids: np.ndarray
    begins: np.ndarray
    log_probs: np.ndarray


def top_samples(words: np.ndarray, free: list[Sample], key: int, lattice: Lattice) -> list[tuple[Sample, float, float]]:
    """Distinct segmentations of one text with perturbed scores and inclusion probabilities.

    ``free`` holds one independent draw for each sample wanted. A region on the heap is
    (its best perturbed score, the sample it branches from, the word where it differs,
    the segmentations of that word it leaves out, their total probability).
    """
    randoms = iter(random.Random(key).random, None)
    gumbel = -math.log(-math.log(next(randoms) or 0.5))
    heap: list[tuple] = [(-gumbel, 0, None, 0, [], 0.0)]
    out: list[tuple[Sample, float]] = []
    while heap and len(out) < len(free):
        score, _, base, word, known, gone = heapq.heappop(heap)
        score, fresh = -score, free[len(out)]
        if base is None:
            sample = fresh
        else:
            ids, log_prob = lattice.draw_other(words[word], known, randoms)
            a, b = base.begins[word], fresh.begins[word + 1]
            begins = np.concatenate([base.begins[: word + 1], fresh.begins[word + 1 :] - b + a + len(ids)])
            log_probs = np.concatenate([base.log_probs[:word], [log_prob], fresh.log_probs[word + 1 :]])
            sample = Sample(np.concatenate([base.ids[:a], np.array(ids, np.int32), fresh.ids[b:]]), begins, log_probs)
        out.append((sample, score))
        if not len(words):
            break
        # split what is left of the region by the first word that differs from the new sample
        chance = np.exp(sample.log_probs[word:])
        chance[0] += gone
        before = np.cumsum(sample.log_probs[word:]) - sample.log_probs[word:] + sample.log_probs[:word].sum()
        with np.errstate(divide="ignore"):
            mass = before + np.log(np.where(chance < 1 - 1e-9, 1 - chance, 0))
        noise = mass - np.log(-np.log(uniforms(np.uint64(key + (len(out) << 32)) + np.arange(len(mass), dtype=np.uint64))))
        best = -np.logaddexp(-score, -noise)  # Gumbel numbers below the region's own
        wanted = len(free) - len(out) + 1
        # later samples and the limit can only come from the best of these regions
        for i in np.argpartition(-best, min(wanted, len(best)) - 1)[:wanted]:
            if mass[i] > -np.inf:
                own = tuple(sample.ids[sample.begins[word + i] : sample.begins[word + i + 1]].tolist())
                heapq.heappush(heap, (-best[i], len(heap) + len(out) * 1000, sample, word + int(i), [*known, own] if i == 0 else [own], float(chance[i])))
    limit = -heap[0][0] if heap else -math.inf
    chance_in = lambda s: -math.expm1(-math.exp(min(s.log_probs.sum() - limit, 700.0)))
    return [(sample, score, chance_in(sample)) for sample, score in out]


def spell_bytes(ids: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Write the characters that have no piece as their UTF-8 bytes."""
    size = len(pieces.texts)
    if not len(ids) or ids.max() < size:
        return ids
    out: list[int] = []
    for i in ids.tolist():
        out += [i] if i < size else [pieces.first_byte + b for b in chr(i - size).encode()]
    return np.array(out, np.int32)


def sample_batches(batches: Iterator[pa.RecordBatch], pieces: Pieces, samples: int, seed: int) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(pieces)
    for batch in batches:
        doc_ids, texts, copies = (c.to_pylist() for c in batch.columns)
        start = 0
        while start < len(texts):
            stop, chars = start, 0
            while stop < len(texts) and (stop == start or chars + len(texts[stop] or "") <= BATCH_CHARS):
                chars += len(texts[stop] or "")
                stop += 1
            yield sample_texts(doc_ids[start:stop], texts[start:stop], lattice, samples, seed, copies[start:stop])
            start = stop


class Numbers(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]


def units(text: str | None) -> list[str]:
    """The words of a text, each with the space before it; models put one before the text."""
    if not text:
        return []
    if UNEVEN.search(text):
        return UNIT.findall(" " + text)
    return (" " + text.replace(" ", "\0 ")).split("\0")


def sample_texts(doc_ids: list[int | None], texts: list[str | None], lattice: Lattice, samples: int, seed: int, copies: list[int] | None = None) -> pa.RecordBatch:
    number, found = Numbers(), [units(text) for text in texts]
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(found)), np.int64)
    lattice.look_up(list(number))
    edges = np.append(0, np.cumsum([len(text) for text in found]))
    keys = [hash((seed, -1 if i is None else i, copy)) & (1 << 62) - 1 for i, copy in zip(doc_ids, copies or [0] * len(doc_ids), strict=True)]
    places = np.arange(len(words)) - np.repeat(edges[:-1], np.diff(edges))
    word_keys = np.repeat(np.array(keys, np.uint64), np.diff(edges)) + places.astype(np.uint64) * np.uint64(64)
    draws = [lattice.draw(words, word_keys + np.uint64((n + 1) << 44)) for n in range(samples)]

    rows = []
    for doc_id, key, a, b in zip(doc_ids, keys, edges[:-1], edges[1:], strict=True):
        free = [Sample(ids[begins[a] : begins[b]], begins[a : b + 1] - begins[a], log_probs[a:b]) for ids, begins, log_probs in draws]
        for rank, (sample, score, inclusion) in enumerate(top_samples(words[a:b], free, key, lattice), 1):
            rows.append((doc_id, rank, spell_bytes(sample.ids, lattice.pieces), float(sample.log_probs.sum()), score, inclusion))
    ids = [row[2] for row in rows]
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(x) for x in ids])), pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
    column = lambda i, kind: pa.array([row[i] for row in rows], kind)
    return pa.RecordBatch.from_arrays(
        [column(0, pa.int64()), column(1, pa.int32()), lists, *[column(i, pa.float64()) for i in (3, 4, 5)]],
        ["doc_id", "sample", "ids", "log_prob", "perturbed_score", "inclusion"],
    )


def sample_segmentations(docs: DataFrame, path: str, samples: int = SAMPLES, seed: int = 17, number_copies: bool = False) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every row of ``docs`` (doc_id, text).

    Returns doc_id, ``sample`` (from 1, by falling perturbed score), piece ``ids``, their
    ``log_prob`` in the lattice, the ``perturbed_score`` and the probability of
    ``inclusion`` given the best score left out. A text with fewer segmentations gives all
    of them. A null or empty text has one, the empty one. The same id and text always give
    the same samples, unless ``number_copies`` is set: then copies of a row are told apart,
    at the price of a shuffle, and each gets samples of its own.
    """
    pieces = Pieces.load(path)
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    copy = F.row_number().over(same) - 1 if number_copies else F.lit(0)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select("doc_id", "text", copy.alias("copy")).mapInArrow(lambda batches: sample_batches(batches, pieces, samples, seed), SCHEMA)


def decoded(ids: Column, path: str) -> Column:
    """The text that piece ids spell; null stays null."""
    pieces = Pieces.load(path)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        spelt = [text.encode() for text in pieces.texts]
        spelt[pieces.first_byte : pieces.first_byte + 256] = [bytes([b]) for b in range(256)]
        # models put one space before a text
        return pa.array([None if x is None else b"".join([spelt[i] for i in x]).decode("utf-8", "replace")[1:] for x in lists.to_pylist()], pa.string())

    return decode(ids)


def document_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of every row of the ``documents`` table."""
    return sample_segmentations(read_table(spark, folder, "documents"), model_path())
