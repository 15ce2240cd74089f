"""Language identification by cross-parsing entropy.

Labelled text of each language becomes a suffix automaton, which accepts every string that
occurs in it. A text is parsed into phrases, each the longest match from where the last one
ended. Text in the automaton's own language has long matches, so it needs few phrases. A
phrase costs as many bits as it takes to name a place in the labelled text; the language
that needs the fewest bits wins.

All languages and many texts are parsed in step, one byte of each at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.columns import uniform
from marketlens.llm.quality import held_out
from marketlens.sources.tables import read_table

TRAINING_ROWS = 100  # for each language
TRAINING_CHARS = 200  # of each row
PART_BYTES = 2_048
BATCH_CHARS = 8_000_000
NO_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"


def letters_only(text: str) -> bytes:
    """Lower-case words with one space between them, in UTF-8."""
    return NO_LETTERS.sub(" ", text.lower()).encode("utf-8", "replace")


def suffix_automaton(text: bytes) -> np.ndarray:
    """Transitions (state, byte) of the smallest automaton that accepts all of the text's strings.

    State 0 accepts nothing, and the automaton starts in state 1. States that are reached
    early stand first, as most phrases end there.
    """
    follow: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for byte in text:
        state, at = len(follow), last
        follow.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while at >= 0 and byte not in follow[at]:
            follow[at][byte] = state
            at = link[at]
        if at >= 0:
            known = follow[at][byte]
            if longest[known] > longest[at] + 1:
                # strings up to this length now end here as well, longer ones don't: they part
                twin = len(follow)
                follow.append(dict(follow[known]))
                longest.append(longest[at] + 1)
                link.append(link[known])
                link[known] = twin
                while at >= 0 and follow[at].get(byte) == known:
                    follow[at][byte] = twin
                    at = link[at]
                known = twin
            link[state] = known
        last = state
    number = np.empty(len(follow), np.int32)
    number[np.argsort(longest, kind="stable")] = np.arange(1, len(follow) + 1)
    table = np.zeros((len(follow) + 1, 256), np.int32)
    for state, after in enumerate(follow):
        table[number[state], list(after)] = number[list(after.values())]
    return table


@dataclass
class Parser:
    """The automata of all languages in one table."""

    languages: list[str]
    code: np.ndarray  # the column of each byte; 0 for bytes that no labelled text has
    next: np.ndarray  # state * columns + byte's column to the next state times columns; 0 accepts nothing
    starts: np.ndarray
    phrase_bits: np.ndarray

    @classmethod
    def of(cls, texts: dict[str, bytes]) -> Parser:
        known = sorted(set(b"".join(texts.values())))
        code = np.zeros(256, np.int64)
        code[known] = range(1, len(known) + 1)
        tables, starts, states = [], [], 0
        for language in sorted(texts):
            table = suffix_automaton(texts[language])[:, known]
            starts.append(states + 1)
            tables.append(np.pad(np.where(table > 0, table + states, 0), ((0, 0), (1, 0))))  # a column for unknown bytes
            states += len(table)
        width = len(known) + 1
        bits = np.log2([len(texts[language]) + 1 for language in sorted(texts)])
        return cls(sorted(texts), code, np.concatenate([np.zeros((0, width), np.int64), *tables]).ravel() * width, np.array(starts) * width, bits)

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """How many phrases each text needs in each language.

        Long texts are parsed in parts of PART_BYTES, with a new phrase at the start of each.
        """
        data = self.code[np.frombuffer(b"".join(texts), np.uint8)]
        sizes = np.array([len(text) for text in texts])
        parts = -(-sizes // PART_BYTES)
        owner = np.repeat(np.arange(len(texts)), parts)
        inside = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * PART_BYTES
        begin, length = (np.cumsum(sizes) - sizes)[owner] + inside, np.minimum(sizes[owner] - inside, PART_BYTES)
        order = np.argsort(-length, kind="stable")
        begin, length, owner = begin[order], length[order], owner[order]

        live = np.searchsorted(-length, -np.arange(PART_BYTES), "left")  # parts longer than each step
        state = np.zeros((len(self.languages), len(begin)), self.next.dtype)
        count = np.zeros(state.shape, np.int32)
        for step, n in enumerate(live):
            if not n:
                break
            letter = data[begin[:n] + step]
            after = self.next[state[:, :n] + letter]
            ended = after == 0
            count[:, :n] += ended
            state[:, :n] = np.where(ended, self.next[self.starts[:, None] + letter], after)
        out = np.zeros((len(texts), len(self.languages)))
        np.add.at(out, owner, count.T)
        return out


def labelled_text(docs: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """``lang`` and ``text`` of up to ``max_rows`` rows of each language, chosen by a hash of their id.

    Each gives ``max_chars`` characters from a place that the hash picks as well.
    """
    chosen = docs.where("lang is not null and text is not null").select("doc_id", "lang").distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_rows).select("doc_id", "lang")
    room = F.greatest(F.length("text") - max_chars, F.lit(0)) + 1
    begin = 1 + F.floor(uniform(F.col("doc_id"), 3) * room).cast("int")
    spans = docs.join(chosen, ["doc_id", "lang"]).select("doc_id", "lang", F.substring("text", begin, F.lit(max_chars)).alias("text"))
    return spans.groupBy("lang", "doc_id").agg(F.min("text").alias("text"))  # a repeated id counts once


def train(docs: DataFrame, max_rows: int = TRAINING_ROWS, max_chars: int = TRAINING_CHARS) -> Parser:
    """Learn the languages that ``docs`` (doc_id, text, lang) name.

    At most ``max_rows`` times ``max_chars`` characters of each are read, so the automata
    grow with the number of languages and not with the table.
    """
    texts: dict[str, list[str]] = {}
    for row in labelled_text(docs, max_rows, max_chars).orderBy("lang", "doc_id").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    joined = {language: letters_only(" ".join(found)) for language, found in texts.items()}
    return Parser.of({language: text for language, text in joined.items() if text.strip()})


def predict(texts: list[str | None], parser: Parser) -> tuple[list[str], np.ndarray]:
    """The language of each text, and how much of all languages' likelihood it has."""
    wordy = np.array([bool(text) and any(map(str.isalpha, text)) for text in texts], bool)
    if not parser.languages or not wordy.any():
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    bits = parser.phrases([letters_only(text) if known else b"" for text, known in zip(texts, wordy, strict=True)]) * parser.phrase_bits
    best = bits.argmin(1)
    share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
    return [parser.languages[i] if known else UNKNOWN for i, known in zip(best, wordy, strict=True)], np.where(wordy, share, 0.0)


def predict_batches(batches: Iterator[pa.Array], parser: Parser) -> Iterator[pa.Array]:
    for batch in batches:
        texts, names, shares = batch.to_pylist(), [], []
        held: list[str | None] = []
        size = 0
        for i, text in enumerate(texts, 1):
            held.append(text)
            size += len(text or "")
            if size >= BATCH_CHARS or i == len(texts):
                found, share = predict(held, parser)
                names += found
                shares.append(share)
                held, size = [], 0
        yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.empty(0), *shares]))], ["lang_pred", "score"])


def language_of(text: Column, parser: Parser) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for each text.

    Texts that are null or have no letter get ``und`` and 0, and so does everything where
    no language was learnt. Of equally good languages the alphabetically first wins.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from predict_batches(batches, parser)

    return identify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every row of ``documents``, learnt outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    parser = train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), parser).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
