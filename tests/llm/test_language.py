"""Language identification: the automaton and the parse against string search, and held-out labels."""

from __future__ import annotations

import os
import random

from marketlens.llm import language
from pyspark.sql import functions as F


def phrases(text: bytes, known: bytes) -> int:
    """Greedy longest matches, by plain search."""
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in known:
            end += 1
        count, at = count + 1, end
    return count


def test_parse_equals_plain_search(monkeypatch):
    rng = random.Random(2)
    word = lambda letters, n: "".join(rng.choices(letters, k=n)).encode()
    known = {"x": word("ab ", 200), "y": word("abc", 150), "z": b"a"}
    parser = language.Parser.of(known)
    texts = [word("abcd ", n) for n in (1, 2, 30, 300)] + [b"", known["x"], b"dd"]
    assert parser.phrases(texts).tolist() == [[phrases(text, known[name]) for name in "xyz"] for text in texts]
    monkeypatch.setattr(language, "PART_BYTES", 64)
    cut = lambda text: [text[i : i + 64] for i in range(0, len(text), 64)]
    assert parser.phrases(texts).tolist() == [[sum(phrases(part, known[name]) for part in cut(text)) for name in "xyz"] for text in texts]


def test_odd_texts_and_tables(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "12 !", "es"), (5, "und", None), (None, "les", "fr")],
        "doc_id long, text string, lang string",
    )
    parser = language.train(docs)
    assert parser.languages == ["de", "en"]
    texts = ["The dog!", "die Katze " * 2000, None, "", "12 ½ ...", "漢字", "Ω"]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", language.language_of(F.col("text"), parser).alias("x")).orderBy("doc_id").collect()
    assert [r.x.lang_pred for r in found] == ["en", "de", "und", "und", "und", "en", "en"]  # letters nobody taught cost least where least was learnt
    assert all(0 <= r.x.score <= 1 for r in found) and found[1].x.score > 0.99
    assert docs.select(language.language_of(F.col("text"), language.train(docs.limit(0))).alias("x")).where("x.lang_pred = 'und' and x.score = 0").count() == 7


def test_held_out_languages(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, folder).where("held_out").join(known, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
