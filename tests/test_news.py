"""News replies, the default tone scorer, and quotes at any time, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from marketlens.operators.quotes import quote_at
from marketlens.plans.news import append_verdicts, topic_verdicts
from marketlens.operators.sentiment import LexiconScorer
from marketlens.sources.news import classify_payloads


def test_only_whole_valid_json_is_a_usable_reply(spark):
    bodies = ['[{"title": "a"}]', ' {"result": {"newslist": []}} ', '[{"title": "a"}] garbage', '[] , []', '[]] x', '{} } x', "", "[", "3", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "payload_id long, body string")
    rows = rows.selectExpr("*", "'r' AS run_id", "'k' AS keyword", "current_timestamp() AS requested_at")
    got = {r.payload_id: r.reason for r in classify_payloads(rows).collect()}
    assert got == {0: None, 1: None, **dict.fromkeys(range(2, 8), "not_json"), 8: "no_item_list", 9: "not_json"}


def test_tone_counts_whole_words():
    texts = pd.Series(["support group updates against enterprise", "Gold up, shares fall and drop", "金价上涨", None])
    assert [r[0] for r in LexiconScorer()(texts)] == ["中", "空", "多", "中"]


def test_quote_at_any_time(spark):
    at = lambda s: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    ticks = [("A", at(s), i, float(i), i + 1.0) for i, s in enumerate([10, 20, 20, 59, 60, 400])]
    ticks = spark.createDataFrame(ticks, "symbol string, ts timestamp, seq long, bid double, ask double")
    probes = spark.createDataFrame([("A", at(s)) for s in (9, 10, 30, 60, 61, 399, 400, 90_000)] + [("B", at(9))], "symbol string, t timestamp")
    got = sorted((r.t.timestamp() - at(0).timestamp(), r.q_seq) for r in quote_at(probes, ticks, "t").collect())
    assert got == [(10, 0), (30, 2), (60, 4), (61, 4), (399, 4), (400, 5), (90_000, 5)]


def test_every_run_and_topic_has_a_verdict(spark, tmp_path):
    def scorer(questions):
        """Answers long for gold and short for oil, and fails on one article and on all that concerns gas."""
        if any("broken" in q and "Title" in q or "on: gas" in q for q in questions):
            raise ValueError("made-up failure")
        return questions.map(lambda q: "多" if q.startswith("Likely effect on: gold\n") else "空" if q.startswith("Likely effect on: oil\n") else "?")

    prompts = [(1, n, "r1", n // 5, n, f"t{n}", f"Title: {'broken' if n == 2 else n}") for n in range(6)] + [(2, 0, "r2", 0, 0, "x", "Title: broken")]
    prompts = spark.createDataFrame(prompts, "payload_id long, item_pos long, run_id string, batch_no long, pos long, title string, prompt string")
    runs = spark.createDataFrame([(r, dt.datetime(2024, 1, 1)) for r in ("r1", "r2", "r3")], "run_id string, as_of timestamp")
    topics = spark.createDataFrame([("gold",), ("gold",), ("oil",), ("gas",), (None,)], "topic string")
    verdicts = topic_verdicts(prompts, runs, topics, scorer)
    got = {(r.run_id, r.topic): (r.n_articles, r.n_batches, r.label, r.text) for r in verdicts.collect()}
    want = {("r1", "gold"): (6, 2, "bullish", "多"), ("r1", "oil"): (6, 2, "bearish", "空"), ("r1", "gas"): (6, 2, "unknown", "no verdict: no summaries")}
    for topic in ("gold", "oil", "gas"):
        want["r2", topic] = (1, 1, "unknown", "no verdict: no summaries")
        want["r3", topic] = (0, 0, "unknown", "no verdict: no articles")
    assert got == want

    history = str(tmp_path / "history")
    append_verdicts(spark, verdicts.filter("run_id = 'r1'"), history)
    for _ in range(2):
        append_verdicts(spark, verdicts, history)
        assert sorted((r.run_id, r.topic) for r in spark.read.parquet(history).collect()) == sorted(want)
