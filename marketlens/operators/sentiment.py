"""Sentiment scoring in three levels: article, batch of five, overall verdict.

A scorer is any callable mapping a pandas Series of prompt texts to a Series
of response texts (a hosted language model client, a local model, or the
deterministic lexicon scorer below). It runs inside ``mapInPandas`` on Arrow
batches; a scorer error on one row loses only that row, which is reported in
an ``error`` column instead of failing the job.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Scorer = Callable[[pd.Series], pd.Series]

# Stance words a response is reduced to, by priority: long (bullish), short
# (bearish), neutral. The same vocabulary labels stored verdicts.
STANCE_WORDS = {"bullish": "多", "bearish": "空", "neutral": "中性"}

# Tone vocabulary of the default lexicon scorer.
BULLISH_TERMS = ["rally", "rallies", "gain", "gains", "surge", "rise", "rises", "up", "bullish", "higher",
                 "上涨", "走高", "利好", "看涨", "反弹", "突破", "增长", "多"]
BEARISH_TERMS = ["fall", "falls", "drop", "drops", "slump", "decline", "down", "bearish", "lower", "selloff",
                 "下跌", "走低", "利空", "看跌", "回落", "下滑", "空"]

_WORD = re.compile("[a-z]+")


class LexiconScorer:
    """Deterministic stand-in for a language model: bullish minus bearish term counts, whole words only.

    Returns ``"<word>: <reason>"`` where word is 多, 空 or 中性. It claims no
    predictive quality; it keeps the pipeline runnable without a model.
    """

    def __init__(self, bullish=BULLISH_TERMS, bearish=BEARISH_TERMS):
        self.bullish = [t.lower() for t in bullish]
        self.bearish = [t.lower() for t in bearish]

    def _one(self, text: str) -> str:
        low = (text or "").lower()
        words = Counter(_WORD.findall(low))
        # Chinese is written without spaces, so its terms are looked for anywhere
        up, dn = (sum(words[t] if t.isascii() else low.count(t) for t in terms) for terms in (self.bullish, self.bearish))
        word = STANCE_WORDS["bullish"] if up > dn else STANCE_WORDS["bearish"] if dn > up else STANCE_WORDS["neutral"]
        return f"{word}: {up} bullish and {dn} bearish terms"

    def __call__(self, prompts: pd.Series) -> pd.Series:
        return prompts.map(self._one)


def stance_of(response) -> str | None:
    """Stance label of a response text by word priority; None when no word is present."""
    if response is None:
        return None
    for label, word in STANCE_WORDS.items():
        if word in response:
            return label
    return None


SCORED_FIELDS = [T.StructField("response", T.StringType()), T.StructField("stance", T.StringType()),
                 T.StructField("error", T.StringType())]


def score(df: DataFrame, text_col: str, scorer: Scorer | None = None) -> DataFrame:
    """Adds ``response``, ``stance`` and ``error`` by running ``scorer`` on ``text_col``.

    The whole batch is scored at once; if that raises, rows are retried one
    by one so a failure is confined to its own row.
    """
    scorer = scorer or LexiconScorer()
    schema = T.StructType(list(df.schema.fields) + SCORED_FIELDS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf[text_col]
            resp, err = [None] * len(pdf), [None] * len(pdf)
            try:
                out = list(scorer(texts.reset_index(drop=True)))
                if len(out) != len(pdf):
                    raise ValueError("scorer returned a different number of rows")
                resp = out
            except Exception:
                for i, t in enumerate(texts):
                    try:
                        resp[i] = list(scorer(pd.Series([t])))[0]
                    except Exception as e:
                        err[i] = f"{type(e).__name__}: {e}"[:500]
            pdf = pdf.copy()
            pdf["response"] = resp
            pdf["stance"] = [stance_of(r) for r in resp]
            pdf["error"] = err
            yield pdf

    return df.mapInPandas(run, schema)


def verdict_text(topic_heading: str = "市场情绪分析结果:") -> F.Column:
    """Verdict file text: a heading line, then the stance word of the overall response."""
    word = (F.when(F.col("stance") == "bullish", F.lit(STANCE_WORDS["bullish"]))
            .when(F.col("stance") == "bearish", F.lit(STANCE_WORDS["bearish"]))
            .when(F.col("stance") == "neutral", F.lit(STANCE_WORDS["neutral"])))
    return F.concat(F.lit(topic_heading + "\n"), F.coalesce(word, F.lit("n/a")))
