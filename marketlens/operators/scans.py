"""Keyed sequential scans for rules whose state does not decay.

A latch that never resets and a cooldown that only accepted trades extend
cannot be written as windows: each decision depends on earlier decisions.
The candidates are first reduced natively to the rows that could change state
(a few per series); the scan then runs in three steps, none of which holds
more than one chunk of a series:

1. Candidates are stored once (a lineage cut in the shared folder) and
   grouped by series and chunk of ``chunk_bars`` bar numbers.
   Each chunk is run once from every possible entry state. The state is
   small and finite: whether the latch is set, and how many bars of a
   cooldown still reach into the chunk (0 to ``gap - 1``). The result is the
   chunk's transition table, entry state to exit state.
2. The tables of a series are folded in chunk order with a native window and
   a higher-order ``aggregate``, giving the true entry state of each chunk.
   A chunk without candidates passes the latch on and ends any cooldown.
3. Each chunk is run again from its entry state and emits its decisions.

The result equals one sequential pass over the whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import cut_lineage

# Bar numbers per chunk of a series.
CHUNK_BARS = 100_000


def _accept_with_cooldown(bars: Sequence[int], gap: int, last: int | None = None) -> tuple[list[bool], int | None]:
    """Accept bar b when nothing was accepted yet or ``b >= last + gap``."""
    out = []
    for b in bars:
        ok = last is None or b >= last + gap
        if ok:
            last = b
        out.append(ok)
    return out, last


def band_reversal_decisions(rows: pd.DataFrame, gap: int = 3, state: dict | None = None,
                            reset_on_trade: bool = False) -> tuple[list, dict]:
    """Run the band-reversal state machine over one series' candidate rows.

    ``rows`` is sorted by ``bar_no`` and holds the boolean columns ``trigger``,
    ``above_upper``, ``below_lower``, ``rsi_gt75``, ``rsi_gt70``, ``rsi_lt30``
    and ``can_order``. Returns the trades as ``(index, rule, side, volume)``
    and the final state ``{latched, last_trade}``, so a stream can carry it.
    The latch never turns off, which blocks buys for good once it is set;
    ``reset_on_trade=True`` clears it after each trade instead.
    """
    st = dict(state or {"latched": False, "last_trade": None})
    trades = []
    for i, r in enumerate(rows.itertuples(index=False)):
        b = int(r.bar_no)
        if st["last_trade"] is not None and b < st["last_trade"] + gap:
            continue
        if r.trigger:
            st["latched"] = True
        traded = False
        if st["latched"] and r.above_upper and r.can_order:
            if r.rsi_gt75:
                trades.append((i, "overbought_sell", "sell", 0.02))
                traded = True
            elif r.rsi_gt70:
                trades.append((i, "overbought_sell", "sell", 0.01))
                traded = True
        if not traded and not st["latched"] and r.below_lower and r.rsi_lt30 and r.can_order:
            trades.append((i, "oversold_buy", "buy", 0.01))
            traded = True
        if traded:
            st["last_trade"] = b
            if reset_on_trade:
                st["latched"] = False
    return trades, st


# A chunk's entry or exit state is one integer: latched * gap + bars of
# cooldown still to run at the chunk's first bar number.

def _decode(state: int, gap: int, first_bar: int) -> dict:
    latched, wait = divmod(int(state), gap)
    return {"latched": bool(latched), "last_trade": first_bar + wait - gap if wait else None}


def _encode(st: dict, gap: int, next_first_bar: int) -> int:
    wait = 0 if st["last_trade"] is None else max(0, st["last_trade"] + gap - next_first_bar)
    return int(st["latched"]) * gap + wait


# Runs one chunk's candidates (sorted by bar number) from a state; returns its
# decisions and the state after the chunk.
ChunkRun = Callable[[pd.DataFrame, dict], tuple[list, dict]]
# The rows that a chunk's decisions emit.
ChunkEmit = Callable[[pd.DataFrame, list], pd.DataFrame]


def chunked_state_scan(candidates: DataFrame, keys: Sequence[str], bar_no: str, gap: int,
                       latching: bool, run: ChunkRun, rows_of: ChunkEmit, out_schema: T.StructType,
                       chunk_bars: int = CHUNK_BARS) -> DataFrame:
    """Exact sequential scan of a finite-state rule, run over bounded chunks.

    ``run`` is the rule on one chunk, ``rows_of`` gives the rows of its decisions (only the
    last pass needs them); ``out_schema`` is their schema (the candidate columns plus its own). ``latching`` says whether the
    state has a latch besides the cooldown.
    """
    keys = list(keys)
    chunk_bars = max(chunk_bars, gap)
    n_states = gap * (2 if latching else 1)
    cols = candidates.columns
    # both passes read the candidates: store them once (they are a small
    # fraction of the bars) rather than recompute the features behind them
    placed = cut_lineage(candidates.withColumn("_chunk", F.floor((F.col(bar_no) - 1) / chunk_bars).cast("long")))

    def first_bar(chunk: int) -> int:
        return chunk * chunk_bars + 1

    def table(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(bar_no, kind="stable").reset_index(drop=True)
        chunk = int(pdf["_chunk"].iloc[0])
        rows = pdf[cols]
        exits = [_encode(run(rows, _decode(s, gap, first_bar(chunk)))[1], gap, first_bar(chunk + 1))
                 for s in range(n_states)]
        out = pdf.loc[[0], keys + ["_chunk"]].reset_index(drop=True)
        out["_exits"] = [exits]
        return out

    key_fields = [candidates.schema[k] for k in keys]
    table_schema = T.StructType(key_fields + [T.StructField("_chunk", T.LongType()),
                                              T.StructField("_exits", T.ArrayType(T.IntegerType()))])
    tables = placed.groupBy(*keys, "_chunk").applyInPandas(table, schema=table_schema)

    # fold the tables of the earlier chunks of each series, in chunk order
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.array_sort(F.collect_list(F.struct("_chunk", "_exits")).over(earlier))

    def carried(acc_state, acc_chunk, chunk):
        # across a chunk without candidates the latch stays and the cooldown ends
        return F.when(chunk == acc_chunk + 1, acc_state).otherwise(F.floor(acc_state / gap) * gap)

    start = F.struct(F.lit(0).alias("state"), F.lit(-1).cast("long").alias("chunk"))
    folded = F.aggregate(
        prior, start,
        lambda acc, x: F.struct(
            F.element_at(x["_exits"], (carried(acc["state"], acc["chunk"], x["_chunk"]) + 1).cast("int"))
            .alias("state"),
            x["_chunk"].alias("chunk")))
    entries = tables.select(*keys, "_chunk", folded.alias("_f")).select(
        *keys, "_chunk",
        carried(F.col("_f.state"), F.col("_f.chunk"), F.col("_chunk")).cast("int").alias("_entry"))

    out_names = out_schema.names

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(bar_no, kind="stable").reset_index(drop=True)
        chunk = int(pdf["_chunk"].iloc[0])
        decisions, _ = run(pdf[cols], _decode(int(pdf["_entry"].iloc[0]), gap, first_bar(chunk)))
        return rows_of(pdf[cols], decisions)[out_names]

    return (placed.join(entries, [*keys, "_chunk"])
            .groupBy(*keys, "_chunk").applyInPandas(emit, schema=out_schema))


def cooldown_filter(candidates: DataFrame, keys: Sequence[str], bar_no: str = "bar_no",
                    gap: int = 3, chunk_bars: int = CHUNK_BARS) -> DataFrame:
    """Candidates accepted under a bar cooldown; rejected ones do not extend it."""

    def run(pdf: pd.DataFrame, st: dict) -> tuple[list, dict]:
        keep, last = _accept_with_cooldown(pdf[bar_no].tolist(), gap, st["last_trade"])
        return keep, {"latched": False, "last_trade": last}

    def accepted(pdf: pd.DataFrame, keep: list) -> pd.DataFrame:
        return pdf[pd.Series(keep, dtype=bool, index=pdf.index)]

    return chunked_state_scan(candidates, keys, bar_no, gap, False, run, accepted, candidates.schema, chunk_bars)


BAND_REVERSAL_OUT = T.StructType([
    T.StructField("rule", T.StringType()), T.StructField("side", T.StringType()),
    T.StructField("volume", T.DoubleType()),
])


def band_reversal_scan(candidates: DataFrame, keys: Sequence[str], gap: int = 3,
                       chunk_bars: int = CHUNK_BARS, reset_on_trade: bool = False) -> DataFrame:
    """Trades of the band-reversal advisor, one exact scan per series over bounded chunks.

    Output: the candidate columns plus ``rule, side, volume`` for each trade.
    """
    schema = T.StructType(list(candidates.schema.fields) + list(BAND_REVERSAL_OUT.fields))
    names = schema.names

    def run(pdf: pd.DataFrame, st: dict) -> tuple[list, dict]:
        return band_reversal_decisions(pdf, gap, st, reset_on_trade)

    def traded(pdf: pd.DataFrame, trades: list) -> pd.DataFrame:
        if not trades:
            return pd.DataFrame({n: pd.Series(dtype="object") for n in names})
        out = pdf.iloc[[t[0] for t in trades]].reset_index(drop=True)
        out["rule"] = [t[1] for t in trades]
        out["side"] = [t[2] for t in trades]
        out["volume"] = [t[3] for t in trades]
        return out[names]

    return chunked_state_scan(candidates, keys, "bar_no", gap, True, run, traded, schema, chunk_bars)
