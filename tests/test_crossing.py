"""The first exit of bracketed orders, against a search through all later ticks."""

from __future__ import annotations

import datetime as dt
import random

from marketlens.operators.crossing import first_exits

START = dt.datetime(2024, 2, 28, 23, 58, tzinfo=dt.timezone.utc)
# seconds between ticks: within a minute, across hours, days, months and years
STEPS = (0, 5, 20, 70, 4_000, 90_000, 4_000_000, 100_000_000)


def _search(order, ticks):
    _, symbol, side, sl, tp, entry_ts, entry_seq = order
    for ts, seq, bid, ask in sorted(t[1:] for t in ticks if t[0] == symbol):
        if (ts, seq) <= (entry_ts, entry_seq):
            continue
        price, sign = (bid, 1) if side == "buy" else (ask, -1)
        if sl is not None and sign * price <= sign * sl + 1e-9:
            return ts, price, "stop"
        if tp is not None and sign * price >= sign * tp - 1e-9:
            return ts, price, "target"
    return None


def test_first_exits_match_a_search_through_all_ticks(spark):
    rng = random.Random(5)
    ticks, orders = [], []
    for symbol in ("AA", "BB"):
        ts, price = START, 100
        for seq in range(400):
            step = rng.choices(STEPS, (20, 40, 30, 20, 10, 5, 2, 0.3))[0]
            ts, price = ts + dt.timedelta(seconds=step), price + rng.randint(-2, 2)
            ticks.append((symbol, ts, seq, float(price), float(price + 1)))
    for number in range(300):
        symbol, ts, seq, bid, ask = rng.choice(ticks)
        side = rng.choice(["buy", "sell"])
        price, sign = (ask, 1) if side == "buy" else (bid, -1)
        near, far = rng.choice([0, 1, 3, 8, 30]), rng.choice([0, 1, 3, 8, 30])
        sl = None if number % 50 == 0 else price - sign * near
        tp = None if number % 70 == 0 else price + sign * far
        orders.append((number, symbol, side, sl, tp, ts, seq))
    tick_rows = spark.createDataFrame(ticks + ticks[:50], "symbol string, ts timestamp, seq long, bid double, ask double")
    order_rows = spark.createDataFrame(orders, "id long, symbol string, side string, sl double, tp double, entry_ts timestamp, entry_seq long")
    got = {r.id: (r.exit_ts.astimezone(dt.timezone.utc), r.exit_price, r.outcome) for r in first_exits(order_rows, tick_rows, ["id", "symbol"]).collect()}
    want = {o[0]: found for o in orders if (found := _search(o, ticks))}
    assert {x[2] for x in want.values()} == {"stop", "target"} and len(want) < len(orders)
    assert got == want


def test_no_ticks_or_orders_give_no_exits(spark):
    ticks = spark.createDataFrame([], "symbol string, ts timestamp, seq long, bid double, ask double")
    orders = spark.createDataFrame([], "id long, symbol string, side string, sl double, tp double, entry_ts timestamp, entry_seq long")
    assert first_exits(orders, ticks, ["id"]).count() == 0
