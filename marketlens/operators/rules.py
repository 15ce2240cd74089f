"""Entry rules as native column expressions.

Each rule set turns a feature row plus its quote into zero or more signal
structs ``(rule, side, volume, price)``. Rule sets that can fire several rows
per bar build an array of structs and are exploded once; NULL comparisons are
treated as false throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MAGIC = 234000
DEFAULT_COMMENT = "auto"

SIGNAL_FIELDS = ["rule", "side", "volume", "price"]


def holds(cond: Column) -> Column:
    """A rule condition with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def signal(rule: str, side: str, volume: float, price: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(side).alias("side"),
                    F.lit(float(volume)).alias("volume"), price.cast("double").alias("price"))


def null_signal() -> Column:
    return F.lit(None).cast("struct<rule:string,side:string,volume:double,price:double>")


def first_match(branches: list[tuple[Column, Column]]) -> Column:
    """The signal of the first branch whose condition holds, else NULL."""
    expr = None
    for cond, sig in branches:
        expr = F.when(holds(cond), sig) if expr is None else expr.when(holds(cond), sig)
    return expr.otherwise(null_signal())


def every_match(branches: list[tuple[Column, Column]]) -> Column:
    """Array of the signals of every branch that holds (possibly empty)."""
    return F.array_compact(F.array(*[F.when(holds(c), s) for c, s in branches]))


# ---------------------------------------------------------------- trend (H1)

def trend_votes() -> Column:
    """Names of the trend conditions that hold, in fixed order."""
    c = F.col
    return F.array_compact(F.array(
        F.when(holds(c("close") > c("resistance")), F.lit("close_above_resistance")),
        F.when(holds(c("hist") > 0), F.lit("macd_positive")),
        F.when(holds(c("sma_5") > c("sma_20")), F.lit("fast_above_slow")),
    ))


def trend_entry(bid: Column, cci_limit: float = 100.0) -> Column:
    """First matching long entry of the trend strategy, priced at bid.

    breakout 0.04 when bid is above resistance; support 0.10 when bid is
    within 3 above support; oversold 0.02 when RSI < 30; cci 0.02 when
    CCI < ``cci_limit``.
    """
    c = F.col
    return first_match([
        (bid > c("resistance"), signal("breakout", "buy", 0.04, bid)),
        ((bid > c("support")) & (bid < c("support") + 3), signal("support", "buy", 0.10, bid)),
        (c("rsi") < 30, signal("oversold", "buy", 0.02, bid)),
        (c("cci") < cci_limit, signal("cci", "buy", 0.02, bid)),
    ])


# ---------------------------------------------------------------- reversion (M15)

# Tier table of the band-touch reversion rules: name, side, volume, inclusive
# RSI range, inclusive CCI range (None = unbounded above).
REVERSION_TIERS = [
    ("buy1", "buy", 0.02, (28, 30), (-150, -145)),
    ("buy2", "buy", 0.03, (22, 25), (-200, -195)),
    ("buy3", "buy", 0.04, (15, 20), (-280, -260)),
    ("sell1", "sell", 0.02, (70, 72), (200, 220)),
    ("sell2", "sell", 0.03, (80, 82), (250, 260)),
    ("sell3", "sell", 0.04, (85, None), (280, None)),
]


def _within(col: Column, lo, hi) -> Column:
    return col >= lo if hi is None else col.between(lo, hi)


def tiered_reversion(bid: Column, ask: Column) -> Column:
    """Every holding tier: buys need bid <= lower, sells ask >= upper; all priced at bid."""
    c = F.col
    branches = []
    for name, side, vol, rsi_rng, cci_rng in REVERSION_TIERS:
        guard = (bid <= c("lower")) if side == "buy" else (ask >= c("upper"))
        cond = guard & (holds(_within(c("rsi"), *rsi_rng)) | holds(_within(c("cci"), *cci_rng)))
        branches.append((cond, signal(name, side, vol, bid)))
    return every_match(branches)


def dip_buy(ask: Column, daily_filter: bool = True) -> Column:
    """Dip buy at ask: strong (RSI <= 30 or CCI <= -200) else mild (40..50 and CCI <= -150)."""
    c = F.col
    guard = ask < c("lower")
    if daily_filter:
        guard = guard & (c("daily_rsi") < 45)
    return first_match([
        (guard & (holds(c("rsi") <= 30) | holds(c("cci") <= -200)), signal("dip_strong", "buy", 0.03, ask)),
        (guard & c("rsi").between(40, 50) & (c("cci") <= -150), signal("dip_mild", "buy", 0.02, ask)),
    ])


def rally_sell(bid: Column) -> Column:
    """Rally sell at bid: strong (RSI >= 75 or CCI >= 200) else mild (65..70 and CCI >= 150)."""
    c = F.col
    guard = (bid > c("upper")) & (c("daily_rsi") > 65)
    return first_match([
        (guard & (holds(c("rsi") >= 75) | holds(c("cci") >= 200)), signal("rally_strong", "sell", 0.03, bid)),
        (guard & c("rsi").between(65, 70) & (c("cci") >= 150), signal("rally_mild", "sell", 0.02, bid)),
    ])


def regime_reversion(bid: Column, ask: Column) -> Column:
    """Dip buy and rally sell of the regime rules, at most one per side."""
    return F.array_compact(F.array(dip_buy(ask, True), rally_sell(bid)))


def oil_dip(ask: Column) -> Column:
    """The dip buy rules with no daily filter, at most one row."""
    return F.array_compact(F.array(dip_buy(ask, False)))


def extreme_daily(daily_rsi: Column, high: float = 65, low: float = 40) -> Column:
    """Regime routing test: daily RSI at or above ``high`` or at or below ``low``."""
    return holds((daily_rsi >= high) | (daily_rsi <= low))
