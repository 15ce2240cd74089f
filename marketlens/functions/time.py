"""Time expressions: timeframe lengths, period alignment, bar ends, sessions.

All arithmetic is done on epoch microseconds, so results never depend on the
session time zone; periods are aligned to the Unix epoch (D1 starts 00:00 UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar timeframes the project uses and their length in seconds.
TIMEFRAME_SECONDS = {"M15": 900, "H1": 3600, "D1": 86400}

MICROS = 1_000_000


def timeframe_micros(tf: Column | str) -> Column:
    """Length of a timeframe in microseconds; NULL for an unknown timeframe."""
    tf = F.col(tf) if isinstance(tf, str) else tf
    expr = None
    for name, sec in TIMEFRAME_SECONDS.items():
        expr = (F.when(tf == name, F.lit(sec * MICROS)) if expr is None
                else expr.when(tf == name, F.lit(sec * MICROS)))
    return expr


def bar_end(time: Column | str, tf: Column | str) -> Column:
    """Close instant of a bar: its open time plus the timeframe length."""
    time = F.col(time) if isinstance(time, str) else time
    return F.timestamp_micros(F.unix_micros(time) + timeframe_micros(tf))


def period_start(ts: Column | str, seconds: int | Column) -> Column:
    """Start of the epoch-aligned period of ``seconds`` that contains ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    length = seconds * MICROS if isinstance(seconds, int) else seconds
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(length) if isinstance(length, int) else length))


def plus_seconds(ts: Column | str, seconds: int) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS))


def timeframes_array() -> Column:
    """``array<struct<timeframe, seconds>>`` of the project's timeframes, for ``explode``."""
    return F.array(*[F.struct(F.lit(n).alias("timeframe"), F.lit(s).alias("seconds"))
                     for n, s in TIMEFRAME_SECONDS.items()])


# Trading sessions by Shanghai clock time, as (label, first second, last second)
# of the local day; the US session wraps past midnight.
SESSION_ZONE = "Asia/Shanghai"


def trading_session(instant: Column | str, zone: str = SESSION_ZONE) -> Column:
    """Session number by local clock time, compared to the second.

    1 (Asia) for [07:00, 15:30], 2 (Europe) for (15:30, 19:30],
    3 (US) for [20:30, 24:00) and [00:00, 07:00), NULL for (19:30, 20:30).
    """
    instant = F.col(instant) if isinstance(instant, str) else instant
    # from_utc_timestamp shifts the stored instant by the zone offset, so the
    # epoch arithmetic below reads local wall-clock time whatever the session
    # zone is; sub-second parts are cut, so 15:30:00.5 counts as 15:30.
    local_us = F.unix_micros(F.from_utc_timestamp(instant, zone))
    sec = F.pmod(F.floor(local_us / MICROS), F.lit(86400))
    return (F.when((sec >= 7 * 3600) & (sec <= 15 * 3600 + 1800), F.lit(1))
            .when((sec > 15 * 3600 + 1800) & (sec <= 19 * 3600 + 1800), F.lit(2))
            .when((sec >= 20 * 3600 + 1800) | (sec < 7 * 3600), F.lit(3))
            .cast("int"))
