"""Exit screens over position snapshots, and the orders they produce.

Screens read the broker-reported ``profit`` (account money, not percent) of
each snapshot row and emit market close orders; nothing is simulated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.prices import closing_side, side_of_type
from marketlens.operators.positions import distinct_positions
from marketlens.operators.quotes import quote_lookup
from marketlens.session import new_run_dir
from marketlens.sources.tables import read_table, read_written
from marketlens.sources.ticks import CLEAN_TICKS_SQL, usable_quotes

CLOSE_COLUMNS = ["snapshot_ts", "ticket", "account", "symbol", "side", "volume", "reason", "comment"]
CLOSE_COMMENT = "Close order"


def close_orders(rows: DataFrame, *extra: str) -> DataFrame:
    """Market close orders: opposite side, full volume, same ticket, no price.

    ``extra`` names columns of ``rows`` to carry along after the order fields.
    """
    return rows.select("snapshot_ts", "ticket", "account", "symbol", closing_side(F.col("type")).alias("side"),
                       "volume", "reason", F.lit(CLOSE_COMMENT).alias("comment"), *extra)


def money_screen(stop: Column | float, target: Column | float, stop_scope: Column, target_scope: Column) -> Column:
    """``stop`` / ``target`` reason for a row, NULL when neither applies (NULL profit never does)."""
    p = F.col("profit")
    tgt = target if isinstance(target, Column) else F.lit(float(target))
    return (F.when(stop_scope & (p <= stop), F.lit("stop"))
            .when(target_scope & (p >= tgt), F.lit("target")))


def is_auto() -> Column:
    """Comment equal to ``auto`` exactly (case and white space matter; NULL never matches)."""
    return F.coalesce(F.col("comment") == F.lit("auto"), F.lit(False))


def screen_portfolio(positions: DataFrame, stop: float = -15.0, target: float = 5.0) -> DataFrame:
    """Auto-traded positions past the money stop or target, as close orders."""
    p = distinct_positions(positions).filter(is_auto())
    reason = money_screen(stop, target, F.lit(True), F.lit(True))
    return close_orders(p.withColumn("reason", reason).filter(F.col("reason").isNotNull()))


# SQL statement of portfolio_exit_screen: auto positions at or past -15 (stop)
# or +5 (target) in a snapshot, closed on the opposite side.
PORTFOLIO_EXIT_SQL = """
SELECT snapshot_ts, ticket, account, symbol,
       CASE type WHEN 0 THEN 'sell' WHEN 1 THEN 'buy' END AS side, volume,
       CASE WHEN profit <= -15 THEN 'stop' ELSE 'target' END AS reason, 'Close order' AS comment
FROM (SELECT * FROM positions QUALIFY row_number() OVER (PARTITION BY snapshot_ts, ticket) = 1)
WHERE comment = 'auto' AND (profit <= -15 OR profit >= 5)
"""

# SQL statement of symbol_exit_screen: every position at -100 or worse, auto ones at +30 or better.
SYMBOL_EXIT_SQL = """
SELECT snapshot_ts, ticket, account, symbol,
       CASE type WHEN 0 THEN 'sell' WHEN 1 THEN 'buy' END AS side, volume,
       CASE WHEN profit <= -100 THEN 'stop' ELSE 'target' END AS reason, 'Close order' AS comment
FROM (SELECT * FROM positions QUALIFY row_number() OVER (PARTITION BY snapshot_ts, ticket) = 1)
WHERE profit <= -100 OR (profit >= 30 AND comment = 'auto')
"""

# SQL statement of strategy_exit_screen: the symbol screen with the stop of each symbol's asset class.
STRATEGY_EXIT_SQL = """
WITH d AS (
  SELECT p.*, CASE WHEN asset_class = 'metal' THEN -20.0 WHEN asset_class IN ('crypto', 'energy') THEN -15.0
                   ELSE -100.0 END::DOUBLE AS stop_used, 30.0::DOUBLE AS target_used
  FROM (SELECT * FROM positions QUALIFY row_number() OVER (PARTITION BY snapshot_ts, ticket) = 1) p
  LEFT JOIN instruments USING (symbol)
)
SELECT snapshot_ts, ticket, account, symbol,
       CASE type WHEN 0 THEN 'sell' WHEN 1 THEN 'buy' END AS side, volume,
       CASE WHEN profit <= stop_used THEN 'stop' ELSE 'target' END AS reason, 'Close order' AS comment,
       stop_used, target_used
FROM d WHERE profit <= stop_used OR (profit >= target_used AND comment = 'auto')
"""

# SQL statement of reentry_orders: a 0.02-lot order at the last bid for each position past the
# symbol stop; buy for metals, the position's own side otherwise.
REENTRY_SQL = f"""
WITH d AS (SELECT * FROM positions QUALIFY row_number() OVER (PARTITION BY snapshot_ts, ticket) = 1),
stopped AS (SELECT * FROM d WHERE profit <= -100),
clean AS ({CLEAN_TICKS_SQL})
SELECT s.snapshot_ts, s.ticket, s.symbol,
       CASE WHEN i.asset_class = 'metal' THEN 'buy' WHEN s.type = 0 THEN 'buy' WHEN s.type = 1 THEN 'sell' END
         AS side,
       0.02 AS volume, q.bid AS price, CAST(NULL AS VARCHAR) AS comment
FROM stopped s
JOIN LATERAL (SELECT bid FROM clean c WHERE c.symbol = s.symbol AND c.ts <= s.snapshot_ts
              ORDER BY ts DESC, seq DESC LIMIT 1) q ON true
LEFT JOIN instruments i USING (symbol)
"""


def portfolio_exit_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Close orders for every auto position that hit -15 or +5 in a snapshot, as a stored table."""
    return stored_close_orders(spark, screen_portfolio(read_table(spark, folder, "positions")))


def write_close_orders(orders: DataFrame, out_dir: str) -> str:
    orders.write.mode("overwrite").parquet(out_dir)
    return out_dir


def stored_close_orders(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Writes ``orders`` as a new close order table in the shared folder and reads them from there."""
    return read_written(spark, write_close_orders(orders, new_run_dir(spark, "close_orders")), orders.schema)


def screen_symbols(positions: DataFrame, stop: float = -100.0, target: float = 30.0,
                   side: int | None = None, reentry: bool = False) -> DataFrame:
    """Per-symbol screen: the stop covers every position, the target only auto ones.

    ``side`` limits the target to one position type (0 buy, 1 sell); any other
    value is an error. With ``reentry`` the target part is skipped.
    """
    if side not in (None, 0, 1):
        raise ValueError(f"side must be None, 0 or 1, not {side!r}")
    target_scope = is_auto() if side is None else is_auto() & (F.col("type") == side)
    if reentry:
        target_scope = F.lit(False)
    reason = money_screen(stop, target, F.lit(True), target_scope)
    p = distinct_positions(positions)
    return close_orders(p.withColumn("reason", reason).filter(F.col("reason").isNotNull()))


def symbol_exit_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Close every position at -100 or worse, and auto positions at +30 or better."""
    return screen_symbols(read_table(spark, folder, "positions"))


# Money stop of the strategy that trades each asset class; other symbols get the widest.
CLASS_STOPS = {"metal": -20.0, "crypto": -15.0, "energy": -15.0}
OTHER_STOP = -100.0
STRATEGY_TARGET = 30.0


def strategy_thresholds(instruments: DataFrame) -> DataFrame:
    """``symbol, stop, target`` by the asset class of each instrument."""
    stop = F.lit(OTHER_STOP)
    for asset_class, amount in CLASS_STOPS.items():
        stop = F.when(F.col("asset_class") == asset_class, amount).otherwise(stop)
    return instruments.select("symbol", stop.alias("stop"), F.lit(STRATEGY_TARGET).alias("target"))


def screen_strategies(positions: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The per-symbol screen in one pass, with each symbol's own stop and target.

    ``thresholds`` has one row ``symbol, stop, target`` per symbol. A symbol without one, or with a
    NULL in it, gets -100 and 30. The orders carry ``stop_used`` and ``target_used``.
    """
    own = thresholds.select("symbol", "stop", "target")
    p = (distinct_positions(positions).join(own, "symbol", "left")
         .withColumn("stop_used", F.coalesce("stop", F.lit(OTHER_STOP)))
         .withColumn("target_used", F.coalesce("target", F.lit(STRATEGY_TARGET))))
    reason = money_screen(F.col("stop_used"), F.col("target_used"), F.lit(True), is_auto())
    return close_orders(p.withColumn("reason", reason).filter(F.col("reason").isNotNull()), "stop_used", "target_used")


def strategy_exit_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Close orders of all positions, each symbol screened with its own strategy's stop and target."""
    thresholds = strategy_thresholds(read_table(spark, folder, "instruments"))
    return stored_close_orders(spark, screen_strategies(read_table(spark, folder, "positions"), thresholds))


REENTRY_VOLUME = 0.02


# Re-entry side policies: the stopped position's side, always buy, the other side,
# or buy for metals and the position's own side for everything else.
REENTRY_SIDE_POLICIES = ("by_asset", "same", "buy", "opposite")


def reentry_orders_for(stopped: DataFrame, positions: DataFrame, ticks: DataFrame,
                       instruments: DataFrame, side_policy: str = "by_asset") -> DataFrame:
    """A 0.02-lot order at the current bid for each stopped position.

    ``side_policy`` (one of ``REENTRY_SIDE_POLICIES``) picks the side; the
    default is ``buy`` for metals and the stopped position's own side
    otherwise. The quote is the latest clean tick at or before the snapshot.
    """
    if side_policy not in REENTRY_SIDE_POLICIES:
        raise ValueError(f"side_policy must be one of {REENTRY_SIDE_POLICIES}")
    pos_type = distinct_positions(positions).select("snapshot_ts", "ticket", "type")
    s = stopped.select("snapshot_ts", "ticket", "symbol").join(pos_type, ["snapshot_ts", "ticket"])
    q = quote_lookup(s, ticks, "snapshot_ts", "backward", inclusive=True)
    inst = instruments.select("symbol", "asset_class")
    metal = F.coalesce(F.col("asset_class") == "metal", F.lit(False))
    own = side_of_type(F.col("type"))
    side = {"by_asset": F.when(metal, F.lit("buy")).otherwise(own), "same": own, "buy": F.lit("buy"),
            "opposite": closing_side(F.col("type"))}[side_policy]
    return (s.join(q, ["symbol", "snapshot_ts"]).filter(F.col("q_bid").isNotNull())
            .join(inst, "symbol", "left")
            .select("snapshot_ts", "ticket", "symbol", side.alias("side"),
                    F.lit(REENTRY_VOLUME).alias("volume"), F.col("q_bid").alias("price"),
                    F.lit(None).cast("string").alias("comment")))


def reentry_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Re-entry orders for the positions closed by the symbol stop."""
    positions = read_table(spark, folder, "positions")
    stopped = screen_symbols(positions).filter(F.col("reason") == "stop")
    return reentry_orders_for(stopped, positions, usable_quotes(spark, folder),
                              read_table(spark, folder, "instruments"))
