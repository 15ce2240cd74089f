"""DataFrame jobs against their plain-SQL statements, run on DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from marketlens.plans import backtest, bars, exits, features, news, replay, strategies, ticks

CASES = {
    "sma": (features.sma, features.SMA_SQL, ["server", "symbol", "timeframe", "time"]),
    "gain_loss": (features.gain_loss, features.GAIN_LOSS_SQL, ["server", "symbol", "timeframe", "time"]),
    "support_resistance": (features.support_resistance, features.SUPPORT_RESISTANCE_SQL,
                           ["server", "symbol", "timeframe", "time"]),
    "average_body": (features.average_body, features.AVERAGE_BODY_SQL, ["server", "symbol", "timeframe", "time"]),
    "bar_shift": (features.bar_shift, features.BAR_SHIFT_SQL, ["server", "symbol", "timeframe", "time"]),
    "atr": (features.atr, features.ATR_SQL, ["server", "symbol", "timeframe", "time"]),
    "current_bar": (features.current_bar, features.CURRENT_BAR_SQL, ["server", "symbol", "timeframe"]),
    "latest_quote": (ticks.latest_quote, ticks.LATEST_QUOTE_SQL, ["symbol"]),
    "portfolio_exit_screen": (exits.portfolio_exit_screen, exits.PORTFOLIO_EXIT_SQL, ["snapshot_ts", "ticket"]),
    "recent_bars": (bars.recent_bars, bars.RECENT_BARS_SQL, ["server", "symbol", "timeframe", "time"]),
    "tick_bars_build": (ticks.tick_bars_build, ticks.TICK_BARS_SQL, ["symbol", "timeframe", "time"]),
    "first_tick_per_bar": (ticks.first_tick_per_bar, ticks.FIRST_TICK_SQL, ["symbol", "timeframe", "time"]),
    "late_tick_counts": (ticks.late_tick_counts, ticks.LATE_TICKS_SQL, ["symbol", "timeframe", "time"]),
    "bollinger_bands": (features.bollinger_bands, features.BOLLINGER_SQL, ["server", "symbol", "timeframe", "time"]),
    "rolling_mean_deviation": (features.rolling_mean_deviation, features.MEAN_DEVIATION_SQL,
                               ["server", "symbol", "timeframe", "time"]),
    "cci": (features.cci, features.CCI_SQL, ["server", "symbol", "timeframe", "time"]),
    "latest_ma_checked": (features.latest_ma_checked, features.LATEST_MA_SQL, ["server", "symbol", "timeframe"]),
    "symbol_exit_screen": (exits.symbol_exit_screen, exits.SYMBOL_EXIT_SQL, ["snapshot_ts", "ticket"]),
    "atr_bracket": (features.atr_bracket, features.ATR_BRACKET_SQL, ["server", "symbol", "timeframe", "time"]),
    "one_r_bracket": (features.one_r_bracket, features.ONE_R_BRACKET_SQL, ["server", "symbol", "timeframe", "time"]),
    "trading_session": (features.trading_session, features.TRADING_SESSION_SQL,
                        ["server", "symbol", "timeframe", "time"]),
    "quote_asof_join": (strategies.quote_asof_join, strategies.QUOTE_ASOF_SQL,
                        ["server", "symbol", "timeframe", "time"]),
    "verdict_asof_lookup": (strategies.verdict_asof_lookup, strategies.VERDICT_ASOF_SQL,
                            ["server", "symbol", "timeframe", "time"]),
    "position_lookup": (strategies.position_lookup, strategies.POSITION_LOOKUP_SQL,
                        ["server", "symbol", "timeframe", "time"]),
    "ema": (features.ema, features.EMA_SQL, ["server", "symbol", "timeframe", "time"]),
    "rsi_span": (features.rsi_span, features.RSI_SPAN_SQL, ["server", "symbol", "timeframe", "time"]),
    "rsi_wilder": (features.rsi_wilder, features.RSI_WILDER_SQL, ["server", "symbol", "timeframe", "time"]),
    "macd_histogram": (features.macd_histogram, features.MACD_HISTOGRAM_SQL,
                       ["server", "symbol", "timeframe", "time"]),
    "macd_sma_signal": (features.macd_sma_signal, features.MACD_SMA_SQL, ["server", "symbol", "timeframe", "time"]),
    "crossover": (features.crossover, features.CROSSOVER_SQL, ["server", "symbol", "timeframe", "time"]),
    "multi_timeframe_join": (features.multi_timeframe_join, features.MULTI_TIMEFRAME_SQL, ["server", "symbol", "timeframe", "time"]),
    "sentiment_gate": (strategies.sentiment_gate, strategies.SENTIMENT_GATE_SQL, ["server", "symbol", "timeframe", "time"]),
    "session_router": (strategies.session_router, strategies.SESSION_ROUTER_SQL, [*["server", "symbol", "timeframe", "time"], "strategy"]),
    "btc_cci_signals": (strategies.btc_cci_signals, strategies.BTC_CCI_SQL, ["server", "symbol", "timeframe", "time"]),
    "verdict_history_store": (news.verdict_history_store, news.VERDICT_HISTORY_SQL, ["verdict_id"]),
    "current_verdict_label": (news.current_verdict_label, news.CURRENT_VERDICT_SQL, ["topic"]),
    "trend_features": (features.trend_features, features.TREND_FEATURES_SQL, ["server", "symbol", "timeframe", "time"]),
    "trend_vote": (features.trend_vote, features.TREND_VOTE_SQL, ["server", "symbol", "timeframe", "time"]),
    "latest_snapshot": (features.latest_snapshot, features.LATEST_SNAPSHOT_SQL, ["server", "symbol", "timeframe"]),
    "exhaustion_latch": (strategies.exhaustion_latch, strategies.EXHAUSTION_LATCH_SQL,
                         ["server", "symbol", "timeframe", "time"]),
    "gold_trend_signals": (strategies.gold_trend_signals, strategies.GOLD_TREND_SQL, [*["server", "symbol", "timeframe", "time"], "rule"]),
    "reversion_features": (features.reversion_features, features.REVERSION_FEATURES_SQL, ["server", "symbol", "timeframe", "time"]),
    "tiered_reversion_signals": (strategies.tiered_reversion_signals, strategies.TIERED_REVERSION_SQL,
                                 [*["server", "symbol", "timeframe", "time"], "rule"]),
    "regime_reversion_signals": (strategies.regime_reversion_signals, strategies.REGIME_REVERSION_SQL,
                                 [*["server", "symbol", "timeframe", "time"], "rule"]),
    "oil_dip_signals": (strategies.oil_dip_signals, strategies.OIL_DIP_SQL, [*["server", "symbol", "timeframe", "time"], "rule"]),
    "regime_routed_signals": (strategies.regime_routed_signals, strategies.REGIME_ROUTED_SQL, [*["server", "symbol", "timeframe", "time"], "rule"]),
    "macd_confluence_advisor": (strategies.macd_confluence_advisor, strategies.MACD_CONFLUENCE_SQL,
                                [*["server", "symbol", "timeframe", "time"], "rule"]),
    "bar_cooldown": (strategies.bar_cooldown, strategies.BAR_COOLDOWN_SQL, [*["server", "symbol", "timeframe", "time"], "rule"]),
    "rsi_band_reversal_advisor": (strategies.rsi_band_reversal_advisor, strategies.BAND_REVERSAL_SQL,
                                  [*["server", "symbol", "timeframe", "time"], "rule"]),
    "order_intent_table": (strategies.order_intent_table, strategies.ORDER_INTENTS_SQL, ["intent_id"]),
    "tick_cleanse": (ticks.tick_cleanse, ticks.TICK_CLEANSE_SQL, ["seq"]),
    "bar_download_merge": (bars.bar_download_merge, bars.BAR_MERGE_SQL, ["server", "symbol", "timeframe", "time"]),
    "forming_bar": (ticks.forming_bar, ticks.FORMING_BAR_SQL, ["seq", "timeframe"]),
    "flat_only_intents": (strategies.flat_only_intents, strategies.FLAT_ONLY_SQL, ["intent_id"]),
    "reentry_orders": (exits.reentry_orders, exits.REENTRY_SQL, ["snapshot_ts", "ticket"]),
    "intraday_forming_rsi": (features.intraday_forming_rsi, features.INTRADAY_FORMING_RSI_SQL,
                             ["server", "symbol", "timeframe", "time"]),
    "news_payload_ingest": (news.news_payload_ingest, news.NEWS_INGEST_SQL, ["payload_id", "item_pos"]),
    "recent_news": (news.recent_news, news.RECENT_NEWS_SQL, ["payload_id", "item_pos"]),
    "news_keyword_union": (news.news_keyword_union, news.NEWS_KEYWORD_SQL, ["run_id", "keyword_pos", "url"]),
    "indicator_panel": (features.indicator_panel, features.INDICATOR_PANEL_SQL,
                        ["server", "symbol", "timeframe", "time"]),
    "bracket_backtest": (backtest.bracket_backtest, backtest.BRACKET_BACKTEST_SQL,
                         ["strategy", "server", "symbol", "timeframe", "time"]),
    "exit_threshold_sweep": (backtest.exit_threshold_sweep, backtest.EXIT_SWEEP_SQL, ["symbol", "stop_at", "target_at"]),
    "session_order_replay": (replay.session_order_replay, replay.SESSION_REPLAY_SQL,
                             ["strategy", "order_time", "server", "symbol", "timeframe", "ticket", "rule"]),
    "verdict_price_response": (replay.verdict_price_response, replay.VERDICT_RESPONSE_SQL, ["topic", "label"]),
    "strategy_exit_screen": (exits.strategy_exit_screen, exits.STRATEGY_EXIT_SQL, ["snapshot_ts", "ticket"]),
    "tick_indicator_chain": (ticks.tick_indicator_chain, ticks.TICK_CHAIN_SQL, ["symbol", "time"]),
}
TABLES = ["bars", "ticks", "positions", "instruments", "verdict_texts", "news_payloads"]


def _duckdb(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    return df.sort_values(key, kind="stable").reset_index(drop=True)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, folder_name):
    folder = os.path.join(data_dir, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder_name)
    job, sql, key = CASES[name]
    got = job(spark, folder).toPandas()
    want = _duckdb(folder, sql)
    assert list(got.columns) == list(want.columns)
    got, want = _normalise(got, key), _normalise(want, key)
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got, want, check_dtype=False, check_exact=False, rtol=1e-9, atol=1e-9)
