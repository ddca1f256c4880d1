"""Reference SQL (DuckDB dialect) stating what the lake and preview jobs return."""

KEY_BOUNDS_SQL = """
SELECT exchange_id, symbol, CAST(make_timestamp(timestamp * 1000) AS DATE) AS date, count(*) AS rows,
  min(trade_id) AS min_trade_id, max(trade_id) AS max_trade_id, min(timestamp) AS min_ts, max(timestamp) AS max_ts
FROM trades_spot GROUP BY ALL
"""

LATEST_QUOTES_SQL = """
WITH b AS (
  SELECT exchange_id, mkt_type, symbol, timestamp, local_timestamp, nonce, bid_prices, ask_prices FROM orderbook_spot
  UNION ALL
  SELECT exchange_id, mkt_type, symbol, timestamp, local_timestamp, nonce, bid_prices, ask_prices FROM orderbook_swap
)
SELECT exchange_id, mkt_type, symbol, arg_max(timestamp, (timestamp, local_timestamp, nonce)) AS timestamp,
  arg_max_null(bid_prices[1], (timestamp, local_timestamp, nonce)) AS bid, arg_max_null(ask_prices[1], (timestamp, local_timestamp, nonce)) AS ask,
  max(local_timestamp) - arg_max(timestamp, (timestamp, local_timestamp, nonce)) AS age_ms
FROM b GROUP BY ALL
"""

DEDUP_TRADES_SQL = """
WITH t AS (
  SELECT exchange_id, mkt_type, symbol, CAST(trade_id AS VARCHAR) AS trade_id, CAST(NULL AS BIGINT) AS trade_sequence,
         timestamp, side, price, amount, local_timestamp FROM trades_spot
  UNION ALL
  SELECT exchange_id, mkt_type, symbol, trade_id, trade_sequence, timestamp, side, price, amount, local_timestamp
  FROM trades_swap
)
SELECT exchange_id, mkt_type, symbol, trade_id, arg_min(trade_sequence, local_timestamp) AS trade_sequence,
  arg_min(timestamp, local_timestamp) AS timestamp, arg_min(side, local_timestamp) AS side,
  arg_min(price, local_timestamp) AS price, arg_min(amount, local_timestamp) AS amount, min(local_timestamp) AS local_timestamp
FROM t GROUP BY ALL
"""

DAILY_BOOK_LAKE_SQL = """
WITH b AS (
  SELECT DISTINCT exchange_id, symbol, mkt_type, timestamp, local_timestamp, nonce, bid_prices, bid_volumes, ask_prices,
         ask_volumes FROM (SELECT DISTINCT * EXCLUDE (bid_price, bid_volume, ask_price, ask_volume) FROM orderbook_spot)
  UNION ALL
  SELECT DISTINCT exchange_id, symbol, mkt_type, timestamp, local_timestamp, nonce, bid_prices, bid_volumes, ask_prices,
         ask_volumes FROM orderbook_swap
), m AS (
  SELECT *, (bid_prices[1] + ask_prices[1]) / 2 AS mid_price,
    CASE WHEN len(ask_prices) > 0 THEN list_sum(list_transform(range(CAST(len(ask_prices) AS BIGINT)), lambda i: ask_prices[i + 1] * ask_volumes[i + 1]))
      / (list_sum(ask_volumes) + 1e-8) END AS sim_buy_price_avg
  FROM b
)
SELECT exchange_id, symbol, mkt_type, CAST(make_timestamp(timestamp * 1000) AS DATE) AS date, timestamp,
  bid_prices, bid_volumes, ask_prices, ask_volumes, mid_price, ask_prices[1] - bid_prices[1] AS spread,
  (bid_prices[1] * ask_volumes[1] + ask_prices[1] * bid_volumes[1]) / (bid_volumes[1] + ask_volumes[1] + 1e-8) AS micro_price,
  sim_buy_price_avg, (sim_buy_price_avg / mid_price - 1) * 1e4 AS buy_impact_bps
FROM m
"""

INGEST_COUNTS_SQL = """
  SELECT 'orderbook_spot' AS target_table, exchange_id, (SELECT count(*) FROM orderbook_spot x WHERE x.exchange_id = d.exchange_id) AS rows,
         count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM orderbook_spot) d GROUP BY exchange_id
  UNION ALL
  SELECT 'orderbook_swap' AS target_table, exchange_id, (SELECT count(*) FROM orderbook_swap x WHERE x.exchange_id = d.exchange_id) AS rows,
         count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM orderbook_swap) d GROUP BY exchange_id
  UNION ALL
  SELECT 'trades_spot' AS target_table, exchange_id, (SELECT count(*) FROM trades_spot x WHERE x.exchange_id = d.exchange_id) AS rows,
         count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM trades_spot) d GROUP BY exchange_id
  UNION ALL
  SELECT 'trades_swap' AS target_table, exchange_id, (SELECT count(*) FROM trades_swap x WHERE x.exchange_id = d.exchange_id) AS rows,
         count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM trades_swap) d GROUP BY exchange_id
  UNION ALL
  SELECT 'mark_price_swap' AS target_table, exchange_id, (SELECT count(*) FROM mark_price_swap x WHERE x.exchange_id = d.exchange_id) AS rows,
         count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM mark_price_swap) d GROUP BY exchange_id
  UNION ALL
  SELECT 'open_interest_swap' AS target_table, exchange_id, (SELECT count(*) FROM open_interest_swap x WHERE x.exchange_id = d.exchange_id) AS rows,
         count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM open_interest_swap) d GROUP BY exchange_id
  UNION ALL
  SELECT 'funding_rate_swap' AS target_table, exchange_id, (SELECT count(*) FROM funding_rate_swap x WHERE x.exchange_id = d.exchange_id) AS rows,
         count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM funding_rate_swap) d GROUP BY exchange_id
  UNION ALL
  SELECT 'liquidations_swap' AS target_table, exchange_id, (SELECT count(*) FROM liquidations_swap x WHERE x.exchange_id = d.exchange_id) AS rows,
         count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM liquidations_swap) d GROUP BY exchange_id
"""
