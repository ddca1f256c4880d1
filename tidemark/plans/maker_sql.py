"""Reference SQL (DuckDB dialect) for the interval trade range."""

INTERVAL_TRADE_RANGE_SQL = """
WITH swap AS (
  SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, nonce FROM orderbook_swap
), b AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp, nonce)
         AS next_timestamp FROM swap
), t AS (
  SELECT exchange_id, symbol, trade_id, arg_min(timestamp, local_timestamp) AS ts, arg_min(price, local_timestamp) AS price
  FROM trades_swap GROUP BY ALL
)
SELECT b.exchange_id, b.symbol, b.timestamp, b.local_timestamp, b.nonce, b.next_timestamp,
       max(t.price) AS trade_high, min(t.price) AS trade_low, min(t.ts) AS first_trade_ts, count(t.trade_id) AS trades
FROM b LEFT JOIN t ON t.exchange_id = b.exchange_id AND t.symbol = b.symbol
  AND t.ts BETWEEN b.timestamp AND b.next_timestamp
WHERE b.next_timestamp IS NOT NULL
GROUP BY ALL
"""
