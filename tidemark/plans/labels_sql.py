"""Reference SQL (DuckDB dialect) stating what the label jobs return."""

_PATH = """
swap AS (
  SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, nonce, bid_prices, ask_prices,
         (bid_prices[1] + ask_prices[1]) / 2 AS mid
  FROM orderbook_swap WHERE len(bid_prices) > 0 AND len(ask_prices) > 0
)"""

PAST_RANGE_SQL = f"""
WITH {_PATH}
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce,
  (max(mid) OVER w - min(mid) OVER w) / mid * 1e4 AS past_range_bps_5m
FROM swap WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp
                       RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW)
"""

FUTURE_MOVE_SQL = f"""
WITH {_PATH}, m AS (
  SELECT *, (max(mid) OVER w / mid - 1) * 1e4 AS future_up_bps, (mid / min(mid) OVER w - 1) * 1e4 AS future_down_bps
  FROM swap WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp
                         RANGE BETWEEN CURRENT ROW AND 300000 FOLLOWING)
)
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, future_up_bps, future_down_bps,
  CASE WHEN greatest(future_up_bps, future_down_bps) >= 12 THEN 1 ELSE 0 END AS volatility_trigger
FROM m
"""

#: Path excursions of given entries; ``entries`` is a view of sampled books.
PATH_EXCURSIONS_SQL = f"""
WITH {_PATH}, j AS (
  SELECT e.exchange_id, e.symbol, e.timestamp, e.local_timestamp, e.nonce,
         p.timestamp AS pt, p.local_timestamp AS pl, p.nonce AS pn,
         (p.bid_prices[1] / e.ask_prices[1] - 1) * 1e4 - 8 AS net
  FROM entries e JOIN swap p ON p.exchange_id = e.exchange_id AND p.symbol = e.symbol
   AND p.timestamp > e.timestamp AND p.timestamp <= e.timestamp + 900000
), a AS (
  SELECT exchange_id, symbol, timestamp, local_timestamp, nonce,
    max(net) AS max_net_bps, min(net) AS min_net_bps, arg_max(net, (pt, pl, pn)) AS final_net_bps,
    arg_min(pt, (-net, pt, pl, pn)) AS max_ts, arg_min(pt, (net, pt, pl, pn)) AS min_ts, max(pt) AS end_ts
  FROM j GROUP BY ALL
), ends AS (SELECT exchange_id, symbol, max(timestamp) AS last_ts FROM swap GROUP BY ALL)
SELECT a.*, (max_ts - a.timestamp) / 60000 AS minutes_to_max, (min_ts - a.timestamp) / 60000 AS minutes_to_min,
  CASE WHEN max_net_bps >= 8 AND min_net_bps > -16 THEN 'safe_profit'
       WHEN max_net_bps < 0 THEN 'no_profit' ELSE 'neutral' END AS label
FROM a JOIN ends USING (exchange_id, symbol) WHERE last_ts >= a.timestamp + 900000
"""
