"""Reference SQL (DuckDB dialect) for the additive edge rule."""

from tidemark.plans.features_sql import TRAILING_FLOW_SQL

EDGE_SIGNAL_SQL = f"""
WITH tf AS ({TRAILING_FLOW_SQL}),
swap AS (SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, nonce, bid_volumes, ask_volumes FROM orderbook_swap),
spot AS (SELECT DISTINCT * FROM orderbook_spot),
x AS (
  SELECT tf.exchange_id, tf.symbol, tf.timestamp, tf.local_timestamp, tf.nonce, tf.ofi_1s AS ofi, tf.flow_1s AS flow,
    CASE WHEN coalesce(s.bid_volumes[1], 0) + coalesce(s.ask_volumes[1], 0) <> 0 THEN
      (coalesce(s.bid_volumes[1], 0) - coalesce(s.ask_volumes[1], 0)) / (coalesce(s.bid_volumes[1], 0) + coalesce(s.ask_volumes[1], 0)) END AS swap_l1,
    (SELECT arg_max_null(CASE WHEN coalesce(p.bid_volumes[1], 0) + coalesce(p.ask_volumes[1], 0) <> 0 THEN
       (coalesce(p.bid_volumes[1], 0) - coalesce(p.ask_volumes[1], 0)) / (coalesce(p.bid_volumes[1], 0) + coalesce(p.ask_volumes[1], 0)) END,
       (p.timestamp, p.local_timestamp, p.nonce))
     FROM spot p WHERE p.exchange_id = tf.exchange_id AND p.symbol = tf.symbol AND p.timestamp <= tf.timestamp) AS spot_l1
  FROM tf JOIN swap s USING (exchange_id, symbol, timestamp, local_timestamp, nonce)
), e AS (
  SELECT *, CAST(8 * coalesce(swap_l1 > 0.70, false)::INT + 5 * coalesce(swap_l1 > 0.85, false)::INT
    + 4 * coalesce(spot_l1 > 0.70, false)::INT + 3 * coalesce(ofi > 0, false)::INT + 3 * coalesce(flow > 0, false)::INT
    AS DOUBLE) AS edge_bps FROM x
), g AS (
  SELECT *, edge_bps - 16 AS net_bps,
    CASE WHEN edge_bps - 16 >= 3 AND swap_l1 > 0.70 AND spot_l1 > 0.70 AND ofi > 0 AND flow > 0 THEN 1 ELSE 0 END AS signal
  FROM e
)
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, edge_bps, net_bps, signal,
  CASE WHEN signal = 1 THEN least(1.0, net_bps / 20) END AS confidence, CASE WHEN signal = 1 THEN 2500.0 END AS notional_usd
FROM g
"""
