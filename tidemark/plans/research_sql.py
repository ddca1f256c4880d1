"""Reference SQL (DuckDB dialect) stating what the study table and its bucket studies return."""

_STUDY = """
swap AS (
  SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, nonce, bid_prices, bid_volumes, ask_prices, ask_volumes
  FROM orderbook_swap
), spot AS (SELECT DISTINCT * FROM orderbook_spot),
lens AS (SELECT unnest([1000, 2000]) AS bar_ms),
obars AS (
  SELECT exchange_id, symbol, bar_ms, bar_end, coalesce(sum(term), 0) AS ofi FROM (
    SELECT *, (CASE WHEN bp > pbp THEN bv WHEN bp = pbp THEN bv - pbv WHEN bp < pbp THEN -pbv END) +
              (CASE WHEN ap < pap THEN -av WHEN ap = pap THEN pav - av WHEN ap > pap THEN pav END) AS term
    FROM (SELECT *, lag(bp) OVER w AS pbp, lag(bv) OVER w AS pbv, lag(ap) OVER w AS pap, lag(av) OVER w AS pav
          FROM (SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, bid_prices[1] AS bp, bid_volumes[1] AS bv,
                       ask_prices[1] AS ap, ask_volumes[1] AS av, bar_ms,
                       ((timestamp + bar_ms - 1) // bar_ms) * bar_ms AS bar_end FROM swap, lens)
          WINDOW w AS (PARTITION BY exchange_id, symbol, bar_ms, bar_end ORDER BY timestamp, local_timestamp, nonce)))
  GROUP BY ALL
), trades AS (
  SELECT mkt, exchange_id, symbol, trade_id, arg_min(timestamp, local_timestamp) AS timestamp,
         arg_min(CASE WHEN side = 'buy' THEN 1 ELSE -1 END * price * amount, local_timestamp) AS sto
  FROM (SELECT 'spot' AS mkt, exchange_id, symbol, CAST(trade_id AS VARCHAR) AS trade_id, timestamp, side, price, amount,
               local_timestamp FROM trades_spot
        UNION ALL SELECT 'swap', exchange_id, symbol, trade_id, timestamp, side, price, amount, local_timestamp FROM trades_swap)
  GROUP BY ALL
), tbars AS (
  SELECT mkt, exchange_id, symbol, bar_ms, ((timestamp + bar_ms - 1) // bar_ms) * bar_ms AS bar_end, sum(sto) AS flow
  FROM trades, lens GROUP BY ALL
), j AS (
  SELECT s.exchange_id, s.symbol, s.timestamp, s.local_timestamp, s.nonce,
    (s.bid_prices[1] + s.ask_prices[1]) / 2 AS mid,
    CASE WHEN coalesce(s.bid_volumes[1], 0) + coalesce(s.ask_volumes[1], 0) <> 0 THEN
      (coalesce(s.bid_volumes[1], 0) - coalesce(s.ask_volumes[1], 0)) / (coalesce(s.bid_volumes[1], 0) + coalesce(s.ask_volumes[1], 0)) END AS obi_l1,
    (SELECT arg_max_null(CASE WHEN coalesce(p.bid_volumes[1], 0) + coalesce(p.ask_volumes[1], 0) <> 0 THEN
       (coalesce(p.bid_volumes[1], 0) - coalesce(p.ask_volumes[1], 0)) / (coalesce(p.bid_volumes[1], 0) + coalesce(p.ask_volumes[1], 0)) END,
       (p.timestamp, p.local_timestamp, p.nonce))
     FROM spot p WHERE p.exchange_id = s.exchange_id AND p.symbol = s.symbol AND p.timestamp <= s.timestamp) AS spot_obi_l1,
    (SELECT arg_max(ofi, bar_end) FROM obars b WHERE b.exchange_id = s.exchange_id AND b.symbol = s.symbol
       AND b.bar_ms = 1000 AND b.bar_end <= s.timestamp) AS ofi_1s,
    (SELECT arg_max(ofi, bar_end) FROM obars b WHERE b.exchange_id = s.exchange_id AND b.symbol = s.symbol
       AND b.bar_ms = 2000 AND b.bar_end <= s.timestamp) AS ofi_2s,
    (SELECT arg_max(flow, bar_end) FROM tbars b WHERE b.mkt = 'swap' AND b.exchange_id = s.exchange_id
       AND b.symbol = s.symbol AND b.bar_ms = 1000 AND b.bar_end <= s.timestamp) AS flow_1s,
    (SELECT arg_max(flow, bar_end) FROM tbars b WHERE b.mkt = 'swap' AND b.exchange_id = s.exchange_id
       AND b.symbol = s.symbol AND b.bar_ms = 2000 AND b.bar_end <= s.timestamp) AS flow_2s,
    (SELECT arg_max(flow, bar_end) FROM tbars b WHERE b.mkt = 'spot' AND b.exchange_id = s.exchange_id
       AND b.symbol = s.symbol AND b.bar_ms = 1000 AND b.bar_end <= s.timestamp) AS spot_flow_1s,
    (SELECT arg_max(flow, bar_end) FROM tbars b WHERE b.mkt = 'spot' AND b.exchange_id = s.exchange_id
       AND b.symbol = s.symbol AND b.bar_ms = 2000 AND b.bar_end <= s.timestamp) AS spot_flow_2s
  FROM swap s
), kept AS (
  SELECT * FROM j WHERE obi_l1 IS NOT NULL AND spot_obi_l1 IS NOT NULL AND ofi_1s IS NOT NULL AND flow_1s IS NOT NULL
    AND mid IS NOT NULL
), study AS (
  SELECT *,
    (lead(mid, 10) OVER w / mid - 1) * 1e4 AS fwd_1s, (lead(mid, 20) OVER w / mid - 1) * 1e4 AS fwd_2s,
    (lead(mid, 30) OVER w / mid - 1) * 1e4 AS fwd_3s, (lead(mid, 40) OVER w / mid - 1) * 1e4 AS fwd_4s,
    (lead(mid, 50) OVER w / mid - 1) * 1e4 AS fwd_5s
  FROM kept WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp, nonce)
)"""

RESEARCH_FEATURES_SQL = f"WITH {_STUDY} SELECT * FROM study"

BUCKET_RETURNS_SQL = f"""
WITH {_STUDY}
SELECT exchange_id, symbol, floor(obi_l1 * 10) / 10 AS bucket, avg(fwd_1s) AS avg_return_bps, count(*) AS count
FROM study GROUP BY ALL
"""

THRESHOLD_SIGNAL_SQL = f"""
WITH {_STUDY}
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce,
  CASE WHEN obi_l1 >= 0.8768793173506705 AND spot_obi_l1 > 0.9307950374053251 AND ofi_1s >= 11.486
        AND ofi_2s >= 20.408 AND flow_1s >= 70531.1612 AND flow_2s >= 148789.84949999998
        AND spot_flow_1s >= 5136.091135500001 AND spot_flow_2s >= 12682.5922802 THEN 1 ELSE 0 END AS signal
FROM study
"""

IMBALANCE_RETURN_STUDY_SQL = """
WITH swap AS (
  SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, nonce, bid_prices, bid_volumes, ask_prices, ask_volumes
  FROM orderbook_swap
), f AS (
  SELECT *, (bid_prices[1] + ask_prices[1]) / 2 AS mid,
    (lead((bid_prices[1] + ask_prices[1]) / 2, 10) OVER w / ((bid_prices[1] + ask_prices[1]) / 2) - 1) * 1e4 AS fwd_1s,
    CASE WHEN coalesce(bid_volumes[1], 0) + coalesce(ask_volumes[1], 0) <> 0 THEN
      (coalesce(bid_volumes[1], 0) - coalesce(ask_volumes[1], 0)) / (coalesce(bid_volumes[1], 0) + coalesce(ask_volumes[1], 0)) END AS obi_1
  FROM swap WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp, nonce)
), st AS (
  SELECT exchange_id, symbol, trade_id, arg_min(timestamp, local_timestamp) AS timestamp,
         arg_min(CASE WHEN side = 'buy' THEN 1 ELSE -1 END * price * amount, local_timestamp) AS sto
  FROM trades_swap GROUP BY ALL
), bars AS (
  SELECT exchange_id, symbol, ((timestamp + 9999) // 10000) * 10000 AS bar_end, sum(sto) AS flow FROM st GROUP BY ALL
), j AS (
  SELECT f.*, (SELECT arg_max(flow, bar_end) FROM bars b WHERE b.exchange_id = f.exchange_id AND b.symbol = f.symbol
               AND b.bar_end <= f.timestamp) AS flow_10s
  FROM f WHERE len(bid_prices) > 0 AND len(ask_prices) > 0
)
SELECT exchange_id, symbol, floor(obi_1 * 10) / 10 AS bucket, count(*) AS books, avg(fwd_1s) AS avg_return_bps,
       avg(flow_10s) AS avg_flow_10s
FROM j GROUP BY ALL
"""

QUANTILE_RETURNS_SQL = f"""
WITH {_STUDY}, wide AS (
  SELECT st.*,
    CASE WHEN list_sum(s.bid_volumes[1:3]) + list_sum(s.ask_volumes[1:3]) <> 0 THEN (list_sum(s.bid_volumes[1:3]) - list_sum(s.ask_volumes[1:3])) / (list_sum(s.bid_volumes[1:3]) + list_sum(s.ask_volumes[1:3])) END AS swap_obi_3,
    CASE WHEN list_sum(s.bid_volumes[1:5]) + list_sum(s.ask_volumes[1:5]) <> 0 THEN (list_sum(s.bid_volumes[1:5]) - list_sum(s.ask_volumes[1:5])) / (list_sum(s.bid_volumes[1:5]) + list_sum(s.ask_volumes[1:5])) END AS swap_obi_5,
    (SELECT arg_max_null(CASE WHEN list_sum(p.bid_volumes[1:3]) + list_sum(p.ask_volumes[1:3]) <> 0 THEN (list_sum(p.bid_volumes[1:3]) - list_sum(p.ask_volumes[1:3])) / (list_sum(p.bid_volumes[1:3]) + list_sum(p.ask_volumes[1:3])) END, (p.timestamp, p.local_timestamp, p.nonce))
       FROM spot p WHERE p.exchange_id = st.exchange_id AND p.symbol = st.symbol AND p.timestamp <= st.timestamp) AS spot_obi_3,
    (SELECT arg_max_null(CASE WHEN list_sum(p.bid_volumes[1:5]) + list_sum(p.ask_volumes[1:5]) <> 0 THEN (list_sum(p.bid_volumes[1:5]) - list_sum(p.ask_volumes[1:5])) / (list_sum(p.bid_volumes[1:5]) + list_sum(p.ask_volumes[1:5])) END, (p.timestamp, p.local_timestamp, p.nonce))
       FROM spot p WHERE p.exchange_id = st.exchange_id AND p.symbol = st.symbol AND p.timestamp <= st.timestamp) AS spot_obi_5
  FROM study st JOIN swap s USING (exchange_id, symbol, timestamp, local_timestamp, nonce)
), long AS (
  UNPIVOT wide ON obi_l1, spot_obi_l1, flow_1s, spot_flow_1s, swap_obi_3, swap_obi_5, spot_obi_3, spot_obi_5
  INTO NAME feature VALUE value
), lng AS (
  SELECT l.exchange_id, l.symbol, l.timestamp, l.local_timestamp, l.nonce, l.feature, l.value, l.fwd_1s FROM long l
  UNION ALL
  SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, f.feature, NULL, fwd_1s
  FROM wide, (SELECT unnest(['obi_l1', 'spot_obi_l1', 'flow_1s', 'spot_flow_1s', 'swap_obi_3', 'swap_obi_5',
                              'spot_obi_3', 'spot_obi_5']) AS feature) f
  WHERE CASE f.feature WHEN 'obi_l1' THEN obi_l1 WHEN 'spot_obi_l1' THEN spot_obi_l1 WHEN 'flow_1s' THEN flow_1s
        WHEN 'spot_flow_1s' THEN spot_flow_1s WHEN 'swap_obi_3' THEN swap_obi_3 WHEN 'swap_obi_5' THEN swap_obi_5
        WHEN 'spot_obi_3' THEN spot_obi_3 ELSE spot_obi_5 END IS NULL
), br AS (
  SELECT exchange_id, symbol, feature,
    list_distinct(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS breaks
  FROM lng WHERE value IS NOT NULL GROUP BY ALL
), b AS (
  SELECT lng.*, CASE WHEN value IS NOT NULL THEN CAST(len(list_filter(breaks, lambda x: x < value)) AS INTEGER) END AS bucket
  FROM lng LEFT JOIN br USING (exchange_id, symbol, feature)
)
SELECT exchange_id, symbol, feature, bucket, avg(fwd_1s) AS avg_return_bps, count(*) AS count FROM b GROUP BY ALL
"""
