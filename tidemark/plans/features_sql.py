"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

Each constant is a plain statement over the stored tables registered as
views under their own names.  They use DuckDB's own ASOF JOIN and range
joins, not the rewrites the Spark jobs use, so agreement checks the plans.
"""

_TRADES = """
trades AS (
  SELECT exchange_id, mkt_type, symbol, trade_id,
         arg_min(timestamp, local_timestamp) AS timestamp, arg_min(side, local_timestamp) AS side,
         arg_min(price, local_timestamp) AS price, arg_min(amount, local_timestamp) AS amount
  FROM (SELECT exchange_id, mkt_type, symbol, CAST(trade_id AS VARCHAR) AS trade_id, timestamp, side,
               price, amount, local_timestamp FROM trades_spot
        UNION ALL
        SELECT exchange_id, mkt_type, symbol, trade_id, timestamp, side, price, amount, local_timestamp
        FROM trades_swap)
  GROUP BY ALL
)"""

_SWAP = """
swap AS (
  SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, nonce,
         bid_prices, bid_volumes, ask_prices, ask_volumes,
         (bid_prices[1] + ask_prices[1]) / 2 AS mid
  FROM orderbook_swap
)"""

TRADE_FLOW_BARS_SQL = f"""
WITH {_TRADES}, lens AS (SELECT unnest([1000, 2000, 10000, 30000, 60000, 120000]) AS bar_ms)
SELECT exchange_id, mkt_type, symbol, bar_ms,
       ((timestamp + bar_ms - 1) // bar_ms) * bar_ms AS bar_end,
       sum(price * amount) AS turnover,
       sum(CASE WHEN side = 'buy' THEN 1 ELSE -1 END * price * amount) AS signed_turnover,
       sum(CASE WHEN side = 'buy' THEN 1 ELSE -1 END * amount) AS signed_amount,
       count(*) AS trades
FROM trades, lens GROUP BY ALL
"""

OFI_BARS_SQL = """
WITH b AS (
  SELECT DISTINCT exchange_id, mkt_type, symbol, timestamp, local_timestamp, nonce,
         bid_prices[1] AS bp, bid_volumes[1] AS bv, ask_prices[1] AS ap, ask_volumes[1] AS av
  FROM (SELECT DISTINCT * EXCLUDE (bid_price, bid_volume, ask_price, ask_volume) FROM orderbook_spot
        UNION ALL SELECT DISTINCT * FROM orderbook_swap)
), lens AS (SELECT unnest([1000, 2000, 10000, 30000, 60000, 120000]) AS bar_ms),
x AS (
  SELECT *, ((timestamp + bar_ms - 1) // bar_ms) * bar_ms AS bar_end FROM b, lens
), t AS (
  SELECT *,
    lag(bp) OVER w AS pbp, lag(bv) OVER w AS pbv, lag(ap) OVER w AS pap, lag(av) OVER w AS pav
  FROM x
  WINDOW w AS (PARTITION BY exchange_id, mkt_type, symbol, bar_ms, bar_end
               ORDER BY timestamp, local_timestamp, nonce)
)
SELECT exchange_id, mkt_type, symbol, bar_ms, bar_end,
  coalesce(sum(
    (CASE WHEN bp > pbp THEN bv WHEN bp = pbp THEN bv - pbv WHEN bp < pbp THEN -pbv END) +
    (CASE WHEN ap < pap THEN -av WHEN ap = pap THEN pav - av WHEN ap > pap THEN pav END)), 0) AS ofi,
  count(*) AS books
FROM t GROUP BY ALL
"""

RESAMPLE_LAST_SQL = f"""
WITH {_SWAP}
SELECT exchange_id, symbol, ((timestamp + 999) // 1000) * 1000 AS second_end,
       arg_max(mid, (timestamp, local_timestamp, nonce)) AS mid
FROM swap WHERE mid IS NOT NULL GROUP BY ALL
"""

ORDER_FLOW_IMBALANCE_SQL = f"""
WITH {_SWAP}, t AS (
  SELECT *, bid_prices[1] AS bp, bid_volumes[1] AS bv, ask_prices[1] AS ap, ask_volumes[1] AS av FROM swap
), l AS (
  SELECT *, lag(bp) OVER w AS pbp, lag(bv) OVER w AS pbv, lag(ap) OVER w AS pap, lag(av) OVER w AS pav
  FROM t WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp, nonce)
)
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce,
  (CASE WHEN bp > pbp THEN bv WHEN bp = pbp THEN bv - pbv WHEN bp < pbp THEN -pbv END) +
  (CASE WHEN ap < pap THEN -av WHEN ap = pap THEN pav - av WHEN ap > pap THEN pav END) AS ofi
FROM l
"""

FORWARD_RETURN_SQL = f"""
WITH {_SWAP}
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce,
  (lead(mid, 10) OVER w / mid - 1) * 1e4 AS fwd_1s,
  (lead(mid, 20) OVER w / mid - 1) * 1e4 AS fwd_2s,
  (lead(mid, 30) OVER w / mid - 1) * 1e4 AS fwd_3s,
  (lead(mid, 40) OVER w / mid - 1) * 1e4 AS fwd_4s,
  (lead(mid, 50) OVER w / mid - 1) * 1e4 AS fwd_5s
FROM swap WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp, nonce)
"""

ASOF_SPOT_BOOK_SQL = f"""
WITH {_SWAP}, spot AS (SELECT DISTINCT * FROM orderbook_spot),
ranked AS (
  SELECT s.exchange_id, s.symbol, s.timestamp, s.local_timestamp, s.nonce,
         p.timestamp AS spot_timestamp, p.bid_price AS spot_bid, p.ask_price AS spot_ask,
         row_number() OVER (PARTITION BY s.exchange_id, s.symbol, s.timestamp, s.local_timestamp, s.nonce
                            ORDER BY p.timestamp DESC, p.local_timestamp DESC, p.nonce DESC) AS rn
  FROM swap s LEFT JOIN spot p
    ON p.exchange_id = s.exchange_id AND p.symbol = s.symbol AND p.timestamp <= s.timestamp
)
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, spot_timestamp, spot_bid, spot_ask,
       (spot_bid + spot_ask) / 2 AS spot_mid
FROM ranked WHERE rn = 1
"""

MARK_WITHIN_TOLERANCE_SQL = f"""
WITH {_SWAP}, mark AS (SELECT DISTINCT * FROM mark_price_swap),
ranked AS (
  SELECT s.exchange_id, s.symbol, s.timestamp, s.local_timestamp, s.nonce,
         m.timestamp AS mark_timestamp, m.mark_price, m.index_price,
         row_number() OVER (PARTITION BY s.exchange_id, s.symbol, s.timestamp, s.local_timestamp, s.nonce
                            ORDER BY m.timestamp DESC, m.local_timestamp DESC) AS rn
  FROM swap s LEFT JOIN mark m
    ON m.exchange_id = s.exchange_id AND m.symbol = s.symbol AND m.timestamp <= s.timestamp
)
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce,
       CASE WHEN timestamp - mark_timestamp <= 100 THEN mark_timestamp END AS mark_timestamp,
       CASE WHEN timestamp - mark_timestamp <= 100 THEN mark_price END AS mark_price,
       CASE WHEN timestamp - mark_timestamp <= 100 THEN index_price END AS index_price
FROM ranked WHERE rn = 1
"""

TRAILING_RETURNS_SQL = f"""
WITH {_SWAP}, m AS (SELECT unnest([1, 5, 15, 60]) AS minutes),
pairs AS (
  SELECT s.exchange_id, s.symbol, s.timestamp, s.local_timestamp, s.nonce, m.minutes, s.mid,
         (SELECT arg_max_null(p.mid, (p.timestamp, p.local_timestamp, p.nonce)) FROM swap p
           WHERE p.exchange_id = s.exchange_id AND p.symbol = s.symbol
             AND p.timestamp <= s.timestamp - m.minutes * 60000) AS past,
         (SELECT count(*) FROM swap p
           WHERE p.exchange_id = s.exchange_id AND p.symbol = s.symbol
             AND p.timestamp <= s.timestamp - m.minutes * 60000) AS n_past
  FROM swap s, m
), r AS (SELECT *, (mid / past - 1) * 1e4 AS ret FROM pairs)
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce,
  max(CASE WHEN minutes = 1 THEN ret END) AS ret_1m, max(CASE WHEN minutes = 5 THEN ret END) AS ret_5m,
  max(CASE WHEN minutes = 15 THEN ret END) AS ret_15m, max(CASE WHEN minutes = 60 THEN ret END) AS ret_60m,
  max(CASE WHEN minutes = 1 THEN abs(ret) END) AS abs_ret_1m, max(CASE WHEN minutes = 5 THEN abs(ret) END) AS abs_ret_5m,
  max(CASE WHEN minutes = 15 THEN abs(ret) END) AS abs_ret_15m, max(CASE WHEN minutes = 60 THEN abs(ret) END) AS abs_ret_60m
FROM r GROUP BY exchange_id, symbol, timestamp, local_timestamp, nonce
"""

TRADE_ACCELERATION_SQL = f"""
WITH {_SWAP}, st AS (
  SELECT exchange_id, symbol, trade_id, arg_min(timestamp, local_timestamp) AS timestamp
  FROM trades_swap GROUP BY ALL
), bars AS (
  SELECT exchange_id, symbol, bar_ms, ((timestamp + bar_ms - 1) // bar_ms) * bar_ms AS bar_end, count(*) AS n
  FROM st, (SELECT unnest([10000, 120000]) AS bar_ms) GROUP BY ALL
), j AS (
  SELECT s.exchange_id, s.symbol, s.timestamp, s.local_timestamp, s.nonce,
    (SELECT arg_max(n, bar_end) FROM bars b WHERE b.exchange_id = s.exchange_id AND b.symbol = s.symbol
       AND b.bar_ms = 10000 AND b.bar_end <= s.timestamp) AS count_10s,
    (SELECT arg_max(n, bar_end) FROM bars b WHERE b.exchange_id = s.exchange_id AND b.symbol = s.symbol
       AND b.bar_ms = 120000 AND b.bar_end <= s.timestamp) AS count_120s
  FROM swap s
)
SELECT *, (count_10s / 10) / (count_120s / 120 + 1e-8) AS trade_acceleration FROM j
"""

ROLLING_MID_STATS_SQL = f"""
WITH {_SWAP}, w1 AS (
  SELECT *, ask_prices[1] - bid_prices[1] AS spread,
    row_number() OVER w AS rn,
    CASE WHEN count(mid) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) = 100
         THEN stddev_samp(mid) OVER (w ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END AS mid_std_100,
    CASE WHEN count(ask_prices[1] - bid_prices[1]) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(ask_prices[1] - bid_prices[1]) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS spread_mean_20
  FROM swap WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp, nonce)
)
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, mid_std_100,
  coalesce(last_value(mid_std_100 IGNORE NULLS) OVER (PARTITION BY exchange_id, symbol ORDER BY rn
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0) AS sigma,
  spread_mean_20
FROM w1
"""

OI_MOMENTUM_SQL = """
WITH oi AS (SELECT DISTINCT * FROM open_interest_swap)
SELECT exchange_id, symbol, timestamp, local_timestamp, open_interest_amount,
  coalesce(open_interest_amount - lag(open_interest_amount, 10) OVER w, 0) AS oi_momentum_10,
  lead(timestamp) OVER w AS next_timestamp
FROM oi WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp)
"""

BOOK_IMBALANCE_SQL = """
WITH b AS (
  SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, nonce, mkt_type, bid_volumes, ask_volumes
  FROM (SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, mkt_type, bid_volumes, ask_volumes,
               bid_prices, ask_prices FROM orderbook_spot
        UNION ALL SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, mkt_type, bid_volumes,
               ask_volumes, bid_prices, ask_prices FROM orderbook_swap)
), s AS (
  SELECT *, list_sum(coalesce(bid_volumes[1:1], [])) AS b1, list_sum(coalesce(ask_volumes[1:1], [])) AS a1,
    list_sum(bid_volumes[1:3]) AS b3, list_sum(ask_volumes[1:3]) AS a3,
    list_sum(bid_volumes[1:5]) AS b5, list_sum(ask_volumes[1:5]) AS a5,
    list_sum(bid_volumes[1:10]) AS b10, list_sum(ask_volumes[1:10]) AS a10,
    list_sum(bid_volumes[1:20]) AS b20, list_sum(ask_volumes[1:20]) AS a20
  FROM b
)
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, mkt_type,
  CASE WHEN coalesce(b1,0) + coalesce(a1,0) <> 0 THEN (coalesce(b1,0) - coalesce(a1,0)) / (coalesce(b1,0) + coalesce(a1,0)) END AS obi_1,
  CASE WHEN coalesce(b3,0) + coalesce(a3,0) <> 0 THEN (coalesce(b3,0) - coalesce(a3,0)) / (coalesce(b3,0) + coalesce(a3,0)) END AS obi_3,
  CASE WHEN coalesce(b5,0) + coalesce(a5,0) <> 0 THEN (coalesce(b5,0) - coalesce(a5,0)) / (coalesce(b5,0) + coalesce(a5,0)) END AS obi_5,
  CASE WHEN coalesce(b10,0) + coalesce(a10,0) <> 0 THEN (coalesce(b10,0) - coalesce(a10,0)) / (coalesce(b10,0) + coalesce(a10,0)) END AS obi_10,
  CASE WHEN coalesce(b20,0) + coalesce(a20,0) <> 0 THEN (coalesce(b20,0) - coalesce(a20,0)) / (coalesce(b20,0) + coalesce(a20,0)) END AS obi_20
FROM s
"""

TRAILING_FLOW_SQL = f"""
WITH {_SWAP}, t AS (
  SELECT *, bid_prices[1] AS bp, bid_volumes[1] AS bv, ask_prices[1] AS ap, ask_volumes[1] AS av,
         row_number() OVER w AS rn
  FROM swap WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp, nonce)
), l AS (
  SELECT *, lag(timestamp) OVER w AS pts,
    (CASE WHEN bp > lag(bp) OVER w THEN bv WHEN bp = lag(bp) OVER w THEN bv - lag(bv) OVER w
          WHEN bp < lag(bp) OVER w THEN -lag(bv) OVER w END) +
    (CASE WHEN ap < lag(ap) OVER w THEN -av WHEN ap = lag(ap) OVER w THEN lag(av) OVER w - av
          WHEN ap > lag(ap) OVER w THEN lag(av) OVER w END) AS term
  FROM t WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY rn)
), st AS (
  SELECT exchange_id, symbol, trade_id, arg_min(timestamp, local_timestamp) AS timestamp,
         arg_min(CASE WHEN side = 'buy' THEN 1 ELSE -1 END * price * amount, local_timestamp) AS sto
  FROM trades_swap GROUP BY ALL
), u AS (
  SELECT s.exchange_id, s.symbol, s.timestamp, s.local_timestamp, s.nonce,
    (SELECT max(x.timestamp) FROM st x WHERE x.exchange_id = s.exchange_id AND x.symbol = s.symbol
       AND x.timestamp <= s.timestamp) AS ut
  FROM swap s
)
SELECT u.exchange_id, u.symbol, u.timestamp, u.local_timestamp, u.nonce,
  coalesce((SELECT sum(term) FROM l WHERE l.exchange_id = u.exchange_id AND l.symbol = u.symbol
     AND l.pts >= u.timestamp - 1000 AND l.timestamp <= u.timestamp), 0) AS ofi_1s,
  coalesce((SELECT sum(term) FROM l WHERE l.exchange_id = u.exchange_id AND l.symbol = u.symbol
     AND l.pts >= u.timestamp - 2000 AND l.timestamp <= u.timestamp), 0) AS ofi_2s,
  (SELECT sum(sto) FROM st x WHERE x.exchange_id = u.exchange_id AND x.symbol = u.symbol
     AND x.timestamp BETWEEN u.ut - 1000 AND u.ut) AS flow_1s,
  (SELECT sum(sto) FROM st x WHERE x.exchange_id = u.exchange_id AND x.symbol = u.symbol
     AND x.timestamp BETWEEN u.ut - 2000 AND u.ut) AS flow_2s
FROM u
"""

SIGNED_TRADES_SQL = f"""
WITH {_TRADES}
SELECT exchange_id, mkt_type, symbol, trade_id, timestamp, price * amount AS turnover,
       CASE WHEN side = 'buy' THEN 1 ELSE -1 END AS sign,
       CASE WHEN side = 'buy' THEN 1 ELSE -1 END * amount AS signed_amount,
       CASE WHEN side = 'buy' THEN 1 ELSE -1 END * price * amount AS signed_turnover
FROM trades
"""

BASIS_PREMIUM_SQL = f"""
WITH {_SWAP}, spot AS (SELECT DISTINCT * FROM orderbook_spot), mark AS (SELECT DISTINCT * FROM mark_price_swap),
j AS (
  SELECT s.exchange_id, s.symbol, s.timestamp, s.local_timestamp, s.nonce, s.mid AS swap_mid,
    (SELECT arg_max_null((p.bid_prices[1] + p.ask_prices[1]) / 2, (p.timestamp, p.local_timestamp, p.nonce)) FROM spot p
      WHERE p.exchange_id = s.exchange_id AND p.symbol = s.symbol AND p.timestamp <= s.timestamp) AS spot_mid,
    (SELECT arg_max(m.mark_price, (m.timestamp, m.local_timestamp)) FROM mark m
      WHERE m.exchange_id = s.exchange_id AND m.symbol = s.symbol AND m.timestamp <= s.timestamp) AS mark_price
  FROM swap s
)
SELECT *, coalesce(swap_mid - spot_mid, 0) AS basis, swap_mid - mark_price AS premium FROM j
"""

REALIZED_VOLATILITY_SQL = f"""
WITH {_SWAP}, sec AS (
  SELECT exchange_id, symbol, ((timestamp + 999) // 1000) * 1000 AS second_end,
         arg_max(mid, (timestamp, local_timestamp, nonce)) AS mid
  FROM swap WHERE mid IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, ln(mid / lag(mid) OVER (PARTITION BY exchange_id, symbol ORDER BY second_end)) AS r FROM sec
), w AS (
  SELECT exchange_id, symbol, second_end,
    count(r) OVER (PARTITION BY exchange_id, symbol ORDER BY second_end RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS n1,
    sum(r * r) OVER (PARTITION BY exchange_id, symbol ORDER BY second_end RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS s1,
    count(r) OVER (PARTITION BY exchange_id, symbol ORDER BY second_end RANGE BETWEEN 299999 PRECEDING AND CURRENT ROW) AS n5,
    sum(r * r) OVER (PARTITION BY exchange_id, symbol ORDER BY second_end RANGE BETWEEN 299999 PRECEDING AND CURRENT ROW) AS s5,
    count(r) OVER (PARTITION BY exchange_id, symbol ORDER BY second_end RANGE BETWEEN 899999 PRECEDING AND CURRENT ROW) AS n15,
    sum(r * r) OVER (PARTITION BY exchange_id, symbol ORDER BY second_end RANGE BETWEEN 899999 PRECEDING AND CURRENT ROW) AS s15,
    count(r) OVER (PARTITION BY exchange_id, symbol ORDER BY second_end RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW) AS n60,
    sum(r * r) OVER (PARTITION BY exchange_id, symbol ORDER BY second_end RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW) AS s60
  FROM r
)
SELECT exchange_id, symbol, second_end,
  CASE WHEN n1 >= 59 THEN sqrt(greatest(0, s1)) * 1e4 END AS rv_1m,
  CASE WHEN n5 >= 294 THEN sqrt(greatest(0, s5)) * 1e4 END AS rv_5m,
  CASE WHEN n15 >= 882 THEN sqrt(greatest(0, s15)) * 1e4 END AS rv_15m,
  CASE WHEN n60 >= 3528 THEN sqrt(greatest(0, s60)) * 1e4 END AS rv_60m
FROM w
"""

VOLATILITY_REGIME_SQL = f"""
WITH {_SWAP}, b AS (SELECT *, bid_prices[1] AS bid FROM swap WHERE len(bid_prices) > 0),
h AS (
  SELECT *, avg(bid) OVER w AS bid_mean_1h, var_pop(bid) OVER w AS bid_var_1h,
         min(timestamp) OVER (PARTITION BY exchange_id, symbol) AS first_ts
  FROM b WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp
                      RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW)
), c AS (SELECT *, sqrt(bid_var_1h) AS bid_std_1h, sqrt(bid_var_1h) / bid_mean_1h * 100 AS cv FROM h),
z AS (
  SELECT *, count(*) OVER w AS zn, avg(cv) OVER w AS zm, stddev_pop(cv) OVER w AS zs
  FROM c WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp, nonce
                      ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
)
SELECT exchange_id, symbol, timestamp, local_timestamp, nonce, bid_mean_1h, bid_var_1h, bid_std_1h, cv,
  CASE WHEN zn = 100 AND zs <> 0 THEN (cv - zm) / zs END AS cv_z
FROM z WHERE timestamp >= first_ts + 3600000
"""
