"""Reference SQL (DuckDB dialect) stating what the account jobs return."""

_BAL = """
r AS (SELECT DISTINCT * FROM venue_replies WHERE json_valid(payload)),
bal AS (
  SELECT account_id, received_ms, TRY_CAST(json_extract_string(payload, '$.timestamp') AS BIGINT) AS updated_at,
    'USDT' AS asset,
    TRY_CAST(json_extract_string(payload, '$.USDT.free') AS DOUBLE) AS free_usdt,
    TRY_CAST(json_extract_string(payload, '$.USDT.used') AS DOUBLE) AS used_usdt,
    TRY_CAST(json_extract_string(payload, '$.USDT.total') AS DOUBLE) AS total_usdt,
    TRY_CAST(json_extract_string(payload, '$.info.totalWalletBalance') AS DOUBLE) AS wallet_balance,
    TRY_CAST(json_extract_string(payload, '$.info.availableBalance') AS DOUBLE) AS available_balance,
    TRY_CAST(json_extract_string(payload, '$.info.totalUnrealizedProfit') AS DOUBLE) AS unrealized_pnl,
    TRY_CAST(json_extract_string(payload, '$.info.totalMarginBalance') AS DOUBLE) AS margin_balance
  FROM r WHERE kind = 'balance'
)"""

NORMALIZE_BALANCES_SQL = f"WITH {_BAL} SELECT * FROM bal"

RISK_BUDGETS_SQL = f"""
WITH {_BAL}
SELECT account_id, received_ms, updated_at, 0.03 * wallet_balance AS hard_daily, 0.06 * wallet_balance AS hard_total,
  0.01 * wallet_balance AS soft_daily, 0.04 * wallet_balance AS soft_total, 0.002 * wallet_balance AS per_trade
FROM bal WHERE wallet_balance IS NOT NULL
"""

EQUITY_FLOORS_SQL = f"""
WITH {_BAL}, d AS (
  SELECT *, CAST(make_timestamp((received_ms - 1800000) * 1000) AS DATE) AS risk_day FROM bal
), f AS (
  SELECT account_id, risk_day, arg_min(wallet_balance, (received_ms, updated_at)) AS first_balance
  FROM d WHERE wallet_balance IS NOT NULL GROUP BY ALL
), e AS (
  SELECT d.*, 0.97 * first_balance AS daily_floor, 94000.0 AS static_floor,
    CASE WHEN 0.97 * first_balance IS NULL THEN 94000.0 ELSE greatest(0.97 * first_balance, 94000.0) END AS effective_floor
  FROM d LEFT JOIN f USING (account_id, risk_day)
)
SELECT account_id, received_ms, updated_at, risk_day, daily_floor, static_floor, effective_floor, margin_balance,
  coalesce(bool_or(coalesce(margin_balance <= effective_floor, false)) OVER (PARTITION BY account_id
    ORDER BY received_ms, updated_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS breached
FROM e
"""

ACCOUNT_RISK_MONITOR_SQL = f"""
WITH {_BAL}, d AS (
  SELECT *, received_ms - updated_at AS lag_ms, CAST(make_timestamp((received_ms - 1800000) * 1000) AS DATE) AS risk_day,
    coalesce(received_ms - updated_at < 0 OR received_ms - updated_at > 3000, true) AS stale,
    (wallet_balance IS NULL OR margin_balance IS NULL OR wallet_balance <= 0 OR margin_balance <= 0) AS invalid
  FROM bal
), f AS (
  SELECT account_id, risk_day, arg_min(wallet_balance, (received_ms, updated_at)) AS first_balance
  FROM d WHERE NOT stale AND NOT invalid GROUP BY ALL
), e AS (
  SELECT d.*, CASE WHEN first_balance IS NULL THEN 94000.0 ELSE greatest(0.97 * first_balance, 94000.0) END
    AS effective_floor
  FROM d LEFT JOIN f USING (account_id, risk_day)
), c AS (
  SELECT *, CAST(coalesce(NOT stale AND NOT invalid AND margin_balance <= effective_floor, false) AS INTEGER) AS cand FROM e
), h AS (
  SELECT *, sum(cand) OVER (PARTITION BY account_id ORDER BY received_ms, updated_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - cand > 0 AS halted FROM c
), g AS (
  SELECT *, CASE WHEN stale THEN 'stale' WHEN invalid THEN 'invalid' WHEN halted THEN 'halted'
    WHEN margin_balance <= effective_floor THEN 'breach' WHEN margin_balance <= effective_floor + 250.0 THEN 'buffer'
    ELSE 'ok' END AS reason FROM h
)
SELECT account_id, received_ms, updated_at, lag_ms, effective_floor, margin_balance, reason = 'ok' AS allowed, reason
FROM g
"""

REQUIRED_MARGIN_SQL = """
WITH r AS (SELECT DISTINCT * FROM venue_replies WHERE json_valid(payload) AND kind = 'position'),
e AS (
  SELECT account_id, received_ms, p.pos AS pos, json_extract_string(p.el, '$.symbol') AS symbol,
    TRY_CAST(json_extract_string(p.el, '$.notional') AS DOUBLE) AS notional
  FROM r, LATERAL (SELECT unnest(range(CAST(json_array_length(payload) AS BIGINT))) AS pos,
                          unnest(CAST(json_extract(payload, '$[*]') AS JSON[])) AS el) p
), first AS (
  SELECT account_id, received_ms, symbol, arg_min(notional, pos) AS notional FROM e GROUP BY ALL
)
SELECT account_id, received_ms, count(*) AS positions,
  sum(abs(notional) / CASE WHEN symbol LIKE 'BTC/%' OR symbol LIKE 'ETH/%' THEN 5.0 ELSE 2.0 END) AS required_margin
FROM first GROUP BY ALL
"""

NORMALIZE_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM venue_replies WHERE json_valid(payload) AND kind = 'order')
SELECT account_id, received_ms, TRY_CAST(json_extract_string(payload, '$.timestamp') AS BIGINT) AS ts,
  json_extract_string(payload, '$.id') AS order_id, json_extract_string(payload, '$.clientOrderId') AS client_order_id,
  json_extract_string(payload, '$.symbol') AS symbol, 'swap' AS mkt_type, json_extract_string(payload, '$.side') AS side,
  CASE WHEN json_extract_string(payload, '$.side') = 'buy' THEN 'long' ELSE 'short' END AS position_side,
  json_extract_string(payload, '$.type') AS order_type, json_extract_string(payload, '$.status') AS status,
  coalesce(nullif(TRY_CAST(json_extract_string(payload, '$.price') AS DOUBLE), 0),
           nullif(TRY_CAST(json_extract_string(payload, '$.average') AS DOUBLE), 0), 0) AS price,
  TRY_CAST(json_extract_string(payload, '$.amount') AS DOUBLE) AS amount,
  coalesce(nullif(TRY_CAST(json_extract_string(payload, '$.cost') AS DOUBLE), 0), 0) AS notional_usd,
  TRY_CAST(json_extract_string(payload, '$.reduceOnly') AS BOOLEAN) AS reduce_only
FROM r
"""

EQUITY_CURVE_SQL = """
WITH r AS (SELECT DISTINCT * FROM venue_replies WHERE json_valid(payload) AND kind = 'fill'),
f AS (
  SELECT account_id, json_extract_string(payload, '$.symbol') AS symbol, json_extract_string(payload, '$.id') AS fill_id,
    TRY_CAST(json_extract_string(payload, '$.timestamp') AS BIGINT) AS ts, json_extract_string(payload, '$.side') AS side,
    TRY_CAST(json_extract_string(payload, '$.price') AS DOUBLE) AS price,
    TRY_CAST(json_extract_string(payload, '$.amount') AS DOUBLE) AS amount
  FROM r
), c AS (
  SELECT *, sum(CASE WHEN side = 'buy' THEN -price * amount * 1.0005 ELSE price * amount * 0.9995 END) OVER w AS cash,
    sum(CASE WHEN side = 'buy' THEN amount ELSE -amount END) OVER w AS inventory
  FROM f WINDOW w AS (PARTITION BY account_id, symbol ORDER BY ts, fill_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), swap AS (SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, nonce, bid_prices, ask_prices FROM orderbook_swap)
SELECT account_id, c.symbol, fill_id, ts, cash, inventory,
  (SELECT arg_max_null((b.bid_prices[1] + b.ask_prices[1]) / 2, (b.timestamp, b.local_timestamp, b.nonce)) FROM swap b
    WHERE b.exchange_id = 'binance' AND b.symbol = split_part(c.symbol, ':', 1) AND b.timestamp <= c.ts) AS mid,
  cash + inventory * (SELECT arg_max_null((b.bid_prices[1] + b.ask_prices[1]) / 2, (b.timestamp, b.local_timestamp, b.nonce))
    FROM swap b WHERE b.exchange_id = 'binance' AND b.symbol = split_part(c.symbol, ':', 1) AND b.timestamp <= c.ts) AS equity
FROM c
"""

NORMALIZE_FILLS_SQL = """
WITH r AS (SELECT DISTINCT * FROM venue_replies WHERE json_valid(payload) AND kind = 'fill')
SELECT account_id, received_ms, TRY_CAST(json_extract_string(payload, '$.timestamp') AS BIGINT) AS ts,
  json_extract_string(payload, '$.id') AS fill_id, json_extract_string(payload, '$.order') AS order_id,
  json_extract_string(payload, '$.clientOrderId') AS client_order_id, json_extract_string(payload, '$.symbol') AS symbol,
  'swap' AS mkt_type, json_extract_string(payload, '$.side') AS side,
  TRY_CAST(json_extract_string(payload, '$.price') AS DOUBLE) AS price,
  TRY_CAST(json_extract_string(payload, '$.amount') AS DOUBLE) AS amount,
  TRY_CAST(json_extract_string(payload, '$.cost') AS DOUBLE) AS cost,
  TRY_CAST(json_extract_string(payload, '$.fee.cost') AS DOUBLE) AS fee_cost,
  json_extract_string(payload, '$.fee.currency') AS fee_currency, json_extract_string(payload, '$.takerOrMaker') AS liquidity
FROM r
"""
