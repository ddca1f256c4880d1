"""Reference SQL (DuckDB dialect) stating what the journal jobs return."""

_RECORDS = r"""
records AS (
  SELECT log_file, line_no, kind, TRY_CAST(json_extract_string(record, '$.ts') AS BIGINT) AS ts,
         json_extract_string(record, '$.symbol') AS symbol, record
  FROM (
    SELECT log_file, line_no,
      CASE regexp_extract(line, '\[(FEATURE|TRADE_OPEN|TRADE_CLOSE)\][^{]*(\{.*\})', 1)
        WHEN 'FEATURE' THEN 'feature' WHEN 'TRADE_OPEN' THEN 'open' WHEN 'TRADE_CLOSE' THEN 'close' END AS kind,
      regexp_extract(line, '\[(FEATURE|TRADE_OPEN|TRADE_CLOSE)\][^{]*(\{.*\})', 2) AS record
    FROM executor_log)
  WHERE kind IS NOT NULL AND json_valid(record) AND TRY_CAST(json_extract_string(record, '$.ts') AS BIGINT) IS NOT NULL
), closes AS (
  SELECT log_file, line_no, symbol, ts, json_extract_string(record, '$.reason') AS reason,
         TRY_CAST(json_extract_string(record, '$.pnl_usd') AS DOUBLE) AS pnl_usd,
         TRY_CAST(json_extract_string(record, '$.pnl_bps') AS DOUBLE) AS pnl_bps
  FROM records WHERE kind = 'close'
)"""

READ_JOURNAL_SQL = f"WITH {_RECORDS} SELECT * FROM records"

DAILY_RISK_SQL = f"""
WITH {_RECORDS}
SELECT log_file, line_no, symbol, CAST(make_timestamp(ts * 1000) AS DATE) AS day, ts,
  sum(coalesce(pnl_usd, 0)) OVER w AS daily_pnl_usd,
  count(*) FILTER (WHERE reason = 'stop_loss') OVER w AS stops_today,
  ts + 3000 AS cooldown_until
FROM closes
WINDOW w AS (PARTITION BY symbol, CAST(make_timestamp(ts * 1000) AS DATE) ORDER BY ts, log_file, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATEST_CLOSES_SQL = f"""
WITH {_RECORDS}, r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, log_file DESC, line_no DESC) AS recency
  FROM closes)
SELECT log_file, line_no, symbol, CAST(recency AS INTEGER) AS recency, ts, reason, pnl_usd, pnl_bps
FROM r WHERE recency <= 10
"""

PAPER_TRADE_PNL_SQL = f"""
WITH {_RECORDS}, oc AS (
  SELECT *, lead(kind) OVER w AS nk, lead(line_no) OVER w AS nl, lead(ts) OVER w AS nts, lead(record) OVER w AS nr
  FROM records WHERE kind IN ('open', 'close')
  WINDOW w AS (PARTITION BY log_file, symbol ORDER BY line_no)
), p AS (
  SELECT log_file, line_no AS open_line_no, nl AS close_line_no, symbol, ts AS entry_ts, nts AS exit_ts,
    TRY_CAST(json_extract_string(record, '$.price') AS DOUBLE) AS entry_price,
    TRY_CAST(json_extract_string(nr, '$.exit_price') AS DOUBLE) AS exit_price,
    TRY_CAST(json_extract_string(record, '$.notional_usd') AS DOUBLE) AS notional
  FROM oc WHERE kind = 'open' AND nk = 'close'
)
SELECT log_file, open_line_no, close_line_no, symbol, entry_ts, exit_ts, entry_price, exit_price,
  notional / entry_price AS qty,
  (exit_price - entry_price) * (notional / entry_price) - 0.0005 * notional
    - 0.0005 * exit_price * (notional / entry_price) - 0.0006 * notional AS pnl_usd,
  ((exit_price - entry_price) * (notional / entry_price) - 0.0005 * notional
    - 0.0005 * exit_price * (notional / entry_price) - 0.0006 * notional) / notional * 1e4 AS pnl_bps
FROM p
"""

JOURNAL_TRADE_REPORT_SQL = f"""
WITH {_RECORDS}, o AS (
  SELECT symbol, count(*) FILTER (WHERE kind = 'open') AS opens FROM records
  WHERE kind IN ('open', 'close') GROUP BY symbol
), c AS (
  SELECT symbol, count(*) AS closes, count(*) FILTER (WHERE pnl_usd > 0) AS wins, sum(pnl_usd) AS total_pnl_usd,
    avg(pnl_usd) AS avg_pnl_usd, sum(pnl_bps) AS sum_pnl_bps, avg(pnl_bps) AS avg_pnl_bps,
    max(pnl_bps) AS best_bps, min(pnl_bps) AS worst_bps
  FROM closes GROUP BY symbol
)
SELECT o.symbol, opens, coalesce(closes, 0) AS closes, coalesce(wins, 0) AS wins,
  CAST(wins AS DOUBLE) / closes AS win_rate, total_pnl_usd, avg_pnl_usd, sum_pnl_bps, avg_pnl_bps, best_bps, worst_bps
FROM o LEFT JOIN c USING (symbol)
"""

PERFORMANCE_STATS_SQL = f"""
WITH {_RECORDS}, e AS (
  SELECT symbol, ts, log_file, line_no, coalesce(pnl_usd, 0) AS pnl,
    100000 + sum(coalesce(pnl_usd, 0)) OVER w AS eq
  FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY ts, log_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), p AS (
  SELECT *, eq / (eq - pnl) - 1 AS r,
    greatest(100000, max(eq) OVER (PARTITION BY symbol ORDER BY ts, log_file, line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak
  FROM e
), g AS (
  SELECT symbol, count(*) AS steps, avg(r) AS m, stddev_pop(r) AS sd, stddev_pop(r) FILTER (WHERE r < 0) AS neg,
    max((peak - eq) / peak) AS max_drawdown
  FROM p GROUP BY symbol
)
SELECT symbol, steps, m / sd * sqrt(525600) AS sharpe,
  CASE WHEN coalesce(neg, 1e-8) <> 0 THEN m / coalesce(neg, 1e-8) * sqrt(525600) END AS sortino, max_drawdown
FROM g WHERE steps >= 2 AND sd <> 0
"""
