"""Reference SQL (DuckDB dialect) for the funding and liquidation summaries."""

FUNDING_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, funding_rate, next_funding_rate_timestamp
           FROM funding_rate_swap),
l AS (SELECT *, lag(funding_rate) OVER w AS previous_rate, lag(next_funding_rate_timestamp) OVER w AS prev_next
      FROM f WINDOW w AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, local_timestamp))
SELECT exchange_id, symbol, timestamp, local_timestamp, funding_rate, previous_rate, next_funding_rate_timestamp
FROM l WHERE previous_rate IS NULL OR funding_rate <> previous_rate OR next_funding_rate_timestamp <> prev_next
"""

LIQUIDATION_FLOW_SQL = """
WITH l AS (SELECT DISTINCT * FROM liquidations_swap)
SELECT exchange_id, symbol, lower(side) AS side, ((timestamp + 59999) // 60000) * 60000 AS bar_end,
  sum(price * amount) AS notional, sum(amount) AS amount, count(*) AS liquidations
FROM l GROUP BY ALL
"""
