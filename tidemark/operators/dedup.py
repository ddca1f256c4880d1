"""Row de-duplication that keeps a chosen row per key.

``dropDuplicates`` keeps an arbitrary row; these keep a defined one and run
as a hash aggregate, so partial aggregation collapses copies before the
shuffle even when one key carries a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRADE_KEY = ["exchange_id", "mkt_type", "symbol", "trade_id"]


def keep_min_by(df: DataFrame, keys: list[str], order) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    order_col = F.col(order) if isinstance(order, str) else order
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*rest), order_col).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )


def earliest_per_trade(df: DataFrame) -> DataFrame:
    """One stored row per trade id within a series and market: earliest receipt."""
    return keep_min_by(df, TRADE_KEY, "local_timestamp")


def dedup_trades(spark, root: str) -> DataFrame:
    """Union of spot and swap stored trades, one row per trade id, earliest received."""
    from tidemark.sources.tables import trades

    cols = ["exchange_id", "mkt_type", "symbol", "trade_id", "trade_sequence", "timestamp",
            "side", "price", "amount", "local_timestamp"]
    return trades(spark, root, "spot").select(*cols).unionByName(
        trades(spark, root, "swap").select(*cols))
