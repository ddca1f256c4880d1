"""Right-closed tumbling bars over trades and books.

A time ``t`` falls in the bar ``(T - bar_ms, T]`` labelled by its end ``T``,
the smallest multiple of ``bar_ms`` at or above ``t``.  Spark's ``window()``
is left-closed, so bars are formed by grouping on the computed end instead.
Several bar lengths are formed in one pass by exploding the list of lengths
before a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.book import level, ofi_term, right_closed_end, trade_sign
from tidemark.operators.series import BOOK_ORDER

BAR_LENGTHS_MS = (1000, 2000, 10000, 30000, 60000, 120000)


def trade_bars(trades: DataFrame, bar_lengths: Sequence[int] = BAR_LENGTHS_MS,
               keys: Sequence[str] = ("exchange_id", "mkt_type", "symbol")) -> DataFrame:
    """Turnover, signed turnover, signed amount and count per non-empty bar."""
    keys = list(keys)
    t = trades.select(
        *keys, "timestamp",
        (F.col("price") * F.col("amount")).alias("_to"),
        trade_sign().alias("_sg"), "amount",
        F.explode(F.array(*[F.lit(int(b)).cast("long") for b in bar_lengths])).alias("bar_ms"),
    )
    return (
        t.withColumn("bar_end", right_closed_end("timestamp", F.col("bar_ms")))
        .groupBy(*keys, "bar_ms", "bar_end")
        .agg(
            F.sum("_to").alias("turnover"),
            F.sum(F.col("_sg") * F.col("_to")).alias("signed_turnover"),
            F.sum(F.col("_sg") * F.col("amount")).alias("signed_amount"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def book_ofi_bars(books: DataFrame, bar_lengths: Sequence[int] = BAR_LENGTHS_MS,
                  keys: Sequence[str] = ("exchange_id", "mkt_type", "symbol")) -> DataFrame:
    """Sum of level-one OFI terms within each bar; the lag restarts per bar.

    All lengths are formed inside blocks that hold whole bars of each, so books
    are shuffled once, whatever the number of lengths, and a block bounds every
    partition.
    """
    keys = list(keys)
    ends = {int(x): f"_end{int(x)}" for x in bar_lengths}
    b = books.select(
        *keys, *BOOK_ORDER,
        level("bid_prices").alias("_bp"), level("bid_volumes").alias("_bv"),
        level("ask_prices").alias("_ap"), level("ask_volumes").alias("_av"),
        right_closed_end("timestamp", F.lit(lcm(*ends))).alias("_block"),
        *[right_closed_end("timestamp", F.lit(x)).alias(end) for x, end in ends.items()],
    )
    w = Window.partitionBy(*keys, "_block").orderBy(*BOOK_ORDER)
    top = ["_bp", "_bv", "_ap", "_av"]
    b = b.withColumn("_prev", F.lag(F.struct(*top, *ends.values())).over(w))

    def bar(length: int, end: str):
        same = F.col(f"_prev.{end}") == F.col(end)
        prev = [F.when(same, F.col(f"_prev.{c}")) for c in top]
        return F.struct(F.lit(length).cast("long").alias("bar_ms"), F.col(end).alias("bar_end"),
                        ofi_term(*[F.col(c) for c in top], *prev).alias("term"))

    return (
        b.select(*keys, "_block", F.explode(F.array(*[bar(x, end) for x, end in ends.items()])).alias("_bar"))
        .groupBy(*keys, "_block", F.col("_bar.bar_ms").alias("bar_ms"), F.col("_bar.bar_end").alias("bar_end"))
        .agg(F.coalesce(F.sum("_bar.term"), F.lit(0.0)).alias("ofi"), F.count(F.lit(1)).alias("books"))
        .drop("_block")
    )
