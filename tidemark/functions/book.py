"""Column expressions on order books and trades.

All are built-in expressions, so they stay inside whole-stage code
generation.  Division by zero and an empty ladder give null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Batch epsilon in micro price and the whole-ask average price.
BOOK_EPS = 1e-8


def level(col: str, i: int = 0) -> Column:
    """Element ``i`` (0-based) of a ladder array, null past its end."""
    return F.get(F.col(col), i)


def best_bid() -> Column:
    return level("bid_prices")


def best_ask() -> Column:
    return level("ask_prices")


def mid() -> Column:
    """(best bid + best ask) / 2; null when a side is empty."""
    return (best_bid() + best_ask()) / 2


def spread() -> Column:
    return best_ask() - best_bid()


def micro_price(eps: float = BOOK_EPS) -> Column:
    """Volume-weighted level-one price, (bp*av + ap*bv)/(bv + av + eps)."""
    bp, bv, ap, av = level("bid_prices"), level("bid_volumes"), level("ask_prices"), level("ask_volumes")
    return F.try_divide(bp * av + ap * bv, bv + av + F.lit(eps))


def depth_sum(col: str, depth: int) -> Column:
    """Sum of the first ``depth`` elements of a ladder (all if fewer)."""
    return F.aggregate(F.slice(F.col(col), 1, depth), F.lit(0.0), lambda acc, x: acc + x)


def imbalance(depth: int, eps: float = 0.0, bids: str = "bid_volumes", asks: str = "ask_volumes") -> Column:
    """(B - A)/(B + A + eps) over the first ``depth`` volumes; null when B + A = 0."""
    b = depth_sum(bids, depth)
    a = depth_sum(asks, depth)
    den = b + a + F.lit(eps)
    return F.when(den != 0, (b - a) / den)


def ask_average_price(eps: float = BOOK_EPS) -> Column:
    """Volume-weighted average price of taking the whole visible ask side."""
    notional = F.aggregate(
        F.zip_with(F.col("ask_prices"), F.col("ask_volumes"), lambda p, v: p * v), F.lit(0.0),
        lambda acc, x: acc + x)
    volume = F.aggregate(F.col("ask_volumes"), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size("ask_prices") > 0, F.try_divide(notional, volume + F.lit(eps)))


def ofi_term(bp: Column, bv: Column, ap: Column, av: Column,
             pbp: Column, pbv: Column, pap: Column, pav: Column) -> Column:
    """Level-one order-flow imbalance of a book against the previous book."""
    bid = (F.when(bp > pbp, bv).when(bp == pbp, bv - pbv).when(bp < pbp, -pbv))
    ask = (F.when(ap < pap, -av).when(ap == pap, pav - av).when(ap > pap, pav))
    return bid + ask


def trade_sign(side: str = "side") -> Column:
    """+1 for a taker buy, -1 for anything else, null side included."""
    return F.when(F.col(side) == "buy", F.lit(1)).otherwise(F.lit(-1))


def right_closed_end(time_col: str, bar_ms) -> Column:
    """End of the right-closed bar (T - bar_ms, T] holding ``time_col``."""
    t = F.col(time_col)
    b = bar_ms if isinstance(bar_ms, Column) else F.lit(bar_ms)
    return t + F.pmod(-t, b)
