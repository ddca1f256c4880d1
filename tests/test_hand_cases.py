"""Small hand-built cases with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators.bars import book_ofi_bars
from tidemark.plans.features import trailing_flow_cols

BOOK_DDL = ("exchange_id string, symbol string, mkt_type string, timestamp long, local_timestamp long, nonce long, "
            "bid_prices array<double>, bid_volumes array<double>, ask_prices array<double>, ask_volumes array<double>")
#: Made-up books a quarter of a second apart: best bid, bid size, best ask, ask size.
TICKS = [(100, 3, 101, 4), (100, 5, 101, 4), (100, 5, 102, 7), (99, 6, 101, 2),
         (101, 8, 102, 2), (101, 8, 102, 9), (101, 1, 102, 9), (101, 1, 103, 5), (100, 2, 103, 5)]
#: Order-flow change of each book against the one before, worked out by hand.
STEPS = [None, 2, 4, -7, 10, -7, -7, 9, -1]


def tick_books(spark):
    rows = [("x", "BTC/USDT", "swap", 250 * (i + 1), 250 * (i + 1), i, [float(b)], [float(bv)], [float(a)], [float(av)])
            for i, (b, bv, a, av) in enumerate(TICKS)]
    return spark.createDataFrame(rows, BOOK_DDL)


def test_ofi_bars_restart_inside_each_bar(spark):
    out = {(r.bar_ms, r.bar_end): r.ofi for r in book_ofi_bars(tick_books(spark), (1000, 10000)).collect()}
    assert out[(1000, 1000)] == -1 and out[(1000, 2000)] == -5 and out[(1000, 3000)] == 0
    assert out[(10000, 10000)] == sum(STEPS[1:]) == 3


def test_trailing_ofi_one_second_at_last_tick(spark):
    trade = spark.createDataFrame([("x", "BTC/USDT", "swap", "1", 100, "buy", 1.0, 1.0, 100)],
                                  "exchange_id string, symbol string, mkt_type string, trade_id string, timestamp long, "
                                  "side string, price double, amount double, local_timestamp long")
    out = trailing_flow_cols(tick_books(spark), trade).where(F.col("timestamp") == 2250).collect()[0]
    assert out.ofi_1s == sum(STEPS[5:]) == -6


def test_equity_floor_example(spark):
    from tidemark.plans.accounts import _with_floors

    snap = spark.createDataFrame([("a", 1772411400000, 1772411400000, 105000.0, 105000.0)],
                                 "account_id string, received_ms long, updated_at long, wallet_balance double, "
                                 "margin_balance double")
    row = _with_floors(snap, F.col("wallet_balance").isNotNull()).collect()[0]
    assert math.isclose(row.daily_floor, 101850.0) and row.effective_floor == row.daily_floor


@pytest.mark.parametrize("ms,day", [(1772411399999, "2026-03-01"), (1772411400000, "2026-03-02")])
def test_risk_day_starts_at_half_past_midnight(spark, ms, day):
    from tidemark.plans.accounts import _risk_day

    snap = spark.createDataFrame([(ms,)], "received_ms long")
    assert str(snap.select(_risk_day().alias("d")).collect()[0].d) == day
