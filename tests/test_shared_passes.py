"""Joins and bars pass over their inputs once, with the results of plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemark.operators.asof import Side, asof_join
from tidemark.operators.bars import book_ofi_bars
from tidemark.plans import taker
from tidemark.sources.tables import SCHEMAS

LENGTHS = (2_000, 3_000, 10_000)


def random_books(n: int) -> list[tuple]:
    """Rows of stored swap books, made up for the test."""
    rng, t, out = random.Random(5), 1_700_000_000_000, []
    for i in range(n):
        t += rng.choice([0, 1, 400, 1_000, 2_500])
        bid = 100.0 + rng.randrange(3)
        out.append(("binance", "BTC/USDT", "swap", [bid, bid - 1], [float(rng.randrange(1, 9)), 1.0], [bid + 1, bid + 2],
                    [float(rng.randrange(1, 9)), 1.0], i, t, t + 5))
    return out


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_ofi_bars_of_all_lengths_from_one_shuffle(spark):
    rows = random_books(400)
    bars = book_ofi_bars(spark.createDataFrame(rows, SCHEMAS["orderbook_swap"]), LENGTHS)
    want: dict[tuple, list] = {}
    for length in LENGTHS:
        before = None
        for r in sorted(rows, key=lambda r: (r[8], r[9], r[7])):
            end = -(-r[8] // length) * length
            bid, bought, ask, asked = r[3][0], r[4][0], r[5][0], r[6][0]
            term = 0.0
            if before and before[0] == end:
                _, old_bid, old_bought, old_ask, old_asked = before
                term = bought if bid > old_bid else -old_bought if bid < old_bid else bought - old_bought
                term += -asked if ask < old_ask else old_asked if ask > old_ask else old_asked - asked
            total = want.setdefault((length, end), [0.0, 0])
            total[0], total[1] = total[0] + term, total[1] + 1
            before = (end, bid, bought, ask, asked)
    assert {(r.bar_ms, r.bar_end): [r.ofi, r.books] for r in bars.collect()} == want
    plan = plan_of(bars)
    assert plan.index("Generate") < plan.index("Window")  # copies for each length are made after the books' shuffle


def test_asof_join_shuffles_its_rows_once(spark):
    left = spark.createDataFrame([("x", "y", t, t) for t in (5, 50, 500)], "exchange_id string, symbol string, timestamp long, own long")
    right = spark.createDataFrame([("x", "y", 7, 1), ("x", "y", 7, 2), ("x", "y", 60, 3)],
                                  "exchange_id string, symbol string, timestamp long, v long")
    joined = asof_join(left, [Side(right, "_r", ["v"], tie=["v"])], slice_ms=10)
    assert sorted((r.own, r._r and r._r.v) for r in joined.collect()) == [(5, None), (50, 2), (500, 3)]
    assert plan_of(joined).count("Window [") == 2  # over the rows, and over one row for each slice


def test_taker_features_read_each_book_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def noted(nonce):
        seen.add(1)
        return nonce

    class Books:
        def read(self, spark, name):
            stored = spark.createDataFrame(random_books(50) if name == "orderbook_swap" else [], SCHEMAS[name])
            return stored.withColumn("nonce", noted("nonce")) if name == "orderbook_swap" else stored

    assert len(taker.taker_features(spark, Books()).collect()) == 50
    assert seen.value == 50


def test_earlier_values_from_the_rows_themselves(spark):
    """Lookups into the own past cross slices and long gaps."""
    rng, t, rows = random.Random(3), 0, []
    for i in range(300):
        t += rng.choice([0, 0, 300, 1_500, 4_000, 60_000 if i % 50 == 49 else 10])
        rows.append(("binance", "BTC/USDT", t, rng.randrange(5), i, None if i % 17 == 0 else float(i)))
    left = spark.createDataFrame(rows, "exchange_id string, symbol string, timestamp long, local_timestamp long, nonce long, mid double")
    lags = {"near": 1_000, "far": 7_000}
    joined = asof_join(left, [], slice_ms=10_000, earlier={name: ("mid", ms) for name, ms in lags.items()}, order=["local_timestamp", "nonce"])
    got = {r.nonce: (r.near, r.far) for r in joined.collect()}
    ordered = sorted(rows, key=lambda r: r[2:5])

    def before(at, ms):
        return next((r[5] for r in reversed(ordered) if r[2] <= at - ms), None)

    assert got == {r[4]: tuple(before(r[2], ms) for ms in lags.values()) for r in rows}
