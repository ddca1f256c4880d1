"""Backtests against plain loops over each series."""

import math
import random
from tidemark.plans import exits



def series_of(rows):
    held = {}
    for r in sorted(rows, key=lambda r: (r.exchange_id, r.symbol, r.timestamp, r.local_timestamp, r.nonce)):
        held.setdefault((r.exchange_id, r.symbol), []).append(r)
    return held.values()


def close(a, b):
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b, strict=True))


def made_up_rows(spark, seed, columns):
    random.seed(seed)
    rows, price = [], 100.0
    for i in range(1500):
        price *= 1 + random.gauss(0, 0.0006)
        rows.append(("x", "A/B", 1000 + 100 * i, 1000 + 100 * i, i, i, price, price * 1.00001, *(f() for f in columns.values())))
    schema = "exchange_id string, symbol string, timestamp long, local_timestamp long, nonce long, idx long, bid_price_future double, ask_price_future double"
    return spark.createDataFrame(rows, schema + "".join(f", {c}" for c in columns))


def test_momentum_trades_equal_a_loop(spark):
    strong = lambda: random.choice([-1, 1, 1]) * random.choice([0.9, 0.9, 0.1])
    rows = made_up_rows(spark, 3, {"future_ofi_1s double": lambda: random.gauss(0, 40), "future_obi_l5 double": strong, "spot_ofi_2s double": lambda: random.gauss(0, 40),
                                   "spot_obi_l5 double": strong, "oi_momentum double": lambda: random.gauss(0, 1), "spread_future double": lambda: random.choice([0.001, 1.0]),
                                   "buy_impact_bps_future double": lambda: random.random()})
    books = sorted(rows.collect(), key=lambda r: r.idx)
    wanted = []
    for i, b in enumerate(books):
        sign = 1 if b.future_ofi_1s > 0 else -1
        flows = min(sign * b.future_ofi_1s - 30, sign * b.future_obi_l5 - 0.75, sign * b.spot_ofi_2s - 15, sign * b.spot_obi_l5 - 0.5)
        if flows <= 0 or (sign < 0 and b.oi_momentum <= 0) or b.spread_future / b.ask_price_future > 0.0003:
            continue
        impact, found = b.buy_impact_bps_future / 1e4, (None,) * 4
        entry = b.ask_price_future * (1 + impact) if sign > 0 else b.bid_price_future * (1 - impact)
        for n, r in enumerate(books[i + 1 :], 1):
            out = r.bid_price_future if sign > 0 else r.ask_price_future
            gain = out / entry - 1 if sign > 0 else 1 - out / entry
            reason = ("stop_loss" if gain <= -0.0015 else "take_profit" if gain >= 0.004
                      else "momentum_lost" if n >= 30 and gain >= 0.0008 and sign * r.future_ofi_1s < -25 else None)
            if reason:
                found = (r.timestamp, out, gain - 0.0006, reason)
                break
        wanted.append((*b[:5], "long" if sign > 0 else "short", entry, *found))
    got = sorted(tuple(r) for r in exits.momentum_trades(rows).collect())
    assert len(got) == len(wanted) and all(map(close, got, sorted(wanted)))
    assert {r[-1] for r in got} >= {"stop_loss", "take_profit", "momentum_lost"} and {r[5] for r in got} == {"long", "short"}


def test_dollar_trades_equal_a_loop(spark):
    rows = made_up_rows(spark, 4, {"future_ofi_1s double": lambda: random.gauss(0, 30), "taker_alpha double": lambda: 60.0 - 30 * (random.random() < 0.003),
                                   "long_entry boolean": lambda: random.random() < 0.03, "short_entry boolean": lambda: random.random() < 0.05})
    rows = rows.withColumns({c: rows[c] * 500 for c in ("bid_price_future", "ask_price_future")})
    books = sorted(rows.collect(), key=lambda r: r.idx)
    wanted = []
    for i, b in enumerate(books):
        if not (b.long_entry or b.short_entry):
            continue
        sign = 1 if b.long_entry else -1
        entry = b.ask_price_future if sign > 0 else b.bid_price_future
        target, found = 100.0 if sign > 0 else min(30 + 2 * abs(b.future_ofi_1s), 250), (None,) * 5
        for r in books[i + 1 :]:
            out = r.bid_price_future if sign > 0 else r.ask_price_future
            gross = sign * (out - entry) * 0.1
            reason = "take_profit" if gross >= target else "stop_loss" if gross <= -25 else "signal_faded" if sign > 0 and r.taker_alpha < 40 else None
            if reason:
                found = (r.timestamp, out, gross, gross - (out + entry) * 0.1 * 0.0005, reason)
                break
        wanted.append((*b[:5], "long" if sign > 0 else "short", entry, target, *found))
    got = sorted(tuple(r) for r in exits.dollar_trades(rows).collect())
    assert len(got) == len(wanted) and all(map(close, got, sorted(wanted)))
    assert {r[-1] for r in got} >= {"stop_loss", "take_profit", "signal_faded"}
