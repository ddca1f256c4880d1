"""Training rows and volatility cut-offs against plain Python over the feature rows."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import features, taker
from tidemark.sources.recordings import DenseRecordings


def by_series(rows):
    held = {}
    for r in sorted(rows, key=lambda r: (r.exchange_id, r.symbol, r.timestamp, r.local_timestamp, r.nonce)):
        held.setdefault((r.exchange_id, r.symbol), []).append(r)
    return held


def brute_outcomes(rows):
    last, out = None, {}
    for i, e in enumerate(rows):
        if last is not None and e.timestamp < last + 60_000:
            continue
        last, t = e.timestamp, e.timestamp
        path = [r for r in rows[i + 1 :] if r.timestamp <= t + 900_000]
        if rows[-1].timestamp < t + 900_000 or not path:
            continue
        net = [(r.best_bid / e.best_ask - 1) * 1e4 - 8 for r in path]
        m = e.mid_price_swap
        past = [m] + [r.mid_price_swap for r in rows[:i] if r.timestamp >= t - 300_000]
        soon = [m] + [r.mid_price_swap for r in path if r.timestamp <= t + 300_000]
        up, down = (max(soon) / m - 1) * 1e4, (m / min(soon) - 1) * 1e4
        label = "safe_profit" if max(net) >= 8 and min(net) > -16 else "no_profit" if max(net) < 0 else "neutral"
        out[e.exchange_id, e.symbol, e.nonce] = (
            max(net), (path[net.index(max(net))].timestamp - t) / 60_000, min(net), (path[net.index(min(net))].timestamp - t) / 60_000,
            net[-1], path[-1].timestamp, (max(past) - min(past)) / m * 1e4, max(up, down), up, down, int(max(up, down) >= 12), label)
    return out


def test_outcomes_equal_plain_python(spark):
    folder = data_dir("sf0.01")
    complete = taker.taker_features(spark, DenseRecordings(folder)).dropna()
    got = {(r.exchange_id, r.symbol, r.nonce): r for r in taker.training_set(spark, folder).collect()}
    wanted = {k: v for rows in by_series(complete.collect()).values() for k, v in brute_outcomes(rows).items()}
    assert got.keys() == wanted.keys()
    for key, values in wanted.items():
        for name, value in zip(taker.OUTCOMES, values, strict=True):
            own = got[key][name]
            assert math.isclose(own, value, rel_tol=1e-7, abs_tol=1e-7) if isinstance(value, float) else own == value, name
        assert None not in got[key]


def test_cutoffs_are_nearest_ranks(spark):
    folder = data_dir("sf0.01")
    regimes = by_series(features.volatility_regime(spark, DenseRecordings(folder)).dropna().collect())
    got = {(r.exchange_id, r.symbol): r[2:] for r in features.volatility_cutoffs(spark, folder).collect()}

    def at(values, level):
        return sorted(values)[math.floor((len(values) - 1) * level + 0.5)]

    assert got == {k: (len(v), at([r.cv for r in v], 0.1), at([r.cv for r in v], 0.9), at([r.cv_z for r in v], 0.9)) for k, v in regimes.items()}


def feature_row(series, second, bid, nonce=0):
    return ("binance", series, second * 1000, second * 1000 + 5, nonce, bid, bid + 0.1, bid + 0.05)


COLUMNS = "exchange_id string, symbol string, timestamp long, local_timestamp long, nonce long, best_bid double, best_ask double, mid_price_swap double"


def test_outcomes_across_blocks_and_equal_times(spark):
    """Made-up prices around a full hour, with several rows at one time."""
    rows = [feature_row(s, 3000 + 7 * (i // 2), 100 + (i * i * 37 % 101) / 50, i) for s in ("A/USDT", "B/USDT") for i in range(600)]
    rows = [r for r in rows if r[1] == "A/USDT" or r[2] < 4_500_000]  # the second series ends earlier
    df = spark.createDataFrame(rows, COLUMNS)
    wanted = {k: v for held in by_series(df.collect()).values() for k, v in brute_outcomes(held).items()}
    entries = df.where(F.concat_ws(" ", "symbol", "nonce").isin([f"{s} {n}" for _, s, n in wanted]))
    got = {(r.exchange_id, r.symbol, r.nonce): r for r in taker.outcomes(entries, df).collect()}
    assert len(wanted) > 20 and got.keys() == wanted.keys()
    for key, values in wanted.items():
        assert [got[key][c] for c in taker.OUTCOMES] == [pytest.approx(v) if isinstance(v, float) else v for v in values]


def test_outcomes_build_no_pairs(spark):
    """Entries and rows aren't joined: an hour of entries would repeat each row once for every entry near it."""
    df = spark.createDataFrame([feature_row("A/USDT", 3600 + i, 100.0 + i % 7, i) for i in range(1500)], COLUMNS)
    plan = taker.outcomes(df, df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # with the ends of the series
    assert taker.outcomes(df, df).count() == 600
