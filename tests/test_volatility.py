"""Hourly bid variance against NumPy, on prices made up for the test."""

import numpy as np

from tidemark.plans.features import hourly_bid_cols


def test_quiet_hour_after_busy_hours_keeps_its_variance(spark):
    hour, rng = 3_600_000, np.random.default_rng(7)
    times = np.sort(rng.integers(0, 5 * hour, 600))
    busy = times < 2 * hour
    bids = np.where(busy, 60_000 + rng.normal(0, 5_000, 600), 60_000 + 1e-3 * (np.arange(600) % 2))
    bids[times >= 4 * hour - 60_000] = 60_000.1
    rows = [("v", "s", int(t), int(t), i, float(x)) for i, (t, x) in enumerate(zip(times, bids))]
    frame = spark.createDataFrame(rows, "exchange_id string, symbol string, timestamp long, local_timestamp long, nonce long, _bid double")
    got = {r.nonce: r for r in hourly_bid_cols(frame).collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(times):
        seen = bids[(times > t - hour) & (times <= t)]
        flat = (seen == seen[0]).all()
        assert np.isclose(got[i].bid_mean_1h, seen.mean(), rtol=1e-12)
        assert got[i].bid_var_1h == 0 if flat else np.isclose(got[i].bid_var_1h, seen.var(), rtol=1e-5)
