"""Ranks, quantile values and the grid search agree with brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_dir
from tidemark.plans import research


@pytest.fixture(scope="module")
def study(spark):
    return research.study_rows(spark, data_dir("sf0.01")).cache()


def test_quantile_rank_is_average_rank_over_all_rows(spark, study):
    got = research.quantile_rank_rows(study).toPandas()
    for (ex, sym), g in got.groupby(["exchange_id", "symbol"]):
        n = len(g)
        for f in research.STUDY_FEATURES:
            expect = g[f].rank(method="average") / n
            assert np.allclose(g[f"{f}_q"].fillna(-1), expect.fillna(-1))


def test_nearest_rank_values(spark, study):
    got = research.quantile_thresholds_rows(spark, study).toPandas()
    pdf = study.toPandas()
    for r in got.itertuples():
        vals = np.sort(pdf[(pdf.exchange_id == r.exchange_id) & (pdf.symbol == r.symbol)][r.feature].dropna().to_numpy())
        x = (len(vals) - 1) * r.q
        pos = int(math.floor(x + 0.5))
        assert vals[pos] == r.value


def test_approx_values_within_one_percent(spark):
    got = research.approx_quantile_thresholds(spark, data_dir("sf0.01")).toPandas()
    pdf = research.study_rows(spark, data_dir("sf0.01")).toPandas()
    for r in got.itertuples():
        vals = np.sort(pdf[(pdf.exchange_id == r.exchange_id) & (pdf.symbol == r.symbol)][r.feature].dropna().to_numpy())
        n = len(vals)
        target = int(math.floor((n - 1) * r.q + 0.5))
        positions = np.flatnonzero(vals == r.value)
        assert len(positions) and np.min(np.abs(positions - target)) <= 0.01 * n


def test_approx_values_follow_one_rule_at_every_size(spark):
    rng = np.random.default_rng(3)
    sizes = {"A": 1, "B": 50, "C": 100, "D": 5000}
    feature = next(iter(research.GRIDS))
    values = {s: np.sort(rng.normal(size=n)) for s, n in sizes.items()}
    rows = [("x", s, feature, float(v)) for s, vs in values.items() for v in vs]
    got = research.approx_thresholds_rows(spark.createDataFrame(rows, "exchange_id string, symbol string, feature string, value double")).collect()
    assert len(got) == len(sizes) * len(research.GRIDS[feature])
    for r in got:
        n = sizes[r.symbol]
        off = abs(int(np.searchsorted(values[r.symbol], r.value)) - math.floor((n - 1) * r.q + 0.5))
        assert off <= (0 if n < 1000 else 0.01 * n)


def test_grid_search_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 300
    rows = {"exchange_id": ["x"] * n, "symbol": ["A/B"] * n, "timestamp": np.arange(n), "local_timestamp": np.arange(n),
            "nonce": np.zeros(n, dtype=int)}
    for f in research.STUDY_FEATURES:
        q = rng.uniform(0.85, 1.0, n)
        q[rng.uniform(size=n) < 0.05] = np.nan
        rows[f"{f}_q"] = q
    for h in research.HORIZONS:
        r = rng.normal(size=n)
        r[rng.uniform(size=n) < 0.1] = np.nan
        rows[f"fwd_{h}s"] = r
    pdf = pd.DataFrame(rows)
    got = research.threshold_search_rows(spark.createDataFrame(pdf), min_count=20).toPandas()
    feats = research.STUDY_FEATURES
    expect = {}
    for combo in itertools.product(*[research.GRIDS[f] for f in feats]):
        mask = np.ones(n, dtype=bool)
        for f, t in zip(feats, combo):
            mask &= np.nan_to_num(pdf[f"{f}_q"].to_numpy(), nan=-1) > t
        c = int(mask.sum())
        if c < 20:
            continue
        for h in research.HORIZONS:
            v = pdf.loc[mask, f"fwd_{h}s"].dropna()
            expect[(h,) + combo] = (c, v.mean(), v.median(), v.std(ddof=1))
    assert len(got) == len(expect)
    for r in got.itertuples():
        key = (r.horizon_s,) + tuple(getattr(r, f"{f}_q") for f in feats)
        c, mean, med, sd = expect[key]
        assert r.count == c and math.isclose(r.avg, mean) and math.isclose(r.median, med) and math.isclose(r.std, sd)
        assert math.isclose(r.score, mean * math.sqrt(c))
