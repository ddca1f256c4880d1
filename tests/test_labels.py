"""Sampling and path labels agree with brute force and reference SQL."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.conftest import assert_same, data_dir, duck
from tidemark.operators.sampling import select_sequential
from tidemark.plans import labels, labels_sql


def brute_thin(pdf: pd.DataFrame, gap: int) -> set:
    kept = set()
    for key, g in pdf.sort_values(["timestamp", "local_timestamp", "nonce"]).groupby(["exchange_id", "symbol"]):
        last = None
        for r in g.itertuples():
            if last is None or r.timestamp >= last + gap:
                kept.add((r.exchange_id, r.symbol, r.timestamp, r.local_timestamp, r.nonce))
                last = r.timestamp
    return kept


def test_thin_by_gap_hand_case(spark):
    rows = [("x", "A/B", t * 1000, t * 1000 + 1, 0) for t in (0, 70, 125, 130)]
    df = spark.createDataFrame(rows, "exchange_id string, symbol string, timestamp long, local_timestamp long, nonce long")
    out = labels.thin_by_gap_rows(df, 60_000).collect()
    assert sorted(r.timestamp for r in out) == [0, 70_000, 130_000]


@pytest.mark.parametrize("slice_ms", [7_000, 60_000, 3_600_000])
def test_thin_by_gap_any_slice_width(spark, slice_ms):
    times = [0, 5, 9, 10, 10, 21, 22, 35, 36, 47, 60, 61, 62, 80, 95, 96, 130]
    rows = [("x", "A/B", t * 1000, i, 0) for i, t in enumerate(times)] + \
           [("y", "A/B", t * 1500, i, 0) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "exchange_id string, symbol string, timestamp long, local_timestamp long, nonce long")
    rel = df.withColumn("_release", df.timestamp + 11_000)
    got = {tuple(r) for r in select_sequential(rel, ["exchange_id", "symbol"], ["timestamp", "local_timestamp", "nonce"],
                                                "_release", slice_ms=slice_ms).drop("_release").collect()}
    assert got == brute_thin(df.toPandas(), 11_000)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_thin_by_gap_matches_brute_force(spark, scale):
    root = data_dir(scale)
    got = {tuple(r) for r in labels.thin_by_gap(spark, root).collect()}
    pdf = duck(root).execute(
        "SELECT DISTINCT exchange_id, symbol, timestamp, local_timestamp, nonce FROM orderbook_swap "
        "WHERE len(bid_prices) > 0 AND len(ask_prices) > 0").df()
    assert got == brute_thin(pdf, 60_000)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_past_range_and_future_move(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    assert_same(labels.past_range(spark, root), con, labels_sql.PAST_RANGE_SQL)
    assert_same(labels.future_move(spark, root), con, labels_sql.FUTURE_MOVE_SQL)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_path_excursions(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    entries = labels.thin_by_gap(spark, root).toPandas()
    con.register("entries_keys", entries)
    con.execute("CREATE VIEW entries AS SELECT DISTINCT s.* FROM orderbook_swap s JOIN entries_keys k "
                "USING (exchange_id, symbol, timestamp, local_timestamp, nonce)")
    assert_same(labels.path_excursions(spark, root), con, labels_sql.PATH_EXCURSIONS_SQL)


def test_slice_setting_does_not_change_results(spark):
    from tidemark.plans import features

    root = data_dir("odd")
    base = sorted(tuple(r) for r in features.trailing_returns(spark, root).collect())
    spark.conf.set("spark.tidemark.sliceMs", str(7 * 60_000))
    try:
        narrow = sorted(tuple(r) for r in features.trailing_returns(spark, root).collect())
    finally:
        spark.conf.unset("spark.tidemark.sliceMs")
    assert base == narrow
