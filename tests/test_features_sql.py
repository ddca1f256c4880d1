"""Feature jobs agree with their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from tidemark.plans import features, features_sql

CASES = [
    ("trade_flow_bars", features_sql.TRADE_FLOW_BARS_SQL),
    ("ofi_bars", features_sql.OFI_BARS_SQL),
    ("resample_last", features_sql.RESAMPLE_LAST_SQL),
    ("order_flow_imbalance", features_sql.ORDER_FLOW_IMBALANCE_SQL),
    ("forward_return", features_sql.FORWARD_RETURN_SQL),
    ("asof_spot_book", features_sql.ASOF_SPOT_BOOK_SQL),
    ("mark_within_tolerance", features_sql.MARK_WITHIN_TOLERANCE_SQL),
    ("trailing_returns", features_sql.TRAILING_RETURNS_SQL),
    ("trade_acceleration", features_sql.TRADE_ACCELERATION_SQL),
    ("rolling_mid_stats", features_sql.ROLLING_MID_STATS_SQL),
    ("oi_momentum", features_sql.OI_MOMENTUM_SQL),
    ("book_imbalance", features_sql.BOOK_IMBALANCE_SQL),
    ("trailing_flow", features_sql.TRAILING_FLOW_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_feature_matches_sql(spark, scale, name, sql):
    root = data_dir(scale)
    assert_same(getattr(features, name)(spark, root), duck(root), sql)


MORE = [
    ("signed_trades", "SIGNED_TRADES_SQL"),
    ("basis_premium", "BASIS_PREMIUM_SQL"),
    ("realized_volatility", "REALIZED_VOLATILITY_SQL"),
    ("volatility_regime", "VOLATILITY_REGIME_SQL"),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,const", MORE, ids=[m[0] for m in MORE])
def test_more_features_match_sql(spark, scale, name, const):
    root = data_dir(scale)
    assert_same(getattr(features, name)(spark, root), duck(root), getattr(features_sql, const), rel=1e-6)
