"""The study table and its simple studies agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from tidemark.plans import backtest, research, research_sql

CASES = [(research.research_features, research_sql.RESEARCH_FEATURES_SQL),
         (research.bucket_returns, research_sql.BUCKET_RETURNS_SQL),
         (backtest.threshold_signal, research_sql.THRESHOLD_SIGNAL_SQL)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, fn, sql):
    root = data_dir(scale)
    assert_same(fn(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_imbalance_study_and_deciles(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    assert_same(research.imbalance_return_study(spark, root), con, research_sql.IMBALANCE_RETURN_STUDY_SQL)
    assert_same(research.quantile_returns(spark, root), con, research_sql.QUANTILE_RETURNS_SQL)
