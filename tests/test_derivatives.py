"""Funding and liquidation summaries agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from tidemark.plans import derivatives, derivatives_sql


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_summaries(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    assert_same(derivatives.funding_changes(spark, root), con, derivatives_sql.FUNDING_CHANGES_SQL)
    assert_same(derivatives.liquidation_flow(spark, root), con, derivatives_sql.LIQUIDATION_FLOW_SQL)
