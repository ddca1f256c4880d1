"""The edge rule agrees with its reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, data_dir, duck
from tidemark.plans import signals, signals_sql


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_edge_signal(spark, scale):
    root = data_dir(scale)
    assert_same(signals.edge_signal(spark, root), duck(root), signals_sql.EDGE_SIGNAL_SQL)
