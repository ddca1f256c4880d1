"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest


def data_dir(scale: str) -> str:
    """Folder of one scale of the stored tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_session

    ckpt = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    return build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=ckpt)


def duck(root: str):
    """A DuckDB connection with every stored table of ``root`` as a view."""
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def assert_same(spark_df, con, sql: str, digits: int = 6, rel: float = 1e-7):
    """The Spark frame and the SQL result hold the same rows (floats compared closely)."""
    cols = spark_df.columns
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    exp_rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    exp = [tuple(r) for r in exp_rel.fetchall()]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"

    def key(r):
        return tuple((x is None, str(_norm(x, 3)) if isinstance(x, float) else str(x)) for x in r)

    got.sort(key=key)
    exp.sort(key=key)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                    continue
                if math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (c, g, e)
                    continue
                assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -digits), (c, g, e)
            else:
                assert _norm(a, digits) == _norm(b, digits), (c, g, e)
