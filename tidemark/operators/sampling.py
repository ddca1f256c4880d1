"""Sequential selection ("keep a row, skip until its release time") in parallel.

Each row has a time and a release time.  Walking a series in order, the
first row is kept; after a kept row, the next kept row is the first later
row whose time reaches the kept row's release time (time + gap for
sampling; exit time + cooldown for non-overlapping trades).  The rule
depends on the last kept row, so it is not a fixed grid.

The walk is exact without sending a series to one task:

1. Per (series, time slice), in parallel: for every row that can be the
   first one reached in the slice, the release time the slice hands on if
   the walk enters there.  A walk enters below the largest release of the
   earlier slices, so only the rows before that bound are entry candidates;
   the summary is bounded by the rows inside one gap or one holding time.
2. Per series, over the small table of summaries: the entry threshold of
   each slice, slice after slice.
3. Per (series, slice), in parallel: the kept rows from that threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.series import SLICE_MS

_MAX = int(np.iinfo(np.int64).max)
_MIN = int(np.iinfo(np.int64).min)


def _chain_helpers():
    """The chain arithmetic, built inside a function so that the task
    functions carry it with them and executors need no package import."""

    def next_kept(t: np.ndarray, r: np.ndarray) -> np.ndarray:
        """Index of the next kept row after each row, ``len(t)`` when none."""
        nxt = np.searchsorted(t, r, side="left")
        return np.maximum(nxt, np.arange(1, len(t) + 1))

    def exit_release(nxt: np.ndarray, r: np.ndarray) -> np.ndarray:
        """Release time of the last kept row of the chain starting at each row."""
        m = len(r)
        out = np.empty(m, dtype=np.int64)
        for k in range(m - 1, -1, -1):
            j = nxt[k]
            out[k] = out[j] if j < m else r[k]
        return out

    return next_kept, exit_release


def select_sequential(df: DataFrame, keys: Sequence[str], order: Sequence[str], release: str,
                      time_col: str = "timestamp", slice_ms: int = SLICE_MS) -> DataFrame:
    """Rows of ``df`` kept by the sequential rule; a null ``release`` never releases.

    ``order`` must start with ``time_col``; rows must be unique in
    ``keys + order``.
    """
    keys, order = list(keys), list(order)
    if order[0] != time_col:
        raise ValueError("order must start with the time column")
    narrow = df.select(*keys, *order, F.coalesce(F.col(release), F.lit(_MAX)).alias("_rel")).withColumn(
        "_slice", F.floor(F.col(time_col) / F.lit(slice_ms)).cast("long"))

    per_slice = narrow.groupBy(*keys, "_slice").agg(
        F.max(F.when(F.col("_rel") < _MAX, F.col("_rel"))).alias("_mx"))
    bound = per_slice.select(*keys, "_slice", F.max("_mx").over(
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_bound"))
    with_bound = narrow.join(bound, keys + ["_slice"])

    _next_kept, _exit_release = _chain_helpers()
    lowest, highest = _MIN, _MAX
    types = {f.name: f.dataType.simpleString() for f in narrow.schema.fields}
    key_ddl = ", ".join(f"{k} {types[k]}" for k in keys)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        t = pdf[time_col].to_numpy(np.int64)
        r = pdf["_rel"].to_numpy(np.int64)
        b = pdf["_bound"].iloc[0]
        exit_rel = _exit_release(_next_kept(t, r), r)
        prev_t = np.r_[lowest, t[:-1]]
        first_of_time = np.r_[True, t[1:] != t[:-1]]
        reachable = prev_t < (int(b) if pd.notna(b) else lowest)
        reachable[0] = True
        cand = np.flatnonzero(first_of_time & reachable)
        res = pd.DataFrame({"_lo": prev_t[cand], "_hi": t[cand], "_exit": exit_rel[cand]})
        for k in keys:
            res[k] = pdf[k].iloc[0]
        res["_slice"] = pdf["_slice"].iloc[0]
        return res[keys + ["_slice", "_lo", "_hi", "_exit"]]

    steps = with_bound.groupBy(*keys, "_slice").applyInPandas(
        summarise, f"{key_ddl}, _slice long, _lo long, _hi long, _exit long")

    def resolve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_slice", "_hi"], kind="mergesort")
        theta = lowest + 1
        slices, thetas = [], []
        for s, g in pdf.groupby("_slice", sort=True):
            slices.append(s)
            thetas.append(theta)
            lo, hi, ex = g["_lo"].to_numpy(), g["_hi"].to_numpy(), g["_exit"].to_numpy()
            hit = np.flatnonzero((lo < theta) & (theta <= hi))
            if len(hit):
                theta = int(ex[hit[0]])
        res = pd.DataFrame({"_slice": slices, "_theta": thetas})
        for k in keys:
            res[k] = pdf[k].iloc[0]
        return res[keys + ["_slice", "_theta"]]

    entries = steps.groupBy(*keys).applyInPandas(resolve, f"{key_ddl}, _slice long, _theta long")

    order_ddl = ", ".join(f"{c} {types[c]}" for c in order)

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        t = pdf[time_col].to_numpy(np.int64)
        r = pdf["_rel"].to_numpy(np.int64)
        theta = int(pdf["_theta"].iloc[0])
        nxt = _next_kept(t, r)
        kept = []
        k = int(np.searchsorted(t, theta, side="left")) if theta < highest else len(t)
        while k < len(t):
            kept.append(k)
            k = int(nxt[k])
        return pdf.loc[kept, keys + order]

    chosen = narrow.join(entries, keys + ["_slice"]).groupBy(*keys, "_slice").applyInPandas(
        emit, f"{key_ddl}, {order_ddl}")
    return df.join(chosen, keys + order, "left_semi")
