"""Backward as-of join: each left row takes the latest right row at or before it.

Spark 4.1 has no public as-of join, so the join is written as a union of
the left rows and every right side, one running ``last(ignorenulls)`` per
right side, evaluated per (series, time slice) in a single shuffle and sort.
A left row whose slice holds no earlier right row is seeded from the table
of each slice's latest right row (one row per slice, scanned per series),
so a match is found however old it is and no task holds a whole series.

Right rows sort before left rows at equal times, so ``t_right <= t_left``
matches, and right rows at equal times follow each side's own tie order.

Left rows can also look up their own columns at earlier times.  Such a lookup is
a frame that ends before the row, in the same shuffle and sort, so it adds no
copy of the left rows but those that reach into the next slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.series import SERIES, margin_copies, slice_col, slice_width


@dataclass
class Side:
    """One right side of an as-of join.

    ``payload`` columns are carried in a struct named ``name``, together with
    the matched time as ``matched_ts``.  ``tie`` orders right rows that share
    a time (ascending; the last one wins).  With ``tolerance`` a match older
    than that many ms becomes null.
    """

    df: DataFrame
    name: str
    payload: Sequence[str]
    time_col: str = "timestamp"
    tie: Sequence[str] = field(default_factory=list)
    tolerance: int | None = None


def _latest(rows: DataFrame, keys: Sequence[str], match: str, ties: Sequence[str], name: str) -> DataFrame:
    """The latest ``match`` of each slice."""
    return rows.groupBy(*keys, "_slice").agg(F.max_by(match, F.struct("_t", *ties)).alias(name))


def asof_join(left: DataFrame, sides: Sequence[Side], keys: Sequence[str] = SERIES,
              left_time: str = "timestamp", slice_ms: int | None = None,
              earlier: Mapping[str, tuple[str, int]] | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Left rows with one struct column per right side (null when unmatched).

    ``slice_ms`` defaults to the session's slice setting (see ``slice_width``).
    ``earlier`` maps a new column to (left column, ms): its value in the latest
    left row that is at least so many ms older, however old.  ``order`` orders
    left rows that share a time for it.
    """
    keys, earlier = list(keys), dict(earlier or {})
    reach = max([ms for _, ms in earlier.values()], default=0)
    slice_ms = max(slice_width(left, slice_ms), reach)
    n = len(sides)

    def tied(df: DataFrame, columns: Sequence[str]) -> list:
        # sides share their tie columns where the types agree, which keeps the sorted rows narrow
        return [F.col(c).alias(f"_tie{j}_{df.schema[c].dataType.typeName()}") for j, c in enumerate(columns)]

    mine = left.select("*", F.col(left_time).alias("_t"), F.lit(n).alias("_side"), *tied(left, order))
    own_ties = mine.columns[len(left.columns) + 2:]
    slices = mine.select(*keys, slice_col("_t", slice_ms).alias("_slice")).distinct()
    latest = []
    if earlier:
        own = F.struct(*sorted({c for c, _ in earlier.values()}))
        # counted in the last slice whose frames see the row, so that later slices are seeded with it
        seen = mine.select(*keys, "_t", *own_ties, own.alias("_own"), F.floor((F.col("_t") + reach) / slice_ms).alias("_slice"))
        latest.append(_latest(seen, keys, "_own", own_ties, "_pown"))
        mine = mine.select("*", F.explode(margin_copies(F.col("_t"), slice_ms, reach, 0)).alias("_copy"))
        mine = mine.select("*", F.col("_copy._part").alias("_slice"), F.col("_copy._home").alias("_home")).drop("_copy")
    else:
        mine = mine.select("*", slice_col("_t", slice_ms).alias("_slice"), F.lit(True).alias("_home"))
    u = mine
    for i, side in enumerate(sides):
        match = F.struct(*side.payload, F.col(side.time_col).alias("matched_ts"))
        right = side.df.select(*keys, F.col(side.time_col).alias("_t"), F.lit(i).alias("_side"), match.alias(f"_m{i}"),
                               slice_col(side.time_col, slice_ms).alias("_slice"), *tied(side.df, side.tie))
        latest.append(_latest(right, keys, f"_m{i}", right.columns[len(keys) + 4:], f"_p{i}"))
        u = u.unionByName(right, allowMissingColumns=True)

    all_ties = sorted(c for c in u.columns if c.startswith("_tie"))
    in_slice = Window.partitionBy(*keys, "_slice")
    w = in_slice.orderBy("_t", "_side", *all_ties)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    scanned = u.withColumns({f"_a{i}": F.last(f"_m{i}", ignorenulls=True).over(upto) for i in range(n)})
    if earlier:
        # left rows are the last of their time; one of them stands for it
        final = (F.col("_side") == n) & ~F.lead("_t").over(w).eqNullSafe(F.col("_t"))
        scanned = scanned.withColumn("_own", F.when(final, own))
        scanned = scanned.withColumns({f"_e{ms}": F.last("_own", ignorenulls=True).over(
            in_slice.orderBy("_t").rangeBetween(Window.unboundedPreceding, -ms)) for _, ms in earlier.values()})

    names = [f"_p{i}" for i in range(n)] + ["_pown"] * bool(earlier)
    for part in latest:
        slices = slices.unionByName(part, allowMissingColumns=True)
    w_prev = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.groupBy(*keys, "_slice").agg(*[F.first(p, ignorenulls=True).alias(p) for p in names]).select(
        *keys, "_slice", *[F.last(p, ignorenulls=True).over(w_prev).alias(f"_c{p}") for p in names])
    out = scanned.where((F.col("_side") == n) & F.col("_home")).join(carry, keys + ["_slice"], "left")
    found = {}
    for i, side in enumerate(sides):
        m = F.coalesce(F.col(f"_a{i}"), F.col(f"_c_p{i}"))
        if side.tolerance is not None:
            m = F.when(F.col(left_time) - m["matched_ts"] <= side.tolerance, m)
        found[side.name] = m
    for name, (column, ms) in earlier.items():
        found[name] = F.coalesce(F.col(f"_e{ms}"), F.col("_c_pown"))[column]
    return out.select(*left.columns, *[c.alias(name) for name, c in found.items()])
