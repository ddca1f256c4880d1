"""Distributed building blocks for long time series.

A market series ``(exchange_id, symbol)`` can be a large share of all rows,
so nothing here partitions by the series key alone.  Work is split by the
series key plus a slice of time or of row position:

* ``with_index`` gives every row its dense 0-based position in the series,
  from per-slice counts and a scan over the small table of slice totals.
* ``windowed`` evaluates bounded window frames exactly: each row is copied
  into the neighbouring buckets whose frames can reach it, the frames are
  computed per (series, bucket), and only home rows are kept.
* ``running`` evaluates unbounded-preceding aggregates (sums, extrema, latest
  non-null) per slice and seeds each slice from the small table of earlier
  slice totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SERIES = ["exchange_id", "symbol"]
BOOK_ORDER = ["timestamp", "local_timestamp", "nonce"]
SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

#: Default time slice for series work: large enough that a one-hour frame
#: copies few rows into the next slice, small enough to bound a task.
SLICE_MS = 6 * HOUR_MS
#: Default bucket length, in rows, for position-based frames.
BUCKET_ROWS = 100_000


#: Session setting that overrides the default time slice, in ms.  A smaller
#: slice bounds the rows one task sees for a very busy series.
SLICE_SETTING = "spark.tidemark.sliceMs"


def slice_width(df: DataFrame, slice_ms: int | None = None) -> int:
    """The time slice for ``df``: the explicit value, else the session setting, else ``SLICE_MS``."""
    if slice_ms is not None:
        return slice_ms
    configured = df.sparkSession.conf.get(SLICE_SETTING, None)
    return int(configured) if configured else SLICE_MS


def slice_col(time_col: str, slice_ms: int) -> Column:
    return F.floor(F.col(time_col) / F.lit(slice_ms)).cast("long")


def with_index(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "idx",
               time_col: str = "timestamp", slice_ms: int | None = None) -> DataFrame:
    """Add the dense 0-based position of each row within its series.

    ``order`` must start with ``time_col`` so that time slices follow the
    order.  Rows are ranked per (series, slice); slice offsets come from a
    running sum over the table of slice counts, whose size is the number of
    slices, not rows.
    """
    keys = list(keys)
    sliced = df.withColumn("_slice", slice_col(time_col, slice_width(df, slice_ms)))
    ranked = sliced.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)))
    # slice sizes from the ranked rows themselves: same partitioning, so the
    # input is shuffled once and the size table needs no second scan
    counts = ranked.groupBy(*keys, "_slice").agg(F.max("_rn").alias("_n"))
    offsets = counts.select(
        *keys, "_slice",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        ranked.join(offsets, keys + ["_slice"])
        .withColumn(name, (F.col("_off") + F.col("_rn") - 1).cast("long"))
        .drop("_off", "_rn", "_slice")
    )


def margin_copies(pos: Column, size: int, before: int, after: int) -> Column:
    """Array of (bucket, home) pairs a row at ``pos`` must be present in."""
    b = F.floor(pos / F.lit(size)).cast("long")
    reach_fwd = -(-before // size) if before > 0 else 0
    reach_back = -(-after // size) if after > 0 else 0
    items = [F.struct(b.alias("_part"), F.lit(True).alias("_home"))]
    for j in range(1, reach_fwd + 1):
        # a later bucket b+j looks back ``before`` from its first position
        items.append(F.when(pos >= (b + j) * size - before,
                            F.struct((b + j).alias("_part"), F.lit(False).alias("_home"))))
    for j in range(1, reach_back + 1):
        # an earlier bucket b-j looks ahead ``after`` from its last position
        items.append(F.when(pos <= (b - j + 1) * size - 1 + after,
                            F.struct((b - j).alias("_part"), F.lit(False).alias("_home"))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def windowed(df: DataFrame, keys: Sequence[str], pos: str, order: Sequence[str], size: int,
             before: int, after: int,
             columns: dict[str, Callable[[WindowSpec], Column]]) -> DataFrame:
    """Evaluate bounded window frames per series, split into buckets of ``pos``.

    ``pos`` is an integer column that increases with ``order`` (a dense row
    index for row frames, event time for range frames).  A frame may reach
    ``before`` units back and ``after`` units ahead of its row.  Each
    callable in ``columns`` receives ``(w, p)``: ``w`` is the window
    partitioned by series and bucket and ordered by ``order``, ``p`` the same
    partitioning without an order (for other orderings).  It returns the
    column to add; later callables may use earlier columns.
    """
    keys = list(keys)
    copies = df.select("*", F.explode(margin_copies(F.col(pos), size, before, after)).alias("_m"))
    copies = copies.select("*", F.col("_m._part").alias("_part"), F.col("_m._home").alias("_home")).drop("_m")
    p = Window.partitionBy(*keys, "_part")
    w = p.orderBy(*order)
    out = copies
    for name, fn in columns.items():
        out = out.withColumn(name, fn(w, p))
    return out.where(F.col("_home")).drop("_part", "_home")


def lag_lead(df: DataFrame, keys: Sequence[str], idx: str, columns: dict[str, tuple[str, int]],
             bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Values ``n`` rows before (negative) or after (positive) each row.

    ``columns`` maps an output name to (source column, offset).  Exact across
    bucket edges because buckets are dense in the row index.
    """
    back = max([-n for _, n in columns.values() if n < 0], default=0)
    ahead = max([n for _, n in columns.values() if n > 0], default=0)
    fns = {}
    for name, (src, n) in columns.items():
        if n < 0:
            fns[name] = (lambda w, p, s=src, k=-n: F.lag(s, k).over(w))
        else:
            fns[name] = (lambda w, p, s=src, k=n: F.lead(s, k).over(w))
    return windowed(df, keys, idx, [idx], bucket_rows, back, ahead, fns)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_expr: Column,
            aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Unbounded-preceding running aggregates per series, split into slices.

    ``aggs`` maps an output name to (kind, value column), kind one of
    ``sum``, ``max``, ``min``, ``any`` and ``last`` (latest non-null value).
    ``slice_expr`` must not decrease along ``order`` within a series.
    Each slice is computed on its own and seeded with the aggregate of all
    earlier slices, taken from a table with one row per slice.
    """
    keys = list(keys)
    base = df.withColumn("_slice", slice_expr)
    for i, (_, (_, value)) in enumerate(aggs.items()):
        base = base.withColumn(f"_v{i}", value)
    w_in = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    order_key = F.struct(*[F.col(c) for c in order])

    out = base
    for i, (name, (kind, _)) in enumerate(aggs.items()):
        v = F.col(f"_v{i}")
        if kind == "sum":
            out = out.withColumn(f"_r{i}", F.sum(v).over(w_in))
        elif kind in ("max", "any"):
            out = out.withColumn(f"_r{i}", F.max(v).over(w_in))
        elif kind == "min":
            out = out.withColumn(f"_r{i}", F.min(v).over(w_in))
        elif kind == "last":
            out = out.withColumn(f"_r{i}", F.last(v, ignorenulls=True).over(w_in))
        else:
            raise ValueError(f"unknown running aggregate {kind}")
    # each slice's total is its last running value: computed from the
    # windowed rows, which share their partitioning, so the input is read once
    totals = out.groupBy(*keys, "_slice").agg(
        *[F.max_by(F.col(f"_r{i}"), order_key).alias(f"_p{i}") for i in range(len(aggs))])
    w_prev = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i, (name, (kind, _)) in enumerate(aggs.items()):
        p = F.col(f"_p{i}")
        if kind == "sum":
            carry_cols.append(F.sum(p).over(w_prev).alias(f"_c{i}"))
        elif kind in ("max", "any"):
            carry_cols.append(F.max(p).over(w_prev).alias(f"_c{i}"))
        elif kind == "min":
            carry_cols.append(F.min(p).over(w_prev).alias(f"_c{i}"))
        else:
            carry_cols.append(F.last(p, ignorenulls=True).over(w_prev).alias(f"_c{i}"))
    carry = totals.select(*keys, "_slice", *carry_cols)

    out = out.join(carry, keys + ["_slice"])
    for i, (name, (kind, _)) in enumerate(aggs.items()):
        r, c = F.col(f"_r{i}"), F.col(f"_c{i}")
        if kind == "sum":
            expr = F.when(r.isNull() & c.isNull(), F.lit(None)).otherwise(
                F.coalesce(r, F.lit(0)) + F.coalesce(c, F.lit(0)))
        elif kind in ("max", "any"):
            expr = F.greatest(r, c)
        elif kind == "min":
            expr = F.least(r, c)
        else:
            expr = F.coalesce(r, c)
        out = out.withColumn(name, expr)
    drop = ["_slice"] + [f"_{p}{i}" for i in range(len(aggs)) for p in ("v", "r", "c")]
    return out.drop(*drop)


def range_extrema(df: DataFrame, keys: Sequence[str], time_col: str, value: str, width_ms: int, ahead: bool,
                  names: tuple[str, str] = ("_hi", "_lo")) -> DataFrame:
    """Max and min of ``value`` over rows with time in [t - width, t] (or [t, t + width] when ``ahead``).

    Time is cut into blocks of ``width``; a frame covers the part of its own
    block up to (or from) the row and the part of the neighbouring block
    from (or up to) the frame's far end.  Running extrema inside each block
    are incremental, and the neighbouring block's partial extremum is read
    with one as-of lookup, so the cost is linear in rows whatever the
    frame holds, and rows with equal times are peers.
    """
    from tidemark.operators.asof import Side, asof_join

    keys = list(keys)
    hi, lo = names
    sign = -1 if ahead else 1
    # ahead: mirror time so the forward frame becomes a backward one
    t = F.col(time_col) * sign
    base = df.withColumn("_rt", t).withColumn("_blk", F.floor(F.col("_rt") / F.lit(width_ms)).cast("long"))
    upto = Window.partitionBy(*keys, "_blk").orderBy("_rt").rangeBetween(Window.unboundedPreceding, 0)
    fromhere = Window.partitionBy(*keys, "_blk").orderBy(F.desc("_rt")).rangeBetween(Window.unboundedPreceding, 0)
    base = (base.withColumn("_pmax", F.max(value).over(upto)).withColumn("_pmin", F.min(value).over(upto))
            .withColumn("_smax", F.max(value).over(fromhere)).withColumn("_smin", F.min(value).over(fromhere)))
    # the earlier block's suffix extremes, found at its first row at or after t - width
    right = base.select(*keys, (-F.col("_rt")).alias("_neg_t"), "_blk", "_smax", "_smin")
    left = base.withColumn("_neg_start", -(F.col("_rt") - width_ms))
    j = asof_join(left, [Side(right, "_far", ["_blk", "_smax", "_smin"], time_col="_neg_t")], keys=keys,
                  left_time="_neg_start")
    far_ok = F.col("_far").isNotNull() & (F.col("_far._blk") == F.col("_blk") - 1)
    j = (j.withColumn(hi, F.when(far_ok, F.greatest("_pmax", "_far._smax")).otherwise(F.col("_pmax")))
         .withColumn(lo, F.when(far_ok, F.least("_pmin", "_far._smin")).otherwise(F.col("_pmin"))))
    return j.drop("_rt", "_blk", "_pmax", "_pmin", "_smax", "_smin", "_neg_start", "_far")
