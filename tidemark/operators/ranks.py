"""Exact ranks and order statistics without sorting a group in one task.

Values are counted per distinct value, split into value ranges by an
approximate quantile sketch (one small array per group), and numbered by a
running count per range seeded with the totals of the lower ranges.  The
result is exact whatever the sketch's error; the sketch only balances the
ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.series import running

RANGE_BUCKETS = 256


def value_counts(df: DataFrame, keys: Sequence[str], value: str, buckets: int = RANGE_BUCKETS) -> DataFrame:
    """Per (keys, value) over non-null values: ``_c`` copies and ``_cum`` values <= it."""
    keys = list(keys)
    nn = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    counts = nn.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    levels = [i / buckets for i in range(1, buckets)]
    bounds = nn.groupBy(*keys).agg(F.percentile_approx("_v", levels, 1000).alias("_bounds"))
    counts = counts.join(bounds, keys).withColumn(
        "_bk", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))).drop("_bounds")
    out = running(counts, keys, ["_v"], F.col("_bk"), {"_cum": ("sum", F.col("_c"))})
    return out.drop("_bk")


def average_rank(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the 1-based ascending rank of ``value`` in its group, ties averaged; null stays null."""
    keys = list(keys)
    vc = value_counts(df, keys, value)
    vc = vc.select(*keys, F.col("_v").alias(value),
                   (F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / 2).alias(name))
    return df.join(vc, keys + [value], "left")


def values_at(df: DataFrame, keys: Sequence[str], value: str, targets: DataFrame, pos: str = "_pos") -> DataFrame:
    """For each target row (keys, ``pos``), the value at 0-based position ``pos``
    of the sorted non-null values of its group."""
    keys = list(keys)
    vc = value_counts(df, keys, value)
    j = targets.join(vc, keys)
    return j.where((F.col("_cum") - F.col("_c") <= F.col(pos)) & (F.col(pos) < F.col("_cum"))).drop(
        "_c", "_cum").withColumnRenamed("_v", "_value")


def round_half_away(x):
    return F.when(x >= 0, F.floor(x + 0.5)).otherwise(F.ceil(x - 0.5))
