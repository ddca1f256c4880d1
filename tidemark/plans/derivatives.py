"""Funding and liquidation summaries of the perpetual market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.book import right_closed_end
from tidemark.operators.series import SERIES, lag_lead, with_index
from tidemark.sources.tables import distinct_table

FUNDING_ORDER = ["timestamp", "local_timestamp"]


def funding_changes(spark: SparkSession, root: str) -> DataFrame:
    """Funding-rate change points per series: the polls where the rate or the
    next funding time differs from the previous poll, with the previous rate.

    Polls repeat the same rate for hours; keeping change points makes the
    funding history as small as its information.
    """
    f = distinct_table(spark, root, "funding_rate_swap").select(*SERIES, *FUNDING_ORDER, "funding_rate",
                                                                 "next_funding_rate_timestamp")
    ix = with_index(f, SERIES, FUNDING_ORDER)
    ix = lag_lead(ix, SERIES, "idx", {"previous_rate": ("funding_rate", -1),
                                      "_prev_next": ("next_funding_rate_timestamp", -1)})
    changed = (F.col("previous_rate").isNull() | (F.col("funding_rate") != F.col("previous_rate"))
               | (F.col("next_funding_rate_timestamp") != F.col("_prev_next")))
    return ix.where(changed).select(*SERIES, "timestamp", "local_timestamp", "funding_rate", "previous_rate",
                                    "next_funding_rate_timestamp")


def liquidation_flow(spark: SparkSession, root: str, bar_ms: int = 60_000) -> DataFrame:
    """Liquidated notional and count per series, side and right-closed bar (one minute by default)."""
    liq = distinct_table(spark, root, "liquidations_swap").withColumn("side", F.lower("side"))
    return liq.groupBy(*SERIES, "side", right_closed_end("timestamp", bar_ms).alias("bar_end")).agg(
        F.sum(F.col("price") * F.col("amount")).alias("notional"), F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("liquidations"))
