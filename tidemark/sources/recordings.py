"""Other sources of the market tables than a folder of stored tables.

Every job that takes such a folder also takes one of these: an object whose
``read(spark, name)`` returns the table of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import SCHEMAS, read_table

_LEVEL_ONE = {"bid_price", "bid_volume", "ask_price", "ask_volume"}


def as_stored(df: DataFrame, name: str) -> DataFrame:
    """The columns of stored table ``name``: level one from the ladders where missing, null for what ``df`` lacks."""
    fields = SCHEMAS[name].fields

    def column(field):
        if field.name in df.columns:
            return F.col(field.name)
        return F.get(f"{field.name}s", F.lit(0)) if field.name in _LEVEL_ONE else F.lit(None)

    return df.select(*[column(f).cast(f.dataType).alias(f.name) for f in fields])


class DenseRecordings:
    """The series recorded without a break, as the stored tables of the same kinds.

    ``two_sided`` leaves out books with an empty side.
    """

    def __init__(self, root: str, two_sided: bool = False):
        self.root, self.two_sided = root, two_sided

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        kind, market = name.rsplit("_", 1)
        if kind == "orderbook":
            books = read_table(spark, self.root, "dense_orderbook").where(F.col("mkt_type") == market)
            if self.two_sided:
                books = books.where((F.size("bid_prices") > 0) & (F.size("ask_prices") > 0))
            return as_stored(books, name)
        return as_stored(read_table(spark, self.root, "dense_trades_swap" if name == "trades_swap" else "dense_ticker_swap"), name)
