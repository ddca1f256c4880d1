"""Stored tables: explicit schemas and readers.

Every table is read with its declared schema, so a drifting file fails at
the scan rather than deep inside a plan.  Readers take the folder that holds
the tables; nothing here names a particular location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_AD = T.ArrayType(T.DoubleType())

_COMMON_HEAD = [("exchange_id", _S), ("symbol", _S), ("mkt_type", _S)]
_TIMES = [("timestamp", _L), ("local_timestamp", _L)]
_LADDERS = [("bid_prices", _AD), ("bid_volumes", _AD), ("ask_prices", _AD), ("ask_volumes", _AD)]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "orderbook_swap": _struct(_COMMON_HEAD + _LADDERS + [("nonce", _L)] + _TIMES),
    "orderbook_spot": _struct(
        _COMMON_HEAD
        + [("bid_price", _D), ("bid_volume", _D), ("ask_price", _D), ("ask_volume", _D)]
        + _LADDERS + [("nonce", _L)] + _TIMES
    ),
    "trades_spot": _struct(
        _COMMON_HEAD + [("trade_id", _L), ("timestamp", _L), ("side", _S), ("price", _D),
                        ("amount", _D), ("local_timestamp", _L)]
    ),
    "trades_swap": _struct(
        _COMMON_HEAD + [("trade_id", _S), ("trade_sequence", _L), ("timestamp", _L), ("side", _S),
                        ("price", _D), ("amount", _D), ("local_timestamp", _L)]
    ),
    "mark_price_swap": _struct(_COMMON_HEAD + [("mark_price", _D), ("index_price", _D)] + _TIMES),
    "open_interest_swap": _struct(
        _COMMON_HEAD + [("base_volume", _D), ("open_interest_amount", _D)] + _TIMES
    ),
    "funding_rate_swap": _struct(
        _COMMON_HEAD + [("funding_rate", _D), ("next_funding_rate_timestamp", _L)] + _TIMES
    ),
    "liquidations_swap": _struct(
        [("exchange_id", _S), ("symbol", _S), ("price", _D), ("amount", _D), ("side", _S),
         ("time_in_force", _S), ("order_status", _S)] + _TIMES
    ),
    "feed_messages": _struct([("stream_key", _S), ("entry_id", _S), ("data", _S)]),
    "archive_lines": _struct([("file_name", _S), ("line_no", _L), ("line", _S)]),
    "executor_log": _struct([("log_file", _S), ("line_no", _L), ("line", _S)]),
    "venue_replies": _struct(
        [("account_id", _S), ("kind", _S), ("received_ms", _L), ("payload", _S)]
    ),
}

SCHEMAS["dense_orderbook"] = SCHEMAS["orderbook_swap"]
SCHEMAS["dense_trades_swap"] = SCHEMAS["trades_swap"]
SCHEMAS["dense_ticker_swap"] = _struct(
    _COMMON_HEAD + [("mark_price", _D), ("index_price", _D), ("base_volume", _D), ("open_interest_amount", _D)] + _TIMES)

MARKET_TABLES = [
    "orderbook_spot", "orderbook_swap", "trades_spot", "trades_swap",
    "mark_price_swap", "open_interest_swap", "funding_rate_swap", "liquidations_swap",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def tune(spark: SparkSession) -> None:
    """Session settings the multi-way as-of plans need.

    Constraint propagation infers filters from every alias of every join
    input; over a join of a dozen feeds with forty derived columns those
    constraint sets grow combinatorially and exhaust the driver, while the
    inferred filters prune nothing here (the series keys are already equi-join
    keys).
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema (and apply ``tune``).

    ``root`` is the folder of the tables or another source of them (``tidemark.sources.recordings``).
    """
    tune(spark)
    if not isinstance(root, str):
        return root.read(spark, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def books(spark: SparkSession, root: str, market: str) -> DataFrame:
    """Distinct stored books of one market (``spot`` or ``swap``).

    A retried flush stores a book twice; exact repeats are one book.
    """
    return read_table(spark, root, f"orderbook_{market}").distinct()


def trades(spark: SparkSession, root: str, market: str) -> DataFrame:
    """Stored trades of one market with ``trade_id`` as text, one row per id.

    Per (exchange_id, mkt_type, symbol, trade_id) the row with the earliest
    receipt is kept; rows tied on it are identical copies.
    """
    from tidemark.operators.dedup import earliest_per_trade

    df = read_table(spark, root, f"trades_{market}").withColumn(
        "trade_id", F.col("trade_id").cast("string"))
    if "trade_sequence" not in df.columns:
        df = df.withColumn("trade_sequence", F.lit(None).cast("long"))
    return earliest_per_trade(df)


def distinct_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name).distinct()
