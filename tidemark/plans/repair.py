"""Repair stored trades and mark prices against landed exchange archives.

One job covers every venue, series and archived day: archives are parsed per
venue format, restricted to the day they cover, and anti-joined with the
stored rows on the series and trade id (or mark time).  Appending the
result makes a rerun find nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.dedup import keep_min_by
from tidemark.sources.archive import (BINANCE_SPOT_TRADE_COLUMNS, archive_time, day_bounds, field, maker_side,
                                      positional, with_file_parts, with_header)
from tidemark.sources.feed import number, whole_number
from tidemark.sources.tables import read_table, table_path

TRADE_KEY = ["exchange_id", "mkt_type", "symbol", "trade_id"]
ARCHIVE_TRADE_COLUMNS = ["file_name", "line_no", "exchange_id", "mkt_type", "symbol", "trade_id", "timestamp",
                         "side", "price", "amount"]
PAGE_COLUMNS = ["exchange_id", "mkt_type", "symbol", "date", "trade_id", "file_name", "timestamp", "side", "price",
                "amount"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return with_file_parts(read_table(spark, root, "archive_lines"))


def archive_trade_rows(lines: DataFrame) -> DataFrame:
    """Binance and okx trade CSV lines as typed trades (with ``date``)."""
    trades = lines.where((F.col("kind") == "trades") & F.col("exchange_id").isin("binance", "okx"))
    b_spot = trades.where((F.col("exchange_id") == "binance") & (F.col("mkt_type") == "spot"))
    col = {n: positional(i) for i, n in enumerate(BINANCE_SPOT_TRADE_COLUMNS)}
    b_spot = b_spot.select(
        "*", col["trade_id"].alias("trade_id"), archive_time(col["time"]).alias("timestamp"),
        maker_side(col["is_buyer_maker"]).alias("side"), number(F.trim(col["price"])).alias("price"),
        number(F.trim(col["amount"])).alias("amount"))
    b_swap = with_header(trades.where((F.col("exchange_id") == "binance") & (F.col("mkt_type") == "swap")),
                         ["id", "time"])
    b_swap = b_swap.select(
        *lines.columns, field("id").alias("trade_id"), archive_time(field("time")).alias("timestamp"),
        maker_side(field("is_buyer_maker")).alias("side"), number(F.trim(field("price"))).alias("price"),
        number(F.trim(field("qty"))).alias("amount"))
    okx = with_header(trades.where(F.col("exchange_id") == "okx"), ["trade_id", "created_time"])
    okx = okx.select(
        *lines.columns, field("trade_id").alias("trade_id"),
        archive_time(field("created_time")).alias("timestamp"), F.trim(field("side")).alias("side"),
        number(F.trim(field("price"))).alias("price"), number(F.trim(field("size"))).alias("amount"))
    return b_spot.unionByName(b_swap).unionByName(okx)


def normalize_archive_trades(spark: SparkSession, root: str) -> DataFrame:
    """Binance and okx trade archive lines as typed trades."""
    return archive_trade_rows(_lines(spark, root)).select(*ARCHIVE_TRADE_COLUMNS)


_SPOT_PAGE = "struct<result map<string, string>>"
_SWAP_PAGE = ("struct<elements array<struct<event struct<Execution struct<execution struct<uid string, "
              "timestamp string, quantity string, price string, takerOrder struct<direction string>>>>>>>")


def trade_page_rows(lines: DataFrame) -> DataFrame:
    """Kraken trade-history pages flattened, kept within the file's day, first of each id."""
    pages = lines.where((F.col("kind") == "trades") & (F.col("exchange_id") == "kraken"))
    spot = pages.where(F.col("mkt_type") == "spot").select(
        "*", F.explode(F.from_json("line", _SPOT_PAGE)["result"]).alias("_pair", "_rows_json")).where(
        F.col("_pair") != "last")
    spot = spot.select("*", F.posexplode(F.from_json("_rows_json", "array<array<string>>")).alias("_pos", "_r"))
    side_code = F.get(F.col("_r"), 3)
    spot = spot.select(
        *lines.columns, "_pos", F.get(F.col("_r"), 6).alias("trade_id"),
        F.round(number(F.get(F.col("_r"), 2)) * 1000).cast("long").alias("timestamp"),
        F.when(side_code == "b", "buy").when(side_code == "s", "sell").alias("side"),
        number(F.get(F.col("_r"), 0)).alias("price"), number(F.get(F.col("_r"), 1)).alias("amount"))
    spot = spot.where((F.col("price") > 0) & (F.col("amount") > 0) & F.col("side").isin("buy", "sell"))
    swap = pages.where(F.col("mkt_type") == "swap").select(
        "*", F.posexplode(F.from_json("line", _SWAP_PAGE)["elements"]).alias("_pos", "_el"))
    ex = F.col("_el.event.Execution.execution")
    swap = swap.select(
        *lines.columns, "_pos", ex["uid"].alias("trade_id"), whole_number(ex["timestamp"]).alias("timestamp"),
        F.lower(ex["takerOrder"]["direction"]).alias("side"), number(ex["price"]).alias("price"),
        number(ex["quantity"]).alias("amount"))
    both = spot.unionByName(swap)
    start, end = day_bounds()
    both = both.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    first = keep_min_by(both.select(*PAGE_COLUMNS, "line_no", "_pos"),
                        ["exchange_id", "mkt_type", "symbol", "date", "trade_id"],
                        F.struct("file_name", "line_no", "_pos"))
    return first


def normalize_trade_pages(spark: SparkSession, root: str) -> DataFrame:
    """Kraken trade pages as typed trades for their UTC day, repeated ids once."""
    return trade_page_rows(_lines(spark, root)).select(*PAGE_COLUMNS)


def archive_day_trades(lines: DataFrame) -> DataFrame:
    """Every archived trade the repair considers, within its file's day, ids once per series-day."""
    start, end = day_bounds()
    csv = archive_trade_rows(lines).where((F.col("timestamp") >= start) & (F.col("timestamp") < end)).where(
        (F.col("price") > 0) & (F.col("amount") > 0)).withColumn("_pos", F.lit(0))
    csv = keep_min_by(csv.select(*PAGE_COLUMNS, "line_no", "_pos"),
                      ["exchange_id", "mkt_type", "symbol", "date", "trade_id"], F.struct("file_name", "line_no", "_pos"))
    pages = trade_page_rows(lines)
    return csv.unionByName(pages)


def stored_trades(spark: SparkSession, root: str) -> DataFrame:
    spot = read_table(spark, root, "trades_spot").withColumn("trade_id", F.col("trade_id").cast("string"))
    swap = read_table(spark, root, "trades_swap")
    cols = ["exchange_id", "mkt_type", "symbol", "trade_id", "timestamp", "side", "price", "amount", "local_timestamp"]
    return spot.select(*cols).unionByName(swap.select(*cols))


def missing_trades(spark: SparkSession, root: str) -> DataFrame:
    """Archive trades with no stored row of the same series, market and id."""
    arch = archive_day_trades(_lines(spark, root))
    first = keep_min_by(arch, TRADE_KEY, F.struct("file_name", "line_no", "_pos"))
    stored = stored_trades(spark, root).select(*TRADE_KEY).distinct()
    return first.join(stored, TRADE_KEY, "left_anti").select(
        *TRADE_KEY, "timestamp", "side", "price", "amount")


def repair_trades_day(spark: SparkSession, root: str) -> DataFrame:
    """Archive trades missing from storage, one row per id, for every series and archived day."""
    return missing_trades(spark, root)


def append_missing_trades(spark: SparkSession, root: str, found: DataFrame | None = None) -> int:
    """Append the missing archive trades to the stored trade tables; returns rows appended.

    Rows carry receipt time equal to trade time and no sequence; a second
    run finds nothing to add.  ``found`` are the missing trades, where known.
    """
    missing = (missing_trades(spark, root) if found is None else found).cache()
    try:
        n = missing.count()
        if n == 0:
            return 0
        spot = missing.where(F.col("mkt_type") == "spot").select(
            "exchange_id", "symbol", "mkt_type", F.col("trade_id").cast("long").alias("trade_id"), "timestamp",
            "side", "price", "amount", F.col("timestamp").alias("local_timestamp"))
        swap = missing.where(F.col("mkt_type") == "swap").select(
            "exchange_id", "symbol", "mkt_type", "trade_id", F.lit(None).cast("long").alias("trade_sequence"),
            "timestamp", "side", "price", "amount", F.col("timestamp").alias("local_timestamp"))
        spot.write.mode("append").parquet(table_path(root, "trades_spot"))
        swap.write.mode("append").parquet(table_path(root, "trades_swap"))
        return n
    finally:
        missing.unpersist()


def mark_kline_rows(lines: DataFrame) -> DataFrame:
    k = with_header(lines.where(F.col("kind") == "mark_price"), ["close", "close_time"])
    out = k.select(*lines.columns, number(F.trim(field("close"))).alias("mark_price"),
                   F.lit(0.0).alias("index_price"), whole_number(F.trim(field("close_time"))).alias("timestamp"))
    return out.where(F.col("mark_price").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "mkt_type", F.lit("swap"))


def normalize_mark_klines(spark: SparkSession, root: str) -> DataFrame:
    """Binance mark-price klines as mark rows: close at close time, index price zero."""
    return mark_kline_rows(_lines(spark, root)).select(
        "file_name", "line_no", "exchange_id", "symbol", "mkt_type", "mark_price", "index_price", "timestamp")


def missing_marks(spark: SparkSession, root: str) -> DataFrame:
    start, end = day_bounds()
    k = mark_kline_rows(_lines(spark, root)).where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    key = ["exchange_id", "symbol", "timestamp"]
    first = keep_min_by(k.select(*key, "mkt_type", "mark_price", "index_price", "file_name", "line_no"), key,
                        F.struct("file_name", "line_no"))
    stored = read_table(spark, root, "mark_price_swap").select(*key).distinct()
    return first.join(stored, key, "left_anti").select(
        "exchange_id", "symbol", "mkt_type", "timestamp", "mark_price", "index_price")


def repair_mark_price_day(spark: SparkSession, root: str) -> DataFrame:
    """Kline mark rows whose time is missing from stored mark prices."""
    return missing_marks(spark, root)


def append_missing_marks(spark: SparkSession, root: str) -> int:
    """Append missing kline mark rows to the stored mark prices; returns rows appended."""
    missing = missing_marks(spark, root).cache()
    try:
        n = missing.count()
        if n:
            missing.select("exchange_id", "symbol", "mkt_type", "mark_price", "index_price", "timestamp",
                           F.col("timestamp").alias("local_timestamp")).write.mode("append").parquet(
                table_path(root, "mark_price_swap"))
        return n
    finally:
        missing.unpersist()


def reconcile_trades(spark: SparkSession, root: str) -> DataFrame:
    """Audit stored trades against each archived series-day."""
    day_key = ["exchange_id", "mkt_type", "symbol", "date"]
    arch = archive_day_trades(_lines(spark, root)).select(*day_key, "trade_id", "timestamp", "side", "price", "amount")
    days = arch.select(*day_key).distinct()
    stored = keep_min_by(stored_trades(spark, root), TRADE_KEY, "local_timestamp").withColumn(
        "date", F.to_date(F.timestamp_millis("timestamp")))
    stored = stored.join(days, day_key, "left_semi").select(*day_key, "trade_id", "timestamp", "side", "price", "amount")
    a = arch.select(*day_key, "trade_id", *[F.col(c).alias(f"a_{c}") for c in ("timestamp", "side", "price", "amount")])
    s = stored.select(*day_key, "trade_id", *[F.col(c).alias(f"s_{c}") for c in ("timestamp", "side", "price", "amount")])
    in_a, in_s = F.col("_a"), F.col("_s")
    j = a.withColumn("_a", F.lit(True)).join(s.withColumn("_s", F.lit(True)), day_key + ["trade_id"], "full_outer")
    differs = ((~F.col("a_timestamp").eqNullSafe(F.col("s_timestamp"))) | (~F.col("a_side").eqNullSafe(F.col("s_side")))
               | (~F.round("a_price", 8).eqNullSafe(F.round("s_price", 8)))
               | (~F.round("a_amount", 8).eqNullSafe(F.round("s_amount", 8))))
    g = j.groupBy(*day_key).agg(
        F.count_if(in_a.isNotNull()).alias("archive_trades"),
        F.count_if(in_s.isNotNull()).alias("stored_trades"),
        F.count_if(in_a.isNotNull() & in_s.isNull()).alias("missing"),
        F.count_if(in_s.isNotNull() & in_a.isNull()).alias("extra"),
        F.count_if(in_a.isNotNull() & in_s.isNotNull() & differs).alias("value_mismatches"))
    return g.withColumn("passed", (F.col("missing") == 0) & (F.col("archive_trades") == F.col("stored_trades")))


def key_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Min and max stored spot trade id and time per series and UTC day."""
    t = read_table(spark, root, "trades_spot")
    return t.groupBy("exchange_id", "symbol", F.to_date(F.timestamp_millis("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("trade_id").alias("min_trade_id"), F.max("trade_id").alias("max_trade_id"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))

