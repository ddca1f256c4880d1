"""Landed exchange archives: one row per text line of each archive file.

File names are ``{exchange}/{spot|swap}/{BASE-QUOTE}/{trades|mark_price}/{YYYY-MM-DD}-{NNN}.{csv|json}``;
the chunks of one series-day together are the venue's record of that day.
CSV columns are located by each file's own header where the format has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.feed import whole_number

#: Columns of a binance spot trade archive line, which has no header.
BINANCE_SPOT_TRADE_COLUMNS = ["trade_id", "price", "amount", "cost", "time", "is_buyer_maker", "is_best_match"]


def with_file_parts(lines: DataFrame) -> DataFrame:
    """Add venue, market, symbol, kind and the covered UTC date from the file name."""
    parts = F.split(F.col("file_name"), "/")
    base = F.get(parts, 4)
    return lines.select(
        "*",
        F.get(parts, 0).alias("exchange_id"),
        F.get(parts, 1).alias("mkt_type"),
        F.regexp_replace(F.get(parts, 2), "-", "/").alias("symbol"),
        F.get(parts, 3).alias("kind"),
        F.to_date(F.substring(base, 1, 10)).alias("date"),
    )


def day_bounds(date_col: str = "date") -> tuple[Column, Column]:
    """[start, end) of a UTC date in epoch ms."""
    start = F.unix_millis(F.to_timestamp(F.col(date_col)))
    return start, start + 86_400_000


def with_header(lines: DataFrame, required: list[str]) -> DataFrame:
    """Attach each file's header fields; the header is the line naming ``required``.

    Header lines themselves are removed.  The header table has one row per
    file, so the join is against a small side.
    """
    fields = F.split(F.col("line"), ",")
    is_header = F.lit(True)
    for name in required:
        is_header = is_header & F.array_contains(fields, name)
    marked = lines.withColumn("_is_header", is_header)
    headers = marked.where("_is_header").groupBy("file_name").agg(
        F.min_by(F.split(F.col("line"), ","), F.col("line_no")).alias("_header"))
    return marked.where(~F.col("_is_header")).join(headers, "file_name", "left").drop("_is_header")


def field(name: str) -> Column:
    """Value of the named CSV column of a line, by its file's header."""
    pos = F.array_position(F.col("_header"), name)
    return F.when(pos > 0, F.get(F.split(F.col("line"), ","), (pos - 1).cast("int")))


def positional(i: int) -> Column:
    return F.get(F.split(F.col("line"), ","), i)


def archive_time(raw: Column) -> Column:
    """Epoch ms from an archive time: 16 digits are microseconds."""
    t = whole_number(F.trim(raw))
    return F.when(F.length(F.trim(raw)) == 16, F.floor(t / 1000).cast("long")).otherwise(t)


def maker_side(flag: Column) -> Column:
    """Taker side from the buyer-is-maker flag: buy when false (any case), else sell."""
    return F.when(F.lower(F.trim(flag)) == "false", F.lit("buy")).otherwise(F.lit("sell"))

