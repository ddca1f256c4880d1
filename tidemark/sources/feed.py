"""Live feed messages: stream keys, receipt times and JSON payload checks.

A message is ``(stream_key, entry_id, data)`` with the key
``md:{exchange}:{spot|swap}:{BASE-QUOTE}:{kind}`` and the entry id
``{receipt ms}-{n}``.  These helpers are plain column expressions, so the
same code serves the batch jobs and the streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["orderbook", "trades", "mark_price", "ticker", "funding_rate", "open_interest", "liquidations"]
LIST_KINDS = ["trades", "liquidations"]
MESSAGE_KEY = ["stream_key", "entry_id"]


def with_key_parts(messages: DataFrame) -> DataFrame:
    """Add ``key_ok``, venue, market, symbol, kind and receipt time from the key and id."""
    parts = F.split(F.col("stream_key"), ":")
    ok = (F.size(parts) == 5) & (F.get(parts, 0) == "md")
    return messages.select(
        "*",
        ok.alias("key_ok"),
        F.when(ok, F.get(parts, 1)).alias("exchange_id"),
        F.when(ok, F.get(parts, 2)).alias("mkt_type"),
        F.when(ok, F.regexp_replace(F.get(parts, 3), "-", "/")).alias("symbol"),
        F.when(ok, F.get(parts, 4)).alias("kind"),
        F.substring_index(F.col("entry_id"), "-", 1).try_cast("long").alias("receipt_ms"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """A message delivered twice (same key and entry id) counts once."""
    return messages.dropDuplicates(MESSAGE_KEY)


def json_shape(data: str = "data") -> Column:
    """'object', 'list' or null (the text is not valid JSON)."""
    text = F.ltrim(F.col(data))
    valid = F.get_json_object(F.col(data), "$").isNotNull()
    return (F.when(valid & text.startswith("{"), F.lit("object"))
            .when(valid & text.startswith("["), F.lit("list")))


def number(c: Column) -> Column:
    """A JSON value read as text, cast to double; null unless finite numeric text."""
    d = c.try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def whole_number(c: Column) -> Column:
    """A JSON value read as text, cast to long; integral doubles are accepted."""
    d = number(c)
    return F.coalesce(c.try_cast("long"), F.when(d == F.floor(d), d.cast("long")))


def is_bad(raw: Column, parsed: Column) -> Column:
    """A value that is present but does not cast."""
    return raw.isNotNull() & parsed.isNull()
