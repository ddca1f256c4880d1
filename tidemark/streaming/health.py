"""Feed health: receipt lag and silent gaps per feed, from the message stream.

The stream keeps, per message, only its feed, receipt time and payload
lag, with redelivered copies dropped exactly once per key; the health table
is then an exact batch aggregation over that narrow log, so it equals the
batch definition whatever order messages arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.series import lag_lead, with_index
from tidemark.sources.feed import MESSAGE_KEY, distinct_messages, whole_number
from tidemark.sources.tables import read_table
from tidemark.streaming.ingest import message_keys, output_root, read_messages, stream_glob

SILENCE_MS = 120_000


def message_log(messages: DataFrame) -> DataFrame:
    """Narrow per-message rows: feed, receipt time and receipt minus payload time."""
    receipt = F.substring_index("entry_id", "-", 1).try_cast("long")
    text = F.ltrim("data")
    payload_ts = F.when(text.startswith("["), F.get_json_object("data", "$[0].timestamp")).otherwise(
        F.get_json_object("data", "$.timestamp"))
    return messages.select(*MESSAGE_KEY, receipt.alias("receipt_ms"),
                           (receipt - whole_number(payload_ts)).alias("stale_ms"))


def health_of(log: DataFrame) -> DataFrame:
    keys = ["stream_key"]
    ix = with_index(log.where(F.col("receipt_ms").isNotNull()), keys, ["receipt_ms", "entry_id"],
                    time_col="receipt_ms", slice_ms=6 * 3_600_000)
    ix = lag_lead(ix, keys, "idx", {"_prev": ("receipt_ms", -1)})
    gap = F.col("receipt_ms") - F.col("_prev")
    return ix.groupBy("stream_key").agg(
        F.count(F.lit(1)).alias("messages"), F.min("receipt_ms").alias("first_ms"), F.max("receipt_ms").alias("last_ms"),
        F.count_if(gap > SILENCE_MS).alias("silences"), F.coalesce(F.max(gap), F.lit(0)).cast("long").alias("max_gap_ms"),
        F.max("stale_ms").alias("stale_ms"))


def feed_health_batch(spark: SparkSession, root: str) -> DataFrame:
    """The batch definition over the stored messages."""
    return health_of(message_log(distinct_messages(read_table(spark, root, "feed_messages"))))


def feed_health(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per feed: messages, first and last receipt, silences over 120 s, largest gap and payload lag."""
    out_root = out_root or output_root(spark, "feed-log")

    seen = message_keys(out_root)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(df, batch_id).persist()
        try:
            message_log(fresh).write.mode("overwrite").parquet(f"{out_root}/log/batch={batch_id}")
            seen.commit(fresh, batch_id)
        finally:
            fresh.unpersist()

    q = (read_messages(spark, stream_glob(root, "feed_messages")).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{out_root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    log = spark.read.schema("stream_key string, entry_id string, receipt_ms long, stale_ms long").parquet(
        f"{out_root}/log")
    return health_of(log)
