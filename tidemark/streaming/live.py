"""Live per-event features from three-second feed buffers, and the entry decisions on them.

For each series (exchange_id, symbol) and feed - both books, both trade feeds,
mark price and open interest - a buffer holds what was received in the three
seconds up to the feed's latest message.  Once the buffers of both books and both
trade feeds span two seconds, every message gives one row: latest prices and
imbalances, mark price, open interest, and order-flow imbalance and trade flow
over one and two seconds.

``live_features`` computes this for a table of any length, split by series and
time.  The stream applies it to each micro-batch together with the buffers that
the batch before left behind as a small table, so its rows equal those of the
whole feed at once as long as messages come in order of receipt.  A restart reads
the same table.  The decision stream scores the rows with the additive edge rule,
lets one signal in three seconds pass, and applies the risk gate with the journal's
state at that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import book as B
from tidemark.operators.sampling import select_sequential
from tidemark.operators.series import SERIES, running, slice_col, slice_width, windowed
from tidemark.plans.normalize import book_rows, derivative_rows, keyed, normalize_trade_messages
from tidemark.plans.signals import MAX_STALE_MS, score_edge, signal_verdict, symbol_state
from tidemark.streaming.ingest import message_keys, output_root, read_messages, read_written, stream_glob

BUFFER_MS = 3_000
READY_MS = 2_000
SIGNAL_COOLDOWN_MS = 3_000
#: Room for the events of one series in one millisecond of receipt.
PLACES = 1 << 20
FEEDS = ["book_spot", "book_swap", "trade_spot", "trade_swap", "mark", "oi"]
#: Stored feeds: the regular one, and recordings of bursts.
SOURCES = "{feed,live}_messages"
BOOK_VALUES = ["bp", "bv", "ap", "av", "obi1", "obi5", "mid", "micro", "spread"]
VALUES = [*BOOK_VALUES, "flow", "mark", "oi"]
FEATURES = {
    "best_bid": "book_swap.bp", "best_ask": "book_swap.ap", "micro_price_future": "book_swap.micro",
    "mid_price_future": "book_swap.mid", "mid_price_spot": "book_spot.mid", "spread_future": "book_swap.spread",
    "spot_obi_l1": "book_spot.obi1", "spot_obi_l5": "book_spot.obi5", "future_obi_l1": "book_swap.obi1",
    "future_obi_l5": "book_swap.obi5", "mark_price": "mark.mark", "open_interest": "oi.oi",
    "spot_ob_ofi_1s": "book_spot.ofi_1s", "spot_ob_ofi_2s": "book_spot.ofi_2s", "future_ob_ofi_1s": "book_swap.ofi_1s",
    "future_ob_ofi_2s": "book_swap.ofi_2s", "future_trade_flow_1s": "trade_swap.flow_1s",
    "future_trade_flow_2s": "trade_swap.flow_2s", "spot_trade_flow_1s": "trade_spot.flow_1s",
    "spot_trade_flow_2s": "trade_spot.flow_2s"}
EVENT_SCHEMA = ("exchange_id string, symbol string, receipt_ms long, stream_key string, entry_id string, pos int, "
                "feed string, timestamp long, " + ", ".join(f"{c} double" for c in VALUES))
FEATURE_SCHEMA = ("exchange_id string, symbol string, receipt_ms long, entry_id string, feed string, timestamp long, "
                  "book_ts long, " + ", ".join(f"{c} double" for c in FEATURES))
DECISION_SCHEMA = FEATURE_SCHEMA + (", edge_bps double, net_bps double, signal int, confidence double, "
                                    "notional_usd double, allowed boolean, reason string")


def events(messages: DataFrame) -> DataFrame:
    """Feed messages as narrow events, one row per book, trade, mark or open-interest value."""
    k = keyed(messages)

    def narrow(rows: DataFrame, feed: F.Column, pos: F.Column, **own: F.Column) -> DataFrame:
        return rows.select(
            "exchange_id", "symbol", F.col("local_timestamp").alias("receipt_ms"), "stream_key", "entry_id",
            pos.cast("int").alias("pos"), feed.alias("feed"), "timestamp",
            *[own.get(c, F.lit(None)).cast("double").alias(c) for c in VALUES])

    books = narrow(
        book_rows(k), F.concat(F.lit("book_"), "mkt_type"), F.lit(0), bp=B.level("bid_prices"), bv=B.level("bid_volumes"),
        ap=B.level("ask_prices"), av=B.level("ask_volumes"), obi1=B.imbalance(1), obi5=B.imbalance(5), mid=B.mid(),
        micro=B.micro_price(0.0), spread=B.spread())
    trades = narrow(normalize_trade_messages(k), F.concat(F.lit("trade_"), "mkt_type"), F.col("pos"),
                    flow=B.trade_sign() * F.col("price") * F.col("amount"))
    mark = F.col("target_table") == "mark_price_swap"
    rest = derivative_rows(k).where(mark | (F.col("target_table") == "open_interest_swap"))
    rest = narrow(rest, F.when(mark, "mark").otherwise("oi"), F.when(mark, 0).otherwise(1), mark=F.col("mark_price"),
                  oi=F.col("open_interest_amount"))
    return books.unionByName(trades).unionByName(rest)


def live_features(rows: DataFrame) -> DataFrame:
    """One row for each message whose series has full buffers, from ``events``; other columns of ``rows`` stay.

    Adds ``at``, which orders the events of a series by receipt.
    """
    message = F.struct("stream_key", "entry_id")
    arrival = Window.partitionBy(*SERIES, "receipt_ms").orderBy(
        F.substring_index("entry_id", "-", -1).try_cast("long"), "stream_key", "entry_id", "pos")
    rows = (rows.withColumn("at", F.col("receipt_ms") * PLACES + F.row_number().over(arrival))
            .withColumn("_ends", ~F.lead(message).over(arrival).eqNullSafe(message)))

    def back(w, ms: int, own: bool = True):
        return w.rangeBetween(-ms * PLACES, 0 if own else -1)

    top = ["bp", "bv", "ap", "av"]
    columns = {
        "_next": lambda w, p: F.lead(F.struct(*top)).over(w),
        # The change towards the next book, so that a frame of earlier books holds just the changes inside it.
        "_change": lambda w, p: B.ofi_term(*[F.col(f"_next.{c}") for c in top], *[F.col(c) for c in top]),
        "ready": lambda w, p: F.col("receipt_ms") - F.min("receipt_ms").over(back(w, BUFFER_MS)) >= READY_MS}
    for s in (1, 2):
        columns[f"ofi_{s}s"] = lambda w, p, s=s: F.coalesce(F.sum("_change").over(back(w, 1000 * s, own=False)), F.lit(0.0))
        columns[f"flow_{s}s"] = lambda w, p, s=s: F.coalesce(F.sum("flow").over(back(w, 1000 * s)), F.lit(0.0))
    width = slice_width(rows)
    states = windowed(rows, [*SERIES, "feed"], "receipt_ms", ["at"], width, BUFFER_MS + 1, 0, columns)
    state = F.struct("timestamp", "ready", *VALUES, "ofi_1s", "ofi_2s", "flow_1s", "flow_2s")
    latest = running(states, SERIES, ["at"], slice_col("receipt_ms", width),
                     {f"_{f}": ("last", F.when(F.col("feed") == f, state)) for f in FEEDS})
    full = latest.where(F.col("_ends") & F.col("_book_spot.ready") & F.col("_book_swap.ready")
                        & F.col("_trade_spot.ready") & F.col("_trade_swap.ready"))
    made = {*EVENT_SCHEMA.replace(",", "").split()[::2], *columns, *[f"_{f}" for f in FEEDS], "_ends"}
    return full.select(
        *SERIES, "receipt_ms", "entry_id", "feed", "timestamp",
        F.greatest("_book_swap.timestamp", "_book_spot.timestamp").alias("book_ts"),
        *[F.col(f"_{source}").alias(name) for name, source in FEATURES.items()], *[c for c in latest.columns if c not in made])


def buffers(rows: DataFrame) -> DataFrame:
    """The events that later messages still need: each feed's last three seconds."""
    newest = rows.groupBy(*SERIES, "feed").agg(F.max("receipt_ms").alias("_newest"))
    return rows.join(newest, [*SERIES, "feed"]).where(F.col("receipt_ms") >= F.col("_newest") - BUFFER_MS - 1).drop("_newest")


def decisions(spark: SparkSession, root: str, features: DataFrame, passed: DataFrame) -> DataFrame:
    """Every entry signal among live features with its verdict.

    ``passed`` holds the receipt time of each series' latest signal that was not in
    cooldown (``passed_ms``).  The journal in ``root`` gives the day's losses and
    stops, the last close and the open position as of each signal.
    """
    scored = score_edge(features.withColumns({
        "swap_l1": F.col("future_obi_l1"), "spot_l1": F.col("spot_obi_l1"), "ofi": F.col("future_ob_ofi_1s"),
        "flow": F.col("future_trade_flow_1s")})).where(F.col("signal") == 1)
    due = scored.join(passed, SERIES, "left").where(
        F.coalesce(F.col("receipt_ms") >= F.col("passed_ms") + SIGNAL_COOLDOWN_MS, F.lit(True)))
    due = due.withColumn("_release", F.col("receipt_ms") + SIGNAL_COOLDOWN_MS)
    passing = select_sequential(due, SERIES, ["receipt_ms", "at"], "_release", time_col="receipt_ms")
    scored = scored.join(passing.select(*SERIES, "at", F.lit(True).alias("_passes")), [*SERIES, "at"], "left")
    state = symbol_state(spark, root, scored.withColumns({
        "local_timestamp": F.col("receipt_ms"), "spot_ts": F.col("book_ts"), "mid": F.col("mid_price_future"),
        "spread": F.col("spread_future")}))
    reason = (F.when(F.col("_passes").isNull(), "signal_cooldown")
              .when(F.col("receipt_ms") - F.col("book_ts") > MAX_STALE_MS, "stale").otherwise(signal_verdict()))
    state = state.withColumn("reason", reason).withColumn("allowed", F.col("reason") == "ok")
    return state.select(*[c.split()[0] for c in DECISION_SCHEMA.split(", ")])


def _run(spark: SparkSession, root: str, decide: bool, out_root: str | None) -> DataFrame:
    out_root = out_root or output_root(spark, "live-decisions" if decide else "live-features")
    seen = message_keys(out_root)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        last = lambda name, schema: read_written(session, f"{out_root}/{name}/batch={batch_id - 1}", schema)
        save = lambda rows, name: rows.write.mode("overwrite").parquet(f"{out_root}/{name}/batch={batch_id}")
        fresh = seen.fresh(df, batch_id).persist()
        rows = last("buffers", EVENT_SCHEMA).withColumn("_new", F.lit(False)).unionByName(
            events(fresh.drop("hour")).withColumn("_new", F.lit(True))).persist()
        # decisions pass over the features several times: each pass would compute the buffers anew
        features = live_features(rows).where("_new").drop("_new").persist()
        try:
            if decide:
                passed = last("passed", "exchange_id string, symbol string, passed_ms long")
                save(decisions(session, root, features, passed), "rows")
                found = session.read.schema(DECISION_SCHEMA).parquet(f"{out_root}/rows/batch={batch_id}")
                line = F.concat(F.lit("[DECISION] "), F.to_json(F.struct(*found.columns)))
                found.select(line.alias("value")).write.mode("overwrite").text(f"{out_root}/journal/batch={batch_id}")
                newer = found.where(F.col("reason") != "signal_cooldown").select(*SERIES, F.col("receipt_ms").alias("passed_ms"))
                save(passed.unionByName(newer).groupBy(*SERIES).agg(F.max("passed_ms").alias("passed_ms")), "passed")
            else:
                save(features.drop("at"), "rows")
            save(buffers(rows).drop("_new"), "buffers")
            seen.commit(fresh, batch_id)
        finally:
            features.unpersist()
            rows.unpersist()
            fresh.unpersist()

    q = (read_messages(spark, stream_glob(root, SOURCES)).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{out_root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return read_written(spark, f"{out_root}/rows", DECISION_SCHEMA if decide else FEATURE_SCHEMA)


def stream_features(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per-event live features from three-second buffers of the feed stream; a second run continues in ``out_root``."""
    return _run(spark, root, False, out_root)


def stream_signals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Edge-rule decisions on live features, with the signal cooldown and the risk gate, journalled as text."""
    return _run(spark, root, True, out_root)
