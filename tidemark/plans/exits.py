"""Backtests that score each entry by the first later book that meets an exit rule.

No rule needs a time limit: the search for the exit costs the same however late
it comes (see ``tidemark.operators.reach``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.reach import first_reached
from tidemark.operators.sampling import select_sequential
from tidemark.operators.series import BOOK_ORDER, SERIES, with_index
from tidemark.plans.maker import alpha_entries, alpha_rows, flow_signal_rows, maker_rows
from tidemark.plans.signals import NOTIONAL_USD, edge_rows
from tidemark.session import checkpoint_dir, reuse
from tidemark.sources.recordings import DenseRecordings
from tidemark.sources.tables import SCHEMAS

BOOK_ID = SERIES + BOOK_ORDER

#: Paper broker: fee on the exit's value, and entry fee and slippage in dollars.
EXIT_FEE = 0.0005
ENTRY_COST_USD = 2.75
PAPER_STOP_BPS, PAPER_TARGET_BPS, PAPER_HOLD_MS, PAPER_COOLDOWN_MS = -25.0, 30.0, 50_000, 3_000


def first_exits(entries: DataFrame, path: DataFrame, rules: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """Each entry (with its ``idx`` in ``path``) with the first later book at which a rule holds.

    A rule is (reason, track, target, first row to look at) and holds where the
    path's column ``track`` is at least ``target``.  At one book the earlier rule
    in the list counts.  Adds ``exit_idx`` and ``reason``, null without an exit.
    """
    tracks = list(dict.fromkeys(r[1] for r in rules))
    asked = [F.struct(F.lit(i).alias("rule"), F.lit(tracks.index(track)).alias("track"), target.cast("double").alias("target"),
                      start.cast("long").alias("start")) for i, (_, track, target, start) in enumerate(rules)]
    searches = entries.select(*SERIES, "idx", F.explode(F.array(*asked)).alias("r")).select(*SERIES, "idx", "r.*")
    found = first_reached(searches, path, SERIES, "idx", tracks).where("reached IS NOT NULL")
    first = found.groupBy(*SERIES, "idx").agg(F.min(F.struct("reached", "rule")).alias("_exit"))
    reasons = F.array(*[F.lit(r[0]) for r in rules])
    return entries.join(first, [*SERIES, "idx"], "left").select(
        *entries.columns, F.col("_exit.reached").alias("exit_idx"), F.get(reasons, F.col("_exit.rule")).alias("reason"))


def _exit_books(scored: DataFrame, path: DataFrame, *columns: Column) -> DataFrame:
    at = path.select(*SERIES, F.col("idx").alias("exit_idx"), F.struct(*columns).alias("exit"))
    return scored.join(at, [*SERIES, "exit_idx"], "left")


def paper_trades(spark: SparkSession, source) -> DataFrame:
    """Every long edge signal with its exit by the paper rules, its result, and the features at both ends."""
    features = ["swap_l1", "spot_l1", "ofi", "flow", "edge_bps", "net_bps"]
    path = reuse(with_index(edge_rows(spark, source).select(*BOOK_ID, "signal", "confidence", "bid", "ask", *features), SERIES, BOOK_ORDER)
                 .withColumn("fall", -F.col("bid")).withColumn("time", F.col("timestamp").cast("double")))
    entries = path.where("signal = 1")
    worth = F.col("ask") / NOTIONAL_USD / (1 - EXIT_FEE)  # bid per dollar that the position is worth after the exit fee

    def bid_at(bps: float) -> Column:
        return (NOTIONAL_USD + ENTRY_COST_USD + bps * NOTIONAL_USD / 1e4) * worth

    later = F.col("idx") + 1
    scored = first_exits(entries, path, [("stop_loss", "fall", -bid_at(PAPER_STOP_BPS), later), ("take_profit", "bid", bid_at(PAPER_TARGET_BPS), later),
                                         ("max_hold_timeout", "time", F.col("timestamp") + PAPER_HOLD_MS, later)])
    done = _exit_books(scored, path, F.col("timestamp"), F.col("bid"), *map(F.col, features))
    qty = NOTIONAL_USD / F.col("ask")
    pnl = (F.col("exit.bid") - F.col("ask")) * qty - EXIT_FEE * F.col("exit.bid") * qty - ENTRY_COST_USD
    out = reuse(done.select(*BOOK_ID, F.col("ask").alias("entry_price"), qty.alias("qty"), F.col("exit.timestamp").alias("exit_timestamp"),
                            F.col("exit.bid").alias("exit_price"), pnl.alias("pnl_usd"), (pnl / NOTIONAL_USD * 1e4).alias("pnl_bps"), "reason",
                            "confidence", F.struct(*features).alias("entry_features"), F.struct(*[f"exit.{f}" for f in features]).alias("exit_features"),
                            (F.col("exit.timestamp") + PAPER_COOLDOWN_MS).alias("_release")))
    taken = select_sequential(out, SERIES, BOOK_ORDER, "_release").select(*BOOK_ID, F.lit(1).alias("taken"))
    return out.drop("_release").join(taken, BOOK_ID, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def trade_journal(trades_taken: DataFrame) -> DataFrame:
    """An open and, where there is one, a close line for each taken trade, in the form that ``read_journal`` reads.

    A line's place follows from its trade (file by series, number by time and kind), so a rerun gives the same lines.
    """
    name = F.concat(F.lit("paper/"), "exchange_id", F.lit("/"), "symbol")
    opened = F.to_json(F.struct(F.col("timestamp").alias("ts"), "symbol", F.lit("long").alias("side"), F.lit("open").alias("action"),
                                F.col("entry_price").alias("price"), "qty", F.lit(NOTIONAL_USD).alias("notional_usd"), "confidence",
                                F.col("entry_features.edge_bps").alias("expected_edge_bps"), F.col("entry_features").alias("features")))
    closed = F.to_json(F.struct(F.col("exit_timestamp").alias("ts"), "symbol", "reason", "exit_price", "pnl_usd", "pnl_bps", F.col("exit_features").alias("features")))
    events = F.array(F.struct(F.col("timestamp").alias("at"), F.lit(0).alias("kind"), F.concat(F.lit("[TRADE_OPEN] "), opened).alias("message")),
                     F.struct(F.col("exit_timestamp").alias("at"), F.lit(1).alias("kind"), F.concat(F.lit("[TRADE_CLOSE] "), closed).alias("message")))
    lines = trades_taken.where("taken = 1").select(name.alias("log_file"), F.explode(events).alias("e")).where("e.at IS NOT NULL")
    stamp = F.date_format(F.timestamp_millis("e.at"), "yyyy-MM-dd HH:mm:ss,SSS")
    return lines.select("log_file", (F.col("e.at") * 2 + F.col("e.kind")).alias("line_no"),
                        F.concat_ws(" | ", stamp, F.lit("INFO"), F.lit("paper"), F.lit("exits"), "e.message").alias("line"))


def write_journal(lines: DataFrame, path: str) -> int:
    """Append the lines that the journal at ``path`` does not hold yet; returns how many those are."""
    spark = lines.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        lines = lines.join(spark.read.schema(SCHEMAS["executor_log"]).parquet(path), ["log_file", "line_no"], "left_anti")
    new = reuse(lines)
    count = new.count()
    if count:
        new.write.mode("append").parquet(path)
    return count


PAPER_COLUMNS = ["exchange_id", "symbol", "nonce", "timestamp", "entry_price", "qty", "exit_timestamp", "exit_price", "pnl_usd", "pnl_bps", "reason", "taken"]


def paper_backtest(spark: SparkSession, root: str, journal: str | None = None) -> DataFrame:
    """Every long edge signal on the dense recordings with its exit and net result by the paper rules.

    ``taken`` marks the trades that a single position would have made.  They are
    written to the trade journal at ``journal``, by default in the session's
    checkpoint folder.
    """
    scored = paper_trades(spark, DenseRecordings(root, two_sided=True))
    shared = checkpoint_dir(spark)
    if journal or shared:
        write_journal(trade_journal(scored), journal or f"{shared}/paper_journal")
    return scored.select(*PAPER_COLUMNS)


MOMENTUM_STOP, MOMENTUM_TARGET, MOMENTUM_KEEP, MOMENTUM_COST = 0.0015, 0.004, 0.0008, 0.0006
#: Trade flow that ends a trade once it runs the other way, and the first later book at which it may.
MOMENTUM_FLOW, MOMENTUM_PATIENCE = 25.0, 30
MAX_SPREAD_RATIO = 0.0003


def momentum_trades(rows: DataFrame) -> DataFrame:
    """Every long and short flow signal of maker rows with its first exit by the momentum rules."""
    bid, ask, flow = F.col("bid_price_future"), F.col("ask_price_future"), F.col("future_ofi_1s")
    tight = ~F.coalesce(F.try_divide(F.col("spread_future"), ask) > MAX_SPREAD_RATIO, F.lit(False))
    side = F.when(tight & (F.col("signal_long") == 1), "long").when(tight & (F.col("signal_short") == -1), "short")
    impact = F.col("buy_impact_bps_future") / 1e4
    path = reuse(flow_signal_rows(rows).select(
        *BOOK_ID, "idx", side.alias("side"), F.when(side == "long", ask * (1 + impact)).otherwise(bid * (1 - impact)).alias("entry_price"),
        bid.alias("bid"), ask.alias("ask"), (-bid).alias("bid_fall"), (-ask).alias("ask_fall"),
        F.when(flow < -MOMENTUM_FLOW, bid).alias("bid_lost"), F.when(flow > MOMENTUM_FLOW, -ask).alias("ask_lost")))
    e, later = F.col("entry_price"), F.col("idx") + 1
    patient = F.col("idx") + MOMENTUM_PATIENCE

    def long(x):
        return F.when(F.col("side") == "long", x)

    def short(x):
        return F.when(F.col("side") == "short", x)

    scored = first_exits(path.where("side IS NOT NULL"), path, [
        ("stop_loss", "bid_fall", long(-e * (1 - MOMENTUM_STOP)), later), ("stop_loss", "ask", short(e * (1 + MOMENTUM_STOP)), later),
        ("take_profit", "bid", long(e * (1 + MOMENTUM_TARGET)), later), ("take_profit", "ask_fall", short(-e * (1 - MOMENTUM_TARGET)), later),
        ("momentum_lost", "bid_lost", long(e * (1 + MOMENTUM_KEEP)), patient), ("momentum_lost", "ask_lost", short(-e * (1 - MOMENTUM_KEEP)), patient)])
    done = _exit_books(scored, path, F.col("timestamp"), F.col("bid"), F.col("ask"))
    out = F.when(F.col("side") == "long", F.col("exit.bid")).otherwise(F.col("exit.ask"))
    gain = F.when(F.col("side") == "long", F.try_divide(out, e) - 1).otherwise(1 - F.try_divide(out, e))
    return done.select(*BOOK_ID, "side", "entry_price", F.col("exit.timestamp").alias("exit_timestamp"), out.alias("exit_price"),
                       (gain - MOMENTUM_COST).alias("net_return"), "reason")


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every long and short flow signal with impact-adjusted entry, first exit and net return."""
    return momentum_trades(maker_rows(spark, root))


#: Trades of 0.1 units: profit and loss in dollars that end one, and the alpha below which a long trade ends.
UNITS, DOLLAR_TARGET, DOLLAR_STOP, HOLD_ALPHA, TAKER_FEE = 0.1, 100.0, 25.0, 40.0, 0.0005
#: A short trade's target grows with the flow at its entry.
SHORT_TARGET, SHORT_TARGET_PER_FLOW, SHORT_TARGET_MAX = 30.0, 2.0, 250.0


def dollar_trades(rows: DataFrame) -> DataFrame:
    """Every long and short entry of alpha rows with its first exit by fixed dollar amounts."""
    bid, ask = F.col("bid_price_future"), F.col("ask_price_future")
    side = F.when(F.col("long_entry"), "long").when(F.col("short_entry"), "short")
    own_target = F.least(SHORT_TARGET + F.abs("future_ofi_1s") * SHORT_TARGET_PER_FLOW, F.lit(SHORT_TARGET_MAX))
    path = reuse(rows.select(
        *BOOK_ID, "idx", side.alias("side"), F.when(side == "long", ask).otherwise(bid).alias("entry_price"),
        F.when(side == "long", DOLLAR_TARGET).otherwise(own_target).alias("target_usd"),
        bid.alias("bid"), ask.alias("ask"), (-bid).alias("bid_fall"), (-ask).alias("ask_fall"),
        F.when(F.col("taker_alpha") < HOLD_ALPHA, 1.0).alias("faded")))
    e, later, long = F.col("entry_price"), F.col("idx") + 1, F.col("side") == "long"
    rise, fall = F.col("target_usd") / UNITS, DOLLAR_STOP / UNITS
    scored = first_exits(path.where("side IS NOT NULL"), path, [
        ("take_profit", "bid", F.when(long, e + rise), later), ("take_profit", "ask_fall", F.when(~long, rise - e), later),
        ("stop_loss", "bid_fall", F.when(long, fall - e), later), ("stop_loss", "ask", F.when(~long, e + fall), later),
        ("signal_faded", "faded", F.when(long, 1.0), later)])
    done = _exit_books(scored, path, F.col("timestamp"), F.col("bid"), F.col("ask"))
    out = F.when(long, F.col("exit.bid")).otherwise(F.col("exit.ask"))
    gross = F.when(long, out - e).otherwise(e - out) * UNITS
    return done.select(*BOOK_ID, "side", "entry_price", "target_usd", F.col("exit.timestamp").alias("exit_timestamp"), out.alias("exit_price"),
                       gross.alias("gross_usd"), (gross - (out + e) * UNITS * TAKER_FEE).alias("net_usd"), "reason")


def dollar_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every alpha entry of 0.1 units with its exit by fixed profit and loss amounts; targets of shorts grow with their flow."""
    return dollar_trades(alpha_entries(alpha_rows(spark, root)))
