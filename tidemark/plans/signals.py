"""Entry decisions on swap books: the additive edge rule and the risk gates.

Decisions are columns over whole tables; "now" is each book's own time.
Trading state comes from input tables taken as of the book: journalled
closes and opens for per-symbol state, account snapshots and positions for
account state.  Nothing here places an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import book as B
from tidemark.operators.asof import Side, asof_join
from tidemark.operators.series import BOOK_ORDER, SERIES
from tidemark.plans.accounts import account_risk_monitor, fills, leverage, positions
from tidemark.plans.features import spot_side, trailing_flow_cols
from tidemark.plans.journal import COOLDOWN_MS, closes, read_journal
from tidemark.sources.tables import books, trades

BOOK_ID = SERIES + BOOK_ORDER
COST_BPS = 16.0
MIN_NET_BPS = 3.0
NOTIONAL_USD = 2_500.0
MAX_NOTIONAL_USD = 2_500.0
MAX_STALE_MS = 3_000
MAX_SPREAD_BPS = 3.0
DAILY_LOSS_LIMIT_USD = -500.0
MAX_STOPS = 5
#: Equity that must remain above the account's floor after an open.
HEADROOM_USD = 250.0
#: Edge points: strong and very strong swap imbalance, spot imbalance, OFI, trade flow.
EDGE_POINTS = {"swap_l1": 8.0, "swap_l1_strong": 5.0, "spot_l1": 4.0, "ofi": 3.0, "flow": 3.0}


def edge_rows(spark: SparkSession, root: str) -> DataFrame:
    swap = books(spark, root, "swap")
    levels = swap.select(*BOOK_ID, B.mid().alias("mid"), B.spread().alias("spread"), B.imbalance(1).alias("swap_l1"),
                         B.best_bid().alias("bid"), B.best_ask().alias("ask"))
    tf = trailing_flow_cols(swap, trades(spark, root, "swap")).select(*BOOK_ID, "ofi_1s", "flow_1s")
    j = asof_join(levels.join(tf, BOOK_ID), [spot_side(books(spark, root, "spot"))])
    sb, sa = F.coalesce(F.col("_spot.bid_volume_1"), F.lit(0.0)), F.coalesce(F.col("_spot.ask_volume_1"), F.lit(0.0))
    spot_l1 = F.when(F.col("_spot").isNotNull() & (sb + sa != 0), (sb - sa) / (sb + sa))
    j = j.select(*BOOK_ID, "mid", "spread", "bid", "ask", "swap_l1", spot_l1.alias("spot_l1"), F.col("ofi_1s").alias("ofi"),
                 F.col("flow_1s").alias("flow"), F.col("_spot.matched_ts").alias("spot_ts"))
    return score_edge(j)


def score_edge(j: DataFrame) -> DataFrame:
    """Edge, long decision, confidence and size from ``swap_l1``, ``spot_l1``, ``ofi`` and ``flow``."""
    p = EDGE_POINTS

    def term(cond, pts):
        return F.when(cond, F.lit(pts)).otherwise(F.lit(0.0))

    edge = (term(F.col("swap_l1") > 0.70, p["swap_l1"]) + term(F.col("swap_l1") > 0.85, p["swap_l1_strong"])
            + term(F.col("spot_l1") > 0.70, p["spot_l1"]) + term(F.col("ofi") > 0, p["ofi"])
            + term(F.col("flow") > 0, p["flow"]))
    j = j.withColumn("edge_bps", edge).withColumn("net_bps", F.col("edge_bps") - COST_BPS)
    complete = F.col("swap_l1").isNotNull() & F.col("spot_l1").isNotNull() & F.col("ofi").isNotNull() \
        & F.col("flow").isNotNull()
    go = (complete & (F.col("net_bps") >= MIN_NET_BPS) & (F.col("swap_l1") > 0.70) & (F.col("spot_l1") > 0.70)
          & (F.col("ofi") > 0) & (F.col("flow") > 0))
    j = j.withColumn("signal", F.when(go, 1).otherwise(0))
    return (j.withColumn("confidence", F.when(F.col("signal") == 1, F.least(F.lit(1.0), F.col("net_bps") / 20)))
            .withColumn("notional_usd", F.when(F.col("signal") == 1, F.lit(NOTIONAL_USD))))


def edge_signal(spark: SparkSession, root: str) -> DataFrame:
    """Additive edge estimate per swap book against a 16 bps cost, and the long decision."""
    return edge_rows(spark, root).select(*BOOK_ID, "edge_bps", "net_bps", "signal", "confidence", "notional_usd")


def symbol_state(spark: SparkSession, root: str, signals: DataFrame) -> DataFrame:
    """Journal state per signal, as of its time: last close, daily P&L and stops, open position."""
    rec = read_journal(spark, root)
    c = closes(rec).withColumn("_day", F.to_date(F.timestamp_millis("ts")))
    from pyspark.sql import Window
    w = Window.partitionBy("symbol", "_day").orderBy("ts", "log_file", "line_no").rowsBetween(
        Window.unboundedPreceding, 0)
    c = c.select("symbol", "ts", "log_file", "line_no", "_day",
                 F.sum(F.coalesce("pnl_usd", F.lit(0.0))).over(w).alias("daily_pnl"),
                 F.count_if(F.col("reason") == "stop_loss").over(w).alias("stops"))
    oc = rec.where(F.col("kind").isin("open", "close")).select("symbol", "ts", "log_file", "line_no", "kind")
    j = asof_join(signals, [Side(c, "_close", ["_day", "daily_pnl", "stops"], time_col="ts", tie=["log_file", "line_no"]),
                            Side(oc, "_last", ["kind"], time_col="ts", tie=["log_file", "line_no"])],
                  keys=["symbol"])
    today = F.to_date(F.timestamp_millis("timestamp"))
    same_day = F.col("_close._day") == today
    return (j.withColumn("daily_pnl_usd", F.when(same_day, F.col("_close.daily_pnl")).otherwise(F.lit(0.0)))
            .withColumn("stops_today", F.when(same_day, F.col("_close.stops")).otherwise(F.lit(0)))
            .withColumn("cooldown_until", F.col("_close.matched_ts") + COOLDOWN_MS)
            .withColumn("position_open", F.coalesce(F.col("_last.kind") == "open", F.lit(False)))
            .drop("_close", "_last"))


def _data_age() -> F.Column:
    """Age of the older data behind a decision, which falls when the swap book arrives."""
    return F.col("local_timestamp") - F.greatest("timestamp", "spot_ts")


def _spread_bps() -> F.Column:
    return F.try_divide(F.col("spread"), F.col("mid")) * 1e4


def signal_verdict(trading_enabled: bool = True) -> F.Column:
    """The first reason against a signal, or ``ok``."""
    return (F.when(_data_age() > MAX_STALE_MS, "stale")
            .when(F.lit(not trading_enabled), "trading_disabled")
            .when(F.col("timestamp") < F.col("cooldown_until"), "cooldown")
            .when(F.col("daily_pnl_usd") <= DAILY_LOSS_LIMIT_USD, "daily_loss_limit")
            .when(F.col("stops_today") >= MAX_STOPS, "stop_limit")
            .when(F.col("position_open"), "position_open")
            .when(F.col("notional_usd") > MAX_NOTIONAL_USD, "notional_too_large")
            .when(F.col("mid").isNull() | (F.col("mid") <= 0) | F.col("spread").isNull() | (F.col("spread") < 0),
                  "bad_quote")
            .when(_spread_bps() > MAX_SPREAD_BPS, "spread_too_wide")
            .when(F.col("edge_bps") <= COST_BPS, "edge_below_cost")
            .otherwise("ok"))


def risk_gate_rows(spark: SparkSession, root: str, trading_enabled: bool = True) -> DataFrame:
    s = symbol_state(spark, root, edge_rows(spark, root).where(F.col("signal") == 1))
    return s.withColumn("reason", signal_verdict(trading_enabled)).withColumn("allowed", F.col("reason") == "ok")


def risk_gate(spark: SparkSession, root: str) -> DataFrame:
    """Allow or reject each edge signal with the first failing reason."""
    return risk_gate_rows(spark, root).select(*BOOK_ID, "edge_bps", "notional_usd", "daily_pnl_usd", "stops_today",
                                              "position_open", "allowed", "reason")


def open_verdict(cost_bps: float = COST_BPS) -> F.Column:
    """The first reason against opening a position for an account, or ``ok``.

    Reads the signal's own columns, the symbol's trading state, and the account
    as of the signal: ``equity``, ``floor``, ``account_reason``, ``account_ms``
    (when the snapshot was taken), ``held`` and ``required_margin``.
    """
    notional, equity = F.col("notional_usd"), F.col("equity")
    account_age = F.col("local_timestamp") - F.col("account_ms")
    headroom = equity - notional * cost_bps / 1e4 - (F.col("floor") + HEADROOM_USD)
    return (F.when(F.col("account_reason").isNull(), "no_account_snapshot")
            .when(F.coalesce((account_age < 0) | (account_age > MAX_STALE_MS), F.lit(True)), "account_stale")
            .when(F.col("account_reason") != "ok", F.concat(F.lit("account_"), F.col("account_reason")))
            .when(_data_age() > MAX_STALE_MS, "stale")
            .when(F.col("timestamp") < F.col("cooldown_until"), "cooldown")
            .when(F.col("stops_today") >= MAX_STOPS, "stop_limit")
            .when(F.col("held"), "position_open")
            .when((notional <= 0) | (notional > MAX_NOTIONAL_USD), "notional")
            .when(F.col("required_margin") > equity, "margin")
            .when(F.col("spread").isNull() | (F.col("spread") < 0) | (_spread_bps() > MAX_SPREAD_BPS), "spread")
            .when(F.col("edge_bps") <= cost_bps, "edge_below_cost")
            .when(headroom <= 0, "headroom")
            .otherwise("ok"))


def portfolio_gate(spark: SparkSession, root: str, cost_bps: float = COST_BPS) -> DataFrame:
    """Account-level gate for open actions (edge signals) and close actions (journalled closes).

    Accounts are paired with actions through the symbols they have filled
    (an equi-join, not all pairs).  Account state, positions and margin are
    taken as of the action, and an account snapshot over three seconds old
    allows no opens.  ``open_verdict`` gives the order of the tests; a close
    passes when the account holds a position in the symbol.
    """
    sig = symbol_state(spark, root, edge_rows(spark, root).where(F.col("signal") == 1))
    pairs = fills(spark, root).select("account_id", F.substring_index("symbol", ":", 1).alias("symbol"),
                                      F.col("symbol").alias("venue_symbol")).distinct()
    s = sig.join(pairs, "symbol")
    acct = account_risk_monitor(spark, root).select("account_id", "received_ms", "updated_at", "margin_balance",
                                                    "effective_floor", "reason")
    pos = positions(spark, root)
    margin = pos.groupBy("account_id", "received_ms").agg(
        F.sum(F.abs("notional") / leverage(F.col("symbol"))).alias("required_margin"),
        F.collect_set("symbol").alias("open_symbols"))
    j = asof_join(s, [Side(acct, "_acct", ["margin_balance", "effective_floor", "reason", "updated_at"], time_col="received_ms",
                           tie=["updated_at"]),
                      Side(margin, "_pos", ["required_margin", "open_symbols"], time_col="received_ms")],
                  keys=["account_id"])
    need = F.coalesce("_pos.required_margin", F.lit(0.0)) + F.abs("notional_usd") / leverage(F.col("symbol"))
    held = F.coalesce(F.array_contains(F.col("_pos.open_symbols"), F.col("venue_symbol")), F.lit(False))
    j = j.withColumns({"equity": F.col("_acct.margin_balance"), "floor": F.col("_acct.effective_floor"),
                       "account_reason": F.col("_acct.reason"), "account_ms": F.col("_acct.updated_at"),
                       "required_margin": need, "held": held}).withColumn("reason", open_verdict(cost_bps))
    opens = j.select(*BOOK_ID, "account_id", F.lit("open").alias("action"), "notional_usd", "required_margin", "equity",
                     (F.col("reason") == "ok").alias("allowed"), "reason")
    # close actions: every journalled close, for each account trading its symbol, passes when the
    # account's latest position snapshot holds that symbol
    c = closes(read_journal(spark, root)).select("symbol", F.col("ts").alias("timestamp"), "log_file", "line_no")
    c = c.join(pairs, "symbol")
    cj = asof_join(c, [Side(margin, "_pos", ["required_margin", "open_symbols"], time_col="received_ms"),
                       Side(acct, "_acct", ["margin_balance"], time_col="received_ms", tie=["updated_at"])],
                   keys=["account_id"])
    close_reason = F.when(held, "ok").otherwise("no_position")
    shuts = cj.select(F.lit(None).cast("string").alias("exchange_id"), "symbol", "timestamp",
                      F.lit(None).cast("long").alias("local_timestamp"), F.lit(None).cast("long").alias("nonce"),
                      "account_id", F.lit("close").alias("action"), F.lit(None).cast("double").alias("notional_usd"),
                      F.col("_pos.required_margin").alias("required_margin"),
                      F.col("_acct.margin_balance").alias("equity"), (close_reason == "ok").alias("allowed"),
                      close_reason.alias("reason"))
    return opens.unionByName(shuts)
