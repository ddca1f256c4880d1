"""Account replies from the exchange: orders, fills, balances, positions, and risk on them.

Replies are ``(account_id, kind, received_ms, payload)`` rows with a JSON
payload; exact repeated rows count once and unparsable payloads are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import book as B
from tidemark.operators.asof import Side, asof_join
from tidemark.operators.series import BOOK_ORDER, DAY_MS, SERIES, running
from tidemark.sources.feed import number, whole_number
from tidemark.sources.tables import books, read_table

STATIC_FLOOR = 94_000.0
DAILY_FLOOR_SHARE = 0.97
#: The risk day starts at 00:30 UTC.
RISK_DAY_OFFSET_MS = 1_800_000
MAX_SNAPSHOT_LAG_MS = 3_000
INITIAL_BALANCE = 100_000.0
SAFETY_BUFFER_SHARE = 0.0025
FILL_FEE = 0.0005


def replies(spark: SparkSession, root: str, kind: str) -> DataFrame:
    r = read_table(spark, root, "venue_replies").distinct()
    return r.where((F.col("kind") == kind) & F.get_json_object("payload", "$").isNotNull())


def _j(name: str):
    return F.get_json_object("payload", f"$.{name}")


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order replies as typed orders with effective price and position side."""
    r = replies(spark, root, "order")
    price = number(_j("price"))
    avg = number(_j("average"))
    cost = number(_j("cost"))
    return r.select(
        "account_id", "received_ms", whole_number(_j("timestamp")).alias("ts"), _j("id").alias("order_id"),
        _j("clientOrderId").alias("client_order_id"), _j("symbol").alias("symbol"), F.lit("swap").alias("mkt_type"),
        _j("side").alias("side"), F.when(_j("side") == "buy", "long").otherwise("short").alias("position_side"),
        _j("type").alias("order_type"), _j("status").alias("status"),
        F.coalesce(F.when(price != 0, price), F.when(avg != 0, avg), F.lit(0.0)).alias("price"),
        number(_j("amount")).alias("amount"),
        F.coalesce(F.when(cost != 0, cost), F.lit(0.0)).alias("notional_usd"),
        _j("reduceOnly").try_cast("boolean").alias("reduce_only"))


def fills(spark: SparkSession, root: str) -> DataFrame:
    r = replies(spark, root, "fill")
    return r.select(
        "account_id", "received_ms", whole_number(_j("timestamp")).alias("ts"), _j("id").alias("fill_id"),
        _j("order").alias("order_id"), _j("clientOrderId").alias("client_order_id"), _j("symbol").alias("symbol"),
        F.lit("swap").alias("mkt_type"), _j("side").alias("side"), number(_j("price")).alias("price"),
        number(_j("amount")).alias("amount"), number(_j("cost")).alias("cost"),
        number(_j("fee.cost")).alias("fee_cost"), _j("fee.currency").alias("fee_currency"),
        _j("takerOrMaker").alias("liquidity"))


def normalize_fills(spark: SparkSession, root: str) -> DataFrame:
    """Fill replies as typed fills with fee and liquidity."""
    return fills(spark, root)


def balances(spark: SparkSession, root: str) -> DataFrame:
    r = replies(spark, root, "balance")
    return r.select(
        "account_id", "received_ms", whole_number(_j("timestamp")).alias("updated_at"), F.lit("USDT").alias("asset"),
        number(_j("USDT.free")).alias("free_usdt"), number(_j("USDT.used")).alias("used_usdt"),
        number(_j("USDT.total")).alias("total_usdt"),
        number(_j("info.totalWalletBalance")).alias("wallet_balance"),
        number(_j("info.availableBalance")).alias("available_balance"),
        number(_j("info.totalUnrealizedProfit")).alias("unrealized_pnl"),
        number(_j("info.totalMarginBalance")).alias("margin_balance"))


def normalize_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance replies as account snapshots; balance is wallet balance, equity margin balance."""
    return balances(spark, root)


_POSITION = ("array<struct<symbol string, side string, contracts string, contractSize string, entryPrice string, "
             "markPrice string, notional string, unrealizedPnl string, initialMargin string, "
             "maintenanceMargin string, liquidationPrice string, marginMode string, timestamp string, "
             "info struct<breakEvenPrice string>>>")


def positions(spark: SparkSession, root: str) -> DataFrame:
    r = replies(spark, root, "position").where(F.ltrim("payload").startswith("["))
    e = r.select("account_id", "received_ms", F.posexplode(F.from_json("payload", _POSITION)).alias("_pos", "p"))
    p = F.col("p")
    rows = e.select(
        "account_id", "received_ms", "_pos", p["symbol"].alias("symbol"), p["side"].alias("side"),
        number(p["contracts"]).alias("contracts"), number(p["contractSize"]).alias("contract_size"),
        number(p["entryPrice"]).alias("entry_price"), number(p["markPrice"]).alias("mark_price"),
        number(p["info"]["breakEvenPrice"]).alias("break_even_price"), number(p["notional"]).alias("notional"),
        number(p["unrealizedPnl"]).alias("unrealized_pnl"), number(p["initialMargin"]).alias("initial_margin"),
        number(p["maintenanceMargin"]).alias("maintenance_margin"),
        number(p["liquidationPrice"]).alias("liquidation_price"), p["marginMode"].alias("margin_mode"),
        whole_number(p["timestamp"]).alias("timestamp"))
    key = ["account_id", "received_ms", "symbol"]
    rest = [c for c in rows.columns if c not in key + ["_pos"]]
    first = rows.groupBy(*key).agg(F.min_by(F.struct(*rest), "_pos").alias("_r"))
    return first.select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def normalize_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position replies, one row per account snapshot and symbol (the first listed)."""
    return positions(spark, root)


def _risk_day() -> F.Column:
    return F.to_date(F.timestamp_millis(F.col("received_ms") - RISK_DAY_OFFSET_MS))


SNAPSHOT_ORDER = ["received_ms", "updated_at"]


def _with_floors(snap: DataFrame, eligible: F.Column) -> DataFrame:
    """Daily floor from the first eligible snapshot of each account's risk day."""
    snap = snap.withColumn("risk_day", _risk_day())
    first = snap.where(eligible).groupBy("account_id", "risk_day").agg(
        F.min_by("wallet_balance", F.struct(*SNAPSHOT_ORDER)).alias("_first_balance"))
    out = snap.join(first, ["account_id", "risk_day"], "left")
    return (out.withColumn("daily_floor", F.col("_first_balance") * DAILY_FLOOR_SHARE)
            .withColumn("static_floor", F.lit(STATIC_FLOOR))
            .withColumn("effective_floor", F.greatest("daily_floor", "static_floor")).drop("_first_balance"))


def equity_floors(spark: SparkSession, root: str) -> DataFrame:
    """Daily floor reset at 00:30 UTC, static floor, effective floor and a latching breach."""
    snap = _with_floors(balances(spark, root), F.col("wallet_balance").isNotNull())
    day = F.floor((F.col("received_ms") - RISK_DAY_OFFSET_MS) / DAY_MS)
    out = running(snap, ["account_id"], SNAPSHOT_ORDER, day,
                  {"breached": ("any", F.coalesce(F.col("margin_balance") <= F.col("effective_floor"), F.lit(False)))})
    return out.select("account_id", "received_ms", "updated_at", "risk_day", "daily_floor", "static_floor",
                      "effective_floor", "margin_balance", "breached")


def account_risk_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Gate each account snapshot for new positions, with the first failing reason."""
    snap = balances(spark, root).withColumn("lag_ms", F.col("received_ms") - F.col("updated_at"))
    stale = (F.col("lag_ms") < 0) | (F.col("lag_ms") > MAX_SNAPSHOT_LAG_MS)
    invalid = (F.col("wallet_balance").isNull() | F.col("margin_balance").isNull()
               | (F.col("wallet_balance") <= 0) | (F.col("margin_balance") <= 0))
    snap = snap.withColumn("_stale", F.coalesce(stale, F.lit(True))).withColumn("_invalid", invalid)
    snap = _with_floors(snap, ~F.col("_stale") & ~F.col("_invalid"))
    cand = (~F.col("_stale") & ~F.col("_invalid") & (F.col("margin_balance") <= F.col("effective_floor")))
    snap = snap.withColumn("_cand", F.coalesce(cand, F.lit(False)).cast("long"))
    day = F.floor((F.col("received_ms") - RISK_DAY_OFFSET_MS) / DAY_MS)
    snap = running(snap, ["account_id"], SNAPSHOT_ORDER, day, {"_breaches": ("sum", F.col("_cand"))})
    halted = (F.col("_breaches") - F.col("_cand")) > 0
    buffer = F.lit(SAFETY_BUFFER_SHARE * INITIAL_BALANCE)
    reason = (F.when(F.col("_stale"), "stale").when(F.col("_invalid"), "invalid").when(halted, "halted")
              .when(F.col("margin_balance") <= F.col("effective_floor"), "breach")
              .when(F.col("margin_balance") <= F.col("effective_floor") + buffer, "buffer").otherwise("ok"))
    return snap.select("account_id", "received_ms", "updated_at", "lag_ms", "effective_floor", "margin_balance",
                       (reason == "ok").alias("allowed"), reason.alias("reason"))


def leverage(symbol: F.Column) -> F.Column:
    return F.when(symbol.startswith("BTC/") | symbol.startswith("ETH/"), F.lit(5.0)).otherwise(F.lit(2.0))


def required_margin(spark: SparkSession, root: str) -> DataFrame:
    """Margin required by each position snapshot: absolute notional over leverage."""
    p = positions(spark, root)
    return p.groupBy("account_id", "received_ms").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum(F.abs("notional") / leverage(F.col("symbol"))).alias("required_margin"))


def risk_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Dollar loss limits and the per-trade budget per balance snapshot."""
    b = balances(spark, root).where(F.col("wallet_balance").isNotNull())
    w = F.col("wallet_balance")
    return b.select("account_id", "received_ms", "updated_at", (0.03 * w).alias("hard_daily"),
                    (0.06 * w).alias("hard_total"), (0.01 * w).alias("soft_daily"), (0.04 * w).alias("soft_total"),
                    (0.002 * w).alias("per_trade"))


def equity_curve(spark: SparkSession, root: str, fee: float = FILL_FEE, venue: str = "binance") -> DataFrame:
    """Cash, inventory and marked equity after each fill per account and symbol."""
    f = fills(spark, root)
    buy = F.col("side") == "buy"
    notional = F.col("price") * F.col("amount")
    f = f.withColumn("_cash", F.when(buy, -notional * (1 + fee)).otherwise(notional * (1 - fee))).withColumn(
        "_inv", F.when(buy, F.col("amount")).otherwise(-F.col("amount")))
    order = ["ts", "fill_id"]
    day = F.floor(F.col("ts") / DAY_MS)
    f = running(f, ["account_id", "symbol"], order, day, {"cash": ("sum", F.col("_cash")), "inventory": ("sum", F.col("_inv"))})
    left = f.select("account_id", F.col("symbol").alias("fill_symbol"), "fill_id", "ts", "cash", "inventory",
                    F.lit(venue).alias("exchange_id"), F.substring_index("symbol", ":", 1).alias("symbol"))
    mids = books(spark, root, "swap").select(*SERIES, *BOOK_ORDER, B.mid().alias("mid"))
    j = asof_join(left, [Side(mids, "_book", ["mid"], tie=["local_timestamp", "nonce"])], left_time="ts")
    return j.select("account_id", F.col("fill_symbol").alias("symbol"), "fill_id", "ts", "cash", "inventory",
                    F.col("_book.mid").alias("mid"),
                    (F.col("cash") + F.col("inventory") * F.col("_book.mid")).alias("equity"))
