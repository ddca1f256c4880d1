"""Per-book market features: bars, imbalance, order flow, returns, volatility.

Every job reads stored tables from a folder and returns a DataFrame.  Books
are the distinct stored rows, ordered within a series (exchange_id, symbol)
by timestamp, then receipt time, then nonce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import book as B
from tidemark.operators.asof import Side, asof_join
from tidemark.operators.bars import BAR_LENGTHS_MS, book_ofi_bars, trade_bars
from tidemark.operators.ranks import round_half_away, values_at
from tidemark.operators.series import (BOOK_ORDER, HOUR_MS, MINUTE_MS, SERIES, SLICE_MS, lag_lead,
                                       running, windowed, with_index)
from tidemark.session import reuse
from tidemark.sources.recordings import DenseRecordings
from tidemark.sources.tables import books, distinct_table, trades

BOOK_ID = SERIES + BOOK_ORDER
RETURN_MINUTES = (1, 5, 15, 60)


# ---------------------------------------------------------------- bars

def trade_flow_bars(spark: SparkSession, root: str) -> DataFrame:
    """Right-closed trade bars at 1 s to 120 s for spot and swap trades."""
    t = trades(spark, root, "spot").unionByName(trades(spark, root, "swap"))
    return trade_bars(t).select(
        "exchange_id", "mkt_type", "symbol", "bar_ms", "bar_end", "turnover",
        "signed_turnover", "signed_amount", "trades")


def ofi_bars(spark: SparkSession, root: str) -> DataFrame:
    """Order-flow imbalance summed within right-closed bars, spot and swap books."""
    cols = ["exchange_id", "symbol", "mkt_type", "bid_prices", "bid_volumes", "ask_prices",
            "ask_volumes", "nonce", "timestamp", "local_timestamp"]
    b = books(spark, root, "spot").select(*cols).unionByName(books(spark, root, "swap").select(*cols))
    return book_ofi_bars(b).select("exchange_id", "mkt_type", "symbol", "bar_ms", "bar_end", "ofi", "books")


def _resample_last(swap: DataFrame) -> DataFrame:
    return (
        swap.where(B.mid().isNotNull())
        .select(*SERIES, *BOOK_ORDER, B.mid().alias("mid"),
                B.right_closed_end("timestamp", 1000).alias("second_end"))
        .groupBy(*SERIES, "second_end")
        .agg(F.max_by("mid", F.struct(*BOOK_ORDER)).alias("mid"))
    )


def resample_last(spark: SparkSession, root: str) -> DataFrame:
    """Last swap mid per series in each non-empty right-closed second."""
    return _resample_last(books(spark, root, "swap")).select("exchange_id", "symbol", "second_end", "mid")


def _realized_vol(seconds: DataFrame, minutes=RETURN_MINUTES, coverage: float = 0.98,
                  prefix: str = "rv_") -> DataFrame:
    import math

    ix = with_index(seconds, SERIES, ["second_end"], time_col="second_end")
    ix = lag_lead(ix, SERIES, "idx", {"_prev": ("mid", -1)})
    r = ix.withColumn("_r", F.log(F.col("mid") / F.col("_prev"))).withColumn("_r2", F.col("_r") * F.col("_r"))
    longest = max(minutes) * MINUTE_MS
    cols = {
        "_cs": lambda w, p: F.sum("_r2").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_cn": lambda w, p: F.count("_r").over(w.rowsBetween(Window.unboundedPreceding, 0)),
    }
    for m in minutes:
        cols[f"_ps{m}"] = (lambda w, p, m=m: F.last("_cs").over(
            w.rangeBetween(Window.unboundedPreceding, -m * MINUTE_MS)))
        cols[f"_pn{m}"] = (lambda w, p, m=m: F.last("_cn").over(
            w.rangeBetween(Window.unboundedPreceding, -m * MINUTE_MS)))
    out = windowed(r, SERIES, "second_end", ["second_end"], max(SLICE_MS, longest), longest, 0, cols)
    for m in minutes:
        s = F.col("_cs") - F.coalesce(F.col(f"_ps{m}"), F.lit(0.0))
        n = F.col("_cn") - F.coalesce(F.col(f"_pn{m}"), F.lit(0))
        need = math.ceil(m * 60 * coverage)
        out = out.withColumn(f"{prefix}{m}m", F.when(n >= need, F.sqrt(F.greatest(s, F.lit(0.0))) * 1e4))
    return out


def realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Realized volatility of one-second swap mid returns over 1 to 60 minutes."""
    out = _realized_vol(_resample_last(books(spark, root, "swap")))
    return out.select("exchange_id", "symbol", "second_end", "rv_1m", "rv_5m", "rv_15m", "rv_60m")


# ---------------------------------------------------------------- row measures

def book_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Volume imbalance at depths 1, 3, 5, 10 and 20 for every distinct book."""
    cols = ["exchange_id", "symbol", "timestamp", "local_timestamp", "nonce", "mkt_type",
            "bid_volumes", "ask_volumes"]
    b = books(spark, root, "spot").select(*cols).unionByName(books(spark, root, "swap").select(*cols))
    return b.select(*cols[:6], *[B.imbalance(d).alias(f"obi_{d}") for d in (1, 3, 5, 10, 20)])


def signed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Turnover and signed amount and turnover per stored trade."""
    t = trades(spark, root, "spot").unionByName(trades(spark, root, "swap"))
    to = F.col("price") * F.col("amount")
    return t.select(
        "exchange_id", "mkt_type", "symbol", "trade_id", "timestamp", to.alias("turnover"),
        B.trade_sign().alias("sign"), (B.trade_sign() * F.col("amount")).alias("signed_amount"),
        (B.trade_sign() * to).alias("signed_turnover"))


def with_ofi(swap: DataFrame, name: str = "ofi") -> DataFrame:
    """Add the level-one OFI term of each book against the previous book of its series."""
    ix = with_index(swap, SERIES, BOOK_ORDER)
    ix = ix.select("*", B.level("bid_prices").alias("_bp"), B.level("bid_volumes").alias("_bv"),
                   B.level("ask_prices").alias("_ap"), B.level("ask_volumes").alias("_av"))
    ix = lag_lead(ix, SERIES, "idx", {f"_p{c}": (c, -1) for c in ("_bp", "_bv", "_ap", "_av")})
    term = B.ofi_term(F.col("_bp"), F.col("_bv"), F.col("_ap"), F.col("_av"),
                      F.col("_p_bp"), F.col("_p_bv"), F.col("_p_ap"), F.col("_p_av"))
    return ix.withColumn(name, term).drop("_bp", "_bv", "_ap", "_av", "_p_bp", "_p_bv", "_p_ap", "_p_av")


def order_flow_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Level-one OFI of each swap book against the previous book of its series."""
    return with_ofi(books(spark, root, "swap")).select(*BOOK_ID, "ofi")


def forward_return_cols(df: DataFrame, horizons_s=(1, 2, 3, 4, 5), tick_ms: int = 100,
                        rows_per_second: int | None = None, idx: str = "idx") -> DataFrame:
    """Forward mid returns in bps a fixed number of rows ahead (rows, not time)."""
    spec = {}
    for h in horizons_s:
        n = (h * 1000) // tick_ms if rows_per_second is None else h * rows_per_second
        spec[f"_fm{h}"] = ("mid", n)
    out = lag_lead(df, SERIES, idx, spec)
    for h in horizons_s:
        out = out.withColumn(f"fwd_{h}s", (F.try_divide(F.col(f"_fm{h}"), F.col("mid")) - 1) * 1e4).drop(f"_fm{h}")
    return out


def forward_return(spark: SparkSession, root: str) -> DataFrame:
    """Forward swap mid return 10 to 50 rows ahead, horizons of 1 to 5 s at 100 ms ticks."""
    ix = with_index(books(spark, root, "swap").withColumn("mid", B.mid()), SERIES, BOOK_ORDER)
    out = forward_return_cols(ix)
    return out.select(*BOOK_ID, "fwd_1s", "fwd_2s", "fwd_3s", "fwd_4s", "fwd_5s")


# ---------------------------------------------------------------- returns and windows

def trailing_return_cols(swap: DataFrame, minutes=RETURN_MINUTES) -> DataFrame:
    """Add ``ret_{m}m`` and ``abs_ret_{m}m`` against the last mid at or before t - m."""
    base = swap.select(*BOOK_ID, B.mid().alias("mid"))
    out = asof_join(base, [], earlier={f"_past{m}": ("mid", m * MINUTE_MS) for m in minutes}, order=["local_timestamp", "nonce"])
    for m in minutes:
        ret = (F.try_divide(F.col("mid"), F.col(f"_past{m}")) - 1) * 1e4
        out = out.withColumn(f"ret_{m}m", ret).withColumn(f"abs_ret_{m}m", F.abs(ret))
    return out.drop(*[f"_past{m}" for m in minutes])


def trailing_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return in bps of each swap book against the last mid 1, 5, 15 and 60 minutes earlier."""
    out = trailing_return_cols(books(spark, root, "swap"))
    return out.select(*BOOK_ID, *[f"ret_{m}m" for m in RETURN_MINUTES],
                      *[f"abs_ret_{m}m" for m in RETURN_MINUTES])


def hourly_bid_cols(b: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Mean and population variance of ``_bid`` over (t - window, t], as ``bid_mean_1h`` and ``bid_var_1h``.

    Time is cut into blocks as long as the frame.  A frame is the part of its
    own block up to the row and the rest of the block before; count, mean and
    variance of both parts are running values, merged without taking a
    difference of large sums, so quiet hours after busy ones stay exact.
    """
    block = Window.partitionBy(*SERIES, "_blk")
    upto = block.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    onward = block.orderBy(F.desc("timestamp")).rangeBetween(Window.unboundedPreceding, 0)

    def moments(w):
        parts = {"n": F.count, "mean": F.avg, "var": F.var_pop, "lo": F.min, "hi": F.max}
        return F.struct(*[of("_bid").over(w).alias(name) for name, of in parts.items()])

    rows = b.select(*BOOK_ID, "_bid", F.floor(F.col("timestamp") / window_ms).alias("_blk"))
    rows = rows.withColumn("_own", moments(upto)).withColumn("_rest", moments(onward))
    far = rows.select(*SERIES, (-F.col("timestamp")).alias("_neg_t"), "_blk", "_rest")
    rows = rows.drop("_rest").withColumn("_neg_start", -(F.col("timestamp") - window_ms + 1))
    j = asof_join(rows, [Side(far, "_far", ["_blk", "_rest"], time_col="_neg_t")], left_time="_neg_start")
    own, rest = F.col("_own"), F.when(F.col("_far._blk") == F.col("_blk") - 1, F.col("_far._rest"))
    j = j.select(*BOOK_ID, own.alias("a"), F.coalesce(rest, F.struct(
        F.lit(0).cast("long").alias("n"), own.mean.alias("mean"), F.lit(0.0).alias("var"), own.lo.alias("lo"), own.hi.alias("hi"))).alias("z"))
    n, gap = F.col("a.n") + F.col("z.n"), F.col("z.mean") - F.col("a.mean")
    var = (F.col("a.n") * F.col("a.var") + F.col("z.n") * F.col("z.var")) / n + gap * gap * F.col("a.n") / n * F.col("z.n") / n
    flat = F.least("a.lo", "z.lo") == F.greatest("a.hi", "z.hi")  # means of equal values may differ in their last digit
    return j.select(*BOOK_ID, (F.col("a.mean") + gap * F.col("z.n") / n).alias("bid_mean_1h"),
                    F.when(flat, 0.0).otherwise(var).alias("bid_var_1h"))


def volatility_regime(spark: SparkSession, root: str, window_ms: int = HOUR_MS, z_rows: int = 100) -> DataFrame:
    """Hourly coefficient of variation of the best swap bid and its 100-row z-score."""
    b = books(spark, root, "swap").where(F.size("bid_prices") > 0).withColumn("_bid", B.best_bid())
    tw = hourly_bid_cols(b, window_ms).withColumn("bid_std_1h", F.sqrt("bid_var_1h")).withColumn(
        "cv", F.try_divide(F.col("bid_std_1h"), F.col("bid_mean_1h")) * 100)
    ix = with_index(tw, SERIES, BOOK_ORDER)
    zc = {
        "_zn": lambda w, p: F.count(F.lit(1)).over(w.rowsBetween(1 - z_rows, 0)),
        "_zm": lambda w, p: F.avg("cv").over(w.rowsBetween(1 - z_rows, 0)),
        "_zs": lambda w, p: F.stddev_pop("cv").over(w.rowsBetween(1 - z_rows, 0)),
    }
    z = windowed(ix, SERIES, "idx", ["idx"], 100_000, z_rows - 1, 0, zc)
    z = z.withColumn("cv_z", F.when((F.col("_zn") == z_rows) & (F.col("_zs") != 0),
                                    (F.col("cv") - F.col("_zm")) / F.col("_zs")))
    first = b.groupBy(*SERIES).agg(F.min("timestamp").alias("_first"))
    return (
        z.join(first, SERIES)
        .where(F.col("timestamp") >= F.col("_first") + window_ms)
        .select(*BOOK_ID, "bid_mean_1h", "bid_var_1h", "bid_std_1h", "cv", "cv_z")
    )


def volatility_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Values that separate calm and wild markets per series of the dense recordings.

    The hourly coefficient of variation at the levels 0.1 and 0.9, and its
    z-score at 0.9, each a value that occurs (nearest rank).
    """
    rows = reuse(volatility_regime(spark, DenseRecordings(root)).dropna())
    counts = rows.groupBy(*SERIES).agg(F.count("*").alias("rows"))
    out = counts
    for name, value, level in (("low_cv", "cv", 0.1), ("high_cv", "cv", 0.9), ("high_cv_z", "cv_z", 0.9)):
        wanted = counts.select(*SERIES, round_half_away((F.col("rows") - 1) * level).cast("long").alias("_pos"))
        out = out.join(values_at(rows, SERIES, value, wanted).select(*SERIES, F.col("_value").alias(name)), SERIES)
    return out


def rolling_mid_stats(spark: SparkSession, root: str, std_rows: int = 100, spread_rows: int = 20) -> DataFrame:
    """Trailing 100-row sample std of mid (forward filled, default 1) and 20-row mean spread."""
    b = books(spark, root, "swap").withColumn("mid", B.mid()).withColumn("spread", B.spread())
    ix = with_index(b, SERIES, BOOK_ORDER)
    cols = {
        "_mn": lambda w, p: F.count("mid").over(w.rowsBetween(1 - std_rows, 0)),
        "_ms": lambda w, p: F.stddev_samp("mid").over(w.rowsBetween(1 - std_rows, 0)),
        "_sn": lambda w, p: F.count("spread").over(w.rowsBetween(1 - spread_rows, 0)),
        "_sm": lambda w, p: F.avg("spread").over(w.rowsBetween(1 - spread_rows, 0)),
    }
    r = windowed(ix, SERIES, "idx", ["idx"], 100_000, max(std_rows, spread_rows) - 1, 0, cols)
    r = r.withColumn("mid_std_100", F.when(F.col("_mn") == std_rows, F.col("_ms"))).withColumn(
        "spread_mean_20", F.when(F.col("_sn") == spread_rows, F.col("_sm")))
    r = running(r, SERIES, ["idx"], F.floor(F.col("idx") / 100_000),
                {"_sig": ("last", F.col("mid_std_100"))})
    return r.select(*BOOK_ID, "mid_std_100", F.coalesce("_sig", F.lit(1.0)).alias("sigma"), "spread_mean_20")


def oi_momentum_cols(oi: DataFrame, rows: int = 10) -> DataFrame:
    ix = with_index(oi, SERIES, ["timestamp", "local_timestamp"])
    ix = lag_lead(ix, SERIES, "idx", {"_old": ("open_interest_amount", -rows), "next_timestamp": ("timestamp", 1)})
    return ix.withColumn("oi_momentum_10", F.coalesce(F.col("open_interest_amount") - F.col("_old"), F.lit(0.0)))


def oi_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Open-interest change over the last ten polls, and the next poll's time."""
    oi = distinct_table(spark, root, "open_interest_swap")
    return oi_momentum_cols(oi).select("exchange_id", "symbol", "timestamp", "local_timestamp",
                                       "open_interest_amount", "oi_momentum_10", "next_timestamp")


def trailing_flow_cols(swap: DataFrame, swap_trades: DataFrame, windows_ms=(1000, 2000),
                       keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """Sliding OFI over book pairs inside [t - w, t] and signed trade turnover
    over [u - w, u], u being the latest trade at or before the book."""
    longest = max(windows_ms)
    with_terms = with_ofi(swap, "_term")
    # One row per (series, timestamp): all terms, and the term of the first
    # book at that time (its predecessor lies before the frame).
    per_t = with_terms.groupBy(*SERIES, "timestamp").agg(
        F.coalesce(F.sum("_term"), F.lit(0.0)).alias("_T"),
        F.coalesce(F.min_by("_term", F.struct("local_timestamp", "nonce")), F.lit(0.0)).alias("_F"),
    )
    cols = {}
    for wms in windows_ms:
        cols[f"_sum{wms}"] = (lambda w, p, k=wms: F.sum("_T").over(w.rangeBetween(-k, 0)))
        cols[f"_first{wms}"] = (lambda w, p, k=wms: F.first("_F").over(w.rangeBetween(-k, 0)))
    per_t = windowed(per_t, SERIES, "timestamp", ["timestamp"], SLICE_MS, longest, 0, cols)
    ofi = per_t.select(*SERIES, "timestamp", *[
        (F.col(f"_sum{wms}") - F.col(f"_first{wms}")).alias(f"ofi_{wms // 1000}s") for wms in windows_ms])

    tr = swap_trades.groupBy(*SERIES, "timestamp").agg(
        F.sum(B.trade_sign() * F.col("price") * F.col("amount")).alias("_st"))
    tcols = {f"flow_{wms // 1000}s": (lambda w, p, k=wms: F.sum("_st").over(w.rangeBetween(-k, 0)))
             for wms in windows_ms}
    tr = windowed(tr, SERIES, "timestamp", ["timestamp"], SLICE_MS, longest, 0, tcols)
    names = [f"flow_{wms // 1000}s" for wms in windows_ms]
    out = asof_join(swap.select(*BOOK_ID, *[c for c in swap.columns if c not in BOOK_ID and c in keep_cols])
                    .join(ofi, SERIES + ["timestamp"], "left"), [Side(tr, "_flow", names)])
    return out.select("*", *[F.col(f"_flow.{n}").alias(n) for n in names]).drop("_flow")


def trailing_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per swap book, sliding OFI and signed trade turnover over the trailing 1 and 2 s."""
    out = trailing_flow_cols(books(spark, root, "swap"), trades(spark, root, "swap"))
    return out.select(*BOOK_ID, "ofi_1s", "ofi_2s", "flow_1s", "flow_2s")


# ---------------------------------------------------------------- as-of alignments

def spot_side(spot: DataFrame, name: str = "_spot") -> Side:
    """The spot book as an as-of side, carrying only level-one values and its mid."""
    s = spot.select(*SERIES, *BOOK_ORDER, "bid_price", "ask_price", B.mid().alias("mid"),
                    B.level("bid_volumes").alias("bid_volume_1"), B.level("ask_volumes").alias("ask_volume_1"))
    return Side(s, name, ["bid_price", "ask_price", "mid", "bid_volume_1", "ask_volume_1"],
                tie=["local_timestamp", "nonce"])


def mark_side(mark: DataFrame, name: str = "_mark", tolerance: int | None = None) -> Side:
    return Side(mark.select(*SERIES, "timestamp", "local_timestamp", "mark_price", "index_price"),
                name, ["mark_price", "index_price"], tie=["local_timestamp"], tolerance=tolerance)


def asof_spot_book(spark: SparkSession, root: str) -> DataFrame:
    """Each swap book with the latest spot book at or before it, however old."""
    out = asof_join(books(spark, root, "swap").select(*BOOK_ID), [spot_side(books(spark, root, "spot"))])
    return out.select(*BOOK_ID, F.col("_spot.matched_ts").alias("spot_timestamp"),
                      F.col("_spot.bid_price").alias("spot_bid"), F.col("_spot.ask_price").alias("spot_ask"),
                      ((F.col("_spot.bid_price") + F.col("_spot.ask_price")) / 2).alias("spot_mid"))


def mark_within_tolerance(spark: SparkSession, root: str, tolerance_ms: int = 100) -> DataFrame:
    """Each swap book with the latest mark price at most ``tolerance_ms`` old."""
    out = asof_join(books(spark, root, "swap").select(*BOOK_ID),
                    [mark_side(distinct_table(spark, root, "mark_price_swap"), tolerance=tolerance_ms)])
    return out.select(*BOOK_ID, F.col("_mark.matched_ts").alias("mark_timestamp"),
                      F.col("_mark.mark_price").alias("mark_price"), F.col("_mark.index_price").alias("index_price"))


def basis_premium(spark: SparkSession, root: str) -> DataFrame:
    """Swap mid minus the as-of spot mid (null to 0) and minus the as-of mark price."""
    swap = books(spark, root, "swap").select(*BOOK_ID, B.mid().alias("swap_mid"))
    out = asof_join(swap, [spot_side(books(spark, root, "spot")),
                           mark_side(distinct_table(spark, root, "mark_price_swap"))])
    out = out.select(*BOOK_ID, "swap_mid", F.col("_spot.mid").alias("spot_mid"),
                     F.col("_mark.mark_price").alias("mark_price"))
    return out.select(*BOOK_ID, "swap_mid", "spot_mid", "mark_price",
                      F.coalesce(F.col("swap_mid") - F.col("spot_mid"), F.lit(0.0)).alias("basis"),
                      (F.col("swap_mid") - F.col("mark_price")).alias("premium"))


def bar_sides(bars: DataFrame, lengths, fields, prefix: str) -> list[Side]:
    """As-of sides for the latest completed non-empty bar of each length."""
    out = []
    for ms in lengths:
        b = bars.where(F.col("bar_ms") == ms)
        out.append(Side(b, f"{prefix}{ms}", list(fields), time_col="bar_end"))
    return out


def trade_acceleration(spark: SparkSession, root: str) -> DataFrame:
    """Last completed 10 s bar count over last completed 120 s bar count, per second."""
    bars = trade_bars(trades(spark, root, "swap"), (10000, 120000), keys=SERIES)
    out = asof_join(books(spark, root, "swap").select(*BOOK_ID), bar_sides(bars, (10000, 120000), ["trades"], "_bar"))
    c10, c120 = F.col("_bar10000.trades"), F.col("_bar120000.trades")
    return out.select(*BOOK_ID, c10.alias("count_10s"), c120.alias("count_120s"),
                      ((c10 / 10) / (c120 / 120 + 1e-8)).alias("trade_acceleration"))
