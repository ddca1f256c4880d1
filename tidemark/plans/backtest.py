"""Fixed-threshold trend rule: signals, their return statistics, exits and trades.

Entries are rows of the study table whose eight features reach the fixed
raw thresholds.  Each entry buys at mid moved 2 bps up and is closed at the
first later study row (in book order) that takes profit at 8 bps, stops at
-6 bps, or has been held 5 s, tested in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.asof import Side, asof_join
from tidemark.operators.sampling import select_sequential
from tidemark.operators.series import BOOK_ORDER, DAY_MS, SERIES, running
from tidemark.plans.research import ENTRY_THRESHOLDS, HORIZONS, study_rows
from tidemark.session import reuse

BOOK_ID = SERIES + BOOK_ORDER
TAKE_PROFIT_BPS = 8.0
STOP_LOSS_BPS = -6.0
MAX_HOLD_MS = 5_000
COOLDOWN_MS = 1_000
SLIPPAGE = 2e-4
HALT_DRAWDOWN = 0.035

EXIT_COLUMNS = ["exit_ts", "hold_ms", "entry_price", "exit_price", "gross_bps", "net_bps", "reason"]


def signal_col() -> F.Column:
    cond = None
    for f, v in ENTRY_THRESHOLDS.items():
        c = (F.col(f) > v) if f == "spot_obi_l1" else (F.col(f) >= v)
        cond = c if cond is None else (cond & c)
    return F.when(cond, 1).otherwise(0)


def threshold_signal(spark: SparkSession, root: str) -> DataFrame:
    """Long entry flag per study row when all eight features reach the fixed thresholds."""
    return study_rows(spark, root).select(*BOOK_ID, signal_col().alias("signal"))


def signal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Forward-return statistics of the signal rows per series and horizon."""
    sel = study_rows(spark, root).where(signal_col() == 1)
    aggs = [F.count(F.lit(1)).alias("count")]
    for h in HORIZONS:
        r = F.col(f"fwd_{h}s")
        aggs += [F.avg(r).alias(f"_a{h}"), F.median(r).alias(f"_m{h}"), F.stddev_samp(r).alias(f"_s{h}")]
    g = sel.groupBy(*SERIES).agg(*aggs)
    per_h = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon_s"), F.col(f"_a{h}").alias("avg"),
                                         F.col(f"_m{h}").alias("median"), F.col(f"_s{h}").alias("std"))
                                for h in HORIZONS]))
    g = g.select(*SERIES, "count", per_h.alias("_h"))
    return g.select(*SERIES, F.col("_h.horizon_s").alias("horizon_s"), "count", F.col("_h.avg").alias("avg"),
                    F.col("_h.median").alias("median"), F.col("_h.std").alias("std"),
                    (F.col("_h.avg") * F.sqrt("count")).alias("score"))


def _gross(exit_mid, entry_price):
    return (exit_mid * (1 - SLIPPAGE) - entry_price) / entry_price * 1e4


def first_touch(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Exit of every entry, scored on its own; entries without an exit keep null exit columns.

    Rows strictly after the entry and before the deadline are found with a
    binned range join (bins of the holding time, two per entry); the first
    row at or after the deadline is a forward as-of lookup, written as a
    backward one on negated time.
    """
    e = entries.select(*BOOK_ID, (F.col("mid") * (1 + SLIPPAGE)).alias("entry_price"))
    e_bins = e.withColumn("_bin", F.floor(F.col("timestamp") / MAX_HOLD_MS).cast("long")).select(
        "*", F.explode(F.array(F.col("_bin"), F.col("_bin") + 1)).alias("_probe"))
    path = rows.select(*SERIES, F.col("timestamp").alias("_t"), F.col("local_timestamp").alias("_l"),
                       F.col("nonce").alias("_n"), F.col("mid").alias("_mid"))
    p_bins = path.withColumn("_probe", F.floor(F.col("_t") / MAX_HOLD_MS).cast("long"))
    later = (F.struct("_t", "_l", "_n") > F.struct("timestamp", "local_timestamp", "nonce"))
    j = e_bins.join(p_bins, SERIES + ["_probe"]).where(later & (F.col("_t") < F.col("timestamp") + MAX_HOLD_MS))
    j = j.withColumn("_g", _gross(F.col("_mid"), F.col("entry_price")))
    hit = j.where((F.col("_g") >= TAKE_PROFIT_BPS) | (F.col("_g") <= STOP_LOSS_BPS)).groupBy(*BOOK_ID).agg(
        F.min_by(F.struct("_t", "_mid"), F.struct("_t", "_l", "_n")).alias("_early"))

    # the first row at or after the deadline, by negated time
    neg_left = e.withColumn("_neg_deadline", -(F.col("timestamp") + MAX_HOLD_MS))
    neg_path = path.select(*SERIES, (-F.col("_t")).alias("_neg_t"), (-F.col("_l")).alias("_nl"),
                           (-F.col("_n")).alias("_nn"), "_t", "_mid")
    late = asof_join(neg_left, [Side(neg_path, "_late", ["_t", "_mid"], time_col="_neg_t", tie=["_nl", "_nn"])],
                     left_time="_neg_deadline").drop("_neg_deadline")
    out = late.join(hit, BOOK_ID, "left")
    ex = F.coalesce(F.col("_early"), F.struct(F.col("_late._t").alias("_t"), F.col("_late._mid").alias("_mid")))
    out = out.withColumn("_x", ex)
    gross = _gross(F.col("_x._mid"), F.col("entry_price"))
    hold = F.col("_x._t") - F.col("timestamp")
    reason = (F.when(gross >= TAKE_PROFIT_BPS, "take_profit").when(gross <= STOP_LOSS_BPS, "stop_loss")
              .when(hold >= MAX_HOLD_MS, "max_hold"))
    return out.select(*BOOK_ID, F.col("_x._t").alias("exit_ts"), hold.alias("hold_ms"), "entry_price",
                      (F.col("_x._mid") * (1 - SLIPPAGE)).alias("exit_price"), gross.alias("gross_bps"),
                      gross.alias("net_bps"), reason.alias("reason"))


def first_touch_exits(spark: SparkSession, root: str) -> DataFrame:
    """Exit of each long signal entry, scored on its own, by the trend exit rules."""
    rows = study_rows(spark, root)
    entries = rows.where(signal_col() == 1)
    return first_touch(rows, entries).where(F.col("exit_ts").isNotNull())


def trend_backtest_rows(rows: DataFrame) -> DataFrame:
    """Non-overlapping trades: an entry is taken when flat and a cooldown past the last exit."""
    cands = reuse(first_touch(rows, rows.where(signal_col() == 1)))
    cands = cands.withColumn("_release", F.col("exit_ts") + COOLDOWN_MS)
    taken = select_sequential(cands, SERIES, BOOK_ORDER, "_release")
    return taken.where(F.col("exit_ts").isNotNull()).select(*BOOK_ID, *EXIT_COLUMNS)


def trend_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Non-overlapping trend trades per series, exit by first touch."""
    return trend_backtest_rows(study_rows(spark, root))


def drawdown_halt_rows(trades: DataFrame, limit: float = HALT_DRAWDOWN) -> DataFrame:
    trades = reuse(trades)
    order = ["exit_ts", "timestamp", "local_timestamp", "nonce"]
    day = F.floor(F.col("exit_ts") / DAY_MS)
    c = running(trades, SERIES, order, day, {"cum_return": ("sum", F.col("net_bps") / 1e4)})
    c = running(c, SERIES, order, day, {"_runmax": ("max", F.col("cum_return"))})
    c = c.withColumn("peak", F.greatest(F.lit(0.0), F.col("_runmax"))).withColumn(
        "drawdown", F.col("peak") - F.col("cum_return"))
    c = running(c, SERIES, order, day, {"halted": ("any", F.col("drawdown") > limit)})
    return c.select(*BOOK_ID, "exit_ts", "cum_return", "peak", "drawdown", "halted")


def drawdown_halt(spark: SparkSession, root: str) -> DataFrame:
    """Backtest trades flagged from the first drawdown beyond 3.5% onward."""
    return drawdown_halt_rows(trend_backtest(spark, root))
