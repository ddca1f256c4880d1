"""The taker feature table, the training set built on it, and the trigger model.

Taker features hold one row per swap book: imbalance, the last completed
non-empty trade and OFI bars, trade acceleration, trailing returns, realized
volatility, and spot book, mark price and open interest as of the book, all
taken in one multi-way as-of join.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import book as B
from tidemark.operators.asof import Side, asof_join
from tidemark.operators.bars import book_ofi_bars, trade_bars
from tidemark.operators.series import BOOK_ORDER, HOUR_MS, MINUTE_MS, SERIES
from tidemark.plans.features import RETURN_MINUTES, _realized_vol, _resample_last, bar_sides, mark_side
from tidemark.plans.labels import purged_split_rows, thin_by_gap_rows
from tidemark.session import reuse
from tidemark.sources.recordings import DenseRecordings
from tidemark.sources.tables import books, distinct_table, trades

BOOK_ID = SERIES + BOOK_ORDER
BAR_SECONDS = (10, 30, 60, 120)

TAKER_COLUMNS = (
    [f"realized_vol_bps_{m}m" for m in RETURN_MINUTES]
    + [f"return_bps_{m}m" for m in RETURN_MINUTES]
    + [f"abs_return_bps_{m}m" for m in RETURN_MINUTES]
    + [f"swap_trade_flow_{s}s" for s in BAR_SECONDS]
    + [c for s in BAR_SECONDS for c in (f"swap_trade_turnover_{s}s", f"swap_trade_count_{s}s")]
    + ["trade_count_acceleration"]
    + [f"swap_ob_ofi_{s}s" for s in BAR_SECONDS]
    + ["swap_obi_l5", "swap_obi_l1", "spot_obi_l5", "spot_obi_l1", "mark_price", "open_interest_amount",
       "micro_price_swap", "mid_price_swap", "mid_price_spot", "spread_swap", "best_bid", "best_ask"]
)

#: The 23 inputs of the trigger model.
MODEL_FEATURES = (
    ["past_range_bps_5m", "realized_vol_bps_1m", "realized_vol_bps_5m"]
    + [f"swap_trade_flow_{s}s" for s in BAR_SECONDS]
    + [f"swap_ob_ofi_{s}s" for s in BAR_SECONDS]
    + [c for s in BAR_SECONDS for c in (f"swap_trade_turnover_{s}s", f"swap_trade_count_{s}s")]
    + ["trade_count_acceleration", "swap_obi_l1", "swap_obi_l5", "spread_swap"]
)


def taker_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per swap book: the 42 taker features (plus the book id and series)."""
    # several steps read the books; only the deeper imbalance needs more than their best level
    top = {side: F.slice(side, 1, 1) for side in ("bid_prices", "bid_volumes", "ask_prices", "ask_volumes")}
    swap = reuse(books(spark, root, "swap").select(*BOOK_ID, B.imbalance(5).alias("swap_obi_l5"), *[c.alias(side) for side, c in top.items()]))
    spot = books(spark, root, "spot").select(*SERIES, *BOOK_ORDER, B.imbalance(1).alias("obi1"),
                                             B.imbalance(5).alias("obi5"), B.mid().alias("mid"))
    lengths = [s * 1000 for s in BAR_SECONDS]
    # each length of bar is a side of its own, and the join passes over its sides twice
    tbars = reuse(trade_bars(trades(spark, root, "swap"), lengths, keys=SERIES))
    obars = reuse(book_ofi_bars(swap, lengths, keys=SERIES))
    volatility = [f"realized_vol_bps_{m}m" for m in RETURN_MINUTES]
    rv = reuse(_realized_vol(_resample_last(swap), prefix="realized_vol_bps_").select(*SERIES, "second_end", *volatility))
    sides = (
        [Side(spot, "_spot", ["obi1", "obi5", "mid"], tie=["local_timestamp", "nonce"]),
         mark_side(distinct_table(spark, root, "mark_price_swap")),
         Side(distinct_table(spark, root, "open_interest_swap"), "_oi", ["open_interest_amount"],
              tie=["local_timestamp"]),
         Side(rv, "_rv", volatility, time_col="second_end")]
        + bar_sides(tbars, lengths, ["signed_turnover", "turnover", "trades"], "_tb")
        + bar_sides(obars, lengths, ["ofi"], "_ob")
    )
    left = swap.select(*BOOK_ID, B.mid().alias("mid_price_swap"), B.micro_price().alias("micro_price_swap"),
                       B.spread().alias("spread_swap"), B.best_bid().alias("best_bid"), B.best_ask().alias("best_ask"),
                       B.imbalance(1).alias("swap_obi_l1"), "swap_obi_l5")
    j = asof_join(left, sides, earlier={f"_past{m}": ("mid_price_swap", m * MINUTE_MS) for m in RETURN_MINUTES},
                  order=["local_timestamp", "nonce"])
    cols = [F.col(f"_rv.realized_vol_bps_{m}m").alias(f"realized_vol_bps_{m}m") for m in RETURN_MINUTES]
    for m in RETURN_MINUTES:
        ret = (F.try_divide(F.col("mid_price_swap"), F.col(f"_past{m}")) - 1) * 1e4
        cols += [ret.alias(f"return_bps_{m}m"), F.abs(ret).alias(f"abs_return_bps_{m}m")]
    for s in BAR_SECONDS:
        tb = f"_tb{s * 1000}"
        cols += [F.col(f"{tb}.signed_turnover").alias(f"swap_trade_flow_{s}s"),
                 F.col(f"{tb}.turnover").alias(f"swap_trade_turnover_{s}s"),
                 F.col(f"{tb}.trades").alias(f"swap_trade_count_{s}s"),
                 F.col(f"_ob{s * 1000}.ofi").alias(f"swap_ob_ofi_{s}s")]
    cols += [F.col("_spot.obi1").alias("spot_obi_l1"), F.col("_spot.obi5").alias("spot_obi_l5"),
             F.col("_spot.mid").alias("mid_price_spot"), F.col("_mark.mark_price").alias("mark_price"),
             F.col("_oi.open_interest_amount").alias("open_interest_amount")]
    out = j.select(*BOOK_ID, "mid_price_swap", "micro_price_swap", "spread_swap", "best_bid", "best_ask",
                   "swap_obi_l1", "swap_obi_l5", *cols)
    accel = (F.col("swap_trade_count_10s") / 10) / (F.col("swap_trade_count_120s") / 120 + 1e-8)
    return out.withColumn("trade_count_acceleration", accel)


def taker_features(spark: SparkSession, root: str) -> DataFrame:
    """The 42-column taker feature table per swap book."""
    return taker_rows(spark, root).select(*BOOK_ID, *TAKER_COLUMNS)


NEAR_MS, PATH_MS, SAMPLE_MS = 5 * MINUTE_MS, 15 * MINUTE_MS, MINUTE_MS
#: Fees of buying and selling, and the move within five minutes that counts as volatile.
COST_BPS, TRIGGER_BPS = 8.0, 12.0
OUTCOMES = ["max_net_bps", "time_to_max_minutes", "min_net_bps", "time_to_min_minutes", "end_net_bps", "end_timestamp", "past_range_bps_5m",
            "future_move_bps_5m", "future_up_bps_5m", "future_down_bps_5m", "volatility_trigger", "label"]


def outcomes(entries: DataFrame, rows: DataFrame) -> DataFrame:
    """What buying at each entry would have led to within 15 minutes, and how far the price moved around it.

    Both are feature rows.  They meet in blocks of an hour, which also hold the
    rows outside that their entries reach.  An entry reads its stretches of the
    block's sorted rows in place, so pairs of entries and rows are never built.
    Entries too close to the end of their series, or without a later row in time,
    are left out.
    """
    reached = F.sequence(F.floor((F.col("timestamp") - PATH_MS) / HOUR_MS), F.floor((F.col("timestamp") + NEAR_MS) / HOUR_MS))
    prices = ["best_bid", "best_ask", "mid_price_swap"]
    met = entries.select(*BOOK_ID, *prices, F.floor(F.col("timestamp") / HOUR_MS).alias("block"), F.lit(True).alias("entry")).unionByName(
        rows.select(*BOOK_ID, *prices, F.explode(reached).alias("block"), F.lit(False).alias("entry")))
    ids = [f"{name} {kind}" for name, kind in met.select(*BOOK_ID).dtypes]
    measured = OUTCOMES[:7] + ["future_up_bps_5m", "future_down_bps_5m"]
    columns = BOOK_ID + measured

    def look_around(met: pd.DataFrame) -> pd.DataFrame:
        asked, seen = met[met["entry"]], met[~met["entry"]].sort_values(BOOK_ORDER)
        t, bid, mid = (seen[c].to_numpy() for c in ("timestamp", "best_bid", "mid_price_swap"))
        order = list(zip(*[seen[c] for c in BOOK_ORDER]))
        found = []
        for e in asked.drop_duplicates(BOOK_ORDER).itertuples(index=False):
            at = (e.timestamp, e.local_timestamp, e.nonce)
            before, after = bisect_left(order, at), bisect_right(order, at)
            past = np.searchsorted(t, e.timestamp - NEAR_MS)
            near, end = np.searchsorted(t, [e.timestamp + NEAR_MS, e.timestamp + PATH_MS], side="right")
            if after == end:
                continue
            # a price of zero divides nothing: its figures are null
            m = e.mid_price_swap or np.nan
            net = (bid[after:end] / (e.best_ask or np.nan) - 1) * 1e4 - COST_BPS
            top, low = net.argmax(), net.argmin()
            minutes = (t[after:end] - e.timestamp) / MINUTE_MS
            was, soon = np.append(mid[past:before], e.mid_price_swap), np.append(mid[after:near], e.mid_price_swap)
            found.append((e.exchange_id, e.symbol, *at, net[top], minutes[top], net[low], minutes[low], net[-1], t[end - 1],
                          (was.max() - was.min()) / m * 1e4, (soon.max() / m - 1) * 1e4, (e.mid_price_swap / (soon.min() or np.nan) - 1) * 1e4))
        return pd.DataFrame(found, columns=columns)

    found = met.groupBy(*SERIES, "block").applyInPandas(
        look_around, ", ".join(ids + [f"{c} {'long' if c == 'end_timestamp' else 'double'}" for c in measured]))
    ends = rows.groupBy(*SERIES).agg(F.max("timestamp").alias("last"))
    found = found.join(ends, SERIES).where(F.col("last") >= F.col("timestamp") + PATH_MS)
    move = F.greatest("future_up_bps_5m", "future_down_bps_5m")
    label = (F.when((F.col("max_net_bps") >= 8) & (F.col("min_net_bps") > -16), "safe_profit")
             .when(F.col("max_net_bps") < 0, "no_profit").otherwise("neutral"))
    return found.withColumns({"future_move_bps_5m": move, "volatility_trigger": F.when(move >= TRIGGER_BPS, 1).otherwise(0),
                              "label": label}).select(*BOOK_ID, *OUTCOMES)


def training_rows(spark: SparkSession, source, gap_ms: int = SAMPLE_MS) -> DataFrame:
    """Complete taker-feature rows, at least ``gap_ms`` apart, with their outcomes."""
    complete = reuse(taker_features(spark, source).dropna())
    entries = reuse(thin_by_gap_rows(complete, gap_ms))
    return entries.join(outcomes(entries, complete), BOOK_ID)


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows for the taker model from the dense recordings, one a minute: all features and the outcome of buying there."""
    rows = training_rows(spark, DenseRecordings(root))
    return rows.select(*SERIES, "nonce", "timestamp", *TAKER_COLUMNS, *OUTCOMES)


def write_training_set(df: DataFrame, path: str) -> None:
    """Write a training set as zstd Parquet, partitioned by series."""
    df.write.mode("overwrite").option("compression", "zstd").partitionBy("exchange_id", "symbol").parquet(path)


def fit_trigger_model(spark: SparkSession, root: str) -> DataFrame:
    """Standardised L2 logistic regression of the volatility trigger, scored on train and test rows."""
    return fitted_scores(spark, root)[0]


def fitted_scores(spark: SparkSession, root: str, threshold: float = 0.5):
    """(scored rows, fitted model or None): one pooled model over all series.

    Features are standardised with the training rows' population mean and
    std; the penalty matches an L2 objective with unit inverse strength,
    regParam = 1/n; prediction is 1 at probability >= ``threshold``.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.feature import VectorAssembler

    labelled = reuse(training_rows(spark, DenseRecordings(root)))  # the split time is taken from all rows first
    rows = reuse(purged_split_rows(labelled, pooled=True))
    train = rows.where(F.col("split") == "train")
    # one row of means and population stds: bounded, so it is read on the driver
    stats = train.agg(F.count(F.lit(1)).alias("_n"),
                      *[F.avg(c).alias(f"_m_{c}") for c in MODEL_FEATURES],
                      *[F.stddev_pop(c).alias(f"_s_{c}") for c in MODEL_FEATURES]).first()
    n_train = stats["_n"]
    scaled = rows
    for c in MODEL_FEATURES:
        mean, sd = stats[f"_m_{c}"] or 0.0, stats[f"_s_{c}"] or 0.0
        z = (F.col(c) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.col(c) - F.lit(mean)
        scaled = scaled.withColumn(f"_z_{c}", F.coalesce(z, F.lit(0.0)))
    scaled = VectorAssembler(inputCols=[f"_z_{c}" for c in MODEL_FEATURES], outputCol="features",
                             handleInvalid="keep").transform(scaled)
    scaled = scaled.withColumn("label", F.col("volatility_trigger").cast("double"))
    out_cols = [*BOOK_ID, "split", "volatility_trigger"]
    if n_train == 0:
        empty = rows.select(*out_cols).withColumn("probability", F.lit(None).cast("double")).withColumn(
            "prediction", F.lit(None).cast("int")).limit(0)
        return empty, None
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / n_train, elasticNetParam=0.0,
                            standardization=False, maxIter=1000, tol=1e-8)
    model = lr.fit(scaled.where(F.col("split") == "train"))
    scored = model.transform(scaled)
    prob = F.get(vector_to_array("probability"), 1)
    return scored.select(*out_cols, prob.alias("probability"),
                         F.when(prob >= threshold, 1).otherwise(0).alias("prediction")), model
