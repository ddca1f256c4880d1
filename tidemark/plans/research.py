"""The threshold study: features, ranks, grid search, quantile tables, bucket studies.

The study table holds one row per swap book with eight imbalance, order-flow
and trade-flow features taken as of the book, and forward returns a fixed
number of rows ahead among the kept rows.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import book as B
from tidemark.operators.asof import Side, asof_join
from tidemark.operators.bars import book_ofi_bars, trade_bars
from tidemark.operators.ranks import average_rank, round_half_away, values_at
from tidemark.operators.series import BOOK_ORDER, SERIES, with_index
from tidemark.plans.features import bar_sides, forward_return_cols
from tidemark.session import reuse
from tidemark.sources.tables import books, trades

BOOK_ID = SERIES + BOOK_ORDER
STUDY_FEATURES = ["obi_l1", "spot_obi_l1", "ofi_1s", "ofi_2s", "flow_1s", "flow_2s", "spot_flow_1s", "spot_flow_2s"]
HORIZONS = (1, 2, 3, 4, 5)
#: Quantile grid of each study feature in the threshold search.
GRIDS = {
    "obi_l1": (0.95, 0.97, 0.98, 0.99),
    "spot_obi_l1": (0.90, 0.95, 0.97, 0.98),
    "ofi_1s": (0.90, 0.95, 0.97),
    "ofi_2s": (0.90, 0.95, 0.97),
    "flow_1s": (0.90, 0.95, 0.97, 0.98),
    "flow_2s": (0.90, 0.95, 0.97),
    "spot_flow_1s": (0.90, 0.95, 0.97),
    "spot_flow_2s": (0.90, 0.95, 0.97),
}
#: Fixed raw entry thresholds of the trend rule; spot imbalance is strict.
ENTRY_THRESHOLDS = {
    "obi_l1": 0.8768793173506705,
    "spot_obi_l1": 0.9307950374053251,
    "ofi_1s": 11.486,
    "ofi_2s": 20.408,
    "flow_1s": 70531.1612,
    "flow_2s": 148789.84949999998,
    "spot_flow_1s": 5136.091135500001,
    "spot_flow_2s": 12682.5922802,
}


def study_rows(spark: SparkSession, root: str, extra_depths: bool = False) -> DataFrame:
    """Per swap book: mid, imbalances, as-of bar features; forward returns among kept rows."""
    swap = books(spark, root, "swap")
    spot = books(spark, root, "spot").select(
        *SERIES, *BOOK_ORDER, B.imbalance(1).alias("obi_1"), B.imbalance(3).alias("obi_3"),
        B.imbalance(5).alias("obi_5"))
    ofi = book_ofi_bars(swap, (1000, 2000), keys=SERIES)
    swap_bars = trade_bars(trades(spark, root, "swap"), (1000, 2000), keys=SERIES)
    spot_bars = trade_bars(trades(spark, root, "spot"), (1000, 2000), keys=SERIES)
    sides = ([Side(spot, "_spot", ["obi_1", "obi_3", "obi_5"], tie=["local_timestamp", "nonce"])]
             + bar_sides(ofi, (1000, 2000), ["ofi"], "_ofi")
             + bar_sides(swap_bars, (1000, 2000), ["signed_turnover"], "_sw")
             + bar_sides(spot_bars, (1000, 2000), ["signed_turnover"], "_sp"))
    left = swap.select(*BOOK_ID, B.mid().alias("mid"), B.imbalance(1).alias("obi_l1"),
                       B.imbalance(3).alias("swap_obi_3"), B.imbalance(5).alias("swap_obi_5"))
    j = asof_join(left, sides)
    j = j.select(
        *BOOK_ID, "mid", "obi_l1", "swap_obi_3", "swap_obi_5",
        F.col("_spot.obi_1").alias("spot_obi_l1"), F.col("_spot.obi_3").alias("spot_obi_3"),
        F.col("_spot.obi_5").alias("spot_obi_5"),
        F.col("_ofi1000.ofi").alias("ofi_1s"), F.col("_ofi2000.ofi").alias("ofi_2s"),
        F.col("_sw1000.signed_turnover").alias("flow_1s"), F.col("_sw2000.signed_turnover").alias("flow_2s"),
        F.col("_sp1000.signed_turnover").alias("spot_flow_1s"), F.col("_sp2000.signed_turnover").alias("spot_flow_2s"),
    ).where(F.col("obi_l1").isNotNull() & F.col("spot_obi_l1").isNotNull() & F.col("ofi_1s").isNotNull()
            & F.col("flow_1s").isNotNull() & F.col("mid").isNotNull())
    ix = with_index(j, SERIES, BOOK_ORDER)
    out = forward_return_cols(ix, HORIZONS, rows_per_second=10)
    if not extra_depths:
        out = out.drop("swap_obi_3", "swap_obi_5", "spot_obi_3", "spot_obi_5")
    # every study job reads this table several times; materialise it once
    return reuse(out)


def research_features(spark: SparkSession, root: str) -> DataFrame:
    """The eight study features per swap book, with forward returns at 1 to 5 s."""
    return study_rows(spark, root).select(*BOOK_ID, "mid", *STUDY_FEATURES, *[f"fwd_{h}s" for h in HORIZONS])


# ---------------------------------------------------------------- ranks and quantiles

def _long(rows: DataFrame, features) -> DataFrame:
    return rows.select(*BOOK_ID, *features).unpivot(BOOK_ID, list(features), "feature", "value")


def quantile_rank_rows(rows: DataFrame) -> DataFrame:
    """Average-rank quantile ``{f}_q`` of each study feature within its series."""
    long = _long(rows, STUDY_FEATURES)
    ranked = average_rank(long, SERIES + ["feature"], "value", "_rank")
    n = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"))
    q = ranked.join(n, SERIES).withColumn("_q", F.col("_rank") / F.col("_n"))
    wide = q.groupBy(*BOOK_ID).agg(*[F.max(F.when(F.col("feature") == f, F.col("_q"))).alias(f"{f}_q")
                                     for f in STUDY_FEATURES])
    return rows.join(wide, BOOK_ID)


def quantile_rank(spark: SparkSession, root: str) -> DataFrame:
    """Average-rank quantile of each study feature within its series, nulls counted."""
    return quantile_rank_rows(study_rows(spark, root)).select(*BOOK_ID, *[f"{f}_q" for f in STUDY_FEATURES])


def _grid_targets(spark: SparkSession, rows: DataFrame) -> DataFrame:
    levels = spark.createDataFrame([(f, float(q)) for f, qs in GRIDS.items() for q in qs], "feature string, q double")
    n = _long(rows, STUDY_FEATURES).where(F.col("value").isNotNull()).groupBy(*SERIES, "feature").agg(
        F.count(F.lit(1)).alias("_n"))
    return n.join(F.broadcast(levels), "feature").withColumn(
        "_pos", round_half_away((F.col("_n") - 1) * F.col("q")).cast("long"))


def quantile_thresholds_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Raw value of each grid level by the nearest-rank rule, per series and feature."""
    targets = _grid_targets(spark, rows)
    v = values_at(_long(rows, STUDY_FEATURES), SERIES + ["feature"], "value", targets)
    return v.select(*SERIES, "feature", "q", F.col("_value").alias("value"))


def quantile_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-rank raw values of the threshold grid levels, per series."""
    return quantile_thresholds_rows(spark, study_rows(spark, root))


def approx_thresholds_rows(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate value of each grid level for long rows (series, ``feature``, ``value``), within 1% of n in rank.

    One sketch per group gives its values at 1,001 even levels.  The wanted
    position k of n lies in the middle of its share (k + 0.5) / n, so groups of
    up to a thousand values get the exact value by the same rule as longer ones.
    """
    steps = 1000
    grids = F.create_map(*[c for f, qs in GRIDS.items() for c in (F.lit(f), F.array(*[F.lit(float(q)) for q in qs]))])
    g = long.where(F.col("value").isNotNull()).groupBy(*SERIES, "feature").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("value", [i / steps for i in range(steps + 1)], accuracy).alias("_at"))
    g = g.withColumn("q", F.explode(grids[F.col("feature")]))
    k = round_half_away((F.col("_n") - 1) * F.col("q"))
    step = F.round((k + 0.5) * steps / F.col("_n")).cast("int")
    return g.select(*SERIES, "feature", "q", F.get("_at", F.least(step, F.lit(steps))).alias("value"))


def approx_quantile_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Grid level values from approximate quantiles (rank error under 1% of n)."""
    return approx_thresholds_rows(_long(study_rows(spark, root), STUDY_FEATURES))


# ---------------------------------------------------------------- grid search

def _grid_index(f: str, qcol) -> F.Column:
    """How many of the feature's grid levels the quantile strictly exceeds."""
    levels = GRIDS[f]
    return sum((F.when(qcol > lv, 1).otherwise(0) for lv in levels), F.lit(0))


def threshold_search_rows(ranked: DataFrame, min_count: int = 20) -> DataFrame:
    """Score every grid combination by the forward returns of the rows passing it.

    A row passes combination (j_1..j_8) when it exceeds level j_f of every
    feature, so it passes exactly the combinations below its own per-feature
    level counts.  Rows below the loosest level of any feature pass nothing
    and are dropped first; each remaining row is expanded only over the
    combinations it passes, and one aggregation scores them all, with the
    five horizons as columns of the same aggregation.
    """
    passing = ranked
    for f in STUDY_FEATURES:
        passing = passing.withColumn(f"_k_{f}", _grid_index(f, F.col(f"{f}_q")))
    passing = passing.where(F.least(*[F.col(f"_k_{f}") for f in STUDY_FEATURES]) > 0)
    for f in STUDY_FEATURES:
        grid = F.array(*[F.lit(float(q)) for q in GRIDS[f]])
        passing = passing.withColumn(f"{f}_q", F.explode(F.slice(grid, 1, F.col(f"_k_{f}"))))
    keys = SERIES + [f"{f}_q" for f in STUDY_FEATURES]
    aggs = [F.count(F.lit(1)).alias("count")]
    for h in HORIZONS:
        r = F.col(f"fwd_{h}s")
        aggs += [F.avg(r).alias(f"_avg{h}"), F.median(r).alias(f"_med{h}"), F.stddev_samp(r).alias(f"_std{h}")]
    g = passing.groupBy(*keys).agg(*aggs).where(F.col("count") >= min_count)
    per_h = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon_s"), F.col(f"_avg{h}").alias("avg"), F.col(f"_med{h}").alias("median"),
                 F.col(f"_std{h}").alias("std")) for h in HORIZONS]))
    out = g.select(*keys, "count", per_h.alias("_h"))
    return out.select(
        *SERIES, F.col("_h.horizon_s").alias("horizon_s"), *[f"{f}_q" for f in STUDY_FEATURES], "count",
        F.col("_h.avg").alias("avg"), F.col("_h.median").alias("median"), F.col("_h.std").alias("std"),
        (F.col("_h.avg") * F.sqrt("count")).alias("score"))


def threshold_search(spark: SparkSession, root: str) -> DataFrame:
    """Score all 15,552 quantile-threshold combinations per series and horizon."""
    return threshold_search_rows(quantile_rank_rows(study_rows(spark, root)))


def top_sets(scored: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` threshold sets per series and horizon, with a full tie order."""
    w = Window.partitionBy(*SERIES, "horizon_s").orderBy(
        F.desc_nulls_last("score"), F.desc("count"), *[F.asc(f"{f}_q") for f in STUDY_FEATURES])
    return scored.where(F.col("score").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def threshold_research_study(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The study end to end: (best five sets per horizon with raw values, trend backtest)."""
    from tidemark.plans.backtest import trend_backtest_rows

    rows = study_rows(spark, root)
    best = top_sets(threshold_search_rows(quantile_rank_rows(rows)))
    raw = quantile_thresholds_rows(spark, rows)
    for f in STUDY_FEATURES:
        r = raw.where(F.col("feature") == f).select(*SERIES, F.col("q").alias(f"{f}_q"), F.col("value").alias(f"{f}_value"))
        best = best.join(r, SERIES + [f"{f}_q"], "left")
    best = best.select(*SERIES, "horizon_s", F.col("rank").cast("int").alias("rank"),
                       *[f"{f}_q" for f in STUDY_FEATURES], *[f"{f}_value" for f in STUDY_FEATURES],
                       "count", "avg", "score")
    return best, trend_backtest_rows(rows)


def threshold_research(spark: SparkSession, root: str) -> DataFrame:
    """Best five threshold sets per series and horizon, with their raw feature values."""
    return threshold_research_study(spark, root)[0]


# ---------------------------------------------------------------- bucket studies

def _breaks(long: DataFrame, levels) -> DataFrame:
    """Linearly interpolated quantiles at ``levels`` per (series, feature), as one array."""
    n = long.where(F.col("value").isNotNull()).groupBy(*SERIES, "feature").agg(F.count(F.lit(1)).alias("_n"))
    t = n.select("*", F.explode(F.array(*[F.lit(float(q)) for q in levels])).alias("q"))
    t = t.withColumn("_p", (F.col("_n") - 1) * F.col("q"))
    t = t.withColumn("_lo", F.floor("_p").cast("long")).withColumn("_frac", F.col("_p") - F.col("_lo"))
    ends = t.select("*", F.explode(F.array(F.col("_lo"), F.least(F.col("_lo") + 1, F.col("_n") - 1))).alias("_pos"))
    v = values_at(long, SERIES + ["feature"], "value", ends.select(*SERIES, "feature", "q", "_lo", "_frac", "_pos"))
    v = v.groupBy(*SERIES, "feature", "q").agg(
        F.min_by("_value", "_pos").alias("_a"), F.max_by("_value", "_pos").alias("_b"), F.first("_frac").alias("_frac"))
    v = v.withColumn("_brk", F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_frac"))
    return v.groupBy(*SERIES, "feature").agg(F.array_distinct(F.sort_array(F.collect_list("_brk"))).alias("_breaks"))


def _bucketed(long: DataFrame, levels) -> DataFrame:
    br = _breaks(long, levels)
    return long.join(br, SERIES + ["feature"], "left").withColumn(
        "bucket", F.when(F.col("value").isNotNull(),
                         F.size(F.filter("_breaks", lambda b: b < F.col("value"))).cast("int")))


QUANTILE_RETURN_FEATURES = ["obi_l1", "spot_obi_l1", "flow_1s", "spot_flow_1s", "swap_obi_3", "swap_obi_5",
                            "spot_obi_3", "spot_obi_5"]


def quantile_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean one-second forward return and count by decile of eight features, nulls apart."""
    rows = study_rows(spark, root, extra_depths=True)
    long = rows.select(*BOOK_ID, "fwd_1s", *QUANTILE_RETURN_FEATURES).unpivot(
        BOOK_ID + ["fwd_1s"], QUANTILE_RETURN_FEATURES, "feature", "value")
    b = _bucketed(long, [i / 10 for i in range(1, 10)])
    return b.groupBy(*SERIES, "feature", "bucket").agg(
        F.avg("fwd_1s").alias("avg_return_bps"), F.count(F.lit(1)).alias("count"))


def expectancy_grid(spark: SparkSession, root: str, top: int = 10, friction_bps: float = 11.0) -> DataFrame:
    """Quintile cross-tabs with win and loss rates, expectancy and count-weighted scores.

    Four-factor form over swap flow, swap and spot level-one imbalance and
    spot flow: a win beats the friction cost and the score is
    expectancy*sqrt(n).  Two-factor form over swap flow and swap depth-five
    imbalance: a win is any gain and the score is expectancy*ln(n).  Mean
    win and loss always split at zero.  Null buckets and scores are dropped
    and the best ``top`` cells per series and form are kept.
    """
    rows = study_rows(spark, root, extra_depths=True)
    feats = ["flow_1s", "obi_l1", "spot_flow_1s", "spot_obi_l1", "swap_obi_5"]
    long = rows.select(*BOOK_ID, "fwd_1s", *feats).unpivot(BOOK_ID + ["fwd_1s"], feats, "feature", "value")
    b = _bucketed(long, [0.2, 0.4, 0.6, 0.8])
    wide = b.groupBy(*BOOK_ID, "fwd_1s").agg(*[F.max(F.when(F.col("feature") == f, F.col("bucket"))).alias(f"{f}_bucket")
                                              for f in feats])
    r = F.col("fwd_1s")

    def form(name, factors, win_above, score):
        g = wide.groupBy(*SERIES, *[f"{f}_bucket" for f in factors]).agg(
            F.avg(r).alias("avg_return"),
            F.avg(F.when(r.isNotNull(), (r > win_above).cast("double"))).alias("winrate"),
            F.avg(F.when(r.isNotNull(), (r <= win_above).cast("double"))).alias("lossrate"),
            F.avg(F.when(r > 0, r)).alias("avg_win"),
            F.avg(F.when(r <= 0, F.abs(r))).alias("avg_loss"),
            F.count(F.lit(1)).alias("count"))
        for f in factors:
            g = g.where(F.col(f"{f}_bucket").isNotNull())
        g = g.withColumn("expectancy_bps", F.col("winrate") * F.col("avg_win") - F.col("lossrate") * F.col("avg_loss"))
        g = g.withColumn("score", score(F.col("expectancy_bps"), F.col("count"))).where(F.col("score").isNotNull())
        w = Window.partitionBy(*SERIES).orderBy(F.desc("score"), *[F.asc(f"{f}_bucket") for f in factors])
        g = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
        cells = F.to_json(F.struct(*[F.col(f"{f}_bucket").alias(f) for f in factors]))
        return g.select(*SERIES, F.lit(name).alias("form"), "rank", cells.alias("cell"), "avg_return", "winrate",
                        "lossrate", "avg_win", "avg_loss", "expectancy_bps", "count", "score")

    four = form("four_factor", ["flow_1s", "obi_l1", "spot_flow_1s", "spot_obi_l1"], friction_bps,
                lambda e, n: e * F.sqrt(n))
    two = form("two_factor", ["flow_1s", "swap_obi_5"], 0.0, lambda e, n: e * F.log(n))
    return four.unionByName(two)


def bucket_returns(spark: SparkSession, root: str) -> DataFrame:
    """Mean one-second forward return and count by tenth of level-one swap imbalance."""
    rows = study_rows(spark, root)
    return rows.groupBy(*SERIES, (F.floor(F.col("obi_l1") * 10) / 10).alias("bucket")).agg(
        F.avg("fwd_1s").alias("avg_return_bps"), F.count(F.lit(1)).alias("count"))


def imbalance_return_study(spark: SparkSession, root: str) -> DataFrame:
    """Average forward return and 10 s trade flow per level of swap book imbalance."""
    swap = books(spark, root, "swap").withColumn("mid", B.mid()).withColumn("obi_1", B.imbalance(1))
    ix = with_index(swap, SERIES, BOOK_ORDER)
    fr = forward_return_cols(ix, (1,)).where((F.size("bid_prices") > 0) & (F.size("ask_prices") > 0))
    bars = trade_bars(trades(spark, root, "swap"), (10000,), keys=SERIES)
    j = asof_join(fr.select(*BOOK_ID, "obi_1", "fwd_1s"), bar_sides(bars, (10000,), ["signed_turnover"], "_b"))
    return j.groupBy(*SERIES, (F.floor(F.col("obi_1") * 10) / 10).alias("bucket")).agg(
        F.count(F.lit(1)).alias("books"), F.avg("fwd_1s").alias("avg_return_bps"),
        F.avg("_b10000.signed_turnover").alias("avg_flow_10s"))
