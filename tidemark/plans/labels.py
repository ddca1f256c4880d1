"""Labels for the taker study: sampling, path excursions, ranges and splits.

Books here are distinct swap books with both sides present, ordered within a
series by timestamp, receipt time and nonce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import book as B
from tidemark.operators.sampling import select_sequential
from tidemark.operators.series import BOOK_ORDER, MINUTE_MS, SERIES, range_extrema, with_index
from tidemark.sources.tables import books

BOOK_ID = SERIES + BOOK_ORDER
#: Round-trip cost in bps charged on every path return (two 4 bps fees).
PATH_COST_BPS = 8.0
PATH_HORIZON_MS = 15 * MINUTE_MS
SAMPLE_GAP_MS = 60_000
RANGE_MS = 5 * MINUTE_MS


def two_sided(swap: DataFrame) -> DataFrame:
    """Books with both sides, with their mid."""
    return swap.where((F.size("bid_prices") > 0) & (F.size("ask_prices") > 0)).withColumn("mid", B.mid())


def thin_by_gap_rows(df: DataFrame, gap_ms: int = SAMPLE_GAP_MS) -> DataFrame:
    """Keep the first row, then each row at least ``gap_ms`` after the last kept one."""
    rel = df.withColumn("_release", F.col("timestamp") + gap_ms)
    return select_sequential(rel, SERIES, BOOK_ORDER, "_release").drop("_release")


def thin_by_gap(spark: SparkSession, root: str, gap_ms: int = SAMPLE_GAP_MS) -> DataFrame:
    """Swap books sampled per series, at least ``gap_ms`` apart from the last kept book."""
    return thin_by_gap_rows(two_sided(books(spark, root, "swap")), gap_ms).select(*BOOK_ID)


def past_range_cols(df: DataFrame, window_ms: int = RANGE_MS) -> DataFrame:
    """(max - min)/mid in bps over mids in [t - window, t]."""
    out = range_extrema(df, SERIES, "timestamp", "mid", window_ms, ahead=False)
    return out.withColumn("past_range_bps_5m", F.try_divide(F.col("_hi") - F.col("_lo"), F.col("mid")) * 1e4).drop("_hi", "_lo")


def past_range(spark: SparkSession, root: str) -> DataFrame:
    """High-low range of mid over the trailing five minutes, in bps of the current mid."""
    return past_range_cols(two_sided(books(spark, root, "swap"))).select(*BOOK_ID, "past_range_bps_5m")


def future_move_cols(df: DataFrame, window_ms: int = RANGE_MS, trigger_bps: float = 12.0) -> DataFrame:
    """Largest up and down move of mid over [t, t + window] and the trigger label."""
    out = range_extrema(df, SERIES, "timestamp", "mid", window_ms, ahead=True)
    up = (F.try_divide(F.col("_hi"), F.col("mid")) - 1) * 1e4
    down = (F.try_divide(F.col("mid"), F.col("_lo")) - 1) * 1e4
    return (out.withColumn("future_up_bps", up).withColumn("future_down_bps", down)
            .withColumn("volatility_trigger",
                        F.when(F.greatest("future_up_bps", "future_down_bps") >= trigger_bps, 1).otherwise(0))
            .drop("_hi", "_lo"))


def future_move(spark: SparkSession, root: str) -> DataFrame:
    """Largest up and down mid move within the next five minutes and the 12 bps trigger."""
    out = future_move_cols(two_sided(books(spark, root, "swap")))
    return out.select(*BOOK_ID, "future_up_bps", "future_down_bps", "volatility_trigger")


def path_excursions_rows(entries: DataFrame, path: DataFrame, horizon_ms: int = PATH_HORIZON_MS,
                         cost_bps: float = PATH_COST_BPS) -> DataFrame:
    """Best, worst and final net return of buying at the entry ask over the horizon.

    A binned range join: path books are keyed by ``floor(t / horizon)`` and
    each entry probes its own bin and the next, so each entry meets only
    the books of two bins, never the whole series.
    """
    e = entries.select(*BOOK_ID, F.get(F.col("ask_prices"), 0).alias("_entry_ask")).withColumn(
        "_bin", F.floor(F.col("timestamp") / horizon_ms).cast("long"))
    e = e.select("*", F.explode(F.array(F.col("_bin"), F.col("_bin") + 1)).alias("_probe"))
    p = path.select(*SERIES, F.col("timestamp").alias("_pt"), F.col("local_timestamp").alias("_pl"),
                    F.col("nonce").alias("_pn"), F.get(F.col("bid_prices"), 0).alias("_pbid")).withColumn(
        "_probe", F.floor(F.col("_pt") / horizon_ms).cast("long"))
    j = e.join(p, SERIES + ["_probe"]).where(
        (F.col("_pt") > F.col("timestamp")) & (F.col("_pt") <= F.col("timestamp") + horizon_ms))
    j = j.withColumn("_net", (F.try_divide(F.col("_pbid"), F.col("_entry_ask")) - 1) * 1e4 - cost_bps)
    agg = j.groupBy(*BOOK_ID).agg(
        F.max("_net").alias("max_net_bps"),
        F.min("_net").alias("min_net_bps"),
        F.max_by("_net", F.struct("_pt", "_pl", "_pn")).alias("final_net_bps"),
        F.max_by("_pt", F.struct(F.col("_net"), -F.col("_pt"), -F.col("_pl"), -F.col("_pn"))).alias("max_ts"),
        F.min_by("_pt", F.struct("_net", "_pt", "_pl", "_pn")).alias("min_ts"),
        F.max("_pt").alias("end_ts"),
    )
    last = path.groupBy(*SERIES).agg(F.max("timestamp").alias("_series_end"))
    out = agg.join(last, SERIES).where(F.col("_series_end") >= F.col("timestamp") + horizon_ms).drop("_series_end")
    label = (F.when((F.col("max_net_bps") >= 8) & (F.col("min_net_bps") > -16), "safe_profit")
             .when(F.col("max_net_bps") < 0, "no_profit").otherwise("neutral"))
    return out.select(
        *BOOK_ID, "max_net_bps", "min_net_bps", "final_net_bps", "max_ts", "min_ts",
        ((F.col("max_ts") - F.col("timestamp")) / MINUTE_MS).alias("minutes_to_max"),
        ((F.col("min_ts") - F.col("timestamp")) / MINUTE_MS).alias("minutes_to_min"),
        "end_ts", label.alias("label"))


def _entries_and_path(spark: SparkSession, root: str):
    path = two_sided(books(spark, root, "swap"))
    return thin_by_gap_rows(path), path


def path_excursions(spark: SparkSession, root: str) -> DataFrame:
    """For sampled swap entries, best, worst and final net return over the next 15 minutes."""
    entries, path = _entries_and_path(spark, root)
    return path_excursions_rows(entries, path)


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positive volatility triggers and their ratio over the sampled entries, per series."""
    entries, path = _entries_and_path(spark, root)
    ex = path_excursions_rows(entries, path)
    fm = future_move_cols(path).select(*BOOK_ID, "volatility_trigger")
    return (ex.join(fm, BOOK_ID).groupBy(*SERIES)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("volatility_trigger").cast("long").alias("positives"))
            .withColumn("positive_ratio", F.col("positives") / F.col("rows")))


def purged_split_rows(rows: DataFrame, purge_ms: int = 5 * MINUTE_MS, train_share: float = 0.8,
                      calm_bps: float = 12.0, pooled: bool = False) -> DataFrame:
    """Time split per series at the row at position floor(0.8 n), with a purge gap.

    ``pooled`` splits all series at one time (the approximate 80% point of all
    rows), so that a model over all series never trains on a test period.
    """
    if pooled:
        at = rows.agg(F.percentile_approx("timestamp", train_share, 10000)).first()[0]
        out = rows.withColumn("_pos", F.lit(0)).withColumn("_split_ts", F.lit(at).cast("long"))
    else:
        ix = with_index(rows, SERIES, BOOK_ORDER, name="_pos")
        n = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_n"))
        at = (ix.join(n, SERIES).where(F.col("_pos") == F.floor(F.col("_n") * train_share))
              .select(*SERIES, F.col("timestamp").alias("_split_ts")))
        out = ix.join(at, SERIES)
    split = (F.when(F.col("timestamp") < F.col("_split_ts") - purge_ms, "train")
             .when(F.col("timestamp") >= F.col("_split_ts"), "test"))
    return (out.withColumn("split", split).where(F.col("split").isNotNull() & (F.col("past_range_bps_5m") < calm_bps))
            .drop("_pos", "_split_ts"))


def purged_split(spark: SparkSession, root: str) -> DataFrame:
    """Train and test split of the sampled entries with a five-minute purge and a calm filter."""
    entries, path = _entries_and_path(spark, root)
    ex = path_excursions_rows(entries, path).select(*BOOK_ID)
    pr = past_range_cols(path).select(*BOOK_ID, "past_range_bps_5m")
    return purged_split_rows(ex.join(pr, BOOK_ID)).select(*BOOK_ID, "split")
