"""Evaluation of the trigger model: ROC-AUC, average precision and the confusion counts.

All metrics are exact and computed by distributed aggregation: ROC-AUC from
average ranks of the scores (ties count half), average precision from
per-score counts accumulated in descending score order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranks import average_rank
from tidemark.operators.series import running
from tidemark.plans.taker import fitted_scores

LABEL = "volatility_trigger"


def roc_auc(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Exact ROC-AUC per group (null when a group lacks either class)."""
    r = average_rank(scored, keys, "probability", "_rank")
    g = r.groupBy(*keys).agg(
        F.sum(F.when(F.col(LABEL) == 1, F.col("_rank"))).alias("_rsum"),
        F.count_if(F.col(LABEL) == 1).alias("_pos"), F.count_if(F.col(LABEL) == 0).alias("_neg"))
    auc = (F.col("_rsum") - F.col("_pos") * (F.col("_pos") + 1) / 2) / (F.col("_pos") * F.col("_neg"))
    return g.select(*keys, F.when((F.col("_pos") > 0) & (F.col("_neg") > 0), auc).alias("auc"))


def average_precision(scored: DataFrame) -> DataFrame:
    """Sum over descending score thresholds of recall gain times precision (one row)."""
    per = scored.groupBy("probability").agg(F.count_if(F.col(LABEL) == 1).alias("_tp"), F.count(F.lit(1)).alias("_all"))
    per = per.withColumn("_neg_p", -F.col("probability"))
    cum = running(per, [], ["_neg_p"], F.floor(F.col("_neg_p") * 1000),
                  {"_ctp": ("sum", F.col("_tp")), "_call": ("sum", F.col("_all"))})
    g = cum.agg(F.sum(F.col("_tp") * F.col("_ctp") / F.col("_call")).alias("_s"), F.sum("_tp").alias("_P"))
    return g.select(F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("average_precision"))


def metrics_of(scored: DataFrame) -> DataFrame:
    auc = roc_auc(scored, ["split"])
    train_auc = auc.where(F.col("split") == "train").select(F.col("auc").alias("train_auc"))
    test_auc = auc.where(F.col("split") == "test").select(F.col("auc").alias("test_auc"))
    test = scored.where(F.col("split") == "test")
    ap = average_precision(test).select(F.col("average_precision").alias("test_average_precision"))
    y, p = F.col(LABEL), F.col("prediction")
    conf = scored.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if((F.col("split") == "test") & (y == 1) & (p == 1)).alias("tp"),
        F.count_if((F.col("split") == "test") & (y == 0) & (p == 1)).alias("fp"),
        F.count_if((F.col("split") == "test") & (y == 0) & (p == 0)).alias("tn"),
        F.count_if((F.col("split") == "test") & (y == 1) & (p == 0)).alias("fn"))
    conf = conf.withColumn("test_precision", F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)))
    conf = conf.withColumn("test_recall", F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)))
    # each side is a single-row aggregate, so these joins pair one row with one row
    one = F.lit(1)
    out = conf.withColumn("_k", one)
    for part in (train_auc, test_auc, ap):
        out = out.join(part.withColumn("_k", one), "_k", "left")
    return out.select("train_rows", "test_rows", "train_auc", "test_auc", "test_average_precision", "test_precision",
                      "test_recall", "tp", "fp", "tn", "fn")


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Train and test ROC-AUC, test average precision, precision, recall and confusion counts."""
    scored, _ = fitted_scores(spark, root)
    return metrics_of(scored)
