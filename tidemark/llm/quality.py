"""Quality rules for documents, with verdicts on whole hosts.

A document fails on its own when it is too short or repeats itself too much.
A host whose documents mostly fail is rejected as a whole.  Small hosts prove
little, so each host's failure rate is shrunk towards the overall rate by a
beta prior fitted to the rates of all hosts.  Everything here is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidemark.llm.text import packed, words_of
from tidemark.session import reuse

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: Hosts with a larger shrunk failure rate are rejected.
MAX_HOST_FAILURES = 0.8


def measured(df: DataFrame, text: Column, *keep: Column) -> DataFrame:
    """The columns ``keep`` and the rule figures of ``text`` in a struct ``rules``; a null text has no words."""
    words, starts = F.col("words"), F.col("starts")
    rows = df.select(*keep, F.coalesce(text, F.lit("")).alias("body"), words_of(text).alias("words"))
    rows = rows.withColumn("starts", F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    # Equal windows stand side by side once sorted; texts without any skip the sort.
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct(starts)) < F.size(starts),
        F.sort_array(F.transform(starts, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twins = F.filter("sorted", lambda x, k: (x.h == F.get("sorted", k - 1).h) | (x.h == F.get("sorted", k + 1).h))
    rows = rows.withColumn("at", F.sort_array(F.transform(twins, lambda x: x.i)))
    covered = F.transform("at", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - p, F.lit(3))))
    lines = F.transform(F.split("body", "\n"), lambda line: F.struct(
        line.alias("line"), (F.trim(F.translate(line, "\t\x0b\f\r", "    ")) != "").alias("full")))
    rows = rows.withColumn("lines", F.transform(F.filter(lines, lambda x: x.full), lambda x: x.line))
    n_words = F.size(words).cast("long")
    n_repeat = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long")
    rows = rows.select(*[F.col(c) for c in rows.columns[: len(keep)]], F.struct(
        n_words.alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("body") - F.char_length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        n_repeat.alias("n_repeat_words")).alias("rules"))
    failed = (F.col("rules.n_words") < MIN_WORDS) | (
        100 * F.col("rules.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("rules.n_words"))
    return rows.withColumn("failed", failed)


def host_verdicts(rows: DataFrame, limit: float = MAX_HOST_FAILURES) -> DataFrame:
    """From rows with ``host`` and ``failed``: one row per host with its shrunk failure rate and verdict.

    The prior's mean is the overall failure rate, its strength follows from how
    much the hosts' own rates spread beyond what chance gives hosts of their size:
    hosts that are alike get a strong prior.
    """
    hosts = reuse(rows.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("failed").alias("n_failed")))
    rate = F.col("n_failed") / F.col("n")
    prior = hosts.agg(F.sum("n_failed").alias("f"), F.sum("n").alias("n"), F.var_samp(rate).alias("v"),
                      F.avg(1 / F.col("n")).alias("chance")).first()
    mean = prior.f / prior.n if prior.n else 0.0
    # Among hosts of n documents, rates vary by s + (mean * (1 - mean) - s) / n, where s is the spread of the true rates.
    most = mean * (1 - mean)
    spread = ((prior.v or 0.0) - most * prior.chance) / (1 - prior.chance) if prior.n and prior.chance < 1 else 0.0
    strength = most / spread - 1 if spread > 0 else 1000.0
    strength = min(max(strength, 2.0), 1000.0)
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("failure_rate"), (shrunk > limit).alias("rejected"))


def with_verdicts(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join host verdicts to rows with ``host`` and ``failed``, as column ``kept``.

    A document without a host is judged by its own rules alone.
    """
    joined = rows.join(reuse(verdicts), "host", "left")
    # One inseparable expression: a filter on ``failed`` alone would move below the steps that
    # compute it and repeat them inside each other.
    return joined.withColumn("kept", ~F.greatest("failed", F.coalesce("rejected", F.lit(False))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures and verdict of every document; null texts have no words and fail, repeated rows stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = reuse(measured(docs, F.col("text"), F.col("doc_id"), F.col("source").alias("host")))
    return with_verdicts(rows, host_verdicts(rows)).select("doc_id", "rules.*", F.col("failed").alias("base_failed"), "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    The rules run twice, for the hosts and for the documents, which takes less than storing every text between.
    """
    host = docs["source"].alias("host")
    verdicts = host_verdicts(measured(docs, docs["text"], host))
    return with_verdicts(measured(docs, docs["text"], packed(docs), host), verdicts).where("kept").select("row.*")
