"""Language identification that weighs text against what its surroundings say.

Four kinds of evidence meet in one posterior: how likely the text is in each
language, the language that its markup declares, and how often its host, and
all hosts with the same address suffix, publish each language.  Text alone
decides long documents; the rest settles short ones.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.text import packed, values
from tidemark.session import reuse

#: About so many labelled texts are read to learn letter sequences from, at least one in each language.
SAMPLE_ROWS = 4000
#: Weight of a wider group (suffix, corpus) in a narrower one's counts.
PRIOR_WEIGHT = 20.0
MIN_PROBABILITY = 0.5
#: Share of letter triples that a language's labelled texts are taken to lack.
UNSEEN = 0.1
#: Taken off the count of every letter triple, as one that was met once may have been met by chance.
DISCOUNT = 0.9
#: A text fits a language if its letter triples come so far from unseen ones towards those of labelled texts.
FIT = 0.6
#: Share of texts that are taken to be in no learnt language before they are read.
UNKNOWN = 0.001
_BUCKETS = 1 << 16


def trigrams(text: str) -> np.ndarray:
    """Bucket numbers of the text's lower-case letter triples; other characters count as spaces."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    spaces = (letters < 97) | ((letters > 122) & (letters < 192))
    letters = np.where(spaces, np.uint64(32), letters)
    mixed = (letters[:-2] * np.uint64(1_000_003) + letters[1:-1]) * np.uint64(1_000_003) + letters[2:]
    real = ~(spaces[:-2] & spaces[1:-1]) & ~(spaces[1:-1] & spaces[2:])
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))[real]


class TextModel:
    """Log-likelihoods of letter triples by language, learnt from labelled texts.

    Triples that a language's texts lack are equally unlikely in all languages,
    so that a language with few texts does not attract whatever fits no other.
    """

    def __init__(self, labelled: list[tuple[str, str]]):
        self.languages = sorted({lang for _, lang in labelled})
        number = {lang: i for i, lang in enumerate(self.languages)}
        texts = [(number[lang], copies, *np.unique(trigrams(text), return_counts=True))
                 for (text, lang), copies in Counter(labelled).items()]
        counts = np.zeros((_BUCKETS, len(self.languages)))
        for lang, copies, found, times in texts:
            counts[found, lang] += copies * times
        totals = counts.sum(axis=0)
        self.logs = self._logs(counts, totals).astype(np.float32)
        # How well each text fits what its language's other texts teach; copies of it do not count as others.
        reached, read = np.zeros((2, len(self.languages)))
        for lang, copies, found, times in texts:
            others = self._logs(counts[found, lang] - copies * times, totals[lang] - copies * times.sum())
            reached[lang] += times @ others
            read[lang] += times.sum()
        unseen = self._logs(0, 1)
        #: The mean log-likelihood of a letter triple below which a text is rather in no learnt language.
        self.least = unseen + FIT * (reached - unseen * read) / np.maximum(read, 1)

    @staticmethod
    def _logs(counts, totals):
        return np.log((1 - UNSEEN) * np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1) + UNSEEN / _BUCKETS)

    def scores(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Log-likelihood by language, each letter weighing once, and its lead over a text in no learnt language.

        None for a text without letters.
        """
        found = trigrams(text or "")
        if not len(found) or not self.languages:
            return None
        known = self.logs[found].sum(axis=0, dtype=np.float64) / 3
        return known, known - self.least * len(found) / 3


def sample_shares(sizes: list[int], room: int) -> list[float]:
    """The share of each group to draw so that all have equal parts of ``room``; small groups leave theirs to larger ones."""
    shares = [0.0] * len(sizes)
    for left, i in zip(range(len(sizes), 0, -1), sorted(range(len(sizes)), key=sizes.__getitem__)):
        part = min(sizes[i], max(1, room // left))
        shares[i], room = part / max(sizes[i], 1), room - part
    return shares


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=-1, keepdims=True))


def identify(df: DataFrame, text: Column, declared: Column, host: Column, order: Column, *keep: Column,
             sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The columns ``keep`` with ``language`` and ``probability`` (both null for texts without letters).

    ``declared`` is the language that markup or metadata claims, null if none;
    every language that any row declares is learnt, from about ``sample_rows``
    rows in all, chosen by the hash of ``order`` and text.  Host and suffix
    counts cover every row.  ``probability`` falls to zero for texts whose letters follow no
    learnt language, whatever language is closest.
    """
    rows = df.select(*keep, text.alias("body"), F.lower(F.trim(declared)).alias("declared"), host.alias("host"),
                     order.alias("order"))
    names = rows.columns[: len(keep)]
    labelled = rows.where("declared != '' AND body IS NOT NULL").withColumn("o", F.xxhash64("order", "body"))
    # Hashes settle which rows belong to the sample, so only its own texts reach the driver.
    sizes = labelled.groupBy("declared").agg(F.approx_count_distinct("o").alias("n"), F.min("o").alias("first")).collect()
    last = [(r.declared, min(max(r.first, int((share - 0.5) * 2**64)), 2**63 - 1))
            for r, share in zip(sizes, sample_shares([r.n for r in sizes], sample_rows))]
    chosen = labelled.join(F.broadcast(df.sparkSession.createDataFrame(last, "declared string, last long")), "declared")
    sample = chosen.where("o <= last").groupBy("declared", "o").agg(F.first("body").alias("body")).collect()
    model = df.sparkSession.sparkContext.broadcast(TextModel([(r.body, r.declared) for r in sample]))
    languages = model.value.languages
    if not languages:
        return rows.select(*names, F.lit(None).cast("string").alias("language"),
                           F.lit(None).cast("double").alias("probability"))

    @arrow_udf("int")
    def by_text(texts: pa.Array) -> pa.Array:
        found = [model.value.scores(t) for t in values(texts)]
        return pa.array([None if s is None else int(s[0].argmax()) for s in found], pa.int32())

    claim = F.array_position(F.lit(languages), F.col("declared")).cast("int") - 1  # -1: none that is known
    rows = rows.withColumn("claim", F.coalesce(claim, F.lit(-1)))
    tally = reuse(rows.select("host", "claim", by_text("body").alias("found")).where("found IS NOT NULL")
                  .groupBy("host", "claim", "found").count())
    n = len(languages)
    seen = np.zeros((n + 1, n))
    for r in tally.groupBy("claim", "found").agg(F.sum("count").alias("n")).collect():
        seen[r.claim, r.found] = r.n
    overall = (seen.sum(axis=0) + 1) / (seen.sum() + n)
    claims = _log_shares((seen + 0.5).T).T  # by claim: log P(claim | language)
    claims[-1] = 0.0  # no claim says nothing

    def shares(group: str) -> list[Column]:
        return [F.sum(F.when(F.col("found") == i, F.col("count")).otherwise(0)).alias(f"{group}{i}") for i in range(n)]

    def smoothed(group: str, parent: list[Column]) -> list[Column]:
        total = sum((F.col(f"{group}{i}") for i in range(n)), F.lit(0))
        return [(F.col(f"{group}{i}") + PRIOR_WEIGHT * p) / (total + PRIOR_WEIGHT) for i, p in enumerate(parent)]

    suffix = F.regexp_extract(F.lower("host"), r"\.([^.:]+)(:\d+)?$", 1)
    hosts = tally.where("host IS NOT NULL").groupBy("host").agg(*shares("h")).withColumn("suffix", suffix)
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"h{i}").alias(f"s{i}") for i in range(n)])
    priors = reuse(hosts.join(suffixes, "suffix").select(
        "host", F.array(*smoothed("h", smoothed("s", [F.lit(float(p)) for p in overall]))).alias("prior")))

    @arrow_udf("struct<language: string, probability: double>")
    def fused(texts: pa.Array, claimed: pa.Array, prior: pa.Array) -> pa.Array:
        out = []
        for t, c, p in zip(values(texts), claimed.to_pylist(), prior.to_pylist()):
            found = model.value.scores(t)
            if found is None:
                out.append(None)
                continue
            s = found[0] + claims[c] + np.log(overall if p is None else p)
            best = int(s.argmax())
            unfit = UNKNOWN / (1 - UNKNOWN) * np.exp(min(-found[1][best], 700.0))  # odds
            out.append({"language": languages[best], "probability": float(1 / np.exp(s - s[best]).sum() / (1 + unfit))})
        return pa.array(out, pa.struct([("language", pa.string()), ("probability", pa.float64())]))

    told = rows.join(priors, "host", "left").select(*names, fused("body", "claim", "prior").alias("told"))
    return told.select(*names, "told.language", "told.probability")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document from its text, declared language and source.

    Texts without letters, nulls included, have no language and are not accepted;
    nor are texts in a language that no document declares.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, F.col("text"), F.col("lang"), F.col("source"), F.col("doc_id"), F.col("doc_id"))
    return found.withColumn("accepted", accepted())


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every stored web page from its text, the ``lang`` of its markup, its host and address suffix."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    bare = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)
    host = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    found = identify(pages, bare, declared, F.nullif(host, F.lit("")), F.col("page_id"), F.col("page_id"))
    return found.withColumn("accepted", accepted())


def accepted() -> Column:
    """Whether a language was found with enough certainty, and the text fits it."""
    return F.coalesce(F.col("probability") >= MIN_PROBABILITY, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is found, with all their columns."""
    found = identify(docs, docs["text"], docs["lang"], docs["source"], docs["doc_id"], packed(docs))
    return found.where(accepted()).select("row.*")
