"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Cut the 64 bits into segments on a ring.  When two fingerprints differ in few
bits, some chain of consecutive segments stays within its proportional share of
the differences at every length.  The chain's first segments have a share below
one bit, so they are equal and serve as join key; the longer chains then discard
most candidates before the full comparison.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.components import components
from tidemark.llm.text import packed, values
from tidemark.session import reuse

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 5
#: Keys shared by more fingerprints are linked through common neighbours instead of in pairs.
MAX_PAIRED = 64
_HASH_SEED = 42
_CHUNK = 1 << 15


def fingerprint_of(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint; zero for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else iter([b" ".join(words)])
    total = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _CHUNK):
        some = min(_CHUNK, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED, some)), "<u8", some)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    @arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, size) for t in values(texts)], pa.int64())

    return prints(text)


def _masks(segments: int) -> list[int]:
    """The bits of each segment, as equal in width as 64 allows."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def links(prints: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Edges between distinct fingerprints (column ``print``) that connect all pairs within ``MAX_BITS``.

    Where many fingerprints share a key, pairs would grow with the square of
    their number.  Those are linked through the values at most one flipped bit
    away: two fingerprints differ in at most two bits just when they share such
    a value, and no more than 65 fingerprints can share one.
    """
    masks = _masks(segments)
    free = (segments - 1) // MAX_BITS  # chains this long may not differ at all
    chain = [[sum(masks[(i + k) % segments] for k in range(n)) for n in range(free, segments + 1)] for i in range(segments)]
    keys = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(_signed(c[0])) for c in chain])).alias("at", "key"))
    crowds = reuse(keys.groupBy("at", "key").count().where(F.col("count") > MAX_PAIRED).drop("count"))
    few = keys.join(crowds, ["at", "key"], "left_anti")
    pairs = few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), ["at", "key"]).where("a < b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for i, lengths in enumerate(chain):
        fits = F.col("at") == i
        for n, mask in enumerate(lengths[1:], free + 1):
            fits &= F.bit_count(differ.bitwiseAND(_signed(mask))) <= n * MAX_BITS // segments
        within |= fits
    paired = pairs.where(within).select("a", "b")

    crowded = keys.join(crowds, ["at", "key"], "left_semi").select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[_signed(1 << k) for k in range(64)])
    near = F.transform(flips, lambda bit: F.col("print").bitwiseXOR(bit))
    met = (crowded.select("print", F.explode(near).alias("value")).groupBy("value")
           .agg(F.collect_set("print").alias("all")).where(F.size("all") > 1))
    starred = met.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b")
    return paired.union(starred)


def grouped(prints: DataFrame) -> DataFrame:
    """Group stored rows (``id``, ``print``): each distinct fingerprint with its group's root fingerprint."""
    distinct = reuse(prints.select("print").distinct())
    roots = reuse(components(links(distinct)))
    return distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near copies.

    Documents link at two or fewer differing bits, and groups are what links
    reach.  Null and empty texts have fingerprint zero and link like any other;
    null ids stay but never name a group.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    prints = reuse(docs.select("doc_id", fingerprint(F.col("text")).alias("print")))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = grouped(prints).join(first, "print")
    lowest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = reuse(groups.join(lowest, "root").select("print", "component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies (the smallest id), with all its columns.

    A document without an id stands back behind those that have one; of rows
    that repeat id and text, one stays.
    """
    key = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("mark"))
    prints = reuse(docs.select(key.alias("key"), fingerprint(docs["text"]).alias("print")))
    first = prints.groupBy("print").agg(F.min("key").alias("key"))
    kept = reuse(grouped(prints).join(first, "print").groupBy("root").agg(F.min("key").alias("key")).select("key"))
    rows = docs.select(key.alias("key"), packed(docs)).join(kept, "key", "left_semi")
    return rows.dropDuplicates(["key"]).select("row.*")
