"""Spelling variants by blocked Gram matrices of letter counts.

One edit changes a word's letter counts by at most two in squared distance, and
the product of a block of count vectors with itself holds all its squared
distances.  A block gathers words that agree in coarse letter counts, either as
they are or without one letter, so it spans two adjacent lengths and any two
words one edit apart meet in just one block.  Only pairs that pass the distance
test are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.text import values
from tidemark.session import reuse

#: Latin letters with their accents (the range also holds the signs for times and division).
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of a near word that is at least this many times as frequent.
MORE_USUAL = 10
#: Words of one block that meet in one matrix; larger blocks are cut into parts of this size.
PART = 2048
#: Distinct words that a task counts before it passes its counts on.
HELD_WORDS = 500_000

_CLASSES = 8  # letters by code point, for the blocks
_WIDTH = 64  # letters by code point, for the count vectors
_WEIGHTS = [pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(_CLASSES)]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each run of letters occurs in the column ``text``, A-Z in lower case."""

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in values(batch.column(0)):  # bytes: A-Z only
                seen.update(LETTERS.findall((text or "").encode().lower().decode()))
                if len(seen) >= HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _own_key(word: str) -> int:
    return sum(_WEIGHTS[ord(c) % _CLASSES] for c in word) % (1 << 64)


def _keys(words: pa.Array) -> pa.Array:
    """A word's blocks: its own, and one for each class of letters with one of them left out."""
    out = []
    for word in values(words):
        own = _own_key(word)
        keys = [own, *((own - _WEIGHTS[c]) % (1 << 64) for c in {ord(c) % _CLASSES for c in word})]
        out.append([k - (1 << 64) if k >> 63 else k for k in keys])
    return pa.array(out, pa.list_(pa.int64()))


def _shared(letters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters from the left the words at ``a`` and ``b`` have in common."""
    same = letters[a] == letters[b]
    same[:, -1] = False
    return same.argmin(axis=1)


def near_in_block(words: list[str], parts: np.ndarray, key: int) -> list[tuple[int, int]]:
    """Positions of the words of a block that are one edit apart; of two parts, only pairs across them."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = sizes.max() + 1
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    rows, firsts = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes) - sizes
    columns = np.arange(len(points)) - firsts[rows]
    forward, backward = np.zeros((2, len(words), width), np.uint32)
    forward[rows, columns], backward[rows, sizes[rows] - 1 - columns] = points, points
    counts = np.bincount(rows * _WIDTH + points % _WIDTH, minlength=len(words) * _WIDTH).reshape(-1, _WIDTH).astype(np.float32)
    squares = np.einsum("ij,ij->i", counts, counts)
    mixed, found = parts.min() != parts.max(), []
    step = max(1, min(512, (1 << 24) // (width * len(words))))  # bounds the letters compared at once
    for start in range(0, len(words), step):
        some = slice(start, start + step)
        distance = squares[some, None] + squares[None, start:] - 2 * (counts[some] @ counts[start:].T)
        a, b = np.nonzero(distance <= 2)
        a, b = a[b > a] + start, b[b > a] + start
        left = _shared(forward, a, b)
        near = left + _shared(backward, a, b) >= np.maximum(sizes[a], sizes[b]) - 1
        if mixed:
            near &= parts[a] != parts[b]
        for i, j, at in zip(a[near].tolist(), b[near].tolist(), left[near].tolist()):
            # the words meet in several blocks; the one without the letter that changes counts
            shorter = words[min(i, j, key=lambda k: sizes[k])]
            common = shorter if sizes[i] != sizes[j] else shorter[:at] + shorter[at + 1 :]
            if (_own_key(common) - key) % (1 << 64) == 0:
                found.append((i, j))
    return found


def _near(keys: pa.Array, blocks: pa.Array) -> pa.Array:
    out = []
    for i, key in enumerate(values(keys)):
        members = blocks.slice(i, 1).flatten()
        parts, words, counts = members.flatten()
        words, counts = words.to_pylist(), counts.to_pylist()
        pairs = near_in_block(words, parts.to_numpy(), key)
        out.append([{"word": words[a], "near": words[b], "near_n": counts[b]} for p in pairs for a, b in (p, p[::-1])])
    return pa.array(out, pa.list_(pa.struct([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])))


def near_words(counted: DataFrame, part: int = PART) -> DataFrame:
    """Pairs of distinct words (``word``, ``n``) that differ by one edit, in both directions."""
    keys = arrow_udf(_keys, "array<bigint>")
    keyed = reuse(counted.select("word", "n", F.explode(keys("word")).alias("key")))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / part).cast("int")
    dealt = keyed.join(sizes, "key").withColumn("parts", parts).withColumn("part", F.pmod(F.hash("word"), "parts"))
    # a word of a block in several parts goes to each pair of parts that holds its own
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = met.groupBy("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.struct("part", "word", "n")).alias("block")).where(F.size("block") > 1)
    near = arrow_udf(_near, "array<struct<word: string, near: string, near_n: bigint>>")
    return blocks.select(F.explode(near("key", "block")).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``form`` to the end; each step doubles the distance covered."""
    reached = reuse(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reuse(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        reached = moved.drop("moved")


def variants(docs: DataFrame) -> DataFrame:
    """Each word of the column ``text`` with its usual form.

    Words have at least seven letters and occur twice or more.  ``form`` is the
    most frequent word one edit away (ties: the first in code-point order), if
    that is ten times as frequent; ``root`` is where following the forms ends.
    Frequencies rise along the way, so it does end.  Null texts hold no words.
    """
    counted = reuse(word_counts(docs).where((F.char_length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= MORE_USUAL * F.col("n")
    found = reuse(counted.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
