"""Document fingerprints by I-Match with randomised lexicons.

Terms that nearly every document holds say nothing about a document, and terms
that nearly none holds are mostly noise.  The terms between form the lexicon.
Random partitions cut it into subsets, some dense and some sparse, and each
subset gives one hash of the document's sorted distinct terms in it.  A small change leaves most
sparse subsets alone, so documents are as alike as their hashes agree.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.text import once, values

TERM = re.compile(r"\w+")
#: Inverse document frequency, the logarithm of all documents over those that hold a term: in 5 % of them down to 0.05 %.
IDF_BAND = (3.0, 7.6)
#: Random partitions of the lexicon: into how many subsets, how many partitions, and how many subsets of each are used.
PARTITIONS = ((8, 8, 8), (32, 2, 32), (128, 1, 64), (512, 1, 64))
LEVELS, SUBSETS = len(PARTITIONS), 64  # subsets at each level of density
#: Terms of documents that a task counts before it passes its counts on.
HELD_TERMS = 4_000_000
#: From this share of subsets with terms on, a level is too dense to compare by.
FULL = 0.95

_ROUNDS = [(size, used) for size, times, used in PARTITIONS for _ in range(times)]
_SEEDS = np.array([pow(0x9E3779B97F4A7C15, 2 * i + 1, 1 << 64) for i in range(len(_ROUNDS))], np.uint64)
_SIZES, _USED = np.array(_ROUNDS, np.uint64).T
_STARTS = np.cumsum(_USED) - _USED


def terms(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct terms in ascending order."""
    found = {*TERM.findall((text or "").lower())}
    return np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found)))


def lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> Broadcast:
    """The sorted hashes of the terms of the column ``text`` within the band.

    Its size has a bound that does not grow with the corpus: a document holds D
    distinct terms on average, so no more than D * e**7.6 = 2000 D terms can be
    in 0.05 % of all documents each.
    """

    def count(batches):
        held, size = [], 0

        def counted():
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["term", "n"])

        for batch in batches:
            for text in values(batch.column(0)):
                held.append(terms(text))
                size += len(held[-1])
                if size >= HELD_TERMS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    total = docs.count()
    low, high = (total / math.exp(b) for b in reversed(band))
    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = counts.where(F.col("n").between(low, high)).select("term").toArrow()
    return docs.sparkSession.sparkContext.broadcast(np.sort(kept["term"].to_numpy().view(np.uint64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def fingerprint_of(text: str | None, known: np.ndarray) -> bytes:
    """One byte for each subset: a hash of the text's terms in it, zero if there are none.

    A text without any term of the lexicon is judged by all its terms.
    """
    own = terms(text)
    if len(known):
        places = np.searchsorted(known, own)
        places[places == len(known)] = 0
        banded = own[known[places] == own]
        own = banded if len(banded) else own
    drawn = _mixed(own[:, None] * _SEEDS) % _SIZES
    term, turn = np.nonzero(drawn < _USED)
    subset = (drawn[term, turn] + _STARTS[turn]).astype(np.uint16)
    order = np.argsort(subset, kind="stable")  # the terms stay sorted within each subset
    picked, ends = own[term[order]].tobytes(), np.cumsum(np.bincount(subset, minlength=LEVELS * SUBSETS)) * 8
    out, start = [0] * (LEVELS * SUBSETS), 0
    for i, end in enumerate(ends.tolist()):
        if end > start:
            out[i] = max(1, xxhash.xxh3_64_intdigest(picked[start:end]) >> 56)
            start = end
    return np.array(out, np.uint8).tobytes()


def fingerprint(text: Column, known: Broadcast) -> Column:
    """The fingerprints of a text column by a ``lexicon``; texts without any term share one."""

    @arrow_udf("binary")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, known.value) for t in values(texts)], pa.binary())

    return once(prints)(text)


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, LEVELS, SUBSETS) for x in (a, b))
    used = (a != 0) | (b != 0)
    telling = used.mean(axis=2) < FULL
    telling[:, -1] |= ~telling.any(axis=1)
    counted = used & telling[:, :, None]
    share = (counted & (a == b)).sum(axis=(1, 2)) / np.maximum(1, counted.sum(axis=(1, 2)))
    return pa.array(np.where((a == b).all(axis=(1, 2)), 1.0, share))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among subsets that hold a term.

    Levels so dense that nearly every subset holds terms would only tell equal texts from others, and don't count.
    """
    return arrow_udf(_likeness, "double")(a, b)
