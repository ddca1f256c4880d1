"""Removal of long word sequences that an earlier document already holds.

Every run of ``WINDOW`` words is an edge of a De Bruijn graph.  Storing all
edges would take several times the space of the texts, so paths are compacted
from the start: a window's anchor is its smallest hash of ``ANCHOR`` words, which
depends on nothing outside the window, and neighbouring windows with one anchor
form one path.  Three steps follow.

1. Aggregate the anchors.  One that a single document holds cannot repeat; one
   whose occurrences all continue alike does not branch.
2. Emit one row for each path through an unbranched anchor and one row for each
   window around a branching one, and join them with the first document that
   holds the same words.
3. Join the found source coordinates back to the texts and cut the words they cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.text import packed, values
from tidemark.session import reuse

WINDOW = 50
ANCHOR = 16
#: Size limit of the filter of repeated anchors in bits (32 MB); beyond it, more unique anchors pass it.
MAX_FILTER_BITS = 1 << 28

_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)  # odd, so that powers can be undone
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _scaled(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of a base and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < size:
        room = 1 << max(12, (size - 1).bit_length())
        inverse = pow(int(_BASES[base]), -1, 1 << 64)
        _powers[base] = tuple(np.cumprod(np.r_[np.uint64(1), np.full(room - 1, b, np.uint64)], dtype=np.uint64)
                              for b in (_BASES[base], np.uint64(inverse)))
    return _powers[base][0][:size], _powers[base][1][:size]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Paths:
    """The windows of one text and the paths they form."""

    def __init__(self, text: str):
        words = text.encode().split()  # bytes: ASCII white space only
        self.count = max(0, len(words) - WINDOW + 1)
        if not self.count:
            return
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = []
        for base, own in enumerate((hashes, _mixed(hashes))):
            up, self.last = _scaled(base, len(words) + 1)
            self.sums.append((np.r_[np.uint64(0), np.cumsum(own * up[:-1], dtype=np.uint64)], self.last))
        starts = np.arange(len(words) - ANCHOR + 1)
        marks = _mixed(self.spans(0, starts, starts + ANCHOR))
        view = np.lib.stride_tricks.sliding_window_view(marks, WINDOW - ANCHOR + 1)
        anchors = np.arange(self.count) + view.argmin(axis=1)
        self.starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        self.sizes = np.diff(np.r_[self.starts, self.count])
        self.anchors = marks[anchors[self.starts]]
        self.edges = self.spans(1, self.starts, self.starts + self.sizes + WINDOW - 1) + self.sizes.astype(np.uint64)

    def spans(self, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences from each start to its end."""
        total, undo = self.sums[base]
        return (total[ends] - total[starts]) * undo[starts]


def _lists(rows: list[list[np.ndarray]], fields: list[tuple[str, pa.DataType]]) -> pa.Array:
    """One list of structs for each row of field arrays."""
    ends = np.cumsum([0, *(len(r[0]) for r in rows)], dtype=np.int32)
    columns = [np.concatenate([np.empty(0, kind.to_pandas_dtype()), *(r[i].astype(kind.to_pandas_dtype()) for r in rows)])
               for i, (_, kind) in enumerate(fields)]
    values = pa.StructArray.from_arrays([pa.array(c.astype(k.to_pandas_dtype())) for c, (_, k) in zip(columns, fields)],
                                        fields=[pa.field(*f) for f in fields])
    return pa.ListArray.from_arrays(pa.array(ends), values)


_PATH = [("anchor", pa.int64()), ("edge", pa.int64())]
_RUN = [("k1", pa.int64()), ("k2", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())]
_NOTHING = np.empty(0, np.int64)


def _paths(texts: pa.Array) -> pa.Array:
    found = [Paths(t or "") for t in values(texts)]
    return _lists([[p.anchors.view(np.int64), p.edges.view(np.int64)] if p.count else [_NOTHING] * 2 for p in found], _PATH)


def _bitmap(anchors: DataFrame, bits: int) -> np.ndarray:
    """A bit for each anchor's last digits, as 64-bit numbers; at most ``bits / 64`` rows reach the driver."""
    at = F.col("anchor").bitwiseAND(F.lit(bits - 1))
    words = (anchors.select(F.shiftright(at, 6).cast("int").alias("at"), F.expr(f"shiftleft(1L, int(anchor & 63))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow())
    out = np.zeros(bits // 64, np.int64)
    out[words["at"].to_numpy()] = words["bit"].to_numpy()
    return out


def _has(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    at = anchors & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap.view(np.uint64)[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """From ``id`` and ``text``: runs of windows (``start``, ``windows``) that start in a row with a smaller id.

    Rows are told apart by ``id`` and ``mark``, a hash of the text; rows without
    an id neither lose words nor count as an earlier source.
    """
    docs = docs.where("id IS NOT NULL AND text IS NOT NULL")
    edges = arrow_udf(_paths, "array<struct<anchor: bigint, edge: bigint>>")
    paths = docs.select("id", F.explode(edges("text")).alias("p")).select("id", "p.*")
    anchors = reuse(paths.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), (F.min("edge") != F.max("edge")).alias("branches"))
        .where("low < high").select("anchor", "branches"))
    bits = min(MAX_FILTER_BITS, 1 << max(16, (16 * anchors.count()).bit_length()))
    known = docs.sparkSession.sparkContext.broadcast((_bitmap(anchors, bits), _bitmap(anchors.where("branches"), bits)))

    @arrow_udf("array<struct<k1: bigint, k2: bigint, start: int, windows: int>>")
    def runs(texts: pa.Array) -> pa.Array:
        repeated, branching = known.value
        rows = []
        for p in map(Paths, values(texts)):
            if not p.count:
                rows.append([_NOTHING] * 4)
                continue
            open_ends = _has(branching, p.anchors)
            whole = _has(repeated, p.anchors) & ~open_ends
            single = np.flatnonzero(np.repeat(open_ends, p.sizes))
            rows.append([
                np.r_[p.anchors[whole], p.spans(0, single, single + WINDOW)].view(np.int64),
                np.r_[p.edges[whole], p.spans(1, single, single + WINDOW)].view(np.int64),
                np.r_[p.starts[whole], single], np.r_[p.sizes[whole], np.ones(len(single), np.int64)]])
        return _lists(rows, _RUN)

    found = reuse(docs.select("id", F.xxhash64("text").alias("mark"), F.explode(runs("text")).alias("r"))
                  .select("id", "mark", "r.*"))
    first = found.groupBy("k1", "k2").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return found.join(first, ["k1", "k2"]).where("id > low").select("id", "mark", "start", "windows")


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Word counts, and the words outside the runs joined by single spaces."""
    out = []
    for text, covered in zip(values(texts), values(runs)):
        words = (text or "").encode().split()
        gone = np.zeros(len(words) + 1, np.int64)
        for r in covered or ():
            gone[r["start"]] += 1
            gone[r["start"] + r["windows"] + WINDOW - 1] -= 1
        stay = np.cumsum(gone)[:-1] == 0
        kept = words if stay.all() else [words[i] for i in np.flatnonzero(stay)]
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def without_repeats(docs: DataFrame, ident: Column, text: Column, *keep: Column) -> DataFrame:
    """The columns ``keep`` and a struct ``cut``: words, words removed, and the remaining text.

    A word goes when a window that covers it also starts in a document with a
    smaller id.  All windows are judged on the input.  Null texts have no words.
    Rows that repeat id and text share one set of runs.
    """
    rows = docs.select(*keep, ident.alias("id"), text.alias("text"), F.xxhash64(text).alias("mark"))
    runs = (repeated_runs(docs.select(ident.alias("id"), text.alias("text")))
            .groupBy("id", "mark").agg(F.collect_set(F.struct("start", "windows")).alias("runs")))
    names = rows.columns[: len(keep)]
    cut = arrow_udf(_cut, "struct<n_words: bigint, n_removed: bigint, text: string>")
    return rows.join(runs, ["id", "mark"], "left").select(*names, cut("text", "runs").alias("cut"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, and a digest of the words that stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = without_repeats(docs, F.col("doc_id"), F.col("text"), F.col("doc_id"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.text", 256).alias("kept_sha256"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; ``n_chars`` follows the new text.

    Untouched texts keep their white space, shortened ones join their words by single spaces.
    """
    cut = without_repeats(docs, docs["doc_id"], docs["text"], packed(docs))
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.text")).otherwise(F.col("row.text"))
    size = F.when(F.col("cut.n_removed") > 0, F.char_length("cut.text")).otherwise(F.col("row.n_chars"))
    new = {"text": text, "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
