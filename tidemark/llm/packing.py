"""Packing tokenized documents into fixed windows by minimum bin slack.

Documents are cut into full windows and one remainder each.  Only the number of
remainders of each length matters for packing, so the plan is made from at most
``WINDOW`` counts: a bitset marks which sums the remaining lengths can reach,
the best one is traced back to a multiset of lengths, and that multiset fills as
many windows as the counts allow.  The pieces then look up their places by
their rank within their length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm import prefix_bpe
from tidemark.llm.text import PIECES, values
from tidemark.session import reuse

VOCABULARY = "byte_bpe_50k.tiktoken"
#: This string in a text is one token of its own, the id after all ranks.
END_MARK = "<|endoftext|>"
WINDOW = 1024
END_OF_DOCUMENT = 0
#: The library's pattern matching fails on about a million white-space characters in a row; runs from here on go round it.
LONG_RUN = 100_000
_LONG_SPACE = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_RUN},}}")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` without exceeding it."""
    reached, steps = 1, []
    fits = (1 << room + 1) - 1
    for length in sorted((n for n in counts if counts[n] and n <= room), reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left:  # lots of 1, 2, 4, ... make every number up to the count
            lot = min(lot, left)
            steps.append((length, lot, reached))
            reached |= reached << lot * length & fits
            left, lot = left - lot, lot * 2
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += lot
            total -= lot * length
    return dict(taken)


def plan(counts: dict[int, int], room: int = WINDOW) -> dict[int, np.ndarray]:
    """Places for all pieces, by length: rows of (first rank, pieces a window, first window, first offset).

    Each window starts with the longest piece left, as a longest piece is the hardest to place.
    """
    counts, done, places, window = dict(counts), defaultdict(int), defaultdict(list), 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        taken = fullest(counts, room - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(counts[n] // k for n, k in taken.items()), 0
        for length, k in sorted(taken.items(), reverse=True):
            places[length].append((done[length], k, window, offset))
            done[length] += times * k
            offset += k * length
            counts[length] -= times * k
            if not counts[length]:
                del counts[length]
        window += times
    return {n: np.array(rows, np.int64) for n, rows in places.items()}


@lru_cache(maxsize=2)
def encoder(path: str):
    """The library's encoder for a rank file, loaded once per Python process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END_MARK: len(ranks)})


def token_ids(text: str, path: str, marks: bool = True) -> np.ndarray:
    """The ids of a text of any length; without ``marks``, ``END_MARK`` in it is ordinary text."""
    own, ids, done = encoder(path), [], 0
    special = {"allowed_special": "all"} if marks else {"disallowed_special": ()}
    for run in _LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
        end = run.end()
        if end < len(text) and not (marks and text.startswith(END_MARK, end)):
            end -= 1  # the last space goes with the word behind it
        ids.append(own.encode_to_numpy(text[done : run.start()], **special))
        ids.append(np.array(prefix_bpe.coder(path).piece_ids(text[run.start() : end].encode()), np.uint32))
        done = end
    rest = own.encode_to_numpy(text[done:], **special)
    return np.concatenate([*ids, rest]) if ids else rest


_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, rank long")


def pieces(docs: DataFrame, path: str, room: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` and cut each document into full windows and a remainder.

    Pieces of one length are numbered (``rank``) within their task (``part``).
    ``keep_ids`` adds the token ids themselves.
    """
    schema = _PIECES + (", ids array<int>" if keep_ids else "")

    def cut(batches):
        seen, part = defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows, tokens = [], []
            for doc, text in zip(*map(values, batch.columns)):
                ids = np.append(token_ids(text or "", path), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for start in range(0, len(ids), room):
                    some = ids[start : start + room]
                    rows.append((doc, start, len(some), zlib.crc32(some.tobytes()), len(ids), part, seen[len(some)]))
                    seen[len(some)] += 1
                    if keep_ids:
                        tokens.append(some.astype(np.int32))
            names = [f.split()[0] for f in _PIECES.split(", ")]
            kinds = [pa.int32() if n == "part" else pa.int64() for n in names]
            columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            if keep_ids:
                columns.append(pa.array(tokens, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * keep_ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def packed_pieces(docs: DataFrame, path: str, room: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its window (``sequence_id``) and its ``offset`` there.

    Null texts hold only the end-of-document id; repeated rows are packed like any others.
    """
    cut = reuse(pieces(docs, path, room, keep_ids))
    tally = reuse(cut.groupBy("length", "part").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tally = tally.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    totals = cut.groupBy("length").count().collect()  # at most ``room`` rows
    places = docs.sparkSession.sparkContext.broadcast(plan({r["length"]: r["count"] for r in totals}, room))

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        windows, offsets = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
        for length in np.unique(lengths):
            own = lengths == length
            rows = places.value[int(length)]
            row = rows[np.searchsorted(rows[:, 0], ranks[own], "right") - 1]
            turn, slot = np.divmod(ranks[own] - row[:, 0], row[:, 1])
            windows[own], offsets[own] = row[:, 2] + turn, row[:, 3] + slot * length
        return pa.StructArray.from_arrays([pa.array(windows), pa.array(offsets)], ["sequence_id", "offset"])

    ranked = cut.join(tally, ["length", "part"])
    found = ranked.withColumn("place", placed("length", F.col("rank") + F.col("before")))
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return found.select(*names, "place.*", *["ids"] * keep_ids)


def sequences(pieces: DataFrame, room: int = WINDOW, padding: int = END_OF_DOCUMENT) -> DataFrame:
    """Full windows of token ids from packed pieces that keep their ids.

    Shorter windows are padded, except where their length is a power of two.
    ``pieces`` names the parts of documents in each window, in order.
    """
    part = F.struct("offset", "doc_id", "start", "ids")
    rows = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("all"))
    ids = rows.select("sequence_id", F.flatten("all.ids").alias("ids"), F.transform(
        "all", lambda x: F.struct(x.doc_id, x.start, x.offset, F.size(x.ids).alias("length"))).alias("pieces"))
    gap = F.when(F.bit_count(F.size("ids")) == 1, 0).otherwise(room - F.size("ids"))
    return ids.select("sequence_id", F.concat("ids", F.array_repeat(F.lit(padding), gap)).alias("ids"), "pieces")


def pack(docs: DataFrame, tokenizers: str | None = None, keep_ids: bool = False) -> DataFrame:
    return packed_pieces(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), keep_ids=keep_ids)


def windows(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Training windows of all documents, see ``sequences``."""
    return sequences(pack(docs, tokenizers, keep_ids=True))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 1024 tokens, one row for each piece."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
