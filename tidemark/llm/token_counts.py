"""Token counts by heap-and-linked-list byte-pair merging.

The symbols of a piece form a linked list, and a heap holds its adjacent pairs
by rank.  Each pop merges one pair, so the number of tokens is the number of
bytes less the number of merges; no token ids are made.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.text import PIECES, Memo, units, values

VOCABULARY = "byte_bpe_50k.json"
CONTEXT = 1024


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves, the others for the letters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class MergeCounter:
    """Counts the tokens of texts by a list of merges, first merges first.

    ``whole`` are strings that are one token wherever they occur in a text.
    """

    def __init__(self, merges: dict[tuple[bytes, bytes], int], whole: tuple[str, ...] = (), pattern: str = PIECES):
        self.merges, self.pattern = merges, regex.compile(pattern)
        self.whole = regex.compile("|".join(map(regex.escape, sorted(whole, key=len, reverse=True)))) if whole else None
        self.piece_counts = Memo(lambda piece: self.piece_count(piece.encode()))
        self.unit_counts = Memo(lambda unit: sum(map(self.piece_counts.__getitem__, self.pattern.findall(unit))))

    def piece_count(self, data: bytes) -> int:
        count = len(data)
        symbols: list[bytes | None] = [data[i : i + 1] for i in range(count)]
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        merges = self.merges
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := merges.get((a, b))) is not None]
        heapq.heapify(heap)
        end = count
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= end or symbols[j] != b:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j], after[i] = a + b, None, after[j]
            count -= 1
            if after[i] < end:
                before[after[i]] = i
                if (r := merges.get((symbols[i], symbols[after[i]]))) is not None:
                    heapq.heappush(heap, (r, i, symbols[i], symbols[after[i]]))
            if (k := before[i]) >= 0 and (r := merges.get((symbols[k], symbols[i]))) is not None:
                heapq.heappush(heap, (r, k, symbols[k], symbols[i]))
        return count

    def count(self, text: str) -> int:
        parts = self.whole.split(text) if self.whole else [text]
        return len(parts) - 1 + sum(sum(map(self.unit_counts.__getitem__, units(p))) for p in parts)


@lru_cache(maxsize=2)
def counter(path: str) -> MergeCounter:
    """The counter of a byte-level BPE vocabulary file in JSON, loaded once per Python process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = byte_letters()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    merges = {tuple(bytes(map(letters.__getitem__, s)) for s in pair): rank for rank, pair in enumerate(pairs)}
    return MergeCounter(merges, tuple(t["content"] for t in spec.get("added_tokens", ())))


def token_count(text: Column, path: str) -> Column:
    """Tokens of a text column as ``bigint``; a null text has none."""

    @arrow_udf("bigint")
    def counts(texts: pa.Array) -> pa.Array:
        own = counter(path)
        return pa.array([own.count(t or "") for t in values(texts)], pa.int64())

    return counts(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens.

    A null text has no bytes and no tokens; repeated rows give repeated results.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
