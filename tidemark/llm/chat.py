"""Chat formatting with loss masks aligned to token offsets.

A whole conversation is rendered, then encoded once with byte offsets.
The spans of its turns and of its tokens are both in order, so binary search
finds the tokens of each assistant text.  A special token stands before and after
every text; as it merges with nothing, no token reaches over a text's ends.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm import packing
from tidemark.llm.text import once, values

VOCABULARY = packing.VOCABULARY
LEARNT_ROLE = "assistant"

_EDGE = packing.END_MARK
_TURN = re.compile(rf"<turn ([^>\n]*)>{re.escape(_EDGE)}(.*?){re.escape(_EDGE)}</turn>\n", re.S)
#: What a text must not hold as it is: turn marks and the special token, after any number of backslashes.
_CONTROL = rf"\\*(?:/?turn|{re.escape(_EDGE[1:])})"


def escape(text: str) -> str:
    """Add a backslash to whatever looks like a turn mark or the special token, escaped ones included."""
    return re.sub(f"<({_CONTROL})", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(rf"<\\({_CONTROL})", r"<\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the span of every text in it, in UTF-8 bytes."""
    parts, spans, end = [], [], 0
    for role, text in turns:
        head, body = f"<turn {quote(role, safe='')}>{_EDGE}", escape(text)
        parts += [head, body, f"{_EDGE}</turn>\n"]
        start = end + len(head)
        spans.append((start, start + len(body.encode())))
        end = spans[-1][1] + len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens (start and end in ``offsets``) touch the spans, and the bytes that they cover."""
    on, covered = np.zeros(len(offsets), bool), []
    for start, end in spans:
        first = np.searchsorted(offsets[:, 1], start, "right")
        last = np.searchsorted(offsets[:, 0], end, "left")
        if start < end and first < last:
            on[first:last] = True
            covered.append((int(offsets[first, 0]), int(offsets[last - 1, 1])))
    return on, covered


@lru_cache(maxsize=2)
def token_sizes(path: str) -> np.ndarray:
    """The bytes in each token of a rank file, by id."""
    coder = packing.encoder(path)
    return np.array([len(coder.decode_single_token_bytes(i)) for i in range(coder.n_vocab)])


def encode(text: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a rendered conversation, and the start and end of each token in bytes."""
    ids = packing.token_ids(text, path)
    ends = np.cumsum(token_sizes(path)[ids])
    return ids.astype(np.int32), np.stack([ends - token_sizes(path)[ids], ends], axis=1)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, rows[0].dtype), *rows]) if rows else [], kind))


def formatted(rows: DataFrame, path: str) -> DataFrame:
    """Each conversation of ``conv_id, turn, role, text`` as rendered text, tokens, and loss mask.

    Turns come in order of ``turn`` (null first), ties by role and text; repeated
    rows are turns of their own, null roles and texts are empty, and rows without
    a ``conv_id`` form one conversation.  ``loss_spans`` are the spans under the
    mask, in UTF-8 bytes.
    """

    def build(conversations: pa.Array) -> pa.Array:
        texts, tokens, masks, covers = [], [], [], []
        for turns in values(conversations):
            turns = [(t["role"] or "", t["text"] or "") for t in turns]
            text, spans = render(turns)
            ids, offsets = encode(text, path)
            on, covered = mask(offsets, [s for s, t in zip(spans, turns) if t[0] == LEARNT_ROLE])
            texts.append(text)
            tokens.append(ids)
            masks.append(on)
            covers.append([{"start": a, "end": b} for a, b in covered])
        spans = pa.array(covers, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), _lists(tokens, pa.int32()), _lists(masks, pa.bool_()), spans],
                                          ["text", "tokens", "loss_mask", "loss_spans"])

    kind = "struct<text: string, tokens: array<int>, loss_mask: array<boolean>, loss_spans: array<struct<start: int, end: int>>>"
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.select("conv_id", once(arrow_udf(build, kind))("turns").alias("f")).select("conv_id", "f.*")


def turns_of(text: Column) -> Column:
    """The turns read back from rendered conversations."""

    def read(texts: pa.Array) -> pa.Array:
        return pa.array([[{"role": r, "text": t} for r, t in parse(x)] for x in values(texts)],
                        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return arrow_udf(read, "array<struct<role: string, text: string>>")(text)


def learnt_text(text: Column, spans: Column) -> Column:
    """The text under the loss mask, as it was before rendering."""

    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(["".join(unescape(x[s["start"] : s["end"]].decode()) for s in own)
                         for x, own in zip(map(str.encode, values(texts)), values(spans))], pa.string())

    return arrow_udf(read, "string")(text, spans)


def conversation_digests(rows: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format every conversation and digest what is read back from the output: all turns, and the learnt text."""
    out = formatted(rows, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    out = out.select("conv_id", turns_of(F.col("text")).alias("turns"), F.char_length("text").cast("long").alias("size"),
                     learnt_text(F.col("text"), F.col("loss_spans")).alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("size").alias("formatted_chars"))
