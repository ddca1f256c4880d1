"""Byte-level BPE encoding and decoding by prefix dynamic programming.

The encoding of a byte string ends in exactly one token, and what stands before
that token is itself the encoding of the shorter prefix.  A table with the last
token of every prefix therefore holds the encodings of all prefixes at once:
bytes can be appended, or replaced near the end, by extending the table from
the first changed byte.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.text import PIECES, Memo, once, units, values

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


class PrefixCoder:
    """Encodes byte strings by a rank table (token bytes -> id, lower ids merge first)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.longest = max(map(len, ranks), default=0)
        #: Finds the tokens that end at each byte, longest first, as (length, id).
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (len(token), rank))
        self.endings.make_automaton()
        self.joins = Memo(self._joins, 500_000)
        self.known_pieces = Memo(lambda piece: array("i", self.piece_ids(piece.encode())).tobytes())
        self.unit_ids = Memo(lambda unit: b"".join(map(self.known_pieces.__getitem__, self.pattern.findall(unit))))

    def _merge(self, data: bytes) -> list[int]:
        """Merge lowest ranks first, leftmost on ties: the definition, used on one or two tokens."""
        rank, never = self.ranks.get, 1 << 60
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], never) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < never:
            at = pairs.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], never)
        return [self.ranks[p] for p in parts]

    def _joins(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens stay as they are when their bytes are encoded together."""
        left, right = pair
        if left < 0:
            return self._merge(self.tokens[right]) == [right]
        return self._merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last`` (the last token of each prefix so far) for all prefixes of ``data``."""
        joins, known = self.joins, len(last)
        for at, (length, token) in self.endings.iter(data.decode("latin-1"), max(0, known - self.longest)):
            if at == known and joins[last[at - length] if length <= at else -1, token]:
                last.append(token)
                known += 1
        if known < len(data):
            raise ValueError(f"the vocabulary lacks byte {data[known]}")
        return last

    def piece_ids(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The ids of one piece; a piece that is a token as a whole is that token."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        last = self.extend(data, []) if last is None else last
        ids, end = [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.unit_ids.__getitem__, units(text))), np.int32)

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return pa.array([self.tokens.get(i) for i in range(max(self.tokens) + 1)], pa.binary())

    def decode_rows(self, rows: pa.ListArray) -> pa.Array:
        """Decode an Arrow array of id lists at once: looked up in a row, the tokens' bytes lie end to end."""
        found = self._token_bytes.take(rows.flatten())
        if found.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)])
        _, starts, data = found.buffers()
        starts = np.frombuffer(starts, np.int32, len(found) + 1) if len(found) else np.zeros(1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(starts[ends].tobytes()), data])


class EditableText:
    """A text that keeps its prefix tables, so that an edit re-encodes only the pieces it can change."""

    def __init__(self, coder: PrefixCoder, text: str = ""):
        self.coder, self.text = coder, ""
        self.pieces: list[tuple[int, bytes, list[int]]] = []  # start, bytes, last token of each prefix
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of ``text[start:end]``.

        A piece is settled by its own characters, the one after it, and the three
        from its start (the longest contraction); white space by its whole run.
        Pieces before the edit, and before white space that it touches, stay by
        that rule; behind it, old pieces hold again from the first common boundary.
        """
        old, moved = self.pieces, len(new) - (end - start)
        keep, settled = 0, len(self.text[:start].rstrip())
        while keep + 1 < len(old) and old[keep + 1][0] < settled and old[keep][0] + 3 <= start:
            keep += 1
        begin = old[keep][0] if keep < len(old) else 0
        self.text = self.text[:start] + new + self.text[end:]
        later = {at + moved: k for k, (at, _, _) in enumerate(old) if at >= end and at + moved >= start + len(new)}
        made, rest = [], []
        for match in self.coder.pattern.finditer(self.text, begin):
            if match.start() in later:
                rest = [(at + moved, data, last) for at, data, last in old[later[match.start()] :]]
                break
            data, known = match[0].encode(), []
            if not made and keep < len(old):
                known = old[keep][2][: len(os.path.commonprefix([data, old[keep][1]]))]
            made.append((match.start(), data, self.coder.extend(data, known)))
        self.pieces = old[:keep] + made + rest

    def ids(self) -> list[int]:
        return [i for _, data, last in self.pieces for i in self.coder.piece_ids(data, last)]


@lru_cache(maxsize=2)
def coder(path: str) -> PrefixCoder:
    """The coder of a rank file (lines of base64 token bytes and rank), loaded once per Python process."""
    with open(path, "rb") as lines:
        return PrefixCoder({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column as ``array<int>``; a null text encodes like an empty one."""

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own = coder(path)
        rows = [own.encode(t or "") for t in values(texts)]
        ends = np.cumsum([0, *map(len, rows)], dtype="int32")
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.empty(0, np.int32)])))

    return once(ids)(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes that token ids stand for; null ids give no bytes."""

    @arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        return coder(path).decode_rows(rows)

    return data(ids)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return its token count and digests of ids and bytes.

    Nulls count as empty texts; repeated rows give repeated results; other columns of the table are not read.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = docs.select("doc_id", encode(F.col("text"), path).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
