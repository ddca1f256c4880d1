"""What the text operators share: words, pieces of text that tokenize alone, and row handling."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: White space that ends a word: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: The split pattern of the byte-level vocabularies (contractions, letters, numbers, symbols, white space).
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def units(text: str) -> list[str]:
    """Cut a text after each run of non-space characters.

    No match of ``PIECES`` crosses such a cut or looks beyond it, so every unit
    splits into the same pieces alone as it does inside the text.  Units repeat
    far more often than texts, which makes their results worth remembering.
    """
    return _UNIT.findall(text)


#: Longer strings are rare and seldom repeat.
LONGEST_REMEMBERED = 64


class Memo(dict):
    """Remembers ``compute(key)`` for short keys; starts afresh at ``limit`` entries, which bounds its memory."""

    def __init__(self, compute: Callable, limit: int = 300_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if not isinstance(key, str) or len(key) <= LONGEST_REMEMBERED:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def values(column: pa.Array) -> Iterator:
    """The values of an Arrow column one at a time, so that a batch of long texts is not held twice."""
    return (v.as_py() for v in column)


def once(udf):
    """Keep the optimizer from copying a UDF's call, and all that feeds it, to each place that reads its result."""
    return udf.asNondeterministic()


def words_of(text: Column) -> Column:
    """The words of a text column as an array, in native expressions; none for a null text."""
    plain = F.translate(F.coalesce(text, F.lit("")), SPACES[1:], " " * (len(SPACES) - 1))
    return F.array_remove(F.split(plain, " "), "")


def packed(df: DataFrame, name: str = "row") -> Column:
    """Every column of ``df`` in one struct, so that no derived column can clash with an input column."""
    return F.struct(*[df[f"`{c.replace('`', '``')}`"] for c in df.columns]).alias(name)
