"""Alignment of two tokenizers' tokens by galloping intersection of their end offsets.

Both tokenizers encode the same bytes.  Offsets where a token of each ends cut
the text into groups, the smallest spans that both can express.  The list with
fewer ends drives an exponential and then binary search through the other one.
Tokens of one group are linked; how many documents link two ids shows which
tokens stand for each other.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.packing import encoder, token_ids
from tidemark.llm.text import values
from tidemark.session import reuse

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
#: Links of this many texts' tokens are looked up together: enough for most ids to repeat, and a few MB.
CHUNK_LINKS = 1 << 19
#: Values that one row of a chunk holds of each list at most: readers hold thousands of rows at once.
STRIP = 1 << 10
#: Ends that gallop together.
RUN = 128
_NO_IDS = np.empty(0, np.int64)


def common_ends(few: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions behind the values that two ascending arrays share, in either array.

    Exponential steps find how far the next ``RUN`` values of ``few`` reach into
    ``many``, binary searches inside that stretch find their places.
    """
    places, at = np.empty(len(few), np.int64), 0
    for start in range(0, len(few), RUN):
        some = few[start : start + RUN]
        top, step = at, RUN
        while top < len(many) and many[top] < some[-1]:
            top, step = top + step, step * 2
        places[start : start + RUN] = at + np.searchsorted(many[at : top + 1], some)
        at = places[start + len(some) - 1]
    inside = np.flatnonzero(places < len(many))
    shared = inside[many[places[inside]] == few[inside]]
    return shared + 1, places[shared] + 1


def sizes_of(cuts: np.ndarray) -> np.ndarray:
    """Tokens in each group from the positions behind the groups."""
    out = cuts.copy()
    out[1:] -= cuts[:-1]
    return out


class Aligner:
    """Aligns the tokens of a rank file (A) with those of a piece model (B).

    B puts a space before each text, so A encodes the text with that space too.
    """

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece

        self.ranks, own = ranks, encoder(ranks)
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        self.a_sizes = np.array([len(own.decode_single_token_bytes(i)) for i in range(own.n_vocab)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))

        def marked(count: int, mark: str) -> np.ndarray:
            return np.array([f"{i}{mark}" for i in range(count)], object)

        self.a_inner, self.a_last = (marked(own.n_vocab, m) for m in ",|")
        self.b_inner, self.b_last = (marked(len(names), m) for m in ",;")

    def align(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and of B, and for each group the positions behind its last token in either.

        A text that is null or empty, or that B cannot give back byte by byte, has no tokens.
        """
        none = (_NO_IDS,) * 4
        if not text:
            return none
        b = self.model.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return none
        a, b = token_ids(f" {text}", self.ranks, marks=False).astype(np.int64), np.array(b)
        ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        return a, b, *(common_ends(*ends) if len(a) <= len(b) else common_ends(*ends[::-1])[::-1])

    def shown(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        """The groups in order as text, such as ``a1,a2|b1;a3|b2,b3``."""
        a_sizes, b_sizes = sizes_of(a_cuts), sizes_of(b_cuts)
        out = np.empty(len(a) + len(b), object)
        at_a = np.arange(len(a)) + np.repeat(b_cuts - b_sizes, a_sizes)
        at_b = np.arange(len(b)) + np.repeat(a_cuts, b_sizes)
        out[at_a], out[at_b] = self.a_inner[a], self.b_inner[b]
        out[at_a[a_cuts - 1]], out[at_b[b_cuts - 1]] = self.a_last[a[a_cuts - 1]], self.b_last[b[b_cuts - 1]]
        return "".join(out.tolist())[:-1]


def linked(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
    """One number for each pair of tokens in one group: A's id times 2**32, plus B's id."""
    a_sizes, b_sizes = sizes_of(a_cuts), sizes_of(b_cuts)
    widths = np.repeat(b_sizes, a_sizes)  # B tokens that each A token overlaps
    ends = np.cumsum(widths)
    partners = np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.repeat(b_cuts - b_sizes, a_sizes) - ends + widths, widths)
    return np.repeat(a << 32, widths) + b[partners]


@lru_cache(maxsize=2)
def aligner(ranks: str, pieces: str) -> Aligner:
    """An aligner for two vocabulary files, loaded once per Python process."""
    return Aligner(ranks, pieces)


def alignment(text: Column, ranks: str, pieces: str) -> Column:
    """The aligned tokens of a text column: ids of both tokenizers and where each group ends in either."""
    names = ["a_ids", "b_ids", "a_ends", "b_ends"]

    @arrow_udf(f"struct<{', '.join(f'{n}: array<bigint>' for n in names)}>")
    def aligned(texts: pa.Array) -> pa.Array:
        rows = [aligner(ranks, pieces).align(t) for t in values(texts)]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.list_(pa.int64())) for i in range(4)], names)

    return aligned(text)


_ROW = "doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string"
_CHUNK = (f"chunk long, strip int, first int, pairs array<long>, documents array<int>, rows array<struct<{_ROW}>>, "
          "sizes array<int>, at array<int>, times array<int>")
_ROW_TYPE = pa.struct([(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in (f.split(":")[0] for f in _ROW.split(", "))])


def aligned_chunks(docs: DataFrame, ranks: str, pieces: str, size: int = CHUNK_LINKS) -> DataFrame:
    """Align ``doc_id`` and ``text``; documents are taken in chunks with about ``size`` links.

    ``pairs`` holds the chunk's distinct links and ``documents`` in how many of
    its documents each occurs.  Document after document, ``at`` points to its
    ``sizes`` distinct links among them and ``times`` counts their occurrences.
    The lists are cut into one short row for each ``strip``, which together hold
    them in order; ``first`` is the place of a strip's first pair.
    """

    def gather(batches):
        own, part, number = aligner(ranks, pieces), TaskContext.get().partitionId(), 0
        rows, pairs, times, held = [], [], [], 0

        def chunk():
            distinct, at, documents = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            lists = [(distinct, pa.int64()), (documents, pa.int32()), (pa.array(rows, _ROW_TYPE), None),
                     (np.array(list(map(len, pairs))), pa.int32()), (at, pa.int32()), (np.concatenate(times), pa.int32())]
            strips = np.arange(-(-held // STRIP) + 1)  # ``held`` is the length of the longest list, or more
            cuts = [strips * len(v) // strips[-1] for v, _ in lists]
            columns = [pa.ListArray.from_arrays(pa.array(c, pa.int32()), v if kind is None else pa.array(v, kind))
                       for c, (v, kind) in zip(cuts, lists)]
            places = [pa.array(np.full(len(strips) - 1, (part << 32) + number)), *(pa.array(v[:-1], pa.int32()) for v in (strips, cuts[0]))]
            names = ["chunk", "strip", "first", "pairs", "documents", "rows", "sizes", "at", "times"]
            return pa.RecordBatch.from_arrays([*places, *columns], names)

        for batch in batches:
            for doc, text in zip(*map(values, batch.columns)):
                found = own.align(text)
                links = linked(*found)
                some, counts = np.unique(links, return_counts=True)
                digest = hashlib.sha256(own.shown(*found).encode()).hexdigest() if len(links) else ""
                rows.append((doc, len(found[0]), len(found[1]), len(found[2]), len(links), digest))
                pairs.append(some)
                times.append(counts)
                held += len(some) + 1
                if held >= size:
                    yield chunk()
                    rows, pairs, times, held, number = [], [], [], 0, number + 1
        if rows:
            yield chunk()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, _CHUNK)


def _totals(chunks: DataFrame) -> DataFrame:
    """Each linked pair with the documents that hold it, and whether no other partner of its A id has more."""
    each = chunks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
    counted = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.documents").alias("documents"))
    partners = Window.partitionBy(F.shiftright("pair", 32))  # no more rows than B has ids
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(partners))


def token_links(docs: DataFrame, ranks: str, pieces: str) -> DataFrame:
    """Which tokens stand for each other: linked ids, the documents that link them, and whether B's id is A's ``best``."""
    found = _totals(aligned_chunks(docs, ranks, pieces))
    return found.select(F.shiftright("pair", 32).alias("a_id"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b_id"),
                        "documents", "best")


_SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _scored(strips: pa.Table, pairs: pa.Table) -> pa.Table:
    """The documents of one chunk, their links scored by the counts of the chunk's pairs."""
    strips = strips.sort_by("strip")
    rows, *lists = (pc.list_flatten(strips[n].combine_chunks()) for n in ("rows", "sizes", "at", "times"))
    sizes, at, times = (v.to_numpy(zero_copy_only=False) for v in lists)
    found = np.empty(len(pairs), np.int64)
    found[pairs["place"].to_numpy()] = pairs["found"].to_numpy()
    ends = np.cumsum(sizes)
    columns = dict(zip(_ROW_TYPE.names, rows.flatten()))
    for name, value in (("n_best", found & 1), ("count_sum", found >> 1)):
        total = np.r_[0, np.cumsum(value[at] * times.astype(np.int64))]
        columns[name] = pa.array(total[ends] - total[ends - sizes])
    names = [f.split()[0] for f in _SCORED.split(", ")]
    return pa.table([columns[n] for n in names], names)


def scored(docs: DataFrame, ranks: str, pieces: str, chunk: int = CHUNK_LINKS) -> DataFrame:
    """Groups and links of every document, and how usual its links are in all documents.

    Counts travel once for each pair and chunk, not for each document.  Documents
    without tokens have zeros and an empty digest; repeated rows count each.
    """
    chunks = reuse(aligned_chunks(docs, ranks, pieces, chunk))
    each = chunks.select("chunk", "first", F.posexplode("pairs").alias("at", "pair"))
    looked_up = each.join(_totals(chunks), "pair").select(
        F.col("chunk").alias("of"), (F.col("first") + F.col("at")).alias("place"),
        (2 * F.col("documents") + F.col("best").cast("long")).alias("found"))
    rows = chunks.select("chunk", "strip", "rows", "sizes", "at", "times")
    return rows.groupBy("chunk").cogroup(looked_up.groupBy("of")).applyInArrow(_scored, _SCORED)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents aligned between the byte-level vocabulary and the piece model."""
    base = tokenizers or os.environ["TOKENIZER_DIR"]
    return scored(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(base, RANKS), os.path.join(base, PIECES))
