"""Exact top-k inner products, block at a time.

Vectors lie in blocks of consecutive ids, and each block keeps the largest and
smallest value of every component.  Summed over a query's components, these
bound every score in the block.  A query visits its blocks from the highest
bound down and stops once a bound falls below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidemark.session import reuse

SCALE = 64
TOP = 20
QUERY_STEP = 20
#: Vectors in a block, blocks that one task searches, and queries that it answers at a time.
BLOCK_ROWS, SHARD_BLOCKS, CHUNK_ROWS = 1024, 32, 1024


def whole_vectors(df: DataFrame, ident: Column, vector: Column) -> DataFrame:
    """``id``, ``v`` with each component x as floor(SCALE * x), and a ``key`` that tells rows apart.

    Rows whose id or vector is null, or whose vector holds a null or non-finite
    component, take no part.  Rows that share an id stay rows of their own.
    """
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(ident.alias("id"), vector.alias("x"), real.alias("real")).where("id IS NOT NULL AND x IS NOT NULL AND real")
    scaled = F.transform("x", lambda x: F.floor(x.cast("double") * SCALE))
    return rows.select("id", scaled.alias("v"), F.monotonically_increasing_id().alias("key"))


def _blocks(vectors: DataFrame, rows: int, group: int, width: int) -> DataFrame:
    """Blocks of consecutive ids as binary matrices, ``group`` of them to a numbered shard; shorter vectors end in zeros."""

    def fill(batches):
        part, count = TaskContext.get().partitionId(), 0
        for batch in batches:
            names = np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1).astype(np.int64)
            for start in range(0, len(names), rows):
                lists = batch.column(2).slice(start, rows).to_pylist()
                matrix = np.zeros((len(lists), width), np.int64)
                for i, v in enumerate(lists):
                    matrix[i, : len(v)] = v
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([(part << 32) + count // group]),
                    "names": pa.array([names[start : start + rows].tobytes()], pa.binary()),
                    "matrix": pa.array([matrix.tobytes()], pa.binary())})
                count += 1

    return (vectors.select("key", "id", "v").repartitionByRange("id", "key").sortWithinPartitions("id", "key")
            .mapInArrow(fill, "shard long, names binary, matrix binary"))


def _numbers(matrix: np.ndarray) -> np.ndarray:
    """Floats where all sums stay exact in them, else Python's unbounded integers."""
    small = not matrix.size or float(np.abs(matrix.astype(float)).max()) ** 2 * matrix.shape[1] < 2**52
    return matrix.astype(np.float64 if small else object)


def search(query_keys: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], top: int):
    """The best ``top`` (scores, ids) of every query, without its own row; ties go to the smaller id.

    A block names its rows by pairs of key and id.
    """
    matrices = _numbers(np.concatenate([queries, *(m for _, m in blocks)]))
    cuts = np.cumsum([len(queries)] + [len(m) for _, m in blocks])
    queries, *parts = np.split(matrices, cuts[:-1])
    above, below = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = np.stack([above @ p.max(axis=0) + below @ p.min(axis=0) for p in parts], axis=1)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, queries.dtype), np.empty(0, np.int64))] * len(queries)
    active = np.arange(len(queries))
    for turn in range(len(parts)):
        due = order[active, turn]
        open_ = [len(best[q][0]) < top or bounds[q, b] >= best[q][0][-1] for q, b in zip(active, due)]
        active, due = active[open_], due[open_]
        for b in np.unique(due):
            asked, (keys, ids) = active[due == b], blocks[b][0].T
            for q, scores in zip(asked, queries[asked] @ parts[b].T):
                fits = keys != query_keys[q]
                if len(best[q][0]) == top:
                    fits &= scores >= best[q][0][-1]
                s, i = np.r_[best[q][0], scores[fits]], np.r_[best[q][1], ids[fits]]
                first = np.lexsort((i, -s))[:top]
                best[q] = s[first], i[first]
    return best


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """Each query's highest inner products with all vectors but itself: query_id, rank, vec_id, score.

    Both frames hold ``key``, ``id`` and ``v``; queries that share an id are answered one by one.
    """
    vectors = reuse(vectors)
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    blocks = reuse(_blocks(vectors, BLOCK_ROWS, SHARD_BLOCKS, width))
    chunks = reuse(_blocks(queries, CHUNK_ROWS, 1, width)).withColumnRenamed("shard", "chunk")
    # Every chunk of queries meets every shard: their numbers grow with the rows, a few thousandths of them.
    shard_ids, chunk_ids = ([r[0] for r in x.select(x.columns[0]).distinct().collect()] for x in (blocks, chunks))
    left = blocks.withColumn("chunk", F.explode(F.lit(chunk_ids or [-1]).cast("array<long>")))
    right = chunks.withColumn("shard", F.explode(F.lit(shard_ids or [-1]).cast("array<long>")))

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        unpack = lambda t: [(np.frombuffer(r["names"], np.int64).reshape(-1, 2), np.frombuffer(r["matrix"], np.int64).reshape(-1, width))
                            for r in t.select(["names", "matrix"]).to_pylist()]
        out = {"key": [], "query_id": [], "vec_id": [], "score": []}
        shard = unpack(left)
        for names, matrix in unpack(right) if shard else ():
            for (key, q), (scores, found) in zip(names.tolist(), search(names[:, 0], matrix, shard, top)):
                out["key"] += [key] * len(found)
                out["query_id"] += [q] * len(found)
                out["vec_id"] += found.tolist()
                out["score"] += [int(s) for s in scores]
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    found = (left.groupBy("shard", "chunk").cogroup(right.groupBy("shard", "chunk"))
             .applyInArrow(answer, "key long, query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= top)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest scores for every stored vector whose id is divisible by 20."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = reuse(whole_vectors(rows, F.col("vec_id").cast("long"), F.col("embedding")))
    return top_products(vectors, vectors.where(F.col("id") % QUERY_STEP == 0))
