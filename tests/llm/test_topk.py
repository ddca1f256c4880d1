"""Top-k search against brute force."""

import math
from collections import Counter

from tests.conftest import data_dir
from tidemark.llm import topk


def expected(rows, step=20, top=20):
    real = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = Counter()
    for n, (q, w) in enumerate(real):
        if q % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(w, v)), i) for m, (i, v) in enumerate(real) if m != n)
            out.update((q, r, i, -s) for r, (s, i) in enumerate(scores[:top], 1))
    return out


def test_stored_and_odd_vectors(spark, tmp_path):
    rows = [(i, [float(i % 7), 1.0, -0.5]) for i in range(60)]  # many ties
    rows += [(100, None), (120, [1.0, None, 2.0]), (140, [math.nan, 1.0, 1.0]), (160, [math.inf, 1.0, 1.0]), (180, []),
             (None, [1.0, 1.0, 1.0]), (200, [1e9, -1e9, 3.0]), (220, [5.0]), (20, [float(20 % 7), 1.0, -0.5]), (40, [9.0, 9.0, 9.0])]
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    for folder in (str(tmp_path), data_dir("sf0.01"), data_dir("odd")):
        stored = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        got = topk.nearest_embeddings(spark, folder).collect()
        assert Counter(map(tuple, got)) == expected(stored)


def test_blocks_are_skipped_without_loss():
    import numpy as np

    random = np.random.default_rng(4)
    blocks = [(np.arange(100 * b, 100 * b + 100), random.integers(-9, 9, (100, 8)) + 6 * (b % 5)) for b in range(12)]
    queries = random.integers(-9, 9, (30, 8))
    every = np.concatenate([m for _, m in blocks])
    named = [(np.stack([ids, ids], axis=1), m) for ids, m in blocks]
    for q, (scores, ids) in enumerate(topk.search(np.full(30, -1), queries, named, 7)):
        all_scores = every @ queries[q]
        first = np.lexsort((np.arange(len(every)), -all_scores))[:7]
        assert ids.tolist() == first.tolist() and scores.tolist() == all_scores[first].tolist()


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert topk.nearest_embeddings(spark, str(tmp_path)).count() == 0
