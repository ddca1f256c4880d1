"""Removal of repeated passages against plain Python."""

import hashlib
import random
from collections import Counter

from tests.conftest import data_dir
from tests.llm.samples import ODD_TEXTS
from tidemark.llm import substrings


def expected(rows):
    first, out = {}, Counter()
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in split:
        for p in range(len(w) - 49) if i is not None else ():
            key = b" ".join(w[p : p + 50])
            first[key] = min(i, first.get(key, i))
    for i, w in split:
        gone = set()
        for p in range(len(w) - 49) if i is not None else ():
            if first[b" ".join(w[p : p + 50])] < i:
                gone.update(range(p, p + 50))
        kept = b" ".join(x for p, x in enumerate(w) if p not in gone)
        out[i, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
    return out


def check(spark, folder):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert Counter(map(tuple, substrings.document_repeats(spark, folder).collect())) == expected(rows)


def test_stored_tables(spark):
    check(spark, data_dir("sf0.01"))
    check(spark, data_dir("odd"))


def test_overlaps_edges_and_odd_rows(spark, tmp_path):
    random.seed(3)
    base = [f"w{random.randrange(40)}" for _ in range(3000)]  # few words: short repeats abound
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    for i in range(100, 220):
        at, size = random.randrange(2500), random.choice([49, 50, 51, 80, 300])
        own = [f"x{i}_{k}" for k in range(random.randrange(60))]
        part = base[at : at + size]
        if i % 3 == 0:
            part[len(part) // 2] = "changed"
        rows.append((i, "\n ".join(own + part + own[::-1])))
    rows += [(300, "a " * 200), (301, "a " * 120), (302, "a b " * 90), (303, "b a " * 90), (None, " ".join(base[:200])),
             (250, " ".join(base[:200])), (250, " ".join(base[100:400])), (250, " ".join(base[:200]))]
    random.shuffle(rows)
    spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int").write.parquet(str(tmp_path / "documents.parquet"))
    check(spark, str(tmp_path))


def test_documents_keep_their_columns(spark):
    text = " ".join(f"w{i}" for i in range(70))
    rows = [(2, f"own  words\n{text}", 99, "x"), (1, text, 5, "y"), (3, "plain \n text", 12, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, cut string")
    cut = {tuple(r) for r in substrings.cut_repeats(docs).collect()}
    assert cut == {(2, "own words", 9, "x"), rows[1], rows[2]}
    assert substrings.cut_repeats(docs.limit(0)).count() == 0


def test_many_copies_of_one_row_cost_in_proportion(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame([(1, text, 0)] + [(2, text, 0)] * 4000, "doc_id long, text string, n_chars int").repartition(4)
    kept = substrings.cut_repeats(docs).groupBy("doc_id", "n_chars").count().collect()
    assert sorted(map(tuple, kept)) == [(1, 0, 1), (2, 0, 4000)]
