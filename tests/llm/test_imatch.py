"""Fingerprints by lexicon subsets: the lexicon by plain counts, and how well likeness tells changed copies from others."""

import math
import random
import re
from collections import Counter

import numpy as np
import xxhash

from tests.conftest import data_dir
from tests.llm.samples import ODD_TEXTS
from tidemark.llm import imatch


def test_lexicon_equals_plain_counts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    texts = [r.text for r in docs.select("text").collect()]
    held = Counter(w for t in texts for w in set(re.findall(r"\w+", (t or "").lower())))
    for band in (imatch.IDF_BAND, (1.0, 4.0)):
        kept = [w for w, n in held.items() if band[0] <= math.log(len(texts) / n) <= band[1]]
        got = imatch.lexicon(docs, band).value
        assert got.tolist() == sorted(map(xxhash.xxh3_64_intdigest, kept)) and len(got) > 100


def compared(spark, pairs, docs):
    known = imatch.lexicon(docs)
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    prints = rows.select("i", imatch.fingerprint(rows.a, known).alias("a"), imatch.fingerprint(rows.b, known).alias("b"))
    return [r.near for r in prints.select("i", imatch.likeness(prints.a, prints.b).alias("near")).orderBy("i").collect()]


def test_changed_copies_are_nearer_than_other_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    texts = [r.text for r in docs.orderBy("doc_id").collect() if len(r.text or "") > 400]
    random.seed(6)

    def changed(text, share):
        words = text.split(" ")
        for i in random.sample(range(len(words)), int(len(words) * share)):
            words[i] = f"new{random.random()}"
        return " ".join(words)

    others = texts[1:] + texts[:1]
    slight, half, other = (compared(spark, list(zip(texts, b)), docs) for b in (
        [changed(t, 0.05) for t in texts], [changed(t, 0.5) for t in texts], others))
    assert np.mean(slight) > 0.75 and 0.15 < np.mean(half) < 0.5 and np.median(other) < 0.05
    assert np.mean(np.array(half) > np.array(other)) > 0.95


def test_order_repeats_and_odd_texts(spark):
    docs = spark.createDataFrame([(t, 0) for t in ODD_TEXTS], "text string, term int")
    same = [(t, t) for t in ODD_TEXTS] + [(None, ""), ("One two", "two, ONE two!"), (" ".join(map(str, range(30_000))),) * 2]
    assert compared(spark, same, docs) == [1.0] * len(same)
    assert compared(spark, [("", "word"), ("one", "two")], docs) == [0.0, 0.0]
    assert len(imatch.lexicon(docs.limit(0)).value) == 0
