"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

from tests.conftest import data_dir
from tests.llm.samples import ODD_TEXTS
from tidemark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute(texts):
    lower = "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123)))
    table = str.maketrans(*lower)
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(table)))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    deleted = {}
    for w in words:
        for shorter in {w, *(w[:i] + w[i + 1 :] for i in range(len(w)))}:
            deleted.setdefault(shorter, set()).add(w)
    near = {w: {v for i in range(len(w)) for v in deleted[w[:i] + w[i + 1 :]]} | deleted[w] for w in words}
    near = {w: {v for v in vs if one_edit(w, v)} for w, vs in near.items()}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * n:
            form[w] = best

    def root(w):
        while w in form:
            w = form[w]
        return w

    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_variants_of_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert rows_of(spelling.variants(docs)) == brute([r.text for r in docs.select("text").collect()])


def test_chains_ties_and_odd_texts(spark):
    texts = ODD_TEXTS + ["abcdefgh " * 2000, "abcdefg " * 200, "abcdeg " * 50, "abcdefxé " * 20, "abcdefgé " * 3, "abcdegg " * 3,
                         "tieaaaab " * 40, "tieaaaac " * 40, "tieaaaad " * 2, "Étoiles Étoiles étoiles étoiles"]  # made up
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = rows_of(spelling.variants(docs))
    assert got == brute(texts)
    assert ("abcdegg", "abcdefg", "abcdefgh", 3, 1, 200) in got
    assert spelling.variants(docs.limit(0)).count() == 0


def test_crowded_blocks_lose_no_pair(spark):
    random.seed(4)
    words = {"".join(random.sample("aiqybjrzck", 8)) for _ in range(3000)}
    counted = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = [(r.word, r.near) for r in spelling.near_words(counted, part=20).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if one_edit(a, b))
