"""Fingerprint groups against brute force over all pairs."""

import random

import xxhash

from tests.conftest import data_dir
from tests.llm.samples import ODD_TEXTS
from tidemark.llm import simhash
from tidemark.llm.components import components


def brute_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """The smallest id that each id reaches over links of two bits."""
    distinct = {}
    for i, p in prints:
        distinct.setdefault(p, []).append(i)
    left, out = set(distinct), {}
    while left:
        group = [left.pop()]
        for p in group:
            near = {q for q in left if (p ^ q).bit_count() <= 2}
            left -= near
            group += near
        ids = [i for p in group for i in distinct[p]]
        out |= {i: min(ids) for i in ids}
    return out


def test_groups_equal_brute_force(spark, tmp_path):
    rows = [(i, t, 0) for i, t in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, print int").write.parquet(str(tmp_path / "documents.parquet"))
    for folder in (str(tmp_path), data_dir("sf0.01")):
        texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        prints = [(i, brute_fingerprint(t)) for i, t in texts]
        groups = brute_groups(prints)
        got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.document_groups(spark, folder).collect()}
        assert got == {(i, f"{p:016x}", groups[i]) for i, p in prints}


def test_crowded_keys_and_ring_ends_lose_no_link(spark):
    random.seed(5)
    prints = {random.getrandbits(64) for _ in range(50)}
    for centre in (0, random.getrandbits(64)):  # a crowd around each, some in reach of each other, some not
        for _ in range(700):
            flips = sum(1 << b for b in random.sample(range(64), random.choice([1, 2, 3, 4])))
            prints.add(centre ^ flips)
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    rows = spark.createDataFrame(signed, "id long, print long")
    roots = {r.print: r.root for r in simhash.grouped(rows).collect()}
    expected = brute_groups(list(enumerate(prints)))
    parts, wanted = {}, {}
    for i, p in signed:
        parts.setdefault(roots[p], set()).add(i)
        wanted.setdefault(expected[i], set()).add(i)
    assert sorted(map(sorted, parts.values())) == sorted(map(sorted, wanted.values()))


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (None, text, 3), (9, "other text of its own", 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([rows[1], rows[4], rows[5]], docs.schema).collect()))
    assert simhash.keep_one_each(docs.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    order = list(range(300))
    random.seed(1)
    random.shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (901, 900), (950, 950)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {i: 0 for i in range(300)} | {900: 900, 901: 900}
