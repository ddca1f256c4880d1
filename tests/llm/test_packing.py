"""Packed windows: whole documents, no overlaps, little padding."""

import os
import random

from tests.conftest import data_dir
from tests.llm.samples import ODD_TEXTS, tokenizer_dir
from tidemark.llm import packing


def test_fullest_equals_brute_force():
    from itertools import product

    random.seed(2)
    for _ in range(200):
        counts = {random.randrange(1, 30): random.randrange(4) for _ in range(4)}
        room = random.randrange(60)
        taken = packing.fullest(counts, room)
        assert all(k <= counts[n] for n, k in taken.items())
        sums = (sum(n * k for n, k in zip(counts, some)) for some in product(*(range(c + 1) for c in counts.values())))
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)


def check(spark, docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, packing.VOCABULARY)
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))  # the same vocabulary
    rows = [r.asDict() for r in packing.packed_pieces(docs, path, keep_ids=True).collect()]
    held, windows = {}, {}
    for r in rows:
        held.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], r["ids"]))
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in windows.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    wanted = sorted(library.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect())
    assert sorted(sum((ids for _, ids in sorted(own)), []) for own in held.values()) == wanted
    total = sum(map(len, wanted))
    assert total == sum(r["length"] for r in rows)
    assert len(windows) <= -(-total // 1024) * 1.01 + 1
    return rows


def test_stored_documents(spark, tokenizer_dir):
    check(spark, spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet"), tokenizer_dir)


def test_odd_rows_and_windows(spark, tokenizer_dir):
    rows = [(i, t, 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    check(spark, docs, tokenizer_dir)
    path = os.path.join(tokenizer_dir, packing.VOCABULARY)
    full = packing.sequences(packing.packed_pieces(docs, path, keep_ids=True)).collect()
    assert all(len(r.ids) == 1024 or len(r.ids).bit_count() == 1 for r in full)
    assert packing.packed_pieces(docs.limit(0), path).count() == 0


def test_very_long_white_space(spark, tokenizer_dir):
    run = " " * 1_200_000
    texts = [f"a{run}b", f"a{run}<|endoftext|>{run} b", "\u3000" * 1_100_000 + "\x1c"]
    rows = [(i, t) for i, t in enumerate(texts)]  # made up for the test
    check(spark, spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_dir)
