"""Token alignment against sets of offsets and plain counts over all documents."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.llm.samples import ODD_TEXTS, tokenizer_dir
from tidemark.llm import alignment


def paths(tokenizer_dir):
    return os.path.join(tokenizer_dir, alignment.RANKS), os.path.join(tokenizer_dir, alignment.PIECES)


def brute_groups(text, library, letters, model):
    """Lists of both tokenizers' ids between shared offsets, by the libraries and sets."""
    if not text:
        return []
    data = f" {text}".encode()
    a = library.encode(f" {text}", add_special_tokens=False).ids
    b = model.encode(text)
    a_bytes = [bytes(letters[c] for c in library.id_to_token(i)) for i in a]
    pieces = [model.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
        return []

    def ends(tokens):
        at, out = 0, []
        for t in tokens:
            at += len(t)
            out.append(at)
        return out

    a_ends, b_ends = ends(a_bytes), ends(b_bytes)
    shared, groups = {*a_ends} & {*b_ends}, [([], [])]
    for end, side, token in sorted([(e, 0, t) for e, t in zip(a_ends, a)] + [(e, 1, t) for e, t in zip(b_ends, b)]):
        groups[-1][side].append(token)
        if side and end in shared:
            groups.append(([], []))
    return groups[:-1]


def brute(texts, tokenizer_dir):
    import sentencepiece
    from tokenizers import Tokenizer

    from tidemark.llm.token_counts import byte_letters

    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, alignment.PIECES))
    groups = [brute_groups(t, library, byte_letters(), model) for t in texts]
    links = [[(a, b) for own_a, own_b in g for a in own_a for b in own_b] for g in groups]
    held = Counter(pair for some in links for pair in set(some))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    rows = []
    for g, some in zip(groups, links):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        rows.append((sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(some),
                     sum(held[p] == most[p[0]] for p in some), sum(held[p] for p in some),
                     hashlib.sha256(shown.encode()).hexdigest() if g else ""))
    return rows, {(a, b, n, n == most[a]) for (a, b), n in held.items()}


def test_common_ends_equal_a_set():
    random.seed(3)
    for room in [60] * 300 + [3000] * 50:
        few, many = (sorted(random.sample(range(room), random.randrange(room * 2 // 3))) for _ in range(2))
        got = alignment.common_ends(np.array(few, int), np.array(many, int))
        shared = sorted({*few} & {*many})
        assert [x.tolist() for x in got] == [[few.index(x) + 1 for x in shared], [many.index(x) + 1 for x in shared]]


@pytest.mark.parametrize("chunk", [alignment.CHUNK_LINKS, 500])
def test_scores_equal_brute_force(spark, tokenizer_dir, chunk):
    odd = ODD_TEXTS + ["▁ a", "a▁b", "東京都 大阪 🙂🙂🙂", "x  y   z", "x  y   z", "<s> <0x41> </s>"]
    stored = [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("text").collect()]
    texts = odd + stored
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(3)
    got = sorted(tuple(r) for r in alignment.scored(docs, *paths(tokenizer_dir), chunk).collect())
    rows, links = brute(texts, tokenizer_dir)
    assert got == [(i, *r) for i, r in enumerate(rows)]
    if chunk > 500:
        assert {tuple(r) for r in alignment.token_links(docs, *paths(tokenizer_dir)).collect()} == links


def test_rows_stay_short_however_long_a_chunk_is(spark, tokenizer_dir):
    text = " ".join(f"word{i} {i * i}" for i in range(5_000))  # made up for the test
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([text, text[::-1], "a b"] + [None] * 3_000)], "doc_id long, text string")
    strips = alignment.aligned_chunks(docs.coalesce(1), *paths(tokenizer_dir)).collect()
    lists = ["pairs", "documents", "rows", "sizes", "at", "times"]
    assert len({r.chunk for r in strips}) == 1 and sum(len(r["at"]) for r in strips) > 5 * alignment.STRIP
    assert max(len(r[n]) for r in strips for n in lists) <= alignment.STRIP
    assert sorted(d.doc_id for r in strips for d in r.rows) == list(range(3_003))


def test_groups_of_a_text_column(spark, tokenizer_dir):
    text = "Tokenization differs, doesn't it?"  # made up for the test
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    got, none = (r.a for r in docs.select(alignment.alignment(docs.text, *paths(tokenizer_dir)).alias("a")).collect())
    assert got.a_ends[-1] == len(got.a_ids) and got.b_ends[-1] == len(got.b_ids) and len(got.a_ends) == len(got.b_ends)
    assert none.a_ids == none.b_ends == []


def test_empty_table_and_very_long_texts(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, " " * 1_200_000 + "x"), (None, "word " * 200_000)], "doc_id long, text string")  # made up
    got = {r.doc_id: r for r in alignment.scored(docs, *paths(tokenizer_dir)).collect()}
    assert got[1].n_a and got[None].n_groups == 200_001
    assert alignment.scored(docs.limit(0), *paths(tokenizer_dir)).count() == 0
