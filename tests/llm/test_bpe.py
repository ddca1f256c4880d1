"""Encoding, edits and counts against the public tokenizer libraries."""

import base64
import os

import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies as st

from tests.llm.samples import ODD_TEXTS, tokenizer_dir
from tidemark.llm import packing, prefix_bpe, text, token_counts
from tidemark.llm.text import PIECES

TEXTS = [t or "" for t in ODD_TEXTS]
ANY = st.text(alphabet=st.sampled_from(list("aehinorst'' \n\t.,!1é東 \x1cThd")), max_size=60) | st.text(max_size=30)


@pytest.fixture(scope="session")
def coder(tokenizer_dir):
    return prefix_bpe.coder(os.path.join(tokenizer_dir, prefix_bpe.VOCABULARY))


@pytest.fixture(scope="session")
def library(tokenizer_dir):
    import tiktoken

    with open(os.path.join(tokenizer_dir, prefix_bpe.VOCABULARY), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="session")
def counted(tokenizer_dir):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(tokenizer_dir, token_counts.VOCABULARY))


def test_every_prefix_and_text_encodes_as_the_library(coder, library):
    for t in TEXTS:
        assert coder.encode(t).tolist() == library.encode_ordinary(t)
        assert coder.decode(coder.encode(t).tolist()) == t.encode()


def test_id_lists_decode_together(coder):
    rows = [coder.encode(t).tolist() for t in TEXTS] + [None, []]
    for some in (rows, [None], []):
        decoded = coder.decode_rows(pa.array(some, pa.list_(pa.int32()))).to_pylist()
        assert decoded == [coder.decode(r or []) for r in some]
    with pytest.raises(pa.ArrowIndexError):
        coder.decode_rows(pa.array([[max(coder.tokens) + 1]], pa.list_(pa.int32())))


@settings(max_examples=400, deadline=None)
@given(ANY, ANY, st.integers(0, 60), st.integers(0, 10))
def test_edits_equal_a_fresh_encoding(coder, library, text, new, start, cut):
    edited = prefix_bpe.EditableText(coder, text)
    assert edited.ids() == library.encode_ordinary(text)
    start = min(start, len(text))
    edited.replace(start, min(len(text), start + cut), new)
    assert edited.text == text[:start] + new + text[start + cut :]
    assert edited.ids() == library.encode_ordinary(edited.text)
    edited.append(new)
    assert edited.ids() == library.encode_ordinary(edited.text)


@settings(max_examples=400, deadline=None)
@given(st.text("a \n", max_size=12), st.text("a \n", max_size=3), st.integers(0, 12), st.integers(0, 3))
@example("a\n\n\n\nx", "\n", 5, 1)
def test_edits_beside_white_space(tokenizer_dir, text, new, start, cut):
    path = os.path.join(tokenizer_dir, packing.VOCABULARY)  # has tokens of several white-space characters
    edited, start = prefix_bpe.EditableText(prefix_bpe.coder(path), text), min(start, len(text))
    edited.replace(start, min(len(text), start + cut), new)
    assert edited.ids() == packing.encoder(path).encode_ordinary(edited.text)


@settings(max_examples=400, deadline=None)
@given(ANY)
def test_counts_equal_the_library(tokenizer_dir, counted, text):
    path = os.path.join(tokenizer_dir, token_counts.VOCABULARY)
    for t in [text, text + "<|endoftext|> " + text]:
        assert token_counts.counter(path).count(t) == len(counted.encode(t, add_special_tokens=False).ids)


def test_odd_rows_through_spark(spark, tokenizer_dir, library, tmp_path):
    import hashlib

    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None), (1, "", "x"), (1, "", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in prefix_bpe.encoded_documents(spark, str(tmp_path), tokenizer_dir).collect()}
    for i, t in enumerate(TEXTS):
        ids = library.encode_ordinary(t)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(t.encode()).hexdigest()
    counts = token_counts.document_token_counts(spark, str(tmp_path), tokenizer_dir).collect()
    assert len(counts) == len(rows)
    assert all(r.n_bytes == len((ODD_TEXTS[r.doc_id] or "").encode()) for r in counts if r.doc_id is not None)


def test_empty_table(spark, tokenizer_dir, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert prefix_bpe.encoded_documents(spark, str(tmp_path), tokenizer_dir).count() == 0
    assert token_counts.document_token_counts(spark, str(tmp_path), tokenizer_dir).count() == 0


def test_only_short_strings_are_remembered():
    known = text.Memo(len, limit=3)
    assert [known[k] for k in ("a", "b" * 10_000, "c", "d", "e")] == [1, 10_000, 1, 1, 1] and set(known) == {"e"}
