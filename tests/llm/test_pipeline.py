"""The corpus pipeline end to end."""

import os

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.samples import tokenizer_dir
from tidemark.llm import packing


def test_stages_keep_columns_and_pack_everything(spark, tokenizer_dir):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append(kept.count())
        docs = kept
    assert counts == sorted(counts, reverse=True) and 0.5 * counts[0] < counts[-1] < counts[0]
    windows = corpus_pipeline.run(spark, folder).collect()
    held = {}
    for w in windows:
        assert len(w.ids) == 1024 or len(w.ids).bit_count() == 1
        for p in w.pieces:
            held.setdefault(p.doc_id, []).append((p.start, w.ids[p.offset : p.offset + p.length]))
    path = os.path.join(tokenizer_dir, packing.VOCABULARY)
    decoded = {doc: packing.encoder(path).decode(sum((ids for _, ids in sorted(own)), [])[:-1]) for doc, own in held.items()}
    assert decoded == {r.doc_id: r.text for r in docs.collect()}
