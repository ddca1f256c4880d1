"""Language identification: held-out accuracy and what each kind of evidence does."""

import random

from tests.conftest import data_dir
from tidemark.llm import language


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    hidden = language.F.when(docs["doc_id"] % 2 == 0, docs["lang"])  # half the labels are held out
    found = language.identify(docs, docs["text"], hidden, docs["source"], docs["doc_id"], docs["doc_id"], docs["lang"])
    rows = [r for r in found.collect() if r.doc_id % 2]
    assert sum(r.language == r.lang for r in rows) / len(rows) > 0.97


def test_surroundings_settle_what_text_leaves_open(spark):
    rows = [(i, "the quick house and garden", "en", f"a{i % 5}.uk") for i in range(60)]
    rows += [(100 + i, "das schnelle haus und garten", "de", f"b{i % 5}.de") for i in range(60)]
    rows += [(200, "zzz", None, "b1.de"), (201, "zzz", None, "a1.uk"), (202, "zzz", None, "new.de"), (203, "zzz", "en", None),
             (204, "...", "en", "a1.uk"), (205, None, None, None), (206, "", "en", "a1.uk")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("claim", language.F.lit(1))
    found = {r.doc_id: r for r in language.identify(docs, docs["text"], docs["lang"], docs["source"], docs["doc_id"], docs["doc_id"]).collect()}
    assert [found[i].language for i in range(200, 207)] == ["de", "en", "de", "en", None, None, None]
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[0] < 204}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None, None)], "doc_id long, text string, lang string, source string")
    assert language.keep_identified(docs).count() == 0
    assert language.keep_identified(docs.limit(0)).count() == 0


def test_pages(spark):
    folder = data_dir("sf0.01")
    truth = {r.page_id: r.url.split("/")[3] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = language.page_languages(spark, folder).collect()
    assert len(found) == len(truth)
    assert sum(r.language == truth[r.page_id] for r in found) / len(found) > 0.95


def test_texts_in_no_learnt_language_are_not_accepted(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("n_chars > 300").select("doc_id", "text", "lang", "source")
    known = docs.where("lang != 'es'")
    foreign = docs.where("lang = 'es'").withColumn("lang", language.F.lit(None).cast("string"))
    draw = random.Random(4)  # the noise is made up for the test
    noise = [(-i, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz    ", k=600)), None, "src1") for i in range(1, 101)]
    every = known.union(foreign).union(spark.createDataFrame(noise, docs.schema))
    kept = {r.doc_id for r in language.keep_identified(every).select("doc_id").collect()}
    shares = [len(kept & ids) / len(ids) for ids in ({r.doc_id for r in some.collect()} for some in (known, foreign))]
    assert shares[0] > 0.99 and shares[1] < 0.03, shares
    assert not any(i < 0 for i in kept)


def test_rare_languages_are_learnt(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("n_chars > 1000").select("doc_id", "text", "lang", "source")
    rare = docs.where("lang = 'es'").orderBy("doc_id").limit(4)
    rows = docs.where("lang != 'es'").union(rare)
    found = language.identify(rows, rows["text"], rows["lang"], rows["source"], rows["doc_id"], rows["doc_id"], rows["lang"], sample_rows=40)
    found = found.where("lang = 'es'").collect()
    assert [r.language for r in found] == ["es"] * 4 and min(r.probability for r in found) > 0.5


def test_sample_shares():
    assert language.sample_shares([1000, 3, 500], 103) == [0.05, 1.0, 0.1]
    assert language.sample_shares([10, 10, 10], 2) == [0.1, 0.1, 0.1]
    assert language.sample_shares([], 5) == []
