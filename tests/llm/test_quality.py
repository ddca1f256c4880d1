"""Quality rules against plain Python, host verdicts against a hand case."""

import re
from collections import Counter

from tests.conftest import data_dir
from tests.llm.samples import ODD_TEXTS
from tidemark.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_figures_equal_plain_python(spark, tmp_path):
    rows = [(i, t, "h", 1) for i, t in enumerate(ODD_TEXTS + ["a b c " * 40, "a b c d a b c\n" * 9, "x\n x\nx\n\n\n" * 20])]
    spark.createDataFrame(rows, "doc_id long, text string, source string, kept int").write.parquet(str(tmp_path / "documents.parquet"))
    for folder in (str(tmp_path), data_dir("sf0.01"), data_dir("odd")):
        texts = Counter((r.doc_id, expected(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
        got = Counter((r.doc_id, tuple(r)[1:7]) for r in quality.document_quality(spark, folder).collect())
        assert got == texts


def test_a_failing_host_takes_its_good_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 40 == 0 else "short", "bad") for i in range(400)]
    rows += [(1000 + i, good if i % 40 else "short", f"host{i % 7}") for i in range(400)]
    rows += [(2000, "short", "tiny"), (2001, good, None), (2002, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("host", quality.F.lit(1))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[1] == good and r[2] != "bad"}


def test_small_hosts_that_differ_by_chance_alone_get_a_strong_prior(spark):
    rows = [(f"one{i}", i % 2 == 0) for i in range(400)] + [(f"two{i}", i >> j & 1 == 1) for i in range(200) for j in (0, 1)]
    rates = quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()
    assert all(abs(r.failure_rate - 0.5) < 0.1 and not r.rejected for r in rates)
    # Where hosts do differ, a host of many documents keeps close to its own rate.
    rows = [(f"h{i}", i % 2 == 0) for i in range(20) for _ in range(50)] + [("small", True)]
    rates = {r.host: r.failure_rate for r in quality.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["h0"] > 0.95 and rates["h1"] < 0.05 and rates["small"] < rates["h0"]


def test_stored_documents_that_pass_stay(spark):
    folder = data_dir("sf0.01")
    kept = quality.keep_good(spark.read.parquet(f"{folder}/documents.parquet"))
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in quality.document_quality(spark, folder).where("kept").collect()}


def test_no_documents(spark):
    assert quality.keep_good(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
