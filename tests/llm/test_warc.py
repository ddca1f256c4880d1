"""WARC round trips, and an audit of copies with damage made up for the test."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import warc


def test_pages_survive_the_files(spark, tmp_path):
    odd = [(1, "http://a/\r\nX: y", "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>", 0), (2, None, "", 0), (3, "http://b", None, 0),
           (None, "http://c", "x" * 100_000, 0), (3, "http://b", None, 0)]
    odd = spark.createDataFrame(odd, "page_id long, url string, html string, offset int")
    for n, pages in enumerate([odd, spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet"), odd.limit(0)]):
        warc.write_warc(pages, str(tmp_path / str(n)))
        back = warc.pages_of(warc.read_warc(spark, str(tmp_path / str(n))))
        wanted = sorted(str((r.page_id, r.url and r.url.replace("\r\n", " "), r.html)) for r in pages.collect())
        assert sorted(str(tuple(r)) for r in back.collect()) == wanted


def test_files_are_cut_by_bytes(spark, tmp_path):
    pages = spark.range(300).selectExpr("id AS page_id", "'http://a' AS url", "repeat('x', IF(id % 3 = 0, 1000000, 10)) AS html").coalesce(1)
    warc.write_warc(pages, str(tmp_path / "a"))
    sizes = [f.stat().st_size for f in (tmp_path / "a").glob("part-*")]
    assert max(sizes) <= warc.FILE_BYTES + 300 * 1000 and len(sizes) < 10
    warc.write_warc(spark.range(20).selectExpr("id AS page_id", "'http://a' AS url", "repeat('x', 20000000) AS html").coalesce(1), str(tmp_path / "b"))
    sizes = [f.stat().st_size for f in (tmp_path / "b").glob("part-*") if f.stat().st_size]
    assert len(sizes) == 20
    assert warc.pages_of(warc.read_warc(spark, str(tmp_path / "a"))).selectExpr("sum(length(html))").first()[0] == 100_002_000


def test_audit_finds_exactly_the_damage(spark):
    rows = [(f"f{f}", o * 400_000, f"{f}/{o}".encode()) for f in range(30) for o in range(12)]
    first = spark.createDataFrame(rows, "file string, offset long, record binary")
    assert warc.audit(first, first).count() == 0
    assert warc.audit(first.limit(0), first.limit(0)).count() == 0
    key = F.concat_ws("@", "file", F.col("offset").cast("string"))
    second = first.where(key != "f3@800000").withColumn("record", F.when(key.isin("f0@0", "f29@4400000"), F.lit(b"?")).otherwise(F.col("record")))
    second = second.union(spark.createDataFrame([("g", 0, b"new")], first.schema))
    assert {tuple(r) for r in warc.audit(first, second).collect()} == {
        ("f3", 800_000, "missing"), ("f0", 0, "damaged"), ("f29", 4_400_000, "damaged"), ("g", 0, "extra")}
