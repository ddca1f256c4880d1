"""WARC files of web pages, and a Merkle audit that finds where two copies differ.

Records are hashed, and the hashes of ordered ranges are hashed again: ranges of
one megabyte, then files, shelves of files, and the whole archive.  The audit
compares the two roots and descends only where hashes differ.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.session import reuse

RECORD_END = "\r\n\r\n"
#: A file's pages take at most this many bytes, unless a single one is larger: readers load files whole.
FILE_BYTES = 1 << 27
RANGE_BYTES = 1 << 20
#: From the archive down: what tells the nodes of each level apart.
LEVELS = [[], ["shelf"], ["shelf", "file"], ["shelf", "file", "range"]]

_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.I)


def write_warc(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as WARC 1.1 resource records to a new folder.

    A null field is left out of the header; a null page has an empty payload and
    the field ``X-Payload: null``.
    """
    html = F.coalesce("html", F.lit(""))
    uuid = F.regexp_replace(F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), "url", F.sha2(html, 256))),
                            "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    fields = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), uuid, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("X-Page-ID: "), F.col("page_id").cast("string")), F.when(F.col("html").isNull(), "X-Payload: null"),
        F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), F.octet_length(html).cast("string")))
    records = pages.select(F.concat(fields, F.lit(RECORD_END), html).alias("value"), F.octet_length(html).alias("size"))
    # Records of like size share files, so that a number of records bounds a file's bytes.
    classes = [(0, 1 << 16)] + [(1 << n, 1 << n + 4) for n in range(16, 32, 4)]
    held = records.agg(*[F.count_if((F.col("size") >= a) & (F.col("size") < b)) for a, b in classes]).first()
    for n, (least, limit) in enumerate(classes):
        if held[n] or not n:
            some = records.where((F.col("size") >= least) & (F.col("size") < limit)).select("value")
            (some.write.mode("append" if n else "errorifexists").option("lineSep", RECORD_END)
             .option("maxRecordsPerFile", max(1, FILE_BYTES // limit)).text(path))


def split_records(data: bytes):
    """Offset and bytes of each record, found by the stated lengths; a torn end comes as one last record."""
    start = 0
    while start < len(data):
        head = data.find(b"\r\n\r\n", start)
        length = _LENGTH.search(data, start, head) if head >= 0 else None
        end = head + 4 + int(length[1]) if length else len(data)
        yield start, data[start:end]
        start = end + len(RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files in a folder: ``file, offset, record``."""

    def read(batches):
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                offsets, records = zip(*split_records(data.as_py())) if len(data.as_py()) else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(records), pa.string()), pa.array(offsets, pa.int64()), pa.array(records, pa.binary())],
                    ["file", "offset", "record"])

    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.mapInArrow(read, "file string, offset long, record binary")


def pages_of(records: DataFrame) -> DataFrame:
    """The pages that records hold: ``page_id, url, html``."""
    text = F.decode("record", "UTF-8")
    head, html = F.substring_index("text", RECORD_END, 1), F.expr(r"substring(text, instr(text, '\r\n\r\n') + 4)")
    field = lambda name: F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    return records.select(text.alias("text")).select(head.alias("head"), html.alias("html")).select(
        field("X-Page-ID").cast("long").alias("page_id"), field("WARC-Target-URI").alias("url"),
        F.when(field("X-Payload").isNull(), F.col("html")).alias("html"))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two copies of an archive (``file, offset, record``) differ.

    One row for each offset: ``damaged`` if the bytes differ, ``missing`` or
    ``extra`` if only the first or the second copy has a record there.
    """
    def leaves(records: DataFrame, copy: str) -> DataFrame:
        return records.select(
            F.lit(copy).alias("copy"), F.substring(F.md5("file"), 1, 3).alias("shelf"), "file",
            F.floor(F.col("offset") / RANGE_BYTES).alias("range"), "offset", F.sha2("record", 256).alias("hash"))

    levels = [(["shelf", "file", "range", "offset"], reuse(leaves(first, "first").union(leaves(second, "second"))))]
    for keys in LEVELS[::-1]:
        below, nodes = levels[0]
        ordered = F.sort_array(F.collect_list(F.struct(below[len(keys)], "hash")))
        joined = F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x[below[len(keys)]].cast("string"), x.hash)), ",")
        levels.insert(0, (keys, reuse(nodes.groupBy("copy", *keys).agg(F.sha2(joined, 256).alias("hash")))))

    parents, wrong = None, None
    for keys, nodes in levels:
        if parents:
            nodes = nodes.join(wrong, parents, "left_semi")
        elif wrong is not None:
            nodes = nodes.where(F.lit(wrong.count() > 0))
        sides = nodes.groupBy(*keys).agg(*[F.max(F.when(F.col("copy") == c, F.col("hash"))).alias(c) for c in ("first", "second")])
        parents, wrong = keys, sides.where(~F.col("first").eqNullSafe(F.col("second")))
    finding = F.when(F.col("second").isNull(), "missing").when(F.col("first").isNull(), "extra").otherwise("damaged")
    return wrong.select("file", "offset", finding.alias("finding"))
