"""Recent lake days, and days replaced after a repair."""

import pytest
from pyspark.sql import functions as F
from tidemark.plans import publish
from tidemark.plans.features import book_imbalance


def test_a_failed_write_leaves_the_old_day(spark, tmp_path):
    path = str(tmp_path / "days")
    rows = spark.createDataFrame([("x", "spot", "A/B", 1, 5.0)], "exchange_id string, mkt_type string, symbol string, timestamp long, price double").withColumn("date", F.lit("2026-03-01").cast("date"))
    publish.replace_days(rows, path)
    with pytest.raises(Exception):
        publish.replace_days(rows.withColumn("price", F.raise_error(F.lit("made up for the test")).cast("double")), path)
    assert [r.price for r in spark.read.parquet(path).collect()] == [5.0]
    publish.replace_days(rows.withColumn("price", F.lit(6.0)), path)
    assert [r.price for r in spark.read.parquet(path).collect()] == [6.0]
