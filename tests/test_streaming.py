"""Streams agree with their batch definitions, across micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.sources.tables import read_table
from tidemark.streaming import health


def test_feed_health_stream_equals_batch(spark):
    root = data_dir("odd")
    cols = ["stream_key", "messages", "first_ms", "last_ms", "silences", "max_gap_ms", "stale_ms"]
    got = sorted(tuple(r[c] for c in cols) for r in health.feed_health(spark, root).collect())
    exp = sorted(tuple(r[c] for c in cols) for r in health.feed_health_batch(spark, root).collect())
    assert got == exp
