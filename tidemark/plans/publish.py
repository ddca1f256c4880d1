"""Lake days for research runs, and days written anew after a repair."""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.lake import DATASETS, PARTITION, consolidate, day_rows
from tidemark.plans.repair import _lines, append_missing_trades, missing_trades
from tidemark.session import checkpoint_dir, reuse
from tidemark.sources.recordings import as_stored
from tidemark.sources.tables import SCHEMAS

#: What a research run starts from.
RESEARCH_INPUTS = ("orderbook_spot", "orderbook_swap", "trades_spot", "trades_swap", "mark_price", "open_interest")
_ANY_DAY = "/".join(f"{c}=*" for c in PARTITION)


def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path as it names it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def day_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of a dataset's days, from a listing alone."""
    files, at = _files(spark, f"{path}/{_ANY_DAY}")
    return sorted(s.getPath().toString() for s in files.globStatus(at) or [])


class RecentDays:
    """The latest days of each series in a lake, as a source for every job that takes a folder of stored tables.

    Days are chosen by the folders that exist, so a missing day is passed over
    and no other day is read.  ``target_date`` (``YYYY-MM-DD``) chooses that day alone.
    """

    def __init__(self, lake_root: str, days: int = 2, target_date: str | None = None):
        self.lake_root, self.days, self.target_date = lake_root.rstrip("/"), days, target_date

    def folders(self, spark: SparkSession, dataset: str) -> list[str]:
        series = defaultdict(list)
        for folder in day_folders(spark, f"{self.lake_root}/{dataset}"):
            key, _, date = folder.rpartition("/date=")
            if self.target_date in (None, date):
                series[key].append(folder)
        return [f for own in series.values() for f in own[-self.days :]]

    def load(self, spark: SparkSession, dataset: str) -> DataFrame:
        chosen = self.folders(spark, dataset)
        if not chosen:
            return spark.createDataFrame([], SCHEMAS[DATASETS[dataset]]).withColumn("date", F.lit(None).cast("date"))
        return spark.read.option("basePath", f"{self.lake_root}/{dataset}").parquet(*chosen)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return as_stored(self.load(spark, next(d for d, table in DATASETS.items() if table == name)), name)


def _shared_folder(spark: SparkSession, name: str) -> str:
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("Name a folder for the lake, or set spark.checkpoint.dir to a folder that all executors share")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def recent_days(spark: SparkSession, root: str, lake_root: str | None = None, days: int = 2, target_date: str | None = None) -> DataFrame:
    """What a research run loads from the lake: rows and time range of each chosen day.

    Without ``lake_root``, the stored tables are exported to a new lake first.
    """
    if lake_root is None:
        lake_root = _shared_folder(spark, "lake")
        consolidate(spark, root, lake_root, RESEARCH_INPUTS)
    source = RecentDays(lake_root, days, target_date)
    reports = [source.load(spark, d).groupBy(*PARTITION).agg(
        F.count("*").alias("rows"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
        .select(F.lit(d).alias("dataset"), "*") for d in RESEARCH_INPUTS]
    return reduce(DataFrame.unionByName, reports)


def replace_days(rows: DataFrame, path: str) -> None:
    """Write whole days of a dataset anew, each in the place of the day that exists.

    All days are written aside first, so a failed write changes nothing.  Then
    each old day moves to a hidden folder, where it stays, and the new one takes
    its place; if that fails, the old one moves back.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    new, old = f"{path}/_new-{run}", f"{path}/_replaced-{run}"
    (rows.repartitionByRange(*PARTITION, "timestamp").sortWithinPartitions(*PARTITION, "timestamp")
     .write.partitionBy(*PARTITION).option("compression", "zstd").parquet(new))
    for folder in day_folders(spark, new):
        day = folder.partition(f"/_new-{run}/")[2]
        (files, written), (_, place), (_, retired) = (_files(spark, f"{p}/{day}") for p in (new, path, old))
        files.mkdirs(retired.getParent())
        files.mkdirs(place.getParent())
        existed = files.exists(place)
        if existed and not files.rename(place, retired):
            raise OSError(f"Cannot move {place} aside")
        if not files.rename(written, place):
            if existed:
                files.rename(retired, place)
            raise OSError(f"Cannot put {place} in place")


def publish_repaired(spark: SparkSession, root: str, lake_root: str) -> DataFrame:
    """Append archived trades that the stores lack, and write every archived day anew to the lake.

    One row for each archived series-day with trades: those stored before, those
    added, and the rows now in the lake.  Other days stay as they are.
    """
    archived = reuse(_lines(spark, root).where("kind = 'trades'").select(*PARTITION[:3], F.col("date").cast("date").alias("date")).distinct())
    missing = reuse(missing_trades(spark, root))

    def stored(dataset: str) -> DataFrame:
        return day_rows(spark, root, dataset).join(archived, PARTITION, "left_semi")

    before = reuse(reduce(DataFrame.union, [stored(d).groupBy(*PARTITION).agg(F.count("*").alias("stored_rows")) for d in ("trades_spot", "trades_swap")]))
    append_missing_trades(spark, root, missing)
    for dataset in ("trades_spot", "trades_swap"):
        replace_days(stored(dataset), f"{lake_root.rstrip('/')}/{dataset}")
    day = F.to_date(F.timestamp_millis("timestamp")).alias("date")
    added = missing.where("price > 0 AND amount > 0").groupBy(*PARTITION[:3], day).agg(F.count("*").alias("added_rows"))
    counts = archived.join(before, PARTITION, "left").join(added, PARTITION, "left").fillna(0, ["stored_rows", "added_rows"])
    return counts.withColumn("rows", F.col("stored_rows") + F.col("added_rows")).where("rows > 0")
