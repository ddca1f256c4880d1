"""The first later row at which a value reaches a target, however far away it is.

Rows of a series are numbered and gathered in blocks of ``WIDTH``, blocks in
blocks of blocks, and so on; each block knows the highest value below it.  A
search climbs until a block behind its start holds a value high enough, then
descends to the row.  Each level is one join of one row for each search, so the
cost does not depend on how long a target takes, and no task holds a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.session import reuse

WIDTH = 128


def _blocks(rows: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Gather (``pos``, ``highs``) in blocks with their ``children`` in order."""
    block = F.floor(F.col("pos") / width).cast("long").alias("block")
    return rows.groupBy(*keys, block).agg(F.sort_array(F.collect_list(F.struct("pos", "highs"))).alias("children"))


def _track(number: int) -> Column:
    """One track's values in all children of a block."""
    return F.transform("children", lambda c: F.get(c.highs, F.lit(number)))


def first_reached(searches: DataFrame, rows: DataFrame, keys: Sequence[str], index: str, tracks: Sequence[str],
                  width: int = WIDTH) -> DataFrame:
    """``searches`` with ``reached``: the first ``index`` from ``start`` on at which a track is at least ``target``.

    ``rows`` holds one row for each ``index`` of a series (dense, from 0) and the
    double columns ``tracks``; a null there reaches nothing.  ``searches`` names
    its track by position in the column ``track``.  ``reached`` is null where no
    later row reaches the target, or where ``start`` or ``target`` is null.  To
    find a fall, negate both the track and the target.
    """
    keys = list(keys)
    last = rows.agg(F.max(index)).first()[0] or 0
    level = rows.select(*keys, F.col(index).alias("pos"), F.array(*tracks).alias("highs"))
    tree = []
    while True:
        tree.append(reuse(_blocks(level, keys, width)))
        if last < width:
            break
        last //= width
        highs = F.array(*[F.array_max(_track(i)) for i in range(len(tracks))])
        level = tree[-1].select(*keys, F.col("block").alias("pos"), highs.alias("highs"))

    def high_enough(c):
        return (c.pos >= F.col("_from")) & (F.get(c.highs, F.col("track")) >= F.col("target"))

    def looked_up(found: DataFrame, blocks: DataFrame, parent) -> DataFrame:
        inner = found.withColumn("block", parent).join(blocks, [*keys, "block"], "left")
        return inner.withColumn("_hit", F.get(F.filter("children", high_enough), F.lit(0)).pos).drop("children", "block")

    # _from: the first place worth a look at this level; _at: the place found, at level _level
    found = searches.withColumns({"_from": F.col("start").cast("long"), "_at": F.lit(None).cast("long"), "_level": F.lit(None).cast("int")})
    for depth, blocks in enumerate(tree):
        block = F.floor(F.col("_from") / width).cast("long")
        found = looked_up(found, blocks, F.when(F.col("_at").isNull(), block)).withColumns({
            "_level": F.coalesce("_level", F.when(F.col("_hit").isNotNull(), depth)),
            "_at": F.coalesce("_at", "_hit"), "_from": block + 1})
    for depth in range(len(tree) - 1, 0, -1):
        below = F.col("_level") == depth
        found = looked_up(found.withColumn("_from", F.lit(0).cast("long")), tree[depth - 1], F.when(below, F.col("_at"))).withColumns({
            "_at": F.when(below, F.col("_hit")).otherwise(F.col("_at")), "_level": F.when(below, depth - 1).otherwise(F.col("_level"))})
    return found.withColumn("reached", F.col("_at")).drop("_from", "_at", "_level", "_hit")
