"""Shards of near-equal size that keep groups whole."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stored


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Ends of ``shards`` runs of ``sizes`` whose largest sum is the smallest possible.

    Searches the capacity between the largest size and the total; a capacity is
    feasible if runs filled one after another, each as far as it goes, suffice.
    Within that capacity, runs are cut as evenly as they can be: sizes beyond an
    even share get a run of their own, and the others share what is left. With
    fewer sizes than shards, the last runs are empty.
    """
    sums, n = np.r_[0, np.cumsum(sizes)], len(sizes)

    def fits(capacity: int) -> bool:
        end, used = 0, 0
        while end < n and used < shards:
            end, used = int(np.searchsorted(sums, sums[end] + capacity, "right")) - 1, used + 1
        return end == n

    least, most = int(max(sizes, default=0)), int(sums[-1])
    while least < most:
        middle = (least + most) // 2
        least, most = (least, middle) if fits(middle) else (middle + 1, most)
    first = [n]  # where the last runs may begin at the earliest, by their number
    for _ in range(shards):
        first.append(int(np.searchsorted(sums, sums[first[-1]] - most, "left")))
    ends, at = [], 0
    for left in range(shards - 1, -1, -1):
        rest, large = np.asarray(sizes[at:]), 0
        while large < left and (more := int((rest[: n - at] * (left + 1 - large) > (rest.sum())).sum())):
            large, rest = large + more, rest[rest * (left + 1 - large) <= rest.sum()]
        goal = sums[at] + rest.sum() / max(1, left + 1 - large)
        end = int(np.searchsorted(sums, goal))
        end -= bool(end and sums[min(end, n)] - goal > goal - sums[end - 1])
        furthest = int(np.searchsorted(sums, sums[at] + most, "right")) - 1
        at = min(max(end, first[left], min(at + 1, n)), furthest) if left else n
        ends.append(at)
    return np.array(ends, np.int64)


def sharded(rows: DataFrame, group: str, size: str, id: str, shards: int, cells: int = 1 << 16) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place in the shard without gaps from 0.

    Columns of these names that ``rows`` already has are replaced.

    Rows with equal ``group`` land in one shard. Groups are ordered by hash and
    fall into ``cells`` ranges; these are the atomic groups that
    :func:`minimax_cuts` divides, so the driver handles ``cells`` sums whatever
    the number of rows, and a shard exceeds its share by about one cell. A null
    group is a group. Rows are numbered by id within parts of cells; a cell with
    many rows has many parts, so no task numbers a large group alone. Give narrow
    rows (ids, sizes): they are written once and shuffled.
    """
    spark = rows.sparkSession
    rows = stored(rows.drop("shard", "slot").withColumn("_cell", F.pmod(F.xxhash64(group), F.lit(cells)).cast("int")), "sizes")
    sums = rows.groupBy("_cell").agg(F.sum(size).alias("size"), F.count("*").alias("n")).orderBy("_cell").toPandas()
    shard = np.searchsorted(minimax_cuts(sums["size"].to_numpy(np.int64), shards), np.arange(len(sums)), "right")
    part_rows = max(1, int(sums["n"].sum()) // cells)
    placed = sums[["_cell"]].assign(shard=shard.astype(np.int32), _parts=(-(-sums["n"] // part_rows)).astype(np.int64))
    placed = spark.createDataFrame(placed, "_cell int, shard int, _parts long")
    parted = rows.join(F.broadcast(placed), "_cell").withColumn("_part", F.pmod(F.xxhash64(id), "_parts"))
    order = Window.partitionBy("shard").orderBy("_cell", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("shard", "_cell", "_part").count().select(
        "_cell", "_part", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("_start")
    )
    number = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy(id))
    numbered = parted.withColumn("_number", number).join(F.broadcast(starts), ["_cell", "_part"])  # two starts a cell at most
    return numbered.withColumn("slot", F.col("_start") + F.col("_number") - 1).drop("_cell", "_part", "_parts", "_start", "_number")
