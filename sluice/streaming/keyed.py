"""Keyed tables in buckets, maintained from a stream together with what later rows replaced.

A micro-batch reads and rewrites only the buckets that its keys fall in. Every
row that it brings or meets there is written once: either as the latest row of its
key or as a replaced one. The state is the table itself, so it needs no state
store and can be read, checked and repaired like any other table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.dedup import flag_latest
from sluice.session import few_listing_tasks


@dataclass
class KeyedTable:
    """The latest row of every key under ``path``, and all rows that lost.

    ``order_by`` names the columns that decide which row is later; give it a
    total order. ``buckets`` is fixed for the life of a table: choose it so that
    one bucket of the finished table is a convenient amount to rewrite.

    Version ``v`` of a bucket is the folder ``data/v=<v>/latest=true/bucket=<b>``;
    the rows that a version replaced are beside it under ``latest=false``.
    ``_commits`` records which buckets a version wrote once all its rows are
    stored, so readers never see a version that is being written. Old versions
    of buckets are left to the table's owner.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order_by: Sequence[str]
    buckets: int = 64

    @property
    def data_path(self) -> str:
        return f"{self.path.rstrip('/')}/data"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long, bucket int").parquet(f"{self.path.rstrip('/')}/_commits")
        except AnalysisException:  # nothing has been written yet
            return None

    def versions(self, before: int | None = None) -> dict[int, int]:
        """The newest version of each bucket, one entry for each at most; with ``before``, as it stood ahead of that version."""
        commits = self._commits()
        if commits is None:
            return {}
        if before is not None:
            commits = commits.where(F.col("version") < before)
        return {r.bucket: r.version for r in commits.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def _read(self, versions: dict[int, int]) -> DataFrame | None:
        folders = [f"{self.data_path}/v={v}/latest=true/bucket={b}" for b, v in sorted(versions.items()) if b >= 0]
        if not folders:
            return None
        return self.spark.read.option("basePath", self.data_path).parquet(*folders).drop("v", "latest")

    def read(self) -> DataFrame | None:
        """The latest row of every key; ``None`` before the first write."""
        rows = self._read(self.versions())
        return None if rows is None else rows.drop("bucket")

    def replaced(self) -> DataFrame | None:
        """All rows that are no key's latest, each once, with the version ``v`` that replaced it.

        Rows with a null in their key are among them: they belong to no key.
        """
        newest = max(self.versions().values(), default=None)
        if newest is None:
            return None
        rows = self.spark.read.parquet(self.data_path).where(~F.col("latest") & (F.col("v") <= newest))
        return rows.drop("latest", "bucket")

    def merge(self, rows: DataFrame, version: int) -> None:
        """Add ``rows``. Repeating a version replaces what it wrote, with the same outcome; exact copies count once."""
        whole = F.forall(F.array(*[F.col(key).isNotNull() for key in self.keys]), lambda known: known)
        bucket = F.when(whole, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")).otherwise(-1)
        rows = rows.withColumn("bucket", bucket)
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]  # at most ``buckets`` and one
        if not touched:
            return
        known = self._read({b: v for b, v in self.versions(before=version).items() if b in touched})
        met = rows if known is None else known.unionByName(rows)
        flagged = flag_latest(met.distinct(), self.keys, self.order_by, "latest")
        flagged = flagged.withColumn("latest", F.col("latest") & (F.col("bucket") >= 0))
        # Small buckets share a task and a large one has several.
        flagged.hint("rebalance", "latest", "bucket").write.mode("overwrite").partitionBy("latest", "bucket").parquet(f"{self.data_path}/v={version}")
        # Bucket -1 holds no key; it only records that the version was written.
        written = self.spark.createDataFrame([(version, b) for b in touched], "version long, bucket int")
        written.coalesce(1).write.mode("append").parquet(f"{self.path.rstrip('/')}/_commits")


def merge_stream(stream: DataFrame, table: KeyedTable, checkpoint: str, name: str = "merge_stream") -> StreamingQuery:
    """Bring ``table`` up to date with all that the stream holds now, then stop; the next call resumes from ``checkpoint``."""
    with few_listing_tasks(stream.sparkSession):
        query = (
            stream.writeStream.foreachBatch(lambda rows, batch_id: table.merge(rows, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .queryName(name)
            .start()
        )
        query.awaitTermination()
    return query
