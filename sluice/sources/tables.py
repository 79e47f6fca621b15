"""Table storage: snapshots per layer, registered with comments and layer tags.

Tables are Parquet folders under a warehouse root, one folder per layer
(bronze, silver, gold). Writing a snapshot adds a version of the table and
registers it in the session catalog with its comment and a ``quality``
property naming its layer, so ``DESCRIBE TABLE EXTENDED`` shows both.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


def _path_part(location: str) -> str:
    """A location without the ways to write a local path: file:/x and file:///x are /x."""
    return re.sub("^file:/+", "/", location).rstrip("/")


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Warehouse:
    """Parquet tables under ``root``/<layer>/<name>, catalogued per layer.

    ``databases`` maps a layer to the catalog database that holds its tables.
    """

    spark: SparkSession
    root: str
    databases: dict[str, str] | None = None

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def database(self, layer: str) -> str:
        return (self.databases or {}).get(layer, layer)

    def write_snapshot(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        comment: str | None = None,
        partition_by: list[str] | None = None,
    ) -> str:
        """Replace table ``name`` of ``layer`` with ``df`` and register it.

        The rows go to a new version folder, which is recorded in the table's
        commit log once complete; readers and the catalog entry follow the
        newest recorded version, so a table stays readable while it is being
        replaced and nothing earlier is deleted (old versions are left to the
        owner's retention)."""
        version = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        target = f"{self.path(layer, name)}/version={version}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
        record = self.spark.range(1).select(
            F.lit(version).alias("version"), F.current_timestamp().alias("committed_at")
        )
        record.write.mode("append").parquet(f"{self.path(layer, name)}/_commits")
        self.register_path(layer, name, target, comment)
        return target

    def rebuilt_from(self, job: str) -> str | None:
        """The state of the inputs that the job's last finished rebuild recorded."""
        try:
            done = self.spark.read.schema("state string, finished_at timestamp").parquet(f"{self.root.rstrip('/')}/_rebuilds/{job}")
            return done.agg(F.max_by("state", "finished_at")).first()[0]
        except AnalysisException:  # no rebuild has finished yet
            return None

    def record_rebuild(self, job: str, state: str) -> None:
        """Record a finished rebuild; one that stops earlier is repeated by the next run."""
        row = self.spark.range(1).select(F.lit(state).alias("state"), F.current_timestamp().alias("finished_at"))
        row.write.mode("append").parquet(f"{self.root.rstrip('/')}/_rebuilds/{job}")

    def current_path(self, layer: str, name: str) -> str:
        """Folder of the newest recorded version of a snapshot table."""
        commits = self.spark.read.parquet(f"{self.path(layer, name)}/_commits")
        version = commits.agg(F.max("version")).collect()[0][0]
        if version is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name}")
        return f"{self.path(layer, name)}/version={version}"

    def register(self, layer: str, name: str, comment: str | None = None) -> str:
        """(Re)create the catalog entry of a table stored at its path."""
        return self.register_path(layer, name, self.path(layer, name), comment)

    def register_path(self, layer: str, name: str, location: str, comment: str | None = None) -> str:
        """Let the catalog entry of table ``name`` show what is stored at
        ``location``, with its comment and layer tag. Batch-appended tables
        are registered with their batches' schemas merged.

        An entry that exists switches its location in one step, so a reader by name
        always finds the old or the new version, whole. Only a table that changes
        the type of a column, or whose batches moved, is dropped and created anew."""
        db = self.database(layer)
        full = f"`{db}`.`{name}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
        if not self._switched(full, location, comment):
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
            ddl = (
                f"CREATE TABLE {full} USING parquet OPTIONS (mergeSchema 'true') "
                f"LOCATION {_sql_text(location)}"
            )
            if comment:
                ddl += f" COMMENT {_sql_text(comment)}"
            ddl += f" TBLPROPERTIES ('quality' = {_sql_text(layer)})"
            self.spark.sql(ddl)
        if self.spark.table(full).columns and self._partitioned(full):
            # Per-batch folders are partitions; register those present now.
            self.spark.sql(f"MSCK REPAIR TABLE {full}")
        return full

    def _switched(self, full: str, location: str, comment: str | None) -> bool:
        """Point an existing entry at a location that holds its columns, and maybe new ones."""
        if not self.spark.catalog.tableExists(full):
            return False
        described = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
        moved = _path_part(described.get("Location", "")) != _path_part(location)
        known = {f.name: f.dataType for f in self.spark.table(full).schema.fields}
        found = self.spark.read.option("mergeSchema", "true").parquet(location).schema.fields
        if not known or any(known.get(f.name, f.dataType) != f.dataType for f in found) or (moved and "# Partition Information" in described):
            return False
        if new := [f for f in found if f.name not in known]:
            self.spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in new)})")
        if moved:
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION {_sql_text(location)}")
        if comment:
            self.spark.sql(f"COMMENT ON TABLE {full} IS {_sql_text(comment)}")
        return True

    def _partitioned(self, full: str) -> bool:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()
        return any(r.col_name == "# Partition Information" for r in rows)

    def read(self, layer: str, name: str) -> DataFrame:
        """The newest recorded version of a snapshot table."""
        return self.spark.read.parquet(self.current_path(layer, name))


@dataclass
class VersionedTable:
    """A table replaced as a whole by each micro-batch of a stream.

    Every write goes to its own folder ``v=<version>`` and is then recorded in
    ``_commits``; readers take the newest recorded version, so they never see
    a version that is still being written. Writing a version again (a batch
    replayed after a failure) replaces that folder with the same content.
    Old versions are kept; removing them is left to the table's owner.
    """

    spark: SparkSession
    path: str

    def version_path(self, version: int) -> str:
        return f"{self.path.rstrip('/')}/v={version:012d}"

    @property
    def commits_path(self) -> str:
        return f"{self.path.rstrip('/')}/_commits"

    def write_version(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.version_path(version))
        record = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"), F.current_timestamp().alias("committed_at")
        )
        record.write.mode("append").parquet(self.commits_path)

    def latest_version(self) -> int | None:
        try:
            row = self.spark.read.parquet(self.commits_path).agg(F.max("version")).collect()[0]
        except AnalysisException:
            return None
        return row[0]

    def read(self) -> DataFrame:
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(self.version_path(version))


@dataclass
class PartitionVersionedTable:
    """A table whose partitions (values of ``column``) are replaced one by one.

    A write stores the new rows of some partitions as version ``v=<id>`` and
    records (version, partition) in ``_commits``. The current table is, per
    partition, the rows of its newest recorded version; reading it joins the
    versions with that (small) mapping, which prunes the folders of
    superseded versions. ``before`` reads the table as it stood before a
    version, so recomputing a replayed version sees the same input.
    """

    spark: SparkSession
    path: str
    column: str

    @property
    def data_path(self) -> str:
        return f"{self.path.rstrip('/')}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.path.rstrip('/')}/_commits"

    def current_versions(self, before: int | None = None) -> DataFrame | None:
        """(partition, version) of the newest recorded version per partition."""
        try:
            commits = self.spark.read.parquet(self.commits_path)
        except AnalysisException:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        return commits.groupBy("part").agg(F.max("version").alias("v"))

    def read(self, before: int | None = None) -> DataFrame | None:
        """Current rows (``None`` before the first write). Only the version
        folders that hold current partitions are opened."""
        latest = self.current_versions(before)
        if latest is None:
            return None
        # One row per partition value of the table.
        mapping = latest.collect()
        if not mapping:
            return None
        versions = sorted({r["v"] for r in mapping})
        data = self.spark.read.option("basePath", self.data_path).parquet(
            *[f"{self.data_path}/v={v}" for v in versions]
        )
        keep = F.broadcast(
            self.spark.createDataFrame([(r["part"], r["v"]) for r in mapping], "part string, _v long")
        )
        joined = data.join(keep, (data["v"] == keep["_v"]) & (data[self.column] == keep["part"]))
        return joined.select(*[data[c] for c in data.columns if c != "v"])

    def write(self, df: DataFrame, version: int, parts: list[str]) -> None:
        """Replace partitions ``parts`` with the rows of ``df``."""
        df.write.mode("overwrite").parquet(f"{self.data_path}/v={version}")
        record = self.spark.createDataFrame([(version, p) for p in parts], "version long, part string")
        record.write.mode("append").parquet(self.commits_path)
