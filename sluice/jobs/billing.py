"""The billing job: landed extract files to bronze, silver and gold tables.

A refresh (1) appends newly landed extract files to the bronze table,
(2) brings the personal-data table up to date from the bronze stream, and
(3) recomputes the account dimension, the transactions, the two quarantines
and the zone summary from all of bronze, because a later file can
supersede a row that an earlier run accepted. Progress of both streams is
checkpointed, so a refresh after a stop reads only new files. Step 3 is left out
when its last run finished and nothing has landed since, so a refresh with
nothing new leaves every table as it was.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import observe_expectations
from sluice.operators.quality import observation_rows
from sluice.plans import billing as plan
from sluice.sources.files import BATCH_FILES, FileFeed, ingest_files, latest_batches, read_bronze
from sluice.sources.tables import VersionedTable, Warehouse
from sluice.streaming.upsert import read_stream, upsert_latest

# Columns the personal-data stream reads from bronze.
PII_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("contact_number", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingest_ts", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class BillingLayout:
    """Where the billing job reads and writes.

    ``landing_root`` holds the ``billing`` folder that extract files land in
    (``_source_file`` is relative to it); ``warehouse_root`` holds the layer
    folders; ``checkpoint_root`` the progress of the streams.
    """

    landing_root: str
    warehouse_root: str
    checkpoint_root: str
    billing_dir: str = "billing"

    def feed(self) -> FileFeed:
        return FileFeed(
            name="billing",
            watch_dir=f"{self.landing_root.rstrip('/')}/{self.billing_dir}",
            fmt="csv",
            glob="*.csv",
            relative_to=self.landing_root,
            columns=tuple(plan.BRONZE_COLUMNS),
        )


def bronze_frame(bronze: DataFrame) -> DataFrame:
    """Bronze rows with every known extract column, null where a file's
    header did not have it."""
    cols = []
    for c in plan.BRONZE_COLUMNS:
        cols.append(F.col(c) if c in bronze.columns else F.lit(None).cast("string").alias(c))
    return bronze.select(*cols)


def ingest_billing(
    spark: SparkSession,
    layout: BillingLayout,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = BATCH_FILES,
    after_write: Callable[[int], None] | None = None,
) -> Warehouse:
    """Append newly landed extract files to bronze ``billing_raw``."""
    wh = Warehouse(spark, layout.warehouse_root)
    ingest_files(
        spark, layout.feed(), wh.path("bronze", "billing_raw"), f"{layout.checkpoint_root}/billing_raw",
        arrivals, max_files_per_trigger, after_write,
    )
    return wh


def pii_table(spark: SparkSession, layout: BillingLayout) -> VersionedTable:
    return VersionedTable(spark, Warehouse(spark, layout.warehouse_root).path("silver", "pii_customer"))


def update_pii(spark: SparkSession, layout: BillingLayout, max_files_per_trigger: int | None = None) -> VersionedTable:
    """Upsert the personal-data table from bronze rows not yet seen."""
    wh = Warehouse(spark, layout.warehouse_root)
    stream = read_stream(spark, wh.path("bronze", "billing_raw"), PII_STREAM_SCHEMA, max_files_per_trigger)
    target = pii_table(spark, layout)
    upsert_latest(
        stream.where(F.col("account_id").isNotNull()),
        ["account_id"],
        plan.LATEST_ORDER,
        [*plan.PII_COLUMNS, "_ingest_ts"],
        target,
        f"{layout.checkpoint_root}/pii_customer",
        name="pii_customer",
    )
    return target


def rebuild_billing_tables(wh: Warehouse, bronze: DataFrame, run_ts: datetime, run: int) -> None:
    """Silver and gold tables from all of bronze. The validated rows are
    written once as an internal table and read back by both of their
    consumers, rather than recomputed. The expectation counts are kept as the
    record of ``run``; repeating a run replaces only its own record."""
    spark = wh.spark
    rejected_at = F.lit(run_ts).cast("timestamp")
    validated = plan.account_validated(bronze)
    wh.write_snapshot(plan.dim_customer_account(validated), "silver", "dim_customer_account",
                      plan.COMMENTS["dim_customer_account"])
    wh.write_snapshot(plan.reject_customer_raw(validated, rejected_at), "silver", "reject_customer_raw",
                      plan.COMMENTS["reject_customer_raw"])
    # Personal columns stay in bronze and in the personal-data table.
    wh.write_snapshot(plan.billing_validated(validated.drop(*plan.PII_COLUMNS)), "silver", "_billing_validated")
    validated_tx = wh.read("silver", "_billing_validated")
    expectations = plan.expectations()
    tx, observation = observe_expectations(plan.billing_transaction(validated_tx), expectations)
    wh.write_snapshot(tx, "silver", "billing_transaction", plan.COMMENTS["billing_transaction"])
    metrics = observation.get
    report = spark.createDataFrame(
        observation_rows(metrics, list(expectations)),
        "expectation string, passed_rows long, failed_rows long, unknown_rows long, total_rows long",
    ).select(F.lit("billing_transaction").alias("table_name"), "*", F.lit(run_ts).cast("timestamp").alias("measured_at"))
    report.write.mode("overwrite").parquet(f"{wh.path('silver', '_expectations')}/run={run}")
    wh.write_snapshot(plan.reject_billing_transaction(validated_tx, rejected_at), "silver",
                      "reject_billing_transaction", plan.COMMENTS["reject_billing_transaction"])
    summary = plan.fct_consumption_billing(wh.read("silver", "billing_transaction"))
    wh.write_snapshot(summary, "gold", "fct_consumption_billing", plan.COMMENTS["fct_consumption_billing"])


def refresh_billing(
    spark: SparkSession,
    layout: BillingLayout,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = BATCH_FILES,
    after_write: Callable[[int], None] | None = None,
    run: int | None = None,
) -> DataFrame:
    """Run the billing job once; returns the zone-by-period summary as
    written. ``run`` numbers this run in the history of expectation counts; by
    default it is the newest batch that the run reads. ``arrivals`` (source_file, landed_at), when given, supplies each
    file's landing time; otherwise its modification time is used."""
    run_ts = datetime.now(timezone.utc)
    wh = ingest_billing(spark, layout, arrivals, max_files_per_trigger, after_write)
    wh.register("bronze", "billing_raw", plan.COMMENTS["billing_raw"])
    pii = update_pii(spark, layout)
    latest = pii.latest_version()
    if latest is not None:
        wh.register_path("silver", "pii_customer", pii.version_path(latest), plan.COMMENTS["pii_customer"])
    state = latest_batches(spark, [wh.path("bronze", "billing_raw")])
    if wh.rebuilt_from("billing") != state:
        run = max(json.loads(state).values()) if run is None else run
        rebuild_billing_tables(wh, bronze_frame(read_bronze(spark, wh.path("bronze", "billing_raw"))), run_ts, run)
        wh.record_rebuild("billing", state)
    return wh.read("gold", "fct_consumption_billing")


def read_billing_table(spark: SparkSession, layout: BillingLayout, layer: str, name: str) -> DataFrame:
    """A table the billing job wrote (bronze is read with all batches' columns)."""
    wh = Warehouse(spark, layout.warehouse_root)
    if layer == "bronze":
        return bronze_frame(read_bronze(spark, wh.path("bronze", name)))
    if name == "pii_customer":
        return pii_table(spark, layout).read()
    return wh.read(layer, name)
