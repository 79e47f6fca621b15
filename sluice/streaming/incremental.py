"""Incremental versions of the billing summary and the finance silver tables.

* The zone-by-period billing summary keeps, in streaming state, the latest
  row per (account, period); each micro-batch rebuilds only the billing
  periods whose pairs changed, never all of bronze. A later row for an
  account and period replaces the earlier one, which thereby stops counting.
* The transactions' source rows are kept by key, in buckets, together with
  the quarantine of all rows that do not count (any more).
* Work orders and invoice pages need no state: each micro-batch of new files
  is mapped, validated and appended to the accepted and quarantine tables,
  one folder per batch, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.plans import billing as billing_plan
from sluice.plans import finance as finance_plan
from sluice.session import few_listing_tasks
from sluice.sources.files import BATCH_FILES, FileFeed, stream_landed_files, write_batch
from sluice.sources.tables import PartitionVersionedTable
from sluice.streaming.keyed import KeyedTable, merge_stream
from sluice.streaming.upsert import latest_per_key

TRANSACTION_SOURCE_COLUMNS = (
    "service_zone", "amount_billed", "payment_status", "consumption_value", "consumption_unit",
    "_source_file", "line_no", "_ingest_ts",
)

# Lineage of the row that currently stands for an (account, period).
WINNER_LINEAGE = ("_source_file", "line_no", "_ingest_ts")


def billing_summary_incremental(
    bronze_stream: DataFrame,
    transactions: PartitionVersionedTable,
    summary: PartitionVersionedTable,
    checkpoint: str,
) -> StreamingQuery:
    """Keep ``transactions`` and the zone-by-period ``summary`` current with a
    stream of bronze billing rows; returns the finished query.

    The streaming state holds the latest row per (account, period) and emits,
    per micro-batch, only the pairs whose latest row changed. Only the
    billing periods those pairs fall in are rebuilt: their transactions are
    the previous ones with the changed pairs replaced, and their summary rows
    are recomputed from those transactions. Both tables are partitioned by
    billing period, so work per batch follows the periods it touches.
    """
    rows = bronze_stream.where(F.col("account_id").isNotNull() & F.col("billing_period").isNotNull())
    latest = latest_per_key(
        rows, ["account_id", "billing_period"], billing_plan.LATEST_ORDER, TRANSACTION_SOURCE_COLUMNS
    )
    staging = f"{transactions.path.rstrip('/')}/_changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed_path = f"{staging}/batch_id={batch_id}"
        batch.select(
            "account_id", "billing_period", "service_zone", "amount_billed",
            billing_plan.payment_status_clean().alias("payment_status_clean"),
            billing_plan.consumption_m3().alias("consumption_value_m3"),
            (billing_plan.consumption_m3() < 0).alias("is_suspect_reading"),
            *WINNER_LINEAGE,
        ).write.mode(
            "overwrite"
        ).parquet(changed_path)
        changed = spark.read.parquet(changed_path)
        # Billing periods touched by this batch: bounded by the calendar.
        parts = [r[0] for r in changed.select("billing_period").distinct().collect()]
        if not parts:
            return
        previous = transactions.read(before=batch_id)
        if previous is None:
            rebuilt = changed
        else:
            kept = previous.where(F.col("billing_period").isin(parts)).join(
                changed.select("account_id", "billing_period"), ["account_id", "billing_period"], "left_anti"
            )
            rebuilt = kept.unionByName(changed)
        transactions.write(rebuilt, batch_id, parts)
        written = spark.read.parquet(f"{transactions.data_path}/v={batch_id}")
        summary.write(billing_plan.fct_consumption_billing(written), batch_id, parts)

    with few_listing_tasks(bronze_stream.sparkSession):
        query = (
            latest.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .queryName("billing_summary_incremental")
            .start()
        )
        query.awaitTermination()
    return query


def transaction_table(spark: SparkSession, path: str, buckets: int = 64) -> KeyedTable:
    """The table that :func:`transactions_incremental` keeps: the latest row of every account and period."""
    return KeyedTable(spark, path, ("account_id", "billing_period"), billing_plan.LATEST_ORDER, buckets)


def transactions_incremental(bronze_stream: DataFrame, transactions: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Keep the source rows of all transactions and their quarantine current with a stream of bronze billing rows."""
    rows = bronze_stream.where(F.col("account_id").isNotNull())
    return merge_stream(rows.select(*transactions.keys, *TRANSACTION_SOURCE_COLUMNS), transactions, checkpoint, "transactions_incremental")


def transaction_rejects(transactions: KeyedTable) -> DataFrame | None:
    """The quarantine as the stream has written it: rows without a period, and rows
    that a later one of their account and period has replaced."""
    lost = transactions.replaced()
    if lost is None:
        return None
    reason = F.when(F.col("billing_period").isNull(), billing_plan.MISSING_PERIOD).otherwise(billing_plan.DUPLICATE_PERIOD)
    return lost.select("account_id", "billing_period", "service_zone", "amount_billed", reason.alias("_dq_reason"), "_source_file", "_ingest_ts")


def workorder_stream(
    spark: SparkSession,
    feeds: Sequence[tuple[finance_plan.WorkOrderFeed, FileFeed]],
    accepted_path: str,
    rejected_path: str,
    checkpoint_root: str,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = BATCH_FILES,
) -> None:
    """Reconcile and validate newly landed work-order files of every feed and
    append them to the accepted and quarantine tables."""
    for spec, files in feeds:

        def handle(rows: DataFrame, batch_id: int, spec=spec) -> None:
            tagged = finance_plan.contractor_reconciled([(spec, rows)])
            tagged.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                part = f"contractor_id={spec.contractor_id}"
                write_batch(
                    finance_plan.contractor_workorder(tagged).drop("contractor_id"),
                    f"{accepted_path}/{part}", batch_id,
                )
                write_batch(
                    finance_plan.reject_contractor_workorder(tagged).drop("contractor_id"),
                    f"{rejected_path}/{part}", batch_id,
                )
            finally:
                tagged.unpersist()

        stream_landed_files(
            spark, files, f"{checkpoint_root}/{files.name}", handle, arrivals, max_files_per_trigger
        )


def invoice_stream(
    spark: SparkSession,
    pages: FileFeed,
    header_path: str,
    lines_path: str,
    rejected_path: str,
    checkpoint: str,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = BATCH_FILES,
) -> StreamingQuery:
    """Explode newly landed invoice pages into the header, line and
    quarantine tables."""

    def handle(rows: DataFrame, batch_id: int) -> None:
        exploded = finance_plan.invoice_exploded(rows)
        exploded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(finance_plan.invoice_header(exploded), header_path, batch_id)
            write_batch(finance_plan.invoice_line_item(exploded), lines_path, batch_id)
            write_batch(finance_plan.reject_invoice(exploded), rejected_path, batch_id)
        finally:
            exploded.unpersist()

    return stream_landed_files(spark, pages, checkpoint, handle, arrivals, max_files_per_trigger)
