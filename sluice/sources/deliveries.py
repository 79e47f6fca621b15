"""Ingestion of files that arrive as text in a table of deliveries.

A delivery has delivery_id, source_file, landed_at and the file's content. A
path may be delivered again; its earliest delivery counts. Bronze tables are
append-only: each batch has its own folder, takes only paths that no earlier
batch took, and a batch that is run again replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.files import BATCH_COLUMN, INGEST_TS, RESCUED, SOURCE_FILE, FileFeed, csv_records, write_batch


def take_deliveries(
    deliveries: DataFrame, table_path: str, batch_id: int, records: Callable[[DataFrame], DataFrame] = lambda taken: taken
) -> None:
    """Write the files of new paths as batch ``batch_id`` of a bronze table.

    Batches count from 0, as those of ``foreachBatch`` do. ``records`` turns the
    files (_source_file, _ingest_ts, content) into the rows to keep; it must keep
    a row for every file, which tells later batches that its path was taken.
    """
    first = deliveries.groupBy(F.col("source_file").alias(SOURCE_FILE)).agg(
        F.min(F.struct("landed_at", "delivery_id", "content")).alias("first")
    )
    taken = first.select(SOURCE_FILE, F.col("first.landed_at").alias(INGEST_TS), "first.content")
    if batch_id:
        earlier = deliveries.sparkSession.read.parquet(table_path).where(F.col(BATCH_COLUMN) < batch_id)
        taken = taken.join(earlier.select(SOURCE_FILE), SOURCE_FILE, "left_anti")
    write_batch(records(taken), table_path, batch_id)


def csv_files(feed: FileFeed) -> Callable[[DataFrame], DataFrame]:
    """CSV files as records with their values by lower-case column name; record 0 is the header."""

    def records(taken: DataFrame) -> DataFrame:
        files = taken.select(SOURCE_FILE, INGEST_TS, F.encode(F.coalesce("content", F.lit("")), "utf-8"))
        return files.mapInArrow(
            csv_records(feed, "utf-8"),
            f"{SOURCE_FILE} string, {INGEST_TS} timestamp, record_no long, _names array<string>, _fields map<string,string>, {RESCUED} string",
        )

    return records


def csv_rows(spark: SparkSession, table_path: str, columns: tuple[str, ...]) -> DataFrame:
    """Data records of a table of CSV files; a column that a file lacks reads null.

    ``_rescued_data`` lists the values that have no column of their own.
    """
    values = [F.col("_fields")[name.lower()].alias(name) for name in columns]
    rescued = F.from_json(RESCUED, "array<string>").alias(RESCUED)
    return spark.read.parquet(table_path).where("record_no > 0").select(SOURCE_FILE, INGEST_TS, "record_no", *values, rescued)


def json_object(text: Column | str) -> Column:
    """The text as a variant if it is exactly one JSON object, else null.

    The parser stops after the first value, so the text is read as the first of two
    list elements: whatever follows the object then spoils the list.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of text"]')))
    alone = F.try_variant_get(pair, "$[1]", "string") == "end of text"
    is_object = F.try_variant_get(pair, "$[0]", "map<string,variant>").isNotNull()
    return F.when(alone & is_object, F.try_variant_get(pair, "$[0]", "variant"))
