"""Files delivered as text: nothing is lost, and each path is taken once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.plans.finance_reports import invoice_page_lines
from sluice.queries import billing, finance
from sluice.sources.deliveries import csv_files, csv_rows, take_deliveries
from sluice.sources.files import FileFeed

from conftest import spark_rows

SCHEMA = "delivery_id long, source_file string, landed_at timestamp, content string"


def _deliveries(spark, *files):
    """Deliveries numbered in the order given, a day apart."""
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, path, day + dt.timedelta(i), text) for i, (path, text) in enumerate(files)], SCHEMA)


def test_csv_text_keeps_every_value(spark, tmp_dir):
    # Deliberately awkward CSV, made up for this test.
    text = 'ID,note,,id\r\n1,"a ""b"", c\r\nd",x,9,\n\n2, 5" pipe\rnew ,,,,7\r\n3,""\n4'
    take_deliveries(_deliveries(spark, ("a", text), ("b", None), ("c", "")), f"{tmp_dir}/t", 0, csv_files(FileFeed("t", "")))
    rows = csv_rows(spark, f"{tmp_dir}/t", ("id", "note", "absent")).orderBy("record_no").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (1, "1", 'a "b", c\r\nd', None, ["x", "9"]),
        (2, "2", ' 5" pipe\rnew ', None, ["7"]),
        (3, "3", "", None, None),
        (4, "4", None, None, None),
    ]


def test_a_path_is_taken_once_whatever_the_batches(spark, tmp_dir):
    sent = _deliveries(spark, ("a", "id\n1"), ("b", ""), ("a", "id\n2"), ("b", "id\n3"), ("c", "id\n4"))
    records = csv_files(FileFeed("t", ""))
    take_deliveries(sent, f"{tmp_dir}/one", 0, records)
    for batch, part in enumerate(("delivery_id < 2", "delivery_id < 4", "true", "true")):
        take_deliveries(sent.where(part), f"{tmp_dir}/many", batch, records)
    take_deliveries(sent, f"{tmp_dir}/many", 2, records)  # a replayed batch replaces itself
    one, many = (spark_rows(csv_rows(spark, f"{tmp_dir}/{t}", ("id",)))[1] for t in ("one", "many"))
    assert one == many and [r[3] for r in one] == ["1", "4"]


def test_invoice_pages_keep_unreadable_text(spark):
    # Deliberately corrupted pages, made up for this test.
    bad = ['{"data": [', '{"data": []} x', '{"data": []}]', "[1]", "", "{'data': []}", '{"data": []},{}']
    good = '{"data": [{"invoice_id": null, "line_items": [{"qty": 2.5, "line_no": 1}, {"qty": 1}]}, {"invoice_id": "I2", "vendor": {"country": "SG"}}]} \n'
    pages = spark.createDataFrame([(str(i), None, t) for i, t in enumerate([*bad, None, '{"meta": 1}', good])], "_source_file string, _ingest_ts timestamp, content string")
    rows = invoice_page_lines(pages).orderBy(F.col("_source_file").cast("int"), "invoice_pos", "line_pos").collect()
    assert [r.corrupt_text for r in rows[: len(bad)]] == bad
    assert [(r.invoice_pos, r.line_pos, r.invoice_id, r.vendor_country, r.qty, r.corrupt_text) for r in rows[len(bad) :]] == [
        (None, None, None, None, None, None), (None, None, None, None, None, None),
        (1, 1, None, None, 2.5, None), (1, 2, None, None, 1.0, None), (2, None, "I2", "SG", None, None),
    ]


def test_every_delivered_path_is_read(spark, sf001):
    sent = spark.read.parquet(f"{sf001}/invoice_files.parquet").select("source_file").distinct().count()
    assert finance.invoice_file_ingest(spark, sf001).select("_source_file").distinct().count() == sent
    bills = billing.billing_file_ingest(spark, sf001)
    assert bills.count() == bills.select("_source_file", "record_no").distinct().count() > 0
