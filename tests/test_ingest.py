"""File ingestion and streaming upserts on small files built by the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.finance import INVOICE_PAGE_HINTS
from sluice.sources.files import FileFeed, ingest_files, read_bronze, read_json_documents


def _write(path: str, text: str, mtime: float) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


# Made-up extract rows: names, addresses and numbers are invented for the test.
FIRST = 'account_id,meter_id,contact_number\nA1,M1,81234567\nA2,M2,"12"\n,M3,\n'
SECOND = 'account_id,contact_number,meter_id\nA1,"081 2345",M9\nA3,"x, y",M4,surplus\n'
REORDERED = 'contact_number,tariff,account_id,meter_id\n99990000,BULK,A4,M5\n"multi\nline",DOMESTIC,A5,M6\n'


@pytest.fixture
def landing(tmp_dir):
    root = os.path.join(tmp_dir, "landing")
    _write(f"{root}/billing/f1.csv", FIRST, 1_700_000_000)
    _write(f"{root}/billing/f2.csv", SECOND, 1_700_000_100)
    return tmp_dir, root


def _feed(root):
    return FileFeed("billing", f"{root}/billing", "csv", glob="*.csv", relative_to=root)


def _bronze(spark, tmp):
    return read_bronze(spark, f"{tmp}/bronze")


def test_values_bind_by_header_name_across_files(spark, landing):
    tmp, root = landing
    ingest_files(spark, _feed(root), f"{tmp}/bronze", f"{tmp}/ck", max_files_per_trigger=1)
    _write(f"{root}/billing/f3.csv", REORDERED, 1_700_000_200)
    ingest_files(spark, _feed(root), f"{tmp}/bronze", f"{tmp}/ck", max_files_per_trigger=1)
    rows = {
        (r._source_file, r.line_no): (r.account_id, r.meter_id, r.contact_number, r.tariff, r._rescued_data)
        for r in _bronze(spark, tmp).collect()
    }
    assert rows == {
        ("billing/f1.csv", 1): ("A1", "M1", "81234567", None, None),
        ("billing/f1.csv", 2): ("A2", "M2", "12", None, None),
        ("billing/f1.csv", 3): (None, "M3", None, None, None),
        ("billing/f2.csv", 1): ("A1", "M9", "081 2345", None, None),
        ("billing/f2.csv", 2): ("A3", "M4", "x, y", None, '["surplus"]'),
        ("billing/f3.csv", 1): ("A4", "M5", "99990000", "BULK", None),
        ("billing/f3.csv", 2): ("A5", "M6", "multi\nline", "DOMESTIC", None),
    }


def test_no_field_or_row_is_lost(spark, tmp_dir):
    root = f"{tmp_dir}/landing"
    # Made-up rows with what spreadsheets export: odd headers, quotes, line breaks, missing and surplus fields.
    wide = ",".join(f"x{i}" for i in range(40))
    texts = {
        "a.csv": 'Account_ID,,note,note\r\nA1,u,"say ""hi"", you","line\nbreak"\r\n\r\nA2\r\n',
        "b.csv": f'ACCOUNT_ID,meter_id\nA3,2" pipe,,{wide}\n,""\n',
        "c.csv": "account_id\n", "d.csv": "",
    } | {f"many{i}.csv": "account_id\n" + "B\n" * 5 for i in range(12)}
    for name, text in texts.items():
        _write(f"{root}/billing/{name}", text, 1_700_000_000)
    for parallelism in ("1", "12"):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", parallelism)
        ingest_files(spark, _feed(root), f"{tmp_dir}/bronze{parallelism}", f"{tmp_dir}/ck{parallelism}")
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        rows = read_bronze(spark, f"{tmp_dir}/bronze{parallelism}").collect()
        found = {(r._source_file[8:-4], r.line_no): (r.Account_ID, r.note, r.meter_id, r._rescued_data) for r in rows if r.Account_ID != "B"}
        assert found == {
            ("a", 1): ("A1", 'say "hi", you', None, '["u","line\\nbreak"]'),
            ("a", 2): ("A2", None, None, None),
            ("b", 1): ("A3", None, '2" pipe', "[" + ",".join(f'"x{i}"' for i in range(40)) + "]"),
            ("b", 2): (None, None, "", None),
        }
        assert sorted(r.line_no for r in rows if r.Account_ID == "B") == sorted([1, 2, 3, 4, 5] * 12)


def test_rerun_without_new_files_adds_nothing(spark, landing):
    tmp, root = landing
    ingest_files(spark, _feed(root), f"{tmp}/bronze", f"{tmp}/ck")
    before = sorted(map(repr, _bronze(spark, tmp).drop("batch_id").collect()))
    ingest_files(spark, _feed(root), f"{tmp}/bronze", f"{tmp}/ck")
    after = sorted(map(repr, _bronze(spark, tmp).drop("batch_id").collect()))
    assert before == after and len(after) == 5


def test_load_time_comes_from_arrivals_log_or_file_time(spark, landing):
    tmp, root = landing
    arrivals = spark.createDataFrame(
        [("billing/f1.csv", "2024-01-02 03:04:05.123456")], "source_file string, landed_at string"
    ).select("source_file", F.col("landed_at").cast("timestamp"))
    ingest_files(spark, _feed(root), f"{tmp}/bronze", f"{tmp}/ck", arrivals=arrivals)
    times = {r._source_file: r._ingest_ts.isoformat() for r in _bronze(spark, tmp).collect()}
    assert times["billing/f1.csv"] == "2024-01-02T03:04:05.123456"
    assert times["billing/f2.csv"].startswith("2023-11-14T22:15:00")


def test_replayed_batch_replaces_its_own_output(spark, landing):
    tmp, root = landing
    state = {"crashed": False}

    def crash_once(batch_id):
        if batch_id == 1 and not state["crashed"]:
            state["crashed"] = True
            raise RuntimeError("simulated crash between writing and recording a batch")

    with pytest.raises(Exception):
        ingest_files(spark, _feed(root), f"{tmp}/bronze", f"{tmp}/ck", max_files_per_trigger=1, after_write=crash_once)
    ingest_files(spark, _feed(root), f"{tmp}/bronze", f"{tmp}/ck", max_files_per_trigger=1, after_write=crash_once)
    keys = [(r._source_file, r.line_no) for r in _bronze(spark, tmp).collect()]
    assert len(keys) == len(set(keys)) == 5


def test_json_documents_keep_nesting_and_pin_types(spark, tmp_dir):
    root = os.path.join(tmp_dir, "landing")
    # Made-up invoice pages; unit_cost is integral in the first page only.
    _write(f"{root}/erp/p1.json", '{"meta": {"page": 1}, "data": [{"invoice_id": "I1", "line_items": [{"qty": 2, "unit_cost": 5}]}]}', 1_700_000_000)
    _write(f"{root}/erp/p2.json", '{"meta": {"page": 2}, "data": [], "extra": "x"}', 1_700_000_100)
    hints = T.StructType([
        T.StructField("data", T.ArrayType(T.StructType([
            T.StructField("invoice_id", T.StringType()),
            T.StructField("line_items", T.ArrayType(T.StructType([
                T.StructField("qty", T.LongType()), T.StructField("unit_cost", T.DoubleType()),
            ]))),
        ]))),
    ])
    feed = FileFeed("erp", f"{root}/erp", "json", glob="*.json", relative_to=root, schema_hints=hints)
    ingest_files(spark, feed, f"{tmp_dir}/bronze", f"{tmp_dir}/ck", max_files_per_trigger=1)
    bronze = read_bronze(spark, f"{tmp_dir}/bronze")
    assert bronze.schema["data"].dataType == hints["data"].dataType
    rows = {r._source_file: r for r in bronze.collect()}
    assert rows["erp/p1.json"].data[0].line_items[0].unit_cost == 5.0
    assert rows["erp/p2.json"].extra == "x" and rows["erp/p1.json"].extra is None


PII_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("contact_number", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("_ingest_ts", T.TimestampType()),
])


BILLING_STREAM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "account_id", "billing_period", "service_zone", "amount_billed", "payment_status",
        "consumption_value", "consumption_unit", "_source_file")]
    + [T.StructField("line_no", T.LongType()), T.StructField("_ingest_ts", T.TimestampType())]
)


def test_invoice_files_keep_new_fields_fractions_and_unreadable_text(spark, tmp_dir):
    # Pages made up for this test, one of them deliberately cut off.
    cut = '{"meta": {"page": 2}, "data": ['
    _write(f"{tmp_dir}/erp/p1.json", '{"data": [{"invoice_id": "I1", "terms": "30 days", "line_items": [{"qty": 2.5, "tax": "SR"}]}]}', 1_700_000_000)
    _write(f"{tmp_dir}/erp/p2.json", cut, 1_700_000_000)
    pages = read_json_documents(spark, [f"{tmp_dir}/erp/p1.json", f"{tmp_dir}/erp/p2.json"], INVOICE_PAGE_HINTS)
    good, bad = pages.orderBy("_path").collect()
    invoice = good["data"][0]
    assert (invoice["terms"], invoice["line_items"][0]["qty"], invoice["line_items"][0]["tax"]) == ("30 days", 2.5, "SR")
    assert good["_corrupt_record"] is None and bad["_corrupt_record"].strip() == cut and bad["data"] is None


def test_new_json_fields_may_change_their_type(spark, tmp_dir):
    root = f"{tmp_dir}/landing"
    hints = T.StructType([T.StructField("data", T.ArrayType(T.StructType([T.StructField("id", T.StringType())])))])
    feed = FileFeed("erp", f"{root}/erp", "json", glob="*.json", relative_to=root, schema_hints=hints)
    # Made-up values of a field that no hint knows, one for each load, at the top and inside records.
    values = ["null", "5", "2.5", '"5%"', '{"rate": 5}', "[1, null]", "true", "null"]
    expected, kinds = {}, []
    for n, value in enumerate(values):
        _write(f"{root}/erp/p{n}.json", f'{{"off": {value}, "data": [{{"id": "I{n}", "off": {value}, "same": {n}}}, {{"id": null}}]}}', 1_700_000_000 + n)
        ingest_files(spark, feed, f"{tmp_dir}/bronze", f"{tmp_dir}/ck")
        expected[f"erp/p{n}.json"] = None if value == "null" else json.loads(value)
        bronze = read_bronze(spark, f"{tmp_dir}/bronze")
        read = lambda off: F.to_json(F.struct(off.alias("off")), {"ignoreNullFields": "false"})
        if n:
            kinds.append(dict(bronze.dtypes)["off"])
            rows = bronze.select("_source_file", read(F.col("off")).alias("top"), read(F.col("data")[0]["off"]).alias("inside"), "data").collect()
            assert {r._source_file: json.loads(r.top)["off"] for r in rows} == {r._source_file: json.loads(r.inside)["off"] for r in rows} == expected
            assert all(r.data[0].same == int(r.data[0].id[1:]) and r.data[1].same is None for r in rows)
    assert kinds == ["bigint", "double"] + ["variant"] * 5


def test_a_feed_without_files_has_an_empty_table(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/landing/billing")
    for run in range(2):
        ingest_files(spark, _feed(f"{tmp_dir}/landing"), f"{tmp_dir}/bronze", f"{tmp_dir}/ck")
        assert _bronze(spark, tmp_dir).count() == 0
    _write(f"{tmp_dir}/landing/billing/a.csv", "account_id,billing_period\nA1,2024-01\n", 1_700_000_000)
    ingest_files(spark, _feed(f"{tmp_dir}/landing"), f"{tmp_dir}/bronze", f"{tmp_dir}/ck")
    assert [r.account_id for r in _bronze(spark, tmp_dir).collect()] == ["A1"]


def test_many_small_documents_share_tasks_and_no_task_reads_them_all(spark, tmp_dir):
    most = 4 * spark.sparkContext.defaultParallelism
    os.makedirs(f"{tmp_dir}/erp")
    for i in range(most + 40):
        with open(f"{tmp_dir}/erp/p{i}.json", "w") as f:
            f.write(f'{{"page": {i}}}')
    query = ingest_files(spark, FileFeed("many", f"{tmp_dir}/erp", "json"), f"{tmp_dir}/bronze", f"{tmp_dir}/checkpoint")
    tracker = spark.sparkContext.statusTracker()
    jobs = tracker.getJobIdsForGroup(str(query.runId))
    stages = [tracker.getStageInfo(s) for job in jobs for s in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= most
    assert min(stage.numTasks for stage in stages if stage and stage.name.startswith("json at")) > 1
    assert read_bronze(spark, f"{tmp_dir}/bronze").agg({"page": "sum"}).first()[0] == sum(range(most + 40))


def test_many_landing_folders_are_looked_through_by_few_tasks(spark, tmp_dir):
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(most + 40):
        _write(f"{tmp_dir}/erp/run_{i}/p.json", f'{{"page": {i}}}', 1_700_000_000)
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup(None))
    ingest_files(spark, FileFeed("folders", f"{tmp_dir}/erp", "json"), f"{tmp_dir}/bronze", f"{tmp_dir}/checkpoint")
    jobs = set(tracker.getJobIdsForGroup(None)) - earlier  # those that ran ahead of the stream
    stages = [tracker.getStageInfo(s) for job in jobs for s in tracker.getJobInfo(job).stageIds]
    assert 1 < max(stage.numTasks for stage in stages if stage) <= most
    assert read_bronze(spark, f"{tmp_dir}/bronze").agg({"page": "sum"}).first()[0] == sum(range(most + 40))
