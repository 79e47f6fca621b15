import gzip
import hashlib
import os
import random

from pyspark.sql import functions as F

from sluice.llm import warc


def test_records_survive_a_round_trip_in_any_split(spark, tmp_dir):
    rng = random.Random(5)
    same = rng.randbytes(500)
    inner = gzip.compress(b"no record", 0)  # the magic number inside a stored payload
    payloads = [b"", None, b"short", b"short", same, same, same, inner * 40, b"\r\n\r\n" * 50, "é漢".encode() * 99, rng.randbytes(300_000)]
    rows = [(i, None if i % 4 == 0 else f"http://x/{i} \r\nWARC-Type: no", p) for i, p in enumerate(payloads * 3)]
    records = spark.createDataFrame(rows, "record_id long, uri string, payload binary").repartition(3)
    files = warc.write_archives(warc.with_revisits(records), tmp_dir + "/archives")
    first = {}
    for i, _, p in rows:
        first.setdefault(p or b"", i)
    for split in (700, 50_000, 1 << 25):
        read = {int(r.record_id): r for r in warc.read_archives(files, split).collect()}
        assert sorted(read) == list(range(len(rows)))
        for i, _, p in rows:
            p = p or b""
            revisits = len(p) >= 100 and first[p] != i
            assert read[i].record_type == ("revisit" if revisits else "response")
            assert read[i].refers_to == (str(first[p]) if revisits else None)
            assert bytes(read[i].payload) == (b"" if revisits else p)
            assert read[i].digest == hashlib.sha256(p).hexdigest()
    names = os.listdir(tmp_dir + "/archives")
    assert sum(gzip.open(os.path.join(tmp_dir, "archives", n)).read().count(b"WARC/1.1\r\n") for n in names if n.endswith(".gz")) == len(rows)


def test_no_records(spark):
    none = spark.createDataFrame([], "record_id long, uri string, payload binary")
    assert warc.archived(none).count() == 0


def test_pages_report_their_payloads(spark, odd):
    from sluice.llm.queries import archived_pages

    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", F.coalesce("html", F.lit("")).alias("html")).collect()
    first = {}
    for p in sorted(pages):
        first.setdefault(p.html, p.page_id)
    expected = set()
    for p in pages:
        body = p.html.encode()
        other = first[p.html] if len(body) >= 100 and first[p.html] != p.page_id else None
        expected.add((p.page_id, len(body), hashlib.sha256(body).hexdigest(), "response" if other is None else "revisit", other))
    assert {tuple(r) for r in archived_pages(spark, odd).collect()} == expected
