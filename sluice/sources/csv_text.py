"""CSV text to records: what quotes, line ends and headers mean, for whole files and for blocks of large ones.

A large file is read by many tasks, each with the lines of one block. Whether a
line begins a record depends on all quotes before it, so every block is first
looked through for both cases: as if it began between records, and inside a
quoted field. Chaining the outcomes gives the true case of each block. Records are
then parsed where their lines are; the few that cross into another block are put
together from their pieces.
"""

from __future__ import annotations

import csv
import io
import itertools
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import stored

CSV_ROWS = "_path string, _mtime timestamp, line_no long, _names array<string>, _fields map<string,string>, _rescued_data string"
_TYPES = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.list_(pa.string()), pa.map_(pa.string(), pa.string()), pa.string()]
_LONE_RETURN = re.compile("\r(?!\n)")
_AT_ONCE = 10_000
_OUTCOMES = pa.schema([("path", pa.string()), ("block", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_()), ("header", pa.string())])


def values_of(text: str, feed) -> Iterator[list[str | None]]:
    """Values of each record; an empty unquoted field is None, and empty lines are no records."""
    csv.field_size_limit(2**31 - 1)
    if lone := _LONE_RETURN.search(text):  # the csv module would end a record there
        lone = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
        text = _LONE_RETURN.sub(lone, text)
    records = csv.reader(io.StringIO(text, newline=""), delimiter=feed.delimiter, quotechar=feed.quote, escapechar=feed.escape, quoting=csv.QUOTE_NOTNULL)
    for record in records:
        if record:
            yield [v and v.replace(lone, "\r") for v in record] if lone else record


def _json_list(values: Iterable[str | None]) -> str | None:
    kept = [v for v in values if v is not None]
    return json.dumps(kept, ensure_ascii=False, separators=(",", ":")) if kept else None


class Header:
    """Binds values to the names of a header; what has no name of its own is kept aside."""

    def __init__(self, names: list[str | None]):
        names = [name or "" for name in names]
        self.keys = [name.lower() for name in names]
        self.own = [bool(k) and k not in self.keys[:i] for i, k in enumerate(self.keys)]  # not unnamed, not repeated
        self.names = [n for n, o in zip(names, self.own) if o]

    def bound(self, values: list[str | None]) -> tuple[dict, str | None]:
        surplus = (v for v, o in itertools.zip_longest(values, self.own[: len(values)]) if not o)
        return dict(itertools.compress(zip(self.keys, values), self.own)), _json_list(surplus)

    def columns(self, records: list[list[str | None]]) -> tuple[dict, list[str | None]]:
        """What ``bound`` finds in each of some records, by column: values by lower-case name, and what is kept aside."""
        columns = list(itertools.zip_longest(*records))
        surplus = [c for c, own in itertools.zip_longest(columns, self.own[: len(columns)]) if not own]
        aside = [_json_list(values) for values in zip(*surplus)] if surplus else [None] * len(records)
        return dict(itertools.compress(zip(self.keys, columns), self.own)), aside


def record_batch(path: str, mtime, rows: list[tuple]) -> pa.RecordBatch:
    """Rows (line_no, names, fields, rescued) of one file as a batch of ``CSV_ROWS``."""
    columns = [[path] * len(rows), [mtime] * len(rows), *map(list, zip(*rows))]
    columns[4] = [list(fields.items()) for fields in columns[4]]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], re.findall(r"(\w+) \S+(?:, |$)", CSV_ROWS))


def open_after(line: str, inside: bool, delimiter: str = ",", quote: str = '"') -> bool:
    """Whether a quoted field is open at the end of a line that began outside or ``inside`` one.

    A quote opens a field only as its first character, and a doubled one is text.
    """
    at = 0
    if not inside:
        if not line.startswith(quote):
            at = line.find(delimiter + quote)
            if at < 0:
                return False
            at += 1
        at += 1
    while True:
        at = line.find(quote, at)
        if at < 0:
            return True
        if line.startswith(quote, at + 1):
            at += 2
            continue
        at = line.find(delimiter + quote, at + 1)
        if at < 0:
            return False
        at += 2


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[str]]]:
    """((path, mtime, block), its lines in order) from rows (line, path, mtime, block)."""
    rows = ((*place, line) for b in batches for line, *place in zip(b.column(0).to_pylist(), *(c.to_pylist() for c in b.columns[1:])))
    for place, own in itertools.groupby(rows, key=lambda row: row[:3]):
        yield place, (line.decode(errors="replace") for *_, line in own)


def records_of(lines: Iterable[str], open_: bool, delimiter: str = ",", quote: str = '"') -> Iterator[tuple[str, bool]]:
    """Texts of records, and whether each is whole: the last may lack its end.

    If a quoted field is open from before, the first text is only the rest of its record.
    """
    held = []
    for line in lines:
        held.append(line)
        if quote in line:
            open_ = open_after(line, open_, delimiter, quote)
        if not open_:
            yield "\n".join(held), True
            held = []
    if held:
        yield "\n".join(held), False


def read_csv_blocks(spark: SparkSession, paths: list[str], feed) -> DataFrame:
    """Records of large UTF-8 CSV files as :data:`CSV_ROWS`, each file read by many tasks.

    The same rows as parsing each file whole: record 0 is the header, and others
    are numbered in file order. Blocks are those of Spark's text reader
    (``spark.sql.files.maxPartitionBytes``); a header must end in the first. The driver
    holds one short row for each block. A task holds some thousand records.
    """
    meta, quoting = F.col("_metadata"), (feed.delimiter, feed.quote)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").cast("binary"), meta.file_path.alias("path"), meta.file_modification_time.alias("mtime"), meta.file_block_start.alias("block")
    )

    def outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, _, block), own in _by_block(batches):
            header, outside, inside = None, False, True
            if block == 0:
                header, own = itertools.tee(own)
                header = next((text for text, _ in records_of(header, False, *quoting) if text.strip("\ufeff\r")), None)
            for line in own:
                if feed.quote in line:
                    outside, inside = open_after(line, outside, *quoting), open_after(line, inside, *quoting)
            yield pa.RecordBatch.from_pylist([{"path": path, "block": block, "outside": outside, "inside": inside, "header": header}], _OUTCOMES)

    begins, headers, open_ = {}, {}, False
    for path, block, outside, inside, header in lines.mapInArrow(outcomes, "path string, block long, outside boolean, inside boolean, header string").orderBy("path", "block").collect():
        open_ = open_ and block > 0
        begins[path, block], open_ = open_, inside if open_ else outside
        if block == 0:
            headers[path] = next(values_of((header or "").removeprefix("\ufeff") + "\n", feed), [])
    shared = spark.sparkContext.broadcast((begins, headers))

    def made(path, mtime, block, rows, piece=None) -> pa.RecordBatch:
        batch = record_batch(path, mtime, rows)
        return batch.append_column("block", pa.array([block] * len(rows), pa.int64())).append_column("piece", pa.array([piece] * len(rows), pa.string()))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins, headers = shared.value
        for (path, mtime, block), own in _by_block(batches):
            header, open_, n = Header(headers[path]), begins[path, block], 0
            records = records_of(own, open_, *quoting)
            if open_:  # its first lines end, or go on with, a record of an earlier block
                yield made(path, mtime, block, [(None, None, {}, None)], next(records)[0])
            if block == 0:
                yield made(path, mtime, block, [(0, header.names, {}, None)])
                next((text for text, _ in records if text.strip("\ufeff\r")), None)
            while part := list(itertools.islice(records, _AT_ONCE)):
                last = None if part[-1][1] else part.pop()[0]
                found = list(values_of("".join(f"{text}\n" for text, _ in part), feed))
                if found:
                    yield made(path, mtime, block, [(i, None, *header.bound(v)) for i, v in enumerate(found, n + 1)])
                n += len(found)
                if last is not None:
                    yield made(path, mtime, block, [(n + 1, None, {}, None)], last)

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, mtime, block, line, text in (row.values() for batch in batches for row in batch.to_pylist()):
            for values in values_of(re.sub("\r$", "\r\n", text), feed):
                yield made(path, mtime, block, [(line, None, *Header(shared.value[1][path]).bound(values))])

    kind = f"{CSV_ROWS}, block long, piece string"
    rows = stored(lines.mapInArrow(parsed, kind), "csv")
    # A record belongs to the block that it begins in; its pieces there and later are few.
    order = Window.partitionBy("_path").orderBy("block", F.asc_nulls_first("line_no"))
    owner = F.last(F.when(F.col("line_no").isNotNull(), F.col("block")), ignorenulls=True).over(order)
    pieces = rows.where("piece is not null").withColumn("owner", owner).groupBy("_path", "_mtime", "owner").agg(
        F.max("line_no").alias("line_no"), F.expr("array_join(transform(array_sort(collect_list(struct(block, piece))), x -> x.piece), '\n')").alias("text")
    )
    every = rows.where("piece is null").union(pieces.mapInArrow(put_together, kind))
    before = F.sum("count").over(Window.partitionBy("_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    counts = every.where("line_no > 0").groupBy("_path", "block").count()
    starts = stored(counts.select("_path", "block", F.coalesce(before, F.lit(0)).alias("start")), "blocks")
    number = F.when(F.col("line_no") > 0, F.col("line_no") + F.col("start")).otherwise(0)
    return every.join(starts, ["_path", "block"], "left").withColumn("line_no", number.cast("long")).select(re.findall(r"(\w+) \S+(?:, |$)", CSV_ROWS))
