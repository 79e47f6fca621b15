"""Incremental ingestion of landed CSV and JSON files into bronze tables.

A Structured Streaming query over the landing folder tracks which files were
already taken (``binaryFile`` source, paths only, so file contents are not
read by the tracker), and its checkpoint makes every file land once across
runs. Each micro-batch of new paths is read as a batch in ``foreachBatch``:

* CSV files are parsed each as a whole, and values are bound to names by
  the file's own header, so a later header that reorders or adds columns keeps
  its meaning, and columns a file lacks read null. Values without a name of
  their own are kept in ``_rescued_data`` rather than dropped.
* JSON files are read whole (one document per file); types of known fields
  are pinned by schema hints, new fields are adopted, and unreadable text is kept.
  A new field is stored as a variant, which holds a value of any type, and each
  batch records the type that its values have. So a field may change its type
  from batch to batch: the table stays readable, and takes back plain types where
  all batches agree.

Every batch is written to ``<table>/batch_id=<id>`` with overwrite, so a
batch replayed after a crash replaces its own output instead of adding to
it, and the table's schema widens without rewriting earlier batches.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.session import few_listing_tasks
from sluice.sources.csv_text import Header, read_csv_blocks, record_batch, values_of

SOURCE_FILE = "_source_file"
INGEST_TS = "_ingest_ts"
RESCUED = "_rescued_data"
LINE = "line_no"
BATCH_COLUMN = "batch_id"

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# A file source forgets files older than this (relative to the newest file it
# has seen); landing times can span years, so keep the whole history.
MAX_FILE_AGE = "36500d"

# Text of small CSV files that one task reads, once every core has a task.
TASK_BYTES = 64 << 20

# Files of one micro-batch. Each batch takes some seconds of its own, however small its files are.
BATCH_FILES = 10_000

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileFeed:
    """A landing folder of one kind of file.

    ``relative_to`` is the landing root that ``_source_file`` is made relative
    to (the full path is kept when unset). ``tags`` are constant columns added
    to every row, such as the id of the contractor that sends the files.
    ``schema_hints`` pins the types of known JSON fields. ``columns`` spells the
    names of known CSV columns. The other fields say how the CSV is written;
    without an ``escape`` character, a quote inside a quoted field is doubled. One
    task reads a CSV file of up to ``whole_bytes``.
    """

    name: str
    watch_dir: str
    fmt: str = "csv"
    glob: str | None = None
    relative_to: str | None = None
    tags: Mapping[str, str] = field(default_factory=dict)
    schema_hints: T.StructType | None = None
    columns: tuple[str, ...] = ()
    delimiter: str = ","
    quote: str = '"'
    escape: str | None = None
    encoding: str = "utf-8"
    whole_bytes: int = 128 << 20


def _path_part(uri: str) -> str:
    parsed = urlparse(uri)
    return (parsed.path if parsed.scheme else uri).rstrip("/")


def relative_path(path: Column, root: str | None) -> Column:
    """``path`` made relative to ``root``; unchanged when outside it."""
    if not root:
        return path
    marker = _path_part(root) + "/"
    pos = F.locate(marker, path)
    rest = path.substr(pos + F.lit(len(marker)), F.lit(1 << 30))
    return F.when(pos > 0, rest).otherwise(path)


def relative_name(path: str, root: str | None) -> str:
    """Python twin of ``relative_path`` for one path."""
    if not root:
        return path
    marker = _path_part(root) + "/"
    pos = path.find(marker)
    return path[pos + len(marker):] if pos >= 0 else path


def csv_records(feed: FileFeed, encoding: str | None = None) -> Callable:
    """Parser of whole CSV files: the header as record 0 with its names, then
    the data records with values by lower-case name. Records end at a line feed,
    with or without a carriage return; a carriage return alone is text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, mtime, content in (row for batch in batches for row in zip(*batch.columns)):
            records = values_of(content.as_py().decode(encoding or feed.encoding, "replace").removeprefix("\ufeff"), feed)
            header = Header(next(records, []))
            rows = itertools.chain([(0, header.names, {}, None)], ((line, None, *header.bound(values)) for line, values in enumerate(records, 1)))
            while part := list(itertools.islice(rows, 10_000)):
                yield record_batch(path.as_py(), mtime.as_py(), part)

    return parse


def _parsed(batches: Iterator[pa.RecordBatch], feed: FileFeed) -> Iterator[tuple]:
    """(path, modification time, header, records) of each whole CSV file; records are parsed as they are taken."""
    for path, mtime, content in (row for batch in batches for row in zip(*batch.columns)):
        records = values_of(content.as_py().decode(feed.encoding, "replace").removeprefix("\ufeff"), feed)
        yield path.as_py(), mtime.as_py(), Header(next(records, [])), records


def _csv_names(feed: FileFeed) -> Callable:
    """Reads the column names of whole CSV files, each with its place in the header."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, _, header, _ in _parsed(batches, feed):
            n = len(header.names)
            yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), pa.array(range(n), pa.int32()), pa.array(header.names, pa.string())], ["_path", "_place", "_name"])

    return names


def _csv_columns(feed: FileFeed, names: list[str], schema: pa.Schema) -> Callable:
    """Parser of whole CSV files into the columns ``names``, given in lower case, and those of ``read_csv_by_header``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, mtime, header, records in _parsed(batches, feed):
            line = 1
            while part := list(itertools.islice(records, 10_000)):
                n = len(part)
                found, aside = header.columns(part)
                columns = [*(found.get(name) or [None] * n for name in names), range(line, line + n), aside, [path] * n, [mtime] * n]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
                line += n

    return parse


def read_csv_by_header(spark: SparkSession, paths: list[str], feed: FileFeed) -> DataFrame:
    """Rows of headered CSV files with values bound by each file's header.

    Returns the union of header names as string columns, plus ``line_no`` (data
    record within its file, from 1), ``_rescued_data`` (values without a name of
    their own, as a JSON array, else null) and the file's ``_path`` and
    ``_mtime``. Names that differ only in case are one column, spelled as in
    ``feed.columns`` or else as in the first file. Empty unquoted fields read
    null, and empty lines are no records.

    A task parses a whole file, and a file of more than ``feed.whole_bytes`` is
    dealt to many tasks; rows and line numbers are the same. Headers are read first,
    so that records go straight into their columns.
    """
    files = spark.read.format("binaryFile").load(paths)
    # Quotes within blocks of other encodings, or behind an escape character, are not looked for.
    splittable = feed.escape is None and feed.encoding.lower().replace("-", "") == "utf8"
    listed = files.select("path", "length", (F.lit(splittable) & (F.col("length") > feed.whole_bytes)).alias("large")).collect()
    large, whole = ([row["path"] for row in listed if row["large"] == kind] for kind in (True, False))
    blocks = read_csv_blocks(spark, large, feed) if large else None
    contents = (spark.read.format("binaryFile").load(whole) if large and whole else files).select("path", "modificationTime", "content")
    headers = []
    if large:
        headers.append(blocks.where(f"{LINE} = 0").select("_path", F.posexplode("_names").alias("_place", "_name")))
    if whole:
        headers.append(contents.mapInArrow(_csv_names(feed), "_path string, _place int, _name string"))
    # One row for each distinct spelling of a column name.
    seen = functools.reduce(DataFrame.union, headers).groupBy("_name").agg(F.min(F.struct("_path", "_place")).alias("_first")).collect()
    spelled = {name.lower(): name for name in feed.columns}
    names = dict.fromkeys(spelled.setdefault(r["_name"].lower(), r["_name"]) for r in sorted(seen, key=lambda r: r["_first"]))
    keys, own = [name.lower() for name in names], (LINE, RESCUED, "_path", "_mtime")
    parts = []
    if large:
        parts.append(blocks.where(f"{LINE} > 0").select(*(F.col("_fields")[key].alias(name) for key, name in zip(keys, names)), *own))
    if whole:
        places = [f"_{i}" for i in range(len(keys))]
        kinds = [*((place, "string", pa.string()) for place in places), *zip(own, ("long", "string", "string", "timestamp"), (pa.int64(), pa.string(), pa.string(), pa.timestamp("us", "UTC")))]
        schema = pa.schema([(name, kind) for name, _, kind in kinds])
        # Small files share tasks, so that a table of them does not consist of small files too.
        tasks = max(spark.sparkContext.defaultParallelism, sum(row["length"] for row in listed if not row["large"]) // TASK_BYTES)
        rows = contents.coalesce(tasks).mapInArrow(_csv_columns(feed, keys, schema), ", ".join(f"{name} {kind}" for name, kind, _ in kinds))
        parts.append(rows.select(*(F.col(place).alias(name) for place, name in zip(places, names)), *own))
    return functools.reduce(DataFrame.union, parts)


def merge_schema_hints(inferred: T.DataType, hints: T.DataType | None) -> T.DataType:
    """Hinted fields first, with their hinted types, then the fields that only
    the data have, at every level of nesting."""
    if hints is None:
        return inferred
    if isinstance(hints, T.ArrayType) and isinstance(inferred, T.ArrayType):
        return T.ArrayType(merge_schema_hints(inferred.elementType, hints.elementType))
    if not (isinstance(hints, T.StructType) and isinstance(inferred, T.StructType)):
        return hints
    found, hinted = {f.name: f.dataType for f in inferred.fields}, set(hints.names)
    known = [T.StructField(f.name, merge_schema_hints(found[f.name], f.dataType) if f.name in found else f.dataType) for f in hints.fields]
    return T.StructType(known + [f for f in inferred.fields if f.name not in hinted])


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds values of both types unchanged; a variant where no plain type does."""
    if a == b:
        return a
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType))
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        theirs = {f.name: f.dataType for f in b.fields}
        own = [T.StructField(f.name, common_type(f.dataType, theirs.pop(f.name, f.dataType))) for f in a.fields]
        return T.StructType(own + [T.StructField(name, kind) for name, kind in theirs.items()])
    return T.VariantType()


def _stored_type(found: T.DataType, hints: T.DataType | None) -> T.DataType:
    """The type to store: as hinted, with a variant for each field that the hints do not know."""
    if hints is None:
        return T.VariantType()
    if isinstance(hints, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(_stored_type(found.elementType, hints.elementType))
    if not (isinstance(hints, T.StructType) and isinstance(found, T.StructType)):
        return hints
    known = {f.name: f.dataType for f in hints.fields}
    return T.StructType([T.StructField(f.name, _stored_type(f.dataType, known.get(f.name))) for f in found.fields])


def _as_type(column: Column, stored_as: T.DataType, wanted: T.DataType) -> Column:
    """A stored column with its variants turned into the wanted types, at every level of nesting."""
    if stored_as == wanted:
        return column
    if isinstance(stored_as, T.VariantType):
        return F.try_variant_get(column, "$", wanted.simpleString())
    if isinstance(stored_as, T.ArrayType):
        return F.transform(column, lambda item: _as_type(item, stored_as.elementType, wanted.elementType))
    types = {f.name: f.dataType for f in wanted.fields}
    fields = [_as_type(column.getField(f.name), f.dataType, types.get(f.name, f.dataType)).alias(f.name) for f in stored_as.fields]
    return F.when(column.isNotNull(), F.struct(*fields))


def json_schema(spark: SparkSession, paths: list[str], hints: T.StructType | None = None) -> T.StructType:
    """Schema of JSON documents: known fields with their hinted types, then new ones as their values suggest.

    A new field without any value has no type yet and is left out. Many tasks
    look through the documents; Spark's own look at whole files puts small ones into one.
    """
    contents = spark.read.format("binaryFile").load(paths).select("content")
    texts = contents.rdd.map(lambda row: bytes(row.content).decode(json.detect_encoding(row.content), "replace"))
    inferred = spark.read.option("dropFieldIfAllNull", "true").json(texts).schema
    inferred = T.StructType([f for f in inferred.fields if f.name != "_corrupt_record"])
    return merge_schema_hints(inferred, hints)


def read_json_documents(spark: SparkSession, paths: list[str], hints: T.StructType | None = None, schema: T.StructType | None = None) -> DataFrame:
    """One row per JSON document (one per file), nesting kept; known fields
    take their hinted types and new fields are adopted at every level. The text of
    a document that cannot be read is kept in ``_corrupt_record``. ``schema``
    replaces the one found in the documents."""
    schema = schema or json_schema(spark, paths, hints)
    return (
        spark.read.schema(T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())]))
        .option("multiLine", "true")
        .json(paths)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("_mtime"),
        )
    )


def landed_rows(
    spark: SparkSession,
    feed: FileFeed,
    paths: list[str],
    arrivals: DataFrame | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows of the given landed files with lineage: ``_source_file`` (relative
    to the feed's landing root) and ``_ingest_ts``, the file's landing time
    from ``arrivals`` (source_file, landed_at) when it lists the file, else
    the file's modification time. JSON is read by ``schema`` when given."""
    if feed.fmt == "csv":
        rows = read_csv_by_header(spark, paths, feed)
    elif feed.fmt == "json":
        rows = read_json_documents(spark, paths, feed.schema_hints, schema)
    else:
        raise ValueError(f"unsupported format {feed.fmt!r}")
    rows = rows.withColumn(SOURCE_FILE, relative_path(F.col("_path"), feed.relative_to))
    if arrivals is not None:
        rel = [relative_name(p, feed.relative_to) for p in paths]
        # At most one row per file of this batch.
        own = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rel)), "array<string>")).alias("source_file"))
        landed = (
            arrivals.join(F.broadcast(own), "source_file", "left_semi")
            .groupBy(F.col("source_file").alias(SOURCE_FILE))
            .agg(F.min("landed_at").alias("_landed_at"))
        )
        rows = rows.join(F.broadcast(landed), SOURCE_FILE, "left")
        ts = F.coalesce(F.col("_landed_at"), F.col("_mtime"))
    else:
        ts = F.col("_mtime")
    data = [c for c in rows.columns if c not in ("_path", "_mtime", "_landed_at", SOURCE_FILE, LINE, RESCUED)]
    cols = [F.col(c) for c in data]
    if LINE in rows.columns:
        cols.append(F.col(LINE))
    cols += [F.lit(v).alias(k) for k, v in feed.tags.items()]
    if RESCUED in rows.columns:
        cols.append(F.col(RESCUED))
    cols += [F.col(SOURCE_FILE), ts.alias(INGEST_TS)]
    return rows.select(*cols)


def stream_landed_files(
    spark: SparkSession,
    feed: FileFeed,
    checkpoint: str,
    handle_batch: BatchHandler,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = BATCH_FILES,
    schema_of: Callable[[list[str], int], T.StructType | None] = lambda paths, batch_id: None,
) -> StreamingQuery | None:
    """Process every file landed since the last run, then stop.

    ``handle_batch(rows, batch_id)`` receives the rows of each micro-batch of
    new files (see ``landed_rows``). Progress is kept in ``checkpoint``; a run
    with no new files does nothing. Returns the finished query, or None while the
    landing folder does not exist. ``schema_of``
    may choose the schema that a batch of JSON files is read by.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if feed.glob:
        reader = reader.option("pathGlobFilter", feed.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    try:
        with few_listing_tasks(spark):
            paths = reader.load(feed.watch_dir).select("path")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # File names only: bounded by the trigger's file limit.
        files = [r.path for r in batch.collect()]
        if not files:
            return
        handle_batch(landed_rows(batch.sparkSession, feed, files, arrivals, schema_of(files, batch_id)), batch_id)

    with few_listing_tasks(spark):
        query = (
            paths.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .queryName(f"land_{feed.name}")
            .start()
        )
        query.awaitTermination()
    return query


def batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(table_path, batch_id))


def _types_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_types"


def _without_rows(spark: SparkSession, feed: FileFeed) -> DataFrame:
    """A table of the feed's known columns before any file has landed."""
    if feed.fmt == "csv":
        types = {**dict.fromkeys(feed.columns, T.StringType()), LINE: T.LongType(), RESCUED: T.StringType()}
    else:
        types = {**{f.name: f.dataType for f in feed.schema_hints or T.StructType()}, "_corrupt_record": T.StringType()}
    types |= {**dict.fromkeys([*feed.tags, SOURCE_FILE], T.StringType()), INGEST_TS: T.TimestampType()}
    return spark.createDataFrame([], T.StructType([T.StructField(name, kind) for name, kind in types.items()]))


def ingest_files(
    spark: SparkSession,
    feed: FileFeed,
    table_path: str,
    checkpoint: str,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = BATCH_FILES,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery | None:
    """Append newly landed files of ``feed`` to the bronze table at
    ``table_path``. ``after_write(batch_id)`` runs after a batch is written
    and before it is recorded as done (an audit hook). Batches take at most
    ``max_files_per_trigger`` files, which bounds the lists of files that the
    driver holds for one batch. A feed without any file yet has
    an empty table."""

    def stored_schema(paths: list[str], batch_id: int) -> T.StructType | None:
        if feed.fmt != "json":
            return None
        found = json_schema(spark, paths, feed.schema_hints)
        types = spark.createDataFrame([(found.json(),)], "types string")
        types.coalesce(1).write.mode("overwrite").parquet(batch_path(_types_path(table_path), batch_id))
        return _stored_type(found, feed.schema_hints or T.StructType())

    def handle(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, table_path, batch_id)
        if after_write is not None:
            after_write(batch_id)

    query = stream_landed_files(spark, feed, checkpoint, handle, arrivals, max_files_per_trigger, stored_schema)
    try:
        spark.read.parquet(table_path)
    except AnalysisException:
        write_batch(_without_rows(spark, feed), table_path, -1)
    return query


def read_bronze(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of a bronze table written by ``ingest_files``, with the
    schemas of all batches merged (columns a batch lacks read null).

    A JSON field that the feed does not know has the plain type that holds its
    values in all batches, such as double for 5 and 2.5. If there is none, as for
    5 and 'five', it is a variant, from which ``try_variant_get`` reads each value.
    """
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        return reader.schema(schema).parquet(table_path)
    rows = reader.parquet(table_path)
    if "variant" not in rows.schema.simpleString():
        return rows
    # One row for each distinct set of types that a batch has had.
    logged = spark.read.parquet(_types_path(table_path)).select("types").distinct().orderBy("types").collect()
    wanted = functools.reduce(common_type, (T.StructType.fromJson(json.loads(row["types"])) for row in logged))
    types = {f.name: f.dataType for f in wanted.fields}
    return rows.select(*(_as_type(F.col(f.name), f.dataType, types.get(f.name, f.dataType)).alias(f.name) for f in rows.schema.fields))


def latest_batches(spark: SparkSession, table_paths: list[str]) -> str:
    """The newest batch of each bronze table: equal texts mean that nothing landed in between."""
    newest = [spark.read.parquet(p).agg(F.max(BATCH_COLUMN)).first()[0] for p in table_paths]
    return json.dumps(dict(zip(table_paths, newest)))
