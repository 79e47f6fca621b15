"""Bronze rows from landed-extract tables.

A landed-extract table holds the rows of every file that reached the landing
area, already split into columns, with three landing columns: the file's
path (``source_file``), its arrival time (``landed_at``) and, for line-based
files, the data line within the file (``line_no``). A file delivered twice
appears twice; bronze keeps each (file, line) once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.reshape import union_all

FILE_COL = "source_file"
LANDED_COL = "landed_at"
LINE_COL = "line_no"
SOURCE_FILE = "_source_file"
INGEST_TS = "_ingest_ts"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bronze_from_landed(
    frames: Sequence[DataFrame],
    tags: Mapping[str, str] | None = None,
    drop_file_copies: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Union landed tables by column name and shape them as bronze rows.

    Columns missing from a table read null (a later header may add columns).
    Data columns come first in first-seen order, then ``line_no`` if present,
    then the ``tags`` constants (such as the feed id), then ``_source_file``
    and ``_ingest_ts``. With ``drop_file_copies`` the copies that a repeated
    delivery of a file produced are removed. ``columns`` keeps only those
    data columns; the copies are then removed with a hash ``distinct`` over
    just them and the landing columns, which identify a landed row.
    """
    frames = list(frames)
    if columns is not None:
        wanted = set(columns) | {FILE_COL, LANDED_COL, LINE_COL}
        frames = [f.select(*[c for c in f.columns if c in wanted]) for f in frames]
    names: list[str] = []
    for f in frames:
        for c in f.columns:
            if c not in names:
                names.append(c)
    data = [c for c in names if c not in (FILE_COL, LANDED_COL, LINE_COL)]
    rows = union_all(frames, allow_missing=True)
    if drop_file_copies and columns is not None:
        rows = rows.distinct()
    elif drop_file_copies:
        key = [FILE_COL, LINE_COL] if LINE_COL in names else [FILE_COL]
        # Rows sharing (file, line) are copies of one landed row; keying the
        # de-duplication on them lets unused columns be pruned from the scan.
        rows = rows.dropDuplicates(key)
    cols = [F.col(c) for c in data]
    if LINE_COL in names:
        cols.append(F.col(LINE_COL))
    for name, value in (tags or {}).items():
        cols.append(F.lit(value).alias(name))
    cols += [F.col(FILE_COL).alias(SOURCE_FILE), F.col(LANDED_COL).alias(INGEST_TS)]
    return rows.select(*cols)
