"""How far the sources of each language differ in the words they use.

A group's share of a term and another share of it give the term's value
``(p - q)**2 / q``, the summand of a chi-squared distance. The value depends on
nothing but the two counts behind the shares, and few pairs of counts occur. So
terms are first gathered into cells of equal counts, a value is computed for
each cell, and cells are ranked by how many terms stand before them. Only terms
of the cells that reach the wanted ranks are then read and put in order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import stored

TERM = re.compile(rb"[A-Za-z\x80-\xff]+")  # in UTF-8: letters A-Z and everything beyond ASCII
_HELD = 192 << 20  # bytes that a task's counts may take before it hands them on
SCALE = 1_000_000_000


def term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, and documents that hold it.

    Terms are runs of letters, with only A-Z lower-cased. Null texts and names
    are empty ones. Every task adds up its own documents, so a frequent term
    crosses the network a few times for each task and not once for each use.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0  # for each group and term: occurrences in the upper half of a number, documents in the lower

        def handed_on() -> Iterator[pa.RecordBatch]:
            for group, terms in found.items():
                uses = np.fromiter(terms.values(), np.int64, len(terms))
                names = (pa.repeat(pa.scalar(name, pa.string()), len(terms)) for name in group)
                columns = [*names, pa.array(terms, pa.binary()).cast(pa.string()), pa.array(uses >> 32), pa.array(uses & 0xFFFFFFFF)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for content, *group in zip(*(column.to_pylist() for column in batch.columns)):
                terms = found.setdefault(tuple(group), {})
                before = len(terms)
                for term, n in Counter(TERM.findall(content.encode().lower())).items():
                    terms[term] = terms.get(term, 0) + (n << 32) + 1
                held += len(content) + 200 * (len(terms) - before)
                if held > _HELD:
                    yield from handed_on()
                    found, held = {}, 0
        yield from handed_on()

    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))))
    partly = read.mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    return partly.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """A term's share in billionths, smoothed by one use of every kept term; exact for counts of any size."""
    return F.expr(f"1 + (cast({SCALE} as decimal(20,0)) * ({count} + 1)) div cast({total} + terms as decimal(18,0))")


def _value(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _between_sources(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """Each source against every other of its language: the values of all kept terms, added up.

    Only terms that both sources use are brought together. All others have a count
    of 0 on one side or both, and follow by subtraction: a source's own cells stand
    for all its terms as if the other side lacked them, and shared terms take that back.
    """
    mine, theirs = (kept.select("lang", "term", F.col("source").alias(s), F.col("n").alias(f"n_{s}")) for s in "ab")
    shared = stored(mine.join(theirs, ["lang", "term"]).where("a < b").groupBy("lang", "a", "b", "n_a", "n_b").agg(F.count("*").alias("m")), "cells")
    own = stored(kept.groupBy("lang", "source", "n").agg(F.count("*").alias("m")), "cells")
    other = totals.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    sides = totals.withColumnsRenamed({"source": "a", "total": "total_a"}).join(other, "lang").where("a <> b")

    def signed(cells: DataFrame, *counts: str) -> DataFrame:
        return cells.selectExpr("lang", "a", "b", f"stack({len(counts)}, {', '.join(counts)}) as (n_a, n_b, m)")

    met = shared.union(shared.select("lang", "b", "a", "n_b", "n_a", "m"))
    cells = signed(met, "n_a, n_b, m", "n_a, 0L, -m", "0L, n_b, -m", "0L, 0L, m").union(signed(sides, "0L, 0L, terms"))
    for side, counts in (("a", "n, 0L, m"), ("b", "0L, n, m")):
        ends = sides.select("lang", "a", "b", F.col(side).alias("source"))
        cells = cells.union(signed(own.join(ends, ["lang", "source"]), counts, "0L, 0L, -m"))
    cells = cells.groupBy("lang", "a", "b", "n_a", "n_b").agg(F.sum("m").alias("m")).join(sides, ["lang", "a", "b"])
    p, q = (F.when(F.col("terms") > 0, _share(f"n_{s}", f"total_{s}")).alias(x) for s, x in (("a", "p"), ("b", "q")))
    value = F.coalesce(F.sum(_value("p", "q").cast("decimal(38,0)") * F.col("m")), F.lit(0)).cast("long")
    rank = F.row_number().over(Window.partitionBy("lang", "a").orderBy(F.desc("value"), "b"))
    summed = cells.select("lang", "a", "b", "m", p, q).groupBy("lang", "a", "b").agg(value.alias("value"))
    return summed.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value", rank.alias("rank"))


def _telling_terms(kept: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms of each source whose share there most exceeds their share in the language."""
    whole = totals.groupBy("lang").agg(F.sum("total").alias("total_b"))
    cells = kept.groupBy("lang", "source", "n", "n_lang").agg(F.count("*").alias("m")).join(totals, ["lang", "source"]).join(whole, "lang")
    valued = cells.withColumn("p", _share("n", "total")).withColumn("q", _share("n_lang", "total_b")).where("p > q").withColumn("value", _value("p", "q"))
    # Cells of equal value are one step of the ranking: what counts is how many terms have a higher value.
    steps = valued.groupBy("lang", "source", "value").agg(F.sum("m").alias("m"))
    above = F.sum("m").over(Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1))
    reached = steps.withColumn("above", F.coalesce(above, F.lit(0))).where(F.col("above") < most).select("lang", "source", "value", "above")
    wanted = stored(valued.join(reached, ["lang", "source", "value"]).select("lang", "source", "n", "n_lang", "value", "above"), "cells")
    # Terms of one value follow each other by their UTF-8 bytes, from the rank that the step begins at.
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term"))
    ranked = kept.join(wanted, ["lang", "source", "n", "n_lang"]).withColumn("rank", place).where(F.col("rank") <= most)
    return ranked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 3, most: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others.

    Part ``pair`` has every other source of the language, with the values of all
    terms added up; part ``term`` the ``most`` terms that the source uses more
    than its language does. Terms count if at least ``least_docs`` documents of
    the language hold them. A share is in billionths, with one use added to every
    such term; a value is ``(p - q)**2 / q`` for the source's share p and the other
    share q, rounded down. Ranks go by falling value, then by the item's UTF-8 bytes.

    Null texts, languages and sources are empty strings. A source without any
    term is compared like any other; a language without any kept term has values
    of 0. An empty table gives an empty result. Other columns play no part.
    """
    counts = stored(term_counts(docs, text, lang, source), "terms")
    known = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs"), F.min("source").alias("first")).where(F.col("docs") >= least_docs).drop("docs")
    kept = stored(counts.join(known, ["lang", "term"]).select("lang", "source", "term", "n", "n_lang", (F.col("source") == F.col("first")).alias("first")), "terms")
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source")))).distinct()
    sums = stored(kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("firsts")), "totals")
    size = sums.groupBy("lang").agg(F.sum("firsts").alias("terms"))  # each term counts with the first of its sources
    totals = groups.join(sums.drop("firsts"), ["lang", "source"], "left").join(size, "lang", "left")
    totals = stored(totals.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")), "totals")
    return _between_sources(kept, totals).union(_telling_terms(kept, totals, most))
