import re

import pytest
from pyspark.sql import functions as F

from sluice.llm.mixing import mixed, mixture


def targets(sizes, weights, most):
    """Share by weight, stop at the limit, share the excess again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return out


def test_targets_and_copies(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = mixed(docs, (5, 2, 1)).collect()
    assert len(rows) == docs.count()
    sizes = {}
    for r in rows:
        assert r.mix.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] = sizes.get(r.source, 0) + r.mix.size
    expected = targets(sizes, (5, 2, 1), 3)
    for r in rows:
        assert r.mix.source_size == sizes[r.source]
        assert r.mix.target == pytest.approx(expected[r.source])
        assert r.mix.copies - r.mix.target / max(1, sizes[r.source]) < 1 and r.mix.copies <= 3
    assert sum(expected.values()) == pytest.approx(sum(sizes.values()))


def test_each_source_comes_near_its_target(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
    )
    taken = mixed(docs, (5, 2, 1)).groupBy("source").agg(F.sum(F.expr("mix.size * mix.copies")).alias("n"), F.first("mix.target").alias("target"))
    for r in taken.collect():
        assert r.n == pytest.approx(r.target, rel=0.08)


def test_the_mix_repeats_rows_and_keeps_columns(spark):
    rows = [(1, "a b", "x", 9), (2, None, "x", 9), (3, "", None, 9), (None, "c", "y", 9), (1, "a b", "x", 9)]
    # Columns named like those that the mix adds or uses inside.
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, source string, mix int, of int, size int, rate int")
    out = mixture(docs, (1,))
    assert out.columns == docs.columns and {(r.mix, r.of, r.size, r.rate) for r in out.collect()} == {(9, 1, 2, 3)}
    assert out.exceptAll(mixture(docs, (1,))).count() == 0
    assert mixture(docs.where("false"), (1,)).count() == 0
    assert mixture(docs.where("text = ''"), (1,)).count() == 0
