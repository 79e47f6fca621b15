"""Mixing sources to target weights by repeating and sampling documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.columns import unused
from sluice.session import stored


def word_count(text: Column | str) -> Column:
    """Number of words, which white space (space, tab to carriage return) separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` and ``rate`` to one row (source, source_size) for each source.

    Sources in order of their names, null last, take the weights in turn, and
    share the sum of all sizes by weight. A target stops at ``most`` times its
    source's size and the excess goes to the others by weight. That fills every
    source to one common level per weight, or to its limit: with sources in
    order of the level at which they fill up, the common level is the highest
    that the remaining size gives the remaining weight.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1))
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    filled = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - filled) / left
    leveled = weighted.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    target = F.least(limit, F.col("level") * F.col("weight")).cast("double")
    return leveled.select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    )


def mixed(
    docs: DataFrame,
    weights: Sequence[float],
    most: float = 3,
    seed: int = 0,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    name: str = "mix",
) -> DataFrame:
    """``docs`` with a struct (size, source_size, target, copies) under ``name``, which no column of theirs may have.

    ``copies`` is how often the mix takes the document: the whole part of its
    source's rate (target over size), and once more with a probability equal to
    the fraction, decided by a hash of seed, id and text. Size counts words.
    Null sources are one source, the last. An empty table stays empty.
    """
    size, of = unused(docs, "size"), unused(docs, "of")
    sized = docs.withColumn(size, word_count(text))
    sizes = sized.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    # A written table has a known size: few sources are broadcast, and documents stay where they are.
    rates = stored(source_targets(sizes, weights, most), "rates").select(F.struct("*").alias(of))
    coin = F.pmod(F.xxhash64(F.lit(seed), id, text), F.lit(1 << 52)) / float(1 << 52)
    rate = F.col(of)["rate"]
    copies = (F.floor(rate) + (coin < rate - F.floor(rate)).cast("int")).cast("int")
    mix = F.struct(F.col(size).alias("size"), F.col(of)["source_size"].alias("source_size"), F.col(of)["target"].alias("target"), copies.alias("copies"))
    return sized.join(rates, F.col(source).eqNullSafe(F.col(of)["source"])).select(*docs.columns, mix.alias(name))


def mixture(docs: DataFrame, weights: Sequence[float], copy: str | None = None, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mixed` takes it, with its own columns.

    ``copy`` names a column to add that numbers the copies of a document from 1;
    no column of theirs may have that name.
    """
    mix = unused(docs, "mix")
    repeats = F.explode(F.sequence(F.lit(1), F.col(mix)["copies"]))
    taken = mixed(docs, weights, **options, name=mix).where(F.col(mix)["copies"] > 0)
    return taken.select(*docs.columns, repeats.alias(copy or mix)).select(*docs.columns, *([copy] if copy else []))
