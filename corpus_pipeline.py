"""Prepare a corpus for training: drop toxic texts and near copies, mix sources, encode.

``run`` takes the session and the folder of tables. Every stage takes the
documents that the stage before it kept and returns them with the same columns;
the mix adds the number of each copy, and the last stage the pieces that a model
trains on, which differ between copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.columns import unused
from sluice.llm.mixing import mixture
from sluice.llm.pieces import encoded
from sluice.llm.queries import training_labels
from sluice.llm.simhash import without_near_duplicates
from sluice.llm.toxicity import with_toxicity
from sluice.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.7 by their nearest labelled examples."""
    name = unused(docs, "toxicity")
    return with_toxicity(docs, training_labels(spark, sf_dir), name=name).where(F.col(name)["score"] < 0.7).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHashes (three-word runs) differ in two bits at most."""
    return without_near_duplicates(docs, words=3, distance=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or sampled so that sources weigh 5, 2, 1 in turn, up to three times each.

    A last column numbers the copies of each.
    """
    return mixture(docs, weights=(5, 2, 1), most=3, copy=unused(docs, "copy"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids, split with a tenth of the merges skipped, anew for each copy."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = encoded(spark, F.col("text"), model, dropout=0.1, seed=1, copy=docs.columns[-1])
    return docs.select("*", ids.alias(unused(docs, "piece_ids")))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", distinct_texts),
    ("source mix", mixed_sources),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
