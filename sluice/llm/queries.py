"""Corpus queries over a folder of tables: thin digests of what the operators return.

Each takes the session and the folder that holds ``documents.parquet`` and the
other tables. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import chat, divergence, jaccard, mixing, pieces, sharding, simhash, tokens, topk, toxicity, warc


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels to learn from: two thirds of the documents, by a checksum of their id; the rest are held out."""
    return _table(spark, tables_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group, by runs of three words and two bits at most."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=3, distance=2)


def document_tokens(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = _table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.octet_length(_text()).cast("long").alias("n_bytes"), tokens.token_counter(docs, "text", _tokenizer("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document with the examples that speak for it; ``held_out`` rows test the score."""
    scored = toxicity.with_toxicity(_table(spark, tables_dir, "documents"), training_labels(spark, tables_dir))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score", "toxicity.evidence").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 5, 2, 1 in turn."""
    docs = _table(spark, tables_dir, "documents")
    return mixing.mixed(docs, weights=(5, 2, 1), most=3).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes, with equal texts in one shard."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(_text()) + 1).cast("long").alias("size"), F.crc32(_text().cast("binary")).alias("text_crc32"), F.xxhash64(_text()).alias("same_text")
    )
    placed = sharding.sharded(docs, group="same_text", size="size", id="doc_id", shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each page's payload as read."""
    pages = _table(spark, tables_dir, "pages")
    read = warc.archived(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")))
    whole = read.select(
        F.col("record_id").cast("long").alias("page_id"), "record_type", F.col("refers_to").cast("long").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
    )
    return warc.resolved(whole)


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts of all conversations, without the snapshots that longer ones begin with."""
    return chat.rendered(_table(spark, tables_dir, "conversations"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products with every fiftieth vector, components scaled to whole numbers."""
    finite = F.filter("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    vectors = _table(spark, tables_dir, "embeddings").where(F.size(finite) == F.size("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long"))
    return topk.top_k(vectors.select("vec_id", whole.alias("vector")), queries="vec_id % 50 = 0", k=5)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids with merge-dropout, and whether they decode to its text."""
    docs, model = _table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model")
    split = docs.select("doc_id", "text", pieces.encoded(spark, "text", model, dropout=0.1, seed=1).alias("piece_ids"))
    lossless = pieces.decoded(spark, "piece_ids", model).eqNullSafe(F.col("text"))
    return split.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), lossless.alias("lossless"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share 85 % of their runs of four words, directly or through others."""
    return jaccard.jaccard_groups(_table(spark, tables_dir, "documents"), words=4, percent=85)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source departs from the others of its language, and the 200 terms that mark it most."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"), least_docs=3, most=200)
