"""Token counts by a two-tier lookup of pre-tokens, without shuffling them.

Byte-level BPE encodes each pre-token (a word with its leading space, a run of
digits, of signs or of blanks) on its own, so a text has as many tokens as its
pre-tokens together. Lengths of frequent pre-tokens come from a small table
sent to every executor; the rest are encoded once and remembered by the worker.
"""

from __future__ import annotations

import os
from collections import Counter
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level BPE splits text: contractions, words, numbers, signs, blanks.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that every Unicode version puts in the same class; other texts go to the tokenizer whole.
_SETTLED = regex.compile(r"[\t\n\r\x20-\x7e\xa1-ɏΑ-Ωα-ωА-я‐-‧一-龥]*")
_REMEMBERED = 400_000


@cache
def _tokenizer(model: str):
    """One tokenizer and its remembered lengths for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, special, {}


def _lengths(tokenizer, texts: list[str]) -> list[int]:
    return [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _counts(texts: list[str], model: str, frequent: dict[str, int]) -> list[int]:
    tokenizer, special, seen = _tokenizer(model)
    if len(seen) > _REMEMBERED:
        seen.clear()
    out = []
    for text in texts:
        if not _SETTLED.fullmatch(text) or any(s in text for s in special):
            out.append(len(tokenizer.encode(text, add_special_tokens=False).ids))
            continue
        parts = PRE_TOKEN.findall(text)
        rare = [x for x in parts if x not in frequent]
        if new := list({x for x in rare if x not in seen}):
            seen.update(zip(new, _lengths(tokenizer, new)))
        out.append(sum(map(frequent.get, filter(frequent.__contains__, parts))) + sum(map(seen.__getitem__, rare)))
    return out


def frequent_lengths(docs: DataFrame, text: str, model: str, sampled: int = 2000, kept: int = 50_000) -> dict[str, int]:
    """Token lengths of the ``kept`` most frequent pre-tokens in about ``sampled`` documents of all partitions.

    Both bounds only set what the table costs and saves; counts do not depend on them.
    """

    def seen(batches):
        for batch in batches:
            found = Counter(x for t in batch.column(0) for x in PRE_TOKEN.findall(t.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["part", "n"])

    share = min(1.0, sampled / max(1, docs.count()))
    sample = docs.select(F.col(text).cast("string").alias("text")).sample(share, seed=1).where("text is not null")
    top = sample.mapInArrow(seen, "part string, n long").groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(kept)
    parts = [row["part"] for row in top.collect()]
    return dict(zip(parts, _lengths(_tokenizer(model)[0], parts)))


def token_counter(docs: DataFrame, text: str, tokenizer_file: str) -> Column:
    """Number of tokens of ``docs[text]`` under a byte-level BPE ``tokenizers`` file.

    Equal to encoding each whole text with the library, without added special
    tokens; special strings inside a text count as the library's default counts
    them. Null and empty texts have 0 tokens. The file is read here and sent to
    the executors, which need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_lengths(docs, text, model)))

    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(_counts([x.as_py() or "" for x in texts], *shared.value), pa.int64())

    return F.arrow_udf(counted, "long")(F.col(text).cast("string"))
