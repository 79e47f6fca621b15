import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from sluice.llm.pieces import PieceCodec, decoded, encoded

ODD = [None, "", " ", "  two  spaces ", "\n\ttabs\r\n", "a▁b ▁", "<s> </s> <unk>", "é\x00漢字𞤀", "x" * 20_000, "▁"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").select("text").union(spark.createDataFrame([(x,) for x in ODD], "text string"))


def test_without_dropout_pieces_equal_the_library(spark, docs, model):
    rows = docs.where("text is null or not contains(text, '▁')").select("text", encoded(spark, "text", model, dropout=0).alias("ids")).collect()
    library = SentencePieceProcessor(model_file=model)
    for r in rows:
        assert r.ids == (None if r.text is None else library.encode(r.text))


def test_dropout_varies_with_the_seed_and_decodes_to_the_text(spark, docs, model):
    split = docs.select("text", *[encoded(spark, "text", model, dropout=0.2, seed=s).alias(f"s{s}") for s in (0, 1)])
    rows = split.select("*", decoded(spark, "s0", model).alias("t0"), decoded(spark, "s1", model).alias("t1")).collect()
    assert all(r.text == r.t0 == r.t1 for r in rows)
    long = [r for r in rows if r.text and len(r.text) > 200]
    assert sum(r.s0 != r.s1 for r in long) > 0.99 * len(long)
    plain = SentencePieceProcessor(model_file=model)
    assert sum(len(r.s0) for r in long) > 1.05 * sum(len(plain.encode(r.text)) for r in long)
    again = docs.repartition(5).select("text", encoded(spark, "text", model, dropout=0.2, seed=0).alias("s0"))
    assert again.exceptAll(split.select("text", "s0")).count() == 0
    assert docs.where("false").select(encoded(spark, "text", model)).count() == 0


def test_both_agendas_give_the_same_pieces(model, sf001):
    import pyarrow.parquet as pq

    with open(model, "rb") as f:
        codec = PieceCodec(f.read(), dropout=0.2, seed=3)
    texts = pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist()[:50]
    for key, text in enumerate(ODD[1:-3] + texts):
        assert codec._split(text[:300], key) == codec._split_long(text[:300], key)
        often = random.Random(key).getrandbits(900)
        assert codec._split(text[:300], often) == codec._split_long(text[:300], often)


def test_a_word_splits_anew_wherever_it_occurs(model):
    with open(model, "rb") as f:
        model = f.read()
    codec, text = PieceCodec(model, dropout=0.1, seed=1), "international " * 2000
    ids = np.frombuffer(codec.encode(text), np.int32).tolist()
    assert codec.decode(ids) == text
    words = Counter(re.findall(r"\S+ ", "|".join(codec.surface[i].decode() for i in ids)))
    assert len(words) > 10
    assert codec.encode(text) == PieceCodec(model, dropout=0.1, seed=1).encode(text)  # whatever it remembers
    assert len({codec.encode(text[:140], copy) for copy in range(5)}) == 5
