import random
from collections import Counter

from pyspark.sql import functions as F

from sluice.llm.fingerprints import fingerprint, likeness

ODD = [None, "", " \n\t", "one", "one two three", "ﬁ é 漢字 \x00 x y z", "w " * 5000, "x" * 3_000_000, "a b c d e f"]


def terms(text):
    words = (text or "").encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) if len(words) >= 5 else Counter((w,) for w in words)


def jaccard(a, b):
    a, b = terms(a), terms(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_likeness_estimates_the_generalised_jaccard_similarity(spark):
    rng = random.Random(1)
    pairs = []
    for n in range(400):
        base = [f"w{rng.randrange(50)}" for _ in range(rng.randrange(20, 400))] * rng.choice([1, 1, 3])
        cut = rng.randrange(len(base))
        pairs.append((" ".join(base), " ".join(base[:cut] + [f"v{i}" for i in range(rng.randrange(100))])))
    rows = spark.createDataFrame(pairs, "a string, b string")
    rows = rows.select("a", "b", fingerprint("a").alias("fa"), fingerprint("b").alias("fb")).withColumn("near", likeness("fa", "fb")).collect()
    errors = [r.near - jaccard(r.a, r.b) for r in rows]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert sum(abs(e) for e in errors) / len(errors) < 0.06
    assert max(map(abs, errors)) < 0.3


def test_repeated_phrases_do_not_win_too_often_in_long_texts(spark):
    pairs = []
    for n in range(8):
        phrase = " ".join(f"p{n}x{i}" for i in range(10))
        rest = lambda side: " ".join(f"{side}{n}x{i}" for i in range(250_000))
        pairs.append((f"{phrase} " * 5000 + rest("a"), f"{phrase} " * 5000 + rest("b")))
    rows = spark.createDataFrame(pairs, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b")).select(likeness("a", "b").alias("near")).collect()
    assert abs(sum(r.near for r in rows) / 8 - 50_000 / 550_000) < 0.04


def test_odd_texts_and_equal_texts(spark):
    docs = spark.createDataFrame([(x,) for x in ODD * 2], "text string").repartition(3)
    rows = docs.select("text", fingerprint("text").alias("f")).collect()
    by_text = {}
    for r in rows:
        assert len(r.f) == 256
        assert by_text.setdefault(r.text, r.f) == r.f
    assert {by_text[None], by_text[""], by_text[" \n\t"]} == {"0" * 256}
    assert docs.where("false").select(fingerprint("text")).count() == 0


def test_order_and_batch_do_not_matter(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    one = docs.select("doc_id", fingerprint("text").alias("f"))
    other = docs.repartition(7, F.xxhash64("doc_id")).select("doc_id", fingerprint("text").alias("f"))
    assert one.exceptAll(other).count() == 0


def test_texts_of_any_few_words_before_a_long_one(spark):
    long = "w1 w2 w3 " * 70_000
    for n in range(7):
        short = " ".join("abcdef"[:n])
        alone = spark.createDataFrame([(short,)], "text string").select(fingerprint("text")).first()[0]
        both = spark.createDataFrame([(short,), (long,)], "text string").coalesce(1).select(fingerprint("text")).collect()
        assert both[0][0] == alone and (alone == "0" * 256) == (n == 0)
