import numpy as np
from pyspark.sql import functions as F

from sluice.llm.queries import document_toxicity
from sluice.llm.toxicity import ExampleIndex, with_toxicity


def test_nearest_examples_match_all_cosines():
    rng = np.random.default_rng(6)
    counts = rng.poisson(0.15, (700, 30))
    idf, toxic = rng.uniform(1, 5, 30), rng.integers(0, 2, 700)
    index = ExampleIndex(list(range(700)), toxic, [(np.flatnonzero(c), c[c > 0]) for c in counts], idf)
    weigh = lambda c: np.where(c > 0, 1 + np.log(np.maximum(c, 1)), 0) * idf
    rows = np.array([weigh(c) for c in counts[index.ids]])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    queries = rng.poisson(0.15, (200, 30))
    queries = queries[queries.any(axis=1)]
    texts, terms = np.nonzero(queries)
    found = index.nearest(texts, terms, queries[texts, terms], 15)
    assert len(found) == len(queries)
    for query, (places, near) in zip(queries, found):
        w = weigh(query)
        cosines = rows @ (w / np.linalg.norm(w))
        best = np.lexsort((np.arange(len(rows)), -cosines.round(9)))[:15]  # places follow the index's own order
        assert list(places) == list(best[cosines[best] > 0])
        assert np.allclose(near, cosines[places])


def test_blocks_without_near_examples_are_not_read():
    counts = [(np.array([group, 40]), np.array([3, 1])) for group in range(40) for _ in range(64)]
    index = ExampleIndex(list(range(len(counts))), np.arange(len(counts)) % 2, counts, np.r_[np.full(40, 5.0), 0.1])
    [(places, _)] = index.nearest(np.array([0, 0]), np.array([7, 40]), np.array([1, 1]), 15)
    assert {index.ids[i] // 64 for i in places} == {7} and index.read <= 4


def test_an_example_does_not_vote_on_itself():
    index = ExampleIndex([1, 2], np.array([1, 0]), [(np.array([0]), np.array([1]))] * 2, np.ones(1))
    found = index.score(np.array([0, 1, 3]), np.zeros(3, int), np.ones(3, int), 5, [1, 2, 9, 3])
    assert [voters for _, voters in found] == [[2], [1], [], [1, 2]]


def test_held_out_documents_are_told_apart(spark, sf01):
    scored = document_toxicity(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
    rows = scored.select("score", "predicted", "toxic").toPandas()
    toxic, clean = rows[rows.toxic == 1], rows[rows.toxic == 0]
    assert toxic.predicted.mean() >= 0.9 and clean.predicted.mean() < 0.02
    apart = np.sign(toxic.score.to_numpy()[:, None] - clean.score.to_numpy()[None, :])
    assert (apart.mean() + 1) / 2 > 0.93  # area under the curve: a tie counts half
    assert abs(rows.score.mean() - rows.toxic.mean()) < 0.05


def test_toxic_texts_are_found_in_every_language(spark, sf01):
    scored = document_toxicity(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out")
    rates = scored.join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id").groupBy("lang", "toxic").agg(F.avg("predicted").alias("rate")).collect()
    assert len(rates) == 8
    for r in rates:
        assert r.rate > 0.65 if r.toxic else r.rate < 0.05, r


def test_odd_rows_and_missing_labels(spark):
    # Made-up texts: "grr" marks the toxic ones.
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.when(F.col("id") % 3 == 0, "grr"), F.lit("word"), F.sha2(F.col("id").cast("string"), 256)).alias("text"), F.lit(1).alias("score"))
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) as toxic")
    odd = spark.createDataFrame([(100, None, 1), (None, "", 1), (101, "Grr! " * 9999, 1), (101, "fine", 1)], "doc_id long, text string, score int")
    extra = spark.createDataFrame([(None, 1), (5, None), (999, 1), (3, 1)], "doc_id long, toxic int")
    rows = with_toxicity(docs.union(odd), labels.union(extra)).collect()
    assert len(rows) == 64
    for r in rows:
        assert 0 <= r.toxicity.score <= 1
        assert (r.toxicity.score >= 0.7) == ("grr" in (r.text or "").lower())
        assert r.doc_id not in r.toxicity.evidence
        if "grr" in (r.text or "").lower():
            assert r.toxicity.evidence[0] % 3 == 0
    assert len({r.toxicity.score for r in with_toxicity(docs, labels.where("false")).collect()}) == 1
    assert with_toxicity(docs.where("false"), labels).count() == 0
