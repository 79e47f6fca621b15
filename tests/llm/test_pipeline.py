import corpus_pipeline


def test_every_stage_works_on_what_the_one_before_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").cache()
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf001).cache()
        assert out.columns[: len(docs.columns)] == docs.columns, name
        counts.append(out.count())
        docs = out
    assert counts[0] > counts[1] > counts[2] and counts[3] == counts[4] > 0
    assert docs.where("piece_ids is null and text is not null").count() == 0


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0


def test_columns_named_like_those_that_stages_add(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("*", "1 as toxicity", "2 as copy", "3 as mix", "4 as of", "5 as piece_ids", "6 as bits")
    names = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.columns[: len(names)] == names
    assert {tuple(r) for r in docs.select("toxicity", "copy", "mix", "of", "piece_ids", "bits").collect()} == {(1, 2, 3, 4, 5, 6)}
