import random

from sluice.llm.jaccard import jaccard_groups


def brute_force(rows, words=4, percent=85):
    """(id, set size, component) by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append(frozenset(tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))) if w else frozenset())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and rows[i][0] is not None and rows[j][0] is not None and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (id, _) in enumerate(rows):
        if id is not None:
            least[find(i)] = min(id, least.get(find(i), id))
    return sorted(((id, len(s), None if id is None else least[find(i)]) for i, ((id, _), s) in enumerate(zip(rows, sets))), key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equals_all_pairs_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()])
    assert found(jaccard_groups(docs)) == expected
    assert any(id != component for id, _, component in expected)


def test_edited_copies_at_the_edge_of_the_threshold(spark):
    rng, rows = random.Random(3), []
    common = [f"c{i}" for i in range(60)]  # a passage that all texts hold
    for group in range(12):
        base = [f"g{group}w{rng.randrange(400)}" for _ in range(rng.randrange(3, 300))] + common * (group % 3 > 0)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for percent in (85, 70):
        assert found(jaccard_groups(docs, percent=percent)) == brute_force(rows, percent=percent)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "one"), (8, "é É x y z"), (9, "É é x y z")]
    rows += [(10, "a b c d e " * 100_000), (11, "a b c d e " * 99_999), (11, "other text under the same id"), (4, "One two"), (None, "one two"), (None, None)]
    docs = spark.createDataFrame([(*r, 5, [1], 7) for r in rows], "doc_id long, text string, n int, tokens array<int>, set int")
    assert found(jaccard_groups(docs)) == brute_force(rows)
    assert jaccard_groups(docs.where("false")).count() == 0
