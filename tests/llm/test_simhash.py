import random

import pytest
import xxhash
from pyspark.sql import functions as F

from sluice.llm.simhash import close_fingerprints, near_duplicates, without_near_duplicates
from sluice.operators.graph import connected_components


def simhash(text, words):
    parts = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    runs = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def groups(points, distance):
    """Least member of everyone's group, by comparing all pairs."""
    parent = {p: p for p in points}
    find = lambda x: x if parent[x] == x else find(parent[x])
    for i in points:
        for j in points:
            if i < j and ((i ^ j) & (2**64 - 1)).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {p: find(p) for p in points}


@pytest.mark.parametrize("shard_size", [8, 40, 10_000])
def test_links_match_all_pairs(spark, shard_size):
    rng = random.Random(2)
    points = set()
    for _ in range(60):  # clusters that chain on, and loners
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 12])):
            points.add(x - (1 << 63))
            x ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    bits = spark.createDataFrame([(p,) for p in points], "bits long")
    found = {r.node: r.component_id for r in connected_components(close_fingerprints(bits, 2, shard_size), "a", "b").collect()}
    assert {p: found.get(p, p) for p in points} == groups(points, 2)


def test_fingerprints_and_components_match_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(300)
    rows = near_duplicates(docs).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == 300
    hashes = {r.doc_id: simhash(r.text, 3) for r in rows}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{h:016x}" for i, h in hashes.items()}
    root = groups(set(hashes.values()), 2)
    least = {}
    for i, h in sorted(hashes.items()):
        least.setdefault(root[h], i)
    assert {r.doc_id: r.component_id for r in rows} == {i: least[root[h]] for i, h in hashes.items()}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, 1), (3, text.upper(), 1), (3, text.upper(), 1), (7, None, 1), (8, "", 1), (9, "alone here", None), (None, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")  # a column named like an inner one
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 9]
    assert without_near_duplicates(docs.where("false")).count() == 0


def test_a_long_chain_of_links_resolves(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(chain, "a", "b").where("component_id = 0").count() == 1001
