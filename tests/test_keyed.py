"""Keyed tables in buckets: latest rows, replaced rows, and how much a batch rewrites."""

import random
from sluice.streaming.keyed import KeyedTable

SCHEMA = "account string, at long, value string"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_batch_rewrites_only_its_buckets_and_may_be_repeated(spark, tmp_dir):
    table = KeyedTable(spark, f"{tmp_dir}/t", ["account"], ["at"], buckets=8)
    assert table.read() is None and table.replaced() is None
    table.merge(spark.createDataFrame([], SCHEMA), 0)
    assert table.read() is None
    table.merge(spark.createDataFrame([(f"A{i}", 1, "first") for i in range(100)], SCHEMA), 1)
    assert set(table.versions().values()) == {1} and len(table.versions()) == 8
    second = spark.createDataFrame([("A7", 2, "second"), ("A7", 2, "second")], SCHEMA)
    late = spark.createDataFrame([("A7", 0, "too late"), (None, 5, "no account")], SCHEMA)
    for _ in range(2):  # the second time, as after a failure
        table.merge(second, 2)
        assert sorted(table.versions().values()) == [1] * 7 + [2]
        assert rows_of(table.replaced().select("account", "at", "value", "v")) == [("A7", 1, "first", 2)]
    for _ in range(2):
        table.merge(late, 3)
        assert rows_of(table.read().select("account", "at", "value")) == sorted([("A7", 2, "second")] + [(f"A{i}", 1, "first") for i in range(100) if i != 7])
        assert rows_of(table.replaced().select("account", "at", "value", "v")) == [("A7", 0, "too late", 3), ("A7", 1, "first", 2), (None, 5, "no account", 3)]
