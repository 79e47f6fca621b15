import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from sluice.llm.sharding import minimax_cuts, sharded


def test_cuts_have_the_smallest_largest_sum():
    rng = random.Random(3)
    for _ in range(200):
        sizes, shards = [rng.choice([0, 1, 2, 5, 30]) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        best = min(
            max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
            for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        )
        ends = minimax_cuts(np.array(sizes), shards)
        assert len(ends) <= shards and ends[-1] == len(sizes)
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *ends])) == best


def test_what_a_large_group_leaves_is_shared_evenly():
    sums = lambda sizes: np.diff(np.r_[0, np.cumsum(sizes)][np.r_[0, minimax_cuts(np.array(sizes), 8)]]).tolist()
    assert sums([30] + [1] * 70) == [30] + [10] * 7 and sums([1] * 70 + [30]) == [10] * 7 + [30]
    assert min(sums([1] * 35 + [30] + [1] * 35)) >= 5


def test_shards_are_even_and_keep_groups_whole(spark):
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 100 > 0, F.col("id")).alias("id"), (F.col("id") % 50).alias("size"),
        F.when(F.col("id") % 20 == 0, "hot").when(F.col("id") % 31 > 0, F.col("id").cast("string")).alias("text"), F.lit(1).alias("n"),
    )
    for cells in (64, 1 << 16):
        out = sharded(rows, "text", "size", "id", 8, cells).toPandas()
        assert list(out.columns) == ["id", "size", "text", "n", "shard", "slot"] and len(out) == 30_000
        assert out.fillna({"text": "?"}).groupby("text")["shard"].nunique().max() == 1
        for _, slots in out.groupby("shard")["slot"]:
            assert sorted(slots) == list(range(len(slots)))
        sizes = out.groupby("shard")["size"].sum()
        assert len(sizes) == 8 and sizes.max() < (1.3 if cells == 64 else 1.02) * out["size"].sum() / 8
    assert sharded(rows.where("false"), "text", "size", "id", 8).count() == 0
