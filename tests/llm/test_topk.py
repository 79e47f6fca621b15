import numpy as np
import pytest

from sluice.llm.topk import top_k


@pytest.mark.parametrize("blocks", [(8192, 2048), (50, 7)])
@pytest.mark.parametrize("width", [1, 5, 64])
def test_best_rows_match_brute_force(spark, blocks, width):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-40, 40, (400, width))
    vectors[100:200] = vectors[100]  # many ties
    vectors[200:210] = 0
    rows = [(i, [int(x) for x in v], "x") for i, v in enumerate(vectors)] + [(900, None, "x"), (901, [1, None], "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, x string")
    found = top_k(table, "vec_id % 20 = 0", 5, row_block=blocks[0], query_block=blocks[1]).collect()
    expected = set()
    for q in range(0, 400, 20):
        scores = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(400) if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2]), (2, [3, 4]), (3, [])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k(table, "vec_id = 0", 5).collect()] == [(0, 1, 1, 2)]
    assert top_k(table.where("false"), "true", 5).count() == 0
