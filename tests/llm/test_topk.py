import random

from pyspark.sql import functions as F

from enrichkit.llm import topk


def test_same_as_all_products(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) * (3 if i % 7 == 0 else 1) for _ in range(40)]) for i in range(400)]
    rows += [(i, rows[i % 5][1]) for i in range(400, 460)]  # ties
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 40), (503, [float("-inf")] * 40), (None, rows[0][1]), (20, rows[3][1]), (520, [1.0]), (540, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, score string")
    vectors = table.select("vec_id", topk.scaled().alias("vector"))
    whole = [(r["vec_id"], r["vector"]) for r in vectors.collect() if r["vector"] is not None and r["vec_id"] is not None]
    assert len(whole) == len(rows) + 3
    expected = []
    for i, (query, own) in enumerate(whole):
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, other)), vec_id) for j, (vec_id, other) in enumerate(whole) if j != i)
            expected += [(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:20], 1)]
    for block, run in ((50, 2), (8192, 128)):
        found = topk.top_products(vectors, F.col("vec_id") % 20 == 0, 20, block, run)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_fewer_rows_than_k(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk.top_products(vectors, F.col("vec_id") == 0, 20).collect()] == [(0, 1, 1, 11)]
    assert topk.top_products(vectors.limit(0), F.col("vec_id") == 0, 20).count() == 0
