"""The search for large inner products against brute force. All vectors are made up."""

from __future__ import annotations

import numpy as np

from basketry.llm import top_products
from basketry.llm.top_products import largest_products

SCHEMA = "vec_id long, embedding array<double>, score long"


def test_largest_products(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.standard_normal((400, 40)), np.repeat(rng.standard_normal((3, 40)), 30, axis=0)])
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA).repartition(4)
    whole = np.floor(vectors * 256).astype(int)
    scores = whole @ whole.T
    ids = np.arange(len(vectors))
    wanted = []
    for i in ids[::7]:
        others = [j for j in np.lexsort((ids, -scores[i])) if j != i][:5]
        wanted += [(i, rank, j, scores[i, j]) for rank, j in enumerate(others, 1)]
    # Also with queries in several blocks and few pairs at once.
    for values, pairs in ((1 << 22, 1 << 20), (900, 300)):
        monkeypatch.setattr(top_products, "BLOCK_VALUES", values)
        monkeypatch.setattr(top_products, "PAIRS", pairs)
        found = largest_products(rows.where("vec_id % 7 = 0"), rows)
        assert sorted(tuple(r) for r in found.collect()) == wanted


def test_bounds_leave_out_most_pairs():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 64)) * 100
    rows = np.floor(np.repeat(centres, 100, axis=0) + rng.standard_normal((2000, 64)) * 5)
    search = top_products.Search(np.arange(100), rows[::20], 5)
    search.add(np.arange(2000), rows)
    assert len(search.near(rows)[0]) < 0.1 * 100 * 2000


def test_odd_vectors(spark):
    ones = [1.0] * 12
    rows = [(0, [1e30, 1e30] + [0.0] * 10), (1, [1e30, -1e30] + [0.0] * 10), (2, ones), (3, [2.0] * 12), (3, ones), (4, []), (5, []), (6, None), (7, [None] * 12), (8, [float("nan")] * 12), (None, ones), (9, [1.0, 2.0]), (10, [3.0, 1.0])]
    table = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    found = {}
    for r in largest_products(table, table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    top = 2**63 - 1
    assert found == {0: [(2, top), (3, top), (1, 0)], 1: [(0, 0), (2, 0), (3, 0)], 2: [(0, top), (3, 12 * 2 * 65536), (1, 0)], 3: [(0, top), (2, 24 * 65536), (1, 0)], 4: [(5, 0)], 5: [(4, 0)], 9: [(10, 5 * 65536)], 10: [(9, 5 * 65536)]}
    assert largest_products(table.limit(0), table).count() == largest_products(table, table.limit(0)).count() == 0
