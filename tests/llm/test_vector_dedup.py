import numpy as np

from skyledger.llm.components import smallest_reachable
from skyledger.llm import vector_dedup
from skyledger.llm.vector_dedup import link_vectors, run_vector_dedup
from tests.support import data_dir


def expected(vectors):
    """Links and groups by comparing all pairs in double precision."""
    ids = [i for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = {i: {i} for i in vectors}
    for i in ids:
        for j in ids:
            if len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i], float), np.array(vectors[j], float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                    near[i].add(j)
    low = {i: min(near[i]) for i in near}
    for _ in range(len(vectors)):
        new = {i: min(low[j] for j in near[i]) for i in near}
        if new == low:
            break
        low = new
    return {i: (len(near[i] - {i}), low[i], low[i] == i) for i in vectors}


def test_given_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 150)
    given = {r.vec_id: r.embedding for r in spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet").collect()}
    size = len(next(iter(given.values())))
    odd = [None, [], [0.0] * size, [1.0, None], [float("nan")] * size, [float("inf")] * size, [1.0, 2.0], [2.0, 4.0],
           given[0], given[0], [2 * x for x in given[0]]]
    vectors = given | {10_000 + i: v for i, v in enumerate(odd)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    rows = link_vectors(table.selectExpr("*", "1 AS component_id", "2 AS v")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == expected(vectors)
    assert link_vectors(table.limit(0)).count() == 0


def test_long_chains(spark):
    links = spark.range(200).selectExpr("id AS a", "(id + 1) AS b").union(spark.createDataFrame([(500, 400)], "a long, b long"))
    got = {r.id: r.component for r in smallest_reachable(links).collect()}
    assert got == {i: 0 for i in range(201)} | {400: 400, 500: 400}
