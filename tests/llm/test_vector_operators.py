"""Vector operators and components against brute force, on vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from docrecon.llm.components import components
from docrecon.llm.vector_duplicates import link_vectors
from docrecon.llm.vector_search import hilbert_keys, search

SCHEMA = "vec_id long, embedding array<float>, node string"


def odd_vectors(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(300, 16))
    x[100:140] = x[:40] + 0.1 * draw.normal(size=(40, 16))
    x[200:230] = x[5]
    bad = [(900, None, "n"), (901, [0.0] * 16, "n"), (902, [float("nan")] * 16, "n"), (903, [None] * 16, "n"),
           (904, [1.0, 2.0], "n"), (905, [], "n")]
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), "n") for i, v in enumerate(x)]
    return x.astype(float), spark.createDataFrame(rows + bad, SCHEMA)


def test_links_equal_brute_force(spark):
    x, rows = odd_vectors(spark)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    for _ in range(9):
        reach = reach @ reach
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(rows).collect()}
    for i in range(300):
        first = int(np.flatnonzero(reach[i])[0])
        assert found[i] == (linked[i].sum() - 1, first, first == i)
    assert all(found[i] == (0, i, True) for i in range(900, 906)) and len(found) == 306
    assert link_vectors(rows.limit(0)).count() == 0


def test_search_recall_scores_and_ties(spark):
    x, rows = odd_vectors(spark)
    found = {}
    for r in search(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 300, 10))
    hits = 0
    for query, near in found.items():
        score = x @ x[query]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != query][:20]
        hits += len(set(best) & {i for i, _ in near})
        assert len(near) == 20 and near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert np.allclose([s for _, s in near], [score[i] for i, _ in near], rtol=0, atol=1e-9)
    assert hits >= 0.9 * 20 * len(found)
    assert search(rows.where("vec_id < 4"), F.lit(True)).count() == 12
    assert search(rows.limit(0), F.lit(True)).count() == 0


def test_search_recall_in_a_crowd_of_almost_equal_vectors(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(3000, 16))
    x[::3] = x[0] + 1e-3 * draw.normal(size=(1000, 16))
    x = x.astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), "n") for i, v in enumerate(x)], SCHEMA)
    found = {(r.query_id, r.vec_id) for r in search(rows, F.col("vec_id") % 60 == 0).collect()}
    best = {(q, int(i)) for q in range(0, 3000, 60)
            for i in [i for i in np.argsort(-(x.astype(float) @ x[q].astype(float))) if i != q][:20]}
    print("recall", len(found & best) / len(best))
    assert len(found & best) >= 0.9 * len(best)


def test_equal_scores_go_to_the_smallest_keys(spark):
    rows = [(i, [1.0, 1.0 + i * 37 % 59], "n") for i in range(59)] + [(59, [1.0, 0.0], "n")]
    found = search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 59).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 1.0) for i in range(20)]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (0, 1)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(41)}) == 1 and len({found[i] for i in range(100, 120)}) == 1
    assert found[0] != found[100] and len(found) == 61


def test_vectors_meet_those_of_their_own_length(spark):
    draw = np.random.default_rng(5)
    sizes = [8] * 200 + [5] * 60
    x = [draw.normal(size=n).astype(np.float32) for n in sizes]
    x[3], x[230], x[231] = x[7] * 2, x[210] * 3, x[210]
    rows = spark.createDataFrame([(i, v.tolist(), "n") for i, v in enumerate(x)], SCHEMA).repartition(3)
    links = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(rows).collect()}
    found = {}
    for r in search(rows, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for i, n in enumerate(sizes):
        same = [j for j, m in enumerate(sizes) if m == n and j != i]
        score = {j: float(x[i].astype(float) @ x[j].astype(float)) for j in same}
        near = [j for j in same if score[j] >= 0.95 * np.linalg.norm(x[i].astype(float)) * np.linalg.norm(x[j].astype(float))]
        assert links[i][0] == len(near)
        if i % 10 == 0:
            assert found[i] <= set(same)
            hits += len(found[i] & set(sorted(same, key=lambda j: (-score[j], j))[:20]))
    assert links[231] == links[230] == (2, 210) and hits >= 0.9 * 20 * 26


def test_search_recall_with_very_different_norms(spark):
    draw = np.random.default_rng(6)
    x = (draw.normal(size=(3000, 32)) * np.exp(draw.normal(size=(3000, 1)))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), "n") for i, v in enumerate(x)], SCHEMA)
    found = {(r.query_id, r.vec_id) for r in search(rows, F.col("vec_id") % 60 == 0).collect()}
    best = {(q, int(i)) for q in range(0, 3000, 60)
            for i in [i for i in np.argsort(-(x.astype(float) @ x[q].astype(float))) if i != q][:20]}
    assert len(found & best) >= 0.9 * len(best)
