import numpy as np

from tacticlens.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, unit string, links int"


def test_equals_comparing_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 48))
    vectors = [c + rng.normal(size=48) * s for c in centres for s in rng.choice([0.0, 0.15, 0.3, 0.5], rng.integers(1, 30))]
    vectors = np.array(vectors, np.float32)[rng.permutation(len(vectors))]
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [1.0, None], [float("inf")] + [0.0] * 47, vectors[0].tolist()]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(10_000 + i, v, None, None) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)

    every = np.vstack([vectors, vectors[:1]]).astype(float)
    ids = [*range(len(vectors)), 10_006]
    every /= np.linalg.norm(every, axis=1)[:, None]
    linked = every @ every.T >= 0.95
    group = np.arange(len(every))
    while (lower := np.array([group[row].min() for row in linked])).tolist() != group.tolist():
        group = lower
    for i, vec in enumerate(ids):
        assert (found[vec].n_links, found[vec].component_id) == (linked[i].sum() - 1, ids[group[i]])
    assert all(found[10_000 + i].n_links == 0 and found[10_000 + i].kept for i in range(6))


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tiles_of_one_cell_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr("tacticlens.llm.vector_dedup.TILE", 40)
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(100, 8)), 4, axis=0) + rng.normal(size=(400, 8)) * 0.1
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    every = vectors.astype(np.float32).astype(float)
    every /= np.linalg.norm(every, axis=1)[:, None]
    assert [found[i] for i in range(400)] == ((every @ every.T >= 0.95).sum(axis=1) - 1).tolist()
    same_id = [(7, [1.0, 0.0], None, 1), (7, [0.0, 1.0], None, 1), (8, [0.0, 1.0], None, 1), (None, [0.0, 1.0], None, 1)]
    again = near_duplicate_vectors(spark.createDataFrame(same_id, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component_id, r.kept) for r in again if r.vec_id) == [(7, 7, True), (7, 7, True), (8, 7, False)]
    assert len(again) == 4
