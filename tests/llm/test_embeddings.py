"""Near-duplicate and whitened embeddings against plain numpy on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from migaudit.llm.embedding_dedup import near_duplicate_embeddings
from migaudit.llm.embedding_whitening import whitened_embeddings

COLUMNS = "vec_id long, embedding array<float>, list int, copies string"
ODD = {-1: None, -2: [], -3: [0.0] * 24, -4: [1.0, None] + [0.0] * 22, -5: [float("nan")] * 24,
       -6: [float("inf")] + [1.0] * 23}


@pytest.fixture(scope="module")
def vectors() -> dict[int, list]:
    """Unrelated vectors, copies, scaled copies, a large group of near copies, chains of links, and another length."""
    random = np.random.default_rng(5)
    plain = random.normal(size=(700, 24))
    near = plain[0] / np.linalg.norm(plain[0]) + random.normal(size=(300, 24)) * 0.04
    chain = [np.cos(t) * plain[1] / np.linalg.norm(plain[1]) + np.sin(t) * plain[2] / np.linalg.norm(plain[2])
             for t in np.arange(12) * 0.42]
    rows = [*plain, *near, *chain, *[plain[3]] * 40, *(plain[4:9] * 3), *(plain[9:30] + 0.2 * random.normal(size=(21, 24)))]
    return {i: r.astype(np.float32).tolist() for i, r in enumerate(rows)} | {5000 + i: [1.0, 2.0 + i] for i in range(3)}


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "clash") for i, v in vectors.items()], COLUMNS).repartition(5)


def test_links_equal_brute_force(spark, vectors):
    got = {r.vec_id: r for r in near_duplicate_embeddings(frame(spark, vectors | ODD)).collect()}
    assert len(got) == len(vectors) + len(ODD)
    for i in ODD:
        assert tuple(got[i]) == (i, 0, i, True)
    wanted = found = 0
    for width in (24, 2):
        ids = [i for i, v in vectors.items() if len(v) == width]
        x = np.array([vectors[i] for i in ids], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = x @ x.T >= 0.9
        links, reach = linked.sum(axis=1) - 1, linked
        while (more := (reach.astype(int) @ linked) > 0).sum() > reach.sum():
            reach = more
        lowest = [ids[int(np.argmax(r))] for r in reach]
        assert all(got[i].n_links <= n for i, n in zip(ids, links, strict=True))
        wanted, found = wanted + links.sum(), found + sum(got[i].n_links for i in ids)
        assert np.mean([got[i].component_id == c for i, c in zip(ids, lowest, strict=True)]) > 0.99
        assert all(got[i].kept == (got[i].component_id == i) for i in ids)
    assert found >= 0.99 * wanted


def test_no_usable_embeddings(spark):
    assert near_duplicate_embeddings(frame(spark, ODD)).count() == len(ODD)
    assert near_duplicate_embeddings(frame(spark, ODD).limit(0)).count() == 0
    assert whitened_embeddings(frame(spark, {i: v for i, v in ODD.items() if i != -3})).count() == 0
    assert whitened_embeddings(frame(spark, {1: [0.5, 0.25], 2: [0.5, 0.25]})).count() == 0


def test_whitening_equals_eigenvectors(spark, vectors):
    got = whitened_embeddings(frame(spark, vectors | ODD)).collect()
    for width, count in ((24, 4), (2, 1)):
        rows = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in (vectors | {-3: ODD[-3]}).items()
                if len(v) == width}
        fit = np.unique(np.array(list(rows.values())), axis=0)
        n, sums = len(fit), fit.sum(axis=0)
        values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
        mine = [r for r in got if r.vec_id in rows]
        assert len(mine) == count * len(rows)
        for component in range(1, count + 1):
            column = {r.vec_id: r for r in mine if r.component == component}
            expected = np.array([(x - sums / n) @ directions[:, -component] for x in rows.values()]) / np.sqrt(
                values[-component])
            white = np.array([column[i].whitened for i in rows])
            assert min(np.abs(white - expected).max(), np.abs(white + expected).max()) < 1e-9
            for i, x in rows.items():
                assert column[i].n == n and int(column[i].deviation) == sum((n * int(a) - int(s))**2 for a, s in zip(
                    x, sums, strict=True))
                assert abs(column[i].explained - values[-component] / values.sum()) < 1e-9
                assert column[i].identity_error < 1e-9


def test_equal_variances_are_all_found(spark):
    axes = {2 * i + s: [float((s or -1) * (i == k)) for k in range(6)] for i in range(6) for s in (0, 1)}
    got = whitened_embeddings(frame(spark, axes)).collect()
    assert len(got) == 4 * len(axes) and all(abs(r.explained - 1 / 6) < 1e-12 for r in got)
