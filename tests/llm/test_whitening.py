import numpy as np
import pytest

from loadcurve.llm import queries, vectors, whitening

SCHEMA = "id long, v array<long>, x string, weight int, n int"


def made_up_vectors(count=400, width=5):
    rng = np.random.default_rng(7)
    mixed = rng.normal(size=(count, width)) @ rng.normal(size=(width, width)) * 30
    found = np.floor(mixed).astype(int) + 1_000_000
    found[count // 2:] = found[0]  # one vector holds half of all rows
    return found


@pytest.mark.parametrize("weights", ["count", "one"])
def test_equals_direct_computation(spark, weights):
    x = made_up_vectors()
    rows = [(i, v.tolist(), "clash", 1, 1) for i, v in enumerate(x)] + [(999, None, "", 0, 0)]
    found = {r.id: r for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA), "v", 3, weights).collect()}
    assert sorted(found) == list(range(len(x))) and found[0].x == "clash"
    fit = x if weights == "count" else np.unique(x, axis=0)
    centred = x - fit.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (centred @ axes / np.sqrt(values))[:, ::-1][:, :3]
    actual = np.array([found[i].whitened for i in range(len(x))])
    signs = np.sign((actual * expected).sum(axis=0))
    assert np.allclose(actual, expected * signs, atol=1e-9)
    assert np.allclose(found[0].explained, values[::-1][:3] / values.sum())
    assert found[0].identity_error < 1e-9 and found[0].n == len(fit)
    sums = [sum(map(int, column)) for column in fit.T]
    for i in (0, 1, 57):
        assert int(found[i].deviation) == sum((len(fit) * int(v) - s) ** 2 for v, s in zip(x[i], sums))


def test_constant_long_and_missing_vectors(spark):
    same = whitening.whiten(spark.createDataFrame([(i, [5, 5], "", 0, 0) for i in range(4)], SCHEMA), "v").collect()
    assert [(r.whitened, int(r.deviation), r.identity_error) for r in same] == [([], 0, 0.0)] * 4
    assert whitening.whiten(spark.createDataFrame([], SCHEMA), "v").count() == 0
    far = [(0, [0, 1], "", 0, 0), (1, [2 ** 40, 3], "", 0, 0)]
    assert {int(r.deviation) for r in whitening.whiten(spark.createDataFrame(far, SCHEMA), "v").collect()} == {2 ** 80 + 4}


def test_incomplete_vectors_are_dropped(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, [nan, 1.0]), (4, [1.0, -inf]), (5, None), (6, [1.0]), (7, [0.5, -0.1])]
    table = spark.createDataFrame(rows, "id int, v array<float>")
    kept = vectors.usable_vectors(table, "v").select("id", vectors.scaled("v", 64, 100)).collect()
    assert sorted(map(tuple, kept)) == [(1, [164, 228]), (7, [132, 93])]
    assert vectors.usable_vectors(table.limit(0), "v").count() == 0


def test_embeddings_table(spark, data_root):
    rows = queries.whitened_embeddings(spark, str(data_root / "odd")).collect()
    ids = {r.vec_id for r in rows}
    assert len(rows) == 32 * len(ids) and {r.n for r in rows} == {len(ids)}
    assert max(r.identity_error for r in rows) < 1e-9
    z = np.zeros((len(ids), 32))
    place = {v: i for i, v in enumerate(ids)}
    for r in rows:
        z[place[r.vec_id], r.component - 1] = r.whitened
    assert np.abs(z.T @ z / len(z) - np.eye(32)).max() < 1e-9
