"""Nearest vectors against products with every vector. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.llm import nearest
from tests.conftest import spark

SCHEMA = "vec_id long, embedding array<float>, query string, vector string"


def exact(vectors: dict[int, list[float]], query: int, limit: int) -> list[tuple]:
    scores = sorted((-float(np.dot(v, vectors[query])), one) for one, v in vectors.items() if one != query)
    return [(one, -score) for score, one in scores[:limit]]


def answers(rows) -> dict[int, list[tuple]]:
    found = {}
    for row in rows.orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(found[row["query_id"]])
    return found


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_recall(spark, monkeypatch, spread):
    """Clusters of different size and length, clear or hardly so, with many groups of leaves."""
    monkeypatch.setattr(nearest, "LEAF_ROWS", 32)
    monkeypatch.setattr(nearest, "GROUP_NUMBERS", 16 * 300)
    monkeypatch.setattr(nearest, "FITTED_NUMBERS", 16 * 1500)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16)) * rng.uniform(1, 3, (30, 1))
    values = (centres[rng.integers(0, 30, 4000)] + spread * rng.normal(size=(4000, 16)) / 4).astype(np.float32)
    values[1000:2500] = values[7]  # many copies of one vector
    vectors = dict(enumerate(values.astype(float)))
    rows = spark.createDataFrame([(i, v.tolist(), "x", "y") for i, v in vectors.items()], SCHEMA)
    found = answers(nearest.nearest(rows, F.col("vec_id") % 20 == 0, 20))
    assert set(found) == set(range(0, 4000, 20))
    true = {query: exact(vectors, query, 20) for query in found}
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 20 for q in found]) >= 0.9
    assert all(score == pytest.approx(np.dot(vectors[i], vectors[q]), abs=1e-9) for q in found for i, score in found[q])
    assert [i for i, _ in found[1000]] == [i for i, _ in true[1000]]


def test_odd_vectors(spark):
    whole = {0: [1.0, 0.0], 20: [1.0, 0.0], 3: [0.0, 2.0], 4: [1.0], 5: [-3.0, 0.5], 7: [1.0, 0.0]}
    odd = {40: None, 41: [0.0, 0.0], 60: [float("nan"), 1.0], 61: [float("inf"), 1.0], 80: [None, 1.0], 81: []}
    rows = spark.createDataFrame([(i, v, "x", None) for i, v in (whole | odd).items()], SCHEMA)
    found = answers(nearest.nearest(rows, F.col("vec_id") % 20 == 0, 4))
    padded = {i: v + [0.0] * (2 - len(v)) for i, v in whole.items()}
    assert found == {query: exact(padded, query, 4) for query in (0, 20)}
    assert answers(nearest.nearest(rows, F.col("vec_id") == 0, 20)) == {0: exact(padded, 0, 20)}
    assert nearest.nearest(rows.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0
    assert nearest.nearest(rows.limit(0), F.col("vec_id") == 0).count() == 0
