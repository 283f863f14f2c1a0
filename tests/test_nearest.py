import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tablework.operators.nearest import _nearest, nearest_rows
from tablework.plans import stats
from tests.oracle import assert_same_rows


def by_hand(rows, k):
    good = [(i, x) for i, *x in rows if all(v is not None and math.isfinite(v) for v in x)]
    ids, points = np.array([i for i, _ in good]), np.array([x for _, x in good], float)
    found = set()
    for i, x in good:
        distance = np.round(np.sqrt(((points - x) ** 2).sum(axis=1)), 6)
        order = [n for n in np.lexsort((ids, distance)) if ids[n] != i][:k]
        found |= {(i, rank, int(ids[n]), float(distance[n])) for rank, n in enumerate(order, 1)}
    return found


@pytest.mark.parametrize("kind", ["spread", "grid with ties", "copies", "few"])
def test_nearest_rows_equal_all_pairs(spark, kind):
    rng = random.Random(2)
    value = {"spread": lambda: rng.gauss(0, 1) ** 3, "grid with ties": lambda: float(rng.randint(0, 5)),
             "copies": lambda: float(rng.random() < 0.05), "few": lambda: 1.5}[kind]
    rows = [(n, value(), value()) for n in range(3 if kind == "few" else 500)]
    rows += [(1000, None, 1.0), (1001, math.nan, 1.0), (1002, math.inf, 1.0), (1003, -0.0, 0.0), (1004, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double").repartition(3)
    found = [tuple(r) for r in nearest_rows(df, "id", ["a", "b"], k=4, cell_rows=20).collect()]
    assert set(found) == by_hand(rows, 4) and len(found) == len(set(found))
    assert nearest_rows(df.limit(0), "id", ["a", "b"]).count() == 0


def test_rows_with_equal_ids_each_get_the_others(spark):
    rows = [(1, 0.0), (1, 0.0), (2, 1.0), (3, 3.0)] + [(n, 9.0) for n in (7, 7, 7, 8, 9)]
    found = nearest_rows(spark.createDataFrame(rows, "id long, a double"), "id", ["a"], k=2)
    assert sorted(tuple(r) for r in found.where("id < 9").collect()) == [
        (1, 1, 2, 1.0), (1, 1, 2, 1.0), (2, 1, 1, 1.0), (2, 2, 1, 1.0), (3, 1, 2, 2.0), (3, 2, 1, 3.0), (8, 1, 7, 0.0), (8, 2, 7, 0.0)]


def test_partners_beyond_the_known_ones_are_not_passed_on():
    points = lambda ids, *x: pa.table({"x0": pa.array(x, pa.float64()), "ids": [[n] for n in ids], "uid": ids})
    best = _nearest(points([1, 2], 0.0, 8.0), points([5, 6, 7], 2.0, 4.0, 9.0), 1, 2, np.array([3.0, np.inf]))
    assert [[(b["distance"], b["id"]) for b in found] for found in best.to_pylist()] == [[(2.0, 5)], [(1.0, 7), (4.0, 6)]]


def test_only_rows_of_common_values_are_shuffled_for_the_result(spark):
    df = spark.range(300).selectExpr("id", "double(id % 7) AS a")
    plan = nearest_rows(df, "id", ["a"], k=3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Broadcast" not in plan  # rows and lists of values with many rows


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_nearest_samples_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(stats.nearest_samples_job(spark, base), base, stats.NEAREST_SAMPLES_SQL)
