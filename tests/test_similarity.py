import random

import pytest

from tablework.functions.similarity import register_text_similarity, similarity
from tablework.plans import movies


@pytest.mark.parametrize("a,b,expected", [
    ("martha", "marhta", 0.944444), ("Dixon ", "dicksonx", 0.766667), ("", "", 0.0), ("a", "b", 0.0), ("a", "A", 1.0), ("é", "é ", 1.0),
])
def test_known_values(a, b, expected):
    assert similarity(a, b) == expected


def by_definition(a, b):
    reach = max(0, max(len(a), len(b)) // 2 - 1)
    free, pairs = set(range(len(b))), []
    for i, c in enumerate(a):
        for j in range(len(b)):
            if j in free and b[j] == c and abs(i - j) <= reach:
                free.remove(j)
                pairs.append((i, j))
                break
    m = len(pairs)
    moved = sum(a[i] != b[j] for (i, _), j in zip(pairs, sorted(j for _, j in pairs))) // 2
    return round((m / len(a) + m / len(b) + (m - moved) / m) / 3, 6) if m else 0.0


def test_random_texts_agree_with_the_definition():
    rng = random.Random(1)
    for _ in range(5000):
        a, b = ("".join(rng.choices("abcé", k=rng.randint(0, 12))) for _ in range(2))
        assert similarity(a, b) == by_definition(a, b), (a, b)


def test_nulls_and_sql(spark):
    name = register_text_similarity(spark)
    rows = spark.sql(f"SELECT {name}(a, b) AS s FROM VALUES ('ab', 'AB'), (NULL, 'x'), ('x', NULL) AS t(a, b)").collect()
    assert [r.s for r in rows] == [1.0, None, None]


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_search_finds_the_best_titles(spark, request, which):
    base = request.getfixturevalue(which)
    titles = {r.movie_id: r.title for r in movies.read_movie_titles_job(spark, base).collect()}
    best = sorted((-similarity("silnt harbour", t), i, t) for i, t in titles.items())[:10]
    found = movies.title_search_job(spark, base).collect()
    assert [(r.rank, r.movie_id, r.title, r.similarity) for r in found] == [(n, i, t, -s) for n, (s, i, t) in enumerate(best, 1)]
