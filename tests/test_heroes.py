import pytest

from tablework.plans import heroes as h
from tests.oracle import assert_same_rows

CASES = [
    (h.read_hero_names_job, h.HERO_NAMES_SQL, False),
    (h.read_hero_edges_job, h.HERO_EDGES_SQL, False),
    (h.most_popular_hero_job, h.MOST_POPULAR_HERO_SQL, True),
    (h.top_connected_heroes_job, h.TOP_CONNECTED_HEROES_SQL, True),
    (h.degrees_of_separation_job, h.DEGREES_OF_SEPARATION_SQL, False),
    (h.hop_distances_job, h.HOP_DISTANCES_SQL, False),
    (h.page_rank_job, h.PAGE_RANK_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql, ordered=ordered)


def _links(spark, rows):
    return spark.createDataFrame(rows, "hero_id long, co_heroes array<long>")


def test_page_rank_two_rounds_known_answer(spark):
    # A=1, B=2, C=3, D=4: A->B,C; B->D; C->A,B,D; D->C
    links = _links(spark, [(1, [2, 3]), (2, [4]), (3, [1, 2, 4]), (4, [3])])
    got = {r.hero_id: r.rank for r in h.page_rank(links, rounds=2).collect()}
    expected = {1: 1 / 8, 2: 1 / 6, 3: 3 / 8, 4: 1 / 3}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-12


def test_page_rank_drops_unreached_and_loses_dead_end_rank(spark):
    # 1 -> 2 (2 has no links), 3 -> 1; 3 receives nothing.
    links = _links(spark, [(1, [2]), (3, [1]), (2, [])])
    one = {r.hero_id: r.rank for r in h.page_rank(links, rounds=1).collect()}
    assert one == {2: pytest.approx(1 / 3), 1: pytest.approx(1 / 3)}
    two = {r.hero_id: r.rank for r in h.page_rank(links, rounds=2).collect()}
    assert two == {2: pytest.approx(1 / 3)}


def test_bfs_matches_between_target_search_and_all_distances(spark, sf001):
    links = spark.read.parquet(f"{sf001}/hero_links.parquet")
    names = spark.read.parquet(f"{sf001}/hero_names.parquet")
    dist = {r.hero_id: r.hops for r in h.hop_distances(links, names, 1).collect()}
    for target in [14, 1000, 2, 1]:
        got = h.degrees_of_separation(links, 1, target).first().hops
        assert got == dist.get(target)


def test_bfs_directed_and_bounded(spark):
    # chain 1 -> 2 -> ... -> 13, plus a back edge 5 -> 1
    rows = [(i, [i + 1]) for i in range(1, 13)] + [(5, [1])]
    links = _links(spark, rows)
    assert h.degrees_of_separation(links, 1, 11).first().hops == 10
    assert h.degrees_of_separation(links, 1, 12).first().hops is None
    assert h.degrees_of_separation(links, 3, 2).first().hops == 4
    assert h.degrees_of_separation(links, 7, 7).first().hops == 0


def test_degrees_count_repeats_and_self_edges(spark):
    links = _links(spark, [(1, [1, 2, 2]), (1, []), (2, [])])
    names = spark.createDataFrame([(1, "A"), (2, "B")], "hero_id long, name string")
    got = {r.hero_id: r.degree for r in h.top_connected_heroes(links, names).collect()}
    assert got == {1: 4, 2: 2}
    out = {r.hero_id: r.out_degree for r in h.most_popular_heroes(links, names).collect()}
    assert out == {1: 3, 2: 0}


def test_loops_agree_when_edges_are_not_broadcast(spark, sf001):
    links = spark.read.parquet(f"{sf001}/hero_links.parquet")
    names = spark.read.parquet(f"{sf001}/hero_names.parquet")
    ranks = {r.hero_id: r.rank for r in h.page_rank(links, 5).collect()}
    hops = {r.hero_id: r.hops for r in h.hop_distances(links, names, 1).collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        ranks_b = {r.hero_id: r.rank for r in h.page_rank(links, 5).collect()}
        hops_b = {r.hero_id: r.hops for r in h.hop_distances(links, names, 1).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert hops == hops_b
    assert ranks.keys() == ranks_b.keys()
    assert all(abs(ranks[k] - ranks_b[k]) < 1e-15 for k in ranks)


def test_page_rank_keeps_few_partitions_of_edges(spark):
    before = {t.name for t in spark.catalog.listTables()}
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        ranks = h.page_rank(_links(spark, [(1, [2, 3]), (2, [1]), (3, [1])]), rounds=1).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r.hero_id: r.rank for r in ranks} == pytest.approx({1: 2 / 3, 2: 1 / 6, 3: 1 / 6})
    table, = {t.name for t in spark.catalog.listTables()} - before
    buckets = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}["Num Buckets"]
    assert int(buckets) == spark.sparkContext.defaultParallelism
