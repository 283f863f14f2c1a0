import os
import random

import pytest
from pyspark.sql import Observation

from tablework.sources import text_tables


def written(folder, name, data):
    path = os.path.join(folder, name)
    with open(path, "wb") as file:
        file.write(data)
    return path


def test_titles_with_broken_bytes_and_short_lines(spark, scratch_dir):
    # made-up lines: single Latin-1 bytes, cut-off sequences, lone continuation bytes, pipes, short lines
    titles = [b"Caf\xe9 (1995)", "Amélie".encode(), b"\xe2\x82 x \xf0\x9f\x98", b"\x80\xbf\xc0\xaf", b"", b" kept as is ", b"\xed\xa0\x80"]
    lines = [b"%d|%s|0" % (n, t) for n, t in enumerate(titles)] + [b"77", b"", b"x|no number|0", b"78|only two fields"]
    path = written(scratch_dir, "titles", b"\n".join(lines))
    seen = Observation("titles")
    found = {r.movie_id: r.title for r in text_tables.read_item_titles(spark, path, seen).collect()}
    assert found == {n: t.decode("utf-8", "replace") for n, t in enumerate(titles)} | {78: "only two fields"}
    assert seen.get["skipped"] == 3


def test_names_hold_quotes_and_spaces(spark, scratch_dir):
    lines = ['1 "ANT "BIG" MAN"', '2 " two  spaces "', '3 ""', "4", '5 "', '6 "/"', '7 "é"', 'x "no id"', '8 """']
    path = written(scratch_dir, "names", "\n".join(lines).encode())
    assert {r.hero_id: r.name for r in text_tables.read_vertex_names(spark, path).collect()} == {
        1: 'ANT "BIG" MAN', 2: " two  spaces ", 6: "/", 7: "é", 8: '"'}


@pytest.mark.parametrize("most_bytes", ["134217728", "997", "60"])
def test_neighbour_lists_in_splits_of_any_size(spark, scratch_dir, most_bytes):
    rng = random.Random(7)
    lists = [(rng.randint(1, 10**6), [rng.randint(1, 10**9) for _ in range(rng.choice([0, 1, 3, 400]))]) for _ in range(40)]
    for n, end in enumerate(("\n", "\r\n")):
        text = end.join(" ".join(map(str, [src, *dst])) for src, dst in lists[n::2])
        written(scratch_dir, f"lists-{n}", (text + end * n).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", most_bytes)
    try:
        found = [tuple(r) for r in text_tables.read_adjacency(spark, scratch_dir).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(found) == sorted((src, d) for src, dst in lists for d in dst)


def test_a_very_long_list_is_read_by_many_tasks(spark, scratch_dir):
    path = written(scratch_dir, "long", ("5 " + " ".join(map(str, range(1_000_000)))).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        found = text_tables.read_adjacency(spark, path).selectExpr("src", "dst", "spark_partition_id() AS task")
        r = found.selectExpr("count(*) AS n", "count(DISTINCT dst) AS d", "min(src) AS a", "max(src) AS b", "count(DISTINCT task) AS tasks").first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert (r.n, r.d, r.a, r.b) == (1_000_000, 1_000_000, 5, 5) and r.tasks > 4
