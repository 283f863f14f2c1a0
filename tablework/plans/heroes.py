"""Graph jobs over comic heroes and their co-appearance lists: names, edges,
degree rankings, breadth-first hop distances and undamped PageRank.

The graph is a directed multigraph ``edges(src, dst)``: one edge per entry of
a hero's co-appearance lists.  Iterative jobs run as a driver loop of
DataFrame rounds.  Each round joins only the newest frontier (or rank vector)
to the adjacency, which is deduplicated or pre-weighted once and then either
broadcast (when its measured size is under the broadcast threshold) or
stored bucketed by source and cached for the loop, so no round shuffles the
edges.  Round results are
checkpointed to the shared checkpoint folder, which cuts the lineage so plans
stay small and a lost executor recomputes only the rounds since the last
checkpoint.  Loops stop on data (an empty
frontier), never on counters.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tablework.operators.layout import loop_join_side
from tablework.operators.relational import top_k
from tablework.session import checkpointed, shuffle_partitions, work_path
from tablework.sources.tables import read_table
from tablework.sources.text_tables import read_adjacency, read_vertex_names

UNNAMED = "Nobody"


def hero_names(names: DataFrame, max_id: int | None = None) -> DataFrame:
    """One name per hero id: the greatest non-empty name in binary order."""
    kept = names.where(F.col("name").isNotNull() & (F.col("name") != F.lit("")))
    if max_id is not None:
        kept = kept.where(F.col("hero_id") < F.lit(max_id))
    return kept.groupBy("hero_id").agg(F.max("name").alias("name"))


def hero_edges(links: DataFrame) -> DataFrame:
    """One directed edge per list entry; repeats and self-edges kept."""
    return links.select(F.col("hero_id").alias("src"), F.explode("co_heroes").alias("dst"))


def named_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Every edge with the names of both heroes; those without a name are called ``Nobody``."""
    named = hero_names(names)
    for end in ("src", "dst"):
        one = named.select(F.col("hero_id").alias(end), F.col("name").alias(f"{end}_name"))
        edges = edges.join(one, end, "left")
    name = lambda end: F.coalesce(f"{end}_name", F.lit(UNNAMED)).alias(f"{end}_name")
    return edges.select("src", name("src"), "dst", name("dst"))


def load_graph_text(spark: SparkSession, names_path: str, links_path: str) -> DataFrame:
    """The named co-appearance graph from its two raw text files."""
    return named_edges(read_adjacency(spark, links_path), read_vertex_names(spark, names_path))


def write_edges(edges: DataFrame, folder: str) -> DataFrame:
    """Store the edge table for reuse by the graph jobs and return it as read back."""
    edges.write.mode("overwrite").parquet(folder)
    return edges.sparkSession.read.schema(edges.schema).parquet(folder)


def most_popular_heroes(links: DataFrame, names: DataFrame, k: int = 15) -> DataFrame:
    """Named heroes with the longest co-appearance lists in total (out-degree)."""
    out_degree = links.groupBy("hero_id").agg(F.sum(F.size("co_heroes")).cast("long").alias("out_degree"))
    named = out_degree.join(hero_names(names), "hero_id", "inner")
    return top_k(named, [F.desc("out_degree"), F.asc("hero_id")], k).select(
        "rank", "hero_id", "name", "out_degree"
    )


def total_degrees(links: DataFrame) -> DataFrame:
    """In-degree plus out-degree per hero; self-edges count twice, repeats each time.

    The out side is the list length per row (no explode); the in side counts
    list entries with a partial aggregate, so hot targets are combined early.
    """
    out_side = links.select(F.col("hero_id"), F.size("co_heroes").cast("long").alias("d"))
    in_side = hero_edges(links).select(F.col("dst").alias("hero_id"), F.lit(1).cast("long").alias("d"))
    return out_side.unionByName(in_side).groupBy("hero_id").agg(F.sum("d").alias("degree"))


def hero_clustering(links: DataFrame) -> DataFrame:
    """How many pairs of each hero's neighbours are neighbours of each other.

    Every pair of neighbours points to the one with more neighbours.  So no
    hero, however popular, points to more than the square root of twice the
    number of pairs, and a triangle is found once: at the pair that both point
    to a third.
    """
    edges = hero_edges(links).where("src <> dst")
    pairs = checkpointed(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degrees = checkpointed(
        pairs.select(F.explode(F.array("a", "b")).alias("hero_id")).groupBy("hero_id").agg(F.count(F.lit(1)).alias("n")))
    ranked = pairs
    for end in ("a", "b"):
        ranked = ranked.join(degrees.select(F.col("hero_id").alias(end), F.struct("n", "hero_id").alias(f"rank_{end}")), end)
    pointed = checkpointed(ranked.select(
        F.least("rank_a", "rank_b")["hero_id"].alias("low"), F.greatest("rank_a", "rank_b")["hero_id"].alias("high")))
    ahead = pointed.groupBy("low").agg(F.collect_list("high").alias("ahead"))
    corners = pointed.join(ahead, "low").join(
        ahead.select(F.col("low").alias("high"), F.col("ahead").alias("further")), "high",
    ).select("low", "high", F.explode(F.array_intersect("ahead", "further")).alias("third"))
    triangles = corners.select(F.explode(F.array("low", "high", "third")).alias("hero_id")).groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("triangles"))
    found = F.coalesce("triangles", F.lit(0)).cast("long")
    return degrees.join(triangles, "hero_id", "left").select(
        "hero_id", F.col("n").alias("neighbours"), found.alias("triangles"),
        F.when(F.col("n") > 1, found / (F.col("n").cast("double") * (F.col("n") - 1) / 2)).alias("clustering"))


def top_connected_heroes(links: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    named = total_degrees(links).join(hero_names(names), "hero_id", "inner")
    return top_k(named, [F.desc("degree"), F.asc("hero_id")], k).select("rank", "hero_id", "name", "degree")


def adjacency(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Distinct (src, dst) pairs materialised for the rounds, and whether they may be broadcast."""
    return loop_join_side(edges.select("src", "dst").distinct(), "src", "hero-adjacency", row_bytes=16)


def bfs_hops(edges: DataFrame, root: int, max_hops: int = 10, target: int | None = None) -> DataFrame:
    """Shortest directed hop count from ``root`` to every vertex it reaches in ``max_hops``.

    Returns ``(hero_id, hops)``; the root has 0.  With ``target`` the loop
    also stops as soon as the target is reached.
    """
    spark = edges.sparkSession
    schema = StructType([StructField("hero_id", LongType()), StructField("hops", IntegerType())])
    visited = spark.createDataFrame([(int(root), 0)], schema)
    if target is not None and int(target) == int(root):
        return visited
    adj, small = adjacency(edges)
    side = F.broadcast(adj) if small else adj
    frontier = visited.select("hero_id")
    for hop in range(1, max_hops + 1):
        reached = (
            frontier.join(side, frontier["hero_id"] == side["src"])
            .select(F.col("dst").alias("hero_id"))
            .distinct()
            .join(visited, "hero_id", "left_anti")
        )
        reached = checkpointed(reached)
        if reached.isEmpty():
            break
        visited = checkpointed(visited.unionByName(reached.withColumn("hops", F.lit(hop))))
        if target is not None and not reached.where(F.col("hero_id") == F.lit(int(target))).isEmpty():
            break
        frontier = reached
    adj.unpersist()
    return visited


def degrees_of_separation(links: DataFrame, start: int = 1, target: int = 1000, max_hops: int = 10) -> DataFrame:
    """Fewest directed hops from ``start`` to ``target``, NULL beyond ``max_hops``."""
    spark = links.sparkSession
    hops = bfs_hops(hero_edges(links), start, max_hops, target)
    found = hops.where(F.col("hero_id") == F.lit(int(target))).select("hops")
    base = spark.createDataFrame(
        [(int(start), int(target))],
        StructType([StructField("start", LongType()), StructField("target", LongType())]),
    )
    return base.join(F.broadcast(found), how="left").select("start", "target", F.col("hops").cast("int"))


def hop_distances(links: DataFrame, names: DataFrame, root: int = 1, max_hops: int = 10) -> DataFrame:
    """Every vertex (named or on an edge) with its name or 'Nobody' and its hop distance."""
    edges = hero_edges(links)
    named = hero_names(names)
    vertices = (
        named.select("hero_id")
        .unionByName(edges.select(F.col("src").alias("hero_id")))
        .unionByName(edges.select(F.col("dst").alias("hero_id")))
        .distinct()
    )
    hops = bfs_hops(edges, root, max_hops)
    return (
        vertices.join(named, "hero_id", "left")
        .join(hops, "hero_id", "left")
        .select("hero_id", F.coalesce("name", F.lit(UNNAMED)).alias("name"), "hops")
    )


def page_rank(links: DataFrame, rounds: int = 101, checkpoint_every: int = 5, part_links: int = 8_000_000) -> DataFrame:
    """Undamped PageRank with the plain round rule.

    Pages are the distinct ``hero_id`` of ``links``; a page's links are all
    its lists concatenated.  Each round every ranked page with L > 0 links
    sends rank / L along each link, and a vertex's new rank is what it
    receives.  Vertices receiving nothing drop out; rank held by a vertex
    without links is lost in the next round.

    Repeated links are folded into one weighted edge ``(src, dst, m / L)``,
    materialised once (broadcast when measured small, else bucketed by
    ``src``), so each round shuffles only the rank vector and the per-target
    partial sums, never the edges.

    Every partition of edges sends a partial sum to nearly every vertex, so
    there are no more partitions than keep all cores busy or than ``part_links``
    links each call for.
    """
    spark = links.sparkSession
    n_links = links.agg(F.sum(F.size("co_heroes"))).first()[0] or 0
    with shuffle_partitions(spark, max(spark.sparkContext.defaultParallelism, ceil(n_links / part_links))):
        return _rank_rounds(links, rounds, checkpoint_every)


def _rank_rounds(links: DataFrame, rounds: int, checkpoint_every: int) -> DataFrame:
    spark = links.sparkSession
    edges = hero_edges(links)
    out_links = links.groupBy("hero_id").agg(F.sum(F.size("co_heroes")).alias("L"))
    weights, small = loop_join_side(
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("m"))
        .join(out_links.withColumnRenamed("hero_id", "src"), "src")
        .select("src", "dst", (F.col("m") / F.col("L")).alias("w")),
        "src",
        "rank-weights",
        row_bytes=24,
    )
    side = F.broadcast(weights) if small else weights
    pages = out_links.select("hero_id")
    n_pages = pages.count()
    if n_pages == 0:
        weights.unpersist()
        return spark.createDataFrame([], StructType([StructField("hero_id", LongType()), StructField("rank", DoubleType())]))
    ranks = checkpointed(pages.select("hero_id", F.lit(1.0 / n_pages).alias("rank")))
    for i in range(1, rounds + 1):
        ranks = (
            ranks.join(side, ranks["hero_id"] == side["src"])
            .groupBy(F.col("dst").alias("hero_id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("rank"))
        )
        if i % checkpoint_every == 0 or i == rounds:
            ranks = checkpointed(ranks)
    weights.unpersist()
    return ranks


def read_hero_names_job(spark: SparkSession, base_dir: str, max_id: int | None = None) -> DataFrame:
    return hero_names(read_table(spark, base_dir, "hero_names"), max_id)


def read_hero_edges_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return write_edges(hero_edges(read_table(spark, base_dir, "hero_links")), out_dir or work_path(spark, "hero-edges"))


def most_popular_hero_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_popular_heroes(read_table(spark, base_dir, "hero_links"), read_table(spark, base_dir, "hero_names"))


def hero_clustering_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return hero_clustering(read_table(spark, base_dir, "hero_links"))


def top_connected_heroes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_connected_heroes(read_table(spark, base_dir, "hero_links"), read_table(spark, base_dir, "hero_names"))


def degrees_of_separation_job(spark: SparkSession, base_dir: str, start: int = 1, target: int = 1000) -> DataFrame:
    return degrees_of_separation(read_table(spark, base_dir, "hero_links"), start, target)


def hop_distances_job(spark: SparkSession, base_dir: str, root: int = 1) -> DataFrame:
    return hop_distances(read_table(spark, base_dir, "hero_links"), read_table(spark, base_dir, "hero_names"), root)


def page_rank_job(spark: SparkSession, base_dir: str, rounds: int = 101) -> DataFrame:
    return page_rank(read_table(spark, base_dir, "hero_links"), rounds)


HERO_NAMES_SQL = """
SELECT hero_id, max(name COLLATE "binary") AS name FROM hero_names
WHERE name IS NOT NULL AND name <> '' GROUP BY hero_id
"""

HERO_EDGES_SQL = """
SELECT hero_id AS src, unnest(co_heroes) AS dst FROM hero_links
"""

_NAMES = "(SELECT hero_id, max(name) AS name FROM hero_names WHERE name IS NOT NULL AND name <> '' GROUP BY hero_id)"

MOST_POPULAR_HERO_SQL = f"""
WITH d AS (SELECT hero_id, CAST(sum(len(co_heroes)) AS BIGINT) AS out_degree FROM hero_links GROUP BY hero_id),
     r AS (SELECT d.hero_id, n.name, d.out_degree FROM d JOIN {_NAMES} n USING (hero_id))
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, hero_id) AS INTEGER) AS rank, hero_id, name, out_degree
FROM r ORDER BY out_degree DESC, hero_id LIMIT 15
"""

TOP_CONNECTED_HEROES_SQL = f"""
WITH e AS (SELECT hero_id AS src, unnest(co_heroes) AS dst FROM hero_links),
     d AS (SELECT v AS hero_id, CAST(count(*) AS BIGINT) AS degree FROM (SELECT src AS v FROM e UNION ALL SELECT dst FROM e) GROUP BY v),
     r AS (SELECT d.hero_id, n.name, d.degree FROM d JOIN {_NAMES} n USING (hero_id))
SELECT CAST(row_number() OVER (ORDER BY degree DESC, hero_id) AS INTEGER) AS rank, hero_id, name, degree
FROM r ORDER BY degree DESC, hero_id LIMIT 10
"""

_BFS = """
WITH RECURSIVE e AS (SELECT DISTINCT hero_id AS src, unnest(co_heroes) AS dst FROM hero_links),
  walk(v, d) AS (SELECT CAST({root} AS BIGINT), 0
                 UNION SELECT e.dst, walk.d + 1 FROM walk JOIN e ON e.src = walk.v WHERE walk.d < 10),
  best AS (SELECT v, CAST(min(d) AS INTEGER) AS hops FROM walk GROUP BY v)
"""

DEGREES_OF_SEPARATION_SQL = _BFS.format(root=1) + """
SELECT CAST(1 AS BIGINT) AS start, CAST(1000 AS BIGINT) AS target, (SELECT hops FROM best WHERE v = 1000) AS hops
"""

HOP_DISTANCES_SQL = _BFS.format(root=1) + f""",
  verts AS (SELECT hero_id FROM hero_names WHERE name IS NOT NULL AND name <> ''
            UNION SELECT src FROM e UNION SELECT dst FROM e)
SELECT verts.hero_id, coalesce(n.name, 'Nobody') AS name, best.hops
FROM verts LEFT JOIN {_NAMES} n USING (hero_id) LEFT JOIN best ON best.v = verts.hero_id
"""

PAGE_RANK_SQL = """
WITH RECURSIVE
  l AS (SELECT hero_id, sum(len(co_heroes)) AS L FROM hero_links GROUP BY hero_id),
  e AS (SELECT hero_id AS src, unnest(co_heroes) AS dst FROM hero_links),
  w AS (SELECT e.src, e.dst, count(*) / any_value(l.L) AS w FROM e JOIN l ON l.hero_id = e.src GROUP BY e.src, e.dst),
  pr(i, v, rank) AS (
    SELECT 0, hero_id, 1.0 / (SELECT count(*) FROM l) FROM l
    UNION ALL
    SELECT any_value(pr.i) + 1, w.dst, sum(pr.rank * w.w) FROM pr JOIN w ON w.src = pr.v
    WHERE pr.i < 101 GROUP BY w.dst)
SELECT v AS hero_id, rank FROM pr WHERE i = 101
"""

HERO_CLUSTERING_SQL = """
WITH e AS (SELECT hero_id AS s, unnest(co_heroes) AS d FROM hero_links),
     p AS (SELECT DISTINCT least(s, d) AS a, greatest(s, d) AS b FROM e WHERE s <> d),
     n AS (SELECT a AS x, b AS y FROM p UNION ALL SELECT b, a FROM p),
     c AS (SELECT x, count(*) AS k FROM n GROUP BY x),
     t AS (SELECT n.x, count(*) AS k FROM n JOIN n AS m ON n.x = m.x AND n.y < m.y JOIN p ON p.a = n.y AND p.b = m.y GROUP BY n.x)
SELECT c.x AS hero_id, c.k AS neighbours, coalesce(t.k, 0) AS triangles,
       CASE WHEN c.k > 1 THEN coalesce(t.k, 0) / (c.k::DOUBLE * (c.k - 1) / 2) END AS clustering
FROM c LEFT JOIN t ON c.x = t.x
"""
