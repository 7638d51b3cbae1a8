"""Connected components of large graphs with DataFrames.

Components are found with the alternating Large-Star / Small-Star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
each round is two aggregations and two joins over the edge list, and the
number of rounds grows with the logarithm of the component size, so chains of
any length converge. Every round is written as a table in the session's
checkpoint folder, which cuts the lineage and lets a lost executor recompute
only the current round; the round before it is then deleted.

Rows that share a key are linked as a star on the key's smallest member, never
by emitting every pair within the group, so a key shared by a huge number of
rows adds one edge per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.session import drop_own_table, materialize, write_table


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return _undirected(edges).groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame, low: DataFrame) -> DataFrame:
    both = _undirected(edges)
    # Duplicate edges are removed by the small-star step that always follows.
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        F.col("u") != F.col("v")
    )
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centre).where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge (a, b) points at a root b and every node has one edge.

    One aggregation over both ends of every edge: a node breaks the condition
    when it starts two edges, or starts one and is also pointed at.
    """
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("starts"), F.lit(False).alias("target")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("starts"), F.lit(True).alias("target"))
    )
    per_node = ends.groupBy("node").agg(F.sum("starts").alias("starts"), F.max("target").alias("target"))
    broken = per_node.where((F.col("starts") > 1) | ((F.col("starts") == 1) & F.col("target")))
    return broken.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b).

    Node names are replaced by 64-bit ids once, so the rounds shuffle pairs of
    numbers; ``component`` is the id of the smallest node of the component, in
    that numbering.
    """
    names = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    ids = materialize(names.withColumn("id", F.monotonically_increasing_id()), "cc_nodes")
    numbered = (
        edges.join(ids.select(F.col("node").alias("a"), F.col("id").alias("ia")), "a")
        .join(ids.select(F.col("node").alias("b"), F.col("id").alias("ib")), "b")
        .select(F.greatest("ia", "ib").alias("a"), F.least("ia", "ib").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    spark = edges.sparkSession
    path = write_table(numbered, "cc_round")
    current = spark.read.parquet(path)
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        # Written first, so that the join reads both sides from shuffles and Spark can split a hub.
        low = write_table(_least_neighbours(current), "cc_least")
        following = write_table(_small_star(_large_star(current, spark.read.parquet(low))), "cc_round")
        for used in (path, low):
            drop_own_table(spark, used)
        path, current = following, spark.read.parquet(following)
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("a").alias("id"), F.col("b").alias("root"))
    labelled = ids.join(roots, "id", "left")
    return labelled.select("node", F.coalesce("root", "id").alias("component"))


def through_shared_keys(members: DataFrame) -> DataFrame:
    """Edges (a, b) linking members that share a key, from (member, key) pairs.

    Every key becomes a star on its smallest member: one aggregation per key
    and one join, never all pairs within a key. Members that share a key end up
    in one component, and the key nodes themselves drop out of the graph.
    """
    pairs = members.where(F.col("member").isNotNull() & F.col("key").isNotNull()).distinct()
    pairs = materialize(pairs, "cc_pairs")
    centre = materialize(pairs.groupBy("key").agg(F.min("member").alias("centre")), "cc_centres")
    edges = pairs.join(centre, "key").where(F.col("member") != F.col("centre"))
    return materialize(edges.select(F.col("member").alias("a"), F.col("centre").alias("b")), "cc_edges")


def _digest(value: Column) -> Column:
    """16 bytes that stand for a text or a struct of any size; NULL stays NULL."""
    return F.when(value.isNotNull(), F.unhex(F.md5(F.to_json(F.struct(value.alias("v"))))))


def clusters_of(members: DataFrame) -> DataFrame:
    """(member, cluster, cluster_size) for members in clusters of two or more.

    ``cluster`` is the smallest member of the cluster, by code point. Members and keys
    stand as digests until the clusters are known, so that their texts are shuffled only then.
    """
    node = _digest(F.col("member")).alias("node")
    linked = connected_components(through_shared_keys(members.select(node.alias("member"), _digest(F.col("key")).alias("key"))))
    names = members.where(F.col("member").isNotNull()).groupBy(node).agg(F.min("member").alias("name"))
    comp = materialize(linked.join(names, "node").select(F.col("name").alias("node"), "component"), "cc_members")
    sizes = comp.groupBy("component").agg(F.min("node").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("member"), "cluster", "cluster_size")


def artist_rename_clusters(file_artists: DataFrame) -> DataFrame:
    """Artist names linked through files that carried one name and later another, transitively.

    ``file_artists`` holds (filename, artist) pairs. Returns one row per name in a
    cluster of two or more: artist, cluster (smallest name by code point) and
    cluster_size.
    """
    members = file_artists.select(F.col("artist").alias("member"), F.col("filename").alias("key"))
    return clusters_of(members).select(F.col("member").alias("artist"), "cluster", "cluster_size")


def duplicate_file_clusters(rows: DataFrame) -> DataFrame:
    """Files that are probably the same song, linked through shared tags transitively.

    Files are linked when rows of each share a non-NULL (artist, title), or a
    non-NULL (artist, album, track) with track from 1 to 1000. Returns one row
    per filename in a cluster of two or more: filename, cluster (smallest
    filename) and cluster_size.
    """
    by_title = rows.where(F.col("artist").isNotNull() & F.col("title").isNotNull()).select(
        F.col("filename").alias("member"), F.struct(F.lit(1).alias("kind"), "artist", "title", F.lit(None).cast("string").alias("album"), F.lit(None).cast("int").alias("track")).alias("key")
    )
    by_track = rows.where(
        F.col("artist").isNotNull() & F.col("album").isNotNull() & F.col("track").between(1, 1000)
    ).select(F.col("filename").alias("member"), F.struct(F.lit(2).alias("kind"), "artist", F.lit(None).cast("string").alias("title"), "album", "track").alias("key"))
    members = by_title.unionByName(by_track)
    return clusters_of(members).select(F.col("member").alias("filename"), "cluster", "cluster_size")
