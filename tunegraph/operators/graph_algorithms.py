"""Iterative graph algorithms as DataFrame loops: connected components and PageRank.

Each round is a join of the edge list with the current vertex values and a
grouped aggregation (partial before the shuffle, so a hub vertex does not land in
one task unaggregated). Each round is written to the session's shared folder and
read back, so a lost executor costs at most a round of recomputation. The convergence test is one scalar
per round; no vertex data goes to the Spark driver.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.session import new_work_dir, stored

ARTIST_PREFIX = "a:"
PLAYLIST_PREFIX = "p:"
TRACK_PREFIX = "t:"
# Links that a task tells apart on average.
LINKS_PER_TASK = 1_000_000


def _both_directions(edges: DataFrame) -> DataFrame:
    """Undirected edge list (src, dst) from (u, v) pairs, each direction once."""
    fwd = edges.select(F.col("u").alias("src"), F.col("v").alias("dst"))
    back = edges.select(F.col("v").alias("src"), F.col("u").alias("dst"))
    return fwd.unionByName(back).distinct()


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (low, high) with low < high.

    Large star: each vertex hands its larger neighbours to the least vertex it knows.
    Small star: each vertex hands its smaller neighbours, and itself, to the least of them.
    """
    ends = edges.select(F.col("low").alias("at"), F.col("high").alias("near")).union(
        edges.select(F.col("high").alias("at"), F.col("low").alias("near")))
    least = ends.groupBy("at").agg(F.min("near").alias("least"))
    large = ends.join(least, "at").where("near > at").select(
        F.least("least", "at").alias("low"), F.col("near").alias("high")).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    passed_on = large.join(least, "high").where("low != least").select(
        F.col("least").alias("low"), F.col("low").alias("high"))
    return passed_on.union(least.select("least", "high")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(vertex, label) for every vertex of an undirected edge list; label = least vertex of its component.

    Alternating star steps pull each component together around its least vertex; the number of
    rounds grows with the logarithm of the longest path. The loop ends when a round changes
    nothing. Each round is written to the shared folder and read back, so that plans stay small and
    a lost executor costs one round. Edges with a null end are ignored; a self-loop is a component.
    """
    known = stored(edges.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), "components")
    stars, state = known.where("low != high"), None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state, stars = now, stored(_star_round(stars), "components")
    members = stars.select(F.col("high").alias("vertex"), F.col("low").alias("label"))
    centres = known.select(F.col("low").alias("vertex")).distinct().join(members, "vertex", "left_anti")
    return members.union(centres.select("vertex", F.col("vertex").alias("label")))


def artist_playlist_components(artist_playlists: DataFrame) -> DataFrame:
    """Each artist's component in the artist-playlist graph: least artist id and artist count.

    Artist vertices sort before playlist vertices, so a component's least vertex is
    always its least artist.
    """
    edges = artist_playlists.select(
        F.concat(F.lit(ARTIST_PREFIX), "artist_id").alias("u"),
        F.concat(F.lit(PLAYLIST_PREFIX), "playlist_id").alias("v"),
    )
    labels = connected_components(edges, "u", "v")
    artists = labels.filter(F.col("vertex").startswith(ARTIST_PREFIX)).select(
        F.expr(f"substring(vertex, {len(ARTIST_PREFIX) + 1})").alias("artist_id"),
        F.expr(f"substring(label, {len(ARTIST_PREFIX) + 1})").alias("component"),
    )
    sizes = artists.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return artists.join(sizes, "component").select("artist_id", "component", "size")


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 2e-5, check_every: int = 4) -> DataFrame:
    """(vertex, rank) of the undirected graph, uniform teleport over all N vertices.

    r(v) = (1 - d) / N + d * sum over neighbours u of r(u) / deg(u); ranks sum to 1.
    Started from teleport plus the degree share (the fixed point of the walk without teleport on an undirected
    graph), which is already close to the answer. Each round goes further than the plain one by Chebyshev's rule:
    the walk on an undirected graph has real eigenvalues, so the error shrinks by about 0.56 a round instead of 0.85.
    Stops when no vertex's rank moved by more than ``rel_tol`` of itself in a round.

    Vertices are numbered, and the links stay dealt by their start, so a round shuffles ranks and sums only.
    """
    spark = edges.sparkSession
    named = stored(_both_directions(edges), "links")
    deg = stored(named.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("deg"))
                 .withColumn("id", F.monotonically_increasing_id()), "vertices")
    totals = deg.agg(F.count(F.lit(1)).alias("n"), F.sum("deg").alias("ends")).first()
    n, ends = totals["n"], totals["ends"]
    if not n:
        return deg.select("vertex", F.lit(None).cast("double").alias("rank"))
    base = (1.0 - damping) / n
    start = F.lit(base) + F.lit(damping) * F.col("deg") / F.lit(float(ends))
    ranks = stored(deg.select("id", "deg", start.alias("rank"), F.lit(0.0).alias("before")), "ranks")
    links = (named.join(deg.select(F.col("vertex").alias("src"), F.col("id").alias("from")), "src")
             .join(deg.select(F.col("vertex").alias("dst"), F.col("id").alias("to")), "dst").select("from", "to")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "from").persist(StorageLevel.MEMORY_AND_DISK))
    weight = 1.0
    for i in count(1):
        share = links.join(ranks.select(F.col("id").alias("from"), (F.col("rank") / F.col("deg")).alias("s")), "from")
        incoming = share.groupBy(F.col("to").alias("id")).agg(F.sum("s").alias("s"))
        plain = F.lit(base) + F.lit(damping) * F.coalesce("s", F.lit(0.0))
        ranks = stored(ranks.join(incoming, "id", "left").select(
            "id", "deg", (F.lit(weight) * (plain - F.col("before")) + F.col("before")).alias("rank"),
            F.col("rank").alias("before")), "ranks")
        weight = 1 / (1 - damping ** 2 / 2) if i == 1 else 1 / (1 - damping ** 2 * weight / 4)
        if i % check_every == 0 and ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0] < rel_tol:
            break
    links.unpersist()
    return deg.join(ranks, "id").select("vertex", "rank")


def track_rank(added_to: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every track on the undirected track-playlist graph."""
    edges = added_to.select(
        F.concat(F.lit(TRACK_PREFIX), "track_id").alias("u"),
        F.concat(F.lit(PLAYLIST_PREFIX), "playlist_id").alias("v"),
    )
    ranks = pagerank(edges, damping=damping)
    return ranks.filter(F.col("vertex").startswith(TRACK_PREFIX)).select(
        F.expr(f"substring(vertex, {len(TRACK_PREFIX) + 1})").alias("track_id"), "rank")


def artist_paths(links: DataFrame, start: str | None = None) -> DataFrame:
    """(artist_id, steps, previous) for every artist that a chain of links (artist_a, artist_b) joins to ``start``.

    By default ``start`` is the artist with the most links, ties by the smaller id. steps: links on a shortest chain;
    previous: the artist before on such a chain, the smallest id if there are several, null for ``start``.

    Artists are found step by step. The next ones border on the last ones only, so each step looks at the links of
    those and at the two steps before, not at all artists found so far. Links can be far more than artists: tasks
    that tell them apart follow their number, and a step keeps one number per artist and task, not the links it looks at.
    """
    spark = links.sparkSession
    found = stored(links.select("artist_a", "artist_b"), "artist-pairs")
    ends = F.sort_array(F.array("artist_a", "artist_b"))
    once = found.select(ends[0].alias("low"), ends[1].alias("high")).repartition(
        1 + found.count() // LINKS_PER_TASK, "low", "high").distinct()
    directions = F.array(*[F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in (("low", "high"), ("high", "low"))])
    both = stored(once.select(F.inline(F.array_distinct(directions))), "artist-links")
    if start is None:
        most = both.groupBy("src").count().orderBy(F.desc("count"), "src").first()
        start = most["src"] if most else None
    schema = "artist_id string, steps int, previous string, place long"
    first = both.where(F.col("src") == F.lit(start)).select("src", F.lit(0), F.lit(None).cast("string")).limit(1)
    folder = new_work_dir(spark, "artist-paths")
    before, last = spark.createDataFrame([], schema), first.toDF("artist_id", "steps", "previous")
    for step in count(1):
        # Places follow the ids, so the least place stands for the least id.
        last.orderBy("artist_id").withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/{step}")
        last = spark.read.schema(schema).parquet(f"{folder}/{step}")
        if last.isEmpty():
            return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder).drop("place")
        known = before.union(last).select("artist_id")
        near = both.join(last.select(F.col("artist_id").alias("src"), "place"), "src").groupBy(
            F.col("dst").alias("artist_id")).agg(F.min("place").alias("place")).join(known, "artist_id", "left_anti")
        before, last = last, near.join(last.select("place", F.col("artist_id").alias("previous")), "place").select(
            "artist_id", F.lit(step).alias("steps"), "previous")
