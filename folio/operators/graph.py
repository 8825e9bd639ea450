"""The co-authorship graph: connected communities and weighted PageRank.

Both algorithms iterate DataFrame joins and aggregations. Each round's result
is checkpointed to the shared checkpoint folder (a reliable checkpoint), which
cuts the lineage so plans stay small and a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.arrays import author_keys
from folio.operators.reports import coauthor_pairs
from folio.session import ensure_checkpoint_dir


HOT_SHARE = 1000


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _join_nodes(edges: DataFrame, nodes: DataFrame, n_edges: int) -> DataFrame:
    """Join edges to the row of their node ``u``, without sending a hub's edges to one task.

    ``nodes`` has one row per ``u`` with its number of edges, ``degree``. Nodes that hold more
    than a thousandth of all edges, at most 2,000 of them, are broadcast; the others' edges
    meet their node in a shuffle.
    """
    hubs = F.broadcast(nodes.where(F.col("degree") * HOT_SHARE > n_edges))
    others = nodes.where(F.col("degree") * HOT_SHARE <= n_edges)
    return edges.join(hubs, "u").unionByName(edges.join(hubs.select("u"), "u", "left_anti").join(others, "u"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's
    closed neighbourhood."""
    directed = _both_ways(edges)
    m = directed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("degree"))
    return (
        _join_nodes(directed.where(F.col("v") > F.col("u")), m, n_edges)
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    directed = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = directed.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("degree"))
    linked = _join_nodes(directed, m, n_edges)
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        m.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _edge_fingerprint(edges: DataFrame) -> tuple:
    """Order-insensitive fingerprint of a distinct edge set (count and two hash
    sums): one partially aggregated pass, no shuffle of the edges themselves."""
    row = edges.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")),
        F.sum(F.xxhash64(F.lit("cc"), "u", "v").cast("decimal(38,0)")),
    ).first()
    return tuple(row)


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``v`` and ``component``, the smallest vertex of its component, for every vertex with a link.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) turn each component into a star
    around its smallest vertex in O(log^2 n) rounds. Every step is a grouped
    minimum (combined map-side) and a join on the vertex in which the edges of
    hubs stay where they are. A round that leaves the edge set unchanged (same
    fingerprint) ends the loop. ``edges`` has ``u``, ``v``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    before = _edge_fingerprint(current)
    for _ in range(max_rounds):
        if not before[0]:
            break
        larger = _large_star(current, before[0]).checkpoint()
        current = _small_star(larger, before[0]).checkpoint()
        after = _edge_fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
    stars = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return stars.withColumnRenamed("u", "v")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every vertex (column ``v``) with the smallest vertex of its component; a vertex
    without a link is its own component."""
    return (
        vertices.select("v")
        .distinct()
        .join(component_labels(edges, max_rounds), "v", "left")
        .select(F.col("v").alias("author"), F.coalesce("component", "v").alias("component"))
    )


def coauthor_components(books: DataFrame) -> DataFrame:
    """Each author key with the smallest key connected to it through shared records.

    To connect a record's authors, a link from the first of them to each is enough.
    """
    keys = author_keys("authors")
    links = books.select(F.array_min(keys).alias("u"), F.explode(keys).alias("v"))
    return connected_components(links, links)


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-4,
    max_iter: int = 300,
    check_every: int = 10,
    checkpoint_every: int = 5,
    rows_per_partition: int = 2_000_000,
) -> DataFrame:
    """PageRank on an undirected weighted graph (``u``, ``v``, ``w``; one row per pair).

    Every vertex has an edge, so no rank leaks and the ranks keep summing to 1.
    Iterates until the largest relative change of any rank over one round falls
    below ``rel_tol``, and raises an error if ``max_iter`` rounds don't suffice; with damping d the remaining relative error is at most
    about d / (1 - d) times that change (5.7x at 0.85), so the default keeps it
    under 1e-3.

    The normalised links are hash-partitioned by source vertex once, into a
    number of partitions sized from the measured link count, and every round's
    ranks are partitioned the same way, so a round is one join without a
    shuffle of the links and a shuffle of contributions that each task has added up. Rounds are
    cached, checkpointed every ``checkpoint_every`` rounds, and tested for
    convergence every ``check_every`` rounds.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    directed = edges.select("u", "v", "w").unionByName(
        edges.select(F.col("v").alias("u"), F.col("u").alias("v"), "w")
    )
    out_weight = directed.groupBy("u").agg(F.sum("w").alias("wsum"))
    links = directed.join(out_weight, "u").select("u", "v", (F.col("w") / F.col("wsum")).alias("p")).checkpoint()
    n_links = links.count()
    parts = max(1, -(-n_links // rows_per_partition))
    links = links.repartition(parts, "u").checkpoint()
    nodes = links.select(F.col("u").alias("v")).distinct().repartition(parts, "v").checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "author string, rank double")
    base = (1.0 - damping) / n
    ranks = nodes.select("v", F.lit(1.0 / n).alias("r"))
    cached = []
    for i in range(1, max_iter + 1):
        contrib = (
            links.join(ranks.select(F.col("v").alias("u"), "r"), "u")
            .select("v", (F.col("r") * F.col("p")).alias("c"))
            .groupBy("v")
            .agg(F.sum("c").alias("s"))
            .repartition(parts, "v")
        )
        new = contrib.select("v", (F.lit(base) + F.lit(damping) * F.col("s")).alias("r"))
        spent = []
        if i % checkpoint_every == 0:
            new = new.checkpoint()
            spent, cached = cached, []
        else:
            new = new.cache()
            cached.append(new)
        if i % check_every == 0:
            change = (
                new.join(ranks.select("v", F.col("r").alias("old")), "v")
                .agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("old")))
                .first()[0]
            )
        ranks = new
        for c in spent:
            c.unpersist()
        if i % check_every == 0 and change is not None and change < rel_tol:
            break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_iter} rounds")
    return ranks.select(F.col("v").alias("author"), F.col("r").alias("rank"))


def coauthor_rank(books: DataFrame) -> DataFrame:
    """PageRank of authors in the co-authorship graph weighted by shared records."""
    pairs = coauthor_pairs(books).select(
        F.col("author_a").alias("u"), F.col("author_b").alias("v"), F.col("book_count").cast("double").alias("w")
    )
    return weighted_pagerank(pairs)


def core_numbers(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """The core number of every vertex (column ``u``) of distinct links ``u``, ``v``.

    It is the largest k for which the vertex is in a group where everyone is linked to at least k
    others. Every vertex starts with its number of links and, round by round, takes the largest
    h of which it has h neighbours with at least h; where nothing changes, these are the core numbers. A
    hub's neighbours are counted by value before they meet, and only changes need another round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = _both_ways(edges).distinct().checkpoint()
    cores = links.groupBy("u").agg(F.count("*").cast("int").alias("core")).checkpoint()
    for _ in range(max_rounds):
        near = links.join(cores.select(F.col("u").alias("v"), F.col("core").alias("near")), "v").groupBy("u", "near").agg(F.count("*").alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("u").orderBy(F.desc("near")))
        bound = near.withColumn("h", F.least("near", at_least)).groupBy("u").agg(F.max("h").cast("int").alias("h"))
        following = cores.join(bound, "u").select("u", F.least("core", "h").alias("core"), (F.col("h") < F.col("core")).alias("changed")).checkpoint()
        cores = following.select("u", "core")
        if not following.where("changed").limit(1).count():
            return cores
    raise RuntimeError(f"core numbers still change after {max_rounds} rounds")


def author_core_numbers(books: DataFrame) -> DataFrame:
    """How tightly each author is knit into the network of authors who wrote together."""
    pairs = coauthor_pairs(books).select(F.col("author_a").alias("u"), F.col("author_b").alias("v"))
    return core_numbers(pairs).select(F.col("u").alias("author"), F.col("core").alias("core_number"))
