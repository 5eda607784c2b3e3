"""Iterative graph algorithms as Spark joins and aggregates.

Both algorithms run distributed rounds of joins and aggregates, checkpoint
their state into the session's shared folder (cutting lineage and surviving
executor loss), and stop on a convergence test whose only driver traffic is
one number per test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.session import shared_dir

def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an undirected graph given as ``(a, b)`` links.

    ``a`` and ``b`` are node ids of one orderable type. Returns one row
    ``(node, component)`` for each node that has a link to another node;
    ``component`` is the smallest id of its component. Links of a node to
    itself and links with a NULL end are ignored, repeated links count once.

    Each round rewires the links in two steps: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Both keep
    the components and pull long chains together, so the rounds grow with the
    logarithm of the longest chain. The loop ends when a round changes
    nothing, whatever number of rounds that takes. The minima combine before
    they are shuffled and every join is a plain one, so adaptive execution can
    split a node that holds a large share of the links.
    """
    shared_dir(links.sparkSession)
    # A link is kept as (hi, lo) with hi > lo.
    e = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), (F.col(a) != F.col(b)).alias("ok"))
        .where("ok")
        .select("hi", "lo")
        .distinct()
        .checkpoint(eager=True)
    )
    before = _state(e)
    while True:
        # Larger neighbours of a node get its smallest neighbour, or the node
        # itself where that is smaller.
        least = e.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("to"))
        e = e.join(least, "lo", "left").select("hi", F.coalesce("to", "lo").alias("lo"))
        # Smaller neighbours of a node get the smallest of them.
        least = e.groupBy("hi").agg(F.min("lo").alias("to"), F.max("lo").alias("most"))
        moving = e.join(least.where(F.col("most") > F.col("to")).select("hi", "to"), "hi").where(F.col("lo") > F.col("to"))
        e = (
            least.select("hi", F.col("to").alias("lo"))
            .unionByName(moving.select(F.col("lo").alias("hi"), F.col("to").alias("lo")))
            .distinct()
            .checkpoint(eager=True)
        )
        now = _state(e)
        if now == before:
            break
        before = now
    members = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return members.unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links: equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first())


def bipartite_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Connected components of a bipartite graph given as ``(node, key)`` edges.

    Nodes on the ``node`` side are linked when they share a key. Each
    component is labelled by its smallest key. A node links its smallest key
    to each of its others, which leaves a graph of keys alone.

    Returns ``(node, label)``.
    """
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    least = e.groupBy("n").agg(F.min("k").alias("k0"))
    links = e.join(least, "n").where(F.col("k") != F.col("k0")).select(F.col("k").alias("a"), F.col("k0").alias("b"))
    found = connected_components(links)
    return (
        least.join(found, F.col("k0") == F.col("node"), "left")
        .select(F.col("n").alias(node), F.coalesce("component", "k0").alias("label"))
    )


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    rounds_per_check: int = 10,
    max_rounds: int = 2000,
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst``, ``w`` (give both
    directions for an undirected graph). A step follows an out-edge with
    probability proportional to its weight; teleport and the mass of nodes
    with no out-edge are spread uniformly over all nodes, and scores sum to 1.

    With uniform teleport and uniform spreading of dangling mass, the
    PageRank vector is proportional to the solution of ``x = d P x + (1-d)/N``
    (P without dangling columns), so each round is two co-partitioned joins
    and one sum per node, with no global aggregate inside the loop; the result is normalized
    once at the end. The state is checkpointed every ``rounds_per_check``
    rounds, when the L1 change over those rounds is tested against ``tol``.

    Returns ``(id, score)``.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    # Node ids and transitions are hash-partitioned by node once and kept that
    # way by the checkpoints, so each round's joins need no shuffle; only the
    # per-target sum does.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = nodes.select("id").distinct().repartition(parts, "id").checkpoint(eager=True)
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(None).cast("double").alias("score"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    trans = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
        .repartition(parts, "src")
        .checkpoint(eager=True)
    )
    teleport = F.lit((1.0 - damping) / n)
    x = ids.withColumn("x", F.lit(1.0 / n)).checkpoint(eager=True)
    done = 0
    while done < max_rounds:
        before = x
        for _ in range(rounds_per_check):
            contrib = (
                x.select(F.col("id").alias("src"), "x")
                .join(trans, "src")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("x") * F.col("p")).alias("c"))
            )
            x = ids.join(contrib, "id", "left").select("id", (teleport + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x"))
        x = x.checkpoint(eager=True)
        done += rounds_per_check
        change = x.join(before.withColumnRenamed("x", "x0"), "id").agg(F.sum(F.abs(F.col("x") - F.col("x0")))).first()[0]
        if change < tol:
            break
    else:
        raise RuntimeError(f"scores still changed by {change} after {max_rounds} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("id", (F.col("x") / F.lit(total)).alias("score"))
