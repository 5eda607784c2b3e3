"""Graph analyses of the visit log: visitor clusters linked by shared
appointments, and host importance by a random walk over visitor-host links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.graph import bipartite_components, weighted_pagerank
from gatehouse.operators.ordering import with_position
from gatehouse.plans.activity import visitor_struct
from gatehouse.schema import VISITEE_KEYS, VISITOR_KEYS
from gatehouse.sources.tables import visit_log


def visitor_components(visits: DataFrame) -> DataFrame:
    """Each named visitor with its cluster (smallest appointment number of the
    cluster) and the number of visitors in the cluster; visitors are linked
    when they share an appointment."""
    edges = visits.where(F.col("last_name").isNotNull() & F.col("uin").isNotNull()).select(
        visitor_struct().alias("node"), F.col("uin").alias("key")
    )
    comp = bipartite_components(edges)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "label").select(
        *[F.col(f"node.{k}").alias(k) for k in VISITOR_KEYS], F.col("label").alias("component"), "size"
    )


def visitor_components_job(spark: SparkSession, root: str) -> DataFrame:
    return visitor_components(visit_log(spark, root))


def host_rank(visits: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every host over the undirected visitor-host graph weighted by row counts."""
    vis = visits.where(F.col("last_name").isNotNull()).select(F.lit("v").alias("kind"), visitor_struct().alias("v"), F.lit(None).cast("struct<visitee_first_name:string,visitee_last_name:string>").alias("h"))
    hosts = visits.where(F.col("visitee_last_name").isNotNull()).select(
        F.lit("h").alias("kind"), F.lit(None).cast(vis.schema["v"].dataType).alias("v"), F.struct(*VISITEE_KEYS).alias("h")
    )
    node_keys = vis.unionByName(hosts).distinct()
    numbered = with_position(node_keys, [F.col("kind"), F.col("v"), F.col("h")], "id")
    vid = numbered.where(F.col("kind") == "v").select(F.col("v"), F.col("id").alias("vid"))
    hid = numbered.where(F.col("kind") == "h").select(F.col("h"), F.col("id").alias("hid"))
    links = (
        visits.where(F.col("last_name").isNotNull() & F.col("visitee_last_name").isNotNull())
        .groupBy(visitor_struct().alias("v"), F.struct(*VISITEE_KEYS).alias("h"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .join(vid, "v")
        .join(hid, "h")
    )
    edges = links.select(F.col("vid").alias("src"), F.col("hid").alias("dst"), "w").unionByName(
        links.select(F.col("hid").alias("src"), F.col("vid").alias("dst"), "w")
    )
    scores = weighted_pagerank(numbered.select("id"), edges, damping)
    return hid.join(scores, F.col("hid") == F.col("id")).select(
        F.col("h.visitee_first_name").alias("visitee_first_name"), F.col("h.visitee_last_name").alias("visitee_last_name"), "score"
    )


def host_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return host_rank(visit_log(spark, root))
