"""Connected components, and batches linked by shared payloads.

Two batches are linked when some stored hash occurs in both.  Listing every
pair of batches sharing a hash would grow with the square of the batches
behind a popular payload, so each hash instead links its batches to one hub,
the smallest batch carrying it (a star with the same components).

Components are found by alternating star steps: every node hooks its larger
neighbours to its smallest neighbour, then its smaller ones.  Each pair of
steps at least halves long paths whatever the order of the nodes, so a chain
of n nodes settles in about log2(n) rounds.  The edges of a round are written
to the checkpoint folder and read again: this cuts the lineage and gives the
next round true sizes to plan with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import scratch_root


def star_edges(members: DataFrame, item: str, node: str) -> DataFrame:
    """Edges (src, dst) linking the nodes of each item to the item's smallest node."""
    pairs = members.select(F.col(item).alias("item"), F.col(node).alias("node")).distinct()
    hubs = pairs.groupBy("item").agg(F.min("node").alias("hub"))
    return (pairs.join(hubs, "item").where(F.col("node") != F.col("hub"))
            .select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct())


def _hook(edges: DataFrame, towards: DataFrame) -> DataFrame:
    """Link the ``dst`` of every edge to the smallest node that its ``src`` knows."""
    return (edges.join(towards, "src").where(F.col("dst") != F.col("root"))
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges``; the label is the component's smallest node.

    ``edges`` has columns src and dst, each edge in one direction or both.
    Edges with a null end are ignored; a node linked only to itself is its own
    component.
    """
    spark = edges.sparkSession
    root, rounds = scratch_root(spark, "components"), 0

    def settled(df: DataFrame) -> DataFrame:
        nonlocal rounds
        rounds += 1
        df.write.parquet(f"{root}/{rounds}")
        return spark.read.schema(df.schema).parquet(f"{root}/{rounds}")

    edges = settled(edges.select("src", "dst").where("src is not null and dst is not null").distinct())
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    links = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    while True:
        both = links.union(links.select("dst", "src")).distinct()
        nearest = both.groupBy("src").agg(F.min("dst").alias("_least")).select(
            "src", F.least("src", "_least").alias("root"))
        links = settled(_hook(both.where(F.col("dst") > F.col("src")), nearest).distinct())
        smallest = links.groupBy("src").agg(F.min("dst").alias("root"))
        links = settled(_hook(links, smallest).union(smallest.select("src", F.col("root").alias("dst"))).distinct())
        # Done when every node has one link and no node that is linked to has one itself.
        ends = links.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
            links.select("dst", F.lit(0), F.lit(1)))
        moving = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where(
            "out > 1 or (out = 1 and into = 1)")
        if moving.isEmpty():
            return nodes.join(links.withColumnRenamed("src", "node"), "node", "left").select(
                "node", F.coalesce("dst", "node").alias("label"))


def relanded_batch_groups(raw: DataFrame) -> DataFrame:
    """Batches in components of two or more, with the component's smallest batch and size."""
    labels = connected_components(star_edges(raw, "hashed_json", "batch_id"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("batch_id"), F.col("label").alias("group_id"), F.col("group_size").cast("bigint"))
