"""Connected components of a link table, in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of a node to itself do not matter, and nulls are ignored. Every node
    points to a smaller node of its component. In each pass a node learns the
    smallest grandparent among its neighbours, takes it as its own parent and
    passes it on to its old parent, so whole trees hook onto smaller trees and
    flatten at once (the scheme of Shiloach and Vishkin). The passes run until
    no pointer moves; there is no limit on their number.

    Links and pointers are checkpointed in the shared folder, so every pass
    reads two narrow tables and a lost executor repeats one pass at most. A
    node with very many links is one large join key, which adaptive execution
    splits; the minima are combined before they are shuffled.
    """
    a, b = links.columns
    one_way = links.select(F.col(a).alias("node"), F.col(b).alias("near"))
    edges = cut_lineage(
        one_way.unionByName(one_way.select(F.col("near").alias("node"), F.col("node").alias("near")))
        .where(F.col("node") != F.col("near")).distinct())
    state = cut_lineage(edges.groupBy("node").agg(F.min("near").alias("near"))
                        .select("node", F.least("node", "near").alias("parent"),
                                F.lit(True).alias("moved")))
    while state.where("moved").limit(1).count():
        above = state.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        known = state.select("node", "parent").join(above, "parent")
        best = (edges.join(known.select(F.col("node").alias("near"), "grand"), "near")
                .groupBy("node").agg(F.min("grand").alias("best")))
        both = known.join(best, "node")
        offers = (both.select("node", F.least("grand", "best").alias("offer"), F.col("parent").alias("old"))
                  .unionByName(both.select(F.col("parent").alias("node"), F.col("best").alias("offer"),
                                           F.lit(None).cast(both.schema["parent"].dataType).alias("old"))))
        state = cut_lineage(offers.groupBy("node").agg(F.min("offer").alias("parent"), F.max("old").alias("old"))
                            .select("node", F.least("parent", "old").alias("parent"),
                                    (F.col("parent") < F.col("old")).alias("moved")))
    return state.select("node", F.col("parent").alias("component"))
