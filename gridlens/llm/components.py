"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridlens.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node among them and itself: for the
    large star the neighbours above the node, for the small star those below and itself."""
    if large:
        near = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = near.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    joined = near.join(least, "u")
    if large:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return moved.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (u, v); a component is named by its
    smallest node.  Nodes without a link to another one don't appear.

    Alternates large and small stars, which halve distances to the smallest node, until the
    links no longer change.  Each step is written to the shared checkpoint folder, so no
    step repeats earlier ones after a loss.
    """
    links = materialize(links.select("u", "v").where("u != v").distinct(), "links")
    mark = None
    while True:
        links = materialize(_star(_star(links, large=True), large=False), "links")
        new = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if new == mark:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        mark = new
