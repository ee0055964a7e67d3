"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.stages import stored
from marketbars.session import Workspace


def _star(links: DataFrame) -> DataFrame:
    """For every node of (a, b): its links, and the least node among itself and them.

    The least neighbour is aggregated before it is joined back, so a node with very
    many links never meets them all in one task.
    """
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(least, "a")


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map every node of `links` (a, b: integers) to the least node it is connected with.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least neighbour, then its smaller ones. Both keep the
    components and turn each into a star around its least node, in a number of
    steps that grows with the logarithm of the component's size. Returns
    (node, component); nodes without links are not listed.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        workspace,
        "links-0",
    )
    state, step = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        small = _star(large)
        small = small.select("b", "low").unionByName(small.select(F.col("a").alias("b"), "low"))
        step += 1
        links = stored(
            small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
            workspace,
            f"links-{step}",
        )
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = found
