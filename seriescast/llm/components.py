"""Connected components using alternating small-star and large-star steps.

The steps follow Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both are
implemented as a partial aggregation and a join, so no single task collects all the neighbours of a
high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from seriescast.llm.frames import materialize
from seriescast.workspace import RollingCheckpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``links`` holds undirected edges between ``a`` and ``b``. Root nodes get no row of their own.
    Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    checkpoint = RollingCheckpoint(links.sparkSession)
    edges = checkpoint.advance("links", _canonicalize_edges, links)
    while not edges.where("moved").isEmpty():
        edges = checkpoint.advance("links", _run_star_contraction, edges.drop("moved"))
    return edges.select("node", col("parent").alias("root"))


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    edges = links.where("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    return edges.distinct().withColumn("moved", lit(True))


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Link each node's other parents to its minimum parent, then repoint edges to grandparents."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    # AQE splits the skewed partition of a high-degree node only if the other side of the join is
    # a plain table.
    min_parents = materialize(min_parents, "lowest-parents")
    is_other_parent = col("parent") != col("lowest")
    relinked = edges.join(min_parents, "node").select(
        when(is_other_parent, col("parent")).otherwise(col("node")).alias("node"),
        col("lowest").alias("parent"),
        is_other_parent.alias("moved"),
    )
    with_grandparents = relinked.join(
        min_parents.toDF("parent", "grandparent"), "parent", "left"
    )
    return with_grandparents.groupBy(
        "node", coalesce("grandparent", "parent").alias("parent")
    ).agg(bool_or(col("moved") | col("grandparent").isNotNull()).alias("moved"))
