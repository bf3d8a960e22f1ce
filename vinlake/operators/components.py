"""Connected components of an edge list by alternating star steps.

Edges point from a greater node to a smaller one. A *large-star* step
hangs every node's greater neighbours on its smallest neighbour, a
*small-star* step hangs a node and its smaller neighbours on the smallest
of them. Alternating both turns every component into a star around its
smallest node within few rounds, long chains included, and never adds
edges. Each step is one map-side combined aggregate and one equi-join; its
result is written to the shared checkpoint folder, so that lineage stays
short, sizes are known, and adaptive execution can split the rows of a
node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake.sources.scratch import written


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return written(edges.groupBy(F.col("hi").alias("node"))
                   .agg(F.min("lo").alias("top"), F.count("*").alias("degree")), "components")


def component_labels(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of an undirected edge list (columns ``left`` and
    ``right``, of one orderable type) with the smallest node it reaches.

    Returns one row (``node``, ``label``) per node, self-linked nodes
    included. Edges with a NULL end are ignored; repeated edges and both
    directions of an edge count once.
    """
    given = written(edges.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
                    .where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct(), "components")
    links = given.where("hi <> lo")
    while True:
        up = _smallest_neighbour(links)
        raised = written(
            links.join(up.select(F.col("node").alias("lo"), "top"), "lo", "left")
            .select("hi", F.coalesce("top", "lo").alias("lo"), F.col("top").isNotNull().alias("moved"))
            .distinct(), "components")
        if not raised.where("moved").head(1) and not up.where("degree > 1").head(1):
            break
        up = _smallest_neighbour(raised)
        links = written(
            raised.join(up.select(F.col("node").alias("hi"), "top"), "hi")
            .select(F.explode(F.array(F.struct("hi", F.col("top").alias("lo")),
                                      F.struct(F.col("lo").alias("hi"), F.col("top").alias("lo")))).alias("e"))
            .select("e.hi", "e.lo").where("hi <> lo").distinct(), "components")
    nodes = given.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    return (nodes.join(links.select(F.col("hi").alias("node"), "lo"), "node", "left")
            .select("node", F.coalesce("lo", "node").alias("label")))
