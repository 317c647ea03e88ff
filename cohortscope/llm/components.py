"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component), once for every linked node; a component is named by its smallest node.

    ``links`` has two long columns, a and b.  In turns, every node passes its
    larger and then its smaller neighbours on to the smallest node it knows,
    until all links are stars; the number of rounds grows with the logarithm of
    the longest chain.  No node's neighbours are ever gathered in one place:
    what joins them is written first, so that Spark knows its size and can
    broadcast it, or divide the links of a node that has very many.
    """
    # Every link leads from its larger to its smaller node.
    stars = staged(links.selectExpr("greatest(a, b) a", "least(a, b) b").where("a != b").distinct(), "links")
    while True:
        nodes = staged(stars.unionByName(stars.selectExpr("b a", "a b")).groupBy("a").agg(
            F.least("a", F.min("b")).alias("least"), F.max("b").alias("most"),
            F.count_if(F.col("b") < F.col("a")).alias("smaller")), "linked-nodes")
        if nodes.where("smaller > 1 or smaller = 1 and most > a").isEmpty():
            return nodes.selectExpr("a node", "least component")
        larger = staged(stars.join(nodes.selectExpr("a b", "least"), "b").selectExpr("a", "least b").distinct(),
                        "larger-neighbours")
        ranked = larger.join(staged(larger.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours"), "a")
        stars = staged(ranked.selectExpr("b a", "least b").unionByName(ranked.selectExpr("a", "least b"))
                       .where("a != b").distinct(), "links")
