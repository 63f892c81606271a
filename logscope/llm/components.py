"""Connected components of a graph of links, by contracting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.text import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, as (node, component).

    ``links`` has two columns of node ids. In each round every node joins its
    smallest neighbour, and links move to what their ends have joined, until
    none are left. Nodes without a link to another one are not returned.
    """
    one, other = links.columns
    links = links.select(F.col(one).alias("a"), F.col(other).alias("b")).filter("a != b")
    found = None
    while True:
        links = written(links.distinct(), "links")
        if links.isEmpty():
            break
        both = links.union(links.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("from")).agg(F.least(F.min("b"), F.col("from")).alias("to"))
        joined = written(joined, "joined")
        if found is None:
            found = joined.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            found = found.join(joined, F.col("component") == F.col("from"), "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        links = (
            links.join(joined.select(F.col("from").alias("a"), F.col("to").alias("c")), "a")
            .join(joined.select(F.col("from").alias("b"), F.col("to").alias("d")), "b")
            .select(F.col("c").alias("a"), F.col("d").alias("b"))
            .filter("a != b")
        )
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return written(found, "components")
