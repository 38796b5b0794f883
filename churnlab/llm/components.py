"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Group the nodes of undirected links (``a``, ``b``).

    Returns ``node`` and ``component`` (the group's smallest node) for every
    node that has a link to another one. In each pass every node joins the
    neighbour that comes first in a random order, and the links are rewritten
    between the nodes joined; the number of links left falls by a constant
    factor a pass, for chains as for stars. Only link counts reach the driver.
    """
    links = stored(links.filter("a <> b").select("a", "b"), "links")
    passes, level = [], 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = F.xxhash64("b", F.lit(level))
        first = both.groupBy("a").agg(F.min(F.struct(order.alias("o"), "b")).alias("m"))
        own = F.struct(F.xxhash64("a", F.lit(level)).alias("o"), F.col("a").alias("b"))
        joined = stored(first.select(F.col("a").alias("node"), F.least("m", own)["b"].alias("into")), "joined")
        passes.append(joined)
        links = stored(
            links.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b")
            .filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        level += 1
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = passes[0]
    for joined in passes[1:]:
        roots = (roots.join(joined.toDF("into", "next"), "into", "left")
                 .select("node", F.coalesce("next", "into").alias("into")))
    smallest = roots.groupBy("into").agg(F.min("node").alias("component"))
    return roots.join(smallest, "into").select("node", "component")
