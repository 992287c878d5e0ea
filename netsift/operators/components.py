"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsift.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in the two columns of ``links``.

    The component is its smallest node. Each round hangs the larger neighbours
    of every node on its smallest one, then joins the trees that meet in a node,
    until every node hangs on a root; the number of rounds grows with the
    logarithm of the longest path. Links of a node to itself or with a null are
    ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    trees = (links.where(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint())
    while True:
        ends = F.explode(F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
                                 F.struct(F.col("low").alias("node"), F.col("high").alias("other"))))
        roots = trees.select(ends.alias("end")).groupBy(F.col("end.node").alias("low")).agg(
            F.least(F.col("low"), F.min("end.other")).alias("root"))
        hung = trees.join(roots, "low").select("high", "root", (F.col("root") != F.col("low")).alias("moved"))
        least = hung.groupBy("high").agg(F.min("root").alias("low"), F.max("moved").alias("moved"))
        met = hung.join(least.select("high", "low"), "high").where("root > low").select(
            F.col("root").alias("high"), "low", F.lit(True).alias("moved"))
        trees = least.union(met).groupBy("high", "low").agg(F.max("moved").alias("moved")).checkpoint()
        if not trees.agg(F.max("moved")).first()[0]:
            return trees.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                trees.select("low", "low").distinct())
