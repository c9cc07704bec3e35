"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every node of the undirected links with ``component``, the least node it can reach.

    Links with a null end are ignored.  Alternates between joining larger and smaller
    neighbours to the least one until all nodes point at their component's least node; each
    round is written to shared storage, so a lost executor repeats one round at most.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    nodes = pairs.where("node <> other").distinct()
    state = None
    while True:
        both = nodes.unionByName(nodes.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("link"))
        nodes = materialize(small.select("link.*").where("node <> other").distinct(), "components")
        now = nodes.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = nodes.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return nodes.withColumnRenamed("other", "component").unionByName(roots)
