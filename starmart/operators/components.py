"""Connected components of an edge list, in rounds that grow with the logarithm of its longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _point_at_smallest(neighbours: DataFrame, towards_larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("_m"))
    known = (neighbours.join(smallest, "u")
             .withColumn("_m", F.least("u", "_m")))
    if towards_larger:
        links = known.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
    else:
        links = (known.select(F.col("v").alias("u"), F.col("_m").alias("v"))
                 .unionAll(known.select("u", F.col("_m").alias("v"))))
    return links.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component): the smallest node that each linked node can reach.

    ``left`` and ``right`` name columns of one orderable type. NULL ends and
    self links are ignored, so a node without a link to another is not
    returned. The rounds alternate two steps: every node links its larger
    neighbours to the smallest node it knows, then itself and its smaller
    neighbours. Both are partial minima plus a join that adaptive execution can
    split, so a node with very many links is not gathered in one task. Each
    round is written to the session's checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
             .distinct().checkpoint())
    state = None
    while True:
        larger = _point_at_smallest(_both_ways(links), towards_larger=True)
        links = _point_at_smallest(larger, towards_larger=False).checkpoint()
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
