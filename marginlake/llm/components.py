"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlake.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has two long columns, ``a`` and ``b``; direction, order and repeats
    don't matter.  Returns ``id`` and ``component_id`` for each id that has a link to
    another one; an empty table gives an empty result.

    Each turn points every neighbour of a node at the smallest node next to it, first
    for the larger neighbours, then for the smaller ones, until all nodes of a
    component point at its smallest.  Nodes with very many neighbours only take part
    through a minimum, which is combined before the shuffle, and a join that Spark can
    split.  Turns are cut off from each other by reliable checkpoints.
    """
    checkpoint_dir(links.sparkSession)
    pairs = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u <> v").distinct().checkpoint())
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = smaller.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        seen = state
