"""Connected components of a link table by repeated star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landverdict.llm.tables import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Per linked node the smallest node it can reach, itself included: ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``.  Each round hangs all larger
    neighbours of a node onto its smallest one, then all smaller ones likewise,
    until only stars are left.  The number of rounds grows with the logarithm of
    the number of nodes.  Minima are taken before the shuffle, and joins on a node
    with very many links can be split, so that no task gathers its neighbours.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).distinct()
        links = checkpointed(down)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
