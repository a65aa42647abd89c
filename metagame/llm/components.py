"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges(a, b); a component is named after its smallest node.

    Every step hangs a node's larger neighbours on its smallest one, then does
    the same among the smaller neighbours, until nothing moves. That takes few
    steps even for long chains and never needs all of a node's edges in one
    task: minima are aggregated before the shuffle, and the joins' large keys
    can be split. Loops and null ends link nothing; repeated edges count once.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.groupBy(F.col("b").alias("node")).agg(F.min("b").alias("component"))
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = moved.unionByName(least.withColumnRenamed("low", "b")).distinct().checkpoint()
