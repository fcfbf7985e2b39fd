"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: rows (node, component).

    ``links`` has two columns of comparable ids, a link per row in either
    direction.  Each pass hangs every node's larger neighbours, then its
    smaller ones, below the smallest neighbour (alternating large-star and
    small-star steps), so the number of passes grows with the logarithm of the
    longest chain.  Each pass is written to the shared folder, which cuts the
    lineage and survives lost executors.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).filter("hi != lo").distinct()
    folder = run_folder(spark, "components")
    before = None
    step = 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
        before = state
        edges = _small_star(_large_star(edges))
        step += 1


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()
