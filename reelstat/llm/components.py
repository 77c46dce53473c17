"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.persist import new_run_dir, write_table


def _toward_minimum(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Re-attach neighbours to the smallest node next to them.

    ``edges`` has ``a`` > ``b``.  With ``both_ways`` every node passes its
    smallest neighbour on to the larger ones; without, to the smaller ones and
    itself.  Alternating the two shrinks every component to a star.
    """
    if both_ways:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.filter("a > b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge; component is its smallest node.

    ``edges`` has two long columns ``a`` and ``b``, in any order and with
    repeats; loops and nulls are left out.  Each round is written to the
    shared folder, and rounds go on until one changes nothing.
    """
    spark = edges.sparkSession
    run = new_run_dir(spark, "components")
    current = write_table(
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        f"{run}/round=0",
    )
    before, step = _fingerprint(current), 0
    while True:
        step += 1
        current = write_table(_toward_minimum(_toward_minimum(current, True), False), f"{run}/round={step}")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
