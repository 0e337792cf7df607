"""Connected components of a graph held in a DataFrame.

Every step replaces the edges by stars around ever smaller nodes, so the
number of steps grows with the logarithm of the longest path, and no step
gathers a component in one place.  Nodes with many neighbours are joined by
broadcast, so their neighbours stay spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.session import materialize


# A key with more than this share of all rows, as one in so many, is joined by broadcast.
COMMON_KEY = 1000


def join_key_facts(rows: DataFrame, facts: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``facts``, one row for each ``key`` with its number of rows ``n``.

    ``total`` is the number of ``rows`` or more.  Fewer than ``COMMON_KEY``
    keys can be common, so their facts are small at any size of the input.
    """
    common = F.broadcast(facts.where(F.col("n") > total // COMMON_KEY))
    rare = rows.join(common, key, "left_anti").join(facts, key)
    return rows.join(common, key).unionByName(rare).drop("n")


def _star(pairs: DataFrame, total: int) -> DataFrame:
    """Hang ``other`` and ``node`` on the smallest neighbour of ``node``."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"), F.count("*").alias("n"))
    return join_key_facts(pairs, least, "node", total)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges(node, other)``.

    The component is its smallest node, which also has a row.  Loops and
    repeated edges do no harm; edges with a null end are left out.
    """
    edges = materialize(edges.where(F.col("node") != F.col("other")).select("node", "other").distinct())
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (_star(both, 2 * now[0]).where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        down = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        hung = _star(down, now[0])
        edges = materialize(
            hung.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(hung.select("node", F.col("least").alias("other")))
            .where(F.col("node") != F.col("other")).distinct())
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
