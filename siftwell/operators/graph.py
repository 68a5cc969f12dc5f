"""Joins on groups of very uneven size, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.operators.sinks import stored

GROUPS_AT_MOST = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per ``key`` and the group's
    number of rows in column ``size``.

    Groups with more than a thousandth of all ``total`` rows number a thousand at
    most, so they are broadcast and their rows stay where they are. All others are
    small enough for one task and meet in a shuffle. ``how``: inner, or left to
    keep rows without a group.
    """
    limit = max(total // GROUPS_AT_MOST, 1000)
    large = F.broadcast(groups.where(F.col(size) > limit))
    small = groups.where(F.col(size) <= limit)
    return rows.join(large, key).unionByName(rows.join(large.select(*key), key, "left_anti").join(small, key, how))


def components(links: DataFrame, name: str) -> DataFrame:
    """Connected components of the undirected ``links`` (columns ``a`` and ``b`` of
    any type that has an order).

    Returns ``(node, root)`` for every node that has a link; the root is the
    component's smallest node. In each round every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour, until only stars
    round the roots are left; that takes a number of rounds that grows with the
    logarithm of the number of nodes. Every round is stored, and nothing but two
    numbers per round reaches the driver.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        links = _star(both, state[0] * 2, larger=True)
        links = stored(_star(links, state[0], larger=False), name)
        state, last = _state(links), state
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _star(links: DataFrame, total: int, larger: bool) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` (only those above ``a``, or those
    below it and ``a`` itself) to the smallest one."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"), F.count(F.lit(1)).alias("n"))
    out = join_groups(links.where("b > a") if larger else links, least, ["a"], "n", total).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.union(least.select("a", "m"))
    return out.where("a <> b").distinct()
