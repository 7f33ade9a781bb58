"""Connected components of a graph given as links between integer ids.

``components`` works on links of any number by repeated star contraction:
in each pass every node links its larger neighbours, then itself and its
smaller neighbours, to the smallest id it sees, until the graph is a set of
stars (a number of passes that grows with the logarithm of the longest
chain).  Each pass is written to the shared checkpoint folder, so a lost
executor costs one pass at most.  Smallest neighbours are aggregated before
they are joined back, so a node with very many links is combined map-side and
its rows can be split by adaptive execution.

``smallest_linked`` does the same for the few links found in one block, in memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaywatch.session import shared_dir


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the links ``a[i]``-``b[i]`` reach."""
    smallest = np.arange(n)
    while True:
        low = np.minimum(smallest[a], smallest[b])
        if (smallest[a] == low).all() and (smallest[b] == low).all():
            return smallest
        np.minimum.at(smallest, a, low)
        np.minimum.at(smallest, b, low)
        smallest = smallest[smallest]


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low")).checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every id in ``links`` (a, b): the smallest id it can reach.

    Links from an id to itself or to null are ignored; ids without other links have no row.
    """
    shared_dir(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.where("a != b").select(larger, smaller).distinct().checkpoint()
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        lows = _smallest_neighbours(both)
        stars = both.join(lows, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        stars = stars.distinct().checkpoint()
        lows = _smallest_neighbours(stars)
        below = stars.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = lows.select("a", F.col("low").alias("b")).union(below).distinct().checkpoint()
        before, now = now, _state(links)
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select("b", "b").distinct())
