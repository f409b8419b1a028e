"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has the columns a and b.  Returns id and component for every id
    that is linked with a smaller one; all others are their own component.
    Links of an id with itself or with null are ignored.

    Each pass hangs a node's larger neighbours on its smallest one, then its
    smaller neighbours too ("large star" and "small star"), until every
    component is one star.  A pass only takes minimums, which are combined
    before the shuffle, and joins written tables, whose hot keys adaptive
    execution splits.  No component is ever gathered in one place.
    """
    ordered = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    stars = saved(ordered.where("a is not null and b is not null and a <> b").distinct(), "links")
    before = _digest(stars)
    while True:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(stars.select("lo", "hi"))
        least = saved(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "least-neighbours")
        large = saved(both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct(), "large-star")
        least = saved(large.groupBy("hi").agg(F.min("lo").alias("m")), "least-neighbours")
        small = large.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = saved(least.select("hi", F.col("m").alias("lo")).union(small).distinct(), "small-star")
        after = _digest(stars)
        if after == before:
            return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        before = after


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links a[i] to b[i], the smallest node reachable from each."""
    roots = np.arange(n)
    while True:
        least = np.minimum(roots[a], roots[b])
        lowered = roots.copy()
        np.minimum.at(lowered, a, least)
        np.minimum.at(lowered, b, least)
        lowered = lowered[lowered]
        if (lowered == roots).all():
            return roots
        roots = lowered
