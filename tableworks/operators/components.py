"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.session import ensure_checkpoint_dir


def star_links(members: DataFrame, id_col: str, group_col: str) -> DataFrame:
    """Links ``a``, ``b`` that join each member of a group to the group's smallest one.

    A group of n costs n - 1 links, not a link for every pair.
    """
    rows = members.select(F.col(id_col).alias("a"), F.col(group_col).alias("_group")).distinct()
    centres = rows.groupBy("_group").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return rows.join(centres, "_group").select("a", "b").filter(F.col("a") != F.col("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each id's larger neighbours are linked to its
    smallest one, then its smaller neighbours are. Both keep the components whole and their
    number of rounds grows with the logarithm of the graph's size, not with its longest path.
    Each round is checkpointed to the shared folder, and only its row count and a checksum
    reach the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = ordered(links.filter(F.col("a") != F.col("b"))).checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        large = both.filter(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        large = ordered(large)
        centre = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(centre, "a")
        # The id itself hangs on its smallest neighbour too.
        small = small.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(centre.select("a", "_least"))
        links = ordered(small.filter(F.col("a") != F.col("b"))).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
