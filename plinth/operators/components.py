"""Connected components of a graph given as an edge table, by alternating star rounds.

Each round re-links every vertex to the smallest vertex it knows of, first on the larger and then
on the smaller side, so long chains shrink to stars in a number of rounds that is logarithmic in
the number of vertices.  Minima are aggregated before the shuffle and joined back, so a vertex with
very many edges is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.session import ensure_checkpoint_dir


def _relink(edges: DataFrame) -> DataFrame:
    """One large-star step and one small-star step; ``edges`` holds each link once, as a > b."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    down = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return down.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, root`` for every vertex with a link, ``root`` being the smallest vertex reachable.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats, nulls and self-links do not
    matter.  Vertices without a link to another one are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            break
        state = summary
        links = _relink(links).checkpoint()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct())
