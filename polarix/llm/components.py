"""Connected components of a link table, by alternating star contractions.

Each round points every node's larger neighbours at its smallest neighbour, then its
smaller neighbours likewise, until nothing changes; the rounds grow with the logarithm
of a component's size.  Nodes with very many links are handled by aggregation and a
join, never gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarix.llm.tables import settle


def _pairs(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Several (u, v) from each row, read once."""
    made: list[Column] = [F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in pairs]
    return rows.select(F.inline(F.array(*made)))


def _point(edges: DataFrame) -> DataFrame:
    """Every (u, v) with the smallest of u and all v of u."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest member) for every node of ``links`` (a, b)."""
    # Written first: each round reads its links several times.
    down = settle(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    seen = None
    while True:
        larger = _point(_pairs(down, ("u", "v"), ("v", "u"))).where("v > u")
        down = _pairs(_point(larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()), ("u", "m"), ("v", "m"))
        down = settle(down.where("u > v").distinct(), "links")
        state = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return _pairs(down, ("u", "v"), ("v", "v")).distinct().select(F.col("u").alias("node"), F.col("v").alias("component"))
