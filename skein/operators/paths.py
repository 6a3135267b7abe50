"""Path patterns over a graph: all pairs of terms that a path of given parts joins.

A pattern is a row of parts.  Each part is one step, or any number of steps, along named
links, forwards or backwards.  Parts are joined one after the other.  A part of any
number of steps is closed first: by connected components if its links count in both
directions, else by doubling path lengths; so long chains and cycles take few rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.graph import linked_components, transitive_closure


@dataclass(frozen=True)
class Part:
    """Links that a part of a path may take, from ``src`` to ``dst`` (forward) or the other way, once or any number of times."""

    forward: Sequence[str] = ()
    backward: Sequence[str] = ()
    repeated: bool = False

    def links(self, edges: DataFrame) -> DataFrame:
        ahead = edges.where(F.col("p").isin(*self.forward)).select("src", "dst")
        back = edges.where(F.col("p").isin(*self.backward)).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        return ahead.union(back).distinct()


def path_pairs(edges: DataFrame, parts: Sequence[Part]) -> DataFrame:
    """Distinct ``(src, dst)`` joined by a path of ``parts`` over ``edges`` (src, p, dst)."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    pairs = ends.select(F.col("id").alias("src"), F.col("id").alias("dst"))

    def onward(links: DataFrame) -> DataFrame:
        return pairs.join(links.toDF("dst", "to"), "dst").select("src", F.col("to").alias("dst"))

    for part in parts:
        links = part.links(edges)
        if not part.repeated:
            pairs = onward(links).distinct()
        elif set(part.forward) == set(part.backward):
            groups = linked_components(links)
            group = pairs.join(groups.toDF("dst", "group"), "dst").select("src", "group").distinct()
            pairs = pairs.union(group.join(groups.toDF("to", "group"), "group").select("src", "to")).distinct()
        else:
            pairs = pairs.union(onward(transitive_closure(links))).distinct()
    return pairs
