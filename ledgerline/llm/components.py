"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def local_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Smallest position reachable from each of `size` positions by the given links.

    Used inside one task to replace the links of a block by one link per member.
    """
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root[root], root):
            root = root[root]
        open_links = root[left] != root[right]
        left, right = left[open_links], right[open_links]
    return root


def _link_lowest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours `v` of every node `u` to the lowest node around `u`.

    The minimum is partially aggregated, and the join back is an
    equi-join that adaptive execution splits for a node with very many links.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    joined = edges.join(lowest, "u")
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            lowest.select("u", F.col("low").alias("v")))
    return moved.where("u <> v").distinct()


def _contract(edges: DataFrame) -> DataFrame:
    """Replace the links of each Arrow batch by one link from every node to its lowest."""

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, at = np.unique(batch[["u", "v"]].to_numpy().ravel(), return_inverse=True)
            at = at.reshape(-1, 2)
            root = local_roots(at[:, 0], at[:, 1], len(nodes))
            moved = root != np.arange(len(nodes))
            yield pd.DataFrame({"u": nodes[moved], "v": nodes[root[moved]]})

    return edges.mapInPandas(within, "u long, v long")


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link and no link leads to a node that has one itself."""
    ends = edges.select("u", F.lit(1).alias("leaves"), F.lit(0).alias("reached")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(0).alias("leaves"), F.lit(1).alias("reached")))
    nodes = ends.groupBy("u").agg(F.sum("leaves").alias("leaves"), F.max("reached").alias("reached"))
    return nodes.where("leaves > 1 or (leaves = 1 and reached = 1)").isEmpty()


def component_roots(links: DataFrame, left: str, right: str) -> DataFrame:
    """`node`, `root` for every linked node that is not itself the lowest of its component.

    Links are undirected pairs of long columns; nulls and self-links are ignored, an
    empty table gives an empty result. Each contraction is written to the shared
    folder; the number of them grows with the logarithm of the longest chain.
    """
    low, high = F.least(left, right), F.greatest(left, right)
    edges = links.where(F.col(left) != F.col(right)).select(
        high.cast("long").alias("u"), low.cast("long").alias("v")).distinct()
    edges = stored(_contract(edges), "components")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _link_lowest(_link_lowest(both, larger_only=True), larger_only=False)
        edges = stored(_contract(stars), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
