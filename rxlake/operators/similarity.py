"""Practices that prescribe almost alike, which may be one practice recorded twice."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.components import connected_components
from rxlake.sources.tables import stored_copy

BLOCK = 1024  # practices in a block
WIDTH = 4096  # drugs multiplied at a time


def _numbered(rows: DataFrame, code: str, number: str) -> DataFrame:
    """The distinct codes, numbered from 0 in their order.

    That takes one task, whose rows are the practices of a country or the drugs of its
    formulary, however many records there are.
    """
    return rows.select(code).distinct().withColumn(number, F.row_number().over(Window.orderBy(code)) - 1)


def yearly_vectors(silver: DataFrame, year: int) -> DataFrame:
    """What each practice spent on each drug in a year: ``practice_code``, ``practice``, ``vector``.

    A vector is a list of (drug, cost). Practices that spent nothing have no row.
    """
    spent = (silver.where((F.col("year") == year) & F.col("practice_code").isNotNull() & F.col("bnf_code").isNotNull())
             .groupBy("practice_code", "bnf_code").agg(F.sum("actual_cost").cast("double").alias("cost")).where("cost <> 0"))
    vectors = (spent.join(_numbered(spent, "bnf_code", "drug"), "bnf_code")
               .groupBy("practice_code").agg(F.collect_list(F.struct("drug", "cost")).alias("vector")))
    return vectors.join(_numbered(spent, "practice_code", "practice"), "practice_code")


def _cosines(vectors: pa.ListArray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cosine similarity of each vector in the places ``first`` with each in ``second``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    entries = vectors.flatten()
    drug, cost = (entries.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    owner = np.repeat(np.arange(len(vectors)), lengths)
    cost = cost / np.sqrt(np.bincount(owner, cost ** 2))[owner]
    order = np.argsort(drug, kind="stable")
    drug, cost, owner = drug[order], cost[order], owner[order]
    found = np.zeros((len(first), len(second)))
    for low in range(0, int(drug[-1]) + 1, WIDTH):
        i, j = np.searchsorted(drug, [low, low + WIDTH])
        tile = np.zeros((len(vectors), WIDTH))
        tile[owner[i:j], drug[i:j] - low] = cost[i:j]
        found += tile[first] @ tile[second].T
    return found


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the first node that it can reach."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            reached = np.array([i])
            while len(reached):
                root[reached] = i
                reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def _linker(threshold: float):
    def link(key: tuple, rows: pa.Table) -> pa.Table:
        """Links that connect the practices of two blocks as all their links would."""
        low, high = (k.as_py() for k in key)
        rows = rows.combine_chunks()
        block, practice = rows["block"].to_numpy(), rows["practice"].to_numpy()
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = np.zeros((len(block), len(block)), dtype=bool)
        # The allowance is for rounding, so that equal vectors reach a threshold of 1.
        linked[np.ix_(first, second)] = _cosines(rows["vector"].chunk(0), first, second) >= threshold - 1e-12
        root = _roots(linked | linked.T)
        other = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": practice[root[other]].astype(np.int64), "b": practice[other].astype(np.int64)})
    return link


def practice_similarity_components(silver: DataFrame, year: int, threshold: float = 0.95) -> DataFrame:
    """Groups of practices connected by a cosine similarity of yearly costs of ``threshold`` or more.

    Vectors are multiplied in pairs of blocks, so every pair of practices is compared
    exactly. The work grows with the square of the number of practices, which a country
    bounds, and not with the records. A pair of blocks returns fewer links than it has
    practices, even if all are alike. Practices without a link have no row.
    """
    vectors = stored_copy(yearly_vectors(silver, year), "vectors")
    last = vectors.agg(F.max("practice")).first()[0] or 0
    block = F.floor(F.col("practice") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(last // BLOCK)))
    paired = (vectors.select("practice", "vector", block.alias("block"), other.alias("other"))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other"))
    links = paired.groupBy("low", "high").applyInArrow(_linker(threshold), "a long, b long")
    groups = stored_copy(connected_components(links, stored_copy), "groups")
    code = lambda number, name: vectors.select(F.col("practice").cast("long").alias(number), F.col("practice_code").alias(name))
    sizes = groups.groupBy("component").agg(F.count("*").alias("component_size"))
    return (groups.join(sizes, "component").join(code("node", "practice_code"), "node")
            .join(code("component", "component_id"), "component")
            .select("practice_code", "component_id", "component_size"))
