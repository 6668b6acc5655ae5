"""Exact top-k search by inner product with the threshold algorithm.

Vectors are cut into blocks.  A block keeps one list per dimension, sorted by that component.  For a query, every
list is read from the end that adds most to the score; each vector met for the first time gets its whole score.
What the lists have reached so far bounds the score of every vector not met, so reading stops once that bound is
below the k-th best score.  Blocks are searched apart and their best k are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.ranking import top_k_per_group
from staylens.session import materialize
from staylens.sources.tables import read_table

SCALE = 1024
#: Vectors in a block and queries that meet it at once.
BLOCK = 4096
QUERIES = 1024
#: Entries read from each list before the bound is looked at again.
STEP = 32


def whole_vectors(vectors: DataFrame, is_query: Column, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``asked`` and ``v``, floor(scale * x) of every component; rows without a vector of finite numbers are left out."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.filter(x.isNotNull() & finite & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asked"), F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros.  Whole numbers stay exact: as doubles while sums allow it."""
    out = np.zeros((len(rows), width), np.int64)
    for k, v in enumerate(rows):
        out[k, :len(v)] = v
    return out


def search_block(ids: np.ndarray, block: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of the best ``k`` vectors of one block for each query."""
    exact = float(np.abs(block).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, block.shape[1]) < 2**53
    kind = np.float64 if exact else np.int64
    block, queries = block.astype(kind), queries.astype(kind)
    order = np.argsort(block, axis=0, kind="stable")
    sorted_values = np.take_along_axis(block, order, 0)
    size, width = block.shape
    dims = np.arange(width)
    out = []
    for query_id, query in zip(query_ids, queries):
        up = query > 0
        used = dims[query != 0]
        met = np.zeros(size, bool)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, kind)
        depth = 0
        while True:
            to = min(size, depth + STEP)
            places = np.where(up[used], size - 1 - np.arange(depth, to)[:, None], np.arange(depth, to)[:, None])
            fresh = np.zeros(size, bool)
            fresh[order[places, used]] = True
            if to == size:
                fresh[:] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh)
            new = new[ids[new] != query_id]
            best_ids, best = np.concatenate((best_ids, ids[new])), np.concatenate((best, block[new] @ query))
            if len(best) > k:
                kth = np.partition(best, len(best) - k)[len(best) - k]
                near = best >= kth
                best_ids, best = best_ids[near], best[near]
                chosen = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[chosen], best[chosen]
            depth = to
            reached = sorted_values[np.where(up[used], size - depth, depth - 1), used] @ query[used]
            if depth == size or len(best) == k and best.min() > reached:
                break
        out += [(int(query_id), int(i), int(s)) for i, s in zip(best_ids, best)]
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id, and a query does not
    find itself.  Components are whole numbers, floor(scale * x).  Rows with a null id, a null vector, or a null or
    non-finite component take no part; a shorter vector counts as ending in zeros; repeated rows are found each.
    """
    rows = materialize(whole_vectors(vectors, is_query, id_col, vector_col, scale))
    queries = rows.filter("asked").dropDuplicates(["id"])
    blocks = max(1, -(-rows.count() // BLOCK))
    groups = max(1, -(-queries.count() // QUERIES))
    part = F.pmod(F.xxhash64("id"), F.lit(blocks))
    left = rows.select(part.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "id", "v")
    right = queries.select(F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
                           F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), "id", "v")

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(block) and len(asked):
            width = max(block["v"].map(len).max(), asked["v"].map(len).max())
            found = search_block(block["id"].to_numpy(), _matrix(block["v"], width), asked["id"].to_numpy(), _matrix(asked["v"], width), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInPandas(search, "query_id long, vec_id long, score long")
    best = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def run_top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth stored vector."""
    return top_k(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)
