"""Nearest neighbours by inner product from a forest of hash prefixes.

Each tree gives a vector a string of 64 bits, one for the side of each of its
random planes, and keeps the strings in a sorted array. Vectors that share a
long prefix with a query stand side by side there. A search descends to the
longest prefixes that match and then climbs in all trees at once, one bit at a
time, until it has met enough candidates; their products are exact.

The table is dealt into segments of bounded size, each with a forest of its
own, and every block of queries visits every segment, so no task grows with
the table and a very common vector is spread over all segments.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 64


class HashForest:
    """Sorted hash strings of ``vectors`` in each of ``trees`` trees."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 1):
        self.vectors = vectors
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        keys = [self.hash(vectors, planes) for planes in self.planes]
        self.orders = [np.argsort(key, kind="stable") for key in keys]
        self.keys = [key[order] for key, order in zip(keys, self.orders, strict=True)]

    @staticmethod
    def hash(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)

    def ranges(self, queries: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """First and last places, per tree and query, of the longest common prefixes that give ``wanted`` rows."""
        hashes = [self.hash(queries, planes) for planes in self.planes]
        first = np.zeros((len(self.keys), len(queries)), np.int64)
        last = np.full_like(first, len(self.vectors))
        climbing = np.arange(len(queries))
        for dropped in range(BITS):
            low = np.uint64((1 << dropped) - 1)
            for tree, (keys, own) in enumerate(zip(self.keys, hashes, strict=True)):
                first[tree, climbing] = np.searchsorted(keys, own[climbing] & ~low, "left")
                last[tree, climbing] = np.searchsorted(keys, own[climbing] | low, "right")
            met = (last - first)[:, climbing].sum(axis=0)
            climbing = climbing[met < wanted]
            if not len(climbing):
                return first, last
        first[:, climbing], last[:, climbing] = 0, len(self.vectors)
        return first, last

    def search(self, queries: np.ndarray, wanted: float):
        """For each query, the numbers of its candidates."""
        first, last = self.ranges(queries, wanted)
        for i in range(len(queries)):
            met = np.zeros(len(self.vectors), bool)
            for order, start, end in zip(self.orders, first[:, i], last[:, i], strict=True):
                met[order[start:end]] = True
            yield np.flatnonzero(met)


def nearest(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of largest inner product with ``query``, and the products; ties go to smaller ids."""
    scores = vectors @ query
    if len(ids) > k:
        least = np.partition(scores, -k)[-k]
        near = scores >= least - 1e-9 * max(1.0, abs(least))
        ids, vectors = ids[near], vectors[near]
    scores = (vectors * query).sum(axis=1)  # summed alike for every row, so equal vectors get equal scores
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                       vector: str = "embedding", trees: int = 16, share: float = 1.2,
                       segment_rows: int = 8192) -> DataFrame:
    """For each row that ``is_query`` selects, its ``k`` nearest other rows: query_id, rank, vec_id, score.

    A search climbs until the trees together have met ``share`` times the rows
    of a segment (a row met in several trees counts each time). Lower it where
    near rows are much nearer than others. Rows take no part if their id or
    vector is null or the vector is zero or has a null or non-finite component.
    Only vectors of equal length are compared.
    """
    parts = F.col(vector)
    sound = (F.col(id_column).isNotNull() & parts.isNotNull() & F.exists(parts, lambda x: x != 0)
             & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = df.where(F.coalesce(sound, F.lit(False))).select(
        F.col(id_column).cast("long").alias("id"), parts.cast("array<double>").alias("vector"),
        F.size(parts).alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    segments, blocks = (max(1, math.ceil(n / segment_rows)) for n in (total, asking))
    spread = F.xxhash64("id")
    stored = rows.select("id", "vector", "length", F.pmod(spread, F.lit(segments)).cast("int").alias("segment"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    queries = rows.where("asks").select(
        "id", "vector", "length", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"),
        F.pmod(spread, F.lit(blocks)).cast("int").alias("block"))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            ids, vectors = own["id"].to_numpy(), np.stack(own["vector"].to_numpy())
            wanted = np.stack(asked["vector"].to_numpy())
            forest = HashForest(vectors, trees)
            enough = max(share * len(ids), trees * (k + 1))  # k others at least, even if every tree meets the same rows
            for query_id, query, near in zip(asked["id"], wanted, forest.search(wanted, enough), strict=True):
                near = near[ids[near] != query_id]
                best, scores = nearest(ids[near], vectors[near], query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["length", "segment", "block"]
    found = stored.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
