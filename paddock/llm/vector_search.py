"""Exact top-k search by inner product over an impact-ordered index.

Vectors are split into blocks. A block keeps posting segments: the vectors that
share a value in a dimension, and so add the same to a query's scores. A query
processes segments by descending impact. What a vector can still gain is
bounded by the largest segment left in each dimension, so the search of a block
stops once few vectors can reach the k best; these are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.tables import corpus_table, stored

#: Least impact of the segments processed before each stop test, as a share of the highest impact.
LEVELS = np.array([0.3, 0.1, 0.03, 0.0])


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component x, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """False for vectors that are NULL or hold a NULL, NaN or infinite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


class ImpactIndex:
    """Posting segments of one block: per dimension and value, the vectors that hold the value there."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.members = np.argsort(vectors, axis=0, kind="stable").T.ravel()
        values = np.sort(vectors, axis=0).T
        changes = np.ones(values.shape, bool)
        changes[:, 1:] = values[:, 1:] != values[:, :-1]
        self.starts = np.flatnonzero(changes)
        self.sizes = np.diff(np.append(self.starts, values.size))
        self.dims, self.values = self.starts // len(ids), values.ravel()[self.starts]
        self.first_of_dim = np.searchsorted(self.dims, np.arange(len(values)))

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(vec_id, score) of the ``k`` best vectors with another id, ties to the smaller id."""
        possible = self.ids != query_id
        others = possible.copy()
        if len(self.starts) and others.sum() > k:
            impact = query[self.dims] * self.values
            impact -= np.minimum.reduceat(impact, self.first_of_dim)[self.dims]  # from 0 up in every dimension
            total, above = np.zeros(len(self.ids)), impact.max() + 1
            for least in (above * LEVELS).astype(np.int64):
                segments = np.flatnonzero((impact >= least) & (impact < above))
                sizes, above = self.sizes[segments], least
                places = np.arange(sizes.sum()) + np.repeat(self.starts[segments] - np.cumsum(sizes) + sizes, sizes)
                total += np.bincount(self.members[places], np.repeat(impact[segments], sizes), len(total))
                left = np.maximum.reduceat(np.where(impact < least, impact, 0), self.first_of_dim).sum()
                possible = others & (total + left >= np.partition(total[others], -k)[-k])
                if possible.sum() <= 8 * k:
                    break
        rows = possible.nonzero()[0]
        scores = self.vectors[rows] @ query
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return list(zip(self.ids[rows[first]].tolist(), scores[first].tolist(), strict=True))


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors of another id.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Queries meet all
    vectors in blocks of bounded size. Shorter vectors count as padded with
    zeros; rows that share the query's id are all its own.
    """
    blocks = max(1, math.ceil(vectors.count() / block_rows))
    batches = max(1, math.ceil(queries.count() / block_rows))

    def search(of_block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(of_block) and len(asked):
            dims = max(of_block["vector"].map(len).max(), asked["vector"].map(len).max())
            index = ImpactIndex(of_block["vec_id"].to_numpy(), _matrix(of_block["vector"], dims))
            for query_id, query in zip(asked["vec_id"].tolist(), _matrix(asked["vector"], dims), strict=True):
                found += [(query_id, vec_id, score) for vec_id, score in index.best(query_id, query, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    dealt = vectors.select("vec_id", "vector", part(blocks).alias("block"), numbers(batches).alias("batch"))
    asked = queries.select("vec_id", "vector", part(batches).alias("batch"), numbers(blocks).alias("block"))
    found = dealt.groupBy("block", "batch").cogroup(asked.groupBy("block", "batch")).applyInPandas(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by inner product of 8-bit components."""
    vectors = corpus_table(spark, folder, "embeddings").filter(usable(F.col("embedding")))
    vectors = stored(vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")), "vectors")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"))


#: What ``nearest_embeddings`` returns, in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS DOUBLE)) AS x
    FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0),
pairs AS (
    SELECT q.vec_id AS query_id, v.vec_id, CAST(list_dot_product(q.x, v.x) AS BIGINT) AS score
    FROM v AS q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM pairs QUALIFY rank <= 5
"""
