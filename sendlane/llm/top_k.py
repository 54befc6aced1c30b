"""Exact nearest neighbours by inner product, pruned block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendlane.llm.batches import ship_package
from sendlane.session import stored


def whole_components(embedding: str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component, or null for a vector with null or non-finite components."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


class Block:
    """Consecutive vectors with the range of each component."""

    def __init__(self, ids: list[int], vectors: list[list[int]]):
        self.ids = np.array(ids)
        self.vectors = matrix(vectors, max(map(len, vectors), default=0))
        self.low, self.high = self.vectors.min(axis=0), self.vectors.max(axis=0)

    def bound(self, query: np.ndarray) -> int:
        """No vector of this block scores higher."""
        query = query[: len(self.low)]
        return int(np.maximum(query * self.low[: len(query)], query * self.high[: len(query)]).sum())

    def scores(self, query: np.ndarray) -> np.ndarray:
        query = query[: self.vectors.shape[1]]
        return self.vectors[:, : len(query)] @ query


def best_in_blocks(query_id: int, query: np.ndarray, blocks: list[Block], k: int) -> list[tuple[int, int]]:
    """The k best ``(score, id)`` for one query, ties to the smaller id.

    Blocks are scored from the highest bound down until none left can reach
    the k-th score.
    """
    bounds = [block.bound(query) for block in blocks]
    ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in sorted(range(len(blocks)), key=lambda i: -bounds[i]):
        if len(ids) == k and bounds[at] < scores[-1]:
            break
        block = blocks[at]
        others = block.ids != query_id
        ids, scores = np.concatenate([ids, block.ids[others]]), np.concatenate([scores, block.scores(query)[others]])
        best = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[best], scores[best]
    return list(zip(scores.tolist(), ids.tolist()))


def nearest(
    vectors: DataFrame, queries: Column, k: int = 10, rows_per_group: int = 20_000, rows_per_block: int = 500
) -> DataFrame:
    """For every row that ``queries`` selects, its ``k`` other rows with the highest integer inner product.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows without an id or with
    an unusable vector take no part; missing components of a shorter vector
    are zeros. Vectors are dealt into groups of neighbouring ids, each with
    its own blocks, and the queries visit each group in portions.

    Returns ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``.
    """
    usable = stored(
        vectors.select("vec_id", whole_components("embedding").alias("vector")).where("vec_id is not null and vector is not null"),
        "vectors",
    )
    groups = usable.count() // rows_per_group + 1
    portions = groups // 10 + 1
    each_portion, each_group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (portions, groups))
    grouped = usable.repartitionByRange(groups, "vec_id").select(
        F.spark_partition_id().alias("group"), each_portion.alias("portion"), "vec_id", "vector"
    )
    asked = usable.where(queries).select(
        each_group.alias("group"), F.pmod(F.xxhash64("vec_id"), F.lit(portions)).cast("int").alias("portion"),
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
    )

    def search(key, rows: pa.Table, queries: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, found = rows["vec_id"].to_pylist(), rows["vector"].to_pylist()
        blocks = [Block(ids[i : i + rows_per_block], found[i : i + rows_per_block]) for i in range(0, len(ids), rows_per_block)]
        out = [
            (query_id, vec_id, score)
            for query_id, query in zip(queries["query_id"].to_pylist(), queries["query"].to_pylist())
            for score, vec_id in best_in_blocks(query_id, np.array(query, dtype=np.int64), blocks, k)
        ]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    ship_package(vectors.sparkSession)
    matched = grouped.groupBy("group", "portion").cogroup(asked.groupBy("group", "portion"))
    found = matched.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
