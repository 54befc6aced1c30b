"""Packing documents into padded training batches of a fixed token budget."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``lengths``, the last included, to pad up to with the least padding.

    Dynamic programming: after k rounds ``cost[j]`` is the fewest padded
    tokens that hold the sequences up to length j in k buckets.
    """
    if not len(lengths):
        return []
    size = np.concatenate([[0], lengths]).astype(np.float64)
    below = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    one_bucket = size[None, :] * (below[None, :] - below[:, None])
    one_bucket[np.tril_indices(len(size))] = np.inf
    cost = np.full(len(size), np.inf)
    cost[0] = 0
    origins, totals = [], []
    for _ in range(min(buckets, len(lengths))):
        through = cost[:, None] + one_bucket
        origins.append(through.argmin(axis=0))
        cost = through.min(axis=0)
        totals.append(cost[-1])
    end, chosen = len(size) - 1, []
    for k in range(int(np.argmin(totals)), -1, -1):
        chosen.append(int(size[end]))
        end = origins[k][end]
    return chosen[::-1]


def pack(
    lengths: DataFrame, token_budget: int = 16_384, buckets: int = 16, step: int = 16, rows_per_chunk: int = 50_000
) -> DataFrame:
    """Deal sequences into length buckets and fill batches of ``token_budget`` padded tokens in each bucket.

    ``lengths`` has ``doc_id`` and ``n_tokens`` (null: 0) and is read several
    times, so store it first. Bucket lengths are multiples of ``step`` that
    minimise the padding of all sequences. Longer sequences than the budget
    are kept whole, each in a batch of its own, in the last bucket.

    Returns ``doc_id, n_tokens, bucket, padded_to, batch, place``, one row for
    each input row. ``batch`` counts from 0 in its bucket, ``place`` in its
    batch. Only the last batch of a bucket can have room left.
    """
    sized = lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).withColumn(
        "rounded", F.greatest(F.ceil(F.col("n_tokens") / step), F.lit(1)) * step
    )
    fits = F.col("rounded") <= token_budget
    # One row for each multiple of step up to the budget, and one for all longer sequences.
    counts = dict(sized.groupBy(F.when(fits, F.col("rounded"))).count().collect())
    total, _ = sum(counts.values()), counts.pop(None, 0)
    histogram = sorted(counts.items())
    tops = best_boundaries(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets)
    bucket, padded_to = F.lit(len(tops)), F.col("n_tokens")
    for k in range(len(tops) - 1, -1, -1):
        inside = F.col("rounded") <= tops[k]
        bucket, padded_to = F.when(inside, k).otherwise(bucket), F.when(inside, tops[k]).otherwise(padded_to)

    # A bucket can hold most of the rows, so they are numbered in chunks that follow each other.
    chunks = total // rows_per_chunk + 1
    dealt = sized.select(
        "doc_id", "n_tokens", bucket.alias("bucket"), padded_to.cast("long").alias("padded_to"),
        F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(chunks)).alias("chunk"),
    )
    before = F.coalesce(
        F.sum("count").over(Window.partitionBy("bucket").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = dealt.groupBy("bucket", "chunk").count().select("bucket", "chunk", before.alias("before"))
    in_chunk = F.row_number().over(Window.partitionBy("bucket", "chunk").orderBy("doc_id", "n_tokens"))
    number = F.col("before") + F.col("in_chunk") - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest("padded_to", F.lit(1))))
    return (
        dealt.withColumn("in_chunk", in_chunk)
        .join(offsets, ["bucket", "chunk"])
        .select(
            "doc_id", "n_tokens", "bucket", "padded_to",
            F.floor(number / room).alias("batch"), (number % room).cast("int").alias("place"),
        )
    )
