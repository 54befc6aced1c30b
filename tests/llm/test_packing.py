from collections import defaultdict
from itertools import combinations

import numpy as np

from sendlane.llm.packing import best_boundaries, pack


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(5)
    for _ in range(30):
        lengths = np.sort(rng.choice(np.arange(1, 40), 8, replace=False))
        counts = rng.integers(1, 20, 8)

        def padded(tops):
            return sum(n * min(t for t in tops if t >= size) for size, n in zip(lengths, counts))

        best = min(padded((*some, lengths[-1])) for some in combinations(lengths[:-1], 2))
        assert padded(best_boundaries(lengths, counts, 3)) == best


def test_every_row_gets_one_place_within_the_budget(spark):
    rng = np.random.default_rng(2)
    lengths = [int(n) for n in rng.integers(0, 300, 500)] + [None, 0, 5000, 1024] + [100] * 300
    rows = spark.createDataFrame([(i // 2, n) for i, n in enumerate(lengths)], "doc_id long, n_tokens long")
    packed = pack(rows, token_budget=1024, buckets=4, rows_per_chunk=100).collect()
    assert sorted(r.n_tokens for r in packed) == sorted(n or 0 for n in lengths)
    batches = defaultdict(list)
    for r in packed:
        assert r.n_tokens <= r.padded_to
        batches[r.bucket, r.batch].append(r)
    room_left = defaultdict(int)
    for (bucket, _), members in batches.items():
        assert sorted(r.place for r in members) == list(range(len(members)))
        top = members[0].padded_to
        assert len(members) == 1 or top * len(members) <= 1024
        room_left[bucket] += len(members) < 1024 // top
    assert max(room_left.values()) <= 1


def test_nothing_to_pack(spark):
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
