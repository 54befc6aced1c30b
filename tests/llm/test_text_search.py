import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from sendlane.llm.decontamination import find_benchmark
from sendlane.llm.top_k import nearest


def expected_hits(documents, items, window):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    phrases = defaultdict(set)
    for item, text in items:
        found = words(text)
        for i in range(max(len(found) - window + 1, 1) if found else 0):
            phrases[tuple(found[i : i + window])].add(str(item))
    for doc_id, text in documents:
        found, hit, matched = words(text), set(), set()
        for phrase, ids in phrases.items():
            for i in range(len(found) - len(phrase) + 1):
                if tuple(found[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    matched |= ids
        yield doc_id, len(found), len(hit), sorted(matched)


def test_benchmark_phrases_equal_brute_force(spark, table):
    items = [(1, "one two three four five six"), (2, "Été! two"), (2, "a a a a"), (3, None), (4, "--"), (5, "three four five six")]
    texts = [
        None, "", "...", "ONE,two three-four five six", "x two three four five y", "été two été Two", "Été two", "a a a a a a", "one two three four",
        "six five four three two one", "three four five six " * 50,
    ]
    documents = list(enumerate(texts))
    found = find_benchmark(table(documents, extra="row"), spark.createDataFrame(items, "item_id long, text string"), window=4)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect())
    assert got == list(expected_hits(documents, items, 4))


def test_near_phrases_match_with_slack(spark, table):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    documents = table([(1, "red big green blue"), (2, "red x y z green blue"), (3, "red green")])
    assert [r.doc_id for r in find_benchmark(documents, items, slack=1).where("contaminated").collect()] == [1]
    assert find_benchmark(documents, items).where("contaminated").count() == 0


def test_no_benchmark_items(spark, table):
    rows = find_benchmark(table([(1, "a b")]), spark.createDataFrame([], "item_id long, text string")).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False)]


def test_nearest_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(300)]
    odd = [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest(df, F.col("vec_id") % 7 == 0, k=5, rows_per_group=80, rows_per_block=9).collect()}
    whole = np.floor(1024 * np.array([v for _, v in vectors])).astype(int)
    for q in range(0, 300, 7):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [got[q, rank] for rank in range(1, 6)] == [(i, scores[i]) for i in best]
    assert len(got) == 5 * 43
