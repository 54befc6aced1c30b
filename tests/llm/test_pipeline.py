import os

import pyarrow as pa

import corpus_pipeline
from sendlane.llm.decontamination import find_benchmark
from sendlane.llm.queries import read
from sendlane.session import stored


def test_rows_delivered_twice_are_kept_once(spark, table, prose):
    text, other = " ".join(prose("a", 30)), " ".join(prose("b", 30))
    rows = [(1, text), (1, text), (2, text + " end"), (3, other), (None, other), (None, other)]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(rows), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, other), (0, other), (1, text), (3, other)]


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == before.columns
        assert 0 < docs.count() <= before.count(), name
    assert find_benchmark(docs, read(spark, folder, "benchmark")).where("contaminated").isEmpty()
    packed = corpus_pipeline.pack_batches(spark, docs, folder)
    assert sorted(r.doc_id for r in packed.select("doc_id").collect()) == sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"texts": [batch.num_rows], "bytes": [batch.nbytes]})

    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('x', 5000) as text")
    before = dict(spark.conf.getAll)
    found = stored(texts.mapInArrow(sizes, "texts long, bytes long"), "sizes").collect()
    assert sum(r.texts for r in found) == 4000
    assert max(r.bytes for r in found) < 5_000_000
    assert dict(spark.conf.getAll) == before
