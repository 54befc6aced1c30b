"""Mining phrases whose words stand together more often than apart.

Frequent phrases are found by partitioning. Each shard of texts is mined
completely at a support lowered to its share of the language's text: a phrase
that is frequent overall is frequent in at least one shard. The union of these
phrases are the candidates, which are then counted in all shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendlane.llm.batches import in_shards, in_workers
from sendlane.session import stored

BREAK = b"."
BREAKS = bytes(BREAK[0] if byte in b".,;:!?\n\x0b\x0c\r" else byte for byte in range(256))
SHARD_BYTES = 6 << 20
ROWS = 100_000  # that a shard hands over at a time
SALTS = 16  # copies of the word counts, so that phrases with a frequent word are looked up by many tasks
SCORE_SCALE = 1_000_000


def number_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The number of every word in order, 0 where a piece of text ends, and the words by number."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[BREAK]
    found = []
    for text in texts:
        words = text.lower().translate(BREAKS).replace(BREAK, b" . ").split()
        found.append(np.fromiter(map(numbers.__getitem__, [*words, BREAK]), np.int64, len(words) + 1))
    return np.concatenate(found), pa.array(list(numbers), pa.binary())


def count_phrases(texts: list[bytes], lengths: range) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each of the ``lengths`` all distinct phrases and their counts; the phrase of no words counts all words."""
    words, names = number_words(texts)
    ends = np.flatnonzero(words > 0)
    if 0 in lengths:
        yield pa.array([b""]), np.array([len(ends)])
    phrases, of_word = names, words
    for size in range(1, lengths.stop):
        if size > 1:
            # A phrase is the number of the phrase before its last word, and that word.
            ends = ends[ends > 0]
            ends = ends[of_word[ends - 1] > 0]
        found = words[ends] if size == 1 else of_word[ends - 1] * len(names) + words[ends]
        distinct, place, counts = np.unique(found, return_inverse=True, return_counts=True)
        if size == 1:
            phrases = names.take(pa.array(distinct))
        else:
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(distinct // len(names) - 1)), names.take(pa.array(distinct % len(names))), b" ")
        if size in lengths:
            yield phrases, counts
        of_word = np.zeros(len(words), np.int64)
        of_word[ends] = place + 1


def mine(documents: DataFrame, min_count: int, lengths: range) -> DataFrame:
    """``lang, phrase, n``: the phrases of each shard that reach its share of ``min_count``.

    ``documents`` has the ``bytes`` of its language's texts in each row, or
    null to get all phrases.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in in_shards(batches, size=SHARD_BYTES):
            langs = shard.column("lang")
            for lang in langs.unique():
                rows = shard.filter(pc.equal(langs, lang))
                texts, whole = [text.encode() for text in rows.column("text").to_pylist()], rows.column("bytes")[0].as_py()
                least = 1 if whole is None else -(-min_count * sum(map(len, texts)) // max(whole, 1))
                for phrases, counts in count_phrases(texts, lengths):
                    frequent = np.flatnonzero(counts >= least)
                    for at in range(0, len(frequent), ROWS):
                        some = frequent[at : at + ROWS]
                        yield pa.RecordBatch.from_pydict({
                            "lang": pa.repeat(lang, len(some)), "phrase": phrases.take(pa.array(some)).cast(pa.string()), "n": pa.array(counts[some], pa.int64()),
                        })

    return in_workers(documents.select("lang", "text", "bytes"), run, "lang string, phrase string, n long")


def frequent_phrases(texts: DataFrame, min_count: int, lengths: range) -> DataFrame:
    """``lang, phrase, n``: the exact count of every phrase that occurs at least ``min_count`` times, and of all words.

    Where a language has so many shards that their share of ``min_count`` is a
    single occurrence, the shards report all phrases, and the sums are final.
    In other languages the reported phrases are counted in a second pass.
    """
    pieces = texts.groupBy("lang", F.spark_partition_id().alias("piece")).agg(F.sum(F.octet_length("text")).alias("bytes"))
    shards = F.greatest(F.sum("bytes").over(Window.partitionBy("piece")) / SHARD_BYTES, F.lit(1))
    pieces = pieces.withColumn("in_shard", F.col("bytes") / shards)
    few_shards = F.when(F.sum("bytes") < min_count * F.max("in_shard"), F.sum("bytes"))
    sizes = stored(pieces.groupBy("lang").agg(few_shards.alias("bytes")), "language_sizes")
    sized = texts.join(sizes, "lang")

    def total(mined: DataFrame) -> DataFrame:
        return mined.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))

    enough = (F.col("n") >= min_count) | (F.col("phrase") == "")
    # A shard's phrases are distinct, so they go to their tasks without another aggregation before.
    found = total(mine(sized, min_count, lengths).repartition("lang", "phrase")).join(sizes, "lang")
    found = stored(found.where(F.col("bytes").isNotNull() | enough), "locally_frequent")
    candidates = found.where("bytes is not null").select("lang", "phrase")
    again = mine(sized.where("bytes is not null").withColumn("bytes", F.lit(None).cast("long")), min_count, lengths)
    counted = total(again.join(candidates, ["lang", "phrase"], "left_semi")).where(enough)
    return stored(found.where("bytes is null").drop("bytes").unionByName(counted), "frequent_phrases")


def part_of(phrase: str, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def collocations(documents: DataFrame, min_count: int = 10, longest: int = 3, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of each language, by how much their parts belong together.

    Words are separated by spaces and tabs, and phrases of 2 to ``longest``
    words don't cross punctuation or line ends; A-Z count as lower case. A
    phrase with ``a`` occurrences, cut into two parts that occur ``l`` and
    ``r`` times, scores ``1000000 * a * a / (l * r)``, rounded down, at its
    weakest cut. Phrases that are part of a longer one in at least ``inside``
    percent of their occurrences are left to that one.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts all words
    of the language. A null language is ``und``, a null text empty. Languages
    without frequent phrases and empty tables give no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # Long phrases are counted on their own, which halves what is in the shuffle at a time.
    counts = frequent_phrases(texts, min_count, range(0, 3)).unionByName(frequent_phrases(texts, min_count, range(3, longest + 1)))
    counts = counts.withColumn("size", F.size(F.split("phrase", " ")))
    words = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    counts = counts.where("phrase != ''")

    # Every cut asks for the counts of its two parts. Words are looked up in salted copies.
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    asked = phrases.select(
        "lang", "phrase", "size", "a", "k",
        F.explode(F.array(
            F.struct(F.lit("l").alias("side"), F.col("k").alias("length"), part_of("phrase", F.lit(1), F.col("k")).alias("part")),
            F.struct(F.lit("r").alias("side"), (F.col("size") - F.col("k")).alias("length"), part_of("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("part")),
        )).alias("asked"),
    ).select("lang", "phrase", "size", "a", "k", "asked.*")
    salt = F.when(F.col("length") == 1, F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).otherwise(F.lit(0).cast("long"))
    copies = F.when(F.col("size") == 1, F.lit(SALTS)).otherwise(F.lit(1)).cast("long")
    known = counts.where(F.col("size") < longest).select(
        "lang", F.col("phrase").alias("part"), F.col("n").alias("found"), F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("salt")
    )
    answered = stored(asked.withColumn("salt", salt).join(known, ["lang", "part", "salt"]), "phrase_parts")

    def side(name: str) -> Column:
        return F.max(F.when(F.col("side") == name, F.col("found"))).alias(name)

    cuts = answered.groupBy("lang", "phrase", "a", "k").agg(side("l"), side("r"))
    a, l, r = (F.col(name).cast("decimal(19,0)") for name in "alr")
    scored = cuts.withColumn("score", F.call_function("div", F.lit(SCORE_SCALE).cast("decimal(7,0)") * (a * a), l * r))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    within = answered.where((F.col("length") > 1) & (100 * F.col("a") >= inside * F.col("found"))).select("lang", F.col("part").alias("phrase")).distinct()
    best = scored.groupBy("lang", "phrase", "a").agg(weakest).join(within, ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The best of each part of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = best.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(words.withColumnRenamed("words", "n"), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
