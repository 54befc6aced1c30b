"""Finding benchmark passages in documents with a positional inverted index.

The index holds where each benchmark word stands in each document. A phrase is
looked up from its rarest word: every place of that word suggests where the
phrase would start, and the places of the other words, less their offsets in
the phrase, must agree.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlane.session import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END = ""  # indexed after a document's last word


def words(text: str) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case. A null text has none."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def item_phrases(items: DataFrame, window: int) -> DataFrame:
    """``item_id, phrase``: every ``window`` consecutive words of each item, or all words of a shorter one."""
    last = F.greatest(F.size("words") - window, F.lit(0)) + 1
    starts = F.sequence(F.lit(1), last)
    return (
        items.select("item_id", words("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("phrase"))
        .distinct()
    )


def build_index(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Store ``term_id, row, pos`` for every occurrence of a ``term`` of ``vocabulary``.

    ``row`` numbers the documents. The posting of ``END`` also has the
    document's ``doc_id``; its position is the number of words.
    """
    numbered = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    placed = numbered.select("doc_id", "row", F.posexplode(F.concat(words("text"), F.array(F.lit(END)))).alias("pos", "term"))
    doc_id = F.when(F.col("term") == END, F.col("doc_id")).alias("doc_id")
    # The vocabulary is a stored table, so Spark knows its size and broadcasts it only if it is small.
    return stored(placed.join(vocabulary, "term").select("term_id", "row", "pos", doc_id), "postings")


def find_phrases(postings: DataFrame, phrase_terms: DataFrame, slack: int = 0) -> DataFrame:
    """``row, phrase_id, places``: the documents' matches and the positions of their words.

    ``phrase_terms`` has ``phrase_id, offset, term_id, size``. With ``slack``
    0 only exact phrases match; otherwise each word may stand up to that many
    words away from its place beside the rarest one.
    """
    frequency = postings.groupBy("term_id").count()
    rarest = (
        phrase_terms.join(frequency, "term_id")
        .groupBy("phrase_id")
        .agg(F.min(F.struct("count", "offset", "term_id")).alias("rarest"))
        .select("phrase_id", F.col("rarest.offset").alias("anchor"), F.col("rarest.term_id").alias("term_id"))
    )
    starts = (
        postings.join(stored(rarest, "rarest"), "term_id")
        .select("row", "phrase_id", (F.col("pos") - F.col("anchor")).alias("start"))
        .where(F.col("start") >= -slack)
    )
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    expected = (
        starts.join(phrase_terms, "phrase_id")
        .withColumn("shift", shifts)
        .withColumn("pos", (F.col("start") + F.col("offset") + F.col("shift")).cast("int"))
    )
    return (
        expected.join(postings.select("term_id", "row", "pos"), ["term_id", "row", "pos"])
        .groupBy("row", "phrase_id", "start", "size")
        .agg(F.collect_set("offset").alias("found"), F.collect_set("pos").alias("places"))
        .where(F.size("found") == F.col("size"))
        .select("row", "phrase_id", "places")
    )


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Measure how much of each document occurs in benchmark items.

    ``documents`` has ``doc_id, text`` and ``benchmark`` ``item_id, text``.
    Returns one row for each input row: ``doc_id``, its number of words
    ``n_words``, those inside a matching phrase ``n_hit``, the matching items
    ``n_items`` and ``items`` (their ids as text, sorted) and ``contaminated``.
    Items of one id count as one, and an item without id is matched but not
    listed. Texts without words match nothing.
    """
    phrases = stored(
        item_phrases(benchmark, window).groupBy("phrase").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .withColumn("phrase_id", F.monotonically_increasing_id()),
        "phrases",
    )
    end = phrases.sparkSession.range(1).select(F.lit(END).alias("term"))
    terms = phrases.select(F.explode("phrase").alias("term")).union(end)
    vocabulary = stored(terms.distinct().withColumn("term_id", F.monotonically_increasing_id()), "vocabulary")
    postings = build_index(documents, vocabulary)
    phrase_terms = stored(
        phrases.select("phrase_id", F.size("phrase").alias("size"), F.posexplode("phrase").alias("offset", "term"))
        .join(vocabulary, "term").drop("term"),
        "phrase_terms",
    )
    matches = stored(find_phrases(postings, phrase_terms, slack), "matches")
    hits = matches.select("row", F.explode("places").alias("pos")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    items = (
        matches.select("row", "phrase_id").distinct().join(phrases.select("phrase_id", "items"), "phrase_id")
        .select("row", F.explode("items").alias("item")).groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    ends = postings.join(vocabulary.where(F.col("term") == END), "term_id")
    return (
        ends.join(hits, "row", "left").join(items, "row", "left")
        .select(
            "doc_id", F.col("pos").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.greatest(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
