"""Joining near-duplicate texts by the Jaccard similarity of their word shingles.

Texts with the same shingles are one class from the start. Each class gets a
MinHash signature, which is cut into several paths, one for each tree of an
LSH forest. Classes meet where they share the beginning of a path. That
beginning is shortened from the whole path until similar classes meet with the
target recall. Similarities are then computed exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendlane.llm.batches import map_batches, texts_of
from sendlane.llm.words import mixed, sequence_hashes, word_hashes
from sendlane.session import stored

TREES, PATH = 16, 8
PIVOTS = 8
BLOCK_TEXTS, BLOCK_BYTES = 256, 4 << 20  # of one class that are compared with as many others at a time


def prefix_length(similarity: float, recall: float) -> int:
    """The longest path beginning that texts of this similarity share in some tree with at least this probability."""
    length = PATH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct 32-bit hashes of all ``length`` consecutive words, or of all words if there are fewer."""
    return np.unique((sequence_hashes(words, min(length, max(len(words), 1))) >> np.uint64(32)).astype(np.uint32))


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of ``TREES * PATH`` hash functions."""
    seeds = mixed(np.arange(1, 2 * TREES * PATH + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
    smallest = np.full(TREES * PATH, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(found), 4096):
        values = (found[None, at : at + 4096] ^ seeds[0]) * (seeds[1] | np.uint32(1))
        smallest = np.minimum(smallest, (values ^ (values >> np.uint32(15))).min(axis=1))
    return smallest


def describe(documents: DataFrame, length: int, prefix: int) -> DataFrame:
    """``doc_id, same, shingles, sketch, keys``: what each text is compared by; ``same`` is null without words."""

    def work(batch: pa.RecordBatch) -> dict:
        same, sets, sketches, keys = [], [], [], []
        for words in word_hashes([text.lower().encode() for text in texts_of(batch)]):
            found = shingles(words, length) if len(words) else None
            smallest = None if found is None else signature(found)
            same.append(None if found is None else hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            sets.append(None if found is None else found.tobytes())
            sketches.append(None if found is None else smallest.astype(np.uint8).tobytes())
            paths = [] if found is None else smallest.reshape(TREES, PATH)[:, :prefix].astype(np.uint64)
            keys.append([int(k) for k in mixed(sequence_of(paths)).view(np.int64)] if len(paths) else [])
        return {
            "doc_id": batch.column("doc_id"), "same": pa.array(same, pa.binary()), "shingles": pa.array(sets, pa.binary()),
            "sketch": pa.array(sketches, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64())),
        }

    def sequence_of(paths: np.ndarray) -> np.ndarray:
        """One value for each tree and path beginning."""
        total = np.arange(1, len(paths) + 1, dtype=np.uint64)
        for column in paths.T:
            total = mixed(total) + column
        return total

    schema = "doc_id long, same binary, shingles binary, sketch binary, keys array<long>"
    return map_batches(documents.select("doc_id", "text"), work, schema)


def similar(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Add ``alike``, whether the shingle sets of ``a`` and ``b`` are at least ``least`` similar.

    Sketches, one byte of each hash function, first rule out pairs that are
    more than five standard errors below ``least``.
    """

    def with_column(df: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            df = df.join(classes.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return df

    hopeless = least - 5 * (least * (1 - least) / (TREES * PATH)) ** 0.5

    def estimate(batch: pa.RecordBatch) -> dict:
        a, b = (np.frombuffer(b"".join(batch.column(f"sketch_{s}").to_pylist()), np.uint8).reshape(-1, TREES * PATH) for s in "ab")
        return {"a": batch.column("a"), "b": batch.column("b"), "likely": pa.array((a == b).mean(axis=1) >= hopeless)}

    def compare(batch: pa.RecordBatch) -> dict:
        alike = []
        for a, b in zip(batch.column("shingles_a").to_pylist(), batch.column("shingles_b").to_pylist()):
            a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
            common = len(np.intersect1d(a, b, assume_unique=True))
            alike.append(common >= least * (len(a) + len(b) - common))
        return {"a": batch.column("a"), "b": batch.column("b"), "alike": pa.array(alike, pa.bool_())}

    likely = map_batches(with_column(pairs, "sketch"), estimate, "a long, b long, likely boolean").where("likely").drop("likely")
    return map_batches(with_column(likely, "shingles"), compare, "a long, b long, alike boolean").where("alike").drop("alike")


def rarest_shingles(classes: DataFrame, least: float) -> DataFrame:
    """``doc_id, size, shingle, at``: each text's rarest shingles among these texts, numbered from 0.

    They are just so many that two texts without a common one are less than ``least`` similar.
    """

    def work(batch: pa.RecordBatch) -> dict:
        sets = [np.frombuffer(found, np.int32) for found in batch.column("shingles").to_pylist()]
        sizes = np.array([len(found) for found in sets])
        return {
            "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sets)), sizes))),
            "size": pa.array(np.repeat(sizes, sizes), pa.int32()), "shingle": pa.array(np.concatenate(sets)),
        }

    rows = map_batches(classes.select("doc_id", "shingles"), work, "doc_id long, size int, shingle int")
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n"))
    order = Window.partitionBy("doc_id").orderBy("n", "shingle")
    ranked = rows.join(counts, "shingle").withColumn("at", F.row_number().over(order) - 1).drop("n")
    return ranked.where(F.col("at") <= F.col("size") * (1 - least) + 1e-6)


def sharing_rarest(rare: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of an ``apart`` text and one of another class that may be similar by their rarest shingles.

    All shingles are in one order, so texts have in common at most what follows their first common one.
    """
    x, y = (rare.select("shingle", *(F.col(c).alias(f"{side}_{c}") for c in rare.columns if c != "shingle")) for side in "xy")
    needed = (F.col("x_size") + F.col("y_size")) * (least / (1 + least)) - 1e-6
    enough = (F.col("x_size") - F.col("x_at") >= needed) & (F.col("y_size") - F.col("y_at") >= needed)
    pairs = x.where("x_apart").join(y, "shingle").where(enough & F.expr("x_class_id != y_class_id"))
    return pairs.select(F.least("x_doc_id", "y_doc_id").alias("a"), F.greatest("x_doc_id", "y_doc_id").alias("b")).distinct()


def smallest_connected(links: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every end of the links ``a, b``: the smallest id it is connected with.

    Every round each id takes the smallest label among its neighbours and
    then that label's own label, until no label changes.
    """
    both = stored(links.union(links.select("b", "a")).toDF("doc_id", "other").distinct(), "links")
    labels = stored(both.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("class_id")), "labels")
    while True:
        near = (
            both.join(labels.toDF("other", "near"), "other").groupBy("doc_id").agg(F.min("near").alias("near"))
            .join(labels, "doc_id").select("doc_id", F.least("near", "class_id").alias("class_id"), F.col("class_id").alias("old"))
        )
        jumped = near.join(labels.toDF("class_id", "further"), "class_id", "left").select(
            "doc_id", F.least("class_id", F.coalesce("further", "class_id")).alias("class_id"), "old"
        )
        after = stored(jumped, "labels")
        labels = after.drop("old")
        if after.where("class_id != old").isEmpty():
            return labels


def alike_in_blocks(left: list[np.ndarray], right: list[np.ndarray], least: float) -> np.ndarray:
    """Whether each shingle set of ``left`` is at least ``least`` similar to each of ``right``."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)))
    for at in range(0, len(both), 4096):
        part = both[at : at + 4096]
        x, y = (np.array([np.isin(part, found, assume_unique=True) for found in side], dtype=np.float32) for side in (left, right))
        common += x @ y.T
    sizes = np.add.outer([len(found) for found in left], [len(found) for found in right])
    return common >= least * (sizes - common)


def count_links(members: DataFrame, least: float) -> DataFrame:
    """``doc_id, n_links``: how many texts of its ``class_id`` each text is at least ``least`` similar to, if any.

    Every two texts of a class are compared. Large classes are dealt into
    blocks, and each pair of blocks is one piece of work.
    """
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES))
    several = members.groupBy("class_id").agg(F.count("*").alias("n"), blocks.alias("blocks")).where("n > 1").drop("n")
    placed = members.join(several, "class_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = met.groupBy("class_id", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).agg(
        F.collect_list("doc_id").alias("ids"), F.collect_list("block").alias("places"), F.collect_list("shingles").alias("sets")
    )

    def count(batch: pa.RecordBatch) -> dict:
        doc_ids, counts = [], []
        for x, y, ids, places, sets in zip(*(batch.column(name) for name in ("x", "y", "ids", "places", "sets"))):
            ids, first = np.array(ids.as_py()), np.array(places.as_py()) == x.as_py()
            found = [np.frombuffer(one, np.uint32) for one in sets.as_py()]
            left = [one for one, inside in zip(found, first) if inside]
            right = left if x == y else [one for one, inside in zip(found, first) if not inside]
            if left and right:
                alike = alike_in_blocks(left, right, least)
                doc_ids.append(ids[first])
                counts.append(alike.sum(axis=1) - (x == y))
                if x != y:
                    doc_ids.append(ids[~first])
                    counts.append(alike.sum(axis=0))
        return {"doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *doc_ids])), "n": pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))}

    return map_batches(pairs, count, "doc_id long, n long").groupBy("doc_id").agg(F.sum("n").alias("n_links"))


def near_duplicates(documents: DataFrame, least: float = 0.8, length: int = 5, recall: float = 0.998) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of at least ``least``.

    A shingle is ``length`` consecutive words in lower case; a shorter text is
    one shingle. Returns ``doc_id, class_id, n_links``, one row for each input
    row. ``class_id`` is the smallest id of the texts that links connect, and
    ``n_links`` the number of different texts that the text is similar to.
    Null and empty texts are classes of their own. Repeated rows are the same
    text, so they add no links.
    """
    described = stored(describe(documents, length, prefix_length(least, recall)).withColumn("row", F.monotonically_increasing_id()), "described")
    first = described.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first"))
    copies = stored(described.select("doc_id", "row", "same").join(first, "same", "left").select("doc_id", "row", "first"), "copies")
    once = copies.where("doc_id = first").groupBy("doc_id").agg(F.min("row").alias("once"))
    classes = described.join(once, "doc_id").where("row = once").drop("row", "once")

    places = classes.select("doc_id", F.explode("keys").alias("key"))
    leaders = places.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = stored(places.join(leaders, "key"), "met")
    to_leader = met.where("doc_id > leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(similar(to_leader, classes, least), "links_to_first")

    # A text unlike the first of its group may still be like others there. Most such texts join it through one of
    # a few texts that are like the first; only the rest are compared with the whole group.
    members = met.where("doc_id > leader")
    first_links = links.toDF("leader", "doc_id")
    apart = stored(members.join(first_links, ["leader", "doc_id"], "left_anti").select("key", "doc_id"), "apart")
    chosen = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(PIVOTS)]
    pivots = members.join(first_links, ["leader", "doc_id"]).groupBy("key").agg(F.array_distinct(F.array(*chosen)).alias("pivots"))
    tried = stored(
        apart.join(pivots, "key").withColumn("pivot", F.explode("pivots"))
        .select("key", "doc_id", F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")),
        "tried",
    )
    through = stored(similar(tried.select("a", "b").distinct(), classes, least), "links_to_pivots")
    links = stored(links.union(through).distinct(), "first_links")

    # Texts that links connect are in one class already. Others in the same groups are compared where they share rare shingles.
    placed = met.join(smallest_connected(links), "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    placed = stored(placed, "placed")
    main = placed.where("doc_id = leader").select("key", F.col("class_id").alias("main"))
    outside = stored(placed.join(main, "key").where("class_id != main").select("key", "doc_id"), "outside")
    mixed_groups = placed.join(outside.select("key").distinct(), "key", "left_semi").select("doc_id", "class_id").distinct()
    known = mixed_groups.join(outside.select("doc_id", F.lit(True).alias("apart")).distinct(), "doc_id", "left").fillna(False, ["apart"])
    rare = stored(rarest_shingles(classes.join(known, "doc_id", "left_semi"), least).join(known, "doc_id"), "rare")
    further = sharing_rarest(rare, least)
    links = stored(links.union(similar(further, classes, least)).distinct(), "all_links")

    # Connecting a class takes few of its links, so they are counted afterwards.
    members = stored(smallest_connected(links), "members")
    counts = count_links(classes.select("doc_id", "shingles").join(members, "doc_id"), least).withColumnRenamed("doc_id", "first")
    connected = members.withColumnRenamed("doc_id", "first")
    return copies.join(connected, "first", "left").join(counts, "first", "left").select(
        "doc_id", F.coalesce("class_id", "first", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
