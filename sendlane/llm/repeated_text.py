"""Removing passages that an earlier document already has.

A passage of ``window`` words repeats only if its lightest short phrase does,
by a fixed random order of phrases. So documents first exchange these phrases
alone. Those in several documents are compiled into Aho-Corasick automata,
one for each shard of documents that has them, which locate every occurrence
in the whole texts. The windows around them are then compared by a 64-bit hash
of all their words.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlane.llm.batches import map_batches, texts_of
from sendlane.llm.words import mixed, sequence_hashes, word_hashes
from sendlane.session import stored

PHRASE = 4  # words; four 16-bit word codes make a 64-bit phrase
SHARD = 16  # documents that share an automaton; its speed falls with the number of different first words


def phrase_codes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit code of each word and the phrase that begins there."""
    codes = words >> np.uint64(48)
    phrases = np.zeros(max(len(codes) - PHRASE + 1, 0), dtype=np.uint64)
    for i in range(PHRASE):
        phrases = phrases << np.uint64(16) | codes[i : i + len(phrases)]
    return codes, phrases


def lightest(weights: np.ndarray, window: int) -> np.ndarray:
    """The smallest phrase weight in each window of words."""
    inside = window - PHRASE + 1
    smallest = weights[: max(len(weights) - inside + 1, 0)]
    for i in range(1, inside):
        smallest = np.minimum(smallest, weights[i : i + len(smallest)])
    return smallest


def lightest_phrases(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id, phrase``: the distinct lightest phrases of each document's windows."""

    def work(batch: pa.RecordBatch) -> dict:
        found = []
        for words in word_hashes([text.encode() for text in texts_of(batch)]):
            found.append(np.unique(lightest(mixed(phrase_codes(words)[1]), window)))
        rows = np.repeat(np.arange(len(found)), [len(phrases) for phrases in found])
        return {"doc_id": batch.column("doc_id").take(pa.array(rows)), "phrase": pa.array(np.concatenate(found).view(np.int64))}

    return map_batches(documents.select("doc_id", "text"), work, "doc_id long, phrase long")


def compile_phrases(weights: np.ndarray) -> ahocorasick.Automaton:
    """An automaton over word codes that accepts the phrases with these weights."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    phrases = unmixed(weights)
    for codes in zip(*((phrases >> np.uint64(16 * i) & np.uint64(0xFFFF)).tolist() for i in reversed(range(PHRASE)))):
        automaton.add_word(codes)
    automaton.make_automaton()
    return automaton


def unmixed(weights: np.ndarray) -> np.ndarray:
    """The phrases that ``mixed`` turned into these weights."""
    x = weights ^ (weights >> np.uint64(32))
    x = x * np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    return x ^ (x >> np.uint64(32))


def suspect_windows(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, at, content``: position and hash of the windows whose lightest phrase is among the text's ``phrases``."""

    def work(batch: pa.RecordBatch) -> dict:
        places, contents = [], []
        for start in range(0, batch.num_rows, SHARD):
            shard = batch.slice(start, SHARD)
            automaton = compile_phrases(np.unique(shard.column("phrases").flatten().to_numpy()).view(np.uint64))
            for words in word_hashes([text.encode() for text in texts_of(shard)]):
                codes, phrases = phrase_codes(words)
                weights = mixed(phrases)
                located = np.full(len(weights), np.iinfo(np.uint64).max, dtype=np.uint64)
                firsts = np.fromiter((end for end, _ in automaton.iter(tuple(codes.tolist()))), dtype=np.int64) - PHRASE + 1
                located[firsts] = weights[firsts]
                at = np.flatnonzero(lightest(weights, window) == lightest(located, window))
                places.append(at)
                contents.append(sequence_hashes(words, window)[at])
        rows = np.repeat(np.arange(len(places)), [len(at) for at in places])
        return {
            "doc_id": batch.column("doc_id").take(pa.array(rows)),
            "at": pa.array(np.concatenate(places), pa.int32()),
            "content": pa.array(np.concatenate(contents).view(np.int64)),
        }

    return map_batches(texts.select("doc_id", "text", "phrases"), work, "doc_id long, at int, content long")


def in_several(rows: DataFrame, key: str) -> DataFrame:
    """``key`` and the smallest ``doc_id`` that has it, for keys of more than one document."""
    ends = rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return ends.where("first < last").drop("last")


def text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def remove_repeats(documents: DataFrame, window: int = 13, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every word inside a passage of ``window`` words that also stands in a document with a smaller id.

    Words are separated by ASCII white space. Repeats are judged on the input,
    so a passage goes from all documents but the first. Repeats within one
    document stay. Of documents with equal texts only the first is compared;
    the others lose all words, or none if there are fewer than ``window``.

    Returns ``doc_id, n_words, n_removed, kept``, one row for each input row.
    ``kept`` has the remaining words joined by single spaces, or the unchanged
    text if nothing was removed; a null text gives an empty one. The input
    columns named in ``carry`` follow in the struct ``carried``.
    """
    others = [F.struct(*carry).alias("carried")] if carry else []
    texts = documents.select("doc_id", "text", text_digest().alias("digest"), *others)
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))

    phrases = lightest_phrases(documents, window)
    shared = phrases.join(in_several(phrases, "phrase"), "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    suspects = stored(suspect_windows(texts.select("doc_id", "text", "digest").join(firsts.join(shared, "doc_id"), ["digest", "doc_id"]), window), "windows")
    repeated = (
        suspects.join(in_several(suspects, "content"), "content").where("doc_id > first")
        .groupBy("doc_id").agg(F.collect_set("at").alias("starts"))
    )
    answers = firsts.join(repeated, "doc_id", "left").withColumnRenamed("doc_id", "first")

    def cut(batch: pa.RecordBatch) -> dict:
        n_words, n_removed, kept = [], [], []
        columns = (batch.column(name).to_pylist() for name in ("doc_id", "first", "starts"))
        for text, doc_id, first, starts in zip(texts_of(batch), *columns):
            words = text.encode().split()
            keep = np.ones(len(words), dtype=bool)
            if doc_id != first:
                keep[:] = len(words) < window
            elif starts:
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, np.array(starts), 1)
                np.add.at(edges, np.array(starts) + window, -1)
                keep = np.cumsum(edges[:-1]) == 0
            n_words.append(len(words))
            n_removed.append(len(words) - int(keep.sum()))
            kept.append(text if keep.all() else b" ".join(word for word, stays in zip(words, keep.tolist()) if stays).decode())
        return {
            "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string()),
        } | ({"carried": batch.column("carried")} if carry else {})

    schema = "doc_id long, n_words long, n_removed long, kept string"
    if carry:
        schema += f", carried {texts.schema['carried'].dataType.simpleString()}"
    return map_batches(texts.join(answers, "digest").drop("digest"), cut, schema)


def kept_digest(kept: str = "kept") -> Column:
    """SHA-256 of the words joined by single spaces."""
    words = F.regexp_replace(F.regexp_replace(kept, r"[\x20\x09-\x0D]+", " "), "^ | $", "")
    return F.sha2(words.cast("binary"), 256)
