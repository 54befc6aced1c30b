"""How differently the sources of each language use words.

Texts are never cut into strings. Each task points at the beginning of every
word in the Arrow buffer of its texts and sorts these pointers, eight letters
at a time. Equal pointers are then neighbours, and each run of them gives a
word's documents and occurrences by source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendlane.llm.batches import in_shards, in_workers, ship_package
from sendlane.session import stored

SCALE = 1_000_000_000
CELLS = 1 << 21  # terms times sources that are compared at a time
BYTES_AT_A_TIME = 8

LETTERS = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text begins and the last ends. There may be no null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    found = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return found[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_pointers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and how long it is; a word ends with its text."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = LETTERS[data]
    begins, ends = inside[:-1].copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words, and the place in it where each run of equal words begins.

    A multikey sort: each round sorts the runs that are equal so far by the
    next eight bytes, and goes on with those that have longer words.
    """
    padded = np.concatenate([data, np.zeros(BYTES_AT_A_TIME, np.uint8)])
    order, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    places, depth = np.arange(len(starts)), 0
    while len(places):
        words = order[places]
        key = np.zeros(len(words), np.uint64)
        left = lengths[words] - depth
        for i in range(BYTES_AT_A_TIME):
            letter = padded[np.minimum(starts[words] + depth + i, len(data))]
            key = key << np.uint64(8) | np.where(left > i, letter, 0).astype(np.uint64)
        sequence = np.lexsort((key, run[places]))
        order[places], key, before = words[sequence], key[sequence], run[places]
        fresh = np.append(True, (key[1:] != key[:-1]) | (before[1:] != before[:-1]))
        group = np.cumsum(fresh) - 1
        run[places] = places[fresh][group]
        depth += BYTES_AT_A_TIME
        longer = np.bincount(group, lengths[order[places]] > depth) > 0
        places = places[longer[group]]
    return order, np.flatnonzero(run == np.arange(len(run)))


def cut_strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The strings at some pointers."""
    ends = np.cumsum(lengths)
    letters = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[letters].tobytes())])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n_docs, n`` of each shard of texts."""
    for shard in in_shards(batches):
        data, bounds = text_buffer(shard.column("text"))
        data = LOWER[data]
        starts, lengths = word_pointers(data, bounds)
        order, firsts = sort_pointers(data, starts, lengths)
        term = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(order))))
        doc = np.searchsorted(bounds, starts[order], side="right") - 1
        in_docs, times = np.unique(term * shard.num_rows + doc, return_counts=True)
        groups = pa.StructArray.from_arrays([shard.column("lang"), shard.column("source")], ["lang", "source"])
        numbers: dict[tuple, int] = {}
        group_of = np.array([numbers.setdefault((g["lang"], g["source"]), len(numbers)) for g in groups.to_pylist()], dtype=np.int64)
        kept, place = np.unique(in_docs // shard.num_rows * len(numbers) + group_of[in_docs % shard.num_rows], return_inverse=True)
        langs, sources = (pa.array([key[i] for key in numbers], pa.string()) for i in (0, 1))
        first = order[firsts]
        yield pa.RecordBatch.from_pydict({
            "lang": langs.take(pa.array(kept % len(numbers))), "source": sources.take(pa.array(kept % len(numbers))),
            "term": cut_strings(data, starts[first], lengths[first]).take(pa.array(kept // len(numbers))),
            "n_docs": pa.array(np.bincount(place, minlength=len(kept)), pa.int64()),
            "n": pa.array(np.bincount(place, times, len(kept)).astype(np.int64)),
        })


def smoothed(n: str | Column, total: str, terms: str) -> Column:
    """A word's share of all words in parts of ``SCALE``, as if each term had occurred twice more; at least 1."""
    whole = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("decimal(20,0)") for c in (n, total, terms)]
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (whole[0] + 2), F.greatest(whole[1] + 2 * whole[2], F.lit(1))) + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def compare_sources(block: pa.Table) -> pa.Table:
    """Summed differences of every two sources over a block of one language's terms.

    Rows without a term tell each source's share of a term that it lacks.
    """
    lang, term = block.column("lang")[0], block.column("term").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    source, p = np.array(block.column("source").to_pylist(), dtype=object), block.column("p").to_numpy()
    absent = term < 0
    names, base = source[absent], p[absent]
    place = {name: i for i, name in enumerate(names)}
    terms, rows = np.unique(term[~absent], return_inverse=True)
    shares = np.repeat(base[:, None], len(terms), axis=1)
    shares[[place[name] for name in source[~absent]], rows] = p[~absent]
    a, b, value = [], [], []
    for i in range(len(names)):
        a.append(np.full(len(names) - 1, i))
        b.append(np.delete(np.arange(len(names)), i))
        value.append(difference(shares[i], shares[b[-1]]).sum(axis=1))
    a, b, value = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (a, b, value))
    return pa.table({
        "lang": pa.array([lang.as_py()] * len(a), pa.string()), "source": pa.array(names[a], pa.string()),
        "item": pa.array(names[b], pa.string()), "value": pa.array(value, pa.int64()),
    })


def source_divergence(documents: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the word use of the sources within each language.

    Terms are runs of letters (A-Z in lower case, all characters beyond ASCII)
    in at least ``min_docs`` documents of the language. A term's share ``p``
    is smoothed, and shares differ by ``(p - q)^2 / (p + q)``, rounded down.
    Returns ``lang, source, part, item, value, rank``:

    - part ``pair``: the source against every other source of its language,
      summed over all terms, the most different first.
    - part ``term``: the ``top_terms`` terms that the source uses most beyond
      the language's average.

    Null texts, languages and sources count as empty strings. A source without
    terms still has its pairs. An empty table gives no rows.
    """
    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    counted = in_workers(texts, count_words, "lang string, source string, term string, n_docs long, n long")
    found = stored(counted.groupBy("lang", "source", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n")), "term_counts")
    terms = found.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n_lang")).where(F.col("n_docs") >= min_docs)
    kept = stored(found.drop("n_docs").join(terms.drop("n_docs"), ["lang", "term"]), "kept_terms")

    # One row for each source or language.
    groups = texts.select("lang", "source").distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.sum("n_lang").alias("lang_total"), F.count("*").alias("terms"))
    sizes = groups.groupBy("lang").agg(F.count("*").alias("sources"))
    groups = stored(groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").join(sizes, "lang"), "sources")

    shares = stored(
        kept.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "terms", "sources", smoothed("n", "total", "terms").alias("p"),
            smoothed("n_lang", "lang_total", "terms").alias("q"),
        ), "shares",
    )
    blocks = F.greatest(F.ceil(F.coalesce("terms", F.lit(0)) * F.col("sources") / CELLS), F.lit(1))
    present = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), blocks).alias("block"))
    absent = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), smoothed(F.lit(0), "total", "terms").alias("p"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
    )
    ship_package(documents.sparkSession)
    compared = present.unionByName(absent).groupBy("lang", "block").applyInArrow(compare_sources, "lang string, source string, item string, value long")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    p, q = F.col("p"), F.col("q")
    own = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(own, "term").where(F.col("rank") <= top_terms))
