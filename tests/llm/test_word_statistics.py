"""Collocations and source differences against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sendlane.llm.collocations import collocations
from sendlane.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, rank int"
SCALE = 10**9

# Made-up texts, with odd separators, cases and lengths.
ODD = [None, "", " ", "...", "A b", "a\tb", "a b c", "É é", "x\x1cy z", "1 2 3", "a b. c\r\nd"]


def random_documents(seed, count, words, langs, sources):
    rng = np.random.default_rng(seed)
    for i in range(count):
        size = int(rng.integers(0, 60))
        parts = [words[int(k)] + (", ", "\n", " ", "  ", "\t", " ")[int(rng.integers(6))] for k in rng.zipf(1.3, size) % len(words)]
        yield i, "".join(parts), langs[int(rng.integers(len(langs)))], sources[int(rng.integers(len(sources)))], 0


def expected_collocations(documents, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _, _ in documents:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= least}
        rows = []
        for phrase, a in frequent.items():
            around = [n for other, n in frequent.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:])]
            if not any(100 * n >= 50 * a for n in around):
                score, _, l, r = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, total[lang], -score


@pytest.mark.parametrize("partitions, shard_bytes", [(3, 1 << 20), (3, 400), (40, 1 << 20)])  # local support of several occurrences, or of one
def test_collocations_equal_plain_counting(spark, monkeypatch, partitions, shard_bytes):
    monkeypatch.setattr("sendlane.llm.collocations.SHARD_BYTES", shard_bytes)
    monkeypatch.setattr("sendlane.llm.batches.PORTION", 7)
    words = ["the", "The", "of", "straße", "new", "york", "a", "b", "日本", "c", "z'z", "ß"]
    documents = [*random_documents(3, 400, words, ["en", "en", "de", None], ["s"]), *((1000 + i, text, "en", "s", 0) for i, text in enumerate(ODD))]
    documents += [(2000, "deep learning " * 3000, "fr", "s", 0), (2000, "deep learning " * 3000, "fr", "s", 0)]
    got = collocations(spark.createDataFrame(documents, SCHEMA).repartition(partitions), min_count=5, top=20)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected_collocations(documents, 5, 20))


def test_collocation_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    from sendlane.llm import collocations as module

    counts = [("en", "", 10**10), ("en", "x", 3 * 10**9), ("en", "y", 3 * 10**9 + 1), ("en", "x y", 3 * 10**9)]
    monkeypatch.setattr(module, "frequent_phrases", lambda texts, least, lengths: texts.sparkSession.createDataFrame(
        [row for row in counts if len(row[1].split()) in lengths], "lang string, phrase string, n long"))
    (row,) = collocations(spark.createDataFrame([(1, "x y", "en", "s", 0)], SCHEMA)).collect()
    assert row.score == 10**6 * (3 * 10**9) ** 2 // (3 * 10**9 * (3 * 10**9 + 1))


def expected_divergence(documents, least):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in documents:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    for lang, docs in in_docs.items():
        kept = [term for term, n in docs.items() if n >= least]

        def shares(found):
            total = sum(found[term] for term in kept)
            return {term: 1 + SCALE * (found[term] + 2) // (total + 2 * len(kept)) for term in kept}

        sources = {source: found for (other, source), found in counts.items() if other == lang}
        parts = {source: shares(found) for source, found in sources.items()}
        average = shares(sum(sources.values(), Counter()))
        for source, p in parts.items():
            def f(q, terms):
                return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in terms}

            pairs = {other: sum(f(q, kept).values()) for other, q in parts.items() if other != source}
            own = f(average, [term for term in kept if sources[source][term] and p[term] > average[term]])
            for part, values, most in (("pair", pairs, None), ("term", own, 10)):
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))[:most]
                yield from ((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1))


@pytest.mark.parametrize("cells", [1 << 20, 8])  # all terms in one block, or many blocks
def test_source_divergence_equals_plain_counting(spark, monkeypatch, cells):
    monkeypatch.setattr("sendlane.llm.source_divergence.CELLS", cells)
    words = ["the", "The", "of", "straße", "internationalisation", "internationalised", "eightlet", "eightletters", "eightlet's", "日本", "a", "b"]
    documents = [*random_documents(5, 300, words, ["en", "en", "de", None], ["s1", "s2", None, "s3"])]
    documents += [(1000 + i, text, "en", "odd", 0) for i, text in enumerate(ODD)]
    documents += [(2000, None, "en", "silent", 0), (2001, "rare", "fr", "s1", 0), (2002, None, "fr", "s2", 0), (2003, "", None, "s9", 0)]
    documents += [(2004, "long " * 20000, "de", "s1", 0)] * 2
    got = source_divergence(spark.createDataFrame(documents, SCHEMA).repartition(3), min_docs=4)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected_divergence(documents, 4))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations(empty).collect() == []
    assert source_divergence(empty).collect() == []
