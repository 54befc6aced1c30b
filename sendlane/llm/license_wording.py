"""Finding license notices and license texts by templates.

A template is the license's wording with marked regions, as license lists
publish it: ``[words]`` may be missing, and ``<0-12>`` stands for that many
words of any kind, such as a copyright holder's name. Everything else is
mandatory. All templates are compiled into one automaton over words, which
accepts a passage if its mandatory wording matches word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendlane.llm.batches import map_batches, texts_of


@dataclass(frozen=True)
class Template:
    """``phrase`` marks the short names that are counted wherever they stand."""

    label: str
    wording: str
    phrase: bool = False


PHRASES = (
    Template("gpl", "GNU General Public License", phrase=True),
    Template("apache", "Apache License", phrase=True),
    Template("cc-by", "CC BY", phrase=True),
    Template("mit", "MIT License", phrase=True),
)

NOTICES = (
    Template("gpl-2.0", "GNU General Public License [as published by the Free Software Foundation] [either] version 2"),
    Template("gpl-3.0", "GNU General Public License [as published by the Free Software Foundation] [either] version 3"),
    Template("apache-2.0", "Apache License [Version] 2.0"),
    Template("cc-by-4.0", "CC BY 4.0"),
    Template("cc-by-sa-4.0", "CC BY-SA 4.0"),
    Template("cc-by-nc-4.0", "CC BY-NC 4.0"),
    Template("cc-by-nd-4.0", "CC BY-ND 4.0"),
)

# Whole license texts.
TEXTS = (
    Template("mit-text", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL <1-12> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE"""),
    Template("isc-text", """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND <1-12> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS"""),
    Template("bsd-text", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. [[3.] Neither the name of <1-12> nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission.]
        THIS SOFTWARE IS PROVIDED BY <1-12> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""),
    Template("apache-2.0-header", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at <3-12> Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS"""),
)

SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
SPACED = bytes(32 if byte in SEPARATORS else byte for byte in range(256))
MARKUP = re.compile(rb"\[|\]|<\d+-\d+>|[^\[\]<]+")


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII digits, ASCII letters in lower case, and all other characters beyond ASCII."""
    return text.lower().translate(SPACED).split()


class WordAutomaton:
    """Accepts the passages that templates describe.

    Each state is a set of places in the templates, worked out when it is first
    needed. A place is a number with the words that lead on from it.
    """

    def __init__(self, templates: Iterable[Template]):
        self._steps: list[dict[bytes | None, int]] = []  # by place: the next place after a word, or after any word (None)
        self._skips: list[list[int]] = []
        self._ends: dict[int, int] = {}
        self._states: dict[frozenset[int], int] = {}
        self._places: list[frozenset[int]] = []
        self._next: list[dict[bytes, int]] = []
        self.accepted: list[list[int]] = []  # by state: numbers of the templates that end there
        starts = []
        for number, template in enumerate(templates):
            starts.append(self._place())
            self._ends[self._compile(template.wording.encode(), starts[-1])] = number
        self._known = {word for steps in self._steps for word in steps if word is not None}
        self._state(self._reach([]))  # state 0 leads nowhere
        self._start = self._state(self._reach(starts))
        self.first_words = frozenset(word for place in self._places[self._start] for word in self._steps[place] if word is not None)

    def _place(self) -> int:
        self._steps.append({})
        self._skips.append([])
        return len(self._steps) - 1

    def _step(self, place: int, word: bytes | None) -> int:
        self._steps[place][word] = self._place()
        return self._steps[place][word]

    def _compile(self, wording: bytes, place: int) -> int:
        """Add a template's places after ``place``; returns the last one."""
        optional = []
        for mark in MARKUP.findall(wording):
            if mark == b"[":
                optional.append(place)
                place = self._after(place)
            elif mark == b"]":
                end = self._after(place)
                self._skips[optional.pop()].append(end)
                place = end
            elif mark.startswith(b"<"):
                fewest, most = map(int, mark[1:-1].split(b"-"))
                inside = [place := self._after(place)]
                for _ in range(most):
                    inside.append(place := self._step(place, None))
                place = self._after(place)
                for early in inside[fewest:-1]:
                    self._skips[early].append(place)
            else:
                for word in words_of(mark):
                    place = self._step(place, word)
        if optional:
            raise ValueError("an optional region of a template has no end")
        return place

    def _after(self, place: int) -> int:
        """A new place that is reached from ``place`` without a word."""
        self._skips[place].append(self._place())
        return self._skips[place][-1]

    def _reach(self, places: list[int]) -> frozenset[int]:
        reached, open_places = set(), list(places)
        while open_places:
            place = open_places.pop()
            if place not in reached:
                reached.add(place)
                open_places += self._skips[place]
        return frozenset(reached)

    def _state(self, places: frozenset[int]) -> int:
        if places not in self._states:
            self._states[places] = len(self._places)
            self._places.append(places)
            self._next.append({})
            self.accepted.append(sorted(self._ends[place] for place in places if place in self._ends))
        return self._states[places]

    def matches(self, words: list[bytes], at: int) -> dict[int, int]:
        """By template number, the length of the longest passage that starts at word ``at``."""
        found, state, known = {}, self._start, self._known
        for end in range(at, len(words)):
            word = words[end] if words[end] in known else b""
            after = self._next[state].get(word)
            if after is None:
                reached = [steps[key] for place in self._places[state] for steps in [self._steps[place]] for key in (word, None) if key in steps]
                after = self._next[state][word] = self._state(self._reach(reached))
            state = after
            if not state:
                break
            for number in self.accepted[state]:
                found[number] = end - at + 1
        return found

    def scan(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(start, template number, length)`` of every passage, by start."""
        first_words = self.first_words
        for at in [i for i, word in enumerate(words) if word in first_words]:
            for number, length in sorted(self.matches(words, at).items()):
                yield at, number, length


@lru_cache(maxsize=2)
def word_automaton(templates: tuple[Template, ...]) -> WordAutomaton:
    """This process's automaton for some templates; workers keep it from task to task."""
    return WordAutomaton(templates)


def find_licenses(documents: DataFrame, templates: tuple[Template, ...] = (*PHRASES, *NOTICES, *TEXTS)) -> DataFrame:
    """Find all passages of each whole text that templates accept.

    Returns ``doc_id, n_words, n_covered, passages``, one row for each input
    row. ``passages`` lists ``label, phrase, start, length`` in words, by
    start: of each template the longest passage from each start. ``n_covered``
    counts the words inside any passage. A null or empty text has none. A
    template must begin with a mandatory word.
    """

    def find(batch: pa.RecordBatch) -> dict:
        automaton = word_automaton(templates)
        n_words, n_covered, passages = [], [], []
        for text in texts_of(batch):
            words = words_of(text.encode())
            covered, end, found = 0, 0, []
            for start, number, length in automaton.scan(words):
                template = templates[number]
                found.append({"label": template.label, "phrase": template.phrase, "start": start, "length": length})
                covered += max(start + length - max(start, end), 0)
                end = max(end, start + length)
            n_words.append(len(words))
            n_covered.append(covered)
            passages.append(found)
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("length", pa.int64())]))
        return {
            "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
            "n_covered": pa.array(n_covered, pa.int64()), "passages": pa.array(passages, kind),
        }

    schema = "doc_id long, n_words long, n_covered long, passages array<struct<label: string, phrase: boolean, start: long, length: long>>"
    return map_batches(documents.select("doc_id", "text"), find, schema)


def joined_labels(passages: Column) -> Column:
    """The distinct labels of ``passages``, sorted and separated by commas."""
    return F.array_join(F.array_sort(F.array_distinct(passages["label"])), ",")


def summarise_licenses(found: DataFrame) -> DataFrame:
    """One line for each document of ``find_licenses``: places of the short names, all labels, and a score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the
    short names alone. ``score`` is the share of words inside accepted wording.
    """
    base = F.filter("passages", lambda passage: passage["phrase"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.start")).alias("first_word"),
        F.array_max(F.col("base.start")).alias("last_word"),
        joined_labels(F.col("base")).alias("base_labels"),
        joined_labels(F.col("passages")).alias("labels"),
        F.coalesce(F.try_divide("n_covered", "n_words"), F.lit(0.0)).alias("score"),
    )
