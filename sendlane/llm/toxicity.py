"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares a word with a landmark string by their common letter
subsequences. Gaps only lower the similarity, so an insult with inserted or
repeated letters stays close to its landmark. Words are also read without marks
and by every second or third letter, so that one with others evenly in between
is as close as the plain insult. Landmarks are strings that toxic training texts
have more often than chance explains. A sentence is described by its
words' summed similarities to each landmark, mapped by the Nyström method, and a
linear support vector machine is trained on these sentences. A text's score
rises with its most suspicious sentence and with the sum of all of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sendlane.llm.batches import bounded_sample, held_out, map_batches, texts_of

SENTENCE_END = re.compile(r"[.!?\n]+(?:\s|$)|\n+")
SPELLED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_] ){2,}[^\W\d_](?!\S)")
EDGE = "^"  # stands before the first letter of a word
LONGEST = 24
PIECES = 512  # pieces of words, of up to LONGEST letters, that are compared at a time; bounds the memory
PORTION = 250  # texts split into words at a time
SHARPNESS = 3  # similarities are raised to this power, which separates full matches from chance ones
RELATED = 0.05
WIDEST = 3  # a word is also read by every second and by every third of its letters
FEWEST = 4  # toxic texts that a landmark is in
CHANCE = 1  # landmarks expected among marks that are as frequent in clean texts


def split_words(sentence: str) -> list[str]:
    """Lower-case words without surrounding marks; a word spelled with spaces is put together."""
    joined = SPELLED_OUT.sub(lambda found: found[0].replace(" ", ""), sentence.lower())
    return [word for piece in joined.split() if (word := piece.strip(".,;:!?*#$%&|'\"()[]<>-_=+~"))]


def readings(word: str) -> list[str]:
    """The word, and what it may hide: its letters without marks between them, or with as many others between any two."""
    plain = "".join(filter(str.isalnum, word))
    return [word, *([plain] if plain != word else []), *(word[::step] for step in range(2, WIDEST + 1) if len(word) > 3 * step)]


def letters(words: list[str]) -> np.ndarray:
    """Code points of each word after ``EDGE``, one row each, padded with zeros."""
    width = max((len(word) for word in words), default=0) + 1
    padded = "".join((EDGE + word).ljust(width, "\0") for word in words)
    return np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(words), width)


def subsequence_kernel(left: np.ndarray, right: np.ndarray, length: int = 3, decay: float = 0.5) -> np.ndarray:
    """Weighted count of common subsequences of ``length`` letters for each row of ``left`` and of ``right``.

    A common subsequence weighs ``decay`` to the power of the letters that it
    spans in both strings, gaps included.
    """
    same = [[(left[:, i, None] == right[None, :, j]) & (right[None, :, j] > 0) for j in range(right.shape[1])] for i in range(left.shape[1])]
    shape = (left.shape[0], right.shape[0])
    # prefix[j]: weight of the shorter subsequences that end before letter j of ``right``.
    before = [[np.ones(shape, np.float32)] * (right.shape[1] + 1) for _ in range(left.shape[1] + 1)]
    total = np.zeros(shape, np.float32)
    for k in range(length):
        zero = np.zeros(shape, np.float32)
        after = [[zero] * (right.shape[1] + 1)]
        for i in range(left.shape[1]):
            row, run = [zero], zero
            for j in range(right.shape[1]):
                match = same[i][j] * before[i][j] * np.float32(decay * decay)
                if k == length - 1:
                    total += match
                else:
                    run = run * np.float32(decay) + match
                    row.append(after[i][j + 1] * np.float32(decay) + run)
            after.append(row if k < length - 1 else after[0])
        before = after
    return total


@dataclass
class ToxicityModel:
    """``weights`` act on a sentence's similarities to the ``landmarks``, ``slopes`` and ``shift`` on a text's evidence."""

    landmarks: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    slopes: np.ndarray = field(default_factory=lambda: np.zeros(2))
    shift: float = -4.0
    _known: dict[str, np.ndarray | None] = field(default_factory=dict)

    def __post_init__(self):
        if self.landmarks:
            self._marks = letters([mark.removeprefix(EDGE) for mark in self.landmarks])
            own = subsequence_kernel(self._marks, self._marks)
            self._self = np.diag(own)
            values, vectors = np.linalg.eigh(own / np.sqrt(np.outer(self._self, self._self)))
            values = np.maximum(values, 1e-3)
            self.nystroem = vectors / np.sqrt(values) @ vectors.T
            self._mark_letters = self._bags(self._marks)

    @staticmethod
    def _bags(codes: np.ndarray) -> np.ndarray:
        """Which of 64 letter classes occur in each row."""
        return (codes[:, :, None] % 64 == np.arange(64)).any(axis=1, where=(codes > 0)[:, :, None])

    def similarities(self, words: list[str]) -> np.ndarray:
        """How much of each landmark's own subsequences each word contains, up to 1."""
        found = [subsequence_kernel(letters(words[at : at + PIECES]), self._marks) for at in range(0, len(words), PIECES)]
        return np.minimum(np.concatenate(found) / self._self, 1) ** SHARPNESS

    def _learn(self, words: set[str]) -> None:
        """Remember the similarities of new words; None for those unlike every landmark.

        A word that lacks a third of a landmark's letters is unlike it.
        """
        if len(self._known) > 300_000:
            self._known.clear()
        new = sorted(words.difference(self._known), key=len)
        self._known.update(dict.fromkeys(new))
        all_pieces = (
            (word, reading[i : i + LONGEST])
            for word in new for reading in readings(word) for i in range(0, max(len(reading) - LONGEST // 2, 1), LONGEST // 2)
        )
        while pieces := list(islice(all_pieces, 8 * PIECES)):
            shared = self._bags(letters([piece for _, piece in pieces])).astype(np.float32) @ self._mark_letters.T.astype(np.float32)
            close = np.flatnonzero((shared >= 0.67 * self._mark_letters.sum(axis=1)).any(axis=1))
            if len(close):
                found = self.similarities([pieces[i][1] for i in close])
                for i, row in zip(close[found.max(axis=1) >= RELATED], found[found.max(axis=1) >= RELATED]):
                    word, before = pieces[i][0], self._known[pieces[i][0]]
                    self._known[word] = row if before is None else np.maximum(before, row)

    def sentences(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the logarithm of the summed similarities in each sentence that has a word like a landmark."""
        split = [[split_words(sentence) for sentence in SENTENCE_END.split(text)] for text in texts]
        if not self.landmarks:
            return [np.zeros((0, 0)) for _ in texts]
        self._learn({word for text in split for sentence in text for word in sentence})
        out = []
        for text in split:
            rows = []
            for sentence in text:
                related = [row for row in map(self._known.get, sentence) if row is not None]
                if related:
                    rows.append(np.log1p(np.sum(related, axis=0)))
            out.append(np.array(rows).reshape(len(rows), len(self.landmarks)))
        return out

    def evidence(self, sentences: np.ndarray) -> np.ndarray:
        """The highest and the summed margin above that of a sentence without related words."""
        if not len(sentences):
            return np.zeros(2)
        margins = np.maximum(sentences @ self.nystroem @ self.weights, 0)
        return np.log1p([margins.max(), margins.sum()])

    def scores(self, texts: list[str]) -> list[float]:
        logits = [float(self.evidence(found) @ self.slopes + self.shift) for found in self.sentences(texts)]
        return [1 / (1 + math.exp(-min(max(logit, -30), 30))) for logit in logits]


def choose_landmarks(texts: list[str], toxic: np.ndarray, most: int) -> list[str]:
    """Beginnings of words, of 4 to 8 letters, that are in toxic texts more often than chance explains; none begins with another.

    Those in toxic texts without a landmark come first, so that the insults of
    a rare language or source get theirs.
    """

    def marks(text: str) -> set[str]:
        return {EDGE + word[:n] for word in set(split_words(text)) for n in range(4, 9) if len(word) >= n}

    bad = Counter(mark for text, wrong in zip(texts, toxic) if wrong for mark in marks(text))
    bad = {mark: n for mark, n in bad.items() if n >= FEWEST}
    clean = Counter(mark for text, wrong in zip(texts, toxic) if not wrong for mark in marks(text) if mark in bad)
    share = (toxic.sum() + 1) / ((~toxic).sum() + 1)

    def surprise(n: int, others: int) -> float:
        """How unlikely so many toxic texts are among all with a mark: minus the logarithm of a bound of the probability."""
        rate = toxic.mean()
        return n * math.log(n / (n + others) / rate) + (others and others * math.log(others / (n + others) / (1 - rate)))

    excess = {
        mark: n - 3 * share * clean[mark] for mark, n in bad.items()
        if n > 6 * share * clean[mark] and surprise(n, clean[mark]) > math.log(len(bad) / CHANCE)
    }
    places: dict[str, list[int]] = {mark: [] for mark in excess}
    for i in np.flatnonzero(toxic):
        for mark in marks(texts[i]) & excess.keys():
            places[mark].append(i)
    without = toxic.copy()

    def worth(mark: str) -> tuple:
        """Of marks in the same texts the longest says most."""
        new = without[places[mark]].sum()
        return new >= FEWEST and max(new - 3 * share * clean[mark], 0), excess[mark], len(mark), mark

    chosen: list[str] = []
    while excess and len(chosen) < most:
        chosen.append(max(excess, key=worth))
        without[places[chosen[-1]]] = False
        excess = {mark: n for mark, n in excess.items() if not (mark.startswith(chosen[-1]) or chosen[-1].startswith(mark))}
    return chosen


def train_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 50) -> np.ndarray:
    """Weights, the bias last, of a linear support vector machine with squared hinge loss, both classes weighing the same.

    ``y`` is -1 or 1. Each round solves for the rows that are on the wrong
    side of the margin (Newton's method).
    """
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = y * (x @ weights) < 1
        weighted = x[inside] * share[inside, None]
        solved = np.linalg.solve(weighted.T @ x[inside] + penalty * np.eye(x.shape[1]), weighted.T @ y[inside])
        if np.allclose(solved, weights):
            break
        weights = (weights + solved) / 2
    return weights


def train_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 50) -> np.ndarray:
    """Weights, the shift last, of a logistic regression of ``y`` (0 or 1) on ``x``."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) / len(y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + penalty * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1, np.abs(step).max())
    return weights


def fit(labelled: DataFrame, sample_rows: int = 8_000, landmarks: int = 32) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of about ``sample_rows`` rows, which go to the driver.

    Sentences of toxic texts count as toxic if they have a word like a
    landmark, sentences of clean texts as clean. Without both labels the
    model finds nothing toxic.
    """
    rows = bounded_sample(labelled.select("doc_id", "text", "toxic").where("text is not null and toxic is not null"), sample_rows)
    sample = rows.toPandas().sort_values("doc_id")
    texts, toxic = sample["text"].tolist(), sample["toxic"].to_numpy(dtype=float) > 0
    if not toxic.any() or toxic.all():
        return ToxicityModel([])
    model = ToxicityModel(choose_landmarks(texts, toxic, landmarks))
    if not model.landmarks:
        return model
    found = [rows for at in range(0, len(texts), PORTION) for rows in model.sentences(texts[at : at + PORTION])]
    x = np.concatenate([*found, np.zeros((1, len(model.landmarks)))]) @ model.nystroem
    y = np.append(np.repeat(np.where(toxic, 1, -1), [len(rows) for rows in found]), -1)
    model.weights = train_svm(x, y)[:-1]
    *slopes, model.shift = train_logistic(np.array([model.evidence(rows) for rows in found]), toxic.astype(float))
    model.slopes = np.array(slopes)
    model._known.clear()
    return model


def scores_of(batch: pa.RecordBatch, model: ToxicityModel) -> list[float]:
    """Scores of a batch's texts."""
    texts = texts_of(batch)
    return [value for at in range(0, len(texts), PORTION) for value in model.scores(texts[at : at + PORTION])]


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text from 0 to 1; higher is likelier toxic.

    Returns ``doc_id, score``, one row for each input row. Null and empty
    texts get the score of a text without any suspicious word.
    """

    def rate(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": pa.array(scores_of(batch, model), pa.float64())}

    return map_batches(documents.select("doc_id", "text"), rate, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents whose score is below ``threshold``, with all their columns."""

    def keep(batch: pa.RecordBatch) -> dict:
        clean = batch.filter(pa.array([value < threshold for value in scores_of(batch, model)], pa.bool_()))
        return dict(zip(clean.schema.names, clean.columns))

    return map_batches(documents, keep, documents.schema)


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents that are not held out."""
    known = labels.where(~held_out()).select("doc_id", "toxic")
    return fit(documents.select("doc_id", "text").join(known, "doc_id"))
