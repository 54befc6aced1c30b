"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlane.llm.batches import bounded_sample, held_out, map_batches, texts_of

BITS = 16
SLOTS_AT_A_TIME = 1 << 16
UNDETERMINED = "und"


def gram_slots(text: str, bits: int = BITS) -> np.ndarray:
    """The hash slot of every group of two and of three neighbouring characters, in lower case."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype=np.uint32)
    pairs = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:]
    triples = (pairs[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + letters[2:]
    return np.concatenate([pairs * np.uint32(0xC2B2AE35), triples * np.uint32(0xC2B2AE35)]) >> np.uint32(32 - bits)


@dataclass
class LanguageModel:
    """``log_probability`` has a row for each slot and a column for each language."""

    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        slots, total = gram_slots(text), self.prior
        for at in range(0, len(slots), SLOTS_AT_A_TIME):
            total = total + self.log_probability.take(slots[at : at + SLOTS_AT_A_TIME], axis=0).sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(labelled: DataFrame, sample_rows: int = 40_000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample_rows`` rows; rows without either don't count.

    Only the sums of each slot and language reach the driver.
    """
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")

    def count(batch: pa.RecordBatch) -> dict:
        sums: dict[str, np.ndarray] = {}
        for text, lang in zip(texts_of(batch), batch.column("lang").to_pylist()):
            # The slot after the last one counts documents.
            found = sums.setdefault(lang, np.zeros((1 << BITS) + 1, dtype=np.int64))
            found += np.bincount(np.append(gram_slots(text), 1 << BITS), minlength=len(found))
        used = {lang: np.flatnonzero(found) for lang, found in sums.items()}
        return {
            "lang": pa.array(np.repeat(list(used), [len(slots) for slots in used.values()]), pa.string()),
            "slot": pa.array(np.concatenate(list(used.values())), pa.int32()),
            "n": pa.array(np.concatenate([sums[lang][slots] for lang, slots in used.items()]), pa.int64()),
        }

    partial = map_batches(bounded_sample(known, sample_rows), count, "lang string, slot int, n long")
    sums = partial.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.zeros(((1 << BITS) + 1, len(languages)))
    table[sums["slot"], np.searchsorted(languages, sums["lang"])] = sums["n"]
    seen = table[:-1] + smoothing
    return LanguageModel(languages, np.log(table[-1] / table[-1].sum()), np.log(seen / seen.sum(axis=0)).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each text's language with the model's probability for it.

    Returns ``doc_id, lang_pred, score``, one row for each input row. Null
    texts and texts without letters are ``und`` with score 0, and so are all
    texts if the model saw no language.
    """

    def predict(batch: pa.RecordBatch) -> dict:
        found = [model.predict(text) for text in texts_of(batch)]
        return {
            "doc_id": batch.column("doc_id"),
            "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
            "score": pa.array([score for _, score in found], pa.float64()),
        }

    return map_batches(documents.select("doc_id", "text"), predict, "doc_id long, lang_pred string, score double")


def language_predictions(documents: DataFrame) -> DataFrame:
    """Predictions for all documents from a model of those that are not held out."""
    model = fit(documents.where(~held_out()))
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
