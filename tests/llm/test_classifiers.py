"""Held-out accuracy on labelled tables and defined results for odd texts."""

import os
from itertools import combinations

import numpy as np
import pytest

from sendlane.llm import language_id, queries, toxicity


@pytest.fixture(scope="module")
def larger(data_root):
    return os.path.join(data_root, "sf0.1")


def test_languages_of_held_out_documents(spark, larger):
    found = queries.languages(spark, larger).where("held_out and lang_pred != 'und'")
    truth = queries.read(spark, larger, "documents").select("doc_id", "lang")
    assert found.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_languages_of_odd_texts(spark, table):
    labelled = table([(1, "the house and the dog"), (2, "das haus und der hund")]).drop("lang").selectExpr("*", "if(doc_id = 1, 'en', 'de') lang")
    texts = [(1, None), (2, ""), (3, "12 34 ! ½ ² ①"), (4, "the dog"), (5, "der hund " * 20_000)]
    found = language_id.identify(table(texts, extra="lang_pred"), language_id.fit(labelled)).sort("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language_id.identify(table(texts), language_id.fit(labelled.where("false"))).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, larger):
    found = queries.toxicity_scores(spark, larger).where("held_out").join(queries.read(spark, larger, "labels"), "doc_id")
    right, guessed, toxic = found.selectExpr("sum(predicted * toxic)", "sum(predicted)", "sum(toxic)").first()
    assert right / guessed > 0.75 and right / toxic > 0.8


def test_kernel_tolerates_gaps_and_insertions():
    model = toxicity.ToxicityModel(["^rascal"])
    exact, inserted, doubled, other = model.similarities(["rascal", "ras-cal", "rascall", "pumpkin"])[:, 0]
    assert exact == 1 and doubled == 1 and 0 < inserted < 1 and other == 0


def test_kernel_equals_counting_subsequences():
    def plain(a, b, length=3, decay=0.5):
        def spans(word):
            return [("".join(word[i] for i in places), places[-1] - places[0] + 1) for places in combinations(range(len(word)), length)]

        return sum(decay ** (m + n) for x, m in spans(a) for y, n in spans(b) if x == y)

    words = ["rascal", "ras-cal", "scala", "ab", "aaaaa"]  # all with the mark that stands before a word
    codes = toxicity.letters(words)
    expected = [[plain("^" + a, "^" + b) for b in words] for a in words]
    assert np.allclose(toxicity.subsequence_kernel(codes, codes), expected)


def test_many_word_pieces_score_like_few(monkeypatch):
    model = toxicity.ToxicityModel(["^rascal", "^knave"], np.ones(2), np.ones(2))
    texts = ["a rascal " + "x" * 5000 + " ras-cal", *(f"knave{i} rasc{i}al" for i in range(50))]
    expected = model.scores(texts)
    monkeypatch.setattr(toxicity, "PIECES", 3)
    assert toxicity.ToxicityModel(["^rascal", "^knave"], np.ones(2), np.ones(2)).scores(texts) == pytest.approx(expected)


def test_rare_insults_get_a_landmark_beside_many_common_ones():
    # Insults and sentences are made up for this test.
    common = ["rascal", "knave", "villain", "scoundrel"]
    texts = [" ".join(common) + f" a{i}" for i in range(1000)] + [f"halunke b{i}" for i in range(12)] + ["plain words"] * 4000
    toxic = np.arange(len(texts)) < 1012
    assert "^halunke" in toxicity.choose_landmarks(texts, toxic, 32)
    assert "^halunke" in toxicity.choose_landmarks(texts, toxic, 2)
    assert not any("^plain".startswith(mark) for mark in toxicity.choose_landmarks(texts, toxic, 32))


def test_split_insults_score_like_whole_ones(spark, larger):
    model = toxicity.fit_on_labels(queries.read(spark, larger, "documents"), queries.read(spark, larger, "labels"))
    # Sentences made up for this test.
    whole, *split = model.scores([f"You are such an {word} today." for word in ("idiot", "i-d-i-o-t", "ixdxixoxt", "i--d--i--o--t", "id-iot")])
    assert whole >= 0.3 and split == pytest.approx([whole] * 4)


def test_toxicity_of_odd_texts(spark, table):
    documents = table([(1, None), (2, ""), (3, "x" * 100_000), (4, "plain words")], extra="score")
    scores = [r.score for r in toxicity.score(documents, toxicity.ToxicityModel(["^rascal"], slopes=[1.0, 1.0])).collect()]
    assert all(0 <= score < 0.3 for score in scores)
    labels = spark.createDataFrame([(4, 1)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(documents, toxicity.fit_on_labels(documents, labels)).count() == 4
