import re

import pytest

from sendlane.llm.license_wording import PHRASES, TEXTS, Template, WordAutomaton, find_licenses, summarise_licenses, words_of


def starts(template, text):
    words = words_of(text.encode())
    return [(at, length) for at, _, length in WordAutomaton([Template("x", template)]).scan(words)]


@pytest.mark.parametrize("template, text, expected", [
    ("a b", "a b a, B ab", [(0, 2), (2, 2)]),
    ("a [b] c", "a c a b c a b b c", [(0, 2), (2, 3)]),
    ("a [b [c]] d", "a d a b d a b c d a c d", [(0, 2), (2, 3), (5, 4)]),
    ("a <1-2> d", "a d a x d a x y d a x y z d", [(2, 3), (5, 4)]),
    ("a <0-2> d", "a d d x", [(0, 3)]),
    ("a <0-3> [b] c", "a b c c", [(0, 4)]),
    ("a", "", []),
])
def test_regions(template, text, expected):
    assert starts(template, text) == expected


def test_region_without_an_end():
    with pytest.raises(ValueError):
        WordAutomaton([Template("x", "a [b")])


def filled(wording):
    """A license text as published: optional regions kept, names put in."""
    return re.sub(r"<(\d+)-\d+>", lambda m: "name " * int(m[1]), wording).replace("[", "").replace("]", "")


def test_whole_texts_are_accepted_and_changed_wording_is_not(spark, table):
    rows = [(i, "Copyright 2024 Made Up. " + filled(template.wording)) for i, template in enumerate(TEXTS)]
    changed = [(100 + i, text.replace("the", "some")) for i, text in rows]
    found = {r.doc_id: r for r in summarise_licenses(find_licenses(table(rows + changed))).collect()}
    for i, template in enumerate(TEXTS):
        assert template.label in found[i].labels.split(",")
        assert found[i].score > 0.9
        assert template.label not in found[100 + i].labels.split(",")


def test_summary_equals_brute_force(spark, table):
    texts = [
        None, "", "...", "MIT License", "mit-license mit\nLICENSE, the mit licenses", "cc by-nc 4.0 and CC BY", "GNU General Public License, version 3.",
        "gnu gnu general public license apache license", "word " * 50_000 + "apache license", "Éapache license apache licenseé",
    ]
    documents = [*enumerate(texts), (3, "MIT License"), (None, "cc by")]
    got = summarise_licenses(find_licenses(table(documents, extra="passages"))).collect()
    assert len(got) == len(documents)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text in documents:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (i, template.label) for template in PHRASES for i in range(len(words))
            if words[i : i + len(template.wording.split())] == template.wording.lower().split()
        ]
        row = by_id[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert by_id[5].labels == "cc-by,cc-by-nc-4.0"
    assert by_id[6].labels == "gpl,gpl-3.0"
    assert summarise_licenses(find_licenses(table([]))).count() == 0
