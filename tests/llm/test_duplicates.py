import random

from sendlane.llm.near_duplicates import near_duplicates, smallest_connected
from sendlane.llm.repeated_text import remove_repeats


def test_repeats_equal_brute_force(table, prose):
    rng = random.Random(8)
    passages = [prose(name, 30) for name in "abc"]
    texts = [None, "", " \t ", "few words", "few words", "same " * 40, "same " * 60]
    for i in range(60):
        parts = [rng.choice(passages)[rng.randrange(10) :][: rng.randrange(5, 25)] for _ in range(3)]
        texts.append(rng.choice([" ", "\n", " x "]).join(word for part in parts for word in [*part, *prose(f"own{i}_", rng.randrange(3))]))
    texts += texts[10:20]
    seen, expected = {}, []
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        keep = [True] * len(words)
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at : at + 13]), i) < i:
                keep[at : at + 13] = [False] * 13
        expected.append((i, len(words), keep.count(False), [w for w, k in zip(words, keep) if k]))
    cut = remove_repeats(table(enumerate(texts), extra="kept"), carry=("n_chars",)).sort("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.n_removed, [w.decode() for w in r.kept.encode().split()]) for r in cut] == expected
    assert [r.carried.n_chars for r in cut] == [len(t or "") for t in texts]
    assert remove_repeats(table([])).count() == 0


def test_near_duplicates_share_a_class(table, prose):
    base, other = prose("a", 200), prose("b", 200)
    changed = [[*base[:i], "new", *base[i + 1 :]] for i in range(0, 200, 10)]
    half = base[:100] + prose("c", 100)
    texts = [base, *changed, base, other, half, other[:-3], ["Short", "text"], ["short", "text"], ["short"]]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)] + [(50, None), (51, ""), (52, "")]
    found = {r.doc_id: r for r in near_duplicates(table(rows, extra="class_id")).collect()}
    classes = {i: r.class_id for i, r in found.items()}
    assert {classes[i] for i in range(22)} == {0}
    assert [classes[i] for i in range(22, 28)] == [22, 23, 22, 25, 25, 27]
    assert [classes[i] for i in (50, 51, 52)] == [50, 51, 52]
    assert found[22].n_links == 1 and found[23].n_links == 0
    assert near_duplicates(table([])).count() == 0


def test_repeated_rows_add_no_links(table, prose):
    text = " ".join(prose("a", 30))
    found = near_duplicates(table([(1, text), (1, text), (2, text + " end")])).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_every_link_of_a_large_group_is_counted(table, prose):
    base = prose("a", 200)
    texts = [base] + [[*base[:i], f"new{n}", *base[i + 1 :]] for n in range(3) for i in range(0, 200, 2)]
    apart = [[*base[:at], *prose(f"own{at}_", 14), *base[at + 14 :]] for at in (10, 150)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts + apart)]
    sets = [{tuple(words[i : i + 5]) for i in range(196)} for words in texts + apart]
    expected = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    found = near_duplicates(table(rows)).collect()
    assert {r.doc_id: r.n_links for r in found} == expected
    assert {r.class_id for r in found} == {0} and expected[1] >= 300 > expected[302]


def test_long_chains_are_connected(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    labels = {r.doc_id: r.class_id for r in smallest_connected(links).collect()}
    assert labels == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}
