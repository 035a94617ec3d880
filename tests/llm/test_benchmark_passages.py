"""Benchmark passages against a plain search, on small texts made up for the tests."""

import random
import re

import numpy as np
import pytest

from vitrine.llm.benchmark_passages import find_passages
from vitrine.llm.text_index import PhraseIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def prose(seed, n):
    rng = random.Random(seed)
    return "".join(rng.choice(["River", "stone", "été", "的", "x1", "WALKS"]) + rng.choice([" ", ", ", ".\n", "-"]) for _ in range(n))


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


@pytest.fixture(scope="module")
def items():
    """Long, short, repeated, empty and nameless items."""
    texts = [(i, prose(50 + i, 25)) for i in range(6)]
    return texts + [(6, "River, river; STONE!"), (7, ""), (8, None), (9, texts[2][1]), (9, prose(80, 14)), (None, prose(81, 12)), (0, texts[0][1])]


@pytest.fixture(scope="module")
def documents(items):
    out = [(i, prose(i, 5 * i)) for i in range(12)]
    out += [(20, prose(20, 30) + items[1][1].upper().replace("É", "é") + prose(21, 9)), (21, items[2][1]), (22, items[2][1]),
            (23, " ".join(items[3][1].split()[:9])), (24, prose(24, 700) + items[4][1] * 2 + prose(25, 700)), (25, items[11][1]),
            (26, None), (27, ""), (28, " .,\n"), (None, items[9][1]), (21, "river river\tstone river river stone")]
    return out


def plain(text, items, window=10):
    found, hit, names = words(text), set(), set()
    for name, item in items:
        w = words(item)
        for phrase in [w[i:i + window] for i in range(len(w) - window + 1)] or [w]:
            for at in range(len(found) - len(phrase) + 1):
                if phrase and found[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    names |= {str(name)} - {"None"}
    return len(found), hit, sorted(names)


@pytest.mark.parametrize(("shard_words", "item_bytes"), [(1_000_000, 2_000_000), (40, 300)])
def test_passages_equal_a_plain_search(spark, documents, items, shard_words, item_bytes):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, words int, found string")
    own = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, found int").repartition(2)
    got = find_passages(docs.repartition(3), own, shard_words=shard_words, item_bytes=item_bytes).collect()
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in got) == sorted((str(i), str(t)) for i, t in documents)
    assert sum(r["found"]["n_hit"] > 0 for r in got) >= 8
    for r in got:
        n, hit, names = plain(r["text"], items)
        f = r["found"]
        assert (f["n_words"], f["n_hit"], f["items"]) == (n, len(hit), names)
        assert {k for s in f["spans"] for k in range(s["word"], s["word"] + s["n_words"])} == hit
        for s in f["spans"]:
            assert words(r["text"][s["start"]:s["end"]]) == words(r["text"])[s["word"]:s["word"] + s["n_words"]]


def test_passages_of_empty_tables(spark, documents):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert find_passages(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).collect() == []
    got = find_passages(spark.createDataFrame(documents, docs), spark.createDataFrame([], items)).collect()
    assert {r["found"]["n_hit"] for r in got} == {0} and len(got) == len(documents)


def test_phrase_index():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 4, 900)
    text[300:600] = text[:300]
    order = suffix_order(text)
    assert order.tolist() == sorted(range(900), key=lambda i: text[i:].tolist())
    index = PhraseIndex(text)
    phrases = np.array([[0, 0, a, b] for a in (1, 2, 3) for b in (1, 2, 3)] + [[1, 2, 3, 1], [0, 0, 0, 2]])
    sizes = (phrases > 0).sum(1)
    found = {}
    for which, start, end in zip(*index.ranges(phrases, sizes), strict=True):
        found[which] = sorted(index.positions(np.arange(start, end)).tolist())
    for i, (phrase, n) in enumerate(zip(phrases, sizes, strict=True)):
        places = [at for at in range(900 - n + 1) if text[at:at + n].tolist() == phrase[-n:].tolist()]
        assert found.get(i, []) == places
