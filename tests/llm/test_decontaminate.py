import random
import re
import weakref

import numpy as np

from marketbars.llm.decontaminate import FMIndex, Phrases, benchmark_hits, contamination, merged

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 4, 400), 0)
    index = FMIndex(text, 3)
    phrases = np.array([[1, 2, 3], [2, 2, 0], [3, 0, 0], [1, 1, 1]])
    low, high = index.find(phrases)
    for phrase, a, b in zip(phrases, low, high):
        phrase = phrase[phrase > 0]
        places = [i for i in range(len(text)) if np.array_equal(text[i : i + len(phrase)], phrase)]
        assert sorted(index.locate(np.arange(a, b))) == places


def test_hits_equal_plain_search(spark, documents):
    rng = random.Random(2)
    some = lambda n: [rng.choice(["Alpha", "beta", "gamma", "dé", "42", "x1"]) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice((2, 5, 13, 14, 30))))) for i in range(12)] + [(12, ""), (13, None), (None, "beta"), (3, "alpha 42")]
    texts = [None, "", "?!"]
    for _ in range(60):
        inner = rng.choice(items)[1] or ""
        texts.append(", ".join(some(rng.randint(0, 20))) + " - " + inner.upper().replace(" ", "\n") + " " + " ".join(some(5)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in contamination(benchmark_hits(documents(texts), benchmark)).collect()}
    for doc, text in enumerate(texts):
        words, hit, names = plain_words(text), set(), set()
        for item, phrase in items:
            if item is None:
                continue
            phrase = plain_words(phrase)
            for i in range(max(1, len(phrase) - 12) if phrase else 0):
                window = phrase[i : i + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(item))
        row = found[doc]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_blocks_give_the_same_as_one_pass(spark, documents, monkeypatch):
    items = [(i, f"item number {i} has some words of its own") for i in range(5)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents([f"so {items[i][1]} and {items[(i + 1) % 5][1]}" for i in range(5)])
    whole = sorted(map(str, benchmark_hits(docs, benchmark).collect()))
    made, alive, begin = [], [], Phrases.__init__

    def counted(self, *args):
        begin(self, *args)
        made.append(weakref.ref(self))
        alive.append(sum(x() is not None for x in made))

    monkeypatch.setattr("marketbars.llm.decontaminate.BLOCK_BYTES", 60)
    monkeypatch.setattr(Phrases, "__init__", counted)
    assert sorted(map(str, benchmark_hits(docs, benchmark).collect())) == whole
    assert alive == [1] * 3  # one block's phrases at a time


def test_odd_rows(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, "word")], "item_id long, text string")
    found = benchmark_hits(odd_docs, benchmark).collect()
    assert sorted((r["doc_id"], r["items"]) for r in found if r["items"]) == [(3, ["1"]), (3, ["1"])]
    assert benchmark_hits(odd_docs.limit(0), benchmark).count() == 0
    assert {tuple(r["items"]) for r in benchmark_hits(odd_docs, benchmark.limit(0)).collect()} == {()}


def test_merged_spans():
    assert merged([(5, 7), (0, 2), (2, 3), (6, 9)]) == [(0, 3), (5, 9)]
