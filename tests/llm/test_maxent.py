"""The language model: its counts against plain ones, its shares against one, and held-out gains."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars.llm.maxent import CLASSES, ROWS, Codes, Model, score_texts


def words(text):
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.mark.parametrize("common_words", [0, 3, 1000])
def test_counts_and_base_score_equal_plain_ones(spark, odd_docs, common_words):
    found = score_texts(odd_docs.withColumn("row", F.lit("taken")), F.col("doc_id") % 3 != 0, common_words).collect()
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect() if r["doc_id"] is not None]
    count = Counter(w for i, text in docs if i % 3 != 0 for w in words(text))
    total = sum(count.values())
    expected = []
    for i, text in docs:
        mine = words(text)
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in mine)
        expected.append((i, i % 3 != 0, len(mine), sum(count[w] > 0 for w in mine), total, pytest.approx(base)))
    assert sorted(tuple(r)[:-1] for r in found) == sorted(expected, key=lambda x: x[:5])
    assert all(r["score"] < 0 for r in found)


def test_held_out_texts_are_likelier_than_by_counts(spark, documents):
    # Made-up texts in two invented languages: what comes before tells which words can follow.
    random.seed(3)
    kinds = [[f"{x}{i}{end}" for i in range(40) for x in "ab"] for end in ("ung", "aient")]
    texts = [" ".join(random.choices(kinds[i % 2], k=60)) for i in range(3000)]
    found = score_texts(documents(texts), F.col("doc_id") % 7 != 2).where("not trained").agg(F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")).first()
    # To know the language halves the words that can follow, which is worth log10(2) for each.
    assert found[0] > 0.5 * math.log10(2) * found[1]


def test_shares_of_all_classes_add_up():
    random_weights = np.random.default_rng(1).normal(size=(ROWS, CLASSES)).astype(np.float32)
    model = Model(Codes(), np.zeros(0), np.zeros(CLASSES, np.float32), random_weights)
    _, text, code, rows = model.read(["One two three", None, "x"])
    assert text.tolist() == [0, 0, 0, 0, 1, 2, 2] and len(code) == 7
    assert model.class_shares(rows).sum(axis=1) == pytest.approx(1)


def test_no_texts_or_none_to_learn_from(spark, documents):
    assert score_texts(documents(["x"]).limit(0), F.lit(True)).collect() == []
    row = score_texts(documents(["one word"]), F.lit(None).cast("boolean")).first()
    assert (row["trained"], row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (False, 3, 0, 0, 0)
