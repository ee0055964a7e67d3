import random
import re
from collections import Counter

from marketbars.llm.quality import judge_quality, text_statistics
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [*zip(words, words[1:], words[2:])]
    found = Counter(windows)
    repeated = {i + j for i, x in enumerate(windows) if found[x] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)


def counts(row):
    return tuple(row[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))


def test_statistics_equal_plain_counts(documents):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "b", "é", " ", "\n", "\t", "#", "|", "  "], k=rng.randint(0, 60))) for _ in range(200)]
    texts += ODD_TEXTS[:-1]
    for row in text_statistics(documents(texts)).collect():
        assert counts(row) == plain_statistics(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_learned_rules_part_poor_documents(spark, documents):
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(600):
        poor = i % 4 == 0
        words = ["".join(rng.choices("abcdefgh", k=5)) + ("##" if poor and i % 8 else "") for _ in range(80)]
        texts.append(" ".join(words).upper() if i % 8 == 0 else " ".join(words))
        labels.append((i, None if i % 5 == 0 else int(not poor)))
    judged = judge_quality(documents(texts), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert sum(r["kept"] == (r["doc_id"] % 4 != 0) for r in judged) >= 594


def test_rare_defects_are_learned(spark, documents):
    rng = random.Random(3)
    texts = []
    for i in range(2_000):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
        # One document in fifty has symbols, which no other has.
        texts.append(" ".join(x + "#" * (i % 50 == 0) for x in words))
    labels = spark.createDataFrame([(i, int(i % 50 != 0)) for i in range(2_000)], "doc_id long, quality int")
    judged = judge_quality(documents(texts), labels).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == set(range(0, 2_000, 50))


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = judge_quality(odd_docs, labels).collect()
    assert sorted(r["doc_id"] for r in judged) == [0, 1, 2, 3, 3, 4, 5, 6, 7]
    assert all(r["base_failed"] and not r["kept"] for r in judged)
    assert judge_quality(odd_docs.limit(0), labels).count() == 0
