import random

from marketbars.llm.factors import remove_repeats, repeated_spans


def plain_removal(texts, size=20):
    """By document: number of words, and the words that no repeated window covers."""
    seen, result = set(), {}
    for doc, text in enumerate(texts):
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            if window in seen:
                gone[at : at + size] = [True] * size
            seen.add(window)
        result[doc] = (len(words), [w for w, g in zip(words, gone) if not g])
    return result


def removal(docs):
    rows = remove_repeats(docs).select("doc_id", "deduplicated.*").collect()
    return {r["doc_id"]: (r["n_words"], (r["text"] or "").split(), r["n_removed"]) for r in rows}


def test_equals_plain_removal(documents):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3)
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 33, 80)]
    texts = []
    for _ in range(40):
        parts = [part for _ in range(rng.randint(1, 4)) for part in ([word() for _ in range(rng.randint(0, 15))], rng.choice(passages))]
        words = [w for part in parts for w in part]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    found, expected = removal(documents(texts)), plain_removal(texts)
    for doc, (n_words, kept) in expected.items():
        assert found[doc] == (n_words, kept, n_words - len(kept)), doc
    assert sum(len(kept) for _, kept in expected.values()) < sum(n for n, _ in expected.values())


def test_first_occurrence_and_line_breaks_stay(documents):
    passage = " ".join(f"p{i}" for i in range(25))
    texts = [f"start\n{passage}\nend", f"other\n{passage}\nrest of it"]
    found = {r["doc_id"]: r["deduplicated"]["text"] for r in remove_repeats(documents(texts)).collect()}
    assert found == {0: texts[0], 1: "other\nrest of it"}


def test_odd_rows(odd_docs):
    rows = remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert rows[0].asDict().keys() == {*odd_docs.columns, "deduplicated"}
    by_id = {r["doc_id"]: r["deduplicated"] for r in rows}
    assert by_id[0]["text"] is None and by_id[0]["n_words"] == 0
    assert (by_id[7]["n_words"], by_id[7]["n_removed"]) == (30_000, 29_999)  # the first window's first word stays
    assert by_id[None]["text"] == "a text without an id"
    assert repeated_spans(odd_docs.limit(0)).count() == 0
