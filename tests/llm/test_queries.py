"""The runners over tables in files, against plain versions in Python."""

import hashlib
import random
import re
from array import array
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from marketbars.llm import queries

SPACE = re.compile(r"[\x20\x09-\x0D]+")
ITEMS = [("b", " ".join(f"Item{i}" for i in range(15))), ("a", "short one"), ("10", "short one"), ("9", None)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return [x for x in SPACE.split(text or "") if x]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts by doc_id, with shared passages, benchmark items and odd ones."""
    rng = random.Random(8)
    some = lambda n: [rng.choice(("uno", "dos.", "three", "vier,", "fünf")) + str(rng.randrange(30)) for _ in range(n)]
    passages = [some(n) for n in (19, 25, 60)] + [text.split() for _, text in ITEMS if text]
    found = {0: None, 3: "", 4: " \n", 5: "a b   c"}
    for doc in range(10, 60):
        parts = [part for _ in range(3) for part in (some(rng.randrange(12)), rng.choice(passages))]
        found[doc * 7] = "".join(w + rng.choice((" ", "\n", " \t")) for part in parts for w in part)
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(doc, text, "en" if doc % 2 else "de", "web", len(text or "")) for doc, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows_of(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select("doc_id", *columns).collect()}


def test_benchmark_hits(spark, folder, texts):
    expected = {}
    for doc, text in texts.items():
        mine = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, items = set(), set()
        for item, phrase in ITEMS:
            phrase = (phrase or "").lower().split()
            for window in [phrase[at : at + 13] for at in range(max(1, len(phrase) - 12))] if phrase else []:
                for at in range(len(mine) - len(window) + 1):
                    if mine[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        items.add(item)
        contaminated = bool(hit) and 20 * len(hit) >= len(mine)
        expected[doc] = (len(mine), len(hit), len(items), digest(",".join(sorted(items))), contaminated)
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows_of(queries.run_benchmark_hits(spark, folder), *columns) == expected
    assert {x[2] for x in expected.values()} == {0, 1, 2, 3}


def test_repeats(spark, folder, texts):
    seen, expected = set(), {}
    for doc, text in sorted(texts.items()):
        mine, gone = words(text), set()
        for at in range(len(mine) - 19):
            window = tuple(mine[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = [w for at, w in enumerate(mine) if at not in gone]
        expected[doc] = (len(mine), len(gone), digest(" ".join(kept)))
    assert rows_of(queries.run_repeats(spark, folder), "n_words", "n_removed", "kept_sha256") == expected
    assert sum(x[1] > 0 for x in expected.values()) > 10


def test_records(spark, folder, texts, tokenizer_path):
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_path), 0, {}
    for doc, text in sorted(texts.items()):
        ids = array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, queries.END_ID])
        expected[doc] = (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    assert rows_of(queries.run_records(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_documents_held_out(spark, folder, texts):
    languages = rows_of(queries.run_languages(spark, folder), "held_out", "lang_pred", "score")
    assert {doc: x[0] for doc, x in languages.items()} == {doc: crc32(b"%d" % doc) % 5 == 0 for doc in texts}
    assert {languages[doc][1] for doc in (0, 3, 4)} == {"und"}
    assert all(0 <= x[2] <= 1 for x in languages.values())
    scores = rows_of(queries.run_text_scores(spark, folder), "held_out", "n_tokens", "train_tokens")
    learned = sum(len(words(text)) + 1 for doc, text in texts.items() if crc32(b"%d" % doc) % 7 != 2)
    assert scores == {doc: (crc32(b"%d" % doc) % 7 == 2, len(words(text)) + 1, learned) for doc, text in texts.items()}
