"""Filter interactions against a count made document by document."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from marketbars.llm.interactions import filter_interactions
from marketbars.llm.queries import run_filter_interactions


def plain(docs, labels):
    """Apply every order to every document. docs: (doc_id, text, source)."""
    least = {}
    for i, text, _ in docs:
        least[text or ""] = min(i, least.get(text or "", i))

    def failed(i, text):
        text = text or ""
        words = [x for x in re.split("[\x20\x09-\x0d]+", text) if x]
        upper = sum("A" <= c <= "Z" for c in text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * upper > 2 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": least[text] < i,
        }
        return {x for x, fails in checks.items() if fails}

    found = {}
    orders = ["".join(x) for x in permutations("ABCDE")]
    for part in {s or "" for *_, s in docs}:
        for order in orders:
            for step in range(1, 6):
                found[part, order, step] = dict.fromkeys("kept removed redundant unique_fails good_lost toxic_lost shapley".split(), 0)
    for i, text, source in docs:
        fails, (good, toxic) = failed(i, text), labels.get(i, (0, 0))
        for order in orders:
            gone = False
            for step, letter in enumerate(order, 1):
                row = found[source or "", order, step]
                if letter in fails:
                    row["redundant" if gone else "removed"] += 1
                    row["unique_fails"] += fails == {letter}
                    if not gone:
                        row["good_lost"] += good == 1
                        row["toxic_lost"] += toxic == 1
                        for other in orders:
                            found[source or "", other, other.index(letter) + 1]["shapley"] += 1
                    gone = True
                row["kept"] += not gone
    return found


# Texts made up for the tests: long and short, varied and repetitive, with capitals, signs and copies.
LONG = " ".join(f"w{i}" for i in range(250))
DOCS = [
    (1, LONG, "a"), (2, LONG, "a"), (3, LONG, "b"), (4, LONG + " $", "a"), (5, "x " * 300, "b"), (6, "Some Title", None),
    (7, None, "a"), (8, "", "b"), (9, "", None), (10, LONG.upper(), "a"), (11, "x " * 300, "a"), (12, LONG + " é", "b"),
    (13, "a b \x1cc |", "b"), (14, "Some Title", "a"),
]
LABELS = {1: (1, 0), 2: (1, 1), 4: (0, 1), 6: (None, 1), 11: (1, None), 99: (1, 1)}


def as_dict(rows):
    return {(r["part"], r["filter_order"], r["step"]): {k: v for k, v in r.asDict().items() if k not in ("part", "filter_order", "step")} for r in rows}


def test_every_order_equals_a_count_by_document(spark, tmp_path):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, source string")
    docs.withColumns({"hash": F.lit("taken"), "part": F.lit("taken"), "bits": F.lit("taken")}).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(i, *x) for i, x in LABELS.items()]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert as_dict(run_filter_interactions(spark, str(tmp_path)).collect()) == plain(DOCS, LABELS)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (None, "x", "s"), (2, "x", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = filter_interactions(docs, {"A": F.lit(None).cast("boolean")}, "E", F.col("source"), labels, {"good": F.col("quality") == 1})
    rows = {(r["filter_order"], r["step"]): (r["kept"], r["removed"]) for r in found.collect()}
    assert rows == {("AE", 1): (2, 0), ("AE", 2): (1, 1), ("EA", 1): (1, 1), ("EA", 2): (1, 0)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = filter_interactions(docs, {"A": F.lit(True)}, "E", F.col("source"), labels, {"good": F.col("quality") == 1})
    assert found.collect() == []
