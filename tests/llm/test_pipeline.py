import random

from corpus_pipeline import STAGES, run
from pyspark.sql import functions as F


def sentence(rng, words):
    return " ".join("".join(rng.choices(["th", "ing", "er", "ou", "sh", "an"], k=rng.randint(1, 4))) for _ in range(words))


def test_stages_catch_their_cases_and_keep_clean_documents(spark, documents, tmp_path):
    rng = random.Random(1)
    item, passage = sentence(rng, 40), sentence(rng, 60)
    clean = [sentence(rng, 200) for _ in range(20)]
    texts = [*clean, clean[0], clean[1] + " end", "123 ...", None, *(f"{sentence(rng, 90)} {passage} {sentence(rng, 90)}" for _ in range(3)), f"{sentence(rng, 100)} {item}"]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).cache()
        assert docs.schema.simpleString() == before.schema.simpleString()
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    languages, groups, passages, last = kept
    assert languages.keys() == {*range(28)} - {22, 23}
    assert groups.keys() == languages.keys() - {20, 21}
    assert [passage in passages[i] for i in (24, 25, 26)] == [True, False, False]
    assert passages.keys() == groups.keys() and last.keys() == groups.keys() - {27}
    assert all(last[i] == text for i, text in enumerate(clean))
    packed = run(spark, str(tmp_path)).select("doc_id").distinct()
    assert {r["doc_id"] for r in packed.collect()} == last.keys()


def test_odd_rows(spark, odd_docs, tmp_path):
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = odd_docs.withColumns({"lang": F.lit("en"), "language": F.lit("taken"), "deduplicated": F.lit("taken")})
    for _, stage in STAGES[:-1]:
        rows = stage(spark, docs, str(tmp_path)).collect()
        assert {r["doc_id"] for r in rows} >= {None, 3, 7}
        assert {(r["language"], r["deduplicated"]) for r in rows} == {("taken", "taken")}
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_missing_languages_are_filled_in(spark, documents):
    texts = ["the cat and the dog in the house"] * 5 + ["der Hund und die Katze in dem Haus"] * 5
    lang = F.when(F.col("doc_id") % 5 > 0, F.when(F.col("doc_id") < 5, "en").otherwise("de"))
    found = STAGES[0][1](spark, documents(texts).withColumn("lang", lang), "")
    assert [r["lang"] for r in found.orderBy("doc_id").collect()] == ["en"] * 5 + ["de"] * 5


def test_each_text_is_examined_once_for_its_language(spark, documents, capsys):
    STAGES[0][1](spark, documents(["the cat and the dog"]), "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_texts_reach_python_in_small_batches(spark, documents, tmp_path, monkeypatch):
    documents(["word " * 4000] * 1500).coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))

    def sizes(spark, docs, data_dir):
        measure = lambda frames: (frame[["text"]].map(len).sum().to_frame("size") for frame in frames)
        return docs.mapInPandas(measure, "size long")

    monkeypatch.setattr("corpus_pipeline.STAGES", [("sizes", sizes)])
    found = [r["size"] for r in run(spark, str(tmp_path)).collect()]
    assert sum(found) == 1500 * 20_000 and max(found) < 5_000_000
