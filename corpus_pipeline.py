"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame; all but
the last return the columns of the documents. A stage's result is written as Parquet,
and the next one starts from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.decontaminate import benchmark_hits, contamination
from marketbars.llm.factors import remove_repeats
from marketbars.llm.language import UNDETERMINED, detect_languages, learn_languages
from marketbars.llm.packing import pack_documents
from marketbars.llm.queries import read, tokenizer_file
from marketbars.llm.simhash import near_duplicates
from marketbars.llm.stages import stored
from marketbars.session import Workspace, setting

# Texts reach Python in batches of at most this size. Each running task holds several copies of
# one, in Spark and in Python, so batches of many rows would fill an executor's memory.
BATCH_SIZE = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id `dropped` doesn't list; those without an id stay."""
    dropped = dropped.select(F.col("doc_id").alias("dropped_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def _unused(docs: DataFrame) -> str:
    """A name that no column has."""
    return "made_" + "_".join(docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a language, and fill it in where `lang` is null; those without any letter go."""
    made = _unused(docs)
    predicted = F.col(f"{made}.lang_pred")
    found = detect_languages(docs, learn_languages(docs), made).where(predicted != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near duplicates, once."""
    groups = near_duplicates(docs, shingle_words=4, distance=4)
    return _without(docs, groups.where("doc_id <> component_id")).dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages that repeat earlier ones out of the texts; every document stays."""
    made = _unused(docs)
    cleaned = remove_repeats(docs, name=made)
    changed = F.col(f"{made}.n_removed") > 0
    text = F.when(changed, F.col(f"{made}.text")).otherwise(F.col("text"))
    length = F.when(changed, F.length(f"{made}.text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumns({"text": text, "n_chars": length}).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least a twentieth of the words."""
    hits = contamination(benchmark_hits(docs, read(spark, data_dir, "benchmark")))
    return _without(docs, hits.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        with setting(spark, *BATCH_SIZE):
            docs = stored(stage(spark, docs, data_dir), workspace, f"stage-{number}")
    return docs
