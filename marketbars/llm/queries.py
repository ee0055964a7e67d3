"""Runners that apply each operator to the tables of a folder."""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.alignment import align_tokens
from marketbars.llm.attribution import attribute_tokens
from marketbars.llm.decontaminate import benchmark_hits, contamination
from marketbars.llm.factors import remove_repeats
from marketbars.llm.interactions import filter_interactions
from marketbars.llm.language import detect_languages, learn_languages
from marketbars.llm.maxent import score_texts
from marketbars.llm.packing import pack_documents
from marketbars.llm.quality import judge_quality
from marketbars.llm.records import read_records, write_records
from marketbars.llm.simhash import near_duplicates
from marketbars.llm.urls import judge_urls
from marketbars.llm.wrappers import extract_text
from marketbars.session import Workspace

# Ends every document in the record files.
END_ID = 2
# Which hosts and paths are accepted or rejected whatever their URLs look like.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pieces_file() -> str:
    """The sentence-piece tokenizer of the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words benchmark passages cover, and of which items."""
    hits = benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return contamination(hits).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of several lengths."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_file())


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash of four-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, distance=4)


def run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words repeat earlier passages, and a digest of the others."""
    cleaned = remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("deduplicated.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language, learned from four fifths of the labelled documents."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    )
    model = learn_languages(docs.where("not held_out"))
    found = detect_languages(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score", "language.shares")


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as binary records, read them back, and describe them."""
    workspace = Workspace(spark, "token-records")
    index = write_records(read(spark, data_dir, "documents"), tokenizer_file(), END_ID, workspace)
    # One row for each file: the ids in all files before it.
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    found = read_records(index, workspace, with_ids=False).join(before, "shard")
    return found.select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")


def run_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded as a whole."""
    return attribute_tokens(read(spark, data_dir, "documents"), tokenizer_file(), rule="first")


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every page's URL, by rules or by how it reads."""
    return judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether quality rules keep it."""
    judged = judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read(spark, data_dir, "pages"))


def _text_faults(texts: pd.Series) -> pd.DataFrame:
    """Under 200 words; under half of them distinct; over 2% capitals; any of `#$%&*|`."""
    found, sign = [], re.compile(rb"[#$%&*|]")
    for text in texts:
        text = text or ""
        coded = text.encode()
        words = coded.split()  # bytes are split at ASCII white space only
        capitals = len(coded) - len(coded.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        few_distinct = 100 * len(set(words)) < 50 * len(words)
        found.append((len(words) < 200, few_distinct, 100 * capitals > 2 * len(text), sign.search(coded) is not None))
    return pd.DataFrame(found, columns=["few_words", "repetitive", "capitals", "signs"])


def run_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order.

    A: few words; B: repetitive words; C: many capitals; D: signs; E: a later exact copy.
    """
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    faults = F.pandas_udf(_text_faults, "few_words boolean, repetitive boolean, capitals boolean, signs boolean")("text")
    failing = {"A": faults["few_words"], "B": faults["repetitive"], "C": faults["capitals"], "D": faults["signs"]}
    marked = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return filter_interactions(docs, failing, "E", F.col("source"), labels, marked)


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual their links are."""
    found = align_tokens(read(spark, data_dir, "documents"), tokenizer_file(), pieces_file(), with_groups=False)
    numbers = ("n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return found.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), *numbers)


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_texts(read(spark, data_dir, "documents"), training=~held_out)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
