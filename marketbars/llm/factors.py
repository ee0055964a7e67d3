"""Passages that repeat earlier text, found by matching windows of words by anchors.

Every `span_words` consecutive words are looked up in everything that comes earlier in the
corpus (a smaller doc_id, or an earlier place in the same document). No text is parsed
against a whole reference, which would cost the square of the corpus.

The reference is indexed by phrases. Each window of `span_words` words chooses the
short phrase with the least hash in it as its anchor, so equal windows choose the same
one, and about one phrase in seven is an anchor. Consecutive windows with one anchor
form a stretch; a text is a row of stretches. The index is dealt out by anchor, which
makes every partition a block of the corpus, and each stretch meets the one block that
can hold its source:

1. stretches whose anchor occurs once in the corpus are new text;
2. a stretch that occurs earlier as a whole is repeated;
3. the others lie at the ends of repeated passages, and their windows are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketbars.llm.stages import stored
from marketbars.session import Workspace

SPAN_WORDS = 20
ANCHOR_WORDS = 8
# Windows hashed at once: bounds the memory a long text takes.
CHUNK = 200_000

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def _phrases(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` words from each place on."""
    count = len(words) - size + 1
    value = np.zeros(count, np.uint64)
    for i in range(size):
        value = value * _A + words[i : i + count]
    return _mixed(value)


def _windows(words: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchors-to-be and of all windows, from the windows' first words on."""
    phrases = _phrases(words, ANCHOR_WORDS)
    count = len(words) - span + 1
    value = np.zeros(count, np.uint64)
    for i in [*range(0, span - ANCHOR_WORDS, ANCHOR_WORDS), span - ANCHOR_WORDS]:
        value = value * _A + phrases[i : i + count]
    return phrases, _mixed(value)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first least value among the `width` values from each place on."""
    place, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        reach += step
    return place


def _hashed(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _stretches(words: np.ndarray, span: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of anchor, stretch, first window and number of windows, for a text's word hashes."""
    for at in range(0, len(words) - span + 1, CHUNK):
        phrases, windows = _windows(words[at : at + CHUNK + span - 1], span)
        anchor = _least(phrases, span - ANCHOR_WORDS + 1)
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        count = np.diff(np.concatenate((first, [len(windows)])))
        # A stretch has fewer windows than a window has words: its two outer windows cover it.
        whole = _mixed(windows[first] * _A + windows[first + count - 1] + count.astype(np.uint64))
        yield phrases[anchor[first]].view(np.int64), whole.view(np.int64), first + at, count


def _table(columns: dict, parts: list[tuple]) -> pd.DataFrame:
    """Join arrays, one tuple for each text, into a frame; `columns` has their names and types."""
    arrays = zip(*parts) if parts else ([np.zeros(0)] for _ in columns)
    return pd.DataFrame({name: np.concatenate(a).astype(kind) for (name, kind), a in zip(columns.items(), arrays)})


def _all_stretches(docs: DataFrame, span: int) -> DataFrame:
    columns = {"anchor": "int64", "stretch": "int64", "start": "int32", "windows": "int32", "doc_id": "int64"}

    def parse(frames):
        for frame in frames:
            parts = [
                (*found, np.full(len(found[0]), doc))
                for doc, text in zip(frame["doc_id"], frame["text"])
                for found in _stretches(_hashed(text), span)
            ]
            yield _table(columns, parts)

    return docs.mapInPandas(parse, "anchor long, stretch long, start int, windows int, doc_id long")


def _windows_at(docs: DataFrame, span: int) -> DataFrame:
    """Single windows (window, doc_id, start) of the stretches listed in `places`."""
    columns = {"window": "int64", "start": "int32", "doc_id": "int64"}

    def parse(frames):
        for frame in frames:
            parts = []
            for doc, text, places in zip(frame["doc_id"], frame["text"], frame["places"]):
                words = _hashed(text)
                for place in places:
                    first, count = place["start"], place["windows"]
                    _, windows = _windows(words[first : first + count + span - 1], span)
                    parts.append((windows.view(np.int64), np.arange(first, first + count), np.full(count, doc)))
            yield _table(columns, parts)

    return docs.mapInPandas(parse, "window long, start int, doc_id long")


def _sources(rows: DataFrame, key: str, workspace: Workspace) -> DataFrame:
    """Add to each row whether its key occurs at an earlier place (`copied`).

    Every task reduces its rows before the earliest places are brought together. They are
    stored, so that the join deals both sides out anew and Spark can split the rows of a
    passage that very many documents share.
    """
    place = F.struct("doc_id", "start")
    first = stored(rows.groupBy(key).agg(F.min(place).alias("source")), workspace, f"first-{key}")
    return rows.join(first, key).select(rows["*"], (F.col("source") < place).alias("copied"))


def repeated_spans(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """Find all words within `span_words` consecutive words that also start earlier.

    Words are split at ASCII white space and compared as they are. Returns one row for
    each document with such words: (doc_id, spans: array of (start, words), by word
    number, overlapping). The first occurrence of a passage is never listed. Rows
    repeated under one doc_id count as one document.
    """
    if span_words < 2 * ANCHOR_WORDS:
        raise ValueError(f"span_words must be at least {2 * ANCHOR_WORDS}")
    workspace = Workspace(docs.sparkSession, "repeated-spans")
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    stretches = stored(_all_stretches(texts, span_words), workspace, "stretches")
    anchors = stored(stretches.groupBy("anchor").count().where("count > 1").select("anchor"), workspace, "anchors")
    known = stored(stretches.join(anchors, "anchor", "left_semi").drop("anchor"), workspace, "known")
    judged = stored(_sources(known, "stretch", workspace).drop("stretch"), workspace, "judged")
    ends = judged.where("not copied").groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("places"))
    windows = stored(_windows_at(texts.join(ends, "doc_id"), span_words), workspace, "windows")
    single = _sources(windows, "window", workspace).where("copied").select("doc_id", "start", F.lit(1).alias("windows"))
    copied = judged.where("copied").select("doc_id", "start", "windows").unionByName(single)
    span = F.struct("start", (F.col("windows") + (span_words - 1)).alias("words"))
    return stored(copied.groupBy("doc_id").agg(F.collect_set(span).alias("spans")), workspace, "spans")


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in bytes."""
    code = np.frombuffer(text, np.uint8)
    space = (code == 32) | ((code >= 9) & (code <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    return edges[::2], edges[1::2]


def without_spans(text: bytes | None, spans) -> tuple[bytes | None, int, int]:
    """The text without the spans' words and the white space after them, its words before, and how many went."""
    if spans is None or text is None:
        return text, len((text or b"").split()), 0
    starts, ends = _word_bounds(text)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.add.at(change, [s["start"] + s["words"] for s in spans], -1)
    gone = np.cumsum(change[:-1]) > 0
    upto = np.concatenate((starts[1:], [len(text)]))
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True]))))
    kept = [text[: starts[0]], *(text[starts[a] : upto[b - 1]] for a, b in zip(edge[::2], edge[1::2]))]
    return b"".join(kept), len(starts), int(gone.sum())


def remove_repeats(docs: DataFrame, span_words: int = SPAN_WORDS, name: str = "deduplicated") -> DataFrame:
    """Take repeated passages out of all but their first document.

    Returns the columns of `docs` and a column `name` with the remaining text,
    the number of words before, and the number removed. Nothing else in the text
    changes; a null text stays null.
    """

    @F.pandas_udf("text binary, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [without_spans(*x) for x in zip(texts, spans)]
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    found = repeated_spans(docs, span_words)
    joined = docs.join(found, docs["doc_id"] == found["doc_id"], "left")
    made = cut(docs["text"].cast("binary"), found["spans"])
    result = F.struct(made["text"].cast("string").alias("text"), made["n_words"].alias("n_words"), made["n_removed"].alias("n_removed"))
    return joined.select(docs["*"], result.alias(name))
