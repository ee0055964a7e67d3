"""The languages of a document, as a mixture found by expectation-maximisation.

Each language is a table of smoothed log-probabilities of byte trigrams, counted over
all labelled documents. A document's words are drawn from a mixture of languages:
each round gives every word to the languages in proportion to how well they explain
it, and the languages' shares follow. Sets of the one, two, three... strongest
languages are fitted, and the set with the best penalised likelihood stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trigrams share this many counters, which bounds a language's table.
BUCKETS = 1 << 16
# Rounds of expectation-maximisation for each set of languages.
ROUNDS = 8
# Log-likelihood that a further language must add, for each doubling of the document's words.
PENALTY = 2.0
# Bytes of text scored at once, divided by the number of languages: bounds memory.
CHUNK_BYTES = 4_000_000
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
# ASCII other than letters separates words.
_FOLD = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Counters of the trigrams that start in each word or just before it, and where words begin among them."""
    line = b" ".join((text or "").lower().encode("utf-8", "replace").translate(_FOLD).split())
    if not line:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = np.frombuffer(b" " + line + b"  ", np.uint8).astype(np.uint32)
    value = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(0x9E3779B1)
    return (value >> np.uint32(16)).astype(np.int64), np.flatnonzero(code[:-3] == 32)


class LanguageModel:
    """Log-probabilities of trigrams, one column for each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.stack([counts[x] for x in self.languages], axis=1) if counts else np.zeros((BUCKETS, 0))
        self.scores = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32)

    def _words(self, text: str) -> np.ndarray:
        """The log-likelihood of every word (rows) in every language."""
        grams, starts = _trigrams(text)
        step = max(1, CHUNK_BYTES // len(self.languages))
        parts, at = [], 0
        while at < len(starts):
            upto = max(at + 1, int(np.searchsorted(starts, starts[at] + step)))
            end = starts[upto] if upto < len(starts) else len(grams)
            block = self.scores[grams[starts[at] : end]]
            parts.append(np.add.reduceat(block, starts[at:upto] - starts[at], axis=0))
            at = upto
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def mixture(self, text: str | None) -> np.ndarray | None:
        """The languages' shares of the document's words, zero outside the chosen set; None if it has no words."""
        likelihood = self._words(text or "") if self.languages else np.zeros((0, 0))
        if not len(likelihood):
            return None
        peak = likelihood.max(axis=1, keepdims=True)
        weight = np.exp(likelihood - peak)
        shares, _ = _fitted(weight, np.full(len(self.languages), 1 / len(self.languages)))
        order = np.argsort(-shares, kind="stable")
        chosen, best = None, -np.inf
        for size in range(1, len(order) + 1):
            start = np.zeros(len(order))
            start[order[:size]] = np.maximum(shares[order[:size]], 1e-6)
            found, fit = _fitted(weight, start / start.sum(), 1 if size == 1 else ROUNDS)
            value = fit - PENALTY * size * np.log2(len(weight) + 1)
            if value <= best:
                break
            chosen, best = found, value
        return chosen


def _fitted(weight: np.ndarray, shares: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Shares after some rounds, and the log-likelihood of the last."""
    for _ in range(rounds):
        each = weight @ shares + 1e-300
        fit = float(np.log(each).sum())
        shares = shares * (weight.T @ (1 / each)) / len(weight)
    return shares, fit


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count trigrams over every row of `labelled` (text, lang) that has both.

    Tasks send one row for each counter and language they saw; the model has
    `BUCKETS` counters a language, whatever the size of the corpus.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                grams, _ = _trigrams(text)
                np.add.at(total, grams, 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "counter": seen, "n": total[seen]})

    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    sums = rows.mapInPandas(count, "lang string, counter int, n long").groupBy("lang", "counter").agg(F.sum("n").alias("n"))
    packed = sums.groupBy("lang").agg(F.collect_list("counter").alias("counter"), F.collect_list("n").alias("n"))
    counts = {}
    for row in packed.toLocalIterator():
        counts[row["lang"]] = np.bincount(row["counter"], weights=row["n"], minlength=BUCKETS)
    return LanguageModel(counts)


def detect_languages(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Add a column `name` (lang_pred, score, shares) to `docs`, in place of one that they may have.

    lang_pred is the strongest language of the mixture and score its share of the
    words; shares maps each language of the chosen set to its share. A text that is
    null or has no letter, or a model without languages, gives 'und' with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, shares map<string,double>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        names, rows = shared.value.languages, []
        for text in texts:
            shares = shared.value.mixture(text) if text and _LETTER.search(text) else None
            if shares is None:
                rows.append((UNDETERMINED, 0.0, {}))
            else:
                top = int(np.argmax(shares))
                held = {name: float(x) for name, x in zip(names, shares) if x > 0}
                rows.append((names[top], min(1.0, float(shares[top])), held))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "shares"])

    # Spark would run a deterministic function twice for each text when rows are filtered by its
    # result, in two Python workers for each task.
    return docs.withColumn(name, detect.asNondeterministic()(docs["text"]))
