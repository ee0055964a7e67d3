"""Quality rules for documents: fixed minimums, then a decision list learned from labels.

The list is learned by sequential covering. A rule is a conjunction of thresholds on
text statistics. It grows on two thirds of the labelled documents, one condition at a
time, while that raises its gain in information about poor documents; on the others it
is pruned back to the conditions that pay. What it covers is then set aside, and the
next rule is grown. The finished list is one ordered CASE expression.

Only DataFrame functions run here, and the driver sees only counts by threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.stages import stored
from marketbars.session import Workspace

_SPACE = r"[\\x20\\x09-\\x0D]+"
_SYMBOLS = "#*$%&|<>"

# Ratios of a text's statistics that rules may set thresholds for.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
}
# Thresholds tried for each feature lie between quantiles of the poor and of the good documents.
QUANTILES = 40
MAX_RULES = 12
MAX_CONDITIONS = 4
# A rule must be right about this share of the labelled documents it covers, and cover so many.
LEAST_PRECISION = 0.8
LEAST_COVERED = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Work `value` out once and use it any number of times, within other functions too."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more."""

    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        again = F.filter(
            windows, lambda x, i: (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"])
        )
        places = F.array_sort(F.transform(again, lambda x: x["i"]))
        # Each window adds the words before the next one starts, three at most.
        new = lambda p: F.transform(p, lambda x, i: F.coalesce(F.least(F.get(p, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(_let(places, new), F.lit(0), lambda n, x: n + x)

    def windows(w: Column) -> Column:
        starts = F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0)))
        hashed = F.transform(
            starts, lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))
        )
        return _let(F.array_sort(hashed), covered)

    return windows(words)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for every document's text; a null text has no words.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols (characters of
    `#*$%&|<>`), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in three-word windows found twice or more), and n_lines,
    n_distinct_words, n_capitals (A-Z) and n_exclamations.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    without = lambda characters: F.length("text") - F.length(F.translate("text", characters, ""))
    words = F.expr(f"filter(split(text, '{_SPACE}'), w -> w <> '')")
    lines = F.expr(r"filter(split(text, '\\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')")
    by_word = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct_words"), _repeated_words(w).alias("n_repeat_words")
        ),
    )
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counted = rows.select(
        "doc_id",
        by_word.alias("w"),
        by_line.alias("l"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).alias("word_chars"),
        without(_SYMBOLS).alias("n_symbols"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        without("!").alias("n_exclamations"),
    )
    flat = counted.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_capitals", "n_exclamations")
    return flat.select("doc_id", *(F.col(c).cast("long") for c in flat.columns[1:]))


@dataclass(frozen=True)
class Condition:
    feature: str
    sign: str
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {self.sign} {self.value!r}D"


def _conjunction(rule: list[Condition]) -> str:
    return " and ".join(map(str, rule)) or "true"


def _gain(poor: int, good: int, poor_before: int, good_before: int) -> float:
    """Information gained about poor documents by covering these out of those before."""
    if not poor:
        return -1.0
    return poor * (math.log2(poor / (poor + good)) - math.log2(poor_before / (poor_before + good_before)))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The condition that gains most on `rows`, from one count of labels between thresholds."""
    places = [
        F.struct(F.lit(name).alias("feature"), F.expr(f"size(filter(array({', '.join(f'{c!r}D' for c in values)}), c -> {name} > c))").alias("place"))
        for name, values in cuts.items()
    ]
    counts = rows.select("poor", F.explode(F.array(*places)).alias("at")).groupBy("at").agg(
        F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good")
    )
    table = {(r["at"]["feature"], r["at"]["place"]): (r["poor"], r["good"]) for r in counts.collect()}
    best: tuple[float, Condition | None] = (0.0, None)
    for name, values in cuts.items():
        by_place = [table.get((name, i), (0, 0)) for i in range(len(values) + 1)]
        poor, good = (sum(x[side] for x in by_place) for side in (0, 1))
        if not poor:
            break
        below = [0, 0]
        for value, (p, g) in zip(values, by_place):
            below = [below[0] + p, below[1] + g]
            for sign, covered in (("<=", below), (">", [poor - below[0], good - below[1]])):
                best = max(best, (_gain(*covered, poor, good), Condition(name, sign, value)), key=lambda x: x[0])
    return best


def _pruned(rule: list[Condition], rows: DataFrame) -> tuple[list[Condition], int, int]:
    """The first conditions of the rule that do best on `rows`, and the poor and good documents they cover."""
    sums = [
        F.expr(f"coalesce(sum(if({_conjunction(rule[:n])}, {label}, 0)), 0)")
        for n in range(1, len(rule) + 1)
        for label in ("poor", "1 - poor")
    ]
    counts = rows.agg(*(x.alias(str(i)) for i, x in enumerate(sums))).first()
    options = [(rule[: n + 1], counts[2 * n], counts[2 * n + 1]) for n in range(len(rule))]
    return max(options, key=lambda x: ((x[1] - x[2]) / max(1, x[1] + x[2]), -len(x[0])))


def _between(values: list[float]) -> list[float]:
    """Thresholds midway between neighbouring values, so that neither lies on the edge."""
    values = sorted(set(values))
    return [(a + b) / 2 for a, b in zip(values, values[1:])]


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Thresholds to try for each feature, as fine among few poor documents as among many good ones."""
    shares = [i / QUANTILES for i in range(1, QUANTILES)]
    sides = rows.groupBy("poor").agg(*(F.percentile_approx(f, shares, 10_000).alias(f) for f in FEATURES)).collect()
    cuts = {f: _between([x for side in sides for x in side[f] or []]) for f in FEATURES}
    return {f: values for f, values in cuts.items() if values}


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Learn the decision list from rows with doc_id, the features, and `poor` (1 or 0)."""
    workspace = Workspace(labelled.sparkSession, "quality-rules")
    rows = stored(labelled.withColumn("grown", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0), workspace, "labelled")
    rules: list[list[Condition]] = []
    # Thresholds follow the documents that are left, so that rarer defects get theirs after common ones.
    while len(rules) < MAX_RULES and (cuts := _thresholds(rows)):
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            _, condition = _best_condition(rows.where("grown").where(_conjunction(rule)), cuts)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        rule, poor, good = _pruned(rule, rows.where("not grown"))
        if poor < LEAST_COVERED or poor < LEAST_PRECISION * (poor + good):
            break
        rules.append(rule)
        rows = rows.where(f"not ({_conjunction(rule)})")
    return rules


def keep_expression(rules: list[list[Condition]]) -> str:
    """The list as SQL: false from the first rule that fits, else true."""
    return "case " + " ".join(f"when {_conjunction(rule)} then false" for rule in rules) + " else true end" if rules else "true"


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Say which documents to keep.

    A document fails outright with fewer than 50 words, or if more than half of its words
    lie in repeated three-word windows. The others are judged by rules learned from
    `labels` (doc_id, quality: 1 good, 0 poor) on the documents that reach them. Without
    labels no rules are learned, and all others are kept. Returns the columns of
    `text_statistics`, base_failed and kept.
    """
    workspace = Workspace(docs.sparkSession, "judged-quality")
    counted = stored(text_statistics(docs), workspace, "statistics")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    features = [F.expr(sql).alias(name) for name, sql in FEATURES.items()]
    poor = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).cast("int").alias("poor"))
    rules = learn_rules(counted.where(~failed).join(poor, "doc_id").select("doc_id", "poor", *features))
    verdict = F.expr(keep_expression(rules))
    judged = counted.select(F.struct("*").alias("counts"), failed.alias("base_failed"), *features)
    return judged.select("counts.*", "base_failed", (~F.col("base_failed") & verdict).alias("kept"))
