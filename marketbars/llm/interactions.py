"""How document filters interact: what each removes, repeats and wrongly takes, in every order.

A document's failed filters decide what happens to it in any order of the filters, so
documents are first counted by combination of failures. One filter needs the whole
table: a document fails it if its text also stands under a smaller doc_id. A left-semi
join on hash, exact text and smaller id finds those documents. Their ids are united with
the other failures by document, and all orders are worked out from the counts.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.stages import stored
from marketbars.session import Workspace


def later_copies(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """(doc_id) of the documents whose exact text also has a smaller doc_id; a null text is empty.

    Every task reduces equal texts to one row before they are brought together. The rows
    of texts that occur again are stored, so that the join deals both sides out anew and
    Spark can split the copies of a text that very many documents share.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    least = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    first = stored(least.where("first_id < last_id").drop("last_id"), workspace, "first-copies")
    smaller = (texts["hash"] == first["hash"]) & (texts["text"] == first["text"]) & (first["first_id"] < texts["doc_id"])
    return texts.join(first, smaller, "left_semi").select("doc_id")


def _bits(flags: dict[str, Column]) -> Column:
    """One bit for each flag that is true, in order."""
    one = lambda at, flag: F.when(flag, F.lit(1 << at)).otherwise(F.lit(0))
    return reduce(Column.bitwiseOR, (one(at, flag) for at, flag in enumerate(flags.values())), F.lit(0))


def filter_interactions(
    docs: DataFrame, failing: dict[str, Column], copies: str, part: Column, labels: DataFrame, marked: dict[str, Column]
) -> DataFrame:
    """Count, for every part of the corpus and order of the filters, what each step does.

    `failing` gives for each filter, named by one letter, whether a row of `docs` (doc_id,
    text) fails it; `copies` is the letter of the filter that removes documents whose exact
    text also has a smaller doc_id. `marked` names kinds of documents, by conditions on
    `labels` (doc_id), whose removal is to be counted.

    Returns one row for each part, filter_order (all letters, applied from left to right)
    and step, zeros included, with the number of documents that are kept after the step,
    removed by it, redundant (they fail its filter but were removed before), unique_fails
    (they fail no other filter), `<kind>_lost` (removed by it), and shapley: its filter's
    removals, at any step, summed over all orders.

    A null part is the empty string, and a condition that is null doesn't hold. Rows that
    repeat a doc_id are one document, which fails what any of them fails. Documents without
    labels have none of the marks. Rows without an id aren't counted.
    """
    workspace = Workspace(docs.sparkSession, "filter-interactions")
    docs, letters = docs.where("doc_id is not null"), [*failing, copies]
    is_copy, first_mark = 1 << len(failing), len(letters)
    rows = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), _bits(failing).alias("bits"))
    none = F.lit(None).cast("string").alias("part")
    copied = later_copies(docs, workspace).select("doc_id", none, F.lit(is_copy).alias("bits"))
    marks = labels.select("doc_id", none, F.shiftleft(_bits(marked), first_mark).alias("bits"))
    by_document = rows.unionByName(copied).unionByName(marks).groupBy("doc_id")
    whole = by_document.agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits")).where("part is not null")
    # A few rows for each part: its combinations of failures and marks.
    combined = stored(whole.groupBy("part", "bits").agg(F.count("*").alias("n")), workspace, "combinations")

    holds = lambda at: F.col("bits").bitwiseAND(1 << at) != 0
    failed = F.concat(*(F.when(holds(at), F.lit(x)).otherwise(F.lit("")) for at, x in enumerate(letters)))
    orders = F.array(*(F.lit("".join(x)) for x in permutations(letters)))
    steps = (
        combined.withColumn("failed", failed)
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
        .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("before", F.expr("substring(filter_order, 1, step - 1)"))
    )
    fails = F.expr("contains(failed, letter)")
    passed = F.expr("translate(before, failed, '') = before")  # no earlier filter removed it
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0))).cast("long")
    # Among k failed filters, each comes first in one of k orders.
    share = F.when(fails, F.col("n") * F.expr(f"{factorial(len(letters))} div length(failed)")).otherwise(F.lit(0))
    return steps.groupBy("part", "filter_order", "step").agg(
        count(passed & ~fails).alias("kept"),
        count(passed & fails).alias("removed"),
        count(~passed & fails).alias("redundant"),
        count(F.col("failed") == F.col("letter")).alias("unique_fails"),
        *(count(passed & fails & holds(first_mark + at)).alias(f"{kind}_lost") for at, kind in enumerate(marked)),
        F.sum(share).cast("long").alias("shapley"),
    )
