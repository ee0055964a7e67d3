"""Accepting or rejecting URLs by host and path rules, and by how their characters read.

URLs that rules decide teach two variable-order Markov models, one of accepted and one
of rejected URLs: each character's probability after its last characters, where a
context that was seen little leans on the next shorter one. A URL that no rule fits is
judged by the difference of its two log-likelihoods for each character, against a
threshold found on rule-decided URLs that the models were not taught.

Only DataFrame functions run here. Probabilities are worked out once for each distinct
run of characters in the table, then added up by URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.stages import stored
from marketbars.session import Workspace

# Longest context, in characters.
ORDER = 5
# Weight of the shorter context's probability, in observations of the longer one.
BACK_OFF = 2.0
# Different characters that an unseen one is taken to be among.
ALPHABET = 96
# Steps of log-likelihood for each character between which the threshold is sought.
STEPS = 100

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Mark the start and end of a URL; neither occurs in one.
_START, _END = "\u0002", "\u0003"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of `rules` that fits, or null.

    A rule is a host and the start of a path, as `example.com/en/`; it fits the host,
    its subdomains, and every path that starts so.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _runs(urls: DataFrame) -> DataFrame:
    """For every character of a URL: it and its context, up to `ORDER` characters."""
    line = F.concat(F.lit(_START), "url", F.lit(_END))
    place = F.explode(F.sequence(F.lit(2), F.length("line")))
    run = "substring(line, greatest(1, place - {0}), least(place, {0} + 1))".format(ORDER)
    return urls.withColumn("line", line).select("*", place.alias("place")).withColumn("run", F.expr(run))


def _tails(run: str, shortest: int) -> Column:
    """All endings of a run, from `shortest` characters on, in falling length."""
    return F.expr(f"transform(sequence(length({run}), {shortest}, -1), n -> right({run}, n))")


def _run_scores(runs: DataFrame, taught: DataFrame, workspace: Workspace) -> DataFrame:
    """(run, score): log-likelihood ratio, accepted to rejected, of a run's last character.

    Counts are stored before runs meet them, so that Spark can split a part that very many runs share.
    """
    sides = [F.sum(F.col("n") * (F.col("accepted") == side).cast("int")).alias(name) for side, name in ((True, "a"), (False, "r"))]
    whole = taught.groupBy("run", "accepted").agg(F.count("*").alias("n"))
    counts = whole.select("accepted", "n", F.explode(_tails("run", 1)).alias("part")).groupBy("part").agg(*sides)
    counts = stored(counts, workspace, "counts")
    # A context's count is that of all runs with a character after it.
    context = F.expr("transform(sequence(length(run) - 1, 0, -1), n -> substring(run, length(run) - n, n))")
    contexts = whole.select("accepted", "n", F.explode(context).alias("part")).groupBy("part").agg(*sides)
    contexts = stored(contexts, workspace, "contexts")
    wanted = runs.select("run").distinct()
    ends = wanted.select("run", F.explode(_tails("run", 1)).alias("part")).join(counts, "part", "left")
    before = wanted.select("run", F.explode(context).alias("part")).join(contexts, "part", "left")
    rows = ends.select("run", F.length("part").alias("size"), "a", "r", F.lit(0).alias("ca"), F.lit(0).alias("cr")).unionByName(
        before.select("run", (F.length("part") + 1).alias("size"), F.lit(0).alias("a"), F.lit(0).alias("r"), F.col("a").alias("ca"), F.col("r").alias("cr"))
    )
    sums = rows.groupBy("run", "size").agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("a", "r", "ca", "cr")))
    levels = F.array_sort(F.collect_list(F.struct("size", "a", "r", "ca", "cr")))

    def likelihood(seen: str, context: str) -> Column:
        step = lambda p, x: (x[seen] + BACK_OFF * p) / (x[context] + BACK_OFF)
        return F.log(F.aggregate("levels", F.lit(1 / ALPHABET), step))

    score = likelihood("a", "ca") - likelihood("r", "cr")
    return sums.groupBy("run").agg(levels.alias("levels")).select("run", score.alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The score that parts accepted from rejected URLs with the fewest errors, each side weighing the same."""
    step = F.floor(F.col("score") * STEPS)
    rows = scored.groupBy(step.alias("step")).agg(
        F.sum(F.col("accepted").cast("int")).alias("a"), F.sum((~F.col("accepted")).cast("int")).alias("r")
    )
    # One row a step: log-likelihoods for a character lie within a few units of 0.
    steps = sorted(rows.collect())
    accepted, rejected = sum(x["a"] for x in steps), sum(x["r"] for x in steps)
    if not accepted or not rejected:
        return 0.0
    best, at, lost, caught = 1.0, 0.0, 0, 0
    for i, row in enumerate(steps):
        lost, caught = lost + row["a"], caught + row["r"]
        errors = lost / accepted + 1 - caught / rejected
        if errors < best:
            following = steps[i + 1]["step"] if i + 1 < len(steps) else row["step"] + 1
            best, at = errors, (row["step"] + 1 + following) / 2 / STEPS
    return at


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Give every URL of `pages` (page_id, url) the verdict `allow` or `block`.

    `rules` maps a host with the start of a path to its verdict. Returns page_id, host,
    path, rule (null if none fits), verdict, and score: the log-likelihood ratio for each
    character, accepted to rejected (null where a rule decides). Equal URLs are judged
    once, by all their characters. A null URL is empty; like one without `://`, it has an
    empty host and path and is judged by the models like any other. Where rules decide nothing, the models know nothing and
    every score is 0, which is accepted.
    """
    workspace = Workspace(pages.sparkSession, "judged-urls")
    host, path = host_and_path(F.col("url"))
    url = F.coalesce("url", F.lit("")).alias("url")
    parsed = pages.where("page_id is not null").select("page_id", url, host.alias("host"), path.alias("path"))
    decided = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None))
    urls = stored(
        parsed.drop("page_id").distinct()
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("decided", decided)
        .withColumn("tested", F.pmod(F.xxhash64("url"), F.lit(5)) == 0),
        workspace,
        "urls",
    )
    accepted = (F.col("decided") == "allow").alias("accepted")
    taught = _runs(urls.where("decided is not null and not tested").select("url", accepted))
    # The models judge what no rule decides, and what tests them.
    open_urls = urls.where("decided is null or tested").select("url", accepted)
    runs = _runs(open_urls).select("url", "accepted", "run")
    # Stored, so that the join deals both sides out anew and Spark can split a run that very many URLs share.
    run_scores = stored(_run_scores(runs, taught, workspace), workspace, "run-scores")
    scored = stored(runs.join(run_scores, "run").groupBy("url", "accepted").agg(F.avg("score").alias("score")), workspace, "scores")
    threshold = _threshold(scored.where("accepted is not null"))
    verdict = F.coalesce("decided", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    judged = urls.join(scored.where("accepted is null").drop("accepted"), "url", "left")
    return parsed.select("page_id", "url").join(judged, "url").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
