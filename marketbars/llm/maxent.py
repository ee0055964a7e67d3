"""Scoring texts with a hashed maximum-entropy language model.

A token's probability is that of its class after the tokens before it, times that of the
token within its class. Classes are stretches of the vocabulary sorted by word endings,
all about equally frequent. The first factor is a softmax over classes whose features are
the previous token, the previous two, and each of the two tokens before that one alone
(skipping what follows). Features share a table of weights by hash. The second factor is
the token's share of its class in the corpus.

Word counts come from all training texts and are joined, however many words there are.
Weights are learned by gradient updates on every partition; the partitions' weights are
then averaged, each row by how often it was updated, and the next round starts from there.
Every training text takes part in one round.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.stages import most_frequent, stored
from marketbars.session import Workspace

CLASSES = 32
ROUNDS = 2
# Words that are features of their own; the others are known by their last two bytes.
COMMON_WORDS = 65_000
# Rows of the weight table: sixteen bits of hash. They are merged in blocks.
ROWS, BLOCK = 1 << 16, 1 << 10
# Tokens of a gradient update, and how far it goes.
BATCH, RATE = 512, 0.5
# Texts read at once, and distinct words that a task counts before it passes them on.
TEXTS_AT_ONCE, COUNTED_WORDS = 200, 500_000

_ONES = np.ones(CLASSES, np.float32)

# Codes of what isn't a word: before a text, and its end. Word endings follow.
_START, _END, _ENDINGS = 0, 1, 2
_FIRST_WORD = _ENDINGS + (1 << 16)
# The end of a text in the table of counts: no word has white space.
END_TOKEN = b"\n"
_HASHES = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)


class Codes(dict):
    """Common words by number; other words have the number of their ending."""

    def __missing__(self, word: bytes) -> int:
        return _ENDINGS + int.from_bytes(word[-2:])


@dataclass
class Model:
    codes: Codes
    class_of: np.ndarray  # by code
    prior: np.ndarray  # log share of each class
    weights: np.ndarray  # ROWS x CLASSES

    def read(self, texts: list[str | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
        """The texts' words; and for all their tokens in a row: text, code and the features' rows."""
        words = [(text or "").encode().lower().split() for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # Three starts, the words and an end for each text.
        ends = np.cumsum(sizes + 4) - 1
        is_token = np.ones(ends[-1] + 1, bool)
        is_token[((ends - sizes)[:, None] - (1, 2, 3)).ravel()] = False
        is_word = is_token.copy()
        is_word[ends] = False
        line = np.where(is_token, _END, _START)
        line[is_word] = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        tokens, text = np.flatnonzero(is_token), np.repeat(np.arange(len(texts)), sizes + 1)
        one, two, three = (line[tokens - back].astype(np.uint64) + np.uint64(1) for back in (1, 2, 3))
        rows = [one * _HASHES[0], one * _HASHES[0] ^ two * _HASHES[1], two * _HASHES[2], three * _HASHES[3]]
        rows = np.stack([(x ^ (x >> np.uint64(29))) * _HASHES[1] >> np.uint64(48) for x in rows], axis=1)
        return words, text, line[tokens], rows.astype(np.uint16)

    def _strengths(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For tokens with these features, every class's strength and the sum of them all."""
        found = self.weights.take(rows[:, 0], axis=0)
        found += self.prior
        for column in range(1, rows.shape[1]):
            found += self.weights.take(rows[:, column], axis=0)
        # The exponentials stay in range with one maximum for all tokens, unless they lie far apart.
        top = found.max()
        found -= top if top - found.min() < 60 else found.max(axis=1, keepdims=True)
        np.exp(found, out=found)
        return found, found @ _ONES

    def class_shares(self, rows: np.ndarray) -> np.ndarray:
        """Every class's probability for tokens with these features."""
        found, total = self._strengths(rows)
        found /= total[:, None]
        return found

    def share_of(self, rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The probability of one class for each token."""
        found, total = self._strengths(rows)
        return found[np.arange(len(found)), classes] / total

    def learn(self, code: np.ndarray, rows: np.ndarray, squares: np.ndarray, updates: np.ndarray) -> None:
        """Move the weights along the gradient of the tokens' log-likelihood."""
        for at in range(0, len(code), BATCH):
            batch = rows[at : at + BATCH]
            slope = self.class_shares(batch)
            np.negative(slope, out=slope)
            slope[np.arange(len(batch)), self.class_of[code[at : at + BATCH]]] += 1
            used = batch.ravel()
            order = np.argsort(used, kind="stable")
            used, token = used[order], order // batch.shape[1]
            first = np.flatnonzero(np.concatenate(([True], used[1:] != used[:-1])))
            times = np.diff(np.append(first, len(order)))
            total, used = slope.take(token[first], axis=0), used[first]
            # Most features stand once in a batch; only the others need a sum.
            several = times > 1
            if several.any():
                repeats = times[several]
                total[several] = np.add.reduceat(slope.take(token[np.repeat(several, times)], axis=0), np.cumsum(repeats) - repeats, axis=0)
            squares[used] += (total * total) @ _ONES
            updates[used] += times
            total *= (RATE / np.sqrt(squares[used] + 1))[:, None]
            total += self.weights.take(used, axis=0)
            self.weights[used] = total


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """(word, n, total) over all texts: how often a word stands in training texts, and in all.

    Words are split at ASCII white space, with A-Z in lower case; every text has an end token.
    """

    def count(frames):
        learned, others = Counter(), Counter()

        def counted():
            for found, share in ((learned, 1), (others, 0)):
                total = np.fromiter(found.values(), np.int64, len(found))
                yield pd.DataFrame({"word": [*found], "n": total * share, "total": total})
                found.clear()

        for frame in frames:
            for text, trains in zip(frame["text"], frame["trains"]):
                found = learned if trains else others
                found.update((text or "").encode().lower().split())
                found[END_TOKEN] += 1
                if len(learned) + len(others) > COUNTED_WORDS:
                    yield from counted()
        yield from counted()

    rows = docs.select("text", training.alias("trains")).mapInPandas(count, "word binary, n long, total long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _classes(common: pd.DataFrame, rest: pd.DataFrame) -> np.ndarray:
    """The class of every code: stretches of words sorted by ending, about equally frequent."""
    endings = [(bytes([x & 255, x >> 8]), _ENDINGS + x) for x in range(1 << 16)]
    codes = sorted([(b"", _START), (b"\n", _END), *endings, *((w[::-1], _FIRST_WORD + i) for i, w in enumerate(common["word"]))])
    codes = np.array([code for _, code in codes])
    count = np.zeros(_FIRST_WORD + len(common), np.float64)
    count[_FIRST_WORD:] = common["n"]
    np.add.at(count, rest["code"].to_numpy(np.int64), rest["n"].to_numpy(np.float64))
    middle = np.cumsum(count[codes]) - count[codes] / 2
    found = np.empty(len(codes), np.int64)
    found[codes] = np.minimum(middle / max(1, count.sum()) * CLASSES, CLASSES - 1)
    return found


def _learned(texts: DataFrame, model: Model) -> np.ndarray:
    """The weights after one round of updates on every partition of the texts."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the constants above

    def learn(frames):
        start = shared.value
        own = Model(start.codes, start.class_of, start.prior, start.weights.copy())
        squares, updates = np.zeros(ROWS, np.float32), np.zeros(ROWS, np.int64)
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                _, _, code, rows = own.read(list(frame["text"][at : at + TEXTS_AT_ONCE]))
                own.learn(code, rows, squares, updates)
        for block in np.flatnonzero(updates.reshape(-1, BLOCK).any(axis=1)):
            part = slice(block * BLOCK, (block + 1) * BLOCK)
            moved = (own.weights[part] - start.weights[part]) * updates[part, None]
            yield pd.DataFrame({"block": [block], "moved": [moved.astype(np.float32).tobytes()], "updates": [updates[part].tobytes()]})

    def merge(frames):
        total = {}
        for frame in frames:
            for block, moved, updates in frame.itertuples(index=False):
                moved = np.frombuffer(moved, np.float32).reshape(BLOCK, CLASSES).astype(np.float64)
                known = total.setdefault(block, [0, 0])
                known[0], known[1] = known[0] + moved, known[1] + np.frombuffer(updates, np.int64)
        for block, (moved, updates) in total.items():
            mean = (moved / np.maximum(updates, 1)[:, None]).astype(np.float32)
            yield pd.DataFrame({"block": [block], "moved": [mean.tobytes()]})

    blocks = texts.mapInPandas(learn, "block int, moved binary, updates binary").repartition("block")
    weights = model.weights.copy()
    for row in blocks.mapInPandas(merge, "block int, moved binary").collect():  # one row for each block
        weights[row["block"] * BLOCK : (row["block"] + 1) * BLOCK] += np.frombuffer(row["moved"], np.float32).reshape(BLOCK, CLASSES)
    shared.unpersist()
    return weights


def score_texts(docs: DataFrame, training: Column, common_words: int = COMMON_WORDS) -> DataFrame:
    """Learn a language model from the rows of `docs` (doc_id, text) where `training` holds, and score all.

    Tokens are the words of a text, split at ASCII white space with A-Z in lower case, and
    its end; a null text is empty. Returns doc_id, trained, n_tokens, n_known (tokens that
    training texts have), train_tokens (all their tokens), base_score and score: the text's
    log10 probability by word counts with one added, and by the model. All unseen words
    together count as one more word, in the model one for each class. Rows that repeat a doc_id are texts of
    their own; those without one are neither learned from nor scored.
    """
    workspace = Workspace(docs.sparkSession, "language-model")
    trains = F.coalesce(training, F.lit(False))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", trains.alias("trained"))
    counts = stored(count_words(texts, F.col("trained")), workspace, "word-counts")

    words = F.col("word") != F.lit(END_TOKEN)
    common = most_frequent(counts.where(words), "total", common_words).toPandas().sort_values("word", ignore_index=True)
    codes = Codes((word, _FIRST_WORD + i) for i, word in enumerate(map(bytes, common["word"])))
    codes[END_TOKEN] = _END

    @F.pandas_udf("int")
    def code_of(found: pd.Series) -> pd.Series:
        return pd.Series([codes[bytes(x)] for x in found], dtype="int32")

    # At most a row for each code.
    known = counts.where("n > 0").groupBy(code_of("word").alias("code")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    class_of = _classes(common, known[known["code"] < _FIRST_WORD])
    in_class = class_of[known["code"].to_numpy(np.int64)]
    tokens = np.bincount(in_class, known["n"], CLASSES)
    room = np.log10(tokens + np.bincount(in_class, known["words"], CLASSES) + 1)
    n_tokens, n_words = int(known["n"].sum()), int(known["words"].sum())
    prior = np.log((tokens + 1) / (n_tokens + CLASSES)).astype(np.float32)

    model = Model(codes, class_of, prior, np.zeros((ROWS, CLASSES), np.float32))
    for number in range(ROUNDS):
        in_round = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number
        model.weights = _learned(texts.where(F.col("trained") & in_round).select("text"), model)
    # Counts of the tokens that have a code of their own.
    own = np.zeros(len(class_of), np.int64)
    own[_FIRST_WORD:] = common["n"]
    own[_END] = known.loc[known["code"] == _END, "n"].sum()
    shared = docs.sparkSession.sparkContext.broadcast((model, room, own))

    def score(frames):
        model, room, own = shared.value
        is_known, logs_of = own > 0, np.log10(own + 1)
        for frame in (x[at : at + TEXTS_AT_ONCE] for x in frames for at in range(0, len(x), TEXTS_AT_ONCE)):
            words, text, code, rows = model.read(list(frame["text"]))
            mine, logs = model.class_of[code], np.empty(len(code))
            for at in range(0, len(code), BATCH):
                part = slice(at, at + BATCH)
                logs[part] = model.share_of(rows[part], mine[part])
            np.log10(logs, out=logs)
            total = lambda values: np.bincount(text, values, len(frame))
            is_rare = (code < _FIRST_WORD) & (code != _END)
            rare = list(compress(chain.from_iterable(words), is_rare[code != _END].tolist()))
            upto = np.cumsum(np.bincount(text[is_rare], minlength=len(frame))).tolist()
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].to_numpy(),
                    "trained": frame["trained"].to_numpy(),
                    "n_tokens": np.bincount(text, minlength=len(frame)),
                    "n_known": total(is_known[code]).astype(np.int64),
                    "counted": total(logs_of[code]),
                    "classed": total(logs - room[mine]),
                    "rare": [rare[at:end] for at, end in zip([0, *upto], upto)],
                }
            )

    columns = "doc_id long, trained boolean, n_tokens long, n_known long, counted double, classed double"
    scored = texts.mapInPandas(score, f"{columns}, rare array<binary>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), workspace, "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where("n > 0").select("word", "n"), "word")
    sums = rare.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    counted = F.col("counted") + F.coalesce("logs", F.lit(0.0))
    every = float(np.log10(n_tokens + n_words + 1))
    return scored.join(sums, "row", "left").select(
        "doc_id",
        "trained",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * every).alias("base_score"),
        (counted + F.col("classed")).alias("score"),
    )
