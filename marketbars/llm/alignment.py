"""Which tokens of two tokenizers cover the same text, and which ids stand for each other.

Both tokenizers encode a text with a space before it. Where a token of each ends at the
same byte, the text is cut; the tokens between two cuts are a group, and each of its
first tokens is linked with each of its second ones. How many documents hold a pair of
ids linked tells which ids stand for each other.

The first tokenizer's character offsets and the second one's spans give where tokens end
in plain text. Characters of several bytes may be divided among tokens, and bytes that
the second vocabulary lacks are tokens of their own; there, the bytes that the tokens
decode to give the ends.
"""

from __future__ import annotations

import gc
import hashlib
import re
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketbars.llm.stages import most_frequent, stored
from marketbars.llm.tokens import BYTE_OF
from marketbars.session import Workspace

# Parts of texts kept with their tokens in each Python worker, half of them used lately.
CACHED_PARTS = 600_000
# Texts aligned at once, which bounds the memory that the tokenizers' results take.
TEXTS_AT_ONCE = 100
# Pairs whose numbers of documents every task gets, the most frequent ones; the others are joined.
COMMON_PAIRS = 500_000

# How pieces write a space.
_SPACE = "▁"
# A text may be cut before a space that follows other text.
_CUT = re.compile(r"(?<=\S)(?= )")
_WIDE_SPACE = re.compile(r"\s ")
# Signs that often end a word.
_MARKS = ".,;:!?"


class Aligner(dict):
    """Aligns whole texts; maps the parts met so far to their tokens.

    A part's value is its groups as text (`a1,a2|b1;a3|b2,b3;`), its linked pairs (first
    id * 2**32 + second id, as bytes) and its numbers of tokens, or None if the tokens
    don't decode to the part.
    """

    def __init__(self, byte_level_path: str, pieces_path: str):
        super().__init__()
        self.older: dict = {}  # parts not used since there was last no room
        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=pieces_path)
        entries = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = {i: bytes(map(BYTE_OF.get, x)) for x, i in entries.items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [
            bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace(_SPACE, " ").encode() for i, x in enumerate(pieces)
        ]
        numbers = range(max(len(pieces), self.first.get_vocab_size()))
        self.written = {sign: np.array([f"{i}{sign}" for i in numbers], object) for sign in ",|;"}
        split = self.first.pre_tokenizer
        # No token of either tokenizer may reach over a cut.
        self.apart = (
            isinstance(split, ByteLevel)
            and split.use_regex
            and self.first.normalizer is None
            and not any(_SPACE in x.lstrip(_SPACE) for x in pieces)
        )
        # Nor from a letter to a mark after it.
        self.marks_apart = self.apart and not any(a.isalpha() and b in _MARKS for x in pieces for a, b in zip(x, x[1:]))

    def parts(self, text: str) -> list[str]:
        """The text with a space before it, in parts that can be aligned apart."""
        text = f" {text}"
        if not self.apart:
            return [text]
        if "\0" in text or _WIDE_SPACE.search(text):
            return _CUT.split(text)
        return text.replace(" ", "\0 ").split("\0")[1:]  # the same cuts, faster

    def _tokens(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Both tokenizers' ids and where their tokens end, in bytes."""
        found = self.first.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, np.int64)
        if text == " ":  # the second tokenizer puts it before a text itself, but gives no token for it alone
            their_ids, their_ends = np.array([self.second.piece_to_id(_SPACE)]), np.ones(1, np.int64)
        else:
            pieces = self.second.encode(text[1:], return_type="proto").pieces
            their_ids = np.array([x.id for x in pieces], np.int64)
            their_ends = np.array([x.end for x in pieces], np.int64) + 1
        ends = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 1]
        if not text.isascii():  # characters and bytes differ: look at the tokens' own bytes
            mine, theirs = [self.first_bytes[i] for i in found.ids], [self.second_bytes[i] for i in their_ids]
            if not b"".join(mine) == b"".join(theirs) == text.encode():
                return None
            ends, their_ends = (np.cumsum([*map(len, x)]) for x in (mine, theirs))
        return (ids, ends, their_ids, their_ends) if ends[-1] == their_ends[-1] else None

    def _learn(self, parts: list[str]) -> None:
        """Align parts that may follow one another in a text."""
        tokens = self._tokens("".join(parts))
        if tokens is None:
            if len(parts) == 1:
                self[parts[0]] = None
            else:
                for part in parts:
                    self._learn([part])
            return
        a, a_ends, b, b_ends = tokens
        cuts = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]  # both are sorted and end alike
        groups = np.arange(len(cuts))
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_upto, b_upto = (np.searchsorted(x, groups, "right") for x in (a_group, b_group))
        b_from = np.concatenate(([0], b_upto))[a_group]  # where the group of each first token begins

        # Every first token meets the second ones of its group.
        times = b_upto[a_group] - b_from
        links_upto = np.cumsum(times)
        place = np.arange(times.sum()) - np.repeat(links_upto - times - b_from, times)
        links = (np.repeat(a, times) << 32) + b[place]

        # Ids as text, in groups: the first ones, a bar, the second ones, a semicolon.
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + b_from] = self.written[","][a]
        written[np.arange(len(b)) + a_upto[b_group]] = self.written[","][b]
        written[a_upto - 1 + np.concatenate(([0], b_upto[:-1]))] = self.written["|"][a[a_upto - 1]]
        written[a_upto + b_upto - 1] = self.written[";"][b[b_upto - 1]]

        last = np.searchsorted(cuts, np.cumsum([len(x.encode()) for x in parts]))
        bounds = [[0, *x[last].tolist()] for x in (a_upto, b_upto, np.append(0, links_upto)[a_upto])]
        for part, i, i_end, j, j_end, k, k_end in zip(parts, *(y for x in bounds for y in (x, x[1:]))):
            text = "".join(written[i + j : i_end + j_end].tolist())
            self[part] = text, links[k:k_end].tobytes(), i_end - i, j_end - j

    def _learn_all(self, new: list[str]) -> None:
        """Align parts that aren't known, in any order."""
        # Other text can follow unless a part ends with white space.
        inner = [x for x in new if self.apart and not x[-1].isspace()]
        for some in ([x for x in inner if x.isascii()], [x for x in inner if not x.isascii()]):
            if some:
                self._learn(some)
        for part in set(new).difference(inner):
            self._learn([part])

    def _make_known(self, parts: set[str]) -> None:
        """Have the tokens of all these parts at hand."""
        if len(self) + len(parts) > CACHED_PARTS // 2:
            self.older = dict(self)
            self.clear()
        new = list(filterfalse(self.__contains__, parts))
        self.update((x, self.older[x]) for x in new if x in self.older)
        new = list(filterfalse(self.__contains__, new))
        # A word with marks after it has the tokens of both.
        marked = {x: x.rstrip(_MARKS) for x in new if self.marks_apart and x[-1] in _MARKS}
        marked = {x: word for x, word in marked.items() if word[-1:].isalpha()}
        for mark in filterfalse(self.__contains__, {x[len(word) :] for x, word in marked.items()}):
            self._learn([" a", mark])
        self._learn_all(list(filterfalse(self.__contains__, {marked.get(x, x) for x in new})))
        for part, word in marked.items():
            both = self[word], self[part[len(word) :]]
            self[part] = None if None in both else tuple(a + b for a, b in zip(*both))

    def align(self, texts: list[str | None]) -> list[tuple[str, bytes, int, int]]:
        """Each whole text's tokens; none for a text that is null, empty or not what they decode to."""
        texts = [self.parts(x) if x and _SPACE not in x else [] for x in texts]
        self._make_known(set().union(*texts))
        rows = []
        for found in texts:
            known = list(map(self.__getitem__, found))
            if not known or None in known:
                rows.append(("", b"", 0, 0))
                continue
            groups, links, n_first, n_second = zip(*known)
            rows.append(("".join(groups)[:-1], b"".join(links), sum(n_first), sum(n_second)))
        return rows


@lru_cache(maxsize=1)
def aligner(byte_level_path: str, pieces_path: str) -> Aligner:
    """The worker's aligner for two tokenizer files, kept between tasks."""
    gc.set_threshold(200_000)  # it makes very many small objects, none of them in cycles
    return Aligner(byte_level_path, pieces_path)


def align_tokens(
    docs: DataFrame, byte_level_path: str, pieces_path: str, with_groups: bool = True, common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """Align two tokenizers' tokens of every document (doc_id, text).

    Returns doc_id, n_first and n_second (tokens), n_groups, n_links, groups (as
    `a1,a2|b1;a3|b2,b3`, or null without `with_groups`) and groups_sha256 (empty without
    tokens). An id pair's count is the number of documents that hold it linked:
    count_sum adds it up over the document's links, and n_best is how many links have the
    highest count of their first id. Texts that are null, empty, or not what the tokens
    decode to have no tokens. Rows that repeat a doc_id are documents of their own; those
    without one give no row.

    The `common_pairs` most frequent pairs and the highest count of every first id are sent
    to all tasks, which bounds them; the other pairs meet their counts in a join.
    """
    workspace = Workspace(docs.sparkSession, "token-alignment")

    def align(frames):
        for frame in (x[at : at + TEXTS_AT_ONCE] for x in frames for at in range(0, len(x), TEXTS_AT_ONCE)):
            rows = []
            for groups, links, n_first, n_second in aligner(byte_level_path, pieces_path).align(list(frame["text"])):
                pairs, times = np.unique(np.frombuffer(links, np.int64), return_counts=True)
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                rows.append(
                    (n_first, n_second, groups.count("|"), len(links) // 8, groups if with_groups else None, digest, pairs, times)
                )
            names = ["n_first", "n_second", "n_groups", "n_links", "groups", "groups_sha256", "pairs", "times"]
            found = pd.DataFrame(rows, columns=names)
            found.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield found

    columns = "doc_id long, n_first long, n_second long, n_groups long, n_links long, groups string, groups_sha256 string"
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.mapInPandas(align, f"{columns}, pairs array<long>, times array<int>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), workspace, "aligned")
    pairs = found.select(F.explode("pairs").alias("pair"))
    counts = stored(pairs.groupBy("pair").agg(F.count("*").alias("documents")), workspace, "pair-counts")

    common = most_frequent(counts, "documents", common_pairs).toPandas().sort_values("pair")
    known, documents = common["pair"].to_numpy(np.int64), common["documents"].to_numpy(np.int64)
    # A row for each id of the first vocabulary.
    highest = counts.groupBy(F.shiftright("pair", 32).cast("int").alias("id")).agg(F.max("documents").alias("n")).toPandas()
    best = np.zeros(highest["id"].max() + 1 if len(highest) else 1, np.int64)
    best[highest["id"]] = highest["n"]

    @F.pandas_udf("count_sum long, n_best long, others array<struct<pair: long, times: int>>")
    def tally(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        rows = []
        for mine, n in zip(pairs, times):
            at = np.searchsorted(known, mine)
            at[at == len(known)] = 0
            is_known = known[at] == mine if len(known) else np.zeros(len(mine), bool)
            count, n_known = documents[at[is_known]], n[is_known]
            is_best = count == best[mine[is_known] >> 32]
            others = [{"pair": p, "times": k} for p, k in zip(mine[~is_known].tolist(), n[~is_known].tolist())]
            rows.append((int(count @ n_known), int(n_known[is_best].sum()), others))
        return pd.DataFrame(rows, columns=["count_sum", "n_best", "others"])

    kept = [x for x in found.columns if x not in ("pairs", "times")]
    tallied = stored(found.select(*kept, tally("pairs", "times").alias("tally")), workspace, "tallied")
    # The counts of rare pairs, and the highest of each first id.
    top = counts.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("documents").alias("most"))
    rare = tallied.select("row", F.inline("tally.others")).join(counts, "pair").join(top, F.shiftright("pair", 32) == top["id"])
    is_best = F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(F.lit(0))
    sums = rare.groupBy("row").agg(F.sum(F.col("documents") * F.col("times")).alias("count"), F.sum(is_best).alias("best"))
    total = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).cast("long")
    return tallied.join(sums, "row", "left").select(
        *(x for x in kept if x != "row"), total("tally.n_best", "best").alias("n_best"), total("tally.count_sum", "count").alias("count_sum")
    )
