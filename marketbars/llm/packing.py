"""Packing tokenized documents into training sequences of several permitted lengths.

Best-fit decreasing: the largest piece goes first, into the open sequence that it
fills most tightly. Where none has room, a new one opens, with the length that costs
least for each token it is expected to hold. When all is placed, every sequence shrinks
to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.stages import stored
from marketbars.llm.tokens import encoder
from marketbars.session import Workspace

LENGTHS = (512, 1024, 2048, 4096)
# What a sequence costs beside its length, in tokens.
SEQUENCE_COST = 32
# Documents packed together. Groups are dealt by hash, so none grows with the corpus.
GROUP_DOCUMENTS = 20_000


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens) with one end token for each document; null texts have only that."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer_path)
        return pd.Series([len(encode.ids(text)) + 1 for text in texts], dtype="int64")

    return docs.where("doc_id is not null").select("doc_id", count("text").alias("n_tokens"))


class Packer:
    """Sequences of one group, filled piece by piece in falling order of size."""

    def __init__(self, lengths: tuple[int, ...], supply: int):
        self.lengths = sorted(lengths)
        self.supply = supply  # tokens still to be placed
        self.used: list[int] = []
        self.limit: list[int] = []
        self.room: dict[int, list[int]] = {}  # sequences by free tokens
        self.free = 0  # bit n is set if some sequence has n free tokens
        self.open_tokens = 0

    def _opened(self, size: int) -> int:
        """A new sequence with the length of least expected cost for each token held."""
        spare = max(0, self.supply - size - self.open_tokens)  # what open sequences won't take

        def cost(length: int) -> float:
            return (length + SEQUENCE_COST) / (size + min(length - size, spare))

        length = min((x for x in self.lengths if x >= size), key=lambda x: (cost(x), x))
        self.used.append(0)
        self.limit.append(length)
        self.open_tokens += length
        return len(self.used) - 1

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset in it) for a piece."""
        fits = self.free >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            sequence = self.room[space].pop()
            if not self.room[space]:
                self.free ^= 1 << space
        else:
            sequence = self._opened(size)
        offset = self.used[sequence]
        self.used[sequence] += size
        self.supply -= size
        self.open_tokens -= size
        left = self.limit[sequence] - self.used[sequence]
        if left:
            self.room.setdefault(left, []).append(sequence)
            self.free |= 1 << left
        return sequence, offset

    def shrunk(self) -> np.ndarray:
        """The shortest permitted length that holds each sequence's contents."""
        return np.array(self.lengths)[np.searchsorted(self.lengths, self.used)]


def _pack(frame: pd.DataFrame, lengths: tuple[int, ...]) -> pd.DataFrame:
    longest = max(lengths)
    frame = frame.sort_values(["doc_id", "n_tokens"], kind="stable")
    pieces = -(-frame["n_tokens"].to_numpy() // longest)
    rows = frame.loc[frame.index.repeat(pieces)]
    number = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = number * longest
    size = np.minimum(rows["n_tokens"].to_numpy() - start, longest)
    packer = Packer(lengths, int(size.sum()))
    order = np.argsort(-size, kind="stable")
    placed = np.zeros((len(size), 2), np.int64)
    placed[order] = [packer.place(x) for x in size[order].tolist()]
    sequence = placed[:, 0]
    return pd.DataFrame(
        {
            "sequence_id": rows["pack"].to_numpy() << 32 | sequence,
            "sequence_length": packer.shrunk()[sequence],
            "offset": placed[:, 1],
            "doc_id": rows["doc_id"].to_numpy(),
            "first_token": start,
            "n_tokens": size,
        }
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Assign every token of every document to a place in a sequence.

    A document longer than the longest permitted length is cut into pieces of that
    length and a rest. Returns a row for each piece: sequence_id, sequence_length (one
    of `lengths`), offset (where the piece starts in the sequence), doc_id, first_token
    and n_tokens. The result depends on the documents only, not on how they are stored.
    """
    workspace = Workspace(docs.sparkSession, "packing")
    counts = stored(token_counts(docs, tokenizer_path), workspace, "token-counts")
    groups = counts.count() // GROUP_DOCUMENTS + 1
    dealt = counts.select(F.col("doc_id").cast("long"), "n_tokens", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("pack"))
    return dealt.groupBy("pack").applyInPandas(
        lambda frame: _pack(frame, lengths),
        "sequence_id long, sequence_length int, offset int, doc_id long, first_token long, n_tokens int",
    )
