"""Find passages of benchmark items in training documents with an FM-index per shard.

A shard is a run of documents in one task. Its words become numbers, and every word
that no benchmark phrase contains becomes a break, which no occurrence can span. What
is left is indexed: a suffix array, its Burrows-Wheeler transform in a wavelet matrix
that answers rank queries, and the text positions of a sample of the suffixes.
All phrases are searched backwards together, one word a step; their occurrences are
located by walking back to the nearest sampled suffix, and merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.stages import stored
from marketbars.session import Workspace

WINDOW_WORDS = 13
# Bytes of benchmark text searched in one pass, and so the size of what is broadcast.
BLOCK_BYTES = 4_000_000
# Indexed words at which a shard is searched and the next one begins.
SHARD_WORDS = 1_000_000
# Every so many text positions, a suffix keeps its position.
SAMPLE_RATE = 8

# ASCII letters in lower case, digits and all bytes of other characters form words.
_FOLD = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class WaveletMatrix:
    """Bit planes of a sequence of numbers, with running counts of their ones."""

    def __init__(self, values: np.ndarray, levels: int):
        self.planes = []
        for level in reversed(range(levels)):
            bits = (values >> level) & 1
            ones = np.concatenate(([0], np.cumsum(bits)))
            zeros = len(values) - int(ones[-1])
            self.planes.append((level, ones, zeros))
            values = np.concatenate((values[bits == 0], values[bits == 1]))

    def rank(self, symbols: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start, end = np.zeros_like(upto), upto
        for level, ones, zeros in self.planes:
            one = (symbols >> level) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


def suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the length that their ranks compare."""
    size, reach = len(ranks), 1
    while True:
        following = np.zeros(size, np.int64)
        following[: max(size - reach, 0)] = ranks[reach:] + 1
        key = ranks * (size + int(ranks.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        step = np.concatenate(([0], (np.diff(key[order]) != 0).astype(np.int64)))
        ranks = np.empty(size, np.int64)
        ranks[order] = np.cumsum(step)
        if ranks[order[-1]] == size - 1:
            return order
        reach *= 2


class FMIndex:
    """Search in a text of word numbers from 1 on, in which 0 is a break."""

    def __init__(self, text: np.ndarray, vocabulary: int):
        breaks = text == 0
        # Each break gets a rank of its own, so no comparison reads past one.
        ranks = np.where(breaks, np.cumsum(breaks) - 1, text + int(breaks.sum()))
        order = suffix_array(ranks)
        self.before = text[order - 1]
        self.wavelet = WaveletMatrix(self.before, max(1, vocabulary.bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=vocabulary + 1))))
        starts_run = np.concatenate(([True], breaks[:-1]))
        sampled = starts_run | (np.arange(len(text)) % SAMPLE_RATE == 0)
        self.position = np.where(sampled[order], order, -1)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase; phrases end in zeros up to one width."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before))
        for symbol in phrases.T[::-1]:
            live = (symbol > 0) & (low < high)
            low[live], high[live] = (
                self.first[symbol[live]] + self.wavelet.rank(symbol[live], edge[live]) for edge in (low, high)
            )
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes, walking back to sampled ones."""
        place, steps = self.position[rows], np.zeros(len(rows), np.int64)
        rows = rows.copy()
        open_ = np.flatnonzero(place < 0)
        while len(open_):
            symbol = self.before[rows[open_]]
            rows[open_] = self.first[symbol] + self.wavelet.rank(symbol, rows[open_])
            steps[open_] += 1
            place[open_] = self.position[rows[open_]]
            open_ = open_[place[open_] < 0]
        return place + steps


class Phrases:
    """The distinct windows of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[at : at + window]), set()).add(item)
        self.items = [sorted(x) for x in found.values()]
        self.lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.rows = np.zeros((len(found), window), np.int64)
        for row, phrase in zip(self.rows, found):
            row[: len(phrase)] = phrase

    def search(self, texts: list[np.ndarray]) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
        """By number of the text: merged (start, end) spans of words, and the items found."""
        if not len(self.rows):
            return {}
        # Runs of benchmark words between breaks; those shorter than any phrase hold none.
        numbers = np.concatenate([x for text in texts for x in (text, [0])])
        owner = np.repeat(np.arange(len(texts)), [len(x) + 1 for x in texts])
        place = np.concatenate([np.arange(len(x) + 1) for x in texts])
        edge = np.flatnonzero(np.diff(np.concatenate(([False], numbers > 0, [False]))))
        starts, ends = edge[::2], edge[1::2]
        long = ends - starts >= self.lengths.min()
        keep = np.zeros(len(numbers) + 1, np.int64)
        keep[starts[long]] += 1
        keep[ends[long] + 1] -= 1  # with the break that follows
        keep = np.flatnonzero(np.cumsum(keep[:-1]))
        if not len(keep):
            return {}
        index = FMIndex(numbers[keep], len(self.numbers))
        low, high = index.find(self.rows)
        count = high - low
        phrase = np.repeat(np.arange(len(count)), count)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        at = keep[index.locate(rows)]
        found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        order = np.argsort(at, kind="stable")
        for text, start, which in zip(owner[at[order]].tolist(), place[at[order]].tolist(), phrase[order].tolist()):
            spans, items = found.setdefault(text, ([], set()))
            spans.append((start, start + int(self.lengths[which])))
            items.update(self.items[which])
        return {text: (merged(spans), items) for text, (spans, items) in found.items()}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in lists of bounded size."""
    rows = benchmark.where("item_id is not null and text is not null")
    block, size = [], 0
    for item, text in rows.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


SPANS = "array<struct<start:int,end:int>>"


def _searched(texts: DataFrame, phrases) -> DataFrame:
    """The occurrences of one block's phrases in every text (row, doc_id, text)."""

    def shard(frame: pd.DataFrame, numbers: list[np.ndarray]) -> pd.DataFrame:
        found = phrases.value.search(numbers)
        hits = [found.get(at, ([], ())) for at in range(len(numbers))]
        return pd.DataFrame(
            {
                "row": frame["row"].to_numpy(),
                "doc_id": frame["doc_id"].to_numpy(),
                "n_words": [*map(len, numbers)],
                "spans": [[{"start": a, "end": b} for a, b in spans] for spans, _ in hits],
                "items": [sorted(items) for _, items in hits],
            }
        )

    def search(frames):
        number = phrases.value.numbers.get
        for frame in frames:
            found, begun, size = [], 0, 0
            for at, text in enumerate(frame["text"]):
                words = words_of(text)
                found.append(np.fromiter(map(number, words, repeat(0)), np.int64, len(words)))
                size += len(words)
                if size >= SHARD_WORDS or at == len(frame) - 1:
                    yield shard(frame.iloc[begun : at + 1], found)
                    found, begun, size = [], at + 1, 0

    return texts.mapInPandas(search, f"row long, doc_id long, n_words long, spans {SPANS}, items array<string>")


def _searched_in_passes(texts: DataFrame, blocks: Iterator[list[tuple[str, bytes]]], window: int) -> DataFrame:
    """Search for one block at a time; each pass stores what it finds and lets go of its phrases."""
    workspace = Workspace(texts.sparkSession, "benchmark-hits")
    texts, passes = stored(texts, workspace, "texts"), []
    for number, block in enumerate(blocks):
        phrases = texts.sparkSession.sparkContext.broadcast(Phrases(block, window))
        found = _searched(texts, phrases)
        # The first pass has a row for every text, the others for those with hits.
        passes.append(stored(found if number == 0 else found.where("size(items) > 0"), workspace, f"pass-{number}"))
        phrases.destroy()

    @F.pandas_udf(SPANS)
    def joined(spans: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b} for a, b in merged([(x["start"], x["end"]) for x in some])] for some in spans])

    together = lambda column: F.flatten(F.collect_list(column)).alias(column)
    found = reduce(DataFrame.unionByName, passes).groupBy("row", "doc_id", "n_words").agg(together("spans"), together("items"))
    return found.withColumns({"spans": joined("spans"), "items": F.array_sort(F.array_distinct("items"))})


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Find every occurrence of `window_words` consecutive words of a benchmark item.

    An item of fewer words is one phrase as a whole. Words are runs of ASCII letters
    (in lower case), digits and other characters beyond ASCII. Returns, for each
    document: doc_id, n_words, spans (array of (start, end), by word number, merged,
    the end left out) and items (sorted item_ids as text). Null and empty texts have no
    words; an empty benchmark finds nothing; items without an id or text are skipped.

    A benchmark of more than `BLOCK_BYTES` is searched in blocks, one pass over the
    documents each, so that memory holds the phrases of a single block.
    """
    texts = docs.where("doc_id is not null").select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    )
    blocks = _blocks(benchmark)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        found = _searched(texts, docs.sparkSession.sparkContext.broadcast(Phrases(first, window_words)))
    else:
        found = _searched_in_passes(texts, chain([first, second], blocks), window_words)
    return found.drop("row")


def contamination(hits: DataFrame, one_in: int = 20) -> DataFrame:
    """Add n_hit, the words that benchmark passages cover, and contaminated: at least one word in `one_in` is."""
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    judged = hits.withColumn("n_hit", covered)
    return judged.withColumn("contaminated", F.expr(f"n_hit > 0 and {one_in} * n_hit >= n_words"))
