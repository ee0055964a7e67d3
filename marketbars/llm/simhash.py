"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most `distance` bits differ in at most one bit in
one of their segments, if there are more than `distance / 2` segments. So each
fingerprint is indexed under every segment with every single bit left out: equal
keys bring such fingerprints together, and the full bit distance is then checked.
Fewer, longer segments than exact segment matching needs make the keys selective.

Only distinct fingerprints are indexed. So a key holds few of them however many copies
there are, and near copies of one text, which all lie within a few bits of each other,
are linked in about one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketbars.llm.components import connected_components
from marketbars.llm.stages import stored
from marketbars.session import Workspace

BITS = 64
SEED = 42
# Shingles whose bits are counted at once: bounds the memory a long text takes.
CHUNK = 50_000
# Buckets up to this size are compared by shifting the whole sorted table.
SMALL_BUCKET = 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The text's SimHash: each bit is the majority of that bit in the shingles' hashes.

    ASCII letters are folded to lower case, words end at ASCII white space, repeated
    shingles count each time. A text of fewer words is one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    total, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for done in range(0, total, CHUNK):
        count = min(CHUNK, total - done)
        hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for (a, b), _ in zip(spans, range(count))), np.uint64, count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint: the 64 bits as a signed integer) of every document."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.where("doc_id is not null").select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"))


def _segments(count: int) -> list[tuple[int, int]]:
    """(first bit, width) of `count` segments of nearly equal width."""
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _variants(distance: int) -> list:
    """The index keys of a fingerprint: a segment with one bit left out, tagged with that bit."""
    keys = []
    for start, width in _segments(distance // 2 + 1):
        segment = F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << width) - 1)
        for bit in range(width):
            masked = segment.bitwiseAND(((1 << width) - 1) ^ (1 << bit))
            keys.append(F.xxhash64(F.lit(start + bit), masked))
    return keys


def _bucket_links(node: np.ndarray, bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the bucket's members exactly as all their close pairs would.

    Visits what is within reach of each member found so far and takes it off the
    list, so a dense group costs about one comparison a member.
    """
    left = np.arange(len(node))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= distance
            for other in left[near].tolist():
                yield node[at], node[other]
                reached.append(other)
            left = left[~near]


def _linked(frames: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links between close fingerprints with an equal key; frames arrive sorted by key."""
    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        whole = int(np.searchsorted(rest["key"].to_numpy(), rest["key"].iloc[-1]))
        if whole:
            yield _links_of(rest.iloc[:whole], distance)
            rest = rest.iloc[whole:].reset_index(drop=True)
    if rest is not None:
        yield _links_of(rest, distance)


def _links_of(frame: pd.DataFrame, distance: int) -> pd.DataFrame:
    key, node = frame["key"].to_numpy(), frame["node"].to_numpy()
    bits = frame["fingerprint"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(key)])))
    found = [np.zeros((0, 2), np.int64)]
    for at in np.flatnonzero(sizes > SMALL_BUCKET):
        members = slice(starts[at], starts[at] + sizes[at])
        pairs = list(_bucket_links(node[members], bits[members], distance))
        found.append(np.array(pairs, np.int64).reshape(-1, 2))
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for shift in range(1, SMALL_BUCKET):
        same = np.flatnonzero((key[shift:] == key[:-shift]) & small[shift:])
        if not len(same):
            break
        near = same[np.bitwise_count(bits[same] ^ bits[same + shift]) <= distance]
        found.append(np.stack((node[near], node[near + shift]), axis=1))
    links = pd.DataFrame(np.concatenate(found), columns=["a", "b"])
    return links.drop_duplicates()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked at `distance` or fewer differing bits.

    Returns (doc_id, fingerprint: 16 hex digits, component_id: the least doc_id that
    links lead to, the document's own included). Documents with one fingerprint are
    reduced to its least doc_id before anything is compared, so copies cost nothing.
    Null and empty texts have fingerprint 0 and are linked like any other.
    """
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    prints = stored(fingerprints(docs, shingle_words), workspace, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), workspace, "distinct")
    index = distinct.select("node", "fingerprint", F.explode(F.array(*_variants(distance))).alias("key"))
    links = (
        index.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(lambda frames: _linked(frames, distance), "a long, b long")
    )
    groups = connected_components(links, workspace)
    classes = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
