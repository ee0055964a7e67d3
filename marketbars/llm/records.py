"""Token ids as length-delimited binary records, with an offset index beside them.

A record frames one document:

    8 bytes  length of the data
    4 bytes  masked checksum of those 8 bytes
    n bytes  data: doc_id (8), number of ids (8), ids (2 each, or 4 for a large vocabulary)
    4 bytes  masked checksum of the data

All numbers are little-endian. A checksum is CRC-32, turned right by 15 bits plus a
constant, so that a checksum stored inside checked data doesn't weaken it. Files
follow one another in ascending order of doc_id. The index is a Parquet table with the
file and offset of each record: sorted it reads in order, shuffled it reads at random.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.stages import stored
from marketbars.llm.tokens import encoder
from marketbars.session import Workspace

MASK = 0xA282EAD8


def masked_checksum(data: bytes) -> int:
    value = zlib.crc32(data)
    return ((value >> 15 | value << 17) + MASK) & 0xFFFFFFFF


def framed(doc_id: int, ids: np.ndarray, width: int) -> bytes:
    data = struct.pack("<qQ", doc_id, len(ids)) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(data))
    return b"".join(
        (length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data)))
    )


def unframed(record: bytes) -> tuple[int, np.ndarray]:
    """The doc_id and ids of a record; raises ValueError if it is damaged."""
    (size,) = struct.unpack_from("<Q", record)
    data = record[12:-4]
    checks = struct.unpack_from("<I", record, 8) + struct.unpack("<I", record[-4:])
    if size != len(data) or checks != (masked_checksum(record[:8]), masked_checksum(data)):
        raise ValueError("damaged record")
    doc_id, count = struct.unpack_from("<qQ", data)
    ids = np.frombuffer(data, f"<u{(size - 16) // count}" if count else "<u4", offset=16)
    return doc_id, ids


def _store(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder that Spark names, and the path in it."""
    return FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def _publish(store: FileSystem, draft: str, final: str) -> None:
    """Put a finished file in place; a repeated task replaces what its first attempt left."""
    if store.get_file_info(final).type != FileType.NotFound:
        store.delete_file(final)
    store.move(draft, final)


def write_records(docs: DataFrame, tokenizer_path: str, end_id: int, workspace: Workspace) -> DataFrame:
    """Encode every document, add `end_id`, and write the records; returns the index.

    The index has doc_id, shard (file name), offset and size in bytes, first_token (ids
    before it in the shard) and n_tokens. Null texts hold only the end id.
    """
    folder = workspace.path("records")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, encode = TaskContext.get(), encoder(tokenizer_path)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        store, root = _store(folder)
        store.create_dir(root)
        shard = f"part-{task.partitionId():06d}.rec"
        draft = f"{root}/.{shard}.{task.taskAttemptId()}"
        at = tokens = 0
        with store.open_output_stream(draft) as out:
            for frame in frames:
                rows = []
                for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"]):
                    ids = np.append(encode.ids(text), np.uint32(end_id))
                    record = framed(doc_id, ids, width)
                    out.write(record)
                    rows.append((doc_id, shard, at, len(record), tokens, len(ids)))
                    at, tokens = at + len(record), tokens + len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "shard", "offset", "size", "first_token", "n_tokens"])
        _publish(store, draft, f"{root}/{shard}")

    ordered = (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    rows = ordered.mapInPandas(
        write, "doc_id long, shard string, offset long, size long, first_token long, n_tokens long"
    )
    return stored(rows, workspace, "index")


def read_records(index: DataFrame, workspace: Workspace, with_ids: bool = True) -> DataFrame:
    """Read the records that `index` lists, in its order.

    Returns doc_id, shard, first_token, n_tokens, ids_crc32 (the CRC-32 of the ids as
    32-bit numbers) and ids: those numbers, or null where only the rest is wanted.
    """
    folder = workspace.path("records")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        for frame in frames:
            for at in range(0, len(frame), 500):
                yield _read(store, root, frame.iloc[at : at + 500], with_ids)

    return index.select("shard", "offset", "size", "first_token").mapInPandas(
        read, "doc_id long, shard string, first_token long, n_tokens long, ids_crc32 long, ids binary"
    )


def _read(store: FileSystem, root: str, frame: pd.DataFrame, with_ids: bool) -> pd.DataFrame:
    rows, files = [], {}
    for row in frame.itertuples():
        if row.shard not in files:
            files[row.shard] = store.open_input_file(f"{root}/{row.shard}")
        doc_id, ids = unframed(files[row.shard].read_at(row.size, row.offset))
        data = ids.astype("<u4").tobytes()
        rows.append((doc_id, row.shard, row.first_token, len(ids), zlib.crc32(data), data if with_ids else None))
    for file in files.values():
        file.close()
    return pd.DataFrame(rows, columns=["doc_id", "shard", "first_token", "n_tokens", "ids_crc32", "ids"])
