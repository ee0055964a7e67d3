"""Token counts, packing, records and attribution, against whole-text encoding."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketbars.llm.attribution import attribute_tokens, line_starts, tokens_by_section
from marketbars.llm.packing import pack_documents
from marketbars.llm.records import framed, read_records, unframed, write_records
from marketbars.llm.tokens import Encoder, SpanEncoder
from marketbars.session import Workspace
from tests.llm.conftest import ODD_TEXTS

TEXTS = ["It's  two   spaces\n\n and lines \n", " lead", "tab\t x", "é\u00a0ñ 漢字漢字", "a <|endoftext|> b", *ODD_TEXTS]


def test_encoding_parts_equals_encoding_whole_texts(tokenizer_path):
    whole, parts, spans = Tokenizer.from_file(tokenizer_path), Encoder(tokenizer_path), SpanEncoder(tokenizer_path)
    assert parts.apart
    for text in TEXTS:
        expected = whole.encode(text or "", add_special_tokens=False)
        assert parts.ids(text).tolist() == expected.ids
        assert [tuple(x) for x in spans.spans(text).tolist()] == expected.offsets


def test_records_round_trip(spark, odd_docs, tokenizer_path):
    workspace = Workspace(spark, "test-records")
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    index = write_records(docs, tokenizer_path, 2, workspace)
    found = {r["doc_id"]: r for r in read_records(index.orderBy(F.rand(1)), workspace).collect()}
    whole = Tokenizer.from_file(tokenizer_path)
    for doc, text in enumerate(ODD_TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (found[doc]["ids"], found[doc]["ids_crc32"]) == (ids, zlib.crc32(ids))
    assert write_records(docs.limit(0), tokenizer_path, 2, Workspace(spark, "test-empty")).count() == 0


def test_damaged_record_is_noticed():
    record = framed(7, np.array([1, 70_000]), 4)
    assert unframed(record)[1].tolist() == [1, 70_000]
    for at in (0, 9, 20, len(record) - 1):
        with pytest.raises(ValueError):
            unframed(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])


def test_packing_places_every_token_once(documents, tokenizer_path):
    docs = documents([" word" * n for n in range(0, 400, 7)] + [None, " long" * 5_000])
    lengths = (64, 256, 1024)
    rows = pack_documents(docs, tokenizer_path, lengths).collect()
    tokens, sequences = {}, {}
    for r in rows:
        tokens.setdefault(r["doc_id"], []).append((r["first_token"], r["n_tokens"]))
        sequences.setdefault((r["sequence_id"], r["sequence_length"]), []).append((r["offset"], r["n_tokens"]))
    expected = {**{i: 7 * i + 1 for i in range(58)}, 58: 1, 59: 5_001}
    for pieces, upto in [*((sorted(x), expected[doc]) for doc, x in tokens.items()), *((sorted(x), None) for x in sequences.values())]:
        at = 0
        for start, size in pieces:
            assert start == at
            at += size
        assert upto is None or at == upto
    assert tokens.keys() == expected.keys()
    used = {key: sum(n for _, n in x) for key, x in sequences.items()}
    for (_, length), n in used.items():
        assert length == min(x for x in lengths if x >= n)
    assert sum(used.values()) > 0.97 * sum(length for _, length in used)


def test_packing_odd_rows(odd_docs, tokenizer_path):
    rows = pack_documents(odd_docs, tokenizer_path).collect()
    assert {r["doc_id"] for r in rows} == set(range(8))
    assert pack_documents(odd_docs.limit(0), tokenizer_path).count() == 0


def test_section_tokens_add_up(odd_docs, tokenizer_path):
    whole = Tokenizer.from_file(tokenizer_path)
    rows = attribute_tokens(odd_docs.dropDuplicates(["doc_id"]), tokenizer_path).collect()
    for doc, text in enumerate(ODD_TEXTS):
        own = [r for r in rows if r["doc_id"] == doc]
        assert sum(r["n_tokens"] for r in own) == len(whole.encode(text or "", add_special_tokens=False).ids)
        assert [r["first_char"] for r in sorted(own, key=lambda r: r["section"])] == line_starts(text or "")


def test_crossing_tokens_follow_the_rule():
    spans, starts = np.array([[0, 2], [2, 6], [6, 7]]), np.array([0, 3, 6])
    assert tokens_by_section(spans, starts, "first").tolist() == [2, 0, 1]
    assert tokens_by_section(spans, starts, "last").tolist() == [1, 1, 1]
    assert tokens_by_section(np.array([[2, 4]]), starts, "largest").tolist() == [1, 0, 0]
    assert tokens_by_section(np.array([[2, 6]]), starts, "largest").tolist() == [0, 1, 0]
