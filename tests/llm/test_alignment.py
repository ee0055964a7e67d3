"""Token alignment against whole texts that are encoded at once and compared byte by byte."""

import base64
import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketbars.llm.alignment import align_tokens, aligner
from marketbars.llm.queries import run_token_alignment
from tests.llm.conftest import ODD_TEXTS

# Texts made up for the tests; one holds the sign that pieces write for a space.
TEXTS = [
    "It's  two   spaces, and; more...\n\n lines \n", " lead", "tab\t x", "é ñ 漢字漢字, ü!", "a <|endoftext|> b</s>", "words, words; Words",
    "trailing ", "  ", "nul\0l", "\x1c . \x1d ,", "The the, THE theory.", "a ▁ b", *ODD_TEXTS,
]


def tokenizer_paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain_groups():
    """Groups ([first ids], [second ids]) of a text, by the bytes of every token."""
    first, second = Tokenizer.from_file(tokenizer_paths()[0]), SentencePieceProcessor(model_file=tokenizer_paths()[1])
    first.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        entries = {int(i): base64.b64decode(x) for x, i in map(bytes.split, ranks)}

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def groups(text):
        line = f" {text or ''}".encode()
        sides = [
            [(i, entries[i]) for i in first.encode(line.decode(), add_special_tokens=False).ids],
            [(i, piece(i)) for i in second.encode(text or "")],
        ]
        if not text or any(b"".join(x for _, x in side) != line for side in sides):
            return []
        placed = []
        for side in sides:
            end, rows = 0, []
            for i, x in side:
                end += len(x)
                rows.append((i, end))
            placed.append(rows)
        cuts = sorted({end for _, end in placed[0]} & {end for _, end in placed[1]})
        found = [([], []) for _ in cuts]
        for side, rows in enumerate(placed):
            for i, end in rows:
                found[bisect_left(cuts, end)][side].append(i)
        return found

    return groups


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_parts_align_like_whole_texts(plain_groups):
    random.seed(5)
    signs = [*" \t\n\r\0ab.,;-'1é漢\U0001f600\x1c\xa0　", "▁", " the", "ing", "  ", " b,"]
    made = ["".join(random.choices(signs, k=random.randint(1, 12))) for _ in range(3000)]
    texts = [*TEXTS[:-1], *made]
    for text, found in zip(texts, aligner(*tokenizer_paths()).align(texts)):
        assert found[0] == as_text(plain_groups(text)), repr(text)


@pytest.mark.parametrize("common_pairs", [0, 20, 100_000])
def test_counts_equal_a_count_over_all_documents(spark, documents, plain_groups, common_pairs):
    texts = [*TEXTS, "words, words; Words"]
    groups = [plain_groups(x) for x in texts]
    links = [Counter((a, b) for mine, theirs in x for a in mine for b in theirs) for x in groups]
    count = Counter(pair for x in links for pair in x)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    docs = documents(texts).withColumns({"pairs": F.lit("taken"), "row": F.lit("taken")})
    found = align_tokens(docs, *tokenizer_paths(), common_pairs=common_pairs).collect()
    assert len(found) == len(texts)
    for row in found:
        mine, known = groups[row["doc_id"]], links[row["doc_id"]]
        assert row["groups"] == as_text(mine)
        assert (row["n_first"], row["n_second"]) == (sum(len(a) for a, _ in mine), sum(len(b) for _, b in mine))
        assert (row["n_groups"], row["n_links"]) == (len(mine), sum(known.values()))
        assert row["count_sum"] == sum(n * count[pair] for pair, n in known.items())
        assert row["n_best"] == sum(n for pair, n in known.items() if count[pair] == best[pair[0]])


def test_query_of_a_folder(spark, odd_docs, plain_groups, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = run_token_alignment(spark, str(tmp_path)).collect()
    assert sorted(row["doc_id"] for row in found) == sorted([*range(len(ODD_TEXTS)), 3])
    for row in found:
        text = as_text(plain_groups(ODD_TEXTS[row["doc_id"]]))
        assert row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_empty_table(spark, documents):
    assert align_tokens(documents(["x"]).limit(0), *tokenizer_paths()).collect() == []
