"""How many tokens each section of a document takes when it is encoded as a whole.

Encoding sections one by one counts too much: a tokenizer joins characters across
their edges. Here a document is encoded once, and its tokens' character spans are
joined with the sections' intervals.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketbars.llm.tokens import span_encoder

# Which section gets a token that lies in several.
RULES = ("first", "last", "largest")


def line_starts(text: str) -> list[int]:
    """Sections are lines, each with the line feed that ends it."""
    lines = text.split("\n")
    return [0, *np.cumsum([len(x) + 1 for x in lines[:-1]]).tolist()]


def tokens_by_section(spans: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens for each section; `starts` has the sections' first characters, from 0 on."""
    first = np.searchsorted(starts, spans[:, 0], side="right") - 1
    last = np.searchsorted(starts, np.maximum(spans[:, 0], spans[:, 1] - 1), side="right") - 1
    owner = last if rule == "last" else first
    if rule == "largest":
        ends = np.append(starts[1:], np.iinfo(np.int64).max)
        for token in np.flatnonzero(first != last):
            inside = np.arange(first[token], last[token] + 1)
            share = np.minimum(ends[inside], spans[token, 1]) - np.maximum(starts[inside], spans[token, 0])
            owner[token] = inside[np.argmax(share)]
    return np.bincount(owner, minlength=len(starts))


def attribute_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    rule: str = "first",
    sections: Callable[[str], list[int]] = line_starts,
) -> DataFrame:
    """Count every document's tokens by section.

    `sections` gives the first characters of a text's sections, from 0 on; together they
    cover the text. A token that crosses into further sections counts for the `first`,
    the `last`, or the one with the `largest` part of it (the earlier of equals). So the
    counts add up to the document's. Returns doc_id, section (from 0), first_char,
    n_chars and n_tokens; a null or empty text is one empty section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(frames):
        for frame in frames:
            parts = []
            for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"]):
                text = text or ""
                starts = np.array(sections(text), np.int64)
                tokens = tokens_by_section(span_encoder(tokenizer_path).spans(text), starts, rule)
                lengths = np.diff(np.append(starts, len(text)))
                parts.append((np.full(len(starts), doc_id), np.arange(len(starts)), starts, lengths, tokens))
            if parts:
                columns = map(np.concatenate, zip(*parts))
                yield pd.DataFrame(dict(zip(("doc_id", "section", "first_char", "n_chars", "n_tokens"), columns)))

    rows = docs.where("doc_id is not null").selectExpr("cast(doc_id as long) as doc_id", "text")
    return rows.mapInPandas(count, "doc_id long, section int, first_char long, n_chars long, n_tokens long")
