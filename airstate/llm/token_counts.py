"""Token counts of documents, split among the fields they are built from."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.staging import map_with

#: How words are split before they are encoded.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = "\n"
#: White space of this length overflows the stack of the library's own splitter.
_LONG_SPACE = re.compile(r"\s{10000}")
_pieces = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ranks of a vocabulary file, by default ``byte_bpe_50k.tiktoken`` in
    the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text of any length and kind."""
    if _LONG_SPACE.search(text):
        return [token for piece in _pieces(text) for token in encoding._encode_single_piece(piece)]
    return encoding.encode_ordinary(text)


def attribute(token_ends: np.ndarray, field_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per field, given where tokens and fields end in the same bytes.

    A token that crosses a boundary goes, by ``rule``, to the field of its
    ``first`` or its ``last`` byte.  Empty fields get none."""
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    at = starts if rule == "first" else token_ends - 1
    return np.bincount(np.searchsorted(field_ends, at, "right"), minlength=len(field_ends))


def count_tokens(docs: DataFrame, fields: list[str], ranks: dict[bytes, int], rule: str = "first") -> DataFrame:
    """``docs`` with ``tokens``: an array with the tokens of each field and, last,
    those of the separators between fields.

    The fields are joined with a line break and encoded once, as in training, so
    the counts add up to the whole record's.  A null field is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("fields", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        size = np.zeros(max(shared.value.values()) + 1, np.int64)
        for token, rank in shared.value.items():
            size[rank] = len(token)
        separator = len(SEPARATOR.encode())
        for batch in batches:
            counts = []
            for values in zip(*(batch.column(field) for field in fields)):
                values = [value.as_py() or "" for value in values]
                lengths = np.full(2 * len(values) - 1, separator)
                lengths[::2] = [len(value.encode()) for value in values]
                ends = np.cumsum(size[np.array(token_ids(encoding, SEPARATOR.join(values)), np.int64)])
                found = attribute(ends, np.cumsum(lengths), rule)
                counts.append([*found[::2].tolist(), int(found[1::2].sum())])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.list_(pa.int64()))], [*batch.schema.names, "tokens"])

    return map_with(docs, run, "tokens", "array<bigint>")


def field_report(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: all tokens of its training record, and those of its source,
    language, text and separators."""
    fields = ["source", "lang", "text"]
    counted = count_tokens(docs.select("doc_id", *fields), fields, ranks)
    names = [*(f"{field}_tokens" for field in fields), "separator_tokens"]
    total = F.expr("aggregate(tokens, 0L, (sum, n) -> sum + n)").alias("n_tokens")
    return counted.select("doc_id", total, *(F.col("tokens")[i].alias(name) for i, name in enumerate(names)))
