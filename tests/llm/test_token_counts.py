"""Tokens per field, against a plain walk over each token's bytes."""

from __future__ import annotations

import random

import pytest
import tiktoken

from airstate.llm.token_counts import PATTERN, SEPARATOR, count_tokens, token_ids

#: A small made-up vocabulary: all bytes, runs of white space and some pairs.
RANKS = {bytes([i]): i for i in range(256)}
for _token in [b"\n\n", b"  ", b"    ", b"\n\n\n\n", b"ab", b" a", b"\nx", b"abab", "é".encode(), b" ab", b"12"]:
    RANKS[_token] = len(RANKS)
SIZES = {rank: len(token) for token, rank in RANKS.items()}


def encoding() -> tiktoken.Encoding:
    return tiktoken.Encoding("made up", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


def plain_counts(fields: list[str | None], rule: str) -> list[int]:
    owner = []  # of each byte; the last number stands for separators
    for i, field in enumerate(fields):
        owner += [len(fields)] * (i > 0) + [i] * len((field or "").encode())
    counts, at = [0] * (len(fields) + 1), 0
    for token in encoding().encode_ordinary(SEPARATOR.join(field or "" for field in fields)):
        counts[owner[at if rule == "first" else at + SIZES[token] - 1]] += 1
        at += SIZES[token]
    return counts


@pytest.mark.parametrize("rule", ["first", "last"])
def test_fields_match_a_plain_walk(spark, rule):
    rng = random.Random(2)
    text = lambda: rng.choice([None, "", "\n", "".join(rng.choice("ab é\n 12'sx") for _ in range(rng.randrange(60)))])
    rows = [(i, text(), text(), "mine") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id int, one string, two string, tokens string")
    got = {r.doc_id: r.tokens for r in count_tokens(table, ["one", "two"], RANKS, rule).collect()}
    assert got == {i: plain_counts([one, two], rule) for i, one, two, _ in rows}
    assert count_tokens(table.limit(0), ["one", "two"], RANKS, rule).collect() == []


@pytest.mark.parametrize("space", [" ", "\n"])
def test_millions_of_spaces(spark, space):
    rows = [("a" + space * 2_000_000 + "ab",)]
    counts = count_tokens(spark.createDataFrame(rows, "text string"), ["text"], RANKS).first().tokens
    assert 500_000 <= counts[0] <= 500_005 and counts[1] == 0


def test_long_white_space_gives_the_same_tokens():
    text = "ab12 's   " + " " * 12_000 + "\n x \u001cy'll é" + "\n" * 11_000
    assert token_ids(encoding(), text) == encoding().encode_ordinary(text)
