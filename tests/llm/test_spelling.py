"""Spelling variants, against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from airstate.llm.spelling import near_pairs, spelling_variants

SCHEMA = "text string, word string, n int, form string"


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected_variants(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return out


def made_up_texts() -> list[str | None]:
    """Made-up words of few letters, so that many are near each other, with
    frequencies that form chains."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(5, 10))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, [2.0 ** -(i % 12) for i in range(300)], k=400)) for _ in range(20)]
    chain = ["lanterns"] * 2 + ["lantern"] * 20 + ["Lantérn"] * 200 + ["LANTÉRN"]
    long = "xy" * 4000
    return [*texts, ",".join(chain), None, "", "  ", f"{long} {long} {long}z {long}z {long[1:]} {long[1:]}", "÷×÷×÷×÷ ÷×÷×÷×÷"]


def test_variants_match_all_pairs(spark):
    texts = made_up_texts()
    rows = [(text, "other", 1, None) for text in texts]
    got = spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(expected_variants(texts))
    assert set(map(tuple, got)) == expected_variants(texts)


def test_forms_lead_to_the_most_frequent_spelling(spark):
    texts = ["lanterns " * 2 + "lantern " * 20 + "lantärn " * 200]
    got = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.word: (r.form, r.root) for r in got} == {
        "lanterns": ("lantern", "lantärn"),
        "lantern": ("lantärn", "lantärn"),
        "lantärn": (None, "lantärn"),
    }


@pytest.mark.parametrize("rows", [[], [(None,)], [("short words only",)]])
def test_no_words(spark, rows):
    assert spelling_variants(spark.createDataFrame(rows, "text string")).collect() == []


def test_bitsets_find_all_pairs():
    rng = random.Random(1)
    words = list({"".join(rng.choice("ab") for _ in range(rng.randrange(1, 9))) for _ in range(200)})
    asked = words[:50]
    got = sorted(zip(*(x.tolist() for x in near_pairs(asked, words))))
    assert got == [(i, j) for i, a in enumerate(asked) for j, b in enumerate(words) if one_letter_apart(a, b)]
