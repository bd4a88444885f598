"""Exact and near copies, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from airstate.llm import components as component_search
from airstate.llm import golomb
from airstate.llm.exact_copies import copy_report, drop_copies
from airstate.llm.near_copies import drop_near_copies, near_copies
from airstate.llm.passages import LONG_SEED, WINDOW, _far_matches, align, align_runs, needless, runs_of, seeds_of, shared_passages
from airstate.llm.staging import SIEVE_SLOTS, written

SCHEMA = "doc_id long, text string, row string, maybe int, print int"


def documents() -> list[tuple]:
    """Made-up texts: copies, near copies, short, empty and null ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [None, "", " \n ", "one", "One", "a b c d", "a  b\tC d", "a b c d e", "x " * 3000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice((20, 60, 300)))]
        texts.append(" ".join(base))
        for _ in range(rng.choice((1, 4))):
            changed = list(base)
            for _ in range(len(base) // 60 + 1):
                changed[rng.randrange(len(base))] = word()
            texts.append(" ".join(changed))
        texts.append(" ".join(base))
    return [(i, t, "r", i % 3, None) for i, t in enumerate(texts)]


def linked_groups(rows) -> dict[int, tuple[int, int]]:
    sets = {}
    for number, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets[number] = set(grams)
    root = {n: n for n in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return {n: (len(sets[n]), root[n]) for n in sets}


def test_near_copies_match_all_pairs(spark):
    rows = documents()
    got = near_copies(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == linked_groups(rows)


def test_one_of_each_group_stays(spark):
    rows = documents()
    docs = spark.createDataFrame([*rows, (None, rows[-1][1], None, None, None)], SCHEMA)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    groups = linked_groups(rows)
    assert {r.doc_id for r in kept.collect()} == {None} | {n for n, (_, root) in groups.items() if n == root}


def test_exact_copies(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    groups = defaultdict(list)
    for number, text, *_ in rows:
        groups[text or ""].append(number)
    expected = {
        (n, max(g), len(g), n == max(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for n in g
    }
    assert {tuple(r) for r in copy_report(docs).collect()} == expected
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((r for r in rows if r[0] == max(groups[r[1] or ""])), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for job in (near_copies, drop_near_copies, copy_report, drop_copies, shared_passages):
        assert job(docs).count() == 0


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], [0, 1, 5, 2**52 - 1]])
def test_golomb_round_trip(values):
    values = np.array(values, np.int64)
    assert (golomb.decode(len(values), *golomb.encode(values)) == values).all()


def test_passages_with_changed_words_are_found(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = words(70)
    changed = passage[:30] + ["other"] + passage[31:]
    rows = [
        (1, " ".join(words(40) + passage + words(50))),
        (2, " ".join(words(5) + changed + words(300))),
        (3, " ".join(words(200))),
        (4, " ".join(passage[:40] + words(100))),
        (5, None),
    ]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(2, 5, 70, 1, 40, 70, 69)]


def passages_of(spark, texts: dict[int, list[str]]) -> list[tuple]:
    rows = [(number, " ".join(words)) for number, words in texts.items()]
    return sorted(map(tuple, shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()))


def made_up_words(seed: int):
    rng = random.Random(seed)
    return rng, lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]


def test_passages_apart_from_each_other_are_separate(spark):
    _, words = made_up_words(4)
    a, b, c, d = words(60), words(60), words(200), words(200)
    texts = {1: a + words(100) + b, 2: a + words(100) + b, 3: c + words(150) + d, 4: c + words(150) + d}
    assert passages_of(spark, texts) == [
        (2, 0, 60, 1, 0, 60, 60), (2, 160, 60, 1, 160, 60, 60), (4, 0, 200, 3, 0, 200, 200), (4, 350, 200, 3, 350, 200, 200)
    ]


@pytest.mark.parametrize("holders", [1, 20])
def test_passage_whose_parts_are_in_earlier_documents(spark, holders):
    _, words = made_up_words(5)
    passage = words(60)
    parts = [passage[:40], passage[20:]] * holders
    texts = {n: words(30) + part + words(30) for n, part in enumerate(parts)}
    texts |= {100: words(10) + passage + words(30), 101: words(20) + passage + words(30)}
    assert passages_of(spark, texts) == [(101, 20, 60, 100, 10, 60, 60)]


def test_changed_passage_whose_parts_are_in_many_earlier_documents(spark):
    _, words = made_up_words(10)
    passage = words(60)
    changed = [words(1)[0] if place in (12, 25, 37, 50) else word for place, word in enumerate(passage)]
    texts = {n: words(30) + passage[n % 4 * 12 : n % 4 * 12 + 24] + words(30) for n in range(60)}
    texts |= {100: words(10) + passage + words(30), 101: words(20) + changed + words(30)}
    assert passages_of(spark, texts) == [(101, 20, 60, 100, 10, 60, 56)]


def test_passage_beyond_the_first_places_of_its_words(spark):
    _, words = made_up_words(11)
    passage = words(60)
    changed = [words(1)[0] if place in (12, 25, 37, 50) else word for place, word in enumerate(passage)]
    parts = [word for n in range(20) for word in words(30) + passage[n % 4 * 12 : n % 4 * 12 + 24]]
    texts = {1: parts + words(30) + passage + words(30), 2: words(20) + changed + words(30)}
    assert passages_of(spark, texts) == [(2, 20, 60, 1, len(parts) + 30, 60, 56)]


def test_word_repeated_often_enough_for_a_passage(spark):
    _, words = made_up_words(12)
    texts = {n: words(30) + ["and"] * (60 if n >= 20 else 35) + words(30) for n in range(22)}
    assert passages_of(spark, texts) == [(21, 30, 60, 20, 30, 60, 60)]


def test_runs_of_one_word_alone_are_not_matched(spark):
    _, words = made_up_words(13)
    rows = [(n, " ".join(words(30) + ["and"] * 35 + words(99) + ["and"] * 35 + words(30))) for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    listed = shared_passages(docs)
    assert listed.count() == 0
    all_seeds = np.full(SIEVE_SLOTS // 8, 255, np.uint8)
    assert _far_matches(docs, listed, all_seeds).count() == 0


def test_runs_of_one_word_that_differ_in_length(spark):
    _, words = made_up_words(14)
    texts = {n: words(30) + ["and"] * (35 if n < 20 else 44 if n == 20 else 58) + words(30) for n in range(22)}
    found = passages_of(spark, texts)
    assert {(row[0], row[3]) for row in found} == {(21, 20)}
    assert {word for row in found for word in range(row[1], row[1] + row[2])} == set(range(30, 88))


def test_run_of_one_word_with_single_equal_words_beside_it(spark):
    _, words = made_up_words(15)
    beside = words(16)
    texts = {n: words(30) + ["and"] * 36 + words(30) for n in range(20)}
    for n in (20, 21):
        texts[n] = words(30) + ["and"] * 36 + [words(1)[0] if place % 3 == 0 else beside[place] for place in range(16)] + words(30)
    assert passages_of(spark, texts) == [(21, 30, 51, 20, 30, 51, 46)]


def test_passages_with_many_changed_words(spark):
    rng, words = made_up_words(6)
    texts, expected = {}, set()
    for n in range(0, 600, 2):
        passage = words(60)
        changed = list(passage)
        places = range(4, 59, 5) if n % 3 == 0 else rng.sample(range(1, 59), 6 if n % 3 == 1 else 9)
        for place in places:
            changed[place] = words(1)[0]
        texts |= {n: words(50) + passage + words(50), n + 1: words(20) + changed + words(90)}
        expected.add((n + 1, 20, 60, n, 50, 60, 60 - len(places)))
    found = set(passages_of(spark, texts))
    assert len({row[0] for row in found}) >= 0.99 * len(expected)
    assert len(found & expected) >= 0.9 * len(expected)


def test_every_place_of_a_passage_is_listed(spark):
    _, words = made_up_words(7)
    passage = words(60)
    texts = {1: passage + words(9), 2: words(10) + passage + words(100) + passage + words(70) + passage}
    assert passages_of(spark, texts) == [(2, at, 60, 1, 0, 60, 60) for at in (10, 170, 300)]


def test_long_seeds_lie_in_every_window():
    words = np.random.default_rng(8).integers(0, 2**63, 500).astype(np.uint64)
    seeds, at = seeds_of(words)
    long = sorted(at[seeds & np.uint64(1) == 0].tolist())
    assert long[0] < WINDOW and long[-1] > len(words) - LONG_SEED - WINDOW
    assert max(np.diff(long)) <= WINDOW
    again, there = seeds_of(np.concatenate([words[:7], words[100:170], words[:3]]))
    assert set(again[(there >= 7) & (there <= 7 + 70 - LONG_SEED)].tolist()) & set(seeds.tolist())


def test_runs_are_proven_by_their_matches():
    def proven(x: list[int]) -> list[int]:
        x = np.array(x)
        return runs_of(np.stack([np.full_like(x, 2), np.full_like(x, 1), x, x + 9]))[5].tolist()

    assert proven(list(range(0, 60, 3))) == [1]
    assert proven(list(range(0, 40, 3))) == [0]  # too short
    assert proven([0, 20, 40, 60]) == [0]  # too few equal words
    assert proven([0, 4, 4, 8, *range(100, 160, 4)]) == [0, 1]
    # Mostly equal, but with stretches where the texts differ.
    assert proven([*range(0, 400, 4), 440, 480, *range(500, 900, 4)]) == [0]


def test_stretches_within_proven_ones_are_needless():
    doc, begin, end = np.array([[1, 0, 90], [1, 0, 90], [1, 20, 60], [1, 50, 95], [2, 20, 60]]).T
    proven = np.array([[0, 0, 90], [1, 0, 90]]).T
    assert needless(doc, begin, end, proven).tolist() == [False, True, True, False, False]
    none = np.zeros((3, 0), np.int64)
    assert needless(*none, none).tolist() == []


def test_runs_aligned_together_equal_those_aligned_alone():
    rng = np.random.default_rng(9)
    rows = []
    for _ in range(3000):
        # Stretches of equal words among others that are equal by chance.
        share = np.repeat(rng.choice([0.02, 0.2, 0.75, 0.9, 1.0], 5), rng.integers(1, 50, 5))
        rows.append(rng.random(len(share)) < share)
    n = np.array([len(r) for r in rows])
    equal = np.zeros((len(rows), n.max()), bool)
    for row, values in zip(equal, rows):
        row[: len(values)] = values
    begin, end, words, several = align_runs(equal, n)
    assert 0 < several.sum() < len(rows) / 2 and (words > 0).sum() > 500
    for i in np.flatnonzero(~several):
        a = np.arange(n[i])
        expected = align(a, np.where(rows[i], a, -1), [0], [0], [1])
        assert expected == ([(begin[i], end[i], begin[i], end[i], words[i])] if words[i] else [])


def test_components_stop_as_soon_as_links_are_stars(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(component_search, "written", lambda df, job: rounds.append(job) or written(df, job))
    find = lambda links: {tuple(r) for r in component_search.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert find([(5, 1), (1, 7), (9, 2), (3, 3)]) == {(1, 1), (5, 1), (7, 1), (2, 2), (9, 2)}
    assert len(rounds) == 1
    path = [(n, n + 1) for n in range(10, 30)]
    assert find([*path, (4, 2), (4, 3)]) == {(n, 10) for n in range(10, 31)} | {(2, 2), (3, 2), (4, 2)}
