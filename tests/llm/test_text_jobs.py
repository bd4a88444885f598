"""Token ids, token counts, mixing, languages, toxicity, URLs and neighbours."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from airstate.llm import bpe, language, mixing, neighbours, token_counts, toxicity, urls
from airstate.llm.deobfuscation import SYMBOLS, Restorer, count_characters, language_model
from airstate.sources.tables import table_path

ODD = [None, "", "a", "aaaaaaa aaaa", "It's İstanbul ΣΑΣ", "x\x1cy\x85z　q<|endoftext|>a", "12345 ½", "é ﬁ 日本語 🙂🙂", "\x00 a\xa0b", "ab" * 9000]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(table_path(f"{data_root}/sf0.01", "documents"))


def test_token_ids_equal_the_library(spark, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer = bpe.load_tokenizer()
    texts = spark.createDataFrame([(t,) for t in ODD], "text string").unionByName(docs.select("text"))
    for row in bpe.decode(bpe.encode(texts, tokenizer), tokenizer).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_pipeline_decodes_its_token_ids(spark, data_root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = spark.createDataFrame([(t,) for t in ODD], "text string")
    for row in corpus_pipeline.encode_texts(spark, texts, data_root).collect():
        assert row.decoded == library.decode(np.frombuffer(row.token_ids, "<u4").tolist(), skip_special_tokens=False)


def test_field_tokens_add_up(spark):
    ranks = token_counts.load_ranks()
    rows = spark.createDataFrame([("ab", None, t) for t in ODD], "a string, b string, text string")
    for rule in ("first", "last"):
        for row in token_counts.count_tokens(rows, ["a", "b", "text"], ranks, rule).collect():
            whole = token_counts.count_tokens(
                spark.createDataFrame([(f"ab\n\n{row.text or ''}",)], "text string"), ["text"], ranks
            ).first() if row.text in (None, "a") else None
            assert row.tokens[1] == 0 and (whole is None or sum(row.tokens) == sum(whole.tokens))
    assert token_counts.attribute(np.array([3, 6]), np.array([2, 2, 6]), "first").tolist() == [1, 0, 1]
    assert token_counts.attribute(np.array([3, 6]), np.array([2, 2, 6]), "last").tolist() == [0, 0, 2]


def test_mix_meets_targets(docs):
    report = mixing.mix_report(docs.withColumn("source", F.when(F.col("source") != "src3", F.col("source")))).toPandas()
    sources = report.fillna({"source": "~"}).groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert (abs(sources.taken - sources.target) <= sources.longest).all()
    assert (report.taken <= 2 * report["size"]).all() and (sources.target <= 2 * sources["size"]).all()
    assert abs(sources.target.sum() - 1.5 * sources["size"].sum()) < 1
    free = sources[sources.target < 2 * sources["size"] - 1]
    weights = [w for _, w in zip(sources.index, [5, 2, 1] * len(sources))]
    levels = (sources.target / weights)[free.index]
    assert levels.max() - levels.min() < 1e-6 * levels.max()


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b", None, 1), (1, "a b", None, 1), (None, None, "s", 2), (3, "", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() >= 4
    assert mixing.mix(docs.limit(0)).count() == mixing.mix_report(docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, docs):
    found = language.language_report(docs).where("held_out").join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate(["12 34", None, ""])], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in language.language_report(odd).collect()} == {("und", 0.0)}


def test_toxic_documents_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    scores = toxicity.toxicity_report(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert scores[scores.toxic == 1].predicted.mean() > 0.85
    assert scores[scores.toxic == 0].predicted.mean() < 0.02
    empty = spark.createDataFrame([(None, None, 5)], "doc_id long, text string, toxicity int")
    assert toxicity.drop_toxic(empty, labels.limit(0)).collect() == empty.collect()


def test_disguised_words_are_restored(docs):
    counts = np.zeros(SYMBOLS**3, np.int64)
    # Made up for the test: plain words, then disguises of them.
    count_characters(counts, " ".join(r.text for r in docs.limit(300).collect()) + " stupid loser moron trash" * 50)
    restore = Restorer(language_model(counts)).restore
    disguised = ["stuuuupid", "l0ser", "m0r0n,", "tr@sh!", "l.o.s.e.r", "the&&&", "plain"]
    assert [restore(w) for w in disguised] == ["stupid", "loser", "moron", "trash", "loser", "the", "plain"]


def test_url_rules(spark):
    cases = {
        "http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "https://notexample.com": ("notexample.com", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    for row in urls.with_rule(pages).collect():
        assert (row.host, row.path, row.rule, row.rule_verdict) == cases[row.url]
    judged = urls.judge(pages.unionByName(pages)).collect()
    assert len(judged) == 12 and {r.verdict for r in judged} <= {"allow", "block"}


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, size=(3000, 1)).astype(np.float32)
    points[100:200] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 10).toPandas()
    exact = points.astype(float)
    right = 0
    for query, group in found.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        assert np.allclose(group.score, scores[group.vec_id]) and len(group) == 10
        right += len(set(best) & set(group.vec_id))
    assert right >= 0.95 * 1500
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.2, 0.6, "groups"])
def test_neighbours_of_vectors_of_any_length(spark, spread):
    """Recall holds for equal and for varying lengths, and for groups of nearly equal vectors."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4000, 64))
    if spread == "groups":
        points = np.repeat(points[:100], 40, axis=0) + rng.normal(size=points.shape) * 0.15
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if spread != "groups":
        points *= np.exp(rng.normal(size=(4000, 1)) * spread)
    points = points.astype(np.float32)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    scores = points[::20].astype(float) @ points.astype(float).T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    right = sum(len(set(best[query // 20]) & set(group.vec_id)) for query, group in found.groupby("query_id"))
    assert right >= 0.95 * best.size


def test_languages_against_plain_counting(spark):
    """Invented lines; capitals of every script count as small letters."""
    known = [("ÉTÉ À LA MER", "fr"), ("été au lac", "fr"), ("ЗИМА И лето", "ru"), ("лето", "ru"), ("sea and lake", "en"), (None, "en"), ("", "ru")]
    asked = ["Été", "ЛЕТО", "the lake", "la", "a", "🙂🙂 é", "été " * 5000, "12", "", None]
    counts, texts = {}, {}
    grams = lambda text: [text.lower()[i : i + n] for n in language.LENGTHS for i in range(len(text) - n + 1)]
    for text, lang in known:
        if text is not None:
            texts[lang] = texts.get(lang, 0) + 1
            counts.setdefault(lang, Counter()).update(grams(text))
    add = language.fit(spark.createDataFrame(known, "text string, lang string"))
    rows = spark.createDataFrame([(t, "x", i) for i, t in enumerate(asked)], "text string, lang_pred string, language_found int")
    got = add(rows).collect()
    assert [row.language_found for row in got] == list(range(len(asked)))
    for row in got:
        if not row.text or row.text == "12":
            assert (row.lang_pred, row.lang_score) == (language.UNKNOWN, 0)
            continue
        total = {lang: np.log((texts[lang] + 1) / (sum(texts.values()) + len(texts))) for lang in sorted(counts)}
        for gram, n in Counter(grams(row.text)).items():
            for lang in total:
                total[lang] += n * np.log((counts[lang][gram] + 0.5) / (counts[lang].total() + 0.5 * language.BUCKETS))
        best = max(total, key=total.get)
        assert row.lang_pred == best
        assert row.lang_score == pytest.approx(1 / sum(np.exp(v - total[best]) for v in total.values()), abs=1e-4)


def test_languages_of_empty_tables(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert language.fit(none)(none).count() == 0
    assert language.fit(none)(spark.createDataFrame([("text",)], "text string")).first().lang_pred == language.UNKNOWN
