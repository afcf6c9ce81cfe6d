"""Trained operators on small made-up texts, and on the documents held out from learning."""

from __future__ import annotations

import re
import timeit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderwash.llm import language, queries
from orderwash.llm.grades import grade_documents
from orderwash.llm.language import KneserNey, grams, identify_language
from orderwash.llm.personal_data import Graph, SkipChainField, find_personal_data, pattern_spans
from orderwash.llm.toxicity import fit, score_toxicity, words_and_heads


def test_toxicity_learns_that_two_words_are_worse_together(spark):
    """Made-up words: "grump" and "blue" are harmless apart, and toxic in one text."""
    random, rows = np.random.default_rng(1), []
    for k in range(1200):
        parts = [word for word, bit in (("grump", k & 1), ("blue", k & 2)) if bit]
        rows.append((k, " ".join([*parts, *(f"w{x}" for x in random.integers(0, 400, 12))]), int(k % 4 == 3), "x"))
    rows += [(5000, None, None, None), (5001, "", None, None), (None, "grump", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    found = score_toxicity(docs, docs.where("doc_id % 3 <> 0").select("doc_id", "toxic")).toPandas()
    test = found[(found["doc_id"] % 3 == 0) & found["toxic"].notna()]
    assert ((test["toxicity"] >= 0.5) == (test["toxic"] == 1)).mean() > 0.98
    assert found["toxicity"].between(0, 1).all() and len(found) == len(rows)
    assert score_toxicity(docs, docs.limit(0)).count() == len(rows)


def test_toxicity_learns_words_that_tell_nothing_alone():
    """Made-up words: a text is toxic if it has one of "grump" and "blue" without the other."""
    random = np.random.default_rng(4)
    has = random.integers(0, 2, (1600, 2))
    texts = [" ".join(["grump"] * a + ["blue"] * b + [f"w{x}" for x in random.integers(0, 400, 12)]) for a, b in has]
    row, terms = words_and_heads(pa.array(texts[:1000]))
    row, terms = np.unique(np.stack([row.astype(np.uint64), terms]), axis=1)
    model = fit(row.astype(np.int64), terms, has[:1000].sum(axis=1) % 2)
    assert ((model.score(pa.array(texts[1000:])) >= 0.5) == (has[1000:].sum(axis=1) == 1)).mean() > 0.95


def test_grades_are_ordered(spark):
    rows = [(k, " ".join(["good"] * (k % 3 == 2) + ["fair"] * (k % 3 > 0) + ["plain", f"n{k % 50}"]), k % 3) for k in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, grade int")
    found = grade_documents(docs, docs.where("doc_id % 2 = 0"), good=2).where("doc_id % 2 = 1")
    means = found.groupBy("grade").agg(F.avg("expected_grade"), F.avg("good_chance")).orderBy("grade").collect()
    assert [round(r[1]) for r in means] == [0, 1, 2]
    assert means[0][2] < 0.1 and means[2][2] > 0.9
    assert grade_documents(docs, docs.limit(0), good=2).where("expected_grade is null").count() == 901


def test_character_model_is_a_distribution():
    keys, _ = grams(["abra cadabra, abracadabra!", "bar"])
    own, counts = np.unique(keys, return_counts=True)
    context = int(own[0]) >> 16 << 16
    chances = KneserNey(own, counts).chance(np.array([context | k for k in range(65536)], np.uint64))
    assert chances.min() > 0 and abs(chances.sum() - 1) < 1e-9


def test_languages(spark):
    """Made-up sentences of few words in each language."""
    texts = {"en": "the cat and the dog with that house of", "de": "der hund und die katze mit dem haus von"}
    random = np.random.default_rng(2)
    rows = [(" ".join(random.permutation(text.split())), lang) for lang, text in texts.items() for _ in range(60)]
    docs = spark.createDataFrame([*rows, (None, "en"), ("12 !", "en"), ("the dog", None), ("жук жжёт", None)], "text string, lang string")
    found = {r.text: r.language for r in identify_language(docs, docs).collect()}
    assert all(found[text].best == lang for text, lang in rows)
    assert found[None].best is None and found["12 !"].best is None and found["the dog"].best == "en"
    assert not found["жук жжёт"].accepted
    assert identify_language(docs, docs.limit(0)).where("language.best is null").count() == len(rows) + 4


def test_patterns():
    """Made-up addresses and numbers."""
    text = "a.b@x.org, 1.2.3.4 and 1.2.3.999; 4111 1111 1111 1111 or 4111111111111112, +1 (555) 010-9999"
    assert [(kind, text[a:b]) for a, kind, b in pattern_spans(text)] == [
        (0, "a.b@x.org"), (1, "1.2.3.4"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-9999"),
    ]
    assert pattern_spans("1" * 200_000 + "a" * 200_000) == []


def test_random_field_finds_what_patterns_miss(spark):
    """Made-up phone numbers; some are repeated without their country code."""
    random, rows = np.random.default_rng(4), []
    for k in range(600):
        number = f"(555) {random.integers(100, 999)}-{random.integers(1000, 9999)}"
        rows.append((k, f"call +1 {number} today in room {k % 30}" + (f" or dial {number} now" if k % 20 == 0 else "")))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "no number")], "doc_id long, text string")
    found = find_personal_data(docs).select("text", "personal.*").toPandas()
    again = found[found["text"].fillna("").str.contains("dial")]
    assert (again["added"].map(len) > 0).mean() > 0.9
    assert found["base"].map(len).sum() == 600
    assert not any(re.match("[0-9]+$", row.text[x.begin : x.end]) for row in found.itertuples() for x in row.added)


@pytest.mark.parametrize("query,truth,least", [("toxicity_scores", "toxic", 0.95), ("predicted_languages", "lang", 0.97)])
def test_held_out_accuracy(spark, sf001, query, truth, least):
    folder = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/{'labels' if truth == 'toxic' else 'documents'}.parquet").select("doc_id", truth)
    found = getattr(queries, query)(spark, folder).where("held_out").join(labels, "doc_id")
    predicted = "predicted" if truth == "toxic" else "lang_pred"
    assert found.agg(F.avg((F.col(predicted) == F.col(truth)).cast("int"))).first()[0] >= least


def test_personal_data_in_texts_of_any_shape():
    """Made-up texts: a very long number before an address, and a megabyte without white space."""
    zeros = "0" * 5000
    assert pattern_spans(f"{zeros}.1.1.1 {zeros}7.1.1.1 256.1.1.1") == [(0, 1, 5006), (5007, 1, 10014)]
    graph = Graph()
    graph.add(0, "7" + "x" * 1_000_000)
    graph.add(0, "x" * 1_000_000 + " a@b c d1 e")
    assert [b - a for a, b in graph.spans] == [1_000_001, 3, 2]


def test_a_label_reaches_all_mentions_of_a_number():
    """Forty mentions of a made-up number, of which only the first looks like a phone number."""
    model, graph = SkipChainField(), Graph()
    graph.add(0, "+5550100 x " + "5550100 y " * 40)
    model.parameters["looks"][graph.features[0][0], 4] = 9
    model.parameters["alike"] = 9 * np.eye(5)
    assert (model.beliefs(graph).argmax(axis=1) == 4).all()


def test_numerals_are_no_letters():
    assert [len(grams([text])[0]) > 0 for text in ("½ ² Ⅷ 7", "½ a")] == [False, True]


def test_words_are_found_about_as_fast_as_with_a_plain_pattern():
    text, plain = "some words of no meaning " * 8000, re.compile(r"[\W\d_]+")

    def seconds(act) -> float:
        return min(timeit.repeat(lambda: act(text), number=1, repeat=5))

    assert seconds(language._words) < 8 * seconds(lambda x: plain.sub(" ", x.lower()))
    assert language._words("One\U00010107two ½three\U0001d7d8") == "one two three"
