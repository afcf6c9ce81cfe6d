"""Operators on documents against plain versions of their definitions. All texts are made up."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from orderwash.llm.components import components
from orderwash.llm.contamination import find_leaks, remove_leaks
from orderwash.llm.line_dedup import drop_repeated_lines
from orderwash.llm.near_duplicates import keep_one_of_each, near_duplicates
from orderwash.llm.packing import pack, packed_texts
from orderwash.llm.repetition import longest_repeats, repetition_rules

SCHEMA = "doc_id long, text string, source string, n_words long, keys string, leak string, quality string"
EXTRA = (7, "own", None, "own")


def words(random: np.random.Generator, n: int) -> list[str]:
    return [f"w{k}" for k in random.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Originals, near and exact copies, a large group of near copies, odd rows and clashing columns."""
    random, texts = np.random.default_rng(5), []
    for _ in range(40):
        base = words(random, 80)
        texts.append(" ".join(base))
        for changes in range(int(random.integers(0, 4))):
            near = list(base)
            for k in random.integers(0, 80, changes):
                near[k] = "new"
            texts.append(" ".join(near).upper())
    base = words(random, 120)
    for _ in range(300):
        near = list(base)
        for k in random.integers(0, 120, int(random.integers(1, 4))):
            near[k] = f"x{random.integers(0, 999)}"
        texts.append(" ".join(near))
    line = "this line stands in many documents"
    texts += [f"{line}\nown {k}\n  {line.upper()}\t" for k in range(5)]
    texts += [None, "", " \n\t", "one", "one", "two words", "é ü", "same same same " * 50, " ".join(words(random, 30_000))]
    rows = [(k, text, None if k % 7 == 0 else f"s{k % 3}", *EXTRA) for k, text in enumerate(texts)]
    return [*rows, rows[3], (None, "no id", None, *EXTRA)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def shingles(text: str | None, width: int) -> frozenset:
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    if len(own) < width:
        return frozenset([tuple(own)] if own else [])
    return frozenset(tuple(own[k : k + width]) for k in range(len(own) - width + 1))


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {r[0]: shingles(r[1], 3) for r in rows if r[0] is not None}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if sets[a] and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = {r.doc_id: r for r in near_duplicates(docs, 85, 3).collect() if r.doc_id is not None}
    assert {k: r.component_id for k, r in found.items()} == {k: find(k) for k in sets}
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(x) for k, x in sets.items()}
    assert all(r.kept == (r.component_id == k) for k, r in found.items())


def test_keep_one_of_each_returns_the_same_columns(docs):
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where("text = 'one'").count() == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = dict(map(tuple, components(links).collect()))
    assert found == {k: 0 for k in range(1, 61)} | {101: 100}


def test_repeated_lines(docs):
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    shared = sorted((k for k, r in found.items() if r.text and "\nown " in r.text or r.text and r.text.startswith("own ")))
    assert [found[k].n_dropped for k in shared] == [2, 2, 2, 2, 0]
    assert all(re.fullmatch("own [0-3]", found[k].text) for k in shared[:-1])
    assert any(r.text is None and r.n_lines == 1 for r in found.values())
    assert docs.count() == drop_repeated_lines(docs).count()


def test_leaks(spark, docs, rows):
    long = rows[10][1].split()
    items = [("long", " ".join(long[20:45]).upper()), ("short", "TWO, words!"), ("none", "..."), (None, None), ("long", " ".join(long[20:45]))]
    items = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r.leak for r in find_leaks(docs, items).collect()}
    assert [list(x) for x in found[10].spans][0][0] <= 20 and found[10]["items"] == ["long"]
    short = next(r[0] for r in rows if r[1] == "two words")
    assert found[short]["items"] == ["short"] and found[short].spans == [[0, 2]]
    clean = remove_leaks(docs, items)
    assert clean.columns == docs.columns and clean.where("leak <> 'own'").count() == 0
    assert clean.where(f"doc_id = {short}").count() == 0
    assert " ".join(long[22:40]) not in clean.where("doc_id = 10").first().text
    assert find_leaks(docs, items.limit(0)).where("size(leak.spans) > 0").count() == 0


def test_longest_repeats_equal_all_substrings():
    random = np.random.default_rng(0)
    for _ in range(100):
        tokens = random.integers(0, 3, random.integers(1, 30)).tolist()
        n = len(tokens)
        for i, found in enumerate(longest_repeats(np.array(tokens))):
            same = [size for size in range(1, n - i + 1) for j in range(n - size + 1) if j != i and tokens[j : j + size] == tokens[i : i + size]]
            assert found == max(same, default=0)


def test_repetition_rules(docs):
    found = {r.text: r.quality for r in repetition_rules(docs).collect()}
    loop = found["same same same " * 50]
    assert (loop.n_words, loop.n_repeat_words, loop.longest_repeat, loop.kept) == (150, 150, 149, False)
    assert found[None].n_words == 0 and not found[None].kept
    assert max(q.n_words for q in found.values() if q.kept) == 30_000


def test_packing(docs, rows):
    packed = packed_texts(docs.where("doc_id <> 3"), capacity=256, per_source=2).toPandas()
    assert packed.groupby("bin_id")["n_words"].sum().max() <= 256
    sources = {r[0]: r[2] for r in rows}
    assert packed.assign(source=packed["doc_id"].map(sources).fillna("-")).groupby(["bin_id", "source"]).size().max() <= 2
    assert packed.assign(text=packed["text"].str.lower()).groupby(["bin_id", "text"]).size().max() == 1
    whole = packed.sort_values("piece").groupby("doc_id")["text"].agg("".join)
    assert whole.to_dict() == {r[0]: r[1] for r in rows if r[1] and r[1].strip() and r[0] not in (3, None)}


def test_packed_texts_keep_rows_without_an_own_doc_id(spark):
    rows = [(None, "no id a b c", "s"), (None, "other text d", "s"), (5, "first of five", "s"), (5, "second e f g h i j", "s"), (5, "first of five", "t")]
    packed = packed_texts(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=5).collect()
    expected = [(None, "no id a b c"), (None, "other text d"), (5, "first of five"), (5, "first of five"), (5, "second e f g h "), (5, "i j")]
    assert sorted(((r.doc_id, r.text) for r in packed), key=str) == sorted(expected, key=str)
    assert all(len(r.text) == r.chars and len(r.text.split()) == r.n_words for r in packed)


def test_near_copies_are_packed_apart(spark):
    own = words(np.random.default_rng(3), 80)
    texts = [" ".join(own), " ".join([*own[:40], "new", *own[41:]]), ", ".join(own), "a text of its own"]
    packed = pack(spark.createDataFrame([(k, text, f"s{k}") for k, text in enumerate(texts)], "doc_id long, text string, source string"))
    bins = {r.doc_id: r.bin_id for r in packed.collect()}
    assert len({bins[0], bins[1], bins[2]}) == 3 and bins[3] in (bins[0], bins[1], bins[2])


def test_pipeline_keeps_clashing_columns(spark, rows, tmp_path):
    import corpus_pipeline

    extra = "doc_id long, text string, source string, n_lines long, n_dropped string, quality string, leak string, _keys string, _doc string"
    docs = spark.createDataFrame([(*r[:3], 7, *["own"] * 5) for r in rows], extra)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, rows[12][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path)).cache()
        assert kept.schema.names == docs.schema.names and 0 < kept.count() <= before.count()
        assert kept.where("n_lines = 7 and n_dropped = 'own' and quality = 'own' and leak = 'own' and _keys = 'own' and _doc = 'own'").count() == kept.count()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == kept.where("length(trim(text)) > 0").select("doc_id").distinct().count()
