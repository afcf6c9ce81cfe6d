"""Mixing, search and resampling against plain versions of their definitions. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwash.llm.mixture import count_words, mix_sources, repeat_copies, settle_alike, settle_open
from orderwash.llm.resampling import resample
from orderwash.llm.search import search

SCHEMA = "doc_id long, text string, source string, mix string, draw string, rank string, score string"
EXTRA = ("own", None, "own", "own")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    random = np.random.default_rng(1)
    texts = [" ".join(f"w{k}" for k in random.zipf(1.4, int(n)) % 900) for n in random.integers(0, 90, 400)]
    texts += ["W1 w2\nÉtude é ½ w3"] * 60  # ties
    texts += [None, "", " \t", "...!", "a-b_c\x00d e", " ".join(f"w{k % 900}" for k in range(5000))]
    rows = [(k, text, "big" if k % 3 == 0 else [None, "a", "b", "é"][k % 4], *EXTRA) for k, text in enumerate(texts)]
    return [*rows, rows[5], (None, "w1 w2 w3 " * 9, "a", *EXTRA), (None, None, None, *EXTRA)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def items(spark):
    texts = ["w1 W2 w2, w7", "w3 étude", None, "!", "w899 nowhere", "w3 w4"]
    return spark.createDataFrame(list(enumerate(texts)) + [(0, "w9"), (None, "w5")], "item_id int, text string").cache()


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_settled_documents_keep_their_sum_and_their_chance():
    random, sizes = np.random.default_rng(2), np.array([900, 60, 50, 50, 20, 3, 3, 1, 0])
    seen = []
    for _ in range(8000):
        taken, at, left = settle_alike(sizes, 0.4, random.random(len(sizes)))
        total = sizes[taken].sum() + (left * sizes[at] if at >= 0 else 0)
        assert abs(total - 0.4 * sizes.sum()) < 1e-6 and not (at >= 0 and taken[at])
        seen.append(taken + left * (np.arange(len(sizes)) == at))
    assert np.abs(np.mean(seen, axis=0)[:-1] - 0.4).max() < 0.03

    chances, seen = [0.9, 0.2, 0.5, 0.7], []
    for _ in range(8000):
        taken, at, left = settle_open([9, 4, 4, 1], chances, random.random(4))
        assert abs(np.dot([9, 4, 4, 1], taken) + (left * [9, 4, 4, 1][at] if at >= 0 else 0) - 11.6) < 1e-9
        seen.append(taken + left * (np.arange(4) == at))
    assert np.abs(np.mean(seen, axis=0) - chances).max() < 0.03


def test_mix_reaches_the_target_of_each_source(docs, rows):
    mixed = mix_sources(docs.withColumn("n_words", count_words("text")), (3, 1, 2), 1.5, 2)
    found = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "source", "draw", "rank", "score", "n_words", "mix"] and len(found) == len(rows)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in found:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.mix.n_words == n and 0 <= r.mix.copies <= 2
        sizes[r.source] += n
        taken[r.source] += n * r.mix.copies
        longest[r.source] = max(longest[r.source], n)
    assert {r.source: r.mix.source_words for r in found} == dict(sizes)

    names, whole = sorted(sizes, key=lambda x: (x is None, x or "")), 1.5 * sum(sizes.values())
    weight, target = {name: (3, 1, 2)[k % 3] for k, name in enumerate(names)}, dict.fromkeys(names, 0.0)
    while (excess := whole - sum(target.values())) > 1e-6:  # what full sources can't take is shared again
        free = [name for name in names if target[name] < 2 * sizes[name]]
        for name in free:
            target[name] = min(2 * sizes[name], target[name] + excess * weight[name] / sum(weight[x] for x in free))
    for r in found:
        assert r.mix.target == pytest.approx(target[r.source])
    assert all(abs(taken[name] - target[name]) <= longest[name] for name in names)
    again = mix_sources(docs.withColumn("n_words", count_words("text")), (3, 1, 2), 1.5, 2)
    key = lambda r: (str(r.doc_id), str(r.text), r.mix.copies)
    assert sorted(map(key, again.collect())) == sorted(map(key, found))
    assert repeat_copies(mixed).count() == sum(r.mix.copies for r in found)


def test_a_source_settled_in_many_groups(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"), (F.col("id") % 50).alias("n_words"))
    total, taken, target = mix_sources(rows, share=0.3).agg(F.count("*"), F.sum(F.expr("n_words * mix.copies")), F.max("mix.target")).first()
    assert total == 30_000 and abs(taken - target) < 50


def test_search_equals_scoring_every_document(docs, items, rows):
    counts = [(r[0], Counter(terms(r[1]))) for r in rows]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    known = Counter(term for _, c in counts for term in c)
    wanted = defaultdict(set)
    for item in items.collect():
        wanted[item.item_id] |= {*terms(item.text)}
    expected = []
    for item, own in wanted.items():
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            weight = {x: floor(1000 * log((2 * n_docs + 2) / (2 * known[x] + 1))) for x in own}
            if score := sum(weight[x] * (10**9 * c[x] // (1000 * c[x] + 20 * m)) for x in own if c[x]):
                scored.append((-score, doc is None, doc or 0))
        expected += [(item, k + 1, None if none else doc, -score) for k, (score, none, doc) in enumerate(sorted(scored)[:50])]
    found = search(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert {r[0] for r in expected} == {None, 0, 1, 4, 5}


def test_resampling_equals_its_definition(docs, items, rows):
    bucket = lambda text: [crc32(x.encode()) % 500 for x in terms(text)]
    own, aim = Counter(), Counter()
    for r in rows:
        own.update(bucket(r[1]))
    for item in items.collect():
        aim.update(bucket(item.text))
    gain = [floor(1000 * log((aim[k] + 1) * (own.total() + 500) / ((own[k] + 1) * (aim.total() + 500)))) for k in range(500)]
    expected = []
    for r in rows:
        h = int(sha256(f"7:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[k] for k in bucket(r[1]))
        expected.append([r[0], len(bucket(r[1])), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), None])
    long = sorted((r for r in expected if r[1] >= 6), key=lambda r: (-r[3], r[0] is None, r[0]))
    for k, r in enumerate(long[: len(long) // 4]):
        r[4] = k + 1
    drawn = resample(docs, items, percent=25, min_words=6, buckets=500, seed=7)
    assert drawn.columns == ["doc_id", "source", "mix", "rank", "score", "draw"]
    assert sorted(([r.doc_id, *r.draw] for r in drawn.collect()), key=str) == sorted(expected, key=str)
    pairs = sum(max(0, len(terms(r[1])) - 1) for r in rows)  # runs never reach into the next text
    assert resample(docs, items, longest=2).agg(F.sum("draw.n_features")).first()[0] == own.total() + pairs


def test_empty_tables(docs, items):
    none = docs.limit(0)
    assert [mix_sources(none.withColumn("n_words", F.lit(1))).count(), search(none, items).count(), resample(none, items).count()] == [0, 0, 0]
    assert search(docs, items.limit(0)).count() == 0 and resample(docs, items.limit(0)).count() == docs.count()
