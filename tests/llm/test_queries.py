"""Text queries against plain versions of what they return. All texts, addresses and numbers are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random
from zlib import crc32

import pytest

from orderwash.llm import queries

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANK = " \t\n\x0b\x0c\r"
PIECES = [
    "mail ann.b+c@example.org now", "a@b@c.example.com", "@example.org", "x@-.-", "10.0.0.1", "1.2.3.4.5.6.7.8", "999.1.1.1", "0" * 5000 + ".1.1.1",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "call +49 (30) 1234-567", "+1 2", "+123456789012345678", "ünïcode ÄÖ é", "½ ²", "# * $ % & | < >",
    "THE SAME LINE STANDS HERE", "  the same line stands here\t", "short line", "ein zwei drei vier fünf", "\x0b", "\r", "日本語のテキストをここに置きます。これは長い行です",
]


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    passage = " ".join(f"item{k}" for k in range(25))
    return [("b10", passage), ("b9", "Ein, zwei: DREI"), ("again", passage), ("none", "..."), ("null", None), ("loop", "go on " * 8)]


@pytest.fixture(scope="module")
def texts(items) -> dict[int, str | None]:
    random = Random(11)
    plain = [f"word{k}" for k in range(30)]
    found: dict[int, str | None] = {0: None, 1: "", 2: "\n", 3: "\n\n", 4: "go on go on go on go on go on go on"}
    for k in range(5, 150):
        passage = items[0][1].upper().split()
        begin = random.randrange(20)
        parts = random.choices(PIECES, k=random.randrange(8)) + random.choices(plain, k=random.randrange(40))
        parts += [", ".join(passage[begin : begin + random.randrange(5, 20)])] * random.randrange(3)
        random.shuffle(parts)
        found[k] = "".join(part + random.choice(["\n", " ", " ", "  "]) for part in parts)
    return found | {150: found[20], 151: found[20]}


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("texts"))
    rows = [(k, text, None if k % 5 == 0 else f"s{k % 2}") for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_leaked_benchmark_items(spark, folder, texts, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))

    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k : k + 10])].add(item)
    expected = {}
    for key, text in texts.items():
        own, hit, names = words(text), set(), set()
        for window, holders in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= holders
        expected[key] = (len(own), len(hit), len(names), digest(",".join(sorted(names))), bool(hit))
    found = {r[0]: tuple(r[1:]) for r in queries.leaked_benchmark_items(spark, folder).collect()}
    assert found == expected and any(x[4] for x in expected.values())


def luhn(digits: str) -> bool:
    doubled = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def test_personal_data_spans(spark, folder, texts):
    def digits(x):
        return re.sub("[^0-9]", "", x)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        spans = [
            (m.start(), place, kind, m.end())
            for place, (kind, pattern, fits) in enumerate(rules)
            for m in re.finditer(pattern, text or "")
            if fits(m[0])
        ]
        listed = [f"{kind}:{begin}:{end}" for begin, _, kind, end in sorted(spans)]
        counts = Counter(kind for _, _, kind, _ in spans)
        row = found[key]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[rule[0]] for rule in rules), text
        assert row.base_sha256 == digest(",".join(listed)) and set(listed) <= set(row.spans.split(",")) | {""}


def test_repetition_verdicts(spark, folder, texts):
    found = {r.doc_id: r for r in queries.repetition_verdicts(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        seen = Counter(windows)
        repeated = {k + i for k, window in enumerate(windows) if seen[window] > 1 for i in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip(BLANK)]
        failed = len(own) < 10 or 100 * len(repeated) > 20 * len(own)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        row = found[key]
        measures = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert measures == (len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated), failed), text
        assert not (failed and row.kept)


def test_repeated_line_removal(spark, folder, texts):
    def line_key(line):
        return line.strip(BLANK).translate(ASCII_LOWER)

    holders = defaultdict(set)
    for key, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(key)
    expected = {}
    for key, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 20 or len(holders[line_key(x)]) < 3 or key == max(holders[line_key(x)])]
        expected[key] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert {r[0]: tuple(r[1:]) for r in queries.repeated_line_removal(spark, folder).collect()} == expected
