"""Personal data in text: strict patterns, and a skip-chain conditional random field that adds to them.

Patterns find well-formed e-mail addresses, IP addresses, payment cards and phone numbers. People also
write them carelessly, such as a number first with and later without its country code. The random
field (Sutton and McCallum, 2004) labels the tokens that patterns miss. It knows how tokens look, which
words and labels stand beside them, and, over skip edges, how the same or a similar token is labelled
elsewhere in the document. It learns all this from the patterns' own finds, so it needs no labels.

Only tokens with a digit or an @ can be personal data here, which cuts a document into short chains.
Messages run along chains and skip edges at once (loopy belief propagation).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwash.llm.terms import Adam
from orderwash.llm.textarrays import slices, text_bytes

KINDS = ("email", "ip", "card", "phone")
_LABELS = len(KINDS) + 1
_FEATURES = 1 << 13
#: Messages run until none changes by more than this, or for so many rounds.
_SETTLED, _ROUNDS = 0.01, 100

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_USER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Looking behind spares a try at each digit of a long number and finds the same.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
# A match can only begin after white space, so no character is tried as a beginning twice.
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_WORD = re.compile(r"[^\W\d_]+")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Begin, kind and end of all well-formed personal data, in order."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        begin = match.start()
        while begin > last and text[begin - 1] in _USER:
            begin -= 1
        if begin < match.start():
            found.append((begin, 0, last := match.end()))
    for match in _IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in match[0].split("."))):
            found.append((match.start(), 1, match.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", match[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


@dataclass
class Graph:
    """Tokens of many documents, joined by edges to the next token and to the next alike."""

    row: list[int] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)

    def add(self, row: int, text: str) -> None:
        alike: dict[str, int] = {}
        before = None
        for match in _TOKEN.finditer(text):
            begin, end = match.span()
            at, token = len(self.row), match[0]
            beside = before is not None and text[before:begin].isspace()
            if beside:
                self.chain.append((at - 1, at))
            # Tokens are alike if their last seven letters and digits are the same.
            core = "".join(filter(str.isalnum, token[-64:].lower()))[-7:]
            if len(core) >= 4:
                if core in alike:
                    self.skip.append((alike[core], at))
                alike[core] = at
            shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", token[:64]))
            left, right = _WORD.findall(text[max(0, begin - 24) : begin]), _WORD.findall(text[end : end + 24])
            seen = ("shape " + shape, "short " + re.sub("9+", "9", shape), "digits %d" % min(20, sum(map(str.isdigit, token[:64]))))
            seen += ("left " + (left[-1].lower() if left else ""), "right " + (right[0].lower() if right else ""), "all")
            self.row.append(row)
            self.spans.append((begin, end))
            self.features.append([crc32(x.encode()) % _FEATURES for x in seen])
            before = end


def _pairs(edges: list[tuple[int, int]]) -> np.ndarray:
    return np.array(edges, np.int64).reshape(-1, 2)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


class SkipChainField:
    def __init__(self) -> None:
        self.parameters = {
            "looks": np.zeros((_FEATURES, _LABELS)),
            "beside": np.zeros((_LABELS, _LABELS)),
            "alike": np.zeros((_LABELS, _LABELS)),
        }

    def learn(self, graph: Graph, labels: np.ndarray, steps: int = 150, decay: float = 1e-4) -> None:
        """Maximise the pseudo-likelihood: each token's label given those of its neighbours.

        A token without a label that is like one with a label may well be what the patterns missed, so
        neither it nor the rest of its chain counts.
        """
        if not len(labels):
            return
        features, truth = np.array(graph.features), np.eye(_LABELS)[labels]
        chain, skip, sure = _pairs(graph.chain), _pairs(graph.skip), np.ones(len(labels), bool)
        for edges in (skip, skip[::-1, ::-1]):  # onwards and back, as edges join the nearest alike
            for a, b in edges.tolist():
                sure[b] &= labels[b] > 0 or (labels[a] == 0 and sure[a])
        for edges in (chain, chain[::-1, ::-1]):
            for a, b in edges.tolist():
                sure[b] &= labels[b] > 0 or labels[a] > 0 or sure[a]
        chain, skip = chain[sure[chain].all(axis=1)], skip[sure[skip].all(axis=1)]
        adam = Adam(self.parameters, 0.1)
        for _ in range(steps):
            scores = self.parameters["looks"][features].sum(axis=1)
            for edges, name in ((chain, "beside"), (skip, "alike")):
                np.add.at(scores, edges[:, 1], self.parameters[name][labels[edges[:, 0]]])
                np.add.at(scores, edges[:, 0], self.parameters[name].T[labels[edges[:, 1]]])
            error = (_softmax(scores) - truth) * sure[:, None] / len(labels)
            slopes = {"looks": np.zeros_like(self.parameters["looks"])}
            for column in features.T:
                np.add.at(slopes["looks"], column, error)
            for edges, name in ((chain, "beside"), (skip, "alike")):
                a, b = edges[:, 0], edges[:, 1]
                slopes[name] = truth[a].T @ error[b] + error[a].T @ truth[b]
            # Being alike has no direction.
            slopes["alike"] = (slopes["alike"] + slopes["alike"].T) / 2
            adam.step({name: slope + decay * self.parameters[name] for name, slope in slopes.items()})

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Probability of each label for each token, once messages have reached all that they change."""
        own = self.parameters["looks"][np.array(graph.features)].sum(axis=1)
        chain, skip = _pairs(graph.chain), _pairs(graph.skip)
        source = np.concatenate([chain[:, 0], skip[:, 0], chain[:, 1], skip[:, 1]])
        target = np.concatenate([chain[:, 1], skip[:, 1], chain[:, 0], skip[:, 0]])
        beside, alike = self.parameters["beside"], self.parameters["alike"]
        kinds = np.stack([beside, alike, beside.T, alike.T])
        kind = np.repeat(np.arange(4), [len(chain), len(skip)] * 2)
        back = np.roll(np.arange(len(source)), len(source) // 2)
        messages = np.zeros((len(source), _LABELS))
        for _ in range(_ROUNDS if len(source) else 0):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = (total[source] - messages[back])[:, :, None] + kinds[kind]
            peak = sent.max(axis=1)
            sent = np.log(np.exp(sent - peak[:, None]).sum(axis=1)) + peak
            before, messages = messages, (messages + sent - sent.max(axis=1, keepdims=True)) / 2
            if np.abs(messages - before).max() < _SETTLED:
                break
        np.add.at(own, target, messages)
        return _softmax(own)


def _tokens(texts: list[str], bases: list[list[Span]]) -> tuple[Graph, np.ndarray]:
    """The graph of the texts, and the label that patterns give each token (0: none)."""
    graph = Graph()
    for row, text in enumerate(texts):
        graph.add(row, text)
    labels, place, before = np.zeros(len(graph.row), np.int64), 0, -1
    for i, (row, (begin, end)) in enumerate(zip(graph.row, graph.spans)):
        place = place if row == before else 0
        base, before = bases[row], row
        while place < len(base) and base[place][2] <= begin:
            place += 1
        if place < len(base) and base[place][0] < end:
            labels[i] = base[place][1] + 1
    return graph, labels


def added_spans(model: SkipChainField, texts: list[str], bases: list[list[Span]], certain: float) -> list[list[Span]]:
    """Personal data that patterns miss: neighbouring tokens that get one label make one span."""
    added: list[list[Span]] = [[] for _ in texts]
    graph, labels = _tokens(texts, bases)
    if not graph.row:
        return added
    beliefs = model.beliefs(graph)
    best = np.where((labels == 0) & (beliefs.max(axis=1) >= certain), beliefs.argmax(axis=1), 0)
    chained = {b for _, b in graph.chain}
    for i in np.flatnonzero(best).tolist():
        (begin, end), own = graph.spans[i], added[graph.row[i]]
        end -= len(texts[graph.row[i]][begin:end]) - len(texts[graph.row[i]][begin:end].rstrip(".,;:!?"))
        if i in chained and best[i - 1] == best[i]:
            begin = own.pop()[0]
        own.append((begin, int(best[i]) - 1, end))
    return added


def find_personal_data(docs: DataFrame, sample_docs: int = 20_000, certain: float = 0.95) -> DataFrame:
    """Add a struct column `personal` with the spans of personal data in each text.

    `docs` needs `text`. The random field learns from the patterns' finds in about `sample_docs` documents
    chosen by the hash of their text, and adds spans of which it is `certain`.

    `personal` replaces a column of that name and has two arrays in order of begin: `base` of what the
    patterns find and `added`, which never overlap tokens of the first. A span has begin, kind and end,
    counted in characters. Null and empty texts have none.
    """
    docs = docs.drop("personal")
    share = F.lit(sample_docs) / F.greatest(F.lit(1), F.lit(docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).where(F.col("text").rlike("[0-9@]"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            graph, labels = _tokens(texts, [pattern_spans(x) for x in texts])
            arrays = [pa.array([x], kind) for x, kind in (
                (labels.tolist(), pa.list_(pa.int64())),
                (graph.features, pa.list_(pa.list_(pa.int64()))),
                (graph.chain, pa.list_(pa.list_(pa.int64()))),
                (graph.skip, pa.list_(pa.list_(pa.int64()))),
            )]
            yield pa.RecordBatch.from_arrays(arrays, ["labels", "features", "chain", "skip"])

    schema = "labels array<long>, features array<array<long>>, chain array<array<long>>, skip array<array<long>>"
    whole, labels = Graph(), []
    for part in sample.select("text").mapInArrow(learn, schema).toArrow().to_pylist():
        begin = len(labels)
        labels += part["labels"]
        whole.features += part["features"]
        whole.chain += [(a + begin, b + begin) for a, b in part["chain"]]
        whole.skip += [(a + begin, b + begin) for a, b in part["skip"]]
    model = SkipChainField()
    model.learn(whole, np.array(labels, np.int64))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth = np.isin(np.arange(256), list(b"0123456789@"))
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            rows = np.unique(np.searchsorted(offsets, np.flatnonzero(worth[data]), side="right") - 1)
            texts = batch.column("text").take(pa.array(rows)).to_pylist()
            bases = [pattern_spans(text) for text in texts]
            spans = dict(zip(rows.tolist(), zip(bases, added_spans(shared.value, texts, bases, certain))))
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
            columns = []
            for which in (0, 1):
                own = [[(a, KINDS[k], b) for a, k, b in spans[row][which]] if row in spans else [] for row in range(batch.num_rows)]
                columns.append(pa.array([[dict(zip(("begin", "kind", "end"), x)) for x in row] for row in own], kind))
            personal = pa.StructArray.from_arrays(columns, ["base", "added"])
            yield pa.RecordBatch.from_pydict(dict(zip(batch.schema.names, batch.columns)) | {"personal": personal})

    spans = T.ArrayType(T._parse_datatype_string("begin int, kind string, end int"))
    kind = T.StructType([T.StructField("base", spans), T.StructField("added", spans)])
    return docs.mapInArrow(find, T.StructType([*docs.schema.fields, T.StructField("personal", kind)]))
