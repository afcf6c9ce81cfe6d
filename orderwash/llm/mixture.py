"""Mixing sources to target weights: how many copies of each document a training mix takes.

A source's target divided by its size is the number of copies that each of its documents should have
on average, mostly a fraction. Pivotal rounding (Deville and Tillé, 1998) turns the fractions into
whole copies and keeps the sum: two documents are paired, and words move from one to the other,
which of them gains being drawn so that neither gains on average, until one is taken wholly or not at
all. The other goes on to the next pair.

Documents of a source are first settled in groups of a few thousand. Each group leaves one open
document at most, and these are combined in a tree whose nodes settle about a thousand each. So a source
of any size spreads over many tasks, and misses its target by less than its last open document.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwash.llm.scratch import staged

#: Documents of one source that are settled together, on average.
GROUP = 2048
#: Open documents that a node of the tree settles.
FAN_IN = 1024


def count_words(text: Column | str) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Split `share` of all words between sources by weight, none getting over `most` times its size.

    `sizes` has `source`, `words` and `docs`. Sources in the order of their names, null last, take the weights
    in turn. What a source can't take is shared again by weight: all others get the same number of words
    for each unit of weight. That level is the highest one reached when sources are filled in the order
    in which they get full. There is one row a source, so one task can order them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("place", place).withColumn("weight", weight).withColumn("cap", F.col("words") * F.lit(float(most)))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    full = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    rows = rows.withColumn("level", (F.sum("words").over(everything) * F.lit(float(share)) - full) / open_weight)
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return rows.select("source", "words", "docs", F.col("place").cast("long").alias("place"), target.alias("target"))


def transfer(a: float, room_a: float, b: float, room_b: float, draw: float) -> tuple[float, float]:
    """Move words between two documents until one holds none or all of its room.

    `draw` is uniform between 0 and 1. What either gains on average is 0.
    """
    up, down = min(room_a - a, b), min(a, room_b - b)
    if draw * (up + down) < down:
        return (room_a, b - up) if up == room_a - a else (a + b, 0.0)
    return (0.0, a + b) if down == a else (a + b - room_b, room_b)


def settle_alike(sizes: Iterable[int], fraction: float, draws: np.ndarray) -> tuple[np.ndarray, int, float]:
    """Which documents get one more copy if all should get `fraction` of one.

    `sizes` fall. Each document is paired with all shorter ones, which share gains and losses evenly, so
    the long ones are settled first and the shortest make up for them. Returns the choice, and the place
    (or -1) and fraction of a document left open.
    """
    sizes = np.asarray(sizes, np.int64).tolist()
    taken, rest = np.zeros(len(sizes), bool), float(sum(sizes))
    words = fraction * rest
    for i, (size, draw) in enumerate(zip(sizes, draws.tolist())):
        if not size:
            break
        own = min(float(size), words * (size / rest))
        rest, words = rest - size, words - own
        own, words = transfer(own, float(size), max(0.0, words), rest, draw)
        taken[i] = own == size
        if 0 < own < size:
            taken[i + 1 :] = words > 0
            return taken, i, own / size
    return taken, -1, 0.0


def settle_open(sizes: list[int], fractions: list[float], draws: np.ndarray) -> tuple[np.ndarray, int, float]:
    """The same for documents that should get different fractions of a copy, pair by pair."""
    taken, current = np.zeros(len(sizes), bool), -1
    words = [size * fraction for size, fraction in zip(sizes, fractions)]
    for i, draw in enumerate(draws.tolist()):
        if current >= 0:
            words[current], words[i] = transfer(words[current], float(sizes[current]), words[i], float(sizes[i]), draw)
        pair, current = [k for k in (current, i) if k >= 0], -1
        for k in pair:
            taken[k] = words[k] == sizes[k]
            current = k if 0 < words[k] < sizes[k] else current
    return taken, current, words[current] / sizes[current] if current >= 0 else 0.0


MIX = "struct<n_words: long, source_words: long, target: double, copies: long>"
_OPEN = "place long, node long, n_words long, open double, taken boolean"


def _settle_groups(seed: int, names: list[str]):
    def settle(key: tuple, group: pa.Table) -> pa.Table:
        place, node = (x.as_py() for x in key)
        group = group.combine_chunks()
        words = group.column("n_words").to_numpy()
        group = group.take(np.lexsort((group.column("key").to_numpy(), -words)))
        words = group.column("n_words").to_numpy()
        source_words, target = group.column("words")[0].as_py(), group.column("target")[0].as_py()
        whole, fraction = divmod(target / source_words, 1) if source_words else (0, 0.0)
        draws = np.random.default_rng([seed, place, node]).random(len(words))
        taken, at, left = settle_alike(words, fraction, draws)
        copies = pa.array(int(whole) + taken.astype(np.int64))
        open_, rows = np.zeros(len(words)), len(words)
        open_[at if at >= 0 else 0] = left
        mix = pa.StructArray.from_arrays(
            [pa.array(words), pa.array(np.full(rows, source_words)), pa.array(np.full(rows, target)), copies],
            ["n_words", "source_words", "target", "copies"],
        )
        rest = [pa.array(np.full(rows, place)), pa.array(np.full(rows, node)), pa.array(open_)]
        return pa.table([*(group.column("row").combine_chunks().field(name) for name in names), mix, *rest], [*names, "mix", "_place", "_node", "_open"])

    return settle


def _settle_nodes(seed: int, level: int, last: bool):
    def settle(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_words", "descending"), ("node", "ascending")])
        random = np.random.default_rng([seed, level, *(x.as_py() for x in key)])
        sizes, fractions = group.column("n_words").to_pylist(), group.column("open").to_pylist()
        taken, at, left = settle_open(sizes, fractions, random.random(len(sizes)))
        open_ = np.zeros(len(sizes))
        if at >= 0 and last:
            taken[at] = random.random() < left
        elif at >= 0:
            open_[at] = left
        return pa.table([group.column("place"), group.column("node"), group.column("n_words"), pa.array(open_), pa.array(taken)], ["place", "node", "n_words", "open", "taken"])

    return settle


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2, seed: int = 0) -> DataFrame:
    """Choose whole numbers of copies so that each source gives its target number of words.

    `docs` needs `doc_id`, `source` and `n_words` (see `count_words`); other columns are kept. The mix has
    `share` times all words, split between sources by `source_targets`. A document gets the copies that its
    source's target asks for, rounded up or down.

    Returns the columns of `docs` and the struct `mix`, which replaces a column of that name: `n_words`,
    `source_words` (size of the source), its `target` and the document's `copies`. Null sources are one
    source, and a null n_words counts as 0. Documents without words get the whole copies only. Rows that
    repeat a doc_id, or have none, are documents of their own. The same rows get the same copies again,
    but those without a doc_id only if they are read in the same parts.
    """
    docs = docs.drop("mix")
    names, own = docs.columns, F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.col("n_words").cast("long"), F.lit(0)).alias("n_words"), F.xxhash64("doc_id", own).alias("key"),
    )
    rows = staged(rows, "sizes")
    sizes = rows.groupBy("source").agg(F.sum("n_words").alias("words"), F.count("*").alias("docs"))
    targets = staged(source_targets(sizes, weights, share, most), "targets")

    groups = F.ceil(F.col("docs") / GROUP)
    full = rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    full = full.select("row", "n_words", "key", "words", "target", "place", F.pmod(F.xxhash64("key"), groups).alias("node"))
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string(f"mix {MIX}, _place long, _node long, _open double").fields])
    first = staged(full.groupBy("place", "node").applyInArrow(_settle_groups(seed, names), schema), "copies")

    open_ = first.where("_open > 0").select(F.col("_place").alias("place"), F.col("_node").alias("node"), "mix.n_words", F.col("_open").alias("open"))
    nodes, level, settled = targets.select(F.max(groups)).first()[0] or 0, 0, []
    while nodes:
        nodes, level = (nodes - 1) // FAN_IN, level + 1
        branch = F.floor(F.col("node") / FAN_IN**level).alias("branch")
        found = staged(open_.groupBy("place", branch).applyInArrow(_settle_nodes(seed, level, not nodes), _OPEN), "open")
        settled.append(found.where("open = 0").select(F.col("place").alias("_place"), F.col("node").alias("_node"), "taken"))
        open_ = found.where("open > 0").select("place", "node", "n_words", "open")
    result = first.where("_open = 0").select(*names, "mix")
    for found in settled:
        late = first.where("_open > 0").join(found, ["_place", "_node"])
        copies = F.col("mix.copies") + F.col("taken").cast("long")
        result = result.union(late.select(*names, F.col("mix").withField("copies", copies).alias("mix")))
    return result


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of `mix_sources` as often as it has copies."""
    return mixed.withColumn("mix", F.explode(F.array_repeat("mix", F.col("mix.copies").cast("int"))))
