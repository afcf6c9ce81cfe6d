"""Near-duplicate documents by a chosen-path similarity join.

Two documents are linked if the Jaccard similarity of their sets of word shingles reaches a
threshold. Following Christiani and Pagh (2017), each document walks down random trees: at a node
it goes to the child named by the minwise token of its set under the node's hash function, so
similar documents tend to walk together. A node has 1 or 2 hash functions, 1/threshold on average,
which keeps a pair at the threshold together to any depth with a probability that falls slowly.
Small nodes are compared exhaustively on full sets; large ones branch further. Independent trees
repeat this until the chance to miss a pair is negligible.

Equal sets count as one throughout. Nodes that stay large at the greatest depth hold near copies of
one text. They are compared in blocks, which joins nearly all into one component; whoever is left
outside it is then compared with every block, so no pair of such a node is skipped either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.llm.components import components
from orderwash.llm.scratch import staged
from orderwash.llm.textarrays import SPACED, Words, find_words, mix, slices, windows

TREES = 10
#: A tree's nodes are looked at after so many minwise tokens.
DEPTHS = (2, 4, 6)
#: Nodes of up to so many sets are compared exhaustively.
LEAF = 64
#: Nodes that stay larger are compared in blocks of about so many sets.
BLOCK = 256


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles, sorted within each text, and the texts' boundaries.

    A text of fewer words than `width` has its whole word sequence as its only shingle.
    """
    hashes, at = windows(words, width)
    rows = words.row[at]
    for count in range(1, width):
        if len(short := np.flatnonzero(words.counts == count)):
            first = words.first[short]
            total = sum(words.hash[first + k] * np.uint64(2 * k + 3) for k in range(count))
            hashes, rows = np.append(hashes, mix(total)), np.append(rows, short)
            order = np.argsort(rows, kind="stable")
            hashes, rows = hashes[order], rows[order]
    cuts = np.searchsorted(rows, np.arange(words.rows + 1))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[cuts]


def _walks(hashes: np.ndarray, begins: np.ndarray, threshold: int, depths: tuple[int, ...]) -> np.ndarray:
    """The nodes of all sets at some depths, as an array of sets by paths by depths.

    The second child of a node exists for a share of nodes that makes 1/threshold on average; where it
    doesn't, its path repeats the first one's. The least and the greatest token under one hash function
    name the two.
    """
    paths, share = [], np.uint64(int((100 / threshold - 1) * 2**32))
    for tree in range(TREES):
        rng = np.random.default_rng([11, tree])
        heads: list[list[np.ndarray]] = [[np.full(len(begins), tree, np.uint64)]]
        for depth in range(1, depths[-1] + 1):
            tokens = hashes * (rng.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
            least, greatest = mix(np.minimum.reduceat(tokens, begins)), mix(np.maximum.reduceat(tokens, begins))
            grown = []
            for *seen, node in heads:
                first = mix(node * np.uint64(31) + least)
                second = np.where(mix(node) >> np.uint64(32) < share, mix(node * np.uint64(37) + greatest), first)
                keep = [*seen, node] if depth - 1 in depths else seen
                grown += [[*keep, first], [*keep, second]]
            heads = grown
        paths += heads
    return np.array(paths).view(np.int64).transpose(2, 0, 1)


def _profile(threshold: int, width: int):
    """Each text's number of shingles, a fingerprint of the set, and its nodes at the first depth."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, cuts = shingle_sets(find_words(batch.column("text"), SPACED), width)
            counts = np.diff(cuts)
            full = np.flatnonzero(counts)
            a, b = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
            nodes = [np.zeros(0, np.int64)] * len(counts)
            if len(full):
                begins = cuts[full]
                a[full] = np.add.reduceat(mix(hashes), begins).view(np.int64)
                b[full] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(1)), begins).view(np.int64)
                for row, own in zip(full.tolist(), _walks(hashes, begins, threshold, DEPTHS[:1])):
                    nodes[row] = np.unique(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(a), pa.array(b), _lists(nodes)], ["id", "n", "set_a", "set_b", "nodes"]
            )

    return profile


def _deeper(threshold: int, width: int):
    """Each text's paths from the nodes listed in `far`, with the node at every one of DEPTHS."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, cuts = shingle_sets(find_words(batch.column("text"), SPACED), width)
            far = [x.values.to_numpy() for x in batch.column("far")]
            paths = [np.unique(own[np.isin(own[:, 0], some)], axis=0).ravel() for own, some in zip(_walks(hashes, cuts[:-1], threshold, DEPTHS), far)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(paths)], ["id", "deep"])

    return walk


def _lists(rows: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.zeros(0, np.int64), *rows])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(flat))


def group_sets(sets: list[np.ndarray], probes: np.ndarray, threshold: int) -> np.ndarray:
    """Number each set's connected component. Only pairs with a probe are compared.

    Explores one component after the other: each member is compared with the sets not reached yet.
    """
    sizes, group = np.array([len(x) for x in sets]), np.full(len(sets), -1)
    for start in range(len(sets)):
        queue = [start] if group[start] < 0 else []
        group[start] = start if queue else group[start]
        while queue:
            one = queue.pop()
            near = (group < 0) & (probes | probes[one])
            near &= 100 * np.minimum(sizes, sizes[one]) >= threshold * np.maximum(sizes, sizes[one])
            if not len(near := np.flatnonzero(near)):
                continue
            others = np.concatenate([sets[i] for i in near])
            at = np.minimum(np.searchsorted(sets[one], others), sizes[one] - 1)
            cuts = np.cumsum(sizes[near]) - sizes[near]
            common = np.add.reduceat((sets[one][at] == others).astype(np.int64), cuts)
            found = near[100 * common >= threshold * (sizes[near] + sizes[one] - common)]
            group[found] = start
            queue += found.tolist()
    return group


def _compare(threshold: int, width: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                members = members.values
                ids = members.field("id").to_numpy()
                probes = members.field("probe").to_numpy(zero_copy_only=False)
                hashes, cuts = shingle_sets(find_words(members.field("text"), SPACED), width)
                group = group_sets(np.split(hashes, cuts[1:-1]), probes, threshold)
                least = np.full(len(ids), np.iinfo(np.int64).max)
                np.minimum.at(least, group, ids)
                linked = least[group] != ids
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(least[group][linked])], ["a", "b"])

    return compare


def _links(leaves: DataFrame, texts: DataFrame, threshold: int, width: int) -> DataFrame:
    """Compare the sets of each leaf, given as rows `leaf, id, probe`."""
    full = leaves.join(texts, "id").groupBy("leaf").agg(F.collect_list(F.struct("id", "probe", "text")).alias("members"))
    return full.select("members").mapInArrow(_compare(threshold, width), "a long, b long")


def _nodes(rows: DataFrame) -> DataFrame:
    """Nodes that two different sets have reached, with the number of times."""
    found = rows.groupBy("node").agg(F.count("*").alias("size"), F.min("id").alias("low"), F.max("id").alias("high"))
    return staged(found.where("low < high").select("node", "size"), "nodes")


def near_duplicates(docs: DataFrame, threshold: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose shingle sets are alike.

    `docs` needs `doc_id` (integer) and `text`; other columns are ignored. `threshold` is the least
    Jaccard similarity in percent, `width` the number of words in a shingle. Words are split at white
    space and compared without regard to the case of A-Z. Links are never wrong. Of pairs right at the
    threshold, about four in a million are missed, and up to seven in a thousand of those that can only meet
    in nodes large down to the last depth; more alike pairs are missed less.

    Returns `doc_id, n_shingles, component_id, kept` for each row: the size of the set, the smallest
    doc_id reachable over links, and whether that is the document's own. Texts without words (null,
    empty, blank) are linked with nothing. Rows that repeat a doc_id are one vertex. Rows without a
    doc_id can be linked by an equal set only; `component_id` is null if no other row of the set has one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    profiles = staged(docs.mapInArrow(_profile(threshold, width), "id long, n long, set_a long, set_b long, nodes array<long>"), "shingles")
    equal = ["n", "set_a", "set_b"]
    sets = profiles.where("n > 0").groupBy(*equal).agg(F.min_by(F.struct("id", "nodes"), "id").alias("one"))
    sets = staged(sets.where("one.id is not null").select("one.*", *equal), "sets")

    rows = sets.select("id", F.explode("nodes").alias("node"))
    nodes = _nodes(rows)
    # Texts move once. The list of ids grows with the table, so it isn't sent to all machines.
    met = rows.join(nodes, "node").groupBy("id").agg(F.collect_set(F.when(F.col("size") > LEAF, F.col("node"))).alias("far"))
    texts = staged(docs.join(met.hint("merge"), "id"), "texts")
    leaves, deep = [], None
    for depth in range(len(DEPTHS)):
        small = rows.join(nodes.where(F.col("size") <= LEAF), "node")
        leaves.append(small.groupBy("node").agg(F.sort_array(F.collect_set("id")).alias("ids")).select("ids"))
        large = nodes.where(F.col("size") > LEAF)
        if large.isEmpty():
            break
        if depth + 1 < len(DEPTHS):
            if deep is None:
                deep = staged(texts.where("size(far) > 0").mapInArrow(_deeper(threshold, width), "id long, deep array<long>"), "deep")
            step = len(DEPTHS)
            paths = F.expr(f"transform(sequence(0, int(size(deep) / {step}) - 1), i -> struct(deep[i * {step} + {depth}] as node, deep[i * {step} + {depth + 1}] as next))")
            walks = deep.select("id", F.explode(F.array_distinct(paths)).alias("path")).select("id", "path.*")
            rows = staged(walks.join(large, "node").select("id", F.col("next").alias("node")).distinct(), "walks")
            nodes = _nodes(rows)
    small = leaves[0]
    for more in leaves[1:]:
        small = small.union(more)
    # Most groups meet in every tree; each is compared once.
    small = small.distinct().select(F.xxhash64("ids").alias("leaf"), F.explode("ids").alias("id"))
    small = staged(small.withColumn("probe", F.lit(True)), "leaves")
    last = rows.join(large, "node").select("node", "id", "size")
    texts = texts.select("id", "text")
    links = _links(small, texts, threshold, width)
    if not large.isEmpty():
        links = _link_large(last, links, texts, threshold, width)
    reached = components(links)

    members = sets.join(reached, "id", "left").select(*equal, F.coalesce("component", "id").alias("component_id"))
    result = profiles.select("id", *equal).join(members, equal, "left")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return result.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _link_large(rows: DataFrame, links: DataFrame, texts: DataFrame, threshold: int, width: int) -> DataFrame:
    """Add the links within nodes too large for one comparison, given as rows `node, id, size`."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", "node"), blocks).cast("int")
    rows = staged(rows.distinct().withColumn("blocks", blocks).withColumn("block", own), "large")
    leaf = F.struct(F.col("node").alias("leaf"), "block", F.col("part").cast("int").alias("part"))
    inside = rows.withColumn("part", F.lit(0)).select(leaf.alias("leaf"), "id", F.lit(True).alias("probe"))
    links = staged(links.union(_links(inside, texts, threshold, width)), "links")

    found = rows.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    most = found.groupBy("node", "component").count().groupBy("node").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = found.join(most, "node").where("component <> main").select("node", "id", "blocks")
    counts = outside.groupBy("node").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    outside = outside.join(counts, "node").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    outside = staged(outside.drop("parts"), "outside")
    probes = outside.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = rows.select("node", "id", "block").join(outside.select("node", "part").distinct(), "node")
    both = probes.select(leaf.alias("leaf"), "id", F.lit(True).alias("probe")).union(others.select(leaf.alias("leaf"), "id", F.lit(False).alias("probe")))
    both = both.groupBy("leaf", "id").agg(F.max("probe").alias("probe"))
    return links.union(_links(both, texts, threshold, width))


def keep_one_of_each(docs: DataFrame, threshold: int = 80, width: int = 5) -> DataFrame:
    """Drop all documents that are linked, over any number of links, with one of a smaller doc_id.

    See `near_duplicates`. Returns the columns of `docs`. Rows that repeat a doc_id stay or go together,
    and rows without one stay.
    """
    gone = near_duplicates(docs, threshold, width).where("not kept").select("doc_id").hint("merge")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
