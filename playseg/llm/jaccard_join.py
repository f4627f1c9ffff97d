"""Exact Jaccard self-join of documents on word n-grams, and the groups that its links form.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of distinct n-grams.

1. Documents with equal sets become one *node* before anything is joined.
2. All n-grams get one global order: those that many documents repeat come last, the others by hash.
   A linked pair must share one of the first ``n - ceil(percent * n / 100) + 1`` n-grams of each
   side, so only these are exchanged.
   How many of them a pair has in common already rules out most pairs.
3. Within the nodes that share such an n-gram, every node is first compared with the one whose
   n-grams are repeated most, which is the likeliest origin of near copies.
   Then only nodes that are still in different groups are compared with each other.  A group of
   near copies therefore costs about one comparison for each member, not one for each pair, and no
   link between groups is lost.
   Each node has a sketch of 512 parities.  Two sets differ in at least as many n-grams as their
   sketches differ in bits, which rules out most other pairs before they are exchanged.
4. A comparison is partitioned vertically: the hash range is cut into fragments, the overlap of a
   pair is counted in each fragment on its own, and the counts are summed.

A node is named by a 64-bit hash of its set; two different sets share a name with a chance of
``nodes ** 2 / 2 ** 65``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playseg.llm.words import hashed_words, mix, slices
from playseg.session import scratch_table

FRAGMENT_BITS = 4
SKETCH_BITS = 512
#: How many of the most repeated n-grams get a place of their own in the global order (16 bytes each).
ORDERED_NGRAMS = 1 << 19
_LOCAL_REPEATS = 3


def ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text with fewer words counts as one n-gram."""
    hashes, bounds = hashed_words(texts)
    grams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        grams += hashes[k : k + len(grams)] * np.uint64(2 * k + 3)
        grams = mix(grams)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if high - low >= width:
            yield np.unique(grams[low : high - width + 1])
        elif high > low:
            whole = np.full(1, high - low, np.uint64)
            for k in range(low, high):
                whole = mix(whole * np.uint64(3) + hashes[k : k + 1])
            yield whole
        else:
            yield hashes[:0]


def _node(grams: np.ndarray) -> int:
    total = np.add.reduce(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))
    return int(mix(np.array([total + np.uint64(len(grams))]))[0].astype(np.int64))


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, whether the number of its n-grams in each of 512 classes is odd, as 64-bit words."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    classes = (np.concatenate(sets) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(rows * SKETCH_BITS + classes, minlength=len(sets) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, node, n_shingles, sketch of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = list(ngram_sets(part.column("text"), width))
                words = SKETCH_BITS // 64
                ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * words)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([_node(s) for s in sets], pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array(_parities(sets))),
                    ],
                    ["doc_id", "node", "n_shingles", "sketch"],
                )

    schema = "doc_id long, node long, n_shingles long, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _repeated_ngrams(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that most documents repeat, sorted, and the logarithm of how many do.

    Every document is counted.  A task passes on what at least three different sets of a batch hold;
    with T batches that misses only n-grams of fewer than about T ** (2 / 3) documents, and the
    order decides only how much is compared, never what is found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for part in slices(batch, "text"):
                for s in ngram_sets(part.column("text"), width):
                    sets[_node(s)] = s
            grams, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
            often = counts >= _LOCAL_REPEATS
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[often].view(np.int64)), pa.array(counts[often])], ["gram", "sets"]
            )

    found = docs.select("text").mapInArrow(run, "gram long, sets long").groupBy("gram").agg(F.sum("sets").alias("sets"))
    top = found.orderBy(F.desc("sets"), "gram").limit(ORDERED_NGRAMS).toArrow()
    grams = top.column("gram").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.log2(top.column("sets").to_numpy())[order].astype(np.int8)


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """gram, node, n, rank: the first n-grams of every set in the global order.

    A set's rank is the lower, the more its n-grams are repeated.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_ngrams(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, places = repeated.value
        for batch in batches:
            seen = set()
            for part in slices(batch, "text"):
                out, nodes, sizes, ranks = [], [], [], []
                for s in ngram_sets(part.column("text"), width):
                    node = _node(s)
                    if len(s) == 0 or node in seen:
                        continue
                    seen.add(node)
                    rank = 0
                    if len(grams):
                        at = np.minimum(np.searchsorted(grams, s), len(grams) - 1)
                        repeats = np.where(grams[at] == s, places[at], 0)
                        s = s[np.argsort(repeats, kind="stable")]
                        rank = -int(100 * repeats.mean())
                    out.append(s[: len(s) + (-percent * len(s) // 100) + 1])
                    nodes.append(node)
                    sizes.append(len(s))
                    ranks.append(rank)
                if out:
                    lengths = [len(s) for s in out]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate(out).view(np.int64)),
                            pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                            pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                            pa.array(np.repeat(np.array(ranks, np.int32), lengths)),
                        ],
                        ["gram", "node", "n", "rank"],
                    )

    return docs.select("text").mapInArrow(run, "gram long, node long, n int, rank int")


def _fragments(docs: DataFrame, width: int) -> DataFrame:
    """node, fragment, grams: every set cut at fixed points of the hash range."""
    cuts = np.arange(1, 1 << FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - FRAGMENT_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                nodes, fragments, values, lengths = [], [], [], []
                for s in ngram_sets(part.column("text"), width):
                    at = np.concatenate([[0], np.searchsorted(s, cuts), [len(s)]])
                    full = np.flatnonzero(np.diff(at))
                    nodes += [_node(s)] * len(full)
                    fragments.append(full)
                    lengths.append(np.diff(at)[full])
                    values.append(s)
                ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array(np.concatenate(fragments).astype(np.int32)), grams],
                    ["node", "fragment", "grams"],
                )

    return docs.select("text").mapInArrow(run, "node long, fragment int, grams array<long>")


def _links(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, n_a, b, n_b) that reach the similarity: overlaps by fragment, summed by pair."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = nodes.join(ends, "node", "left_semi")
    cut = scratch_table(_fragments(docs.join(chosen, "doc_id", "left_semi"), width), "fragments")
    left = cut.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = cut.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    # Rows that repeat a doc_id give the same fragment more than once; it counts once.
    common = F.max(F.size(F.array_intersect("grams_a", "grams_b")))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .groupBy("a", "n_a", "b", "n_b", "fragment")
        .agg(common.alias("common"))
        .groupBy("a", "n_a", "b", "n_b")
        .agg(F.sum("common").alias("overlap"))
        .where(100 * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b") - F.col("overlap")))
        .select("a", "b")
    )


def _sketches_allow(percent: int) -> Column:
    """Whether sketch_a and sketch_b differ in no more bits than the sets of a linked pair in n-grams."""
    both = F.col("n_a") + F.col("n_b")
    apart = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64))
    return apart <= both - 2 * F.ceil(percent * both / (100 + percent))


def _least_common(percent: int) -> Column:
    """How many of the exchanged n-grams a linked pair has in common at least.

    Null where their sizes alone rule out a link.  Of the side whose exchanged n-grams end first in
    the global order, only the others can add to the overlap: ``ceil(percent * n / 100) - 1``.
    """
    overlap = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    others = F.ceil(percent * F.greatest("n_a", "n_b") / 100) - 1
    near = percent * F.greatest("n_a", "n_b") <= 100 * F.least("n_a", "n_b")
    return F.when(near, F.greatest(overlap - others, F.lit(1)))


def components(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that each linked node (a, b) reaches.

    Alternates between tying a node's larger neighbours and its smaller ones to the smallest; the
    number of passes grows with the logarithm of the longest chain.
    """
    edges = scratch_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        tied = large.join(least, "u")
        small = tied.select("u", F.col("m").alias("v")).union(tied.where("v <> m").select("v", "m")).distinct()
        edges = scratch_table(small, "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id of every document (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id that links lead to, the document itself included.
    Null, empty and blank texts have no n-grams and link with nothing.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = scratch_table(_sets(docs, width), "ngram_sets")
    nodes = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    nodes = scratch_table(nodes, "nodes")
    sketch_a = nodes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"))
    sketch_b = nodes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"))

    by_gram = Window.partitionBy("gram")
    shared = (
        _prefixes(docs, width, percent)
        .withColumn("first", F.min(F.struct("rank", "node", "n")).over(by_gram))
        .withColumn("several", F.min("node").over(by_gram) != F.max("node").over(by_gram))
        .where("several")
    )
    shared = scratch_table(shared.select("gram", "node", "n", "first"), "shared_ngrams")
    with_first = (
        shared.where("node <> first.node")
        .select(F.col("first.node").alias("a"), F.col("first.n").alias("n_a"), F.col("node").alias("b"), F.col("n").alias("n_b"))
        .groupBy("a", "n_a", "b", "n_b")
        .agg(F.count("*").alias("common"))
    )
    # Half of what a link needs will do here: only n-grams that the first node leads are counted.
    with_first = with_first.where(2 * F.col("common") >= _least_common(percent)).drop("common")
    with_first = with_first.join(sketch_a, "a").join(sketch_b, "b").where(_sketches_allow(percent))
    with_first = scratch_table(with_first.select("a", "n_a", "b", "n_b"), "pairs")
    groups = components(_links(with_first, docs, nodes, width, percent))

    placed = shared.join(groups, "node", "left").select("gram", "node", "n", F.coalesce("root", "node").alias("root"))
    by_root = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    open_ = placed.join(by_root.select("gram"), "gram").distinct().join(nodes.select("node", "sketch"), "node")
    open_ = scratch_table(open_, "open_ngrams")
    a, b = (
        open_.select(
            "gram",
            F.col("node").alias(side),
            *(F.col(c).alias(f"{c}_{side}") for c in ("n", "root", "sketch")),
        )
        for side in "ab"
    )
    across = (
        a.join(b, "gram")
        .where((F.col("root_a") < F.col("root_b")) & _sketches_allow(percent))
        .groupBy("a", "n_a", "b", "n_b")
        .agg(F.count("*").alias("common"))
    )
    across = across.where(F.col("common") >= _least_common(percent)).drop("common")
    tested = with_first.select("a", "b").union(with_first.select("b", "a"))
    across = scratch_table(across.join(tested, ["a", "b"], "left_anti"), "pairs")
    more = _links(across, docs, nodes, width, percent)
    groups = components(more.union(groups.select("node", "root")))

    placed = sets.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    smallest = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    alone = F.col("n_shingles") == 0
    return placed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")
    )
