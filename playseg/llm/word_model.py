"""Interpolated modified Kneser-Ney model over three words, and log-probabilities of texts.

Word triples meet in shards by their middle word, about ``SHARD_TRIPLES`` triples each.  Triples around
a very common word are spread over all shards by their last two words.  So one shard holds all triples
of a pair and what came before it.  No triple is left out, not even those seen once.

Texts are scored where the triples are: the triples of the texts go to the same shards, which look them
up among their own and add up log-probabilities by text.  The exchanged triples of the training texts
are kept for that and never written as a table, so work and disk grow with the texts alone.

Words travel as numbers, the most frequent ones smallest, which compress to a byte or two.

What all tasks need is written to the session's shared folder as files of sorted arrays: the words'
numbers and values, and what may follow a pair that ends in a very common word.  All workers of an
executor map the same pages into memory.  Files in a mounted folder are mapped where they are.  From
other stores Spark first copies them to the disk of every executor, and of the driver too.
"""

from __future__ import annotations

import mmap
import os
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkFiles, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playseg.llm.words import hashed_words, mix, slices
from playseg.session import scratch_table, shared_folder

SHARD_TRIPLES = 1_500_000
#: Characters of texts whose triples travel together.
_TOGETHER = 8 << 20
_END = np.uint64(0x13198A2E03707344)
#: Numbers of the mark before a text and of all words that the model doesn't know; known words follow.
_START, _UNKNOWN, _FIRST = range(3)
#: Kinds of records: words' numbers and uses, their values, and what may follow a pair; pairs and triples have only sums.
_NUMBERS, _WORDS, _PAIRS, _TRIPLES, _CONTEXTS = range(5)
_STORED = {
    _NUMBERS: (np.uint64, np.int64, np.int64),
    _WORDS: (np.uint64, np.float32, np.float32, np.float32),
    _CONTEXTS: (np.uint64, np.float32, np.float32),
}
_HEADS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64())])


@dataclass(frozen=True)
class WordModel:
    """The training triples by shard, the model's files and its totals.

    Files go by path if mounted, else by the name of Spark's copies.
    """

    triples: RDD | None
    files: tuple[str, ...]
    common: np.ndarray
    shards: int
    word_shards: int
    tokens: int
    vocabulary: int
    pair_discounts: tuple[float, float, float]
    triple_discounts: tuple[float, float, float]
    unseen: float


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, the place there of each token, the words' counts, and where each text begins.

    Every text ends with an end token.
    """
    hashes, bounds = hashed_words(texts)
    words, places, counts = np.unique(np.insert(hashes, bounds[1:], _END), return_inverse=True, return_counts=True)
    return words, places, counts, bounds + np.arange(len(bounds))


def _triples(third: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two words before each token, and the token; before a text's first word stand two start marks."""
    found = [third]
    for _ in range(2):
        before = np.roll(found[0], 1)
        before[bounds[:-1]] = _START
        found.insert(0, before)
    return tuple(found)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first.astype(np.uint64) + np.uint64(1)) + second.astype(np.uint64))


def _shard(second: np.ndarray, pair: np.ndarray, common: np.ndarray, shards: int) -> np.ndarray:
    """Shard of a pair's count and of the triples that end in it; ``second`` is the pair's first word."""
    return np.where(np.isin(second, common), pair, second.astype(np.uint64)) % np.uint64(shards)


def _context_shard(second: np.ndarray, pair: np.ndarray, common: np.ndarray, shards: int) -> np.ndarray:
    """Shard of what may follow a pair; ``second`` is the pair's last word.

    Around common words a pair's followers lie in many shards, and are added up in shards of their own.
    """
    at, n = np.isin(second, common), np.uint64(shards)
    return np.where(at, pair % n + n, second.astype(np.uint64) % n)


def _word_counts(docs: DataFrame) -> DataFrame:
    """word, n: how often each word stands in the texts, with the end token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, _, counts, _ = _tokens(part.column("text"))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return scratch_table(counts, "word_counts")


def _numbered(counts: DataFrame, word_shards: int) -> tuple[tuple[str, ...], np.ndarray]:
    """Files of all words' numbers and uses, and the numbers of common words.

    A word's number comes from its rank by frequency in its shard.  Common words would fill a good part
    of a shard of triples as a middle word.
    """
    counts = counts.withColumn("shard", F.expr(f"cast(pmod(word & {(1 << 62) - 1}, {word_shards}) as int)"))

    def pack(table: pa.Table) -> pa.Table:
        keys, n = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
        shard = table.column("shard")[0].as_py()
        rank = np.empty(len(n), np.int64)
        rank[np.lexsort((keys, -n))] = np.arange(len(n))
        order = np.argsort(keys)
        record = _record(_NUMBERS, shard, keys[order], (_FIRST + rank * word_shards + shard)[order], n[order])
        return pa.table({"record": pa.array([record], pa.binary())})

    often = F.col("n") >= SHARD_TRIPLES // 4
    full = counts.where(often).groupBy("shard").count().collect()
    common = [_FIRST + rank * word_shards + shard for shard, n in full for rank in range(n)]
    if counts.where(often & (F.col("word") == int(_END.astype(np.int64)))).count():
        common.append(_START)
    return _files(counts.groupBy("shard").applyInArrow(pack, "record binary")), np.array(common, np.int64)


def _files(records: DataFrame) -> tuple[str, ...]:
    """Write the records; the files' paths if mounted, else the names of Spark's copies."""
    spark = records.sparkSession
    path = f"{shared_folder(spark)}/word_model-{uuid.uuid4().hex}"
    records.select(F.col("record").cast("string").alias("value")).write.text(path)
    names = []
    for file in spark.read.text(path).inputFiles():
        url = urlsplit(file)
        if url.scheme == "file":
            names.append(unquote(url.path))
        else:
            spark.sparkContext.addFile(file)
            names.append(os.path.basename(file))
    return tuple(names)


def _packed(*arrays: np.ndarray) -> bytes:
    """The arrays, compressed by byte planes, as most words' numbers have a zero upper half."""
    planes = [(x.dtype.str, np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes()) for x in arrays]
    data = pickle.dumps(planes)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> list[np.ndarray]:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    found = []
    for kind, planes in pickle.loads(data):
        size = np.dtype(kind).itemsize
        found.append(np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).reshape(-1).view(kind))
    return found


def _by_shard(triples: tuple[np.ndarray, ...], common: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard and the places of its triples."""
    _, second, third = triples
    shard = _shard(second, _pair(second, third), common, shards).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    full, begins = np.unique(shard[order], return_index=True)
    for s, low, high in zip(full.tolist(), begins, [*begins[1:], len(order)]):
        yield s, order[low:high]


def _numbers(mapped: dict, words: np.ndarray, word_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' numbers and uses."""
    number, uses = _look_up(mapped, _NUMBERS, words, (words & np.uint64((1 << 62) - 1)) % np.uint64(word_shards), 2)
    return np.where(uses > 0, number, _UNKNOWN).astype(np.int32), uses


def _exchanged(docs: DataFrame, run: Callable, partitions: int) -> RDD:
    """What ``run`` makes of each few megabytes of documents, exchanged by shard: pairs of a shard and (batch, heads, block).

    ``run`` gets a number for the batch and its columns.  It works in the Python process that also deals
    the blocks out, so a task needs the memory of one.
    """

    def parts(rows: Iterator[Row]) -> Iterator[tuple]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for row in rows:
            held.append(row)
            size += len(row.text or "")
            if size >= _TOGETHER:
                yield from run(number, *zip(*held))
                number, held, size = number + 1, [], 0
        if held:
            yield from run(number, *zip(*held))

    return docs.rdd.mapPartitions(parts).partitionBy(partitions)


def _count_triples(docs: DataFrame, files: tuple[str, ...], word_shards: int, common: np.ndarray, shards: int) -> RDD:
    """The different triples of each batch of documents and their counts, dealt to shards."""

    def run(_: int, texts: tuple[str | None, ...]) -> Iterator[tuple]:
        words, places, _, bounds = _tokens(pa.array(texts, pa.large_string()))
        triples = _triples(_numbers(_mapped(files), words, word_shards)[0][places], bounds)
        for shard, at in _by_shard(triples, common, shards):
            first, second, third = (x[at] for x in triples)
            _, at, counts = np.unique(_pair(first, _pair(second, third)), return_index=True, return_counts=True)
            order = np.argsort(second[at].astype(np.int64) << 32 | third[at])
            at, counts = at[order], counts[order].astype(np.int32)
            yield shard, (None, None, _packed(first[at], second[at], third[at], counts))

    return _exchanged(docs.select("text"), run, shards)


def _distinct(blocks: Iterable[bytes]) -> tuple[np.ndarray, ...]:
    """Key, first, second and third word, and count, of each triple in the blocks, in order of the keys."""
    found = [_unpacked(block) for block in blocks]
    if not found:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int32) for _ in range(3)), np.zeros(0, np.int64)
    first, second, third, counts = (np.concatenate(x) for x in zip(*found))
    key = _pair(first, _pair(second, third))
    at, counts = _sums(key, counts.astype(np.int64))
    return key[at], first[at], second[at], third[at], counts


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Place of each distinct key, in order of the keys, and the sums of its values."""
    order = np.argsort(keys)
    ordered = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return order[begins], *(np.add.reduceat(v[order], begins) for v in values)


def _seen(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which counts are 1, 2 and more."""
    return tuple(x.astype(np.int64) for x in (counts == 1, counts == 2, counts > 2))


def _histogram(counts: np.ndarray) -> dict[str, int]:
    """How many counts are 1, 2, 3 and 4, under the names of the columns that carry them."""
    return {name: int((counts == k).sum()) for k, name in enumerate(("n", "once", "twice", "more"), 1)}


_SUMS = ("n", "once", "twice", "more", "types")


def _rows(kind: int, shard: np.ndarray, word: np.ndarray | None = None, records: list[bytes] | None = None, **sums: np.ndarray) -> pa.RecordBatch:
    n = len(shard)
    return pa.RecordBatch.from_pydict(
        {
            "kind": pa.array(np.full(n, kind, np.int32)),
            "shard": pa.array(shard.astype(np.int32)),
            "word": pa.nulls(n, pa.int64()) if word is None else pa.array(word.astype(np.int64)),
            **{c: pa.array(np.broadcast_to(sums.get(c, 0), n).astype(np.int64)) for c in _SUMS},
            "record": pa.nulls(n, pa.binary()) if records is None else pa.array(records, pa.binary()),
        }
    )


def _followers(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair in order, its last word, how often it was followed, and how many followers came once, twice and more."""
    context = _pair(first, second)
    where, *sums = _sums(context, counts, *_seen(counts))
    return context[where], second[where], *sums


def _merge_shard(blocks: Iterable[bytes], common: np.ndarray, shards: int) -> list[pa.RecordBatch]:
    """A shard's sums for each word, and its part of what may follow pairs that end in a common word.

    The rows of triples and pairs say how many of them were counted once, twice, three and four times.
    A pair's count is the number of different words before it; at a text's start, where there is none,
    it is the number of texts.
    """
    _, first, second, third, counts = _distinct(blocks)
    if not len(counts):
        return []
    inner, here = second != _START, np.zeros(1, np.int64)
    out = [_rows(_TRIPLES, here, **_histogram(counts[inner]))]

    spread = inner & np.isin(second, common)
    if spread.any():
        context, last, *sums = _followers(first[spread], second[spread], counts[spread])
        place = _context_shard(last, context, common, shards)
        order = np.argsort(place, kind="stable")
        full, begins = np.unique(place[order], return_index=True)
        packed = []
        for low, high in zip(begins, [*begins[1:], len(order)]):
            mine = order[low:high]
            packed.append(b"".join([context[mine].tobytes(), *(x[mine].astype(np.int32).tobytes() for x in sums)]))
        out.append(_rows(_CONTEXTS, full, records=packed))

    pair = _pair(second, third)
    where, before = _sums(pair, np.where(inner, 1, counts))
    out.append(_rows(_PAIRS, here, **_histogram(before)))

    where_first, *sums = _sums(second[where], before, *_seen(before))
    nexts, types = np.unique(third[where], return_counts=True)
    words = second[where][where_first]
    out.append(_rows(_WORDS, np.zeros(len(words)), words, **dict(zip(("n", "once", "twice", "more"), sums))))
    out.append(_rows(_WORDS, np.zeros(len(nexts)), nexts, types=types))
    return out


def _pack_followers(table: pa.Table, discounts: tuple[float, float, float]) -> pa.Table:
    """One shard's record of how often each pair was followed, and of the share left for unseen followers."""
    keys, sums = [], []
    for packed in table.column("record"):
        data = np.frombuffer(packed.as_buffer(), np.uint8)
        n = len(data) // 24
        keys.append(data[: 8 * n].view(np.uint64))
        sums.append(data[8 * n :].view(np.int32).reshape(4, n))
    keys, sums = np.concatenate(keys), np.concatenate(sums, axis=1).astype(np.int64)
    at, total, *seen = _sums(keys, *sums)
    left = sum(d * x for d, x in zip(discounts, seen)) / total
    record = _record(_CONTEXTS, table.column("shard")[0].as_py(), keys[at], total.astype(np.float32), left.astype(np.float32))
    return pa.table({"record": pa.array([record], pa.binary())})


def _record(kind: int, shard: int, keys: np.ndarray, *values: np.ndarray) -> bytes:
    """A sorted array and its values, as a line of a file; with its line feed a multiple of 8 bytes."""
    body = b"".join([keys.tobytes(), *(v.tobytes() for v in values)])
    size = 32 + len(body) + 1
    head = np.array([kind, shard, len(keys), size + -size % 8], np.int64).tobytes()
    return head + body + bytes(-size % 8)


def _discounts(seen: list[int]) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = seen
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [k - (k + 1) * y * b / a if a and b else k / 2 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return tuple(min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1))


def _unserialized(spark: SparkSession, rows: RDD, kinds: pa.Schema, schema: str) -> DataFrame:
    """The table of Arrow batches that stand in an RDD as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                yield pa.ipc.read_record_batch(data.as_buffer(), kinds)

    return spark.createDataFrame(rows, "data binary").mapInArrow(run, schema)


def train(docs: DataFrame) -> WordModel:
    """Learn from the ``text`` of all rows; null counts as an empty text, which is one end token."""
    spark: SparkSession = docs.sparkSession
    counts = _word_counts(docs)
    tokens, vocabulary = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    shards, word_shards = (max(1, -(-n // SHARD_TRIPLES)) for n in (tokens, vocabulary))
    numbers, common = _numbered(counts, word_shards)
    schema = f"kind int, shard int, word long, {', '.join(f'{c} long' for c in _SUMS)}, record binary"
    triples = _count_triples(docs, numbers, word_shards, common, shards)
    merged = triples.mapPartitions(
        lambda rows: ((b.serialize().to_pybytes(),) for b in _merge_shard((block for _, (_, _, block) in rows), common, shards))
    )
    kinds = pa.schema([("kind", pa.int32()), ("shard", pa.int32()), ("word", pa.int64()), *((c, pa.int64()) for c in _SUMS), ("record", pa.binary())])
    merged = scratch_table(_unserialized(spark, merged, kinds, schema), "shard_sums")

    seen = merged.where(F.col("kind").isin(_PAIRS, _TRIPLES)).groupBy("kind").agg(*(F.sum(c) for c in ("n", "once", "twice", "more")))
    seen = {kind: _discounts(counts) for kind, *counts in seen.collect()}
    of_pairs, of_triples = (seen.get(kind, _discounts([0] * 4)) for kind in (_PAIRS, _TRIPLES))
    one, two, three = of_pairs
    words = merged.where(F.col("kind") == _WORDS).groupBy("word").agg(*(F.sum(c).alias(c) for c in _SUMS))
    words = scratch_table(words, "word_sums")
    types, *seen = (x or 0 for x in words.agg(F.sum("types"), *(F.count_if(F.col("types") == k) for k in (1, 2, 3, 4))).first())
    d = _discounts(seen)
    cut = F.when(F.col("types") == 0, 0.0).when(F.col("types") == 1, d[0]).when(F.col("types") == 2, d[1]).otherwise(d[2])
    left = (words.agg(F.sum(cut)).first()[0] or 0.0) / max(types, 1) if types else 1.0
    unseen = left / (vocabulary + 1)

    values = words.select(
        "word",
        F.col("n").cast("float").alias("n"),
        ((F.col("types") - cut) / max(types, 1) + unseen).cast("float").alias("p"),
        F.try_divide(one * F.col("once") + two * F.col("twice") + three * F.col("more"), F.col("n")).cast("float").alias("backoff"),
        (F.col("word") % word_shards).cast("int").alias("shard"),
    )

    def pack(table: pa.Table) -> pa.Table:
        keys = table.column("word").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        columns = [table.column(c).to_numpy()[order] for c in ("n", "p", "backoff")]
        return pa.table({"record": pa.array([_record(_WORDS, table.column("shard")[0].as_py(), keys[order], *columns)], pa.binary())})

    followers = merged.where(F.col("kind") == _CONTEXTS).select("shard", "record")
    records = values.groupBy("shard").applyInArrow(pack, "record binary").union(
        followers.groupBy("shard").applyInArrow(lambda t: _pack_followers(t, of_triples), "record binary")
    )
    return WordModel(triples, numbers + _files(records), common, shards, word_shards, tokens, vocabulary, of_pairs, of_triples, unseen)


_open: dict[tuple[str, ...], dict] = {}


def _mapped(files: tuple[str, ...]) -> dict[tuple[int, int], list[np.ndarray]]:
    """The sorted arrays of all shards, mapped from the model's files."""
    if files not in _open:
        _open.clear()
        found = {}
        for name in files:
            path = name if os.path.isabs(name) else SparkFiles.get(name)
            if not os.path.getsize(path):
                continue
            with open(path, "rb") as file:
                data, at = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.uint8), 0
            while at < len(data):
                kind, shard, n, size = data[at : at + 32].view(np.int64).tolist()
                arrays, low = [], at + 32
                for dtype in _STORED[kind]:
                    high = low + n * np.dtype(dtype).itemsize
                    arrays.append(data[low:high].view(dtype))
                    low = high
                found[kind, shard] = arrays
                at += size
        _open[files] = found
    return _open[files]


def _find(keys: np.ndarray, stored: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The values of each key in a sorted array, 0 where it is missing."""
    if not len(stored):
        return [np.zeros(len(keys)) for _ in values]
    place = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
    hit = stored[place] == keys
    return [np.where(hit, v[place], 0.0) for v in values]


def _look_up(mapped: dict, kind: int, keys: np.ndarray, shard: np.ndarray, columns: int) -> list[np.ndarray]:
    """The values of each key in the model's files, 0 where there is none."""
    out = [np.zeros(len(keys)) for _ in range(columns)]
    order = np.argsort(shard, kind="stable")
    full, begins = np.unique(shard[order], return_index=True)
    for s, low, high in zip(full.tolist(), begins, [*begins[1:], len(order)]):
        if (kind, int(s)) in mapped:
            at = order[low:high]
            for column, v in zip(out, _find(keys[at], *mapped[kind, int(s)])):
                column[at] = v
    return out


def _chances(model: WordModel, blocks: Iterable[bytes]) -> Callable[[bytes], np.ndarray]:
    """A function that adds up log-probabilities by text, for blocks of tokens that go to the shard of ``blocks``."""
    key, first, second, third, counts = _distinct(blocks)
    inner = second != _START
    where, before = _sums(_pair(second, third), np.where(inner, 1, counts)) if len(key) else (np.zeros(0, int), counts)
    pairs = _pair(second[where], third[where]), before
    own = inner & ~np.isin(second, model.common)
    contexts = np.zeros(0, np.uint64), counts[:0], counts[:0]
    if own.any():
        context, _, total, *seen = _followers(first[own], second[own], counts[own])
        contexts = context, total, sum(d * x for d, x in zip(model.triple_discounts, seen)) / total
    triples = key[inner], counts[inner]
    del first, second, third, where, own

    def share(keys: np.ndarray, stored: tuple[np.ndarray, ...], discounts: tuple[float, ...], total: np.ndarray) -> np.ndarray:
        (count,) = _find(keys, *stored)
        return (count - np.array([0.0, *discounts])[np.minimum(count, 3).astype(int)]) / np.maximum(total, 1)

    def run(block: bytes) -> np.ndarray:
        mapped = _mapped(model.files)
        first, second, third, sizes = _unpacked(block)
        words, places = np.unique(np.concatenate([second, third]), return_inverse=True)
        n, p, backoff = _look_up(mapped, _WORDS, words, words % model.word_shards, 3)
        before, token = places[: len(second)], places[len(second) :]
        n, backoff, p = n[before], backoff[before], np.where(p > 0, p, model.unseen)[token]
        ending, context = _pair(second, third), _pair(first, second)
        seen = share(ending, pairs, model.pair_discounts, n)
        chance = np.where(n > 0, seen + backoff * p, p)

        total, left = _find(context, *contexts)
        spread = np.flatnonzero(np.isin(second, model.common))
        place = _context_shard(second[spread], context[spread], model.common, model.shards)
        total[spread], left[spread] = _look_up(mapped, _CONTEXTS, context[spread], place, 2)
        seen = share(_pair(first, ending), triples, model.triple_discounts, total)
        chance = np.where(total > 0, seen + left * chance, chance)
        return np.bincount(np.repeat(np.arange(len(sizes)), sizes), np.log10(chance), len(sizes))

    return run


def score(docs: DataFrame, model: WordModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score, score of every document (``doc_id``, ``text``).

    ``score`` is the log10 probability of the text's words and of its end.  ``n_known`` counts the
    tokens that the training texts hold, and ``base_score`` is the log10 probability by single
    words with one added to every count.  Null counts as an empty text; other columns are ignored.
    """
    values = replace(model, triples=None)

    def deal(number: int, ids: tuple[int, ...], texts: tuple[str | None, ...]) -> Iterator[tuple]:
        words, places, _, bounds = _tokens(pa.array(texts, pa.large_string()))
        sizes = np.diff(bounds)
        numbers, c = _numbers(_mapped(values.files), words, values.word_shards)
        base = np.log10((c + 1) / (values.tokens + values.vocabulary + 1))
        sums = [np.add.reduceat(x[places], bounds[:-1]) for x in ((c > 0).astype(np.int64), base)]
        heads = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes), *map(pa.array, sums)], schema=_HEADS)
        yield number % values.shards, (number, heads.serialize().to_pybytes(), None)
        triples, text = _triples(numbers[places], bounds), np.repeat(np.arange(len(ids)), sizes)
        for shard, at in _by_shard(triples, values.common, values.shards):
            tokens = np.bincount(text[at], minlength=len(ids)).astype(np.int32)
            yield shard, (number, None, _packed(*(x[at] for x in triples), tokens))

    def add_up(rows: Iterator[tuple]) -> Iterator[tuple]:
        """The shard's own triples come first, then those of the texts to score."""
        known, chances = [], None
        for _, (batch, heads, block) in rows:
            if batch is None:
                if chances:
                    raise RuntimeError("training triples came after the texts to score")
                known.append(block)
            elif heads is not None:
                yield batch, heads, None
            else:
                chances = chances or _chances(values, known)
                yield batch, None, _packed(chances(block).astype(np.float32))

    def together(table: pa.Table) -> pa.Table:
        """The texts of a batch with the sums of all shards."""
        heads = next(x for x in table.column("heads") if x.is_valid)
        heads = pa.Table.from_batches([pa.ipc.read_record_batch(heads.as_buffer(), _HEADS)])
        total = np.zeros(heads.num_rows)
        for sums in table.column("sums"):
            if sums.is_valid:
                total += _unpacked(sums.as_py())[0]
        return heads.append_column("score", pa.array(total))

    asked = _exchanged(docs.select("doc_id", "text"), deal, model.triples.getNumPartitions())
    sums = docs.sparkSession.createDataFrame(model.triples.union(asked).mapPartitions(add_up), "batch long, heads binary, sums binary")
    return sums.groupBy("batch").applyInArrow(together, "doc_id long, n_tokens long, n_known long, base_score double, score double")
