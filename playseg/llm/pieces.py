"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

One pass over a text with an Aho-Corasick automaton of all pieces finds, for every position, the
pieces that end there, longest first along the output links; each relaxes the best score of its end
from that of its start.  The result is the segmentation with the highest total score.  Characters
without a piece become byte pieces, so that decoding gives back the text exactly.

The scores are those of the model.  A merge-ranked (BPE) vocabulary has ranks in their place; its
pieces get the log-probabilities of Zipf's law for their ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from playseg.llm.words import EXACT, hash_spans, slices, text_bytes

MARK = "▁"
_UNKNOWN_COST = 10.0
_LONG = 64
#: Bytes of text that are encoded at a time; encoding takes some 30 times as much memory.
_SLICE = 1 << 20
#: Stretches whose ids a worker remembers, about 40 bytes each.
_REMEMBERED = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, their scores (None: never chosen), the ids of the 256 byte pieces, and the prefix."""

    pieces: tuple[str, ...]
    scores: tuple[float | None, ...]
    byte_ids: tuple[int, ...]
    prefix: bool


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file, which needs byte pieces and texts taken as they are."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    ranked = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
    spec = model.normalizer_spec
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces:
        raise ValueError(f"{path}: the model changes texts before it encodes them, so decoding can't restore them")
    byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    if len(byte_ids) != 256:
        raise ValueError(f"{path}: the model has no byte pieces for characters that it doesn't know")
    scores = tuple(
        None if p.type not in (kinds.NORMAL, kinds.USER_DEFINED) else float(-np.log(2.0 - p.score)) if ranked else p.score
        for p in model.pieces
    )
    return Vocabulary(
        tuple(p.piece for p in model.pieces), scores, tuple(byte_ids[b] for b in range(256)), spec.add_dummy_prefix
    )


class Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        known = [(p, i, s) for i, (p, s) in enumerate(zip(vocabulary.pieces, vocabulary.scores)) if s is not None]
        self.known, self.covered, self.automaton = [(p, i) for p, i, _ in known], frozenset(), None
        self.length, self.gain = np.zeros(len(vocabulary.pieces), np.int64), np.zeros(len(vocabulary.pieces))
        for piece, i, score in known:
            self.length[i], self.gain[i] = len(piece), score
        self.single = {p for p, _, _ in known if len(p) == 1}
        self._forget()
        self.plain = self.single - {MARK} | {" "} if MARK in self.single else frozenset()
        self.unknown = min(score for _, _, score in known) - _UNKNOWN_COST
        # Where no piece reaches over a space or a line's end, the stretches between can be encoded alone.
        self.apart = all(MARK not in p.lstrip(MARK) and (len(p) == 1 or "\n" not in p) for p, _, _ in known)
        byte_of = {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.bytes_of = [byte_of.get(i, p.replace(MARK, " ").encode()) for i, p in enumerate(vocabulary.pieces)]

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        """End and id of every piece in the text, in the order of the ends.

        The automaton holds the pieces that can be made of the characters seen so far: the node that
        most steps fall back to is searched in sequence, and would have an edge for every character.
        """
        if not self.covered.issuperset(text):
            self.covered = self.covered.union(text)
            self.automaton = ahocorasick.Automaton()
            for piece, i in self.known:
                if self.covered.issuperset(piece):
                    self.automaton.add_word(piece, i)
            self.automaton.make_automaton()
        return self.automaton.iter(text) if len(self.automaton) else iter(())

    def best(self, text: str) -> tuple[int, ...]:
        """Ids of the best segmentation of a stretch whose spaces are marks."""
        # The score before the first character stands at the end of the list, where index -1 finds it.
        score = [-math.inf] * len(text) + [0.0]
        came: list = [None] * len(text)
        new = [] if self.single.issuperset(text) else [i for i, c in enumerate(text) if c not in self.single]
        at = 0
        for end, piece in self.matches(text):
            length, gain = int(self.length[piece]), float(self.gain[piece])
            while at < len(new) and new[at] < end:
                self._as_bytes(score, came, new[at])
                at += 1
            total = score[end - length] + gain
            if total > score[end]:
                score[end] = total
                came[end] = length, piece
        for i in new[at:]:
            self._as_bytes(score, came, i)
        ids, at = [], len(text) - 1
        while at >= 0:
            if came[at] is None:
                ids += [self.vocabulary.byte_ids[b] for b in reversed(text[at].encode())]
                at -= 1
            else:
                length, piece = came[at]
                ids.append(piece)
                at -= length
        ids.reverse()
        return tuple(ids)

    def _as_bytes(self, score: list[float], came: list, at: int) -> None:
        """Let a character that is no piece by itself stand as its bytes, where no longer piece is better."""
        if score[at - 1] + self.unknown > score[at]:
            score[at], came[at] = score[at - 1] + self.unknown, None

    def stretch(self, text: str) -> tuple[int, ...]:
        """Ids of a stretch with its spaces; a mark that the text itself holds stands as its bytes."""
        mark = tuple(self.vocabulary.byte_ids[b] for b in MARK.encode())
        first, *others = (self.best(part.replace(" ", MARK)) for part in text.split(MARK))
        return sum((mark + ids for ids in others), first)

    def best_of_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``best`` for many short stretches of known characters: their ids, and how many each has.

        The automaton runs over all of them in one go.  The relaxations that end at the first
        character of any stretch come first, then those at the second, and so on.
        """
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        joined = "\0".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        before = np.cumsum(sizes + 1) - sizes - 1
        inner = np.arange(len(joined) + 1) - np.repeat(before, sizes + 1)
        matches = np.fromiter(chain.from_iterable(self.matches(joined)), np.int64).reshape(-1, 2)
        depth = inner[matches[:, 0]].astype(np.uint8)
        order = np.argsort(depth, kind="stable")
        ends, pieces = matches[order].T
        starts, gain = ends + 1 - self.length[pieces], self.gain[pieces]
        # The score of a position is that of all characters before it.
        score, came = np.zeros(len(joined) + 1), np.zeros(len(joined) + 1, np.int64)
        levels = np.concatenate([[0], np.cumsum(np.bincount(depth))])
        for low, high in zip(levels[:-1].tolist(), levels[1:].tolist()):
            end, total = ends[low:high], score[starts[low:high]] + gain[low:high]
            new = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
            most = np.maximum.reduceat(total, new)
            best = np.flatnonzero(total == np.repeat(most, np.diff(np.append(new, high - low))))[::-1]
            came[end[best] + 1] = pieces[low:high][best]
            # A stretch's first position is the separator's last, so its score stays 0.
            score[end[new] + 1] = most
        word, at, steps = np.arange(len(words)), before + sizes, []
        while len(word):
            piece = came[at]
            steps.append((word, piece))
            at = at - self.length[piece]
            more = at > before[word]
            word, at = word[more], at[more]
        counts = np.bincount(np.concatenate([w for w, _ in steps]), minlength=len(words))
        place, ids = np.cumsum(counts), np.zeros(counts.sum(), np.int32)
        for k, (word, piece) in enumerate(steps, 1):
            ids[place[word] - k] = piece
        return ids, counts

    def _forget(self) -> None:
        """Stretches encoded before: their hashes in order, and where their ids stand in ``flat``."""
        self.seen = np.zeros(0, np.uint64)
        self.source, self.count, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, stretches: list[str]) -> None:
        plain = np.array([len(x) < _LONG and self.plain.issuperset(x) for x in stretches], bool)
        others = [self.stretch(x) for x, p in zip(stretches, plain) if not p]
        flat, short = self.best_of_each([x.replace(" ", MARK) for x, p in zip(stretches, plain) if p])
        count = np.concatenate([short, np.array([len(x) for x in others], np.int64)])
        source = len(self.flat) + np.cumsum(count) - count
        self.flat = np.concatenate([self.flat, flat, np.fromiter(chain.from_iterable(others), np.int32)])
        seen = np.concatenate([self.seen, keys[plain], keys[~plain]])
        order = np.argsort(seen)
        self.seen = seen[order]
        self.source, self.count = (np.concatenate(x)[order] for x in ((self.source, source), (self.count, count)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and where each text's begin.  Every different stretch is encoded once."""
        if self.vocabulary.prefix:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        begins = np.zeros(len(data), bool)
        if self.apart:
            space, line = data == ord(" "), data == ord("\n")
            begins[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys, at, number = np.unique(hash_spans(data, starts, ends, EXACT), return_index=True, return_inverse=True)
        if len(self.seen) > _REMEMBERED:
            self._forget()
        new = ~np.isin(keys, self.seen, assume_unique=True)
        raw = data.tobytes()
        self._learn(keys[new], [raw[low:high].decode() for low, high in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
        place = np.searchsorted(self.seen, keys)[number]
        source, lengths, flat = self.source[place], self.count[place], self.flat
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.arange(upto[-1]) + np.repeat(source - upto[:-1], lengths)]
        return ids, upto[np.searchsorted(starts, offsets)]

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.vocabulary.prefix else text


_encoders: dict[int, Encoder] = {}


def _encoder(key: int, vocabulary: Vocabulary) -> Encoder:
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with piece_ids, n_pieces and lossless: whether decoding the ids gives back the text.

    A null text has null in all three, an empty one no pieces.  Columns of ``docs`` with these names
    are replaced, the others are kept as they are.
    """
    own = {"piece_ids": T.ArrayType(T.IntegerType()), "n_pieces": T.IntegerType(), "lossless": T.BooleanType()}
    docs = docs.drop(*own)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = hash(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, sent.value)
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                texts = part.column("text")
                ids, bounds = encoder.encode(texts)
                null = texts.is_null().to_numpy(zero_copy_only=False)
                every = ids.tolist()
                same = [
                    None if t is None else encoder.decode(every[low:high]) == t
                    for t, low, high in zip(texts.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist())
                ]
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids), mask=pa.array(null))
                columns = [lists, pa.array(np.diff(bounds).astype(np.int32), mask=null), pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *own])

    added = [T.StructField(name, kind) for name, kind in own.items()]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``rows`` with text, decoded from piece_ids; null stays null."""
    rows = rows.drop("text")
    sent = rows.sparkSession.sparkContext.broadcast(vocabulary)
    key = hash(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, sent.value)
        for batch in batches:
            texts = [None if ids is None else encoder.decode(ids) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))
