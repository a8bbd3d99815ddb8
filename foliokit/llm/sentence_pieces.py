"""SentencePiece encoding and decoding of whole columns with a given model.

A text is cut before every run of spaces, and each distinct word is segmented
once.  Substrings of all words are hashed and looked up among the sorted hashes
of the pieces; words of one length then advance together through a Viterbi
search, in which an array of maxima keeps the best piece that ends at each place.

For a unigram model a path's score is the sum of its pieces' scores.  For a
merge (BPE) model only such pieces may follow each other as the merges would
leave side by side; exactly one path is left then, the model's own.  Characters
without a piece are written as bytes, so decoding returns the exact text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from foliokit.llm.words import hash_spans, prefix_hashes, text_slices

#: Distinct words whose pieces a Python worker remembers, about 50 bytes each.
REMEMBERED = 1_000_000
#: Score of a character without a piece, below the worst piece.
UNKNOWN_PENALTY = 10.0
NEVER = np.iinfo(np.int32).max

_SPACE = 0x20
_FILTER_BITS = 22


class Vocabulary(NamedTuple):
    """Pieces of a model as arrays; those of letters are sorted by hash in `keys` and `ids`."""

    text: tuple[bytes, ...]
    byte_ids: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    score: np.ndarray
    prefix: bool
    merges: tuple[np.ndarray, ...] | None


def _bits(pairs: np.ndarray) -> np.ndarray:
    """Place of pairs of pieces in a bit filter."""
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def _merge_tables(pieces: dict[str, int], rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """How merges make the pieces: the rank of each, its two parts, and all pairs that merge."""
    left, right = np.full(len(rank), -1, np.int32), np.full(len(rank), -1, np.int32)
    pairs: dict[int, int] = {}
    for piece, i in pieces.items():
        parts = list(piece)
        while len(parts) > 1:
            found = [(rank[pieces[x]], j) for j in range(len(parts) - 1) if (x := parts[j] + parts[j + 1]) in pieces]
            if not found:
                break
            j = min(found)[1]
            if len(parts) == 2:
                left[i], right[i] = pieces[parts[0]], pieces[parts[1]]
            parts[j : j + 2] = [parts[j] + parts[j + 1]]
        for j in range(1, len(piece)):
            if (a := pieces.get(piece[:j])) is not None and (b := pieces.get(piece[j:])) is not None:
                pairs[a * len(rank) + b] = rank[i]
    keys = np.array(sorted(pairs), np.int64)
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[_bits(keys)] = True
    made = np.where(left >= 0, rank, -1).astype(np.int32)
    return made, left, right, maybe, keys, np.array([pairs[k] for k in keys.tolist()], np.int32)


def read_vocabulary(model: bytes) -> Vocabulary:
    """Read a .model file's content.  It must leave texts as they are and have byte pieces."""
    proto = model_format.ModelProto.FromString(model)
    rules, kind = proto.normalizer_spec, model_format.ModelProto.SentencePiece
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("the model changes texts before it encodes them, so they could not be restored")
    bytes_at = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
    if len(bytes_at) != 256:
        raise ValueError("the model has no pieces for single bytes")
    pieces = {p.piece.replace("▁", " "): i for i, p in enumerate(proto.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
    if any(" " in p.lstrip(" ") for p in pieces):
        raise ValueError("a piece of the model spans several words")
    text = [b""] * len(proto.pieces)
    for piece, i in pieces.items():
        text[i] = piece.encode()
    for byte, i in bytes_at.items():
        text[i] = bytes([byte])
    ids = np.array(list(pieces.values()), np.int32)
    lengths = np.array([len(text[i]) for i in ids])
    first = np.concatenate([[0], np.cumsum(lengths)])
    keys = hash_spans(prefix_hashes(np.frombuffer(b"".join(text[i] for i in ids), np.uint8)), first[:-1], first[1:])
    order = np.argsort(keys)
    score = np.array([p.score for p in proto.pieces])
    merges = None
    if proto.trainer_spec.model_type == model_format.TrainerSpec.BPE:
        rank = np.empty(len(score), np.int64)
        rank[np.argsort(-score, kind="stable")] = np.arange(len(score))
        merges = _merge_tables(pieces, rank)
    return Vocabulary(tuple(text), np.array([bytes_at[b] for b in range(256)], np.int32), keys[order], ids[order],
                      np.unique(lengths), np.append(score, score[ids].min() - UNKNOWN_PENALTY), rules.add_dummy_prefix, merges)


def _side_by_side(a: np.ndarray, b: np.ndarray, merges: tuple[np.ndarray, ...]) -> np.ndarray:
    """Whether merges leave piece b right after piece a.

    Both are taken apart again, the younger part first.  If the parts that ever
    touched would have merged before either was used up, the pieces cannot stand.
    """
    made, left, right, maybe, keys, ranks = merges
    good = np.ones(len(a), bool)
    at = np.flatnonzero((a >= 0) & (b >= 0))
    a, b = a[at].astype(np.int64), b[at].astype(np.int64)
    end_a, end_b = np.full(len(at), NEVER), np.full(len(at), NEVER)
    while len(at):
        pair = a * len(made) + b
        rank = np.full(len(pair), NEVER)
        some = np.flatnonzero(maybe[_bits(pair)])
        i = np.minimum(np.searchsorted(keys, pair[some]), len(keys) - 1)
        rank[some] = np.where(keys[i] == pair[some], ranks[i], NEVER)
        bad = (rank < end_a) & (rank <= end_b)
        good[at[bad]] = False
        young_a = made[a] > made[b]
        end_a, end_b = np.where(young_a, made[a], end_a), np.where(young_a, end_b, made[b])
        on = ~bad & ((made[a] >= 0) | (made[b] >= 0))
        a, b = np.where(young_a, right[a], a), np.where(young_a, b, left[b])
        at, a, b, end_a, end_b = at[on], a[on], b[on], end_a[on], end_b[on]
    return good


def _matches(data: np.ndarray, end: np.ndarray, v: Vocabulary, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and piece of all pieces in the words; -1 for single characters without one.

    `end` holds the end of the word at each byte; `known` is a bit filter of the keys.
    """
    sums = prefix_hashes(data)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    char_end = np.append(starts[1:], len(data))
    found = []
    single = np.zeros(len(data), bool)
    for n in v.lengths.tolist():
        starts_n = starts[starts + n <= end[starts]]
        if not len(starts_n):
            break
        keys = hash_spans(sums, starts_n, starts_n + n)
        maybe = known[keys >> np.uint64(64 - _FILTER_BITS)]
        starts_n, keys = starts_n[maybe], keys[maybe]
        i = np.minimum(np.searchsorted(v.keys, keys), len(v.keys) - 1)
        hit = v.keys[i] == keys
        starts_n, i = starts_n[hit], i[hit]
        found.append((starts_n, starts_n + n, v.ids[i]))
    width = np.zeros(len(data), np.int64)
    width[starts] = char_end - starts
    for s, e, _ in found:
        one = e - s == width[s]
        single[s[one]] = True
    rest = ~single[starts]
    found.append((starts[rest], char_end[rest], np.full(rest.sum(), -1, np.int32)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _segment(data: np.ndarray, first: np.ndarray, v: Vocabulary, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pieces of all words, and where each word's begin; word i is data[first[i]:first[i + 1]]."""
    s, e, piece = _matches(data, np.repeat(first[1:], np.diff(first)), v, known)
    # A place that no piece spans parts a word: both sides are searched on their own.
    open_ = np.zeros(len(data) + 1, np.int64)
    np.add.at(open_, s + 1, 1)
    np.add.at(open_, e, -1)
    cut = np.flatnonzero(np.cumsum(open_)[:-1] == 0)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[cut] = True
    step = e - cut[np.cumsum(is_cut)[s] - 1]
    order = np.argsort(step * (len(data) + 1) + e, kind="stable")
    s, e, piece, step = s[order], e[order], piece[order], step[order]
    best = np.full(len(data) + 1, -np.inf)
    best[cut] = 0.0
    back = np.full(len(data) + 1, -1)
    last = np.full(len(data) + 1, -1, np.int32)
    for i in np.split(np.arange(len(s)), np.flatnonzero(np.diff(step)) + 1):
        a, b, p = s[i], e[i], piece[i]
        before = np.where(is_cut[a], 0.0, best[a])
        if v.merges is None:
            score = before + v.score[p]
        else:
            score = np.where((before == 0) & _side_by_side(np.where(is_cut[a], -1, last[a]), p, v.merges), 0.0, -np.inf)
        new = np.flatnonzero(np.diff(b, prepend=-1))
        top = np.maximum.reduceat(score, new)
        win = np.flatnonzero(score == np.repeat(top, np.diff(new, append=len(b))))[::-1]
        back[b[win]], last[b[win]] = i[win], p[win]
        inner = ~is_cut[b[new]]
        best[b[new][inner]] = top[inner]
    ids = np.full(len(data), -1, np.int32)
    at = np.append(cut[1:], len(data))
    stop = cut
    while len(at):
        i = back[at]
        ids[s[i]] = piece[i]
        unknown = piece[i] < 0
        for k in range(4):
            place = s[i][unknown] + k
            place = place[place < e[i][unknown]]
            ids[place] = v.byte_ids[data[place]]
        on = s[i] > stop
        at, stop = s[i][on], stop[on]
    used = ids >= 0
    return ids[used], np.concatenate([[0], np.cumsum(used)])[first]


def _ragged(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Indices first[i], ..., first[i] + n[i] - 1 for every i."""
    ends = np.cumsum(n)
    return np.arange(ends[-1] if len(n) else 0) + np.repeat(first - ends + n, n)


class Encoder:
    """Encodes texts and remembers the pieces of the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[vocabulary.keys >> np.uint64(64 - _FILTER_BITS)] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, and where each text's begin, with the end of the last."""
        if self.v.prefix:
            some = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][some], _SPACE)
            offsets = offsets + np.concatenate([[0], np.cumsum(some)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        space = data == _SPACE
        new = space.copy()
        new[1:] &= ~space[:-1]
        new[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(data))
        keys, where, which = np.unique(hash_spans(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        unmet = np.append(self.keys, 0)[at] != keys
        unmet |= at == len(self.keys)
        if unmet.any():
            if len(self.keys) + unmet.sum() > REMEMBERED:
                self._forget()
                unmet[:] = True
            self._learn(keys[unmet], data, starts[where[unmet]], ends[where[unmet]])
            at = np.searchsorted(self.keys, keys)
        first, n = self.first[at][which], self.n[at][which]
        total = np.concatenate([[0], np.cumsum(n)])
        return self.ids[_ragged(first, n)], total[np.searchsorted(starts, offsets)]

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        n = ends - starts
        ids, first = _segment(data[_ragged(starts, n)], np.concatenate([[0], np.cumsum(n)]), self.v, self.known)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.first = np.concatenate([self.first, first[:-1] + len(self.ids)])[order]
        self.n = np.concatenate([self.n, np.diff(first)])[order]
        self.keys, self.ids = keys[order], np.concatenate([self.ids, ids])


_ENCODERS: dict[bytes, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder of this Python worker, which later tasks use again."""
    name = vocabulary.keys.tobytes() + vocabulary.ids.tobytes() + vocabulary.score.tobytes()
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(vocabulary)
    return _ENCODERS[name]


class Decoder:
    """Turns arrays of ids back into UTF-8 text."""

    def __init__(self, vocabulary: Vocabulary):
        self.pool = np.frombuffer(b"".join(vocabulary.text), np.uint8)
        self.n = np.array([*map(len, vocabulary.text), 0])
        self.first = np.concatenate([[0], np.cumsum(self.n[:-1])])
        self.prefix = vocabulary.prefix

    def decode(self, ids: np.ndarray, first: np.ndarray) -> Iterator[bytes]:
        """Text i has the ids from first[i] to first[i + 1].  Ids that no piece has are skipped."""
        ids = np.where((ids < 0) | (ids >= len(self.n) - 1), len(self.n) - 1, ids)
        data = self.pool[_ragged(self.first[ids], self.n[ids])].tobytes()
        ends = np.concatenate([[0], np.cumsum(self.n[ids])])[first].tolist()
        for start, end in zip(ends, ends[1:], strict=False):
            yield data[start + (self.prefix and data[start : min(end, start + 1)] == b" ") : end]


def _lists(parts: list[np.ndarray], ends: list[np.ndarray], nulls: pa.Array | None) -> pa.ListArray:
    first = pa.array(np.concatenate(ends).astype(np.int32))
    return pa.ListArray.from_arrays(first, pa.array(np.concatenate(parts)), mask=nulls)


def encode(text: Column, model: bytes, check: bool = False) -> Column:
    """Piece ids of each text as an array; null for a null text, empty for an empty one.

    With `check` the ids are decoded at once, and the result is a struct of
    `pieces` and `restored`, which says whether that gave the exact text.
    """
    vocabulary = read_vocabulary(model)

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(vocabulary), Decoder(vocabulary)
        for texts in batches:
            parts, ends, restored = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], []
            for _, data, offsets in text_slices(texts):
                ids, first = encoder.encode(data, offsets)
                parts.append(ids)
                ends.append(first[1:] + ends[-1][-1])
                if check:
                    own, at = data.tobytes(), offsets.tolist()
                    restored += [x == own[a:b] for x, a, b in zip(decoder.decode(ids, first), at, at[1:], strict=False)]
            pieces = _lists(parts, ends, texts.is_null() if texts.null_count else None)
            yield pa.StructArray.from_arrays([pieces, pa.array(restored, pa.bool_())], ["pieces", "restored"]) if check else pieces

    encoded.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encoded, "pieces array<int>, restored boolean" if check else "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """Text of each array of ids.  Null ids and those that no piece has are skipped;
    bytes that are no text become U+FFFD."""
    vocabulary = read_vocabulary(model)._replace(merges=None)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for arrays in batches:
            n = arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            own = arrays.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            found = decoder.decode(own, np.concatenate([[0], np.cumsum(n)]))
            yield pa.array([x.decode("utf-8", "replace") if valid else None for x, valid in zip(
                found, arrays.is_valid().to_pylist(), strict=True)], pa.string())

    return texts(ids)
