"""Byte-pair encoding with word ends, and decoding, for a given tokenizer file.

A text is normalised and cut into words.  Each word starts as its bytes, the last
one marked as an end, and neighbours merge in the order that the file ranks them.
The ranks of all neighbouring pairs are the leaves of a segment tree, which keeps
the lowest one, and the leftmost of equals, at its root.  A merge changes three
leaves, so a word of n bytes takes about n log n steps whatever its length.  Words
of similar length have their trees side by side in one array and merge together.

The ids are those of the `tokenizers` library.  Only for characters newer than
the installed Unicode tables may the words be cut at other places.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pieces of text whose ids a Python worker remembers, about 200 bytes each.
REMEMBERED = 200_000
#: Characters of texts that are cut into words at once.
PART_CHARS = 1_000_000
#: Bytes from which a word is merged on its own.
LONG_WORD = 512

_WHITE = regex.compile(r"\s")
#: A leaf holds a rank above these bits and its place in the word in them; a pair of ids is joined alike.
_BITS = 32
_PLACE = (1 << _BITS) - 1
#: Least leaf of a place where nothing merges.
_NEVER = 1 << 62
_FILTER_BITS = 20


class Tokenizer(NamedTuple):
    """Settings and tables of a tokenizer file.

    `merges` maps a pair of ids to its rank (shifted as in a leaf), and `merged` a rank to the new id.
    `first` and `last` hold the id of each byte inside and at the end of a word.
    """

    tokens: dict[int, str]
    merges: dict[int, int]
    merged: list[int]
    first: list[int]
    last: list[int]
    words: str
    special: dict[str, int]


def byte_letters() -> list[str]:
    """The character that stands for each byte in the names of tokens.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def read_tokenizer(content: str) -> Tokenizer:
    """Read the JSON text of a tokenizer whose words are lower-cased and end with a suffix."""
    settings = json.loads(content)
    model, cut = settings["model"], settings["pre_tokenizer"]["pretokenizers"]
    steps = [x["type"] for x in settings["normalizer"]["normalizers"]]
    if (model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in cut] != ["Split", "ByteLevel"]
            or not model["end_of_word_suffix"] or model["dropout"] or model["ignore_merges"] or settings["decoder"]
            or any(x["normalized"] or x["single_word"] or x["lstrip"] or x["rstrip"] for x in settings["added_tokens"])):
        raise ValueError("the tokenizer has settings that this encoder does not know")
    ids, end = model["vocab"], model["end_of_word_suffix"]
    special = {x["content"]: x["id"] for x in settings["added_tokens"]}
    pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
    return Tokenizer({i: token for token, i in [*ids.items(), *special.items()]},
                     {ids[a] << _BITS | ids[b]: rank << _BITS for rank, (a, b) in enumerate(pairs)}, [ids[a + b] for a, b in pairs],
                     [ids[x] for x in byte_letters()], [ids[x + end] for x in byte_letters()],
                     cut[0]["pattern"]["Regex"], special)


def merge_word(ids: list[int], merges: dict[int, int], merged: list[int]) -> list[int]:
    """Merge neighbours, always the leftmost pair of the lowest rank, until no pair merges."""
    n = len(ids)
    if n < 2:
        return ids
    ids, find = [*ids, -1], merges.get
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [_NEVER] * n + [find(a << _BITS | b, _NEVER) | i for i, (a, b) in enumerate(pairwise(ids))]
    for i in range(n - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    while (root := tree[1]) < _NEVER:
        i = root & _PLACE
        gone, j = after[i], before[i]
        new = ids[i] = merged[root >> _BITS]
        ids[gone] = -1
        after[i] = k = after[gone]
        if k < n:
            before[k] = i
        changed = [(gone + n, _NEVER), (i + n, find(new << _BITS | ids[k], _NEVER) | i)]
        if j >= 0:
            changed.append((j + n, find(ids[j] << _BITS | new, _NEVER) | j))
        for at, value in changed:
            tree[at] = value
            while at > 1:
                other = tree[at ^ 1]
                if other < value:
                    value = other
                at >>= 1
                if tree[at] == value:
                    break
                tree[at] = value
    return [x for x in ids if x >= 0]


class Merges:
    """The pairs that merge as arrays, for many words at once."""

    def __init__(self, tokenizer: Tokenizer):
        pairs = sorted(tokenizer.merges.items())
        self.pairs, self.leaves = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.merged = np.array(tokenizer.merged, np.int64)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._bits(self.pairs)] = True

    @staticmethod
    def _bits(pairs: np.ndarray) -> np.ndarray:
        """Place of pairs in a bit filter."""
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The leaf of each pair of ids, without its place."""
        pairs = (a << _BITS | b).ravel()
        out = np.full(len(pairs), _NEVER)
        some = np.flatnonzero(self.maybe[self._bits(pairs)])
        at = np.minimum(np.searchsorted(self.pairs, pairs[some]), len(self.pairs) - 1)
        out[some] = np.where(self.pairs[at] == pairs[some], self.leaves[at], _NEVER)
        return out.reshape(a.shape)

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """What merge_word() does, for every row of `ids`.

        The number of columns is a power of two.  Rows begin with a -1 and are
        filled up with at least another, and what has merged into its neighbour becomes -1.
        """
        count, n = ids.shape
        place = np.arange(n)
        tree = np.full((count, 2 * n), _NEVER)
        tree[:, n:-1] = self.find(ids[:, :-1], ids[:, 1:]) | place[:-1]
        level = n
        while level > 1:
            np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2], out=tree[:, level // 2 : level])
            level //= 2
        after, before = (np.tile((place + x) % n, count) for x in (1, -1))
        flat, tree, row = ids.reshape(-1), tree.reshape(-1), np.arange(count)
        while True:
            root = tree[row * 2 * n + 1]
            row, root = row[root < _NEVER], root[root < _NEVER]
            if not len(row):
                return ids
            start, top = row * n, row * 2 * n
            i = root & _PLACE
            gone, j = after[start + i], before[start + i]
            k = after[start + gone]
            after[start + i], before[start + k] = k, i
            new = self.merged[root >> _BITS]
            flat[start + i], flat[start + gone] = new, -1
            tree[top + n + gone] = _NEVER
            tree[top + n + i] = self.find(new, flat[start + k]) | i
            tree[top + n + j] = self.find(flat[start + j], new) | j
            changed = np.stack([gone, i, j]) + n
            for _ in range(n.bit_length() - 1):
                changed >>= 1
                at = top + changed
                tree[at] = np.minimum(tree[at + changed], tree[at + changed + 1])


class Encoder(dict):
    """Encodes texts; as a dictionary it remembers the packed ids of what stood between white space."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.merges = tokenizer, Merges(tokenizer)
        self.first, self.last = np.array(tokenizer.first, np.int64), np.array(tokenizer.last, np.int64)
        self.words = regex.compile(tokenizer.words)
        names = sorted(tokenizer.special, key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, names))})" if names else r"(?!)()")
        self._forget()

    def _forget(self) -> None:
        """Keep only the special tokens, under names with a space, which no piece has."""
        self.clear()
        self.update((f"{name} ", np.array([i], "<u4").tobytes()) for name, i in self.tokenizer.special.items())

    def parts(self, text: str) -> Iterator[list[str]]:
        """Pieces of a text between white space, in several lists.  Special tokens are found before anything else."""
        for i, own in enumerate(self.special.split(text)):
            if i % 2:
                yield [f"{own} "]
                continue
            start = 0
            while start < len(own):
                white = _WHITE.search(own, start + PART_CHARS)
                end = white.start() if white else len(own)
                # One character at a time, so that a final capital sigma is not a special case.
                plain = unicodedata.normalize("NFC", own[start:end]).replace("Σ", "σ").lower()
                # str.split would also cut at these four control characters, which are symbols here.
                yield (_WHITE.split if any(x in plain for x in "\x1c\x1d\x1e\x1f") else str.split)(plain)
                start = end

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of distinct words, each of which merges on its own."""
        data = [word.encode() for word in words]
        length = np.array([*map(len, data)])
        # Room for a place without id at both ends.
        columns = 1 << np.ceil(np.log2(length + 2)).astype(int)
        out = {}
        for n in np.unique(columns).tolist():
            own = np.flatnonzero(columns == n)
            if n > LONG_WORD:
                t = self.tokenizer
                for i in own.tolist():
                    ids = merge_word([*map(t.first.__getitem__, data[i][:-1]), t.last[data[i][-1]]], t.merges, t.merged)
                    out[words[i]] = np.array(ids, "<u4").tobytes()
                continue
            letters = np.frombuffer(b"".join(data[i] for i in own), np.uint8)
            ids = np.full((len(own), n), -1)
            ids[:, 1:][np.arange(n - 1) < length[own, None]] = self.first[letters]
            ends = np.cumsum(length[own]) - 1
            ids[np.arange(len(own)), length[own]] = self.last[letters[ends]]
            ids = self.merges.merge(ids)
            packed, stop = ids[ids >= 0].astype("<u4").tobytes(), (4 * np.cumsum((ids >= 0).sum(axis=1))).tolist()
            out.update(zip((words[i] for i in own), map(packed.__getitem__, map(slice, [0, *stop], stop)), strict=True))
        return out

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces that were not met before."""
        found = {piece: self.words.findall(piece) for piece in pieces}
        words = self.encode_words([*{word for own in found.values() for word in own}])
        self.update((piece, b"".join(map(words.__getitem__, own))) for piece, own in found.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        parts = [[*self.parts(text)] for text in texts]
        if len(self) > REMEMBERED:
            self._forget()
        self.learn({piece for text in parts for part in text for piece in part} - self.keys())
        return [b"".join(map(self.__getitem__, chain.from_iterable(text))) for text in parts]


_ENCODERS: dict[str, Encoder] = {}


def _encoder(content: str) -> Encoder:
    """The encoder of this Python worker, which later tasks use again."""
    if content not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[content] = Encoder(read_tokenizer(content))
    return _ENCODERS[content]


def _by_slices(values: pa.Array, kind: pa.DataType, change: Callable[[list], list]) -> pa.Array:
    """Apply `change` to the values that are not null, about PART_CHARS bytes (or one longer value) at a time.

    Only the results of one slice are ever held as Python objects.
    """
    total = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False)) // PART_CHARS
    stops = [*(np.flatnonzero(np.diff(total)) + 1).tolist(), len(values)]
    done = [pa.array([], kind)]
    for start, end in zip([0, *stops], stops, strict=False):
        own = values[start:end].to_pylist()
        changed = iter(change([x for x in own if x is not None]))
        done.append(pa.array([None if x is None else next(changed) for x in own], kind))
    return pa.concat_arrays(done)


def _names(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Decodes packed ids: the names of their tokens with a space between each two."""
    names = {i: token.encode() for i, token in tokenizer.tokens.items()}
    return lambda ids: b" ".join(names[i] for i in np.frombuffer(ids, "<u4").tolist() if i in names)


def encode(text: Column, tokenizer: str, decoded: bool = False) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers.

    `tokenizer` is the content of a tokenizer's JSON file.  Files of training
    tokens hold ids in this form; `unpack` gives them as an array.  A null text
    gives null, an empty one no ids.  With `decoded` the result is a struct of the
    `ids` and the text `decoded` from them, made in one go.
    """
    read_tokenizer(tokenizer)

    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer)
        names = _names(encoder.tokenizer)
        for texts in batches:
            if decoded:
                yield _by_slices(texts, pa.struct({"ids": pa.binary(), "decoded": pa.string()}),
                                 lambda own: [(ids, names(ids)) for ids in encoder.encode(own)])
            else:
                yield _by_slices(texts, pa.binary(), encoder.encode)

    packed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(packed, "ids binary, decoded string" if decoded else "binary")(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of packed ids: the names of their tokens with a space between each two.

    Ids that no token has are skipped.
    """
    settings = read_tokenizer(tokenizer)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = _names(settings)
        for packed in batches:
            yield _by_slices(packed, pa.string(), lambda own: [*map(names, own)])

    return texts(ids)


def unpack(ids: Column) -> Column:
    """Packed ids as an array of integers."""

    @F.arrow_udf("array<int>")
    def arrays(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield pa.array([np.frombuffer(x.as_py(), "<i4") if x.is_valid else None for x in packed], pa.list_(pa.int32()))

    return arrays(ids)
