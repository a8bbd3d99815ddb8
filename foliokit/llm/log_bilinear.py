"""Scoring text with a log-bilinear language model trained on the corpus.

The tokens of a text are its words, with A-Z in lower case, and one end.  The
most frequent tokens and groups of the others, by their last two bytes, are the
model's classes.  A class is predicted from the two before it: the sum of their
vectors, times the vector of each class, gives the scores that a softmax turns
into probabilities.  The words of a group lie in cells of similarly frequent
ones.  A cell has its share of the group's counts, and a second softmax over the
vectors of its words chooses among them by the same context.  Only words too
rare for a vector have their share of the counts; the more text there is, the
more words have one.

The vectors are trained with noise-contrastive estimation on all training
texts.  Every task trains a copy on what it reads, and the copies are averaged,
in as many rounds as the texts are dealt into.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliokit.llm.storage import saved
from foliokit.llm.words import find_words, text_slices

#: Frequent tokens that are classes of their own, groups of other tokens, and words of a cell.
FREQUENT, GROUPS, CELL = 960, 64, 64
CLASSES, SLOT_BITS = FREQUENT + GROUPS, 21
#: Every task holds the tokens that occur total ** (2 / 3) / HELD times or more.  There are at most HELD times the cube
#: root of the total, and far fewer in practice: about 90,000 of 100 million tokens, each with some 250 bytes.
HELD = 2_500
#: Length of the vectors, tokens of a training step, noise tokens of a step and for each word of a cell.
WIDTH, STEP_TOKENS, NOISE, CELL_NOISE = 24, 1_024, 32, 4
#: Step size, rounds, and updates in a task up to which those of other tasks add to them.
RATE, ROUNDS, FEW = 0.1, 2, 20
#: First rows of the vectors of a class as the last one, as the last but one and as the next, and of words in cells.
LAST, FORMER, NEXT, WORDS = (i * (CLASSES + 1) for i in range(4))
#: Hash that stands for the end of a text, and class of what precedes it.
END, BEFORE = 1, CLASSES
#: Different tokens that a task counts before it passes the counts on.
COUNTED = 2_000_000

_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += ord("a") - ord("A")


class Counts(NamedTuple):
    """Training counts: of all tokens, of different ones, and the most frequent ones, those first.

    `rows` has the place of a held token among the words in cells, or -1;
    `word_n` and `cells` have the count and the cell at each such place.
    """

    total: int
    distinct: int
    tokens: np.ndarray
    n: np.ndarray
    classes: np.ndarray
    class_n: np.ndarray
    group_mass: np.ndarray
    rows: np.ndarray
    word_n: np.ndarray
    cells: np.ndarray


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of rows: the first row, hash and group of all tokens, and where each text's begin."""
    for row, data, offsets in text_slices(texts):
        words = find_words(data, offsets, fold_case=True)
        n = np.diff(words.first)
        first = words.first + np.arange(len(n) + 1)
        tokens, group = np.full(first[-1], END, np.uint64), np.zeros(first[-1], np.int64)
        at = np.arange(len(words.hashes)) + np.repeat(np.arange(len(n)), n)
        tokens[at] = words.hashes
        tail = _LOWER[words.data[words.ends - 1]]
        before = np.where(words.ends - words.starts > 1, _LOWER[words.data[np.maximum(words.ends - 2, 0)]], 0)
        group[at] = (tail * 31 + before * 17) % GROUPS
        yield row, tokens, group, first


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the tokens of a task; a token may come more than once."""
    tokens, group, n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def passed_on() -> pa.RecordBatch:
        return pa.record_batch({"token": tokens.view(np.int64), "group": group.astype(np.int32), "n": n})

    for batch in batches:
        for _, more, of, _ in _tokens(batch.column("text")):
            own, where, count = np.unique(more, return_index=True, return_counts=True)
            tokens, which = np.unique(np.concatenate([tokens, own]), return_inverse=True)
            n = np.bincount(which, np.concatenate([n, count]), len(tokens)).astype(np.int64)
            groups = np.zeros(len(tokens), np.int64)
            groups[which] = np.concatenate([group, of[where]])
            group = groups
            if len(tokens) > COUNTED:
                yield passed_on()
                tokens, group, n = tokens[:0], group[:0], n[:0]
    yield passed_on()


def count_tokens(texts: DataFrame) -> tuple[DataFrame, Counts]:
    """Counts of all tokens of the training texts as a table, and what every task holds of them."""
    table = saved(texts.select("text").mapInArrow(_counted, "token long, group int, n long")
                  .groupBy("token").agg(F.min("group").alias("group"), F.sum("n").alias("n")), "token-counts")
    total, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held = table.where(F.col("n") >= total ** (2 / 3) / HELD).toPandas().sort_values(["n", "token"], ascending=[False, True])
    held = held.iloc[np.sort(np.unique(_slot(held.token.to_numpy(np.int64).view(np.uint64)), return_index=True)[1])]
    own = held.token.to_numpy(np.int64).view(np.uint64), held.group.to_numpy(np.int64), held.n.to_numpy(np.int64)
    classes = np.where(np.arange(len(held)) < FREQUENT, np.arange(len(held)), FREQUENT + own[1])
    groups = {x.group: x for x in table.groupBy("group").agg(
        F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    class_n, mass = np.zeros(CLASSES), np.full(GROUPS, 0.5)
    class_n[: min(FREQUENT, len(held))] = own[2][:FREQUENT]
    for g, x in groups.items():
        alone = own[1][:FREQUENT] == g
        class_n[FREQUENT + g] = x.n - own[2][:FREQUENT][alone].sum()
        mass[g] += class_n[FREQUENT + g] + 0.5 * (x.distinct - alone.sum())
    inside = FREQUENT + np.argsort(own[1][FREQUENT:], kind="stable")
    group = own[1][inside]
    cells = np.arange(len(group)) - np.searchsorted(group, group)
    cells = np.cumsum((cells % CELL == 0)) - 1
    rows = np.full(len(held), -1)
    rows[inside] = np.arange(len(inside))
    return table, Counts(total, distinct, own[0], own[2], classes, class_n, mass, rows, own[2][inside], cells)


def _cell_mass(counts: Counts) -> np.ndarray:
    """Counts of each cell, with half a count more for each word."""
    return np.bincount(counts.cells, counts.word_n + 0.5)


def _slot(tokens: np.ndarray) -> np.ndarray:
    """Place of a token in the table of held ones.  Of those that share a place the
    most frequent is held; the others' counts are joined later, like all the rest."""
    return tokens >> np.uint64(64 - SLOT_BITS)


class _Held:
    """Finds the held tokens by hash."""

    def __init__(self, counts: Counts):
        self.tokens, self.n, self.classes, self.rows = (np.append(x, last) for x, last in (
            (counts.tokens, np.uint64(0)), (counts.n, -1), (counts.classes, -1), (counts.rows, -1)))
        self.slots = np.full(1 << SLOT_BITS, len(counts.tokens), np.int32)
        self.slots[_slot(counts.tokens)] = np.arange(len(counts.tokens))

    def look_up(self, tokens: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each token, its count or -1, and its place among the words in cells or -1."""
        i = self.slots[_slot(tokens)]
        i = np.where(self.tokens[i] == tokens, i, len(self.tokens) - 1)
        classes = self.classes[i]
        return np.where(classes < 0, FREQUENT + group, classes), self.n[i], self.rows[i]


def _context(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class before each token and the one before that."""
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    starts = first[:-1]
    one[starts], two[starts] = BEFORE, BEFORE
    second = starts[np.diff(first) > 1] + 1
    two[second] = BEFORE
    return one, two


def _start(counts: Counts) -> np.ndarray:
    """Vectors before training, each with its bias; those of words in cells give them their share of the counts."""
    values = np.zeros((WORDS + len(counts.word_n), WIDTH + 1), np.float32)
    values[:WORDS, :-1] = np.random.default_rng(1).normal(0, 0.1, (WORDS, WIDTH))
    values[NEXT : NEXT + CLASSES, -1] = np.log((counts.class_n + 0.5) / (counts.class_n + 0.5).sum())
    values[WORDS:, -1] = np.log((counts.word_n + 0.5) / _cell_mass(counts)[counts.cells])
    return values


def _chance(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


class _Trainer:
    """Stochastic gradient steps on one copy of the vectors, with steps that shrink where gradients add up."""

    def __init__(self, values: np.ndarray, counts: Counts):
        self.values, self.squares = values.copy(), np.full(values.shape, 1e-2, np.float32)
        self.updates = np.zeros(len(values), np.int64)
        share = (counts.class_n + 0.5) / (counts.class_n + 0.5).sum()
        self.log_share, self.steps = np.log(share * NOISE).astype(np.float32), np.cumsum(share)
        # Shares in each cell sum to one, so that cell c covers [c, c + 1) of their running sum.
        share = (counts.word_n + 0.5) / _cell_mass(counts)[counts.cells]
        self.log_word_share, self.word_steps = np.log(share * CELL_NOISE).astype(np.float32), np.cumsum(share)
        self.cells, self.random = counts.cells, np.random.default_rng(2)

    def _move(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        new = np.flatnonzero(np.diff(rows[order], prepend=-1))
        total, own = np.add.reduceat(gradient.take(order, axis=0), new), rows[order][new]
        squares = self.squares.take(own, axis=0) + total**2
        self.squares[own] = squares
        self.values[own] = self.values.take(own, axis=0) + RATE * total / np.sqrt(squares)
        self.updates[own] += np.diff(new, append=len(rows))

    def step(self, one: np.ndarray, two: np.ndarray, target: np.ndarray, words: np.ndarray) -> None:
        v, n = self.values, len(target)
        noise = np.minimum(np.searchsorted(self.steps, self.random.random(NOISE)), CLASSES - 1)
        context = v.take(LAST + one, axis=0) + v.take(FORMER + two, axis=0)
        context[:, -1] = 1
        own, others = v.take(NEXT + target, axis=0), v.take(NEXT + noise, axis=0)
        error = 1 - _chance((context * own).sum(axis=1) - self.log_share[target])
        wrong = -_chance(context @ others.T - self.log_share[noise])
        pull = error[:, None] * own + wrong @ others

        inside = np.flatnonzero(words >= 0)
        words, near = words[inside], context[inside]
        drawn = np.searchsorted(self.word_steps, self.cells[words][:, None] + self.random.random((len(words), CELL_NOISE)))
        drawn = np.column_stack([words, np.minimum(drawn, len(self.cells) - 1)])
        options = v.take(WORDS + drawn, axis=0)
        blame = -_chance(np.einsum("ijk,ik->ij", options, near) - self.log_word_share[drawn])
        blame[:, 0] += 1
        pull[inside] += np.einsum("ij,ijk->ik", blame, options)
        pull[:, -1] = 0
        self._move(np.concatenate([LAST + one, FORMER + two, NEXT + target, NEXT + noise, WORDS + drawn.ravel()]),
                   np.concatenate([pull, pull, error[:, None] * context, wrong.T @ context,
                                   (blame[:, :, None] * near[:, None, :]).reshape(-1, WIDTH + 1)]))


def train(texts: DataFrame, counts: Counts) -> np.ndarray:
    """Vectors trained on every training text once."""
    values = _start(counts)
    for part in range(ROUNDS):
        start = values

        def trained(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, held = _Trainer(start, counts), _Held(counts)
            for batch in batches:
                for _, tokens, group, first in _tokens(batch.column("text")):
                    classes, _, words = held.look_up(tokens, group)
                    one, two = _context(classes, first)
                    for i in range(0, len(classes), STEP_TOKENS):
                        own.step(*(x[i : i + STEP_TOKENS] for x in (one, two, classes, words)))
            moved = np.flatnonzero(own.updates)
            for i in range(0, len(moved), 10_000):
                rows = moved[i : i + 10_000]
                value = pa.FixedSizeListArray.from_arrays(own.values[rows].ravel(), WIDTH + 1)
                yield pa.record_batch({"row": rows.astype(np.int32), "updates": own.updates[rows],
                                       "value": value.cast(pa.list_(pa.float32()))})

        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part).select("text")
        mean = own.mapInArrow(trained, "row int, updates long, value array<float>").groupBy("row").agg(
            F.sum("updates").alias("updates"), F.count("*").alias("copies"), F.array(*(
                F.sum(F.col("value")[i] * F.col("updates")) / F.sum("updates") for i in range(WIDTH + 1))).alias("value"))
        found = mean.toArrow().combine_chunks()
        if len(found):
            row, updates, copies = (found[x].to_numpy() for x in ("row", "updates", "copies"))
            value = found["value"].combine_chunks().flatten().to_numpy().reshape(len(row), -1)
            # The mean of copies that hardly moved would waste most updates of rare words.
            further = np.sqrt(np.minimum(copies, 1 + FEW * copies / updates))
            values = start.copy()
            values[row] += further[:, None] * (value - start[row])
    return values


def _log_in_cells(values: np.ndarray, counts: Counts, context: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Logarithm of the probability of each word among those of its cell."""
    out = np.empty(len(words))
    order = np.argsort(counts.cells[words], kind="stable")
    cells = counts.cells[words[order]]
    for part in np.split(order, np.flatnonzero(np.diff(cells)) + 1) if len(order) else ():
        low, high = np.searchsorted(counts.cells, counts.cells[words[part[0]]] + np.arange(2))
        options = values[WORDS + low : WORDS + high]
        scores = context[part] @ options[:, :-1].T + options[:, -1]
        scores -= scores.max(axis=1, keepdims=True)
        out[part] = scores[np.arange(len(part)), words[part] - low] - np.log(np.exp(scores).sum(axis=1))
    return out


_SUMS: dict[bytes, np.ndarray] = {}


def _log_sums(values: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Logarithm of the sum over all classes for each context; this Python worker keeps them."""
    name = values[:WORDS].tobytes()
    if name not in _SUMS:
        _SUMS.clear()
        _SUMS[name] = np.full((CLASSES + 1) ** 2, np.nan, np.float32)
    sums, code = _SUMS[name], one * (CLASSES + 1) + two
    new = np.unique(code[np.isnan(sums[code])])
    for i in range(0, len(new), 4_096):
        part = new[i : i + 4_096]
        context = values[LAST + part // (CLASSES + 1), :-1] + values[FORMER + part % (CLASSES + 1), :-1]
        scores = context @ values[NEXT : NEXT + CLASSES, :-1].T + values[NEXT : NEXT + CLASSES, -1]
        top = scores.max(axis=1, keepdims=True)
        sums[part] = np.log(np.exp(scores - top).sum(axis=1)) + top[:, 0]
    return sums[code]


def score(docs: DataFrame, table: DataFrame, counts: Counts, values: np.ndarray, *keep: Column) -> DataFrame:
    """Scores of whole texts (null: empty), with the columns `keep` of `docs`.

    `n_tokens` and `n_known` count the tokens and those met in training.
    `base_score` is the log10 probability under the token counts alone, with
    half a count for each token and for all unmet ones together; `score` is
    that under the model.
    """
    fields = docs.select(*keep).schema
    cell_share = np.log10(_cell_mass(counts))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id, known = TaskContext.get().partitionId() << 33, _Held(counts)
        for batch in batches:
            for row, tokens, group, first in _tokens(batch.column("text")):
                classes, n, words = known.look_up(tokens, group)
                one, two = _context(classes, first)
                context = values[LAST + one, :-1] + values[FORMER + two, :-1]
                log = (context * values[NEXT + classes, :-1]).sum(axis=1) + values[NEXT + classes, -1]
                log = (log - _log_sums(values, one, two)).astype(float) / np.log(10)
                in_group, held = classes >= FREQUENT, n >= 0
                share = np.log10(np.where(held, n, 0.5) + 0.5)
                log[in_group] -= np.log10(counts.group_mass)[classes[in_group] - FREQUENT]
                inside = np.flatnonzero(words >= 0)
                log[inside] += cell_share[counts.cells[words[inside]]] + _log_in_cells(
                    values, counts, context[inside], words[inside]) / np.log(10)
                rest = np.concatenate([[0], np.cumsum(~held)])[first]
                texts = len(first) - 1
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(x.name).slice(row, texts) for x in fields),
                    pa.array(np.arange(row_id, row_id + texts)), pa.array(np.diff(first).astype(np.int64)),
                    pa.array(np.add.reduceat(held.astype(np.int64), first[:-1])),
                    pa.array(np.add.reduceat(np.where(held, share, 0.0), first[:-1])),
                    pa.array(np.add.reduceat(log, first[:-1])),
                    pa.ListArray.from_arrays(pa.array(rest.astype(np.int32)), pa.array(tokens[~held].view(np.int64)))],
                    names=[*(x.name for x in fields), "row_id", "n_tokens", "held", "base", "log", "rest"])
                row_id += texts

    schema = ", ".join([*(f"`{x.name}` {x.dataType.simpleString()}" for x in fields), "row_id long", "n_tokens long",
                        "held long", "base double", "log double", "rest array<long>"])
    found = saved(docs.select(*keep, "text").mapInArrow(scored, schema), "scored-texts")
    # Tokens that no task holds are rare, so that their join has no hot key.
    rest = found.select("row_id", F.explode("rest").alias("token")).groupBy("row_id", "token").agg(
        F.count("*").alias("times")).join(table, "token", "left").groupBy("row_id").agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("share"))
    known, share = (F.coalesce(x, F.lit(0)) for x in ("known", "share"))
    base = F.log10(F.lit(counts.total + 0.5 * (counts.distinct + 1)))
    return found.join(rest, "row_id", "left").select(
        *(x.name for x in fields), "n_tokens", (F.col("held") + known).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("base") + share - F.col("n_tokens") * base).alias("base_score"), (F.col("log") + share).alias("score"))
