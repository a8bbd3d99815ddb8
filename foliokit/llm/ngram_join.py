"""Documents that share most of their word n-grams.

Texts are compared by the set of five-word runs in them, ignoring the case of
A-Z; a text of fewer words is one run.  Two texts are linked when their sets
have a Jaccard similarity of 0.8 or more.

Texts with the same runs are joined first and compared once.  Texts that agree
in some band of their MinHash values become candidates.  Their MinHash values
are compared a few at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold is negligible.  The rest is verified
on the exact sets.  Pairs exist only inside a task, which holds two blocks of a
bounded number of texts; a large group is spread over as many tasks as it has
pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliokit.llm.components import components
from foliokit.llm.storage import join_small, saved
from foliokit.llm.words import find_words, mix, text_slices

WORDS = 5
THRESHOLD = 0.8
#: MinHash values of a text, how many make a band, and how many are compared at a time.
HASHES, BAND, STEP = 64, 4, 16
#: Posterior probability of reaching the threshold below which a pair is dropped.
TOLERANCE = 1e-5
#: Texts in a block, on average.
BLOCK = 400
#: Pairs that are compared at once.
PAIRS = 200_000

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of each text, and where each text's begin, with the end of the last."""
    words = find_words(data, offsets, fold_case=True)
    n = np.diff(words.first)
    runs = np.where(n > 0, np.maximum(n - WORDS + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    end = np.repeat(words.first[1:], runs)
    padded = np.concatenate([words.hashes, np.zeros(WORDS, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for j in range(WORDS):
        total += np.where(at + j < end, padded[at + j], 0) * _PLACES[j]
    return mix(total), first


def _signed(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of all runs of a text, and its MinHash values; texts without words are left out."""
    for batch in texts:
        for row, data, offsets in text_slices(batch.column("text")):
            runs, first = word_runs(data, offsets)
            some = np.flatnonzero(np.diff(first))
            if not len(some):
                continue
            at = first[some]
            short = (runs >> np.uint64(32)).astype(np.uint32)
            values = np.empty((len(some), HASHES), np.uint16)
            for k in range(HASHES):
                values[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], at) & 0xFFFF
            sums = [np.add.reduceat(x, at).view(np.int64) for x in (runs, mix(runs ^ np.uint64(0x5BD1E995)))]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(some + row)),
                "hash1": sums[0], "hash2": sums[1],
                "minhash": pa.Array.from_buffers(pa.binary(2 * HASHES), len(some), [
                    None, pa.py_buffer(values.tobytes())]).cast(pa.binary())})


def _fewest(n: int) -> int:
    """Fewest equal MinHash values among n with which a pair may still reach the threshold.

    With every similarity equally likely beforehand, the posterior probability
    of the threshold t or more after m equal values is that of m or fewer
    successes in n + 1 trials of probability t.
    """
    below = np.cumsum([comb(n + 1, m) * THRESHOLD**m * (1 - THRESHOLD) ** (n + 1 - m) for m in range(n + 1)])
    return int(np.searchsorted(below, TOLERANCE))


_FEWEST = {n: _fewest(n) for n in range(STEP, HASHES + 1, STEP)}


def _pairs(task: np.ndarray, side: np.ndarray, band: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of rows of a task that survive the comparison of their MinHash values.

    Rows are sorted by task.  In a task of two blocks, `side` tells them apart
    and only pairs across count.  A pair that agrees in several bands counts in
    the first alone.
    """
    start = np.searchsorted(task, task, "left")
    before = np.arange(len(task)) - start
    ends = np.cumsum(before)
    row = 0
    while row < len(task):
        last = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + PAIRS, "right")))
        n = before[row:last]
        a = np.repeat(np.arange(row, last), n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + start[a]
        row = last
        across = (side[a] < 0) | (side[a] != side[b])
        a, b = a[across], b[across]
        equal = np.zeros(len(a), int)
        for k in range(0, HASHES, STEP):
            equal += (values[a, k : k + STEP] == values[b, k : k + STEP]).sum(axis=1)
            alive = equal >= _FEWEST[k + STEP]
            a, b, equal = a[alive], b[alive], equal[alive]
        bands = (values[a] == values[b]).reshape(-1, HASHES // BAND, BAND).all(axis=2)
        mine = bands.any(axis=1) & (bands.argmax(axis=1) == band[a])
        yield np.column_stack([a[mine], b[mine]])


def _whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by task, cut only between tasks."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        task = batch.column("task").to_numpy()
        cut = int(np.searchsorted(task, task[-1]))
        if cut or (rest and rest[-1].column("task")[-1].as_py() != task[0]):
            if rest or cut:
                yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _columns(rows: pa.Table) -> tuple[np.ndarray, ...]:
    task, side, band = (rows[x].to_numpy() for x in ("task", "side", "band"))
    values = np.frombuffer(b"".join(rows["minhash"].to_pylist()), np.uint16).reshape(-1, HASHES)
    return task, side, band, values


def _with_candidate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a task that have at least one surviving pair there."""
    for rows in _whole_tasks(batches):
        found = np.zeros(len(rows), bool)
        for pairs in _pairs(*_columns(rows)):
            found[pairs] = True
        yield from rows.filter(pa.array(found)).combine_chunks().to_batches()


def _verified(pairs: np.ndarray, runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Pairs whose sets of runs are similar enough; those of text i are runs[first[i]:first[i + 1]]."""
    size = np.diff(first)
    low, high = size[pairs].min(axis=1), size[pairs].max(axis=1)
    pairs = pairs[low >= THRESHOLD * high - 1e-9]
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    marked = np.zeros(int(runs.max(initial=0)) + 1, bool)
    kept = []
    for group in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
        if not len(group):
            continue
        a, others = group[0, 0], group[:, 1]
        own = runs[first[a] : first[a + 1]]
        marked[own] = True
        n = size[others]
        at = np.arange(n.sum()) + np.repeat(first[others] - np.cumsum(n) + n, n)
        shared = np.add.reduceat(marked[runs[at]], np.cumsum(n) - n, dtype=np.int64)
        marked[own] = False
        kept.append(group[shared >= THRESHOLD * (len(own) + n - shared) - 1e-9])
    return np.concatenate(kept) if kept else pairs[:0]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text of a task with a link there: the documents linked to it, and
    the smallest text it is connected to inside the task."""
    for rows in _whole_tasks(batches):
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        text, where = np.unique(ids, return_index=True)
        sets, sizes = [], []
        for _, data, offsets in text_slices(rows["text"].combine_chunks().take(pa.array(where))):
            runs, first = word_runs(data, offsets)
            of = np.repeat(np.arange(len(first) - 1), np.diff(first))
            order = np.lexsort((runs, of))
            runs, of = runs[order], of[order]
            new = np.ones(len(runs), bool)
            new[1:] = (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])
            sets.append(runs[new])
            sizes.append(np.bincount(of[new], minlength=len(first) - 1))
        runs = np.unique(np.concatenate(sets), return_inverse=True)[1]
        first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        of = np.searchsorted(text, ids)
        links, root = np.zeros(len(text), np.int64), np.arange(len(text))
        found = []
        for pairs in _pairs(*_columns(rows)):
            good = _verified(of[pairs], runs, first)
            np.add.at(links, good[:, 0], copies[where][good[:, 1]])
            np.add.at(links, good[:, 1], copies[where][good[:, 0]])
            found.append(good)
        a, b = np.concatenate(found).T
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
        some = links > 0
        yield pa.record_batch({"id": text[some], "root": text[root[some]], "links": links[some]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document (`doc_id`, an integer, and `text`) with its near-duplicate class.

    `class_id` is the smallest doc_id that the document is linked to, directly
    or through others; `n_links` counts the other documents that it is itself
    linked to, equal copies included.  A document without words (null, empty or
    white space) is alone in its class.  Repeated rows count as copies; a
    doc_id must not name different texts.  Rows without a doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(docs.mapInArrow(_signed, "doc_id long, hash1 long, hash2 long, minhash binary"), "minhash")
    texts = saved(signed.groupBy("hash1", "hash2").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("minhash").alias("minhash")), "texts")

    banded = texts.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)),
        lambda i: F.xxhash64(i, F.substring("minhash", i * 2 * BAND + 1, F.lit(2 * BAND))))).alias("band", "key"))
    shared = banded.groupBy(F.col("key").alias("of")).agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = banded.join(shared, F.col("key") == F.col("of")).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
            "id", "band", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
            F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") < F.col("other")).cast("int")).alias("side"))
    rows = "task long, side int, band int, id long, copies long, minhash binary"
    candidates = saved(_by_task(tasks.join(texts, "id").select("task", "side", "band", "id", "copies", "minhash"))
                       .mapInArrow(_with_candidate, rows), "candidates")

    ids = saved(candidates.select(F.col("id").alias("doc_id")).distinct(), "candidate-ids")
    wanted = join_small(docs, ids, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
    links = saved(_by_task(candidates.join(wanted, F.col("id") == F.col("doc_id")).drop("doc_id"))
                  .mapInArrow(_links, "id long, root long, links long"), "links")

    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
    classes = texts.select("hash1", "hash2", "id", "copies").join(linked, "id", "left").select(
        "hash1", "hash2", F.coalesce("root", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("doc_id", "hash1", "hash2").join(classes, ["hash1", "hash2"]).select(
        "doc_id", "class_id", "n_links")
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return found.union(wordless.select("doc_id", "doc_id", F.lit(0).cast("long")))


def _by_task(rows: DataFrame) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task")


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest doc_id.

    Rows without a doc_id stay.  Of repeated rows one stays.
    """
    others = saved(near_duplicates(docs).where("class_id != doc_id").select("doc_id").distinct(), "near-copies")
    kept = join_small(docs, others, "doc_id", "left_anti").select(docs.columns)
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"),
                     "repeated-ids")
    if repeated.isEmpty():
        return kept
    return join_small(kept, repeated, "doc_id", "left_anti").select(docs.columns).union(
        join_small(kept, repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
