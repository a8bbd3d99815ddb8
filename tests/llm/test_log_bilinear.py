"""The language model's probabilities; all texts are made up for the test."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliokit.llm import log_bilinear as lm


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(x)}" for x in rng.pareto(0.6, 80) * 20 % 4000) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, ""), (401, None), (402, "Never met W1")], "doc_id long, text string")
    training = docs.where("doc_id < 300")
    table, counts = lm.count_tokens(training)
    return texts, docs, training, table, counts


def test_probabilities_of_the_next_token_sum_to_one(corpus):
    *_, training, table, counts = corpus
    assert len(counts.word_n) > 1000
    # Words that no task holds, and half a count for all unmet ones of a group.
    others = np.full(lm.GROUPS, 0.5)
    held = set(counts.tokens.view(np.int64).tolist())
    for x in table.collect():
        others[x.group] += (x.n + 0.5) * (x.token not in held)
    values = lm.train(training, counts)
    assert (values[lm.WORDS:, :-1] != 0).any(axis=1).mean() > 0.9
    for one, two in ((lm.BEFORE, lm.BEFORE), (3, 8), (1000, 2)):
        context = values[lm.LAST + one, :-1] + values[lm.FORMER + two, :-1]
        scores = values[lm.NEXT : lm.NEXT + lm.CLASSES, :-1] @ context + values[lm.NEXT : lm.NEXT + lm.CLASSES, -1]
        of_class = np.exp(scores - lm._log_sums(values, np.array([one]), np.array([two])))
        words = np.arange(len(counts.word_n))
        in_cell = np.exp(lm._log_in_cells(values, counts, np.tile(context, (len(words), 1)), words))
        group = np.zeros(len(words), int)
        group[counts.rows[counts.rows >= 0]] = counts.classes[counts.rows >= 0] - lm.FREQUENT
        of_word = of_class[lm.FREQUENT + group] * lm._cell_mass(counts)[counts.cells] / counts.group_mass[group] * in_cell
        of_others = of_class[lm.FREQUENT:] * others / counts.group_mass
        assert of_class[: lm.FREQUENT].sum() + of_word.sum() + of_others.sum() == pytest.approx(1, abs=1e-5)


def test_base_score_is_that_of_the_counts(corpus):
    texts, docs, training, table, counts = corpus
    n = Counter(x for text in texts[:300] for x in [*text.split(), "\n"])
    total = sum(n.values())
    rows = {r.doc_id: r for r in lm.score(docs, table, counts, lm._start(counts), F.col("doc_id")).collect()}
    for i, text in [*enumerate(texts), (400, ""), (401, ""), (402, "never met w1")]:
        tokens = [*text.split(), "\n"]
        assert rows[i].base_score == pytest.approx(sum(log10((n[x] + 0.5) / (total + 0.5 * (len(n) + 1))) for x in tokens))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(n[x] > 0 for x in tokens), total)


def test_more_text_gives_more_words_vectors_of_their_own(corpus):
    *_, training, _, counts = corpus
    _, fewer = lm.count_tokens(training.where("doc_id < 100"))
    assert 0 < len(fewer.word_n) < len(counts.word_n)
