"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built from pieces of texts labelled good and
bad.  A text that shrinks more with the good dictionary resembles the good
examples.  The difference of both sizes, divided by the length of the text, is
turned into a probability by a logistic curve fitted on other labelled texts.
Two more terms of the curve make up for texts that shrink more or less with any
dictionary, as some languages do, and for short texts, which say little.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a piece that the dictionaries are built from, and bytes of a
#: piece that is compressed: short, so that the dictionary counts throughout a
#: long text.
SAMPLE_CHARS, PIECE_BYTES = 2_000, 4_096
#: Texts of either label that the model is fitted on, and pieces of those that
#: a dictionary is built from, at most.
MAX_TEXTS, MAX_PIECES = 5_000, 8_000
DICTIONARY_BYTES = 256_000
#: Characters of a text that counts as half short.
SHORT_CHARS = 50


class Model(NamedTuple):
    """Dictionaries, weights of the curve, and the share of good texts."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float, float]
    prior: float


def _brevity(text: Column) -> Column:
    return 1 / (1 + F.length(text) / SHORT_CHARS)


def _shrunk(text: Column, good: bytes, bad: bytes) -> Column:
    """How much smaller a text gets with the good dictionary than with the bad
    one (`gain`), and how large it stays with the good one (`size`), as shares of it."""

    @F.pandas_udf("gain double, size double")
    def shrunk(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        params = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False)
        tools = []
        for data in (good, bad):
            words = zstandard.ZstdCompressionDict(data)
            words.precompute_compress(compression_params=params)
            tools.append(zstandard.ZstdCompressor(dict_data=words, compression_params=params).compress)

        def one(text: str | None) -> tuple[float, float]:
            data = (text or "").encode("utf-8", "replace")
            pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
            with_good, with_bad = (sum(len(shrink(x)) for x in pieces) for shrink in tools)
            return (with_bad - with_good) / max(1, len(data)), with_good / max(1, len(data))

        for texts in batches:
            yield pd.DataFrame([one(x) for x in texts], columns=["gain", "size"], dtype=float)

    return shrunk(text)


def _fit_curve(features: np.ndarray, good: np.ndarray, counts_as: np.ndarray) -> tuple[float, ...]:
    """Weights of the features and an offset of the most likely logistic curve, slightly damped.

    Each row counts as so many.
    """
    scale = np.append(features.std(axis=0), 1.0)
    scale[scale == 0] = 1.0
    x = np.column_stack([features, np.ones(len(features))]) / scale
    weights = np.zeros(x.shape[1])
    damping = np.diag([1e-2] * features.shape[1] + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (counts_as * p * (1 - p))[:, None]).T @ x + damping,
                               x.T @ (counts_as * (good - p)) - damping @ weights)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(map(float, weights / scale))


def _dictionary(pieces: list[str]) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few."""
    data = [x.encode("utf-8", "replace") for x in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, data).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(data)[-DICTIONARY_BYTES:] or b"\n"


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the `text` of documents and the `good` (1 or 0) of their labels.

    Both have a doc_id.  A bounded sample suffices: MAX_TEXTS of either label,
    drawn evenly by hash from all labels.  Two thirds of the texts serve the
    dictionaries, the others the curve, where each label has the weight of its
    share of all labels, however many of its texts were drawn.  Null and empty
    texts and labels other than 1 and 0 are left out.
    """
    known = labels.where("doc_id IS NOT NULL").select("doc_id", "good")
    n_good, n_bad = known.agg(*(F.count_if(F.col("good") == label) for label in (1, 0))).first()
    drawn = [known.where(F.col("good") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TEXTS)
             for label in (1, 0)]
    rows = docs.select("doc_id", "text").where("text != ''").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(SAMPLE_CHARS))
    pieces = rows.where(~for_curve).select("good", F.explode(F.transform(
        starts, lambda i: F.substr("text", i, F.lit(SAMPLE_CHARS)))).alias("piece"))
    good, bad = (_dictionary([x.piece for x in pieces.where(F.col("good") == label).orderBy(
        F.xxhash64("piece"), "piece").limit(MAX_PIECES).collect()]) for label in (1, 0))
    curve = rows.where(for_curve).select(
        "good", _shrunk(F.col("text"), good, bad).alias("x"), _brevity(F.col("text")).alias("b"))
    curve = curve.select("good", "x.gain", "x.size", "b").toPandas().to_numpy(float)
    if not len(curve):
        return Model(good, bad, (0.0, 0.0, 0.0, 0.0), 0.5)
    prior, is_good = n_good / (n_good + n_bad), curve[:, 0] == 1
    counts_as = np.where(is_good, prior / max(1, is_good.sum()), (1 - prior) / max(1, (~is_good).sum()))
    return Model(good, bad, _fit_curve(curve[:, 1:], curve[:, 0], counts_as / counts_as.mean()), prior)


def score(text: Column, model: Model) -> Column:
    """Probability that a text is good; a null or empty one gets the share of good texts."""
    gain, size, brevity, offset = map(F.lit, model.weights)
    fitted = F.transform(F.array(_shrunk(text, model.good, model.bad)), lambda x: 1 / (1 + F.exp(
        -(gain * x.gain + size * x.size + brevity * _brevity(text) + offset))))[0]
    return F.when(F.coalesce(text, F.lit("")) == "", F.lit(model.prior)).otherwise(fitted)
