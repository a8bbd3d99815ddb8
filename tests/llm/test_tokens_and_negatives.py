"""Gap filling, pair merges and hard negatives against plain versions, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foliokit.llm import fill_in_middle, hard_negatives, pair_merges

TEXTS = [None, "", "a", "Plain text, with words.", "Ünïcödé 日本語 😀👍🏽 é", "has <M> inside", "<P", ">S><", "tab\t\nline\r\n  ",
         "x" * 30_000, "ab" * 9_000 + " é" * 500, "it's we'LL I'D 'S 2024 ΑΣ İ ﬁ", "<|endoftext|>a<|startoftext|> <|endoftext|",
         "a\x1cb\x00c\x85d", "...!!!???" * 40, "́a 한국어", *("long words again " * k for k in (1, 60))]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS * 6)] + [(3, TEXTS[3], "own"), (None, "no key", "own")]
    return spark.createDataFrame(rows, "id long, text string, n string")


def moved(key, text: str) -> tuple:
    """The rearranged text, written out step by step."""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    first, second, rate, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or rate % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in (first, second))
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    spm = order % 100 < 20
    return len(text), "spm" if spm else "psm", a, b - a, (suffix + prefix if spm else prefix + suffix) + middle


def test_rearranged_texts_equal_a_plain_version_and_come_back(texts):
    x = fill_in_middle.rearrange(F.col("text"), F.col("id")).alias("x")
    rows = texts.select("id", "text", "n", x).withColumn("back", fill_in_middle.restore(F.col("x.output"), F.col("x.form"))).collect()
    assert len(rows) == len(TEXTS) * 6 + 2 and {r.x.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r.x) == moved(r.id, r.text or "") and r.back == (r.text or "") and r.n == "own"
    assert texts.limit(0).select(x).count() == 0


def test_units_can_be_words_and_texts_longer_than_one_match(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"some words {i} of text") for i in range(40)] + [(99, " starts with space")], "id long, text string")
    x = fill_in_middle.rearrange(F.col("text"), F.col("id"), moved_percent=100, unit=r"\S+\s*")
    for r in docs.select("id", x.alias("x")).collect():
        assert (r.x.n, r.x.form == "plain") == ((5, False) if r.id < 99 else (None, True))
        if r.id < 99:
            assert all(part == "" or part[-1] == " " or part.endswith("text") for part in r.x.output.replace(">", "<").split("<")[2::2])
    import regex
    monkeypatch.setattr(fill_in_middle, "ONE_MATCH", 10)
    whole, part = regex.compile(r"(\w+|\W)*+"), regex.compile(r"(\w+|\W){1,10}+")
    text = "several words, more than ten of them, in a text that one match cannot cover"
    assert fill_in_middle.unit_ends(text, whole, part) == whole.fullmatch(text).ends(1)


def tokenizer_file() -> Path:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "word_bpe_49k.json")


def test_merged_pairs_equal_the_tokenizers_library(texts):
    path = tokenizer_file()
    content, library = path.read_text(encoding="utf-8"), Tokenizer.from_file(str(path))
    both = pair_merges.encode(F.col("text"), content, decoded=True)
    assert texts.select(both["ids"].eqNullSafe(pair_merges.encode(F.col("text"), content)).alias("same"),
                        both["decoded"].eqNullSafe(pair_merges.decode(both["ids"], content)).alias("back")).where("NOT (same AND back)").isEmpty()
    ids = texts.select("text", pair_merges.encode(F.col("text"), content).alias("ids"))
    for r in ids.select("text", pair_merges.unpack(F.col("ids")).alias("ids"), pair_merges.decode(F.col("ids"), content).alias("back")).collect():
        if r.text is None:
            assert r.ids is None and r.back is None
            continue
        expected = library.encode(r.text, add_special_tokens=False).ids
        assert r.ids == expected and r.back == library.decode(expected, skip_special_tokens=False)


def test_merges_equal_a_search_for_the_lowest_rank():
    rng = random.Random(4)
    bits = pair_merges._BITS
    for _ in range(300):
        pairs = list({(rng.randrange(12), rng.randrange(12)) for _ in range(25)})
        merged = [rng.randrange(12) for _ in pairs]
        rank = {pair: i for i, pair in enumerate(pairs)}
        word = [rng.randrange(12) for _ in range(rng.randrange(1, 40))]
        expected = [*word]
        while found := [(rank[p], i) for i, p in enumerate(zip(expected, expected[1:], strict=False)) if p in rank]:
            r, i = min(found)
            expected[i : i + 2] = [merged[r]]
        assert pair_merges.merge_word(word, {a << bits | b: r << bits for (a, b), r in rank.items()}, merged) == expected


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    """Hard negatives by scoring every pair."""
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, own) in usable.items():
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, other) for i, (other, v) in usable.items()
                        if i != anchor and len(v) == len(own))
        for near, positive, _ in [x for x in scored if x[2] == label][:5] if anchor % 10 == 0 else []:
            inside = [x for x in scored if x[2] != label and 50 * -near <= 100 * -x[0] <= 95 * -near]
            out += [(anchor, positive, rank, i, -near, -score) for rank, (score, i, _) in enumerate(inside[:3], 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    # Small blocks and cells, so that the search crosses many of them; a third of the vectors are copies.
    for name, value in {"BLOCK": 60, "CELL_ROWS": 5, "STEP": 20, "SAMPLE": 80}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(8)
    vector = lambda: [rng.gauss(0, 0.3) + (1.0 if k == 0 else 0.0) for k in range(7)]
    copied = vector()
    rows = [(i, i % 4, copied if i % 3 == 0 else vector(), "own") for i in range(400)]
    rows += [(1000, None, vector(), ""), (1010, 1, None, ""), (1020, 1, [None] * 7, ""), (1030, 1, [math.nan] * 7, ""),
             (1040, 1, [math.inf] * 7, ""), (1050, 1, [0.0] * 7, ""), (1060, 1, [], ""), (1070, 2, [1.0, 2.0], ""), (1071, 2, [1.0, 1.0], ""),
             (1072, 3, [1.0, 0.8], ""), (1080, 9, vector(), "")]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, score string")
    found = hard_negatives.mine(vectors.union(vectors.where("vec_id < 30")), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows)
    assert hard_negatives.mine(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
