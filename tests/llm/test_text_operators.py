"""Text operators on small invented rows with nulls, empty and long texts, ties and repeats."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foliokit.llm import compression_classifier, jobs, ngram_join, quality_rules, sentence_pieces, source_mixing

DOCS = "doc_id long, text string, lang string, source string, extra string"


def words(n: int, seed: int, size: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def documents(spark):
    base = words(400, 1)
    near = [*base[:200], "changed", *base[201:]]
    far = words(400, 2)
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), " ".join(far), None, "", " \n\t", "one two",
             "One  two", "x" * 200_000, " ".join(words(20_000, 3)), "same " * 100]
    return spark.createDataFrame([(i, t, None if i % 3 else "en", None if i % 4 else "web", "kept")
                                  for i, t in enumerate(texts)], DOCS)


def counts(text: str | None) -> tuple[int, ...]:
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(own, own[1:], own[2:], strict=False))
    inside = {i + k for i, w in enumerate(zip(own, own[1:], own[2:], strict=False)) if windows[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_direct_counts(spark):
    odd = spark.createDataFrame([(100, "a b c a b c\nx # y\n\nx # y\n", None, None, ""), (101, "é\x0b|é\x0c<>", None, None, "")], DOCS)
    for row in documents(spark).union(odd).select("text", quality_rules.measures(F.col("text")).alias("m")).collect():
        assert tuple(row.m)[:5] == counts(row.text)


def test_quality_rules_keep_usual_texts_and_all_columns(spark):
    usual = [(i, " ".join(words(120, i)), "en", "hot" if i % 3 else "web", "e") for i in range(400)]
    noisy = [(1000 + i, " ".join(f"{w}###$$$" for w in words(120, i)), "en", "hot", "e") for i in range(20)]
    kept = quality_rules.keep_good(spark.createDataFrame([*usual, *noisy, (2000, None, None, None, None)], DOCS))
    assert kept.columns == ["doc_id", "text", "lang", "source", "extra"]
    assert {r.doc_id for r in kept.collect()} == set(range(400))
    assert quality_rules.keep_good(documents(spark).limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    docs = documents(spark)
    sets = {}
    for r in docs.collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    links = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    found = {r.doc_id: r for r in ngram_join.near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    assert all(r.class_id == min({i, *links[i]}) for i, r in found.items())
    kept = ngram_join.keep_first(docs.union(docs.where("doc_id = 3")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, r in found.items() if r.class_id == i)
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_mix_reaches_the_target_weights(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('ab ', 10) AS text", "'en' AS lang",
                                        "CASE WHEN id < 5000 THEN 'large' WHEN id < 5990 THEN 'small' END AS source", "id AS copy")
    n = {r.source: r["count"] for r in source_mixing.mix(docs, {"large": 1, "small": 2, None: 1}).groupBy("source").count().collect()}
    total = sum(n.values())
    assert abs(total - 6000) < 300
    assert abs(n["small"] / total - 0.5) < 0.03 and abs(n[None] / total - 0.25) < 0.03
    assert source_mixing.mix(docs.limit(0)).columns == docs.columns
    assert source_mixing.mix(docs.limit(0)).count() == 0


def test_pieces_equal_those_of_the_library_and_decode_exactly(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = jobs.piece_model()
    texts = [None, "", " ", "  Two  spaces\t\n", "naïve 日本 𐍈 é", "internationalization isn't ======", "x" * 5000,
             " ".join(words(3000, 5))]
    rows = spark.createDataFrame([(t,) for t in [*texts, "a ▁ b"]], "text string").withColumn(
        "pieces", sentence_pieces.encode(F.col("text"), model)).withColumn("again", sentence_pieces.decode(F.col("pieces"), model)).collect()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert all(r.again == r.text for r in rows)
    assert {r.text: r.pieces for r in rows if r.text in texts} == {t: None if t is None else library.encode(t) for t in texts}


def test_classifier_tells_held_out_texts_apart(spark):
    good = [(i, " ".join(words(80, i, 300)), "en", "a", "") for i in range(0, 600, 2)]
    bad = [(i, " ".join(w.upper() + "!!" for w in words(80, i, 300)), "en", "a", "") for i in range(1, 600, 2)]
    docs = spark.createDataFrame([*good, *bad, (9000, None, None, None, None), (9001, "", None, None, None)], DOCS)
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "int(doc_id % 2 = 0) AS good")
    model = compression_classifier.fit(docs, labels)
    rows = docs.select("doc_id", compression_classifier.score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 0) for r in rows if 400 <= r.doc_id < 600)
    assert all(r.score == model.prior for r in rows if r.doc_id >= 9000)


def test_classifier_learns_the_share_of_good_texts_from_all_labels(spark, monkeypatch):
    monkeypatch.setattr(compression_classifier, "MAX_TEXTS", 150)
    # Good and bad texts are alike, so that only their shares tell how likely a text is good.
    docs = spark.createDataFrame([(i, " ".join(words(60, i, 300)), None, None, None) for i in range(1500)], DOCS)
    model = compression_classifier.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 10 != 0) AS good"))
    scores = [r[0] for r in docs.select(compression_classifier.score(F.col("text"), model)).collect()]
    assert model.prior == 0.9
    assert abs(sum(scores) / len(scores) - 0.9) < 0.05
