"""Empty tables, null keys, repeated rows and clashing column names in every text operator and stage."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foliokit.llm import compression_classifier, log_bilinear, nearest_vectors, ngram_join, page_wrappers, quality_rules, quotation_links, source_mixing, url_lists

#: Columns that a table may bring along, named like those that the operators work with.
CLASHING = ("measured", "kept", "limits", "n", "copy", "of_source", "shuffle_key", "class_id", "n_links", "a", "b", "id",
            "host", "capture", "entry", "entry_key", "hit", "valid", "score", "good", "runs", "hash", "key", "rank", "value")


def prose(i: int) -> str:
    rng = random.Random(i)
    return " ".join(f"word{rng.randrange(500)}" for _ in range(90))


def clashing(df):
    return df.select("*", *(F.lit(f"own {x}").alias(x) for x in CLASHING if x not in df.columns))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "en", "web") for i in range(40)] + [
        (None, prose(50), "en", "web"), (None, None, None, None), (41, "", "en", None), (42, prose(1), None, "web"),
        (43, prose(43), "en", "web"), (43, prose(43), "en", "web")]
    return clashing(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))


def own_columns_intact(df) -> bool:
    return all(r[x] == f"own {x}" for r in df.collect() for x in CLASHING if x in df.columns)


def test_filters_return_rows_as_they_came(spark, docs):
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns and good.count() == 44 and own_columns_intact(good)
    first = ngram_join.keep_first(docs)
    assert first.columns == docs.columns and own_columns_intact(first)
    ids = [r.doc_id for r in first.collect()]
    assert 1 in ids and 42 not in ids and ids.count(43) == 1
    mixed = source_mixing.mix(docs, {"web": 1.0})
    assert mixed.columns == docs.columns and own_columns_intact(mixed)
    assert source_mixing.mix(docs, {}).count() == 0


def test_classifier_without_labels_or_texts(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (41, None)], "doc_id long, good int")
    for known in (labels, labels.limit(0), labels.where("good = 1")):
        model = compression_classifier.fit(docs, known)
        scores = [r[0] for r in docs.select(compression_classifier.score(F.col("text"), model)).collect()]
        assert len(scores) == 46 and all(0 <= x <= 1 for x in scores)


def test_language_model_of_odd_and_of_no_texts(spark, docs):
    for training in (docs, docs.limit(0)):
        table, counts = log_bilinear.count_tokens(training)
        rows = log_bilinear.score(docs, table, counts, log_bilinear.train(training, counts), F.col("doc_id")).collect()
        assert len(rows) == 46 and all(r.score <= 0 for r in rows)


def test_vectors_of_other_types_lengths_and_ids(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, []), (5, None), (None, [1.0, 0.0]), (6, [-1.0, 0.0])]
    vectors = clashing(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest_vectors.nearest(vectors, vectors.where("vec_id = 1")).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2, 1.0), (2, 3, 0.0), (3, 6, -1.0)]


def test_pages_captures_and_messages(spark):
    pages = clashing(spark.createDataFrame([(1, "https://a.example/1", "<p>one"), (1, "https://a.example/1", "<p>one"), (None, None, None)],
                                           "page_id long, url string, html string"))
    texts = page_wrappers.main_text(pages)
    assert sorted(r.text for r in texts.collect()) == ["", "one", "one"] and own_columns_intact(texts)
    assert page_wrappers.main_text(pages.limit(0)).count() == 0
    captures = pages.withColumn("fetched_at", F.lit(dt.date(2024, 1, 2)))
    changes = spark.createDataFrame([("a.example", True, dt.date(2024, 1, 1))], "entry string, listed boolean, changed_at date")
    judged = url_lists.judge(captures, changes)
    assert judged.where("blocked").count() == 2 and own_columns_intact(judged)
    assert url_lists.judge(captures, changes.limit(0)).where("blocked").count() == 0
    assert url_lists.judge(captures.limit(0), changes).count() == 0
    mail = spark.createDataFrame([(1, "same"), (1, "same"), (2, "same"), (None, "x"), (3, "> same")], "message_id long, text string")
    assert {r.message_id: r.answers for r in quotation_links.link(clashing(mail)).collect()} == {1: None, 2: None, 3: 1}
    assert quotation_links.link(mail.limit(0)).count() == 0


def test_pipeline_over_odd_and_empty_tables(spark, docs, scratch_dir):
    pytest.importorskip("sentencepiece")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    for name, rows in (("odd", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch_dir}/{name}/labels.parquet")
        encoded = corpus_pipeline.run(spark, f"{scratch_dir}/{name}")
        assert encoded.columns == [*docs.columns, "pieces"]
        assert encoded.count() > 0 if name == "odd" else encoded.count() == 0
